"""Toxicity scores from FTRL-proximal logistic regression over hashed n-grams.

Features are the distinct words, word pairs and pairs that skip a word, hashed
into a fixed number of weights.  Learning keeps one rate per weight, and its L1
penalty leaves only the telling ones other than zero, so the model is a short
list that every task receives.
"""

from __future__ import annotations

import math
import re
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from towerlake.llm.corpus import read_table, small_batches, texts
from towerlake.llm.hashing import mixed

BITS = 20
"""Weights: 2 to this power."""
TRAINING_ROWS = 12_000
"""Labelled documents to learn from, at most, chosen by a hash of their id."""
PASSES = 4
RATE, SMOOTHING, L1, L2 = 1.0, 1.0, 12.0, 1.0
CUT = 0.3
"""A document with at least this score is predicted to be toxic."""

_WORDS = re.compile(r"[^\W\d_]+")


class _Codes(dict):
    def __missing__(self, word: str) -> int:
        code = zlib.crc32(word.encode("utf-8", "surrogatepass"))
        if len(self) < 300_000:
            self[word] = code
        return code


_CODES = _Codes()


def features(text: str) -> np.ndarray:
    """Numbers of the weights that a text uses, repeats included."""
    codes = np.fromiter(map(_CODES.__getitem__, _WORDS.findall(text.lower())), dtype=np.uint64)
    shifted = codes << np.uint64(32)
    parts = [codes, shifted[:-1] | codes[1:], (shifted[:-2] | codes[2:]) ^ np.uint64(1 << 63)]
    return (mixed(np.concatenate(parts)) >> np.uint64(64 - BITS)).astype(np.int64)


def train(examples: list[tuple[np.ndarray, int]], passes: int = PASSES
          ) -> tuple[float, np.ndarray, np.ndarray]:
    """FTRL-proximal over (distinct features, label) pairs, in the order given.

    Returns the bias, and the numbers and values of all weights that are not 0.
    The bias is weight 0 of its own and is not penalised.
    """
    size = 1 << BITS
    pull, squares = np.zeros(size + 1), np.zeros(size + 1)

    def weights(at: np.ndarray) -> np.ndarray:
        z = pull[at]
        penalty = np.where(at == size, 0.0, L1)
        w = -(z - np.sign(z) * penalty) / ((SMOOTHING + np.sqrt(squares[at])) / RATE + L2)
        return np.where(np.abs(z) <= penalty, 0.0, w)

    for _ in range(passes):
        for used, label in examples:
            at = np.append(used, size)
            w = weights(at)
            slope = 1 / (1 + math.exp(-max(-30.0, min(30.0, float(w.sum()))))) - label
            before = squares[at]
            squares[at] = before + slope * slope
            pull[at] += slope - (np.sqrt(squares[at]) - np.sqrt(before)) / RATE * w
    every = np.flatnonzero(np.abs(pull[:size]) > L1)
    return float(weights(np.array([size]))[0]), every, weights(every)


def held_out() -> Column:
    """Whether a document is kept for testing and never learnt from."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2


def training_rows(documents: DataFrame, labels: DataFrame, most: int = TRAINING_ROWS
                  ) -> DataFrame:
    """``doc_id``, ``label`` and distinct ``features`` of the labelled sample."""
    chosen = (labels.where("doc_id is not null and toxic is not null")
              .select(F.col("doc_id").cast("long").alias("doc_id"),
                      F.col("toxic").cast("int").alias("label"))
              .where(~held_out()).groupBy("doc_id").agg(F.max("label").alias("label"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(most))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            used = [np.unique(features(t)).astype(np.int32) for t in batch["text"].to_pylist()]
            yield pa.record_batch([batch["doc_id"], batch["label"],
                                   pa.array(used, pa.list_(pa.int32()))],
                                  names=["doc_id", "label", "features"])

    return (texts(documents).join(F.broadcast(chosen), "doc_id")
            .select("doc_id", "label", "text")
            .mapInArrow(run, "doc_id long, label int, features array<int>"))


def fit(documents: DataFrame, labels: DataFrame) -> tuple[float, np.ndarray, np.ndarray]:
    """Learn from the bounded labelled sample, in one task that reads it in order."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        examples = [(used.values.to_numpy(), label)
                    for batch in batches for used, label in
                    zip(batch["features"], batch["label"].to_pylist())]
        bias, at, values = train(examples)
        yield pa.record_batch([pa.array([bias]), pa.array([at], pa.list_(pa.int64())),
                               pa.array([values], pa.list_(pa.float64()))],
                              names=["bias", "at", "weights"])

    rows = (training_rows(documents, labels).repartition(1)
            .sortWithinPartitions(F.xxhash64("doc_id"), "doc_id")
            .mapInArrow(run, "bias double, at array<long>, weights array<double>").collect())
    if not rows:
        return 0.0, np.empty(0, dtype=np.int64), np.empty(0)
    return rows[0]["bias"], np.array(rows[0]["at"], dtype=np.int64), np.array(rows[0]["weights"])


def score(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """One row per document: ``held_out``, ``score`` from 0 to 1, and ``predicted``.

    Every whole text is scored; a null or empty one gets the bias alone.
    Repeated rows score alike; labels and all columns but ``text`` play no part
    in a score.  Without labels every score is 0.5.
    """
    bias, at, values = fit(documents, labels)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = np.zeros(1 << BITS)
        table[at] = values

        def of(text: str) -> float:
            used = features(text)
            used = np.unique(used[table[used] != 0])
            return 1 / (1 + math.exp(-max(-30.0, min(30.0, bias + float(table[used].sum())))))

        for batch in small_batches(batches):
            yield pa.record_batch(
                [batch["doc_id"], pa.array([of(t) for t in batch["text"].to_pylist()],
                                           pa.float64())], names=["doc_id", "score"])

    return (texts(documents).mapInArrow(run, "doc_id long, score double")
            .select("doc_id", held_out().alias("held_out"), "score",
                    (F.col("score") >= CUT).cast("int").alias("predicted")))


def toxicity_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Toxicity of every document, learnt from the labels that are not held out."""
    return score(read_table(spark, tables, "documents"), read_table(spark, tables, "labels"))
