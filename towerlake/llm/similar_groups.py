"""Groups of documents whose word-shingle sets are alike, by an exact join.

Texts with equal sets count as one.  Similar texts are first put in groups:
each is compared with the first document that shares a minimum hash with it.
A token-group matrix then stores, for each group, the union of its members'
rare shingles.  A document can only be linked with a member of another group if
enough of its own rare shingles are in that group's union; only such groups are
opened, and the pairs found in them are compared in full.

No link is lost: of two sets with the required overlap, the first ``SHARED``
common shingles in any fixed order stand within the first
``size - overlap + SHARED`` of each set.  Each set stores as many as its most
distant partner could need, with their places, and a pair counts only those
that its two sizes allow.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from towerlake.llm.corpus import read_table, small_batches, texts
from towerlake.llm.hashing import gram_hashes, hashed_words, mixed
from towerlake.operators.graph import connected_components
from towerlake.session import shared_dir

SHINGLE = 4
PERCENT = 85
SHARED = 3
"""Common rare shingles that a pair must show before it is compared in full."""
MINIMA = 2
"""Minimum hashes by which similar texts find their first group."""
COUNTERS = 1 << 18
"""Shared counters that tell frequent shingles from rare ones; they only set an order."""
BROADCAST_IDS = 1_000_000
"""Most ids that are sent to every executor to pick texts; more are joined by a shuffle."""


def shingles(texts_: pa.Array, size: int = SHINGLE) -> list[np.ndarray]:
    """Sorted distinct hashes of each text's shingles, A to Z read as a to z."""
    words, bounds = hashed_words(texts_, lower=True)
    grams, sets = gram_hashes(words, size), []
    for begin, end in zip(bounds.tolist(), bounds[1:].tolist()):
        if end - begin < size:
            sets.append(gram_hashes(words[begin:end], end - begin) if end > begin else words[:0])
        else:
            found = np.sort(grams[begin:end - size + 1])
            sets.append(found[np.append(True, found[1:] != found[:-1])])
    return sets


def describe(documents: DataFrame, size: int = SHINGLE) -> DataFrame:
    """``doc_id``, ``n`` (set size), ``sum`` and ``mix`` (which name the set), ``minima``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            sets = shingles(batch["text"], size)
            minima = [[mixed(s ^ np.uint64(seed)).min().view(np.int64)
                       for seed in range(1, MINIMA + 1)] if len(s) else [] for s in sets]
            yield pa.record_batch(
                [batch["doc_id"], pa.array(map(len, sets), pa.int64()),
                 pa.array([s.sum(dtype=np.uint64).view(np.int64) for s in sets], pa.int64()),
                 pa.array([np.bitwise_xor.reduce(mixed(s)).view(np.int64) for s in sets],
                          pa.int64()), pa.array(minima, pa.list_(pa.int64()))],
                names=["doc_id", "n", "sum", "mix", "minima"])

    return texts(documents).mapInArrow(
        run, "doc_id long, n long, sum long, mix long, minima array<long>")


def frequency_levels(documents: DataFrame, size: int = SHINGLE) -> np.ndarray:
    """For each counter, how far its shingles exceed the usual count, as a power of 2."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(COUNTERS, dtype=np.int64)
        for batch in small_batches(batches):
            for found in shingles(batch["text"], size):
                np.add.at(counts, _counter(found), 1)
        used = np.flatnonzero(counts)
        yield pa.record_batch([used, counts[used]], names=["counter", "count"])

    rows = (texts(documents).mapInArrow(run, "counter long, count long")
            .groupBy("counter").agg(F.sum("count").alias("count")).toArrow())
    counts = np.zeros(COUNTERS)
    counts[rows["counter"].to_numpy()] = rows["count"].to_numpy()
    usual = counts.mean()
    excess = (counts - usual) / (4 * np.sqrt(usual) + 1)
    return np.frexp(np.maximum(excess, 0.5))[1].astype(np.uint64)


def _counter(hashes: np.ndarray) -> np.ndarray:
    return (hashes & np.uint64(COUNTERS - 1)).astype(np.int64)


def rare_shingles(documents: DataFrame, levels: np.ndarray, size: int = SHINGLE,
                  percent: int = PERCENT) -> DataFrame:
    """``token``, ``doc_id``, ``n``, ``place``: the rarest shingles of each set, in order."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            kept, sizes = [np.empty(0, dtype=np.uint64)], []
            for found in shingles(batch["text"], size):
                most = min(len(found), len(found) - -(-percent * len(found) // 100) + SHARED)
                order = found >> np.uint64(6) | levels[_counter(found)] << np.uint64(58)
                kept.append(found[np.argsort(order)[:most]])
                sizes.append((most, len(found)))
            repeats = [count for count, _ in sizes]
            places = [np.arange(count, dtype=np.int32) for count in repeats]
            yield pa.record_batch(
                [np.concatenate(kept).view(np.int64),
                 np.repeat(batch["doc_id"].to_numpy(), repeats),
                 np.repeat(np.array([n for _, n in sizes], dtype=np.int32), repeats),
                 np.concatenate([np.empty(0, dtype=np.int32), *places])],
                names=["token", "doc_id", "n", "place"])

    return texts(documents).mapInArrow(run, "token long, doc_id long, n int, place int")


def linked(documents: DataFrame, pairs: DataFrame, size: int = SHINGLE,
           percent: int = PERCENT) -> DataFrame:
    """Those of the pairs ``a``, ``b`` whose whole shingle sets are alike enough.

    Only texts that stand in a pair are moved to where they are compared.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            keep = []
            for left, right in zip(shingles(batch["one"], size), shingles(batch["other"], size)):
                common = len(np.intersect1d(left, right, assume_unique=True))
                keep.append(100 * common >= percent * (len(left) + len(right) - common))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    pairs = pairs.checkpoint()
    paired = pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct().checkpoint()
    if paired.count() <= BROADCAST_IDS:
        paired = F.broadcast(paired)
    named = texts(documents).join(paired, "doc_id", "left_semi")
    return (pairs.join(named.select(F.col("doc_id").alias("b"), F.col("text").alias("other")), "b")
            .join(named.select(F.col("doc_id").alias("a"), F.col("text").alias("one")), "a")
            .select("a", "b", "one", "other").mapInArrow(run, "a long, b long"))


def _overlap(a: Column, b: Column, percent: int) -> Column:
    """Common shingles that two sets of these sizes need to be linked."""
    return F.ceil(percent * (a + b) / (100 + percent))


def _first_pairs(sets: DataFrame) -> DataFrame:
    """Each set with the first document that has the same minimum hash."""
    keys = sets.select("doc_id", F.posexplode("minima").alias("which", "minimum"))
    first = (keys.groupBy("which", "minimum")
             .agg(F.min("doc_id").alias("a"), F.count("*").alias("count")).where("count > 1"))
    return (keys.join(first, ["which", "minimum"]).where("doc_id != a")
            .select("a", F.col("doc_id").alias("b")).distinct())


def _pairs_between(rare: DataFrame, percent: int) -> DataFrame:
    """Pairs from different groups that share enough rare shingles.

    ``rare`` has ``token``, ``doc_id``, ``n``, ``place`` and ``group``.  Shingles
    of one group alone are dropped first; that step names all columns, so that
    both its inputs are one exchange.
    """
    between = (rare.groupBy("token")
               .agg(F.min("group").alias("low"), F.max("group").alias("high"),
                    F.max("n").alias("n"), F.max("place").alias("place"))
               .where("low < high and n > 0 and place >= 0").select("token"))
    shared = rare.join(between, "token").checkpoint()
    n, place = F.col("n"), F.col("place")
    # Sizes of members that can be linked with a set of n shingles.
    least = F.greatest(F.col("least"), F.ceil(percent * n / 100))
    most = F.least(F.col("most"), F.floor(100 * n / percent))
    matrix = shared.groupBy("token", F.col("group").alias("other")).agg(
        F.min("n").alias("least"), F.max("n").alias("most"), F.min("place").alias("first"))
    opened = (shared.join(matrix, "token").where("other < group").where(least <= most)
              .where((place < n - _overlap(n, least, percent) + SHARED)
                     & (F.col("first") < most - _overlap(n, most, percent) + SHARED))
              .groupBy("doc_id", "other").agg(F.count("*").alias("common"), F.first("n").alias("n"))
              .where(F.col("common") >= F.least(F.lit(SHARED), F.ceil(percent * n / 100)))
              .select("doc_id", "other"))
    members = shared.select("token", F.col("doc_id").alias("a"), F.col("n").alias("size"),
                            F.col("place").alias("at"), F.col("group").alias("other"))
    needed = _overlap(n, F.col("size"), percent)
    return (shared.join(opened, "doc_id").join(members, ["token", "other"])
            .where((place < n - needed + SHARED) & (F.col("at") < F.col("size") - needed + SHARED))
            .groupBy("a", F.col("doc_id").alias("b"))
            .agg(F.count("*").alias("common"), F.first(needed).alias("needed"))
            .where("common >= least(%d, needed)" % SHARED).select("a", "b"))


def similar_groups(documents: DataFrame, size: int = SHINGLE, percent: int = PERCENT
                   ) -> DataFrame:
    """One row per document: ``n_shingles`` and ``component_id``.

    Documents are linked when 100 * common >= ``percent`` * united shingles;
    ``component_id`` is the smallest ``doc_id`` that links lead to.  A text with
    fewer than ``size`` words is one shingle; null, empty and blank texts have
    none and are alone.  ``doc_id`` names a document; rows without it are left out.
    """
    documents = documents.where("doc_id is not null")
    shared_dir(documents.sparkSession)
    sets = describe(documents, size).checkpoint()
    named = sets.where("n > 0").groupBy("n", "sum", "mix").agg(F.min("doc_id").alias("same"))
    member = (sets.join(named, ["n", "sum", "mix"], "left")
              .select("doc_id", "n", "minima", F.coalesce("same", "doc_id").alias("same"))
              .checkpoint())
    distinct = member.where("n > 0 and doc_id = same")
    close = linked(documents, _first_pairs(distinct), size, percent).checkpoint()
    groups = connected_components(close, "a", "b")
    rare = (rare_shingles(documents, frequency_levels(documents, size), size, percent)
            .join(distinct.select("doc_id"), "doc_id")
            .join(groups.select(F.col("node").alias("doc_id"), "component"), "doc_id", "left")
            .select("token", "doc_id", "n", "place",
                    F.coalesce("component", "doc_id").alias("group")))
    far = linked(documents, _pairs_between(rare, percent), size, percent)
    final = connected_components(close.unionByName(far), "a", "b")
    return (member.join(final.select(F.col("node").alias("same"), "component"), "same", "left")
            .select("doc_id", F.col("n").alias("n_shingles"),
                    F.coalesce("component", "same").alias("component_id")))


def document_groups(spark: SparkSession, tables: str) -> DataFrame:
    """The group of similar texts that each document belongs to."""
    return similar_groups(read_table(spark, tables, "documents"))
