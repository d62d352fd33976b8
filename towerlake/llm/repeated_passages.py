"""Removal of long passages that already stand earlier in the corpus.

A window of ``WINDOW`` words repeats if the same words start earlier.  To find
all repeats without comparing every document with every index, windows are
routed by content: each contains a smallest ``ANCHOR``-word hash, and equal
windows share it.  Neighbouring windows with one anchor travel as one passage.

1. Anchors that occur once in the corpus cannot lie in a repeat and are dropped.
2. Of equal passages, all but the earliest are repeats as a whole.
3. Different passages around one anchor (the edges of edited copies, mostly) go
   to the shard of their anchor.  There an FM-index over the passages is
   searched backwards for each of their windows, and windows that match at an
   earlier place are reported.
4. Where more passages differ around one anchor than an index should hold (a
   phrase that many documents share, each with other words beside it), windows
   are grouped by their hash instead, which no single task has to do alone.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from towerlake.llm.corpus import read_table, small_batches, texts
from towerlake.llm.fm_index import FMIndex
from towerlake.llm.hashing import gram_hashes, hashed_words, mixed, window_minima, words_of
from towerlake.session import shared_dir

WINDOW = 20
ANCHOR = 6
SHARD_PASSAGES = 20_000
"""Passages per FM-index, on average, and the most around one anchor that go to an index."""

PASSAGES = "anchor long, body long, doc_id long, start int, windows int"
SPANS = "doc_id long, start int, length int"


def _runs(*marks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the runs in which no mark changes."""
    change = np.zeros(len(marks[0]) - 1, dtype=bool)
    for mark in marks:
        change |= mark[1:] != mark[:-1]
    inner = np.flatnonzero(change) + 1
    return np.concatenate([[0], inner]), np.concatenate([inner, [len(marks[0])]])


def _ranges(starts: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All places of some ranges, one after the other, with each place's range."""
    which = np.repeat(np.arange(len(starts)), lengths)
    before = np.cumsum(lengths) - lengths
    return which, np.arange(len(which)) + (starts - before)[which]


def _spans_of(column: pa.ListArray, size: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row number, ``start`` and the field ``size`` of all spans in a column of lists."""
    counts = column.value_lengths().fill_null(0).to_numpy()
    spans = column.flatten()
    return (np.repeat(np.arange(len(column)), counts),
            *(spans.field(name).to_numpy().astype(np.int64) for name in ("start", size)))


def _passages(texts_: pa.Array) -> tuple[np.ndarray, ...]:
    """Anchor, content hash, text number, start and windows of each passage.

    All texts are hashed as one array; windows that reach into the next text
    are left out.
    """
    hashes, bounds = hashed_words(texts_)
    lengths = np.diff(bounds)
    text = np.repeat(np.arange(len(lengths)), lengths)
    begins = bounds[text]
    whole = np.flatnonzero(np.arange(len(text)) - begins <= lengths[text] - WINDOW)
    if not len(whole):
        none = np.empty(0, dtype=np.int64)
        return none, none, none, none.astype(np.int32), none.astype(np.int32)
    anchors = gram_hashes(hashes, ANCHOR)
    at = window_minima(anchors, WINDOW - ANCHOR + 1)[whole]
    start, end = _runs(at)
    window, windows = gram_hashes(hashes, WINDOW), end - start
    first, last = whole[start], whole[end - 1]
    body = mixed(mixed(window[first]) + window[last] + windows.astype(np.uint64))
    return (anchors[at[start]].view(np.int64), body.view(np.int64), text[first],
            (first - begins[first]).astype(np.int32), windows.astype(np.int32))


def passages(documents: DataFrame) -> DataFrame:
    """All passages of all documents; texts shorter than a window have none."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            anchor, body, text, start, windows = _passages(batch["text"])
            yield pa.record_batch([anchor, body, batch["doc_id"].take(pa.array(text)), start,
                                   windows],
                                  names=["anchor", "body", "doc_id", "start", "windows"])

    return texts(documents).mapInArrow(run, PASSAGES)


def _with_places(documents: DataFrame, wanted: DataFrame) -> DataFrame:
    """Texts that hold wanted passages, with the list of their places as ``p``."""
    places = wanted.groupBy("doc_id").agg(F.collect_list(F.struct("start", "windows")).alias("p"))
    return texts(documents).join(places, "doc_id")


def _contents(documents: DataFrame, wanted: DataFrame) -> DataFrame:
    """The words of the wanted passages, as hashes, cut once more.

    Pieces are runs of windows that also share their largest anchor hash, so
    that a phrase found in many contexts does not fill one shard.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            words, bounds = hashed_words(batch["text"])
            anchors = gram_hashes(words, ANCHOR)
            low, high = (window_minima(a, WINDOW - ANCHOR + 1) for a in (anchors, ~anchors))
            text, start, windows = _spans_of(batch["p"], "windows")
            span, at = _ranges(bounds[text] + start, windows)
            first, end = _runs(span, high[at])
            begin, text = at[first], text[span[first]]
            lengths = end - first + WINDOW - 1
            yield pa.record_batch(
                [mixed(anchors[low[begin]] ^ ~anchors[high[begin]]).view(np.int64),
                 batch["doc_id"].take(pa.array(text)), (begin - bounds[text]).astype(np.int32),
                 pa.ListArray.from_arrays(np.append(0, np.cumsum(lengths)).astype(np.int32),
                                          words[_ranges(begin, lengths)[1]].view(np.int64))],
                names=["route", "doc_id", "start", "words"])

    return _with_places(documents, wanted).mapInArrow(
        run, "route long, doc_id long, start int, words array<long>")


def _equal_windows(documents: DataFrame, wanted: DataFrame) -> DataFrame:
    """Windows of the wanted passages that also stand earlier in one, found by their hash."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            words, bounds = hashed_words(batch["text"])
            text, start, windows = _spans_of(batch["p"], "windows")
            span, at = _ranges(bounds[text] + start, windows)
            yield pa.record_batch(
                [gram_hashes(words, WINDOW)[at].view(np.int64),
                 batch["doc_id"].take(pa.array(text[span])),
                 (at - bounds[text[span]]).astype(np.int32)], names=["window", "doc_id", "start"])

    windows = _with_places(documents, wanted).mapInArrow(
        run, "window long, doc_id long, start int").checkpoint()
    place = F.struct("doc_id", "start")
    first = (windows.groupBy("window").agg(F.min(place).alias("first"), F.count("*").alias("n"))
             .where("n > 1"))
    return (windows.join(first, "window").where(place != F.col("first"))
            .select("doc_id", "start", F.lit(WINDOW).alias("length")))


def _search_shard(key: tuple, table: pa.Table) -> pa.Table:
    """Windows of a shard's passages that also stand at an earlier place in it.

    A passage that is alone on its route cannot hold a repeat and stays out.
    """
    _, route, count = np.unique(table["route"].to_numpy(), return_inverse=True,
                                return_counts=True)
    table = table.filter(pa.array(count[route] > 1)).sort_by(
        [("doc_id", "ascending"), ("start", "ascending")])
    if not len(table):
        return pa.table({"doc_id": pa.array([], pa.int64()), "start": pa.array([], pa.int32()),
                         "length": pa.array([], pa.int32())})
    doc_id, start = table["doc_id"].to_numpy(), table["start"].to_numpy()
    new = np.append(True, (doc_id[1:] != doc_id[:-1]) | (start[1:] != start[:-1]))
    table, doc_id, start = table.filter(pa.array(new)), doc_id[new], start[new]
    lists = table["words"].combine_chunks()
    words, lengths = lists.flatten().to_numpy(), lists.value_lengths().to_numpy()
    known, symbols = np.unique(words, return_inverse=True)
    passage = np.repeat(np.arange(len(lengths)), lengths)
    begins = np.concatenate([[0], np.cumsum(lengths)[:-1]])
    text = np.zeros(len(words) + len(lengths), dtype=np.int64)
    text[np.arange(len(words)) + passage] = symbols + 1  # a 0 closes each passage
    inside = np.arange(len(words)) - begins[passage]
    starts = np.flatnonzero(inside <= lengths[passage] - WINDOW)
    places = starts + passage[starts]
    index = FMIndex(text, len(known) + 1, WINDOW)
    patterns = np.lib.stride_tricks.sliding_window_view(text, WINDOW)[places]
    low, high = index.search(patterns, least=2)  # each window finds at least itself
    several = np.flatnonzero(high > low)
    again = index.earliest(low[several], high[several]) < places[several]
    found = starts[several[again]]
    return pa.table({"doc_id": doc_id[passage[found]],
                     "start": (start[passage[found]] + inside[found]).astype(np.int32),
                     "length": np.full(len(found), WINDOW, dtype=np.int32)})


def repeated_spans(documents: DataFrame) -> DataFrame:
    """``doc_id``, ``start`` and ``length`` (in words) of all that stands earlier."""
    every = passages(documents)
    twice = every.groupBy("anchor").count().where("count > 1").select("anchor")
    shared_dir(documents.sparkSession)
    shared = every.join(twice, "anchor").checkpoint()
    first = (shared.groupBy("anchor", "body")
             .agg(F.min(F.struct("doc_id", "start")).alias("first"), F.max("windows").alias("windows"))
             .checkpoint())
    copies = (shared.join(first.select("anchor", "body", "first"), ["anchor", "body"])
              .where(F.struct("doc_id", "start") != F.col("first"))
              .select("doc_id", "start", (F.col("windows") + WINDOW - 1).alias("length")))
    around = first.groupBy("anchor").count()
    total, most = around.agg(F.sum("count"), F.max("count")).first()
    variants = (first.join(around.where("count > 1"), "anchor")
                .select("first.doc_id", "first.start", "windows", "count"))
    shards = 1 + (total or 0) // SHARD_PASSAGES
    searched = (_contents(documents, variants.where(F.col("count") <= SHARD_PASSAGES))
                .groupBy(F.pmod("route", F.lit(shards)).alias("shard"))
                .applyInArrow(_search_shard, SPANS))
    spans = copies.unionByName(searched)
    if (most or 0) > SHARD_PASSAGES:
        common = variants.where(F.col("count") > SHARD_PASSAGES)
        spans = spans.unionByName(_equal_windows(documents, common))
    return spans


def without_repeats(documents: DataFrame, spans: DataFrame) -> DataFrame:
    """Each document without the words of its spans.

    Adds ``kept`` (the words left, joined by one space), ``n_words`` and
    ``n_removed`` to ``doc_id``; a document without spans keeps all its words.
    """
    marks = spans.groupBy("doc_id").agg(F.collect_list(F.struct("start", "length")).alias("spans"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            rows, (row, start, length) = [], _spans_of(batch["spans"], "length")
            bounds = np.searchsorted(row, np.arange(len(batch["text"]) + 1)).tolist()
            for text, a, b in zip(batch["text"].to_pylist(), bounds, bounds[1:]):
                words = words_of(text)
                if a < b:
                    gone = np.zeros(len(words) + 1, dtype=np.int64)
                    np.add.at(gone, start[a:b], 1)
                    np.add.at(gone, start[a:b] + length[a:b], -1)
                    left = np.flatnonzero(np.cumsum(gone[:-1]) == 0).tolist()
                    rows.append((len(words), len(words) - len(left),
                                 b" ".join(map(words.__getitem__, left))))
                else:
                    rows.append((len(words), 0, b" ".join(words)))
            n_words, n_removed, kept = zip(*rows) if rows else ((), (), ())
            yield pa.record_batch(
                [batch["doc_id"], pa.array(n_words, pa.int64()), pa.array(n_removed, pa.int64()),
                 pa.array(kept, pa.binary()).cast(pa.string())], names=["doc_id", "n_words", "n_removed", "kept"])

    return (texts(documents).join(marks, "doc_id", "left")
            .mapInArrow(run, "doc_id long, n_words long, n_removed long, kept string"))


def remove_repeats(documents: DataFrame) -> DataFrame:
    """Remove every word covered by a window that starts earlier in the corpus.

    Earlier means a smaller ``doc_id``, or the same document and an earlier
    start.  Null and empty texts have no words.  ``doc_id`` names a document, so
    repeated rows are one; rows without it are left out.
    Of equal texts the one with the smallest ``doc_id`` is the original.
    """
    named = documents.where("doc_id is not null")
    return without_repeats(named, repeated_spans(named))


def first_passages(spark: SparkSession, tables: str) -> DataFrame:
    """Word counts, and a digest of what is left, for every document."""
    return remove_repeats(read_table(spark, tables, "documents")).select(
        "doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
