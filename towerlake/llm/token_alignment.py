"""Which tokens of two tokenizers cover the same bytes, and how often over a corpus.

No token of either kind reaches from a visible character into the blanks behind
it, so the text falls into windows there, mostly single words, each with tokens of
its own.  Windows come again all the time, so each process encodes and aligns a
window once and looks it up by its text from then on.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain, compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from towerlake.llm.corpus import read_table, small_batches, texts, tokenizer_file
from towerlake.llm.piece_bpe import SPACE, gather, piece_vocabulary
from towerlake.llm.vocabulary import load_vocabulary
from towerlake.session import run_folder

KNOWN_IDS = 2_000_000
"""Token ids in known windows after which a process forgets them and starts anew."""
WINDOWS = re.compile(r" ++[^ ]++(?:(?<=\s) ++[^ ]++)*+(?: ++\Z)?| +")
"""Blanks and what follows them; other white space takes the next blanks in as well."""
BROADCAST_PAIRS = 1_000_000
"""Most id pairs that are sent to every executor; more are joined by a shuffle."""

ALIGNED = ("doc_id long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, "
           "a array<int>, b array<int>, times array<int>")
_INTS = pa.list_(pa.int32())
_SCHEMA = pa.schema([("doc_id", pa.int64()), ("n_a", pa.int64()), ("n_b", pa.int64()),
                     ("n_groups", pa.int64()), ("n_links", pa.int64()),
                     ("groups_sha256", pa.string()), ("a", _INTS), ("b", _INTS), ("times", _INTS)])


class _Side:
    """Bytes of one tokenizer's tokens, and their lengths."""

    def __init__(self, tokens: dict[int, bytes]) -> None:
        size = max(tokens) + 1
        self.tokens = [tokens.get(i, b"") for i in range(size)]
        self.sizes = np.array([len(t) for t in self.tokens], dtype=np.int64)

    def spells(self, ids: np.ndarray, text: bytes) -> bool:
        return b"".join(map(self.tokens.__getitem__, ids.tolist())) == text


class WindowAligner:
    """Aligns batches of texts, keeping the windows seen before."""

    def __init__(self, byte_file: str, piece_file: str) -> None:
        self._bytes, self._pieces = load_vocabulary(byte_file), piece_vocabulary(piece_file)
        self._a = _Side(self._bytes.token_bytes)
        self._b = _Side(dict(enumerate(self._pieces.token_bytes)))
        self._windows = re.compile(".+", re.DOTALL) if self._pieces.crossing else WINDOWS
        self._second_names = 2 * len(self._a.tokens)
        self._names = [f"{sign}{i}" for side, opening in ((self._a, ";"), (self._b, "|"))
                       for i in range(len(side.tokens)) for sign in (",", opening)]
        self._forget()

    def _forget(self) -> None:
        self._number: dict[str, int] = {}
        self._groups: list[str] = []
        self._ids = 0
        self._counts = np.empty((0, 5), dtype=np.int64)
        self._links = np.empty(0, dtype=np.int64)

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """The numbers of each text's windows, good until the next call.

        There are none where the two token sequences do not spell the text alike, as
        for one that holds the piece vocabulary's space sign itself.
        """
        if self._ids > KNOWN_IDS:
            self._forget()
        split = [self._windows.findall(f" {text}") if text else [] for text in texts]
        if new := list(set(chain.from_iterable(split)) - self._number.keys()):
            self._learn(new)
        found = []
        for windows in split:
            numbers = np.fromiter(map(self._number.__getitem__, windows), np.int64, len(windows))
            found.append(numbers[:0] if (numbers < 0).any() else numbers)
        return found

    def _learn(self, windows: list[str]) -> None:
        """Encode and align new windows; those not spelled alike get the number -1."""
        self._number.update(dict.fromkeys(windows, -1))
        windows = [w for w in windows if SPACE not in w]
        # White space at the end would join the blanks of the next window.
        blank_end = [w for w in windows if w[-1].isspace()]
        windows = [w for w in windows if not w[-1].isspace()]
        a = [self._bytes.encode(text) for text in ("".join(windows), *blank_end)]
        windows += blank_end
        if not windows:
            return
        words = [self._pieces.words.findall(w.replace(" ", SPACE)) for w in windows]
        b, word_sizes = self._pieces.merge_words(list(chain.from_iterable(words)))
        sides, data = [np.concatenate(a), b], [w.encode() for w in windows]
        ends = np.cumsum([len(d) for d in data])
        last_a = np.searchsorted(np.cumsum(self._a.sizes[sides[0]]), ends) + 1
        last_b = np.cumsum(word_sizes)[np.cumsum([len(w) for w in words]) - 1]
        sizes = np.diff(np.column_stack([last_a, last_b]), axis=0, prepend=0)
        alike = np.array([self._a.spells(sides[0][i - n:i], d) and self._b.spells(b[j - m:j], d)
                          for i, j, (n, m), d in zip(last_a, last_b, sizes, data)]
                         if not self._spelled(sides, last_b, ends, data) else [True] * len(data))
        self._ids += int(sizes.sum())
        if alike.any():
            first = len(self._groups)
            self._align_windows([ids[np.repeat(alike, n)] for ids, n in zip(sides, sizes.T)],
                                sizes[alike])
            self._number.update(zip(compress(windows, alike), range(first, len(self._groups))))

    def _spelled(self, sides: list[np.ndarray], last_b: np.ndarray, ends: np.ndarray,
                 data: list[bytes]) -> bool:
        """Whether both sides spell every window, asked of all windows at once."""
        text = b"".join(data)
        return (self._a.spells(sides[0], text) and self._b.spells(sides[1], text)
                and np.array_equal(np.cumsum(self._b.sizes[sides[1]])[last_b - 1], ends))

    def _align_windows(self, sides: list[np.ndarray], sizes: np.ndarray) -> None:
        """Align new windows, which lie one behind the other like a single text."""
        ends = [np.cumsum(side.sizes[ids]) for side, ids in zip((self._a, self._b), sides)]
        borders = ends[0][np.cumsum(sizes[:, 0]) - 1]
        # Between two neighbouring ends lies one token of each side: they overlap just there.
        cuts = np.sort(np.concatenate(ends), kind="stable")
        cuts = cuts[np.append(cuts[:-1] != cuts[1:], True)]
        pairs = [ids[np.searchsorted(end, cuts)].astype(np.int64) for ids, end in zip(sides, ends)]
        shared, in_a, in_b = np.intersect1d(*ends, assume_unique=True, return_indices=True)
        links, parts = (np.searchsorted(ends_of, borders) + 1 for ends_of in (cuts, shared))
        counts = np.diff(np.column_stack([parts, links]), axis=0, prepend=0)
        first = len(self._links) + links - counts[:, 1]
        names, start = self._written(sides, in_a + 1, in_b + 1), 0
        for end in np.cumsum(sizes.sum(axis=1)).tolist():
            self._groups.append("".join(names[start:end]))
            start = end
        self._counts = np.concatenate([self._counts, np.column_stack([counts, first, sizes])])
        self._links = np.append(self._links, (pairs[0] << 32) + pairs[1])

    def _written(self, sides: list[np.ndarray], a_ends: np.ndarray, b_ends: np.ndarray
                 ) -> list[str]:
        """The ids of all groups as text, each behind the sign that parts it from the last."""
        order = np.empty(sum(map(len, sides)), dtype=np.int64)
        before = np.append(0, b_ends[:-1]), a_ends
        shift = 0
        for ids, group_ends, others in zip(sides, (a_ends, b_ends), before):
            sizes = np.diff(group_ends, prepend=0)
            opens = np.zeros(len(ids), dtype=np.int64)
            opens[group_ends - sizes] = 1
            order[np.arange(len(ids)) + np.repeat(others, sizes)] = 2 * ids + opens + shift
            shift = self._second_names
        return list(map(self._names.__getitem__, order.tolist()))

    def align(self, encoded: list[np.ndarray]) -> Iterator[tuple]:
        """For each text: groups, links, their digest, the distinct id pairs with counts,
        and the number of tokens of each side."""
        for own in encoded:
            if not len(own):
                yield 0, 0, "", [], [], [], 0, 0
                continue
            groups, links, first, n_a, n_b = self._counts[own].T
            pairs, times = np.unique(self._links[gather(first, links)], return_counts=True)
            text = "".join(map(self._groups.__getitem__, own.tolist()))
            yield (int(groups.sum()), int(links.sum()), hashlib.sha256(text[1:].encode()).hexdigest(),
                   pairs >> 32, pairs & 0xFFFFFFFF, times, int(n_a.sum()), int(n_b.sum()))


@lru_cache(maxsize=2)
def _aligner(byte_file: str, piece_file: str) -> WindowAligner:
    return WindowAligner(byte_file, piece_file)


def aligned_texts(documents: DataFrame, byte_file: str, piece_file: str) -> DataFrame:
    """Per document the sizes of its alignment, and its linked id pairs with their counts."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = _aligner(byte_file, piece_file)
        for batch in small_batches(batches):
            encoded = aligner.encode(batch["text"].to_pylist())
            *columns, n_a, n_b = list(zip(*aligner.align(encoded))) if encoded else [[]] * 8
            yield pa.record_batch([batch["doc_id"], *map(pa.array, (n_a, n_b, *columns),
                                                         _SCHEMA.types[1:])], schema=_SCHEMA)

    return texts(documents).mapInArrow(run, ALIGNED)


def pair_counts(links: DataFrame) -> DataFrame:
    """``a``, ``b``, ``documents`` that hold the pair, and whether it is the best of its ``a``."""
    counts = links.groupBy("a", "b").agg(F.count("*").alias("documents")).checkpoint()
    best = counts.groupBy("a").agg(F.max("documents").alias("most"))
    return counts.join(best, "a").select("a", "b", "documents",
                                         (F.col("documents") == F.col("most")).alias("best"))


def align(documents: DataFrame, byte_file: str, piece_file: str) -> DataFrame:
    """One row per document: how a byte-level and a piece tokenizer align on its text.

    ``n_a``, ``n_b`` tokens; ``n_groups`` between shared ends; ``n_links`` between
    tokens that overlap; ``n_best`` links to the partner that the most documents
    link with the byte-level token; ``count_sum`` of those documents over all links;
    ``groups_sha256`` of the groups' ids.  A text that is null, empty or not spelled
    alike by both has no tokens: all numbers are 0 and the digest is empty.  Repeated
    rows count as documents of their own; other columns are ignored.

    The alignments are stored once and read for counting and for scoring.
    """
    spark = documents.sparkSession
    folder = run_folder(spark, "alignment")
    (aligned_texts(documents, byte_file, piece_file)
     .withColumn("row", F.monotonically_increasing_id()).write.parquet(folder))
    stored = spark.read.parquet(folder)
    links = stored.selectExpr("row", "inline(arrays_zip(a, b, times))")
    counts = pair_counts(links).checkpoint()
    if counts.count() <= BROADCAST_PAIRS:
        counts = F.broadcast(counts)
    sums = links.join(counts, ["a", "b"]).groupBy("row").agg(
        F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("n_best"),
        F.sum(F.col("times") * F.col("documents")).alias("count_sum"))
    return (stored.drop("a", "b", "times").join(sums, "row", "left")
            .select("doc_id", "n_a", "n_b", "n_groups", "n_links",
                    F.coalesce("n_best", F.lit(0)).cast("long").alias("n_best"),
                    F.coalesce("count_sum", F.lit(0)).cast("long").alias("count_sum"),
                    "groups_sha256"))


def document_alignments(spark: SparkSession, tables: str) -> DataFrame:
    """Alignment of the byte-level and the piece vocabulary on every document."""
    return align(read_table(spark, tables, "documents"), tokenizer_file("byte_bpe_50k.json"),
                 tokenizer_file("piece_bpe_32k.model"))
