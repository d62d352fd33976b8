"""Packing of tokenized documents into training sequences of several lengths.

Documents are cut only where they must be.  What is longer than the longest
context fills whole sequences; each rest is routed to the tier of the shortest
context that holds it.  Tiers are packed from the longest down: a sequence
starts with the longest piece of its tier, and shorter tiers fill its gap, best
fit first.  A gap that nothing fits is closed by cutting one more document.

Each partition packs its own rows as they stream past, so nothing is shuffled
and memory is bounded by ``POOL`` waiting rests.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from towerlake.llm.corpus import read_table, small_batches, texts, tokenizer_file
from towerlake.llm.streaming_bpe import encode_text

CONTEXTS = (1024, 512, 256, 128)
"""Context lengths of the tiers, powers of two, longest first."""
END_ID = 0
"""Id that closes every document."""
SLIVER = 16
"""A gap shorter than this is padded instead of cutting a document for it."""
POOL = 4096
"""Rests of documents that wait for a sequence at a time."""
STEP = 8
"""Sequences of one length that make up a step group."""

SCHEMA = ("doc_id long, start long, length long, ids_crc32 long, doc_tokens long, "
          "sequence_id long, offset long, context int, step_group long")

Piece = tuple[int, int]
"""A waiting rest: number of its document in the pool, and where it starts."""


class Packer:
    """Packs the documents of one partition; ``rows`` collects finished pieces."""

    def __init__(self, first_id: int, contexts: tuple[int, ...] = CONTEXTS,
                 sliver: int = SLIVER) -> None:
        self.contexts, self.sliver = contexts, sliver
        self.next_id = first_id
        self.next_step = first_id
        self.docs: list[tuple[int, np.ndarray]] = []
        self.waiting: list[list[Piece]] = [[] for _ in range(contexts[0] + 1)]
        self.lengths = 0  # bit n is set while a rest of n tokens waits
        self.count = 0
        self.closed: list[tuple[int, list[tuple[int, int, int]]]] = []

    def add(self, doc_id: int, ids: np.ndarray) -> None:
        self.docs.append((doc_id, ids))
        number, longest = len(self.docs) - 1, self.contexts[0]
        whole = len(ids) // longest * longest
        for start in range(0, whole, longest):
            self.closed.append((longest, [(number, start, longest)]))
        if whole < len(ids):
            self._wait(number, whole)

    def _wait(self, number: int, start: int) -> None:
        length = len(self.docs[number][1]) - start
        self.waiting[length].append((number, start))
        self.lengths |= 1 << length
        self.count += 1

    def _take(self, most: int) -> tuple[int, int, int] | None:
        """The longest waiting rest of at most ``most`` tokens."""
        length = (self.lengths & ((1 << most + 1) - 1)).bit_length() - 1
        if length < 1:
            return None
        number, start = self.waiting[length].pop()
        if not self.waiting[length]:
            self.lengths &= ~(1 << length)
        self.count -= 1
        return number, start, length

    def _fill(self, context: int) -> None:
        """Close one sequence of ``context`` tokens from the waiting rests."""
        pieces, gap = [], context
        while gap and (piece := self._take(gap)):
            pieces.append(piece)
            gap -= piece[2]
        if gap >= (self.sliver if context == self.contexts[0] else 1) and self.count:
            number, start, length = self._take(self.contexts[0])
            pieces.append((number, start, gap))
            self._wait(number, start + gap)
            gap = 0
        if gap and (context != self.contexts[0] or gap >= self.sliver):
            self._halve(pieces)
        else:
            self.closed.append((context, pieces))

    def _halve(self, pieces: list[tuple[int, int, int]]) -> None:
        """Lay the last pieces into sequences whose lengths are powers of two."""
        total = sum(length for _, _, length in pieces)
        while total:
            size = 1 << total.bit_length() - 1
            total -= size
            row, room = [], size
            while room:
                number, start, length = pieces.pop(0)
                row.append((number, start, min(length, room)))
                if length > room:
                    pieces.insert(0, (number, start + room, length - room))
                room -= row[-1][2]
            self.closed.append((size, row))

    def flush(self) -> Iterator[tuple]:
        """Pack all that waits, and yield a row for each piece."""
        for context, shorter in zip(self.contexts, (*self.contexts[1:], 0)):
            while self.lengths >> shorter + 1:
                self._fill(context)
        yield from self._rows()
        self.docs.clear()

    def _rows(self) -> Iterator[tuple]:
        """Deal sequences to step groups so that groups of a length cost alike.

        Attention costs the sum of squared piece lengths.  Sorted by it,
        sequences go to the groups forwards, then backwards, and so on.
        """
        by_context: dict[int, list] = {}
        for context, pieces in self.closed:
            by_context.setdefault(context, []).append(pieces)
        self.closed = []
        for context, sequences in sorted(by_context.items(), reverse=True):
            sequences.sort(key=lambda pieces: -sum(n * n for _, _, n in pieces))
            groups = -(-len(sequences) // STEP)
            for i, pieces in enumerate(sequences):
                turn, place = divmod(i, groups)
                group = self.next_step + (groups - 1 - place if turn % 2 else place)
                offset = 0
                for number, start, length in pieces:
                    doc_id, ids = self.docs[number]
                    yield (doc_id, start, length,
                           zlib.crc32(ids[start:start + length].astype("<u4").tobytes()),
                           len(ids), self.next_id, offset, context, group)
                    offset += length
                self.next_id += 1
            self.next_step += groups


def pack(documents: DataFrame, vocabulary_file: str, pool: int = POOL) -> DataFrame:
    """Pack the tokens of all documents into sequences; one row for each piece.

    ``start`` and ``length`` place the piece in its document of ``doc_tokens``
    ids, the closing id included; ``offset`` places it in its sequence, whose
    padded length is ``context``.  ``step_group`` names sequences of one length
    to train on together.  A null or empty text is just its closing id;
    repeated rows are packed each by itself; other columns are ignored.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer = Packer(TaskContext.get().partitionId() << 36)

        def flushed() -> Iterator[pa.RecordBatch]:
            rows = list(packer.flush())
            if rows:
                yield pa.record_batch([pa.array(c) for c in zip(*rows)], schema=arrow)

        for batch in small_batches(batches):
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"].to_pylist()):
                packer.add(doc_id, np.append(encode_text(vocabulary_file, text),
                                             np.uint32(END_ID)))
            if packer.count >= pool:
                yield from flushed()
        yield from flushed()

    arrow = pa.schema([(name, pa.int32() if kind == "int" else pa.int64())
                       for name, kind in (field.split() for field in SCHEMA.split(", "))])
    return texts(documents).mapInArrow(run, SCHEMA)


def packed_documents(spark: SparkSession, tables: str) -> DataFrame:
    """All documents, packed into sequences of at most 1024 tokens."""
    return pack(read_table(spark, tables, "documents"), tokenizer_file("byte_bpe_50k.json"))
