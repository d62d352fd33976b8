"""Token ids in compressed files that give quick access to short documents.

A zstandard dictionary is trained once on the id arrays of a bounded sample.
Each document is then compressed by itself with it.  Files are sequences of
blocks in ascending ``doc_id`` order.  A block holds up to ``BLOCK`` documents::

    4 bytes   magic "TOK1"
    8 bytes   first 8 bytes of the SHA-256 of the dictionary
    u32 u32   number of documents; number of the block's id range
    u64       ids in this range before the block
    i64 [n]   document ids
    u32 [n]   ids in each document
    u32 [n]   end of each compressed document, from the start of the data
    data      the compressed documents; a line feed closes the block

so one document can be read without decompressing any other.  ``dictionary``
beside the files keeps the dictionary.
"""

from __future__ import annotations

import hashlib
import struct
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from towerlake.llm.corpus import (id_ranges, range_of, read_table, small_batches, texts,
                                  tokenizer_file)
from towerlake.llm.vocabulary import encode_words
from towerlake.session import run_folder

MAGIC = b"TOK1"
HEAD = struct.Struct("<4s8sIIQ")
BLOCK = 512
DOCUMENTS_PER_FILE = 8192
SAMPLE_DOCUMENTS, SAMPLE_IDS = 2000, 4096
"""The dictionary learns from so many documents, and so many ids of each, at most."""
DICTIONARY_BYTES = 64 * 1024
END_ID = 2


def _stored(ids: np.ndarray) -> bytes:
    return ids.astype("<u4").tobytes()


def _encoded(vocabulary_file: str, text: str, end_id: int) -> np.ndarray:
    return np.append(encode_words(vocabulary_file, text), np.uint32(end_id))


def train_dictionary(documents: DataFrame, vocabulary_file: str, end_id: int = END_ID) -> bytes:
    """A dictionary for serialized id arrays, from a sample chosen by a hash of the id."""
    sample = (documents.select("doc_id").where("doc_id is not null")
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(SAMPLE_DOCUMENTS))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            yield pa.record_batch([pa.array(
                [_stored(_encoded(vocabulary_file, t, end_id)[:SAMPLE_IDS])
                 for t in batch["text"].to_pylist()], pa.binary())], names=["ids"])

    rows = texts(documents).join(F.broadcast(sample), "doc_id").select("text")
    samples = sorted(bytes(r["ids"]) for r in rows.mapInArrow(run, "ids binary").collect())
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples).as_bytes()
    except zstandard.ZstdError:  # too little to learn from: the samples are the dictionary
        return b"".join(samples)[-DICTIONARY_BYTES:]


def _block(name: bytes, group: int, before: int, rows: list[tuple[int, int, bytes]]) -> bytes:
    ids, counts, frames = zip(*rows)
    ends = np.cumsum([len(f) for f in frames])
    return b"".join([HEAD.pack(MAGIC, name, len(rows), group, before),
                     np.array(ids, "<i8").tobytes(), np.array(counts, "<u4").tobytes(),
                     ends.astype("<u4").tobytes(), *frames])


def write_token_files(documents: DataFrame, vocabulary_file: str, folder: str,
                      end_id: int = END_ID) -> None:
    """Encode all documents and write their ids under ``folder``.

    Null texts count as empty and hold the end id alone.  Rows without a
    ``doc_id`` are left out; repeated rows are stored each; other columns are
    ignored.
    """
    documents = documents.where("doc_id is not null")
    spark = documents.sparkSession
    dictionary = train_dictionary(documents, vocabulary_file, end_id)
    name = hashlib.sha256(dictionary).digest()[:8]
    spark.createDataFrame([(bytearray(dictionary),)], "dictionary binary").coalesce(1) \
        .write.parquet(f"{folder}/dictionary")

    def compress(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer = zstandard.ZstdCompressor(
            level=1, dict_data=zstandard.ZstdCompressionDict(dictionary))
        for batch in small_batches(batches):
            found = [_encoded(vocabulary_file, t, end_id) for t in batch["text"].to_pylist()]
            yield pa.record_batch(
                [batch["doc_id"], batch["part"], pa.array(map(len, found), pa.int64()),
                 pa.array([packer.compress(_stored(ids)) for ids in found], pa.binary())],
                names=["doc_id", "part", "count", "frame"])

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group, before, rows = None, 0, []

        def closed() -> pa.RecordBatch:
            return pa.record_batch([pa.array([_block(name, group, before, rows)], pa.binary())],
                                   names=["block"])

        for batch in batches:
            for doc_id, part, count, frame in zip(*(batch[c].to_pylist() for c in (
                    "doc_id", "part", "count", "frame"))):
                if rows and (part != group or len(rows) == BLOCK):
                    yield closed()
                    before += sum(r[1] for r in rows)
                    rows = []
                if part != group:
                    group, before = part, 0
                rows.append((doc_id, count, frame))
        if rows:
            yield closed()

    bounds = id_ranges(documents, "doc_id", DOCUMENTS_PER_FILE)
    (texts(documents).withColumn("part", range_of("doc_id", bounds))
     .mapInArrow(compress, "doc_id long, part int, count long, frame binary")
     .repartition(len(bounds) + 1, "part").sortWithinPartitions("part", "doc_id")
     .mapInArrow(blocks, "block binary")
     .select(F.col("block").cast("string").alias("value"))
     .write.option("lineSep", "\n").text(f"{folder}/ids"))


def read_blocks(content: bytes) -> Iterator[tuple[bytes, int, int, list[tuple[int, int, bytes]]]]:
    """The blocks of one file: dictionary name, range, ids before, and documents."""
    at = 0
    while at < len(content):
        magic, name, count, group, before = HEAD.unpack_from(content, at)
        if magic != MAGIC:
            raise ValueError("not a token file, or a damaged one")
        at += HEAD.size
        ids = np.frombuffer(content, "<i8", count, at)
        counts = np.frombuffer(content, "<u4", count, at + 8 * count)
        ends = np.frombuffer(content, "<u4", count, at + 12 * count).tolist()
        at += 16 * count
        yield name, group, before, [
            (i, n, content[at + a:at + b])
            for i, n, a, b in zip(ids.tolist(), counts.tolist(), [0, *ends], ends)]
        at += ends[-1] + 1


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """``doc_id``, ``start`` (ids of all documents before it), ``n_tokens``, ``ids``."""
    dictionary = bytes(spark.read.parquet(f"{folder}/dictionary").first()["dictionary"])
    name = hashlib.sha256(dictionary).digest()[:8]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        opener = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(dictionary))
        for batch in small_batches(batches, 1):
            for written_with, group, before, rows in read_blocks(batch["content"][0].as_py()):
                if written_with != name:
                    raise ValueError("the file was written with another dictionary")
                counts = [n for _, n, _ in rows]
                yield pa.record_batch(
                    [pa.array([i for i, _, _ in rows], pa.int64()),
                     pa.array([group] * len(rows), pa.int32()),
                     pa.array(before + np.cumsum([0, *counts[:-1]]), pa.int64()),
                     pa.array(counts, pa.int64()),
                     pa.array([opener.decompress(f) for _, _, f in rows], pa.binary())],
                    names=["doc_id", "part", "inner", "n_tokens", "ids"])

    documents = (spark.read.format("binaryFile").load(f"{folder}/ids").select("content")
                 .mapInArrow(run, "doc_id long, part int, inner long, n_tokens long, ids binary"))
    # One row per file: the only rows that meet in one task.
    totals = documents.groupBy("part").agg(F.sum("n_tokens").alias("total"))
    order = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    before = totals.select("part", F.coalesce(F.sum("total").over(order), F.lit(0)).alias("base"))
    return documents.join(F.broadcast(before), "part").select(
        "doc_id", (F.col("base") + F.col("inner")).alias("start"), "n_tokens", "ids")


def stored_tokens(spark: SparkSession, tables: str) -> DataFrame:
    """Write the ids of all documents to files, and describe what the files hold."""
    folder = run_folder(spark, "token-files")
    write_token_files(read_table(spark, tables, "documents"),
                      tokenizer_file("word_bpe_49k.json"), folder)
    return read_token_files(spark, folder).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
