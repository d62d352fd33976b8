"""Reading the corpus tables and walking through Arrow batches."""

from __future__ import annotations

import os
import tempfile
import zipfile
from collections.abc import Iterable, Iterator
from pathlib import Path

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

_SHARED: dict[str, tempfile.TemporaryDirectory] = {}
"""The archive sent to each application's executors, kept until this process ends."""


def share_package(spark: SparkSession) -> None:
    """Send this package to the executors, as ``--py-files`` does, once."""
    context = spark.sparkContext
    if context.applicationId in _SHARED:
        return
    package = Path(__file__).resolve().parents[1]
    folder = _SHARED[context.applicationId] = tempfile.TemporaryDirectory()
    archive = os.path.join(folder.name, f"{package.name}.zip")
    with zipfile.ZipFile(archive, "w") as out:
        for file in sorted(package.rglob("*.py")):
            out.write(file, file.relative_to(package.parent))
    context.addPyFile(archive)


def read_table(spark: SparkSession, tables: str, name: str) -> DataFrame:
    share_package(spark)
    return spark.read.parquet(f"{tables.rstrip('/')}/{name}.parquet")


def texts(documents: DataFrame) -> DataFrame:
    """Only ``doc_id`` and ``text``, with a null text read as an empty one."""
    return documents.select(F.col("doc_id").cast("long").alias("doc_id"),
                            F.coalesce(F.col("text"), F.lit("")).alias("text"))


def small_batches(batches: Iterable[pa.RecordBatch], rows: int = 256
                  ) -> Iterator[pa.RecordBatch]:
    """Views of a few rows each, so that only those become Python objects."""
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file; the folder defaults to ``TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def id_ranges(documents: DataFrame, key: str, rows_per_range: int) -> list[int]:
    """Upper bounds (exclusive) that cut ``key`` into ranges of similar size.

    Reads the key column alone.  The bounds are a few numbers per million
    rows and may be used as literals.
    """
    count = documents.count()
    parts = max(1, round(count / rows_per_range))
    if parts == 1:
        return []
    steps = [i / parts for i in range(1, parts)]
    found = documents.agg(F.percentile_approx(key, steps, max(10_000, 20 * parts)).alias("q")
                          ).first()["q"]
    return sorted(set(found or []))


def range_of(key: str, bounds: list[int]) -> Column:
    """Number of the range of ``id_ranges`` that holds ``key``, by binary search."""
    def pick(low: int, high: int) -> Column:
        if low == high:
            return F.lit(low)
        middle = (low + high) // 2
        return (F.when(F.col(key) < bounds[middle], pick(low, middle))
                .otherwise(pick(middle + 1, high)))
    return pick(0, len(bounds))
