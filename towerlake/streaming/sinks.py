"""``foreachBatch`` sinks that keep a stored table equal to a streaming
aggregation's current result.

An update-mode aggregation emits, per micro-batch, the new values of the
groups that changed.  ``replace_rows`` writes them into a Parquet table
partitioned by ``partition_cols``: the stored rows of the touched partitions
lose the emitted keys, gain the emitted rows, and only those partitions are
rewritten (dynamic partition overwrite, after a checkpoint so the write never
reads what it replaces).  Replaying a micro-batch after a failure rewrites
the same rows, so the table never counts a batch twice.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from towerlake.session import shared_dir


def replace_rows(path: str, key_cols: list[str], partition_cols: list[str],
                 prepare: Callable[[DataFrame], DataFrame] | None = None):
    """Build a ``foreachBatch`` function replacing keyed rows of ``path``.

    ``prepare`` maps each emitted batch to the stored columns (it must keep
    the key and partition columns); rows it marks ``_drop = true`` delete
    their key instead of replacing it.
    """

    def write(batch: DataFrame, epoch_id: int) -> None:
        spark = batch.sparkSession
        shared_dir(spark)
        rows = prepare(batch) if prepare else batch
        if "_drop" not in rows.columns:
            rows = rows.withColumn("_drop", F.lit(False))
        rows = rows.checkpoint()
        touched = rows.select(*partition_cols).distinct()
        try:
            stored = (spark.read.schema(rows.drop("_drop").schema).parquet(path)
                      .join(touched, partition_cols, "left_semi")
                      .join(rows.select(*key_cols), key_cols, "left_anti"))
            merged = stored.unionByName(rows.where(~F.col("_drop")).drop("_drop"))
        except Exception as err:
            if "PATH_NOT_FOUND" not in str(err) and "does not exist" not in str(err):
                raise
            merged = rows.where(~F.col("_drop")).drop("_drop")
        merged = merged.checkpoint()
        (merged.repartition(*partition_cols).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy(*partition_cols).parquet(path))

    return write


def append_epochs(path: str, prepare: Callable[[DataFrame], DataFrame] | None = None):
    """Build a ``foreachBatch`` function writing each micro-batch to its own
    ``batch_id=<epoch>`` folder (overwritten on replay, so never doubled).

    Writes cost the batch, not the table; readers combine the epochs.
    """

    def write(batch: DataFrame, epoch_id: int) -> None:
        rows = prepare(batch) if prepare else batch
        rows.write.mode("overwrite").parquet(f"{path}/batch_id={epoch_id}")

    return write
