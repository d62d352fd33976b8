"""Message dumps of the call and change-capture topics.

A dump has one row per message read from a topic: ``topic``, ``partition_id``,
``msg_offset``, ``msg_key``, ``payload`` (UTF-8 JSON text) and ``broker_ts``.
``(topic, partition_id, msg_offset)`` names one message.  A dump may hold the
same message twice (equal in every column); a redelivery of the same content
at another offset is a different message.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from towerlake.session import use_utc

MESSAGE_KEY = ["topic", "partition_id", "msg_offset"]

FEED_SCHEMA = T.StructType([
    T.StructField("topic", T.StringType()),
    T.StructField("partition_id", T.IntegerType()),
    T.StructField("msg_offset", T.LongType()),
    T.StructField("msg_key", T.StringType()),
    T.StructField("payload", T.StringType()),
    T.StructField("broker_ts", T.TimestampType()),
])

CDR_FEED = "cdr_feed"
CHANGE_FEED = "change_feed"
TOWER_FEED = "tower_feed"
SUBSCRIBER_SNAPSHOT = "subscriber_snapshot"


def table_path(tables: str, name: str) -> str:
    return f"{tables.rstrip('/')}/{name}.parquet"


def stream_path(tables: str, name: str) -> str:
    """Streaming path of one dump table: an exact-name glob in its folder.

    A streaming file source needs a folder or a glob; ``{name.parquet}``
    matches exactly that file (or folder) and nothing else.
    """
    return f"{tables.rstrip('/')}/{{{name}.parquet}}"


def read_table(spark: SparkSession, tables: str, name: str) -> DataFrame:
    """Read one Parquet table ``<tables>/<name>.parquet`` (in a UTC session)."""
    use_utc(spark)
    return spark.read.parquet(table_path(tables, name))


def spread_small_input(df: DataFrame) -> DataFrame:
    """Spread a scan that yields fewer splits than the cluster has cores.

    Decoding JSON is the costly step of every job over the dumps.  A large
    dump scans as many splits and decodes in parallel as it is; a dump
    written as one row group scans as one split, so its rows are first dealt
    round-robin to all cores.  Large inputs never take the extra shuffle.
    """
    spark = df.sparkSession
    cores = spark.sparkContext.defaultParallelism
    try:
        splits = df.rdd.getNumPartitions()
    except Exception:  # sessions without RDD access (Spark Connect)
        return df
    return df.repartition(cores) if splits < cores else df


def read_feed(spark: SparkSession, tables: str, name: str) -> DataFrame:
    """Batch read of a message dump with the fixed feed schema (in a UTC session)."""
    use_utc(spark)
    return spread_small_input(spark.read.schema(FEED_SCHEMA).parquet(table_path(tables, name)))


def spread_for_stream(spark: SparkSession, tables: str, name: str) -> int | None:
    """Cores to deal a dump stream's rows to, or None when its files already
    give every core a split (the batch scan of the same dump decides)."""
    cores = spark.sparkContext.defaultParallelism
    try:
        splits = read_feed_plain(spark, tables, name).rdd.getNumPartitions()
    except Exception:
        return None
    return cores if splits < cores else None


def read_feed_plain(spark: SparkSession, tables: str, name: str) -> DataFrame:
    return spark.read.schema(FEED_SCHEMA).parquet(table_path(tables, name))


def stream_feed(spark: SparkSession, path: str, max_files_per_trigger: int | None = None,
                spread_to: int | None = None) -> DataFrame:
    """Streaming read of a folder (or glob) of message-dump Parquet files.

    This stands in for a Kafka source offline: the columns match what the
    Kafka source gives after renaming (``partition`` to ``partition_id``,
    ``offset`` to ``msg_offset``, ``timestamp`` to ``broker_ts``).
    ``spread_to`` deals each micro-batch round-robin to that many tasks
    before decoding, for sources with fewer splits than cores.
    """
    use_utc(spark)
    reader = spark.readStream.schema(FEED_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    stream = reader.parquet(path)
    return stream.repartition(spread_to) if spread_to else stream


def kafka_feed(spark: SparkSession, bootstrap_servers: str, topics: list[str],
               starting_offsets: str = "earliest") -> DataFrame:
    """Streaming read of live topics in the dump's column layout.

    Needs the Kafka connector on the classpath.  The first start reads from
    ``starting_offsets``; later starts resume from the query checkpoint.
    """
    from pyspark.sql import functions as F

    raw = (spark.readStream.format("kafka")
           .option("kafka.bootstrap.servers", bootstrap_servers)
           .option("subscribe", ",".join(topics))
           .option("startingOffsets", starting_offsets)
           .option("failOnDataLoss", "true")
           .load())
    return raw.select(
        F.col("topic"),
        F.col("partition").alias("partition_id"),
        F.col("offset").alias("msg_offset"),
        F.col("key").cast("string").alias("msg_key"),
        F.col("value").cast("string").alias("payload"),
        F.col("timestamp").alias("broker_ts"),
    )


def distinct_messages(df: DataFrame) -> DataFrame:
    """One row per message: drop repeated dump rows of the same message.

    Repeated rows of a message are equal in every column, so removing
    duplicate rows is the same as keeping one row per message key -- and
    because every column is then a grouping key, row filters applied later
    (a day, a topic, accepted messages only) are pushed below the shuffle,
    and the de-duplication runs as a hash aggregation.  The shuffle is keyed
    on the whole row, which includes the message identity, so it spreads
    evenly however skewed the contents are.  Select the needed columns
    first: only they travel through the shuffle.
    """
    return df.distinct()
