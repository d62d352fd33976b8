"""From raw documents to packed training sequences, in five stages.

Each stage reads what the one before it kept.  A stage is a function of the
session, the documents and the folder of tables (for labels), and returns the
documents it keeps with all their columns; the last returns packed pieces.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from towerlake.llm import packing, quality, repeated_passages, similar_groups, toxicity
from towerlake.llm.corpus import read_table, tokenizer_file
from towerlake.session import run_folder, shared_dir


def _only(docs: DataFrame, kept: DataFrame) -> DataFrame:
    """Rows of the kept ids, with their columns in the same order."""
    return docs.join(kept.select("doc_id"), "doc_id", "left_semi").select(docs.columns)


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules; rows without an id are dropped.

    The verdicts are stored before they are filtered: the optimizer would move
    the filter below the counts and so repeat them.
    """
    shared_dir(spark)
    verdicts = quality.judge(docs, read_table(spark, sf_dir, "labels"))
    return _only(docs, verdicts.select("doc_id", "kept").checkpoint().where("kept"))


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that are not predicted to be toxic."""
    scores = toxicity.score(docs, read_table(spark, sf_dir, "labels"))
    return _only(docs, scores.where("predicted = 0"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The first document of each group of similar ones (five words, 80 percent)."""
    groups = similar_groups.similar_groups(docs, size=5, percent=80)
    return _only(docs, groups.where("doc_id = component_id"))


def cut_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, without passages that stand earlier; untouched texts stay as they are."""
    left = repeated_passages.remove_repeats(docs).where("n_removed > 0").select("doc_id", "kept")
    cut = docs.join(left, "doc_id", "left")
    return (cut.withColumn("n_chars", F.when(F.col("kept").isNull(), F.col("n_chars"))
                           .otherwise(F.char_length("kept")))
            .withColumn("text", F.coalesce("kept", "text")).select(docs.columns))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The tokens of all documents in sequences of at most 1024."""
    return packing.pack(docs, tokenizer_file("byte_bpe_50k.json"))


STAGES = [
    ("quality rules", drop_low_quality),
    ("toxicity", drop_toxic),
    ("n-gram Jaccard join", drop_near_copies),
    ("substring dedup", cut_repeats),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages; each result is stored in the shared folder and read again."""
    docs, folder = read_table(spark, sf_dir, "documents"), run_folder(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES, 1):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
