"""Quality rules and a language-model verdict on documents, in DataFrame functions.

Plain counts catch documents that are too short or repeat themselves.  For the
rest, every word and pair of words is counted, hashed, in all documents marked as
good and in the whole corpus; a text passes if, per n-gram, good documents hold it
about as often as their share of the corpus lets expect.  Text that good documents
never hold (table debris, symbol noise) makes the ratio fall.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from towerlake.functions import parsed_once
from towerlake.llm.corpus import read_table, texts
from towerlake.session import shared_dir

STEPS = 8
"""Weights are whole multiples of one nat divided by this, from -127 to 127."""
CHARACTERS_PER_COUNTER = 128
COUNTER_BITS = 19, 26
"""Fewest and most counters, as powers of two.  The most take 64 MB; beyond, more n-grams share each."""
BLOCK_BITS = 12
"""Weights stand in blocks of 2 to this power."""
THRESHOLD = -0.2
"""Least mean log-likelihood ratio per n-gram (in nats) of a document that is kept."""
BROADCAST_IDS = 2_000_000
"""Most trusted ids that are sent to every executor; with more, the texts are shuffled to them."""
MIN_WORDS = 10
WINDOW = 5
MAX_REPEATED_PERCENT = 20

SEPARATORS = r"[\x20\x09-\x0D]+"


def _total(array: Column) -> Column:
    return F.aggregate(array, F.lit(0).cast("long"), lambda a, x: a + x)


def _from(array: str, position: int) -> Column:
    """The array without what stands before ``position``, counted from 1."""
    return F.slice(array, position, 1 << 30)


def _with_next(array: str, steps: int, combine: Callable[[Column, Column], Column]) -> Column:
    """Combine each element with the one ``steps`` later, null at the end.

    Unlike a look-up by index, this stays linear when the optimizer repeats the
    array's own expression.
    """
    return F.zip_with(array, _from(array, steps + 1), lambda a, b: combine(a, b))


def _hashed(documents: DataFrame) -> DataFrame:
    """Add ``words``, the hash of each (``hashes``) and of each with the next (``twos``).

    The last of ``twos`` has no next word and stands for none.
    """
    return (documents.withColumn("words", F.array_remove(F.split("text", SEPARATORS), ""))
            .withColumn("hashes", F.transform("words", lambda w: F.xxhash64(w)))
            .withColumn("twos", _with_next("hashes", 1, F.xxhash64)))


def _grams() -> Column:
    """Hashes of all words and pairs of neighbours."""
    pairs = F.greatest(F.size("hashes") - 1, F.lit(0))
    return F.concat("hashes", F.slice("twos", F.lit(1), pairs))


def base_counts(rows: DataFrame) -> DataFrame:
    """``doc_id``, the counts of the base rules, ``base_failed`` and ``grams``.

    Words that lie in a repeated window are found inside each row: windows are
    hashed, and only where some are equal are they sorted with their positions.
    """
    lines = F.filter(F.split("text", "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    found = (_hashed(rows).withColumn("lines", lines)
             .withColumn("n_words", F.size("words").cast("long")))
    window = F.slice(F.zip_with("fours", _from("hashes", WINDOW), lambda a, b: F.xxhash64(a, b)),
                     1, F.greatest(F.col("n_words") - WINDOW + 1, F.lit(0)).cast("int"))
    placed = F.when(F.size(F.array_distinct("windows")) < F.size("windows"), F.sort_array(
        F.transform("windows", lambda h, i: F.struct(h.alias("hash"), i.alias("at")))))
    equal = _with_next("placed", 1, lambda p, q: F.when(
        p["hash"] == q["hash"], F.array(p["at"], q["at"])))
    repeated = F.sort_array(F.array_distinct(F.flatten(F.array_compact(equal))))
    covered = _total(_with_next("repeated", 1, lambda p, q: F.least(
        F.coalesce(q - p, F.lit(WINDOW)), F.lit(WINDOW)).cast("long")))
    return (found.withColumn("fours", _with_next("twos", 2, F.xxhash64))
            .withColumn("windows", window)
            .withColumn("placed", placed)
            .withColumn("repeated", repeated)
            .select("doc_id", "n_words",
                    F.char_length(F.array_join("words", "")).cast("long").alias("word_chars"),
                    F.regexp_count("text", F.lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols"),
                    (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long")
                    .alias("n_dup_lines"),
                    F.coalesce(covered, F.lit(0).cast("long")).alias("n_repeat_words"),
                    _grams().alias("grams"))
            .withColumn("base_failed", (F.col("n_words") < MIN_WORDS) | (
                100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))))


def trusted_ids(labels: DataFrame) -> DataFrame:
    """Ids of all documents labelled good."""
    return (labels.where("quality = 1 and doc_id is not null")
            .select(F.col("doc_id").cast("long").alias("doc_id")).distinct())


def counter_count(characters: int) -> int:
    """How many counters the n-grams of a corpus share: a power of two that grows with it."""
    wanted = (characters // CHARACTERS_PER_COUNTER).bit_length() - 1
    return 1 << min(max(wanted, COUNTER_BITS[0]), COUNTER_BITS[1])


def gram_counts(documents: DataFrame, trusted: DataFrame, counters: int) -> DataFrame:
    """``counter``, ``good``, ``total``: n-grams in trusted and in all documents.

    Every word and every pair of neighbours counts.  There are as many tasks as
    cores, and each adds up its whole share before anything is shuffled.
    """
    trusted = trusted.withColumn("good", F.lit(1)).checkpoint()
    if trusted.count() <= BROADCAST_IDS:
        trusted = F.broadcast(trusted)
    marked = documents.join(trusted, "doc_id", "left")
    marked = marked.coalesce(documents.sparkSession.sparkContext.defaultParallelism)
    found = _hashed(marked).select(F.explode(_grams()).alias("gram"),
                                   F.coalesce("good", F.lit(0)).alias("good"))
    every = documents.sparkSession.range(counters).select(
        F.col("id").alias("counter"), F.lit(0).alias("good"), F.lit(0).alias("one"))
    return (found.select(_counter(F.col("gram"), counters).alias("counter"), "good",
                         F.lit(1).alias("one"))
            .groupBy("counter").agg(F.sum("good").alias("good"), F.sum("one").alias("one"))
            .unionByName(every).groupBy("counter")
            .agg(F.sum("good").alias("good"), F.sum("one").alias("total")))


def _counter(gram: Column, counters: int) -> Column:
    return gram.bitwiseAND(F.lit(counters - 1))


def gram_weights(counts: DataFrame) -> DataFrame:
    """One row with ``weights``: blocks of one weight per counter, in eighths of a nat.

    The weight is the log ratio of a counter's n-grams in trusted documents to the
    number expected from their share of all n-grams, with one added to both.
    Without trusted documents every weight is 0.
    """
    share = counts.agg(F.coalesce(F.sum("good") / F.nullif(F.sum("total"), F.lit(0)), F.lit(0.0))).scalar()
    ratio = F.log((F.col("good") + 1) / (F.col("total") * share + 1))
    weight = F.greatest(F.least(F.round(ratio * STEPS), F.lit(127)), F.lit(-127)).cast("tinyint")
    size = 1 << BLOCK_BITS
    blocks = (counts.select((F.col("counter") / size).cast("long").alias("block"), "counter",
                            weight.alias("weight"))
              .groupBy("block").agg(F.sort_array(F.collect_list(F.struct("counter", "weight")))
                                    .alias("members"))
              .select("block", F.col("members.weight").alias("weights")))
    return (blocks.agg(F.sort_array(F.collect_list(F.struct("block", "weights"))).alias("blocks"))
            .select(F.col("blocks.weights").alias("weights")))


def judge(documents: DataFrame, labels: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """One row per document: base counts, ``base_failed``, ``score`` and ``kept``.

    ``score`` is the mean log-likelihood ratio over the text's n-grams, 0 for a
    text without any.  ``kept`` is false if ``base_failed``, else whether the
    score reaches ``threshold``.  A null text has no words and so fails; repeated
    rows are judged alike; columns other than ``doc_id`` and ``text`` are ignored.

    The weights take one byte per counter and go to every task, which scores documents
    as it reads them.
    """
    shared_dir(documents.sparkSession)
    rows = texts(documents)
    characters = rows.agg(F.sum(F.char_length("text").cast("long"))).first()[0] or 0
    counters = counter_count(characters)
    counts = gram_counts(rows, trusted_ids(labels), counters).checkpoint()
    # The optimizer moves the subquery to where the column is used, so that rows do not carry
    # a copy of the weights.  It can do so as the generator keeps the steps before it apart.
    counted = parsed_once(base_counts(rows)).withColumn(
        "weights", gram_weights(counts).checkpoint().scalar())

    def weight(gram: Column) -> Column:
        counter = _counter(gram, counters).cast("int")
        return F.col("weights")[F.shiftright(counter, BLOCK_BITS)][
            counter.bitwiseAND(F.lit((1 << BLOCK_BITS) - 1))]

    total = F.aggregate("grams", F.lit(0).cast("long"), lambda a, gram: a + weight(gram))
    return (counted.withColumn("total", total)
            .withColumn("score", F.coalesce(F.col("total") / F.nullif(
                2 * F.col("n_words") - 1, F.lit(-1)) / STEPS, F.lit(0.0)))
            .withColumn("kept", ~F.col("base_failed") & (F.col("score") >= threshold))
            .select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines",
                    "n_repeat_words", "base_failed", "kept", "score"))


def quality_verdicts(spark: SparkSession, tables: str) -> DataFrame:
    """Base counts and verdict of every document."""
    return judge(read_table(spark, tables, "documents"), read_table(spark, tables, "labels"))
