"""Customer and network models trained with Spark MLlib: usage segments,
an at-risk status classifier, and a next-day traffic forecast."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import OneHotEncoder, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from towerlake.operators.features import BILLING_COLUMNS, USAGE_COLUMNS, subscriber_features
from towerlake.plans import views
from towerlake.session import shared_dir

SEGMENTS = 5
SEED = 7


def _log1p(df: DataFrame, cols: list[str]) -> DataFrame:
    """Heavy-tailed counts and amounts on a log scale (credits clipped at 0)."""
    for c in cols:
        df = df.withColumn(f"log_{c}", F.log1p(F.greatest(F.col(c), F.lit(0.0))))
    return df


SKEWED = ["calls", "total_seconds", "avg_duration", "calls_per_day", "towers_used",
          "billed_amount", "unpaid_amount", "bills", "unpaid_bills"]


def segment_subscribers(features: DataFrame, k: int = SEGMENTS, seed: int = SEED) -> DataFrame:
    """K-means segments over standardized usage, mobility and spend features.

    K-means passes over its input once per iteration, so the features are
    checkpointed first: every pass then reads stored rows instead of
    recomputing the calls and bills behind them.
    """
    shared_dir(features.sparkSession)
    feats = _log1p(features, SKEWED).checkpoint()
    inputs = [f"log_{c}" if c in SKEWED else c for c in USAGE_COLUMNS + BILLING_COLUMNS]
    pipeline = Pipeline(stages=[
        VectorAssembler(inputCols=inputs, outputCol="raw"),
        StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True),
        KMeans(k=k, seed=seed, featuresCol="features", predictionCol="segment"),
    ])
    model = pipeline.fit(feats)
    return model.transform(feats)


def subscriber_segments(spark: SparkSession, tables: str, k: int = SEGMENTS) -> DataFrame:
    """One row per subscriber with calls: its usage segment and profile."""
    features = subscriber_features(views.silver(spark, tables, None),
                                   views.current_bills(spark, tables))
    segmented = segment_subscribers(features, k)
    return segmented.select(
        "subscriber_id", F.col("segment").cast("int"), "calls", "total_seconds",
        "avg_duration", "towers_used", *[c for c in USAGE_COLUMNS if c.startswith("share_")],
        "billed_amount", "unpaid_amount")


def _split(key: str, test_share: float = 0.2) -> F.Column:
    """Deterministic train/test split by a hash of the key."""
    bucket = F.pmod(F.xxhash64(F.col(key), F.lit(SEED)), F.lit(100))
    return F.when(bucket < int(test_share * 100), F.lit("test")).otherwise(F.lit("train"))


def train_status_model(labelled: DataFrame):
    """Logistic regression on standardized features (with plan type one-hot).

    ``labelled`` has the feature columns, ``plan_type`` and ``label``.
    Returns the fitted pipeline.
    """
    feats = _log1p(labelled, SKEWED)
    inputs = [f"log_{c}" if c in SKEWED else c for c in USAGE_COLUMNS + BILLING_COLUMNS]
    pipeline = Pipeline(stages=[
        StringIndexer(inputCol="plan_type", outputCol="plan_index", handleInvalid="keep"),
        OneHotEncoder(inputCols=["plan_index"], outputCols=["plan_vec"]),
        VectorAssembler(inputCols=inputs + ["tenure_days"], outputCol="raw"),
        StandardScaler(inputCol="raw", outputCol="scaled", withMean=True, withStd=True),
        VectorAssembler(inputCols=["scaled", "plan_vec"], outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="label", maxIter=100, regParam=0.01),
    ])
    return pipeline.fit(feats), feats


def status_training_set(features: DataFrame, subscribers: DataFrame) -> DataFrame:
    """Features labelled 1 when the changelog's current status is not 'active'."""
    subs = subscribers.select(
        "subscriber_id", "plan_type", "status",
        F.datediff(F.to_date(F.col("ts_ms")), F.col("join_date")).cast("double")
        .alias("tenure_days"))
    labelled = features.join(subs, "subscriber_id")
    return labelled.withColumn(
        "label", F.when(F.col("status") == "active", 0.0).otherwise(1.0))


def status_classifier(spark: SparkSession, tables: str) -> DataFrame:
    """At-risk score per subscriber (probability of a non-active status),
    trained on 80 percent of subscribers and scored on all; ``split`` tells
    which, and ``test_auc`` is the area under the ROC curve on the held-out
    subscribers."""
    labelled = status_training_set(
        subscriber_features(views.silver(spark, tables, None), views.current_bills(spark, tables)),
        views.current_subscribers(spark, tables)).withColumn("split", _split("subscriber_id"))
    labelled = labelled.checkpoint()
    model, _ = train_status_model(labelled.where(F.col("split") == "train"))
    scored = model.transform(_log1p(labelled, SKEWED))
    test = scored.where(F.col("split") == "test")
    auc = (BinaryClassificationEvaluator(labelCol="label", rawPredictionCol="rawPrediction")
           .evaluate(test) if test.limit(1).count() else None)
    return scored.select(
        "subscriber_id", "status", F.col("label").cast("int"), "split",
        vector_to_array("probability")[1].alias("risk_score"),
        F.col("prediction").cast("int").alias("predicted_at_risk"),
        F.lit(auc).cast("double").alias("test_auc"))


def forecast_next_day(gold: DataFrame, history_days: int = 7) -> DataFrame:
    """Next-day hourly call counts per tower: the mean count at that hour of
    the day over the last ``history_days`` days (an hour without a gold row
    counts as zero calls), or over all days if there are fewer.

    The forecast day follows the latest day in ``gold``.  Per (tower, hour of
    day) this is one grouped sum, so the cost is one pass over gold.
    """
    days = gold.select(F.to_date("call_hour").alias("d"))
    last_day = days.agg(F.max("d")).scalar()
    first_day = F.date_sub(last_day, history_days - 1)
    recent = gold.where(F.to_date("call_hour") >= first_day)
    covered = F.least(F.lit(history_days), F.date_diff(last_day, days.agg(F.min("d")).scalar()) + 1)
    per_hour = (recent.groupBy("tower_id", F.hour("call_hour").alias("hour_of_day"))
                .agg(F.sum("total_calls").cast("double").alias("calls"),
                     F.max("tower_region").alias("tower_region")))
    return per_hour.select(
        "tower_id", "tower_region",
        (F.date_add(last_day, 1).cast("timestamp")
         + F.make_interval(hours=F.col("hour_of_day"))).alias("forecast_hour"),
        (F.col("calls") / covered).alias("forecast_calls"),
        F.lit(history_days).alias("history_days"))


def traffic_forecast(spark: SparkSession, tables: str, history_days: int = 7) -> DataFrame:
    """Next-day hourly call forecast per tower from the gold rows of every day."""
    return forecast_next_day(views.gold(spark, tables, None), history_days)
