"""Billing reports on each bill's latest state, joined to subscribers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from towerlake.operators import cdc
from towerlake.plans import views

MONEY = "decimal(22,2)"


def _bill_month(c: str = "bill_date"):
    return F.trunc(F.to_date(F.col(c)), "month").alias("bill_month")


def silver_bills(spark: SparkSession, tables: str) -> DataFrame:
    """Latest bills enriched with the subscriber's name, plan and region."""
    subs = views.current_subscribers(spark, tables).select(
        "subscriber_id", F.col("name").alias("subscriber_name"), "plan_type", "region")
    return (views.current_bills(spark, tables).join(subs, "subscriber_id")
            .select("bill_id", "subscriber_id", "subscriber_name", "plan_type", "region",
                    "amount", "bill_date", "status", _bill_month()))


def billing_summary(spark: SparkSession, tables: str) -> DataFrame:
    """Billed, paid and unpaid amounts per bill month, plan and region."""
    paid = F.when(F.col("status") == "paid", F.col("amount"))
    return (silver_bills(spark, tables)
            .groupBy("bill_month", "plan_type", "region")
            .agg(F.count(F.lit(1)).alias("bills"),
                 F.sum("amount").cast(MONEY).alias("billed_amount"),
                 F.coalesce(F.sum(paid), F.lit(0)).cast(MONEY).alias("paid_amount"))
            .withColumn("unpaid_amount", (F.col("billed_amount") - F.col("paid_amount")).cast(MONEY)))


def arpu_by_plan(spark: SparkSession, tables: str) -> DataFrame:
    """Average revenue per billed subscriber for each bill month and plan."""
    return (silver_bills(spark, tables)
            .groupBy("bill_month", "plan_type")
            .agg(F.count_distinct("subscriber_id").alias("subscribers"),
                 F.sum("amount").cast(MONEY).alias("billed_amount"))
            .withColumn("arpu", (F.col("billed_amount") / F.col("subscribers")).cast("double")))


def unpaid_balances(spark: SparkSession, tables: str) -> DataFrame:
    """Open balance per subscriber over bills whose latest status is not 'paid'."""
    bills = views.current_bills(spark, tables)
    return (bills.where(~F.col("status").eqNullSafe(F.lit("paid")))
            .groupBy("subscriber_id")
            .agg(F.count(F.lit(1)).alias("unpaid_bills"),
                 F.sum("amount").cast(MONEY).alias("unpaid_amount"),
                 F.min("bill_date").alias("oldest_unpaid")))


def time_to_payment(spark: SparkSession, tables: str) -> DataFrame:
    """Hours from a bill's first 'unpaid' image to the first later 'paid' image."""
    changes = views.changes(spark, tables, cdc.BILLS)
    order = F.struct("ts_ms", "msg_offset", "partition_id")
    first_unpaid = (changes.where(F.col("status") == "unpaid").groupBy("bill_id")
                    .agg(F.min(order).alias("_u")))
    paid = changes.where(F.col("status") == "paid").join(first_unpaid, "bill_id")
    first_paid = (paid.where(F.struct("ts_ms", "msg_offset", "partition_id") > F.col("_u"))
                  .groupBy("bill_id")
                  .agg(F.min_by(F.struct("subscriber_id", "amount", "ts_ms"), order).alias("_p"),
                       F.first("_u").alias("_u")))
    return first_paid.select(
        "bill_id", F.col("_p.subscriber_id").alias("subscriber_id"),
        F.col("_p.amount").alias("amount"),
        F.col("_u.ts_ms").alias("unpaid_at"), F.col("_p.ts_ms").alias("paid_at"),
        ((F.unix_micros(F.col("_p.ts_ms")) - F.unix_micros(F.col("_u.ts_ms"))) / 3.6e9)
        .cast("double").alias("hours_to_pay"))


def billing_alert_history(bills: DataFrame, cutoff: str) -> DataFrame:
    """Mean bill amount per subscriber over bills dated before ``cutoff``."""
    return (bills.where(F.col("bill_date") < F.lit(cutoff).cast("timestamp"))
            .groupBy("subscriber_id")
            .agg(F.avg(F.col("amount").cast("double")).alias("history_mean")))


def ratio_to_mean(amount: Column, mean: Column) -> Column:
    """How many times ``mean`` an amount is; infinite where the mean is zero."""
    return F.when(mean == 0, F.lit(float("inf"))).otherwise(amount.cast("double") / mean)


def flag_large_bills(new_bills: DataFrame, history: DataFrame, factor: float = 2.0) -> DataFrame:
    """New bills above ``factor`` times the subscriber's historical mean."""
    joined = new_bills.join(history, "subscriber_id")
    return (joined.withColumn("ratio", ratio_to_mean(F.col("amount"), F.col("history_mean")))
            .where(F.col("amount").cast("double") > F.lit(factor) * F.col("history_mean"))
            .select("bill_id", "subscriber_id", "amount", "bill_date", "history_mean", "ratio"))


def billing_alerts_batch(spark: SparkSession, tables: str,
                         cutoff: str = "2026-03-02 00:00:00") -> DataFrame:
    """Bills created at or after ``cutoff`` above twice the subscriber's mean
    bill before it; each bill's first creation event counts once."""
    history = billing_alert_history(views.current_bills(spark, tables), cutoff)
    created = (views.changes(spark, tables, cdc.BILLS)
               .where((F.col("op") == "c")
                      & (F.col("bill_date") >= F.lit(cutoff).cast("timestamp"))))
    first = (created.groupBy("bill_id")
             .agg(F.min_by(F.struct("subscriber_id", "amount", "bill_date"),
                           F.struct("msg_offset", "partition_id")).alias("_f"))
             .select("bill_id", "_f.*"))
    return flag_large_bills(first, history)


def subscriber_360(spark: SparkSession, tables: str) -> DataFrame:
    """One row per live subscriber with profile, call usage and billing."""
    live = views.live_subscribers(spark, tables).select("subscriber_id", "plan_type", "region",
                                                        "status")
    usage = (views.silver(spark, tables, None).groupBy("subscribers_id")
             .agg(F.count(F.lit(1)).alias("calls"),
                  F.sum("duration_sec").cast("long").alias("total_seconds"),
                  F.max("call_start").alias("last_call"))
             .withColumnRenamed("subscribers_id", "subscriber_id"))
    unpaid = F.when(~F.col("status").eqNullSafe(F.lit("paid")), F.col("amount"))
    billing = (views.current_bills(spark, tables).groupBy("subscriber_id")
               .agg(F.sum("amount").alias("billed_amount"),
                    F.sum(unpaid).alias("unpaid_amount")))
    zero = F.lit(0).cast(MONEY)
    return (live.join(usage, "subscriber_id", "left").join(billing, "subscriber_id", "left")
            .select("subscriber_id", "plan_type", "region", "status",
                    F.coalesce("calls", F.lit(0)).cast("long").alias("calls"),
                    F.coalesce("total_seconds", F.lit(0)).cast("long").alias("total_seconds"),
                    "last_call",
                    F.coalesce(F.col("billed_amount").cast(MONEY), zero).alias("billed_amount"),
                    F.coalesce(F.col("unpaid_amount").cast(MONEY), zero).alias("unpaid_amount")))
