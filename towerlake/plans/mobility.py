"""Subscriber activity sessions and movement between towers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from towerlake.operators.graph import connected_components, pagerank
from towerlake.operators.sessions import consecutive_pairs, session_summaries
from towerlake.plans import views

SESSION_GAP_SECONDS = 30 * 60
HANDOVER_WINDOW_SECONDS = 60 * 60
LINK_MIN_HANDOVERS = 5


def subscriber_sessions(spark: SparkSession, tables: str,
                        gap_seconds: int = SESSION_GAP_SECONDS) -> DataFrame:
    """Activity sessions per subscriber: a call more than ``gap_seconds``
    after the latest end of the current session's earlier calls opens a new
    one.  A call's end is ``call_end``, or ``call_start`` when that is null or
    earlier."""
    silver = views.silver(spark, tables, None)
    end = F.when(F.col("call_end").isNull() | (F.col("call_end") < F.col("call_start")),
                 F.col("call_start")).otherwise(F.col("call_end"))
    sessions = session_summaries(silver, "subscribers_id", "call_start", end, gap_seconds,
                                 seconds="duration_sec", item="tower_id")
    return sessions.select("subscribers_id", "session_start", "session_end", "calls",
                           F.col("items").alias("towers"), F.col("total").alias("total_seconds"))


def handovers(silver: DataFrame, window_seconds: int = HANDOVER_WINDOW_SECONDS) -> DataFrame:
    """Consecutive calls of a subscriber at different towers within the window."""
    pairs = consecutive_pairs(silver, "subscribers_id",
                              order=["call_start", "call_id", "tower_id", "duration_sec"],
                              carry=["call_start", "tower_id"], bucket_ts="call_start")
    delta = F.unix_seconds("b_call_start") - F.unix_seconds("a_call_start")
    return pairs.where((delta <= window_seconds) & (F.col("a_tower_id") != F.col("b_tower_id")))


def tower_handover_pairs(spark: SparkSession, tables: str) -> DataFrame:
    """How often a call at one tower is followed within an hour by the same
    subscriber's call at another tower."""
    return (handovers(views.silver(spark, tables, None))
            .groupBy(F.col("a_tower_id").alias("from_tower"), F.col("b_tower_id").alias("to_tower"))
            .agg(F.count(F.lit(1)).alias("handovers"),
                 F.count_distinct("subscribers_id").alias("subscribers")))


def _links(pairs: DataFrame, min_handovers: int) -> DataFrame:
    lo = F.least("from_tower", "to_tower")
    hi = F.greatest("from_tower", "to_tower")
    return (pairs.groupBy(lo.alias("src"), hi.alias("dst"))
            .agg(F.sum("handovers").alias("both_ways"))
            .where(F.col("both_ways") >= min_handovers))


def tower_mobility_components(spark: SparkSession, tables: str,
                              min_handovers: int = LINK_MIN_HANDOVERS) -> DataFrame:
    """Connected components of towers linked by at least ``min_handovers``
    handovers in either direction."""
    links = _links(tower_handover_pairs(spark, tables), min_handovers)
    comps = connected_components(links)
    sizes = comps.groupBy("component").agg(F.count(F.lit(1)).alias("component_size"))
    return (comps.join(sizes, "component")
            .select(F.col("node").cast("int").alias("tower_id"),
                    F.col("component").cast("int").alias("component_id"), "component_size"))


def tower_rank(spark: SparkSession, tables: str) -> DataFrame:
    """PageRank of towers over the handover graph weighted by handovers."""
    pairs = tower_handover_pairs(spark, tables)
    ranks = pagerank(pairs, "from_tower", "to_tower", "handovers")
    return ranks.select(F.col("node").cast("int").alias("tower_id"), "rank")


def subscriber_home_towers(spark: SparkSession, tables: str) -> DataFrame:
    """Each subscriber's home tower -- the tower with most of its silver calls,
    the lowest tower id on ties -- with its share of the subscriber's calls,
    for coverage planning.

    Two grouped aggregations: calls per (subscriber, tower), then the
    largest (calls, -tower) per subscriber with ``max`` over a struct, so a
    heavy subscriber is pre-aggregated like any other.
    """
    per_tower = (views.silver(spark, tables, None)
                 .groupBy("subscribers_id", "tower_id").agg(F.count(F.lit(1)).alias("n")))
    best = (per_tower.groupBy("subscribers_id")
            .agg(F.max(F.struct("n", (-F.col("tower_id")).alias("neg_tower"))).alias("_b"),
                 F.sum("n").alias("calls")))
    return best.select(
        "subscribers_id", (-F.col("_b.neg_tower")).cast("int").alias("home_tower"),
        F.col("_b.n").alias("home_calls"), F.col("calls").cast("long").alias("calls"),
        (F.col("_b.n") / F.col("calls")).cast("double").alias("home_share"))
