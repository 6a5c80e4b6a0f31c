"""Preferred member-worker connections: pair visit totals and the visit state at connection."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carelog.functions import time as TM
from carelog.operators import joins as JN
from carelog.operators import windows as W
from carelog.plans.cohorts import finished_in_person
from carelog.sources import writes as WR
from carelog.sources.tables import load

#: End of the interval opened by a member's latest successful visit.
OPEN_END = dt.datetime(9999, 9, 9)

PAIR = ("member_id", "worker_id")


def pair_totals(visits: DataFrame, cap: int = 3) -> DataFrame:
    """Per pair: successful visits, their band (``0`` .. ``≥cap``) and the latest completion."""
    return (visits.groupBy(*PAIR)
            .agg(F.count(F.lit(1)).alias("completed_visits"),
                 F.max("completed_at").alias("latest_visit_completed_at")))


def _band(n, cap: int = 3):
    return F.when(n >= cap, F.lit(f"≥{cap}")).otherwise(n.cast("string"))


#: Width of the time buckets that spread one member's or pair's ordered visits over many tasks.
BUCKET_SECONDS = 86400


def pair_intervals(visits: DataFrame, open_end: dt.datetime = OPEN_END) -> DataFrame:
    """Each successful visit with a completion opens an interval that the member's next
    successful completion (with any worker) closes; each carries its position among the pair's
    visits by completion and the pair's next completion.

    Visits without a completion sort last, so they change neither positions nor next
    completions of the others and are left out here. Ordered work is spread over daily buckets,
    so a member with a large share of all visits does not sit in one task."""
    done = visits.where(F.col("completed_at").isNotNull()).select("id", *PAIR, "completed_at")
    day = F.floor(TM.epoch_seconds("completed_at") / BUCKET_SECONDS)
    order = ["completed_at", "id"]
    out = W.with_positions_spread(done, list(PAIR), order, day, "__count", "__from_end")
    out = W.with_previous_spread(out, list(PAIR), order, ["completed_at"], day, prefix="__pair_next_",
                                 following=True)
    out = W.with_previous_spread(out, "member_id", order, ["completed_at"], day,
                                 prefix="__member_next_", following=True)
    return out.select(*PAIR, F.col("completed_at").alias("__lo"),
                      F.coalesce(F.col("__member_next_completed_at"),
                                 TM.naive(open_end)).alias("__hi"),
                      "__count", F.col("__pair_next_completed_at").alias("__next"))


def connection_metrics_view(spark: SparkSession, root: str) -> DataFrame:
    """Per connection: pair totals, the pair's visit count in force when it was made (both bounds
    inclusive, so a boundary hit gives two rows), the next completion and its rank."""
    conns = load(spark, root, "connections")
    visits = finished_in_person(load(spark, root, "visits")).select("id", *PAIR, "completed_at")
    totals = pair_totals(visits)
    intervals = pair_intervals(visits)
    out = conns.join(totals, list(PAIR), "left")
    rank = F.dense_rank().over(Window.partitionBy(*PAIR).orderBy("valid_from"))
    out = out.withColumn("connection_rank", rank)
    joined = JN.interval_join_spread(out, intervals, [(c, c) for c in PAIR], "valid_from", "__lo", "__hi")
    n = F.coalesce(F.col("l.completed_visits"), F.lit(0))
    return joined.select(
        "l.id", "l.member_id", "l.worker_id", "l.valid_from", "l.valid_to", "l.inserted_at",
        "l.source", n.alias("completed_visits"), _band(n).alias("completed_visits_grouping"),
        "l.latest_visit_completed_at",
        F.col("r.__next").alias("first_completed_at_after_connection"),
        F.col("r.__count").alias("visits_completed_at_connection"),
        F.col("l.connection_rank").cast("int").alias("connection_rank"))


def connection_metrics(spark: SparkSession, root: str, view: str = "connection_metrics") -> DataFrame:
    """The connection metrics, published as a view named ``view``."""
    return WR.publish_view(connection_metrics_view(spark, root), view)


def connection_state_by_pair(spark: SparkSession, root: str) -> DataFrame:
    """For each connection, the pair's successful visits completed by then and the pair's next
    completion strictly after: an as-of lookup done as one ordered pass per pair over visits and
    connections together, spread over daily buckets, never a pair product."""
    conns = load(spark, root, "connections").select("id", *PAIR, "valid_from")
    visits = (finished_in_person(load(spark, root, "visits"))
              .where(F.col("completed_at").isNotNull()).select(*PAIR, "completed_at"))
    timeline = conns.select("id", *PAIR, F.col("valid_from").alias("__t"), F.lit(1).alias("__kind")) \
        .unionByName(visits.select(F.lit(None).cast("string").alias("id"), *PAIR,
                                   F.col("completed_at").alias("__t"), F.lit(0).alias("__kind")))
    # Visits at a connection's instant come before it, so they count as done by then and are
    # not "after" it.
    order = ["__t", "__kind", "id"]
    is_visit = F.col("__kind") == 0
    day = F.floor(TM.epoch_seconds("__t") / BUCKET_SECONDS)
    timeline = W.running_sum_spread(timeline, list(PAIR), order, F.when(is_visit, 1).otherwise(0),
                                    day, "__n")
    timeline = W.next_value_spread(timeline, list(PAIR), order, F.when(is_visit, F.col("__t")),
                                   day, "__next")
    return (timeline.where(F.col("__kind") == 1)
            .select("id", *PAIR, F.col("__t").alias("valid_from"),
                    F.when(F.col("__n") > 0, F.col("__n")).cast("bigint")
                    .alias("visits_completed_at_connect"),
                    F.col("__next").alias("first_completed_at_after_connection")))
