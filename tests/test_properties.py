"""Properties that must hold on any input: order independence, sums that add up, bounds."""

import os

from pyspark.sql import functions as F

import compare
from carelog.operators import tracks as TR
from carelog.plans import flow, tracks
from carelog.sources.tables import TABLES


def _shuffled_root(spark, data_dir, scratch):
    """A copy of the odd tables with rows in another order and split over several files."""
    root = os.path.join(scratch, "shuffled")
    for name in TABLES:
        df = spark.read.parquet(os.path.join(data_dir, "odd", f"{name}.parquet"))
        df.orderBy(F.xxhash64(*df.columns)).repartition(5).write.parquet(os.path.join(root, f"{name}.parquet"))
    return root


def _same(a, b):
    ra = [tuple(compare.norm(x) for x in r) for r in a.collect()]
    rb = [tuple(compare.norm(x) for x in r) for r in b.collect()]
    return compare.same_rows(ra, rb) == ([], [])


def test_phase_counts_add_up_and_coverage_is_a_share(spark, data_dir):
    root = os.path.join(data_dir, "odd")
    phases = tracks.phase_stats_wide(spark, root)
    stats = tracks.track_stats(spark, root).select("visit_id", "nodes_count")
    parts = sum(F.coalesce(F.col(f"nodes_count{s}"), F.lit(0)) for _, s in TR.PHASES)
    joined = phases.join(stats, "visit_id").where(parts != F.col("nodes_count"))
    assert joined.count() == 0
    cov = tracks.coverage_summary(spark, root)
    bad = cov.where((F.col("commute_location_coverage") < 0) | (F.col("commute_location_coverage") > 1)
                    | (F.col("in_visit_location_coverage") < 0) | (F.col("in_visit_location_coverage") > 1))
    assert bad.count() == 0


def test_assignment_ranks_never_decrease(spark, data_dir):
    from pyspark.sql import Window

    df = flow.assignment_episodes(spark, os.path.join(data_dir, "odd"))
    ve = spark.read.parquet(os.path.join(data_dir, "odd", "visit_events.parquet")) \
        .select(F.col("id").alias("event_id"), "inserted_at").distinct()
    w = Window.partitionBy("visit_id").orderBy("inserted_at", "event_id")
    steps = df.join(ve, "event_id").withColumn("prev", F.lag("assignment_rank").over(w))
    assert steps.where(F.col("assignment_rank") < F.col("prev")).count() == 0


def test_naive_time_arithmetic_ignores_the_session_zone(spark):
    from carelog.functions import time as TM

    # 02:51 on 2022-03-13 does not exist in New York (clocks jump from 02:00 to 03:00).
    df = spark.createDataFrame([("2022-03-13 02:51:30.5", "2022-03-15 17:45:00")], "a string, b string") \
        .select(F.col("a").cast("timestamp_ntz").alias("a"), F.col("b").cast("timestamp_ntz").alias("b"))
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        r = df.select(TM.micros_between("a", "b").alias("us"), TM.boundaries_seconds("a", "b").alias("s")).collect()[0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert (r.us, r.s) == (226_409_500_000, 226_410)
