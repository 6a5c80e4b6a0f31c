"""The per-visit reports agree with the single-purpose jobs they combine."""

import datetime as dt
import os

from pyspark.sql import functions as F

import compare
from carelog.plans import loads, tracks


def _rows(df, cols):
    return [tuple(compare.norm(x) for x in r) for r in df.select(*cols).collect()]


def _day(spark, root):
    visits = spark.read.parquet(os.path.join(root, "visits.parquet"))
    busiest = (visits.where(F.col("state").isin("completed", "reviewed") & ~F.col("is_virtual"))
               .groupBy(F.to_date("scheduled_for").alias("d")).count().orderBy(F.desc("count"), "d")
               .first())
    return busiest.d


def test_location_metrics_combine_track_jobs(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    day = _day(spark, root)
    report = tracks.visit_location_metrics(spark, root, day)
    ids = report.select("visit_id")
    assert ids.count() > 0
    stats = tracks.track_stats(spark, root).join(ids, "visit_id")
    phases = tracks.phase_stats_wide(spark, root).join(ids, "visit_id")
    coverage = tracks.coverage_summary(spark, root).join(ids, "visit_id")
    density = tracks.ping_density(spark, root).join(ids, "visit_id")
    odometer = tracks.odometer_mileage(spark, root).join(ids, "visit_id")
    with_pings = report.where(F.col("nodes_count") > 0)
    for part in (stats, phases, coverage):
        cols = [c for c in part.columns if c in report.columns]
        assert compare.same_rows(_rows(with_pings, cols), _rows(part, cols)) == ([], [])
    cols = ["visit_id", "visit_nodes_count_over_sum_miles_between_visit_nodes",
            "visit_nodes_count_over_visit_path_table_miles"]
    assert compare.same_rows(_rows(report, cols), _rows(density, cols)) == ([], [])
    cols = [c for c in odometer.columns]
    assert compare.same_rows(_rows(report, cols), _rows(odometer, cols)) == ([], [])


def test_activity_types_combine_rollup(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    day = _day(spark, root)
    report = tracks.visit_activity_types(spark, root, day)
    ids = report.select("visit_id").distinct()
    rollup = tracks.activity_rollup(spark, root).join(ids, "visit_id")
    cols = ["visit_id", "worker_id", "member_id", "activity_type", "part_of_visit", "count", "seconds",
            "meters", "first_node_inserted_at", "last_node_inserted_at"]
    assert compare.same_rows(_rows(report, cols), _rows(rollup, cols)) == ([], [])


def test_location_load_is_idempotent(spark, data_dir, scratch):
    root = os.path.join(data_dir, "odd")
    target = os.path.join(scratch, "metrics")
    as_of = dt.date(2022, 3, 16)
    first = loads.location_metrics_load(spark, root, target, as_of=as_of, start=0, end=3)
    again = loads.location_metrics_load(spark, root, target, as_of=as_of, start=0, end=3)
    assert sorted(_rows(first, first.columns)) == sorted(_rows(again, again.columns))
    assert first.count() == first.select("visit_id").distinct().count()
