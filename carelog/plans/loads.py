"""Scheduled loads: extract recent visits, compute their reports, stamp the batch and upsert it
into a keyed table so that re-running a load changes nothing."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carelog.functions.time import naive
from carelog.operators import windows as W
from carelog.plans import tracks as TP
from carelog.plans.cohorts import finished_in_person
from carelog.session import table_dir
from carelog.sources import batches as BA
from carelog.sources import writes as WR
from carelog.sources.tables import load

#: Reference day of the loads; offsets count days back from it.
AS_OF = dt.date(2022, 5, 31)
#: Time stamped on each loaded batch.
LOADED_AT = dt.datetime(2022, 6, 1, tzinfo=dt.timezone.utc)
#: Keys of the activity-types table.
ACTIVITY_KEYS = ("visit_id", "worker_id", "activity_type", "part_of_visit")


def day_range(start: int, end: int) -> tuple[int, int]:
    """Checks a range of day offsets ``[start, end)``: it must be non-empty and non-negative."""
    if start < 0 or end < 0:
        raise ValueError(f"day offsets must not be negative: [{start}, {end})")
    if end <= start:
        raise ValueError(f"empty day range: [{start}, {end})")
    return start, end


def backfill_range(as_of: dt.date, day: dt.date) -> tuple[int, int]:
    """The one-day range that extracts ``day``."""
    start = (as_of - day).days
    return day_range(start, start + 1)


def days_back(df: DataFrame, ts: str, as_of: dt.date, start: int, end: int,
              name: str = "day_offset") -> DataFrame:
    """Rows whose ``ts`` falls ``start`` to ``end - 1`` days before ``as_of``, with the offset.

    The test is one range on the raw column, so the scan can skip files and row groups.
    """
    start, end = day_range(start, end)
    lo = dt.datetime.combine(as_of - dt.timedelta(days=end - 1), dt.time())
    hi = dt.datetime.combine(as_of - dt.timedelta(days=start - 1), dt.time())
    out = df.where((F.col(ts) >= naive(lo)) & (F.col(ts) < naive(hi)))
    return out.withColumn(name, F.datediff(F.lit(as_of), F.to_date(F.col(ts))).cast("int"))


def scheduled_day_extract(spark: SparkSession, root: str, as_of: dt.date = AS_OF, start: int = 0,
                          end: int = 2) -> DataFrame:
    """Visits scheduled ``start`` to ``end - 1`` days before ``as_of``, with the day offset."""
    return days_back(load(spark, root, "visits"), "scheduled_for", as_of, start, end)


def keep_last(df: DataFrame, keys: list[str], arrival: list[Column]) -> DataFrame:
    """Keeps one row per key, the last to arrive; NULL keys form their own group."""
    return W.latest_per_key(df, keys, arrival)


def location_metrics_load(spark: SparkSession, root: str, target: str | None = None,
                          as_of: dt.date = AS_OF, start: int = 0, end: int = 1,
                          loaded_at: dt.datetime = LOADED_AT) -> DataFrame:
    """Computes location metrics for finished in-person visits scheduled in the day range,
    stamps the batch and upserts it into the table at ``target`` keyed by visit (by default the
    lasting table for this source in the warehouse, so daily runs accumulate and a rerun changes
    nothing)."""
    visits = finished_in_person(days_back(load(spark, root, "visits"), "scheduled_for", as_of,
                                          start, end).drop("day_offset"))
    batch = TP.location_metrics(spark, root, visits)
    batch = WR.stamp_batch(batch, loaded_at, name="updated_at")
    batch = keep_last(batch, ["visit_id"], [F.col("updated_at").desc()])
    target = target or table_dir(spark, "location_metrics", root)
    return BA.upsert_latest(spark, batch, target, ["visit_id"], "updated_at")


def activity_types_load(spark: SparkSession, root: str, target: str | None = None,
                        as_of: dt.date = AS_OF, start: int = 0, end: int = 2,
                        loaded_at: dt.datetime = LOADED_AT) -> DataFrame:
    """Computes activity types for the day range, keeps the last row per four keys (licences are
    only ever a presence label), stamps and upserts the batch by those keys."""
    visits = finished_in_person(days_back(load(spark, root, "visits"), "scheduled_for", as_of,
                                          start, end).drop("day_offset"))
    batch = TP.activity_types(spark, root, visits)
    batch = WR.stamp_batch(batch, loaded_at, name="updated_at")
    batch = keep_last(batch, list(ACTIVITY_KEYS), [F.col("last_node_inserted_at").desc_nulls_last(),
                                                   F.col("count").desc()])
    target = target or table_dir(spark, "activity_types", root)
    return BA.upsert_latest(spark, batch, target, list(ACTIVITY_KEYS), "updated_at")


def archive_pings(spark: SparkSession, pings: DataFrame, target: str, batch: int) -> DataFrame:
    """Appends a batch of GPS readings to the archive at ``target``, stored by day, and returns the
    archive. Readings already stored stay as they are; a batch stored before adds nothing."""
    dated = pings.withColumn("ping_date", F.to_date("inserted_at"))
    # gathers each day's readings into few files, and parts a day that is too large for one task
    dealt = dated.hint("rebalance", "ping_date")
    return BA.append_once(spark, dealt, target, batch, ["ping_date"]).select(
        *pings.columns, "ping_date", "batch")
