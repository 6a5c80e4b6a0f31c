"""Streaming jobs: current visit state from the change log, and per-visit track statistics from
pings, both kept equal to their batch definitions while rows arrive late and repeated."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelog.operators import events as EV
from carelog.operators import tracks as TR
from carelog.operators import windows as W
from carelog.plans.flow import account_flags
from carelog.session import fresh_dir, stored
from carelog.sources.tables import load, table_path
from carelog.streaming import incremental

STATE_COLUMNS = ("visit_id", "visit_status", "is_virtual", "favorite_workers_only", "scheduled_for",
                 "assignee", "last_event_id", "last_event_at")

#: Parts of the row store by visit; a micro-batch reads only those of its visits.
KEY_BUCKETS = 16


def current_visit_state(events: DataFrame, flags: DataFrame) -> DataFrame:
    """One row per visit: the after-event state of its last distinct event, its assignee and the
    last event's id and time. Rows equal in id are copies of one event and count once."""
    flagged = F.col("action") == "flagged"
    log = events.dropDuplicates(["visit_id", "id"]).select(
        "visit_id", F.col("id").alias("event_id"), "account_id", "action", "inserted_at",
        F.when(~flagged, F.col("data_after_change")).alias("dac"),
        F.when(~flagged, F.col("data_before_change")).alias("dbc"))
    df = EV.reconstruct_state(EV.change_fields(log))
    df = EV.assignment_episodes(EV.classify_actor(df, flags))
    last = W.latest_per_key(df, ["visit_id"], [F.col("inserted_at").desc(), F.col("event_id").desc()])
    return last.select("visit_id", F.col("visit_status_after_event").alias("visit_status"),
                       F.col("is_virtual_after_event").alias("is_virtual"),
                       F.col("favorite_workers_only_after_event").alias("favorite_workers_only"),
                       F.col("scheduled_for_after_event").alias("scheduled_for"), "assignee",
                       F.col("event_id").alias("last_event_id"),
                       F.col("inserted_at").alias("last_event_at"))


def stream_visit_state(spark: SparkSession, source: DataFrame, flags: DataFrame, work: str,
                       available_now: bool = True):
    """Keeps ``work``/result current from a stream of change-log rows; returns the query."""
    return incremental.run(source, "visit_id", lambda rows: current_visit_state(rows, flags),
                           f"{work}/store", f"{work}/result", f"{work}/checkpoint",
                           unique=["visit_id", "id"], available_now=available_now, buckets=KEY_BUCKETS,
                           cluster_by_key=True)


def current_track_stats(pings: DataFrame) -> DataFrame:
    """Track statistics of ``pings``; rows equal in visit, time and id are copies and count once.

    Pings are dealt out once, by visit and hour, to remove copies and find hops. The hops are stored,
    because several aggregates read them."""
    place = ["visit_id", "hour"]
    placed = pings.withColumn("hour", TR.time_bucket()).repartition(*place)
    hops = TR.with_hops(placed.dropDuplicates([*place, *TR.ORDER]), bucket=F.col("hour"))
    hops = hops.select("visit_id", "seconds_between_nodes", "meters_between_nodes")
    return TR.track_stats(stored(hops, "hops"))


def stream_track_stats(spark: SparkSession, source: DataFrame, work: str,
                       available_now: bool = True):
    """Keeps ``work``/result current with per-visit track statistics from a stream of pings.

    Every ping counts, resends included (a resend has its own id)."""
    cols = ["id", "visit_id", "inserted_at", "lon", "lat"]
    return incremental.run(source.select(*cols), "visit_id", current_track_stats,
                           f"{work}/store", f"{work}/result", f"{work}/checkpoint",
                           available_now=available_now, buckets=KEY_BUCKETS)


def _table_stream(spark: SparkSession, root: str, name: str, files_per_batch: int | None = None) -> DataFrame:
    schema = spark.read.parquet(table_path(root, name)).schema
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # as a pattern, the path may be a folder of part files or a single file
    return reader.parquet(table_path(root, name)[:-1] + "[t]")


def streaming_visit_state(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    """Reads the change log as a stream into a keyed visit-state table and returns the table."""
    work = work or fresh_dir(spark, "visit_state_stream")
    flags = account_flags(spark, root)
    stream_visit_state(spark, _table_stream(spark, root, "visit_events"), flags, work).awaitTermination()
    schema = current_visit_state(load(spark, root, "visit_events"), flags).schema
    return incremental.read_result(spark, f"{work}/result", "visit_id", schema)


def streaming_track_stats(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    """Reads pings as a stream into a keyed track-statistics table and returns the table."""
    work = work or fresh_dir(spark, "track_stats_stream")
    stream_track_stats(spark, _table_stream(spark, root, "pings"), work).awaitTermination()
    schema = TR.track_stats(TR.with_hops(load(spark, root, "pings"))).schema
    return incremental.read_result(spark, f"{work}/result", "visit_id", schema)
