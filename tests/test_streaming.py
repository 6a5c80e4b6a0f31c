"""Stream-fed keyed tables equal their batch definitions, whatever the arrival order, with
repeated rows and a stop and restart in the middle."""

import datetime as dt
import os

from pyspark.sql import functions as F
from pyspark.sql.types import StructType

import compare
from carelog.operators import events as EV
from carelog.operators import tracks as TR
from carelog.streaming import incremental, jobs


def _split(df, folder, parts):
    """Writes ``df`` into ``parts`` files, late rows (by hash) in the last ones, with repeats."""
    shuffled = df.withColumn("__part", F.pmod(F.xxhash64("id"), F.lit(parts)))
    for i in range(parts):
        chunk = shuffled.where(F.col("__part") == i).drop("__part")
        if i == parts - 1:
            chunk = chunk.unionByName(shuffled.where(F.col("__part") == 0).drop("__part"))
        chunk.coalesce(1).write.parquet(os.path.join(folder, f"part-{i:02d}"))


def _stream(spark, folder, schema):
    return (spark.readStream.schema(schema).option("maxFilesPerTrigger", 1)
            .option("recursiveFileLookup", True).parquet(folder))


def spark_result(spark, work):
    return incremental.read_result(spark, f"{work}/result", "visit_id", StructType())


def test_streams_of_empty_tables_give_tables_without_rows(spark, data_dir, scratch):
    for name in ("pings", "visit_events", "accounts", "worker_versions"):
        rows = spark.read.parquet(os.path.join(data_dir, "odd", f"{name}.parquet"))
        rows.limit(0).write.parquet(os.path.join(scratch, f"{name}.parquet"))
    for job in (jobs.streaming_track_stats, jobs.streaming_visit_state):
        found = job(spark, scratch)
        assert found.count() == 0 and "visit_id" in found.columns


def test_track_stats_stream_equals_batch(spark, data_dir, scratch):
    pings = spark.read.parquet(os.path.join(data_dir, "odd", "pings.parquet"))
    src = os.path.join(scratch, "pings")
    _split(pings, src, 4)
    work = os.path.join(scratch, "work")
    cols = ["id", "visit_id", "inserted_at", "lon", "lat"]
    q = jobs.stream_track_stats(spark, _stream(spark, src, pings.schema), work)
    q.awaitTermination()
    # A restart finds nothing new and changes nothing.
    before = spark_result(spark, work).collect()
    jobs.stream_track_stats(spark, _stream(spark, src, pings.schema), work).awaitTermination()
    after = spark_result(spark, work).collect()
    assert sorted(before) == sorted(after)
    want = TR.track_stats(TR.with_hops(pings.select(*cols))).collect()
    got = [tuple(compare.norm(x) for x in r) for r in after]
    exp = [tuple(compare.norm(x) for x in r) for r in want]
    assert compare.same_rows(got, exp) == ([], [])


def test_pings_are_dealt_out_once_for_their_statistics(spark, scratch, monkeypatch):
    plans = {}

    def noting(name):
        step = getattr(TR, name)

        def noted(rows, **options):
            plans[name] = rows._jdf.queryExecution().executedPlan().toString()
            return step(rows, **options)

        monkeypatch.setattr(TR, name, noted)

    noting("with_hops")
    noting("track_stats")
    src, work = os.path.join(scratch, "pings"), os.path.join(scratch, "work")
    schema = "id long, visit_id string, inserted_at timestamp_ntz, lon double, lat double"
    times = [dt.datetime(2022, 1, 1, 9, 50), dt.datetime(2022, 1, 1, 10), dt.datetime(2022, 1, 1, 10, 30)]
    rows = [(i, "v1", t, -97.0, 30.0) for i, t in enumerate(times)]  # made up for the test
    spark.createDataFrame([*rows, rows[1]], schema).coalesce(1).write.parquet(os.path.join(src, "part-0"))
    jobs.stream_track_stats(spark, _stream(spark, src, schema), work).awaitTermination()
    [stats] = spark_result(spark, work).collect()
    assert (stats.nodes_count, stats.avg_seconds_between_nodes, stats.max_seconds_between_nodes) == (3, 1200, 1800)
    assert plans["with_hops"].count("Exchange ") == 1 and "Join" not in plans["with_hops"]
    assert "Exchange " not in plans["track_stats"]


def test_visit_state_stream_equals_batch(spark, data_dir, scratch):
    root = os.path.join(data_dir, "odd")
    events = spark.read.parquet(os.path.join(root, "visit_events.parquet"))
    flags = EV.account_flags(spark.read.parquet(os.path.join(root, "accounts.parquet")),
                             spark.read.parquet(os.path.join(root, "worker_versions.parquet")))
    src = os.path.join(scratch, "events")
    _split(events, src, 3)
    work = os.path.join(scratch, "work")
    jobs.stream_visit_state(spark, _stream(spark, src, events.schema), flags, work).awaitTermination()
    got = [tuple(compare.norm(x) for x in r) for r in spark_result(spark, work).collect()]
    exp = [tuple(compare.norm(x) for x in r) for r in jobs.current_visit_state(events, flags).collect()]
    assert compare.same_rows(got, exp) == ([], [])


def test_logs_are_merged_as_batches_arrive(spark, scratch):
    src, work = os.path.join(scratch, "numbers"), os.path.join(scratch, "work")
    schema = "id long, visit_id string"

    def take_in(files):
        for i in files:  # ids 10i to 10i + 9, and the last id of the file before once more
            rows = spark.range(10 * i - 1, 10 * i + 10).where("id >= 0")
            rows.selectExpr("id", "concat('v', id % 3) AS visit_id").coalesce(1).write.parquet(
                os.path.join(src, f"part-{i}"))
        incremental.run(_stream(spark, src, schema), "visit_id",
                        lambda seen: seen.groupBy("visit_id").agg(F.count("*").alias("n")),
                        f"{work}/store", f"{work}/result", f"{work}/checkpoint", unique=["id"],
                        buckets=2, fold=2).awaitTermination()

    take_in(range(3))
    take_in(range(3, 7))
    # folders of a merge and of a batch that were cut off
    os.makedirs(incremental.batch_folder(f"{work}/result", 7, 8))
    os.makedirs(incremental.batch_folder(f"{work}/result", 7))
    for log in (f"{work}/store", f"{work}/result"):
        assert incremental.folders(spark, log) == [
            incremental.batch_folder(log, last, span) for last, span in ((6, 1), (5, 2), (3, 4))]
    assert incremental.read_log(spark, f"{work}/store").select("id").distinct().count() == 70
    assert sorted(map(tuple, spark_result(spark, work).collect())) == [("v0", 24), ("v1", 23), ("v2", 23)]
