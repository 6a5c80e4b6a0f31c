"""The spread (skew-proof) forms of ordered operations equal their single-task forms."""

import datetime as dt
import os
from pyspark.sql import Window
from pyspark.sql import functions as F
from carelog.operators import tracks as TR
from carelog.operators import windows as W


def _pings(spark, data_dir):
    return spark.read.parquet(os.path.join(data_dir, "odd", "pings.parquet")).select(
        "id", "visit_id", "inserted_at", "lon", "lat", "type", "odometer")


def test_spread_lag_equals_window_lag(spark, data_dir):
    p = _pings(spark, data_dir)
    w = Window.partitionBy("visit_id").orderBy("inserted_at", "id")
    plain = p.select("id", F.lag("lon").over(w).alias("a"), F.lag("inserted_at").over(w).alias("b"))
    # Ten-minute buckets: many buckets per track, several empty ones in between.
    spread = W.with_previous_spread(p, "visit_id", ["inserted_at", "id"], ["lon", "inserted_at"],
                                    TR.time_bucket("inserted_at", 600), prefix="p_")
    spread = spread.select("id", F.col("p_lon").alias("a"), F.col("p_inserted_at").alias("b"))
    assert sorted(plain.collect()) == sorted(spread.collect())


def test_spread_positions_equal_row_numbers(spark, data_dir):
    p = _pings(spark, data_dir)
    fwd = Window.partitionBy("visit_id").orderBy("inserted_at", "id")
    back = Window.partitionBy("visit_id").orderBy(F.col("inserted_at").desc(), F.col("id").desc())
    plain = p.select("id", F.row_number().over(fwd).alias("f"), F.row_number().over(back).alias("l"))
    spread = W.with_positions_spread(p, "visit_id", ["inserted_at", "id"],
                                     TR.time_bucket("inserted_at", 600), "f", "l").select("id", "f", "l")
    assert sorted(plain.collect()) == sorted(spread.collect())


def test_gap_percentiles_equal_builtin(spark, data_dir):
    hops = TR.with_phases(TR.with_hops(_pings(spark, data_dir)))
    seconds, fractions = F.col("seconds_between_nodes"), [p for _, p in TR.GAP_PERCENTILES]
    scopes = [("", F.lit(True)), *((suffix, F.col("phase") == label) for label, suffix in TR.PHASES)]
    want = {row[0]: row[1:] for row in hops.groupBy("visit_id").agg(*(
        F.percentile(F.when(hit, seconds), fractions) for _, hit in scopes)).collect()}
    got = TR.gap_percentiles(hops, phase_col="phase").collect()
    for row in got:
        for (suffix, _), expected in zip(scopes, want[row.visit_id]):
            found = [row[stem + suffix] for stem, _ in TR.GAP_PERCENTILES]
            assert expected is None and found == [None] * len(found) or all(
                abs(a - b) <= 1e-9 * max(1, b) for a, b in zip(found, expected))
    assert {row.visit_id for row in got} == {v for v, p in want.items() if p[0]}


def test_spread_lag_handles_a_single_long_track(spark):
    base = dt.datetime(2022, 1, 1)
    rows = [(i, "v", base + dt.timedelta(minutes=7 * i), float(i), 0.0) for i in range(400)]
    p = spark.createDataFrame(rows, "id long, visit_id string, inserted_at timestamp_ntz, lon double, lat double")
    out = W.with_previous_spread(p, "visit_id", ["inserted_at", "id"], ["lon"],
                                 TR.time_bucket("inserted_at", 3600))
    got = {r.id: r.prev_lon for r in out.collect()}
    assert got == {i: (None if i == 0 else float(i - 1)) for i in range(400)}


def test_spread_lead_equals_window_lead(spark, data_dir):
    p = _pings(spark, data_dir)
    w = Window.partitionBy("visit_id").orderBy("inserted_at", "id")
    plain = p.select("id", F.lead("lat").over(w).alias("a"))
    spread = W.with_previous_spread(p, "visit_id", ["inserted_at", "id"], ["lat"],
                                    TR.time_bucket("inserted_at", 600), prefix="n_", following=True)
    assert sorted(plain.collect()) == sorted(spread.select("id", F.col("n_lat").alias("a")).collect())


def test_spread_running_sum_and_next_value(spark, data_dir):
    p = _pings(spark, data_dir).withColumn("m", F.when(F.col("type").isNotNull(), F.col("inserted_at")))
    order = ["inserted_at", "id"]
    run = Window.partitionBy("visit_id").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    ahead = Window.partitionBy("visit_id").orderBy(*order).rowsBetween(0, Window.unboundedFollowing)
    plain = p.select("id", F.sum(F.col("type").isNotNull().cast("int")).over(run).alias("n"),
                     F.first("m", ignorenulls=True).over(ahead).alias("nx"))
    bucket = TR.time_bucket("inserted_at", 600)
    spread = W.running_sum_spread(p, "visit_id", order, F.col("type").isNotNull().cast("int"), bucket, "n")
    spread = W.next_value_spread(spread, "visit_id", order, F.col("m"), bucket, "nx")
    assert sorted(plain.collect()) == sorted(spread.select("id", "n", "nx").collect())


def test_approx_percentiles_within_rank_bound(spark, data_dir):
    hops = TR.with_hops(_pings(spark, data_dir))
    approx = {r.visit_id: r for r in TR.approx_gap_percentiles(hops).collect()}
    values: dict = {}
    for r in hops.select("visit_id", "seconds_between_nodes").collect():
        values.setdefault(r.visit_id, [])
        if r.seconds_between_nodes is not None:
            values[r.visit_id].append(r.seconds_between_nodes)
    assert set(approx) == set(values)
    for vid, vals in values.items():
        a = approx[vid]
        assert a.hops == len(vals)
        if not vals:
            assert a.p50 is None
            continue
        vals.sort()
        n = len(vals)
        for p, got in ((0.1, a.p10), (0.25, a.p25), (0.5, a.p50), (0.75, a.p75), (0.9, a.p90)):
            ranks = [i + 1 for i, v in enumerate(vals) if v == got]
            assert ranks and any(abs(r - p * n) <= 0.01 * n + 1 for r in ranks)
