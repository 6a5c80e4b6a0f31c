"""Edge cases of the operators on small hand-built rows, with answers worked out by hand."""

import datetime as dt
import random

import pytest
from pyspark.sql import Row
from pyspark.sql import functions as F

from carelog.functions import geo as G
from carelog.functions import time as TM
from carelog.operators import events as EV
from carelog.operators import joins as JN
from carelog.operators import tracks as TR
from carelog.operators import windows as W


def T(h, m=0, s=0, us=0, day=1):
    return dt.datetime(2022, 1, day, h, m, s, us)


def test_forward_and_backward_fill(spark):
    df = spark.createDataFrame([(1, i, v) for i, v in enumerate([None, "a", None, "b", None])],
                               "k int, i int, v string")
    out = df.select("i", W.forward_fill("v", "k", "i").alias("f"),
                    W.backward_fill("v", "k", "i").alias("b")).orderBy("i").collect()
    assert [r.f for r in out] == [None, "a", "a", "b", "b"]
    assert [r.b for r in out] == ["a", "a", "b", "b", None]


def test_run_number_starts_at_zero(spark):
    df = spark.createDataFrame([(1, i, f) for i, f in enumerate([False, False, True, False, True])],
                               "k int, i int, f boolean")
    out = df.select("i", W.run_number(F.col("f"), "k", "i").alias("r")).orderBy("i").collect()
    assert [r.r for r in out] == [0, 0, 1, 1, 2]


def test_rolling_mean_and_nonzero(spark):
    df = spark.createDataFrame([(i, v) for i, v in enumerate([1, 2, 3, 4, 5])], "d int, v long")
    out = W.rolling_mean(df, "d", ["v"], 2, 1).collect()
    assert [r.v_mean for r in out] == [4.5, 3.5, 2.5]
    df = spark.createDataFrame([(i, v) for i, v in enumerate([1, 2, 0, 0, 4])], "d int, v long")
    out = W.rolling_mean(df, "d", ["v"], 2, 1, skip_zero=True).collect()
    assert [r.v_mean for r in out] == [4.0, 0.0, 2.0]


def _log(spark, rows):
    schema = ("visit_id string, event_id string, account_id string, action string, "
              "inserted_at timestamp_ntz, dac string, dbc string")
    return EV.change_fields(spark.createDataFrame(rows, schema))


def test_toggle_state_example(spark):
    # (before, after) vehicle pairs: (NULL, NULL), (NULL, car), (NULL, NULL), (car, NULL)
    rows = [("v", "1", None, "updated", T(1), "{}", "{}"),
            ("v", "2", None, "updated", T(2), '{"required_vehicle_type": "car"}', "{}"),
            ("v", "3", None, "updated", T(3), "{}", "{}"),
            ("v", "4", None, "updated", T(4), '{"required_vehicle_type": null}',
             '{"required_vehicle_type": "car"}')]
    out = EV.toggle_state(_log(spark, rows)).orderBy("event_id").collect()
    assert [r.transpo_after_event for r in out] == ["Non-Transpo", "Transpo", "Transpo", "Non-Transpo"]
    assert out[0].transpo_at_event is None


def test_json_null_never_clears_and_bad_json_is_null(spark):
    rows = [("v", "1", None, "inserted", T(1), '{"state": "pending", "is_virtual": false}', None),
            ("v", "2", None, "updated", T(2), '{"state": null, "is_virtual": "true"}', None),
            ("v", "3", None, "updated", T(3), "not json", None)]
    out = EV.reconstruct_state(_log(spark, rows)).orderBy("event_id").collect()
    assert [r.visit_status_after_event for r in out] == ["pending"] * 3
    assert [r.is_virtual_after_event for r in out] == [False] * 3
    assert out[0].visit_status_at_event is None and out[1].visit_status_at_event == "pending"


def test_assignment_episodes_example(spark):
    # Unassigned pending insert, reschedule by an unknown account, acceptance by worker w.
    rows = [("v", "1", "m", "inserted", T(1), '{"state": "pending", "worker_id": null}', "{}"),
            ("v", "2", "x", "rescheduled", T(2), '{"scheduled_for": "2022-01-09T10:00:00"}', "{}"),
            ("v", "3", "aw", "accepted", T(3), '{"state": "accepted", "worker_id": "w"}',
             '{"state": "pending"}')]
    accounts = spark.createDataFrame([("aw", None, "worker", T(0))],
                                     "id string, permissions string, kind string, inserted_at timestamp_ntz")
    versions = spark.createDataFrame([("s1", "w", "aw")], "snapshot_id string, worker_id string, account_id string")
    df = EV.reconstruct_state(_log(spark, rows))
    df = EV.classify_actor(df, EV.account_flags(accounts, versions))
    df = EV.attribute_episodes(EV.assignment_episodes(df))
    out = df.orderBy("event_id").collect()
    assert [r.worker_episode for r in out] == [0, 1, 1]
    assert [r.worker_id_of_flow for r in out] == [None, "w", "w"]
    assert [r.actor for r in out] == ["other", "other", "worker"]


def test_expand_days_after_as_of_gives_nothing(spark):
    df = spark.createDataFrame([(dt.date(2022, 2, 1), dt.date(2022, 3, 1))], "lo date, hi date")
    assert JN.expand_days(df, "lo", "hi", F.lit(dt.date(2022, 1, 1))).count() == 0


def test_point_in_time_join_boundary(spark):
    ev = spark.createDataFrame([("w", T(5))], "w string, t timestamp_ntz")
    versions = spark.createDataFrame([("w", "s1", T(1), T(5)), ("w", "s2", T(5), None)],
                                     "worker_id string, sid string, lo timestamp_ntz, hi timestamp_ntz")
    both = JN.point_in_time_join(ev, versions, [("w", "worker_id")], "t", "lo", "hi", as_of=F.lit(T(23)))
    assert both.count() == 2
    left = JN.point_in_time_join(ev, versions, [("w", "worker_id")], "t", "lo", "hi",
                                 as_of=F.lit(T(23)), closed="left")
    assert [r.sid for r in left.select("r.sid").collect()] == ["s2"]


def test_interval_join_null_end_never_matches(spark):
    ev = spark.createDataFrame([("v", T(5))], "v string, t timestamp_ntz")
    bonus = spark.createDataFrame([("v", T(1), None)], "v string, lo timestamp_ntz, hi timestamp_ntz")
    out = JN.interval_join(ev, bonus, [("v", "v")], "t", "lo", "hi").collect()
    assert len(out) == 1 and out[0][2] is None


def _pings(spark, rows):
    return spark.createDataFrame(rows, "id long, visit_id string, inserted_at timestamp_ntz, lon double, "
                                       "lat double, type string, odometer double")


def test_phases_at_markers_and_without_markers(spark):
    p = _pings(spark, [(1, "v", T(1), 0.0, 0.0, "commute", 1.0), (2, "v", T(2), 0.0, 0.0, "start", 2.0),
                       (3, "v", T(3), 0.0, 0.0, "complete", 3.0), (4, "w", T(1), 0.0, 0.0, None, None)])
    out = {r.id: r.phase for r in TR.with_phases(p).collect()}
    assert out == {1: "commute", 2: "visit", 3: "visit", 4: "post_visit"}


def test_coverage_slices_example(spark):
    # Visit phase of 12.0 minutes; pings at 0, 4.0, 4.1 and 12.0 minutes.
    base = T(10)
    minutes = [0, 4.0, 4.1, 12.0]
    rows = [(i, "v", base + dt.timedelta(minutes=m), 0.0, 0.0, None, None) for i, m in enumerate(minutes)]
    rows += [(10, "v", base, 0.0, 0.0, "start", None), (11, "v", base + dt.timedelta(minutes=12), 0.0, 0.0,
                                                       "complete", None)]
    sliced = TR.with_slices(TR.with_phases(_pings(spark, rows)))
    got = {r.id: (r.slice, r.buckets) for r in sliced.where("id < 10").collect()}
    assert got == {0: (1, 3), 1: (1, 3), 2: (2, 3), 3: (3, 3)}
    summary = TR.coverage_summary(sliced).collect()[0]
    assert summary.in_visit_buckets == 3 and summary.in_visit_location_coverage == 1.0


def test_slice_uses_exact_integers(spark):
    # 15.0 minute phase: an offset of 10.0 minutes lies on a boundary and stays in slice 2.
    base = T(10)
    rows = [(1, "v", base, 0.0, 0.0, "start", None),
            (2, "v", base + dt.timedelta(minutes=10), 0.0, 0.0, None, None),
            (3, "v", base + dt.timedelta(minutes=15), 0.0, 0.0, "complete", None)]
    sliced = TR.with_slices(TR.with_phases(_pings(spark, rows)))
    assert sliced.where("id = 2").collect()[0].slice == 2


def test_known_distances(spark):
    p = _pings(spark, [(1, "v", T(1), 0.0, 0.0, None, None), (2, "v", T(2), 0.001, 0.0, None, None),
                       (3, "v", T(3), 0.001, 0.0, None, None), (4, "v", T(4), None, 1.0, None, None)])
    out = {r.id: r.meters_between_nodes for r in TR.with_hops(p).collect()}
    assert out == {1: None, 2: 111.319, 3: 0.0, 4: None}


def test_native_geodesic_matches_iterated_formula(spark):
    import numpy as np

    rng = np.random.default_rng(7)
    n = 300
    lon1, lat1 = rng.uniform(-180, 180, n), rng.uniform(-80, 80, n)
    dlon, dlat = rng.uniform(-5, 5, n), rng.uniform(-5, 5, n)
    lon2, lat2 = lon1 + dlon, np.clip(lat1 + dlat, -89, 89)
    expect, _ = G.vincenty_batch(lon1, lat1, lon2, lat2)
    df = spark.createDataFrame([tuple(map(float, t)) for t in zip(lon1, lat1, lon2, lat2)],
                               "a double, b double, c double, d double")
    got = [r.m for r in G.with_geodesic_metres(df, "a", "b", "c", "d", "m").collect()]
    assert np.allclose(got, expect, rtol=1e-9, atol=1e-6)


def test_plane_angle(spark):
    df = spark.createDataFrame([(1.0, 1.0, 0.0, 0.0), (1.0, 0.0, 0.0, 0.0)], "x double, y double, px double, py double")
    out = [r.a for r in df.select(G.plane_angle("x", "y", "px", "py").alias("a")).collect()]
    assert out[0] == pytest.approx(45.0) and out[1] is None


def test_elapsed_time_and_rounding(spark):
    df = spark.createDataFrame([(T(0, 0, 0, 900000), T(0, 0, 1, 100000))], "a timestamp_ntz, b timestamp_ntz")
    r = df.select(TM.seconds_between("a", "b").alias("s"), TM.boundaries_seconds("a", "b").alias("n"),
                  TM.round_micros(F.lit(-90_000_000), 60_000_000, 1).alias("m")).collect()[0]
    assert r.s == pytest.approx(0.2) and r.n == 1 and r.m == -1.5


def test_geodesic_udf_runs(spark):
    df = spark.createDataFrame([Row(a=0.0, b=0.0, c=0.001, d=0.0), Row(a=1.0, b=1.0, c=1.0, d=1.0)])
    out = df.select(G.vincenty_udf("a", "b", "c", "d").alias("v")).collect()
    assert round(out[0].v.metres, 3) == 111.319 and out[1].v.iterations == 0


def test_column_set_operators(spark):
    from carelog.operators import columns as C

    df = spark.createDataFrame([(1, "a", True), (1, None, None), (2, "b", False)], "K int, Name string, F boolean")
    assert C.select_except(df, ["name"]).columns == ["k", "f"]
    flags = {r.K: r.any_f for r in C.any_flag(df, ["K"], F.col("F"), "any_f").collect()}
    assert flags == {1: True, 2: False}
    counts = {r.K: r.n for r in df.groupBy("K").agg(C.count_where(F.col("F")).alias("n")).collect()}
    assert counts == {1: 1, 2: 0}


def test_append_table_creates_then_appends(spark, scratch):
    import os

    from carelog.sources import writes

    target = os.path.join(scratch, "t")
    writes.append_table(spark, spark.range(2), target)
    out = writes.append_table(spark, spark.range(2, 3), target)
    assert sorted(r.id for r in out.collect()) == [0, 1, 2]


def test_date_dimension_parts(spark):
    from carelog.operators.calendar import date_dimension

    r = date_dimension(spark, dt.date(2024, 1, 3), 1).collect()[0]
    assert (r.week_date, r.month_date, r.day_of_week, r.week_of_year, r.month_name, r.quarter) == (
        dt.date(2024, 1, 1), dt.date(2024, 1, 1), "Wed", 1, "Jan", 1)


def test_partitioned_query_source_needs_bounds(spark):
    from carelog.sources.jdbc import read_query

    with pytest.raises(ValueError):
        read_query(spark, "jdbc:none", "select 1", partition_column="id")


def test_binned_interval_join_equals_the_plain_one(spark):
    rng = random.Random(5)
    start = dt.datetime(1969, 12, 30)

    def moment(days):
        return start + dt.timedelta(seconds=rng.randrange(int(days * 86400)), microseconds=rng.choice([0, 1, 999_999]))

    events = [(rng.choice(["a", "a", "b", None]), n, rng.choice([moment(3), moment(900), None])) for n in range(150)]
    events += events[:5]
    spans = []
    for n in range(120):
        lo = rng.choice([moment(3), moment(900)])
        length = rng.choice([0, 1, 3599, 3600, 3601, 57600, 10 ** 6, 10 ** 8, -5])
        hi = rng.choice([lo + dt.timedelta(seconds=length)] * 4 + [None, dt.datetime(9999, 9, 9)])
        spans.append((rng.choice(["a", "b", None]), n, lo, hi))
    spans += [("a", 900, e[2], e[2]) for e in events[:9] if e[2]]  # an interval of a single moment
    left = spark.createDataFrame(events, "k string, event int, t timestamp_ntz")
    right = spark.createDataFrame(spans, "key string, span int, lo timestamp_ntz, hi timestamp_ntz")
    for closed in ("both", "left"):
        for how in ("left", "inner"):
            plain, binned = (
                sorted(map(str, join(left, right, [("k", "key")], "t", "lo", "hi", closed, how).collect()))
                for join in (JN.interval_join, JN.interval_join_spread))
            assert plain == binned and len(plain) > 150
