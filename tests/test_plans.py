"""Physical plans: no pair products, no row-at-a-time Python, no single-partition windows or
exchanges, pruned scans and pushed filters."""

import datetime as dt
import os

import pytest

from carelog.plans import flow, history, loads, tracks


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_ping_scans_read_only_needed_columns(spark, data_dir):
    plan = _plan(tracks.track_hops(spark, os.path.join(data_dir, "sf0.01")))
    schemas = [line for line in plan.splitlines() if "pings.parquet" in line and "ReadSchema" in line]
    assert schemas
    for line in schemas:
        read = line.split("ReadSchema: ")[1]
        assert "accuracy" not in read and "activity_type" not in read and "odometer" not in read


def test_day_extract_pushes_its_range_to_the_scan(spark, data_dir):
    plan = _plan(loads.scheduled_day_extract(spark, os.path.join(data_dir, "sf0.01")))
    pushed = [line for line in plan.splitlines() if "PushedFilters" in line]
    assert any("scheduled_for" in line for line in pushed)


def test_change_log_shares_one_exchange_by_visit(spark, data_dir):
    plan = _plan(flow.state_reconstruction(spark, os.path.join(data_dir, "sf0.01")))
    exchanges = [line for line in plan.splitlines() if "Exchange hashpartitioning" in line]
    assert len(exchanges) == 1 and "visit_id" in exchanges[0]


def test_history_is_not_broadcast_to_its_extracts(spark, scratch, monkeypatch):
    written, upsert = [], history.BA.upsert_latest
    monkeypatch.setattr(history.BA, "upsert_latest",
                        lambda s, rows, *a: (written.append(_plan(rows)), upsert(s, rows, *a))[1])
    for day, vehicle in ((1, "car"), (2, "bike")):
        extract = spark.createDataFrame([("w1", vehicle)], "worker_id string, vehicle string")
        history.load_extract(spark, extract, scratch, "worker_id", ["vehicle"], dt.datetime(2022, 1, day))
    assert "Join" in written[1] and "Broadcast" not in written[1]
