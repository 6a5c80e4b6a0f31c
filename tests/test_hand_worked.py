"""Jobs on a few rows whose results are worked out by hand. All rows are made up for the tests."""

import datetime as dt
import os
from decimal import Decimal

import pytest

from carelog.plans import connections, flow, history, hours, releases, tracks
from carelog.sources import writes

SCHEMAS = {
    "visits": "id string, member_id string, worker_id string, state string, is_virtual boolean,"
              " scheduled_for timestamp_ntz, visit_distance double, started_at timestamp_ntz,"
              " completed_at timestamp_ntz, inserted_at timestamp_ntz",
    "pings": "id long, visit_id string, account_id string, inserted_at timestamp_ntz, lon double,"
             " lat double, type string, odometer double, activity_type string",
    "worker_versions": "snapshot_id string, worker_id string, account_id string, vehicle string,"
                       " applicant_data string, insurance_approved_by_id string,"
                       " valid_from timestamp_ntz",
    "members": "id string, organization_name string, business_id string, state string,"
               " county string, county_state string",
    "tasks": "id string, requires_vehicle boolean, allowed_by array<string>",
    "visit_tasks": "id long, visit_id string, task_id string",
    "visit_ratings": "id long, visit_id string, additional_tasks_completed string,"
                     " inserted_at timestamp_ntz",
    "visit_map_distances": "id long, visit_id string, commute_miles_one_way double,"
                           " inserted_at timestamp_ntz",
    "accounts": "id string, permissions string",
    "visit_events": "id string, visit_id string, account_id string, worker_id string, action string,"
                    " reason_code string, reason_description string, inserted_at timestamp_ntz,"
                    " updated_at timestamp_ntz, data_after_change string, data_before_change string",
    "connections": "id string, member_id string, worker_id string, valid_from timestamp_ntz,"
                   " valid_to timestamp_ntz, inserted_at timestamp_ntz, source string",
    "priority_bonuses": "id long, visit_id string, amount_in_cents long, inserted_at timestamp_ntz,"
                        " valid_until timestamp_ntz",
    "member_messages": "id long, visit_id string, recipient string, channel string, notification_name string,"
                       " status string, params string, body string, inserted_at timestamp_ntz,"
                       " updated_at timestamp_ntz",
    "visit_comments": "id long, visit_id string, creator_id string, content string, inserted_at timestamp_ntz,"
                      " updated_at timestamp_ntz",
    "ui_events": "id string, event string, visit_id string, user_id string, context_traits_worker_id string,"
                 " original_timestamp timestamp, latitude double, longitude double",
    "member_status_log": "id long, member_id string, old_status string, new_status string,"
                         " inserted_at timestamp_ntz",
}


def at(hour, minute=0, day=5, month=3):
    return dt.datetime(2022, month, day, hour, minute)


def event(name, hour, account, action, after, worker=None):
    return (name, "v1", account, worker, action, None, None, at(hour), at(hour), after, None)


ROWS = {
    "visits": [("v1", "m1", "w1", "completed", False, at(10), 3218.0, at(10), at(12), at(1)),
               ("v2", "m1", "w1", "reviewed", False, at(12), None, at(11), at(13), at(1)),
               ("v3", "m1", "w1", "cancelled", False, at(12), 1609.0, at(12), at(14), at(1))],
    # along the equator, where a thousandth of a degree is 111.319 metres
    "pings": [(1, "v1", "a1", at(10), 0.0, 0.0, "commute", 0.0, "in_vehicle"),
              (2, "v1", "a1", at(10, 10), 0.001, 0.0, None, None, "in_vehicle"),
              (3, "v1", "a1", at(10, 20), 0.002, 0.0, "start", 1609.0, "walking"),
              (4, "v1", "a2", at(10, 30), 0.003, 0.0, None, None, "in_vehicle"),
              (5, "v1", "a1", at(10, 40), 0.005, 0.0, "complete", 4827.0, "in_vehicle"),
              (6, "v1", "a1", at(10, 50), 0.005, 0.0, None, None, "walking")],
    "worker_versions": [("s1", "w1", "a1", None, None, None, at(1)),
                        ("s2", "w1", "a1", "car", '{"applicant": {"data": '
                         '{"drivers_license_number": "made-up"}}}', "i1", at(2))],
    "members": [("m1", " Org ", "b1", None, None, None), ("m2", "Org", None, None, None, None)],
    "tasks": [("t1", True, ["b1", "b1"]), ("t2", False, ["b2"]), ("t3", None, None)],
    "visit_tasks": [(1, "v1", "t1"), (2, "v1", "t1"), (3, "v1", "t2"), (4, "v2", None)],
    "visit_ratings": [(1, "v1", "Drove or ran an errand for the member: Yes", at(12))],
    "visit_map_distances": [(1, "v1", 5.0, at(9)), (2, "v1", None, at(9)), (3, "v2", 4.0, at(9))],
    "accounts": [("a1", None), ("staff", '{"admin": true}')],
    "visit_events": [
        event("e1", 9, "staff", "inserted",
              '{"state": "pending", "scheduled_for": "2022-03-05T12:00:00"}'),
        event("e2", 10, "a1", "accepted", '{"state": "accepted", "worker_id": "w1"}', "w1"),
        event("e3", 12, "a1", "worker_cancelled", '{"state": "pending"}'),
        event("e3", 12, "a1", "worker_cancelled", '{"state": "pending"}'),
        event("e4", 13, "a3", "accepted", '{"state": "accepted", "worker_id": "w2"}')],
    # made before, between and at the pair's completions, at 12 and 13 o'clock
    "connections": [("c1", "m1", "w1", at(9), None, at(9), "x"), ("c2", "m1", "w1", at(12, 30), None, at(9), "x"),
                    ("c3", "m1", "w1", at(13), None, at(9), "x"), ("c4", "m2", "w1", at(9), None, at(9), None)],
    "priority_bonuses": [(1, "v1", 250, at(9, 30), at(11)), (2, "v1", 1, at(12, 30), at(13)),
                         (3, "v1", 5, at(8), None), (4, "v2", None, at(9), at(10))],
    "member_messages": [
        (1, "v1", "Account a1", "PN", "reminder", "SENT", None, "hi", at(8), at(9)),
        (2, "v1", "555", "SMS", "reminder", "sent", None, "hi", at(8), at(9)),
        (3, None, "555", "IVR", "call", "busy", '{"visit_id": "v1", "reason": "late"}', None, at(8), at(8))],
    "visit_comments": [(1, "v1", "staff", "late (vs_no_show) then VS_X", at(8), at(8)), (2, "v1", "staff", "", at(8), at(8))],
    "ui_events": [("u1", "yes_cancel_clicked", "v1", "a1", "w1", at(12), 1.0, None)],
    "member_status_log": [
        (1, "m1", None, "active_paid", at(1, day=5, month=1)),
        (2, "m1", "active_paid", "paused", at(1, day=10, month=3)),
        (3, "m2", None, "active", at(1, day=31, month=1)),
        (4, "m2", "active", "inactive", at(1, day=3, month=2)),
        (5, "m2", "inactive", "active", at(1, day=4, month=2)),
        (6, "m9", None, "active", at(1, day=30, month=6))],
}


@pytest.fixture(scope="module")
def root(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("tables"))
    for name, rows in ROWS.items():
        spark.createDataFrame(rows, SCHEMAS[name]).coalesce(1).write.parquet(
            os.path.join(folder, f"{name}.parquet"))
    return folder


def found(df, *cols):
    """Rows as tuples in a fixed order, with fractions to three places."""
    rows = (df.select(*cols) if cols else df).collect()
    return sorted((tuple(round(x, 3) if isinstance(x, float) else x for x in row) for row in rows),
                  key=str)


def test_marker_summary(spark, root):
    assert found(tracks.marker_summary(spark, root)) == [
        ("v1", "commute", 1, at(10), at(10), 0.0, 0.0),
        ("v1", "complete", 1, at(10, 40), at(10, 40), 4827.0, 4827.0),
        ("v1", "start", 1, at(10, 20), at(10, 20), 1609.0, 1609.0)]
    assert found(tracks.duplicate_markers(spark, root)) == []


def test_phases_and_offsets(spark, root):
    assert [row[1] for row in found(tracks.phase_by_markers(spark, root), "id", "phase")] == [
        "commute", "commute", "visit", "visit", "visit", "post_visit"]
    offsets = found(tracks.phase_offsets(spark, root), "id", "vpntype_commute_minutes",
                    "vpntype_visit_minutes", "seconds_from_start_marker")
    assert offsets[0] == (1, 20.0, 20.0, -1200.0) and offsets[5] == (6, 20.0, 20.0, 1800.0)


def test_activity_rollup(spark, root):
    got = found(tracks.activity_rollup(spark, root), "worker_id", "activity_type", "part_of_visit",
                "count", "seconds", "meters")
    assert got == sorted([
        ("w1", "in_vehicle", "commute", 2, 600.0, 111.319),
        ("w1", "walking", "visit", 1, 600.0, 111.319),
        (None, "in_vehicle", "visit", 1, 600.0, 111.319),
        ("w1", "in_vehicle", "visit", 1, 600.0, 222.639),
        ("w1", "walking", "post_visit", 1, 600.0, 0.0)], key=str)


def test_driven_visits(spark, root):
    assert found(tracks.driven_visit_audit(spark, root)) == [
        ("v1", "a1", 1, 600.0, 222.639, "car", "Has DL", True, 2, True, True),
        ("v1", "a2", 1, 600.0, 111.319, None, None, None, 2, True, True)]


def test_driving_eligibility(spark, root):
    """The member's permission holds on every visit, also where no task is booked."""
    assert found(tracks.driving_eligibility(spark, root)) == [
        ("v1", "m1", "w1", "car", "Has DL", True, 2, True),
        ("v2", "m1", "w1", "car", "Has DL", True, 0, True),
        ("v3", "m1", "w1", "car", "Has DL", True, None, True)]


def test_activity_types_carry_the_driving_context(spark, root):
    rows = tracks.visit_activity_types(spark, root, dt.date(2022, 3, 5))
    assert found(rows.where("worker_id = 'w1'").select(
        "visit_id", "vehicle", "dl_number_label", "has_insurance_approval", "tasks_requiring_vehicle",
        "business_allows_driving", "transport_answer").distinct()) == [
        ("v1", "car", "Has DL", True, 2, True, True)]


def test_monthly_mileage(spark, root):
    names = [f"{part}_miles_{by}" for part in ("commute", "in_visit") for by in ("app", "odometer", "gps")]
    assert found(tracks.worker_mileage_monthly(spark, root), "worker_id", "month", "visits", *names) == [
        ("w1", dt.date(2022, 3, 1), 2, 4.0, 1.0, round(111.319 / 1609, 3), 2.0, 2.0,
         round(445.277 / 1609, 3))]


def test_assignment_outcomes(spark, root):
    assert found(flow.assignment_outcomes(spark, root)) == [
        ("v1", 0, None, None, 1, at(9), at(9), 1.0, "inserted", "admin", "pending", 3.0),
        ("v1", 1, "w1", False, 2, at(10), at(12), 3.0, "worker_cancelled", "worker", "pending", 0.0),
        ("v1", 2, "w2", False, 1, at(13), at(13), None, "accepted", "other", "accepted", -1.0)]


def test_bonus_outcomes(spark, root):
    assert found(flow.bonus_outcomes(spark, root)) == sorted([
        (1, "v1", Decimal("2.50"), "pending", at(10), "w1", 0.5, True),
        (2, "v1", Decimal("0.01"), "pending", at(13), None, 0.5, False),
        (3, "v1", Decimal("0.05"), None, None, None, None, None),
        (4, "v2", None, None, None, None, None, None)], key=str)


def test_double_booked_stretches(spark, root):
    assert found(hours.double_booked_stretches(spark, root)) == [
        ("w1", at(10), at(13), 2, 1, 2, 240.0, 180.0)]


def test_start_distance(spark, root):
    assert found(tracks.visit_start_distance(spark, root)) == [
        ("v1", "m1", "w1", 0.002, 0.0, 1, 0.002, 0.0, 0.0)]


def test_published_models_hold_no_personal_columns(spark, root, scratch):
    catalog = found(releases.source_model_release(spark, root, scratch).where("model <> 'member_messages'"))
    columns = {name: [row[1:] for row in sorted(catalog, key=lambda r: r[2]) if row[0] == name]
               for name in ("visit_comments", "ui_events")}
    assert columns["visit_comments"] == [
        ("id", 1, 2, 2), ("visit_id", 2, 2, 2), ("creator_id", 3, 2, 2), ("inserted_at", 4, 2, 2),
        ("updated_at", 5, 2, 2)]
    assert [row[0] for row in columns["ui_events"]] == [
        "id", "event", "visit_id", "user_id", "context_traits_worker_id", "original_timestamp"]
    for name, personal in releases.PERSONAL.items():
        assert not set(personal) & set(writes.read_table(spark, os.path.join(scratch, name)).columns)


def test_harmonized_events(spark, root):
    rows = flow.event_harmonize(spark, root).where("event_source <> 'visit_event'")
    assert found(rows, "event_source", "event_id", "visit_id", "account_id", "worker_id", "action",
                 "reason_code", "reason_description", "inserted_at") == [
        ("communication_logs", "1", "v1", "a1", None, "PN", "reminder", None, at(8)),
        ("ivr_calls", "3", "v1", None, None, "call", "BUSY", "late", at(8)),
        ("segment_events", "u1", "v1", "a1", "w1", "yes_cancel_clicked", None, None, at(12)),
        ("visit_comments", "1", "v1", "staff", None, "vs_comment", "VS_NO_SHOW)", None, at(8))]
    assert flow.event_harmonize(spark, root).where("event_source = 'visit_event'").count() == 4


def test_connections_know_their_pairs_visits(spark, root):
    assert found(connections.connection_state_by_pair(spark, root), "id", "visits_completed_at_connect",
                 "first_completed_at_after_connection") == [
        ("c1", None, at(12)), ("c2", 1, at(13)), ("c3", 2, None), ("c4", None, None)]
    metrics = found(connections.connection_metrics_view(spark, root), "id", "completed_visits",
                    "latest_visit_completed_at", "connection_rank")
    assert set(metrics) == {("c1", 2, at(13), 1), ("c2", 2, at(13), 2), ("c3", 2, at(13), 3), ("c4", 0, None, 1)}


def test_history_grows_by_what_changed(spark, scratch):
    extracts = [(at(0, day=1), [("w1", "car"), ("w2", None)]), (at(0, day=2), [("w1", "car")]),
                (at(0, day=3), [("w1", "Car"), ("w2", None), ("w3", "bike")]), (at(0, day=4), [("w1", "car")])]
    for moment, rows in [*extracts, extracts[-1]]:
        df = spark.createDataFrame(rows, "worker_id string, vehicle string")
        table = history.load_extract(spark, df, scratch, "worker_id", ["vehicle"], moment)
    assert found(table) == sorted([
        ("w1", "car", at(0, day=1), at(0, day=3)), ("w1", "Car", at(0, day=3), at(0, day=4)),
        ("w1", "car", at(0, day=4), None), ("w2", None, at(0, day=1), None),
        ("w3", "bike", at(0, day=3), None)], key=str)
