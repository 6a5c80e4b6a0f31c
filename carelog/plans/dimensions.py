"""Dimension and feed clean-up jobs: accounts, members, worker snapshots, messages, comments and
app taps."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelog.functions import json as J
from carelog.functions import text as TX
from carelog.operators import windows as W
from carelog.sources.tables import load

#: Where a worker application keeps the driver's licence number.
LICENCE_PATH = "$.applicant.data.drivers_license_number"
#: What replaces a licence number before anything is written.
LICENCE_LABEL = "Has DL"


def admin_accounts(spark: SparkSession, root: str) -> DataFrame:
    """Admin and bot flags of every account, read from its permission document as text."""
    acc = load(spark, root, "accounts")
    return acc.select("id", "kind",
                      J.text_equals("permissions", "$.admin", "true").alias("is_admin"),
                      J.text_equals("permissions", "$.bot", "true").alias("is_bot"))


def member_geography_clean(spark: SparkSession, root: str) -> DataFrame:
    """Member home geography and organisation trimmed, state codes upper-cased, county labels
    built only when both parts are present."""
    m = load(spark, root, "members")
    state = F.upper(TX.strip("state"))
    return m.select("id", state.alias("state_code"), TX.strip("organization_name").alias("organization"),
                    F.concat(TX.strip("county"), F.lit(", "), state).alias("county_label"),
                    "county_state")


def current_worker_versions(versions: DataFrame) -> DataFrame:
    """Each worker's newest snapshot: latest ``valid_from``, ties to the larger snapshot id."""
    return W.latest_per_key(versions, ["worker_id"],
                            [F.col("valid_from").desc(), F.col("snapshot_id").desc()])


def current_worker_version(spark: SparkSession, root: str) -> DataFrame:
    """Each worker's newest snapshot row, all columns unchanged."""
    return current_worker_versions(load(spark, root, "worker_versions"))


def worker_licence_redaction(spark: SparkSession, root: str) -> DataFrame:
    """Worker snapshots with the licence number replaced by a presence label."""
    wv = load(spark, root, "worker_versions")
    return wv.select("snapshot_id", "worker_id", "vehicle", "insurance_approved_by_id",
                     F.col("insurance_approved_by_id").isNotNull().alias("has_insurance_approval"),
                     F.when(J.has_value("applicant_data", LICENCE_PATH), F.lit(LICENCE_LABEL))
                     .alias("dl_number_label"))


def visit_enrichment(spark: SparkSession, root: str) -> DataFrame:
    """Each visit with its member's home geography and organisation and the assigned worker's
    current vehicle (from open snapshots only)."""
    visits = load(spark, root, "visits").select(F.col("id").alias("visit_id"), "member_id",
                                                "worker_id", "state", "scheduled_for")
    members = load(spark, root, "members").select(
        F.col("id").alias("__mid"), F.col("state").alias("member_state"),
        F.col("county_state").alias("member_county_state"),
        F.col("organization_name").alias("member_organization_name"))
    open_versions = load(spark, root, "worker_versions").where(F.col("valid_to").isNull())
    current = current_worker_versions(open_versions).select(
        F.col("worker_id").alias("__wid"), F.col("vehicle").alias("worker_vehicle"))
    out = (visits.join(members, F.col("member_id") == F.col("__mid"), "left")
           .join(current, F.col("worker_id") == F.col("__wid"), "left"))
    return out.drop("__mid", "__wid")


def push_recipient_account(spark: SparkSession, root: str) -> DataFrame:
    """The account each push notification went to, and whether that account is known."""
    mm = load(spark, root, "member_messages").where(F.col("channel") == "PN")
    out = mm.select("id", "visit_id", "recipient", TX.id_after_prefix("recipient").alias("account_id"))
    known = load(spark, root, "accounts").select(F.col("id").alias("__aid")).distinct()
    out = out.join(known, F.col("account_id") == F.col("__aid"), "left")
    return out.select("id", "visit_id", "recipient", "account_id",
                      F.col("__aid").isNotNull().alias("known_account"))


def comment_reason_codes(spark: SparkSession, root: str) -> DataFrame:
    """The first reason code of each staff comment on a visit; comments without one are dropped."""
    vc = load(spark, root, "visit_comments").where(F.col("visit_id").isNotNull())
    out = vc.select("id", "visit_id", "creator_id", TX.first_code("content").alias("reason_code"),
                    "inserted_at")
    return out.where(F.col("reason_code").isNotNull())


def ui_event_dedup(spark: SparkSession, root: str) -> DataFrame:
    """One copy of each app tap delivered more than once: the last one received."""
    ui = load(spark, root, "ui_events")
    return W.latest_per_key(ui, ["id"], [F.col("received_at").desc(), F.col("timestamp").desc(),
                                         F.col("sent_at").desc()])
