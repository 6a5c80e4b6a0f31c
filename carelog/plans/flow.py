"""Visit change-log jobs: payload fields, rebuilt state, actors, episodes, validity and the
per-event flow table.

Each job reads the tables under ``root`` and returns a lazy DataFrame. Jobs over the change log
alone order a visit's events by ``(inserted_at, id)``; the flow table orders its six feeds by
``(inserted_at, event_source, event_id, action)``, since ids repeat across feeds.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carelog.functions import text as TX
from carelog.functions import time as TM
from carelog.operators import events as EV
from carelog.operators import joins as JN
from carelog.operators import windows as W
from carelog.operators.digests import key_digests
from carelog.plans.cohorts import finished_in_person
from carelog.session import stored, table_dir
from carelog.sources import batches as BA
from carelog.sources import writes as WR
from carelog.sources.tables import load

#: Clock of the flow jobs: open validity ends this many years after it.
AS_OF = dt.datetime(2022, 7, 1)
#: Only visits created after this instant enter the flow table.
SINCE = dt.datetime(2022, 2, 1)
#: Bot accounts named by id, on top of those flagged in their permissions.
BOT_ACCOUNT_IDS: tuple[str, ...] = ()

FLOW_ORDER = ("inserted_at", "event_source", "event_id", "action")


def _ts(moment: dt.datetime) -> Column:
    return TM.naive(moment)


def change_log(spark: SparkSession, root: str) -> DataFrame:
    """Distinct change-log rows in the log's column names; flagged rows lose their payloads.

    Rows are hash-partitioned by visit first, so removing repeats and every later window by visit
    share that one exchange.
    """
    # events of one id are copies, so payloads that a job does not need are never read or compared
    ve = load(spark, root, "visit_events").repartition("visit_id").dropDuplicates(["visit_id", "id"])
    flagged = F.col("action") == "flagged"
    return ve.select(
        "visit_id", F.col("id").alias("event_id"), "account_id", "worker_id", "action",
        F.lit("visit_event").alias("event_source"), "reason_code", "reason_description",
        "inserted_at", "updated_at",
        F.when(~flagged, F.col("data_after_change")).alias("dac"),
        F.when(~flagged, F.col("data_before_change")).alias("dbc"))


def account_flags(spark: SparkSession, root: str) -> DataFrame:
    """Admin and bot flags and worker ids of every account."""
    flags = EV.account_flags(load(spark, root, "accounts"), load(spark, root, "worker_versions"))
    if BOT_ACCOUNT_IDS:
        flags = flags.withColumn("is_bot", F.col("is_bot") | F.col("account_id").isin(*BOT_ACCOUNT_IDS))
    return flags


def _state(spark: SparkSession, root: str) -> DataFrame:
    return EV.reconstruct_state(EV.change_fields(change_log(spark, root)))


def _episodes(spark: SparkSession, root: str, log: DataFrame | None = None,
              order=EV.ORDER) -> DataFrame:
    df = EV.change_fields(log if log is not None else change_log(spark, root))
    df = EV.reconstruct_state(df, order=order)
    df = EV.classify_actor(df, account_flags(spark, root), order=order)
    df = EV.assignment_episodes(df, order=order)
    return EV.attribute_episodes(df, order=order)


def change_payload_fields(spark: SparkSession, root: str) -> DataFrame:
    """Typed fields of each change's after and before payloads, one row per distinct event."""
    df = EV.change_fields(change_log(spark, root))
    return df.select(F.col("event_id").alias("id"), "visit_id", "action", "worker_id_dac",
                     "visit_partner_id_dac", "visit_status_dac", "is_virtual_dac",
                     "favorite_workers_only_dac", "scheduled_for_dac", "required_vehicle_type_dac",
                     "worker_id_dbc", "required_vehicle_type_dbc")


def state_reconstruction(spark: SparkSession, root: str) -> DataFrame:
    """Status, virtual flag, favourites-only flag and schedule before and after each change."""
    cols = [f"{n}_{w}" for n, _, _ in EV.STATE_FIELDS for w in ("at_event", "after_event")]
    return _state(spark, root).select("visit_id", "event_id", "action", *cols)


def actor_classification(spark: SparkSession, root: str) -> DataFrame:
    """Who made each change: bot, admin, the visit's current worker, or other."""
    df = EV.classify_actor(EV.change_fields(change_log(spark, root)), account_flags(spark, root))
    return df.select("visit_id", "event_id", "actor_id", "actor")


def toggle_state(spark: SparkSession, root: str) -> DataFrame:
    """Transport requirement before and after each change, carried forward."""
    df = EV.toggle_state(EV.change_fields(change_log(spark, root)))
    return df.select("visit_id", "event_id", "transpo_dac", "transpo_at_event", "transpo_after_event")


def schedule_episodes(spark: SparkSession, root: str) -> DataFrame:
    """Scheduling episodes of each visit and hours from each event to the schedule in force."""
    df = EV.schedule_episodes(_state(spark, root))
    return df.select("visit_id", "event_id", "scheduled_rank", "hrs_event_to_scheduled_for_at_event")


def assignment_episodes(spark: SparkSession, root: str) -> DataFrame:
    """Assignment episodes: runs of events under one worker or hand-off partner."""
    df = EV.reconstruct_state(EV.change_fields(change_log(spark, root)))
    df = EV.assignment_episodes(EV.classify_actor(df, account_flags(spark, root)))
    return df.select("visit_id", "event_id", "assignee", "assignment_rank", "worker_episode")


def episode_attribution(spark: SparkSession, root: str) -> DataFrame:
    """Each episode's owner and partner flag, and the worker acting at each event."""
    return _episodes(spark, root).select("visit_id", "event_id", "worker_episode",
                                         "worker_id_of_flow", "is_partner_handoff_flow",
                                         "worker_id_of_event")


def assignment_outcomes(spark: SparkSession, root: str) -> DataFrame:
    """How each assignment of a visit began, how long it lasted and how it ended, the time before
    the first assignment (episode 0) included."""
    df = EV.schedule_episodes(_episodes(spark, root))
    closing = {"worker_id_of_flow": "worker_id_of_flow",
               "is_partner_handoff_flow": "is_partner_handoff_flow", "action": "closing_action",
               "actor": "closing_actor", "visit_status_after_event": "closing_status",
               "hrs_event_to_scheduled_for_at_event": "hrs_to_schedule_at_close"}
    last = F.max_by(F.struct(*(F.col(c).alias(name) for c, name in closing.items())),
                    F.struct("inserted_at", "event_id"))
    out = df.groupBy("visit_id", "worker_episode").agg(
        F.count(F.lit(1)).alias("events"), F.min("inserted_at").alias("first_event_at"),
        F.max("inserted_at").alias("last_event_at"), last.alias("last"))
    handed_on = W.following("first_event_at", "visit_id", "worker_episode")
    held = TM.seconds_between("first_event_at", handed_on) / F.lit(3600.0)
    return out.select("visit_id", "worker_episode", "last.worker_id_of_flow",
                      "last.is_partner_handoff_flow", "events", "first_event_at", "last_event_at",
                      held.alias("hours_held"), "last.closing_action", "last.closing_actor",
                      "last.closing_status", "last.hrs_to_schedule_at_close")


def event_validity_intervals(spark: SparkSession, root: str) -> DataFrame:
    """Each change is valid until the visit's next change, the last one for a century."""
    df = EV.with_validity(change_log(spark, root), _ts(AS_OF))
    return df.select("visit_id", "event_id", F.col("inserted_at").alias("event_inserted_at"),
                     "event_valid_until")


def _with_vehicle(spark: SparkSession, root: str, df: DataFrame) -> DataFrame:
    versions = load(spark, root, "worker_versions").select(
        "snapshot_id", "worker_id", "vehicle", "valid_from", "valid_to")
    joined = JN.point_in_time_join(df, versions, [("worker_id_of_flow", "worker_id")],
                                   "inserted_at", "valid_from", "valid_to", as_of=_ts(AS_OF))
    return joined.select("l.*", F.col("r.snapshot_id").alias("snapshot_id"),
                         F.coalesce(F.col("r.vehicle"), F.lit("none")).alias("vehicle_at_event"))


def event_worker_vehicle(spark: SparkSession, root: str) -> DataFrame:
    """The vehicle of each event's episode worker, from the snapshot valid at the event."""
    df = _episodes(spark, root).select("visit_id", "event_id", "inserted_at", "worker_id_of_flow")
    return _with_vehicle(spark, root, df).select("visit_id", "event_id", "worker_id_of_flow",
                                                 "snapshot_id", "vehicle_at_event")


def _bonus_units(cents: Column) -> Column:
    return (cents.cast("decimal(20,0)") / F.lit(100).cast("decimal(3,0)")).cast("decimal(20,2)")


def _with_bonus(spark: SparkSession, root: str, df: DataFrame) -> DataFrame:
    bonuses = load(spark, root, "priority_bonuses").select(
        F.col("id").alias("bonus_id"), "visit_id", F.col("inserted_at").alias("bonus_from"),
        "valid_until", "amount_in_cents")
    joined = JN.interval_join(df, bonuses, [("visit_id", "visit_id")], "inserted_at",
                              "bonus_from", "valid_until")
    return joined.select("l.*", F.col("r.bonus_id").alias("bonus_id"),
                         _bonus_units(F.col("r.amount_in_cents")).alias("priority_bonus_at_event"))


def event_priority_bonus(spark: SparkSession, root: str) -> DataFrame:
    """Every priority bonus whose validity contains the change's time (cents to units)."""
    df = change_log(spark, root).select("visit_id", "event_id", "inserted_at")
    return _with_bonus(spark, root, df).select(
        "visit_id", "event_id", F.col("inserted_at").alias("event_inserted_at"), "bonus_id",
        "priority_bonus_at_event")


def bonus_outcomes(spark: SparkSession, root: str) -> DataFrame:
    """Per priority bonus: the visit's status when it was offered, who accepted the visit while it was
    valid and how fast, and whether that worker went on to complete it."""
    bonuses = load(spark, root, "priority_bonuses").select(
        F.col("id").alias("bonus_id"), "visit_id", _bonus_units(F.col("amount_in_cents")).alias("bonus"),
        F.col("inserted_at").alias("offered_at"), "valid_until")
    events = _state(spark, root).select("visit_id", "event_id", "action", "worker_id", "inserted_at",
                                        "visit_status_after_event")
    at, offered = F.col("inserted_at"), F.col("offered_at")
    accepted = (F.col("action") == "accepted") & (at >= offered) & (at <= F.col("valid_until"))
    outcome = bonuses.join(events, "visit_id", "left").groupBy(*bonuses.columns).agg(
        F.max(F.when(at <= offered, F.struct("inserted_at", "event_id", "visit_status_after_event")))
        .alias("start"),
        F.min(F.when(accepted, F.struct("inserted_at", "event_id", "worker_id"))).alias("taken"))
    visits = load(spark, root, "visits").select(F.col("id").alias("visit_id"), "state", "worker_id")
    done = F.col("state").isin("completed", "reviewed") & (F.col("worker_id") == F.col("taken.worker_id"))
    return outcome.join(visits, "visit_id", "left").select(
        "bonus_id", "visit_id", "bonus", F.col("start.visit_status_after_event").alias("status_at_start"),
        F.col("taken.inserted_at").alias("accepted_at"), F.col("taken.worker_id").alias("accepted_by"),
        (TM.seconds_between(offered, F.col("taken.inserted_at")) / 3600).alias("hours_to_accept"),
        F.when(F.col("taken").isNotNull(), F.coalesce(done, F.lit(False))).alias("completed_by_acceptor"))


def recent_visit_events(spark: SparkSession, root: str) -> DataFrame:
    """Distinct change-log rows of visits created after the cut-off."""
    visits = load(spark, root, "visits").where(F.col("inserted_at") > _ts(SINCE)).select("id")
    ve = load(spark, root, "visit_events").distinct()
    return ve.join(visits.withColumnRenamed("id", "__vid"), F.col("visit_id") == F.col("__vid"),
                   "left_semi")


def visit_events_distinct(spark: SparkSession, root: str) -> DataFrame:
    """The change log without whole-row repeats."""
    return load(spark, root, "visit_events").distinct()


def harmonized_log(spark: SparkSession, root: str) -> DataFrame:
    """The change log, push notifications, phone calls, coded staff comments and app taps as one
    source-tagged log without repeated rows."""
    ve = load(spark, root, "visit_events")
    mm = load(spark, root, "member_messages")
    vc = load(spark, root, "visit_comments")
    ui = load(spark, root, "ui_events")
    flagged = F.col("action") == "flagged"
    code = TX.first_code("content")
    params = F.try_parse_json(F.col("params"))
    feeds = [
        EV.FeedSpec(ve, "visit_event", {
            "visit_id": F.col("visit_id"), "event_id": F.col("id"),
            "account_id": F.col("account_id"), "worker_id": F.col("worker_id"),
            "action": F.col("action"), "reason_code": F.col("reason_code"),
            "reason_description": F.col("reason_description"),
            "inserted_at": F.col("inserted_at"), "updated_at": F.col("updated_at"),
            "dac": F.when(~flagged, F.col("data_after_change")),
            "dbc": F.when(~flagged, F.col("data_before_change"))}),
        EV.FeedSpec(mm, "communication_logs", {
            "visit_id": F.col("visit_id"), "event_id": F.col("id"),
            "account_id": TX.id_after_prefix("recipient"), "action": F.lit("PN"),
            "reason_code": F.col("notification_name"),
            "inserted_at": F.col("inserted_at"), "updated_at": F.col("updated_at")},
            where=(F.col("channel") == "PN") & F.col("visit_id").isNotNull()),
        EV.FeedSpec(mm, "ivr_calls", {
            "visit_id": F.try_variant_get(params, "$.visit_id", "string"), "event_id": F.col("id"),
            "action": F.col("notification_name"), "reason_code": F.upper(F.col("status")),
            "reason_description": F.try_variant_get(params, "$.reason", "string"),
            "inserted_at": F.col("inserted_at"), "updated_at": F.col("updated_at")},
            where=F.col("channel") == "IVR"),
        EV.FeedSpec(vc, "visit_comments", {
            "visit_id": F.col("visit_id"), "event_id": F.col("id"),
            "account_id": F.col("creator_id"), "action": F.lit("vs_comment"),
            "reason_code": code, "inserted_at": F.col("inserted_at"),
            "updated_at": F.col("updated_at")},
            where=F.col("visit_id").isNotNull() & code.isNotNull()),
        EV.FeedSpec(ui, "segment_events", {
            "visit_id": F.col("visit_id"), "event_id": F.col("id"),
            "account_id": F.col("user_id"), "worker_id": F.col("context_traits_worker_id"),
            "action": F.col("event"), "inserted_at": TM.utc_wall_time("original_timestamp"),
            "updated_at": TM.utc_wall_time("original_timestamp")}),
    ]
    return EV.harmonize(feeds)


def event_harmonize(spark: SparkSession, root: str) -> DataFrame:
    """The six feeds as one 12-column log without repeats."""
    return harmonized_log(spark, root)


def milestone_times(spark: SparkSession, root: str) -> DataFrame:
    """Per finished in-person visit: latest milestone clicks, staff flags and minutes between."""
    visits = finished_in_person(load(spark, root, "visits")).select(F.col("id").alias("visit_id"))
    events = load(spark, root, "visit_events").select("visit_id", "account_id", "action", "inserted_at")
    df = EV.milestones(visits, events, account_flags(spark, root))
    return df.select(
        "visit_id", "ve_commute_started_at", "ve_commute_started_intervention",
        "ve_visit_started_at", "ve_visit_started_intervention",
        "ve_visit_completed_at", "ve_visit_completed_intervention", "intervention_ve",
        TM.minutes_between("ve_commute_started_at", "ve_visit_started_at").alias("ve_commute_minutes"),
        TM.minutes_between("ve_visit_started_at", "ve_visit_completed_at").alias("ve_visit_minutes"))


def visit_flow_events(spark: SparkSession, root: str, only: DataFrame | None = None) -> DataFrame:
    """Row per event of visits created after the cut-off, from all six feeds: before and after
    states, actor, assignment episode and owner, validity, the worker's vehicle at the time and
    every active priority bonus. With ``only`` (column ``visit_id``), just for those visits."""
    visits = load(spark, root, "visits").where(F.col("inserted_at") > _ts(SINCE)).select("id")
    if only is not None:
        visits = visits.join(only, F.col("id") == F.col("visit_id"), "left_semi")
    log = (harmonized_log(spark, root)
           .join(visits.withColumnRenamed("id", "__vid"), F.col("visit_id") == F.col("__vid"),
                 "left_semi"))
    df = _episodes(spark, root, log=log, order=FLOW_ORDER)
    df = EV.toggle_state(df, order=FLOW_ORDER)
    df = EV.schedule_episodes(df, order=FLOW_ORDER)
    df = EV.with_validity(df, _ts(AS_OF), order=FLOW_ORDER)
    df = _with_vehicle(spark, root, df)
    df = _with_bonus(spark, root, df)
    return df.select(
        "visit_id", "event_id", "worker_episode", "worker_id_of_flow", "is_partner_handoff_flow",
        "worker_id_of_event", "action", "actor", "actor_id", "event_source",
        F.col("reason_code").alias("event_reason_code"),
        F.col("reason_description").alias("event_reason_description"),
        "visit_status_at_event", "visit_status_after_event", "transpo_at_event",
        "transpo_after_event", "favorite_workers_only_at_event",
        "favorite_workers_only_after_event", "is_virtual_at_event", "is_virtual_after_event",
        "scheduled_for_at_event", "scheduled_for_after_event", "scheduled_rank",
        "hrs_event_to_scheduled_for_at_event", F.col("inserted_at").alias("event_inserted_at"),
        F.col("updated_at").alias("event_updated_at"), "event_valid_until",
        "vehicle_at_event", "priority_bonus_at_event")


def flow_inputs(spark: SparkSession, root: str) -> DataFrame:
    """Digests of what the flow table is made from: the events and bonuses of each visit, the flags of
    each account and the snapshots of each worker."""
    visits = load(spark, root, "visits").select(F.col("id").alias("visit_id"), "inserted_at")
    flags = account_flags(spark, root).withColumn("worker_ids", F.array_sort("worker_ids"))
    parts = (("visit", visits, "visit_id"), ("events", harmonized_log(spark, root), "visit_id"),
             ("bonuses", load(spark, root, "priority_bonuses"), "visit_id"),
             ("account", flags, "account_id"),
             ("worker", load(spark, root, "worker_versions").drop("applicant_data"), "worker_id"))
    return reduce(DataFrame.unionByName, (
        key_digests(rows, F.col(key)).withColumn("kind", F.lit(kind)) for kind, rows, key in parts))


def visit_flow_refresh(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Brings the lasting flow table at ``target`` up to date and returns it: the same rows as
    ``visit_flow_events``, computed anew only for visits where anything they are made from has changed.

    That is any event or bonus of the visit, however late, and the flags of accounts and the snapshots
    of workers that its stored rows name. Feeds only grow: a visit does not lose all of its events.
    ``target`` defaults to the table's lasting folder, one per source folder.
    """
    target = target or table_dir(spark, "visit_flow_events", root)
    inputs = stored(flow_inputs(spark, root), "flow_inputs")
    only = None
    if WR.current_path(spark, f"{target}/inputs"):
        table = BA.newest_groups("visit_id")(BA.read_loads(spark, f"{target}/rows"))
        changed = inputs.subtract(WR.read_table(spark, f"{target}/inputs"))
        only = stored(_visits_of(changed, table), "changed_visits")
        if only.isEmpty():
            return table
    table = BA.replace_groups(spark, visit_flow_events(spark, root, only), f"{target}/rows", "visit_id")
    WR.replace_table(spark, inputs, f"{target}/inputs")
    return table


def _visits_of(changed: DataFrame, table: DataFrame) -> DataFrame:
    """The visits whose rows in the flow table depend on ``changed`` inputs."""
    own = changed.where(F.col("kind").isin("visit", "events", "bonuses")).select(F.col("key").alias("visit_id"))
    named = (table.join(changed.where(F.col("kind") == kind), F.col(column) == F.col("key"), "left_semi")
             .select("visit_id") for kind, column in (("account", "actor_id"), ("worker", "worker_id_of_flow")))
    return reduce(DataFrame.union, named, own).distinct()
