"""Change-log operators: harmonizing feeds, rebuilding state and numbering episodes.

The log has one row per change with sparse JSON payloads of the values after (``dac``) and before
(``dbc``) it. Operators take the entity key and a full ordering, and all windows share them, so a
chain of these operators costs one exchange by entity and a sort or two within it.

Column names follow the harmonized log: ``visit_id``, ``event_id``, ``account_id``,
``worker_id``, ``action``, ``event_source``, ``reason_code``, ``reason_description``,
``inserted_at``, ``updated_at``, ``dac``, ``dbc``.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carelog.functions import json as J
from carelog.functions import time as TM
from carelog.operators import windows as W

KEY = "visit_id"
ORDER = ("inserted_at", "event_id")

#: Columns of the harmonized log, in order.
LOG_COLUMNS = ("visit_id", "event_id", "account_id", "worker_id", "action", "event_source",
               "reason_code", "reason_description", "inserted_at", "updated_at", "dac", "dbc")

#: The state fields rebuilt from payloads: output name, payload key and type.
STATE_FIELDS = (("visit_status", "state", "string"),
                ("is_virtual", "is_virtual", "boolean"),
                ("favorite_workers_only", "favorite_workers_only", "boolean"),
                ("scheduled_for", "scheduled_for", "timestamp"))


@dataclass(frozen=True)
class FeedSpec:
    """One feed of the harmonized log: its rows, its source tag and its column expressions.

    ``columns`` maps log columns to expressions over ``df``; the rest become typed NULLs.
    """

    df: DataFrame
    tag: str
    columns: dict[str, Column]
    where: Column | None = None


_LOG_TYPES = {"inserted_at": "timestamp_ntz", "updated_at": "timestamp_ntz"}


def harmonize(feeds: Sequence[FeedSpec]) -> DataFrame:
    """Maps each feed to the log's columns and returns their union without repeated rows.

    Payloads stay JSON text through the union, since set operations reject parsed JSON.
    """
    parts = []
    for spec in feeds:
        df = spec.df if spec.where is None else spec.df.where(spec.where)
        cols = []
        for name in LOG_COLUMNS:
            if name == "event_source":
                expr = F.lit(spec.tag)
            else:
                expr = spec.columns.get(name, F.lit(None))
            cols.append(expr.cast(_LOG_TYPES.get(name, "string")).alias(name))
        parts.append(df.select(*cols))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.distinct()


def change_fields(df: DataFrame, dac: str = "dac", dbc: str = "dbc") -> DataFrame:
    """Adds the typed payload fields ``*_dac`` and ``*_dbc``.

    Missing keys, JSON nulls and bad JSON give NULL; booleans must be JSON booleans; the schedule
    must be ISO text. Each payload is parsed once.
    """
    a, b = "__dac_v", "__dbc_v"
    out = df.withColumns({a: J.parse(dac), b: J.parse(dbc)})
    out = out.withColumns({
        "worker_id_dac": J.text_field(a, "worker_id"),
        "visit_partner_id_dac": J.text_field(a, "visit_partner_id"),
        "visit_status_dac": J.text_field(a, "state"),
        "is_virtual_dac": J.boolean_field(a, "is_virtual"),
        "favorite_workers_only_dac": J.boolean_field(a, "favorite_workers_only"),
        "scheduled_for_dac": J.timestamp_field(a, "scheduled_for"),
        "required_vehicle_type_dac": J.text_field(a, "required_vehicle_type"),
        "worker_id_dbc": J.text_field(b, "worker_id"),
        "required_vehicle_type_dbc": J.text_field(b, "required_vehicle_type"),
    })
    return out.drop(a, b)


def reconstruct_state(df: DataFrame, key: str = KEY, order: Sequence[str] = ORDER) -> DataFrame:
    """Adds ``X_at_event`` and ``X_after_event`` for each state field.

    The filled value is the latest non-null payload value at or before the event (a JSON null
    never clears it); "after" is the filled value at the event, "at" the previous event's. With
    no earlier schedule, the schedule "at" the event is the event's own payload value.
    """
    fills = {f"__{name}_filled": W.forward_fill(f"{name}_dac", key, order)
             for name, _, _ in STATE_FIELDS}
    out = df.withColumns(fills)
    cols = {}
    for name, _, _ in STATE_FIELDS:
        filled = F.col(f"__{name}_filled")
        before = W.previous(filled, key, order)
        if name == "scheduled_for":
            before = F.coalesce(before, F.col("scheduled_for_dac"))
        cols[f"{name}_at_event"] = before
        cols[f"{name}_after_event"] = filled
    return out.withColumns(cols).drop(*fills)


def account_flags(accounts: DataFrame, worker_versions: DataFrame) -> DataFrame:
    """One row per account id: admin and bot flags, and the workers whose snapshots carry it.

    ``is_admin``: the permissions key ``admin`` reads as the text ``true``. ``is_bot``: the key
    ``bot`` is the JSON literal ``true``. Accounts known only to worker snapshots are included.
    """
    flags = accounts.select(
        F.col("id").alias("account_id"),
        J.text_equals("permissions", "$.admin", "true").alias("is_admin"),
        J.is_json_true("permissions", "bot").alias("is_bot"))
    workers = (worker_versions.groupBy("account_id")
               .agg(F.collect_set("worker_id").alias("worker_ids")))
    return flags.join(workers, "account_id", "full")


def classify_actor(df: DataFrame, flags: DataFrame, key: str = KEY,
                   order: Sequence[str] = ORDER) -> DataFrame:
    """Adds ``actor_id`` and ``actor``: the first of bot, admin, the current assignee, other.

    The current assignee is the latest non-null payload ``worker_id`` at or before the event; the
    actor is that worker when a worker snapshot pairs the actor's account with it.
    """
    f = flags.select(F.col("account_id").alias("__acct"), F.col("is_admin").alias("__admin"),
                     F.col("is_bot").alias("__bot"), F.col("worker_ids").alias("__workers"))
    out = df.join(f, F.col("account_id") == F.col("__acct"), "left")
    assignee = W.forward_fill("worker_id_dac", key, order)
    actor = (F.when(F.col("__bot"), F.lit("bot"))
             .when(F.col("__admin"), F.lit("admin"))
             .when(F.array_contains(F.col("__workers"), assignee), F.lit("worker"))
             .otherwise(F.lit("other")))
    return (out.withColumns({"actor_id": F.col("account_id"), "actor": actor})
               .drop("__acct", "__admin", "__bot", "__workers"))


def toggle_state(df: DataFrame, key: str = KEY, order: Sequence[str] = ORDER,
                 on: str = "Transpo", off: str = "Non-Transpo") -> DataFrame:
    """Adds ``transpo_dac``, ``transpo_at_event`` and ``transpo_after_event``.

    A change of the required vehicle type sets ``on`` (new value present) or ``off`` (removed);
    the state is filled forward from ``off``, and "at" is the previous event's "after".
    """
    a, b = F.col("required_vehicle_type_dac"), F.col("required_vehicle_type_dbc")
    dac = (F.when(W.changed(a, b) & a.isNotNull(), F.lit(on))
           .when(W.changed(a, b) & a.isNull(), F.lit(off)))
    out = df.withColumn("transpo_dac", dac)
    out = out.withColumn("transpo_after_event",
                         F.coalesce(W.forward_fill("transpo_dac", key, order), F.lit(off)))
    return out.withColumn("transpo_at_event", W.previous("transpo_after_event", key, order))


def schedule_episodes(df: DataFrame, key: str = KEY, order: Sequence[str] = ORDER) -> DataFrame:
    """Adds ``scheduled_rank`` and ``hrs_event_to_scheduled_for_at_event``.

    An episode starts on ``inserted`` or when the schedule changes at the event; the rank counts
    episode starts so far (0 before the first). Hours count second boundaries crossed.
    """
    starts = (F.col("action") == "inserted") | W.changed(F.col("scheduled_for_at_event"),
                                                         F.col("scheduled_for_after_event"))
    hours = TM.boundaries_seconds("inserted_at", "scheduled_for_at_event") / F.lit(3600.0)
    return df.withColumns({"scheduled_rank": W.run_number(starts, key, order),
                           "hrs_event_to_scheduled_for_at_event": hours})


def assignment_episodes(df: DataFrame, key: str = KEY, order: Sequence[str] = ORDER,
                        handoff_action: str = "partner_handoff", partner_prefix: str = "ph-",
                        reschedule_actions: Sequence[str] = ("rescheduled", "visit_reschedule_ivr")
                        ) -> DataFrame:
    """Adds ``assignee``, ``assignment_rank`` and ``worker_episode``.

    The assignee is the payload worker or, on a hand-off, the tagged partner, filled forward. A
    new episode starts when it changes or on ``pending`` to ``accepted``. A reschedule by
    ``other`` while pending belongs to the next episode. Needs ``actor`` and the rebuilt state.
    """
    tag = F.coalesce(F.col("worker_id_dac"),
                     F.when(F.col("action") == handoff_action,
                            F.concat(F.lit(partner_prefix), F.col("visit_partner_id_dac"))))
    out = df.withColumn("__tag", tag)
    out = out.withColumn("assignee", W.forward_fill("__tag", key, order))
    prev = W.previous("assignee", key, order)
    accepted = ((F.col("visit_status_at_event") == "pending")
                & (F.col("visit_status_after_event") == "accepted"))
    flagged = W.changed(F.col("assignee"), prev) | (F.col("assignee").eqNullSafe(prev) & accepted)
    out = out.withColumn("__flag", F.coalesce(flagged, F.lit(False)))
    out = out.withColumn("assignment_rank", W.run_number(F.col("__flag"), key, order))
    bump = (F.col("action").isin(*reschedule_actions) & (F.col("actor") == "other")
            & (F.col("visit_status_at_event") == "pending"))
    out = out.withColumn("worker_episode", F.when(F.coalesce(bump, F.lit(False)),
                                                  F.col("assignment_rank") + 1)
                         .otherwise(F.col("assignment_rank")))
    return out.drop("__tag", "__flag")


def attribute_episodes(df: DataFrame, key: str = KEY, order: Sequence[str] = ORDER,
                       handoff_action: str = "partner_handoff", partner_prefix: str = "ph-"
                       ) -> DataFrame:
    """Adds ``worker_id_of_flow``, ``is_partner_handoff_flow`` and ``worker_id_of_event``.

    Within an episode the owner is the event's assignee or, before the first assignment, the next
    one; partner episodes have no worker. An event's worker is its payload worker (after, else
    before), filled forward within the episode, and NULL on hand-offs and in partner episodes.
    """
    g = [key, "worker_episode"]
    out = df.withColumn("__owner", W.backward_fill("assignee", g, order))
    partner = F.col("__owner").startswith(partner_prefix)
    out = out.withColumn("__w", F.coalesce(F.col("worker_id_dac"), F.col("worker_id_dbc")))
    filled_w = W.forward_fill("__w", g, order)
    out = out.withColumns({
        "worker_id_of_flow": F.when(~partner, F.col("__owner")),
        "is_partner_handoff_flow": partner,
        "worker_id_of_event": F.when((F.col("action") == handoff_action)
                                     | F.coalesce(partner, F.lit(False)), F.lit(None))
                               .otherwise(filled_w),
    })
    return out.drop("__owner", "__w")


def with_validity(df: DataFrame, as_of: Column, key: str = KEY, order: Sequence[str] = ORDER,
                  years: int = 100) -> DataFrame:
    """Adds ``event_valid_until``: the next event's time, or ``as_of`` plus ``years`` for the last."""
    open_end = F.timestamp_add("YEAR", F.lit(years), as_of)
    return df.withColumn("event_valid_until", W.valid_until("inserted_at", key, order, open_end))


def milestones(visits: DataFrame, events: DataFrame, flags: DataFrame,
               names: Sequence[tuple[str, str]] = (("commute_started", "ve_commute_started"),
                                                   ("started", "ve_visit_started"),
                                                   ("completed", "ve_visit_completed"))
               ) -> DataFrame:
    """Per visit: the latest time of each milestone action and whether staff made it.

    One aggregate pass per visit. Among events tied at the latest time, a staff one wins. The
    result has ``{name}_at`` and ``{name}_intervention`` per milestone, ``intervention_ve`` and
    the minutes between consecutive milestones, rounded half away from zero to 0.1.
    """
    acts = [a for a, _ in names]
    ev = (events.where(F.col("action").isin(*acts))
          .join(visits.select(F.col("visit_id").alias("__v")), F.col("visit_id") == F.col("__v"),
                "left_semi"))
    ev = ev.join(flags.select(F.col("account_id").alias("__acct"), F.col("is_admin")),
                 F.col("account_id") == F.col("__acct"), "left")
    aggs = [F.max(F.when(F.col("action") == a,
                         F.struct(F.col("inserted_at").alias("t"),
                                  F.coalesce(F.col("is_admin"), F.lit(False)).alias("admin"))))
            .alias(n) for a, n in names]
    per_visit = ev.groupBy("visit_id").agg(*aggs)
    out = visits.join(per_visit, "visit_id", "left")
    cols = {}
    for _, n in names:
        cols[f"{n}_at"] = F.col(f"{n}.t")
        cols[f"{n}_intervention"] = F.col(f"{n}.admin")
    out = out.withColumns(cols).drop(*[n for _, n in names])
    flags_any = None
    for _, n in names:
        c = F.col(f"{n}_intervention")
        flags_any = c if flags_any is None else flags_any | c
    out = out.withColumn("intervention_ve", F.coalesce(flags_any, F.lit(False)))
    return out
