"""GPS track jobs: hops, markers, phases, coverage, gap statistics and the per-visit reports.

Pings are read once per job with only the columns it needs; per-visit figures come from
aggregates that combine on the map side, and per-ping figures from one window pass per visit.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carelog.functions import geo as G
from carelog.functions import json as J
from carelog.functions.text import answer_flag
from carelog.operators import events as EV
from carelog.operators import joins as JO
from carelog.operators import tracks as TR
from carelog.operators.aggregates import exact_percentiles
from carelog.operators.windows import latest_per_key
from carelog.plans.cohorts import finished_in_person, scheduled_on
from carelog.plans.flow import account_flags
from carelog.plans.dimensions import LICENCE_LABEL, LICENCE_PATH
from carelog.session import stored
from carelog.sources.tables import load

#: The survey's question about driving, as ratings spell it.
TRANSPORT_QUESTION = "Drove or ran an errand for the member"

#: The calendar day of the daily cohort jobs.
COHORT_DAY = dt.date(2022, 3, 15)

PING_COLUMNS = ("id", "visit_id", "account_id", "inserted_at", "lon", "lat", "type", "odometer",
                "accuracy", "activity_type")

#: What hops with phases are made from, and what they measure.
HOP_COLUMNS = ("id", "visit_id", "inserted_at", "lon", "lat", "type", "odometer")
HOP_MEASURES = ("seconds_between_nodes", "meters_between_nodes")


def _pings(spark: SparkSession, root: str, *cols: str) -> DataFrame:
    return load(spark, root, "pings").select(*(cols or PING_COLUMNS))


def _hops(spark: SparkSession, root: str) -> DataFrame:
    return TR.with_hops(_pings(spark, root, "id", "visit_id", "inserted_at", "lon", "lat"))


def track_hops(spark: SparkSession, root: str) -> DataFrame:
    """Every ping with its previous point, elapsed seconds and geodesic metres."""
    return _hops(spark, root).select("id", "visit_id", "inserted_at", "lon", "lat", "prev_lon",
                                     "prev_lat", "seconds_between_nodes", "meters_between_nodes")


def hop_angle(spark: SparkSession, root: str) -> DataFrame:
    """The planar angle at each ping between the vertical through it and the previous ping."""
    p = TR.with_previous_point(_pings(spark, root, "id", "visit_id", "inserted_at", "lon", "lat"),
                               cols=("lon", "lat"), prefix="__p")
    p = p.withColumnsRenamed({"__plon": "__px", "__plat": "__py"})
    return p.select("id", "visit_id",
                    G.plane_angle("lon", "lat", "__px", "__py").alias("angle_between_nodes"))


def vincenty_track_hops(spark: SparkSession, root: str) -> DataFrame:
    """Hop lengths by Vincenty's iterated inverse formula, with the iterations it took."""
    p = TR.with_previous_point(_pings(spark, root, "id", "visit_id", "inserted_at", "lon", "lat"),
                               cols=("lon", "lat"), prefix="__p")
    p = p.withColumnsRenamed({"__plon": "__px", "__plat": "__py"})
    v = G.vincenty_udf(F.col("__px"), F.col("__py"), F.col("lon"), F.col("lat"))
    return p.withColumn("__v", v).select("id", "visit_id", F.col("__v.metres").alias("meters_vincenty"),
                                         F.col("__v.iterations").alias("iterations"))


def ping_sequence_numbers(spark: SparkSession, root: str) -> DataFrame:
    """Each ping's position from the start and from the end of its track."""
    p = _pings(spark, root, "id", "visit_id", "inserted_at")
    return TR.with_sequence_numbers(p).select("id", "visit_id", "first_node", "last_node")


def marker_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per visit and marker type: count, first and last time, lowest and highest odometer."""
    return TR.marker_summary(_pings(spark, root, "visit_id", "type", "inserted_at", "odometer"))


def duplicate_markers(spark: SparkSession, root: str) -> DataFrame:
    """Visits whose track holds a marker type more than once."""
    return TR.duplicate_markers(_pings(spark, root, "visit_id", "type", "inserted_at"))


def _phased(spark: SparkSession, root: str, *extra: str) -> DataFrame:
    p = _pings(spark, root, "id", "visit_id", "inserted_at", *extra)
    bounds = TR.marker_bounds(_pings(spark, root, "visit_id", "type", "inserted_at", "odometer"))
    return TR.with_phases(p, bounds)


def phase_by_markers(spark: SparkSession, root: str) -> DataFrame:
    """Every ping labelled pre_commute, commute, visit or post_visit by its track's markers."""
    return _phased(spark, root).select("id", "visit_id", "inserted_at", "phase")


def phase_by_events(spark: SparkSession, root: str) -> DataFrame:
    """Pings of finished in-person visits labelled by the visit's latest milestone clicks."""
    visits = finished_in_person(load(spark, root, "visits")).select(F.col("id").alias("visit_id"))
    events = load(spark, root, "visit_events").select("visit_id", "account_id", "action", "inserted_at")
    bounds = EV.milestones(visits, events, account_flags(spark, root))
    p = JO.attach_spread(_pings(spark, root, "id", "visit_id", "inserted_at"), bounds, "visit_id",
                         TR.time_bucket(), how="inner")
    label = TR.phase(F.col("inserted_at"), F.col("ve_commute_started_at"),
                     F.col("ve_visit_started_at"), F.col("ve_visit_completed_at"),
                     visit_inclusive=False)
    return p.select("id", "visit_id", "inserted_at", label.alias("ve_node_classification"))


def phase_offsets(spark: SparkSession, root: str) -> DataFrame:
    """Phase durations from the markers and each ping's offsets from them."""
    df = TR.with_phase_offsets(_phased(spark, root))
    return df.select("id", "visit_id", "vpntype_commute_minutes", "vpntype_visit_minutes",
                     "vpntype_visit_minutes_fnt", "seconds_from_commute_marker",
                     "seconds_from_start_marker", "seconds_from_first_start_marker")


def coverage_buckets(spark: SparkSession, root: str) -> DataFrame:
    """Pings per slice (at most five minutes) of each visit's commute and visit phases."""
    return TR.coverage_buckets(TR.with_slices(_phased(spark, root)))


def coverage_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per visit: filled slices, slices, pings, coverage and slice list for commute and visit."""
    return TR.coverage_summary(TR.with_slices(_phased(spark, root)))


def track_stats(spark: SparkSession, root: str) -> DataFrame:
    """Twelve gap and distance statistics per visit track."""
    hops = _hops(spark, root).select("visit_id", *HOP_MEASURES)
    return TR.track_stats(stored(hops, "hops"))


def _phased_hops(pings: DataFrame) -> DataFrame:
    """``pings`` with hops, phases and the bounds of these."""
    return TR.with_phases(TR.with_hops(pings.drop("type", "odometer")), TR.marker_bounds(pings))


def _visit_hops(spark: SparkSession, root: str, visits: DataFrame, *extra: str) -> DataFrame:
    """Hops with phases of only those tracks that belong to ``visits`` (column ``visit_id``)."""
    pings = _pings(spark, root, *HOP_COLUMNS, *extra)
    return _phased_hops(pings.join(visits.select("visit_id"), "visit_id", "left_semi"))


def phase_stats_wide(spark: SparkSession, root: str) -> DataFrame:
    """The twelve track statistics for each marker phase, as 48 suffixed columns."""
    hops = _phased_hops(_pings(spark, root, *HOP_COLUMNS)).select("visit_id", "phase", *HOP_MEASURES)
    return TR.phase_stats_wide(stored(hops, "phased_hops"))


def approx_gap_percentiles(spark: SparkSession, root: str) -> DataFrame:
    """Gap percentiles per visit from a bounded-memory sketch (rank error under 1%)."""
    return TR.approx_gap_percentiles(_hops(spark, root))


def odometer_mileage(spark: SparkSession, root: str) -> DataFrame:
    """Per visit: miles between the markers' highest odometer readings, beside the app's distance."""
    visits = load(spark, root, "visits").select(F.col("id").alias("visit_id"), "visit_distance")
    bounds = TR.marker_bounds(_pings(spark, root, "visit_id", "type", "inserted_at", "odometer"))
    out = visits.join(bounds, "visit_id", "left")
    mile = F.lit(G.METRES_PER_MILE)
    return out.select(
        "visit_id",
        F.col("commute_count").alias("commute_node_type_count"),
        F.col("start_count").alias("start_node_type_count"),
        F.col("complete_count").alias("complete_node_type_count"),
        F.col("commute_odometer").alias("commute_node_type_odometer"),
        F.col("start_odometer").alias("start_node_type_odometer"),
        F.col("complete_odometer").alias("complete_node_type_odometer"),
        ((F.col("start_odometer") - F.col("commute_odometer")) / mile).alias("commute_miles_odometer"),
        ((F.col("complete_odometer") - F.col("start_odometer")) / mile).alias("in_visit_miles_odometer"),
        (F.col("visit_distance") / mile).alias("in_visit_miles_app_calc"))


def _density(cohort: DataFrame, phased_hops: DataFrame) -> DataFrame:
    per_visit = phased_hops.groupBy("visit_id").agg(
        F.count(F.lit(1)).alias("__all"),
        F.sum(F.when(F.col("phase").isin("commute", "visit"), 1).otherwise(0)).alias("__in"),
        F.sum(F.when(F.col("phase") == "visit", 1)).alias("__visit"),
        F.round(F.sum(F.when(F.col("phase") == "visit", F.col("meters_between_nodes")))
                / G.METRES_PER_MILE, 1).alias("__visit_miles"))
    out = cohort.join(per_visit, "visit_id", "left")
    app_miles = F.col("visit_distance") / F.lit(G.METRES_PER_MILE)
    return out.select(
        "visit_id", F.coalesce(F.col("__all"), F.lit(0)).alias("nodes_count"),
        F.try_divide(F.col("__in").cast("double"), F.col("__all")).alias("percent_nodes_in"),
        F.when(F.col("__visit_miles") != 0, F.try_divide(F.col("__visit").cast("double"),
                                                         F.col("__visit_miles")))
        .alias("visit_nodes_count_over_sum_miles_between_visit_nodes"),
        F.when(app_miles != 0, F.try_divide(F.col("__visit").cast("double"), app_miles))
        .alias("visit_nodes_count_over_visit_path_table_miles"))


def ping_density(spark: SparkSession, root: str) -> DataFrame:
    """Per finished in-person visit: share of pings in commute or visit, and visit pings per
    tracked mile and per app mile."""
    cohort = finished_in_person(load(spark, root, "visits")).select(
        F.col("id").alias("visit_id"), "visit_distance")
    return _density(cohort, _visit_hops(spark, root, cohort))


def _ping_workers(spark: SparkSession, root: str) -> DataFrame:
    wv = load(spark, root, "worker_versions")
    return wv.groupBy("account_id").agg(F.max("worker_id").alias("worker_id"))


def _activity(cohort: DataFrame, phased_hops: DataFrame, workers: DataFrame) -> DataFrame:
    # pings are summed up by device account first, so the joins meet a few rows for each visit
    per_account = phased_hops.groupBy("visit_id", "account_id", "activity_type", "phase").agg(
        F.count(F.lit(1)).alias("count"), F.sum("seconds_between_nodes").alias("seconds"),
        F.sum("meters_between_nodes").alias("meters"), F.min("inserted_at").alias("first"),
        F.max("inserted_at").alias("last"))
    return (per_account.join(cohort.select(F.col("id").alias("visit_id"), "member_id"), "visit_id")
            .join(workers, "account_id", "left")
            .groupBy("visit_id", "worker_id", "member_id", "activity_type",
                     F.col("phase").alias("part_of_visit"))
            .agg(F.sum("count").alias("count"), F.sum("seconds").alias("seconds"),
                 F.sum("meters").alias("meters"), F.min("first").alias("first_node_inserted_at"),
                 F.max("last").alias("last_node_inserted_at")))


def activity_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Per finished in-person visit, ping owner, member, activity type and phase: pings,
    seconds, metres, first and last time."""
    cohort = finished_in_person(load(spark, root, "visits"))
    hops = _visit_hops(spark, root, cohort.select(F.col("id").alias("visit_id")), "account_id",
                       "activity_type")
    return _activity(cohort, hops, _ping_workers(spark, root))


def visit_cohort_day(spark: SparkSession, root: str, day: dt.date = COHORT_DAY) -> DataFrame:
    """Finished in-person visits scheduled on ``day``."""
    v = finished_in_person(scheduled_on(load(spark, root, "visits"), day))
    return v.select(F.col("id").alias("visit_id"), "worker_id", "scheduled_for", "associate_type",
                    "commute_started_at", "started_at", "completed_at", "observed_duration_mins")


def cohort_pings(spark: SparkSession, root: str, day: dt.date = COHORT_DAY) -> DataFrame:
    """Pings of the day's cohort visits with the visit's worker, member and schedule."""
    v = finished_in_person(scheduled_on(load(spark, root, "visits"), day)).select(
        F.col("id").alias("visit_id"), "worker_id", "member_id", "scheduled_for")
    p = _pings(spark, root).join(v, "visit_id")
    return p.select("id", "visit_id", "account_id", "inserted_at", "lon", "lat", "type", "odometer",
                    "accuracy", "activity_type", "worker_id", "member_id", "scheduled_for")


def driving_context(versions: DataFrame, key: str) -> DataFrame:
    """Per ``key`` (a worker or an account), from its newest snapshot: vehicle, licence presence label
    and insurance approval."""
    newest = latest_per_key(versions, key, [F.col("valid_from").desc(), F.col("snapshot_id").desc()])
    return newest.select(
        key, "vehicle",
        F.when(J.has_value("applicant_data", LICENCE_PATH), F.lit(LICENCE_LABEL)).alias("dl_number_label"),
        F.col("insurance_approved_by_id").isNotNull().alias("has_insurance_approval"))


def transport_answer(spark: SparkSession, root: str) -> DataFrame:
    """Per visit, whether its worker says they drove or ran an errand for the member: true, false,
    or null without a clear answer. The newest rating counts; "no" wins over "yes" within it."""
    answers = latest_per_key(load(spark, root, "visit_ratings"), "visit_id",
                             [F.col("inserted_at").desc(), F.col("id").desc()])
    said = answer_flag(F.upper("additional_tasks_completed"), TRANSPORT_QUESTION.upper())
    visits = load(spark, root, "visits").select(F.col("id").alias("visit_id"))
    return visits.join(answers.select("visit_id", said.alias("transport_answer")), "visit_id", "left")


def app_commute_miles(spark: SparkSession, root: str) -> DataFrame:
    """Per visit, the one-way commute that the app computed last."""
    newest = latest_per_key(load(spark, root, "visit_map_distances"), "visit_id",
                            [F.col("inserted_at").desc(), F.col("id").desc()])
    return newest.select("visit_id", F.col("commute_miles_one_way").alias("commute_miles_app_calc"))


def booked_vehicle_tasks(spark: SparkSession, root: str) -> DataFrame:
    """Per visit with booked tasks: how many of them need a vehicle, repeats counting."""
    tasks = load(spark, root, "tasks").where("requires_vehicle").select(
        F.col("id").alias("task_id"), F.lit(1).alias("needs"))
    return (load(spark, root, "visit_tasks").join(tasks, "task_id", "left")
            .groupBy("visit_id").agg(F.count("needs").alias("tasks_requiring_vehicle")))


def driving_permission(spark: SparkSession, root: str) -> DataFrame:
    """Per member, whether their business allows any task that needs a vehicle. It does not depend on
    what is booked for a visit; members without a business have no permission."""
    allowing = (load(spark, root, "tasks").where("requires_vehicle")
                .select(F.explode("allowed_by").alias("business_id")).distinct()
                .withColumn("allowed", F.lit(True)))
    return load(spark, root, "members").join(allowing, "business_id", "left").select(
        F.col("id").alias("member_id"),
        F.coalesce("allowed", F.lit(False)).alias("business_allows_driving"))


def driving_eligibility(spark: SparkSession, root: str) -> DataFrame:
    """Each visit with its assigned worker's vehicle, licence label and insurance approval, the booked
    tasks that need a vehicle and whether the member's business allows driving."""
    visits = load(spark, root, "visits").select(F.col("id").alias("visit_id"), "member_id", "worker_id")
    workers = driving_context(load(spark, root, "worker_versions"), "worker_id")
    out = (visits.join(workers, "worker_id", "left")
           .join(booked_vehicle_tasks(spark, root), "visit_id", "left")
           .join(driving_permission(spark, root), "member_id", "left"))
    return out.select("visit_id", "member_id", "worker_id", "vehicle", "dl_number_label",
                      "has_insurance_approval", "tasks_requiring_vehicle", "business_allows_driving")


def location_metrics(spark: SparkSession, root: str, visits: DataFrame) -> DataFrame:
    """Per visit of ``visits``: milestones from the visit and from markers, app and odometer
    miles, marker counts and odometers, coverage, ping density and gap statistics overall and
    per phase. Visits without pings are kept with 0 pings.

    The cohort's pings are picked out of the ping table once and stored, and so are their hops, so the
    branches below read only these; statistics and density come from one aggregate pass over the hops
    and coverage from a second, by slice."""
    cohort = visits.select(F.col("id").alias("visit_id"), F.col("worker_id"), "scheduled_for",
                           "associate_type", F.col("commute_started_at").alias("v_commute_started_at"),
                           F.col("started_at").alias("v_visit_started_at"),
                           F.col("completed_at").alias("v_visit_completed_at"),
                           F.col("observed_duration_mins").alias("v_observed_duration_mins"),
                           "visit_distance")
    pings = stored(_pings(spark, root, *HOP_COLUMNS).join(cohort.select("visit_id"), "visit_id", "left_semi"),
                   "cohort_pings")
    bounds = TR.marker_bounds(pings)
    hops = stored(_phased_hops(pings).select("visit_id", "inserted_at", "phase", "C", "S", "E", *HOP_MEASURES),
                  "cohort_hops")
    coverage = TR.coverage_summary(TR.with_slices(hops))
    report = TR.track_report(hops)
    mile = F.lit(G.METRES_PER_MILE)
    app_miles = F.col("visit_distance") / mile
    out = (cohort.join(bounds, "visit_id", "left").join(coverage, "visit_id", "left")
           .join(report, "visit_id", "left")
           .join(app_commute_miles(spark, root), "visit_id", "left")
           .join(transport_answer(spark, root), "visit_id", "left"))
    stat_cols = TR.stat_columns()
    phase_cols = [c for _, suffix in TR.PHASES for c in TR.stat_columns(suffix)]
    return out.select(
        "visit_id", "worker_id", "scheduled_for", "associate_type",
        "v_commute_started_at", F.col("C").alias("commute_node_type_inserted_at"),
        "v_visit_started_at", F.col("S").alias("start_node_type_inserted_at"),
        "v_visit_completed_at", F.col("E").alias("complete_node_inserted_at"),
        "v_observed_duration_mins",
        ((F.col("start_odometer") - F.col("commute_odometer")) / mile).alias("commute_miles_odometer"),
        "commute_miles_app_calc", app_miles.alias("in_visit_miles_app_calc"),
        ((F.col("complete_odometer") - F.col("start_odometer")) / mile).alias("in_visit_miles_odometer"),
        F.col("commute_count").alias("commute_node_type_count"),
        F.col("start_count").alias("start_node_type_count"),
        F.col("complete_count").alias("complete_node_type_count"),
        F.col("commute_odometer").alias("commute_node_type_odometer"),
        F.col("start_odometer").alias("start_node_type_odometer"),
        F.col("complete_odometer").alias("complete_node_type_odometer"),
        "in_visit_filled_buckets", "in_visit_buckets", "in_visit_buckets_and_nodes_list",
        "in_visit_location_coverage", "commute_filled_buckets", "commute_buckets",
        "commute_buckets_and_nodes_list", "commute_location_coverage",
        F.col("percent_nodes_in").alias("percent_nodes_in_commute_started_to_visit_completed"),
        "visit_nodes_count_over_sum_miles_between_visit_nodes",
        F.when(app_miles != 0, F.try_divide(F.col("visit_nodes").cast("double"), app_miles))
        .alias("visit_nodes_count_over_visit_path_table_miles"),
        *[F.coalesce(F.col(c), F.lit(0)).alias(c) if c == "nodes_count" else F.col(c)
          for c in stat_cols],
        *phase_cols, "transport_answer")


def visit_location_metrics(spark: SparkSession, root: str, day: dt.date = COHORT_DAY) -> DataFrame:
    """Location metrics for the finished in-person visits scheduled on ``day``."""
    visits = finished_in_person(scheduled_on(load(spark, root, "visits"), day))
    return location_metrics(spark, root, visits)


def activity_types(spark: SparkSession, root: str, visits: DataFrame) -> DataFrame:
    """Per visit of ``visits``, ping owner, activity type and phase: pings, seconds, metres, first
    and last time, with the owner's driving context (licence as a presence label only)."""
    pings = stored(_pings(spark, root, *HOP_COLUMNS, "account_id", "activity_type").join(
        visits.select(F.col("id").alias("visit_id")), "visit_id", "left_semi"), "cohort_pings")
    rolled = _activity(visits, _phased_hops(pings), _ping_workers(spark, root))
    workers = driving_context(load(spark, root, "worker_versions"), "worker_id")
    out = rolled.join(workers, "worker_id", "left") \
        .join(visits.select(F.col("id").alias("visit_id"), "visit_distance"), "visit_id", "left") \
        .join(booked_vehicle_tasks(spark, root), "visit_id", "left") \
        .join(driving_permission(spark, root), "member_id", "left") \
        .join(transport_answer(spark, root), "visit_id", "left")
    return out.select("worker_id", "member_id", "visit_id", "has_insurance_approval", "dl_number_label",
                      "vehicle", "activity_type", "part_of_visit", "first_node_inserted_at",
                      "last_node_inserted_at", "count", "seconds", "meters", "visit_distance",
                      "tasks_requiring_vehicle", "business_allows_driving", "transport_answer")


def visit_activity_types(spark: SparkSession, root: str, day: dt.date = COHORT_DAY) -> DataFrame:
    """Activity types for the finished in-person visits scheduled on ``day``."""
    visits = finished_in_person(scheduled_on(load(spark, root, "visits"), day))
    return activity_types(spark, root, visits)


def worker_mileage_monthly(spark: SparkSession, root: str) -> DataFrame:
    """Miles of each worker and month, commuting and during visits, by the app, the odometer and the
    GPS track. Each sums the finished in-person visits that have it."""
    visits = finished_in_person(load(spark, root, "visits")).where("worker_id is not null").select(
        F.col("id").alias("visit_id"), "worker_id",
        F.trunc("scheduled_for", "month").alias("month"))
    tracked = _visit_hops(spark, root, visits).groupBy("visit_id").agg(*(
        (F.sum(F.when(F.col("phase") == phase, F.col("meters_between_nodes"))) / G.METRES_PER_MILE)
        .alias(name) for phase, name in (("commute", "commute_miles_gps"),
                                         ("visit", "in_visit_miles_gps"))))
    app = app_commute_miles(spark, root).withColumnRenamed("commute_miles_app_calc",
                                                           "commute_miles_app")
    driven = odometer_mileage(spark, root).select(
        "visit_id", "commute_miles_odometer", "in_visit_miles_odometer",
        F.col("in_visit_miles_app_calc").alias("in_visit_miles_app"))
    out = visits.join(app, "visit_id", "left").join(driven, "visit_id", "left").join(
        tracked, "visit_id", "left")
    return out.groupBy("worker_id", "month").agg(
        F.count(F.lit(1)).alias("visits"),
        *(F.sum(f"{part}_miles_{by}").alias(f"{part}_miles_{by}")
          for part in ("commute", "in_visit") for by in ("app", "odometer", "gps")))


def driven_visit_audit(spark: SparkSession, root: str) -> DataFrame:
    """Finished in-person visits on which a device recorded driving during the visit, beside what
    speaks for or against it: vehicle, licence (as a label only), insurance approval, booked tasks,
    the business's permission and the worker's own answer."""
    visits = finished_in_person(load(spark, root, "visits")).select(
        F.col("id").alias("visit_id"), "member_id")
    driving = (_visit_hops(spark, root, visits, "account_id", "activity_type")
               .where("phase = 'visit' and activity_type = 'in_vehicle'")
               .groupBy("visit_id", "account_id")
               .agg(F.count(F.lit(1)).alias("driving_pings"),
                    F.sum("seconds_between_nodes").alias("driving_seconds"),
                    F.sum("meters_between_nodes").alias("driving_meters")))
    owners = driving_context(load(spark, root, "worker_versions"), "account_id")
    return (driving.join(visits, "visit_id").join(owners, "account_id", "left")
            .join(booked_vehicle_tasks(spark, root), "visit_id", "left")
            .join(driving_permission(spark, root), "member_id", "left")
            .join(transport_answer(spark, root), "visit_id", "left")
            .select("visit_id", "account_id", "driving_pings", "driving_seconds", "driving_meters",
                    "vehicle", "dl_number_label", "has_insurance_approval",
                    "tasks_requiring_vehicle", "business_allows_driving", "transport_answer"))


def visit_start_distance(spark: SparkSession, root: str) -> DataFrame:
    """Per finished in-person visit with a located start: how far that is from the median of all places
    where the member's visits were started."""
    located = F.col("lon").between(-180, 180) & F.col("lat").between(-90, 90)
    starts = (_pings(spark, root, "id", "visit_id", "inserted_at", "lon", "lat", "type")
              .where((F.col("type") == "start") & located).groupBy("visit_id")
              .agg(F.max(F.struct("inserted_at", "id", "lon", "lat")).alias("start")))
    visits = finished_in_person(load(spark, root, "visits")).select(
        F.col("id").alias("visit_id"), "member_id", "worker_id")
    placed = stored(visits.join(starts, "visit_id").select(
        *visits.columns, F.col("start.lon").alias("start_lon"), F.col("start.lat").alias("start_lat")), "starts")
    sides = placed.select("member_id", F.inline(F.array(*(
        F.struct(F.lit(side).alias("side"), F.col(f"start_{side}").alias("value")) for side in ("lon", "lat")))))
    middle = exact_percentiles(sides, ["member_id", "side"], "value", [0.5], ["middle"])
    usual = middle.groupBy("member_id").agg(*(
        F.max(F.when(F.col("side") == side, F.col("middle"))).alias(f"usual_{side}") for side in ("lon", "lat")))
    counts = placed.groupBy("member_id").agg(F.count("*").alias("member_starts"))
    out = placed.join(counts, "member_id").join(usual, "member_id")
    return G.with_geodesic_metres(out, "usual_lon", "usual_lat", "start_lon", "start_lat",
                                  "meters_from_usual").select(
        *visits.columns, "start_lon", "start_lat", "member_starts", "usual_lon", "usual_lat",
        "meters_from_usual")
