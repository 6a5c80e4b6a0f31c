"""Trajectory operators over tables of GPS pings.

A track is the pings of one visit ordered by ``(inserted_at, id)``; every row counts, resends
included. A hop joins a ping to the previous ping of its track. Marker pings (``type`` of
``commute``, ``start`` or ``complete``) cut a track into phases.

Per-track figures are conditional aggregates in one ``groupBy`` pass (partial aggregation on the
map side, so a huge track does not pile into one task before the exchange). Where pings need them,
they meet them on track and time bucket, so a huge track does not pile into one task there either.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carelog.functions import geo as G
from carelog.functions import time as TM
from carelog.operators import aggregates as AG
from carelog.operators import joins as JO
from carelog.operators import windows as W

KEY = "visit_id"
ORDER = ("inserted_at", "id")

#: Marker types and the boundary column each one's latest time gives.
MARKERS = (("commute", "C"), ("start", "S"), ("complete", "E"))

#: Phase labels, in track order, and the suffix of their statistics columns.
PHASES = (("pre_commute", "_precommute"), ("commute", "_commute"), ("visit", "_visit"),
          ("post_visit", "_post_visit"))

#: Gap percentiles reported per track: column stem and fraction.
GAP_PERCENTILES = (("sec_between_nodes_50pile", 0.50), ("sec_between_nodes_25pile", 0.25),
                   ("sec_between_nodes_75pile", 0.75), ("sec_between_nodes_10pile", 0.10),
                   ("sec_between_nodes_90pile", 0.90))

#: Longest coverage slice, in tenths of a minute (five minutes).
SLICE_TENTHS = 50


#: Width of the time buckets that spread one track's ordered work over many tasks.
BUCKET_SECONDS = 3600


def time_bucket(ts: str = "inserted_at", seconds: int = BUCKET_SECONDS) -> Column:
    """The bucket of a ping: whole ``seconds`` since 1970 of its time."""
    return F.floor(TM.epoch_seconds(ts) / seconds)


def with_previous_point(pings: DataFrame, key: str = KEY, order: Sequence[str] = ORDER,
                        cols: Sequence[str] = ("lon", "lat", "inserted_at"),
                        prefix: str = "prev_", bucket: Column | None = None) -> DataFrame:
    """Adds the previous ping's ``cols`` in the track, spread over time buckets so that one very
    long track never sits in a single task. ``bucket`` is the column with them, if there is one."""
    bucket = time_bucket(order[0]) if bucket is None else bucket
    return W.with_previous_spread(pings, key, list(order), list(cols), bucket, prefix)


def with_hops(pings: DataFrame, key: str = KEY, order: Sequence[str] = ORDER,
              lon: str = "lon", lat: str = "lat", ts: str = "inserted_at",
              bucket: Column | None = None) -> DataFrame:
    """Adds ``prev_lon``, ``prev_lat``, ``seconds_between_nodes`` and ``meters_between_nodes``.

    Seconds are fractional; metres are the WGS84 geodesic, rounded to 3 places, NULL when a
    coordinate is NULL. Both are NULL on a track's first ping. Pings that are already partitioned by
    track and time bucket stay where they are if ``bucket`` is that column.
    """
    out = with_previous_point(pings, key, order, (lon, lat, ts), bucket=bucket)
    out = out.withColumn("seconds_between_nodes", TM.seconds_between("prev_" + ts, ts))
    out = G.with_geodesic_metres(out, "prev_" + lon, "prev_" + lat, lon, lat, "__m")
    out = out.withColumn("meters_between_nodes", F.round(F.col("__m"), 3)).drop("__m", "prev_" + ts)
    return out.withColumnsRenamed({"prev_" + lon: "prev_lon", "prev_" + lat: "prev_lat"})


def with_sequence_numbers(pings: DataFrame, key: str = KEY, order: Sequence[str] = ORDER) -> DataFrame:
    """Adds ``first_node`` and ``last_node``: positions from the start and from the end."""
    return W.with_positions_spread(pings, key, list(order), time_bucket(order[0]))


def marker_summary(pings: DataFrame, key: str = KEY, ts: str = "inserted_at") -> DataFrame:
    """Per track and marker type: count, first and last time, lowest and highest odometer."""
    return (pings.where(F.col("type").isNotNull())
            .groupBy(key, "type")
            .agg(F.count(F.lit(1)).alias("nodes_of_type"),
                 F.min(ts).alias("firstnodeoftype_inserted_at"),
                 F.max(ts).alias("lastnodeoftype_inserted_at"),
                 F.min("odometer").alias("firstnodeoftype_odometer"),
                 F.max("odometer").alias("lastnodeoftype_odometer")))


def duplicate_markers(pings: DataFrame, key: str = KEY, ts: str = "inserted_at") -> DataFrame:
    """Tracks holding a marker type more than once, with the number of distinct times."""
    return (pings.where(F.col("type").isNotNull())
            .groupBy(key, "type")
            .agg(F.count(F.lit(1)).alias("markers"),
                 F.countDistinct(ts).alias("distinct_times"),
                 F.min(ts).alias("first_at"), F.max(ts).alias("last_at"))
            .where(F.col("markers") > 1))


def marker_bounds(pings: DataFrame, key: str = KEY, ts: str = "inserted_at") -> DataFrame:
    """Per track: latest (``C``, ``S``, ``E``) and earliest (``Sf``, ``Ef``) marker times, and
    each type's count and highest odometer (``{type}_count``, ``{type}_odometer``)."""
    aggs = []
    for marker, bound in MARKERS:
        hit = F.col("type") == marker
        aggs += [F.max(F.when(hit, F.col(ts))).alias(bound),
                 F.min(F.when(hit, F.col(ts))).alias(bound + "f"),
                 F.sum(F.when(hit, 1)).cast("bigint").alias(f"{marker}_count"),
                 F.max(F.when(hit, F.col("odometer"))).alias(f"{marker}_odometer")]
    return pings.groupBy(key).agg(*aggs).drop("Cf")


def phase(ts: Column, c: Column, s: Column, e: Column, visit_inclusive: bool = True) -> Column:
    """``pre_commute`` before ``c``, ``commute`` before ``s``, ``visit`` to ``e``, else
    ``post_visit``. A NULL boundary fails its test, so the label falls through to the next one."""
    visit_test = ts <= e if visit_inclusive else ts < e
    return (F.when(ts < c, F.lit("pre_commute"))
            .when(ts < s, F.lit("commute"))
            .when(visit_test, F.lit("visit"))
            .otherwise(F.lit("post_visit")))


def with_phases(pings: DataFrame, bounds: DataFrame | None = None, key: str = KEY,
                ts: str = "inserted_at", name: str = "phase") -> DataFrame:
    """Labels each ping against its track's latest markers and keeps the bound columns."""
    if bounds is None:
        bounds = marker_bounds(pings, key, ts)
    out = JO.attach_spread(pings, bounds, key, time_bucket(ts))
    return out.withColumn(name, phase(F.col(ts), F.col("C"), F.col("S"), F.col("E")))


def with_phase_offsets(df: DataFrame, ts: str = "inserted_at") -> DataFrame:
    """Phase durations in minutes (0.1, half away from zero) and each ping's offsets in seconds."""
    t = F.col(ts)
    return df.withColumns({
        "vpntype_commute_minutes": TM.minutes_between("C", "S"),
        "vpntype_visit_minutes": TM.minutes_between("S", "E"),
        "vpntype_visit_minutes_fnt": TM.minutes_between("Sf", "Ef"),
        "seconds_from_commute_marker": TM.seconds_between(F.col("C"), t),
        "seconds_from_start_marker": TM.seconds_between(F.col("S"), t),
        "seconds_from_first_start_marker": TM.seconds_between(F.col("Sf"), t),
    })


def with_slices(df: DataFrame, ts: str = "inserted_at", phase_col: str = "phase",
                width_tenths: int = SLICE_TENTHS) -> DataFrame:
    """Adds ``slice`` and ``buckets`` for commute and visit pings (NULL elsewhere).

    Offset ``o`` and duration ``d`` are whole tenths of a minute from the phase's opening marker;
    ``n = 1`` if ``d = 0`` else ``ceil(d / width)``; the slice is 1 at ``o = 0``, else
    ``min(n, ceil(o * n / d))``, all in integers.
    """
    p = F.col(phase_col)
    t = F.col(ts)
    opening = F.when(p == "commute", F.col("C")).when(p == "visit", F.col("S"))
    closing = F.when(p == "commute", F.col("S")).when(p == "visit", F.col("E"))
    o = TM.tenths_of_minute(TM.micros_between(opening, t))
    d = TM.tenths_of_minute(TM.micros_between(opening, closing))
    out = df.withColumns({"__o": o, "__d": d})
    o, d = F.col("__o"), F.col("__d")
    n = F.when(d == 0, F.lit(1)).otherwise(F.floor((d + (width_tenths - 1)) / width_tenths))
    ceil_q = F.floor(F.try_divide(o * n + d - 1, d))
    piece = (F.when(o == 0, F.lit(1)).when(d == 0, F.lit(0))
             .when(ceil_q > n, n).otherwise(ceil_q))
    return (out.withColumns({"buckets": n.cast("bigint"), "slice": piece.cast("bigint")})
               .drop("__o", "__d"))


def coverage_buckets(sliced: DataFrame, key: str = KEY, phase_col: str = "phase") -> DataFrame:
    """One row per track, coverage phase and slice holding pings: ``buckets``, ``nodes_count``."""
    return (sliced.where(F.col(phase_col).isin("commute", "visit"))
            .groupBy(key, phase_col, "slice")
            .agg(F.max("buckets").alias("buckets"), F.count(F.lit(1)).alias("nodes_count")))


def coverage_summary(sliced: DataFrame, key: str = KEY, phase_col: str = "phase") -> DataFrame:
    """Per track, for commute and visit phases: filled slices, slices, pings, ratio and list.

    Computed from slice groups of all pings, so every track appears; a phase without pings has
    NULL figures, a NULL slice counts as one filled slice but is left out of the list.
    """
    groups = (sliced.groupBy(key, phase_col, "slice")
              .agg(F.max("buckets").alias("__n"), F.count(F.lit(1)).alias("__c")))
    aggs = []
    for label, prefix in (("commute", "commute_"), ("visit", "in_visit_")):
        hit = F.col(phase_col) == label
        item = F.when(hit & F.col("slice").isNotNull(),
                      F.struct(F.col("slice").alias("s"),
                               F.concat(F.col("slice").cast("string"), F.lit(": "),
                                        F.col("__c").cast("string")).alias("v")))
        aggs += [F.sum(F.when(hit, 1)).cast("bigint").alias(prefix + "filled_buckets"),
                 F.max(F.when(hit, F.col("__n"))).alias(prefix + "buckets"),
                 F.sum(F.when(hit, F.col("__c"))).cast("bigint").alias(prefix + "total_points"),
                 F.collect_list(item).alias("__" + prefix + "items")]
    out = groups.groupBy(key).agg(*aggs)
    cols = {}
    for prefix in ("commute_", "in_visit_"):
        items = F.col("__" + prefix + "items")
        cols[prefix + "location_coverage"] = F.when(
            F.col(prefix + "total_points").isNotNull(),
            F.coalesce(F.try_divide(F.col(prefix + "filled_buckets"), F.col(prefix + "buckets")),
                       F.lit(0.0)))
        cols[prefix + "buckets_and_nodes_list"] = F.when(
            F.size(items) > 0, F.array_join(F.transform(F.array_sort(items), lambda x: x["v"]), ", "))
    out = out.withColumns(cols)
    order = []
    for prefix in ("commute_", "in_visit_"):
        order += [prefix + s for s in ("filled_buckets", "buckets", "total_points",
                                       "location_coverage", "buckets_and_nodes_list")]
    return out.select(key, *order)


_STAT_STEMS = ("avg_seconds_between_nodes", "avg_meters_between_nodes", "max_seconds_between_nodes",
               "max_meters_between_nodes", "total_nodes_distance_meters",
               "total_nodes_distance_miles", "nodes_count") + tuple(s for s, _ in GAP_PERCENTILES)


def _stats(seconds: Column, metres: Column, count: Column, suffix: str) -> list[Column]:
    total = F.sum(metres)
    return [F.avg(seconds).alias("avg_seconds_between_nodes" + suffix),
            F.avg(metres).alias("avg_meters_between_nodes" + suffix),
            F.max(seconds).alias("max_seconds_between_nodes" + suffix),
            F.max(metres).alias("max_meters_between_nodes" + suffix),
            total.alias("total_nodes_distance_meters" + suffix),
            F.round(total / G.METRES_PER_MILE, 1).alias("total_nodes_distance_miles" + suffix),
            count.alias("nodes_count" + suffix)]


def stat_columns(suffix: str = "") -> list[str]:
    """Names of the twelve track statistics, in report order, with ``suffix``."""
    return [s + suffix for s in _STAT_STEMS]


def gap_percentiles(hops: DataFrame, key: str = KEY, phase_col: str | None = None,
                    overall: bool = True) -> DataFrame:
    """Exact interpolated percentiles of hop seconds per track: ``overall``, and for each phase in
    suffixed columns when ``phase_col`` is given. All are ranked together, in value buckets, so a
    track of any length is spread over many tasks. Tracks without a hop are absent."""
    stems = [s for s, _ in GAP_PERCENTILES]
    fractions = [p for _, p in GAP_PERCENTILES]
    phases = PHASES if phase_col else ()
    scopes = ([F.lit("")] if overall else []) + ([F.col(phase_col)] if phase_col else [])
    rows = hops.select(key, "seconds_between_nodes", F.explode(F.array(*scopes)).alias("__scope"))
    per = AG.exact_percentiles(rows, [key, "__scope"], "seconds_between_nodes", fractions, stems)
    return per.groupBy(key).agg(*[
        F.max(F.when(F.col("__scope") == label, F.col(s))).alias(s + suffix)
        for label, suffix in ([("", "")] if overall else []) + list(phases) for s in stems])


def track_stats(hops: DataFrame, key: str = KEY) -> DataFrame:
    """Twelve statistics per track: mean and max of hop seconds and metres, total metres and
    miles (0.1), pings, and exact interpolated gap percentiles (NULL without hops)."""
    s, m = F.col("seconds_between_nodes"), F.col("meters_between_nodes")
    out = hops.groupBy(key).agg(*_stats(s, m, F.count(F.lit(1)), ""))
    return out.join(gap_percentiles(hops, key), key, "left").select(key, *stat_columns())


def _phase_aggs(phase_col: str) -> list[Column]:
    aggs = []
    for label, suffix in PHASES:
        hit = F.col(phase_col) == label
        aggs += _stats(F.when(hit, F.col("seconds_between_nodes")),
                       F.when(hit, F.col("meters_between_nodes")),
                       F.sum(F.when(hit, 1)).cast("bigint"), suffix)
    return aggs


def phase_stats_wide(hops: DataFrame, key: str = KEY, phase_col: str = "phase") -> DataFrame:
    """The twelve track statistics for each phase, side by side, suffixed by phase.

    A hop belongs to its later ping's phase; a phase without pings is NULL.
    """
    out = hops.groupBy(key).agg(*_phase_aggs(phase_col))
    out = out.join(gap_percentiles(hops, key, phase_col, overall=False), key, "left")
    return out.select(key, *[c for _, suffix in PHASES for c in stat_columns(suffix)])


def track_report(hops: DataFrame, key: str = KEY, phase_col: str = "phase") -> DataFrame:
    """Overall and per-phase statistics and ping density of each track.

    Density: ``percent_nodes_in`` (share of pings in commute or visit), ``visit_nodes`` and
    visit pings per tracked visit mile (rounded to 0.1 mile first).
    """
    s, m = F.col("seconds_between_nodes"), F.col("meters_between_nodes")
    p = F.col(phase_col)
    density = [F.sum(F.when(p.isin("commute", "visit"), 1).otherwise(0)).alias("__in"),
               F.sum(F.when(p == "visit", 1)).alias("visit_nodes"),
               F.round(F.sum(F.when(p == "visit", m)) / G.METRES_PER_MILE, 1).alias("__visit_miles")]
    out = hops.groupBy(key).agg(*_stats(s, m, F.count(F.lit(1)), ""),
                                *_phase_aggs(phase_col), *density)
    out = out.join(gap_percentiles(hops, key, phase_col), key, "left")
    out = out.withColumns({
        "percent_nodes_in": F.try_divide(F.col("__in").cast("double"), F.col("nodes_count")),
        "visit_nodes_count_over_sum_miles_between_visit_nodes": F.when(
            F.col("__visit_miles") != 0,
            F.try_divide(F.col("visit_nodes").cast("double"), F.col("__visit_miles"))),
    })
    return out.drop("__in", "__visit_miles")


def approx_gap_percentiles(hops: DataFrame, key: str = KEY, accuracy: int = 10_000) -> DataFrame:
    """Gap percentiles from a mergeable quantile sketch: bounded memory for any track size.

    With ``accuracy`` A the rank error is at most ``hops / A``. ``hops`` is exact.
    """
    s = F.col("seconds_between_nodes")
    ps = [0.10, 0.25, 0.50, 0.75, 0.90]
    out = hops.groupBy(key).agg(F.count(s).alias("hops"),
                                F.percentile_approx(s, ps, accuracy).alias("__p"))
    names = ["p10", "p25", "p50", "p75", "p90"]
    return out.withColumns({n: F.col("__p")[i] for i, n in enumerate(names)}).drop("__p")
