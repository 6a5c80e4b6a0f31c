"""SQL statements (DuckDB dialect) of what the GPS track jobs compute.

Hop lengths are Vincenty's inverse formula on the WGS84 ellipsoid, iterated to convergence in a
recursive query (to 1e-12 radians, at most 200 rounds), independently of the jobs' code.
"""

# WGS84 semi-major axis, flattening and semi-minor axis.
_A = "6378137.0"
_F = "(1 / 298.257223563)"
_B = f"({_A} * (1 - {_F}))"

# Previous point and time of each ping in its track.
_PREV = """
p as (
  select *,
    lag(lon) over w as prev_lon, lag(lat) over w as prev_lat, lag(inserted_at) over w as prev_ts
  from pings
  window w as (partition by visit_id order by inserted_at, id)
)"""

_SIN_SIGMA = "sqrt(pow(cu2 * sin(lam), 2) + pow(cu1 * su2 - su1 * cu2 * cos(lam), 2))"

# Vincenty's inverse: iterate the auxiliary longitude, then measure at the converged value.
_VINCENTY = f"""
g0 as (
  select id,
    radians(((((lon - prev_lon + 180) % 360) + 360) % 360) - 180) as big_l,
    sin(atan((1 - {_F}) * tan(radians(prev_lat)))) as su1,
    cos(atan((1 - {_F}) * tan(radians(prev_lat)))) as cu1,
    sin(atan((1 - {_F}) * tan(radians(lat)))) as su2,
    cos(atan((1 - {_F}) * tan(radians(lat)))) as cu2
  from p
  where prev_lon is not null and prev_lat is not null and lon is not null and lat is not null
),
it(id, big_l, su1, cu1, su2, cu2, lam, n, done) as (
  select id, big_l, su1, cu1, su2, cu2, big_l, 0,
    sqrt(pow(cu2 * sin(big_l), 2) + pow(cu1 * su2 - su1 * cu2 * cos(big_l), 2)) = 0
  from g0
  union all
  select id, big_l, su1, cu1, su2, cu2, nl, n + 1, abs(nl - lam) < 1e-12 from (
    select *,
      {_SIN_SIGMA} as ss,
      su1 * su2 + cu1 * cu2 * cos(lam) as cs,
      atan2(ss, cs) as sg,
      cu1 * cu2 * sin(lam) / ss as sa,
      1 - sa * sa as c2a,
      case when c2a = 0 then 0 else cs - 2 * su1 * su2 / c2a end as c2m,
      {_F} / 16 * c2a * (4 + {_F} * (4 - 3 * c2a)) as cc,
      big_l + (1 - cc) * {_F} * sa * (sg + cc * ss * (c2m + cc * cs * (-1 + 2 * c2m * c2m))) as nl
    from it where not done and n < 200
  )
),
fin as (
  select * from it where done
),
vin as (
  select id, n as iterations,
    {_SIN_SIGMA} as ss,
    su1 * su2 + cu1 * cu2 * cos(lam) as cs,
    atan2(ss, cs) as sg,
    case when ss = 0 then 0 else cu1 * cu2 * sin(lam) / ss end as sa,
    1 - sa * sa as c2a,
    case when c2a = 0 then 0 else cs - 2 * su1 * su2 / c2a end as c2m,
    c2a * ({_A} * {_A} - {_B} * {_B}) / ({_B} * {_B}) as usq,
    1 + usq / 16384 * (4096 + usq * (-768 + usq * (320 - 175 * usq))) as big_a,
    usq / 1024 * (256 + usq * (-128 + usq * (74 - 47 * usq))) as big_b,
    big_b * ss * (c2m + big_b / 4 * (cs * (-1 + 2 * c2m * c2m)
      - big_b / 6 * c2m * (-3 + 4 * ss * ss) * (-3 + 4 * c2m * c2m))) as ds,
    case when ss = 0 then 0.0 else {_B} * big_a * (sg - ds) end as metres
  from fin
),
hops as (
  select p.*, epoch_us(p.inserted_at) - epoch_us(p.prev_ts) as us,
    (epoch_us(p.inserted_at) - epoch_us(p.prev_ts)) / 1e6 as seconds_between_nodes,
    round(vin.metres, 3) as meters_between_nodes
  from p left join vin on vin.id = p.id
)"""

# Latest and earliest marker times per track, and each ping's phase.
_PHASES = """
b as (
  select visit_id,
    max(inserted_at) filter (where type = 'commute') as c_at,
    max(inserted_at) filter (where type = 'start') as s_at,
    max(inserted_at) filter (where type = 'complete') as e_at,
    min(inserted_at) filter (where type = 'start') as sf_at,
    min(inserted_at) filter (where type = 'complete') as ef_at
  from pings group by visit_id
),
ph as (
  select h.*, b.c_at, b.s_at, b.e_at, b.sf_at, b.ef_at,
    case when h.inserted_at < b.c_at then 'pre_commute'
         when h.inserted_at < b.s_at then 'commute'
         when h.inserted_at <= b.e_at then 'visit'
         else 'post_visit' end as phase
  from hops h left join b on b.visit_id = h.visit_id
)"""

_WITH_HOPS = "with recursive" + _PREV + "," + _VINCENTY
_WITH_PHASES = _WITH_HOPS + "," + _PHASES


def _stats(where: str, suffix: str) -> str:
    f = f" filter (where {where})" if where else ""
    cnt = f"nullif(count(*){f}, 0)" if where else "count(*)"
    return f"""
    avg(seconds_between_nodes){f} as avg_seconds_between_nodes{suffix},
    avg(meters_between_nodes){f} as avg_meters_between_nodes{suffix},
    max(seconds_between_nodes){f} as max_seconds_between_nodes{suffix},
    max(meters_between_nodes){f} as max_meters_between_nodes{suffix},
    sum(meters_between_nodes){f} as total_nodes_distance_meters{suffix},
    round(sum(meters_between_nodes){f} / 1609, 1) as total_nodes_distance_miles{suffix},
    {cnt} as nodes_count{suffix},
    quantile_cont(seconds_between_nodes, 0.5){f} as sec_between_nodes_50pile{suffix},
    quantile_cont(seconds_between_nodes, 0.25){f} as sec_between_nodes_25pile{suffix},
    quantile_cont(seconds_between_nodes, 0.75){f} as sec_between_nodes_75pile{suffix},
    quantile_cont(seconds_between_nodes, 0.1){f} as sec_between_nodes_10pile{suffix},
    quantile_cont(seconds_between_nodes, 0.9){f} as sec_between_nodes_90pile{suffix}"""


TRACK_HOPS_SQL = _WITH_HOPS + """
select id, visit_id, inserted_at, lon, lat, prev_lon, prev_lat, seconds_between_nodes,
       meters_between_nodes
from hops
"""

VINCENTY_TRACK_HOPS_SQL = "with recursive" + _PREV + "," + _VINCENTY + """
select p.id, p.visit_id, vin.metres as meters_vincenty, cast(vin.iterations as integer) as iterations
from p left join vin on vin.id = p.id
"""

TRACK_STATS_SQL = _WITH_HOPS + """
select visit_id,""" + _stats("", "") + """
from hops group by visit_id
"""

STREAMING_TRACK_STATS_SQL = TRACK_STATS_SQL

PHASE_STATS_WIDE_SQL = _WITH_PHASES + """
select visit_id,""" + ",".join(
    _stats(f"phase = '{label}'", suffix)
    for label, suffix in (("pre_commute", "_precommute"), ("commute", "_commute"),
                          ("visit", "_visit"), ("post_visit", "_post_visit"))) + """
from ph group by visit_id
"""

HOP_ANGLE_SQL = "with" + _PREV + """
select id, visit_id,
  case when prev_lat <> lat
       then ((degrees(atan2(prev_lon - lon, prev_lat - lat) - atan2(0, prev_lat - lat)) % 360) + 360) % 360
  end as angle_between_nodes
from p
"""

PING_SEQUENCE_NUMBERS_SQL = """
select id, visit_id,
  row_number() over (partition by visit_id order by inserted_at, id) as first_node,
  row_number() over (partition by visit_id order by inserted_at desc, id desc) as last_node
from pings
"""

MARKER_SUMMARY_SQL = """
select visit_id, type, count(*) as nodes_of_type,
  min(inserted_at) as firstnodeoftype_inserted_at, max(inserted_at) as lastnodeoftype_inserted_at,
  min(odometer) as firstnodeoftype_odometer, max(odometer) as lastnodeoftype_odometer
from pings where type is not null group by visit_id, type
"""

DUPLICATE_MARKERS_SQL = """
select visit_id, type, count(*) as markers, count(distinct inserted_at) as distinct_times,
  min(inserted_at) as first_at, max(inserted_at) as last_at
from pings where type is not null group by visit_id, type having count(*) > 1
"""

_PHASE_ONLY = """
with b as (
  select visit_id,
    max(inserted_at) filter (where type = 'commute') as c_at,
    max(inserted_at) filter (where type = 'start') as s_at,
    max(inserted_at) filter (where type = 'complete') as e_at,
    min(inserted_at) filter (where type = 'start') as sf_at,
    min(inserted_at) filter (where type = 'complete') as ef_at
  from pings group by visit_id
),
ph as (
  select p.*, b.c_at, b.s_at, b.e_at, b.sf_at, b.ef_at,
    case when p.inserted_at < b.c_at then 'pre_commute'
         when p.inserted_at < b.s_at then 'commute'
         when p.inserted_at <= b.e_at then 'visit'
         else 'post_visit' end as phase
  from pings p left join b on b.visit_id = p.visit_id
)"""

PHASE_BY_MARKERS_SQL = _PHASE_ONLY + """
select id, visit_id, inserted_at, phase from ph
"""


def _minutes(a: str, b: str) -> str:
    us = f"(epoch_us({b}) - epoch_us({a}))"
    return f"sign({us}) * ((abs({us}) + 3000000) // 6000000) / 10.0"


PHASE_OFFSETS_SQL = _PHASE_ONLY + f"""
select id, visit_id,
  {_minutes('c_at', 's_at')} as vpntype_commute_minutes,
  {_minutes('s_at', 'e_at')} as vpntype_visit_minutes,
  {_minutes('sf_at', 'ef_at')} as vpntype_visit_minutes_fnt,
  (epoch_us(inserted_at) - epoch_us(c_at)) / 1e6 as seconds_from_commute_marker,
  (epoch_us(inserted_at) - epoch_us(s_at)) / 1e6 as seconds_from_start_marker,
  (epoch_us(inserted_at) - epoch_us(sf_at)) / 1e6 as seconds_from_first_start_marker
from ph
"""


def _tenths(a: str, b: str) -> str:
    us = f"(epoch_us({b}) - epoch_us({a}))"
    return f"sign({us}) * ((abs({us}) + 3000000) // 6000000)"


_SLICES = _PHASE_ONLY + f""",
od as (
  select *,
    case when phase = 'commute' then {_tenths('c_at', 'inserted_at')}
         when phase = 'visit' then {_tenths('s_at', 'inserted_at')} end as o,
    case when phase = 'commute' then {_tenths('c_at', 's_at')}
         when phase = 'visit' then {_tenths('s_at', 'e_at')} end as d
  from ph
),
sl as (
  select *,
    case when d is null then null when d = 0 then 1 else (d + 49) // 50 end as n
  from od
),
sliced as (
  select *,
    case when o is null or d is null then null
         when o = 0 then 1
         when d = 0 then 0
         when (o * n + d - 1) // d > n then n
         else (o * n + d - 1) // d end as slice
  from sl
),
groups as (
  select visit_id, phase, slice, max(n) as n, count(*) as c from sliced group by visit_id, phase, slice
)"""

COVERAGE_BUCKETS_SQL = _SLICES + """
select visit_id, phase, slice, n as buckets, c as nodes_count
from groups where phase in ('commute', 'visit')
"""


def _coverage(label: str, prefix: str) -> str:
    f = f"filter (where phase = '{label}')"
    return f"""
    nullif(count(*) {f}, 0) as {prefix}filled_buckets,
    max(n) {f} as {prefix}buckets,
    sum(c) {f} as {prefix}total_points,
    case when sum(c) {f} is not null
         then coalesce(nullif(count(*) {f}, 0) / max(n) {f}, 0.0) end as {prefix}location_coverage,
    string_agg(slice || ': ' || c, ', ' order by slice)
      filter (where phase = '{label}' and slice is not null) as {prefix}buckets_and_nodes_list"""


COVERAGE_SUMMARY_SQL = _SLICES + """
select visit_id,""" + _coverage("commute", "commute_") + "," + _coverage("visit", "in_visit_") + """
from groups group by visit_id
"""

ODOMETER_MILEAGE_SQL = """
with b as (
  select visit_id,
    nullif(count(*) filter (where type = 'commute'), 0) as commute_node_type_count,
    nullif(count(*) filter (where type = 'start'), 0) as start_node_type_count,
    nullif(count(*) filter (where type = 'complete'), 0) as complete_node_type_count,
    max(odometer) filter (where type = 'commute') as commute_node_type_odometer,
    max(odometer) filter (where type = 'start') as start_node_type_odometer,
    max(odometer) filter (where type = 'complete') as complete_node_type_odometer
  from pings group by visit_id
)
select v.id as visit_id, b.commute_node_type_count, b.start_node_type_count,
  b.complete_node_type_count, b.commute_node_type_odometer, b.start_node_type_odometer,
  b.complete_node_type_odometer,
  (b.start_node_type_odometer - b.commute_node_type_odometer) / 1609 as commute_miles_odometer,
  (b.complete_node_type_odometer - b.start_node_type_odometer) / 1609 as in_visit_miles_odometer,
  v.visit_distance / 1609 as in_visit_miles_app_calc
from visits v left join b on b.visit_id = v.id
"""

PING_DENSITY_SQL = _WITH_PHASES + """,
per as (
  select visit_id, count(*) as n_all,
    count(*) filter (where phase in ('commute', 'visit')) as n_in,
    nullif(count(*) filter (where phase = 'visit'), 0) as n_visit,
    round(sum(meters_between_nodes) filter (where phase = 'visit') / 1609, 1) as visit_miles
  from ph group by visit_id
)
select v.id as visit_id, coalesce(per.n_all, 0) as nodes_count,
  per.n_in / per.n_all as percent_nodes_in,
  case when per.visit_miles <> 0 then per.n_visit / per.visit_miles end
    as visit_nodes_count_over_sum_miles_between_visit_nodes,
  case when v.visit_distance / 1609 <> 0 then per.n_visit / (v.visit_distance / 1609) end
    as visit_nodes_count_over_visit_path_table_miles
from visits v left join per on per.visit_id = v.id
where v.state in ('completed', 'reviewed') and v.is_virtual = false
"""

ACTIVITY_ROLLUP_SQL = _WITH_PHASES + """,
owners as (select account_id, max(worker_id) as worker_id from worker_versions group by account_id)
select ph.visit_id, o.worker_id, v.member_id, ph.activity_type, ph.phase as part_of_visit,
  count(*) as count, sum(seconds_between_nodes) as seconds, sum(meters_between_nodes) as meters,
  min(ph.inserted_at) as first_node_inserted_at, max(ph.inserted_at) as last_node_inserted_at
from ph
join visits v on v.id = ph.visit_id and v.state in ('completed', 'reviewed') and v.is_virtual = false
left join owners o on o.account_id = ph.account_id
group by ph.visit_id, o.worker_id, v.member_id, ph.activity_type, ph.phase
"""

VISIT_COHORT_DAY_SQL = """
select id as visit_id, worker_id, scheduled_for, associate_type, commute_started_at, started_at,
  completed_at, observed_duration_mins
from visits
where cast(scheduled_for as date) = date '2022-03-15'
  and state in ('completed', 'reviewed') and is_virtual = false
"""

COHORT_PINGS_SQL = """
select p.id, p.visit_id, p.account_id, p.inserted_at, p.lon, p.lat, p.type, p.odometer, p.accuracy,
  p.activity_type, v.worker_id, v.member_id, v.scheduled_for
from pings p join visits v on v.id = p.visit_id
where cast(v.scheduled_for as date) = date '2022-03-15'
  and v.state in ('completed', 'reviewed') and v.is_virtual = false
"""

PHASE_BY_EVENTS_SQL = """
with cohort as (
  select id as visit_id from visits where state in ('completed', 'reviewed') and is_virtual = false
),
clicks as (
  select visit_id,
    max(inserted_at) filter (where action = 'commute_started') as c_at,
    max(inserted_at) filter (where action = 'started') as s_at,
    max(inserted_at) filter (where action = 'completed') as e_at
  from visit_events group by visit_id
)
select p.id, p.visit_id, p.inserted_at,
  case when p.inserted_at < k.c_at then 'pre_commute'
       when p.inserted_at < k.s_at then 'commute'
       when p.inserted_at < k.e_at then 'visit'
       else 'post_visit' end as ve_node_classification
from pings p join cohort c on c.visit_id = p.visit_id
left join clicks k on k.visit_id = p.visit_id
"""

# One row per worker: its newest snapshot; one per visit with booked tasks; one per member.
DRIVING_ELIGIBILITY_SQL = """
with workers as (
  select *, row_number() over (partition by worker_id order by valid_from desc, snapshot_id desc) as rn
  from worker_versions
),
booked as (
  select b.visit_id, count(*) filter (where t.requires_vehicle) as n
  from visit_tasks b left join tasks t on t.id = b.task_id group by b.visit_id
),
allowing as (select distinct unnest(allowed_by) as business_id from tasks where requires_vehicle)
select v.id as visit_id, v.member_id, v.worker_id, w.vehicle,
  case when (case when json_valid(w.applicant_data) then
       json_extract_string(w.applicant_data, '$.applicant.data.drivers_license_number') end) is not null
       then 'Has DL' end as dl_number_label,
  case when w.worker_id is not null then w.insurance_approved_by_id is not null end
    as has_insurance_approval,
  b.n as tasks_requiring_vehicle,
  case when m.id is not null then coalesce(m.business_id in (select business_id from allowing
       where business_id is not null), false) end as business_allows_driving
from visits v
left join workers w on w.worker_id = v.worker_id and w.rn = 1
left join booked b on b.visit_id = v.id
left join members m on m.id = v.member_id
"""
