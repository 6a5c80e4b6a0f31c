"""SQL statements (DuckDB dialect) of what the change-log jobs compute, over one view per table.

They restate each job's definition in plain SQL, apart from the DataFrame code, so tests can run
both and compare. Shared steps are composed from the constants below.
"""

# Distinct change-log rows with their payloads (NULL when flagged or not valid JSON) and typed
# payload fields.
_CHANGE_LOG = r"""
with ve as (select distinct * from visit_events),
log as (
  select visit_id, id as event_id, account_id, worker_id, action, reason_code, reason_description,
         inserted_at, updated_at,
         case when action <> 'flagged' and json_valid(data_after_change) then data_after_change end as a,
         case when action <> 'flagged' and json_valid(data_before_change) then data_before_change end as b
  from ve
)"""

_FIELDS_T = r"""{log},
fields as (
  select *,
    json_extract_string(a, '$.worker_id') as worker_id_dac,
    json_extract_string(a, '$.visit_partner_id') as visit_partner_id_dac,
    json_extract_string(a, '$.state') as visit_status_dac,
    case when json_type(a, '$.is_virtual') = 'BOOLEAN'
         then json_extract_string(a, '$.is_virtual') = 'true' end as is_virtual_dac,
    case when json_type(a, '$.favorite_workers_only') = 'BOOLEAN'
         then json_extract_string(a, '$.favorite_workers_only') = 'true' end as favorite_workers_only_dac,
    case when regexp_full_match(json_extract_string(a, '$.scheduled_for'),
                                '\d{{4}}-\d{{2}}-\d{{2}}T\d{{2}}:\d{{2}}:\d{{2}}(\.\d{{1,9}})?')
         then try_cast(json_extract_string(a, '$.scheduled_for') as timestamp) end as scheduled_for_dac,
    json_extract_string(a, '$.required_vehicle_type') as required_vehicle_type_dac,
    json_extract_string(b, '$.worker_id') as worker_id_dbc,
    json_extract_string(b, '$.required_vehicle_type') as required_vehicle_type_dbc
  from log
)
"""

# Filled state at and after each event.
_STATE_T = _FIELDS_T + r""",
filled as (
  select *,
    last_value(visit_status_dac ignore nulls) over run as status_f,
    last_value(is_virtual_dac ignore nulls) over run as virtual_f,
    last_value(favorite_workers_only_dac ignore nulls) over run as fav_f,
    last_value(scheduled_for_dac ignore nulls) over run as sched_f,
    last_value(worker_id_dac ignore nulls) over run as assignee_filled
  from fields
  window run as (partition by visit_id order by {order}
                 rows between unbounded preceding and current row)
),
state as (
  select *,
    lag(status_f) over seq as visit_status_at_event, status_f as visit_status_after_event,
    lag(virtual_f) over seq as is_virtual_at_event, virtual_f as is_virtual_after_event,
    lag(fav_f) over seq as favorite_workers_only_at_event, fav_f as favorite_workers_only_after_event,
    coalesce(lag(sched_f) over seq, scheduled_for_dac) as scheduled_for_at_event,
    sched_f as scheduled_for_after_event
  from filled
  window seq as (partition by visit_id order by {order})
)
"""

# Actor of each event.
_ACTOR_T = _STATE_T + r""",
acct as (
  select id,
    coalesce(case when json_valid(permissions)
                  then json_extract_string(permissions, '$.admin') = 'true' end, false) as is_admin,
    coalesce(case when json_valid(permissions)
                  then json_type(permissions, '$.bot') = 'BOOLEAN'
                       and json_extract_string(permissions, '$.bot') = 'true' end, false) as is_bot
  from accounts
),
pairs as (select distinct account_id, worker_id from worker_versions),
actor as (
  select s.*, s.account_id as actor_id,
    case when acct.is_bot then 'bot'
         when acct.is_admin then 'admin'
         when exists (select 1 from pairs p
                      where p.account_id = s.account_id and p.worker_id = s.assignee_filled) then 'worker'
         else 'other' end as actor
  from state s left join acct on acct.id = s.account_id
)
"""

# Assignment episodes and their attribution.
_EPISODES_T = _ACTOR_T + r""",
tagged as (
  select *,
    coalesce(worker_id_dac, case when action = 'partner_handoff' then 'ph-' || visit_partner_id_dac end) as tag
  from actor
),
assigned as (
  select *, last_value(tag ignore nulls) over (partition by visit_id order by {order}
                                                rows between unbounded preceding and current row) as assignee
  from tagged
),
flagged as (
  select *,
    case when assignee is distinct from lag(assignee) over (partition by visit_id order by {order})
           or (visit_status_at_event = 'pending' and visit_status_after_event = 'accepted')
         then 1 else 0 end as flag
  from assigned
),
ranked as (
  select *, sum(flag) over (partition by visit_id order by {order}
                            rows between unbounded preceding and current row) as assignment_rank
  from flagged
),
episodes as (
  select *,
    case when action in ('rescheduled', 'visit_reschedule_ivr') and actor = 'other'
              and visit_status_at_event = 'pending'
         then assignment_rank + 1 else assignment_rank end as worker_episode
  from ranked
),
owned as (
  select *,
    coalesce(assignee, first_value(assignee ignore nulls) over (
      partition by visit_id, worker_episode order by {order}
      rows between current row and unbounded following)) as owner,
    last_value(coalesce(worker_id_dac, worker_id_dbc) ignore nulls) over (
      partition by visit_id, worker_episode order by {order}
      rows between unbounded preceding and current row) as w_filled
  from episodes
),
attributed as (
  select *,
    case when owner like 'ph-%' then null else owner end as worker_id_of_flow,
    case when owner is null then null else owner like 'ph-%' end as is_partner_handoff_flow,
    case when action = 'partner_handoff' or owner like 'ph-%' then null else w_filled end as worker_id_of_event
  from owned
)
"""


_ORDER = "inserted_at, event_id"
_FIELDS = _FIELDS_T.format(log=_CHANGE_LOG, order=_ORDER)
_STATE = _STATE_T.format(log=_CHANGE_LOG, order=_ORDER)
_ACTOR = _ACTOR_T.format(log=_CHANGE_LOG, order=_ORDER)
_EPISODES = _EPISODES_T.format(log=_CHANGE_LOG, order=_ORDER)

CHANGE_PAYLOAD_FIELDS_SQL = _FIELDS + """
select event_id as id, visit_id, action, worker_id_dac, visit_partner_id_dac, visit_status_dac,
       is_virtual_dac, favorite_workers_only_dac, scheduled_for_dac, required_vehicle_type_dac,
       worker_id_dbc, required_vehicle_type_dbc
from fields
"""

STATE_RECONSTRUCTION_SQL = _STATE + """
select visit_id, event_id, action, visit_status_at_event, visit_status_after_event,
       is_virtual_at_event, is_virtual_after_event, favorite_workers_only_at_event,
       favorite_workers_only_after_event, scheduled_for_at_event, scheduled_for_after_event
from state
"""

ACTOR_CLASSIFICATION_SQL = _ACTOR + """
select visit_id, event_id, actor_id, actor from actor
"""

TOGGLE_STATE_SQL = _FIELDS + """,
t as (
  select visit_id, event_id, inserted_at,
    case when required_vehicle_type_dac is distinct from required_vehicle_type_dbc
         then case when required_vehicle_type_dac is not null then 'Transpo' else 'Non-Transpo' end
    end as transpo_dac
  from fields
),
f as (
  select *, coalesce(last_value(transpo_dac ignore nulls) over (
              partition by visit_id order by inserted_at, event_id
              rows between unbounded preceding and current row), 'Non-Transpo') as transpo_after_event
  from t
)
select visit_id, event_id, transpo_dac,
       lag(transpo_after_event) over (partition by visit_id order by inserted_at, event_id) as transpo_at_event,
       transpo_after_event
from f
"""

SCHEDULE_EPISODES_SQL = _STATE + """
select visit_id, event_id,
  sum(case when action = 'inserted' or scheduled_for_at_event is distinct from scheduled_for_after_event
           then 1 else 0 end) over (partition by visit_id order by inserted_at, event_id
                                    rows between unbounded preceding and current row) as scheduled_rank,
  (epoch(date_trunc('second', scheduled_for_at_event)) - epoch(date_trunc('second', inserted_at))) / 3600.0
    as hrs_event_to_scheduled_for_at_event
from state
"""

ASSIGNMENT_EPISODES_SQL = _EPISODES + """
select visit_id, event_id, assignee, assignment_rank, worker_episode from episodes
"""

EPISODE_ATTRIBUTION_SQL = _EPISODES + """
select visit_id, event_id, worker_episode, worker_id_of_flow, is_partner_handoff_flow, worker_id_of_event
from attributed
"""

EVENT_VALIDITY_INTERVALS_SQL = """
with ve as (select distinct * from visit_events)
select visit_id, id as event_id, inserted_at as event_inserted_at,
  coalesce(lead(inserted_at) over (partition by visit_id order by inserted_at, id),
           timestamp '2122-07-01 00:00:00') as event_valid_until
from ve
"""

EVENT_WORKER_VEHICLE_SQL = _EPISODES + """
select a.visit_id, a.event_id, a.worker_id_of_flow, v.snapshot_id,
       coalesce(v.vehicle, 'none') as vehicle_at_event
from attributed a
left join worker_versions v
  on v.worker_id = a.worker_id_of_flow
 and a.inserted_at between v.valid_from and coalesce(v.valid_to, timestamp '2022-07-01 00:00:00')
"""

EVENT_PRIORITY_BONUS_SQL = """
with ve as (select distinct * from visit_events)
select e.visit_id, e.id as event_id, e.inserted_at as event_inserted_at, b.id as bonus_id,
       cast(b.amount_in_cents as decimal(20, 2)) / 100 as priority_bonus_at_event
from ve e
left join priority_bonuses b
  on b.visit_id = e.visit_id and e.inserted_at between b.inserted_at and b.valid_until
"""

RECENT_VISIT_EVENTS_SQL = """
select distinct e.* from visit_events e
where e.visit_id in (select id from visits where inserted_at > timestamp '2022-02-01 00:00:00')
"""

VISIT_EVENTS_DISTINCT_SQL = """
select distinct * from visit_events
"""

_COMMENT_CODE = r"""nullif(regexp_extract(translate(content, 'abcdefghijklmnopqrstuvwxyz',
                                                 'ABCDEFGHIJKLMNOPQRSTUVWXYZ'),
                                       '(^|[^A-Z])(VS[A-Z_\-)]+)', 2), '')"""

EVENT_HARMONIZE_SQL = r"""
select distinct * from (
  select visit_id, id as event_id, account_id, worker_id, action, 'visit_event' as event_source,
         reason_code, reason_description, inserted_at, updated_at,
         case when action = 'flagged' then null else data_after_change end as dac,
         case when action = 'flagged' then null else data_before_change end as dbc
  from visit_events
  union all
  select visit_id, cast(id as varchar),
         case when starts_with(recipient, 'Account ')
              then nullif(regexp_extract(recipient, '^Account ([a-z0-9-]+)', 1), '') end,
         null, 'PN', 'communication_logs', notification_name, null, inserted_at, updated_at, null, null
  from member_messages where channel = 'PN' and visit_id is not null
  union all
  select case when json_valid(params) then json_extract_string(params, '$.visit_id') end,
         cast(id as varchar), null, null, notification_name, 'ivr_calls', upper(status),
         case when json_valid(params) then json_extract_string(params, '$.reason') end,
         inserted_at, updated_at, null, null
  from member_messages where channel = 'IVR'
  union all
  select visit_id, cast(id as varchar), creator_id, null, 'vs_comment', 'visit_comments', code, null,
         inserted_at, updated_at, null, null
  from (select *, """ + _COMMENT_CODE + r""" as code from visit_comments)
  where visit_id is not null and code is not null
  union all
  select visit_id, id, user_id, context_traits_worker_id, event, 'segment_events', null, null,
         timezone('UTC', original_timestamp), timezone('UTC', original_timestamp), null, null
  from ui_events
)
"""

MILESTONE_TIMES_SQL = r"""
with cohort as (
  select id as visit_id from visits
  where state in ('completed', 'reviewed') and is_virtual = false
),
acct as (
  select id, coalesce(case when json_valid(permissions)
                           then json_extract_string(permissions, '$.admin') = 'true' end, false) as is_admin
  from accounts
),
ev as (
  select e.visit_id, e.action, e.inserted_at, coalesce(a.is_admin, false) as is_admin
  from visit_events e left join acct a on a.id = e.account_id
  where e.action in ('commute_started', 'started', 'completed')
),
latest as (
  select visit_id, action, max(inserted_at) as t from ev group by visit_id, action
),
pick as (
  select l.visit_id, l.action, l.t, bool_or(e.is_admin) as admin
  from latest l join ev e on e.visit_id = l.visit_id and e.action = l.action and e.inserted_at = l.t
  group by l.visit_id, l.action, l.t
),
wide as (
  select c.visit_id,
    cs.t as ve_commute_started_at, cs.admin as ve_commute_started_intervention,
    vs.t as ve_visit_started_at, vs.admin as ve_visit_started_intervention,
    vc.t as ve_visit_completed_at, vc.admin as ve_visit_completed_intervention
  from cohort c
  left join pick cs on cs.visit_id = c.visit_id and cs.action = 'commute_started'
  left join pick vs on vs.visit_id = c.visit_id and vs.action = 'started'
  left join pick vc on vc.visit_id = c.visit_id and vc.action = 'completed'
)
select *,
  coalesce(ve_commute_started_intervention or ve_visit_started_intervention
           or ve_visit_completed_intervention, false) as intervention_ve,
  sign(epoch_us(ve_visit_started_at) - epoch_us(ve_commute_started_at))
    * ((abs(epoch_us(ve_visit_started_at) - epoch_us(ve_commute_started_at)) + 3000000) // 6000000)
    / 10.0 as ve_commute_minutes,
  sign(epoch_us(ve_visit_completed_at) - epoch_us(ve_visit_started_at))
    * ((abs(epoch_us(ve_visit_completed_at) - epoch_us(ve_visit_started_at)) + 3000000) // 6000000)
    / 10.0 as ve_visit_minutes
from wide
"""

STREAMING_VISIT_STATE_SQL = _EPISODES + """
select visit_id, visit_status_after_event as visit_status, is_virtual_after_event as is_virtual,
       favorite_workers_only_after_event as favorite_workers_only,
       scheduled_for_after_event as scheduled_for, assignee, event_id as last_event_id,
       inserted_at as last_event_at
from episodes
qualify row_number() over (partition by visit_id order by inserted_at desc, event_id desc) = 1
"""

# The harmonized log of visits created after the cut-off, ordered across feeds.
_FLOW_ORDER = "inserted_at, event_source, event_id, action"
_FLOW_LOG = """
with hl as (""" + EVENT_HARMONIZE_SQL + """),
log as (
  select visit_id, event_id, account_id, worker_id, action, event_source, reason_code,
         reason_description, inserted_at, updated_at,
         case when json_valid(dac) then dac end as a,
         case when json_valid(dbc) then dbc end as b
  from hl
  where visit_id in (select id from visits where inserted_at > timestamp '2022-02-01 00:00:00')
)"""

VISIT_FLOW_EVENTS_SQL = _EPISODES_T.format(log=_FLOW_LOG, order=_FLOW_ORDER) + f""",
tog as (
  select *,
    case when required_vehicle_type_dac is distinct from required_vehicle_type_dbc
         then case when required_vehicle_type_dac is not null then 'Transpo' else 'Non-Transpo' end
    end as transpo_dac
  from attributed
),
tog2 as (
  select *, coalesce(last_value(transpo_dac ignore nulls) over (
              partition by visit_id order by {_FLOW_ORDER}
              rows between unbounded preceding and current row), 'Non-Transpo') as transpo_after_event
  from tog
),
flow as (
  select *,
    lag(transpo_after_event) over (partition by visit_id order by {_FLOW_ORDER}) as transpo_at_event,
    sum(case when action = 'inserted' or scheduled_for_at_event is distinct from scheduled_for_after_event
             then 1 else 0 end) over (partition by visit_id order by {_FLOW_ORDER}
                                      rows between unbounded preceding and current row) as scheduled_rank,
    (epoch(date_trunc('second', scheduled_for_at_event)) - epoch(date_trunc('second', inserted_at)))
      / 3600.0 as hrs_event_to_scheduled_for_at_event,
    coalesce(lead(inserted_at) over (partition by visit_id order by {_FLOW_ORDER}),
             timestamp '2122-07-01 00:00:00') as event_valid_until
  from tog2
)
select f.visit_id, f.event_id, f.worker_episode, f.worker_id_of_flow, f.is_partner_handoff_flow,
  f.worker_id_of_event, f.action, f.actor, f.actor_id, f.event_source,
  f.reason_code as event_reason_code, f.reason_description as event_reason_description,
  f.visit_status_at_event, f.visit_status_after_event, f.transpo_at_event, f.transpo_after_event,
  f.favorite_workers_only_at_event, f.favorite_workers_only_after_event, f.is_virtual_at_event,
  f.is_virtual_after_event, f.scheduled_for_at_event, f.scheduled_for_after_event, f.scheduled_rank,
  f.hrs_event_to_scheduled_for_at_event, f.inserted_at as event_inserted_at,
  f.updated_at as event_updated_at, f.event_valid_until,
  coalesce(v.vehicle, 'none') as vehicle_at_event,
  cast(b.amount_in_cents as decimal(20, 2)) / 100 as priority_bonus_at_event
from flow f
left join worker_versions v
  on v.worker_id = f.worker_id_of_flow
 and f.inserted_at between v.valid_from and coalesce(v.valid_to, timestamp '2022-07-01 00:00:00')
left join priority_bonuses b
  on b.visit_id = f.visit_id and f.inserted_at between b.inserted_at and b.valid_until
"""

# The lasting table holds the same rows as a full build.
VISIT_FLOW_REFRESH_SQL = VISIT_FLOW_EVENTS_SQL

BONUS_OUTCOMES_SQL = _STATE + """,
started as (
  select b.id, arg_max(s.visit_status_after_event, row(s.inserted_at, s.event_id)) as status,
    count(*) filter (where s.event_id is not null) as n
  from priority_bonuses b join state s on s.visit_id = b.visit_id and s.inserted_at <= b.inserted_at
  where s.visit_status_after_event is not null
  group by b.id
),
taken as (
  select b.id, s.inserted_at, s.worker_id,
    row_number() over (partition by b.id order by s.inserted_at, s.event_id) as rn
  from priority_bonuses b join state s on s.visit_id = b.visit_id and s.action = 'accepted'
    and s.inserted_at >= b.inserted_at and s.inserted_at <= b.valid_until
)
select b.id as bonus_id, b.visit_id,
  cast(cast(b.amount_in_cents as decimal(20, 2)) / 100 as decimal(20, 2)) as bonus,
  a.status as status_at_start, t.inserted_at as accepted_at, t.worker_id as accepted_by,
  epoch(t.inserted_at - b.inserted_at) / 3600 as hours_to_accept,
  case when t.id is not null then coalesce(v.state in ('completed', 'reviewed')
       and v.worker_id = t.worker_id, false) end as completed_by_acceptor
from priority_bonuses b
left join started a on a.id = b.id
left join taken t on t.id = b.id and t.rn = 1
left join visits v on v.id = b.visit_id
"""
