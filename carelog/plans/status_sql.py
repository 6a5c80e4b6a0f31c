"""SQL statements (DuckDB dialect) of what the status-history jobs compute."""

# Transitions collapsed per member, day and pair of statuses; first and last by time, then old,
# then new status, NULL first.
_DAILY = """
with g as (
  select member_id, cast(inserted_at as date) as inserted_date, old_status, new_status,
         min(inserted_at) as t
  from member_status_log
  group by member_id, cast(inserted_at as date), old_status, new_status
),
o as (
  select *,
    row_number() over (partition by member_id, inserted_date
                       order by t, old_status nulls first, new_status nulls first) as rn_first,
    row_number() over (partition by member_id, inserted_date
                       order by t desc, old_status desc nulls last, new_status desc nulls last) as rn_last
  from g
),
d as (
  select member_id, inserted_date,
    max(case when rn_first = 1 then old_status end) as bod_state,
    max(case when rn_last = 1 then new_status end) as eod_state,
    coalesce(string_agg(old_status || ' -> ' || new_status, ' ::: '
                        order by t, old_status nulls first, new_status nulls first), '') as state_changes
  from o group by member_id, inserted_date
)
"""

DAILY_STATUS_COLLAPSE_SQL = _DAILY + """
select member_id, inserted_date, bod_state, eod_state, state_changes from d
"""

MEMBER_STATUS_DAILY_SQL = _DAILY + """,
n as (
  select member_id, inserted_date as state_changed_date,
    case when bod_state like 'active%' then 'active'
         when bod_state in ('inactive', 'ineligible') then bod_state else 'other' end as bod_state,
    case when eod_state like 'active%' then 'active'
         when eod_state in ('inactive', 'ineligible') then eod_state else 'other' end as eod_state,
    coalesce(lead(inserted_date) over (partition by member_id order by inserted_date),
             date '9999-01-01') as new_status_valid_until_date
  from d
),
cal as (
  select cast(x as date) as date
  from generate_series((select cast(min(state_changed_date) as timestamp) from n),
                       timestamp '2022-07-01', interval 1 day) t(x)
),
days as (
  select cal.date, n.*
  from n join cal on cal.date >= n.state_changed_date and cal.date < n.new_status_valid_until_date
),
clean as (
  select *,
    coalesce(lag(eod_state) over (partition by member_id order by date), bod_state) as bod_state_clean,
    eod_state as eod_state_clean,
    case when date = state_changed_date then 1 else 0 end as has_state_change
  from days
)
select c.date, c.member_id, c.bod_state_clean, c.eod_state_clean, c.has_state_change,
  case when c.has_state_change = 1 then c.bod_state_clean || ' -> ' || c.eod_state_clean
       else c.eod_state_clean end as delta_state,
  c.state_changed_date, c.new_status_valid_until_date, c.bod_state, c.eod_state,
  m.state as member_home_state, m.county_state as member_home_county_state,
  m.organization_name as member_organization_name
from clean c left join members m on m.id = c.member_id
"""
