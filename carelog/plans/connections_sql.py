"""SQL statements (DuckDB dialect) of what the connection jobs compute."""

_SUCCESSFUL = """
with sv as (
  select * from visits where state in ('completed', 'reviewed') and is_virtual = false
)
"""

CONNECTION_METRICS_SQL = _SUCCESSFUL + """,
tot as (
  select member_id, worker_id, count(*) as n, max(completed_at) as latest
  from sv group by member_id, worker_id
),
pv as (
  select member_id, worker_id, completed_at,
    row_number() over (partition by member_id, worker_id order by completed_at nulls last, id) as cnt,
    lead(completed_at) over (partition by member_id, worker_id order by completed_at nulls last, id) as nxt,
    coalesce(lead(completed_at) over (partition by member_id order by completed_at nulls last, id),
             timestamp '9999-09-09 00:00:00') as hi
  from sv
),
iv as (select * from pv where completed_at is not null)
select c.id, c.member_id, c.worker_id, c.valid_from, c.valid_to, c.inserted_at, c.source,
  coalesce(t.n, 0) as completed_visits,
  case when coalesce(t.n, 0) >= 3 then '≥3' else cast(coalesce(t.n, 0) as varchar) end
    as completed_visits_grouping,
  t.latest as latest_visit_completed_at,
  iv.nxt as first_completed_at_after_connection,
  iv.cnt as visits_completed_at_connection,
  dense_rank() over (partition by c.member_id, c.worker_id order by c.valid_from) as connection_rank
from connections c
left join tot t on t.member_id = c.member_id and t.worker_id = c.worker_id
left join iv on iv.member_id = c.member_id and iv.worker_id = c.worker_id
            and c.valid_from between iv.completed_at and iv.hi
"""

CONNECTION_STATE_BY_PAIR_SQL = _SUCCESSFUL + """
select c.id, c.member_id, c.worker_id, c.valid_from,
  (select nullif(count(*), 0) from sv
    where sv.member_id = c.member_id and sv.worker_id = c.worker_id
      and sv.completed_at <= c.valid_from) as visits_completed_at_connect,
  (select min(sv.completed_at) from sv
    where sv.member_id = c.member_id and sv.worker_id = c.worker_id
      and sv.completed_at > c.valid_from) as first_completed_at_after_connection
from connections c
"""
