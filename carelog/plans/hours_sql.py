"""SQL statements (DuckDB dialect) of what the jobs on working hours compute."""

# A stretch begins where a visit starts no earlier than all visits before it have ended.
DOUBLE_BOOKED_STRETCHES_SQL = """
with v as (
  select worker_id, id, member_id, started_at as a, completed_at as b,
    max(completed_at) over (partition by worker_id order by started_at, id
                            rows between unbounded preceding and 1 preceding) as before
  from visits
  where state in ('completed', 'reviewed') and worker_id is not null and started_at < completed_at
),
n as (
  select *, sum(case when before is null or before <= a then 1 else 0 end)
            over (partition by worker_id order by a, id rows unbounded preceding) as stretch
  from v
),
c as (
  select n.worker_id, n.stretch, n.id, count(*) as now
  from n join n o on o.worker_id = n.worker_id and o.a <= n.a and o.b > n.a
  group by n.worker_id, n.stretch, n.id
)
select worker_id, min(a) as stretch_start, max(b) as stretch_end, count(*) as visits,
  count(distinct member_id) as members, max(now) as most_at_once,
  sum(epoch(b - a)) / 60 as booked_minutes, epoch(max(b) - min(a)) / 60 as elapsed_minutes
from n join c using (worker_id, stretch, id)
group by worker_id, stretch having count(*) > 1
"""
