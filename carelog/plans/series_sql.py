"""SQL statements (DuckDB dialect) of what the visit-series jobs compute."""

_SERIES = """
with g as (select distinct associate_type from visits),
cal as (
  select cast(x as date) as date
  from generate_series(timestamp '2021-12-01', timestamp '2022-05-31', interval 1 day) t(x)
),
cnt as (
  select associate_type, cast(completed_at as date) as d, count(*) as n
  from visits where state in ('completed', 'reviewed') and completed_at is not null
  group by associate_type, cast(completed_at as date)
),
s as (
  select g.associate_type, cal.date, coalesce(cnt.n, 0) as completed_visits
  from g cross join cal
  left join cnt on cnt.associate_type is not distinct from g.associate_type and cnt.d = cal.date
)
"""

DAILY_VISITS_ROLLING_MEAN_SQL = _SERIES + """
select associate_type, date, completed_visits, m as completed_visits_mean from (
  select *,
    avg(completed_visits) over (partition by associate_type order by date
                                rows between 6 preceding and current row) as m,
    row_number() over (partition by associate_type order by date) as rn
  from s
) where rn > 7
"""

DAILY_VISITS_ROLLING_MEAN_NONZERO_SQL = _SERIES + """
select associate_type, date, completed_visits, coalesce(m, 0.0) as completed_visits_mean_nonzero from (
  select *,
    avg(nullif(completed_visits, 0)) over (partition by associate_type order by date
                                           rows between 6 preceding and current row) as m,
    row_number() over (partition by associate_type order by date) as rn
  from s
) where rn > 7
"""

DURATION_DISTANCE_CORRELATION_SQL = """
with p as (
  select associate_type,
    case when observed_duration_mins is not null and visit_distance is not null
         then observed_duration_mins end as x,
    case when observed_duration_mins is not null and visit_distance is not null
         then visit_distance end as y
  from visits
)
select associate_type, count(x) as pairs,
  round(case when stddev_samp(x) > 0 and stddev_samp(y) > 0
             then covar_samp(x, y) / (stddev_samp(x) * stddev_samp(y)) end, 2) as correlation
from p group by associate_type
"""

VISIT_CALENDAR_SQL = """
with span as (select cast(min(scheduled_for) as date) as lo, cast(max(scheduled_for) as date) as hi from visits),
days as (
  select cast(x as date) as date
  from span, generate_series(cast(lo as timestamp), cast(hi as timestamp), interval 1 day) t(x)
)
select date,
  cast(date_trunc('week', date) as date) as week_date,
  cast(date_trunc('month', date) as date) as month_date,
  cast(date_trunc('quarter', date) as date) as quarter_date,
  cast(date_trunc('year', date) as date) as year_date,
  dayofmonth(date) as day_of_month,
  strftime(date, '%a') as day_of_week,
  weekofyear(date) as week_of_year,
  month(date) as month,
  strftime(date, '%b') as month_name,
  quarter(date) as quarter,
  year(date) as year
from days
"""
