"""SQL statements (DuckDB dialect) of what the extract and load jobs compute."""

SCHEDULED_DAY_EXTRACT_SQL = """
select *, cast(date_diff('day', cast(scheduled_for as date), date '2022-05-31') as integer) as day_offset
from visits
where date_diff('day', cast(scheduled_for as date), date '2022-05-31') >= 0
  and date_diff('day', cast(scheduled_for as date), date '2022-05-31') < 2
"""
