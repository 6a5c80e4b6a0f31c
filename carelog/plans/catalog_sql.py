"""SQL statement (DuckDB dialect) of the coordinate audit over the operational tables, of which
only the app-tap feed carries all four audited columns."""

COORDINATE_AUDIT_SQL = """
with l as (
  select * from ui_events where latitude is not null and longitude is not null
)
select 'ui_events' as table_name, count(*) as non_null_latlon_rows,
  max(sent_at) as max_sent_at, max("timestamp") as max_timestamp,
  min(sent_at) as min_sent_at, min("timestamp") as min_timestamp,
  avg(latitude) as avg_latitude, avg(longitude) as avg_longitude
from l
"""
