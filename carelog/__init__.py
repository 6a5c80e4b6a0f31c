"""carelog: home-visit operations analytics as Spark jobs.

Change logs become entity state and episodes, status logs become daily snapshots, facts meet the
record version valid at their time, GPS pings become distances, phases, coverage and gap
statistics, and results load idempotently into keyed tables.
"""
