"""Coordinate audit: find catalog tables that carry located, timed rows and profile them."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelog.session import fresh_dir
from carelog.sources import files
from carelog.sources.tables import TABLES, register

#: Columns a table must have, compared without case, to be profiled.
REQUIRED_COLUMNS = ("latitude", "longitude", "sent_at", "timestamp")


def qualifying_tables(spark: SparkSession, names: Sequence[str],
                      required: Sequence[str] = REQUIRED_COLUMNS) -> list[tuple[str, dict[str, str]]]:
    """Catalog tables among ``names`` having every required column; each with a map from the
    lower-case required name to the table's own spelling. Only metadata is read."""
    out = []
    for name in names:
        cols = {c.name.lower(): c.name for c in spark.catalog.listColumns(name)}
        if all(r in cols for r in required):
            out.append((name, {r: cols[r] for r in required}))
    return out


def profile_coordinates(spark: SparkSession, name: str, cols: dict[str, str]) -> DataFrame:
    """One row for a table: located rows, their time span and mean position."""
    t = spark.table(name)
    lat, lon = F.col(cols["latitude"]), F.col(cols["longitude"])
    sent, ts = F.col(cols["sent_at"]), F.col(cols["timestamp"])
    located = lat.isNotNull() & lon.isNotNull()
    return t.agg(F.count(F.when(located, 1)).alias("non_null_latlon_rows"),
                 F.max(F.when(located, sent)).alias("max_sent_at"),
                 F.max(F.when(located, ts)).alias("max_timestamp"),
                 F.min(F.when(located, sent)).alias("min_sent_at"),
                 F.min(F.when(located, ts)).alias("min_timestamp"),
                 F.avg(F.when(located, lat)).alias("avg_latitude"),
                 F.avg(F.when(located, lon)).alias("avg_longitude")) \
        .select(F.lit(name.lower()).alias("table_name"), "*")


def coordinate_profile(spark: SparkSession, names: Sequence[str]) -> DataFrame:
    """The profiles of all qualifying tables, as one plan (one job for all of them)."""
    found = qualifying_tables(spark, names)
    if not found:
        raise ValueError("no table carries all of " + ", ".join(REQUIRED_COLUMNS))
    parts = [profile_coordinates(spark, n, cols) for n, cols in found]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def coordinate_audit(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """Publishes the operational tables as catalog views, profiles those with coordinates and
    times, writes the profile as one CSV file with a header and returns it."""
    names = register(spark, root, TABLES)
    profile = coordinate_profile(spark, names)
    output = output or fresh_dir(spark, "coordinate_audit")
    files.write_csv(profile, output, single_file=True)
    return profile
