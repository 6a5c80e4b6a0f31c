"""Reading the operational tables.

Each table is one Parquet dataset named after the table under a root folder. Reads are lazy, so
the column pruning and filter pushdown of every job reach the Parquet scan.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

#: The operational tables of the home-visit service.
TABLES = ("visits", "pings", "visit_events", "member_messages", "visit_comments", "ui_events",
          "accounts", "worker_versions", "members", "member_status_log", "connections",
          "priority_bonuses", "visit_ratings", "visit_map_distances", "tasks", "visit_tasks")


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def load(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The table ``name`` under ``root``."""
    return spark.read.parquet(table_path(root, name))


def register(spark: SparkSession, root: str, names: Iterable[str] = TABLES) -> list[str]:
    """Publishes each table as a temporary view of the same name; returns the names."""
    out = []
    for name in names:
        load(spark, root, name).createOrReplaceTempView(name)
        out.append(name)
    return out
