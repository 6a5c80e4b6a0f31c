"""Table sinks: append, replace and views.

A table is a folder of numbered versions, each a complete Parquet dataset::

    target/version-00000001/   target/version-00000002/   ...

Replacing writes the next version beside the current one and only then makes it
current (a version counts once Spark's job commit has written its ``_SUCCESS`` marker). So a job
never overwrites the data it is reading, and a failed write leaves the current version intact.
Old versions stay for readers that are still using them.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelog.sources import fs

_PREFIX = "version-"


def _versions(spark: SparkSession, target: str) -> list[int]:
    out = []
    for name, is_dir in fs.list_children(spark, target):
        if is_dir and name.startswith(_PREFIX) and name[len(_PREFIX):].isdigit():
            if fs.exists(spark, f"{target}/{name}/_SUCCESS"):
                out.append(int(name[len(_PREFIX):]))
    return sorted(out)


def _version_path(target: str, n: int) -> str:
    return f"{target.rstrip('/')}/{_PREFIX}{n:08d}"


def current_path(spark: SparkSession, target: str) -> str | None:
    """Folder of the current version, or None when the table does not exist yet."""
    vs = _versions(spark, target)
    return _version_path(target, vs[-1]) if vs else None


def read_table(spark: SparkSession, target: str) -> DataFrame:
    """The current version of the table at ``target``."""
    path = current_path(spark, target)
    if path is None:
        raise FileNotFoundError(f"no table at {target}")
    return spark.read.parquet(path)


def _next_path(spark: SparkSession, target: str) -> str:
    vs = _versions(spark, target)
    taken = {int(n[len(_PREFIX):]) for n, d in fs.list_children(spark, target)
             if d and n.startswith(_PREFIX) and n[len(_PREFIX):].isdigit()}
    n = (vs[-1] if vs else 0) + 1
    while n in taken:
        n += 1
    return _version_path(target, n)


def replace_table(spark: SparkSession, df: DataFrame, target: str,
                  sort_within: Sequence[str] = ()) -> DataFrame:
    """Makes ``df`` the table's contents as a new version; returns the table as written."""
    path = _next_path(spark, target)
    out = df.sortWithinPartitions(*sort_within) if sort_within else df
    out.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def append_table(spark: SparkSession, df: DataFrame, target: str) -> DataFrame:
    """Appends ``df`` to the current version, creating the table when it is absent."""
    path = current_path(spark, target)
    if path is None:
        return replace_table(spark, df, target)
    df.write.mode("append").parquet(path)
    return spark.read.parquet(path)


def publish_view(df: DataFrame, name: str) -> DataFrame:
    """Publishes ``df`` as a temporary view called ``name`` and returns the view."""
    df.createOrReplaceTempView(name)
    return df.sparkSession.table(name)


def utc_timestamp(moment: dt.datetime) -> F.Column:
    """A zoned timestamp literal for ``moment`` (naive means UTC), exact in any session zone."""
    if moment.tzinfo is None:
        moment = moment.replace(tzinfo=dt.timezone.utc)
    epoch = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)
    micros = (moment - epoch) // dt.timedelta(microseconds=1)
    return F.timestamp_micros(F.lit(micros))


def stamp_batch(df: DataFrame, loaded_at: dt.datetime, name: str = "loaded_at",
                lower_names: bool = True) -> DataFrame:
    """Adds one UTC load time to every row of a batch and folds column names to lower case."""
    out = df.toDF(*[c.lower() for c in df.columns]) if lower_names else df
    return out.withColumn(name, utc_timestamp(loaded_at))
