"""Intermediate tables that several steps of one job read."""

from __future__ import annotations

from pyspark.sql import DataFrame

from carelog.session import fresh_dir


def stored(df: DataFrame, name: str) -> DataFrame:
    """Writes ``df`` once into a new folder under the cluster's shared folder and reads it back.

    Later steps then start from files that outlive any executor, and Spark knows the table's true
    size when it chooses between a broadcast and a shuffle, and can split a skewed join side.
    """
    path = fresh_dir(df.sparkSession, name)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
