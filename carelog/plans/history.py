"""Histories of records that a source only gives as they are now."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelog.functions.time import naive
from carelog.operators.windows import changed
from carelog.sources import batches as BA


def read_history(spark: SparkSession, target: str, key: str) -> DataFrame:
    """The history at ``target``: one row per key and ``valid_from``, open ones without ``valid_to``."""
    return BA.read_latest(spark, target, [key, "valid_from"], "loaded_at").drop("loaded_at")


def load_extract(spark: SparkSession, extract: DataFrame, target: str, key: str,
                 columns: Sequence[str], at: dt.datetime) -> DataFrame:
    """Adds a full extract taken at ``at`` to the history at ``target`` and returns the history.

    Where any of ``columns`` differs from the key's open row, that row ends and a new one begins. Only
    such rows are written, so an extract without news changes nothing. Keys missing from an extract
    stay open. Extracts are loaded in order of time.
    """
    moment = naive(at)
    rows = extract.select(key, *columns, moment.alias("valid_from"),
                          F.lit(None).cast("timestamp_ntz").alias("valid_to"))
    if BA.live_loads(spark, target):
        held = read_history(spark, target, key).where("valid_to is null").withColumn("held", F.lit(True))
        # merged, because Spark would judge the history by its compressed files and broadcast it
        both = rows.alias("new").join(held.alias("old").hint("merge"), key, "left")
        differs = F.col("held").isNull()
        for name in columns:
            differs = differs | changed(F.col(f"new.{name}"), F.col(f"old.{name}"))
        news = both.where(differs)
        ended = news.where(F.col("old.valid_from") < moment).select(
            key, *(F.col(f"old.{c}") for c in columns), F.col("old.valid_from"), moment.alias("valid_to"))
        rows = news.select(key, *(F.col(f"new.{c}") for c in rows.columns if c != key)).unionByName(ended)
        if rows.isEmpty():
            return read_history(spark, target, key)
    BA.upsert_latest(spark, rows.withColumn("loaded_at", moment), target, [key, "valid_from"], "loaded_at")
    return read_history(spark, target, key)
