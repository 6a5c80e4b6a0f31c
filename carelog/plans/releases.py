"""Source tables published for analysts, without their personal columns."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelog.operators.columns import select_except
from carelog.session import table_dir
from carelog.sources import writes as WR
from carelog.sources.tables import load

#: Published tables and the columns that must not leave their source.
PERSONAL = {
    "member_messages": ("recipient", "body"),
    "visit_comments": ("content",),
    "worker_versions": ("applicant_data",),
    "ui_events": ("latitude", "longitude"),
}


def column_catalog(model: DataFrame, name: str) -> DataFrame:
    """One row per column of ``model``: its place from 1, the model's rows and those where it is filled."""
    counts = model.agg(F.count("*").alias("rows"), F.array(*(F.count(f"`{c}`") for c in model.columns))
                       .alias("filled"))
    columns = F.array(*(F.struct(F.lit(c).alias("column_name"), F.lit(i).alias("position"))
                        for i, c in enumerate(model.columns, 1)))
    return counts.select("rows", "filled", F.inline(columns)).select(
        F.lit(name).alias("model"), "column_name", "position", F.col("rows").alias("model_rows"),
        F.get("filled", F.col("position") - 1).alias("filled_rows"))


def source_model_release(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Publishes each source table as a model of its name under ``target`` (by default the lasting folder
    of this source) and returns the catalog of what was published."""
    target = target or table_dir(spark, "models", root)
    return reduce(DataFrame.unionAll, (
        column_catalog(WR.replace_table(spark, select_except(load(spark, root, name), personal),
                                        f"{target}/{name}"), name)
        for name, personal in PERSONAL.items()))
