"""Column-set operators: keep all but some columns, and flags rolled up over a key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def select_except(df: DataFrame, exclude: Sequence[str], lower: bool = True) -> DataFrame:
    """All columns but ``exclude`` (compared without case), in order, names lower-cased."""
    drop = {c.lower() for c in exclude}
    keep = [c for c in df.columns if c.lower() not in drop]
    return df.select(*[F.col(c).alias(c.lower() if lower else c) for c in keep])


def count_where(cond: Column) -> Column:
    """Aggregate: rows meeting ``cond`` (NULL counts as not met)."""
    return F.count_if(F.coalesce(cond, F.lit(False)))


def any_flag(df: DataFrame, keys: Sequence[str], cond: Column, name: str) -> DataFrame:
    """Per key: True when any row meets ``cond`` (NULL counts as not met), else False.

    Aggregate per key first and join the small result to the detail rows afterwards, rather than
    joining the detail chain and aggregating the product.
    """
    return df.groupBy(*keys).agg(F.bool_or(F.coalesce(cond, F.lit(False))).alias(name))
