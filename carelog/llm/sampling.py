"""Bounded samples for training."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def hashed_sample(df: DataFrame, bound: int) -> DataFrame:
    """About ``bound`` rows of ``df``, or all if it has no more.

    Rows are picked one by one by a hash of all their columns but maps, so the same rows give the
    same sample, nothing is sorted or shuffled, and copies of a text under other keys do not come
    in together.
    """
    columns = [f"`{name}`" for name, kind in df.dtypes if "map<" not in kind and kind != "variant"]
    share = min(1.0, bound / max(df.count(), 1))
    return df.where(F.pmod(F.xxhash64(*columns), F.lit(1 << 40)) < int(share * (1 << 40)))
