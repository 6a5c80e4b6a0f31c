"""Temporal joins: versions valid at a time, intervals containing a time, and day expansion.

All are keyed equi-joins with a range residual, so Spark shuffles (or, when adaptive execution
measures one side as small, broadcasts) on the key and tests the range within each key. Their cost
is events times versions per key, which suits short histories such as worker snapshots.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carelog.functions.time import epoch_seconds

#: Widths in seconds of the time bins of ``interval_join_spread``, from an hour to beyond any timestamp.
BIN_WIDTHS = tuple(3600 * 16 ** level for level in range(9))


def _range(ts: Column, lo: Column, hi: Column, closed: str) -> Column:
    if closed == "both":
        return (ts >= lo) & (ts <= hi)
    if closed == "left":
        return (ts >= lo) & (ts < hi)
    raise ValueError(f"closed must be 'both' or 'left', not {closed!r}")


def point_in_time_join(left: DataFrame, right: DataFrame, on: Sequence[tuple[str, str]], ts: str,
                       lo: str, hi: str, as_of: Column | None = None, closed: str = "both",
                       how: str = "left") -> DataFrame:
    """Attaches each right row (an SCD2 version) valid at the left row's ``ts``.

    ``on`` pairs left and right key columns. A NULL ``hi`` means the version is still open and
    ends at ``as_of``; without ``as_of`` an open version never ends. With ``closed="both"`` an
    event exactly on a boundary between two versions matches both.
    """
    r_hi = F.col(f"r.{hi}")
    if as_of is not None:
        r_hi = F.coalesce(r_hi, as_of)
    else:
        r_hi = F.coalesce(r_hi, F.lit("9999-12-31 23:59:59").cast("timestamp_ntz"))
    cond = [F.col(f"l.{a}") == F.col(f"r.{b}") for a, b in on]
    cond.append(_range(F.col(f"l.{ts}"), F.col(f"r.{lo}"), r_hi, closed))
    return left.alias("l").join(right.alias("r"), cond, how)


def interval_join(left: DataFrame, right: DataFrame, on: Sequence[tuple[str, str]], ts: str,
                  lo: str, hi: str, closed: str = "both", how: str = "left") -> DataFrame:
    """Attaches every right interval ``[lo, hi]`` containing the left row's ``ts``.

    A NULL bound never matches, so the left row stays with NULL right columns. For keys with many
    intervals use ``interval_join_spread``.
    """
    cond = [F.col(f"l.{a}") == F.col(f"r.{b}") for a, b in on]
    cond.append(_range(F.col(f"l.{ts}"), F.col(f"r.{lo}"), F.col(f"r.{hi}"), closed))
    return left.alias("l").join(right.alias("r"), cond, how)


def interval_join_spread(left: DataFrame, right: DataFrame, on: Sequence[tuple[str, str]], ts: str,
                         lo: str, hi: str, closed: str = "both", how: str = "left") -> DataFrame:
    """``interval_join`` for keys with long histories, on naive timestamps.

    An interval is filed under the one or two time bins it touches, of the least width in
    ``BIN_WIDTHS`` that is no shorter than itself. Each distinct time of a key is looked up in its bin of every
    width, so it meets only intervals near it instead of all of its key, and a key's rows are dealt out
    by bin. Its matches then return to the left rows by key and time. ``left`` is read twice.
    """
    keys = [f"__key{i}" for i in range(len(on))]
    width = F.element_at(F.array(*map(F.lit, BIN_WIDTHS)), F.col("__width"))
    length = epoch_seconds(hi) - epoch_seconds(lo)
    narrower = F.aggregate(F.array(*map(F.lit, BIN_WIDTHS[:-1])), F.lit(1),
                           lambda n, w: n + (w < length).cast("int"))
    held = (right.where(F.col(lo) <= F.col(hi)).withColumn("__width", narrower)
            .withColumn("__bin", F.explode(F.sequence(F.floor(epoch_seconds(lo) / width),
                                                      F.floor(epoch_seconds(hi) / width)))))
    times = (left.select(*(F.col(a).alias(k) for (a, _), k in zip(on, keys)), F.col(ts).alias("__at"))
             .where(F.col("__at").isNotNull()).distinct()
             .withColumn("__width", F.explode(F.sequence(F.lit(1), F.lit(len(BIN_WIDTHS)))))
             .withColumn("__bin", F.floor(epoch_seconds("__at") / width)))
    near = [F.col(f"t.{k}") == F.col(f"h.{b}") for (_, b), k in zip(on, keys)]
    near += [F.col(f"t.{c}") == F.col(f"h.{c}") for c in ("__width", "__bin")]
    near.append(_range(F.col("t.__at"), F.col(f"h.{lo}"), F.col(f"h.{hi}"), closed))
    found = times.alias("t").join(held.alias("h"), near).select(
        *(f"t.{k}" for k in keys), "t.__at", *(f"h.`{c}`" for c in right.columns))
    same = [F.col(f"l.{a}") == F.col(f"r.{k}") for (a, _), k in zip(on, keys)]
    out = left.alias("l").join(found.alias("r"), [*same, F.col(f"l.{ts}") == F.col("r.__at")], how)
    return out.drop(*(F.col(f"r.{c}") for c in (*keys, "__at")))


def attach_spread(rows: DataFrame, per_key: DataFrame, key: str, bucket: Column,
                  how: str = "left") -> DataFrame:
    """Adds the columns of ``per_key``, which has one row per ``key``, to every row of its key.

    The values are first copied to each bucket that the key's rows fall into, and rows then meet them
    on key and bucket together. So a key that holds a large share of all rows is spread over as many
    tasks as it has buckets.
    """
    cut = rows.withColumn("__bucket", bucket)
    held = cut.select(key, "__bucket").distinct().join(per_key, key)
    return cut.join(held, [key, "__bucket"], how).drop("__bucket")


def expand_days(df: DataFrame, lo: str, hi: str, as_of: Column, out: str = "date") -> DataFrame:
    """One row per day in ``[lo, hi)`` that is not after ``as_of``.

    Rows are generated, not joined to a calendar, so there is no range join. Intervals that begin
    after ``as_of`` are removed first, because ``sequence`` would otherwise count down.
    """
    last = F.least(F.date_sub(F.col(hi), 1), as_of)
    return (df.where((F.col(lo) <= as_of) & (F.col(lo) < F.col(hi)))
              .withColumn(out, F.explode(F.sequence(F.col(lo), last))))
