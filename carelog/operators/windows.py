"""Ordered operations within a key: top-1, fills, previous values, runs and rolling means.

Every operator takes the partition key and a full ordering. Orderings should end in a unique
column so that results never depend on how ties happen to be read. Windows over the same key and
ordering share one exchange and one sort, so chain them on one ``Window`` spec where possible.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

Cols = Sequence[Column | str]


def _cols(cs: Cols | Column | str) -> list[Column]:
    if isinstance(cs, (Column, str)):
        cs = [cs]
    return [F.col(c) if isinstance(c, str) else c for c in cs]


def ordered(key: Cols | Column | str, order: Cols | Column | str) -> WindowSpec:
    """``Window.partitionBy(key).orderBy(order)``."""
    return Window.partitionBy(*_cols(key)).orderBy(*_cols(order))


def running(key: Cols | Column | str, order: Cols | Column | str) -> WindowSpec:
    """The frame from the key's first row to the current row."""
    return ordered(key, order).rowsBetween(Window.unboundedPreceding, Window.currentRow)


def reversed_order(order: Cols | Column | str) -> list[Column]:
    """Each ascending sort key made descending, so NULLs that came first now come last."""
    out = []
    for c in _cols(order):
        out.append(c.desc_nulls_last())
    return out


def latest_per_key(df: DataFrame, keys: Cols | str, order: Cols | Column | str) -> DataFrame:
    """Keeps the first row of each key in ``order`` (give descending keys for "latest").

    Spark plans this as a group limit before the exchange, so each task sends at most one row
    per key it holds.
    """
    rn = "__rn"
    w = ordered(keys, order)
    return df.withColumn(rn, F.row_number().over(w)).where(F.col(rn) == 1).drop(rn)


def forward_fill(value: Column | str, key: Cols | Column | str, order: Cols | Column | str) -> Column:
    """The latest non-null ``value`` at or before each row."""
    v = _cols(value)[0]
    return F.last(v, ignorenulls=True).over(running(key, order))


def backward_fill(value: Column | str, key: Cols | Column | str, order: Cols | Column | str) -> Column:
    """The earliest non-null ``value`` at or after each row (a running fill over the reversed order)."""
    v = _cols(value)[0]
    return F.last(v, ignorenulls=True).over(running(key, reversed_order(order)))


def previous(value: Column | str, key: Cols | Column | str, order: Cols | Column | str) -> Column:
    """The previous row's ``value``; NULL on the first row of the key."""
    v = _cols(value)[0]
    return F.lag(v, 1).over(ordered(key, order))


def following(value: Column | str, key: Cols | Column | str, order: Cols | Column | str) -> Column:
    """The next row's ``value``; NULL on the last row of the key."""
    v = _cols(value)[0]
    return F.lead(v, 1).over(ordered(key, order))


def valid_until(ts: Column | str, key: Cols | Column | str, order: Cols | Column | str,
                open_end: Column) -> Column:
    """Ends each row's validity at the next row's ``ts``, or at ``open_end`` for the last row."""
    return F.coalesce(following(ts, key, order), open_end)


def run_number(starts: Column, key: Cols | Column | str, order: Cols | Column | str) -> Column:
    """Gaps and islands: the number of run-starting rows at or before each row (0 before the first)."""
    return F.sum(F.when(starts, 1).otherwise(0)).over(running(key, order)).cast("bigint")


def changed(a: Column, b: Column) -> Column:
    """True when two values differ, NULL counting as a value."""
    return ~a.eqNullSafe(b)


def rolling_mean(df: DataFrame, order: str, cols: Sequence[str], window: int, min_periods: int = 1,
                 by: Sequence[str] = (), skip_zero: bool = False, drop_warmup: bool = True,
                 suffix: str = "_mean") -> DataFrame:
    """Trailing mean of each column over ``window`` rows, newest first.

    A mean exists where at least ``min_periods`` values in the frame count. With ``skip_zero``
    zeros count as missing and a mean that does not exist is 0. With ``drop_warmup`` the
    ``window`` oldest rows of each group are dropped. Without ``by`` this is one series in one
    task, which is only right for an already aggregated series.
    """
    w = Window.partitionBy(*by).orderBy(F.col(order)).rowsBetween(1 - window, Window.currentRow)
    out = df
    for c in cols:
        v = F.nullif(F.col(c), F.lit(0)) if skip_zero else F.col(c)
        mean = F.when(F.count(v).over(w) >= min_periods, F.avg(v).over(w))
        out = out.withColumn(c + suffix, F.coalesce(mean, F.lit(0.0)) if skip_zero else mean)
    if drop_warmup:
        rn = "__rn"
        out = (out.withColumn(rn, F.row_number().over(Window.partitionBy(*by).orderBy(F.col(order))))
               .where(F.col(rn) > window).drop(rn))
    return out.orderBy(*[F.col(b).asc_nulls_first() for b in by], F.col(order).desc())


def with_previous_spread(df: DataFrame, key: str | Sequence[str], order: Sequence[str],
                         cols: Sequence[str], bucket: Column, prefix: str = "prev_",
                         following: bool = False) -> DataFrame:
    """Adds ``prefix + c``: each column's value on the previous row of ``key`` in ``order``
    (ascending, no NULLs), or on the next row with ``following``, without gathering a key's rows
    into one task.

    Rows are cut into buckets that follow the order (``bucket`` must not decrease along it, such
    as the hour of the first order column). The neighbour is found within a bucket by a window
    over (key, bucket); a bucket's edge row takes the edge row of the key's adjacent non-empty
    bucket, found from one summary row per bucket. So a key spanning many buckets is spread over
    many tasks, and only the small per-bucket summary is windowed by key.
    """
    keys = [key] if isinstance(key, str) else list(key)
    b, edge, near = "__bucket", "__edge_of_bucket", "__near_bucket_edge"
    rows = df.withColumn(b, bucket)
    sort = [F.col(c).desc() for c in order] if following else [F.col(c) for c in order]
    w = Window.partitionBy(*keys, b).orderBy(*sort)
    out = rows.withColumns({prefix + c: F.lag(c).over(w) for c in cols})
    out = out.withColumn(edge, F.row_number().over(w) == 1)
    ordered_struct = F.struct(*[F.col(c) for c in order], *[F.col(c).alias(f"__v_{c}") for c in cols])
    pick = F.min if following else F.max
    summary = rows.groupBy(*keys, b).agg(pick(ordered_struct).alias("__end"))
    step = F.lead if following else F.lag
    summary = summary.select(*keys, b, step("__end").over(Window.partitionBy(*keys).orderBy(b)).alias(near))
    out = out.join(summary, [*keys, b], "left")
    out = out.withColumns({prefix + c: F.when(F.col(edge), F.col(near)[f"__v_{c}"])
                           .otherwise(F.col(prefix + c)) for c in cols})
    return out.drop(b, edge, near)


def with_positions_spread(df: DataFrame, key: str | Sequence[str], order: Sequence[str],
                          bucket: Column, first_name: str = "first_node",
                          last_name: str = "last_node") -> DataFrame:
    """Adds 1-based positions from the start and from the end of each key in ``order``, counted
    within buckets and offset by the sizes of the key's earlier buckets (see
    ``with_previous_spread`` for ``bucket``)."""
    keys = [key] if isinstance(key, str) else list(key)
    b = "__bucket"
    rows = df.withColumn(b, bucket)
    local = F.row_number().over(Window.partitionBy(*keys, b).orderBy(*order))
    out = rows.withColumn("__local", local)
    sizes = rows.groupBy(*keys, b).agg(F.count(F.lit(1)).alias("__n"))
    run = Window.partitionBy(*keys).orderBy(b).rowsBetween(Window.unboundedPreceding, -1)
    sizes = sizes.select(*keys, b, F.coalesce(F.sum("__n").over(run), F.lit(0)).alias("__before"),
                         F.sum("__n").over(Window.partitionBy(*keys)).alias("__total"))
    out = out.join(sizes, [*keys, b], "left")
    pos = F.col("__before") + F.col("__local")
    return (out.withColumns({first_name: pos.cast("bigint"),
                             last_name: (F.col("__total") - pos + 1).cast("bigint")})
               .drop(b, "__local", "__before", "__total"))


def running_sum_spread(df: DataFrame, key: str | Sequence[str], order: Sequence[Column | str],
                       value: Column, bucket: Column, name: str) -> DataFrame:
    """Adds ``name``: the running sum of ``value`` over each key in ``order`` up to the current
    row, summed within buckets and offset by the totals of the key's earlier buckets (see
    ``with_previous_spread`` for ``bucket``)."""
    keys = [key] if isinstance(key, str) else list(key)
    b = "__bucket"
    rows = df.withColumns({b: bucket, "__val": value})
    local = F.sum("__val").over(Window.partitionBy(*keys, b).orderBy(*_cols(order))
                                .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    out = rows.withColumn("__local", local)
    totals = rows.groupBy(*keys, b).agg(F.sum("__val").alias("__t"))
    before = Window.partitionBy(*keys).orderBy(b).rowsBetween(Window.unboundedPreceding, -1)
    totals = totals.select(*keys, b, F.coalesce(F.sum("__t").over(before), F.lit(0)).alias("__before"))
    out = out.join(totals, [*keys, b], "left")
    return out.withColumn(name, F.col("__before") + F.col("__local")).drop(b, "__val", "__local", "__before")


def next_value_spread(df: DataFrame, key: str | Sequence[str], order: Sequence[Column | str],
                      value: Column, bucket: Column, name: str) -> DataFrame:
    """Adds ``name``: the first non-null ``value`` at or after each row of its key in ``order``,
    found within the row's bucket or, failing that, as the first non-null value of the key's
    nearest later bucket that has one (see ``with_previous_spread`` for ``bucket``)."""
    keys = [key] if isinstance(key, str) else list(key)
    b = "__bucket"
    rows = df.withColumns({b: bucket, "__val": value})
    back = Window.partitionBy(*keys, b).orderBy(*reversed_order(order)) \
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    out = rows.withColumn("__local", F.last("__val", ignorenulls=True).over(back))
    own = (rows.where(F.col("__val").isNotNull()).groupBy(*keys, b)
           .agg(F.min(F.struct(*_cols(order), F.col("__val").alias("__v"))).alias("__own")))
    later = Window.partitionBy(*keys).orderBy(F.col(b).desc()) \
        .rowsBetween(Window.unboundedPreceding, -1)
    buckets = (rows.select(*keys, b).distinct().join(own, [*keys, b], "left")
               .select(*keys, b, F.last(F.col("__own.__v"), ignorenulls=True).over(later).alias("__after")))
    out = out.join(buckets, [*keys, b], "left")
    return (out.withColumn(name, F.coalesce(F.col("__local"), F.col("__after")))
            .drop(b, "__val", "__local", "__after"))
