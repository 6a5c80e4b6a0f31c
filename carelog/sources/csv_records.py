"""Records of CSV files whose values hold line breaks, read by many tasks.

A task that starts in the middle of a file can't tell whether it starts inside a quoted value. But each
line tells how it ends in either case: it keeps the state, turns it round, or settles it. So a part of a file
comes down to a single such step, and the steps of all parts, put together in order, give every part its
state at the start.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carelog.operators.windows import running


def left_open(sep: str, inside: bool = False) -> str:
    """Pattern of lines that end inside a quoted value, if they start outside of one or ``inside``."""
    sep = re.escape(sep)
    quoted, rest = '(?:[^"]++|"")*+', f"[^{sep}]*+"
    opened = f'(?:(?:"{quoted}"{rest}|[^"{sep}]{rest})?+{sep})*+"{quoted}$'
    return f'^{quoted}(?:$|"{rest}{sep}{opened})' if inside else f"^{opened}"


def steps(rows: DataFrame, keys: list[str], order: str) -> DataFrame:
    """Adds what all rows of a key up to each one do to the state: the number of ``turns``, made from
    ``base`` or, if that is null, from the state before the first row.

    ``outside`` and ``inside`` are the states (0 or 1) after a row that starts in these states."""
    so_far = running(keys, order)
    turn, settles = F.col("outside") > F.col("inside"), F.col("outside") == F.col("inside")
    return rows.withColumn("turns", F.sum(turn.cast("int")).over(so_far)).withColumn(
        "base", F.last(F.when(settles, (F.col("outside") + F.col("turns")) % 2), ignorenulls=True).over(so_far))


def after(before) -> F.Column:
    """The state after a row of ``steps``, given that before the first row."""
    return (F.coalesce("base", before) + F.col("turns")) % 2


def csv_records(spark: SparkSession, files: list[str], sep: str = ",") -> DataFrame:
    """The records of ``files`` as texts (``record``) with their quotes and line breaks, without the
    header of each file and without blank lines."""
    part = ["file", "part"]
    lines = steps(spark.read.option("lineSep", "\n").text(files).select(
        "value", F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("part"), F.monotonically_increasing_id().alias("place"),
        F.col("value").rlike(left_open(sep)).cast("int").alias("outside"),
        F.col("value").rlike(left_open(sep, inside=True)).cast("int").alias("inside")), part, "place")

    whole = lines.groupBy(*part).agg(F.max_by(F.struct("turns", "base"), "place").alias("last")).select(
        *part, "last.*").select(*part, *(after(F.lit(state)).alias(name)
                                         for state, name in enumerate(("outside", "inside"))))
    entered = steps(whole, ["file"], "part").select(
        *part, F.lag(after(F.lit(0)), 1, 0).over(Window.partitionBy("file").orderBy("part")).alias("entered"))

    in_order = Window.partitionBy(*part).orderBy("place")
    lines = lines.join(entered, part).withColumn("after", after(F.col("entered"))).withColumn(
        "first", F.coalesce(F.lag("after").over(in_order), F.col("entered")) == 0)
    blank = F.col("first") & F.col("value").isin("", "\r")
    begun = F.when(F.col("first") & ~blank, F.col("place"))
    lines = lines.withColumns({"blank": blank, "nth": F.count(begun).over(running(part, "place")),
                               "record": F.last(begun, ignorenulls=True).over(running(part, "place"))})

    # a record may go on in the next part
    earlier = Window.partitionBy("file").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    begun_before = lines.groupBy(*part).agg(F.max("record").alias("latest")).select(
        *part, F.last("latest", ignorenulls=True).over(earlier).alias("latest"))
    header = (F.col("part") == 0) & (F.col("nth") == 1)
    rows = lines.where(~F.col("blank") & ~header).join(begun_before, part)
    text = F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("part", "place", "value"))),
                                    lambda line: line["value"]), "\n")
    return (rows.groupBy("file", F.coalesce("record", "latest").alias("record"))
            .agg(F.regexp_replace(text, r"\r\z", "").alias("text")).select(F.col("text").alias("record")))
