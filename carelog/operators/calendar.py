"""Calendar rows generated by Spark rather than read from a table."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def with_date_parts(df: DataFrame, date: str = "date") -> DataFrame:
    """Adds week, month, quarter and year starts (weeks start on Monday) and the day of month,
    three-letter day name, ISO week number, month number, three-letter month name, quarter and
    year of ``date``."""
    d = F.col(date)
    return df.withColumns({
        "week_date": F.date_trunc("week", d).cast("date"),
        "month_date": F.trunc(d, "month"),
        "quarter_date": F.trunc(d, "quarter"),
        "year_date": F.trunc(d, "year"),
        "day_of_month": F.dayofmonth(d),
        "day_of_week": F.date_format(d, "EEE"),
        "week_of_year": F.weekofyear(d),
        "month": F.month(d),
        "month_name": F.date_format(d, "MMM"),
        "quarter": F.quarter(d),
        "year": F.year(d),
    })


def date_dimension(spark: SparkSession, start: dt.date, days: int) -> DataFrame:
    """``days`` consecutive dates from ``start`` with their calendar parts."""
    base = spark.range(days).select(F.date_add(F.lit(start), F.col("id").cast("int")).alias("date"))
    return with_date_parts(base)

