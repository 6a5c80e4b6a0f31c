"""Visit cohorts shared by several jobs."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelog.functions.time import naive

#: Visit states that count as finished.
FINISHED_STATES = ("completed", "reviewed")


def finished_in_person(visits: DataFrame) -> DataFrame:
    """Visits in a finished state that are known to be in person (a NULL virtual flag is out)."""
    return visits.where(F.col("state").isin(*FINISHED_STATES) & ~F.col("is_virtual"))


def scheduled_on(visits: DataFrame, day: dt.date, ts: str = "scheduled_for") -> DataFrame:
    """Visits whose naive ``ts`` falls on ``day``, as a range on the raw column so that the
    Parquet scan can skip row groups."""
    lo = dt.datetime.combine(day, dt.time())
    hi = lo + dt.timedelta(days=1)
    return visits.where((F.col(ts) >= naive(lo)) & (F.col(ts) < naive(hi)))
