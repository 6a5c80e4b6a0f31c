"""Working hours checked before they are paid."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carelog.functions import time as TM
from carelog.operators.windows import running
from carelog.sources.tables import load


def double_booked_stretches(spark: SparkSession, root: str) -> DataFrame:
    """Stretches of time in which a worker was logged on several visits at once.

    A worker's starts and ends are gone through in order, ends first where times are equal. The number of
    visits under way rises from none where a stretch begins.
    """
    visits = load(spark, root, "visits").where(
        F.col("state").isin("completed", "reviewed") & F.col("worker_id").isNotNull()
        & (F.col("started_at") < F.col("completed_at")))
    minutes = TM.seconds_between("started_at", "completed_at") / 60

    def moment(at: str, step: int, member: Column, spent: Column) -> Column:
        return F.struct(F.col(at).alias("at"), F.lit(step).alias("step"), "id", member.alias("member_id"),
                        spent.alias("minutes"))

    moments = visits.select("worker_id", F.inline(F.array(
        moment("started_at", 1, F.col("member_id"), minutes),
        moment("completed_at", -1, F.lit(None).cast("string"), F.lit(0.0)))))
    order = ["at", "step", "id"]
    under_way = moments.withColumn("now", F.sum("step").over(running("worker_id", order)))
    begins = (F.col("now") == 1) & (F.col("step") == 1)
    numbered = under_way.withColumn("stretch", F.count_if(begins).over(running("worker_id", order)))
    return (numbered.groupBy("worker_id", "stretch").agg(
        F.min("at").alias("stretch_start"), F.max("at").alias("stretch_end"),
        F.count_if(F.col("step") == 1).alias("visits"), F.countDistinct("member_id").alias("members"),
        F.max("now").alias("most_at_once"), F.sum("minutes").alias("booked_minutes"))
        .where("visits > 1").drop("stretch")
        .withColumn("elapsed_minutes", TM.seconds_between("stretch_start", "stretch_end") / 60))
