"""Reading the result of a query run by an external relational database."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_query(spark: SparkSession, url: str, query: str, partition_column: str | None = None,
               lower_bound: int | None = None, upper_bound: int | None = None,
               num_partitions: int = 1, properties: dict[str, str] | None = None) -> DataFrame:
    """Runs ``query`` in the database at ``url`` and returns its rows.

    With a numeric ``partition_column`` and bounds, Spark issues ``num_partitions`` range queries
    in parallel, one per task, instead of one query through one connection. The bounds only set
    the stride; rows outside them still arrive, in the first and last partitions.
    """
    reader = spark.read.format("jdbc").option("url", url)
    for k, v in (properties or {}).items():
        reader = reader.option(k, v)
    reader = reader.option("dbtable", f"({query}) q")
    if partition_column is not None:
        if lower_bound is None or upper_bound is None or num_partitions < 1:
            raise ValueError("partitioned reads need lower_bound, upper_bound and num_partitions")
        reader = (reader.option("partitionColumn", partition_column)
                  .option("lowerBound", str(lower_bound)).option("upperBound", str(upper_bound))
                  .option("numPartitions", str(num_partitions)))
    return reader.load()
