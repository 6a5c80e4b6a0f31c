"""Keyed tables kept current from a stream of rows that may arrive late, out of order or twice.

Each micro-batch is appended to a store of every row seen, partitioned by batch (and, when asked,
by a hash bucket of the key, so that a batch touching few keys reads few buckets). The result of
every key the batch touched is then recomputed from the store with the same batch operator that
serves whole tables, and appended to the result log under the batch id. The current result is the
latest row per key in that log.
So the result always equals the batch definition over the rows consumed so far, whatever their
arrival order, and each batch writes in proportion to what it touched.

Progress is kept in the stream's checkpoint. A batch replayed after a failure appends its rows
again; rows are unique by ``unique`` columns, so store copies collapse before computing, and the
replayed result rows equal the first attempt's, so the latest-per-key read is unchanged. Nothing
is lost or counted twice.

Store and log are merged as they grow: every ``FOLDERS`` batches become one folder, every ``FOLDERS`` of
these a larger one, and so on. Reads thus open a number of folders that grows with the logarithm of the
batches, and each row is copied as often. Merged folders replace their parts in reads only; nothing is
deleted, and a merge that did not finish is ignored.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from carelog.operators import windows as W
from carelog.sources import fs

#: Store and result columns holding the arrival batch and the key's hash bucket.
BATCH_COLUMN = "arrival_batch"
BUCKET_COLUMN = "key_bucket"
#: Number of batches in a folder; the folder is named for the last of them.
SPAN_COLUMN = "batches"
#: Folders that are merged into one.
FOLDERS = 16


def _bucket(key: str, buckets: int) -> F.Column:
    return F.pmod(F.xxhash64(F.col(key)), F.lit(buckets)).cast("int")


def batch_folder(log: str, batch_id: int, span: int = 1) -> str:
    """Where ``log`` keeps the ``span`` batches that end with ``batch_id``."""
    return f"{log}/{SPAN_COLUMN}={span}/{BATCH_COLUMN}={batch_id}"


def folders(spark: SparkSession, log: str) -> list[str]:
    """The fewest finished folders that together hold every batch of ``log`` once."""
    found = {}
    for level, _ in fs.list_children(spark, log):
        span = int(level.rpartition("=")[2])
        for name, _ in fs.list_children(spark, f"{log}/{level}"):
            found.setdefault(int(name.rpartition("=")[2]), []).append(span)
    out, upper = [], None
    for last in sorted(found, reverse=True):
        if upper is not None and last > upper:
            continue  # held by a merged folder
        for span in sorted(found[last], reverse=True):
            path = batch_folder(log, last, span)
            if fs.exists(spark, f"{path}/_SUCCESS"):
                out.append(path)
                upper = last - span
                break
    return out


def read_log(spark: SparkSession, log: str, parts: Sequence[str] = ()) -> DataFrame:
    """All rows of ``log``, or of the folders ``parts`` of it, with the batch they came with, or the last
    batch they were merged with."""
    return spark.read.option("basePath", log).parquet(*(parts or folders(spark, log))).drop(SPAN_COLUMN)


def merge(spark: SparkSession, log: str, batch_id: int, by: Sequence[str],
          shorten: Callable[[DataFrame], DataFrame], fold: int) -> None:
    """Writes the folders that are complete with ``batch_id``, each from the next smaller ones."""
    span = fold
    while (batch_id + 1) % span == 0:
        first = batch_id - span
        parts = [p for p in folders(spark, log) if int(p.rpartition("=")[2]) > first]
        target = batch_folder(log, batch_id, span)
        if parts and target not in parts:  # a replayed batch finds its merges done
            rows = read_log(spark, log, parts)
            shorten(rows).drop(BATCH_COLUMN).write.mode("append").partitionBy(*by).parquet(target)
        span *= fold


def latest(log: DataFrame, key: str) -> DataFrame:
    """Each key's row from its latest batch."""
    return W.latest_per_key(log, [key], [F.col(BATCH_COLUMN).desc()])


def run(source: DataFrame, key: str, compute: Callable[[DataFrame], DataFrame], store: str,
        result: str, checkpoint: str, unique: Sequence[str] = (), available_now: bool = True,
        buckets: int | None = None, cluster_by_key: bool = False, fold: int = FOLDERS):
    """Starts the stream; with ``available_now`` it processes what is there and stops.

    ``compute`` maps store rows of some keys to one result row per key; rows with equal
    ``unique`` columns are copies and count once. Without ``unique``, ``compute`` gets the copies and
    removes them itself. ``buckets`` partitions the store by a hash of the key, worth it when batches
    touch a small share of the keys. ``cluster_by_key`` hash-partitions the rows by key before removing
    copies, so that a ``compute`` working per key reuses that one exchange (only for keys whose rows fit
    one task). ``fold`` folders are merged into one. Returns the started query.
    """

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        if not batch.isEmpty():
            take(batch, batch_id)
        spark = batch.sparkSession
        merge(spark, store, batch_id, [BUCKET_COLUMN] if buckets else [], lambda rows: rows, fold)
        merge(spark, result, batch_id, [], lambda rows: latest(rows, key), fold)

    def take(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        part = batch_folder(store, batch_id)
        if buckets:
            batch.withColumn(BUCKET_COLUMN, _bucket(key, buckets)).write.mode("append") \
                .partitionBy(BUCKET_COLUMN).parquet(part)
        else:
            batch.write.mode("append").parquet(part)
        arrived = spark.read.parquet(part).where(F.col(key).isNotNull())
        rows = arrived.drop(BUCKET_COLUMN)
        earlier = [path for path in folders(spark, store) if path != part]
        if earlier:  # only their rows must be searched for the batch's keys
            before = read_log(spark, store, earlier).drop(BATCH_COLUMN)
            if buckets:
                hit = [r[0] for r in arrived.select(BUCKET_COLUMN).distinct().collect()]
                before = before.where(F.col(BUCKET_COLUMN).isin(hit)).drop(BUCKET_COLUMN)
            rows = rows.unionByName(before.join(arrived.select(key).distinct(), key, "left_semi"))
        if cluster_by_key:
            rows = rows.repartition(key)
        if unique:
            rows = rows.dropDuplicates(list(unique))
        fresh = compute(rows)
        fresh.write.mode("append").parquet(batch_folder(result, batch_id))

    writer = source.writeStream.foreachBatch(on_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def read_result(spark: SparkSession, result: str, key: str, schema: StructType) -> DataFrame:
    """The current result: each key's row from its latest batch; no rows before the first one."""
    if not folders(spark, result):
        return spark.createDataFrame([], schema)
    return latest(read_log(spark, result), key).drop(BATCH_COLUMN)
