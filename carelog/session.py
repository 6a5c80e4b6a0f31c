"""Session set-up and the shared working folder.

Jobs that must write (tables, views, CSV profiles, streaming state) put their output under the
folder the cluster names in ``spark.checkpoint.dir``. That folder is shared by all executors, so a
lost executor never takes written data with it.
"""

from __future__ import annotations

import hashlib
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

#: Settings every job here assumes: adaptive execution (runtime re-planning, partition coalescing,
#: skew-join splitting) and UTC as the session zone for zoned timestamps.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}


def build_session(app: str = "carelog", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Return a session with the settings above, plus any overrides in ``conf``."""
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    A local session without one gets a fresh folder of its own; a cluster session without one is an
    error, because a machine-local folder would not survive the loss of that machine.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not sc.master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a folder shared by the cluster")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="carelog-"))
    return sc.getCheckpointDir().rstrip("/")


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder under the shared root, for one run of one job."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Computes ``df`` once into a new folder under the shared root and reads it back, for rows that
    several branches of a job need. Each branch then reads only its columns, and files outlive any
    executor."""
    path = fresh_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def table_dir(spark: SparkSession, name: str, scope: str = "") -> str:
    """The lasting folder of the table ``name``: under ``spark.carelog.tables`` if that is set, else
    in the session's warehouse. Both outlive the application, unlike its checkpoints.

    ``scope`` (such as the source folder) keeps tables built from different sources apart, so that
    reloading the same source writes into the same table."""
    suffix = "-" + hashlib.sha1(scope.encode()).hexdigest()[:12] if scope else ""
    root = spark.conf.get("spark.carelog.tables", None) or (
        spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/carelog")
    return f"{root.rstrip('/')}/{name}{suffix}"
