"""Sources and sinks on small files that each test writes to its own fresh folder."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from carelog.sources import  files, writes


def _write(path, text):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w") as fh:
        fh.write(text)


def test_csv_folder_aligns_by_header(spark, scratch):
    folder = os.path.join(scratch, "in")
    _write(os.path.join(folder, "a.csv"), "a,b\n1,x\n2,\n")
    _write(os.path.join(folder, "b.csv"), "b,a\ny,3\n")
    _write(os.path.join(folder, "sub", "c.csv"), "a\n4\n4\n")
    out = files.union_csv_folder(spark, folder, os.path.join(scratch, "out"))
    rows = sorted((r.a, r.b) for r in out.collect())
    assert rows == [("1", "x"), ("2", None), ("3", "y"), ("4", None), ("4", None)]


def test_csv_union_refuses_output_inside_input(spark, scratch):
    folder = os.path.join(scratch, "in")
    _write(os.path.join(folder, "a.csv"), "a\n1\n")
    with pytest.raises(ValueError):
        files.union_csv_folder(spark, folder, os.path.join(folder, "out"))


def test_json_records_use_declared_schema(spark, scratch):
    path = os.path.join(scratch, "records.json")
    _write(path, '[\n {"id": "a", "n": 1.5, "ok": true, "t": "2022-01-02 03:04:05.000006"},\n'
                 ' {"id": "b", "n": null, "ok": false, "t": null}\n]\n')
    schema = T.StructType([T.StructField("id", T.StringType()), T.StructField("n", T.DoubleType()),
                           T.StructField("ok", T.BooleanType()), T.StructField("t", T.TimestampNTZType())])
    rows = sorted(files.read_json_records(spark, path, schema).collect())
    assert rows[0].t == dt.datetime(2022, 1, 2, 3, 4, 5, 6) and rows[1].n is None
    assert files.read_json_records(spark, path, schema).schema == schema


def test_replace_writes_a_new_version(spark, scratch):
    target = os.path.join(scratch, "table")
    writes.replace_table(spark, spark.range(3), target)
    out = writes.replace_table(spark, writes.read_table(spark, target).where("id > 0"), target)
    assert sorted(r.id for r in out.collect()) == [1, 2]
    assert writes.current_path(spark, target).endswith("version-00000002")


def test_stamp_batch_is_utc(spark):
    df = writes.stamp_batch(spark.createDataFrame([(1,)], "A int"), dt.datetime(2022, 6, 1))
    r = df.select(F.unix_timestamp("loaded_at").alias("s"), "a").collect()[0]
    assert r.s == int(dt.datetime(2022, 6, 1, tzinfo=dt.timezone.utc).timestamp())


def test_day_range_rejects_empty_or_negative(spark):
    from carelog.plans.loads import backfill_range, day_range

    with pytest.raises(ValueError):
        day_range(2, 2)
    with pytest.raises(ValueError):
        day_range(-1, 2)
    assert backfill_range(dt.date(2022, 5, 31), dt.date(2022, 5, 29)) == (2, 3)
