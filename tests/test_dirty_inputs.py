"""Values that careless readers lose or misread."""

import os

from pyspark.sql import functions as F

from carelog.functions import json as J
from carelog.plans import tracks
from carelog.sources import files
from carelog.streaming import jobs


def test_text_after_a_json_value_makes_it_bad(spark):
    # made-up permission documents
    rows = [('{"admin": true}', True), (' {"admin": true} ', True), ('{"admin": true} xyz', False),
            ('{"admin": true}, 0', False), ('{"admin": true}, 0, null', False),
            ('{"admin": true}]', False), (None, False), ("", False)]
    df = spark.createDataFrame(rows, "t string, good boolean")
    got = df.select("good", J.is_json_true("t", "admin"), J.text_equals("t", "$.admin", "true"),
                    J.has_value("t", "$.admin"))
    assert all(row[0] == row[1] == row[2] == row[3] for row in got.collect())


def test_csv_keeps_spaces_quotes_and_line_breaks(spark, scratch):
    values = [" padded ", 'a "quoted" word', "two\nlines", "a,b", "back\\slash", "plain"]
    df = spark.createDataFrame([(str(i), v) for i, v in enumerate(values)], "id string, v string")
    files.write_csv(df, f"{scratch}/in/one")
    files.write_csv(df.select("v", "id"), f"{scratch}/in/two", single_file=True)
    got = files.union_csv_folder(spark, f"{scratch}/in", f"{scratch}/out").collect()
    assert sorted((r.id, r.v) for r in got) == sorted(2 * [(str(i), v) for i, v in enumerate(values)])


def test_transport_answer(spark, scratch):
    question = "Drove or ran an errand for the member: "
    # made-up survey answers; b is rated twice, c is answered twice, e is not rated
    ratings = [(1, "a", question + "YES", 1), (2, "b", question + "YES", 1), (3, "b", question + "no", 2),
               (4, "c", question + "Yes\n" + question + "NO", 1), (5, "d", "Went for a walk: YES", 1)]
    (spark.createDataFrame(ratings, "id long, visit_id string, additional_tasks_completed string, d int")
     .withColumn("inserted_at", F.expr("timestamp_ntz'2022-01-01' + make_dt_interval(d)"))
     .write.parquet(f"{scratch}/visit_ratings.parquet"))
    spark.createDataFrame([(v,) for v in "abcde"], "id string").write.parquet(f"{scratch}/visits.parquet")
    got = {r.visit_id: r.transport_answer for r in tracks.transport_answer(spark, scratch).collect()}
    assert got == {"a": True, "b": False, "c": False, "d": None, "e": None}


def test_streams_read_tables_of_many_files(spark, data_dir, scratch):
    root = os.path.join(data_dir, "odd")
    pings = spark.read.parquet(f"{root}/pings.parquet").limit(500)
    pings.repartition(4).write.parquet(f"{scratch}/pings.parquet")
    got = jobs.streaming_track_stats(spark, scratch).collect()
    want = tracks.track_stats(spark, scratch).collect()
    assert len(got) == len(want) > 0
    assert {r.visit_id: r.nodes_count for r in got} == {r.visit_id: r.nodes_count for r in want}
