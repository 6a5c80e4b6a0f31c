"""CSV files with line breaks inside values, cut into parts at any place."""

import csv
import os
import random

import pytest

from carelog.sources import files

#: Made-up values with all that quoting has to keep.
VALUES = ["", None, "a", "one, two", 'say "hi"', "line\nbreak", '\n"\n', '",\n"', " edge ", "\n\n", "é\n,", "x" * 50]


def write_records(path, rows):
    """NULL as an empty field, all other values in quotes."""
    with open(path, "w", newline="") as out:
        for row in rows:
            out.write(",".join("" if v is None else '"' + v.replace('"', '""') + '"' for v in row) + "\n")


@pytest.mark.parametrize("part_bytes", ["97", "100000"])
def test_records_equal_whatever_the_parts(spark, scratch, part_bytes):
    dice = random.Random(5)
    rows = [[str(n), *dice.choices(VALUES, k=2)] for n in range(120)]
    write_records(os.path.join(scratch, "a.csv"), [["id", "b", "c"], *rows[:100]])
    write_records(os.path.join(scratch, "b.csv"), [["c", "id"], *([r[2], r[0]] for r in rows[100:])])
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", part_bytes)
    try:
        got = files.read_csv_folder(spark, scratch).select("id", "b", "c").collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    expected = rows[:100] + [[r[0], None, r[2]] for r in rows[100:]]
    assert sorted(map(list, got), key=lambda r: int(r[0])) == expected


def test_many_tasks_read_one_file_with_line_breaks(spark, scratch):
    with open(os.path.join(scratch, "a.csv"), "w", newline="") as out:
        csv.writer(out).writerows([["id", "v"], *([n, "a\nb"] for n in range(2000))])
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "1500")
    try:
        parts = files.csv_records(spark, [os.path.join(scratch, "a.csv")])
        assert spark.read.text(scratch).rdd.getNumPartitions() > 10 and parts.count() == 2000
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)


def test_stray_quotes_do_not_join_records(spark, scratch):
    with open(os.path.join(scratch, "a.csv"), "w") as out:
        out.write('id,v\n1,5" pipe\n\n2,"a\nb"\n3,x"y\n4,"q"z\n5,\n6,""\n')
    got = {r.id: r.v for r in files.read_csv_folder(spark, scratch).collect()}
    assert got == {"1": '5" pipe', "2": "a\nb", "3": 'x"y', "4": '"q"z', "5": None, "6": ""}
