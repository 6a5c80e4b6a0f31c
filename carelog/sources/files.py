"""File sources and sinks: JSON record arrays, folders of CSV files with differing headers."""

from __future__ import annotations

import csv
import io
from collections import defaultdict
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from carelog.sources.csv_records import csv_records, left_open

#: Keeps values as they are: white space at their edges, and quotes.
CSV_TEXT = {"ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false", "escape": '"'}
#: Read with a marker for NULL that no text has, an empty field is NULL and a quoted one is empty text.
CSV_READ = {**CSV_TEXT, "nullValue": "\0"}

#: How timestamps are spelled in exported JSON records.
JSON_TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss[.SSSSSS]"


def read_json_records(spark: SparkSession, path: str, schema: T.StructType,
                      timestamp_format: str = JSON_TIMESTAMP_FORMAT) -> DataFrame:
    """Reads files that each hold one JSON array of records, with a declared schema.

    Nothing is inferred: keys are matched to the schema's fields, missing keys and JSON nulls are
    NULL. A file is one JSON document, so each file is read by one task; exports should be split
    into many files.
    """
    return (spark.read.schema(schema)
            .option("multiLine", True)
            .option("mode", "FAILFAST")
            .option("timestampFormat", timestamp_format)
            .option("timestampNTZFormat", timestamp_format)
            .json(path))


def _header(line: str, sep: str) -> tuple[str, ...]:
    return tuple(next(csv.reader(io.StringIO(line), delimiter=sep)))


def scan_csv(spark: SparkSession, path: str, sep: str) -> list[tuple[str, bool, str]]:
    """Of every file with text under ``path``: its first line, whether values hold line breaks, and its
    path. One job looks through all files."""
    first = F.when((F.col("part") == 0) & (F.col("value") != ""), F.col("place"))
    found = (spark.read.option("recursiveFileLookup", True).text(path)
             .select("value", F.col("_metadata.file_path").alias("file"),
                     F.col("_metadata.file_block_start").alias("part"),
                     F.monotonically_increasing_id().alias("place"))
             .groupBy("file").agg(F.min_by("value", first).alias("line"),
                                  F.bool_or(F.col("value").rlike(left_open(sep))).alias("breaks"))
             .where("line is not null"))
    return sorted((row.line, row.breaks, unquote(row.file)) for row in found.collect())


def read_csv_folder(spark: SparkSession, path: str, sep: str = ",", distinct: bool = False) -> DataFrame:
    """Unions every CSV file in a folder (and its sub-folders) by header name; values are text.

    Spark's CSV reader aligns files by position, so files are grouped by their header and each
    group is read on its own; the groups are then unioned by name, a column a file lacks being
    NULL. An empty field is NULL, a quoted one is empty text. Repeated rows are kept unless
    ``distinct``. Many tasks share a large file, also where its values hold line breaks.
    """
    groups: dict[tuple[tuple[str, ...], bool], list[str]] = defaultdict(list)
    for line, breaks, file in scan_csv(spark, path, sep):
        groups[_header(line, sep), breaks].append(file)
    if not groups:
        raise ValueError(f"no CSV files with a header under {path}")
    parts = []
    for (header, breaks), files in sorted(groups.items()):
        schema = T.StructType([T.StructField(c, T.StringType()) for c in header])
        if breaks:
            ddl = ", ".join(f"`{name.replace('`', '``')}` string" for name in header)
            parts.append(csv_records(spark, files, sep).select(
                F.from_csv("record", ddl, {**CSV_READ, "sep": sep}).alias("row")).select("row.*"))
        else:
            parts.append(spark.read.schema(schema).option("header", True).option("sep", sep)
                         .option("enforceSchema", True).options(**CSV_READ).csv(files))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p, allowMissingColumns=True)
    return out.distinct() if distinct else out


def write_csv(df: DataFrame, path: str, mode: str = "errorifexists", single_file: bool = False) -> str:
    """Writes ``df`` as CSV with a header row; NULL is an empty field, empty text a quoted one.
    Returns ``path``.

    ``single_file`` writes one part file, for small reports only.
    """
    out = df.coalesce(1) if single_file else df
    out.write.mode(mode).option("header", True).options(**CSV_TEXT).csv(path)
    return path


def separate_output(input_path: str, output_path: str) -> None:
    """Refuses an output folder that is, contains or lies inside the input folder."""
    a, b = input_path.rstrip("/") + "/", output_path.rstrip("/") + "/"
    if a.startswith(b) or b.startswith(a):
        raise ValueError("the output folder must be separate from the input folder")


def union_csv_folder(spark: SparkSession, input_path: str, output_path: str, sep: str = ",") -> DataFrame:
    """Reads every CSV file of ``input_path`` by header name, writes the union as CSV to a
    separate ``output_path`` and returns what was written."""
    separate_output(input_path, output_path)
    write_csv(read_csv_folder(spark, input_path, sep), output_path)
    return read_csv_folder(spark, output_path, sep)
