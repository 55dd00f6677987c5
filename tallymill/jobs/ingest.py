"""Batch jobs that ingest raw feeds into tables.

The jobs are idempotent: each run rewrites its table in full and swaps it in on completion, so
reruns and restarts neither lose nor duplicate lines.
"""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from tallymill.jobs.parsing import read_rating_files
from tallymill.operators.numbering import read_lines_with_metadata, number_lines
from tallymill.operators.skew import lookup_join
from tallymill.operators.summaries import malformed_lines_per_file
from tallymill.sources import line_formats
from tallymill.sources.line_formats import LineFormat
from tallymill.sources.quarantine import parse_lines
from tallymill.sources.scratch import checkpoint, stage
from tallymill.sources.tables import write_table
from tallymill.sources.text_files import file_id, logical_file_path

# Line format of each structured feed, keyed by line table name.
FEED_FORMATS = {
    "integer_lines": line_formats.INTEGER_FORMAT,
    "salary_lines": line_formats.SALARY_FORMAT,
    "point_lines": line_formats.POINT_FORMAT,
    "rating_lines": line_formats.RATING_FORMAT,
    "connection_lines": line_formats.CONNECTION_FORMAT,
}


def archive_files(spark: SparkSession, input_path: str, table_path: str) -> DataFrame:
    """Store a directory of text files as a line table (line_id, file_id, line_no, line, arrived_at).

    `file_id` is the number in the file name if that number is unique, otherwise a hash of the
    path. `arrived_at` is the file's modification time.
    """
    lines = stage(read_lines_with_metadata(spark, input_path))
    files = (
        lines.select("file")
        .distinct()
        .select(logical_file_path("file").alias("path"), "file")
    )
    unique_file_ids = checkpoint(
        files.groupBy(file_id("file").alias("number"))
        .agg(F.min("path").alias("path"), F.max("path").alias("last_path"))
        .filter(col("path") == col("last_path"))
        .drop("last_path")
    )
    numbered_lines = number_lines(lines, "line_no", within=logical_file_path("file"))
    numbered_lines = numbered_lines.withColumn("path", logical_file_path("file"))
    line_table = lookup_join(
        numbered_lines, unique_file_ids, "path", "left", row_bytes=1024
    ).selectExpr(
        "row_id AS line_id",
        "coalesce(number, xxhash64(path)) AS file_id",
        "line_no",
        "line",
        "arrived_at",
    )
    return write_table(line_table, table_path, replace=True)


def validate_feeds(feeds: Mapping[str, DataFrame]) -> DataFrame:
    """Report malformed lines per file. `feeds` maps `FEED_FORMATS` keys to line tables."""
    reports = (
        malformed_lines_per_file(lines, FEED_FORMATS[name]).select(
            lit(name).alias("feed"), "*"
        )
        for name, lines in feeds.items()
    )
    return reduce(DataFrame.union, reports)


def ingest_feed(
    lines: DataFrame,
    line_format: LineFormat,
    table_path: str,
    quarantine: str | None = None,
) -> DataFrame:
    """Parse a line table and write `line_id` and the parsed fields to `table_path`.

    Rejected lines are quarantined with their file, line number and status.
    """
    records = parse_lines(lines, line_format, quarantine)
    fields = [name for name in records.columns if name not in lines.columns]
    return write_table(records.select("line_id", *fields), table_path, replace=True)


def ingest_rating_files(
    spark: SparkSession,
    input_path: str,
    table_path: str,
    quarantine: str | None = None,
    schema: str | None = None,
) -> DataFrame:
    """Load rating CSV files into a table, mapping columns by header name.

    Types come from `schema` or are inferred from the valid lines: int if all values fit, otherwise
    bigint. The files are read as text because a CSV reader would silently skip empty lines and
    coerce malformed ones.
    """
    ratings = read_rating_files(spark, input_path, quarantine)
    typed_ratings = ratings.to(
        StructType.fromDDL(schema or _infer_integer_schema(ratings))
    )
    return write_table(typed_ratings, table_path, replace=True)


def _infer_integer_schema(df: DataFrame) -> str:
    max_values = (
        df.agg(*(F.max(name).alias(name) for name in df.columns)).first().asDict()
    )
    return ", ".join(
        f"{name} {'int' if (value or 0) < 2**31 else 'bigint'}"
        for name, value in max_values.items()
    )
