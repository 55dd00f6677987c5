"""Single-pass parsing of text files into records, with per-file header detection for ratings."""

from collections.abc import Sequence
from itertools import permutations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lower, min_by, when

from tallymill.operators.numbering import read_lines_with_metadata, number_lines
from tallymill.operators.skew import lookup_join
from tallymill.sources import rating_formats
from tallymill.sources.line_formats import (
    HEADER,
    OK,
    RATING_COLUMNS,
    RATING_FORMAT,
    LineFormat,
)
from tallymill.sources.quarantine import write_quarantine
from tallymill.sources.scratch import checkpoint, stage


def parse_and_quarantine(
    lines: DataFrame,
    line_format: LineFormat,
    quarantine: str | None,
    fields: Sequence[str] | None = None,
    id_column: str | None = None,
) -> DataFrame:
    """Parse the output of `read_lines_with_metadata` in one pass and quarantine malformed lines.

    Returns `file` and the requested `fields` (default: all). Valid records and malformed lines are
    staged together and split afterwards, which saves work when the files are compressed or the
    records are reused. If set, `id_column` numbers the lines across all files, so the same input
    produces the same ids on any cluster.
    """
    line = col("line")
    is_valid = col("status") == OK
    field_exprs = line_format.fields(line)
    selected_fields = {
        name: when(is_valid, field_exprs[name]) for name in fields or field_exprs
    }
    parsed = stage(
        lines.withColumn("status", line_format.status(line))
        .withColumns(selected_fields | {"line": when(~is_valid, line)})
        .select(
            "file",
            "line",
            "status",
            *selected_fields,
            *(["split_start", "row_id"] if id_column else [])
        )
    )
    malformed_lines = parsed.filter(~col("status").isin(OK, HEADER))
    write_quarantine(
        malformed_lines.select("file", "line", "status"), line_format, quarantine
    )
    if id_column is None:
        return parsed.filter(is_valid).select("file", *selected_fields)
    return (
        number_lines(parsed, id_column)
        .filter(is_valid)
        .select("file", id_column, *selected_fields)
    )


def read_rating_files(
    spark: SparkSession,
    input_path: str,
    quarantine: str | None,
    exports: bool = False,
    id_column: str | None = None,
) -> DataFrame:
    """Read ratings (movie_id, rating, user_id) from a directory of CSV files.

    Only a header on a file's first line can override the default column order for that file. With
    `exports`, files are parsed as standard CSV: a header is required, and quoted values, extra
    columns and any numeric rating are allowed.
    """
    lines = read_lines_with_metadata(spark, input_path)
    line = col("line")
    _, *reordered_headers = (",".join(names) for names in permutations(RATING_COLUMNS))
    if exports:
        lines = _with_header_layouts(lines, lower(line).contains("movieid"))
        lines = rating_formats.with_cells(lines)
        line_format = rating_formats.EXPORTED_RATING_FORMAT
    elif lines.select(line).filter(line.isin(reordered_headers)).count():
        lines = _with_header_layouts(lines, line.isin(reordered_headers))
        line_format = rating_formats.REORDERED_RATING_FORMAT
    else:
        line_format = RATING_FORMAT
    return parse_and_quarantine(
        lines, line_format, quarantine, id_column=id_column
    ).drop("file")


def _with_header_layouts(lines: DataFrame, is_header_candidate: Column) -> DataFrame:
    """Add a `layout` column parsed from each file's first line, or null if it is not a header."""
    candidates = (
        lines.filter(col("split_start") == 0)
        .groupBy("file", when(is_header_candidate, col("line")).alias("header"))
        .agg(F.min("row_id").alias("row_id"))
    )
    headers = candidates.groupBy("file").agg(min_by("header", "row_id").alias("header"))
    layouts = headers.select(
        "file", rating_formats.parse_header_layout(col("header")).alias("layout")
    )
    return lookup_join(
        lines, checkpoint(layouts.dropna()), "file", "left", row_bytes=1024
    )
