"""Deterministic line numbering for text files, independent of input splits."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, count, length, lit

from tallymill.operators.ranking import running_totals
from tallymill.operators.skew import lookup_join
from tallymill.sources.scratch import checkpoint
from tallymill.sources.text_files import read_lines


def read_lines_with_metadata(spark: SparkSession, path: str) -> DataFrame:
    """Read the files under `path` as rows of (file, line, arrived_at, split_start, row_id).

    `row_id` is consecutive within an input split, but is not stable across reads.
    """
    return read_lines(spark, path).selectExpr(
        "*",
        "_metadata.file_modification_time AS arrived_at",
        "_metadata.file_block_start AS split_start",
        "monotonically_increasing_id() AS row_id",
    )


def number_lines(
    df: DataFrame, output_col: str, within: Column | None = None
) -> DataFrame:
    """Add 1-based line numbers that continue across files, restarting for each value of `within`.

    `df` must be the materialised output of `read_lines_with_metadata`. Each split's row ids are
    offset using the line counts of the preceding splits, which avoids sorting the lines.
    """
    lines = df.withColumn("split", concat_ws(":", "file", "split_start"))
    splits = (
        lines.groupBy("split", "file", "split_start")
        .agg(F.max("row_id").alias("last_id"), count("*").alias("n"))
        .withColumn("whole", lit(0) if within is None else within)
    )
    # Order by file name length first so that part 9 sorts before part 10.
    totals = running_totals(
        splits, ["n"], [length("file"), "file", "split_start"], by=["whole"]
    )
    offsets = checkpoint(totals.selectExpr("split", "running_n - last_id AS offset"))
    joined_df = lookup_join(lines, offsets, "split", row_bytes=1024)
    return joined_df.withColumn(output_col, col("row_id") + col("offset")).drop(
        "split", "offset"
    )
