"""Jobs that process unstructured text."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymill.operators import words
from tallymill.sources.merge_table import MergeStrategy, MergeTable
from tallymill.sources.text_files import (
    file_id,
    read_key_values,
    read_lines,
    write_key_values,
)


def count_lines(spark: SparkSession, input_path: str, output_path: str) -> DataFrame:
    """Count the lines in a directory of text files and write 'Line<TAB>count' to `output_path`.

    Raises `FileExistsError` before reading any input if the output directory already exists.
    """
    write_key_values(
        words.line_count(read_lines(spark, input_path)), "name", "n", output_path
    )
    return read_key_values(spark, output_path).selectExpr(
        "key AS name", "bigint(value) AS n"
    )


def scan_folder(spark: SparkSession, input_path: str) -> DataFrame:
    """Read a directory of numerically named plain or compressed files as (file_id, line) rows."""
    return read_lines(spark, input_path).select(
        file_id("file").alias("file_id"), "line"
    )


def report_words(
    spark: SparkSession,
    input_path: str,
    keywords: Sequence[str] = words.KEYWORDS,
    k: int = words.DEFAULT_TOP_K,
) -> DataFrame:
    """Return keyword counts and the most and least frequent words in a directory of text files."""
    return words.word_report(read_lines(spark, input_path), keywords, k)


def export_word_frequencies(
    lines: DataFrame, output_path: str, replace: bool = False
) -> DataFrame:
    """Rank the full vocabulary and write it as 'word<TAB>count' lines.

    Fails if the output directory already exists, unless `replace` is set.
    """
    vocabulary = words.ranked_vocabulary(lines)
    write_key_values(vocabulary, "word", "n", output_path, replace)
    return vocabulary


def get_word_counts_table(spark: SparkSession, table_path: str) -> MergeTable:
    """Return the word counts table (word, n, first_seen, last_seen)."""
    schema = "word string, n bigint, first_seen timestamp, last_seen timestamp"
    return MergeTable(
        spark, table_path, schema, MergeStrategy(("word",), _aggregate_word_counts)
    )


def merge_word_counts(lines: DataFrame, table_path: str, batch_id: str) -> None:
    """Merge a batch of lines into the word counts table without rereading earlier batches.

    The table records `batch_id`, so replaying a batch with the same id is a no-op.
    """
    occurrences = words.explode_words(lines, "arrived_at").selectExpr(
        "word", "1L AS n", "arrived_at AS first_seen", "arrived_at AS last_seen"
    )
    get_word_counts_table(lines.sparkSession, table_path).merge(
        _aggregate_word_counts(occurrences), batch_id
    )


def _aggregate_word_counts(sightings: DataFrame) -> DataFrame:
    return sightings.groupBy("word").agg(
        F.sum("n").alias("n"),
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
    )
