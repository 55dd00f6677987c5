"""Running totals over streams of text lines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from tallymill.functions.numbers import exact_sum
from tallymill.operators.words import word_counts
from tallymill.sources.line_formats import SALARY_FORMAT
from tallymill.sources.merge_table import MergeTable, upsert_strategy, sum_strategy
from tallymill.streaming.runner import append_to, foreach_batch, run, upsert_into


def word_count_table(spark: SparkSession, folder: str) -> MergeTable:
    """Return the output table of `keep_word_counts`."""
    return MergeTable(
        spark, f"{folder}/word_counts", "word string, n bigint", sum_strategy("word")
    )


def keep_word_counts(
    lines: DataFrame, folder: str, interval: str | None = None
) -> DataFrame:
    """Maintain running word counts (word, n) over a stream of lines.

    The vocabulary is unbounded, so it is not held in Spark's state store. Each micro-batch is
    counted separately and its counts are added to the stored table.
    """
    table = word_count_table(lines.sparkSession, folder)

    def process_batch(batch_df: DataFrame, batch_id: str) -> None:
        table.merge(word_counts(batch_df), batch_id)

    run(
        {"word_counts": foreach_batch(lines.select("line"), process_batch)},
        folder,
        interval,
    )
    return table.read()


def salary_total_table(spark: SparkSession, folder: str) -> MergeTable:
    """Return the output table of `keep_salary_totals`."""
    schema = (
        "department string, n bigint, total decimal(38,0), last_arrived_at timestamp"
    )
    return MergeTable(
        spark, f"{folder}/salary_totals", schema, upsert_strategy("department")
    )


def keep_salary_totals(
    lines: DataFrame, folder: str, interval: str | None = None
) -> DataFrame:
    """Maintain salary totals per department, writing malformed lines to `<folder>/quarantine`."""
    totals_df = (
        SALARY_FORMAT.records(lines)
        .groupBy("department")
        .agg(
            count("*").alias("n"),
            exact_sum("salary").alias("total"),
            F.max("arrived_at").alias("last_arrived_at"),
        )
    )
    table = salary_total_table(lines.sparkSession, folder)
    sinks = {
        "salary_totals": upsert_into(totals_df, table),
        "quarantine": append_to(SALARY_FORMAT.rejects(lines), f"{folder}/quarantine"),
    }
    run(sinks, folder, interval)
    return table.read()
