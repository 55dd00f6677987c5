"""Batch jobs for the integer and salary feeds."""

from pyspark.sql import DataFrame, SparkSession

from tallymill.jobs.parsing import parse_and_quarantine
from tallymill.operators import summaries
from tallymill.operators.numbering import read_lines_with_metadata
from tallymill.sources.line_formats import INTEGER_FORMAT, SALARY_FORMAT
from tallymill.sources.quarantine import parse_lines, quarantine_malformed_lines
from tallymill.sources.tables import write_table
from tallymill.sources.text_files import read_lines


def count_parity(
    spark: SparkSession, input_path: str, quarantine: str | None = None
) -> DataFrame:
    """Count even, odd and malformed lines in files with one integer per line."""
    lines = read_lines(spark, input_path)
    quarantine_malformed_lines(lines, INTEGER_FORMAT, quarantine)
    return summaries.parity_counts(lines)


def split_by_parity(
    lines: DataFrame,
    output_path: str,
    quarantine: str | None = None,
    replace: bool = False,
) -> DataFrame:
    """Parse a line table of integers and write it to `parity=even` and `parity=odd` partitions."""
    numbers = parse_lines(lines, INTEGER_FORMAT, quarantine).select(
        "line_id", "parity", "number"
    )
    output_df = write_table(numbers, output_path, replace, partition_by=["parity"])
    return output_df.select(numbers.columns)


def sum_salaries_by_department(
    spark: SparkSession, input_path: str, quarantine: str | None = None
) -> DataFrame:
    """Sum salaries by department from files of 'department salary' lines."""
    salaries = parse_and_quarantine(
        read_lines_with_metadata(spark, input_path), SALARY_FORMAT, quarantine
    )
    return summaries.sum_by_key(salaries, "department", "salary")
