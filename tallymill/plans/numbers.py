"""Queries on the integer feed and the salary feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tallymill.jobs import numbers as jobs
from tallymill.operators import summaries
from tallymill.plans.inputs import (
    PARSED_INTEGERS_SQL,
    PARSED_SALARIES_SQL,
    stage_feed_files,
)
from tallymill.sources.line_formats import INTEGER_FORMAT, SALARY_FORMAT
from tallymill.sources.scratch import run_folder
from tallymill.sources.tables import load_table


def _load_salaries(spark: SparkSession, sf_dir: str) -> DataFrame:
    return SALARY_FORMAT.records(load_table(spark, sf_dir, "salary_lines"))


def filter_parity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the odd numbers in the integer feed, including negative ones."""
    numbers = INTEGER_FORMAT.records(load_table(spark, sf_dir, "integer_lines"))
    return numbers.filter(col("parity") == "odd").select("line_id", "number")


ODD_NUMBERS_SQL = (
    f"SELECT line_id, number FROM ({PARSED_INTEGERS_SQL}) WHERE parity = 'odd'"
)


def parity_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count even, odd and malformed lines in the stored integer feed."""
    return summaries.parity_counts(load_table(spark, sf_dir, "integer_lines"))


def parity_count_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count even, odd and malformed lines in the integer files, quarantining malformed lines."""
    input_path = stage_feed_files(spark, sf_dir, "integer_lines")
    return jobs.count_parity(spark, input_path, run_folder(spark, "integer_quarantine"))


PARITY_COUNTS_SQL = f"""
SELECT count(*) FILTER (parity = 'even') AS n_even, count(*) FILTER (parity = 'odd') AS n_odd,
       count(*) FILTER (parity IS NULL) AS n_bad
FROM integer_lines LEFT JOIN ({PARSED_INTEGERS_SQL}) USING (line_id)
"""


def integers_split_by_parity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the integer feed partitioned by parity and return the written rows."""
    lines = load_table(spark, sf_dir, "integer_lines")
    run_dir = run_folder(spark, "integers")
    return jobs.split_by_parity(lines, f"{run_dir}/numbers", f"{run_dir}/quarantine")


NUMBERS_BY_PARITY_SQL = PARSED_INTEGERS_SQL


def sum_by_key(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the exact salary total per department from the stored feed."""
    return summaries.sum_by_key(_load_salaries(spark, sf_dir), "department", "salary")


def salary_total_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Sum salaries by department from the salary files, quarantining malformed lines."""
    input_path = stage_feed_files(spark, sf_dir, "salary_lines")
    return jobs.sum_salaries_by_department(
        spark, input_path, run_folder(spark, "salary_quarantine")
    )


SALARY_TOTALS_SQL = f"""
SELECT department, sum(salary)::DECIMAL(38, 0) AS total
FROM ({PARSED_SALARIES_SQL}) GROUP BY department
"""


def department_salary_summary(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the count, min, max, mean and exact median of salaries per department."""
    return summaries.describe_by_key(
        _load_salaries(spark, sf_dir), "department", "salary"
    )


SALARY_SUMMARY_SQL = f"""
SELECT department, count(*) AS n, min(salary) AS min_salary, max(salary) AS max_salary,
       avg(salary) AS avg_salary, median(salary) AS median_salary
FROM ({PARSED_SALARIES_SQL}) GROUP BY department
"""
