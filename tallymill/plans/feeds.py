"""Queries that validate, parse and store the structured feeds."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tallymill.jobs import ingest
from tallymill.operators import casting
from tallymill.plans import inputs
from tallymill.sources import line_formats, schemas
from tallymill.sources.scratch import run_folder
from tallymill.sources.tables import load_table


def _load_records(spark: SparkSession, sf_dir: str, feed: str) -> DataFrame:
    return ingest.FEED_FORMATS[feed].records(
        load_table(spark, sf_dir, feed).select("line_id", "line")
    )


def _ingest(spark: SparkSession, sf_dir: str, feed: str) -> tuple[DataFrame, DataFrame]:
    """Ingest a feed and return the output table and the quarantined lines."""
    lines = load_table(spark, sf_dir, feed)
    run_dir = run_folder(spark, feed)
    table = ingest.ingest_feed(
        lines, ingest.FEED_FORMATS[feed], f"{run_dir}/table", f"{run_dir}/quarantine"
    )
    quarantined = spark.read.schema(f"{schemas.LINES_SCHEMA}, status string").parquet(
        f"{run_dir}/quarantine"
    )
    return table, quarantined


def _build_line_audit(table: DataFrame, quarantined: DataFrame) -> DataFrame:
    """Return each line's validation status, plus its parsed fields if it was accepted."""
    accepted = table.select(
        "line_id", lit(line_formats.OK).alias("status"), *table.columns[1:]
    )
    return accepted.unionByName(
        quarantined.select("line_id", "status"), allowMissingColumns=True
    )


def scan_points(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Parse valid 'x,y' lines into points."""
    return _load_records(spark, sf_dir, "point_lines")


POINT_RECORDS_SQL = inputs.PARSED_POINTS_SQL


def scan_key_values(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Parse valid 'department salary' lines into typed rows."""
    return _load_records(spark, sf_dir, "salary_lines")


SALARY_RECORDS_SQL = (
    f"SELECT * EXCLUDE (arrived_at) FROM ({inputs.PARSED_SALARIES_SQL})"
)


def cast_columns(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cast the connection lines' three traffic features to integers, dropping invalid rows."""
    features = schemas.TRAFFIC_FEATURES
    raw_records = _load_records(spark, sf_dir, "connection_lines").select(
        "line_id", *features, "label"
    )
    return casting.cast_columns(
        raw_records, dict.fromkeys(features, "int"), drop_invalid=True
    )


TRAFFIC_RECORDS_SQL = inputs.PARSED_TRAFFIC_SQL


def points_ingest(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Ingest the point feed and return an audit row for each accepted or quarantined line."""
    return _build_line_audit(*_ingest(spark, sf_dir, "point_lines"))


POINT_AUDIT_SQL = f"""
SELECT line_id,
       CASE WHEN x IS NOT NULL THEN 'ok' WHEN contains(line, ',') THEN 'bad_number'
            ELSE 'too_few_fields' END AS status,
       x, y
FROM point_lines LEFT JOIN ({POINT_RECORDS_SQL}) USING (line_id)
"""


def salaries_ingest(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Ingest the salary feed and return an audit row for each accepted or quarantined line."""
    return _build_line_audit(*_ingest(spark, sf_dir, "salary_lines"))


SALARY_AUDIT_SQL = f"""
SELECT line_id,
       CASE WHEN salary IS NOT NULL THEN 'ok' WHEN contains(line, ' ') THEN 'bad_number'
            ELSE 'too_few_fields' END AS status,
       department, salary
FROM salary_lines LEFT JOIN ({SALARY_RECORDS_SQL}) USING (line_id)
"""


def scan_named_fields(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Parse connection lines with the expected field count into 42 named string columns."""
    return _load_records(spark, sf_dir, "connection_lines")


def connections_ingest(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Ingest the connection feed as 42 string columns and return the output table."""
    return _ingest(spark, sf_dir, "connection_lines")[0]


CONNECTION_RECORDS_SQL = inputs.PARSED_CONNECTIONS_SQL


def ratings_csv_ingest(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load the rating CSV files into a typed table and return it."""
    input_path = inputs.stage_feed_files(spark, sf_dir, "rating_lines")
    run_dir = run_folder(spark, "ratings")
    schema = "movie_id bigint, rating int, user_id bigint"
    return ingest.ingest_rating_files(
        spark, input_path, f"{run_dir}/table", f"{run_dir}/quarantine", schema
    )


RATING_RECORDS_SQL = (
    f"SELECT movie_id, rating, user_id FROM ({inputs.PARSED_RATINGS_SQL})"
)


def feed_validation_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report the malformed line count and first malformed line per file across all five feeds."""
    return ingest.validate_feeds(
        {feed: load_table(spark, sf_dir, feed) for feed in ingest.FEED_FORMATS}
    )


FEED_VALIDATION_SQL = " UNION ALL ".join(
    f"""
    SELECT '{feed}' AS feed, file_id, count(*) AS n_lines, count(*) FILTER (NOT good) AS n_bad,
           min(line_no) FILTER (NOT good) AS first_bad_line_no
    FROM (SELECT *, {is_header} OR line_id IN (SELECT line_id FROM ({records_sql})) AS good FROM {feed})
    GROUP BY file_id
    """
    for feed, records_sql, is_header in [
        ("integer_lines", inputs.PARSED_INTEGERS_SQL, "false"),
        ("salary_lines", inputs.PARSED_SALARIES_SQL, "false"),
        ("point_lines", inputs.PARSED_POINTS_SQL, "false"),
        ("rating_lines", inputs.PARSED_RATINGS_SQL, "line = 'movieId,rating,userId'"),
        ("connection_lines", inputs.PARSED_CONNECTIONS_SQL, "false"),
    ]
)
