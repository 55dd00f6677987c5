"""Queries that round-trip stored tables through file formats."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tallymill.jobs.ingest import archive_files
from tallymill.jobs.text import scan_folder
from tallymill.plans.inputs import (
    PARSED_POINTS_SQL,
    PARSED_SALARIES_SQL,
    VALID_POINTS_SQL,
    VALID_RATINGS_SQL,
    stage_feed_files,
    load_points,
    load_ratings,
)
from tallymill.sources import sequence_files, text_files
from tallymill.sources.line_formats import POINT_FORMAT, SALARY_FORMAT
from tallymill.sources.scratch import run_folder, temporary_path
from tallymill.sources.tables import load_table, read_csv


def _restore_prose_files(spark: SparkSession, sf_dir: str) -> str:
    """Restore the prose files by file ID: even IDs as plain text, odd IDs as gzip."""
    lines = load_table(spark, sf_dir, "prose_lines")
    path = temporary_path(spark, "prose")
    is_even = col("file_id") % 2 == 0
    text_files.restore_files(lines.filter(is_even), path)
    text_files.restore_files(lines.filter(~is_even), path, "gzip")
    return path


def _write_point_sequence_file(spark: SparkSession, sf_dir: str) -> str:
    path = run_folder(spark, "point_records")
    sequence_files.write_points(
        POINT_FORMAT.records(load_table(spark, sf_dir, "point_lines")), path
    )
    return path


def scan_text_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Read the prose from plain text files, including empty lines."""
    return text_files.read_lines(
        spark, stage_feed_files(spark, sf_dir, "prose_lines")
    ).select("line")


PROSE_LINES_SQL = "SELECT line FROM prose_lines"


def scan_gzip_text(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Read the connection logs from gzip files."""
    input_path = stage_feed_files(spark, sf_dir, "connection_lines", "gzip")
    return text_files.read_lines(spark, input_path).select("line")


LOG_LINES_SQL = "SELECT line FROM connection_lines"


def text_folder_scan(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Read each prose line and its file ID from a directory of plain and gzip files."""
    return scan_folder(spark, _restore_prose_files(spark, sf_dir))


LINES_BY_FILE_SQL = "SELECT file_id, line FROM prose_lines"


def text_folder_archive(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Archive the prose files and return the line table with per-file line numbers."""
    table = archive_files(
        spark, _restore_prose_files(spark, sf_dir), run_folder(spark, "line_table")
    )
    return table.select("file_id", "line_no", "line")


NUMBERED_LINES_SQL = """
SELECT file_id, row_number() OVER (PARTITION BY file_id ORDER BY line_no) AS line_no, line
FROM prose_lines
"""


def scan_csv_infer(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Read the ratings from CSV files with a header row, inferring the schema."""
    path = temporary_path(spark, "ratings")
    load_ratings(spark, sf_dir).select("movie_id", "rating", "user_id").write.csv(
        path, header=True
    )
    return read_csv(spark, path)


RATING_TRIPLES_SQL = f"""
SELECT movie_id::INT AS movie_id, rating, user_id FROM ({VALID_RATINGS_SQL})
"""


def sink_key_value_text(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the salaries to 'key<TAB>value' text files and read them back."""
    salaries = SALARY_FORMAT.records(load_table(spark, sf_dir, "salary_lines"))
    path = run_folder(spark, "salaries")
    text_files.write_key_values(salaries, "department", "salary", path)
    return text_files.read_key_values(spark, path)


SALARY_KEY_VALUES_SQL = f"""
SELECT department AS key, salary::VARCHAR AS value FROM ({PARSED_SALARIES_SQL})
"""


def sink_points_sequencefile(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the point feed to a SequenceFile and return its raw (key, value) records."""
    return sequence_files.read_records(spark, _write_point_sequence_file(spark, sf_dir))


def scan_points_sequencefile(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Parse the feed's points from SequenceFile records."""
    return sequence_files.read_points(spark, _write_point_sequence_file(spark, sf_dir))


FEED_COORDINATES_SQL = f"SELECT x, y FROM ({PARSED_POINTS_SQL})"


def points_sequencefile_roundtrip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Round-trip the valid stored points losslessly through a SequenceFile."""
    path = run_folder(spark, "point_records")
    sequence_files.write_points(load_points(spark, sf_dir), path, replace=True)
    return sequence_files.read_points(spark, path)


STORED_COORDINATES_SQL = f"SELECT x, y FROM ({VALID_POINTS_SQL})"
