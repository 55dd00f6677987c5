"""Input loaders shared by multiple queries, and their SQL definitions."""

from pyspark.sql import DataFrame, SparkSession

from tallymill.operators.clustering.lloyd import Centroids
from tallymill.operators.clustering.plane import read_centroid_set, filter_finite_points
from tallymill.operators.ratings import filter_valid_ratings
from tallymill.sources.schemas import CONNECTION_FIELDS, TRAFFIC_FEATURES
from tallymill.sources.scratch import temporary_path
from tallymill.sources.tables import load_table
from tallymill.sources.text_files import write_lines


def stage_feed_files(
    spark: SparkSession, sf_dir: str, table_name: str, compression: str = "none"
) -> str:
    """Stage a line table as text files in a temporary directory, for file-based jobs."""
    path = temporary_path(spark, table_name)
    write_lines(load_table(spark, sf_dir, table_name), path, compression)
    return path


def load_ratings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load the ratings with non-null user and movie IDs and a value from 1 to 5."""
    return filter_valid_ratings(load_table(spark, sf_dir, "ratings"))


def load_points(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load the points with finite coordinates."""
    return filter_finite_points(load_table(spark, sf_dir, "points"))


def load_initial_centroids(
    spark: SparkSession, sf_dir: str, set_name: str
) -> Centroids:
    """Load the named set of initial centroids."""
    return read_centroid_set(load_table(spark, sf_dir, "start_centroids"), set_name)


VALID_RATINGS_SQL = """
SELECT * FROM ratings
WHERE user_id IS NOT NULL AND movie_id IS NOT NULL AND rating BETWEEN 1 AND 5
"""

VALID_POINTS_SQL = "SELECT * FROM points WHERE isfinite(x) AND isfinite(y)"

WORDS_SQL = r"""
SELECT line_id, file_id, make_timestamp(epoch_us(arrived_at)) AS arrived_at,
       generate_subscripts(found, 1)::INT AS position, unnest(found) AS word
FROM (SELECT *, regexp_extract_all(line, '[\p{L}\p{N}_]+') AS found FROM prose_lines)
"""

PARSED_INTEGERS_SQL = r"""
SELECT line_id,
       CASE WHEN right(digits, 1)::INT % 2 = 0 THEN 'even' ELSE 'odd' END AS parity,
       CASE WHEN line LIKE '%-%' AND digits <> '0' THEN '-' ELSE '' END || digits AS number
FROM (SELECT *, regexp_extract(line, '^[ \t]*[+-]?0*([0-9]+)[ \t]*$', 1) AS digits
      FROM integer_lines)
WHERE digits <> ''
"""

PARSED_SALARIES_SQL = """
SELECT line_id, arrived_at, fields[1] AS department, fields[2]::BIGINT AS salary
FROM (SELECT *, string_split(line, ' ') AS fields FROM salary_lines)
WHERE regexp_full_match(fields[2], '[+-]?[0-9]{1,18}')
"""

PARSED_POINTS_SQL = r"""
SELECT line_id, TRY_CAST(x AS DOUBLE) AS x, TRY_CAST(y AS DOUBLE) AS y
FROM (SELECT line_id, trim(split_part(line, ',', 1), ' ' || chr(9)) AS x,
             trim(split_part(line, ',', 2), ' ' || chr(9)) AS y
      FROM point_lines) AS texts
WHERE regexp_full_match(texts.x || ',' || texts.y || ',',
                        '([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?,){2}')
  AND isfinite(TRY_CAST(texts.x AS DOUBLE)) AND isfinite(TRY_CAST(texts.y AS DOUBLE))
"""

PARSED_RATINGS_SQL = """
SELECT line_id, arrived_at, split_part(line, ',', 1)::BIGINT AS movie_id,
       split_part(line, ',', 2)::INT AS rating, split_part(line, ',', 3)::BIGINT AS user_id
FROM rating_lines WHERE regexp_full_match(line, '[0-9]{1,18},[1-5],[0-9]{1,18}')
"""

PARSED_CONNECTIONS_SQL = f"""
SELECT line_id, {", ".join(f"fields[{i}] AS {name}" for i, name in enumerate(CONNECTION_FIELDS, 1))}
FROM (SELECT line_id, string_split(line, ',') AS fields FROM connection_lines)
WHERE len(fields) = 42
"""

PARSED_TRAFFIC_SQL = f"""
SELECT line_id, {", ".join(f"{name}::INT AS {name}" for name in TRAFFIC_FEATURES)}, label
FROM ({PARSED_CONNECTIONS_SQL}) AS texts
WHERE list_bool_and([regexp_full_match(field, '[+-]?[0-9]+') AND TRY_CAST(field AS INT) IS NOT NULL
                     FOR field IN [texts.duration, texts.src_bytes, texts.dst_bytes]])
"""

LABELLED_CONNECTIONS_SQL = """
SELECT *, (label IS NOT DISTINCT FROM 'normal.')::INT AS target FROM connections
"""
