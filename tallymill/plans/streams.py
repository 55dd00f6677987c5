"""Queries that run a streaming job over a stored table and return its output."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tallymill.operators.classification.examples import filter_complete_examples
from tallymill.operators.classification.svm import fit_svm
from tallymill.plans.inputs import (
    LABELLED_CONNECTIONS_SQL,
    PARSED_SALARIES_SQL,
    VALID_POINTS_SQL,
    WORDS_SQL,
    load_initial_centroids,
)
from tallymill.plans.ratings import LATEST_RATINGS_SQL
from tallymill.sources.deliveries import split_by_time
from tallymill.sources.schemas import TABLE_SCHEMAS, TRAFFIC_FEATURES
from tallymill.sources.scratch import run_folder, temporary_path
from tallymill.sources.tables import load_table, table_path
from tallymill.streaming import connections, points, ratings, totals
from tallymill.streaming.runner import read_table_stream


def _stream(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    return read_table_stream(spark, table_path(sf_dir, name), TABLE_SCHEMAS[name])


def _replay_in_order(
    spark: SparkSession,
    sf_dir: str,
    name: str,
    time: str,
    job: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Replay a table in three chronological batches, running an order-sensitive job after each.

    Files are range-partitioned by time, so micro-batches within a batch are rarely out of order.
    """
    landing_path = temporary_path(spark, name)
    for batch_df in split_by_time(load_table(spark, sf_dir, name), time, 3).values():
        batch_df.repartitionByRange(time).write.mode("append").parquet(landing_path)
        result_df = job(read_table_stream(spark, landing_path, TABLE_SCHEMAS[name]))
    return result_df


def stream_word_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Stream all prose lines and return the final word counts."""
    lines = _stream(spark, sf_dir, "prose_lines")
    return totals.keep_word_counts(lines, run_folder(spark, "word_stream"))


RUNNING_WORD_COUNTS_SQL = f"SELECT word, count(*) AS n FROM ({WORDS_SQL}) GROUP BY word"


def stream_salary_totals(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Stream the salary feed and return the final totals per department."""
    lines = _stream(spark, sf_dir, "salary_lines")
    return totals.keep_salary_totals(lines, run_folder(spark, "salary_stream"))


RUNNING_SALARY_TOTALS_SQL = f"""
SELECT department, count(*) AS n, sum(salary)::DECIMAL(38, 0) AS total,
       make_timestamp(epoch_us(max(arrived_at))) AS last_arrived_at
FROM ({PARSED_SALARIES_SQL}) GROUP BY department
"""


def stream_movie_means(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Stream all ratings and return each movie's mean, using the latest rating per user."""
    stream = _stream(spark, sf_dir, "ratings")
    return ratings.keep_movie_means(stream, run_folder(spark, "movie_mean_stream"))


LATEST_RATING_MEANS_SQL = f"""
SELECT movie_id, count(*) AS n_users, avg(rating) AS avg_rating
FROM ({LATEST_RATINGS_SQL}) GROUP BY movie_id
"""


def stream_recommender_refresh(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Recommend the top 12 movies per user from a model refreshed after each batch."""
    run_dir = run_folder(spark, "recommender_stream")
    return _replay_in_order(
        spark,
        sf_dir,
        "ratings",
        "rated_at",
        lambda stream: ratings.keep_recommendations(stream, run_dir),
    )


def stream_connections_ingest(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Ingest each streamed connection exactly once, with its log date and late-arrival status."""
    stream = _stream(spark, sf_dir, "connections")
    ingested_df = connections.store_connections(
        stream, run_folder(spark, "connection_stream")
    )
    return ingested_df.select("conn_id", "log_date", "timing", "label")


CONNECTION_TIMING_SQL = """
SELECT DISTINCT conn_id, make_timestamp(epoch_us(logged_at))::DATE AS log_date,
       CASE WHEN logged_at IS NULL THEN 'no_time'
            WHEN epoch_us(arrived_at) - epoch_us(logged_at) > 3600e6 THEN 'late'
            ELSE 'on_time' END AS timing,
       label
FROM connections
"""


def stream_hourly_connection_profile(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Stream all connections and return connection and attack counts per hour, protocol and flag."""
    stream = _stream(spark, sf_dir, "connections")
    return connections.keep_hourly_profile(
        stream, run_folder(spark, "hourly_profile_stream")
    )


HOURLY_PROFILE_SQL = f"""
SELECT date_trunc('hour', make_timestamp(epoch_us(logged_at))) AS hour_start, protocol_type, flag,
       count(*) AS n, count(*) FILTER (target = 0) AS n_attack
FROM ({LABELLED_CONNECTIONS_SQL}) WHERE logged_at IS NOT NULL GROUP BY ALL
"""


def stream_attack_bursts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Stream all connections and sessionize each sensor's attacks into bursts."""
    stream = _stream(spark, sf_dir, "connections")
    return connections.keep_attack_bursts(stream, run_folder(spark, "burst_stream"))


ATTACK_BURSTS_SQL = f"""
WITH attacks AS (
    SELECT sensor_id, make_timestamp(epoch_us(logged_at)) AS seen
    FROM ({LABELLED_CONNECTIONS_SQL})
    WHERE target = 0 AND sensor_id IS NOT NULL AND logged_at IS NOT NULL
), marked AS (
    SELECT *, seen - lag(seen) OVER (PARTITION BY sensor_id ORDER BY seen) AS pause FROM attacks
), numbered AS (
    SELECT *, count(*) FILTER (pause > INTERVAL 5 MINUTES)
                  OVER (PARTITION BY sensor_id ORDER BY seen) AS burst
    FROM marked
)
SELECT sensor_id, min(seen) AS first_at, max(seen) AS last_at, count(*) AS n
FROM numbered GROUP BY sensor_id, burst
"""


def stream_intrusion_scoring(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each valid streamed log line with a saved SVM trained on the stored connections."""
    run_dir = run_folder(spark, "scoring_stream")
    examples = filter_complete_examples(load_table(spark, sf_dir, "connections"))
    fit_svm(examples, TRAFFIC_FEATURES).save(spark, f"{run_dir}/trained")
    lines = _stream(spark, sf_dir, "connection_lines")
    scored_df = connections.score_connection_lines(
        lines, f"{run_dir}/trained", f"{run_dir}/stream"
    )
    return scored_df.select("line_id", "score", "is_attack")


def stream_cluster_totals(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign streamed points to five fixed centroids and aggregate over sliding seven-day windows."""
    stream = _stream(spark, sf_dir, "points")
    centroids = load_initial_centroids(spark, sf_dir, "k5")
    return points.keep_cluster_windows(
        stream, centroids, run_folder(spark, "cluster_stream")
    )


CLUSTER_WINDOWS_SQL = f"""
SELECT date_trunc('day', make_timestamp(epoch_us(arrived_at))) - to_days(back::INT) AS window_start,
       cluster_id, count(*) AS n, avg(x) AS avg_x, avg(y) AS avg_y, avg(sqrt(gap)) AS avg_distance
FROM (SELECT p.*, cluster_id, (p.x - c.x) * (p.x - c.x) + (p.y - c.y) * (p.y - c.y) AS gap
      FROM ({VALID_POINTS_SQL}) AS p, start_centroids AS c WHERE set_name = 'k5'
      QUALIFY row_number() OVER (PARTITION BY point_id ORDER BY gap, cluster_id) = 1),
     range(7) AS days(back)
GROUP BY ALL
"""


def stream_kmeans_update(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run streaming k-means on the points and return the five centroids after each day."""
    centroids = load_initial_centroids(spark, sf_dir, "k5")
    run_dir = run_folder(spark, "centroid_stream")
    return _replay_in_order(
        spark,
        sf_dir,
        "points",
        "arrived_at",
        lambda stream: points.follow_points(stream, centroids, run_dir),
    )
