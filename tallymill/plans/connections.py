"""Queries that profile network connections."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, desc

from tallymill.functions.labels import is_closed_normally
from tallymill.jobs.connections import profile_connections
from tallymill.operators import attacks, sketches, summaries
from tallymill.operators.ranking import rank_all, top_k
from tallymill.plans.inputs import (
    LABELLED_CONNECTIONS_SQL,
    PARSED_CONNECTIONS_SQL,
    stage_feed_files,
)
from tallymill.sources.line_formats import CONNECTION_FORMAT
from tallymill.sources.schemas import (
    CATEGORY_FIELDS,
    CORE_FIELDS,
    NUMERIC_FIELDS,
    TRAFFIC_FEATURES,
)
from tallymill.sources.scratch import run_folder
from tallymill.sources.tables import load_table

PREVIEW_ROWS = 10


def _load_connections(spark: SparkSession, sf_dir: str) -> DataFrame:
    return load_table(spark, sf_dir, "connections")


def _first_lines(lines: DataFrame) -> DataFrame:
    preview = top_k(lines, PREVIEW_ROWS, ["file_id", "line_no", "line_id"])
    return preview.select(col("rank").alias("position"), "line")


def head_rows(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the first ten raw lines of the connection logs."""
    return _first_lines(load_table(spark, sf_dir, "connection_lines"))


FIRST_LINES_SQL = """
SELECT row_number() OVER (ORDER BY file_id, line_no)::INT AS position, line
FROM connection_lines QUALIFY position <= 10
"""


def project_columns(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Parse the connection logs and select the seven core fields."""
    records = CONNECTION_FORMAT.records(load_table(spark, sf_dir, "connection_lines"))
    return records.select("line_id", *CORE_FIELDS)


CORE_FIELDS_SQL = (
    f"SELECT line_id, {', '.join(CORE_FIELDS)} FROM ({PARSED_CONNECTIONS_SQL})"
)


def connections_preview(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the seven core fields of the first ten valid connection log records."""
    lines = load_table(spark, sf_dir, "connection_lines").filter(
        ~CONNECTION_FORMAT.is_malformed()
    )
    return CONNECTION_FORMAT.records(_first_lines(lines)).select(
        "position", *CORE_FIELDS
    )


PREVIEW_SQL = f"""
SELECT row_number() OVER (ORDER BY file_id, line_no)::INT AS position, {", ".join(CORE_FIELDS)}
FROM connection_lines JOIN ({CORE_FIELDS_SQL}) USING (line_id) QUALIFY position <= 10
"""


def filter_equals(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the stored connections that closed normally (flag 'SF')."""
    return (
        _load_connections(spark, sf_dir)
        .filter(is_closed_normally())
        .select("conn_id", *CORE_FIELDS)
    )


SF_CONNECTIONS_SQL = (
    f"SELECT conn_id, {', '.join(CORE_FIELDS)} FROM connections WHERE flag = 'SF'"
)


def sort_by_count(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rank all services by descending connection count."""
    counts = (
        _load_connections(spark, sf_dir).groupBy("service").agg(count("*").alias("n"))
    )
    return rank_all(counts, [desc("n"), "service"])


SERVICE_RANKING_SQL = """
SELECT service, count(*) AS n,
       row_number() OVER (ORDER BY count(*) DESC, service NULLS FIRST) AS rank
FROM connections GROUP BY service
"""


def _profiles_sql(source: str, *profiles: tuple[str, str, str]) -> str:
    return " UNION ALL ".join(f"""
        SELECT '{name}' AS profile, {column} AS category, count(*) AS n,
               row_number() OVER (ORDER BY count(*), {column} NULLS FIRST)::INT AS rank
        FROM ({source}) WHERE {condition} GROUP BY {column}
        """ for name, column, condition in profiles)


_UNFILTERED_PROFILES = [(name, name, "true") for name in (*CATEGORY_FIELDS, "label")]
_SF_LABEL_PROFILE = ("label_sf", "label", "flag = 'SF'")


def value_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count stored connections by each of protocol, service, flag and label, rarest first."""
    columns = {name: name for name in (*CATEGORY_FIELDS, "label")}
    return summaries.frequency_profiles(_load_connections(spark, sf_dir), columns)


CATEGORY_COUNTS_SQL = _profiles_sql("FROM connections", *_UNFILTERED_PROFILES)


def value_counts_where(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the labels of stored connections that closed normally, rarest first."""
    return summaries.frequency_profiles(
        filter_equals(spark, sf_dir), {"label_sf": "label"}
    )


SF_LABEL_COUNTS_SQL = _profiles_sql("FROM connections", _SF_LABEL_PROFILE)


def connection_profile_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute all five frequency profiles of the gzip connection logs."""
    input_path = stage_feed_files(spark, sf_dir, "connection_lines", "gzip")
    return profile_connections(
        spark, input_path, run_folder(spark, "connection_quarantine")
    )


LOG_PROFILES_SQL = _profiles_sql(
    PARSED_CONNECTIONS_SQL, *_UNFILTERED_PROFILES, _SF_LABEL_PROFILE
)


def attack_share_by_service(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the attack share and most frequent attack type per protocol and service."""
    return attacks.attack_shares(
        _load_connections(spark, sf_dir), ["protocol_type", "service"]
    )


ATTACK_SHARES_SQL = f"""
SELECT protocol_type, service, count(*) AS n, count(*) FILTER (target = 0) AS n_attack,
       n_attack / n AS attack_share, count(*) FILTER (target = 0 AND flag = 'SF') AS n_attack_sf,
       first(label ORDER BY alike DESC, label) FILTER (label <> 'normal.') AS top_attack
FROM (SELECT *, count(*) OVER (PARTITION BY protocol_type, service, label) AS alike
      FROM ({LABELLED_CONNECTIONS_SQL}))
GROUP BY protocol_type, service
"""


def mean_by_key(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the mean duration and mean bytes in each direction per service."""
    traffic = _load_connections(spark, sf_dir).select("service", *TRAFFIC_FEATURES)
    return summaries.mean_by_key(traffic, "service")


TRAFFIC_MEANS_SQL = """
SELECT service, avg(duration) AS avg_duration, avg(src_bytes) AS avg_src_bytes,
       avg(dst_bytes) AS avg_dst_bytes
FROM connections GROUP BY service
"""


def connection_feature_statistics(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the min, max, mean and missing value count of each numeric feature per label."""
    return summaries.feature_statistics(
        _load_connections(spark, sf_dir), "label", NUMERIC_FIELDS
    )


FEATURE_VALUES_SQL = " UNION ALL ".join(f"""SELECT label, '{name}' AS feature,
               CASE WHEN isfinite({name}::DOUBLE) THEN {name}::DOUBLE END AS value
        FROM connections""" for name in NUMERIC_FIELDS)

FEATURE_STATISTICS_SQL = f"""
SELECT label, feature, count(value) AS n, count(*) - count(value) AS n_missing,
       min(value) AS min_value, max(value) AS max_value, avg(value) AS avg_value
FROM ({FEATURE_VALUES_SQL}) GROUP BY label, feature
"""


def approx_traffic_quantiles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Approximate the p50, p90 and p99 of duration and bytes per service."""
    probabilities = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    return sketches.quantiles(
        _load_connections(spark, sf_dir), "service", TRAFFIC_FEATURES, probabilities
    )
