"""Analyze the distribution and timing of attacks in connection logs."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    posexplode,
    struct,
    unix_micros,
    when,
)

from tallymill.functions.dates import MICROS_PER_MINUTE, epoch_period_index
from tallymill.functions.labels import is_closed_normally, is_attack, is_normal
from tallymill.operators.clustering import vectors
from tallymill.operators.metrics import confusion_matrix
from tallymill.operators.summaries import frequency_profiles
from tallymill.sources.tables import create_small_df

BURST_GAP_MICROS = 5 * MICROS_PER_MINUTE


def connection_profile(connections: DataFrame) -> DataFrame:
    """Count connections by protocol, service, flag and label, and normally closed ones by label."""
    columns = {name: name for name in ("protocol_type", "service", "flag", "label")}
    return frequency_profiles(
        connections,
        {**columns, "label_sf": "label"},
        only_where={"label_sf": is_closed_normally()},
    )


def attack_shares(connections: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Return connection and attack counts, attack rate and most frequent attack per group."""
    label_counts = connections.groupBy(*group_cols, "label").agg(
        count("*").alias("n"),
        count_if(is_attack()).alias("n_attack"),
        count_if(is_attack() & is_closed_normally()).alias("n_attack_sf"),
    )
    attack_sort_key = when(
        is_attack() & col("label").isNotNull(), struct(-col("n"), "label")
    )
    return label_counts.groupBy(*group_cols).agg(
        F.sum("n").alias("n"),
        F.sum("n_attack").alias("n_attack"),
        (F.sum("n_attack") / F.sum("n")).alias("attack_share"),
        F.sum("n_attack_sf").alias("n_attack_sf"),
        F.min(attack_sort_key)["label"].alias("top_attack"),
    )


def majority_rule_confusion(
    connections: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Return the `confusion_matrix` for predicting normal when most of a group is normal.

    All rows in a group share a prediction, so its two class counts suffice and no join is needed.
    """
    class_counts = connections.groupBy(*group_cols).agg(
        count_if(is_attack()).alias("attacks"), count_if(is_normal()).alias("normal")
    )
    predictions = class_counts.select(
        (col("normal") > col("attacks")).cast("int").alias("prediction"),
        posexplode(array("attacks", "normal")).alias("target", "rows"),
    )
    return confusion_matrix(predictions, weight="rows")


def cluster_traffic(examples: DataFrame, features: Sequence[str], k: int) -> DataFrame:
    """Cluster connections on standardised features and return one row for each of `k` clusters.

    `target` is not used for fitting, only for counting the attacks in each cluster.
    """
    scaled_df = vectors.standardise_features(examples, features, "target")
    centroids = vectors.fit_mllib_kmeans(scaled_df, k, len(features))
    summary_df = (
        vectors.assign(scaled_df, centroids)
        .groupBy("cluster_id")
        .agg(
            count("*"),
            count_if(col("target") == 0),
            F.sum(col("distance") * col("distance")),
            F.max("distance"),
        )
    )
    stats_by_cluster = {
        cluster_id: stats for cluster_id, *stats in summary_df.collect()
    }
    n_rows = sum(stats[0] for stats in stats_by_cluster.values())
    rows = [
        (
            cluster_id,
            centre,
            *stats_by_cluster.get(cluster_id, (0, 0, 0.0, None)),
            n_rows,
        )
        for cluster_id, centre, _ in centroids.clusters()
    ]
    schema = (
        "cluster_id bigint, centre array<double>, n bigint, n_attack bigint, sse double, "
        "max_distance double, n_rows bigint"
    )
    return create_small_df(examples.sparkSession, rows, schema)


def attack_bursts(connections: DataFrame) -> DataFrame:
    """Sessionize attacks into bursts (sensor_id, first_at, last_at, n) with gaps up to 5 minutes.

    Attacks in the same five-minute bucket always share a burst, so they are pre-aggregated before
    the shuffle. This leaves at most 288 rows per day to sort, even for the busiest sensor.
    """
    attacks = connections.filter(is_attack()).dropna(subset=["sensor_id", "logged_at"])
    buckets = attacks.groupBy(
        "sensor_id", epoch_period_index("logged_at", BURST_GAP_MICROS)
    ).agg(
        F.min("logged_at").alias("first_at"),
        F.max("logged_at").alias("last_at"),
        count("*").alias("n"),
    )
    return join_bursts(buckets)


def join_bursts(bursts: DataFrame) -> DataFrame:
    """Merge each sensor's bursts that overlap or are at most five minutes apart."""
    window = Window.partitionBy("sensor_id").orderBy("first_at")
    prev_max_end = F.max("last_at").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    gap_micros = unix_micros("first_at") - unix_micros(prev_max_end)
    return (
        bursts.withColumn("opens", gap_micros > BURST_GAP_MICROS)
        .withColumn("burst", count_if("opens").over(window))
        .groupBy("sensor_id", "burst")
        .agg(
            F.min("first_at").alias("first_at"),
            F.max("last_at").alias("last_at"),
            F.sum("n").alias("n"),
        )
        .drop("burst")
    )
