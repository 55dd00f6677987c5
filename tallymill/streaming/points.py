"""Streaming jobs that monitor and update clusters of points."""

import datetime
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, desc, window

from tallymill.functions.dates import utc_date
from tallymill.operators.clustering.lloyd import Centroids
from tallymill.operators.clustering.plane import (
    assign,
    totals_by_centre,
    filter_finite_points,
)
from tallymill.sources.merge_table import MergeTable, upsert_strategy
from tallymill.sources.tables import create_small_df
from tallymill.streaming.runner import (
    foreach_batch,
    save_batch,
    read_saved_batches,
    run,
    upsert_into,
)

_DAILY_CENTROIDS_SCHEMA = (
    "arrival_date date, cluster_id bigint, x double, y double, n_day bigint, n_total bigint, "
    "sum_x double, sum_y double"
)


def cluster_window_table(spark: SparkSession, folder: str) -> MergeTable:
    """Open the output table of `keep_cluster_windows`."""
    schema = (
        "window_start timestamp, cluster_id bigint, n bigint, avg_x double, avg_y double, "
        "avg_distance double"
    )
    strategy = upsert_strategy("window_start", "cluster_id")
    return MergeTable(spark, f"{folder}/cluster_windows", schema, strategy)


def keep_cluster_windows(
    points: DataFrame, centroids: Centroids, folder: str, interval: str | None = None
) -> DataFrame:
    """Aggregate points per fixed centroid over seven-day windows that slide by one UTC day."""
    window_stats = (
        assign(filter_finite_points(points), centroids)
        .groupBy(window("arrived_at", "7 days", "1 day"), "cluster_id")
        .agg(
            count("*").alias("n"),
            *(avg(name).alias(f"avg_{name}") for name in ("x", "y", "distance")),
        )
        .withColumn("window_start", col("window.start"))
        .drop("window")
    )
    table = cluster_window_table(points.sparkSession, folder)
    run({"cluster_windows": upsert_into(window_stats, table)}, folder, interval)
    return table.read()


def daily_centroid_table(spark: SparkSession, folder: str) -> MergeTable:
    """Open the output table of `follow_points`, which also stores the job's state."""
    strategy = upsert_strategy("arrival_date", "cluster_id")
    return MergeTable(
        spark, f"{folder}/daily_centroids", _DAILY_CENTROIDS_SCHEMA, strategy
    )


def follow_points(
    points: DataFrame, centroids: Centroids, folder: str, interval: str | None = None
) -> DataFrame:
    """Update each centroid daily to the cumulative mean of all points assigned to it.

    Each day's points are assigned using the centroids as of the start of that day. A day may span
    batches and a batch may span days. In-order data is never reread, but points are retained so
    that late data triggers recomputation from the earliest affected day. The result therefore
    does not depend on batch boundaries.
    """
    spark = points.sparkSession
    table = daily_centroid_table(spark, folder)
    arrival_date = col("arrival_date")
    k = len(centroids.ids)

    def update_centroids(batch_df: DataFrame, delivery: str) -> None:
        if table.has(delivery):
            return
        # Sort by date so that file min/max statistics let each day's scan skip the other days.
        pending_df = save_batch(
            batch_df.sortWithinPartitions(arrival_date), f"{folder}/points", delivery
        )
        state_df = table.read()
        min_date = pending_df.agg(F.min(arrival_date)).first()[0]
        previous, latest = _get_last_two_days(state_df, k)
        if min_date is not None and min_date < latest.date:
            pending_df = read_saved_batches(spark, f"{folder}/points").filter(
                arrival_date >= min_date
            )
            previous, latest = _get_last_two_days(
                state_df.filter(arrival_date < min_date), k
            )
        table.merge(
            _compute_daily_centroids(pending_df, centroids, previous, latest), delivery
        )

    dated_df = filter_finite_points(points).select(
        utc_date("arrived_at").alias("arrival_date"), "x", "y"
    )
    run(
        {"daily_centroids": foreach_batch(dated_df, update_centroids)}, folder, interval
    )
    return table.read().drop("sum_x", "sum_y")


class _DailyCentroidState(NamedTuple):
    """Cumulative point counts and coordinate sums per centroid, up to and including `date`."""

    date: datetime.date
    sizes: np.ndarray
    sums: np.ndarray


def _compute_daily_centroids(
    points: DataFrame,
    initial_centroids: Centroids,
    previous: _DailyCentroidState,
    latest: _DailyCentroidState,
) -> DataFrame:
    """Return new or updated centroid rows per day in `points`. No day may precede `latest.date`."""
    rows = []
    for (date,) in sorted(points.select("arrival_date").distinct().collect()):
        if date > latest.date:
            previous = latest
        daily_points = points.filter(col("arrival_date") == date)
        delta = totals_by_centre(
            daily_points, [initial_centroids.means(previous.sizes, previous.sums)]
        )[0]
        latest = _DailyCentroidState(
            date, latest.sizes + delta.sizes, latest.sums + delta.sums
        )
        centres = initial_centroids.means(latest.sizes, latest.sums)
        for i, cluster_id in enumerate(initial_centroids.ids):
            n_day = int(latest.sizes[i] - previous.sizes[i])
            n_total = int(latest.sizes[i])
            rows.append(
                (date, cluster_id, *centres[i], n_day, n_total, *latest.sums[i])
            )
    return create_small_df(points.sparkSession, rows, _DAILY_CENTROIDS_SCHEMA)


def _get_last_two_days(state_df: DataFrame, k: int) -> list[_DailyCentroidState]:
    """Return the last two saved daily states, oldest first, padded with empty states if needed."""
    rows = sorted(state_df.orderBy(desc("arrival_date")).take(2 * k))
    states = [_DailyCentroidState(datetime.date.min, np.zeros(k), np.zeros((k, 2)))] * 2
    for offset in range(0, len(rows), k):
        totals = np.array(
            [(row.n_total, row.sum_x, row.sum_y) for row in rows[offset : offset + k]]
        )
        states.append(
            _DailyCentroidState(rows[offset].arrival_date, totals[:, 0], totals[:, 1:])
        )
    return states[-2:]
