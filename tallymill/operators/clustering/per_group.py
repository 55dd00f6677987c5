"""Fit k-means separately for each group of points, for any number and size of groups.

A group within the `get_max_group_rows` limit is shuffled once and fitted in a single task.
Larger groups are never loaded into one task: they are fitted together using distributed joins
and aggregations, with their centroids held in a DataFrame.
"""

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count_if,
    first,
    inline,
    lit,
    struct,
    when,
    zip_with,
)

from tallymill.functions.vectors import double_array_literal, euclidean_distance, total
from tallymill.limits import get_max_group_rows
from tallymill.operators.clustering.lloyd import (
    DEFAULT_STOPPING_CRITERIA,
    Centroids,
    StopRule,
    fit,
)
from tallymill.operators.clustering.plane import with_nearest_centroid
from tallymill.operators.clustering.vectors import compute_batch_totals
from tallymill.operators.skew import lookup_join
from tallymill.sources.scratch import cached, checkpoint

_FIT_SCHEMA = (
    "cluster_id bigint, x double, y double, n bigint, rounds int, converged boolean"
)


def fit_per_group(
    points: DataFrame,
    key: str,
    initial: Centroids,
    criteria: StopRule = DEFAULT_STOPPING_CRITERIA,
) -> DataFrame:
    """Return one row (`key`, cluster_id, x, y, n, rounds, converged) per group and fitted centroid.

    Points with a null key are dropped.
    """
    keyed_points = points.select(key, "x", "y").dropna(subset=key)
    is_large = col("count") > get_max_group_rows(points.sparkSession)
    large_keys = checkpoint(
        keyed_points.groupBy(key).count().filter(is_large).select(key)
    )
    n_large = large_keys.count()
    if n_large == 0:
        return _fit_small_groups(keyed_points, key, initial, criteria)
    small_groups = lookup_join(
        keyed_points, large_keys, key, "left_anti", lookup_rows=n_large
    )
    with cached(
        lookup_join(keyed_points, large_keys, key, "left_semi", lookup_rows=n_large)
    ) as large_groups:
        large_fits = _fit_large_groups(large_groups, large_keys, key, initial, criteria)
    return _fit_small_groups(small_groups, key, initial, criteria).unionByName(
        large_fits
    )


def _fit_small_groups(
    points: DataFrame, key: str, initial: Centroids, criteria: StopRule
) -> DataFrame:
    k = len(initial.ids)

    def fit_group(group: pa.Table) -> pa.Table:
        coordinates = np.column_stack([group["x"], group["y"]])
        fitted = fit(
            lambda sets: [
                compute_batch_totals(coordinates, centres) for centres in sets
            ],
            initial,
            criteria,
        )
        return pa.table(
            {
                key: pa.repeat(group[key][0], k),
                "cluster_id": fitted.ids,
                "x": fitted.centres[:, 0],
                "y": fitted.centres[:, 1],
                "n": fitted.sizes,
                "rounds": np.full(k, fitted.rounds, dtype=np.int32),
                "converged": np.full(k, criteria.converged(fitted)),
            }
        )

    key_type = points.schema[key].dataType.simpleString()
    return points.groupBy(key).applyInArrow(
        fit_group, f"{key} {key_type}, {_FIT_SCHEMA}"
    )


def _fit_large_groups(
    points: DataFrame,
    group_keys: DataFrame,
    key: str,
    initial: Centroids,
    criteria: StopRule,
) -> DataFrame:
    k = len(initial.ids)
    prev_centres = col("before")
    centres = col("centres")
    cluster_masks = [col("nearest") == i for i in range(k)]
    agg_exprs = [
        array(*(first(centres[i]) for i in range(2 * k))).alias("before"),
        array(*(avg(when(mask, col(c))) for mask in cluster_masks for c in "xy")).alias(
            "means"
        ),
        array(*(count_if(mask) for mask in cluster_masks)).alias("sizes"),
    ]
    updated_centres = zip_with(
        "means", prev_centres, lambda mean, prev: coalesce(mean, prev)
    )
    shift = total(
        euclidean_distance(
            (prev_centres[i], prev_centres[i + 1]), (centres[i], centres[i + 1])
        )
        for i in range(0, 2 * k, 2)
    )
    is_finished = col("converged") | (col("rounds") >= criteria.max_rounds)

    active_df = group_keys.withColumn(
        "centres", double_array_literal(initial.centres.ravel())
    )
    finished_dfs = []
    while n_active := active_df.count():
        joined_df = lookup_join(
            points, active_df, key, row_bytes=64 + 16 * k, lookup_rows=n_active
        )
        stats_df = with_nearest_centroid(joined_df, k).groupBy(key).agg(*agg_exprs)
        state_df = checkpoint(
            stats_df.withColumn("centres", updated_centres).select(
                key,
                "centres",
                "sizes",
                lit(len(finished_dfs) + 1).alias("rounds"),
                (shift < criteria.tolerance).alias("converged"),
            )
        )
        finished_dfs.append(state_df.filter(is_finished))
        active_df = state_df.filter(~is_finished).select(key, "centres")

    cluster_structs = [
        struct(
            lit(cluster_id).cast("bigint").alias("cluster_id"),
            centres[2 * i].alias("x"),
            centres[2 * i + 1].alias("y"),
            col("sizes")[i].alias("n"),
        )
        for i, cluster_id in enumerate(initial.ids)
    ]
    fits = reduce(DataFrame.union, finished_dfs)
    return fits.select(key, inline(array(*cluster_structs)), "rounds", "converged")
