"""K-means on 2D points (x, y), implemented with Spark SQL expressions.

Centroids are embedded in the query as literals, so assigning points needs no join or shuffle,
and each iteration shuffles one row per task and centroid.
"""

from collections import defaultdict
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    desc,
    greatest,
    least,
    lit,
    posexplode,
    sqrt,
    try_divide,
    var_pop,
    when,
    zeroifnull,
)

from tallymill.functions.numbers import is_finite
from tallymill.functions.vectors import double_array_literal, squared_distance
from tallymill.operators.clustering.lloyd import (
    DEFAULT_STOPPING_CRITERIA,
    Centroids,
    ClusterStatsFn,
    StopRule,
    ClusterStats,
    fit,
)
from tallymill.operators.ranking import top_k_per_group
from tallymill.sources.scratch import cached
from tallymill.sources.tables import collect_small

# Centroids are collected to the driver as query parameters, so limit how many are read at once.
MAX_CENTROIDS = 100_000


def filter_finite_points(points: DataFrame) -> DataFrame:
    """Keep points whose coordinates are both finite."""
    return points.filter(is_finite("x", "y"))


def read_centroid_sets(
    df: DataFrame, names: Sequence[str] | None = None
) -> dict[str, Centroids]:
    """Read the named centroid sets (default: all) from a table (set_name, cluster_id, x, y)."""
    selected_df = df if names is None else df.filter(col("set_name").isin(*names))
    centres_by_set = defaultdict(dict)
    for row in collect_small(selected_df, MAX_CENTROIDS):
        centres_by_set[row.set_name][row.cluster_id] = (row.x, row.y)
    return {name: Centroids.at(centres_by_set[name]) for name in sorted(centres_by_set)}


def read_centroid_set(df: DataFrame, name: str) -> Centroids:
    """Read one centroid set, raising `LookupError` if it does not exist."""
    sets = read_centroid_sets(df, [name])
    if name not in sets:
        raise LookupError(f"there is no set of centroids named {name!r}")
    return sets[name]


def with_nearest_centroid(points: DataFrame, k: int) -> DataFrame:
    """Add the nearest centre's index `nearest` (lowest on ties) and its squared distance `gap`.

    The `centres` column holds `k` centres as a flat array: [x0, y0, x1, y1, ...].
    """
    offsets = [
        (f"(x - centres[{2 * i}])", f"(y - centres[{2 * i + 1}])") for i in range(k)
    ]
    sq_distances = ", ".join(f"{dx} * {dx} + {dy} * {dy}" for dx, dy in offsets)
    return (
        points.selectExpr("*", f"array({sq_distances}) AS gaps")
        .selectExpr("*", "array_min(gaps) AS gap")
        .selectExpr("*", "int(array_position(gaps, gap)) - 1 AS nearest")
    )


def totals_by_centre(
    points: DataFrame, sets: Sequence[np.ndarray]
) -> list[ClusterStats]:
    """Aggregate points by their nearest centre, for several sets of centres in one pass."""
    if not sets:
        return []
    k = max(map(len, sets))
    # Pad shorter sets by repeating centres. Ties go to the lowest index, so repeats get no points.
    padded_sets = double_array_literal(np.resize(centres, 2 * k) for centres in sets)
    exploded_df = points.select(
        "x", "y", posexplode(padded_sets).alias("set_no", "centres")
    )
    stats_df = (
        with_nearest_centroid(exploded_df, k)
        .groupBy("set_no", "nearest")
        .agg(count("*"), F.sum("x"), F.sum("y"), F.sum("gap"))
    )
    stats_per_set = [np.zeros((len(centres), 4)) for centres in sets]
    for set_no, nearest, *values in stats_df.collect():
        stats_per_set[set_no][nearest] = values
    return [
        ClusterStats(stats[:, 0], stats[:, 1:3], stats[:, 3]) for stats in stats_per_set
    ]


@contextmanager
def cached_measure(points: DataFrame) -> Iterator[ClusterStatsFn]:
    """Cache the points for the duration of a fit and yield `totals_by_centre` bound to them."""
    with cached(points.select("x", "y")) as coordinates:
        yield partial(totals_by_centre, coordinates)


def fit_kmeans(
    points: DataFrame,
    initial: Centroids,
    criteria: StopRule = DEFAULT_STOPPING_CRITERIA,
) -> Centroids:
    """Fit one set of centroids. The points must have finite coordinates."""
    with cached_measure(points) as compute_stats:
        return fit(compute_stats, initial, criteria)


def assign(points: DataFrame, centroids: Centroids) -> DataFrame:
    """Add the nearest centroid's `cluster_id` and `distance`; null unless x and y are finite."""
    is_valid = is_finite("x", "y")
    ids = array(*(lit(i).cast("bigint") for i in centroids.ids))
    with_centres_df = points.withColumn(
        "centres", double_array_literal(centroids.centres.ravel())
    )
    return with_nearest_centroid(with_centres_df, len(centroids.ids)).select(
        *points.columns,
        when(is_valid, ids[col("nearest")]).alias("cluster_id"),
        when(is_valid, sqrt("gap")).alias("distance"),
    )


def find_farthest_points(
    points: DataFrame, centroids: Centroids, k: int = 15
) -> DataFrame:
    """Return each cluster's `k` points (point_id) farthest from its centroid, with a `rank`."""
    assignments = assign(points, centroids).select("cluster_id", "point_id", "distance")
    return top_k_per_group(
        assignments, k, ["cluster_id"], [desc("distance"), "point_id"]
    )


def compute_silhouettes(points: DataFrame, centroids: Centroids) -> DataFrame:
    """Return each non-empty cluster's size `n` and mean `silhouette`, using squared distances.

    The mean squared distance from a point to the points of a cluster is its squared distance to
    their mean plus their variance. This takes only two scans and avoids pairwise distances.
    """
    assignments = assign(points.select("x", "y"), centroids)
    stats_df = assignments.groupBy("cluster_id").agg(
        count("*").alias("n"),
        array(avg("x"), avg("y")).alias("mean"),
        (var_pop("x") + var_pop("y")).alias("variance"),
    )
    intra_distances = [lit(None)]
    inter_distances = [lit(None), lit(None)]
    for cluster in stats_df.collect():
        is_member = col("cluster_id") == cluster.cluster_id
        mean_sq_dist = (
            squared_distance((col("x"), col("y")), cluster.mean) + cluster.variance
        )
        inter_distances.append(when(~is_member, mean_sq_dist))
        if cluster.n > 1:
            intra_distances.append(
                when(is_member, mean_sq_dist * (cluster.n / (cluster.n - 1)))
            )
    distances_df = assignments.select(
        "cluster_id",
        coalesce(*intra_distances).cast("double").alias("a"),
        least(*inter_distances).cast("double").alias("b"),
    )
    a, b = col("a"), col("b")
    silhouette = when(b.isNotNull(), zeroifnull(try_divide(b - a, greatest(a, b))))
    return distances_df.groupBy("cluster_id").agg(
        count("*").alias("n"), avg(silhouette).alias("silhouette")
    )
