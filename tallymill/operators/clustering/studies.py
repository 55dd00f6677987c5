"""Convergence diagnostics and model comparison for k-means on finite 2D points (x, y).

Compared fits share each pass over the data, so many fits need no more passes than the longest one.
"""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tallymill.operators.clustering import plane
from tallymill.operators.clustering.lloyd import (
    DEFAULT_STOPPING_CRITERIA,
    Centroids,
    Name,
    fit_many,
)
from tallymill.operators.sampling import sample_rows
from tallymill.sources.tables import create_small_df

# Smaller shifts are floating-point noise from summing the same points in a different order.
_SHIFT_TOLERANCE = 1e-9


def evaluate(points: DataFrame, centroids: Centroids) -> DataFrame:
    """Return each centroid with its cluster size `n`, its `sse` and the overall `n_points`."""
    sizes, _, errors = plane.totals_by_centre(points, [centroids.centres])[0]
    rows = [
        (cluster_id, *centroids.centres[i], int(sizes[i]), errors[i], int(sizes.sum()))
        for i, cluster_id in enumerate(centroids.ids)
    ]
    schema = (
        "cluster_id bigint, x double, y double, n bigint, sse double, n_points bigint"
    )
    return create_small_df(points.sparkSession, rows, schema)


def run_single_iteration(
    points: DataFrame, initial_sets: Mapping[str, Centroids]
) -> DataFrame:
    """Run one iteration per set and report how far each centroid `moved` and the total `shift`."""
    stats_per_set = plane.totals_by_centre(
        points, [initial.centres for initial in initial_sets.values()]
    )
    rows = []
    for (name, initial), stats in zip(initial_sets.items(), stats_per_set, strict=True):
        updated = initial.advance(stats)
        distances = initial.distances_to(updated.centres)
        converged = DEFAULT_STOPPING_CRITERIA.converged(updated)
        for (cluster_id, centre, n), distance in zip(
            updated.clusters(), distances, strict=True
        ):
            rows.append(
                (name, cluster_id, *centre, n, distance, updated.shift, converged)
            )
    schema = (
        "set_name string, cluster_id bigint, x double, y double, n bigint, moved double, "
        "shift double, converged boolean"
    )
    return create_small_df(points.sparkSession, rows, schema)


def history(spark: SparkSession, fitted: Centroids) -> DataFrame:
    """Return one row per completed iteration of a fit."""
    rows = [
        (
            iteration,
            0.0 if shift < _SHIFT_TOLERANCE else shift,
            sse,
            n_empty,
            shift < DEFAULT_STOPPING_CRITERIA.tolerance,
        )
        for iteration, (shift, sse, n_empty) in enumerate(fitted.history, 1)
    ]
    schema = "round_no int, shift double, sse double, n_empty int, converged boolean"
    return create_small_df(spark, rows, schema)


def compare_initializations(
    points: DataFrame, initial_sets: Mapping[str, Centroids]
) -> DataFrame:
    """Fit each centroid set and return one row per set with its final `sse`."""
    fits, sse_by_set = _fit_and_score(points, initial_sets)
    rows = []
    for name, fitted in fits.items():
        converged = DEFAULT_STOPPING_CRITERIA.converged(fitted)
        n_empty = fitted.history[-1].n_empty
        rows.append(
            (name, len(fitted.ids), fitted.rounds, converged, n_empty, sse_by_set[name])
        )
    schema = (
        "set_name string, k int, rounds int, converged boolean, n_empty int, sse double"
    )
    return create_small_df(points.sparkSession, rows, schema)


def run_random_restarts(points: DataFrame, k: int, runs: int, seed: int) -> DataFrame:
    """Fit from `runs` random initializations; `is_best` marks the first run with the lowest SSE."""
    initial_sets = {
        run_no: Centroids.random(k, seed + run_no) for run_no in range(1, runs + 1)
    }
    fits, sse_by_run = _fit_and_score(points, initial_sets)
    best_run = min(sse_by_run, key=sse_by_run.get)
    rows = [
        (
            run,
            i,
            *initial_sets[run].centres[i],
            *centre,
            n,
            fitted.rounds,
            sse_by_run[run],
            run == best_run,
        )
        for run, fitted in fits.items()
        for i, centre, n in fitted.clusters()
    ]
    schema = (
        "run_no int, cluster_id bigint, start_x double, start_y double, x double, y double, "
        "n bigint, rounds int, sse double, is_best boolean"
    )
    return create_small_df(points.sparkSession, rows, schema)


def compare_silhouettes(
    points: DataFrame, initial_sets: Mapping[str, Centroids]
) -> DataFrame:
    """Fit each centroid set and return the mean silhouette of each non-empty cluster."""
    with plane.cached_measure(points) as compute_stats:
        fits = fit_many(compute_stats, initial_sets)
    silhouette_dfs = (
        plane.compute_silhouettes(points, fitted).select(
            lit(name).alias("set_name"), "*"
        )
        for name, fitted in fits.items()
    )
    schema = "set_name string, cluster_id bigint, n bigint, silhouette double"
    return reduce(
        DataFrame.union,
        silhouette_dfs,
        create_small_df(points.sparkSession, [], schema),
    )


def fit_on_sample(
    points: DataFrame, initial: Centroids, size: int, seed: int
) -> DataFrame:
    """Fit on a uniform sample of about `size` points and `evaluate` on the full dataset."""
    return evaluate(
        points, plane.fit_kmeans(sample_rows(points, "point_id", size, seed), initial)
    )


def _fit_and_score(
    points: DataFrame, initial_sets: Mapping[Name, Centroids]
) -> tuple[dict[Name, Centroids], dict[Name, float]]:
    """Fit each centroid set and return the fits and the SSE of their final centroids."""
    with plane.cached_measure(points) as compute_stats:
        fits = fit_many(compute_stats, initial_sets)
        final_stats = compute_stats([fitted.centres for fitted in fits.values()])
    return fits, {
        name: stats.sse for name, stats in zip(fits, final_stats, strict=True)
    }
