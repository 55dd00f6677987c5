"""Test k-means against a NumPy reference implementation and on edge cases."""

import numpy as np
import pytest

from tallymill.operators.clustering import plane, studies, vectors
from tallymill.operators.clustering.lloyd import (
    DEFAULT_STOPPING_CRITERIA,
    Centroids,
    StopRule,
    fit,
)
from tallymill.plans import clustering, streams
from tallymill.plans.inputs import VALID_POINTS_SQL, load_points, load_initial_centroids
from tallymill.sources.tables import load_table, create_small_df
from tests import brute_force
from tests.support import assert_same_rows, frame, rows, run_sql

RUN_AHEAD = [
    clustering.kmeans_init,
    clustering.kmeans_random_restarts,
    clustering.kmeans_sampled_fit,
    clustering.kmeans_vectors,
    streams.stream_kmeans_update,
    clustering.format_points,
]


def load_coordinates(folder):
    return run_sql(folder, VALID_POINTS_SQL).df()[["x", "y"]].to_numpy()


def make_points_df(spark, *coordinates):
    return create_small_df(spark, coordinates, "x double, y double")


def test_distance_tie_is_broken_by_lowest_cluster_id(spark):
    centroids = Centroids.at({9: (0, 0), 4: (2, 0)})
    assert rows(plane.assign(make_points_df(spark, (1, 0)), centroids)) == [
        (1.0, 0.0, 4, 1.0)
    ]


def test_empty_cluster_keeps_its_centroid(spark):
    initial_centroids = Centroids.at({0: (1, 1), 1: (99, 99)})
    fitted = plane.fit_kmeans(make_points_df(spark, (0, 0), (2, 0)), initial_centroids)
    assert fitted.clusters() == [(0, [1, 0], 2), (1, [99, 99], 0)]
    assert fitted.history == ((1.0, 4.0, 1), (0.0, 2.0, 1))


def test_convergence_uses_total_centroid_shift(spark):
    initial_centroids = Centroids.at({0: (0.06, 0), 1: (50.06, 0)})
    fitted = plane.fit_kmeans(
        make_points_df(spark, (0, 0), (50, 0)),
        initial_centroids,
        StopRule(max_rounds=1),
    )
    assert fitted.shift == pytest.approx(0.12)
    assert not DEFAULT_STOPPING_CRITERIA.converged(fitted)


@pytest.mark.parametrize("k", [1, 40, 300])
def test_fit_matches_reference_for_any_k(spark, tables, k):
    initial_centroids = Centroids.random(k, seed=1)
    fitted = plane.fit_kmeans(
        load_points(spark, tables), initial_centroids, StopRule(max_rounds=2)
    )
    centres, sizes, _ = brute_force.run_lloyd(
        load_coordinates(tables), initial_centroids.centres, max_rounds=2
    )
    assert np.allclose(fitted.centres, centres)
    assert list(fitted.sizes) == sizes


def test_fit_recovers_from_cache_eviction(spark, awkward_tables):
    def evict_cached_blocks(_):
        for rdd in spark.sparkContext._jsc.getPersistentRDDs().values():
            spark._jsc.sc().env().blockManager().master().removeRdd(rdd.id(), True)

    initial_centroids = load_initial_centroids(spark, awkward_tables, "k5")
    with plane.cached_measure(load_points(spark, awkward_tables)) as measure:
        fitted = fit(measure, initial_centroids, after_round=evict_cached_blocks)
    centres = brute_force.run_lloyd(
        load_coordinates(awkward_tables), initial_centroids.centres
    )[0]
    assert np.allclose(fitted.centres, centres)


def test_unknown_centroid_set_is_named_in_error(spark, tables):
    with pytest.raises(LookupError, match="k99"):
        load_initial_centroids(spark, tables, "k99")


def test_random_centroids_are_reproducible_and_uniformly_distributed():
    centres = Centroids.random(2000, seed=5).centres
    assert (centres == Centroids.random(2000, seed=5).centres).all()
    assert (centres != Centroids.random(2000, seed=6).centres).all()
    quadrant_counts = np.histogram2d(*centres.T, bins=2, range=[(0, 100), (0, 100)])[0]
    assert quadrant_counts.sum() == 2000
    assert quadrant_counts.min() > 430


def test_random_initialization_is_evaluated_on_all_points(run, folder):
    result = frame(run(clustering.kmeans_init, folder))
    nearest = brute_force.squared_distances(
        load_coordinates(folder), result[["x", "y"]]
    ).argmin(axis=1)
    assert result.n.tolist() == np.bincount(nearest, minlength=5).tolist()


def test_each_restart_matches_reference_from_same_initial_centroids(run, folder):
    result = frame(run(clustering.kmeans_random_restarts, folder))
    points = load_coordinates(folder)
    assert result.start_x.is_unique
    for _, run in result.groupby("run_no"):
        centres, sizes, n_iterations = brute_force.run_lloyd(
            points, run[["start_x", "start_y"]]
        )
        assert np.allclose(run[["x", "y"]], centres)
        assert (run.n.tolist(), set(run.rounds)) == (sizes, {n_iterations})
        sq_distances = brute_force.squared_distances(points, centres)
        assert np.allclose(run.sse, sq_distances.min(axis=1).sum())
    assert set(result.run_no[result.is_best]) == {result.run_no[result.sse.idxmin()]}


def test_silhouettes_match_pairwise_reference(spark, awkward_tables):
    centroids = load_initial_centroids(spark, awkward_tables, "k8")
    points = load_coordinates(awkward_tables)
    nearest = brute_force.squared_distances(points, centroids.centres).argmin(axis=1)
    labels = np.array(centroids.ids)[nearest]
    silhouettes = []
    for cluster_id, sq_distances in zip(
        labels, brute_force.squared_distances(points, points)
    ):
        n_other_members = (labels == cluster_id).sum() - 1
        a = sq_distances[labels == cluster_id].sum() / max(n_other_members, 1)
        b = min(
            sq_distances[labels == other_id].mean()
            for other_id in set(labels) - {cluster_id}
        )
        silhouettes.append((b - a) / max(a, b) if n_other_members else 0.0)
    expected = [
        (
            int(i),
            int((labels == i).sum()),
            float(np.mean(silhouettes, where=labels == i)),
        )
        for i in set(labels)
    ]
    result = plane.compute_silhouettes(load_points(spark, awkward_tables), centroids)
    assert_same_rows(rows(result), expected)


def test_silhouette_is_zero_for_singleton_and_null_for_single_cluster(spark):
    centroids = Centroids.at({0: (0, 0), 1: (9, 9)})
    two_clusters_df = plane.compute_silhouettes(
        make_points_df(spark, (0, 0), (0, 0), (9, 9)), centroids
    )
    assert rows(two_clusters_df) == [(0, 2, 1.0), (1, 1, 0.0)]
    assert rows(
        plane.compute_silhouettes(make_points_df(spark, (0, 0), (1, 0)), centroids)
    ) == [(0, 2, None)]


def test_sampled_fit_is_evaluated_on_all_points(spark, run, tables):
    initial_centroids = load_initial_centroids(spark, tables, "k5")
    points = load_coordinates(tables)
    full_fit_sq_distances = brute_force.squared_distances(
        points, brute_force.run_lloyd(points, initial_centroids.centres)[0]
    )
    half_sample_fit = studies.fit_on_sample(
        load_points(spark, tables), initial_centroids, len(points) // 2, seed=1
    )
    for result in map(
        frame, (run(clustering.kmeans_sampled_fit, tables), half_sample_fit)
    ):
        sq_distances = brute_force.squared_distances(points, result[["x", "y"]])
        nearest = sq_distances.argmin(axis=1)
        assert result.n.tolist() == np.bincount(nearest, minlength=5).tolist()
        assert np.allclose(
            result.sse, np.bincount(nearest, sq_distances.min(axis=1), minlength=5)
        )
        assert (result.n_points == len(points)).all()
        assert result.sse.sum() <= 1.1 * full_fit_sq_distances.min(axis=1).sum()


def test_clusters_vectors_with_most_common_dimension(spark, run, folder):
    embeddings = rows(load_table(spark, folder, "embeddings"), "vec_id", "embedding")
    finite_vectors = {
        i: v for i, v in embeddings if v and None not in v and np.isfinite(v).all()
    }
    dims = sorted(map(len, finite_vectors.values()))
    valid_vectors = {
        i: v
        for i, v in finite_vectors.items()
        if len(v) == max(set(dims), key=dims.count)
    }
    points = np.array(list(valid_vectors.values()))
    centres, _, n_iterations = brute_force.run_lloyd(points, points[:8])
    expected = [
        (
            vec_id,
            int(sq_distances.argmin()),
            float(sq_distances.min() ** 0.5),
            n_iterations,
        )
        for vec_id, sq_distances in zip(
            valid_vectors, brute_force.squared_distances(points, centres)
        )
    ]
    assert_same_rows(rows(run(clustering.kmeans_vectors, folder)), expected)


def test_dimension_tie_prefers_smaller_and_k_is_capped_at_vector_count(spark):
    input_rows = [(1, [1.0, 2.0]), (2, [5.0]), (3, [3.0, 4.0]), (4, [7.0])]
    valid_df = vectors.filter_valid_vectors(
        create_small_df(spark, input_rows, "id int, v array<double>"), "v"
    )
    assert vectors.fit_from_first_rows(valid_df, 8, "id").clusters() == [
        (0, [5], 1),
        (1, [7], 1),
    ]


def test_streaming_centroids_are_cumulative_means_of_assigned_points(
    spark, run, folder
):
    points_pdf = run_sql(folder, VALID_POINTS_SQL).df()
    initial_centroids = load_initial_centroids(spark, folder, "k5")
    centres = initial_centroids.centres.copy()
    assigned_points = [[] for _ in initial_centroids.ids]
    expected = []
    for date, daily_pdf in points_pdf.groupby(
        points_pdf.arrived_at.dt.tz_convert("UTC").dt.date
    ):
        coordinates = daily_pdf[["x", "y"]].to_numpy()
        nearest = brute_force.squared_distances(coordinates, centres).argmin(axis=1)
        for i, cluster_id in enumerate(initial_centroids.ids):
            assigned_points[i].extend(coordinates[nearest == i])
            centres[i] = (
                np.mean(assigned_points[i], axis=0)
                if assigned_points[i]
                else centres[i]
            )
            daily_count = int((nearest == i).sum())
            expected.append(
                (
                    date,
                    cluster_id,
                    *centres[i].tolist(),
                    daily_count,
                    len(assigned_points[i]),
                )
            )
    assert_same_rows(rows(run(streams.stream_kmeans_update, folder)), expected)


def test_format_points_preserves_precision(spark, run, folder):
    formatted_rows = rows(run(clustering.format_points, folder))
    parsed_rows = [
        (point_id, *map(float, text.split(","))) for point_id, text in formatted_rows
    ]
    assert parsed_rows == rows(load_points(spark, folder), "point_id", "x", "y")
