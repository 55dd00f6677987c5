"""Queries that cluster points and vectors with k-means."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tallymill.functions import vectors as geometry
from tallymill.jobs import clustering as jobs
from tallymill.operators.clustering import plane, studies, vectors
from tallymill.operators.clustering.lloyd import Centroids, StopRule
from tallymill.operators.clustering.per_group import fit_per_group
from tallymill.plans.inputs import (
    PARSED_POINTS_SQL,
    VALID_POINTS_SQL,
    stage_feed_files,
    load_points,
    load_initial_centroids,
)
from tallymill.sources.scratch import run_folder
from tallymill.sources.tables import load_table, create_small_df

INIT_SEED = 42
WARM_START_STOP_RULE = StopRule(max_rounds=30, tolerance=0.01)
K_SWEEP_SETS = tuple(f"k{k}" for k in range(2, 11))


def _starts(
    spark: SparkSession, sf_dir: str, names: tuple[str, ...] | None = None
) -> dict[str, Centroids]:
    return plane.read_centroid_sets(load_table(spark, sf_dir, "start_centroids"), names)


def _fit(spark: SparkSession, sf_dir: str, name: str) -> Centroids:
    return plane.fit_kmeans(
        load_points(spark, sf_dir), load_initial_centroids(spark, sf_dir, name)
    )


def _cluster_feed(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    run_dir = run_folder(spark, f"kmeans_{name}")
    return jobs.cluster_point_files(
        spark,
        stage_feed_files(spark, sf_dir, "point_lines"),
        f"{run_dir}/centroids",
        start=load_initial_centroids(spark, sf_dir, name),
        quarantine=f"{run_dir}/quarantine",
    )


def _lloyd_sql(
    initial_centroids: str, points: str, max_rounds: int = 15, tolerance: float = 0.1
) -> str:
    """Build a WITH clause that runs Lloyd's algorithm.

    The inputs are SQL queries: `initial_centroids` returns (model, cluster_id, x, y) and `points`
    returns (model, point_id, x, y). The clause defines the CTEs `rounds` (centroids after each
    iteration), `final` (centroids after each model's last iteration) and `assigned` (each point
    with its nearest final centroid and the squared distance `gap`).
    """
    nearest_template = """
        SELECT model, point_id, p.x, p.y, cluster_id,
               (p.x - c.x) * (p.x - c.x) + (p.y - c.y) * (p.y - c.y) AS gap
        FROM members AS p JOIN {} AS c USING (model)
        QUALIFY row_number() OVER (PARTITION BY model, point_id ORDER BY gap, cluster_id) = 1
    """
    return f"""
    WITH RECURSIVE starts AS ({initial_centroids}), members AS MATERIALIZED ({points}), rounds AS (
        SELECT model, 0 AS round_no, cluster_id, x, y, 0::BIGINT AS n, 0::DOUBLE AS sse,
               0::DOUBLE AS moved, 'inf'::DOUBLE AS shift
        FROM starts
        UNION ALL (
            WITH running AS (
                FROM rounds WHERE shift >= {tolerance} AND round_no < {max_rounds}
            ), means AS (
                SELECT model, cluster_id, avg(x) AS mean_x, avg(y) AS mean_y, count(*) AS size,
                       sum(gap) AS error
                FROM ({nearest_template.format("running")}) GROUP BY model, cluster_id
            )
            SELECT *, sum(step) OVER (PARTITION BY model) FROM (
                SELECT model, round_no + 1, cluster_id, coalesce(mean_x, x), coalesce(mean_y, y),
                       coalesce(size, 0), coalesce(error, 0),
                       coalesce(sqrt(pow(mean_x - x, 2) + pow(mean_y - y, 2)), 0) AS step
                FROM running LEFT JOIN means USING (model, cluster_id)
            )
        )
    ), final AS (FROM rounds QUALIFY round_no = max(round_no) OVER (PARTITION BY model)),
    assigned AS ({nearest_template.format("final")})
    """


def _centroid_sets_sql(
    condition: str, points: str = VALID_POINTS_SQL, max_rounds: int = 15
) -> str:
    """Build `_lloyd_sql` to fit each stored centroid set matching `condition` on all points."""
    return _lloyd_sql(
        f"SELECT set_name AS model, cluster_id, x, y FROM start_centroids WHERE {condition}",
        f"SELECT model, point_id, x, y FROM ({points}), (SELECT DISTINCT model FROM starts)",
        max_rounds,
    )


_FEED_POINTS_SQL = f"SELECT line_id AS point_id, x, y FROM ({PARSED_POINTS_SQL})"
_FIT_COLUMNS_SQL = "cluster_id, x, y, n, round_no AS rounds, shift < 0.1 AS converged"
_K5, _K8 = "set_name = 'k5'", "set_name = 'k8'"


def euclidean_distance(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each valid point's Euclidean distance from the origin."""
    distance = geometry.euclidean_distance((col("x"), col("y")), (0.0, 0.0))
    return load_points(spark, sf_dir).select("point_id", distance.alias("distance"))


ORIGIN_DISTANCES_SQL = f"""
SELECT point_id, sqrt(x * x + y * y) AS distance FROM ({VALID_POINTS_SQL})
"""


def format_points(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Format each valid point as an 'x,y' string at full precision."""
    text = geometry.format_point("x", "y")
    return load_points(spark, sf_dir).select("point_id", text.alias("text"))


def kmeans_init(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Initialize five random centroids and evaluate them before fitting."""
    return studies.evaluate(load_points(spark, sf_dir), Centroids.random(5, INIT_SEED))


def kmeans_assign(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign each valid point to the nearest centroid in the 'k5' set."""
    assigned = plane.assign(
        load_points(spark, sf_dir), load_initial_centroids(spark, sf_dir, "k5")
    )
    return assigned.select("point_id", "x", "y", "cluster_id")


NEAREST_INITIAL_CENTROID_SQL = f"""
{_centroid_sets_sql(_K5, max_rounds=0)} SELECT point_id, x, y, cluster_id FROM assigned
"""


def kmeans_assign_points(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each point's nearest 'grid' centroid and distance, or nulls for invalid points."""
    assigned = plane.assign(
        load_table(spark, sf_dir, "points"),
        load_initial_centroids(spark, sf_dir, "grid"),
    )
    return assigned.select("point_id", "cluster_id", "distance")


NEAREST_GRID_POINT_SQL = f"""
{_centroid_sets_sql("set_name = 'grid'", max_rounds=0)}
SELECT point_id, cluster_id, sqrt(gap) AS distance FROM points LEFT JOIN assigned USING (point_id)
"""


def kmeans_single_round(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run one iteration for each stored centroid set and report whether it converged."""
    return studies.run_single_iteration(
        load_points(spark, sf_dir), _starts(spark, sf_dir)
    )


SINGLE_ITERATION_SQL = f"""
{_centroid_sets_sql("true", max_rounds=1)}
SELECT model AS set_name, cluster_id, x, y, n, moved, shift, shift < 0.1 AS converged FROM final
"""


def kmeans_update(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Update each centroid in the 'k5' set to the mean of its assigned points."""
    updated = studies.run_single_iteration(
        load_points(spark, sf_dir), _starts(spark, sf_dir, ("k5",))
    )
    return updated.select("cluster_id", "x", "y", "n")


UPDATED_CENTROIDS_SQL = (
    f"SELECT cluster_id, x, y, n FROM ({SINGLE_ITERATION_SQL}) WHERE {_K5}"
)


def kmeans_shift(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each stored set's total centroid shift and convergence flag after one iteration."""
    return (
        kmeans_single_round(spark, sf_dir)
        .select("set_name", "shift", "converged")
        .distinct()
    )


FIRST_SHIFTS_SQL = (
    f"SELECT DISTINCT set_name, shift, converged FROM ({SINGLE_ITERATION_SQL})"
)


def kmeans_fit_k5(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fit k-means with k=5 on the stored points."""
    return jobs.centroids_to_df(spark, _fit(spark, sf_dir, "k5"))


FIVE_CLUSTERS_SQL = f"{_centroid_sets_sql(_K5)} SELECT {_FIT_COLUMNS_SQL} FROM final"


def kmeans_fit_k8(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fit k-means with k=8 on the stored points."""
    return jobs.centroids_to_df(spark, _fit(spark, sf_dir, "k8"))


EIGHT_CLUSTERS_SQL = f"{_centroid_sets_sql(_K8)} SELECT {_FIT_COLUMNS_SQL} FROM final"


def kmeans_k5_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fit k-means with k=5 on the point files, saving the state and the final centroids."""
    return _cluster_feed(spark, sf_dir, "k5")


FIVE_FEED_CLUSTERS_SQL = (
    f"{_centroid_sets_sql(_K5, _FEED_POINTS_SQL)} SELECT {_FIT_COLUMNS_SQL} FROM final"
)


def kmeans_k8_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fit k-means with k=8 on the point files, saving the state and the final centroids."""
    return _cluster_feed(spark, sf_dir, "k8")


EIGHT_FEED_CLUSTERS_SQL = (
    f"{_centroid_sets_sql(_K8, _FEED_POINTS_SQL)} SELECT {_FIT_COLUMNS_SQL} FROM final"
)


def kmeans_warm_start_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fit on the stored points, then use the centroid file to warm-start a fit on point files."""
    run_dir = run_folder(spark, "kmeans_warm_start")
    initial_centroids = Centroids.at(
        dict(enumerate(load_initial_centroids(spark, sf_dir, "k8").centres))
    )
    cold_run = jobs.cluster_points(
        load_points(spark, sf_dir),
        f"{run_dir}/first",
        initial_centroids,
        centroid_file=f"{run_dir}/first.seq",
    )
    warm_run = jobs.cluster_point_files(
        spark,
        stage_feed_files(spark, sf_dir, "point_lines"),
        f"{run_dir}/second",
        start=jobs.read_initial_centroids(spark, f"{run_dir}/first.seq"),
        quarantine=f"{run_dir}/quarantine",
        stop=WARM_START_STOP_RULE,
        centroid_file=f"{run_dir}/second.seq",
    )
    return cold_run.selectExpr("1 AS run_no", "*").union(
        warm_run.selectExpr("2 AS run_no", "*")
    )


_COLD_RUN_SQL = f"""
SELECT 1 AS run_no, * REPLACE (row_number() OVER (ORDER BY cluster_id) - 1 AS cluster_id)
FROM ({EIGHT_CLUSTERS_SQL})
"""
_WARM_RUN_SQL = _lloyd_sql(
    "SELECT 2 AS model, cluster_id, x, y FROM cold_run",
    f"SELECT 2 AS model, * FROM ({_FEED_POINTS_SQL})",
    WARM_START_STOP_RULE.max_rounds,
    WARM_START_STOP_RULE.tolerance,
)
COLD_AND_WARM_RUN_SQL = f"""
WITH cold_run AS MATERIALIZED ({_COLD_RUN_SQL})
FROM cold_run UNION ALL FROM (
    {_WARM_RUN_SQL}
    SELECT model, cluster_id, x, y, n, round_no, shift < {WARM_START_STOP_RULE.tolerance} FROM final
)
"""


def kmeans_convergence_history(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the centroid shift and sum of squared errors for each iteration of the k=8 fit."""
    return studies.history(spark, _fit(spark, sf_dir, "k8"))


CONVERGENCE_HISTORY_SQL = f"""
{_centroid_sets_sql(_K8)}
SELECT round_no, CASE WHEN max(shift) < 1e-9 THEN 0 ELSE max(shift) END AS shift, sum(sse) AS sse,
       (count(*) FILTER (n = 0))::INT AS n_empty, max(shift) < 0.1 AS converged
FROM rounds WHERE round_no > 0 GROUP BY round_no
"""


def kmeans_resume_after_stop(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Stop a k=8 fit after three iterations, then resume it from its checkpoint."""
    points = load_points(spark, sf_dir)
    checkpoint_dir = run_folder(spark, "centroid_state")
    initial_centroids = load_initial_centroids(spark, sf_dir, "k8")
    rounds_completed = jobs.fit_with_checkpoints(
        points, initial_centroids, checkpoint_dir, StopRule(max_rounds=3)
    ).rounds
    rounds_resumed = (col("rounds") - rounds_completed).alias("rounds_resumed")
    final_centroids = jobs.centroids_to_df(
        spark, jobs.resume_fit(points, checkpoint_dir)
    )
    return final_centroids.select(
        "cluster_id", "x", "y", "n", "rounds", rounds_resumed, "converged"
    )


RESUMED_FIT_SQL = f"""
SELECT * EXCLUDE (converged), greatest(rounds - 3, 0) AS rounds_resumed, converged
FROM ({EIGHT_CLUSTERS_SQL})
"""


def kmeans_random_restarts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fit k-means with k=5 from five random initializations and flag the best run."""
    return studies.run_random_restarts(
        load_points(spark, sf_dir), k=5, runs=5, seed=INIT_SEED
    )


def kmeans_choose_k(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compare the sum of squared errors for k=2 through k=10."""
    return studies.compare_initializations(
        load_points(spark, sf_dir), _starts(spark, sf_dir, K_SWEEP_SETS)
    )


ERROR_BY_K_SQL = f"""
{_centroid_sets_sql(f"set_name IN {K_SWEEP_SETS}")}
SELECT model AS set_name, count(*)::INT AS k, max(round_no) AS rounds,
       max(shift) < 0.1 AS converged, (count(*) FILTER (n = 0))::INT AS n_empty,
       (SELECT coalesce(sum(gap), 0) FROM assigned WHERE assigned.model = final.model) AS sse
FROM final GROUP BY model
"""


def kmeans_silhouette(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the mean silhouette score per cluster for the k=5 and k=8 fits."""
    centroid_sets = _starts(spark, sf_dir, ("k5", "k8"))
    return studies.compare_silhouettes(load_points(spark, sf_dir), centroid_sets)


SILHOUETTES_SQL = f"""
{_centroid_sets_sql("set_name IN ('k5', 'k8')")}, moments AS (
    SELECT model, cluster_id AS other, count(*) AS size, sum(x) AS sum_x, sum(y) AS sum_y,
           sum(x * x + y * y) AS squares
    FROM assigned GROUP BY model, cluster_id
), per_point AS (
    SELECT model, cluster_id, min(total / nullif(size - 1, 0)) FILTER (other = cluster_id) AS a,
           min(total / size) FILTER (other <> cluster_id) AS b
    FROM (SELECT *, size * (x * x + y * y) - 2 * (x * sum_x + y * sum_y) + squares AS total
          FROM assigned JOIN moments USING (model))
    GROUP BY model, cluster_id, point_id
)
SELECT model AS set_name, cluster_id, count(*) AS n,
       avg(coalesce((b - a) / nullif(greatest(a, b), 0), 0)) FILTER (b IS NOT NULL) AS silhouette
FROM per_point GROUP BY model, cluster_id
"""


def kmeans_farthest_points(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find outliers in the k=5 fit: the 15 points in each cluster farthest from its centroid."""
    outliers = plane.find_farthest_points(
        load_points(spark, sf_dir), _fit(spark, sf_dir, "k5")
    )
    return outliers.select("cluster_id", "rank", "point_id", "distance")


FARTHEST_POINTS_SQL = f"""
{_centroid_sets_sql(_K5)}
SELECT cluster_id,
       row_number() OVER (PARTITION BY cluster_id ORDER BY sqrt(gap) DESC, point_id)::INT AS rank,
       point_id, sqrt(gap) AS distance
FROM assigned QUALIFY rank <= 15
"""


def kmeans_per_source(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fit a separate k=5 model on each source's points."""
    return fit_per_group(
        load_points(spark, sf_dir),
        "source_id",
        load_initial_centroids(spark, sf_dir, "k5"),
    )


CLUSTERS_PER_SOURCE_SQL = (
    _lloyd_sql(
        f"""SELECT DISTINCT source_id AS model, cluster_id, c.x, c.y
            FROM start_centroids AS c, ({VALID_POINTS_SQL})
            WHERE {_K5} AND source_id IS NOT NULL""",
        f"SELECT source_id AS model, point_id, x, y FROM ({VALID_POINTS_SQL})",
    )
    + f"SELECT model AS source_id, {_FIT_COLUMNS_SQL} FROM final"
)


def kmeans_sampled_fit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fit k-means with k=5 on a sample of about 20,000 points and evaluate it on all points."""
    initial_centroids = load_initial_centroids(spark, sf_dir, "k5")
    return studies.fit_on_sample(
        load_points(spark, sf_dir), initial_centroids, size=20_000, seed=INIT_SEED
    )


def kmeans_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign valid embeddings to eight fitted clusters, initialized from the first eight rows."""
    valid_embeddings = vectors.filter_valid_vectors(
        load_table(spark, sf_dir, "embeddings"), "embedding"
    )
    centroids = vectors.fit_from_first_rows(valid_embeddings, 8, "vec_id")
    if centroids is None:
        return create_small_df(
            spark, [], "vec_id long, cluster_id long, distance double, rounds int"
        )
    rounds = lit(centroids.rounds).alias("rounds")
    return vectors.assign(valid_embeddings, centroids).select(
        "vec_id", "cluster_id", "distance", rounds
    )
