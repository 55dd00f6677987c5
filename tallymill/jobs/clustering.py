"""K-means jobs that checkpoint their state after every iteration."""

from pyspark.sql import DataFrame, SparkSession

from tallymill.functions.vectors import format_point
from tallymill.jobs.parsing import parse_and_quarantine
from tallymill.operators.clustering.lloyd import (
    DEFAULT_STOPPING_CRITERIA,
    INIT_RANGE,
    Centroids,
    StopRule,
    fit,
)
from tallymill.operators.clustering.plane import MAX_CENTROIDS, cached_measure
from tallymill.operators.clustering.state import CentroidState
from tallymill.operators.numbering import read_lines_with_metadata
from tallymill.sources import sequence_files
from tallymill.sources.line_formats import POINT_FORMAT
from tallymill.sources.tables import collect_small, create_small_df
from tallymill.sources.text_files import write_key_values


def cluster_point_files(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    k: int = 5,
    seed: int = 0,
    start: Centroids | None = None,
    quarantine: str | None = None,
    state_path: str | None = None,
    resume: bool = False,
    stop: StopRule = DEFAULT_STOPPING_CRITERIA,
    box: tuple[float, float] = INIT_RANGE,
    centroid_file: str | None = None,
) -> DataFrame:
    """Parse files of 'x,y' lines and run `cluster_points` on them.

    If `start` is omitted, `k` centroids are sampled uniformly from the range `box` on both axes.
    """
    points = parse_and_quarantine(
        read_lines_with_metadata(spark, input_path), POINT_FORMAT, quarantine
    )
    initial_centroids = None if resume else start or Centroids.random(k, seed, box)
    return cluster_points(
        points, output_path, initial_centroids, stop, state_path, centroid_file
    )


def cluster_points(
    points: DataFrame,
    output_path: str,
    start: Centroids | None,
    stop: StopRule = DEFAULT_STOPPING_CRITERIA,
    state_path: str | None = None,
    centroid_file: str | None = None,
) -> DataFrame:
    """Cluster points (x, y) and overwrite `output_path` with the centroids as 'id<TAB>x,y' lines.

    State is checkpointed to `state_path` (default: `<output_path>.state`). If `start` is None, the
    fit resumes from that checkpoint. A failed iteration raises, leaving the last complete
    checkpoint and the previous output intact. If `centroid_file` is set, the centroids are also
    written there in the format that `read_initial_centroids` expects.
    """
    checkpoint_path = state_path or f"{output_path.rstrip('/')}.state"
    if start is None:
        centroids = resume_fit(points, checkpoint_path, stop)
    else:
        centroids = fit_with_checkpoints(points, start, checkpoint_path, stop)
    centroids_df = centroids_to_df(points.sparkSession, centroids, stop)
    write_key_values(
        centroids_df, "cluster_id", format_point("x", "y"), output_path, replace=True
    )
    if centroid_file is not None:
        sequence_files.write_points(centroids_df, centroid_file, replace=True)
    return centroids_df


def fit_with_checkpoints(
    points: DataFrame,
    start: Centroids,
    state_path: str,
    stop: StopRule = DEFAULT_STOPPING_CRITERIA,
) -> Centroids:
    """Fit k-means from `start`, overwriting the checkpoint at `state_path` after each iteration."""
    state = CentroidState(points.sparkSession, state_path)
    if start.rounds == 0:
        state.save(start)
    with cached_measure(points) as measure:
        return fit(measure, start, stop, after_round=state.save)


def resume_fit(
    points: DataFrame, state_path: str, stop: StopRule = DEFAULT_STOPPING_CRITERIA
) -> Centroids:
    """Resume a fit from its checkpoint, producing the same result as an uninterrupted run.

    A completed fit runs no further iterations.
    """
    saved_centroids = CentroidState(points.sparkSession, state_path).load()
    if saved_centroids is None:
        raise FileNotFoundError(f"{state_path} holds no complete centroid state")
    return fit_with_checkpoints(points, saved_centroids, state_path, stop)


def read_initial_centroids(spark: SparkSession, path: str) -> Centroids:
    """Read initial centroids from a SequenceFile of points, using record positions as cluster ids."""
    points = collect_small(sequence_files.read_points(spark, path), MAX_CENTROIDS)
    return Centroids.at(dict(enumerate(points)))


def centroids_to_df(
    spark: SparkSession,
    centroids: Centroids,
    stop: StopRule = DEFAULT_STOPPING_CRITERIA,
) -> DataFrame:
    """Convert 2D centroids to a DataFrame; `n` is the cluster size in the last iteration."""
    rows = [
        (cluster_id, x, y, n, centroids.rounds, stop.converged(centroids))
        for cluster_id, (x, y), n in centroids.clusters()
    ]
    schema = (
        "cluster_id bigint, x double, y double, n bigint, rounds int, converged boolean"
    )
    return create_small_df(spark, rows, schema)
