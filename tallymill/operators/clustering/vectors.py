"""K-means on a `vector` column of doubles. Tasks process their Arrow batches with NumPy."""

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    avg,
    col,
    desc,
    forall,
    lit,
    posexplode,
    size,
    stddev_pop,
)

from tallymill.functions.numbers import is_finite
from tallymill.operators.arrays import to_matrix
from tallymill.operators.clustering.lloyd import (
    DEFAULT_STOPPING_CRITERIA,
    Centroids,
    StopRule,
    ClusterStats,
    fit,
)
from tallymill.operators.skew import rebalance_partitions
from tallymill.sources.scratch import cached


def find_nearest_centroids(
    vectors: np.ndarray, centres: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each row's nearest centroid index (lowest on ties) and squared distance to it."""
    squared_distances = np.empty((len(centres), len(vectors)))
    for i, centre in enumerate(centres):
        offsets = vectors - centre
        squared_distances[i] = np.einsum("ij,ij->i", offsets, offsets)
    return squared_distances.argmin(axis=0), squared_distances.min(axis=0)


def compute_batch_totals(vectors: np.ndarray, centres: np.ndarray) -> ClusterStats:
    """Compute each cluster's count, vector sum and sum of squared distances for one batch."""
    nearest, squared_distances = find_nearest_centroids(vectors, centres)

    def sum_by_cluster(values: np.ndarray | None) -> np.ndarray:
        return np.bincount(nearest, values, minlength=len(centres))

    sums = np.column_stack([sum_by_cluster(coordinates) for coordinates in vectors.T])
    return ClusterStats(sum_by_cluster(None), sums, sum_by_cluster(squared_distances))


def totals_by_centre(df: DataFrame, sets: Sequence[np.ndarray]) -> list[ClusterStats]:
    """Aggregate vectors by nearest centroid for several centroid sets in a single pass."""
    dimensions = sets[0].shape[1]
    shape = (sum(map(len, sets)), dimensions + 2)

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        acc = np.zeros(shape)
        for batch in batches:
            vectors = to_matrix(batch["vector"], dimensions)
            acc += np.vstack(
                [np.column_stack(compute_batch_totals(vectors, c)) for c in sets]
            )
        yield pa.record_batch({"cell": np.arange(acc.size), "value": acc.ravel()})

    partials = df.select("vector").mapInArrow(
        aggregate_partition, "cell bigint, value double"
    )
    totals = np.zeros(shape)
    for cell, value in partials.groupBy("cell").sum("value").collect():
        totals.flat[cell] = value
    set_totals = np.split(
        totals, np.cumsum([len(centres) for centres in sets[:-1]], dtype=int)
    )
    return [ClusterStats(rows[:, 0], rows[:, 1:-1], rows[:, -1]) for rows in set_totals]


def filter_valid_vectors(df: DataFrame, column: str) -> DataFrame:
    """Add `column` as `vector`, keeping only finite, non-empty arrays of the most common length.

    Ties go to the shorter length.
    """
    finite_df = df.withColumn("vector", col(column).cast("array<double>")).filter(
        (size("vector") > 0) & forall("vector", lambda value: is_finite(value))
    )
    length_counts = finite_df.groupBy(size("vector").alias("length")).count()
    mode_row = length_counts.orderBy(desc("count"), "length").first()
    return (
        finite_df
        if mode_row is None
        else finite_df.filter(size("vector") == mode_row.length)
    )


def standardise_features(
    df: DataFrame, columns: Sequence[str], *keep_cols: str
) -> DataFrame:
    """Assemble `columns` into a `vector` of z-scores. Constant columns become 0."""
    values = df.select(posexplode(array(*columns)).alias("place", "value"))
    column_stats = values.groupBy("place").agg(
        avg("value"), stddev_pop("value"), F.min("value") < F.max("value")
    )
    scaled_cols = [lit(0.0)] * len(columns)
    for index, mean, stddev, has_variance in column_stats.collect():
        if has_variance and stddev:
            scaled_cols[index] = (col(columns[index]) - mean) * (1 / stddev)
    return df.select(*keep_cols, array(*scaled_cols).alias("vector"))


def fit_from_first_rows(
    df: DataFrame, k: int, order_by: str, criteria: StopRule = DEFAULT_STOPPING_CRITERIA
) -> Centroids | None:
    """Fit k-means initialised from the first `k` vectors by `order_by`, or return None if empty."""
    initial_rows = df.orderBy(order_by).select("vector").take(k)
    if not initial_rows:
        return None
    initial_centroids = Centroids.at(
        {i: row.vector for i, row in enumerate(initial_rows)}
    )
    with cached(df.select("vector")) as vectors:
        return fit(partial(totals_by_centre, vectors), initial_centroids, criteria)


def fit_mllib_kmeans(
    df: DataFrame, k: int, dimensions: int, seed: int = 0
) -> Centroids:
    """Fit exactly `k` centroids of size `dimensions` using MLlib with k-means|| initialisation."""
    features = rebalance_partitions(df.select("vector")).select(
        array_to_vector("vector").alias("features")
    )
    # MLlib's block solver fails when there are fewer distinct vectors than clusters.
    kmeans = KMeans(
        k=k, maxIter=DEFAULT_STOPPING_CRITERIA.max_rounds, seed=seed, solver="row"
    )
    centres = (
        [np.zeros(dimensions)]
        if df.isEmpty()
        else kmeans.fit(features).clusterCenters()
    )
    # Too few distinct vectors yield fewer than k centroids. Pad with duplicates (empty clusters).
    return Centroids.at({i: centres[i % len(centres)] for i in range(k)})


def assign(df: DataFrame, centroids: Centroids) -> DataFrame:
    """Add the `cluster_id` of each vector's nearest centroid and the `distance` to it."""
    ids = np.array(centroids.ids, dtype=np.int64)
    centres = centroids.centres

    @arrow_udf("cluster_id bigint, distance double")
    def predict_cluster(vectors: pa.Array) -> pa.Array:
        nearest, squared_distances = find_nearest_centroids(
            to_matrix(vectors, centres.shape[1]), centres
        )
        return pa.StructArray.from_arrays(
            [ids[nearest], np.sqrt(squared_distances)], ["cluster_id", "distance"]
        )

    return df.withColumn("located", predict_cluster("vector")).select(
        *df.columns, "located.*"
    )
