"""Exact top-k search by inner product over integer vectors, with a pivot-distance index.

Each vector is keyed by its nearest pivot and its distance to it (Jagadish et al., "iDistance",
2005). The keys are range-partitioned into shards, and each shard is split into annuli around a
pivot. By the triangle inequality, the distance between a query and a vector is at least the
difference of their distances to the pivot, which gives an upper bound on the scores in an annulus.
A query scans annuli in descending order of that bound, and prunes those that cannot reach its k-th
best score. It searches its home shard first, and is then routed only to the shards that this score
does not prune.

Vectors of different lengths are treated as zero-padded. Rows with a null id, vector or component
are ignored. Scores that would overflow 64 bits are clamped to plus or minus `MAX_SCORE`.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    floor,
    forall,
    lit,
    monotonically_increasing_id,
    sequence,
    size,
    spark_partition_id,
    transform,
    when,
)

from tallymill.functions.sampling import hash_bucket
from tallymill.limits import get_max_broadcast_bytes
from tallymill.llm.texts import limit_arrow_batch_size
from tallymill.operators.ranking import top_k_per_group
from tallymill.operators.sampling import sample_exact_rows
from tallymill.sources.scratch import checkpoint

MAX_SCORE = 2**63 - 2

_ANNULI = (
    "shard int, pivot int, inner double, outer double, square double, "
    "ids array<bigint>, components array<bigint>"
)
_MAX_COMPONENT = 2.0**63
_NO_SCORE = -MAX_SCORE - 1
_PIVOT_ROUNDS = 5
_QUERIES_PER_BLOCK = 4096
_DIRECTORY_ROW_BYTES = 32


@dataclass(frozen=True)
class PivotIndex:
    """The pivots, the checkpointed annuli, and a directory of bounds per (shard, pivot).

    An annulus holds vectors at distances `inner` to `outer` with squared norms up to `square`.
    """

    pivots: np.ndarray
    annuli: DataFrame
    directory: pa.Table


def quantize(vector: Column | str, scale: int) -> Column:
    """Map each component x to floor(`scale` * x), or to null if that does not fit a bigint."""
    scaled = transform(vector, lambda x: x.cast("double") * scale)
    return transform(scaled, lambda x: when(F.abs(x) < _MAX_COMPONENT, floor(x)))


def build_index(
    vectors: DataFrame,
    n_pivots: int = 64,
    pivot_sample: int = 8192,
    shard_rows: int = 32_768,
    annulus_rows: int = 256,
    seed: int = 0,
) -> PivotIndex:
    """Index all (id, vector) rows, using pivots fitted on at most `pivot_sample` of them.

    Shards grow beyond `shard_rows` only if the directory would exceed the broadcast limit.
    """
    spark = vectors.sparkSession
    limit_arrow_batch_size(spark)
    valid_df = _filter_valid_vectors(vectors)
    n_rows, n_dims = valid_df.agg(count("*"), F.max(size("vector"))).first()
    sample = sample_exact_rows(valid_df, "id", pivot_sample, seed).toArrow()["vector"]
    pivots = _fit_pivots(
        _to_padded_matrix(sample, max(n_dims or 0, 1)).astype(float), n_pivots
    )

    @arrow_udf("pivot int, distance double")
    def find_nearest_pivot(batch: pa.Array) -> pa.Array:
        distances = _distances(
            _to_padded_matrix(batch, pivots.shape[1]).astype(float), pivots
        )
        nearest = [distances.argmin(axis=1).astype(np.int32), distances.min(axis=1)]
        return pa.StructArray.from_arrays(nearest, ["pivot", "distance"])

    def pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (_pack_annuli(batch, pivots.shape[1], annulus_rows) for batch in batches)

    max_shards = max(get_max_broadcast_bytes(spark) // _DIRECTORY_ROW_BYTES, n_pivots)
    n_shards = min(max(math.ceil(n_rows / shard_rows), 1), max_shards)
    # Include the id in the range key so that duplicates of one vector can span many shards.
    annuli = checkpoint(
        valid_df.withColumn("key", find_nearest_pivot("vector"))
        .repartitionByRange(n_shards, "key", "id")
        .sortWithinPartitions("key", "id")
        .select(spark_partition_id().alias("shard"), "key.*", "id", "vector")
        .mapInArrow(pack_batches, _ANNULI)
    )
    directory = annuli.groupBy("shard", "pivot").agg(
        F.min("inner").alias("inner"),
        F.max("outer").alias("outer"),
        F.max("square").alias("square"),
    )
    return PivotIndex(
        pivots, annuli, directory.toArrow().sort_by("shard").combine_chunks()
    )


def search(
    index: PivotIndex, queries: DataFrame, k: int, skip_own: bool = True
) -> DataFrame:
    """Return up to `k` top matches (query_id, rank, id, score) for each (id, vector) query.

    Ties go to the smaller id. With `skip_own`, rows that have the query's id are excluded.
    Duplicate queries each get their own results, and duplicate vectors are ranked separately.
    Other columns are ignored. The result is empty if there are no queries or no vectors.
    """
    limit_arrow_batch_size(queries.sparkSession)
    pivots, directory = index.pivots, index.directory
    shards = directory["shard"].to_numpy()

    @arrow_udf("int")
    def find_home_shard(batch: pa.Array) -> pa.Array:
        pivot, inner, outer = (
            directory[name].to_numpy() for name in ("pivot", "inner", "outer")
        )
        home_shards = []
        for distances in _distances(
            _to_padded_matrix(batch, pivots.shape[1]).astype(float), pivots
        ):
            distance = distances[pivot]
            gap = np.maximum(inner - distance, distance - outer)
            home_shards.append(
                shards[np.where(distance == distance.min(), gap, np.inf).argmin()]
            )
        return pa.array(home_shards, pa.int32())

    @arrow_udf("array<int>")
    def find_candidate_shards(batch: pa.Array, thresholds: pa.Array) -> pa.Array:
        points = _to_padded_matrix(batch, pivots.shape[1]).astype(float)
        candidate_shards = [
            np.unique(
                shards[
                    _score_upper_bounds(point[None], pivots, directory)[0] >= threshold
                ]
            )
            for point, threshold in zip(points, thresholds.to_numpy(), strict=True)
        ]
        return pa.array(candidate_shards, pa.list_(pa.int32()))

    valid_queries = checkpoint(
        _filter_valid_vectors(queries)
        .filter(lit(len(shards) > 0))
        .withColumn("home", find_home_shard("vector"))
        .withColumn("query", monotonically_increasing_id())
    )
    home_queries = valid_queries.withColumns(
        {"shard": col("home"), "floor": lit(_NO_SCORE)}
    )
    home_hits = checkpoint(_search_shards(index, home_queries, k, skip_own))

    thresholds = home_hits.groupBy("query").agg(
        when(count("*") == k, F.min("score")).alias("floor")
    )
    routes = checkpoint(
        valid_queries.join(thresholds, "query", "left")
        .withColumn("floor", coalesce("floor", lit(_NO_SCORE)))
        .withColumn("shards", find_candidate_shards("vector", "floor"))
    )
    fanout_queries = routes.withColumn("shard", explode("shards")).filter(
        "shard != home"
    )
    all_hits = home_hits.union(_search_shards(index, fanout_queries, k, skip_own))
    top_hits = top_k_per_group(all_hits, k, ["query"], [desc("score"), "id"])
    return top_hits.select("query_id", "rank", "id", "score")


def search_annuli(
    queries: pa.Table, annuli: pa.Table, pivots: np.ndarray, k: int, skip_own: bool
) -> pa.Table:
    """Return the top `k` matches scoring at least `floor` for each (query, id, vector, floor) row.

    Annuli are scanned in descending order of upper bound, and each round doubles the number
    covered per query. Queries that scan the same annulus in a round are scored as one batch.
    """
    points = _to_padded_matrix(queries["vector"], pivots.shape[1])
    query_ids = queries["id"].to_numpy()
    thresholds = queries["floor"].to_numpy().copy()
    best_scores = np.full((len(points), k), _NO_SCORE)
    best_ids = np.zeros_like(best_scores)
    bounds = _score_upper_bounds(points.astype(float), pivots, annuli)
    scan_rounds = np.frexp(np.argsort(np.argsort(-bounds)))[1]

    for current_round in range(len(annuli).bit_length() + 1):
        should_scan = (scan_rounds == current_round) & (bounds >= thresholds[:, None])
        for annulus in np.flatnonzero(should_scan.any(axis=0)):
            active = np.flatnonzero(
                should_scan[:, annulus] & (bounds[:, annulus] >= thresholds)
            )
            ids, flat = (
                annuli[name][annulus].values.to_numpy()
                for name in ("ids", "components")
            )
            scores = inner_products(points[active], flat.reshape(len(ids), -1))
            if skip_own:
                scores[query_ids[active, None] == ids] = _NO_SCORE
            meets_threshold = scores.max(axis=1) >= thresholds[active]
            active = active[meets_threshold]
            scores = np.hstack([best_scores[active], scores[meets_threshold]])
            candidates = np.hstack([best_ids[active], np.tile(ids, (len(active), 1))])
            top_indices = np.lexsort([candidates, -scores])[:, :k]
            best_scores[active] = np.take_along_axis(scores, top_indices, axis=1)
            best_ids[active] = np.take_along_axis(candidates, top_indices, axis=1)
            thresholds[active] = np.maximum(thresholds[active], best_scores[active, -1])

    row, rank = np.nonzero(best_scores != _NO_SCORE)
    return pa.table(
        {
            "query": queries["query"].to_numpy()[row],
            "query_id": query_ids[row],
            "id": best_ids[row, rank],
            "score": best_scores[row, rank],
        }
    )


def inner_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute pairwise inner products of integer rows, using the fastest dtype that is exact."""
    bound = (
        int(np.abs(left).max(initial=0))
        * int(np.abs(right).max(initial=0))
        * left.shape[1]
    )
    if bound < 2**53:
        return (left.astype(float) @ right.astype(float).T).astype(np.int64)
    if bound <= MAX_SCORE:
        return left @ right.T
    exact = left.astype(object) @ right.astype(object).T
    return exact.clip(-MAX_SCORE, MAX_SCORE).astype(np.int64)


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    vector = col("vector").cast("array<bigint>")
    valid_df = vectors.filter(
        col("id").isNotNull() & forall(vector, lambda x: x.isNotNull())
    )
    return valid_df.select(col("id").cast("bigint"), vector.alias("vector"))


def _search_shards(
    index: PivotIndex, routed_df: DataFrame, k: int, skip_own: bool
) -> DataFrame:
    """Search each query's `shard`, replicating hot shards per block of queries to limit skew."""
    pivots = index.pivots
    n_blocks = ceil(count("*") / _QUERIES_PER_BLOCK).cast("int").alias("n_blocks")
    block_counts = broadcast(routed_df.groupBy("shard").agg(n_blocks))
    salted_queries = routed_df.join(block_counts, "shard").select(
        "shard",
        hash_bucket("query", col("n_blocks")).alias("block"),
        "query",
        "id",
        "vector",
        "floor",
    )
    block_ids = explode(sequence(lit(0), col("n_blocks") - 1))
    replicas = index.annuli.join(block_counts, "shard").withColumn("block", block_ids)

    def search_block(queries: pa.Table, annuli: pa.Table) -> pa.Table:
        return search_annuli(queries, annuli, pivots, k, skip_own)

    cogrouped = salted_queries.groupBy("shard", "block").cogroup(
        replicas.groupBy("shard", "block")
    )
    return cogrouped.applyInArrow(
        search_block, "query bigint, query_id bigint, id bigint, score bigint"
    )


def _pack_annuli(
    batch: pa.RecordBatch, n_dims: int, annulus_rows: int
) -> pa.RecordBatch:
    """Pack sorted (shard, pivot, distance, id, vector) rows into annuli with schema `_ANNULI`."""
    pivot = batch["pivot"].to_numpy()
    distance = batch["distance"].to_numpy()
    points = _to_padded_matrix(batch["vector"], n_dims)
    splits = [*np.flatnonzero(np.diff(pivot, prepend=-1)), len(pivot)]
    starts = np.concatenate(
        [np.arange(low, high, annulus_rows) for low, high in pairwise(splits)]
    )
    offsets = np.append(starts, len(pivot)).astype(np.int32)
    return pa.record_batch(
        {
            "shard": batch["shard"].take(starts),
            "pivot": pivot[starts],
            "inner": distance[starts],
            "outer": distance[offsets[1:] - 1],
            "square": np.maximum.reduceat(_squared_norms(points.astype(float)), starts),
            "ids": pa.ListArray.from_arrays(offsets, batch["id"]),
            "components": pa.ListArray.from_arrays(offsets * n_dims, points.ravel()),
        }
    )


def _score_upper_bounds(
    points: np.ndarray, pivots: np.ndarray, annuli: pa.Table
) -> np.ndarray:
    """Return an upper bound on the score for each (point, annulus) pair."""
    pivot, inner, outer, max_sq_norm = (
        annuli[name].to_numpy() for name in ("pivot", "inner", "outer", "square")
    )
    distance = _distances(points, pivots)[:, pivot]
    sq_norm = _squared_norms(points)[:, None]
    gap = np.maximum(np.maximum(inner - distance, distance - outer), 0)
    bounds = np.minimum(
        (sq_norm + max_sq_norm - gap**2) / 2, np.sqrt(sq_norm * max_sq_norm)
    )
    # The margin is well above any floating-point rounding error in the distances.
    margin = 1e-5 * (sq_norm + max_sq_norm + _squared_norms(pivots)[pivot])
    return np.maximum(bounds + margin, -float(MAX_SCORE))


def _fit_pivots(sample: np.ndarray, n_pivots: int) -> np.ndarray:
    """Run a few k-means iterations, initialised with the first rows of a shuffled sample."""
    if not len(sample):
        return np.zeros((1, sample.shape[1]))
    pivots = sample[:n_pivots]
    for _ in range(_PIVOT_ROUNDS):
        nearest = _distances(sample, pivots).argmin(axis=1)
        pivots = np.stack(
            [sample[nearest == pivot].mean(axis=0) for pivot in np.unique(nearest)]
        )
    return pivots


def _distances(points: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    squared = (
        _squared_norms(points)[:, None] + _squared_norms(pivots) - 2 * points @ pivots.T
    )
    return np.sqrt(np.maximum(squared, 0))


def _squared_norms(points: np.ndarray) -> np.ndarray:
    return np.einsum("ij,ij->i", points, points)


def _to_padded_matrix(vectors: pa.Array | pa.ChunkedArray, n_dims: int) -> np.ndarray:
    """Stack vectors as rows, zero-padded or truncated to the index dimension `n_dims`."""
    vectors = pc.list_slice(vectors, 0, n_dims)
    matrix = np.zeros((len(vectors), n_dims), np.int64)
    has_value = np.arange(n_dims) < pc.list_value_length(vectors).to_numpy()[:, None]
    matrix[has_value] = pc.list_flatten(vectors).to_numpy()
    return matrix
