"""Exact top-k maximum inner product search.

Queries (users, or movies in a similarity search) are identified by the `seeker` column. Queries
are partitioned into blocks and items into shards, both of bounded size. A task processes one block
and one shard and emits k rows per query, so nothing is broadcast or collected and only the
top-scoring (query, item) pairs are materialised as rows.
"""

import math
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, collect_set, desc, explode, lit, sequence

from tallymill.functions.sampling import hash_bucket
from tallymill.limits import get_max_group_rows
from tallymill.operators.arrays import to_matrix
from tallymill.operators.ranking import top_k_per_group

_MATCH_SCHEMA = pa.schema(
    {
        "seeker": pa.int64(),
        "rank": pa.int32(),
        "item": pa.int64(),
        "score": pa.float64(),
    }
)
# Score this many queries and items at a time, so that the batch fits in the CPU cache.
_QUERY_BATCH_SIZE = 512
_ITEM_BATCH_SIZE = 256
# Use smaller groups when grouping by direction, since only narrow cones allow pruning.
_ITEMS_PER_CONE = 64


class Vectors(NamedTuple):
    """A DataFrame of (id, factor) rows and an upper bound on its row count."""

    rows: DataFrame
    size: int


def find_top_k_matches(
    queries: Vectors,
    items: Vectors,
    k: int,
    barred: DataFrame | None = None,
    by_direction: bool = False,
) -> DataFrame:
    """Return each query's exact top `k` items by dot product, as (seeker, rank, item, score).

    `barred` holds the (seeker, item) pairs to exclude. They are aggregated per query and shard, so
    the shard size also bounds the number of known items in each exclusion list. Items are pruned
    in groups of similar norm. If all norms are similar, set `by_direction` to group by direction.
    """
    spark = queries.rows.sparkSession
    n_shards = max(math.ceil(items.size / get_max_group_rows(spark)), 1)
    n_blocks = block_count(queries)

    left = queries.rows.select(
        col("id").alias("seeker"),
        col("factor").alias("seeker_factor"),
        hash_bucket("id", n_blocks).alias("block"),
        explode_range(n_shards).alias("shard"),
    )
    if barred is not None:
        per_shard = barred.groupBy(
            "seeker", hash_bucket("item", n_shards).alias("shard")
        )
        exclusions = per_shard.agg(collect_set("item").alias("barred"))
        left = left.join(exclusions, ["seeker", "shard"], "left")
    # Repartition first to parallelise replicating the items to every block.
    right = items.rows.repartition(n_blocks, "id").select(
        col("id").alias("item"),
        col("factor").alias("item_factor"),
        hash_bucket("id", n_shards).alias("shard"),
        explode_range(n_blocks).alias("block"),
    )

    matches = match_by_keys(["block", "shard"], left, right, k, by_direction)
    if n_shards == 1:
        return matches
    merged = top_k_per_group(
        matches.drop("rank"), k, ["seeker"], [desc("score"), "item"]
    )
    return merged.select(matches.columns)


def block_count(queries: Vectors) -> int:
    """Return the number of query blocks. Blocks are kept small because each query holds a list."""
    spark = queries.rows.sparkSession
    blocks_for_memory = math.ceil(10 * queries.size / get_max_group_rows(spark))
    blocks_for_parallelism = min(
        queries.size // _QUERY_BATCH_SIZE, spark.sparkContext.defaultParallelism
    )
    return max(blocks_for_memory, blocks_for_parallelism, 1)


def explode_range(count: Column | int) -> Column:
    """Generate one row for each integer from 0 to `count` - 1."""
    return explode(sequence(lit(0), (lit(count) - 1).cast("int")))


def match_by_keys(
    keys: Sequence[str],
    queries: DataFrame,
    items: DataFrame,
    k: int,
    by_direction: bool = False,
) -> DataFrame:
    """Cogroup (seeker, seeker_factor) and (item, item_factor) on `keys` and find top-k matches."""

    def match_group(block: pa.Table, shard: pa.Table) -> pa.Table:
        return match_tile(block, shard, k, by_direction)

    tiles = queries.groupBy(*keys).cogroup(items.groupBy(*keys))
    return tiles.applyInArrow(
        match_group, "seeker bigint, rank int, item bigint, score double"
    )


def match_tile(
    block: pa.Table, shard: pa.Table, k: int, by_direction: bool
) -> pa.Table:
    """Return the top `k` items in `shard` for each query in `block`."""
    if not block.num_rows or not shard.num_rows:
        return _MATCH_SCHEMA.empty_table()
    shard = shard.sort_by("item")
    ids = shard["item"].to_numpy()
    factors = to_matrix(shard["item_factor"], len(shard["item_factor"][0]))
    if by_direction:
        groups = _partition_vectors(factors, _ITEMS_PER_CONE)
        query_factors = to_matrix(block["seeker_factor"], factors.shape[1])
        batches = [
            block.take(indices)
            for indices in _partition_vectors(query_factors, _QUERY_BATCH_SIZE)
        ]
    else:
        by_norm_desc = np.argsort(-np.linalg.norm(factors, axis=1), kind="stable")
        groups = np.split(
            by_norm_desc, range(_ITEM_BATCH_SIZE, len(ids), _ITEM_BATCH_SIZE)
        )
        batches = [
            block.slice(i, _QUERY_BATCH_SIZE)
            for i in range(0, len(block), _QUERY_BATCH_SIZE)
        ]
    cones = _Cones(factors, groups)
    record_batches = (batch.combine_chunks().to_batches()[0] for batch in batches)
    return pa.Table.from_batches(
        [_search_top_k_items(batch, ids, factors, cones, k) for batch in record_batches]
    )


def dot_products(query_factors: np.ndarray, factors: np.ndarray) -> np.ndarray:
    """Return the score matrix, with one row per query and one column per item."""
    return query_factors @ factors.T


class _Cones:
    """Bounding cones for item groups, each with an axis, a maximum angle and a maximum norm."""

    def __init__(self, factors: np.ndarray, groups: Sequence[np.ndarray]) -> None:
        norms = np.linalg.norm(factors, axis=1)
        directions = _normalise(factors)
        self.groups = groups
        self._lengths = np.array([norms[group].max() for group in groups])
        self._axes = _normalise(
            np.array([directions[group].sum(axis=0) for group in groups])
        )
        min_cosines = [
            (directions[group] @ axis).min() for group, axis in zip(groups, self._axes)
        ]
        self._angles = _angle(np.array(min_cosines))

    def bounds(self, query_factors: np.ndarray) -> np.ndarray:
        """Return an upper bound on the score for each query and item group."""
        angle_to_cone = np.maximum(
            _angle(_normalise(query_factors) @ self._axes.T) - self._angles, 0
        )
        # The margin comfortably exceeds any floating-point error in the angles.
        cosines = np.maximum(np.cos(angle_to_cone), 0) + 1e-6
        return (
            np.linalg.norm(query_factors, axis=1, keepdims=True)
            * self._lengths
            * cosines
        )


def _normalise(vectors: np.ndarray) -> np.ndarray:
    norms = np.linalg.norm(vectors, axis=1, keepdims=True)
    return vectors / np.where(norms > 0, norms, 1)


def _angle(cosines: np.ndarray) -> np.ndarray:
    return np.arccos(np.clip(cosines, -1, 1))


def _partition_vectors(vectors: np.ndarray, size: int) -> list[np.ndarray]:
    """Split row indices into groups of at most `size` by bisecting each on its principal axis."""
    groups = [np.arange(len(vectors))]
    while len(groups[0]) > size:
        halves = []
        for indices in groups:
            centred = vectors[indices] - vectors[indices].mean(axis=0)
            axis = np.linalg.eigh(centred.T @ centred).eigenvectors[:, -1]
            halves += np.array_split(
                indices[np.argsort(centred @ axis, kind="stable")], 2
            )
        groups = halves
    return groups


def _search_top_k_items(
    queries: pa.RecordBatch, ids: np.ndarray, factors: np.ndarray, cones: _Cones, k: int
) -> pa.RecordBatch:
    """Find each query's top `k` items, scanning item groups by descending total upper bound.

    A group is pruned for a query only if its bound cannot exceed that query's k-th best score, so
    the result is exact.
    """
    query_factors = to_matrix(queries["seeker_factor"], factors.shape[1])
    bounds = cones.bounds(query_factors)
    if has_exclusions := "barred" in queries.column_names:
        is_excluded = np.zeros((len(query_factors), len(ids)), dtype=bool)
        excluded_cols = pc.index_in(pc.list_flatten(queries["barred"]), pa.array(ids))
        excluded_rows = pc.list_parent_indices(queries["barred"]).filter(
            excluded_cols.is_valid()
        )
        is_excluded[excluded_rows.to_numpy(), excluded_cols.drop_null().to_numpy()] = (
            True
        )

    # argpartition leaves each query's k-th best score, the pruning threshold, in the first column.
    best_scores = np.full((len(query_factors), k), -np.inf)
    best_ids = np.zeros((len(query_factors), k), dtype=np.int64)
    for group in np.argsort(-bounds.sum(axis=0), kind="stable"):
        active = np.flatnonzero(bounds[:, group] > best_scores[:, 0])
        item_indices = cones.groups[group]
        if not active.size:
            continue
        group_scores = dot_products(query_factors[active], factors[item_indices])
        if has_exclusions:
            group_scores[is_excluded[np.ix_(active, item_indices)]] = -np.inf
        improves = group_scores.max(axis=1) > best_scores[active, 0]
        active = active[improves]
        group_scores = group_scores[improves]
        scores = np.hstack([best_scores[active], group_scores])
        candidates = np.hstack(
            [best_ids[active], np.broadcast_to(ids[item_indices], group_scores.shape)]
        )
        top_k_indices = np.argpartition(scores, -k, axis=1)[:, -k:]
        best_scores[active] = np.take_along_axis(scores, top_k_indices, axis=1)
        best_ids[active] = np.take_along_axis(candidates, top_k_indices, axis=1)

    order = np.lexsort((best_ids, -best_scores), axis=1)
    rows, ranks = np.nonzero(np.take_along_axis(best_scores, order, axis=1) > -np.inf)
    match_indices = rows, order[rows, ranks]
    columns = [
        queries["seeker"].take(rows),
        ranks + 1,
        best_ids[match_indices],
        best_scores[match_indices],
    ]
    return pa.record_batch(columns, schema=_MATCH_SCHEMA)
