"""Tests for finding the top-k items per query vector within a single task."""

import tracemalloc

import numpy as np
import pyarrow as pa

from tallymill.operators.arrays import to_vectors
from tallymill.operators.recommendation.matching import match_tile


def test_match_tile_avoids_full_pairwise_allocation_without_exclusions():
    rng = np.random.default_rng(4)
    query_factors = rng.normal(size=(512, 3))
    item_factors = rng.normal(size=(50_000, 3))
    block = pa.table(
        {"seeker": np.arange(512), "seeker_factor": to_vectors(query_factors)}
    )
    shard = pa.table(
        {"item": np.arange(50_000), "item_factor": to_vectors(item_factors)}
    )
    tracemalloc.start()
    try:
        matches = match_tile(block, shard, 12, by_direction=False)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak_bytes < len(query_factors) * len(item_factors)
    expected = np.argsort(-query_factors[:20] @ item_factors.T)[:, :12]
    assert matches["item"].to_pylist()[:240] == expected.ravel().tolist()
