import numpy as np
import pyarrow as pa
import pytest

from tallymill.llm import pivot_search
from tallymill.llm.pivot_search import (
    MAX_SCORE,
    build_index,
    search_annuli,
    quantize,
    search,
)
from tallymill.sources.tables import create_small_df
from tests.llm.corpora import with_conflicting_columns
from tests.support import rows

VECTORS_SCHEMA = "id bigint, vector array<bigint>"


def reference_score(left, right):
    return max(min(sum(a * b for a, b in zip(left, right)), MAX_SCORE), -MAX_SCORE)


def reference_search(candidates, queries, k):
    for query_id, query in queries:
        scores = [
            (-reference_score(query, v), i) for i, v in candidates if i != query_id
        ]
        yield from (
            (query_id, rank, i, -s) for rank, (s, i) in enumerate(sorted(scores)[:k], 1)
        )


def generate_clustered_vectors(n):
    rng = np.random.default_rng(0)
    points = rng.normal(size=(12, 8))[rng.integers(12, size=n)] + rng.normal(
        0, 0.05, (n, 8)
    )
    return (1000 * points / np.linalg.norm(points, axis=1, keepdims=True)).astype(int)


@pytest.mark.parametrize(
    "kind", ["clustered", "uneven lengths", "ties", "huge", "outliers"]
)
def test_top_k_results_match_brute_force(spark, monkeypatch, kind):
    monkeypatch.setattr(pivot_search, "_QUERIES_PER_BLOCK", 20)
    rng = np.random.default_rng(1)
    points = {
        "clustered": generate_clustered_vectors(600),
        "uneven lengths": rng.integers(-9, 9, (600, 6)) * rng.integers(0, 50, (600, 1)),
        "ties": np.vstack([rng.integers(-1, 2, (400, 3)), np.ones((200, 3), int)]),
        "huge": 2**29 + rng.integers(0, 3, (600, 4)),
        "outliers": generate_clustered_vectors(600)
        * rng.choice([1, 2**35], (600, 1), p=[0.9, 0.1]),
    }[kind]
    data = list(zip(rng.permutation(600).tolist(), points.tolist()))
    vectors_df = create_small_df(spark, data, VECTORS_SCHEMA).repartition(3)
    index = build_index(
        vectors_df, n_pivots=9, pivot_sample=100, shard_rows=90, annulus_rows=16
    )
    expected = reference_search(data, [row for row in data if row[0] % 10 == 0], 5)
    assert rows(search(index, vectors_df.filter("id % 10 = 0"), 5)) == sorted(expected)


def test_bounds_prune_most_inner_products_on_clustered_vectors(spark, monkeypatch):
    points = generate_clustered_vectors(3000).tolist()
    index = build_index(
        create_small_df(spark, enumerate(points), VECTORS_SCHEMA), annulus_rows=16
    )
    original = pivot_search.inner_products
    product_counts = []

    def spy_inner_products(left, right):
        product_counts.append(len(left) * len(right))
        return original(left, right)

    monkeypatch.setattr(pivot_search, "inner_products", spy_inner_products)
    query_ids = list(range(50))
    min_scores = [-(2**62)] * 50
    queries = pa.table(
        {
            "query": query_ids,
            "id": query_ids,
            "vector": points[:50],
            "floor": min_scores,
        }
    )
    assert (
        len(search_annuli(queries, index.annuli.toArrow(), index.pivots, 5, True))
        == 250
    )
    assert sum(product_counts) < 0.15 * 50 * 3000


def test_quantize_rounds_down_and_nulls_non_finite_values(spark):
    data = [([0.5, -0.001, float("nan"), float("-inf"), None, 3e38],), (None,)]
    embeddings_df = create_small_df(spark, data, "embedding array<float>")
    assert rows(embeddings_df.select(quantize("embedding", 256))) == [
        (None,),
        ([128, -1, *[None] * 4],),
    ]


def test_handles_edge_case_rows_empty_input_and_column_conflicts(spark):
    valid = [(1, [1, 2]), (2, [3]), (2, [3]), (3, []), (4, [0, 1, 5])]
    valid += [(7, [2**40, 1]), (8, [-(2**62)]), (9, [2**62])]
    invalid = [(None, [9, 9]), (5, None), (6, [9, None])]
    vectors_df = with_conflicting_columns(
        create_small_df(spark, valid + invalid, VECTORS_SCHEMA), "key", "shard", "score"
    )
    index = build_index(vectors_df)
    assert rows(search(index, vectors_df, 9)) == sorted(
        reference_search(valid, valid, 9)
    )
    assert rows(search(index, vectors_df.filter("id = 4"), 1, skip_own=False)) == [
        (4, 1, 4, 26)
    ]
    assert search(index, vectors_df.limit(0), 3).collect() == []
    assert search(build_index(vectors_df.limit(0)), vectors_df, 3).collect() == []
