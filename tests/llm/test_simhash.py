import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import trim
from xxhash import xxh64_intdigest

from tallymill.llm.bk_tree import BkTree
from tallymill.llm.components import connected_components
from tallymill.llm.simhash import (
    drop_near_duplicates,
    find_hamming_edges,
    near_duplicate_groups,
    shard_fingerprints,
    simhash,
)
from tallymill.sources.tables import create_small_df
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_columns_unchanged,
    documents,
    generate_text,
    with_conflicting_columns,
    split_words,
)
from tests.support import rows


def reference_fingerprint(text):
    words = split_words(
        "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    )
    shingles = (
        [words[i : i + 3] for i in range(max(len(words) - 2, 1))] if words else []
    )
    hashes = [xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def reference_components(fingerprints, radius):
    """Return the smallest index in each fingerprint's connected component."""
    values = np.array([value % 2**64 for value in fingerprints], np.uint64)
    adjacency = np.bitwise_count(values[:, None] ^ values) <= radius
    labels = np.arange(len(values))
    while not np.array_equal(
        next_labels := np.where(adjacency, labels, len(values)).min(axis=1), labels
    ):
        labels = next_labels
    return labels.tolist()


def generate_fingerprints(n):
    """Return sorted, distinct fingerprints forming a dense cluster, chains and isolated nodes."""
    rng, values = random.Random(n), [0, 2**64 - 1]
    while len(values) < n:
        base_value = rng.choice(
            [values[1], rng.choice(values), values[-1], rng.getrandbits(64)]
        )
        values.append(
            base_value
            ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 4)))
        )
    return sorted({value - 2**64 * (value >= 2**63) for value in values})


def test_fingerprints_match_reference(spark):
    texts = [*EDGE_CASE_TEXTS, "a b c d", generate_text(1, 70_000)]
    actual = rows(documents(spark, enumerate(texts)).select("doc_id", simhash("text")))
    assert [value % 2**64 for _, value in actual] == [
        reference_fingerprint(text) for text in texts
    ]


@pytest.mark.parametrize("radius", [0, 2, 5, 64])
def test_bk_tree_radius_search_matches_brute_force(radius):
    values = np.array(generate_fingerprints(900)).view(np.uint64)
    tree = BkTree.from_bytes(BkTree.build(np.tile(values[::2], 2)).to_bytes())
    assert sorted(tree.values) == sorted(values[::2])
    expected = np.nonzero(np.bitwise_count(values[:, None] ^ tree.values) <= radius)
    assert sorted(zip(*tree.within(values, radius))) == list(zip(*expected))


@pytest.mark.parametrize("radius, tree_size", [(2, 8192), (2, 40), (3, 100), (0, 40)])
def test_sharded_trees_preserve_connected_components(spark, radius, tree_size):
    values = generate_fingerprints(1200)
    nodes_df = create_small_df(spark, zip(values), "node bigint").repartition(4)
    roots = dict(
        rows(connected_components(find_hamming_edges(nodes_df, radius, tree_size)))
    )
    expected = [
        values[root_index] for root_index in reference_components(values, radius)
    ]
    assert [roots.get(value, value) for value in values] == expected


@pytest.mark.parametrize("free_bits", [42, 14])
def test_skewed_band_value_is_resharded(spark, free_bits):
    rng = random.Random(free_bits)
    skewed_values = [rng.getrandbits(free_bits) for _ in range(1200)]
    near_duplicates = [
        value ^ sum(1 << bit for bit in rng.sample(range(63), 2))
        for value in skewed_values[:600]
    ]
    values = sorted({*skewed_values, *near_duplicates})
    nodes_df = create_small_df(spark, zip(values), "node bigint").repartition(4)

    shards_df = shard_fingerprints(nodes_df, radius=2, tree_size=40)
    assert shards_df.agg(F.max("n_parts")).first()[0] <= 4
    roots = dict(
        rows(connected_components(find_hamming_edges(nodes_df, radius=2, tree_size=40)))
    )
    expected = [values[root_index] for root_index in reference_components(values, 2)]
    assert [roots.get(value, value) for value in values] == expected


def test_long_shuffled_chain_forms_single_component(spark, as_if_large):
    chain = random.Random(1).sample(range(300), 300)
    edges = [(max(pair), min(pair)) for pair in zip(chain, chain[1:])]
    roots_df = connected_components(
        create_small_df(spark, edges, "node bigint, lower bigint")
    )
    assert rows(roots_df) == [(node, 0) for node in range(1, 300)]


def test_near_duplicate_groups_match_brute_force(spark):
    edited_texts = [
        f"{generate_text(i % 6, 500)} {generate_text(i, i % 4)}" for i in range(60)
    ]
    texts = [
        *edited_texts,
        *EDGE_CASE_TEXTS,
        generate_text(0, 500).upper(),
        *(generate_text(i, 60) for i in range(90, 120)),
    ]
    groups_df = near_duplicate_groups(documents(spark, enumerate(texts)))
    expected = reference_components([reference_fingerprint(text) for text in texts], 2)
    assert rows(groups_df, "doc_id", "component_id") == list(enumerate(expected))
    assert len(set(expected[:60])) < 20


def test_keeps_one_row_per_group_with_null_or_duplicate_ids(spark):
    a, b, c, d = (generate_text(seed, 80) for seed in range(4))
    records = [
        (5, a),
        (5, a),
        (6, a),
        (None, a),
        (5, b),
        (None, c),
        (None, c),
        (8, None),
        (7, " "),
    ]
    records += [(9, d), (9, f"{d} ")]
    conflicting_columns = (
        "_key",
        "_copy",
        "key",
        "node",
        "id",
        "component_id",
        "is_first",
    )
    docs_df = with_conflicting_columns(documents(spark, records), *conflicting_columns)
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    actual = rows(deduplicated_df.select("doc_id", trim("text")))
    assert actual == [(None, c), *sorted([(5, a), (5, b)]), (7, ""), (9, d)]
    assert_columns_unchanged(deduplicated_df, *conflicting_columns)
    assert drop_near_duplicates(docs_df.limit(0)).collect() == []
