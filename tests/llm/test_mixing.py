import re
from collections import Counter
from fractions import Fraction

import pytest
from pyspark.sql.functions import spark_partition_id

from tallymill.limits import BROADCAST_BYTES_KEY
from tallymill.llm.mixing import (
    allocate_capped_shares,
    assign_blocks_to_shards,
    mix_sources,
)
from tallymill.sources.tables import create_small_df
from tests.llm.corpora import (
    assert_columns_unchanged,
    generate_text,
    with_conflicting_columns,
    split_words,
)
from tests.support import LARGE_DATA_SETTINGS, physical_plan, rows, settings

SCHEMA = "doc_id bigint, text string, source string"
WEIGHTS = {"big": 1, "scarce": 5, None: 2, "absent": 3}


@pytest.fixture(scope="module")
def docs(spark):
    sources = ["big"] * 600 + ["scarce"] * 60 + [None] * 400 + ["unweighted"] * 40
    data = [
        (i, generate_text(i, 5 + i % 30), source) for i, source in enumerate(sources)
    ]
    return create_small_df(spark, data, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def mix(docs):
    return mix_sources(docs, WEIGHTS, shard_words=4000, shard_blocks=64)


def test_redistributes_excess_until_no_share_exceeds_its_cap():
    weights, caps = (
        [*map(Fraction, numbers)] for numbers in ([5, 2, 1, 1], [10, 40, 99, 99])
    )
    assert allocate_capped_shares(Fraction(100), weights, caps) == [10, 40, 25, 25]
    assert allocate_capped_shares(Fraction(999), weights, caps) == caps


def test_assigns_each_block_once_and_balances_shards(spark):
    assignments = rows(
        assign_blocks_to_shards(spark, [500, 0, 3, 200], n_shards=7, seed=1)
    )
    assert [block for block, _ in assignments] == list(range(703))
    assert (
        sorted(Counter(shard for _, shard in assignments).values())
        == [100] * 4 + [101] * 3
    )
    assert len({shard for _, shard in assignments[:60]}) == 7


def test_source_word_counts_are_within_half_a_document_of_target(docs, mix):
    sources = {source: (size, target) for source, size, target in rows(mix.sources)}
    sampled_words = Counter()
    for source, text in rows(mix.documents, "source", "text"):
        sampled_words[source] += len(split_words(text))
    assert set(sampled_words) == {"big", "scarce", None}
    assert all(
        abs(sampled_words[source] - target) <= 17
        for source, (_, target) in sources.items()
    )
    assert sources["scarce"][1] == 2 * sources["scarce"][0]
    assert sources[None][1] == pytest.approx(2 * sources["big"][1])
    n_words = sum(len(split_words(text)) for (text,) in rows(docs, "text"))
    assert sum(target for _, target in sources.values()) == pytest.approx(n_words)


def test_documents_repeat_only_after_a_full_epoch(mix):
    samples = rows(mix.documents.filter("source IS NULL"), "epoch", "doc_id")
    assert len(set(samples)) == len(samples)
    assert Counter(epoch for epoch, _ in samples)[0] == 400 < len(samples) < 800


def test_each_shard_is_one_partition_of_interleaved_sources(mix):
    output_rows = mix.documents.select(
        "shard", spark_partition_id(), "source", "doc_id"
    ).collect()
    assert all(shard == partition for shard, partition, _, _ in output_rows)
    for shard in range(6):
        shard_rows = [row for row in output_rows if row.shard == shard]
        assert {row.source for row in shard_rows} == {"big", "scarce", None}
        assert (
            sum(a.source != b.source for a, b in zip(shard_rows, shard_rows[1:]))
            > len(shard_rows) / 3
        )


def test_mix_is_independent_of_partitioning(spark, docs, mix):
    expected = mix.documents.collect()
    with settings(spark, LARGE_DATA_SETTINGS):
        repartitioned_mix = mix_sources(
            docs.repartition(7), WEIGHTS, shard_words=4000, shard_blocks=64
        )
        assert repartitioned_mix.documents.collect() == expected


def test_shuffles_text_once_regardless_of_shard_count(spark, docs, mix):
    def count_text_shuffles(df):
        return len(
            re.findall(
                r"^\(\d+\) Exchange\nInput .*text#", physical_plan(df), re.MULTILINE
            )
        )

    three_leaf_broadcast_conf = LARGE_DATA_SETTINGS | {BROADCAST_BYTES_KEY: "5000"}
    with settings(spark, three_leaf_broadcast_conf):
        small_shards_df = mix_sources(
            docs, WEIGHTS, shard_words=1900, shard_blocks=64, max_leaves=3
        ).documents
        assert count_text_shuffles(small_shards_df) == count_text_shuffles(docs) + 1
        output_rows = small_shards_df.select(
            "shard", spark_partition_id(), "source"
        ).collect()
        assert rows(small_shards_df.drop("shard")) == rows(mix.documents.drop("shard"))
    assert all(shard == partition for shard, partition, _ in output_rows)
    assert len({(shard, source) for shard, _, source in output_rows}) == 12 * 3
    shard_sizes = Counter(shard for shard, _, _ in output_rows).values()
    assert max(shard_sizes) < 2 * min(shard_sizes)


def test_handles_edge_case_rows_empty_input_and_column_conflicts(spark):
    data = [
        (None, "a b", "x"),
        (1, None, "x"),
        (2, "", "x"),
        (3, generate_text(1, 100_000), "x"),
    ]
    data += [(4, "c", "x"), (4, "c", "x"), (5, None, "wordless")]
    conflicting_cols = ("_draw", "_block", "_stream", "name", "number", "size", "block")
    docs = with_conflicting_columns(
        create_small_df(spark, data, SCHEMA), *conflicting_cols, "epoch", "shard"
    )
    mixed_df = mix_sources(docs, {"x": 1, "wordless": 1}, total_share=2).documents
    assert rows(mixed_df, "doc_id") == [(None,)] * 2 + [
        (i,) for i in (1, 1, 2, 2, 3, 3, 4, 4, 4, 4)
    ]
    assert_columns_unchanged(mixed_df, *conflicting_cols)
    assert mix_sources(docs.limit(0), {"x": 1}).documents.collect() == []
    assert mix_sources(docs, {}).documents.collect() == []
