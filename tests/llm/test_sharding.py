import math
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import lit, xxhash64

from tallymill.llm.hypergeometric import sample_bin_counts, sample_hypergeometric
from tallymill.llm.sharding import shuffle_into_shards
from tallymill.sources.tables import create_small_df
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_columns_unchanged,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import frame, physical_plan, rows


def sample_draws(spark, n_samples, *distribution_params):
    n_good, n_bad, n_draws = (
        lit(param).cast("bigint") for param in distribution_params
    )
    sample_col = sample_hypergeometric(n_good, n_bad, n_draws, xxhash64("id"))
    return frame(spark.range(n_samples).select(sample_col.alias("draw"))).draw


@pytest.mark.parametrize(
    "good, bad, drawn", [(5, 7, 6), (30, 3, 20), (0, 4, 2), (3, 3, 6)]
)
def test_small_population_samples_match_hypergeometric_pmf(spark, good, bad, drawn):
    observed_counts = Counter(sample_draws(spark, 20_000, good, bad, drawn))
    for k in range(drawn + 1):
        probability = (
            math.comb(good, k)
            * math.comb(bad, drawn - k)
            / math.comb(good + bad, drawn)
        )
        assert observed_counts[k] == pytest.approx(
            20_000 * probability, abs=4 * math.sqrt(20_000 * probability)
        )


def test_large_population_samples_have_expected_mean_and_stddev(spark):
    samples = sample_draws(spark, 600, 10**10, 3 * 10**10, 160_000)
    expected_stddev = math.sqrt(160_000 * 0.25 * 0.75)
    assert samples.mean() == pytest.approx(
        40_000, abs=4 * expected_stddev / math.sqrt(600)
    )
    assert samples.std() == pytest.approx(expected_stddev, rel=0.12)


def test_bin_counts_have_exact_marginals_and_expected_variance(spark):
    sizes = [0, *[100, 300] * 150]
    totals = [30_000, 0, 20_000, 9_000, 1_000]
    bins_df = create_small_df(spark, enumerate(sizes), "bin int, size bigint")
    matrix = np.array(
        [
            counts
            for _, counts in rows(
                sample_bin_counts(bins_df, len(sizes), totals, seed=3)
            )
        ]
    )
    assert (matrix.sum(axis=1).tolist(), matrix.sum(axis=0).tolist()) == (sizes, totals)
    expected = np.outer(sizes, totals) / sum(totals)
    chi_square = ((matrix - expected)[expected > 0] ** 2 / expected[expected > 0]).sum()
    assert chi_square == pytest.approx(299 * 3, abs=4 * math.sqrt(2 * 299 * 3))


@pytest.mark.parametrize(
    "n_rows, partitions, n_shards", [(1000, 9, 4), (5, 8, 24), (50, 1, 1)]
)
def test_shards_are_balanced_and_slots_are_contiguous(
    spark, either_layout, n_rows, partitions, n_shards
):
    sharded_rows = rows(
        shuffle_into_shards(spark.range(n_rows, numPartitions=partitions), n_shards)
    )
    assert [row[0] for row in sharded_rows] == list(range(n_rows))
    assert {row[1:] for row in sharded_rows} == {
        (i % n_shards, i // n_shards) for i in range(n_rows)
    }


def test_output_position_is_independent_of_input_position(spark):
    input_df = spark.range(20_000, numPartitions=7)
    sharded_pdf = frame(shuffle_into_shards(input_df, 4))
    cell_counts = np.histogram2d(
        sharded_pdf.id, sharded_pdf.shard * 5000 + sharded_pdf.slot, bins=20
    )[0]
    assert ((cell_counts - 50) ** 2 / 50).sum() == pytest.approx(
        19**2, abs=4 * math.sqrt(2 * 19**2)
    )
    assert frame(shuffle_into_shards(input_df, 4)).equals(sharded_pdf)
    assert not frame(shuffle_into_shards(input_df, 4, seed=5)).equals(sharded_pdf)


def test_plan_shuffles_rows_once_without_python_udfs(spark):
    plan = physical_plan(shuffle_into_shards(documents(spark, [(1, "a")]), 3))
    assert not re.search("Python|Arrow|Pandas|Cartesian|NestedLoop", plan)
    assert len(re.findall(r"\) Exchange\nInput .*text#", plan)) == 1


def test_handles_edge_case_rows_empty_input_and_conflicting_columns(spark):
    records = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, None),
        (20, generate_text(1, 100_000)),
        *[(7, "copy")] * 30,
    ]
    conflicting_columns = ("_ticket", "_piece", "bin", "count")
    docs_df = with_conflicting_columns(
        documents(spark, records), *conflicting_columns, "shard", "slot"
    )
    sharded_df = shuffle_into_shards(docs_df, 5)
    assert rows(sharded_df, "doc_id", "text") == rows(docs_df, "doc_id", "text")
    assert len(set(rows(sharded_df, "shard", "slot"))) == len(records)
    assert_columns_unchanged(sharded_df, *conflicting_columns)
    assert shuffle_into_shards(docs_df.limit(0), 5).collect() == []
