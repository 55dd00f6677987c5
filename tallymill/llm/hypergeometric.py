"""Randomly allocate items to fixed-size bins using only per-category counts.

The result has the same distribution as shuffling all items and splitting them into the bins.
Sampling is top-down: one multivariate hypergeometric draw divides the items in a range of bins
between its two halves, recursing down to single bins. Everything is a SQL expression with
hash-based randomness, so recomputed tasks produce the same samples.
"""

import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    ceil,
    col,
    collect_list,
    flatten,
    floor,
    from_json,
    greatest,
    inline,
    least,
    lit,
    sequence,
    shiftrightunsigned,
    size,
    sort_array,
    sqrt,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

# Sampling is limited to values within this many standard deviations of the mean, plus a margin.
# The excluded tails have a total probability far below 1e-12.
_DEVIATIONS = 9
_MARGIN = 12
# Number of tree levels to expand between repartitions.
_LEVELS_PER_STAGE = 7


def sample_bin_counts(
    bins: DataFrame, n_bins: int, totals: Sequence[int], seed: int
) -> DataFrame:
    """Sample per-category item counts for `bins` (bin, size), returning (bin, counts) rows.

    Category i has `totals[i]` items. The sizes of the `n_bins` bins must add up to `sum(totals)`.
    """
    nodes = bins.agg(sort_array(collect_list(struct("bin", "size"))).alias("bins"))
    nodes = nodes.filter(size("bins") > 0).withColumn(
        "counts", from_json(lit(json.dumps(list(totals))), "array<bigint>")
    )

    half = ceil(size("bins") / 2).cast("int")
    left_bins = F.slice("bins", 1, half)
    right_bins = F.slice("bins", half + 1, half)
    node_key = xxhash64(lit(seed), col("bins")[0]["bin"], size("bins"))
    left_counts = _sample_multivariate(
        col("counts"), len(totals), _array_sum(left_bins["size"]), node_key
    )
    right_counts = zip_with("counts", "drawn", lambda count, sampled: count - sampled)
    children = array(
        struct(left_bins.alias("bins"), col("drawn").alias("counts")),
        struct(right_bins.alias("bins"), right_counts.alias("counts")),
    )
    child_rows = inline(F.filter(children, lambda child: size(child["bins"]) > 0))

    for level in range(max(n_bins - 1, 0).bit_length()):
        if level and level % _LEVELS_PER_STAGE == 0:
            n_partitions = min(
                1 << level, bins.sparkSession.sparkContext.defaultParallelism
            )
            nodes = nodes.repartition(n_partitions, node_key)
        nodes = nodes.withColumn("drawn", left_counts).select(child_rows)
    return nodes.select(col("bins")[0]["bin"].alias("bin"), "counts")


def sample_hypergeometric(
    n_good: Column, n_bad: Column, n_draws: Column, key: Column
) -> Column:
    """Sample the number of good items in `n_draws` draws without replacement.

    Uses single-pass weighted reservoir sampling over the possible values. Each weight is derived
    from the previous one, and a value is selected with probability weight / cumulative weight.
    """
    population = greatest(n_good + n_bad, lit(1))
    mean = n_draws * (n_good / population)
    radius = (
        _DEVIATIONS * sqrt(mean * (n_bad / population) * (1 - n_draws / population))
        + _MARGIN
    )
    lower_bound = greatest(floor(mean - radius), n_draws - n_bad, lit(0))
    upper_bound = least(ceil(mean + radius), n_good, n_draws)

    def make_state(weight: Column, total: Column, sample: Column) -> Column:
        return struct(
            weight.alias("weight"), total.alias("total"), sample.alias("pick")
        )

    def update_state(acc: Column, k: Column) -> Column:
        weight = acc["weight"]
        total = acc["total"] + acc["weight"]
        random_value = shiftrightunsigned(xxhash64(key, k), 11) / float(2**53)
        next_weight = (
            weight * (n_good - k) / (k + 1) * (n_draws - k) / (n_bad - n_draws + k + 1)
        )
        sample = when(random_value * total < weight, k).otherwise(acc["pick"])
        return make_state(next_weight, total, sample)

    initial_state = make_state(lit(1.0), lit(0.0), lower_bound)
    return aggregate(
        sequence(lower_bound, upper_bound),
        initial_state,
        update_state,
        lambda acc: acc["pick"],
    )


def _sample_multivariate(
    counts: Column, n_categories: int, n_draws: Column, key: Column
) -> Column:
    """Sample per-category counts for `n_draws` draws by repeatedly bisecting the category range."""

    def split_groups(group_draws: Column, width: Column) -> Column:
        def make_params(sample_size: Column, i: Column) -> Column:
            return struct(
                _array_sum(F.slice(counts, 2 * i * width + 1, width)).alias("good"),
                _array_sum(F.slice(counts, (2 * i + 1) * width + 1, width)).alias(
                    "bad"
                ),
                sample_size.alias("drawn"),
                xxhash64(key, width, i).alias("key"),
            )

        left_draws = transform(
            transform(group_draws, make_params),
            lambda params: sample_hypergeometric(
                params["good"], params["bad"], params["drawn"], params["key"]
            ),
        )
        halves = zip_with(
            left_draws, group_draws, lambda left, total: array(left, total - left)
        )
        return flatten(halves)

    widths = [
        1 << level for level in reversed(range(max((n_categories - 1).bit_length(), 1)))
    ]
    return F.slice(
        aggregate(lit(widths), array(n_draws), split_groups), 1, n_categories
    )


def _array_sum(values: Column) -> Column:
    return aggregate(values, lit(0).cast("bigint"), lambda acc, x: acc + x)
