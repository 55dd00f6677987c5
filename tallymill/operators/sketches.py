"""Approximate aggregations using fixed-size sketches that are built per task and then merged."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    collect_list,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    struct,
)

from tallymill.operators.words import explode_words

# 2^14 registers give a standard error of 0.8% in 16 kilobytes.
HLL_BITS = 14
# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000


def vocabulary_size(lines: DataFrame, scope: Column) -> DataFrame:
    """Return exact total and approximate distinct word counts, per scope and overall ('all')."""
    per_scope = (
        explode_words(lines.withColumn("scope", scope), "scope")
        .groupBy("scope")
        .agg(
            count("*").alias("n_words"),
            hll_sketch_agg("word", HLL_BITS).alias("sketch"),
        )
    )
    return (
        per_scope.withColumn("scope", explode(array("scope", lit("all"))))
        .groupBy("scope")
        .agg(
            F.sum("n_words").alias("n_words"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("approx_distinct"),
        )
    )


def frequent_words(lines: DataFrame, min_support: float = 0.001) -> DataFrame:
    """Return (word, n, n_words) for words with a relative frequency of at least `min_support`.

    A heavy-hitters sketch with 2 / `min_support` counters finds candidates with no false negatives.
    A second scan counts only the candidates, so the vocabulary is never materialised or shuffled.
    """
    words = explode_words(lines)
    sketch = words.freqItems(["word"], min_support / 2)
    candidates = sketch.select(explode("word_freqItems").alias("candidate"))
    counts = (
        words.join(broadcast(candidates), col("word") == col("candidate"), "left")
        .groupBy(col("candidate").alias("word"))
        .agg(count("*").alias("n"))
    )
    return (
        counts.agg(
            collect_list(struct("word", "n")).alias("all"), F.sum("n").alias("n_words")
        )
        .select(inline("all"), "n_words")
        .filter(col("word").isNotNull() & (col("n") / col("n_words") >= min_support))
    )


def quantiles(
    df: DataFrame, by: str, features: Sequence[str], probabilities: Mapping[str, float]
) -> DataFrame:
    """Return the non-null count `n` and a column per approximate quantile, by group and feature."""

    def summarise_feature(feature: str) -> Column:
        estimates = percentile_approx(
            feature, list(probabilities.values()), QUANTILE_ACCURACY
        )
        quantile_cols = (
            estimates[i].alias(name) for i, name in enumerate(probabilities)
        )
        return struct(
            lit(feature).alias("feature"), count(feature).alias("n"), *quantile_cols
        )

    summaries = df.groupBy(by).agg(
        array(*map(summarise_feature, features)).alias("summaries")
    )
    return summaries.select(by, inline("summaries")).filter(col("n") > 0)
