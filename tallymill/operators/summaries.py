"""Grouped totals, means, medians and frequency profiles."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    ceil,
    col,
    count,
    count_if,
    floor,
    inline,
    lit,
    struct,
    when,
)
from pyspark.sql.types import NumericType

from tallymill.functions.numbers import exact_sum, is_finite
from tallymill.operators.ranking import rank_all, running_totals
from tallymill.sources.line_formats import INTEGER_FORMAT, LineFormat


def parity_counts(lines: DataFrame) -> DataFrame:
    """Count even, odd and malformed integer lines, as exactly one row (n_even, n_odd, n_bad)."""
    parity = INTEGER_FORMAT.fields(col("line"))["parity"]
    classified = lines.select(
        when(INTEGER_FORMAT.is_malformed(), "bad").otherwise(parity).alias("is")
    )
    return classified.agg(
        *(
            count_if(col("is") == kind).alias(f"n_{kind}")
            for kind in ("even", "odd", "bad")
        )
    )


def malformed_lines_per_file(lines: DataFrame, line_format: LineFormat) -> DataFrame:
    """Return each file's line count, malformed line count and first malformed line number."""
    bad_line_no = when(line_format.is_malformed(), col("line_no")).alias("bad_line_no")
    return (
        lines.select("file_id", bad_line_no)
        .groupBy("file_id")
        .agg(
            count("*").alias("n_lines"),
            count("bad_line_no").alias("n_bad"),
            F.min("bad_line_no").alias("first_bad_line_no"),
        )
    )


def sum_by_key(df: DataFrame, key: str, value: str) -> DataFrame:
    """Return the exact `total` of an integer column per key, even if it exceeds 64 bits."""
    return df.groupBy(key).agg(exact_sum(value).alias("total"))


def mean_by_key(df: DataFrame, key: str) -> DataFrame:
    """Return the mean of every numeric non-key column per key, as `avg_<column>`."""
    numeric_cols = [
        f.name
        for f in df.schema
        if isinstance(f.dataType, NumericType) and f.name != key
    ]
    return df.groupBy(key).agg(
        *(avg(name).alias(f"avg_{name}") for name in numeric_cols)
    )


def describe_by_key(df: DataFrame, key: str, value: str) -> DataFrame:
    """Return the count, min, max, mean and exact median of an integer column per key.

    Spark's built-in `median` holds all values of a key in one task. To avoid that, this counts
    each distinct value first and locates the median from the cumulative counts.
    """
    frequencies = df.dropna(subset=value).groupBy(key, value).agg(count("*").alias("n"))
    cumulative_counts = running_totals(frequencies, ["n"], [value], by=[key])
    decimal_value = col(value).cast("decimal(19,0)")

    def get_value_at(position: Column) -> Column:
        return F.min(when(col("running_n") >= position, decimal_value))

    midpoint = col("total_n") / 2
    middle_sum = get_value_at(ceil(midpoint)) + get_value_at(floor(midpoint) + 1)
    return cumulative_counts.groupBy(key).agg(
        F.sum("n").alias("n"),
        F.min(value).alias(f"min_{value}"),
        F.max(value).alias(f"max_{value}"),
        (F.sum(decimal_value * col("n")).cast("double") / F.sum("n")).alias(
            f"avg_{value}"
        ),
        (middle_sum.cast("double") / 2).alias(f"median_{value}"),
    )


def frequency_profiles(
    df: DataFrame,
    profiles: Mapping[str, str],
    only_where: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Count rows per category for multiple profiles in one scan, as (profile, category, n, rank).

    `profiles` maps each profile name to the column it counts, and `only_where` gives optional
    per-profile filters. Categories are ranked by ascending count, and null is its own category.
    """
    conditions = only_where or {}
    entries = [
        struct(
            lit(name).alias("profile"),
            col(column).alias("category"),
            conditions.get(name, lit(True)).alias("counts"),
        )
        for name, column in profiles.items()
    ]
    counts = (
        df.select(inline(array(*entries)))
        .filter("counts")
        .groupBy("profile", "category")
        .agg(count("*").alias("n"))
    )
    ranked = rank_all(counts, ["n", "category"], by=["profile"])
    return ranked.withColumn("rank", col("rank").cast("int"))


def feature_values(df: DataFrame, id_col: str, features: Sequence[str]) -> DataFrame:
    """Unpivot `features` into (`id_col`, feature, value) rows. NaN and infinities become null."""
    values = df.select(id_col, *(col(name).cast("double") for name in features))
    return values.unpivot(id_col, list(features), "feature", "value").withColumn(
        "value", when(is_finite("value"), col("value"))
    )


def feature_statistics(df: DataFrame, by: str, features: Sequence[str]) -> DataFrame:
    """Return the valid and missing value counts and the min, max and mean per group and feature."""
    return (
        feature_values(df, by, features)
        .groupBy(by, "feature")
        .agg(
            count("value").alias("n"),
            (count("*") - count("value")).alias("n_missing"),
            F.min("value").alias("min_value"),
            F.max("value").alias("max_value"),
            avg("value").alias("avg_value"),
        )
    )
