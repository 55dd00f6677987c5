"""Joins and repartitioning that mitigate data skew from hot keys or uneven files."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    explode,
    lit,
    sequence,
    spark_partition_id,
    when,
)

from tallymill.functions.names import unique_column_name
from tallymill.limits import get_max_broadcast_bytes, get_max_group_rows

MAX_SALTS = 2048


def fits_broadcast(
    df: DataFrame, row_bytes: int = 64, max_rows: int | None = None
) -> bool:
    """Check whether `df` is within the broadcast limit. Runs a count unless `max_rows` is given."""
    return (
        df.count() if max_rows is None else max_rows
    ) * row_bytes <= get_max_broadcast_bytes(df.sparkSession)


def lookup_join(
    facts: DataFrame,
    lookup: DataFrame,
    key: str,
    how: str = "inner",
    row_bytes: int = 64,
    lookup_rows: int | None = None,
) -> DataFrame:
    """Join `facts`, which may be skewed on `key`, to a `lookup` with one row per key.

    Uses a broadcast join if the lookup passes `fits_broadcast`, and a salted join otherwise.
    """
    if fits_broadcast(lookup, row_bytes, lookup_rows):
        return facts.join(broadcast(lookup), key, how)
    return salted_join(facts, lookup, key, how)


def salted_join(
    facts: DataFrame,
    lookup: DataFrame,
    key: str,
    how: str = "inner",
    salts: Column | None = None,
) -> DataFrame:
    """Run a salted shuffle join that spreads the fact rows of each hot key across many tasks.

    Only the lookup rows of hot keys are replicated, and there are no more hot keys than salts.
    Iterative callers can pass the result of `salts_per_key` as `salts` to detect hot keys only once.
    """
    salts = salts_per_key(facts, key) if salts is None else salts
    salt_col = unique_column_name("salt", facts, lookup)
    salted_lookup = lookup.withColumn(salt_col, explode(sequence(lit(0), salts - 1)))
    return (
        facts.withColumn(salt_col, _salt(salts))
        .join(salted_lookup, [key, salt_col], how)
        .drop(salt_col)
    )


def repartition_with_salt(df: DataFrame, key: str) -> DataFrame:
    """Repartition by `key`, salting hot keys to spread their rows across many partitions."""
    salt_col = unique_column_name("salt", df)
    return (
        df.withColumn(salt_col, _salt(salts_per_key(df, key)))
        .repartition(key, salt_col)
        .drop(salt_col)
    )


def ensure_min_partitions(df: DataFrame) -> DataFrame:
    """Repartition `df` if it has fewer partitions than cores. Use before expensive per-row work."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(cores) if df.rdd.getNumPartitions() < cores else df


def rebalance_partitions(df: DataFrame) -> DataFrame:
    """Split `df` into equal partitions of up to `get_max_group_rows` rows, the same number per core.

    Use before iterating over cached data. A scan is partitioned by compressed size, which is a
    poor estimate of in-memory size.
    """
    spark = df.sparkSession
    min_partitions = df.count() / get_max_group_rows(spark)
    cores = spark.sparkContext.defaultParallelism
    return (
        df
        if min_partitions <= 1
        else df.repartition(math.ceil(min_partitions / cores) * cores)
    )


def salts_per_key(df: DataFrame, key: str) -> Column:
    """Return each key's salt count: one per shuffle partition for hot keys, and 1 otherwise.

    A key is hot if it may exceed one partition's share of the rows. Capped at `MAX_SALTS`.
    """
    n_salts = min(
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), MAX_SALTS
    )
    hot_keys = df.dropna(subset=key).freqItems([key], 1 / n_salts).first()[0]
    return when(col(key).isin(hot_keys), n_salts).otherwise(1)


def _salt(salts: Column) -> Column:
    """Derive a row's salt from its partition ID, which is stable across task retries."""
    return spark_partition_id() % salts
