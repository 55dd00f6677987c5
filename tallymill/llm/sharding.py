"""Uniform random shuffle of all rows into shards of exact sizes, with a single exchange.

First, a matrix of row counts per (input partition, shard) is sampled from the hypergeometric
distribution that a uniform shuffle would produce. Each partition then permutes its rows and
splits them among the shards by those counts, and each shard permutes the rows it receives (Gustedt,
"Efficient sampling of random permutations", 2008). Only built-in SQL functions are used.
"""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    broadcast,
    col,
    concat,
    element_at,
    explode,
    floor,
    get,
    lit,
    monotonically_increasing_id,
    row_number,
    sequence,
    shiftleft,
    shiftright,
    spark_partition_id,
    try_element_at,
    when,
    xxhash64,
    zeroifnull,
)

from tallymill.functions.names import unique_column_name
from tallymill.functions.sampling import uniform
from tallymill.llm.hypergeometric import sample_bin_counts
from tallymill.operators.skew import fits_broadcast
from tallymill.sources.scratch import checkpoint

# `monotonically_increasing_id` uses this many low bits for the row, and the rest for the partition.
_ROW_BITS = 33


def shuffle_into_shards(df: DataFrame, n_shards: int, seed: int = 0) -> DataFrame:
    """Assign each row a zero-based `shard` and a zero-based, contiguous `slot` within that shard.

    Shard row counts differ by at most one. Column values are not used, so nulls, duplicate rows
    and skewed values have no effect, and empty input gives empty output. The result is
    deterministic for a given seed and input partitioning. Existing `shard` and `slot` columns
    are replaced.
    """
    if n_shards < 1:
        raise ValueError("there must be at least one shard")
    # The matrix is valid for only one partition layout, so checkpoint it to survive executor loss.
    input_df = checkpoint(df)
    partition_sizes = checkpoint(
        input_df.groupBy(spark_partition_id().alias("bin")).agg(
            F.count("*").alias("size")
        )
    )
    n_partitions, n_rows = partition_sizes.agg(
        F.count("*"), zeroifnull(F.sum("size"))
    ).first()
    shard_sizes = [
        (n_rows + n_shards - 1 - shard) // n_shards for shard in range(n_shards)
    ]

    row_id_col, partition_col, ends_col, bucket_col, offset_col = (
        unique_column_name(hint, df)
        for hint in ("ticket", "sender", "ends", "piece", "offset")
    )
    matrix = checkpoint(
        sample_bin_counts(partition_sizes, n_partitions, shard_sizes, seed).select(
            col("bin").alias(partition_col),
            _cumulative_sums(col("counts")).alias(ends_col),
        )
    )

    # A row id encodes a row's partition and its position after the first permutation. A second
    # random key permutes each shard and splits it into buckets no larger than an input partition.
    buckets_per_shard = max(math.ceil(n_partitions / n_shards), 1)
    n_buckets = n_shards * buckets_per_shard
    sort_key = uniform(row_id_col, seed + 1)
    target_shard = _bisect_right(
        col(ends_col), n_shards, col(row_id_col) % (1 << _ROW_BITS)
    )
    target_bucket = target_shard * buckets_per_shard + floor(
        sort_key * buckets_per_shard
    )

    # All row ids can be derived from the matrix, so buckets are counted without scanning the input.
    first_row_id = shiftleft(col(partition_col).cast("bigint"), _ROW_BITS)
    row_ids = sequence(first_row_id, first_row_id + element_at(ends_col, -1) - 1)
    shard = floor(col(bucket_col) / buckets_per_shard).cast("int")
    running_total = F.sum("count").over(Window.partitionBy(shard).orderBy(bucket_col))
    offsets = (
        matrix.withColumn(row_id_col, explode(row_ids))
        .groupBy(target_bucket.cast("int").alias(bucket_col))
        .count()
        .select(bucket_col, (running_total - col("count")).alias(offset_col))
    )
    if fits_broadcast(matrix, 4 * n_shards + 48, n_partitions):
        matrix = broadcast(matrix)
    if fits_broadcast(offsets, 32, n_buckets):
        offsets = broadcast(offsets)

    position = (
        row_number().over(Window.partitionBy(bucket_col).orderBy(sort_key, row_id_col))
        - 1
    )
    return (
        input_df.withColumn(row_id_col, monotonically_increasing_id())
        .sortWithinPartitions(xxhash64(lit(seed), row_id_col))
        .withColumn(row_id_col, monotonically_increasing_id())
        .join(matrix, shiftright(row_id_col, _ROW_BITS) == col(partition_col))
        .withColumn(bucket_col, target_bucket.cast("int"))
        .drop(partition_col, ends_col)
        .repartitionById(n_buckets, bucket_col)
        .join(offsets, bucket_col)
        .withColumns({"shard": shard, "slot": col(offset_col) + position})
        .drop(row_id_col, bucket_col, offset_col)
    )


def _cumulative_sums(counts: Column) -> Column:
    def append_sum(acc: Column, count: Column) -> Column:
        last_sum = zeroifnull(try_element_at(acc, lit(-1)))
        return concat(acc, array((last_sum + count).cast("int")))

    return aggregate(counts, array().cast("array<int>"), append_sum)


def _bisect_right(sorted_array: Column, length: int, value: Column) -> Column:
    """Count the entries of a sorted array that are at most `value`, using binary search."""

    def advance(index: Column, step: Column) -> Column:
        return when(
            get(sorted_array, index + step - 1) <= value, index + step
        ).otherwise(index)

    steps = [1 << bit for bit in reversed(range(length.bit_length()))]
    return aggregate(lit(steps), lit(0), advance)
