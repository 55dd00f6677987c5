"""Top-k lists, ranks and running totals that never sort a whole group in one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    lit,
    row_number,
    spark_partition_id,
    struct,
    zeroifnull,
)

from tallymill.sources.scratch import checkpoint

Order = Sequence[Column | str]


def top_k(df: DataFrame, k: int, order_by: Order) -> DataFrame:
    """Return the first `k` rows with a 1-based `rank`. Only those rows are ranked in one task."""
    top_df = df.orderBy(*order_by).limit(k)
    return top_df.withColumn("rank", row_number().over(Window.orderBy(*order_by)))


def top_k_per_group(
    df: DataFrame, k: int, by: Sequence[str], order_by: Order
) -> DataFrame:
    """Return the first `k` rows of each group with a 1-based `rank`.

    Spark also applies the `row_number` limit before the shuffle, so each task shuffles at most
    `k` rows per group, regardless of group size.
    """
    if k > int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        ranked_df = rank_all(df, order_by, by).filter(col("rank") <= k)
        return ranked_df.withColumn("rank", col("rank").cast("int"))
    rank = row_number().over(Window.partitionBy(*by).orderBy(*order_by))
    return df.withColumn("rank", rank).filter(col("rank") <= k)


def rank_all(df: DataFrame, order_by: Order, by: Sequence[str] = ()) -> DataFrame:
    """Add a 1-based row number within each group as the 64-bit column `rank`."""
    numbered_df = running_totals(df.withColumn("one", lit(1)), ["one"], order_by, by)
    return numbered_df.select(*df.columns, col("running_one").alias("rank"))


def running_totals(
    df: DataFrame, value_cols: Sequence[str], order_by: Order, by: Sequence[str] = ()
) -> DataFrame:
    """Add `running_<col>` (including the current row) and `total_<col>` within each group.

    Rows are range-partitioned evenly, so a large group spans many tasks. Each partition sums its
    own rows and adds the group's subtotals from other partitions. `order_by` must have no ties.
    """
    # Range boundaries are sampled, so checkpoint to give both consumers below the same partitions.
    partitioned_df = checkpoint(
        df.repartitionByRange(*by, *order_by).withColumns(
            {"_group": struct(lit(0), *by), "_range": spark_partition_id()}
        )
    )
    subtotals = partitioned_df.groupBy("_group", "_range").agg(
        *(F.sum(c).alias(c) for c in value_cols)
    )
    group_window = Window.partitionBy("_group")
    preceding_window = group_window.orderBy("_range").rowsBetween(
        Window.unboundedPreceding, -1
    )
    # Only a partition's first and last groups can span partitions, so at most two rows each remain.
    offsets = subtotals.select(
        "_group",
        "_range",
        count("*").over(group_window).alias("_ranges"),
        *(F.sum(c).over(preceding_window).alias(f"_before_{c}") for c in value_cols),
        *(
            (F.sum(c).over(group_window) - col(c)).alias(f"_outside_{c}")
            for c in value_cols
        ),
    ).filter(col("_ranges") > 1)

    local_window = Window.partitionBy("_group", "_range").orderBy(*order_by)
    running_frame = local_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    full_frame = local_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return partitioned_df.join(broadcast(offsets), ["_group", "_range"], "left").select(
        *df.columns,
        *(
            (F.sum(c).over(frame) + zeroifnull(f"{offset_prefix}_{c}")).alias(
                f"{prefix}_{c}"
            )
            for c in value_cols
            for prefix, frame, offset_prefix in [
                ("running", running_frame, "_before"),
                ("total", full_frame, "_outside"),
            ]
        ),
    )
