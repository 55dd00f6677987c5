"""Mix corpus sources into shuffled shards according to target weights.

Each source's documents are randomly ordered and repeated for as many epochs as its target requires.
The resulting stream is split into an exact quota of blocks. A tree of multivariate hypergeometric
draws allocates the quotas to shards, equivalent to a global shuffle of all blocks. Each shard then
takes its allocation from a permutation of each source's blocks and shuffles its documents.

Planning uses only word counts, so the text is shuffled just once, to its output shard. This needs
a plan small enough to broadcast, so the number of tree leaves is capped. If there are more shards
than leaves, each leaf covers several shards, and each gets a random part of all the leaf's blocks.
"""

import math
from collections.abc import Mapping, Sequence
from fractions import Fraction
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    explode,
    floor,
    least,
    lit,
    posexplode,
    sequence,
    struct,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from tallymill.functions.names import unique_column_name
from tallymill.functions.sampling import hash_bucket, uniform
from tallymill.llm.hypergeometric import sample_bin_counts
from tallymill.llm.texts import document_key, word_count
from tallymill.operators.ranking import rank_all, running_totals
from tallymill.operators.skew import lookup_join
from tallymill.sources.tables import create_small_df


class Mix(NamedTuple):
    """The mixed documents and one (source, source_size, target) summary row per weighted source."""

    documents: DataFrame
    sources: DataFrame


def mix_sources(
    docs: DataFrame,
    weights: Mapping[str | None, float],
    total_share: float = 1.0,
    max_epochs: float = 2.0,
    shard_words: int = 8_000_000,
    shard_blocks: int = 256,
    max_leaves: int = 4096,
    seed: int = 0,
    id_column: str = "doc_id",
    text_column: str = "text",
    source_column: str = "source",
) -> Mix:
    """Sample sources in proportion to `weights`, targeting `total_share` times the words in `docs`.

    Each source is capped at `max_epochs` times its word count, and any shortfall is redistributed
    to the others by weight. The key None refers to the null source. Sources without a positive
    weight are excluded. Documents are never split, so a source can miss its target by up to half
    a document.

    The output has one row per sampled copy of a document, with zero-based `epoch` and `shard`
    columns that overwrite any existing ones. Each shard is one partition in shuffled order,
    regardless of input partitioning. Documents with no words are sampled like any other, and rows
    with the same id and text are sampled together. A source or input with no words yields no rows.
    `shard_words`, `shard_blocks` and `max_leaves` affect only placement, not what is sampled.
    """
    spark = docs.sparkSession
    source_names = [name for name, weight in weights.items() if weight > 0]
    draw = uniform(document_key(id_column, text_column), seed)
    source_lookup = create_small_df(
        spark, enumerate(source_names), "number int, name string"
    )
    doc_sizes = docs.select(
        col(source_column).alias("source"),
        draw.alias("draw"),
        word_count(text_column).alias("size"),
    ).join(broadcast(source_lookup), col("source").eqNullSafe(col("name")), "left")
    draw_sizes = doc_sizes.groupBy("number", "draw").agg(F.sum("size").alias("size"))
    running_sizes = running_totals(draw_sizes, ["size"], ["draw"], by=["number"])

    size_by_source = dict(running_sizes.groupBy("number").agg(F.sum("size")).collect())
    sizes = [
        size_by_source.get(source_idx, 0) for source_idx in range(len(source_names))
    ]
    targets = allocate_capped_shares(
        Fraction(total_share) * sum(size_by_source.values()),
        [Fraction(weights[name]) for name in source_names],
        [Fraction(max_epochs) * size for size in sizes],
    )
    epochs = [
        divmod(target, max(size, 1))
        for target, size in zip(targets, sizes, strict=True)
    ]
    cutoffs = _partial_epoch_cutoffs(
        running_sizes, [float(remainder) for _, remainder in epochs]
    )

    n_shards = max(math.ceil(sum(targets) / shard_words), 1)
    shards_per_leaf = math.ceil(n_shards / max_leaves)
    n_leaves = math.ceil(n_shards / shards_per_leaf)
    words_per_block = max(sum(targets), 1) / (n_leaves * shard_blocks)
    quotas = [math.ceil(target / words_per_block) for target in targets]
    block_offsets = list(accumulate(quotas, initial=0))
    source_plans = create_small_df(
        spark,
        [
            (name, epochs[i][0], cutoffs.get(i), quotas[i], block_offsets[i])
            for i, name in enumerate(source_names)
        ],
        "name string, full_epochs int, last_draw double, quota bigint, first_block bigint",
    )

    plan_column, draw_column, block_column = (
        unique_column_name(hint, docs) for hint in ("stream", "draw", "block")
    )
    name, full_epochs, cutoff, quota, block_offset = (
        col(plan_column)[c] for c in source_plans.columns
    )
    n_copies = full_epochs + when(col(draw_column) <= cutoff, 1).otherwise(0)
    progress = try_divide(
        col("epoch") + col(draw_column), full_epochs + zeroifnull(cutoff)
    )
    docs_with_blocks = (
        docs.withColumn(draw_column, draw)
        .join(
            broadcast(source_plans.select(struct("*").alias(plan_column))),
            col(source_column).eqNullSafe(name) & (n_copies > 0),
        )
        .withColumn("epoch", explode(sequence(lit(0), n_copies - 1)))
        .withColumn(
            block_column, block_offset + least(floor(progress * quota), quota - 1)
        )
        .drop(plan_column, "shard")
    )

    leaf_lookup = assign_blocks_to_shards(
        spark, quotas, n_leaves, seed
    ).withColumnRenamed("block", block_column)
    shard_offset = hash_bucket(struct(draw_column, "epoch"), shards_per_leaf)
    random_sort_key = xxhash64(draw_column, "epoch", block_column)
    documents = (
        lookup_join(
            docs_with_blocks,
            leaf_lookup,
            block_column,
            row_bytes=24,
            lookup_rows=sum(quotas),
        )
        .withColumn("shard", col("shard") * shards_per_leaf + shard_offset)
        .repartitionById(n_leaves * shards_per_leaf, "shard")
        .sortWithinPartitions(random_sort_key)
        .drop(draw_column, block_column)
    )
    summary = zip(source_names, sizes, map(float, targets), strict=True)
    schema = "source string, source_size bigint, target double"
    return Mix(documents, create_small_df(spark, summary, schema))


def allocate_capped_shares(
    total: Fraction, weights: Sequence[Fraction], caps: Sequence[Fraction]
) -> list[Fraction]:
    """Allocate `total` by positive weights, redistributing any excess to shares below their cap."""
    shares = list(caps)
    remaining_weight = sum(weights)
    for i in sorted(range(len(caps)), key=lambda i: caps[i] / weights[i]):
        shares[i] = min(caps[i], total * weights[i] / remaining_weight)
        total -= shares[i]
        remaining_weight -= weights[i]
    return shares


def assign_blocks_to_shards(
    spark: SparkSession, quotas: Sequence[int], n_shards: int, seed: int
) -> DataFrame:
    """Randomly assign blocks to shards, returning (block, shard) rows.

    Blocks are numbered consecutively by source, with `quotas[i]` blocks for source i. Block counts
    differ by at most one between shards.
    """
    capacities = spark.range(n_shards, numPartitions=1).selectExpr(
        "int(id) AS bin", f"({sum(quotas) + n_shards - 1} - id) DIV {n_shards} AS size"
    )
    slots = (
        sample_bin_counts(capacities, n_shards, quotas, seed)
        .select(
            col("bin").alias("shard"), posexplode("counts").alias("source", "count")
        )
        .filter(col("count") > 0)
        .select("shard", "source", explode(sequence(lit(1), "count")).alias("seat"))
    )
    random_sort_key = xxhash64(lit(seed), "source", "shard", "seat")
    permuted = rank_all(slots, ["source", random_sort_key, "shard", "seat"])
    return permuted.select((col("rank") - 1).alias("block"), "shard")


def _partial_epoch_cutoffs(
    running_sizes: DataFrame, target_words: Sequence[float]
) -> dict[int, float]:
    """Return the largest `draw` value included in each source's partial epoch.

    A document is included if its midpoint comes before the source's target word count.
    """
    targets = create_small_df(
        running_sizes.sparkSession, enumerate(target_words), "number int, words double"
    )
    selected = running_sizes.join(broadcast(targets), "number").filter(
        col("running_size") - col("size") / 2 < col("words")
    )
    return dict(selected.groupBy("number").agg(F.max("draw")).collect())
