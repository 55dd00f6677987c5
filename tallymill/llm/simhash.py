"""Near-duplicate document detection using SimHash fingerprints and sharded BK-trees.

Fingerprints are deduplicated first. Any two within Hamming distance r match in at least one of
r + 1 bands, so assigning each fingerprint to one shard per band puts every edge inside a shard. A
shard has one tree of bounded size, or several if a band value is frequent. Each tree is built once
and replicated to the partitions of its shard that query it. Trees are shuffled, not broadcast,
because their total size grows with the corpus. Tasks emit a spanning forest instead of all pairs.

The number of searches in a shard is quadratic in its partition count, so oversized shards are
resharded using bands that cut across the earlier ones. Resharding also preserves every edge.
"""

import math
from collections.abc import Iterator
from functools import reduce
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    lit,
    row_number,
    sequence,
    struct,
    when,
    zeroifnull,
)
from xxhash import xxh64_intdigest

from tallymill.functions.names import unique_column_name
from tallymill.functions.sampling import hash_bucket
from tallymill.llm.bk_tree import BkTree
from tallymill.llm.components import connected_components, local_connected_components
from tallymill.llm.texts import as_bytes, document_key, limit_arrow_batch_size, utf8
from tallymill.operators.skew import lookup_join, salted_join
from tallymill.sources.scratch import checkpoint

HASH_SEED = 42
_SHINGLE_BATCH_SIZE = 1 << 15
# Above this many partitions per shard, resharding is cheaper than searching all partition pairs.
_MAX_PARTS = 4


def simhash(text: Column | str, shingle_words: int = 3) -> Column:
    """Compute a text's 64-bit SimHash: the bits set in more than half of its shingle hashes.

    A shingle is `shingle_words` consecutive words, ASCII-lowercased, joined by spaces and hashed
    with XXH64. A shorter text forms a single shingle, and a text with no words has fingerprint 0.
    """

    @arrow_udf("bigint")
    def simhash_udf(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_fingerprint(text, shingle_words) for text in as_bytes(texts)], pa.int64()
        )

    return simhash_udf(utf8(text))


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 2,
    tree_size: int = 8192,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return one (`id_column`, fingerprint, component_id, key, is_first) row per row of `docs`.

    Fingerprints are connected if their Hamming distance is at most `max_distance`, and
    `component_id` is the smallest id in the connected component. All texts with no words fall into
    one group. Null ids sort last, and sharing an id does not connect two rows. `is_first` flags the
    rows with the smallest id in their group, with ties resolved to a single text. `key` is the
    `document_key`. The full text is fingerprinted, other columns are not read, and empty input
    returns no rows.
    """
    limit_arrow_batch_size(docs.sparkSession)
    fingerprints = checkpoint(
        docs.select(
            col(id_column).alias("id"),
            document_key(id_column, text_column).alias("key"),
            simhash(text_column, shingle_words).alias("node"),
        )
    )
    sort_key = struct(col("id").isNull(), "id", "key")
    nodes = checkpoint(fingerprints.groupBy("node").agg(F.min(sort_key).alias("first")))
    roots = connected_components(
        find_hamming_edges(nodes.select("node"), max_distance, tree_size)
    )

    members = checkpoint(
        nodes.join(roots, "node", "left").withColumn("root", coalesce("root", "node"))
    )
    representatives = members.groupBy("root").agg(F.min("first").alias("first"))
    labels = salted_join(members.drop("first"), representatives, "root")
    return salted_join(fingerprints, labels, "node").select(
        col("id").alias(id_column),
        col("node").alias("fingerprint"),
        col("first.id").alias("component_id"),
        "key",
        (col("key") == col("first.key")).alias("is_first"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 2,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Keep exactly one row from each of the `near_duplicate_groups`, with all columns unchanged.

    The row with the smallest id is kept. Ties are broken by smallest text hash, then arbitrarily.
    """
    groups = near_duplicate_groups(
        docs, shingle_words, max_distance, id_column=id_column, text_column=text_column
    )
    key = unique_column_name("key", docs)
    rank = unique_column_name("copy", docs)
    keys_to_keep = groups.filter("is_first").select(col("key").alias(key)).distinct()
    # Spark also applies the row limit before the shuffle, so heavily duplicated rows cause no skew.
    row_num = row_number().over(Window.partitionBy(key).orderBy(key))
    ranked = docs.withColumn(key, document_key(id_column, text_column)).withColumn(
        rank, row_num
    )
    return (
        ranked.filter(col(rank) == 1)
        .join(keys_to_keep, key, "left_semi")
        .drop(key, rank)
    )


def find_hamming_edges(nodes: DataFrame, radius: int, tree_size: int) -> DataFrame:
    """Return edges (node, lower) connecting distinct fingerprints (node) within `radius` bits."""
    sharded = shard_fingerprints(nodes, radius, tree_size)

    @arrow_udf("binary")
    def build_trees(members: pa.Array) -> pa.Array:
        trees = (
            BkTree.build(group.values.to_numpy().view(np.uint64)) for group in members
        )
        return pa.array([tree.to_bytes() for tree in trees], pa.binary())

    trees = checkpoint(
        sharded.groupBy(
            "shard", "n_parts", hash_bucket("node", col("n_parts")).alias("part")
        )
        .agg(collect_list("node").alias("members"))
        .select("shard", "n_parts", "part", build_trees("members").alias("tree"))
    )
    # Edges are undirected, so a partition only queries its own tree and lower-numbered ones.
    part = col("part")
    replicated_trees = trees.select(
        "shard",
        part.alias("searched"),
        explode(sequence(part, col("n_parts") - 1)).alias("searching"),
        "tree",
    )
    query_trees = trees.select(
        "shard",
        explode(sequence(lit(0), part)).alias("searched"),
        part.alias("searching"),
        col("tree").alias("queries"),
    )

    def search_trees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for tree, queries in zip(*map(as_bytes, batch.columns), strict=True):
                yield _build_spanning_forest(
                    BkTree.from_bytes(tree), BkTree.from_bytes(queries).values, radius
                )

    pairs = replicated_trees.join(query_trees, ["shard", "searched", "searching"])
    return pairs.select("tree", "queries").mapInArrow(
        search_trees, "node bigint, lower bigint"
    )


def shard_fingerprints(nodes: DataFrame, radius: int, tree_size: int) -> DataFrame:
    """Return (node, shard, n_parts) rows where any two nodes within `radius` bits share a shard.

    Nodes are sharded on their masked bits, and each level adds one band to the mask. Only the last
    level can produce oversized shards; at radius 2, its masks exclude at most 16 bits.
    """
    levels = _band_masks_by_level(radius + 1)
    mask, n_parts = col("mask"), col("n_parts")
    shard_key = struct(mask, mask.bitwiseAND(col("node")))
    parts_needed = ceil(count("*") / tree_size).cast("int").alias("n_parts")

    pending = nodes.withColumn("mask", lit(0).cast("bigint"))
    n_pending = nodes.count()
    finalized, shard_offset = [], 0
    for level, bands in enumerate(levels, 1):
        n_shards = max(math.ceil(2 * len(bands) * n_pending / tree_size), 1)
        assigned = pending.select(
            "node", explode(array(*map(mask.bitwiseOR, bands))).alias("mask")
        ).withColumn("shard", shard_offset + hash_bucket(shard_key, n_shards))
        shard_offset += n_shards

        large_shards = checkpoint(
            assigned.groupBy("shard").agg(parts_needed).filter(n_parts > 1)
        )
        needs_reshard = (n_parts > _MAX_PARTS) & lit(level < len(levels))
        n_large_shards, n_pending = large_shards.agg(
            count("*"), tree_size * zeroifnull(F.sum(when(needs_reshard, n_parts)))
        ).first()
        sized = lookup_join(
            assigned, large_shards, "shard", "left", lookup_rows=n_large_shards
        )
        sized = sized.fillna({"n_parts": 1})
        finalized.append(
            sized.filter(~needs_reshard).select("node", "shard", "n_parts")
        )
        if not n_pending:
            break
        pending = checkpoint(sized.filter(needs_reshard).select("node", "mask"))
    return reduce(DataFrame.union, finalized)


def _fingerprint(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shifted = (islice(words, i, None) for i in range(min(shingle_words, len(words))))
    hashes = map(
        xxh64_intdigest, map(b" ".join, zip(*shifted, strict=False)), repeat(HASH_SEED)
    )
    counts, n_shingles = np.zeros(64, np.int64), 0
    while len(batch := np.fromiter(islice(hashes, _SHINGLE_BATCH_SIZE), "<u8")):
        counts += (
            np.unpackbits(batch.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint16)
        )
        n_shingles += len(batch)
    return int(np.packbits(2 * counts > n_shingles).view("<i8")[0])


def _band_masks_by_level(n_bands: int) -> list[list[int]]:
    """Return, for each level, signed masks that divide the 64 bits into `n_bands` bands.

    The first level splits the word into contiguous bit runs. Each later level splits every run
    again, and its band i combines chunk i of each run. A single band covers the whole word and
    needs only one level.
    """
    levels, runs = [], [np.uint64(1) << np.arange(64, dtype=np.uint64)]
    while True:
        split_runs = [np.array_split(run, n_bands) for run in runs]
        masks = [
            np.concatenate(chunks).sum() for chunks in zip(*split_runs, strict=True)
        ]
        levels.append(np.array(masks).view(np.int64).tolist())
        runs = [chunk for chunks in split_runs for chunk in chunks if len(chunk)]
        if len(runs) in (1, 64):
            return levels


def _build_spanning_forest(
    tree: BkTree, queries: np.ndarray, radius: int
) -> pa.RecordBatch:
    """Connect each fingerprint to the smallest one in its component of the query match graph."""
    query_idx, match_idx = tree.within(queries, radius)
    fingerprints = np.concatenate([queries, tree.values]).view(np.int64)
    nodes, node_idx = np.unique(fingerprints, return_inverse=True)
    roots = nodes[
        local_connected_components(
            len(nodes), node_idx[query_idx], node_idx[len(queries) + match_idx]
        )
    ]
    return pa.record_batch(
        {"node": nodes[roots != nodes], "lower": roots[roots != nodes]}
    )
