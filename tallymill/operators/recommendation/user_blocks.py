"""Alternating least squares over ratings that are partitioned once into blocks by user.

The ratings are never reshuffled. In one pass, a task solves for the user factors of its blocks
given the movie factors, and accumulates their contributions to each movie's normal equations.
Only those partial sums are shuffled, and each movie factor is solved once from their total. Any
number of models can be fitted in the same pass.

Repeated ratings are first aggregated into one (user, movie) pair. Even a user with a third of all
ratings therefore has at most one pair per movie, and the caller has checked the movie count.
"""

import math
from collections import defaultdict
from collections.abc import Iterator, Sequence
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, try_divide

from tallymill.functions.sampling import hash_bucket
from tallymill.limits import get_max_group_rows
from tallymill.operators.arrays import to_vectors
from tallymill.operators.recommendation.equations import (
    solve_factors,
    pack,
    packed_length,
    unpack,
)
from tallymill.operators.recommendation.model import AlsSettings
from tallymill.sources.scratch import checkpoint

# A task emits one set of partial sums regardless of its block count, so give each many blocks.
_BLOCKS_PER_TASK = 50
# Gather factors for about this many pairs at a time, so that the batch fits in the CPU cache.
_PAIR_BATCH_SIZE = 4096
_PAIR_DTYPE = np.dtype(
    [("user", "<i8"), ("movie", "<i8"), ("count", "<f8"), ("total", "<f8")]
)


class MovieIndex(NamedTuple):
    """Movie IDs in ascending order, with the rating count of each movie."""

    ids: np.ndarray
    n_ratings: np.ndarray


class UserBlocks:
    """Ratings (user_id, movie_id, rating), partitioned into blocks by user and checkpointed."""

    def __init__(self, ratings: DataFrame, movie_index: MovieIndex) -> None:
        spark = ratings.sparkSession
        movie_ids = movie_index.ids
        n_blocks = math.ceil(movie_index.n_ratings.sum() / get_max_group_rows(spark))
        self._cores = spark.sparkContext.defaultParallelism
        # Give every core the same number of tasks, so that none is idle at the end of a pass.
        tasks_per_core = max(round(n_blocks / (_BLOCKS_PER_TASK * self._cores)), 1)
        self._n_tasks = min(n_blocks, tasks_per_core * self._cores)
        self._catalogue = movie_index
        self._n_blocks = n_blocks

        def encode_block(rows: pa.Table) -> pa.Table:
            pairs = np.rec.fromarrays(
                [rows[name].to_numpy() for name in _PAIR_DTYPE.names], dtype=_PAIR_DTYPE
            )
            pairs["movie"] = np.searchsorted(movie_ids, pairs["movie"])
            sorted_pairs = pairs[np.lexsort([pairs["movie"], pairs["user"]])]
            return pa.table(
                {"block": rows["block"][:1], "pairs": [sorted_pairs.tobytes()]}
            )

        self._blocks = checkpoint(
            ratings.groupBy(*_pair_ids())
            .agg(
                count("*").alias("count"), F.sum("rating").cast("double").alias("total")
            )
            .withColumn("block", hash_bucket("user", n_blocks))
            .withColumn("task", col("block") % self._n_tasks)
            .repartitionById(self._n_tasks, "task")
            .groupBy("task", "block")
            .applyInArrow(encode_block, "block int, pairs binary")
        )

    def next_movie_factors(
        self, model_settings: Sequence[AlsSettings], movie_factors: Sequence[np.ndarray]
    ) -> list[np.ndarray]:
        """Run one ALS iteration per model: solve for the user factors, then the movie factors."""
        # Use spare cores by distributing the models across replicas (lanes) of each task.
        n_lanes = min(max(self._cores // self._n_tasks, 1), len(model_settings))
        n_slices = min(self._n_tasks, self._cores)
        counts = np.array_split(self._catalogue.n_ratings, n_slices)

        def sum_equations(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            sums: dict[int, np.ndarray] = {}
            for lane, users, movies in _decode_blocks(batches):
                for model_idx in range(lane, len(model_settings), n_lanes):
                    block_sums = pack(
                        movies.equations(
                            users.solve(
                                movie_factors[model_idx], model_settings[model_idx]
                            )
                        )
                    )
                    if model_idx not in sums:
                        sums[model_idx] = np.zeros(
                            (len(movie_factors[model_idx]), block_sums.shape[1])
                        )
                    sums[model_idx][movies.ids] += block_sums
            for model_idx, total in sums.items():
                encoded_slices = [
                    chunk.tobytes() for chunk in np.array_split(total, n_slices)
                ]
                slice_ids = np.arange(
                    model_idx * n_slices, (model_idx + 1) * n_slices, dtype=np.int32
                )
                yield pa.record_batch({"slice": slice_ids, "sums": encoded_slices})

        def solve_movies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            totals = defaultdict(float)
            for batch in batches:
                for slice_id, sums in zip(
                    batch["slice"].to_pylist(), batch["sums"], strict=True
                ):
                    totals[slice_id] += np.frombuffer(sums.as_buffer())
            for slice_id, total in totals.items():
                settings = model_settings[slice_id // n_slices]
                n_ratings = counts[slice_id % n_slices]
                sums = total.reshape(-1, packed_length(settings.dimensions))
                factors = solve_factors(
                    unpack(sums, settings.dimensions), n_ratings, settings
                )
                yield pa.record_batch(
                    {"slice": [slice_id], "factors": [factors.tobytes()]}
                )

        blocks = self._in_lanes(n_lanes)
        schema = "slice bigint, factors binary"
        if self._n_tasks == 1:
            # A single task already has the complete sums, so no shuffle is needed.
            solved = blocks.mapInArrow(
                lambda batches: solve_movies(sum_equations(batches)), schema
            )
        else:
            solved = (
                blocks.mapInArrow(sum_equations, "slice int, sums binary")
                .repartitionById(
                    min(len(model_settings) * n_slices, self._cores), "slice"
                )
                .mapInArrow(solve_movies, schema)
            )
        slices = [np.frombuffer(factors) for _, factors in sorted(solved.collect())]
        return [
            np.concatenate(
                slices[model_idx * n_slices : (model_idx + 1) * n_slices]
            ).reshape(factors.shape)
            for model_idx, factors in enumerate(movie_factors)
        ]

    def user_factors(
        self, model_settings: Sequence[AlsSettings], movie_factors: Sequence[np.ndarray]
    ) -> DataFrame:
        """Return (id, n_ratings, factor) per user, with the factors of all models concatenated."""

        def solve_users(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for _, users, _ in _decode_blocks(batches):
                factors = to_vectors(
                    np.hstack(list(map(users.solve, movie_factors, model_settings)))
                )
                columns = [users.ids, users.n_ratings.astype(np.int64), factors]
                yield pa.record_batch(columns, ["id", "n_ratings", "factor"])

        schema = "id bigint, n_ratings bigint, factor array<double>"
        return self._in_lanes(1).mapInArrow(solve_users, schema)

    def errors(
        self,
        model_settings: Sequence[AlsSettings],
        movie_factors: Sequence[np.ndarray],
        ratings: DataFrame,
    ) -> list[float | None]:
        """Return each model's mean absolute error on `ratings`, ignoring unknown users and movies.

        Each rating is cogrouped with its user's block and scored there, so no factors are shuffled.
        """
        movie_ids = self._catalogue.ids

        def sum_block_errors(block: pa.Table, block_ratings: pa.Table) -> pa.Table:
            errors = np.zeros(len(model_settings))
            n_scored = 0
            if block.num_rows and block_ratings.num_rows:
                pairs = np.frombuffer(block["pairs"][0].as_buffer(), _PAIR_DTYPE)
                users = _GroupedPairs(pairs["user"], pairs["movie"], pairs)
                user = block_ratings["user"].to_numpy()
                movie = block_ratings["movie"].to_numpy()
                is_known = np.isin(user, users.ids) & np.isin(movie, movie_ids)
                user = np.searchsorted(users.ids, user[is_known])
                movie = np.searchsorted(movie_ids, movie[is_known])
                actual, counts = (
                    block_ratings[name].to_numpy()[is_known]
                    for name in ("rating", "count")
                )
                for model_idx, (settings, factors) in enumerate(
                    zip(model_settings, movie_factors, strict=True)
                ):
                    user_factors = users.solve(factors, settings)
                    predicted = np.einsum(
                        "ij,ij->i", user_factors[user], factors[movie]
                    )
                    errors[model_idx] = (np.abs(actual - predicted) * counts).sum()
                n_scored = counts.sum()
            return pa.table(
                {
                    "fit": range(len(model_settings)),
                    "error": errors,
                    "n": [n_scored] * len(model_settings),
                }
            )

        rating = col("rating").cast("double")
        valid_ratings = ratings.filter(rating.isNotNull()).dropna(
            subset=["user_id", "movie_id"]
        )
        rating_counts = valid_ratings.groupBy(
            *_pair_ids(), rating.alias("rating")
        ).count()
        by_block = rating_counts.withColumn(
            "block", hash_bucket("user", self._n_blocks)
        ).groupBy("block")
        mean_errors = (
            self._blocks.groupBy("block")
            .cogroup(by_block)
            .applyInArrow(sum_block_errors, "fit bigint, error double, n bigint")
            .groupBy("fit")
            .agg(try_divide(F.sum("error"), F.sum("n")))
        )
        return list(map(dict(mean_errors.collect()).get, range(len(model_settings))))

    def _in_lanes(self, n_lanes: int) -> DataFrame:
        replicas = (
            self._blocks.withColumn("lane", lit(lane)) for lane in range(n_lanes)
        )
        return reduce(DataFrame.union, replicas)


class _GroupedPairs:
    """A block's (user, movie) pairs, grouped by user or by movie.

    IDs with similar pair counts are padded to the same width, so that one batched matrix product
    computes all their sums. A pair rated n times is weighted by sqrt(n) in both operands.
    """

    def __init__(
        self, keys: np.ndarray, other_indices: np.ndarray, pairs: np.ndarray
    ) -> None:
        by_key = np.argsort(keys, kind="stable")
        sorted_keys = keys[by_key]
        key_offsets = np.flatnonzero(
            np.append(True, sorted_keys[1:] != sorted_keys[:-1])
        )
        self.ids = sorted_keys[key_offsets]
        self.degrees = np.diff(key_offsets, append=len(keys))
        counts = pairs["count"][by_key]
        self.n_ratings = np.add.reduceat(counts, key_offsets)

        steps = 1 << np.maximum(np.frexp(self.degrees)[1] - 3, 0)
        widths = -(-self.degrees // steps) * steps
        by_width = np.argsort(widths, kind="stable")
        padded_offsets = np.empty_like(widths)
        padded_offsets[by_width] = np.cumsum(widths[by_width]) - widths[by_width]
        positions = np.repeat(padded_offsets - key_offsets, self.degrees) + np.arange(
            len(keys)
        )
        padded_indices, means, weights = (
            np.full(widths.sum(), fill_value) for fill_value in (-1, 0.0, 1.0)
        )
        padded_indices[positions], weights[positions] = other_indices[by_key], np.sqrt(
            counts
        )
        means[positions] = pairs["total"][by_key] / counts

        self._groups = []
        for bucket in np.split(by_width, np.flatnonzero(np.diff(widths[by_width])) + 1):
            width = widths[bucket[0]]
            batch_size = max(_PAIR_BATCH_SIZE // width, 1)
            for members in np.split(bucket, range(batch_size, len(bucket), batch_size)):
                span = slice(
                    padded_offsets[members[0]], padded_offsets[members[-1]] + width
                )
                repeats = np.flatnonzero(weights[span] > 1)
                group = (
                    members,
                    padded_indices[span],
                    means[span],
                    repeats,
                    weights[span][repeats, None],
                )
                self._groups.append(group)

    def equations(self, fixed_factors: np.ndarray) -> np.ndarray:
        dimensions = fixed_factors.shape[1]
        equations = np.empty((len(self.ids), dimensions, dimensions + 1))
        # Append a column for the mean rating, and a row of zeros for the padding index (-1).
        padded_factors = np.pad(fixed_factors, (0, 1))
        for members, other_indices, means, repeats, weights in self._groups:
            rows = padded_factors.take(other_indices, axis=0)
            rows[:, -1] = means
            rows[repeats] *= weights
            rows = rows.reshape(len(members), -1, dimensions + 1)
            equations[members] = rows[..., :-1].mT @ rows
        return equations

    def solve(self, fixed_factors: np.ndarray, settings: AlsSettings) -> np.ndarray:
        return solve_factors(self.equations(fixed_factors), self.n_ratings, settings)


def _pair_ids() -> list[Column]:
    return [col(f"{kind}_id").cast("bigint").alias(kind) for kind in ("user", "movie")]


def _decode_blocks(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[int, _GroupedPairs, _GroupedPairs]]:
    """Yield (lane, pairs grouped by user, pairs grouped by movie) for each block."""
    for batch in batches:
        for encoded, lane in zip(
            batch["pairs"], batch["lane"].to_pylist(), strict=True
        ):
            pairs = np.frombuffer(encoded.as_buffer(), _PAIR_DTYPE)
            users = _GroupedPairs(pairs["user"], pairs["movie"], pairs)
            # The pairs are already sorted by user, and narrow integer types sort in linear time.
            user_indices = np.repeat(np.arange(len(users.ids)), users.degrees)
            movie_indices = pairs["movie"].astype(
                np.min_scalar_type(pairs["movie"].max())
            )
            yield lane, users, _GroupedPairs(movie_indices, user_indices, pairs)
