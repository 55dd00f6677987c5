"""Matrix factorisation by alternating least squares (Zhou et al., 2008).

Movie factors are initialised from a hash of their ids. Each iteration solves exactly for the user
factors and then for the movie factors, and a final step solves for the users once more. Data size
and limits affect only the execution strategy, not the model. If the normal equations of all movies
fit within the broadcast limit, the ratings stay in `user_blocks` regardless of their count. For a
larger catalogue, the factors are joined to the ratings instead (see `least_squares`).
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property, partial, reduce
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    concat,
    count,
    lit,
    sequence,
    transform,
    xxhash64,
)

from tallymill.functions.sampling import uniform
from tallymill.limits import get_max_broadcast_bytes
from tallymill.operators.arrays import to_matrix, to_vectors
from tallymill.operators.recommendation.equations import packed_length
from tallymill.operators.recommendation.least_squares import fit_by_joins
from tallymill.operators.recommendation.model import (
    FACTORS_SCHEMA,
    DEFAULT_ALS_SETTINGS,
    AlsSettings,
    FactorModel,
    prediction,
)
from tallymill.operators.recommendation.user_blocks import MovieIndex, UserBlocks
from tallymill.sources.scratch import checkpoint, stage, temporary_path
from tallymill.sources.tables import create_small_df


@dataclass(frozen=True)
class FittedModels:
    """Models fitted on the same ratings, with their factor vectors concatenated in `factors`.

    For block-based fits, `errors_in_blocks` evaluates the models without reading that table.
    """

    candidates: Sequence[AlsSettings]
    factors: DataFrame
    errors_in_blocks: Callable[[DataFrame], list[float | None]] | None = None

    @cached_property
    def joined(self) -> FactorModel:
        """The combined model of all candidates, materialised on first access."""
        return FactorModel(
            stage(self.factors), sum(s.dimensions for s in self.candidates)
        )

    def model(self, settings: AlsSettings) -> FactorModel:
        """Return the model fitted with `settings`."""
        indices = self._entries()[settings]
        factor = F.slice("factor", indices.start + 1, len(indices))
        return FactorModel(
            self.joined.factors.withColumn("factor", factor), len(indices)
        )

    def errors(self, ratings: DataFrame) -> dict[AlsSettings, float | None]:
        """Compute each model's MAE on the ratings whose user and movie were seen in training."""
        if self.errors_in_blocks is not None:
            return dict(
                zip(self.candidates, self.errors_in_blocks(ratings), strict=True)
            )
        index_ranges = self._entries()
        mae_exprs = (
            avg(F.abs(col("rating") - prediction(r))) for r in index_ranges.values()
        )
        maes = self.joined.with_factors(ratings).agg(*mae_exprs).first()
        return dict(zip(index_ranges, maes, strict=True))

    def _entries(self) -> dict[AlsSettings, range]:
        ends = accumulate(settings.dimensions for settings in self.candidates)
        return {
            s: range(end - s.dimensions, end) for s, end in zip(self.candidates, ends)
        }


def fit_factors(
    ratings: DataFrame,
    settings: AlsSettings = DEFAULT_ALS_SETTINGS,
    path: str | None = None,
    start: FactorModel | None = None,
) -> FactorModel:
    """Fit a model on ratings (user_id, movie_id, rating) and save it at `path`.

    Without a path, the model is stored temporarily until the application ends. Movies present in
    the `start` model are warm-started from its factors.
    """
    model = FactorModel(_fit(ratings, [settings], start).factors, settings.dimensions)
    return model.save(
        path or temporary_path(ratings.sparkSession, "model"), replace=True
    )


def fit_candidates(
    ratings: DataFrame, candidates: Sequence[AlsSettings]
) -> FittedModels:
    """Fit each candidate as `fit_factors` would, partitioning the ratings only once."""
    return _fit(ratings, candidates)


def _fit(
    ratings: DataFrame,
    candidates: Sequence[AlsSettings],
    start: FactorModel | None = None,
) -> FittedModels:
    spark = ratings.sparkSession
    movie_id = col("movie_id").cast("bigint").alias("id")
    movies = ratings.groupBy(movie_id).agg(count("*").alias("n_ratings"))
    if start is None:
        movies = movies.withColumn("factor", lit(None).cast("array<double>"))
    else:
        movies = movies.join(start.side("movie").select("id", "factor"), "id", "left")
    movies = checkpoint(movies)
    if not (n_movies := movies.count()):
        return FittedModels(candidates, create_small_df(spark, [], FACTORS_SCHEMA))

    init_exprs = [
        coalesce("factor", _random_factor(settings)) for settings in candidates
    ]
    max_packed_length = get_max_broadcast_bytes(spark) // (8 * n_movies)
    if all(
        packed_length(settings.dimensions) <= max_packed_length
        for settings in candidates
    ):
        init_cols = (expr.alias(f"start_{i}") for i, expr in enumerate(init_exprs))
        catalogue = movies.select("id", "n_ratings", *init_cols).toArrow().sort_by("id")
        return _fit_in_blocks(ratings, candidates, catalogue, max_packed_length)

    initial_factors = [movies.select("id", expr.alias("factor")) for expr in init_exprs]
    return FittedModels(
        candidates,
        reduce(_concat_factors, fit_by_joins(ratings, candidates, initial_factors)),
    )


def _random_factor(settings: AlsSettings) -> Column:
    indices = sequence(lit(1), lit(settings.dimensions))
    return transform(
        indices, lambda index: uniform(xxhash64("id", index), settings.seed)
    )


def _fit_in_blocks(
    ratings: DataFrame,
    candidates: Sequence[AlsSettings],
    movies: pa.Table,
    max_packed_length: int,
) -> FittedModels:
    """Fit on user blocks. `movies` has ids, rating counts and each candidate's initial factors."""
    ids, n_ratings, *initial_factors = movies.columns
    blocks = UserBlocks(ratings, MovieIndex(ids.to_numpy(), n_ratings.to_numpy()))
    factors = {
        s: to_matrix(initial, s.dimensions)
        for s, initial in zip(candidates, initial_factors)
    }
    for batch in _batch_candidates(candidates, max_packed_length):
        for iteration in range(max(settings.iterations for settings in batch)):
            active = [settings for settings in batch if iteration < settings.iterations]
            factors |= zip(
                active, blocks.next_movie_factors(active, [factors[s] for s in active])
            )

    fitted = [factors[settings] for settings in candidates]
    table = pa.table(
        {"id": ids, "n_ratings": n_ratings, "factor": to_vectors(np.hstack(fitted))}
    )
    user_factors = blocks.user_factors(candidates, fitted).select(
        lit("user").alias("kind"), "*"
    )
    movie_factors = ratings.sparkSession.createDataFrame(table).coalesce(1)
    all_factors = user_factors.union(movie_factors.select(lit("movie"), "*"))
    return FittedModels(
        candidates, all_factors, partial(blocks.errors, candidates, fitted)
    )


def _batch_candidates(
    candidates: Sequence[AlsSettings], max_packed_length: int
) -> Iterator[list[AlsSettings]]:
    """Yield candidate batches whose packed sums total at most `max_packed_length` values per movie."""
    batch = []
    for settings in candidates:
        if (
            sum(packed_length(s.dimensions) for s in [*batch, settings])
            > max_packed_length
        ):
            yield batch
            batch = []
        batch.append(settings)
    yield batch


def _concat_factors(first: DataFrame, second: DataFrame) -> DataFrame:
    joined_df = first.join(
        second.selectExpr("kind", "id", "factor AS more"), ["kind", "id"]
    )
    return joined_df.withColumn("factor", concat("factor", "more")).drop("more")
