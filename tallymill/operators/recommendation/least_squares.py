"""ALS updates via joins and aggregations: solve for user or movie factors with the others fixed.

The normal equations (see `equations`) are partially aggregated before the shuffle and can be
updated incrementally, so neither a skewed user nor a long history is ever collected in one place.
"""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    avg,
    coalesce,
    col,
    count,
    expr,
    lit,
    zeroifnull,
    zip_with,
)

from tallymill.functions.vectors import double_array_literal
from tallymill.operators.arrays import to_matrix, to_vectors
from tallymill.operators.ratings import ID_COLUMNS
from tallymill.operators.recommendation.equations import (
    solve_factors,
    packed_length,
    unpack,
)
from tallymill.operators.recommendation.model import (
    DEFAULT_ALS_SETTINGS,
    AlsSettings,
    FactorModel,
)
from tallymill.operators.skew import repartition_with_salt, salted_join, salts_per_key
from tallymill.sources.scratch import checkpoint, staged


def fold_in_users(
    model: FactorModel, ratings: DataFrame, settings: AlsSettings = DEFAULT_ALS_SETTINGS
) -> DataFrame:
    """Compute factors (id, n_ratings, factor) for new users from their ratings of known movies."""
    new_user_ratings = _repartition_by_user(
        model.attach(ratings, "user", "own", "left_anti")
    )
    sums = _aggregate_normal_equations(
        model.attach(new_user_ratings, "movie", "partner"), "user", model.dimensions
    )
    return _solve_normal_equations(sums, model.dimensions, settings).select(
        "id", "n_ratings", "factor"
    )


def fit_by_joins(
    ratings: DataFrame,
    candidates: Sequence[AlsSettings],
    initial_factors: Sequence[DataFrame],
) -> list[DataFrame]:
    """Fit each candidate's factors, starting from its initial movie factors (id, factor).

    The ratings are staged and scanned for skewed user and movie keys once for all candidates.
    """
    with staged(_repartition_by_user(ratings)) as staged_ratings:
        salts = {key: salts_per_key(staged_ratings, key) for key in ID_COLUMNS.values()}

        def solve(
            kind: str, fixed_factors: DataFrame, join_key: str, settings: AlsSettings
        ) -> DataFrame:
            lookup = fixed_factors.select(
                col("id").alias(join_key), col("factor").alias("partner")
            )
            joined_df = salted_join(
                staged_ratings, lookup, join_key, salts=salts[join_key]
            )
            sums = _aggregate_normal_equations(joined_df, kind, settings.dimensions)
            return checkpoint(
                _solve_normal_equations(sums, settings.dimensions, settings).drop(
                    "sums"
                )
            )

        fitted = []
        for settings, movie_factors in zip(candidates, initial_factors, strict=True):
            user_factors = solve("user", movie_factors, "movie_id", settings)
            for _ in range(settings.iterations):
                movie_factors = solve("movie", user_factors, "user_id", settings)
                user_factors = solve("user", movie_factors, "movie_id", settings)
            fitted.append(user_factors.union(movie_factors))
    return fitted


@contextmanager
def absorbed(
    ratings: DataFrame, model: FactorModel, earlier: DataFrame, settings: AlsSettings
) -> Iterator[DataFrame]:
    """Merge `ratings` into the `earlier` sums and yield updated factors and `sums` for their ids.

    Users are solved against the movie factors of `model`, then movies against the updated users.
    During the user update, the factors of new movies are imputed with the mean movie factor.
    """
    dimensions = model.dimensions
    previous_sums = earlier.selectExpr(
        "kind", "id", "n_ratings AS n_earlier", "sums AS earlier"
    )

    def solve(ratings_with_factors: DataFrame, kind: str) -> DataFrame:
        joined_df = _aggregate_normal_equations(
            ratings_with_factors, kind, dimensions
        ).join(previous_sums, ["kind", "id"], "left")
        merged_sums = zip_with("sums", "earlier", lambda new, old: new + old)
        sums = joined_df.select(
            "kind",
            "id",
            (col("n_ratings") + zeroifnull("n_earlier")).alias("n_ratings"),
            coalesce(merged_sums, "sums").alias("sums"),
        )
        return _solve_normal_equations(sums, dimensions, settings)

    mean_factor = model.side("movie").agg(
        *(avg(col("factor")[i]) for i in range(dimensions))
    )
    imputed_factor = coalesce("partner", double_array_literal(mean_factor.first()))
    with_movie_factors = model.attach(
        _repartition_by_user(ratings), "movie", "partner", "left"
    )
    with staged(
        solve(with_movie_factors.withColumn("partner", imputed_factor), "user")
    ) as user_factors:
        with_user_factors = FactorModel(user_factors, dimensions).attach(
            ratings, "user", "partner"
        )
        yield user_factors.unionByName(solve(with_user_factors, "movie"))


def _repartition_by_user(ratings: DataFrame) -> DataFrame:
    """Repartition ratings by user while the rows are still narrow, salting skewed users.

    Otherwise, nearly every rating would be shuffled as a full set of partial sums.
    """
    return repartition_with_salt(
        ratings.select("user_id", "movie_id", "rating"), "user_id"
    )


def _aggregate_normal_equations(
    ratings: DataFrame, kind: str, dimensions: int
) -> DataFrame:
    """Aggregate ratings with a `partner` factor into (kind, id, n_ratings, sums) per user or movie.

    `sums` holds the upper triangle of the sum of f f', followed by the sum of rating * f.
    """
    upper_indices = np.transpose(np.triu_indices(dimensions))
    products = [f"partner[{i}] * partner[{j}]" for i, j in upper_indices]
    products += [f"rating * partner[{i}]" for i in range(dimensions)]
    sums = expr(f"array({', '.join(f'sum({product})' for product in products)})")
    entity_id = col(ID_COLUMNS[kind]).cast("bigint")
    return ratings.groupBy(lit(kind).alias("kind"), entity_id.alias("id")).agg(
        count("*").alias("n_ratings"), sums.alias("sums")
    )


def _solve_normal_equations(
    sums: DataFrame, dimensions: int, settings: AlsSettings
) -> DataFrame:
    """Add the regularised least-squares `factor` to the output of `_aggregate_normal_equations`."""

    @arrow_udf("array<double>")
    def solve(n_ratings: pa.Array, packed_sums: pa.Array) -> pa.Array:
        equations = unpack(
            to_matrix(packed_sums, packed_length(dimensions)), dimensions
        )
        return to_vectors(solve_factors(equations, n_ratings.to_numpy(), settings))

    return sums.withColumn("factor", solve("n_ratings", "sums"))
