"""Summary statistics and baselines for star ratings (user_id, movie_id, rating)."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_if,
    desc,
    inline,
    lit,
    struct,
    try_divide,
    when,
)

from tallymill.functions.vectors import total
from tallymill.operators.ranking import top_k_per_group

RATING_VALUES = range(1, 6)
DEFAULT_TOP_K = 12
# Maps each entity kind to its id column.
ID_COLUMNS = {"movie": "movie_id", "user": "user_id"}


def filter_valid_ratings(ratings: DataFrame) -> DataFrame:
    """Keep rows with non-null user and movie ids and a rating between 1 and 5."""
    has_ids = col("user_id").isNotNull() & col("movie_id").isNotNull()
    return ratings.filter(
        has_ids & col("rating").between(RATING_VALUES[0], RATING_VALUES[-1])
    )


def deduplicate_ratings(ratings: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Keep the latest rating per (user, movie) by `order_by`, treating nulls as earliest."""
    latest = F.max(struct(*order_by, "rating")).alias("latest")
    latest_df = ratings.groupBy("user_id", "movie_id").agg(latest)
    return latest_df.select("user_id", "movie_id", "latest.*")


def explode_by_entity(ratings: DataFrame, **extra_ids: Column) -> DataFrame:
    """Explode each rating into (kind, id, rating) rows for its movie, user and any `extra_ids`."""
    ids = {kind: col(column) for kind, column in ID_COLUMNS.items()} | extra_ids
    entities = [struct(lit(kind).alias("kind"), ids[kind].alias("id")) for kind in ids]
    return ratings.select(inline(array(*entities)), "rating")


def rating_distributions(ratings: DataFrame) -> DataFrame:
    """Compute `n`, `avg_rating` and the counts `n_1` to `n_5` per movie and per user (kind, id)."""
    return _aggregate_ratings(explode_by_entity(ratings))


def top_by_avg_rating(ratings: DataFrame, k: int = DEFAULT_TOP_K) -> DataFrame:
    """Return the top `k` movies and top `k` users by mean rating, breaking ties by lower id."""
    top_df = top_k_per_group(
        rating_distributions(ratings), k, ["kind"], [desc("avg_rating"), "id"]
    )
    return top_df.select("kind", "rank", "id", "avg_rating", "n")


def leave_one_out_errors(ratings: DataFrame) -> DataFrame:
    """Compute the leave-one-out MAE of the overall, per-movie and per-user mean baselines.

    Equal ratings within a group have the same error, so each group's five rating counts are
    sufficient. This avoids joining the ratings back to their group means.
    """
    distributions = _aggregate_ratings(explode_by_entity(ratings, overall=lit(0)))
    n = col("n")
    rating_sum = total(col(f"n_{stars}") * stars for stars in RATING_VALUES)
    error_sum = total(
        col(f"n_{stars}") * F.abs(stars - try_divide(rating_sum - stars, n - 1))
        for stars in RATING_VALUES
    )

    results = []
    for kind in ("overall", *ID_COLUMNS):
        is_kind = col("kind") == kind
        n_scored = F.sum(when(is_kind & (n > 1), n))
        results.append(
            struct(
                lit(kind).alias("predictor"),
                coalesce(n_scored, lit(0)).alias("n_scored"),
                count_if(is_kind & (n == 1)).alias("n_dropped"),
                (F.sum(when(is_kind, error_sum)) / n_scored).alias("mae"),
            )
        )
    return distributions.agg(array(*results).alias("results")).select(inline("results"))


def _aggregate_ratings(ratings: DataFrame) -> DataFrame:
    return ratings.groupBy("kind", "id").agg(
        count("*").alias("n"),
        avg("rating").alias("avg_rating"),
        *(
            count_if(col("rating") == stars).alias(f"n_{stars}")
            for stars in RATING_VALUES
        ),
    )
