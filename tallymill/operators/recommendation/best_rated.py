"""Baseline recommendations: the top-rated movies that a user has not rated.

All users share one global ranking, so a user's recommendations are their first unrated ranks.
Finding them does not require a cross join of users and movies.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    avg,
    bit_count,
    bit_or,
    broadcast,
    col,
    count,
    count_if,
    desc,
    getbit,
    least,
    lit,
    posexplode,
    sequence,
    size,
    zeroifnull,
)

from tallymill.operators.ranking import rank_all
from tallymill.operators.ratings import DEFAULT_TOP_K
from tallymill.operators.skew import lookup_join
from tallymill.sources.scratch import checkpoint

MIN_RATINGS = 10
# Number of top ranks that fit in a 64-bit bitmask.
_TOP_RANK_COUNT = 64


def recommend_top_rated_unseen(
    ratings: DataFrame, k: int = DEFAULT_TOP_K, min_ratings: int = MIN_RATINGS
) -> DataFrame:
    """Return each user's top `k` unrated movies as (user_id, rank, movie_id, avg_rating).

    Movies with at least `min_ratings` ratings are ranked by mean rating, then by id.
    """
    movie_stats = ratings.groupBy("movie_id").agg(
        avg("rating").alias("avg_rating"), count("*").alias("n")
    )
    eligible_df = movie_stats.filter(col("n") >= min_ratings).drop("n")
    ranked_df = rank_all(eligible_df, [desc("avg_rating"), "movie_id"])
    ranking = checkpoint(ranked_df.withColumnRenamed("rank", "place"))
    n_ranked = ranking.count()

    # Fast path: most users have k unrated movies in the top ranks, which shuffles one row per user.
    # The remaining users fall back to their full rating history.
    top_unrated = checkpoint(_find_unrated_top_ranks(ratings, ranking, k))
    is_complete = (size("places") == k) | lit(n_ranked <= _TOP_RANK_COUNT)
    unrated_ranks = top_unrated.filter(is_complete)
    fallback_users = top_unrated.filter(~is_complete).select("user_id")
    if n_fallback := fallback_users.count():
        histories = lookup_join(
            ratings, fallback_users, "user_id", "left_semi", lookup_rows=n_fallback
        )
        rated_pairs = histories.select("user_id", "movie_id").distinct()
        rated_ranks = lookup_join(
            rated_pairs, ranking, "movie_id", "left", lookup_rows=n_ranked
        )
        unrated_ranks = unrated_ranks.union(_find_unrated_ranks(rated_ranks, k))

    exploded_df = unrated_ranks.select(
        "user_id", posexplode("places").alias("index", "place")
    )
    return lookup_join(exploded_df, ranking, "place", lookup_rows=n_ranked).select(
        "user_id", (col("index") + 1).alias("rank"), "movie_id", "avg_rating"
    )


def _find_unrated_top_ranks(
    ratings: DataFrame, ranking: DataFrame, k: int
) -> DataFrame:
    """Return up to `k` of each user's first unrated ranks within the top 64, as `places`."""
    rank_bits = ranking.filter(col("place") <= _TOP_RANK_COUNT).selectExpr(
        "movie_id", "shiftleft(1L, int(place - 1)) AS bit"
    )
    bitmasks = (
        ratings.join(broadcast(rank_bits), "movie_id", "left")
        .groupBy("user_id")
        .agg(bit_or(zeroifnull("bit")).alias("rated"))
    )
    candidate_ranks = sequence(
        lit(1), least(bit_count("rated") + k, lit(_TOP_RANK_COUNT))
    )
    unrated_ranks = F.filter(
        candidate_ranks, lambda rank: getbit("rated", rank - 1) == 0
    )
    return bitmasks.select("user_id", F.slice(unrated_ranks, 1, k).alias("places"))


def _find_unrated_ranks(rated_ranks: DataFrame, k: int) -> DataFrame:
    """Return each user's first `k` unrated ranks (`places`), given their rated ranks (`place`).

    A user's i-th rated rank p is preceded by p - i unrated ranks. The j-th unrated rank is
    therefore j plus the number of rated ranks preceded by fewer than j unrated ones.
    """
    numbered_df = rank_all(
        rated_ranks, [asc_nulls_last("place"), "movie_id"], by=["user_id"]
    )
    n_unrated_before = col("place") - col("rank")
    unrated_ranks = array(
        *(count_if(n_unrated_before < j) + j for j in range(1, k + 1))
    )
    return numbered_df.groupBy("user_id").agg(unrated_ranks.alias("places"))
