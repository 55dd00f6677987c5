"""Top-k recommendations from a factor model, and a time-based backtest of them."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    bool_or,
    col,
    collect_list,
    count,
    lit,
    sort_array,
    struct,
)

from tallymill.functions.vectors import unit_vector
from tallymill.operators.ratings import DEFAULT_TOP_K
from tallymill.operators.recommendation.als import fit_factors
from tallymill.operators.recommendation.matching import Vectors, find_top_k_matches
from tallymill.operators.recommendation.model import (
    DEFAULT_ALS_SETTINGS,
    AlsSettings,
    FactorModel,
)
from tallymill.sources.scratch import stage

RECOMMENDATION_COLUMNS = ("user_id", "rank", "movie_id", "score")
# A movie counts as relevant to a user who rated it at least this many stars.
MIN_RELEVANT_RATING = 4


def get_vectors(model: FactorModel, kind: str) -> Vectors:
    """Return all of the model's user vectors or movie vectors, depending on `kind`."""
    return Vectors(model.side(kind), model.sizes[kind])


def get_user_vectors(model: FactorModel, user_ids: Sequence[int]) -> Vectors:
    """Return vectors for a few users, to avoid scoring all of them. Unknown IDs are ignored."""
    return Vectors(model.side("user").filter(col("id").isin(*user_ids)), len(user_ids))


def recommend(
    model: FactorModel,
    k: int = DEFAULT_TOP_K,
    users: Vectors | None = None,
    seen: DataFrame | None = None,
) -> DataFrame:
    """Return the top `k` movies (user_id, rank, movie_id, score) for `users` (default: all).

    The (user_id, movie_id) pairs in `seen` are excluded before ranking, so each user still gets
    `k` recommendations if enough unseen movies remain.
    """
    excluded = (
        None
        if seen is None
        else seen.selectExpr("user_id AS seeker", "movie_id AS item")
    )
    queries = get_vectors(model, "user") if users is None else users
    return find_top_k_matches(queries, get_vectors(model, "movie"), k, excluded).toDF(
        *RECOMMENDATION_COLUMNS
    )


def similar_movies(model: FactorModel, k: int = DEFAULT_TOP_K) -> DataFrame:
    """Return each movie's `k` nearest neighbours by cosine similarity, excluding itself.

    The output columns are (movie_id, rank, similar_movie_id, similarity).
    """
    unit_factor = unit_vector(col("factor"), model.dimensions)
    movies = Vectors(
        model.side("movie").withColumn("factor", unit_factor), model.sizes["movie"]
    )
    self_pairs = model.side("movie").selectExpr("id AS seeker", "id AS item")
    neighbours = find_top_k_matches(movies, movies, k, self_pairs, by_direction=True)
    return neighbours.toDF("movie_id", "rank", "similar_movie_id", "similarity")


def backtest(
    ratings: DataFrame,
    cutoff: datetime,
    k: int = DEFAULT_TOP_K,
    settings: AlsSettings = DEFAULT_ALS_SETTINGS,
) -> DataFrame:
    """Train on ratings before `cutoff` and compute precision@k and recall@k on the later ones.

    Returns one row (user_id, n_relevant, recommended, n_hits, precision, recall) per user in the
    model who later gave a relevant rating to a movie in the model that they had not rated before.
    """
    dated_ratings = ratings.dropna(subset="rated_at")
    is_train = col("rated_at") < lit(cutoff)
    train = dated_ratings.filter(is_train)
    model = fit_factors(train, settings)

    unseen_relevant = (
        dated_ratings.filter(is_train | (col("rating") >= MIN_RELEVANT_RATING))
        .groupBy("user_id", "movie_id")
        .agg(bool_or(is_train).alias("seen"))
        .filter(~col("seen"))
        .drop("seen")
    )
    relevant = stage(model.attach(unseen_relevant, "movie", "factor", "left_semi"))
    relevant_counts = relevant.groupBy("user_id").agg(count("*").alias("n_relevant"))
    test_users = model.side("user").join(
        relevant_counts.select(col("user_id").alias("id")), "id"
    )

    recommendations = recommend(
        model, k, Vectors(test_users, model.sizes["user"]), seen=train
    )
    labelled = recommendations.join(
        relevant.withColumn("hit", lit(1)), ["user_id", "movie_id"], "left"
    )
    ranked_movie_ids = sort_array(collect_list(struct("rank", "movie_id")))["movie_id"]
    hits = labelled.groupBy("user_id").agg(
        ranked_movie_ids.alias("recommended"), count("hit").cast("int").alias("n_hits")
    )
    return relevant_counts.join(hits, "user_id").withColumns(
        {"precision": col("n_hits") / k, "recall": col("n_hits") / col("n_relevant")}
    )
