"""Approximate top-k movie recommendations using candidate lists.

A user's movie ranking depends only on the direction of their factor vector. Sampled users serve as
centroids (the `guide` column), and each centroid gets a candidate list of the movies that can score
highest near its direction. Each user is assigned to the nearest centroid by cosine similarity and
scored against its candidates only. The list length is calibrated against exact recommendations for
a validation sample. If the lists would be too long, the number of centroids is increased.
"""

import math
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    avg,
    ceil,
    coalesce,
    col,
    concat,
    count,
    greatest,
    lit,
    percentile,
    sqrt,
    transform,
    zeroifnull,
)

from tallymill.functions.sampling import hash_bucket
from tallymill.functions.vectors import dot, unit_vector
from tallymill.operators.ratings import DEFAULT_TOP_K
from tallymill.operators.recommendation.lists import (
    RECOMMENDATION_COLUMNS,
    recommend,
    get_vectors,
)
from tallymill.operators.recommendation.matching import (
    Vectors,
    find_top_k_matches,
    block_count,
    explode_range,
    match_by_keys,
)
from tallymill.operators.recommendation.model import FactorModel
from tallymill.operators.sampling import sample_exact_rows
from tallymill.operators.skew import lookup_join
from tallymill.sources.scratch import checkpoint

SAMPLE_USER_COUNT = 2000
# Multiplier applied to the centroid count or search depth when either is insufficient.
_GROWTH_FACTOR = 4
# Movies are ranked by their mean score over a centroid's users plus this many standard deviations.
_OPTIMISM_FACTOR = 2.5


class CandidateLists(NamedTuple):
    """Centroid unit vectors (`guides`) and `length` candidate rows (guide, movie_id) for each."""

    guides: Vectors
    movies: DataFrame
    length: int

    @property
    def scores_per_user(self) -> int:
        """The maximum number of dot products computed per user."""
        return self.guides.size + self.length


def approx_recommend(
    model: FactorModel,
    k: int = DEFAULT_TOP_K,
    target_recall: float = 0.95,
    seed: int = 0,
) -> DataFrame:
    """Approximate `recommend` with a recall of about `target_recall`. Returned scores are exact."""
    return recommend_from_candidates(
        model, build_candidate_lists(model, k, target_recall, seed), k
    )


def build_candidate_lists(
    model: FactorModel,
    k: int = DEFAULT_TOP_K,
    target_recall: float = 0.95,
    seed: int = 0,
) -> CandidateLists:
    """Build lists that reach `target_recall`, adding centroids while that reduces scoring cost."""
    users = get_vectors(model, "user")
    unit_vectors = users.rows.withColumn(
        "factor", unit_vector(col("factor"), model.dimensions)
    )
    sample_df = sample_exact_rows(unit_vectors, "id", SAMPLE_USER_COUNT, seed + 1)
    validation_users = Vectors(
        checkpoint(sample_df), min(users.size, SAMPLE_USER_COUNT)
    )
    exact_top_k = checkpoint(
        recommend(model, k, validation_users).selectExpr("user_id AS id", "movie_id")
    )

    def build_lists(n_centroids: int) -> CandidateLists:
        centroids = Vectors(
            checkpoint(sample_exact_rows(unit_vectors, "id", n_centroids, seed)),
            n_centroids,
        )
        ground_truth = checkpoint(
            exact_top_k.join(
                _assign_nearest_centroid(validation_users, centroids), "id"
            )
        )
        return _build_lists_for_recall(model, centroids, ground_truth, k, target_recall)

    best = build_lists(math.isqrt(min(users.size, model.sizes["movie"])) + 1)
    while (
        best.guides.size < users.size
        and _GROWTH_FACTOR * best.guides.size < best.length
    ):
        trial = build_lists(min(_GROWTH_FACTOR * best.guides.size, users.size))
        if trial.scores_per_user >= best.scores_per_user:
            break
        best = trial
    return best


def recommend_from_candidates(
    model: FactorModel, candidates: CandidateLists, k: int = DEFAULT_TOP_K
) -> DataFrame:
    """Return each user's top `k` movies from the candidate list of their nearest centroid."""
    users = get_vectors(model, "user")
    n_centroids = candidates.guides.size
    assignments = checkpoint(
        users.rows.join(_assign_nearest_centroid(users, candidates.guides), "id")
    )
    # Split each centroid's users into a number of blocks proportional to its share of all users.
    share = count("*") / max(users.size, 1)
    block_counts = assignments.groupBy("guide").agg(
        ceil(share * block_count(users)).alias("n_blocks")
    )
    queries = lookup_join(
        assignments, block_counts, "guide", lookup_rows=n_centroids
    ).select(
        "guide",
        hash_bucket("id", col("n_blocks")).alias("block"),
        col("id").alias("seeker"),
        col("factor").alias("seeker_factor"),
    )
    candidate_factors = model.attach(candidates.movies, "movie", "item_factor")
    items = lookup_join(
        candidate_factors, block_counts, "guide", lookup_rows=n_centroids
    ).select(
        "guide",
        explode_range(col("n_blocks")).alias("block"),
        col("movie_id").alias("item"),
        "item_factor",
    )
    return match_by_keys(["guide", "block"], queries, items, k).toDF(
        *RECOMMENDATION_COLUMNS
    )


def _assign_nearest_centroid(users: Vectors, centroids: Vectors) -> DataFrame:
    return find_top_k_matches(users, centroids, 1).selectExpr(
        "seeker AS id", "item AS guide", "score"
    )


def _build_lists_for_recall(
    model: FactorModel,
    centroids: Vectors,
    ground_truth: DataFrame,
    k: int,
    target_recall: float,
) -> CandidateLists:
    """Build the shortest lists that reach `target_recall` on `ground_truth` (guide, movie_id).

    The mean `score` is the average cosine similarity between users and their centroid. This angular
    deviation spreads a movie's scores in proportion to its norm, so the norm is included in the
    ranking as an extra dimension.
    """
    cosine = ground_truth.agg(zeroifnull(avg("score"))).first()[0]
    norm_weight = _OPTIMISM_FACTOR * math.sqrt(max(1 - cosine**2, 0) / model.dimensions)
    factor = col("factor")
    queries = _augment_vectors(
        centroids, transform(factor, lambda x: x * cosine), lit(norm_weight)
    )
    norm = sqrt(dot(factor, factor, model.dimensions))
    movies = _augment_vectors(get_vectors(model, "movie"), factor, norm)

    depth = _GROWTH_FACTOR * k
    while True:
        depth *= _GROWTH_FACTOR
        matches = find_top_k_matches(queries, movies, depth)
        rankings = checkpoint(
            matches.selectExpr("seeker AS guide", "item AS movie_id", "rank")
        )
        truth_ranks = ground_truth.join(rankings, ["guide", "movie_id"], "left")
        cutoff_rank = ceil(percentile(coalesce("rank", lit(depth + 1)), target_recall))
        if (
            list_length := truth_ranks.agg(greatest(cutoff_rank, lit(k))).first()[0]
        ) <= depth:
            candidates = rankings.filter(col("rank") <= list_length).select(
                "guide", "movie_id"
            )
            return CandidateLists(centroids, candidates, list_length)


def _augment_vectors(
    vectors: Vectors, factor: Column, extra_component: Column
) -> Vectors:
    augmented_df = vectors.rows.withColumn(
        "factor", concat(factor, array(extra_component))
    )
    return Vectors(augmented_df, vectors.size)
