"""Queries on movie ratings that do not require a trained model."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc

from tallymill.functions.sampling import assign_split
from tallymill.jobs import ratings as jobs
from tallymill.operators import ratings
from tallymill.operators.metrics import mean_absolute_error
from tallymill.operators.ranking import top_k
from tallymill.operators.recommendation.best_rated import recommend_top_rated_unseen
from tallymill.operators.recommendation.tuning import SPLIT_SEED, TRAIN_PERCENTS
from tallymill.operators.skew import lookup_join
from tallymill.operators.summaries import mean_by_key
from tallymill.plans.inputs import (
    PARSED_RATINGS_SQL,
    VALID_RATINGS_SQL,
    stage_feed_files,
    load_ratings,
)
from tallymill.sources.deliveries import split_by_time
from tallymill.sources.scratch import checkpoint, run_folder
from tallymill.sources.tables import load_table


def _top_rated(spark: SparkSession, sf_dir: str, key: str) -> DataFrame:
    mean_ratings = mean_by_key(load_ratings(spark, sf_dir).select(key, "rating"), key)
    return top_k(mean_ratings, ratings.DEFAULT_TOP_K, [desc("avg_rating"), key])


def _top_rated_sql(key: str) -> str:
    return f"""
    SELECT {key}, sum(rating) / count(*) AS avg_rating,
           row_number() OVER (ORDER BY avg_rating DESC, {key})::INT AS rank
    FROM ({VALID_RATINGS_SQL}) GROUP BY {key} QUALIFY rank <= 12
    """


def _explode_by_entity_sql(source: str) -> str:
    return f"""
    SELECT unnest(['movie', 'user']) AS kind, unnest([movie_id, user_id]) AS id, rating
    FROM ({source})
    """


def top_items_by_mean(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the top 12 movies by mean rating in the ratings table."""
    return _top_rated(spark, sf_dir, "movie_id")


TOP_MOVIES_SQL = _top_rated_sql("movie_id")


def top_users_by_mean(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the top 12 users by mean rating in the ratings table."""
    return _top_rated(spark, sf_dir, "user_id")


TOP_USERS_SQL = _top_rated_sql("user_id")


def rating_leaders_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the top 12 movies and top 12 users by mean rating from the rating CSV files."""
    input_path = stage_feed_files(spark, sf_dir, "rating_lines")
    return jobs.list_top_movies_and_users(
        spark, input_path, run_folder(spark, "rating_quarantine")
    )


TOP_BY_AVG_RATING_SQL = f"""
SELECT kind, row_number() OVER (PARTITION BY kind ORDER BY avg_rating DESC, id)::INT AS rank,
       id, avg_rating, n
FROM (SELECT kind, id, sum(rating) / count(*) AS avg_rating, count(*) AS n
      FROM ({_explode_by_entity_sql(PARSED_RATINGS_SQL)}) GROUP BY kind, id)
QUALIFY rank <= 12
"""


def mean_ratings_by_key(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the mean rating and rating distribution for each movie and each user."""
    return ratings.rating_distributions(load_ratings(spark, sf_dir))


RATING_DISTRIBUTIONS_SQL = f"""
SELECT kind, id, count(*) AS n, avg(rating) AS avg_rating,
       {", ".join(f"count(*) FILTER (rating = {rating}) AS n_{rating}" for rating in ratings.RATING_VALUES)}
FROM ({_explode_by_entity_sql(VALID_RATINGS_SQL)}) GROUP BY kind, id
"""


def ratings_delivery_upsert(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Upsert the feed in two batches and return the current rating per (user, movie) pair."""
    run_dir = run_folder(spark, "current_ratings")
    table_path = f"{run_dir}/table"
    jobs.init_current_ratings(load_table(spark, sf_dir, "ratings"), table_path)
    lines = load_table(spark, sf_dir, "rating_lines")
    for batch_id, batch_df in split_by_time(lines, "arrived_at", 2).items():
        jobs.upsert_rating_batch(
            batch_df, table_path, batch_id, f"{run_dir}/quarantine/{batch_id}"
        )
    return jobs.get_rating_changes(spark, table_path)


LATEST_RATINGS_SQL = f"""
SELECT DISTINCT ON (user_id, movie_id) user_id, movie_id, rating
FROM ({VALID_RATINGS_SQL}) ORDER BY rated_at DESC NULLS LAST, rating_id DESC
"""

RATING_CHANGES_SQL = f"""
WITH kept AS ({LATEST_RATINGS_SQL}), delivered AS (
    SELECT DISTINCT ON (user_id, movie_id) user_id, movie_id, rating
    FROM ({PARSED_RATINGS_SQL}) ORDER BY arrived_at DESC, line_id DESC
)
SELECT user_id, movie_id, coalesce(delivered.rating, kept.rating) AS rating,
       kept.rating AS previous_rating,
       CASE WHEN kept.rating IS NULL THEN 'inserted'
            WHEN kept.rating <> delivered.rating THEN 'updated' ELSE 'unchanged' END AS change
FROM kept FULL JOIN delivered USING (user_id, movie_id)
"""


def ratings_train_test_split(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign each valid rating to train or test for the 70/30 and 90/10 splits."""
    split_cols = (
        assign_split("rating_id", train_percent / 100, SPLIT_SEED).alias(
            f"split_{train_percent}"
        )
        for train_percent in TRAIN_PERCENTS
    )
    return load_ratings(spark, sf_dir).select("rating_id", *split_cols)


def regression_mae(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the mean absolute error using each movie's mean rating as the prediction."""
    ratings_df = load_ratings(spark, sf_dir).select("movie_id", "rating")
    predictions = lookup_join(
        ratings_df, checkpoint(mean_by_key(ratings_df, "movie_id")), "movie_id"
    )
    return mean_absolute_error(predictions, "rating", "avg_rating")


MOVIE_MEAN_ERROR_SQL = f"""
SELECT avg(abs(rating - mean)) AS mae, count(*) AS n
FROM (SELECT rating, avg(rating) OVER (PARTITION BY movie_id) AS mean FROM ({VALID_RATINGS_SQL}))
"""


def rating_baseline_mae(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the leave-one-out MAE of three baselines that a recommender should outperform."""
    return ratings.leave_one_out_errors(load_ratings(spark, sf_dir))


BASELINE_ERRORS_SQL = " UNION ALL ".join(
    f"""
    SELECT '{predictor}' AS predictor, count(guess) AS n_scored,
           count(*) - count(guess) AS n_dropped, avg(abs(rating - guess)) AS mae
    FROM (SELECT rating, (sum(rating) OVER w - rating) / nullif(count(*) OVER w - 1, 0) AS guess
          FROM ({VALID_RATINGS_SQL}) WINDOW w AS ({window}))
    """
    for predictor, window in [
        ("overall", ""),
        ("movie", "PARTITION BY movie_id"),
        ("user", "PARTITION BY user_id"),
    ]
)


def recommend_best_rated_unseen(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Recommend the 12 top-rated unseen movies per user, subject to a minimum rating count."""
    return recommend_top_rated_unseen(load_ratings(spark, sf_dir))


TOP_RATED_UNSEEN_SQL = f"""
WITH usable AS ({VALID_RATINGS_SQL}), chart AS (
    SELECT movie_id, sum(rating) / count(*) AS avg_rating
    FROM usable GROUP BY movie_id HAVING count(*) >= 10
)
SELECT user_id,
       row_number() OVER (PARTITION BY user_id ORDER BY avg_rating DESC, movie_id)::INT AS rank,
       movie_id, avg_rating
FROM (FROM (SELECT DISTINCT user_id FROM usable), chart) ANTI JOIN usable USING (user_id, movie_id)
QUALIFY rank <= 12
"""
