"""Queries that fit matrix factorization models on movie ratings and generate recommendations."""

from datetime import datetime, timezone
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tallymill.functions.vectors import double_array_literal
from tallymill.jobs.ratings import recommend_movies
from tallymill.operators.clustering import vectors
from tallymill.operators.concurrency import run_concurrently
from tallymill.operators.recommendation import als, lists, tuning
from tallymill.operators.recommendation.approximate import approx_recommend
from tallymill.operators.recommendation.least_squares import fold_in_users
from tallymill.operators.recommendation.model import (
    NONNEGATIVE_ALS_SETTINGS,
    DEFAULT_ALS_SETTINGS,
    AlsSettings,
    FactorModel,
)
from tallymill.operators.sampling import union_splits
from tallymill.plans.inputs import stage_feed_files, load_ratings
from tallymill.sources.line_formats import RATING_FORMAT
from tallymill.sources.scratch import run_folder
from tallymill.sources.tables import load_table

TARGET_USER_IDS = (10, 12)
BACKTEST_CUTOFF = datetime(2025, 1, 1, tzinfo=timezone.utc)
NUM_SEGMENTS = 8


def _fit(spark: SparkSession, sf_dir: str, settings: AlsSettings) -> FactorModel:
    return als.fit_factors(
        load_ratings(spark, sf_dir), settings, run_folder(spark, "factors")
    )


def als_fit_factors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fit ALS and return the user and movie latent factors from the saved model."""
    return _fit(spark, sf_dir, DEFAULT_ALS_SETTINGS).factors


def als_fit_nonnegative(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fit ALS with a non-negativity constraint and return the latent factors."""
    return _fit(spark, sf_dir, NONNEGATIVE_ALS_SETTINGS).factors


def als_predict_heldout(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return all ratings with their 70/30 split assignment and predictions for the test set."""
    train, test = tuning.split_ratings(load_ratings(spark, sf_dir), 70)
    combined_df = union_splits(train, als.fit_factors(train).predict(test))
    return combined_df.select(
        "rating_id", "user_id", "movie_id", "rating", "split", "prediction"
    )


def als_predict(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the test set predictions, excluding cold-start users and movies."""
    return als_predict_heldout(spark, sf_dir).dropna(subset="prediction").drop("split")


def als_compare_splits(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compare the test error and dropped cold-start rows for the 70/30 and 90/10 splits."""
    evaluate = partial(tuning.evaluate_split, load_ratings(spark, sf_dir))
    return reduce(
        DataFrame.union, run_concurrently(spark, evaluate, tuning.TRAIN_PERCENTS)
    )


def als_grid_search(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return validation errors for 12 settings on the 90/10 split and the best model's test error."""
    results = tuning.tune_on_split(
        load_ratings(spark, sf_dir), 90, run_folder(spark, "factors")
    )
    return results.drop("iterations").withColumn(
        "penalty", col("penalty").cast("decimal(3,2)")
    )


def als_best_model(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the best grid search hyperparameters and their errors for each of the two splits."""

    def find_best_settings(train_percent: int) -> DataFrame:
        model_path = run_folder(spark, "factors")
        best_df = tuning.tune_on_split(
            load_ratings(spark, sf_dir), train_percent, model_path
        ).filter("is_best")
        return best_df.select(lit(train_percent).alias("train_percent"), "*").drop(
            "is_best"
        )

    return reduce(
        DataFrame.union,
        run_concurrently(spark, find_best_settings, tuning.TRAIN_PERCENTS),
    )


def movie_recommender_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Tune and evaluate a model per split of the rating CSV files, then recommend for two users."""
    input_path = stage_feed_files(spark, sf_dir, "rating_lines")
    run_dir = run_folder(spark, "recommender")
    recs = recommend_movies(
        spark, input_path, TARGET_USER_IDS, f"{run_dir}/quarantine", f"{run_dir}/model"
    )
    return recs.drop("iterations")


def als_fold_in_new_users(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fold in the feed's new users and return their factors with the unchanged movie factors."""
    model = _fit(spark, sf_dir, DEFAULT_ALS_SETTINGS)
    new_user_factors = fold_in_users(
        model, RATING_FORMAT.records(load_table(spark, sf_dir, "rating_lines"))
    )
    movie_factors = model.factors.filter(col("kind") == "movie")
    return movie_factors.unionByName(
        new_user_factors.withColumn("kind", lit("new_user"))
    )


def recommend_all_users(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Recommend the top 12 movies per user, including movies they have already rated."""
    return lists.recommend(_fit(spark, sf_dir, NONNEGATIVE_ALS_SETTINGS))


def recommend_for_users(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Recommend the top 12 movies for the two target users without scoring other users."""
    model = _fit(spark, sf_dir, NONNEGATIVE_ALS_SETTINGS)
    return lists.recommend(model, users=lists.get_user_vectors(model, TARGET_USER_IDS))


def recommend_unseen_movies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Recommend the top 12 movies per user, excluding movies they have already rated."""
    return lists.recommend(
        _fit(spark, sf_dir, NONNEGATIVE_ALS_SETTINGS), seen=load_ratings(spark, sf_dir)
    )


def approx_recommend_all_users(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Approximate the top 12 movies per user by scoring candidates instead of the full catalogue."""
    return approx_recommend(_fit(spark, sf_dir, NONNEGATIVE_ALS_SETTINGS))


def similar_movies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each movie's 12 nearest neighbours in latent space, along with its own factor vector."""
    model = _fit(spark, sf_dir, DEFAULT_ALS_SETTINGS)
    return model.attach(lists.similar_movies(model), "movie", "factor")


def recommender_ranking_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute precision@12 and recall@12 on users' 2025 favourites, training on earlier ratings."""
    metrics = lists.backtest(load_ratings(spark, sf_dir), BACKTEST_CUTOFF)
    return metrics.withColumnsRenamed(
        {"precision": "precision_at_12", "recall": "recall_at_12"}
    )


def user_taste_segments(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign each user to one of eight segments by running k-means on the user factors."""
    model = _fit(spark, sf_dir, DEFAULT_ALS_SETTINGS)
    user_vectors = model.side("user").withColumnRenamed("factor", "vector")
    centroids = vectors.fit_mllib_kmeans(user_vectors, NUM_SEGMENTS, model.dimensions)
    segment = col("cluster_id").cast("int")
    return vectors.assign(user_vectors, centroids).select(
        col("id").alias("user_id"),
        "n_ratings",
        col("vector").alias("factor"),
        segment.alias("segment"),
        double_array_literal(centroids.centres)[segment].alias("centre"),
    )
