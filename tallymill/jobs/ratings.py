"""Jobs that process batches of movie ratings."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, lit, struct, when

from tallymill.jobs.parsing import read_rating_files
from tallymill.operators.concurrency import run_concurrently
from tallymill.operators.ratings import (
    DEFAULT_TOP_K,
    explode_by_entity,
    deduplicate_ratings,
    top_by_avg_rating,
    filter_valid_ratings,
)
from tallymill.operators.recommendation import tuning
from tallymill.operators.recommendation.als import fit_factors, fit_candidates
from tallymill.operators.recommendation.lists import get_user_vectors, recommend
from tallymill.operators.recommendation.model import DEFAULT_ALS_SETTINGS, AlsSettings
from tallymill.sources.line_formats import RATING_FORMAT
from tallymill.sources.merge_table import MergeStrategy, MergeTable
from tallymill.sources.quarantine import parse_lines


def list_top_movies_and_users(
    spark: SparkSession,
    input_path: str,
    quarantine_path: str | None = None,
    k: int = DEFAULT_TOP_K,
    exports: bool = False,
) -> DataFrame:
    """Read rating CSV files and return the top `k` movies and users by average rating."""
    return top_by_avg_rating(
        read_rating_files(spark, input_path, quarantine_path, exports), k
    )


def fit_rating_factors(
    spark: SparkSession,
    input_path: str,
    quarantine_path: str | None = None,
    model_path: str | None = None,
    settings: AlsSettings = DEFAULT_ALS_SETTINGS,
) -> DataFrame:
    """Fit ALS on standard rating CSVs and return each user's and movie's mean rating and factor."""
    ratings = read_rating_files(spark, input_path, quarantine_path, exports=True)
    avg_ratings = (
        explode_by_entity(ratings)
        .groupBy("kind", "id")
        .agg(avg("rating").alias("avg_rating"))
    )
    factors = fit_factors(ratings, settings, model_path).factors.join(
        avg_ratings, ["kind", "id"]
    )
    return factors.select("kind", "id", "n_ratings", "avg_rating", "factor")


def recommend_movies(
    spark: SparkSession,
    input_path: str,
    user_ids: Sequence[int],
    quarantine_path: str | None = None,
    model_path: str | None = None,
    train_percents: Sequence[int] = tuning.TRAIN_PERCENTS,
    param_grid: Sequence[AlsSettings] = tuning.GRID,
    k: int = DEFAULT_TOP_K,
    exports: bool = False,
) -> DataFrame:
    """Tune and evaluate ALS on each train/test split and recommend movies for `user_ids`.

    Ratings are read from CSV files. Each output row is one recommendation, with the best
    hyperparameters for its split (dimensions, iterations, penalty), the best model's `test_mae`
    and the `untuned_mae` of the default settings. Test rows are held out from fitting and tuning.
    If `model_path` is given, the best model for each split is saved under it.
    """
    ratings = read_rating_files(
        spark, input_path, quarantine_path, exports, id_column="rating_id"
    )

    def run_split(train_percent: int) -> DataFrame:
        train, test = tuning.split_ratings(ratings, train_percent)
        best_settings = tuning.select_best_candidate(
            tuning.grid_search(train, param_grid)
        )
        candidates = fit_candidates(train, [best_settings, DEFAULT_ALS_SETTINGS])
        model = candidates.model(best_settings)
        test_errors = candidates.errors(test)
        if model_path is not None:
            model = model.save(f"{model_path}/train_{train_percent}", replace=True)
        return recommend(model, k, get_user_vectors(model, user_ids)).select(
            lit(train_percent).alias("train_percent"),
            "*",
            lit(best_settings.dimensions).alias("dimensions"),
            lit(best_settings.iterations).alias("iterations"),
            lit(float(best_settings.penalty)).alias("penalty"),
            lit(test_errors[best_settings]).cast("double").alias("test_mae"),
            lit(test_errors[DEFAULT_ALS_SETTINGS]).cast("double").alias("untuned_mae"),
        )

    return reduce(DataFrame.union, run_concurrently(spark, run_split, train_percents))


def get_current_ratings_table(spark: SparkSession, table_path: str) -> MergeTable:
    """Return the table that stores the current rating for each (user, movie) pair.

    `previous_rating` is the rating from the initial load. `arrived_at` and `line_id` identify the
    input line that set the current rating, and are null if no batch has updated it.
    """
    schema = (
        "user_id bigint, movie_id bigint, rating int, previous_rating int, "
        "arrived_at timestamp, line_id bigint"
    )
    merge_strategy = MergeStrategy(("user_id", "movie_id"), _get_latest_ratings)
    return MergeTable(spark, table_path, schema, merge_strategy)


def init_current_ratings(ratings: DataFrame, table_path: str) -> None:
    """Initialize the current ratings table with the latest historical rating per (user, movie)."""
    latest_ratings = deduplicate_ratings(
        filter_valid_ratings(ratings), ["rated_at", "rating_id"]
    )
    initial_ratings = latest_ratings.selectExpr(
        "user_id",
        "movie_id",
        "rating",
        "rating AS previous_rating",
        "timestamp(NULL) AS arrived_at",
        "bigint(NULL) AS line_id",
    )
    get_current_ratings_table(ratings.sparkSession, table_path).merge(
        initial_ratings, "history"
    )


def upsert_rating_batch(
    lines: DataFrame, table_path: str, batch_id: str, quarantine_path: str | None = None
) -> None:
    """Parse a batch of raw rating lines and upsert it into the current ratings table.

    The line with the latest arrival time takes precedence, regardless of merge order. The upsert
    is idempotent, even if the same lines are replayed under a different `batch_id`.
    """
    parsed = parse_lines(lines, RATING_FORMAT, quarantine_path)
    updates = _get_latest_ratings(
        parsed.withColumn("previous_rating", lit(None).cast("int"))
    )
    get_current_ratings_table(lines.sparkSession, table_path).merge(
        updates, f"delivery-{batch_id}"
    )


def get_rating_changes(spark: SparkSession, table_path: str) -> DataFrame:
    """Return current ratings marked 'inserted', 'updated' or 'unchanged' since the initial load."""
    change_type = (
        when(col("previous_rating").isNull(), "inserted")
        .when(col("previous_rating") != col("rating"), "updated")
        .otherwise("unchanged")
    )
    ratings = get_current_ratings_table(spark, table_path).read()
    return ratings.select(
        "user_id", "movie_id", "rating", "previous_rating", change_type.alias("change")
    )


def _get_latest_ratings(rows: DataFrame) -> DataFrame:
    latest = F.max(struct("arrived_at", "line_id", "rating")).alias("latest")
    aggregated = rows.groupBy("user_id", "movie_id").agg(
        F.max("previous_rating").alias("previous_rating"), latest
    )
    return aggregated.select("user_id", "movie_id", "previous_rating", "latest.*")
