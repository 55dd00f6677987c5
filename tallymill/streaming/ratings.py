"""Incrementally update mean ratings and recommendations from a ratings stream."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, struct, zeroifnull

from tallymill.operators.ratings import (
    explode_by_entity,
    deduplicate_ratings,
    filter_valid_ratings,
)
from tallymill.operators.recommendation.als import fit_factors
from tallymill.operators.recommendation.least_squares import absorbed
from tallymill.operators.recommendation.lists import recommend
from tallymill.operators.recommendation.matching import Vectors
from tallymill.operators.recommendation.model import (
    FACTORS_SCHEMA,
    DEFAULT_ALS_SETTINGS,
    AlsSettings,
    FactorModel,
)
from tallymill.sources.merge_table import (
    MergeStrategy,
    MergeTable,
    upsert_strategy,
    sum_strategy,
)
from tallymill.sources.scratch import staged
from tallymill.streaming.runner import (
    foreach_batch,
    save_batch,
    read_saved_batches,
    run,
)

# Number of ALS iterations for a full refit that warm-starts from the saved factors.
SWEEP_ITERATIONS = 5

_RECENCY_COLUMNS = ("rated_at", "rating_id")


def movie_means(spark: SparkSession, folder: str) -> DataFrame:
    """Return the mean ratings (movie_id, n_users, avg_rating) maintained by `keep_movie_means`."""
    totals_df = _movie_total_table(spark, folder).read()
    return totals_df.selectExpr("movie_id", "n_users", "stars / n_users AS avg_rating")


def latest_rating_table(spark: SparkSession, folder: str) -> MergeTable:
    """Return the table of latest ratings per (user, movie) maintained by `keep_movie_means`."""
    schema = "user_id bigint, movie_id bigint, rated_at timestamp, rating_id bigint, rating int"
    strategy = MergeStrategy(
        ("user_id", "movie_id"), lambda df: deduplicate_ratings(df, _RECENCY_COLUMNS)
    )
    return MergeTable(spark, f"{folder}/standing_ratings", schema, strategy)


def keep_movie_means(
    ratings: DataFrame, folder: str, interval: str | None = None
) -> DataFrame:
    """Maintain each movie's mean rating, counting only the latest rating from each user.

    The latest ratings grow by one row for every (user, movie) pair ever rated, so they are stored
    in a table rather than in streaming state. Each micro-batch looks up its keys in that table and
    adds the resulting deltas to the per-movie totals.
    """
    spark = ratings.sparkSession
    totals_table = _movie_total_table(spark, folder)
    latest_table = latest_rating_table(spark, folder)

    def process_batch(batch_df: DataFrame, batch_id: str) -> None:
        with staged(deduplicate_ratings(batch_df, _RECENCY_COLUMNS)) as updates_df:
            existing_df = latest_table.read(updates_df.select("user_id", "movie_id"))
            # Merge the totals first: their deltas depend on the ratings stored before this batch.
            totals_table.merge(_compute_movie_deltas(updates_df, existing_df), batch_id)
            latest_table.merge(updates_df, batch_id)

    run(
        {"movie_means": foreach_batch(filter_valid_ratings(ratings), process_batch)},
        folder,
        interval,
    )
    return movie_means(spark, folder)


def factor_table(spark: SparkSession, folder: str) -> MergeTable:
    """Return the table of factors and their `sums` maintained by `keep_recommendations`."""
    schema = f"{FACTORS_SCHEMA}, sums array<double>"
    return MergeTable(spark, f"{folder}/factors", schema, upsert_strategy("kind", "id"))


def recommendation_table(spark: SparkSession, folder: str) -> MergeTable:
    """Return the output table of `keep_recommendations`."""
    schema = "user_id bigint, rank int, movie_id bigint, score double"
    return MergeTable(
        spark, f"{folder}/recommendations", schema, upsert_strategy("user_id", "rank")
    )


def keep_recommendations(
    ratings: DataFrame,
    folder: str,
    interval: str | None = None,
    settings: AlsSettings = DEFAULT_ALS_SETTINGS,
) -> DataFrame:
    """Maintain an ALS model and each user's top movies without refitting on every micro-batch.

    Each user and movie factor is stored with the sufficient statistics (`sums`) it is solved from.
    A micro-batch adds its ratings to the sums of the affected IDs, re-solves only those factors,
    and refreshes the recommendations of its users.

    The sums go stale because they were computed from earlier factors. Whenever the rating count
    reaches the next power of two, a full refit warm-starts from the saved factors and recomputes
    all sums and recommendations. The total cost of all refits is at most twice that of the last
    one, regardless of the number of batches.
    """
    spark = ratings.sparkSession
    model_table = factor_table(spark, folder)
    recs_table = recommendation_table(spark, folder)

    def load_movie_model() -> FactorModel:
        return FactorModel(
            model_table.read().filter(col("kind") == "movie"), settings.dimensions
        )

    def refit_model(batch_id: str) -> None:
        if not model_table.has(batch_id):
            history_df = read_saved_batches(spark, f"{folder}/ratings")
            saved_model = load_movie_model()
            iterations = (
                SWEEP_ITERATIONS if model_table.deliveries else settings.iterations
            )
            fitted_model = fit_factors(
                history_df, replace(settings, iterations=iterations), start=saved_model
            )
            with absorbed(
                history_df, fitted_model, saved_model.factors.limit(0), settings
            ) as all_factors_df:
                model_table.replace(all_factors_df, batch_id)
        recs_table.replace(
            recommend(FactorModel(model_table.read(), settings.dimensions)), batch_id
        )

    def update_incrementally(batch_df: DataFrame, n_batch: int, batch_id: str) -> None:
        keys_df = explode_by_entity(batch_df).select("kind", "id").distinct()
        if not model_table.has(batch_id):
            with absorbed(
                batch_df, load_movie_model(), model_table.read(keys_df), settings
            ) as updates_df:
                model_table.merge(updates_df, batch_id)
        user_vectors = Vectors(
            model_table.read(keys_df.filter(col("kind") == "user")), n_batch
        )
        recs_table.merge(recommend(load_movie_model(), users=user_vectors), batch_id)

    def process_batch(incoming_df: DataFrame, batch_id: str) -> None:
        batch_df = save_batch(incoming_df, f"{folder}/ratings", batch_id)
        if recs_table.has(batch_id) or not (n_batch := batch_df.count()):
            return
        n_saved = (
            load_movie_model().factors.agg(zeroifnull(F.sum("n_ratings"))).first()[0]
        )
        n_before = n_saved - n_batch if model_table.has(batch_id) else n_saved
        if (n_before + n_batch).bit_length() > n_before.bit_length():
            refit_model(batch_id)
        else:
            update_incrementally(batch_df, n_batch, batch_id)

    valid_df = filter_valid_ratings(ratings).select("user_id", "movie_id", "rating")
    run({"recommendations": foreach_batch(valid_df, process_batch)}, folder, interval)
    return recs_table.read()


def _movie_total_table(spark: SparkSession, folder: str) -> MergeTable:
    schema = "movie_id bigint, n_users bigint, stars bigint"
    return MergeTable(spark, f"{folder}/movie_totals", schema, sum_strategy("movie_id"))


def _compute_movie_deltas(updates_df: DataFrame, existing_df: DataFrame) -> DataFrame:
    """Compute each movie's change in user count and rating sum from applying the newer ratings."""
    previous_df = existing_df.select(
        "user_id",
        "movie_id",
        struct(*_RECENCY_COLUMNS).alias("as_of"),
        col("rating").alias("replaced"),
    )
    is_newer = col("replaced").isNull() | (struct(*_RECENCY_COLUMNS) > col("as_of"))
    return (
        updates_df.join(previous_df, ["user_id", "movie_id"], "left")
        .filter(is_newer)
        .groupBy("movie_id")
        .agg(
            count_if(col("replaced").isNull()).alias("n_users"),
            F.sum(col("rating") - zeroifnull("replaced")).alias("stars"),
        )
    )
