"""Hyperparameter tuning and holdout evaluation for factor models."""

import logging
from collections.abc import Mapping, Sequence
from dataclasses import replace
from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, lit, when

from tallymill.operators.metrics import mean_absolute_error
from tallymill.operators.recommendation.als import fit_factors, fit_candidates
from tallymill.operators.recommendation.model import (
    NONNEGATIVE_ALS_SETTINGS,
    DEFAULT_ALS_SETTINGS,
    AlsSettings,
    FactorModel,
)
from tallymill.operators.sampling import train_test_split
from tallymill.sources.tables import create_small_df

logger = logging.getLogger(__name__)

# Settings for the outer train/test splits and the inner fit/validation split.
TRAIN_PERCENTS = (70, 90)
SPLIT_SEED = 10
FIT_FRACTION = 0.75
VALIDATION_SEED = 12

# Parameter grid: a non-negative model for every combination of dimensions and penalty.
GRID_DIMENSIONS = (5, 10, 15)
GRID_PENALTIES = (0.01, 0.1, 0.5, 2.0)
GRID = tuple(
    replace(NONNEGATIVE_ALS_SETTINGS, dimensions=dimensions, penalty=penalty)
    for dimensions, penalty in product(GRID_DIMENSIONS, GRID_PENALTIES)
)


def split_ratings(
    ratings: DataFrame, train_percent: int
) -> tuple[DataFrame, DataFrame]:
    """Randomly split the ratings into training and test sets using the standard seed."""
    return train_test_split(ratings, "rating_id", train_percent / 100, SPLIT_SEED)


def grid_search(
    train: DataFrame, grid: Sequence[AlsSettings] = GRID
) -> dict[AlsSettings, float | None]:
    """Fit all candidates on the same subset of `train` and return their MAE on the remainder."""
    fit_df, validation_df = train_test_split(
        train, "rating_id", FIT_FRACTION, VALIDATION_SEED
    )
    errors = fit_candidates(fit_df, grid).errors(validation_df)
    for settings, mae in errors.items():
        logger.info("validation error %s with %s", mae, settings)
    return errors


def select_best_candidate(errors: Mapping[AlsSettings, float | None]) -> AlsSettings:
    """Return the candidate with the lowest error, choosing the first on a tie."""
    return min(
        errors, key=lambda settings: (errors[settings] is None, errors[settings] or 0.0)
    )


def holdout_mae(model: FactorModel, test: DataFrame) -> float | None:
    """Return the mean absolute error on test ratings whose user and movie are in the model."""
    return mean_absolute_error(model.predict(test), "rating").first().mae


def evaluate_split(
    ratings: DataFrame, train_percent: int, settings: AlsSettings = DEFAULT_ALS_SETTINGS
) -> DataFrame:
    """Return one row with the split sizes and the MAE of a model and a training-mean baseline."""
    train, test = split_ratings(ratings, train_percent)
    n_train, train_mean = train.agg(count("*"), avg("rating")).first()
    error = F.abs(col("rating") - col("prediction"))
    baseline_error = F.abs(col("rating") - lit(train_mean).cast("double"))
    predictions = fit_factors(train, settings).predict(test)
    return predictions.agg(
        lit(train_percent).alias("train_percent"),
        (count("*") + n_train).alias("n_ratings"),
        lit(n_train).cast("bigint").alias("n_train"),
        count("*").alias("n_test"),
        count(error).alias("n_scored"),
        avg(error).alias("mae"),
        avg(when(error.isNotNull(), baseline_error)).alias("baseline_mae"),
    )


def tune_on_split(
    ratings: DataFrame,
    train_percent: int,
    model_path: str | None = None,
    grid: Sequence[AlsSettings] = GRID,
) -> DataFrame:
    """Run `grid_search` on one split. Return a row per candidate, with `test_mae` for the best."""
    train, test = split_ratings(ratings, train_percent)
    errors = grid_search(train, grid)
    best = select_best_candidate(errors)
    n_ratings = ratings.count()
    test_mae = holdout_mae(fit_factors(train, best, model_path), test)
    rows = []
    for candidate, mae in errors.items():
        is_best = candidate == best
        settings = (candidate.dimensions, candidate.iterations, candidate.penalty)
        rows.append((*settings, n_ratings, mae, is_best, test_mae if is_best else None))
    schema = (
        "dimensions int, iterations int, penalty double, n_ratings bigint, validation_mae double, "
        "is_best boolean, test_mae double"
    )
    return create_small_df(ratings.sparkSession, rows, schema)
