"""Tests for the storage cost of scoring grid search candidates."""

from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql.functions import col

from tallymill import limits
from tallymill.operators.recommendation import als, tuning
from tallymill.sources.tables import create_small_df
from tests.support import settings


def test_candidates_are_scored_without_materializing_factors(spark, monkeypatch):
    rng = np.random.default_rng(0)
    schema = "user_id bigint, movie_id bigint, rating int"
    train = create_small_df(
        spark, rng.integers(1, (30, 12, 6), (300, 3)).tolist(), schema
    )
    null_rows = [(None, 1, 1), (1, None, 1), (1, 1, None)]
    test = create_small_df(
        spark, rng.integers(1, (35, 14, 6), (300, 3)).tolist() + null_rows, schema
    )
    grid = [replace(candidate, iterations=1) for candidate in tuning.GRID[::7]]
    with settings(
        spark, {limits.GROUP_ROWS_KEY: "100"}
    ), monkeypatch.context() as patch:
        patch.delattr(als, "stage")
        fits = als.fit_candidates(train, grid)
        errors = fits.errors(test.withColumn("user_id", col("user_id").cast("int")))
        assert fits.errors(test.filter("user_id >= 30")) == dict.fromkeys(grid)
    expected = {
        candidate: tuning.holdout_mae(fits.model(candidate), test) for candidate in grid
    }
    assert errors == pytest.approx(expected, abs=1e-9)
