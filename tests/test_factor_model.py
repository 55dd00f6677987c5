"""Tests for joining ratings to model factors."""

import re

from tallymill import limits
from tallymill.operators.recommendation.model import FACTORS_SCHEMA, FactorModel
from tallymill.sources.tables import create_small_df
from tests.support import physical_plan, rows, settings


def test_predict_does_not_shuffle_movie_factors_in_user_join(spark, as_if_large):
    factors = [("user", i, 1, [i, 1.0]) for i in range(50)] + [
        ("movie", 1, 50, [2.0, 3.0])
    ]
    model = FactorModel(create_small_df(spark, factors, FACTORS_SCHEMA), 2)
    pairs = spark.range(50, numPartitions=2).selectExpr(
        "id AS user_id", "id % 2 AS movie_id"
    )
    with settings(spark, {limits.BROADCAST_BYTES_KEY: "1000"}):
        predictions = model.predict(pairs)
    exchanges = re.findall(
        r"^\(\d+\) Exchange\nInput.*", physical_plan(predictions), re.MULTILINE
    )
    assert exchanges
    assert "movie_factor" not in "".join(exchanges)
    assert rows(predictions) == [
        (i, i % 2, 2.0 * i + 3 if i % 2 else None) for i in range(50)
    ]
