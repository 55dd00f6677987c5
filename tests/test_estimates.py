"""Splits and estimates stay within their stated bounds."""

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from tallymill.operators import metrics, sketches
from tallymill.operators.sampling import (
    sample_exact_rows,
    sample_rows,
    train_test_split,
)
from tallymill.plans import classifiers, connections, ratings, text
from tallymill.plans.inputs import (
    LABELLED_CONNECTIONS_SQL,
    VALID_RATINGS_SQL,
    WORDS_SQL,
)
from tallymill.sources.tables import create_small_df
from tests import brute_force
from tests.support import frame, rows, run_sql


def test_rating_splits_preserve_train_fraction_in_every_stratum(spark, tables):
    valid_ratings = run_sql(tables, VALID_RATINGS_SQL).df()
    result = frame(ratings.ratings_train_test_split(spark, tables)).merge(valid_ratings)
    assert len(result) == len(valid_ratings)
    halves = result.groupby(result.rating_id > result.rating_id.median())
    for _, stratum in [("all", result), *result.groupby("rating"), *halves]:
        for percent in (70, 90):
            fraction = (stratum[f"split_{percent}"] == "train").mean()
            assert fraction == pytest.approx(
                percent / 100, abs=0.02 + 2 / len(stratum) ** 0.5
            )


def test_duplicate_connections_are_assigned_to_same_split(spark, tables):
    result = frame(classifiers.train_test_split(spark, tables))
    assert set(result.split) == {"train", "test"}
    assert (result.groupby("conn_id").split.nunique() == 1).all()


def test_split_is_complete_and_depends_only_on_seed(spark):
    ids = spark.range(2000)
    train, test = map(rows, train_test_split(ids, "id", 0.7, seed=10))
    assert sorted(train + test) == rows(ids)
    assert rows(train_test_split(ids.repartition(3), "id", 0.7, seed=10)[0]) == train
    overlap = set(train) & set(rows(train_test_split(ids, "id", 0.75, seed=12)[0]))
    assert len(overlap) / len(train) == pytest.approx(0.75, abs=0.04)


def test_sample_sizes(spark):
    ids = spark.range(10_000)
    assert sample_rows(ids, "id", 1000, seed=1).count() == pytest.approx(1000, abs=100)
    assert sample_rows(ids, "id", 10_000, seed=1).count() == 10_000
    assert sample_exact_rows(ids, "id", 7, seed=1).count() == 7


def test_vocabulary_sizes_are_within_five_percent(spark, folder):
    exact = run_sql(
        folder,
        f"""SELECT coalesce(day, 'all'), count(*), count(DISTINCT word)
            FROM (SELECT word, arrived_at::DATE::VARCHAR AS day FROM ({WORDS_SQL}))
            GROUP BY ROLLUP (day) ORDER BY 1""",
    ).fetchall()
    estimated = rows(text.approx_vocabulary_size(spark, folder))
    assert [row[:2] for row in estimated] == [row[:2] for row in exact]
    assert [row[2] for row in estimated] == pytest.approx(
        [row[2] for row in exact], 0.05, 2
    )


def test_frequent_words_includes_word_at_threshold_with_high_cardinality(spark):
    row_id = col("id")
    word = when(row_id % 1000 == 0, "enough").when(row_id % 1011 == 1, "short")
    lines = spark.range(200_000, numPartitions=7).select(
        word.otherwise(F.hex("id")).alias("line")
    )
    assert rows(sketches.frequent_words(lines)) == [("enough", 200, 200_000)]
    total_row, _ = rows(sketches.vocabulary_size(lines, lit("day")))
    assert total_row[2] == pytest.approx(199_600, rel=0.05)


def test_approx_quantiles_are_within_rank_error(spark, folder):
    groups = run_sql(
        folder,
        """SELECT service, name, list(value ORDER BY value)
           FROM (UNPIVOT connections ON duration, src_bytes, dst_bytes) GROUP BY ALL""",
    ).fetchall()
    exact = {(service, feature): values for service, feature, values in groups}
    estimated = rows(connections.approx_traffic_quantiles(spark, folder))
    assert len(estimated) == len(exact)
    for service, feature, n, *estimates in estimated:
        values = exact[service, feature]
        assert n == len(values)
        for probability, estimate in zip((0.5, 0.9, 0.99), estimates, strict=True):
            ranks = np.flatnonzero(np.array(values) == estimate) + 1
            assert np.abs(ranks - probability * n).min() <= 0.001 * n + 1


def test_daily_approx_roc_auc_is_close_to_exact(spark, folder):
    scored = run_sql(folder, LABELLED_CONNECTIONS_SQL).df().dropna(subset="dst_bytes")
    by_day = scored.groupby(scored.arrived_at.dt.tz_convert("UTC").dt.date)
    estimated = rows(classifiers.approx_roc_auc(spark, folder))
    for (date, group), (*counts, auc) in zip(by_day, estimated, strict=True):
        assert counts == [date, group.target.sum(), (group.target == 0).sum()]
        assert auc == pytest.approx(
            brute_force.roc_auc(group.dst_bytes, group.target), abs=0.005
        )


def test_approx_roc_auc_handles_rare_class_in_narrow_score_range(spark):
    is_rare = col("id") % 5000 == 0
    score = when(is_rare, 10**9 + 70_000 + col("id") / 5000).otherwise(
        10**9 + col("id")
    )
    scored = spark.range(100_000).withColumns(
        {"day": lit(1), "score": score, "target": is_rare.cast("int")}
    )
    exact = metrics.roc_auc(scored).first().roc_auc
    assert exact == pytest.approx(0.7, abs=0.001)
    estimated = metrics.approx_roc_auc(scored, "day").first().approx_auc
    assert estimated == pytest.approx(exact, abs=0.003)


def test_roc_auc_counts_tied_scores_as_half(spark):
    scored = [(1, 0.9), (1, 0.5), (0, 0.5), (0, 0.1), (1, None)]
    assert rows(
        metrics.roc_auc(create_small_df(spark, scored, "target int, score double"))
    ) == [(2, 2, 0.875)]
