"""Tests that streaming results are independent of batch boundaries, batch order and restarts."""

import os
import time
from concurrent.futures import ThreadPoolExecutor
from functools import partial

import numpy as np
import pytest
from pyspark.sql.functions import col, count_distinct, lit, monotonically_increasing_id

from tallymill.functions.sampling import hash_bucket
from tallymill.operators.classification.svm import LinearModel
from tallymill.operators.ratings import explode_by_entity
from tallymill.operators.recommendation import als, tuning
from tallymill.operators.recommendation.lists import recommend
from tallymill.operators.recommendation.model import FactorModel
from tallymill.plans import streams
from tallymill.plans.inputs import load_ratings, load_initial_centroids
from tallymill.sources import schemas
from tallymill.sources.deliveries import split_by_time
from tallymill.sources.line_formats import SALARY_FORMAT
from tallymill.sources.merge_table import MergeTable
from tallymill.sources.tables import load_table, create_small_df
from tallymill.streaming import connections, points, ratings, runner, totals
from tallymill.streaming.runner import read_table_stream, read_text_stream
from tests.support import (
    LARGE_DATA_SETTINGS,
    assert_matches_sql,
    assert_same_rows,
    make_connection_row,
    make_connection_line,
    make_lines_df,
    rows,
    count_scanned_rows,
    settings,
    stopped_at,
    utc,
    write_files,
)


class StreamHarness:
    """Write batches to a landing directory and run a restartable streaming job against it."""

    def __init__(self, spark, tmp_path, table, job):
        self.spark = spark
        self.schema = schemas.TABLE_SCHEMAS[table]
        self.job = job
        self.landing = tmp_path / "landing"
        self.folder = tmp_path / "stream"

    def land(self, *batches):
        for batch in batches:
            if isinstance(batch, list):
                batch = create_small_df(self.spark, batch, self.schema)
            batch.coalesce(1).write.mode("append").parquet(str(self.landing))
        return self

    def run(self):
        stream_df = read_table_stream(
            self.spark, str(self.landing), self.schema, files_per_batch=1
        )
        return self.job(stream_df, folder=str(self.folder))

    def lose_the_last_commit(self):
        """Simulate a crash after a batch is written but before its checkpoint commit."""
        for commits_dir in self.folder.glob("checkpoints/*/commits"):
            last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
            (commits_dir / str(last_batch_id)).unlink()
            (commits_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)


@pytest.fixture
def feed(spark, tmp_path):
    return partial(StreamHarness, spark, tmp_path)


ORDER_INDEPENDENT_JOBS = {
    totals.keep_word_counts: ("prose_lines", streams.RUNNING_WORD_COUNTS_SQL),
    totals.keep_salary_totals: ("salary_lines", streams.RUNNING_SALARY_TOTALS_SQL),
    ratings.keep_movie_means: ("ratings", streams.LATEST_RATING_MEANS_SQL),
    connections.store_connections: ("connections", streams.CONNECTION_TIMING_SQL),
    connections.keep_hourly_profile: ("connections", streams.HOURLY_PROFILE_SQL),
    connections.keep_attack_bursts: ("connections", streams.ATTACK_BURSTS_SQL),
    points.keep_cluster_windows: ("points", streams.CLUSTER_WINDOWS_SQL),
}


@pytest.mark.parametrize("job", ORDER_INDEPENDENT_JOBS)
def test_results_are_unaffected_by_out_of_order_and_replayed_batches(
    spark, tables, feed, job
):
    table, sql = ORDER_INDEPENDENT_JOBS[job]
    options = (
        {"centroids": load_initial_centroids(spark, tables, "k5")}
        if table == "points"
        else {}
    )
    bucket = hash_bucket(monotonically_increasing_id(), 3)
    bucketed_df = load_table(spark, tables, table).withColumn("part", bucket)
    first, second, third = (
        bucketed_df.filter(bucketed_df.part == i).drop("part") for i in range(3)
    )

    stream = feed(table, partial(job, **options))
    stream.land(first, second).run()
    stream.lose_the_last_commit()
    result_df = stream.land(third).run()

    if job is connections.store_connections:
        result_df = result_df.select("conn_id", "log_date", "timing", "label")
    assert_matches_sql(result_df, tables, sql)
    if job is totals.keep_salary_totals:
        quarantine_df = spark.read.parquet(str(stream.folder / "quarantine"))
        assert rows(quarantine_df, "line_id") == rows(
            SALARY_FORMAT.rejects(bucketed_df), "line_id"
        )


def test_file_with_month_old_mtime_is_still_processed(spark, feed, tmp_path):
    stream = feed("prose_lines", totals.keep_word_counts)

    def ingest_file(name, age_days):
        existing_paths = set(tmp_path.rglob("*"))
        text_dir = write_files(tmp_path / "texts", {name: name})
        stream.land(make_lines_df(spark, [name]))
        for path in set(tmp_path.rglob("*")) - existing_paths:
            os.utime(path, (time.time() - age_days * 86_400,) * 2)
        text_counts_df = totals.keep_word_counts(
            read_text_stream(spark, text_dir), str(tmp_path / "counts")
        )
        return rows(stream.run()), rows(text_counts_df)

    ingest_file("fresh", 0)
    assert ingest_file("late", 30) == ([("fresh", 1), ("late", 1)],) * 2


def test_single_rating_lookup_avoids_full_table_scan(spark, feed):
    ratings_df = spark.range(400_000).selectExpr(
        "id", "id % 50", "3", "id DIV 50", "now()"
    )
    ratings_df = ratings_df.toDF(
        "rating_id", "movie_id", "rating", "user_id", "rated_at"
    )
    stream = feed("ratings", ratings.keep_movie_means)
    stream.land(ratings_df).run()
    key_df = create_small_df(spark, [(4000, 7)], "user_id bigint, movie_id bigint")
    rating_table = ratings.latest_rating_table(spark, str(stream.folder))
    assert 0 < count_scanned_rows(rating_table.read(key_df)) < 400_000 / 3
    means_df = stream.land([(10**6, 7, 5, 4000, utc(1).replace(year=2200))]).run()
    assert rows(means_df.filter("avg_rating != 3")) == [(7, 8000, 24_002 / 8000)]


def test_connection_batch_reads_only_its_date_partitions(feed):
    stream = feed("connections", connections.store_connections)
    stream.land([make_connection_row(day, logged_at=utc(day)) for day in (1, 2)]).run()
    # Add an invalid partition directory that would break partition discovery on the full table.
    write_files(
        stream.folder / "connections/log_date=2025-03-01/stray=1", {"part-0": "PAR1"}
    )
    with stopped_at(connections, "stored_connections"):
        stream.land(
            [make_connection_row(conn_id, logged_at=utc(2)) for conn_id in (2, 3)]
        ).run()
    second_day_df = stream.spark.read.parquet(
        str(stream.folder / "connections/log_date=2025-03-02")
    )
    assert rows(second_day_df, "conn_id") == [(2,), (3,)]


def test_rating_upsert_keeps_latest_value_across_restart(feed):
    stream = feed("ratings", ratings.keep_movie_means)
    assert rows(stream.land([(1, 7, 1, 1, utc(2)), (2, 7, 3, 2, None)]).run()) == [
        (7, 2, 2.0)
    ]
    assert rows(stream.land([(3, 7, 5, 1, utc(1))]).run()) == [(7, 2, 2.0)]
    with stopped_at(MergeTable, "merge", after_calls=1):
        stream.land([(4, 7, 5, 1, utc(2)), (0, 7, 4, 2, utc(1))]).run()
    assert rows(stream.run()) == [(7, 2, 4.5)]


def test_late_attack_merges_two_published_bursts(feed):
    def make_attack_row(minute):
        return make_connection_row(minute, label="flood.", logged_at=utc(1, 0, minute))

    stream = feed("connections", connections.keep_attack_bursts)
    assert stream.land([make_attack_row(0), make_attack_row(10)]).run().count() == 2
    assert rows(stream.land([make_attack_row(5)]).run()) == [
        (1, utc(1), utc(1, 0, 10), 3)
    ]


def test_stored_connections_are_complete_deduplicated_and_partitioned_by_date(
    spark, feed
):
    records = [
        make_connection_row(1),
        make_connection_row(2, logged_at=None),
        make_connection_row(3, logged_at=utc(9)),
    ]
    stream = feed("connections", connections.store_connections)
    stream.land(records[:2]).run()
    stored_df = stream.land(records * 2).run()
    expected_df = create_small_df(spark, records, schemas.CONNECTIONS_SCHEMA)
    assert rows(stored_df, *expected_df.columns) == rows(expected_df)
    assert (stream.folder / "connections" / "log_date=2025-03-09").is_dir()


def test_replay_completes_partially_written_batch_without_duplicates(feed):
    stream = feed("connections", connections.store_connections)
    expected = rows(
        stream.land(
            [make_connection_row(day, logged_at=utc(day)) for day in (1, 2, 3)]
        ).run()
    )
    # Simulate a crash before the task writing the second day's partition finished.
    next(stream.folder.glob("connections/log_date=2025-03-02/part-*")).unlink()
    stream.lose_the_last_commit()
    assert rows(stream.run()) == expected


def test_stream_with_trigger_interval_publishes_until_stopped(spark, feed):
    stream = feed("prose_lines", partial(totals.keep_word_counts, interval="1 second"))

    def wait_for_counts(min_batches):
        deadline = time.monotonic() + 120
        while (
            len((table := totals.word_count_table(spark, stream.folder)).deliveries)
            < min_batches
        ):
            assert time.monotonic() < deadline
            time.sleep(0.2)
        return rows(table.read())

    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(stream.land(make_lines_df(spark, ["a a"])).run)
        try:
            assert wait_for_counts(1) == [("a", 2)]
            stream.land(make_lines_df(spark, ["a b"]))
            assert wait_for_counts(2) == [("a", 3), ("b", 1)]
            assert not future.done()
        finally:
            for query in spark.streams.active:
                query.stop()


def test_existing_scores_are_unchanged_after_model_retraining(spark, feed, tmp_path):
    model_path = str(tmp_path / "model")
    stream = feed(
        "connection_lines",
        partial(connections.score_connection_lines, model_path=model_path),
    )
    # The second line is intentionally truncated.
    lines_df = make_lines_df(
        spark, [make_connection_line(), "0,tcp"], [make_connection_line(dst_bytes=1000)]
    )

    LinearModel(("dst_bytes",), (1.0,), -1000.0).save(spark, model_path)
    stream.land(lines_df.filter("file_id = 1")).run()
    stream.lose_the_last_commit()
    LinearModel(("dst_bytes",), (0.0,), 9.0).save(spark, model_path, replace=True)
    scored_df = stream.land(lines_df.filter("file_id = 2")).run()

    assert rows(scored_df, "line_id", "score", "is_attack") == [
        (1, 500.0, False),
        (3, 0.0, True),
    ]
    assert rows(spark.read.parquet(str(stream.folder / "quarantine")), "line") == [
        ("0,tcp",)
    ]


def test_centroids_are_unaffected_by_intraday_batch_boundaries(
    spark, awkward_tables, feed
):
    initial_centroids = load_initial_centroids(spark, awkward_tables, "k5")
    stream = feed("points", partial(points.follow_points, centroids=initial_centroids))
    batches = split_by_time(
        load_table(spark, awkward_tables, "points"), "arrived_at", 5
    )
    for batch in batches.values():
        result_df = stream.land(batch).run()
        stream.lose_the_last_commit()
    assert_same_rows(
        rows(result_df), rows(streams.stream_kmeans_update(spark, awkward_tables))
    )


def test_centroids_are_unaffected_by_late_arriving_batches(
    spark, tables, feed, tmp_path, monkeypatch
):
    points_df = load_table(spark, tables, "points").filter(col("arrived_at") < utc(5))
    points_df.repartition(3).write.parquet(str(tmp_path / "points.parquet"))
    centroids_df = load_table(spark, tables, "start_centroids")
    centroids_df.write.parquet(str(tmp_path / "start_centroids.parquet"))
    expected = rows(streams.stream_kmeans_update(spark, str(tmp_path)))

    initial_centroids = load_initial_centroids(spark, tables, "k5")
    stream = feed("points", partial(points.follow_points, centroids=initial_centroids))
    is_late = (col("point_id") % 2 == 0) & col("arrived_at").between(utc(2), utc(3))
    stream.land(points_df.filter(~is_late)).run()
    assert_same_rows(rows(stream.land(points_df.filter(is_late)).run()), expected)

    monkeypatch.setattr(runner, "BATCH_BYTES_PER_CORE", 1)
    with settings(spark, LARGE_DATA_SETTINGS | {"spark.sql.shuffle.partitions": "2"}):
        assert_same_rows(
            rows(streams.stream_kmeans_update(spark, str(tmp_path))), expected
        )


@pytest.mark.parametrize("cuts", [(0, 1, 30, 70, 100), (0, 33, 70, 100)])
def test_incremental_model_mae_is_close_to_full_refit(spark, tables, feed, cuts):
    train_df, test_df = tuning.split_ratings(load_ratings(spark, tables), 90)
    bucket = hash_bucket("rating_id", 100)
    batches = [
        train_df.filter(bucket.between(low, high - 1))
        for low, high in zip(cuts, cuts[1:])
    ]
    stream = feed("ratings", ratings.keep_recommendations)
    stream.land(*batches[:-1]).run()
    stream.lose_the_last_commit()
    published_df = stream.land(batches[-1]).run()

    model = FactorModel(ratings.factor_table(spark, str(stream.folder)).read(), 10)
    assert rows(model.side("user"), "id", "n_ratings") == rows(
        train_df.groupBy("user_id").count()
    )
    assert rows(model.side("movie"), "id", "n_ratings") == rows(
        train_df.groupBy("movie_id").count()
    )
    actual, expected = (
        rows(df.join(batches[-1], "user_id", "left_semi"), "user_id", "rank", "score")
        for df in (published_df, recommend(model))
    )
    assert_same_rows(actual, expected)
    refit_mae = tuning.holdout_mae(als.fit_factors(train_df), test_df)
    assert tuning.holdout_mae(model, test_df) < 1.1 * refit_mae


def test_small_batch_writes_only_affected_factors_across_restart(
    spark, feed, monkeypatch
):
    stream = feed("ratings", ratings.keep_recommendations)
    stream.land([(i, i % 7, 1 + i % 5, i % 11, utc(1)) for i in range(40)]).run()
    monkeypatch.delattr(ratings, "fit_factors")
    small_batch_df = create_small_df(
        spark, [(99, 3, 5, 4, utc(2))], schemas.RATINGS_SCHEMA
    )
    with stopped_at(MergeTable, "merge", after_calls=1):
        stream.land(small_batch_df).run()
    stream.run()
    factors_df, recommendations_df = (
        spark.read.parquet(str(max((stream.folder / table / "data").iterdir())))
        for table in ("factors", "recommendations")
    )
    assert rows(factors_df, "kind", "id") == rows(
        explode_by_entity(small_batch_df), "kind", "id"
    )
    assert rows(factors_df, "n_ratings") == [(5,), (7,)]
    assert rows(recommendations_df, "user_id") == [(4,)] * 7


def test_new_user_rating_new_movie_gets_recommendations(feed):
    stream = feed("ratings", ratings.keep_recommendations)
    published_df = stream.land(
        [(1, 10, 5, 1, utc(1))], [], [(2, 20, 4, 2, utc(2))]
    ).run()
    assert rows(published_df, "user_id", "movie_id") == [
        (1, 10),
        (1, 20),
        (2, 10),
        (2, 20),
    ]
    assert np.min(rows(published_df, "score")) > 1


def test_every_user_has_full_recommendation_list_after_final_batch(spark, tables):
    published_df = streams.stream_recommender_refresh(spark, tables)
    expected_df = load_ratings(spark, tables).select("user_id", lit(12)).distinct()
    assert rows(
        published_df.groupBy("user_id").agg(count_distinct("movie_id"))
    ) == rows(expected_df)
