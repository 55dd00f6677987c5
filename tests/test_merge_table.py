import pytest
from pyspark.sql.functions import raise_error

from tallymill.sources import merge_table
from tallymill.sources.merge_table import MergeTable, upsert_strategy, sum_strategy
from tallymill.sources.tables import create_small_df
from tests.support import physical_plan, rows, stopped_at

SCHEMA = "key string, n bigint"


@pytest.fixture
def open_table(spark, tmp_path):
    def _open_table(strategy=None, **options):
        return MergeTable(
            spark, str(tmp_path), SCHEMA, strategy or sum_strategy("key"), **options
        )

    return _open_table


@pytest.fixture
def changes(spark):
    return lambda *records: create_small_df(spark, records, SCHEMA)


def test_new_table_is_empty(open_table):
    assert rows(open_table().read()) == []


def test_upsert_keeps_latest_row_per_key_including_null(open_table, changes):
    table = open_table(upsert_strategy("key"))
    table.merge(changes(("a", 5), ("b", 5), (None, 5)), "first")
    table.merge(changes(("a", 1), (None, None)), "second")
    assert rows(table.read()) == [(None, None), ("a", 1), ("b", 5)]


def test_merge_is_idempotent_across_runs_with_special_characters_in_id(
    open_table, changes
):
    delivery_id = "s3://feeds/2025-03-01 10:00.txt%"
    for _ in range(2):
        open_table().merge(changes(("a", 1)), delivery_id)
    assert open_table().deliveries == [delivery_id]
    assert rows(open_table().read()) == [("a", 1)]


def test_write_failure_during_merge_leaves_table_unchanged(open_table, changes):
    open_table().merge(changes(("a", 1)), "first")
    with pytest.raises(Exception, match="lost"):
        failing_col = raise_error("lost").cast("bigint")
        open_table().merge(changes(("a", 2)).withColumn("n", failing_col), "second")
    assert rows(open_table().read()) == [("a", 1)]


def test_merge_interrupted_before_commit_can_be_retried(open_table, changes):
    open_table().merge(changes(("a", 1)), "first")
    with stopped_at(merge_table, "write_small_file"):
        open_table().merge(changes(("a", 2)), "second")
    assert rows(open_table().read()) == [("a", 1)]
    open_table().merge(changes(("a", 2)), "second")
    assert rows(open_table().read()) == [("a", 3)]


def test_stale_writer_fails_without_duplicating_delivery(open_table, changes):
    stale_writer = open_table()
    open_table().merge(changes(("a", 1)), "first")
    with pytest.raises(RuntimeError, match="another writer"):
        stale_writer.merge(changes(("a", 1)), "first")
    assert rows(open_table().read()) == [("a", 1)]


def test_compaction_limits_files_read_and_preserves_delivery_history(
    open_table, changes, tmp_path
):
    open_table().merge(changes(("a", 1)), "from an earlier run")
    (previous_run_dir,) = (tmp_path / "data").iterdir()
    table = open_table(max_changes=2)
    for day in [*range(7), 0]:
        table.merge(changes(("a", 1)), f"day-{day}")
    assert rows(open_table().read()) == [("a", 8)]
    assert len(open_table().read().inputFiles()) <= 2
    assert len(list((tmp_path / "data").iterdir())) < 8
    assert previous_run_dir.exists()


def test_replace_overwrites_existing_rows(open_table, changes):
    open_table().merge(changes(("a", 1)), "first")
    open_table().replace(changes(("b", 2)), "second")
    assert rows(open_table().read()) == [("b", 2)]


def test_small_merges_do_not_rewrite_or_shuffle_large_table(
    spark, open_table, changes, tmp_path
):
    table = open_table(max_changes=2)
    table.merge(
        spark.range(50_000).selectExpr("string(id) AS key", "id AS n"), "history"
    )
    base_files = set(table.read().inputFiles())
    for day in range(6):
        table.merge(changes(("7", 1), (None, 1)), f"day-{day}")
    current_df = open_table().read()
    assert base_files < set(current_df.inputFiles())
    assert "BroadcastHashJoin LeftAnti" in physical_plan(current_df)
    assert rows(current_df.filter("key IS NULL OR key != n")) == [(None, 6), ("7", 13)]
    assert current_df.count() == 50_001


def test_unused_folders_lists_stale_data_from_previous_runs(
    open_table, changes, tmp_path
):
    for day in range(4):
        open_table(max_changes=2).merge(changes(("a", 1)), f"day-{day}")
    assert (
        open_table().unused_folders()
        == sorted(map(str, (tmp_path / "data").iterdir()))[:3]
    )
