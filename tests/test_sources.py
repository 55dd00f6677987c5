"""Tests for file I/O, output folders and scratch storage. Malformed lines are synthetic."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import SparkRuntimeException

from tallymill import limits
from tallymill.jobs.text import scan_folder
from tallymill.operators.casting import cast_columns
from tallymill.plans import files
from tallymill.sources import line_formats, scratch, sequence_files, text_files
from tallymill.sources.deliveries import split_by_time
from tallymill.sources.folders import ScopedPathManager, output_folder
from tallymill.sources.line_formats import (
    CONNECTION_FORMAT,
    INTEGER_FORMAT,
    POINT_FORMAT,
    RATING_FORMAT,
    SALARY_FORMAT,
    TRAFFIC_FORMAT,
)
from tallymill.sources.tables import collect_small, read_csv, create_small_df
from tests.support import (
    make_connection_line,
    read_sorted_lines,
    make_lines_df,
    rows,
    run_sql,
    settings,
    utc,
    write_files,
)

FORMAT_CASES = [
    (INTEGER_FORMAT, " -003\t", ("odd", "-3")),
    (INTEGER_FORMAT, "-0", ("even", "0")),
    (INTEGER_FORMAT, "+" + "10" * 40, ("even", "10" * 40)),
    (INTEGER_FORMAT, "12.0", "bad_number"),
    (INTEGER_FORMAT, "12\N{LINE SEPARATOR}", "bad_number"),
    (SALARY_FORMAT, "QA +0750 x", ("QA", 750)),
    (SALARY_FORMAT, " -5", ("", -5)),
    (SALARY_FORMAT, "QA  5", "bad_number"),
    (SALARY_FORMAT, "QA\t5", "too_few_fields"),
    (line_formats.key_value_format("k", "v", "||"), "a b|c||-7||x", ("a b|c", -7)),
    (line_formats.named_fields_format("pair", ["a", "b"], ".*"), "x,y.*", ("x,y", "")),
    (
        line_formats.named_fields_format("pair", ["a", "b"], "\t"),
        "x\ty\t",
        "too_many_fields",
    ),
    (POINT_FORMAT, " 5. ,.5e1,3", (5.0, 5.0)),
    (POINT_FORMAT, "1e999,0", "bad_number"),
    (POINT_FORMAT, "1" * 200_000 + "x,0", "bad_number"),
    (POINT_FORMAT, "1;2", "too_few_fields"),
    (RATING_FORMAT, "007,5,12345678901", (7, 5, 12345678901)),
    (RATING_FORMAT, "movieId,rating,userId", None),
    (RATING_FORMAT, "1,6,1", "bad_number"),
    (RATING_FORMAT, "", "too_few_fields"),
    (CONNECTION_FORMAT, "," * 41, ("",) * 42),
    (CONNECTION_FORMAT, "," * 42, "too_many_fields"),
    (TRAFFIC_FORMAT, make_connection_line(duration="+01"), (1, 200, 1500, "normal.")),
    (
        TRAFFIC_FORMAT,
        make_connection_line(src_bytes=2**31 - 1),
        (0, 2**31 - 1, 1500, "normal."),
    ),
    (TRAFFIC_FORMAT, make_connection_line(src_bytes=2**31), "bad_number"),
]


@pytest.mark.parametrize(
    "line_format, line, expected",
    FORMAT_CASES,
    ids=[f"{line_format.name} {line[:12]}" for line_format, line, _ in FORMAT_CASES],
)
def test_line_is_parsed_rejected_or_skipped_as_header(
    spark, line_format, line, expected
):
    lines_df = create_small_df(spark, [(line,)], "line string")
    assert rows(line_format.records(lines_df)) == [expected] * isinstance(
        expected, tuple
    )
    assert rows(line_format.rejects(lines_df)) == [(line, expected)] * isinstance(
        expected, str
    )


def test_scan_folder_handles_mixed_line_endings_in_plain_and_gzip_files(
    spark, tmp_path
):
    text = 'a\n\n b\r\n"c",\rd'
    folder = write_files(
        tmp_path, {"1.txt": text, "22.txt.gz": text + "\n", "3": "", "4": "\n"}
    )
    lines = ["a", "", " b", '"c",', "d"]
    expected = [(file_id, line) for file_id in (1, 22) for line in lines] + [(4, "")]
    assert rows(scan_folder(spark, folder)) == sorted(expected)


def test_restore_files_splits_large_file_into_chunks(spark, tmp_path):
    with settings(spark, {limits.GROUP_ROWS_KEY: "3"}):
        text_files.restore_files(
            make_lines_df(spark, "abcdefg").repartition(3), str(tmp_path)
        )
    chunks = [path.read_text() for path in sorted(tmp_path.glob("file=1.*/part-*"))]
    assert chunks == ["a\nb\n", "c\nd\ne\n", "f\ng\n"]


def test_key_values_round_trip_with_tabs_in_key(spark, tmp_path):
    pairs_df = create_small_df(spark, [("", 1), ("a\tb", 2)], "k string, v int")
    path = tmp_path / "out"
    text_files.write_key_values(pairs_df, "k", "v", str(path))
    assert read_sorted_lines(path) == ["\t1", "a\tb\t2"]
    assert rows(text_files.read_key_values(spark, str(path))) == [
        ("", "1"),
        ("a\tb", "2"),
    ]


def test_read_csv_uses_header_and_infers_schema(spark, tmp_path):
    folder = write_files(
        tmp_path, {"r.csv": "movieId,rating,userId\r\n2,3,0\r\n3,1,5000000000"}
    )
    df = read_csv(spark, folder)
    assert df.dtypes == [("movieId", "int"), ("rating", "int"), ("userId", "bigint")]
    assert rows(df) == [(2, 3, 0), (3, 1, 5000000000)]


def test_sequence_files_use_text_keys_and_int_values_and_support_overwrite(
    spark, tmp_path
):
    path = tmp_path / "points"
    expected = [(-1.7976931348623157e308, 5e-324), (0.1 + 0.2, 1e7), (0.1 + 0.2, 1e7)]
    for coordinates in ([(1.0, 2.0)], expected):
        points_df = create_small_df(spark, coordinates, "x double, y double")
        sequence_files.write_points(points_df, str(path), replace=True)
    assert rows(sequence_files.read_points(spark, str(path))) == expected
    header = b"SEQ\x06\x19org.apache.hadoop.io.Text org.apache.hadoop.io.IntWritable"
    assert next(path.glob("part-*")).read_bytes().startswith(header)


def test_sink_points_sequencefile_matches_reference_sql(spark, tables):
    records = rows(files.sink_points_sequencefile(spark, tables))
    expected = run_sql(
        tables, f"SELECT x, y, 0 FROM ({files.FEED_COORDINATES_SQL})"
    ).fetchall()
    parsed = [(*map(float, key.split(",")), value) for key, value in records]
    assert sorted(parsed) == sorted(expected)


def test_read_points_raises_on_malformed_sequence_file_key(spark, tmp_path):
    path = str(tmp_path / "points")
    spark.sparkContext.parallelize([("1,2", 7), ("1;2", 0)], 1).saveAsSequenceFile(path)
    with pytest.raises(SparkRuntimeException, match="not a point: 1;2"):
        sequence_files.read_points(spark, path).collect()


def test_overwrite_backs_up_old_output_and_leaves_it_intact_on_failure(spark, tmp_path):
    path = write_files(tmp_path / "out", {"part-0": "first"})
    with pytest.raises(FileExistsError), output_folder(spark, path):
        pytest.fail("an existing folder was offered for writing")
    with pytest.raises(InterruptedError), output_folder(
        spark, path, replace=True
    ) as staging_dir:
        write_files(Path(staging_dir), {"part-0": "half"})
        raise InterruptedError
    assert read_sorted_lines(tmp_path / "out") == ["first"]

    with output_folder(spark, path, replace=True) as staging_dir:
        write_files(Path(staging_dir), {"part-1": "second"})
    assert read_sorted_lines(tmp_path / "out") == ["second"]
    assert [
        read_sorted_lines(backup) for backup in tmp_path.glob("_out.replaced-*")
    ] == [["first"]]


def test_failed_initial_write_does_not_block_retry(spark, tmp_path):
    with pytest.raises(InterruptedError), output_folder(
        spark, str(tmp_path / "out")
    ) as staging_dir:
        write_files(Path(staging_dir), {"part-0": "half"})
        raise InterruptedError
    with output_folder(spark, str(tmp_path / "out")) as staging_dir:
        write_files(Path(staging_dir), {"part-1": "whole"})
    assert read_sorted_lines(tmp_path / "out") == ["whole"]


def test_cast_columns_drops_invalid_rows_or_raises(spark):
    data = [("1", "2.5"), (None, "1e3"), (" 1", "0"), ("1", "x")]
    raw_df = create_small_df(spark, data, "a string, b string")
    types = {"a": "int", "b": "double"}
    assert rows(cast_columns(raw_df, types, drop_invalid=True)) == [
        (None, 1000.0),
        (1, 2.5),
    ]
    with pytest.raises(SparkRuntimeException, match="a is no int:  1"):
        cast_columns(raw_df, types).collect()


def test_scoped_path_manager_removes_only_paths_it_allocated(spark, tmp_path):
    write_files(tmp_path, {"state-of-somebody-else": ""})
    manager = ScopedPathManager(spark, str(tmp_path))
    old, new = (
        write_files(Path(manager.new("state")), {"part-0": ""}) for _ in range(2)
    )
    manager.remove_all_but(new)
    assert not Path(old).exists()
    assert {path.name for path in tmp_path.iterdir()} == {
        "state-of-somebody-else",
        Path(new).name,
    }


def test_scratch_folder_uses_configured_checkpoint_dir(spark, tmp_path):
    session = SimpleNamespace(
        conf={scratch.CHECKPOINT_DIR_KEY: str(tmp_path)},
        sparkContext=spark.sparkContext,
    )
    assert scratch.run_folder(session, "out").startswith(f"{tmp_path}/")


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=scratch.CHECKPOINT_DIR_KEY):
        scratch.shared_folder(SimpleNamespace(conf={}, sparkContext=context))


def test_nested_cache_is_unpersisted_only_by_outermost_context(spark):
    df = spark.range(17)
    with scratch.cached(df):
        with scratch.cached(df):
            pass
        assert df.storageLevel.useMemory
    assert not df.storageLevel.useMemory


def test_collect_small_raises_instead_of_truncating(spark):
    assert len(collect_small(spark.range(3), 3)) == 3
    with pytest.raises(ValueError, match="at most 3"):
        collect_small(spark.range(4), 3)


def test_split_by_time_assigns_each_row_to_one_batch_in_order(spark):
    timestamps = [None, utc(1), utc(2), utc(3), utc(4)]
    df = create_small_df(spark, enumerate(timestamps), "id int, at timestamp")
    batches = split_by_time(df, "at", 2).values()
    assert [rows(batch, "id") for batch in batches] == [
        [(0,), (1,), (2,)],
        [(3,), (4,)],
    ]
