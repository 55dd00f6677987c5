"""Helpers shared by the tests."""

import gzip
import io
import itertools
import math
import os
from collections.abc import Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager, redirect_stdout
from datetime import datetime, timezone
from functools import cache
from pathlib import Path

import duckdb
import pandas as pd
import pytest
from pyarrow import parquet
from pyspark.sql import DataFrame, SparkSession

from tallymill import limits
from tallymill.plans.catalog import Query
from tallymill.sources import schemas
from tallymill.sources.tables import create_small_df, table_path

SCHEMAS = {
    **schemas.TABLE_SCHEMAS,
    "documents": "doc_id bigint, text string, lang string",
    "embeddings": "vec_id bigint, embedding array<float>",
}

DUCKDB_TYPES = {
    "BIGINT": "bigint",
    "BOOLEAN": "boolean",
    "DATE": "date",
    "DECIMAL(38,0)": "decimal(38,0)",
    "DOUBLE": "double",
    "DOUBLE[]": "array<double>",
    "INTEGER": "int",
    "TIMESTAMP": "timestamp",
    "VARCHAR": "string",
}

# Force small tables through the code paths that large tables use on a cluster.
LARGE_DATA_SETTINGS = {
    limits.BROADCAST_BYTES_KEY: "0",
    limits.GROUP_ROWS_KEY: "60",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.files.maxPartitionBytes": "8192",
}


class Runner:
    """Prefetch query results concurrently, since a single small query leaves most cores idle."""

    def __init__(
        self, spark: SparkSession, queries: Iterable[Query], folders: Iterable[str]
    ):
        self._spark = spark
        self._pool = ThreadPoolExecutor(6)
        self._started = {
            (query, folder): self._pool.submit(query, spark, folder)
            for folder, query in itertools.product(folders, queries)
        }

    def __call__(self, query: Query, folder: str) -> DataFrame:
        future = self._started.get((query, folder))
        return (
            query(self._spark, folder)
            if not future or future.cancel()
            else future.result()
        )

    def __enter__(self) -> "Runner":
        return self

    def __exit__(self, *_) -> None:
        self._pool.shutdown(cancel_futures=True)


def data_folder(scale: str) -> str:
    return f"{os.environ['TEST_DATA_DIR']}/{scale}"


def utc(day: int, hour: int = 0, minute: int = 0, second: int = 0) -> datetime:
    """Return a UTC timestamp in March 2025."""
    return datetime(2025, 3, day, hour, minute, second, tzinfo=timezone.utc)


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override Spark session configuration."""
    previous_values = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@contextmanager
def stopped_at(owner: object, name: str, after_calls: int = 0) -> Iterator[None]:
    """Patch a function to fail after `after_calls` calls and assert the block raises that error."""
    original = getattr(owner, name)
    call_counter = itertools.count()

    def inject_failure(*args, **kwargs):
        if next(call_counter) >= after_calls:
            raise RuntimeError("stopped on purpose")
        return original(*args, **kwargs)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="on purpose"
    ):
        patch.setattr(owner, name, inject_failure)
        yield


def make_line_rows(*files: Iterable[str]) -> list[tuple]:
    """Build line table rows. The nth file gets ID n and an arrival date of March n."""
    numbered_lines = [
        (file_id, line_no, line, utc(file_id))
        for file_id, lines in enumerate(files, 1)
        for line_no, line in enumerate(lines, 1)
    ]
    return [(line_id, *row) for line_id, row in enumerate(numbered_lines, 1)]


def make_lines_df(spark: SparkSession, *files: Iterable[str]) -> DataFrame:
    return create_small_df(spark, make_line_rows(*files), schemas.LINES_SCHEMA)


def make_connection_row(conn_id: int, **overrides) -> tuple:
    """Build a connections row for a synthetic, benign HTTP request, then apply `overrides`."""
    values = {
        "conn_id": conn_id,
        "sensor_id": 1,
        "logged_at": utc(1),
        "arrived_at": utc(1),
    }
    values |= dict.fromkeys(schemas.CONNECTION_FIELDS, 0)
    values |= {
        "protocol_type": "tcp",
        "service": "http",
        "flag": "SF",
        "label": "normal.",
    }
    return tuple((values | {"src_bytes": 200, "dst_bytes": 1500} | overrides).values())


def make_connection_line(**overrides) -> str:
    """Format a `make_connection_row` connection as a comma-separated log line."""
    return ",".join(map(str, make_connection_row(0, **overrides)[4:]))


def write_tables(
    spark: SparkSession, folder: Path, tables: Mapping[str, Iterable[tuple]]
) -> str:
    """Write rows as a folder of Parquet tables that the named queries can read."""
    for name, table_rows in tables.items():
        table = create_small_df(spark, table_rows, SCHEMAS[name]).toArrow()
        parquet.write_table(table, table_path(folder, name), row_group_size=50)
    return str(folder)


def write_files(folder: Path, files: Mapping[str, str]) -> str:
    """Write text files byte for byte, compressing those whose name ends in .gz."""
    folder.mkdir(exist_ok=True)
    for name, text in files.items():
        content = text.encode()
        (folder / name).write_bytes(
            gzip.compress(content) if name.endswith(".gz") else content
        )
    return str(folder)


def read_sorted_lines(folder: Path) -> list[str]:
    """Return the sorted lines from the part files of a Spark text output folder."""
    return sorted(
        line for path in folder.glob("part-*") for line in path.read_text().splitlines()
    )


def physical_plan(df: DataFrame) -> str:
    with redirect_stdout(io.StringIO()) as stdout:
        df.explain("formatted")
    return stdout.getvalue()


def count_scanned_rows(df: DataFrame) -> int:
    """Run the query and return the total number of rows output by its Parquet scans."""
    with settings(df.sparkSession, {"spark.sql.adaptive.enabled": "false"}):
        query = df.select("*")
        query.collect()
        leaves = query._jdf.queryExecution().executedPlan().collectLeaves()
    nodes = (leaves.apply(i) for i in range(leaves.size()))
    scans = (node for node in nodes if node.nodeName().startswith("Scan parquet"))
    return sum(scan.metrics().apply("numOutputRows").value() for scan in scans)


def rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as plain tuples, sorted with nulls first. Timestamps are in UTC."""
    table = df.select(*columns).toArrow() if columns else df.toArrow()
    return _sort_rows(
        zip(*(column.to_pylist() for column in table.columns), strict=True)
    )


def frame(df: DataFrame) -> pd.DataFrame:
    return df.toArrow().to_pandas()


def run_sql(folder: str, sql: str) -> duckdb.DuckDBPyRelation:
    """Run SQL in DuckDB, with each table in the folder registered as a view."""
    return _get_duckdb_connection(folder).sql(sql)


def assert_same_rows(actual: Iterable[tuple], expected: Iterable[tuple]) -> None:
    """Assert rows match in any order. Doubles use a tolerance because summation order varies."""
    actual = _sort_rows(actual)
    expected = _sort_rows(expected)
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"
    for got, wanted in zip(actual, expected, strict=True):
        assert _is_close(got, wanted), f"got {got}, expected {wanted}"


def assert_matches_sql(df: DataFrame, folder: str, sql: str) -> None:
    """Assert that `df` has the same column names, types and rows as the DuckDB query result."""
    expected = run_sql(folder, sql)
    expected_types = [DUCKDB_TYPES[str(dtype)] for dtype in expected.types]
    assert df.dtypes == list(zip(expected.columns, expected_types, strict=True)), (
        df.dtypes,
        expected_types,
    )
    assert_same_rows(rows(df), expected.fetchall())


@cache
def _get_duckdb_connection(folder: str) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    for path in Path(folder).glob("*.parquet"):
        files = path / "*.parquet" if path.is_dir() else path
        connection.execute(f"CREATE VIEW {path.stem} AS FROM '{files}'")
    return connection


def _sort_rows(records: Iterable[tuple]) -> list[tuple]:
    def normalize_timestamp(value):
        is_naive = isinstance(value, datetime) and value.tzinfo is None
        return value.replace(tzinfo=timezone.utc) if is_naive else value

    def sort_key(row):
        # Compare doubles last, because rounding errors could change the row order.
        ordered = sorted(row, key=lambda value: isinstance(value, float))
        return [(value is not None, type(value).__name__, value) for value in ordered]

    return sorted(
        (tuple(map(normalize_timestamp, row)) for row in records), key=sort_key
    )


def _is_close(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        both_nan = math.isnan(got) and math.isnan(wanted)
        return both_nan or math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(got, (list, tuple)) and isinstance(wanted, (list, tuple)):
        return len(got) == len(wanted) and all(map(_is_close, got, wanted))
    return got == wanted
