"""Helpers for Parquet and CSV tables."""

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallymill.sources.folders import exists, output_folder
from tallymill.sources.schemas import TABLE_SCHEMAS


def table_path(folder: str, name: str) -> str:
    """Return the path of table `name` under `folder`, either a Parquet file or a folder of them."""
    return f"{str(folder).rstrip('/')}/{name}.parquet"


def load_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table `name` from `folder`, using its declared schema if it has one."""
    reader = (
        spark.read.schema(TABLE_SCHEMAS[name]) if name in TABLE_SCHEMAS else spark.read
    )
    return reader.parquet(table_path(folder, name))


def read_or_empty(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read a Parquet table, or return an empty DataFrame if it does not exist yet."""
    if not exists(spark, path):
        return create_small_df(spark, [], schema)
    return spark.read.schema(schema).parquet(path)


def write_table(
    df: DataFrame, path: str, replace: bool = False, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write a Parquet table and return a DataFrame that reads it back."""
    with output_folder(df.sparkSession, path, replace) as target:
        df.write.partitionBy(*partition_by).parquet(target)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def read_csv(
    spark: SparkSession, path: str, schema: str | None = None, separator: str = ","
) -> DataFrame:
    """Read CSV files with a header, failing on malformed rows. Infer types if `schema` is None."""
    return spark.read.csv(
        path,
        schema=schema,
        sep=separator,
        header=True,
        inferSchema=schema is None,
        enforceSchema=False,
        mode="FAILFAST",
    )


def create_small_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame, e.g. of model parameters, that does not need a Python worker."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    arrow_table = pa.Table.from_pylist(records, to_arrow_schema(struct_type))
    return spark.createDataFrame(arrow_table, struct_type).coalesce(1)


def collect_small(df: DataFrame, limit: int) -> list[Row]:
    """Collect a small parameter table, raising rather than truncating if it exceeds `limit` rows."""
    rows = df.take(limit + 1)
    if len(rows) > limit:
        raise ValueError(f"expected at most {limit} rows of {df.columns}")
    return rows
