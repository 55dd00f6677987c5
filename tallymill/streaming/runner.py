"""Structured Streaming helpers for file sources, sinks and query execution."""

from collections.abc import Callable, Mapping
from contextlib import ExitStack

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter

from tallymill.sources.folders import exists, is_file
from tallymill.sources.merge_table import MergeTable
from tallymill.sources.tables import write_table

# Maximum input bytes per core in one micro-batch, which bounds batch size during a backlog.
BATCH_BYTES_PER_CORE = 1024**3
# By default Spark ignores files over a week older than the newest, such as a copied-in backfill.
MAX_FILE_AGE = "36500d"


def read_table_stream(
    spark: SparkSession, path: str, schema: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream rows from existing and newly arriving Parquet files at `path`."""
    return (
        _create_stream_reader(spark, files_per_batch)
        .schema(schema)
        .parquet(_to_stream_path(spark, path))
    )


def read_text_stream(
    spark: SparkSession, path: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the text files at `path` as (file, line, arrived_at) rows."""
    raw_df = _create_stream_reader(spark, files_per_batch).text(
        _to_stream_path(spark, path), recursiveFileLookup=True
    )
    return raw_df.selectExpr(
        "_metadata.file_path AS file",
        "value AS line",
        "_metadata.file_modification_time AS arrived_at",
    )


def foreach_batch(
    stream_df: DataFrame, handler: Callable[[DataFrame, str], None]
) -> DataStreamWriter:
    """Create a sink that calls `handler` with each micro-batch and an ID that is stable on replay.

    The sink uses update mode, so the batches of an aggregation contain only the changed groups.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        handler(batch_df, f"batch-{batch_id}")

    return stream_df.writeStream.outputMode("update").foreachBatch(process_batch)


def save_batch(batch_df: DataFrame, path: str, delivery: str) -> DataFrame:
    """Idempotently save a `foreach_batch` micro-batch under `path`, keyed by its ID `delivery`."""
    spark = batch_df.sparkSession
    folder = f"{path}/{delivery}"
    if exists(spark, folder):
        return spark.read.schema(batch_df.schema).parquet(folder)
    return write_table(batch_df, folder)


def read_saved_batches(spark: SparkSession, path: str) -> DataFrame:
    """Read all rows written by `save_batch` under `path`."""
    return spark.read.parquet(f"{path}/batch-*")


def upsert_into(aggregated_df: DataFrame, table: MergeTable) -> DataStreamWriter:
    """Create a sink that upserts a streaming aggregation's changed groups after each batch."""

    def upsert_batch(updates_df: DataFrame, delivery: str) -> None:
        if table.has(delivery):
            # Already committed before a restart. Spark must still run it to update the state store.
            updates_df.write.format("noop").mode("append").save()
        else:
            table.merge(updates_df, delivery)

    return foreach_batch(aggregated_df, upsert_batch)


def append_to(stream_df: DataFrame, path: str) -> DataStreamWriter:
    """Create a sink that appends every row to a Parquet table exactly once."""
    return stream_df.writeStream.format("parquet").option("path", path)


def run(
    sinks: Mapping[str, DataStreamWriter], folder: str, interval: str | None = None
) -> None:
    """Run the named sinks on all available input, or indefinitely if `interval` is set.

    If one query fails, the others are stopped and its error is raised.
    """
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    with ExitStack() as cleanup:
        active_queries = []
        for name, sink in sinks.items():
            query = sink.trigger(**trigger).start(
                checkpointLocation=f"{folder}/checkpoints/{name}"
            )
            cleanup.callback(query.stop)
            active_queries.append(query)
        while active_queries:
            active_queries = [
                query for query in active_queries if not query.awaitTermination(1)
            ]


def _create_stream_reader(
    spark: SparkSession, files_per_batch: int | None
) -> DataStreamReader:
    reader = spark.readStream.option("maxFileAge", MAX_FILE_AGE)
    if files_per_batch is not None:
        return reader.option("maxFilesPerTrigger", files_per_batch)
    max_bytes = BATCH_BYTES_PER_CORE * spark.sparkContext.defaultParallelism
    return reader.option("maxBytesPerTrigger", max_bytes)


def _to_stream_path(spark: SparkSession, path: str) -> str:
    """Convert a single-file path to a glob, since file streams require a directory or a glob."""
    parent, slash, name = path.rpartition("/")
    return f"{parent}{slash}{{{name}}}" if is_file(spark, path) else path
