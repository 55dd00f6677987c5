"""Shared storage for intermediate results that must survive executor loss."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from tallymill.sources.folders import ScopedPathManager

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def shared_folder(spark: SparkSession) -> str:
    """Return the cluster's configured checkpoint directory.

    It may be unset only in local mode, which falls back to a temporary directory.
    """
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if not checkpoint_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="tallymill-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def run_folder(spark: SparkSession, name: str) -> str:
    """Return a unique shared path for a run that has no explicit output location."""
    return _get_path_manager(spark).new(name)


def temporary_path(spark: SparkSession, name: str) -> str:
    """Return a unique shared path whose contents are deleted when the application exits."""
    return f"{_get_path_manager(spark).new_temporary_folder('temporary')}/{name}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Materialize `df` and truncate its lineage with a reliable checkpoint."""
    shared_folder(df.sparkSession)
    return df.checkpoint()


def stage(df: DataFrame) -> DataFrame:
    """Materialize `df` as Parquet, which is far smaller than a `checkpoint` for input-sized data."""
    return _written(df, temporary_path(df.sparkSession, "rows"))


@contextmanager
def staged(df: DataFrame) -> Iterator[DataFrame]:
    """Like `stage`, but clean up on exit so that a stream does not accumulate a copy per batch."""
    path_manager = _get_path_manager(df.sparkSession)
    try:
        yield _written(df, path_manager.new("temporary"))
    finally:
        path_manager.remove_all_but()


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Cache `df` within the context for iterative use. Blocks are recomputed on executor loss."""
    if df.storageLevel.useMemory or df.storageLevel.useDisk:
        yield df
        return
    df.persist()
    try:
        yield df
    finally:
        df.unpersist()


def _written(df: DataFrame, path: str) -> DataFrame:
    """Write `df` as Parquet and read it back. The path is private, so writing in place is safe."""
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _get_path_manager(spark: SparkSession) -> ScopedPathManager:
    return ScopedPathManager(spark, f"{shared_folder(spark)}/tallymill")
