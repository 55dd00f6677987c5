"""Streaming jobs that store, profile and score network connections."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    lit,
    unix_micros,
    when,
    window,
    xxhash64,
)

from tallymill.functions.dates import MICROS_PER_HOUR, utc_date
from tallymill.functions.labels import is_attack
from tallymill.operators.attacks import attack_bursts, join_bursts
from tallymill.operators.classification.svm import LinearModel
from tallymill.operators.ranking import top_k_per_group
from tallymill.sources import schemas
from tallymill.sources.folders import exists
from tallymill.sources.line_formats import TRAFFIC_FORMAT
from tallymill.sources.merge_table import MergeStrategy, MergeTable, upsert_strategy
from tallymill.sources.tables import read_or_empty
from tallymill.streaming.runner import append_to, foreach_batch, run, upsert_into

# The folder name Spark uses for a null partition value.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def stored_connections(spark: SparkSession, folder: str) -> DataFrame:
    """Read the table written by `store_connections`."""
    schema = f"{schemas.CONNECTIONS_SCHEMA}, timing string, log_date date"
    return read_or_empty(spark, f"{folder}/connections", schema)


def store_connections(
    connections: DataFrame, folder: str, interval: str | None = None
) -> DataFrame:
    """Deduplicate connections, add `timing` and append them to a table partitioned by `log_date`.

    Duplicates can arrive at any time, so a state store could never evict an id. Each batch is
    anti-joined against the table instead. A duplicate has the same log date as its original, so
    only the partitions for the batch's dates are read. This also makes batch replays idempotent.
    """
    delay = unix_micros("arrived_at") - unix_micros("logged_at")
    timing = (
        when(delay.isNull(), "no_time")
        .when(delay > MICROS_PER_HOUR, "late")
        .otherwise("on_time")
    )
    path = f"{folder}/connections"
    partition_value = coalesce(col("log_date").cast("string"), lit(_NULL_PARTITION))

    def append_new_connections(batch_df: DataFrame, _: str) -> None:
        spark = batch_df.sparkSession
        dated_df = batch_df.withColumn("log_date", utc_date("logged_at"))
        new_df = top_k_per_group(dated_df, 1, ["conn_id"], ["arrived_at"]).drop("rank")
        partitions = (
            f"{path}/log_date={day}"
            for (day,) in dated_df.select(partition_value).distinct().collect()
        )
        if existing_partitions := [
            partition for partition in partitions if exists(spark, partition)
        ]:
            existing_ids = spark.read.schema("conn_id bigint").parquet(
                *existing_partitions
            )
            new_df = new_df.join(existing_ids, "conn_id", "left_anti")
        # The v2 committer makes files visible on task commit. With the default committer, a crash
        # could hide them from the lookup above and the next batch would still publish them.
        (
            new_df.withColumn("timing", timing)
            .repartitionByRange("log_date", xxhash64("conn_id"))
            .write.option("mapreduce.fileoutputcommitter.algorithm.version", 2)
            .partitionBy("log_date")
            .parquet(path, mode="append")
        )

    run(
        {"connections": foreach_batch(connections, append_new_connections)},
        folder,
        interval,
    )
    return stored_connections(connections.sparkSession, folder)


def hourly_profile_table(spark: SparkSession, folder: str) -> MergeTable:
    """Open the output table of `keep_hourly_profile`."""
    schema = "hour_start timestamp, protocol_type string, flag string, n bigint, n_attack bigint"
    strategy = upsert_strategy("hour_start", "protocol_type", "flag")
    return MergeTable(spark, f"{folder}/hourly_profile", schema, strategy)


def keep_hourly_profile(
    connections: DataFrame, folder: str, interval: str | None = None
) -> DataFrame:
    """Count connections and attacks per UTC hour, protocol and flag; late rows update their hour."""
    profile = (
        connections.dropna(subset="logged_at")
        .groupBy(window("logged_at", "1 hour"), "protocol_type", "flag")
        .agg(count("*").alias("n"), count_if(is_attack()).alias("n_attack"))
        .selectExpr(
            "window.start AS hour_start", "protocol_type", "flag", "n", "n_attack"
        )
    )
    table = hourly_profile_table(connections.sparkSession, folder)
    run({"hourly_profile": upsert_into(profile, table)}, folder, interval)
    return table.read()


def burst_table(spark: SparkSession, folder: str) -> MergeTable:
    """Open the output table of `keep_attack_bursts`."""
    schema = "sensor_id bigint, first_at timestamp, last_at timestamp, n bigint"
    strategy = MergeStrategy(("sensor_id",), join_bursts)
    return MergeTable(spark, f"{folder}/attack_bursts", schema, strategy)


def keep_attack_bursts(
    connections: DataFrame, folder: str, interval: str | None = None
) -> DataFrame:
    """Sessionize attacks into bursts per sensor; a late row may merge two published bursts.

    Spark's built-in session windows would require a watermark and therefore drop late rows.
    """
    table = burst_table(connections.sparkSession, folder)

    def merge_batch(batch_df: DataFrame, delivery: str) -> None:
        table.merge(attack_bursts(batch_df), delivery)

    events = connections.select("sensor_id", "logged_at", "label")
    run({"attack_bursts": foreach_batch(events, merge_batch)}, folder, interval)
    return table.read()


def score_connection_lines(
    lines: DataFrame, model_path: str, folder: str, interval: str | None = None
) -> DataFrame:
    """Score lines with a saved classifier, appending `score` and `is_attack` to `<folder>/scores`.

    The first run copies the model into `folder`, so retraining cannot change the scores
    mid-stream. Malformed lines are written to `<folder>/quarantine`.
    """
    spark = lines.sparkSession
    pinned_model_path = f"{folder}/model"
    if not exists(spark, f"{folder}/checkpoints"):
        LinearModel.load(spark, model_path).save(spark, pinned_model_path, replace=True)
    scored_df = LinearModel.load(spark, pinned_model_path).predict(
        TRAFFIC_FORMAT.records(lines)
    )
    flagged_df = scored_df.withColumn("is_attack", col("prediction") == 0).drop(
        "prediction"
    )
    sinks = {
        "scores": append_to(flagged_df, f"{folder}/scores"),
        "quarantine": append_to(TRAFFIC_FORMAT.rejects(lines), f"{folder}/quarantine"),
    }
    run(sinks, folder, interval)
    return spark.read.schema(flagged_df.schema).parquet(f"{folder}/scores")
