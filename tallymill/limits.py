"""Size limits that control join strategy and partitioning, read from the Spark session config."""

from pyspark.sql import SparkSession

BROADCAST_BYTES_KEY = "spark.tallymill.broadcastBytes"
GROUP_ROWS_KEY = "spark.tallymill.groupRows"


def get_max_broadcast_bytes(spark: SparkSession) -> int:
    """Return the broadcast threshold in bytes. Larger lookup tables use a shuffle join."""
    return int(spark.conf.get(BROADCAST_BYTES_KEY, str(64 * 1024 * 1024)))


def get_max_group_rows(spark: SparkSession) -> int:
    """Return the maximum rows per group (e.g. source, user, file) that a task handles at once."""
    return int(spark.conf.get(GROUP_ROWS_KEY, "100000"))
