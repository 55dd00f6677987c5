"""SparkSession setup for the CLI. Library functions use the caller's session."""

from pyspark.sql import SparkSession

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
}


def create_session(app_name: str) -> SparkSession:
    """Get or create a session with `SETTINGS`; all other configuration comes from the cluster."""
    return SparkSession.builder.appName(app_name).config(map=SETTINGS).getOrCreate()
