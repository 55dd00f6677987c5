import pytest
from pyspark.sql import SparkSession

from tests import awkward_rows, support

SESSION_SETTINGS = {
    "spark.sql.shuffle.partitions": "8",
    "spark.driver.memory": "6g",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # A half-hour UTC offset exposes any dependence on the session time zone.
    "spark.sql.session.timeZone": "Asia/Kolkata",
    # The remaining settings reduce overhead for the thousands of tiny jobs that the tests run.
    "spark.buffer.pageSize": "2m",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "3000",
    "spark.sql.ui.explainMode": "simple",
}


def pytest_addoption(parser):
    parser.addoption(
        "--scale",
        default="sf0.001",
        help="the folder under TEST_DATA_DIR that the queries run on",
    )


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        SparkSession.builder.master("local[*]")
        .config(map=SESSION_SETTINGS)
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if session.sparkContext.getCheckpointDir() is None:
        session.sparkContext.setCheckpointDir(
            str(tmp_path_factory.mktemp("checkpoints"))
        )
    return session


@pytest.fixture(scope="session")
def tables(request):
    """Return the directory containing the sample tables."""
    return support.data_folder(request.config.getoption("--scale"))


@pytest.fixture(scope="session")
def awkward_tables(spark, tmp_path_factory):
    """Write the small edge-case tables and return their directory."""
    return support.write_tables(
        spark, tmp_path_factory.mktemp("awkward"), awkward_rows.TABLES
    )


@pytest.fixture(scope="session")
def empty_tables(spark, tmp_path_factory):
    """Return a directory in which every table except `start_centroids` is empty."""
    rows_by_table = dict.fromkeys(awkward_rows.TABLES, ())
    rows_by_table["start_centroids"] = awkward_rows.TABLES["start_centroids"]
    return support.write_tables(spark, tmp_path_factory.mktemp("empty"), rows_by_table)


@pytest.fixture(scope="module", params=["tables", "awkward_tables"])
def folder(request):
    """Parametrize a test over the sample tables and the edge-case tables."""
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def run(request, spark, tables, awkward_tables):
    """Yield a runner for named queries. Queries in the module's `RUN_AHEAD` start immediately."""
    # A separate session isolates these queries from config changes made by other tests.
    session = spark.newSession()
    with support.Runner(
        session, request.module.RUN_AHEAD, [tables, awkward_tables]
    ) as runner:
        yield runner


@pytest.fixture
def as_if_large(spark):
    """Simulate large data: split groups and disable broadcasts and shuffle partition coalescing."""
    with support.settings(spark, support.LARGE_DATA_SETTINGS):
        yield


@pytest.fixture(params=["small", "large"])
def either_layout(request):
    """Run a test once with the default settings and once with `as_if_large`."""
    if request.param == "large":
        request.getfixturevalue("as_if_large")
