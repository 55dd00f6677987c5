"""Tests that queries return the same rows when lost shuffle output is recomputed."""

import threading
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

import pytest

from tallymill.llm import queries
from tallymill.sources.tables import load_table
from tests.support import rows

QUERIES = (
    queries.simhash_groups,
    queries.source_mix,
    queries.repeat_removal,
    queries.quality_verdicts,
    queries.token_file_round_trip,
    queries.top_inner_products,
    queries.shuffled_shards,
    queries.warc_round_trip,
    queries.url_verdicts,
)
POLL_SECONDS = 0.02
TIMEOUT_SECONDS = 300


@contextmanager
def losing_shuffle_output(spark):
    """Simulate executor loss by unregistering one map output from each completed shuffle."""
    jvm_context = spark.sparkContext._jsc.sc()
    tracker = jvm_context.env().mapOutputTracker()
    shuffle_server_id = jvm_context.env().blockManager().shuffleServerId()
    first_id = jvm_context.newShuffleId() + 1
    lost_ids = set()
    stop_event = threading.Event()

    def is_complete(shuffle_id):
        missing_partitions = tracker.findMissingPartitions(shuffle_id)
        return missing_partitions.isDefined() and missing_partitions.get().isEmpty()

    def remove_map_outputs():
        completed_ids = []
        # Delay removal by one poll so the scheduler has also seen the map output.
        while not stop_event.wait(POLL_SECONDS):
            for shuffle_id in completed_ids:
                status = tracker.shuffleStatuses().get(shuffle_id)
                if status.isDefined() and (
                    n_outputs := status.get().numAvailableMapOutputs()
                ):
                    status.get().removeMapOutput(
                        shuffle_id % n_outputs, shuffle_server_id
                    )
                    lost_ids.add(shuffle_id)
            registered_ids = set(
                map(int, tracker.shuffleStatuses().keys().mkString(" ").split())
            )
            completed_ids = [
                sid
                for sid in registered_ids - lost_ids
                if sid >= first_id and is_complete(sid)
            ]

    with ThreadPoolExecutor(1) as pool:
        removal_future = pool.submit(remove_map_outputs)
        try:
            yield lost_ids
        finally:
            stop_event.set()
        removal_future.result()


def run_all(spark, tables_dir):
    def collect_rows(query):
        return rows(query(spark, tables_dir))

    with ThreadPoolExecutor(len(QUERIES)) as pool:
        try:
            return dict(
                zip(QUERIES, pool.map(collect_rows, QUERIES, timeout=TIMEOUT_SECONDS))
            )
        except TimeoutError:
            spark.sparkContext.cancelAllJobs()
            raise


@pytest.fixture(scope="module")
def both_runs(spark, tables, tmp_path_factory):
    """Return each query's rows on multi-file tables, without and with shuffle output loss."""
    tables_dir = str(tmp_path_factory.mktemp("several-files"))
    for name in ("documents", "labels", "pages", "embeddings"):
        load_table(spark, tables, name).repartition(3).write.parquet(
            f"{tables_dir}/{name}.parquet"
        )
    baseline_results = run_all(spark, tables_dir)
    with losing_shuffle_output(spark) as lost_shuffle_ids:
        recovered_results = run_all(spark, tables_dir)
    assert len(lost_shuffle_ids) > len(QUERIES)
    return baseline_results, recovered_results


@pytest.mark.parametrize("query", QUERIES)
def test_results_are_unchanged_after_shuffle_output_loss(both_runs, query):
    baseline_results, recovered_results = both_runs
    assert recovered_results[query] == baseline_results[query] != []
