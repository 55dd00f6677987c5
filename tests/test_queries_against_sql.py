"""Compare every query that has a SQL equivalent against that SQL's result in DuckDB."""

from functools import cache

import pytest

from tallymill.plans import (
    classifiers,
    clustering,
    connections,
    feeds,
    files,
    numbers,
    ratings,
    streams,
    text,
)
from tallymill.plans.catalog import discover_queries
from tallymill.sources.scratch import checkpoint
from tests.support import LARGE_DATA_SETTINGS, Runner, assert_matches_sql, settings

EXPECTED_SQL = {
    classifiers.connection_features: classifiers.LINE_FEATURES_SQL,
    classifiers.majority_baseline_accuracy: classifiers.MAJORITY_BASELINE_SQL,
    classifiers.feature_roc_auc: classifiers.FEATURE_ROC_AUC_SQL,
    classifiers.roc_curve_points: classifiers.ROC_CURVE_SQL,
    classifiers.binary_label: classifiers.TARGETS_SQL,
    classifiers.assemble_features: classifiers.STORED_FEATURES_SQL,
    clustering.kmeans_k5_job: clustering.FIVE_FEED_CLUSTERS_SQL,
    clustering.kmeans_warm_start_job: clustering.COLD_AND_WARM_RUN_SQL,
    clustering.kmeans_k8_job: clustering.EIGHT_FEED_CLUSTERS_SQL,
    clustering.kmeans_assign_points: clustering.NEAREST_GRID_POINT_SQL,
    clustering.kmeans_single_round: clustering.SINGLE_ITERATION_SQL,
    clustering.kmeans_convergence_history: clustering.CONVERGENCE_HISTORY_SQL,
    clustering.kmeans_resume_after_stop: clustering.RESUMED_FIT_SQL,
    clustering.kmeans_choose_k: clustering.ERROR_BY_K_SQL,
    clustering.kmeans_silhouette: clustering.SILHOUETTES_SQL,
    clustering.kmeans_farthest_points: clustering.FARTHEST_POINTS_SQL,
    clustering.kmeans_per_source: clustering.CLUSTERS_PER_SOURCE_SQL,
    clustering.euclidean_distance: clustering.ORIGIN_DISTANCES_SQL,
    clustering.kmeans_assign: clustering.NEAREST_INITIAL_CENTROID_SQL,
    clustering.kmeans_update: clustering.UPDATED_CENTROIDS_SQL,
    clustering.kmeans_shift: clustering.FIRST_SHIFTS_SQL,
    clustering.kmeans_fit_k5: clustering.FIVE_CLUSTERS_SQL,
    clustering.kmeans_fit_k8: clustering.EIGHT_CLUSTERS_SQL,
    connections.connection_profile_job: connections.LOG_PROFILES_SQL,
    connections.connections_preview: connections.PREVIEW_SQL,
    connections.attack_share_by_service: connections.ATTACK_SHARES_SQL,
    connections.connection_feature_statistics: connections.FEATURE_STATISTICS_SQL,
    connections.project_columns: connections.CORE_FIELDS_SQL,
    connections.filter_equals: connections.SF_CONNECTIONS_SQL,
    connections.mean_by_key: connections.TRAFFIC_MEANS_SQL,
    connections.value_counts: connections.CATEGORY_COUNTS_SQL,
    connections.value_counts_where: connections.SF_LABEL_COUNTS_SQL,
    connections.sort_by_count: connections.SERVICE_RANKING_SQL,
    connections.head_rows: connections.FIRST_LINES_SQL,
    feeds.ratings_csv_ingest: feeds.RATING_RECORDS_SQL,
    feeds.points_ingest: feeds.POINT_AUDIT_SQL,
    feeds.salaries_ingest: feeds.SALARY_AUDIT_SQL,
    feeds.connections_ingest: feeds.CONNECTION_RECORDS_SQL,
    feeds.feed_validation_report: feeds.FEED_VALIDATION_SQL,
    feeds.scan_points: feeds.POINT_RECORDS_SQL,
    feeds.scan_key_values: feeds.SALARY_RECORDS_SQL,
    feeds.scan_named_fields: feeds.CONNECTION_RECORDS_SQL,
    feeds.cast_columns: feeds.TRAFFIC_RECORDS_SQL,
    files.text_folder_scan: files.LINES_BY_FILE_SQL,
    files.points_sequencefile_roundtrip: files.STORED_COORDINATES_SQL,
    files.text_folder_archive: files.NUMBERED_LINES_SQL,
    files.scan_text_lines: files.PROSE_LINES_SQL,
    files.scan_gzip_text: files.LOG_LINES_SQL,
    files.scan_csv_infer: files.RATING_TRIPLES_SQL,
    files.sink_key_value_text: files.SALARY_KEY_VALUES_SQL,
    files.scan_points_sequencefile: files.FEED_COORDINATES_SQL,
    numbers.parity_count_job: numbers.PARITY_COUNTS_SQL,
    numbers.salary_total_job: numbers.SALARY_TOTALS_SQL,
    numbers.integers_split_by_parity: numbers.NUMBERS_BY_PARITY_SQL,
    numbers.department_salary_summary: numbers.SALARY_SUMMARY_SQL,
    numbers.filter_parity: numbers.ODD_NUMBERS_SQL,
    numbers.parity_counts: numbers.PARITY_COUNTS_SQL,
    numbers.sum_by_key: numbers.SALARY_TOTALS_SQL,
    ratings.rating_leaders_job: ratings.TOP_BY_AVG_RATING_SQL,
    ratings.ratings_delivery_upsert: ratings.RATING_CHANGES_SQL,
    ratings.mean_ratings_by_key: ratings.RATING_DISTRIBUTIONS_SQL,
    ratings.rating_baseline_mae: ratings.BASELINE_ERRORS_SQL,
    ratings.recommend_best_rated_unseen: ratings.TOP_RATED_UNSEEN_SQL,
    ratings.top_items_by_mean: ratings.TOP_MOVIES_SQL,
    ratings.top_users_by_mean: ratings.TOP_USERS_SQL,
    ratings.regression_mae: ratings.MOVIE_MEAN_ERROR_SQL,
    streams.stream_word_counts: streams.RUNNING_WORD_COUNTS_SQL,
    streams.stream_salary_totals: streams.RUNNING_SALARY_TOTALS_SQL,
    streams.stream_movie_means: streams.LATEST_RATING_MEANS_SQL,
    streams.stream_connections_ingest: streams.CONNECTION_TIMING_SQL,
    streams.stream_hourly_connection_profile: streams.HOURLY_PROFILE_SQL,
    streams.stream_attack_bursts: streams.ATTACK_BURSTS_SQL,
    streams.stream_cluster_totals: streams.CLUSTER_WINDOWS_SQL,
    text.line_count_job: text.LINE_COUNT_SQL,
    text.word_report_job: text.WORD_REPORT_SQL,
    text.word_counts_incremental_merge: text.WORD_FIRST_LAST_SEEN_SQL,
    text.word_tokens: text.WORD_POSITIONS_SQL,
    text.word_frequency_table: text.RANKED_VOCABULARY_SQL,
    text.watch_word_counts: text.WATCH_WORD_COUNTS_SQL,
    text.file_text_statistics: text.FILE_STATISTICS_SQL,
    text.top_words_by_language: text.TOP_WORDS_BY_LANGUAGE_SQL,
    text.approx_frequent_words: text.FREQUENT_WORDS_SQL,
    text.filter_in_list: text.KEYWORD_POSITIONS_SQL,
    text.filter_non_empty: text.NON_EMPTY_TOKENS_SQL,
    text.tokenize_words: text.TOKENS_SQL,
    text.line_count: text.LINE_COUNT_SQL,
    text.keyword_counts: text.KEYWORD_COUNTS_SQL,
    text.word_counts: text.WORD_COUNTS_SQL,
    text.top_words: text.TOP_WORDS_SQL,
    text.bottom_words: text.BOTTOM_WORDS_SQL,
}

OTHER_QUERIES = [
    query for query in discover_queries().values() if query not in EXPECTED_SQL
]


def parametrize_queries(queries):
    return pytest.mark.parametrize("query", queries, ids=lambda query: query.__name__)


@cache
def computed(query):
    """Wrap the query to materialize its result, so it can be fully evaluated ahead of the test."""
    return lambda spark, folder: checkpoint(query(spark, folder))


class TestOnSampleTables:
    @pytest.fixture(scope="class")
    @staticmethod
    def run(spark, tables):
        with Runner(spark, map(computed, EXPECTED_SQL), [tables]) as runner:
            yield runner

    @parametrize_queries(EXPECTED_SQL)
    def test_matches_sql(self, run, tables, query):
        assert_matches_sql(run(computed(query), tables), tables, EXPECTED_SQL[query])


class TestOnEdgeCasesWithLargeDataSettings:
    @pytest.fixture(scope="class")
    @staticmethod
    def run(spark, awkward_tables):
        with settings(spark, LARGE_DATA_SETTINGS):
            with Runner(spark, map(computed, EXPECTED_SQL), [awkward_tables]) as runner:
                yield runner

    @parametrize_queries(EXPECTED_SQL)
    def test_matches_sql(self, run, awkward_tables, query):
        assert_matches_sql(
            run(computed(query), awkward_tables), awkward_tables, EXPECTED_SQL[query]
        )


class TestOnEmptyTables:
    @pytest.fixture(scope="class")
    @staticmethod
    def run(spark, empty_tables):
        with Runner(spark, map(computed, EXPECTED_SQL), [empty_tables]) as runner:
            yield runner

    @parametrize_queries(EXPECTED_SQL)
    def test_matches_sql(self, run, empty_tables, query):
        if query is files.scan_csv_infer:
            pytest.skip("there are no values to infer types from")
        assert_matches_sql(
            run(computed(query), empty_tables), empty_tables, EXPECTED_SQL[query]
        )


class TestQueriesWithoutSql:
    """Check schemas and row counts. Other test modules compare the values against NumPy."""

    @pytest.fixture(scope="class")
    @staticmethod
    def run(spark, awkward_tables, empty_tables):
        with Runner(
            spark, map(computed, OTHER_QUERIES), [awkward_tables, empty_tables]
        ) as runner:
            yield runner

    @parametrize_queries(OTHER_QUERIES)
    def test_edge_case_and_empty_tables_produce_same_schema(
        self, run, awkward_tables, empty_tables, query
    ):
        edge_case = run(computed(query), awkward_tables)
        empty = run(computed(query), empty_tables)
        assert edge_case.dtypes == empty.dtypes
        assert 0 < edge_case.count() >= empty.count()
