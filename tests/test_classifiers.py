"""Test classifiers against brute-force references and evaluate them on held-out connections."""

import numpy as np
import pytest
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LinearSVC
from pyspark.ml.feature import VectorAssembler
from pyspark.sql.functions import spark_partition_id

from tallymill import limits
from tallymill.operators.classification import wide
from tallymill.operators.classification.svm import LinearModel, fit_svm
from tallymill.plans import classifiers, streams
from tallymill.plans.inputs import LABELLED_CONNECTIONS_SQL, PARSED_TRAFFIC_SQL
from tallymill.sources.schemas import NUMERIC_FIELDS, TRAFFIC_FEATURES
from tallymill.sources.tables import create_small_df
from tests import awkward_rows, brute_force
from tests.support import (
    make_connection_row,
    data_folder,
    frame,
    rows,
    run_sql,
    settings,
    write_tables,
)

FEATURES = list(TRAFFIC_FEATURES)
EXAMPLES_SCHEMA = "duration long, src_bytes long, dst_bytes long, target int"

RUN_AHEAD = [
    classifiers.svm_fit_weights,
    classifiers.svm_predict_heldout,
    classifiers.svm_predict,
    classifiers.filter_columns_equal,
    classifiers.classification_accuracy,
    classifiers.classification_roc_auc,
    classifiers.intrusion_classifier_job,
    classifiers.svm_detection_by_label,
    streams.stream_intrusion_scoring,
    classifiers.svm_penalty_search,
    classifiers.svm_all_features,
    classifiers.attack_type_classifier,
    classifiers.connection_clusters,
]


def load_labelled_rows(folder):
    return run_sql(folder, LABELLED_CONNECTIONS_SQL).df().dropna(subset=FEATURES)


def load_finite_rows(folder):
    labelled_pdf = load_labelled_rows(folder)
    numeric_pdf = labelled_pdf[list(NUMERIC_FIELDS)].astype(float)
    return labelled_pdf[np.isfinite(numeric_pdf).all(axis=1)].drop_duplicates("conn_id")


def load_log_rows(folder):
    logs_pdf = run_sql(folder, PARSED_TRAFFIC_SQL).df()
    return logs_pdf.assign(target=(logs_pdf.label == "normal.").astype(int))


@pytest.fixture(scope="module")
def stored(tables):
    return load_labelled_rows(tables)


def compute_scores(pdf, weights, intercept):
    return pdf[FEATURES].to_numpy(float) @ np.asarray(weights) + intercept


def hinge_loss(pdf, weights, intercept):
    signs = 2 * pdf.target.to_numpy(float) - 1
    return np.maximum(1 - signs * compute_scores(pdf, weights, intercept), 0).mean()


def min_hinge_loss(pdf):
    """Compute the minimum mean hinge loss using iteratively reweighted least squares."""
    signs = 2 * pdf.target.to_numpy(float)[:, None] - 1
    signed_design = (
        np.column_stack([pdf[FEATURES].to_numpy(float), np.ones(len(pdf))]) * signs
    )
    weights = np.zeros(4)
    for _ in range(500):
        slack = np.maximum(np.abs(1 - signed_design @ weights), 1e-6)
        weighted_design = signed_design.T / slack
        weights = np.linalg.solve(
            weighted_design @ signed_design, weighted_design @ (1 + slack)
        )
    return hinge_loss(pdf, weights[:3], weights[3])


def make_examples_df(spark, pdf, *extra_rows):
    return create_small_df(
        spark,
        [*pdf[[*FEATURES, "target"]].values.tolist(), *extra_rows],
        EXAMPLES_SCHEMA,
    )


def assert_linear(pdf):
    """Assert that all scores come from a single linear function of the three features."""
    design = np.column_stack([pdf[FEATURES].to_numpy(float), np.ones(len(pdf))])
    assert np.allclose(
        design @ np.linalg.lstsq(design, pdf.score)[0], pdf.score, atol=1e-6
    )


def check_split_and_get_test_rows(result, expected_rows, prediction_columns):
    """Assert that each expected row is in exactly one split, then return the test rows."""
    assert sorted(result.conn_id) == sorted(expected_rows.conn_id.unique())
    is_test = result.split == "test"
    assert (is_test | (result.split == "train")).all()
    assert is_test.mean() == pytest.approx(0.3, abs=0.02 + 2 / len(result) ** 0.5)
    assert all(
        (result[column].notna() == is_test).all() for column in prediction_columns
    )
    return result[is_test]


def test_svm_fit_reaches_near_minimum_hinge_loss(run, tables):
    labelled_pdf = load_labelled_rows(tables)
    result = frame(run(classifiers.svm_fit_weights, tables)).set_index("term")
    loss = hinge_loss(labelled_pdf, result.weight[FEATURES], result.weight["intercept"])
    assert (result.n_rows == len(labelled_pdf)).all()
    assert np.allclose(result.mean_loss, loss)
    assert loss < min_hinge_loss(labelled_pdf) + 0.005


@pytest.mark.parametrize(
    "outlier", [(0, 200, 5 * 10**9, 1), (0, 5 * 10**9, 900, 1), (0, 200, 5 * 10**15, 1)]
)
def test_svm_fit_converges_with_extreme_outlier(spark, stored, outlier):
    model = fit_svm(make_examples_df(spark, stored, outlier), FEATURES)
    assert (
        hinge_loss(stored, model.weights, model.intercept)
        < min_hinge_loss(stored) + 0.02
    )


def test_feature_varying_in_only_one_class_has_bounded_weight(spark, stored, caplog):
    model = fit_svm(
        make_examples_df(spark, stored.assign(duration=0), (1, 200, 900, 1)), FEATURES
    )
    assert 0 < model.weights[0] < 1000
    assert not caplog.records


def test_regularization_matches_mllib(spark, stored):
    examples_df = make_examples_df(spark, stored)
    model = fit_svm(examples_df, FEATURES, penalty=0.5)
    assembled_df = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(
        examples_df
    )
    mllib_model = LinearSVC(labelCol="target", regParam=0.5, maxIter=30).fit(
        assembled_df
    )

    def objective(weights, intercept):
        scaled_weights = np.asarray(weights) * stored[FEATURES].std().to_numpy(float)
        return hinge_loss(stored, weights, intercept) + 0.25 * (scaled_weights**2).sum()

    expected = objective(mllib_model.coefficients.toArray(), mllib_model.intercept)
    assert objective(model.weights, model.intercept) == pytest.approx(
        expected, abs=0.005
    )


@pytest.mark.parametrize(
    "examples",
    [
        [(7, 1, 10, 0), (7, 2, 20, 0), (7, 1, 30, 1), (7, 2, 50, 1)],
        [(0, 10**12 + i, 10**12 + i, int(i > 4)) for i in range(10)],
        [(1, 2, 3, 1), (4, 5, 9, 1)],
        [(1, 2, 3, 0)],
    ],
    ids=["constant feature", "equal features far from zero", "one class", "one row"],
)
def test_linearly_separable_rows_are_classified_correctly(spark, examples):
    examples_df = create_small_df(spark, examples, EXAMPLES_SCHEMA)
    predictions_df = fit_svm(examples_df, FEATURES).predict(examples_df)
    assert rows(predictions_df.filter("target != prediction")) == []


def test_model_save_load_round_trip(spark, tmp_path):
    model = LinearModel(("a", "b"), (0.1 + 0.2, -1e-300), 1 / 3)
    model.save(spark, str(tmp_path / "model"))
    assert LinearModel.load(spark, str(tmp_path / "model")) == model


def test_zero_score_is_classified_as_attack(spark):
    features_df = create_small_df(spark, [(0,), (1,), (2,)], "a int")
    assert rows(LinearModel(("a",), (2.0,), -2.0).predict(features_df)) == [
        (0, -2.0, 0),
        (1, 0.0, 0),
        (2, 2.0, 1),
    ]


def test_held_out_predictions_and_metrics(run, folder):
    labelled_pdf = load_labelled_rows(folder)
    result = frame(run(classifiers.svm_predict_heldout, folder))
    test_pdf = check_split_and_get_test_rows(
        result, labelled_pdf, ["score", "prediction"]
    )
    assert_linear(test_pdf.merge(labelled_pdf))
    assert (test_pdf.prediction == (test_pdf.score > 0)).all()
    is_correct = test_pdf.prediction == test_pdf.target
    assert is_correct.mean() > 0.8

    assert run(classifiers.svm_predict, folder).count() == len(test_pdf)
    assert run(classifiers.filter_columns_equal, folder).count() == is_correct.sum()
    assert (
        run(classifiers.classification_accuracy, folder).first().accuracy
        == is_correct.mean()
    )
    auc = run(classifiers.classification_roc_auc, folder).first().roc_auc
    assert auc == pytest.approx(brute_force.roc_auc(test_pdf.score, test_pdf.target))


@pytest.mark.parametrize(
    "query", [classifiers.svm_predict_heldout, classifiers.svm_all_features]
)
def test_held_out_row_does_not_leak_into_training(
    spark, awkward_tables, tmp_path, query
):
    scores_before = (
        frame(query(spark, awkward_tables)).dropna().set_index("conn_id").score
    )
    changed_id = int(scores_before.index.max())
    other_rows = [row for row in awkward_rows.CONNECTIONS if row[0] != changed_id]
    outlier = make_connection_row(
        changed_id, dst_bytes=10**12, service="unheard of", label="flood."
    )
    folder = write_tables(spark, tmp_path, {"connections": [*other_rows, outlier]})
    scores_after = frame(query(spark, folder)).dropna().set_index("conn_id").score
    assert np.isfinite(scores_after[changed_id])
    assert np.allclose((scores_after - scores_before).drop(changed_id), 0, atol=1e-4)


def test_classifier_job_metrics_are_consistent_with_weights(run, folder):
    logs_pdf = load_log_rows(folder)
    (report,) = run(classifiers.intrusion_classifier_job, folder).collect()
    assert (report.n_rows, report.n_normal) == (len(logs_pdf), logs_pdf.target.sum())
    assert report.n_train / len(logs_pdf) == pytest.approx(
        0.7, abs=0.02 + 2 / len(logs_pdf) ** 0.5
    )
    scores = compute_scores(logs_pdf, report.weights, report.intercept)
    tolerance = 0.02 + 3 / (report.n_rows - report.n_train) ** 0.5
    assert report.accuracy == pytest.approx(
        ((scores > 0) == logs_pdf.target).mean(), abs=tolerance
    )
    assert report.roc_auc == pytest.approx(
        brute_force.roc_auc(scores, logs_pdf.target), abs=tolerance
    )


def test_detection_counts_are_consistent_with_weights(run, folder):
    logs_pdf = load_log_rows(folder)
    result = frame(run(classifiers.svm_detection_by_label, folder)).sort_values("label")
    predictions_pdf = logs_pdf.assign(
        flagged=compute_scores(logs_pdf, result.weights[0], result.intercept[0]) <= 0
    )
    expected = predictions_pdf.groupby("label").flagged.agg(["size", "sum", "mean"])
    assert np.allclose(result[["n", "n_flagged", "flagged_share"]], expected)


def test_streamed_lines_are_scored_once_by_one_model(run, folder):
    logs_pdf = load_log_rows(folder)
    scored_pdf = frame(run(streams.stream_intrusion_scoring, folder))
    assert sorted(scored_pdf.line_id) == sorted(logs_pdf.line_id)
    scored_pdf = scored_pdf.merge(logs_pdf)
    assert_linear(scored_pdf)
    assert (scored_pdf.is_attack == (scored_pdf.score <= 0)).all()


def test_detects_attacks_in_sample_logs(run, tables):
    report = run(classifiers.intrusion_classifier_job, tables).first()
    assert min(report.accuracy, report.roc_auc) > 0.8

    by_label = frame(run(classifiers.svm_detection_by_label, tables)).set_index("label")
    attacks = by_label.drop("normal.")
    assert by_label.flagged_share["normal."] < 0.3
    assert attacks.n_flagged.sum() / attacks.n.sum() > 0.8

    scored_pdf = frame(run(streams.stream_intrusion_scoring, tables)).merge(
        load_log_rows(tables)
    )
    assert (scored_pdf.is_attack == (scored_pdf.target == 0)).mean() > 0.8


def test_penalty_search_selects_highest_validation_auc(run, tables):
    labelled_pdf = load_labelled_rows(tables)
    result = frame(run(classifiers.svm_penalty_search, tables)).sort_values("penalty")
    deduped_pdf = labelled_pdf.drop_duplicates("conn_id")
    assert [float(penalty) for penalty in result.penalty] == [0, 0.01, 0.1, 0.5, 2]
    assert (result.n_rows == len(deduped_pdf)).all()
    assert result.index[result.is_best].tolist() == [result.validation_auc.idxmax()]
    for row in result.itertuples():
        overall_auc = brute_force.roc_auc(
            compute_scores(deduped_pdf, row.weights, row.intercept), deduped_pdf.target
        )
        assert row.validation_auc == pytest.approx(
            overall_auc, abs=0.02 + 6 / len(deduped_pdf) ** 0.5
        )
    scaled_weights = np.stack(result.weights) * deduped_pdf[FEATURES].std().to_numpy(
        float
    )
    assert (np.diff(np.linalg.norm(scaled_weights, axis=1)) < 0).all()


def test_all_features_svm_meets_higher_accuracy_threshold(run, folder):
    finite_pdf = load_finite_rows(folder)
    result = frame(run(classifiers.svm_all_features, folder))
    test_pdf = check_split_and_get_test_rows(
        result, finite_pdf, ["score", "prediction"]
    )
    assert (test_pdf.prediction == (test_pdf.score > 0)).all()
    assert (test_pdf.prediction == test_pdf.target).mean() > (
        0.94 if len(result) >= 5000 else 0.85
    )


def test_all_features_svm_exceeds_94_percent_accuracy_on_larger_dataset(spark):
    result = frame(classifiers.svm_all_features(spark, data_folder("sf0.01")))
    assert len(result) >= 5000
    assert (result.prediction == result.target)[result.split == "test"].mean() > 0.94


def test_rejects_too_many_categories_before_fitting(spark, monkeypatch):
    examples_df = create_small_df(
        spark, [(0, flag, 1) for flag in "abc"], "n int, flag string, target int"
    )
    monkeypatch.setattr(wide, "MAX_CATEGORIES", 2)
    monkeypatch.delattr(wide, "Pipeline")
    with pytest.raises(ValueError, match="at most 2 categories"):
        wide.fit_wide_svm(examples_df, ["n"], ["flag"])


def test_logs_non_convergence_at_max_iterations(spark, caplog):
    input_rows = [(n, "abc"[n % 3], int(n % 7 > 2)) for n in range(40)]
    examples_df = create_small_df(spark, input_rows, "n int, label string, target int")
    wide.fit_wide_svm(examples_df, ["n"], ["label"], max_iterations=1)
    wide.fit_label_classifier(examples_df, ["n", "target"], max_iterations=1)
    assert caplog.text.count("not settled after 1 iterations") == 2


def test_training_rows_are_partitioned_evenly_across_cores(spark, monkeypatch):
    original_fit = Pipeline.fit
    partition_sizes = []
    n_cores = spark.sparkContext.defaultParallelism

    def fit_spy(pipeline, examples_df):
        partition_sizes.append(
            rows(examples_df.groupBy(spark_partition_id()).count(), "count")
        )
        return original_fit(pipeline, examples_df)

    monkeypatch.setattr(Pipeline, "fit", fit_spy)
    ids_df = spark.range(40 * n_cores, numPartitions=1)
    examples_df = ids_df.selectExpr(
        "id AS n", "string(id % 3) AS label", "int(id % 2) AS target"
    )
    with settings(spark, {limits.GROUP_ROWS_KEY: "30"}):
        wide.fit_label_classifier(examples_df, ["n"], max_iterations=1)
        wide.fit_wide_svm(examples_df, ["n"], ["label"], max_iterations=1)
    assert partition_sizes == [[(20,)] * 2 * n_cores] * 2


def test_saved_model_distinguishes_null_empty_and_padded_categories(spark, tmp_path):
    input_rows = [(0, None, 1), (0, "", 0), (0, "null", 0), (0, "a", 1), (0, "a ", 0)]
    examples_df = create_small_df(spark, input_rows, "n int, flag string, target int")
    wide.fit_wide_svm(examples_df, ["n"], ["flag"]).save(str(tmp_path / "model"))
    predictions_df = wide.predict_wide_svm(
        PipelineModel.load(str(tmp_path / "model")), examples_df
    )
    assert rows(predictions_df, "flag", "prediction") == rows(
        examples_df, "flag", "target"
    )


def test_attack_types_are_predicted_from_training_labels(run, folder):
    finite_pdf = load_finite_rows(folder)
    result = frame(run(classifiers.attack_type_classifier, folder))
    test_pdf = check_split_and_get_test_rows(
        result, finite_pdf.dropna(subset="label"), ["predicted_label"]
    )
    assert test_pdf.predicted_label.isin(result.label[result.split == "train"]).all()
    assert (test_pdf.predicted_label == test_pdf.label).mean() > 0.85


@pytest.mark.parametrize("label", ["normal.", "flood."])
def test_wide_classifiers_handle_single_class(spark, run, tmp_path, label):
    single_class_rows = [
        make_connection_row(conn_id, label=label, hot=conn_id) for conn_id in range(20)
    ]
    folder = write_tables(spark, tmp_path, {"connections": single_class_rows})
    predictions_pdf = frame(run(classifiers.svm_all_features, folder)).dropna()
    assert (predictions_pdf.prediction == predictions_pdf.target).all()
    labels_pdf = frame(run(classifiers.attack_type_classifier, folder)).dropna()
    assert set(labels_pdf.predicted_label) == {label}


def test_connection_cluster_metrics_are_consistent_with_centroids(run, folder):
    finite_pdf = load_finite_rows(folder)
    result = frame(run(classifiers.connection_clusters, folder)).sort_values(
        "cluster_id"
    )
    features = finite_pdf[list(NUMERIC_FIELDS)].to_numpy(float)
    stddevs = features.std(axis=0)
    scaled_features = (features - features.mean(axis=0)) / np.where(
        stddevs > 0, stddevs, 1
    )
    sq_distances = brute_force.squared_distances(
        scaled_features, np.stack(result.centre)
    )

    assert result.cluster_id.tolist() == list(range(8))
    for cluster in result.itertuples():
        is_member = sq_distances.argmin(axis=1) == cluster.cluster_id
        member_sq_distances = sq_distances[is_member, cluster.cluster_id]
        assert (cluster.n, cluster.n_rows) == (is_member.sum(), len(finite_pdf))
        assert cluster.n_attack == (finite_pdf.target[is_member] == 0).sum()
        assert cluster.sse == pytest.approx(member_sq_distances.sum(), abs=1e-6)
        assert cluster.max_distance == pytest.approx(
            member_sq_distances.max() ** 0.5, abs=1e-6
        )
    assert result.sse.sum() < 0.85 * (scaled_features**2).sum()


def test_too_few_distinct_connections_leave_clusters_empty(spark, run, tmp_path):
    input_rows = [make_connection_row(i, hot=i % 2, serror_rate=0.1) for i in range(7)]
    folder = write_tables(spark, tmp_path, {"connections": input_rows})
    result = frame(run(classifiers.connection_clusters, folder))
    assert sorted(result.n) == [0] * 6 + [3, 4]
    assert (result.max_distance.isna() == (result.n == 0)).all()
    assert all(np.count_nonzero(centre) == 1 for centre in result.centre)
