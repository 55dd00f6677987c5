"""Queries that train and evaluate network intrusion classifiers."""

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, avg, col, count, count_if, lit

from tallymill.functions.dates import utc_date
from tallymill.functions.labels import target
from tallymill.functions.sampling import assign_split
from tallymill.functions.vectors import double_array_literal
from tallymill.jobs.connections import train_intrusion_classifier
from tallymill.operators import attacks, metrics
from tallymill.operators.classification import examples, svm, wide
from tallymill.operators.classification.tuning import tune_penalty
from tallymill.operators.sampling import union_splits
from tallymill.operators.summaries import feature_values
from tallymill.plans.connections import FEATURE_VALUES_SQL
from tallymill.plans.inputs import (
    LABELLED_CONNECTIONS_SQL,
    PARSED_TRAFFIC_SQL,
    stage_feed_files,
)
from tallymill.sources.line_formats import TRAFFIC_FORMAT
from tallymill.sources.quarantine import parse_lines
from tallymill.sources.schemas import CATEGORY_FIELDS, NUMERIC_FIELDS, TRAFFIC_FEATURES
from tallymill.sources.scratch import run_folder
from tallymill.sources.tables import load_table, create_small_df

_PREDICTION_COLUMNS = ("conn_id", "target", "split", "score", "prediction")


def _load_connections(spark: SparkSession, sf_dir: str) -> DataFrame:
    return load_table(spark, sf_dir, "connections")


def _score_by_bytes(spark: SparkSession, sf_dir: str) -> DataFrame:
    columns = {"score": col("dst_bytes"), "target": target()}
    return _load_connections(spark, sf_dir).withColumns(columns)


def binary_label(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each stored connection's label and binary target."""
    return _load_connections(spark, sf_dir).select(
        "conn_id", "label", target().alias("target")
    )


TARGETS_SQL = f"SELECT conn_id, label, target FROM ({LABELLED_CONNECTIONS_SQL})"


def assemble_features(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assemble the stored connections' traffic features into arrays using VectorAssembler."""
    assembler = VectorAssembler(inputCols=list(TRAFFIC_FEATURES), outputCol="features")
    assembled = assembler.transform(
        examples.filter_complete_examples(_load_connections(spark, sf_dir))
    )
    return assembled.select(
        "conn_id", vector_to_array(assembled.features).alias("features"), "target"
    )


STORED_FEATURES_SQL = f"""
SELECT conn_id, [duration, src_bytes, dst_bytes]::DOUBLE[] AS features, target
FROM ({LABELLED_CONNECTIONS_SQL}) WHERE list_count(features) = 3
"""


def connection_features(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Parse log lines into three numeric features and a target, quarantining malformed lines."""
    lines = load_table(spark, sf_dir, "connection_lines")
    traffic = parse_lines(
        lines, TRAFFIC_FORMAT, run_folder(spark, "connection_quarantine")
    )
    features = array(*TRAFFIC_FEATURES).cast("array<double>")
    return traffic.select(
        "line_id", features.alias("features"), target().alias("target")
    )


LINE_FEATURES_SQL = f"""
SELECT line_id, [duration, src_bytes, dst_bytes]::DOUBLE[] AS features,
       (label = 'normal.')::INT AS target
FROM ({PARSED_TRAFFIC_SQL})
"""


def train_test_split(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Split stored connections 70/30 into train and test, keeping duplicates in the same split."""
    split = assign_split("conn_id", examples.TRAIN_SHARE, examples.SPLIT_SEED)
    return _load_connections(spark, sf_dir).select("conn_id", split.alias("split"))


def intrusion_classifier_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Train a classifier on the gzip connection logs and report the model and its test metrics."""
    input_path = stage_feed_files(spark, sf_dir, "connection_lines", "gzip")
    run_dir = run_folder(spark, "intrusion_classifier")
    return train_intrusion_classifier(
        spark, input_path, f"{run_dir}/quarantine", f"{run_dir}/model"
    )


def svm_fit_weights(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fit and save an SVM on all complete stored connections; return its weights and mean loss."""
    dataset = examples.filter_complete_examples(_load_connections(spark, sf_dir))
    model = svm.fit_svm(dataset, TRAFFIC_FEATURES)
    model.save(spark, run_folder(spark, "svm"))
    train_metrics = dataset.agg(count("*"), avg(model.hinge_loss())).first()
    terms = [
        *zip(model.features, model.weights, strict=True),
        ("intercept", model.intercept),
    ]
    schema = "term string, weight double, n_rows bigint, mean_loss double"
    return create_small_df(spark, [(*term, *train_metrics) for term in terms], schema)


def svm_predict_heldout(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each connection with its split, plus a score and prediction for test rows."""
    train, test = examples.split_examples(
        examples.deduplicate_examples(_load_connections(spark, sf_dir))
    )
    scored = svm.fit_svm(train, TRAFFIC_FEATURES).predict(test)
    return union_splits(train, scored).select(*_PREDICTION_COLUMNS)


def svm_predict(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return scores and predictions for the test connections only."""
    return (
        svm_predict_heldout(spark, sf_dir).filter(col("split") == "test").drop("split")
    )


def filter_columns_equal(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the correctly classified test connections."""
    return svm_predict(spark, sf_dir).filter(col("target") == col("prediction"))


def classification_accuracy(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the classifier's confusion matrix and accuracy on the test set."""
    return metrics.confusion_matrix(svm_predict(spark, sf_dir))


def classification_roc_auc(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the classifier's exact ROC AUC on the test set."""
    return metrics.roc_auc(svm_predict(spark, sf_dir))


def svm_detection_by_label(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fit an SVM on the stored connections and report its per-label detection rate on the logs."""
    model = svm.fit_svm(
        examples.filter_complete_examples(_load_connections(spark, sf_dir)),
        TRAFFIC_FEATURES,
    )
    scored = model.predict(
        TRAFFIC_FORMAT.records(load_table(spark, sf_dir, "connection_lines"))
    )
    n_flagged = count_if(col("prediction") == 0)
    return scored.groupBy("label").agg(
        count("*").alias("n"),
        n_flagged.alias("n_flagged"),
        (n_flagged / count("*")).alias("flagged_share"),
        double_array_literal(model.weights).alias("weights"),
        lit(model.intercept).alias("intercept"),
    )


def svm_penalty_search(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Evaluate five regularization penalties and flag the best by validation ROC AUC."""
    dataset = examples.deduplicate_examples(_load_connections(spark, sf_dir))
    candidates = tune_penalty(dataset, TRAFFIC_FEATURES)
    return candidates.withColumn("penalty", col("penalty").cast("decimal(3,2)"))


def svm_all_features(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fit an SVM on all 41 features and add scores and predictions to the test rows."""
    dataset = examples.deduplicate_examples(
        _load_connections(spark, sf_dir), NUMERIC_FIELDS, CATEGORY_FIELDS
    )
    train, test = examples.split_examples(dataset)
    if train.isEmpty():
        scored = svm.LinearModel((), (), 0.0).predict(test)
    else:
        model = wide.fit_wide_svm(train, NUMERIC_FIELDS, CATEGORY_FIELDS)
        scored = wide.predict_wide_svm(model, test)
    return union_splits(train, scored).select(*_PREDICTION_COLUMNS)


def attack_type_classifier(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict the multiclass label (normal or attack type) of each test connection."""
    labelled = _load_connections(spark, sf_dir).dropna(subset="label")
    dataset = examples.deduplicate_examples(labelled, NUMERIC_FIELDS, ["label"])
    train, test = examples.split_examples(dataset)
    if train.isEmpty():
        predictions = test.withColumn("predicted_label", lit(None).cast("string"))
    else:
        predictions = wide.fit_label_classifier(train, NUMERIC_FIELDS).transform(test)
    return union_splits(train, predictions).select(
        "conn_id", "label", "split", "predicted_label"
    )


def connection_clusters(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group connections into eight clusters without using labels and count the attacks in each."""
    dataset = examples.deduplicate_examples(
        _load_connections(spark, sf_dir), NUMERIC_FIELDS
    )
    return attacks.cluster_traffic(dataset, NUMERIC_FIELDS, k=8)


def majority_baseline_accuracy(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Evaluate a baseline that predicts the majority class per protocol, service and flag."""
    return attacks.majority_rule_confusion(
        _load_connections(spark, sf_dir), CATEGORY_FIELDS
    )


MAJORITY_BASELINE_SQL = f"""
SELECT count(*) AS n,
       count(*) FILTER (target = 1 AND verdict) AS true_pos,
       count(*) FILTER (target = 0 AND verdict) AS false_pos,
       count(*) FILTER (target = 0 AND NOT verdict) AS true_neg,
       count(*) FILTER (target = 1 AND NOT verdict) AS false_neg,
       avg((target = verdict::INT)::INT) AS accuracy
FROM (SELECT target, avg(target) OVER (PARTITION BY protocol_type, service, flag) > 0.5 AS verdict
      FROM ({LABELLED_CONNECTIONS_SQL}))
"""


def feature_roc_auc(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the exact ROC AUC of each numeric feature used on its own as the score."""
    labelled = _load_connections(spark, sf_dir).withColumn("target", target())
    scores = feature_values(labelled, "target", NUMERIC_FIELDS).withColumnRenamed(
        "value", "score"
    )
    return metrics.roc_auc(scores, by=["feature"])


FEATURE_ROC_AUC_SQL = f"""
SELECT feature, count(value) FILTER (positive) AS n_pos, count(value) - n_pos AS n_neg,
       (sum(mid_rank) FILTER (positive AND value IS NOT NULL) - n_pos * (n_pos + 1) / 2)
           / nullif(n_pos * n_neg, 0) AS roc_auc
FROM (SELECT feature, value, label IS NOT DISTINCT FROM 'normal.' AS positive,
             rank() OVER (PARTITION BY feature ORDER BY value NULLS LAST)
                 + (count(*) OVER (PARTITION BY feature, value) - 1) / 2 AS mid_rank
      FROM ({FEATURE_VALUES_SQL}))
GROUP BY feature
"""


def roc_curve_points(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the full ROC curve of `dst_bytes`, with the accuracy at each threshold."""
    return metrics.roc_curve(_score_by_bytes(spark, sf_dir))


ROC_CURVE_SQL = f"""
SELECT threshold, true_pos::BIGINT AS true_pos, false_pos::BIGINT AS false_pos,
       true_pos / nullif(n_pos, 0) AS tpr, false_pos / nullif(n_neg, 0) AS fpr,
       (true_pos + n_neg - false_pos) / (n_pos + n_neg) AS accuracy
FROM (SELECT DISTINCT dst_bytes AS threshold,
             sum(target) OVER above AS true_pos, sum(1 - target) OVER above AS false_pos,
             sum(target) OVER () AS n_pos, sum(1 - target) OVER () AS n_neg
      FROM ({LABELLED_CONNECTIONS_SQL}) WHERE dst_bytes IS NOT NULL
      WINDOW above AS (ORDER BY dst_bytes DESC))
"""


def approx_roc_auc(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Approximate the ROC AUC of `dst_bytes` per arrival date using a coarse ROC curve."""
    scored = _score_by_bytes(spark, sf_dir).withColumn(
        "arrival_date", utc_date("arrived_at")
    )
    return metrics.approx_roc_auc(scored, "arrival_date")
