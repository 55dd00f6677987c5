"""Batch jobs for network connection logs, which are headerless and usually gzip-compressed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if

from tallymill.functions.labels import target
from tallymill.jobs.parsing import parse_and_quarantine
from tallymill.operators import metrics
from tallymill.operators.attacks import connection_profile
from tallymill.operators.classification.examples import split_examples
from tallymill.operators.classification.svm import LinearModel, fit_svm
from tallymill.operators.numbering import read_lines_with_metadata
from tallymill.sources.line_formats import CONNECTION_FORMAT, TRAFFIC_FORMAT
from tallymill.sources.schemas import CORE_FIELDS, TRAFFIC_FEATURES
from tallymill.sources.tables import create_small_df


def profile_connections(
    spark: SparkSession, input_path: str, quarantine: str | None = None
) -> DataFrame:
    """Count the connections in a log directory by protocol, service, flag and label."""
    lines = read_lines_with_metadata(spark, input_path)
    return connection_profile(
        parse_and_quarantine(lines, CONNECTION_FORMAT, quarantine, CORE_FIELDS)
    )


def read_examples(
    spark: SparkSession, input_path: str, quarantine: str | None
) -> DataFrame:
    """Read connection logs as examples labeled with `target`, using the line number as `conn_id`."""
    traffic = parse_and_quarantine(
        read_lines_with_metadata(spark, input_path),
        TRAFFIC_FORMAT,
        quarantine,
        id_column="conn_id",
    )
    return traffic.select("conn_id", *TRAFFIC_FEATURES, target().alias("target"))


def train_intrusion_classifier(
    spark: SparkSession,
    input_path: str,
    quarantine: str | None = None,
    model_path: str | None = None,
) -> DataFrame:
    """Train an SVM to classify connections as normal or attack, and evaluate it on a held-out set.

    Returns one row with the row counts, model coefficients, accuracy and ROC AUC. Test rows are
    excluded from scaling and fitting. The model is saved to `model_path`, if provided.
    """
    examples = read_examples(spark, input_path, quarantine)
    train, test = split_examples(examples)
    model = fit_svm(train, TRAFFIC_FEATURES)
    if model_path is not None:
        model.save(spark, model_path, replace=True)

    n_rows, n_normal = examples.agg(count("*"), count_if(col("target") == 1)).first()
    predictions = model.predict(test)
    test_metrics = metrics.confusion_matrix(predictions).first()
    auc = metrics.roc_auc(predictions).first().roc_auc
    n_train = n_rows - test_metrics.n
    return create_small_df(
        spark,
        [
            (
                n_rows,
                n_normal,
                n_train,
                model.weights,
                model.intercept,
                test_metrics.accuracy,
                auc,
            )
        ],
        "n_rows bigint, n_normal bigint, n_train bigint, weights array<double>, intercept double, "
        "accuracy double, roc_auc double",
    )


def score_connections(
    spark: SparkSession, input_path: str, model_path: str, quarantine: str | None = None
) -> DataFrame:
    """Add `score` and `prediction` to each connection in a log directory using a saved classifier."""
    model = LinearModel.load(spark, model_path)
    return model.predict(
        parse_and_quarantine(
            read_lines_with_metadata(spark, input_path), TRAFFIC_FORMAT, quarantine
        )
    )
