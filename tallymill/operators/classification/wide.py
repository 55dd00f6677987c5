"""MLlib classifiers for high-dimensional data. Each is a pipeline that can be saved and loaded.

Categories, classes and scaling are learned from the training data only.
"""

import logging
from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LinearSVC, LogisticRegression
from pyspark.ml.feature import (
    CountVectorizer,
    IndexToString,
    SQLTransformer,
    StringIndexerModel,
    VectorAssembler,
)
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tallymill.operators.skew import rebalance_partitions
from tallymill.sources.tables import collect_small

logger = logging.getLogger(__name__)

# Models hold weights per category and class. Exceeding these limits raises instead of truncating.
MAX_CATEGORIES = 1_000_000
MAX_CLASSES = 10_000
# Column metadata that declares both classes to MLlib, even if the training data has only one.
_BINARY_LABEL_METADATA = {"ml_attr": {"type": "nominal", "num_vals": 2}}


def fit_wide_svm(
    examples: DataFrame,
    numeric_cols: Sequence[str],
    categorical_cols: Sequence[str],
    penalty: float = 0.01,
    max_iterations: int = 100,
) -> PipelineModel:
    """Fit a linear SVM for `target` on numeric and one-hot encoded categorical features.

    Null is its own category. Categories unseen in training do not affect the score.
    """
    # Encode a value as 'flag=SF', an empty string as 'flag=' and null as 'flag'.
    tokens = ", ".join(f"concat_ws('=', '{name}', {name})" for name in categorical_cols)
    if (
        examples.selectExpr(f"explode(array({tokens}))").distinct().count()
        > MAX_CATEGORIES
    ):
        raise ValueError(
            f"expected at most {MAX_CATEGORIES} categories in {categorical_cols}"
        )
    stages = [
        SQLTransformer(
            statement=f"SELECT *, array({tokens}) AS categories FROM __THIS__"
        ),
        CountVectorizer(
            inputCol="categories", outputCol="indicators", vocabSize=MAX_CATEGORIES
        ),
        VectorAssembler(inputCols=[*numeric_cols, "indicators"], outputCol="features"),
        LinearSVC(labelCol="target", regParam=penalty, maxIter=max_iterations),
    ]
    model = Pipeline(stages=stages).fit(
        rebalance_partitions(examples).withMetadata("target", _BINARY_LABEL_METADATA)
    )
    _warn_if_not_converged(model.stages[-1].summary().objectiveHistory, max_iterations)
    return model


def predict_wide_svm(model: PipelineModel, df: DataFrame) -> DataFrame:
    """Add the margin `score` and the 0/1 `prediction`."""
    score = vector_to_array("rawPrediction")[1]
    prediction = col("prediction").cast("int")
    return model.transform(df).select(*df.columns, score.alias("score"), prediction)


def fit_label_classifier(
    examples: DataFrame,
    numeric_cols: Sequence[str],
    penalty: float = 0.001,
    max_iterations: int = 100,
) -> PipelineModel:
    """Fit a multinomial logistic regression for `label`. The model adds `predicted_label`."""
    label_rows = collect_small(examples.select("label").distinct(), MAX_CLASSES)
    labels = sorted(row.label for row in label_rows)
    label_indexer = StringIndexerModel.from_labels(
        labels, inputCol="label", outputCol="class_no"
    )
    stages = [
        VectorAssembler(inputCols=list(numeric_cols), outputCol="features"),
        LogisticRegression(
            labelCol="class_no",
            family="multinomial",
            regParam=penalty,
            maxIter=max_iterations,
        ),
        IndexToString(
            inputCol="prediction", outputCol="predicted_label", labels=labels
        ),
    ]
    model = Pipeline(stages=stages).fit(
        label_indexer.transform(rebalance_partitions(examples))
    )
    _warn_if_not_converged(model.stages[1].summary.objectiveHistory, max_iterations)
    return model


def _warn_if_not_converged(
    objective_history: Sequence[float], max_iterations: int
) -> None:
    if len(objective_history) > max_iterations:
        message = "the classifier has not settled after %d iterations: its loss fell from %g to %g"
        logger.warning(message, max_iterations, *objective_history[-2:])
