"""Tune the regularisation penalty of the linear classifier."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, inline, lit, struct

from tallymill.operators.classification.svm import fit_svms
from tallymill.operators.metrics import roc_auc
from tallymill.operators.sampling import train_test_split
from tallymill.sources.tables import create_small_df

# Candidate penalties and parameters of the train/validation split.
PENALTIES = (0.0, 0.01, 0.1, 0.5, 2.0)
FIT_SHARE = 0.75
VALIDATION_SEED = 12


def tune_penalty(
    examples: DataFrame, features: Sequence[str], penalties: Sequence[float] = PENALTIES
) -> DataFrame:
    """Return one row per penalty with the fitted model and its validation ROC AUC.

    `is_best` marks the highest AUC; ties go to the lower penalty.
    """
    train_df, validation_df = train_test_split(
        examples, "conn_id", FIT_SHARE, VALIDATION_SEED
    )
    models = dict(zip(penalties, fit_svms(train_df, features, penalties), strict=True))
    score_structs = [
        struct(lit(float(penalty)).alias("penalty"), model.score().alias("score"))
        for penalty, model in models.items()
    ]
    scored_df = validation_df.select("target", inline(array(*score_structs)))
    aucs = {
        row.penalty: row.roc_auc for row in roc_auc(scored_df, by=["penalty"]).collect()
    }
    best_penalty = max(sorted(penalties), key=lambda penalty: aucs.get(penalty) or 0.0)

    n_rows = examples.count()
    rows = [
        (
            penalty,
            n_rows,
            model.weights,
            model.intercept,
            aucs.get(penalty),
            penalty == best_penalty,
        )
        for penalty, model in models.items()
    ]
    schema = (
        "penalty double, n_rows bigint, weights array<double>, intercept double, "
        "validation_auc double, is_best boolean"
    )
    return create_small_df(examples.sparkSession, rows, schema)
