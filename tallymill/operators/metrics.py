"""Evaluation metrics: mean absolute error, accuracy and the ROC curve.

Classification metrics read the 0/1 column `target` and either `prediction` or `score`.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    desc,
    explode,
    lit,
    percentile_approx,
    try_divide,
    when,
)

from tallymill.functions.vectors import double_array_literal
from tallymill.operators.ranking import running_totals
from tallymill.operators.sketches import QUANTILE_ACCURACY


def mean_absolute_error(
    df: DataFrame, label_col: str, prediction_col: str = "prediction"
) -> DataFrame:
    """Return one row with the `mae` over the `n` rows that have a label and a prediction."""
    abs_error = F.abs(col(label_col).cast("double") - col(prediction_col))
    return df.agg(avg(abs_error).alias("mae"), count(abs_error).alias("n"))


def confusion_matrix(df: DataFrame, weight: str | None = None) -> DataFrame:
    """Return one row with `n`, confusion counts and accuracy, optionally weighted by `weight`."""
    row_weight = col(weight) if weight else lit(1)

    def count_outcome(target: int, prediction: int) -> Column:
        is_match = (col("target") == target) & (col("prediction") == prediction)
        return coalesce(F.sum(when(is_match, row_weight)), lit(0))

    return df.agg(
        coalesce(F.sum(row_weight), lit(0)).alias("n"),
        count_outcome(1, 1).alias("true_pos"),
        count_outcome(0, 1).alias("false_pos"),
        count_outcome(0, 0).alias("true_neg"),
        count_outcome(1, 0).alias("false_neg"),
    ).withColumn("accuracy", try_divide(col("true_pos") + col("true_neg"), "n"))


def roc_curve(df: DataFrame) -> DataFrame:
    """Return one ROC point per distinct score, predicting 1 at or above that `threshold`."""
    true_pos = col("running_pos")
    false_pos = col("running_neg")
    n_pos = col("total_pos")
    n_neg = col("total_neg")
    return _cumulative_counts_by_score(df.dropna(subset="score"), ()).select(
        col("score").alias("threshold"),
        true_pos.alias("true_pos"),
        false_pos.alias("false_pos"),
        try_divide(true_pos, n_pos).alias("tpr"),
        try_divide(false_pos, n_neg).alias("fpr"),
        ((true_pos + n_neg - false_pos) / (n_pos + n_neg)).alias("accuracy"),
    )


def roc_auc(df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute `n_pos`, `n_neg` and the exact `roc_auc` per group, counting tied scores as 0.5.

    Rows with a null score are ignored. The AUC is null unless both classes are present.
    """
    return (
        _cumulative_counts_by_score(df, by)
        .groupBy(*by)
        .agg(
            coalesce(F.sum("pos"), lit(0)).alias("n_pos"),
            coalesce(F.sum("neg"), lit(0)).alias("n_neg"),
            _auc_expr().alias("roc_auc"),
        )
    )


def approx_roc_auc(df: DataFrame, by: str, n_points: int = 1000) -> DataFrame:
    """Compute `n_pos`, `n_neg` and `approx_auc` per group in one scan, without sorting all scores.

    Each class is approximated by `n_points` / 2 evenly spaced quantiles. This shifts its CDF by at
    most 1 / `n_points`, so the AUC error is at most slightly over 2 / `n_points`.
    """
    n_quantiles = n_points // 2
    probabilities = double_array_literal(
        (i + 0.5) / n_quantiles for i in range(n_quantiles)
    )
    sketches = (
        df.dropna(subset="score")
        .groupBy(by, "target")
        .agg(
            count("*").alias("n"),
            percentile_approx("score", probabilities, QUANTILE_ACCURACY).alias(
                "scores"
            ),
        )
    )
    is_positive = col("target") == 1
    score_counts = (
        sketches.withColumn("score", explode("scores"))
        .groupBy(by, "score")
        .agg(
            count_if(is_positive).alias("pos"),
            count_if(~is_positive).alias("neg"),
            F.max(when(is_positive, col("n")).otherwise(0)).alias("n_pos"),
            F.max(when(~is_positive, col("n")).otherwise(0)).alias("n_neg"),
        )
    )
    score_window = Window.partitionBy(by).orderBy(desc("score"))
    return (
        score_counts.withColumn("running_pos", F.sum("pos").over(score_window))
        .groupBy(by)
        .agg(
            F.max("n_pos").alias("n_pos"),
            F.max("n_neg").alias("n_neg"),
            _auc_expr().alias("approx_auc"),
        )
    )


def _cumulative_counts_by_score(df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Count `pos` and `neg` rows per distinct score, with running totals by descending score."""
    has_score = col("score").isNotNull()
    score_counts = df.groupBy(*by, "score").agg(
        count_if(has_score & (col("target") == 1)).alias("pos"),
        count_if(has_score & (col("target") == 0)).alias("neg"),
    )
    return running_totals(score_counts, ["pos", "neg"], [desc("score")], by)


def _auc_expr() -> Column:
    """Build the AUC aggregate: the fraction of (positive, negative) pairs ranked correctly.

    Uses doubles because the number of pairs can overflow a 64-bit integer.
    """
    concordant_pairs = F.sum(col("neg") * (col("running_pos") - col("pos") / 2))
    return try_divide(concordant_pairs, F.sum("pos").cast("double") * F.sum("neg"))
