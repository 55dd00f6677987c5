"""A linear support vector machine on a few numeric features, fitted by Newton's method.

Byte counts are heavy-tailed, and MLlib's LinearSVC converges poorly on them: it takes hundreds of
passes, and a single multi-gigabyte transfer reduces its accuracy to chance. Newton's method is
invariant to feature scale. It needs a second derivative, so the hinge max(u, 0) is smoothed
with a logarithmic barrier (Boyd and Vandenberghe, "Convex Optimization", chapter 11):

    (u + r) / 2 - s / 2 * ln(1 + r / s),  where r = sqrt(u^2 + s^2)

The smoothed optimum is within s of the minimum mean hinge loss, and s is reduced as the fit
converges. Each iteration is one aggregation over the rows, and a fit usually takes 15 to 20.
"""

import json
import logging
from collections.abc import Callable, Sequence
from dataclasses import asdict, dataclass
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    greatest,
    lit,
    percentile_approx,
    posexplode,
    struct,
)

from tallymill.functions.vectors import double_array_literal, total
from tallymill.sources.folders import output_folder, read_small_file, write_small_file
from tallymill.sources.scratch import cached, staged

logger = logging.getLogger(__name__)

MAX_ITERATIONS = 100
# The schedule for s, and the Newton step multipliers evaluated in each line search pass.
_SMOOTHINGS = (1.0, 0.2, 0.04, 0.008)
_STEP_SIZES = np.array([0.0, 0.125, 0.5, 1.0, 4.0, 32.0])
# With the barrier alone, the weight of a feature that varies in only one class would diverge.
# This small penalty, scaled by s, on the score change per unit of feature resolution prevents it.
_DAMPING = 1e-4


@dataclass(frozen=True)
class LinearModel:
    """A linear classifier with weights in unscaled units. A positive score predicts class 1."""

    features: tuple[str, ...]
    weights: tuple[float, ...]
    intercept: float

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "LinearModel":
        """Load a saved model."""
        payload = json.loads(read_small_file(spark, f"{path}/model.json"))
        return cls(
            tuple(payload["features"]), tuple(payload["weights"]), payload["intercept"]
        )

    def save(self, spark: SparkSession, path: str, replace: bool = False) -> None:
        """Write the model to a folder."""
        with output_folder(spark, path, replace) as folder:
            write_small_file(spark, f"{folder}/model.json", json.dumps(asdict(self)))

    def score(self) -> Column:
        """Return the weighted sum of the features plus the intercept."""
        terms = (
            col(name) * w for name, w in zip(self.features, self.weights, strict=True)
        )
        return total([lit(self.intercept), *terms])

    def hinge_loss(self) -> Column:
        """Return the per-row hinge loss, mapping the 0/1 `target` to -1/+1."""
        return greatest(lit(0.0), 1 - (2 * col("target") - 1) * self.score())

    def predict(self, df: DataFrame) -> DataFrame:
        """Add `score` and the 0/1 `prediction`. Also supports streaming DataFrames."""
        score = self.score()
        return df.withColumns({"score": score, "prediction": (score > 0).cast("int")})


def fit_svm(
    examples: DataFrame,
    features: Sequence[str],
    penalty: float = 0.0,
    max_iterations: int = MAX_ITERATIONS,
) -> LinearModel:
    """Fit a linear SVM on rows with finite `features` and a 0/1 `target`.

    Minimises the mean hinge loss plus `penalty` / 2 times the squared L2 norm of the weights,
    with features scaled to unit variance. The intercept is not regularised.
    """
    return fit_svms(examples, features, [penalty], max_iterations)[0]


def fit_svms(
    examples: DataFrame,
    features: Sequence[str],
    penalties: Sequence[float],
    max_iterations: int = MAX_ITERATIONS,
) -> list[LinearModel]:
    """Fit one model per penalty as in `fit_svm`, sharing each pass over the data."""
    medians, scales, resolutions = _compute_feature_stats(examples, features).T.tolist()
    sign = 2.0 * col("target") - 1
    signed = [
        sign * (col(f) - m) / s
        for f, m, s in zip(features, medians, scales, strict=True)
    ]
    columns = [z.alias(f"z{i}") for i, z in enumerate([*signed, sign])]
    # Flood attacks repeat the same row millions of times, so deduplicate and weight by count.
    row_counts = examples.groupBy(*features, "target").agg(count("*").alias("n"))

    optimizers = [
        _OptimizerState(penalty, np.divide(resolutions, scales))
        for penalty in penalties
    ]
    with staged(row_counts) as distinct_df, cached(
        distinct_df.select("n", *columns)
    ) as train_df:
        evaluate = _make_loss_evaluator(train_df, len(features) + 1)
        for _ in range(max_iterations):
            active = [optimizer for optimizer in optimizers if not optimizer.finished]
            if not active:
                break
            losses = iter(
                evaluate([(opt.smoothing, w) for opt in active for w in opt.trials])
            )
            for optimizer in active:
                optimizer.advance([next(losses) for _ in optimizer.trials])
    if not all(optimizer.finished for optimizer in optimizers):
        logger.warning(
            "the classifier had not settled after %d iterations", max_iterations
        )

    def to_unscaled_model(scaled_weights: np.ndarray) -> LinearModel:
        weights = scaled_weights[:-1] / scales
        intercept = float(scaled_weights[-1] - weights @ medians)
        return LinearModel(tuple(features), tuple(weights.tolist()), intercept)

    return [to_unscaled_model(optimizer.weights) for optimizer in optimizers]


class _Loss(NamedTuple):
    """Exact and smoothed loss at given weights, with the gradient and Hessian of the latter."""

    exact: float
    smoothed: float
    gradient: np.ndarray
    hessian: np.ndarray


class _OptimizerState:
    """The state of one fit. Weights apply to the scaled features, with the intercept last."""

    def __init__(self, penalty: float, resolutions: np.ndarray) -> None:
        self._penalty = penalty
        self._tethers = _DAMPING * resolutions**2
        self._stage = 0
        self._reach = 1.0
        self.weights = np.zeros(len(resolutions) + 1)
        self.trials = [self.weights]

    @property
    def finished(self) -> bool:
        return self._stage == len(_SMOOTHINGS)

    @property
    def smoothing(self) -> float:
        return _SMOOTHINGS[self._stage]

    def advance(self, losses: Sequence[_Loss]) -> None:
        """Accept the best trial weights and generate new trials along the Newton direction."""
        penalised = [
            self._penalised(*pair) for pair in zip(losses, self.trials, strict=True)
        ]
        best_index = int(np.nanargmin([loss.smoothed for loss in penalised]))
        stalled = best_index == 0 and len(self.trials) > 1
        self._reach = self._reach * _STEP_SIZES[1] / _STEP_SIZES[-1] if stalled else 1.0
        self.weights = self.trials[best_index]

        exact_loss, _, gradient, hessian = penalised[best_index]
        scale = np.sqrt(np.diag(hessian))
        scale[scale == 0] = 1.0
        step = (
            -np.linalg.lstsq(hessian / np.outer(scale, scale), gradient / scale)[0]
            / scale
        )
        tolerance = 0.1 * self.smoothing
        # An extreme outlier makes the predicted loss decrease small while the weights still grow.
        is_small_step = np.linalg.norm(step) <= 0.2 * max(
            np.linalg.norm(self.weights), 1.0
        )
        if exact_loss < tolerance or (-gradient @ step < tolerance and is_small_step):
            self._stage += 1
        self.trials = [
            self.weights + self._reach * step_size * step for step_size in _STEP_SIZES
        ]

    def _penalised(self, loss: _Loss, weights: np.ndarray) -> _Loss:
        l2_coeffs = np.append(self._penalty + self.smoothing * self._tethers, 0.0)
        penalty = l2_coeffs @ weights**2 / 2
        return _Loss(
            loss.exact + penalty,
            loss.smoothed + penalty,
            loss.gradient + l2_coeffs * weights,
            loss.hessian + np.diag(l2_coeffs),
        )


def _compute_feature_stats(df: DataFrame, features: Sequence[str]) -> np.ndarray:
    """Return each feature's median, standard deviation and resolution (smallest percentile gap).

    Features are centred on the median because, unlike the mean, it is robust to outliers.
    """
    levels = double_array_literal(np.linspace(0, 1, 101))
    agg_exprs = (
        struct(percentile_approx(f, levels, 1000), F.stddev(f)) for f in features
    )
    stats = []
    for percentiles, stddev in df.agg(*agg_exprs).first():
        values = np.array(percentiles or [0], dtype=float)
        resolution = min(np.diff(np.unique(values)), default=1.0)
        stats.append((np.median(values), stddev or 1.0, resolution))
    return np.array(stats)


def _make_loss_evaluator(
    df: DataFrame, dim: int
) -> Callable[[Sequence[tuple[float, np.ndarray]]], list[_Loss]]:
    """Build a function that computes the mean loss of many (smoothing, weights) pairs in one pass.

    `df` holds a count `n` and the columns z0, z1, ..., whose dot product with the weights is
    the margin (the score times the class sign).
    """
    upper = np.triu_indices(dim)
    slack_expr = " - ".join(["1", *(f"z{i} * trial[{i + 1}]" for i in range(dim))])
    terms = [
        "n",
        "n * greatest(u, 0)",
        "n * (u + r - s * ln(1 + r / s)) / 2",
        *(f"slope * z{i}" for i in range(dim)),
        *(f"bend * z{i} * z{j}" for i, j in zip(*upper, strict=True)),
    ]
    agg_exprs = [expr(f"sum({term})") for term in terms]

    def evaluate(trials: Sequence[tuple[float, np.ndarray]]) -> list[_Loss]:
        trial_params = double_array_literal(
            [smoothing, *weights] for smoothing, weights in trials
        )
        trial_sums = (
            df.select("*", posexplode(trial_params).alias("trial_no", "trial"))
            .selectExpr("*", f"{slack_expr} AS u", "trial[0] AS s")
            .selectExpr("*", "sqrt(u * u + s * s) AS r")
            .selectExpr(
                "*",
                "-n * (1 + u / (r + s)) / 2 AS slope",
                "n * s / (2 * r * (r + s)) AS bend",
            )
            .groupBy("trial_no")
            .agg(*agg_exprs)
        )
        means = np.zeros((len(trials), len(terms) - 1))
        for trial_no, n, *values in trial_sums.collect():
            means[trial_no] = np.array(values) / n
        hessians = np.zeros((len(trials), dim, dim))
        hessians[:, upper[0], upper[1]] = hessians[:, upper[1], upper[0]] = means[
            :, dim + 2 :
        ]
        return list(
            map(_Loss, means[:, 0], means[:, 1], means[:, 2 : dim + 2], hessians)
        )

    return evaluate
