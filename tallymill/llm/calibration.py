"""Score calibration and threshold selection based on a histogram of all labeled rows."""

from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if, floor, greatest, least, lit

# Scores are length-normalized log-ratios. These constants limit a histogram to 40,001 bins.
BIN_WIDTH = 0.001
SCORE_LIMIT = 20.0


class Histogram(NamedTuple):
    """Centers of the non-empty bins in ascending order, with good and bad row counts per bin."""

    scores: np.ndarray
    good: np.ndarray
    bad: np.ndarray

    @property
    def has_both_labels(self) -> bool:
        return bool(self.good.any() and self.bad.any())


def score_histogram(scored: DataFrame) -> Histogram:
    """Compute a histogram from (score, good) rows."""
    clipped = greatest(least("score", lit(SCORE_LIMIT)), lit(-SCORE_LIMIT))
    bins = scored.groupBy(floor(clipped / BIN_WIDTH)).agg(
        count_if("good"), count_if(~col("good"))
    )
    bin_idx, good, bad = np.array(sorted(bins.collect()), dtype=float).reshape(-1, 3).T
    return Histogram((bin_idx + 0.5) * BIN_WIDTH, good, bad)


def find_min_cost_threshold(histogram: Histogram, loss_cost: float) -> float:
    """Return the minimum score to keep, chosen to minimize misclassification cost.

    Dropping one good row costs as much as keeping `loss_cost` bad rows. The threshold is the
    midpoint of the two scores it separates, or negative infinity to keep every row.
    """
    scores, good, bad = histogram
    thresholds = np.concatenate(([-np.inf], (scores[:-1] + scores[1:]) / 2))
    costs = np.concatenate(([0], np.cumsum(loss_cost * good - bad)[:-1]))
    return float(thresholds[np.argmin(costs)])


def fit_platt_scaling(histogram: Histogram) -> tuple[float, float]:
    """Fit the slope and intercept that map a score to the log-odds that a row is good.

    Uses Platt scaling with balanced class weights. The smoothed targets keep the slope finite
    when the classes are perfectly separable.
    """
    scores, good, bad = histogram
    n_good, n_bad = good.sum(), bad.sum()
    weight = good / n_good + bad / n_bad
    target = (
        good / n_good * (n_good + 1) / (n_good + 2) + bad / n_bad / (n_bad + 2)
    ) / weight
    design_matrix = np.column_stack([scores, np.ones_like(scores)])

    def loss(coef: np.ndarray) -> float:
        return weight @ (
            np.logaddexp(0, design_matrix @ coef) - target * (design_matrix @ coef)
        )

    coef, step = np.zeros(2), np.ones(2)
    while np.abs(step).max() > 1e-9:
        probs = (1 + np.tanh(design_matrix @ coef / 2)) / 2
        hessian = design_matrix.T * (weight * probs * (1 - probs)) @ design_matrix
        step = np.linalg.lstsq(hessian, design_matrix.T @ (weight * (target - probs)))[
            0
        ]
        while np.abs(step).max() > 1e-9 and loss(coef + step) >= loss(coef):
            step /= 2
        coef += step
    return float(coef[0]), float(coef[1])
