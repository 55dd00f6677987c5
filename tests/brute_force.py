"""NumPy reference implementations used to validate the Spark algorithms."""

import numpy as np
import pandas as pd


def squared_distances(points, centroids) -> np.ndarray:
    return ((np.asarray(points)[:, None] - np.asarray(centroids)[None]) ** 2).sum(
        axis=2
    )


def run_lloyd(
    points, initial_centroids, max_rounds=15
) -> tuple[np.ndarray, list[int], int]:
    """Run k-means and return the final centroids, last cluster sizes and iteration count."""
    centroids = np.array(initial_centroids, dtype=float)
    for iteration in range(1, max_rounds + 1):
        labels = squared_distances(points, centroids).argmin(axis=1)
        clusters = [points[labels == i] for i in range(len(centroids))]
        previous = centroids
        centroids = np.array(
            [m.mean(axis=0) if len(m) else c for m, c in zip(clusters, previous)]
        )
        if np.linalg.norm(centroids - previous, axis=1).sum() < 0.1:
            return centroids, [len(m) for m in clusters], iteration
    return centroids, [len(m) for m in clusters], max_rounds


def roc_auc(scores, targets) -> float | None:
    """Return the fraction of (positive, negative) pairs ranked correctly, counting ties as half."""
    scores = np.asarray(scores)
    targets = np.asarray(targets)
    positives = scores[targets == 1]
    negatives = np.sort(scores[targets == 0])
    if not len(positives) or not len(negatives):
        return None
    negatives_below = (
        sum(np.searchsorted(negatives, positives, side) for side in ("left", "right"))
        / 2
    )
    return negatives_below.sum() / len(positives) / len(negatives)


def get_factor_matrix(factors: pd.DataFrame, kind: str) -> pd.DataFrame:
    """Return the user or movie factors as a matrix indexed by ID."""
    entity_factors = factors[factors.kind == kind]
    return pd.DataFrame(entity_factors.factor.tolist(), index=entity_factors.id)


def predict_ratings(
    ratings: pd.DataFrame, users: pd.DataFrame, movies: pd.DataFrame
) -> np.ndarray:
    return (
        users.loc[ratings.user_id].values * movies.loc[ratings.movie_id].values
    ).sum(axis=1)


def compute_objective(
    ratings: pd.DataFrame, users: pd.DataFrame, movies: pd.DataFrame
) -> float:
    """Return the squared error plus an L2 penalty (weight 0.1) on both factors of every rating."""
    squared_norms = (users.loc[ratings.user_id].values ** 2).sum()
    squared_norms += (movies.loc[ratings.movie_id].values ** 2).sum()
    return (
        (ratings.rating - predict_ratings(ratings, users, movies)) ** 2
    ).sum() + 0.1 * squared_norms


def best_factors(
    ratings: pd.DataFrame,
    key: str,
    fixed_factors: pd.DataFrame,
    nonnegative: bool = False,
) -> pd.DataFrame:
    """Solve for the factor of each `key` value that minimises the objective given `fixed_factors`."""
    fixed_key = "movie_id" if key == "user_id" else "user_id"
    factors_by_id = {}
    for entity_id, entity_ratings in ratings.groupby(key):
        features = fixed_factors.loc[entity_ratings[fixed_key]].values
        lhs = features.T @ features + 0.1 * len(entity_ratings) * np.eye(
            features.shape[1]
        )
        rhs = features.T @ entity_ratings.rating.to_numpy(float)
        factor = np.linalg.solve(lhs, rhs)
        for i in list(range(len(factor))) * (
            60 if nonnegative and factor.min() < 0 else 0
        ):
            factor[i] = max(factor[i] + (rhs[i] - lhs[i] @ factor) / lhs[i, i], 0)
        factors_by_id[entity_id] = factor
    return pd.DataFrame.from_dict(factors_by_id, orient="index")
