"""Lloyd's k-means algorithm ("Least squares quantization in PCM", 1982).

Each iteration assigns points to their nearest centroid (lowest id on ties) and moves each centroid
to the mean of its points. The points stay in Spark; only per-cluster aggregates are needed.
MLlib's KMeans is unsuitable: it accepts no initial centroids and uses different stopping criteria.
"""

import logging
import math
import random
from collections.abc import Callable, Hashable, Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple, TypeVar

import numpy as np

# Default range on both axes for random centroid initialization.
INIT_RANGE = (0.0, 100.0)

logger = logging.getLogger(__name__)

Name = TypeVar("Name", bound=Hashable)


class ClusterStats(NamedTuple):
    """Per-cluster point counts, coordinate sums and sums of squared distances to the centroid."""

    sizes: np.ndarray
    sums: np.ndarray
    errors: np.ndarray

    @property
    def sse(self) -> float:
        """The total sum of squared errors, independent of centroid order."""
        return math.fsum(self.errors)


class IterationStats(NamedTuple):
    """An iteration's total centroid shift, SSE before the update and number of empty clusters."""

    shift: float
    sse: float
    n_empty: int


# Computes the cluster statistics for several sets of centres in one pass over the points.
ClusterStatsFn = Callable[[Sequence[np.ndarray]], Sequence[ClusterStats]]


@dataclass(frozen=True)
class Centroids:
    """A set of centroids in ascending id order, with its iteration history."""

    ids: tuple[int, ...]
    centres: np.ndarray
    sizes: tuple[int, ...]
    history: tuple[IterationStats, ...] = ()

    @classmethod
    def at(cls, centres_by_id: Mapping[int, Sequence[float]]) -> "Centroids":
        """Create unfitted centroids from a mapping of id to coordinates."""
        if not centres_by_id:
            raise ValueError("clustering needs at least one starting centroid")
        ids = tuple(sorted(centres_by_id))
        return cls(
            ids, np.array([centres_by_id[i] for i in ids], dtype=float), (0,) * len(ids)
        )

    @classmethod
    def random(
        cls, k: int, seed: int, bounds: tuple[float, float] = INIT_RANGE
    ) -> "Centroids":
        """Sample `k` 2D centroids uniformly within `bounds` on both axes."""
        rng = random.Random(seed)
        return cls.at({i: [rng.uniform(*bounds) for _ in "xy"] for i in range(k)})

    @property
    def rounds(self) -> int:
        """The number of completed iterations."""
        return len(self.history)

    @property
    def shift(self) -> float:
        """The total distance the centroids moved in the last iteration."""
        return self.history[-1].shift if self.history else math.inf

    def clusters(self) -> list[tuple[int, list[float], int]]:
        """Return each cluster's id, centre and size as of the last iteration."""
        return list(zip(self.ids, self.centres.tolist(), self.sizes, strict=True))

    def distances_to(self, centres: np.ndarray) -> np.ndarray:
        """Return the Euclidean distance from each centroid to its counterpart in `centres`."""
        return np.linalg.norm(self.centres - centres, axis=1)

    def means(self, sizes: np.ndarray, sums: np.ndarray) -> np.ndarray:
        """Return the mean of each cluster. Empty clusters keep their current centre."""
        counts = sizes[:, None]
        return np.where(counts > 0, sums / np.maximum(counts, 1), self.centres)

    def advance(self, stats: ClusterStats) -> "Centroids":
        """Return the updated centroids after one more iteration."""
        centres = self.means(stats.sizes, stats.sums)
        iteration = IterationStats(
            shift=float(self.distances_to(centres).sum()),
            sse=stats.sse,
            n_empty=int((stats.sizes == 0).sum()),
        )
        return Centroids(
            self.ids, centres, tuple(map(int, stats.sizes)), (*self.history, iteration)
        )


@dataclass(frozen=True)
class StopRule:
    """Stop when the total centroid shift is below `tolerance`, or after `max_rounds` iterations."""

    max_rounds: int = 15
    tolerance: float = 0.1

    def converged(self, centroids: Centroids) -> bool:
        """Return whether the last iteration's centroid shift is below the tolerance."""
        return centroids.shift < self.tolerance

    def finished(self, centroids: Centroids) -> bool:
        """Return whether the fit has converged or reached the iteration limit."""
        return self.converged(centroids) or centroids.rounds >= self.max_rounds


DEFAULT_STOPPING_CRITERIA = StopRule()


def fit(
    compute_stats: ClusterStatsFn,
    initial: Centroids,
    criteria: StopRule = DEFAULT_STOPPING_CRITERIA,
    after_round: Callable[[Centroids], None] | None = None,
) -> Centroids:
    """Iterate from `initial`, which may be partially fitted, until `criteria` are met."""
    centroids = initial
    while not criteria.finished(centroids):
        centroids = centroids.advance(compute_stats([centroids.centres])[0])
        logger.info("k-means round %d: %s", centroids.rounds, centroids.history[-1])
        if after_round is not None:
            after_round(centroids)
    return centroids


def fit_many(
    compute_stats: ClusterStatsFn,
    initial_sets: Mapping[Name, Centroids],
    criteria: StopRule = DEFAULT_STOPPING_CRITERIA,
) -> dict[Name, Centroids]:
    """Fit several centroid sets in shared passes over the data. Each stops independently."""
    fits = dict(initial_sets)
    while active := [
        name for name, centroids in fits.items() if not criteria.finished(centroids)
    ]:
        stats_per_set = compute_stats([fits[name].centres for name in active])
        for name, stats in zip(active, stats_per_set, strict=True):
            fits[name] = fits[name].advance(stats)
    return fits
