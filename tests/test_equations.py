"""Tests for solving the ALS normal equations for many IDs in one batch."""

from dataclasses import replace

import numpy as np
import pytest

from tallymill.operators.recommendation.equations import solve_factors
from tallymill.operators.recommendation.model import (
    NONNEGATIVE_ALS_SETTINGS,
    DEFAULT_ALS_SETTINGS,
)


@pytest.mark.parametrize("kind", [DEFAULT_ALS_SETTINGS, NONNEGATIVE_ALS_SETTINGS])
def test_batch_solve_is_vectorized_and_matches_individual_solves(monkeypatch, kind):
    factors_and_ratings = np.random.default_rng(2).normal(size=(3000, 8, 11))
    equations = factors_and_ratings[..., :-1].mT @ factors_and_ratings
    n_ratings = np.full(3000, 8)
    settings = replace(kind, penalty=0.01)
    individual_factors = [
        solve_factors(system[None], n_ratings[:1], settings)
        for system in equations[::20]
    ]
    original_solve = np.linalg.solve
    direct_solve_counts = []

    def solve_spy(lhs, rhs):
        direct_solve_counts.append(len(lhs))
        return original_solve(lhs, rhs)

    monkeypatch.setattr(np.linalg, "solve", solve_spy)
    batch_factors = solve_factors(equations, n_ratings, settings)
    assert np.allclose(
        batch_factors[::20], np.vstack(individual_factors), rtol=0, atol=1e-9
    )
    assert sum(direct_solve_counts) < 1000
