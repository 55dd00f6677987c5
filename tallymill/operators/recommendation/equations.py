"""Batched solvers for the ALS normal equations, run within a single task.

An id's optimal factor depends on its ratings only through the sums of f f' and of rating * f, where
f is the fixed user or movie factor of each rating. `equations` holds both as an augmented matrix.
`sums` is the packed form: the upper triangle of the first sum, followed by the second. Partial sums
can be merged, so an id's ratings never need to be collected in one place.
"""

import numpy as np

from tallymill.operators.recommendation.model import AlsSettings

# Full exchanges allowed without progress before falling back to single-variable pivoting.
_MAX_FULL_EXCHANGES = 3
# Approximate number of matrix elements per vectorised batch, sized to fit in the CPU cache.
_MAX_BATCH_ELEMENTS = 2**18
# Below this batch size, one LAPACK call per id is cheaper.
_SMALL_BATCH_THRESHOLD = 40


def pack(equations: np.ndarray) -> np.ndarray:
    """Pack augmented matrices into the flat `sums` format."""
    dimensions = equations.shape[1]
    rows, columns = np.triu_indices(dimensions)
    flat_indices = np.arange(dimensions * (dimensions + 1)).reshape(dimensions, -1)
    selected_indices = np.concatenate(
        [flat_indices[rows, columns], flat_indices[:, -1]]
    )
    return equations.reshape(-1, flat_indices.size).take(selected_indices, axis=1)


def unpack(sums: np.ndarray, dimensions: int) -> np.ndarray:
    """Unpack flat `sums` into augmented matrices."""
    rows, columns = np.triu_indices(dimensions)
    indices = np.empty((dimensions, dimensions + 1), int)
    indices[rows, columns] = indices[columns, rows] = np.arange(len(rows))
    indices[:, -1] = len(rows) + np.arange(dimensions)
    return sums.take(indices, axis=1)


def packed_length(dimensions: int) -> int:
    """Return the length of the packed `sums` array for one id."""
    return dimensions * (dimensions + 3) // 2


def solve_factors(
    equations: np.ndarray, n_ratings: np.ndarray, settings: AlsSettings
) -> np.ndarray:
    """Solve exactly for the factor that minimises each id's regularised squared error."""
    n_ids, dimensions, _ = equations.shape
    factors = np.empty((n_ids, dimensions))
    batch_size = max(_MAX_BATCH_ELEMENTS // dimensions**2, 1)
    for start in range(0, n_ids, batch_size):
        batch = slice(start, start + batch_size)
        # Move ids to the last axis so that each operation is vectorised across the batch.
        systems = equations[batch].transpose(1, 2, 0).copy()
        np.einsum("iin->in", systems[:, :-1])[:] += settings.penalty * n_ratings[batch]
        if settings.nonnegative:
            factors[batch] = _solve_nonnegative(systems).T
        else:
            factors[batch] = _solve(systems, np.ones(systems[:, -1].shape, bool)).T
    return factors


def _solve(systems: np.ndarray, is_free: np.ndarray) -> np.ndarray:
    """Solve each system for its free variables, fixing the others at 0."""
    if systems.shape[-1] >= _SMALL_BATCH_THRESHOLD:
        with np.errstate(all="ignore"):
            solution = _solve_cholesky(systems, is_free)
        if np.isfinite(solution).all():
            return solution
    lhs = systems[:, :-1] * (is_free[:, None] & is_free)
    rhs = systems[:, -1] * is_free
    np.einsum("iin->in", lhs)[:] += ~is_free
    return np.linalg.solve(lhs.T, rhs.T[..., None])[..., 0].T


def _solve_cholesky(systems: np.ndarray, is_free: np.ndarray) -> np.ndarray:
    """Solve by Cholesky decomposition, excluding fixed variables by scaling their rows by 0."""
    upper = np.empty(systems.shape)
    scales = np.empty(is_free.shape)
    solution = np.empty(is_free.shape)
    for i, free_mask in enumerate(is_free):
        row = np.einsum("kn,kjn->jn", upper[:i, i], upper[:i, i:], out=upper[i, i:])
        np.subtract(systems[i, i:], row, out=row)
        scales[i] = free_mask / np.sqrt(row[0])
        row *= scales[i]
    for i in reversed(range(len(solution))):
        solved_terms = np.einsum("jn,jn->n", upper[i, i + 1 : -1], solution[i + 1 :])
        solution[i] = (upper[i, -1] - solved_terms) * scales[i]
    return np.where(is_free, solution, 0.0)


def _solve_nonnegative(systems: np.ndarray) -> np.ndarray:
    """Solve non-negative least squares by block principal pivoting (Kim and Park, 2011).

    Negative variables are fixed at 0 and fixed variables with a positive residual are freed, until
    none are infeasible. Falling back to single-variable exchanges prevents cycling.
    """
    is_free = np.ones(systems[:, -1].shape, bool)
    dimensions, n_ids = is_free.shape
    factors, ids = np.empty(is_free.shape), np.arange(n_ids)
    variable_indices = np.arange(dimensions)[:, None]
    min_infeasible, failures = np.full(n_ids, dimensions + 1), np.zeros(n_ids, int)
    while True:
        factors[:, ids] = solution = _solve(systems, is_free)
        is_infeasible = solution < 0
        if not is_free.all():
            residual = systems[:, -1] - np.einsum(
                "ijn,jn->in", systems[:, :-1], solution
            )
            tolerance = 1e-10 * np.abs(systems[:, -1]).max(axis=0)
            is_infeasible |= ~is_free & (residual > tolerance)
        unconverged = np.flatnonzero(is_infeasible.any(axis=0))
        if not len(unconverged):
            return factors
        ids, systems, is_free, is_infeasible, min_infeasible, failures = (
            arr.take(unconverged, -1)
            for arr in (ids, systems, is_free, is_infeasible, min_infeasible, failures)
        )
        n_infeasible = is_infeasible.sum(axis=0)
        failures, min_infeasible = np.where(
            n_infeasible < min_infeasible, 0, failures + 1
        ), np.minimum(n_infeasible, min_infeasible)
        is_last = variable_indices == (is_infeasible * variable_indices).max(axis=0)
        is_free ^= is_infeasible & (is_last | (failures <= _MAX_FULL_EXCHANGES))
