"""Least squares with weights that are not negative, for small dense problems inside a task."""

from __future__ import annotations

import numpy as np


def nonnegative_fit(a: np.ndarray, b: np.ndarray, tolerance: float = 1e-12) -> np.ndarray:
    """The ``x >= 0`` that minimises ``|a @ x - b|``.

    Columns enter one at a time, the one that helps most first; those whose best
    value would be negative leave again.
    """
    x = np.zeros(a.shape[1])
    free = np.zeros(a.shape[1], bool)
    limit = tolerance * max(1.0, np.abs(a).max(initial=0.0)) * max(1.0, np.abs(b).max(initial=0.0))
    for _ in range(30 * a.shape[1] + 30):
        gain = np.where(free, -np.inf, a.T @ (b - a @ x))
        if free.all() or gain.max() <= limit:
            break
        free[gain.argmax()] = True
        while free.any():
            best = np.zeros_like(x)
            best[free] = np.linalg.lstsq(a[:, free], b, rcond=None)[0]
            low = free & (best <= 0)
            if not low.any():
                x = best
                break
            step = (x[low] / np.maximum(x[low] - best[low], np.finfo(float).tiny)).min()
            x = x + step * (best - x)
            free &= x > 1e-15
            x[~free] = 0.0
    return x


def mix_weights(series: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Weights, at least 0 and summing to 1, whose mix of the columns of ``series`` is closest to ``target``.

    Of equally good weights, those with the smallest sum of squares are taken.
    """
    gaps = series - target[:, None]
    gaps = gaps / max(np.abs(gaps).max(), np.finfo(float).tiny)
    # One more equation asks for a sum of 1; it only scales the solution, so dividing by the sum gives the exact answer.
    weights = nonnegative_fit(np.vstack([gaps, np.ones(gaps.shape[1])]), np.append(np.zeros(len(gaps)), 1.0))
    weights /= weights.sum()
    # Only columns that lie as far towards the target as the mix itself can share in an equally good one.
    mix = gaps @ weights
    equal = np.flatnonzero(gaps.T @ mix <= mix @ mix + 1e-9)
    system = np.vstack([gaps[:, equal], np.ones(len(equal))])
    _, sizes, directions = np.linalg.svd(system)
    rank = int((sizes > 1e-9 * sizes[0]).sum())
    moves = directions[rank:].T  # changes of the weights that leave the mix as it is
    if moves.shape[1] == 0:
        return weights
    least = weights[equal] - moves @ (moves.T @ weights[equal])
    # The shortest move that keeps all weights from being negative, found through its dual problem.
    dual = np.vstack([moves.T, -least])
    goal = np.append(np.zeros(moves.shape[1]), 1.0)
    left = dual @ nonnegative_fit(dual, goal) - goal
    if abs(left[-1]) < 1e-12:
        return weights
    out = np.zeros_like(weights)
    out[equal] = np.maximum(least + moves @ (-left[:-1] / left[-1]), 0.0)
    return out / out.sum()
