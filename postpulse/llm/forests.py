"""Vectorized union-find, so that a task returns one edge per row instead of one per pair."""

import numpy as np


def merge_roots(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Union the ``(left, right)`` pairs and return the minimum index in each row's component."""
    while (roots_differ := roots[left] != roots[right]).any():
        left = roots[left[roots_differ]]
        right = roots[right[roots_differ]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(roots[roots], roots):
            roots = roots[roots]
    return roots
