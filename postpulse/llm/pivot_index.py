"""Index vectors by their nearest pivots and search blocks of them for similar pairs.

Similar vectors rank the pivots in nearly the same order (Chavez et al., "Effective Proximity
Retrieval by Ordering Permutations", 2008), so two vectors that share several nearest pivots form a
candidate pair.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

NO_CORE = -1
# Pairwise matrices are computed in blocks of this many elements.
_BLOCK_CELLS = 2 << 20
# Merge samples within this multiple of the threshold angle into one pivot, to avoid ranking ties.
_PIVOT_SPACING = 1.5
_EPSILON = 1e-9


@dataclass(frozen=True)
class PivotSearch:
    """Near-duplicate threshold and candidate generation settings.

    Pivots are chosen from a sample of ``4 * sqrt(n_vectors)`` vectors, capped at ``max_pivots``.
    A vector's signature is its ``n_nearest`` pivots, and it is added to the posting lists of the
    first ``n_posted``. Two vectors in the same list are compared if their signatures share at least
    ``min_shared`` pivots. Each task holds at most two blocks of about ``max_block`` vectors.
    """

    min_cosine: float = 0.95
    max_pivots: int = 16_384
    n_nearest: int = 16
    n_posted: int = 5
    min_shared: int = 4
    max_block: int = 8_192
    seed: int = 0

    def __post_init__(self) -> None:
        if not 0 < self.min_cosine <= 1:
            raise ValueError("min_cosine must lie above 0 and at most at 1")
        if not (
            0 < self.n_posted <= self.n_nearest
            and 0 < self.min_shared <= self.n_nearest
        ):
            raise ValueError("n_posted and min_shared must lie between 1 and n_nearest")


def to_matrix(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty array of equal-length lists to a matrix with one row per list."""
    lists = lists.combine_chunks() if isinstance(lists, pa.ChunkedArray) else lists
    return lists.flatten().to_numpy().reshape(len(lists), -1)


def normalize_rows(vectors: pa.Array, dim: int) -> np.ndarray:
    """L2-normalize vectors in double precision, then truncate or zero-pad them to ``dim``."""
    lengths = vectors.value_lengths().to_numpy()
    normalized = np.zeros((len(vectors), dim))
    for length in np.unique(lengths):
        rows = to_matrix(vectors.filter(lengths == length)).astype(np.float64)
        # Scaling by a power of two is exact, and prevents overflow and underflow when squaring.
        rows = np.ldexp(rows, -np.frexp(abs(rows).max(axis=1, keepdims=True))[1])
        rows /= np.linalg.norm(rows, axis=1, keepdims=True)
        normalized[lengths == length, :length] = rows[:, :dim]
    return normalized


def _block_slices(n_rows: int, n_columns: int) -> Iterator[slice]:
    block_rows = max(1, _BLOCK_CELLS // n_columns)
    return (slice(start, start + block_rows) for start in range(0, n_rows, block_rows))


def choose_pivots(sample: pa.Array, config: PivotSearch) -> np.ndarray:
    """Return unit-length pivots from a sample, merging near duplicates into their centroid."""
    normalized = normalize_rows(sample, int(np.median(sample.value_lengths())))
    threshold = (
        math.cos(min(_PIVOT_SPACING * math.acos(config.min_cosine), 1.0)) - _EPSILON
    )
    leaders = np.arange(len(normalized))
    for rows in _block_slices(len(normalized), len(normalized)):
        for i, is_similar in enumerate(
            normalized[rows] @ normalized.T >= threshold, rows.start
        ):
            matches = np.flatnonzero(is_similar[:i] & (leaders[:i] == np.arange(i)))
            leaders[i] = matches[0] if len(matches) else i
    sums = np.zeros_like(normalized)
    np.add.at(sums, leaders, normalized)
    pivots = sums[np.unique(leaders)]
    return pivots / np.maximum(np.linalg.norm(pivots, axis=1, keepdims=True), _EPSILON)


def assign_pivots(
    vectors: pa.Array, pivots: np.ndarray, config: PivotSearch
) -> pa.StructArray:
    """Return each vector's ranked ``nearest`` pivots and its ``core`` pivot (or ``NO_CORE``).

    A pivot's core is the region within half the threshold angle of it, so any two vectors in the
    same core are near duplicates.
    """
    n_nearest = min(config.n_nearest, len(pivots))
    core_cosine = math.cos(math.acos(config.min_cosine) / 2) + _EPSILON
    nearest = np.empty((len(vectors), n_nearest), np.int32)
    cores = np.empty(len(vectors), np.int32)
    for rows in _block_slices(len(vectors), len(pivots)):
        cosines = normalize_rows(vectors[rows], pivots.shape[1]) @ pivots.T
        top_k = np.sort(np.argpartition(-cosines, n_nearest - 1)[:, :n_nearest])
        order = np.argsort(-np.take_along_axis(cosines, top_k, 1), kind="stable")
        nearest[rows] = np.take_along_axis(top_k, order, 1)
        cores[rows] = np.where(
            cosines.max(axis=1) >= core_cosine, nearest[rows, 0], NO_CORE
        )
    lists = pa.FixedSizeListArray.from_arrays(nearest.ravel(), n_nearest).cast(
        pa.list_(pa.int32())
    )
    return pa.StructArray.from_arrays([lists, cores], ["nearest", "core"])


class _InvertedIndex:
    """Maps each pivot to the signatures that contain it, for counting shared pivots."""

    def __init__(self, signatures: np.ndarray, n_pivots: int) -> None:
        self._size = len(signatures)
        order = np.argsort(signatures.ravel(), kind="stable")
        self._members = order // signatures.shape[1]
        self._bounds = np.searchsorted(
            signatures.ravel()[order], np.arange(n_pivots + 1)
        )

    def shared_counts(self, queries: np.ndarray) -> np.ndarray:
        """Count the pivots that each query shares with each indexed signature."""
        pivots, pivot_idx = np.unique(queries, return_inverse=True)
        starts = self._bounds[pivots]
        lengths = np.diff(self._bounds)[pivots]
        list_idx = np.repeat(np.arange(len(pivots)), lengths)
        entry_idx = (
            np.arange(len(list_idx)) + (starts - np.cumsum(lengths) + lengths)[list_idx]
        )
        membership = np.zeros((len(pivots), self._size), np.uint8)
        membership[list_idx, self._members[entry_idx]] = 1
        return sum(membership[column] for column in pivot_idx.reshape(queries.shape).T)


def find_similar_pairs(
    pivot: int,
    nearest: np.ndarray,
    normalized: np.ndarray,
    n_left: int,
    config: PivotSearch,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the row indices of similar pairs in one pivot's posting list, block by block.

    Compares the first ``n_left`` rows with the rest, or all rows with each other if ``n_left`` is
    0. To avoid duplicates, a pair that occurs in several posting lists is only emitted for the
    lowest-numbered pivot.
    """
    index = _InvertedIndex(nearest[n_left:], nearest.max() + 1)
    posted = nearest[:, : config.n_posted]
    for block in _block_slices(n_left or len(nearest), len(nearest) - n_left):
        rows = np.arange(n_left or len(nearest))[block]
        counts = index.shared_counts(nearest[rows])
        is_candidate = counts >= min(config.min_shared, nearest.shape[1])
        is_candidate &= rows[:, None] < np.arange(n_left, len(nearest))
        columns = np.flatnonzero(is_candidate.any(axis=0))
        is_similar = (
            normalized[rows] @ normalized[n_left + columns].T >= config.min_cosine
        )
        left, right = np.nonzero(is_candidate[:, columns] & is_similar)
        left, right = rows[left], n_left + columns[right]
        is_lowest_pivot = np.ones(len(left), bool)
        for other in posted[left].T:
            is_lowest_pivot &= (other >= pivot) | (posted[right] != other[:, None]).all(
                axis=1
            )
        yield left[is_lowest_pivot], right[is_lowest_pivot]
