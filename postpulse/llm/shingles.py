"""Word shingle sets for a batch of texts, with similarity sketches and exact intersection sizes."""

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from postpulse.llm.words import (
    GOLDEN_GAMMA,
    Words,
    sizes_to_offsets,
    mix64,
    window_hashes,
)

_BIN_BITS = 24
_BLOCK_COLUMNS = 512
_EMPTY_BIN = np.iinfo(np.uint64).max


@dataclass(frozen=True)
class ShingleSets:
    """Distinct shingles of each text in a batch, as 64-bit hashes sorted within each text."""

    hashes: np.ndarray
    owners: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, width: int) -> "ShingleSets":
        """Build ASCII-lowercased shingles of ``width`` words. A shorter text is one shingle."""
        words = Words.of(pc.ascii_lower(texts))
        # Zero-pad each text so that windows don't span texts and a short text fills one window.
        padding = width - 1
        padded = np.zeros(len(words.codes) + padding * len(texts), np.uint64)
        padded[np.arange(len(words.codes)) + padding * words.owners] = words.hashes()
        counts = np.maximum(words.counts - padding, words.counts > 0)
        offsets = sizes_to_offsets(counts)
        set_indices = np.repeat(np.arange(len(texts)), counts)
        shifts = sizes_to_offsets(words.counts + padding) - offsets
        hashes = window_hashes(padded, width)[
            np.arange(len(set_indices)) + shifts[set_indices]
        ]
        for start, end in pairwise(offsets.tolist()):
            hashes[start:end].sort()
        is_first = np.diff(set_indices, prepend=-1) != 0
        is_first[1:] |= hashes[1:] != hashes[:-1]
        return cls(
            hashes[is_first], set_indices[is_first], sizes_to_offsets(is_first)[offsets]
        )

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def sizes(self) -> np.ndarray:
        """Return the number of shingles in each set."""
        return np.diff(self.bounds)

    def members(self, index: int) -> np.ndarray:
        """Return the sorted hashes of the set at ``index``."""
        return self.hashes[self.bounds[index] : self.bounds[index + 1]]

    def overlaps(self, rows: np.ndarray) -> np.ndarray:
        """Return the matrix of intersection sizes between the sets at ``rows`` and all sets."""
        _, shingle_ids, counts = np.unique(
            self.hashes, return_inverse=True, return_counts=True
        )
        membership_hashes = np.zeros(len(counts), np.uint64)
        np.add.at(
            membership_hashes,
            shingle_ids,
            mix64(self.owners.astype(np.uint64) + GOLDEN_GAMMA),
        )
        # Merge shingles found in the same sets (e.g. a shared passage) into one weighted column.
        columns = np.full(len(counts), -1)
        _, columns[counts > 1] = np.unique(
            membership_hashes[counts > 1], return_inverse=True
        )
        weights = np.bincount(columns[counts > 1])
        columns = columns[shingle_ids]
        overlaps = np.zeros((len(rows), len(self)))
        for start in range(0, len(weights), _BLOCK_COLUMNS):
            block_weights = weights[start : start + _BLOCK_COLUMNS]
            in_block = (columns >= start) & (columns < start + len(block_weights))
            incidence = np.zeros((len(self), len(block_weights)))
            incidence[self.owners[in_block], columns[in_block] - start] = 1
            overlaps += (incidence[rows] * block_weights) @ incidence.T
        overlaps[np.arange(len(rows)), rows] = self.sizes()[rows]
        return overlaps

    def sketches(self, size: int) -> np.ndarray:
        """Sketch each set as ``size`` coordinates (Dahlgaard et al., "Fast Similarity Sketching").

        Each pass hashes every shingle to a bin and a value. A bin keeps the minimum value from the
        first pass that hits it. After ``size`` passes, each remaining pass targets a fixed bin, so
        all bins of a non-empty set get filled. A large set needs only one pass.

        The probability that two sets match in a coordinate equals their Jaccard similarity, and the
        number of matches obeys Chernoff bounds, as it would with independent hash functions.
        """
        sketches = np.full((len(self), size), _EMPTY_BIN, np.uint64)
        hashes, set_indices = self.hashes, self.owners
        is_incomplete = self.sizes() > 0
        for pass_index, salt in enumerate(
            mix64(np.arange(1, 2 * size + 1, dtype=np.uint64))
        ):
            if not len(hashes):
                break
            salted = mix64(hashes ^ salt)
            random_bins = ((salted & (1 << _BIN_BITS) - 1) * size >> _BIN_BITS).astype(
                np.int64
            )
            bins = random_bins if pass_index < size else pass_index - size
            values = salted >> _BIN_BITS | pass_index << 64 - _BIN_BITS
            np.minimum.at(sketches.ravel(), set_indices * size + bins, values)
            is_incomplete[is_incomplete] = (sketches[is_incomplete] == _EMPTY_BIN).any(
                axis=1
            )
            is_active = is_incomplete[set_indices]
            hashes = hashes[is_active]
            set_indices = set_indices[is_active]
        return sketches


def band_keys(sketches: np.ndarray, n_bands: int) -> np.ndarray:
    """Hash each LSH band of each sketch. Equal keys mean equal coordinates in the same band."""
    keys = np.arange(n_bands, dtype=np.uint64)
    for coordinates in np.hsplit(sketches, sketches.shape[1] // n_bands):
        keys = mix64(keys * GOLDEN_GAMMA + coordinates)
    return keys.view(np.int64)
