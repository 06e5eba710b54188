"""Near-duplicate detection: LSH sketches for candidate generation, and exact verification."""

from dataclasses import dataclass
from typing import TypeVar

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column

from postpulse.llm.batches import to_struct_array
from postpulse.llm.forests import merge_roots
from postpulse.llm.shingles import ShingleSets, band_keys

SKETCH_TYPE = pa.struct(
    {"size": pa.int64(), "fingerprint": pa.binary(), "bands": pa.list_(pa.int64())}
)

_Values = TypeVar("_Values", Column, np.ndarray)


@dataclass(frozen=True)
class SimilarityConfig:
    """Jaccard similarity threshold for word shingles, and the LSH banding parameters.

    With the defaults, the false negative rate (no shared band) is 1 in 200,000 at the threshold and
    1 in 20 million at 0.8. A task verifies two blocks of about ``block_shingles`` at a time.
    """

    shingle_words: int = 5
    min_percent: int = 75
    n_bands: int = 32
    band_size: int = 4
    block_shingles: int = 400_000

    def __post_init__(self) -> None:
        if (
            min(self.shingle_words, self.n_bands, self.band_size, self.block_shingles)
            < 1
        ):
            raise ValueError("the sizes of shingles, bands and blocks must be positive")
        if not 0 < self.min_percent <= 100:
            raise ValueError("min_percent must lie above 0 and at most at 100")

    def is_reached(self, overlap: _Values, size_sum: _Values) -> _Values:
        """Check whether two sets meet the threshold, given their overlap and summed sizes."""
        return 100 * overlap >= self.min_percent * (size_sum - overlap)

    def sketch(self, texts: pa.Array) -> pa.StructArray:
        """Return the size, fingerprint and LSH band keys of each text's shingle set."""
        sets = ShingleSets.of(texts, self.shingle_words)
        keys = band_keys(sets.sketches(self.n_bands * self.band_size), self.n_bands)
        return to_struct_array(
            size=sets.sizes(),
            fingerprint=pa.array(
                xxhash.xxh3_128_digest(sets.members(i)) for i in range(len(sets))
            ),
            bands=pa.FixedSizeListArray.from_arrays(keys.ravel(), self.n_bands),
        )

    def links(self, candidates: pa.Table) -> pa.Table:
        """Compare ``(component, text)`` rows by exact Jaccard similarity and return merge edges.

        Each component connected through similar texts to one with a lower id appears as a
        ``source``, with the lowest reachable component id as its ``target``.
        """
        sets = ShingleSets.of(
            candidates["text"].combine_chunks().fill_null(""), self.shingle_words
        )
        components, labels = np.unique(
            candidates["component"].to_numpy(), return_inverse=True
        )
        minority_rows = np.flatnonzero(labels != np.bincount(labels).argmax())
        sizes = sets.sizes()
        roots = np.arange(len(components))
        for row, overlaps in zip(minority_rows, sets.overlaps(minority_rows)):
            similar = labels[
                (overlaps > 0) & self.is_reached(overlaps, sizes[row] + sizes)
            ]
            roots = merge_roots(roots, np.full_like(similar, labels[row]), similar)
        return pa.table({"source": components, "target": components[roots]}).filter(
            components != components[roots]
        )
