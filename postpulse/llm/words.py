"""Vectorized word operations on batches of texts, using flat arrays to avoid per-word Python."""

import string
from dataclasses import dataclass
from enum import IntFlag, auto

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# A word is a sequence of characters other than ASCII whitespace.
WORD = r"[^\x20\x09-\x0D]+"

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

# Characters that are frequent in markup and spam, and rare in prose.
SYMBOLS = "#*$%&|<>"


class CharClass(IntFlag):
    """Character class flags. A word's shape is the set of classes it contains."""

    LOWER = auto()
    UPPER = auto()
    DIGIT = auto()
    NON_ASCII = auto()
    STOP = auto()
    EXCLAMATION = auto()
    SYMBOL = auto()
    OTHER = auto()


def _build_char_class_table() -> np.ndarray:
    table = np.repeat([CharClass.OTHER, CharClass.NON_ASCII], 128).astype(np.uint8)
    for char_class, characters in (
        (CharClass.LOWER, string.ascii_lowercase),
        (CharClass.UPPER, string.ascii_uppercase),
        (CharClass.DIGIT, string.digits),
        (CharClass.STOP, ".?"),
        (CharClass.EXCLAMATION, "!"),
        (CharClass.SYMBOL, SYMBOLS),
    ):
        table[list(characters.encode())] = char_class
    return table


_CHAR_CLASS_TABLE = _build_char_class_table()


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer. Each output bit depends on every input bit."""
    values = (values ^ (values >> 30)) * _MULTIPLIERS[0]
    values = (values ^ (values >> 27)) * _MULTIPLIERS[1]
    return values ^ (values >> 31)


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return a combined hash for each sliding window of ``width`` hashes."""
    n_windows = max(0, len(hashes) - width + 1)
    combined = np.zeros(n_windows, np.uint64)
    for offset in range(width):
        combined = combined * GOLDEN_GAMMA + hashes[offset : offset + n_windows]
    return mix64(combined)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert consecutive segment sizes to start offsets, followed by the final end offset."""
    offsets = np.zeros(len(sizes) + 1, np.int64)
    offsets[1:] = sizes
    return np.cumsum(offsets, out=offsets)


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum the integer values between each pair of consecutive offsets."""
    return np.diff(sizes_to_offsets(values)[offsets])


def factorize(values: np.ndarray | pa.Array) -> np.ndarray:
    """Encode values as zero-based integer codes, assigned in order of first occurrence."""
    return pc.dictionary_encode(values).indices.to_numpy().astype(np.int64)


def is_repeat(codes: np.ndarray) -> np.ndarray:
    """Flag the codes that have already occurred. Expects the output of ``factorize``."""
    return np.diff(np.maximum.accumulate(codes), prepend=-1) == 0


def utf8_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes of non-null texts and each text's offsets into them."""
    texts = texts.cast(pa.large_string())
    _, offsets_buffer, data = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


@dataclass(frozen=True)
class Words:
    """The words of a batch of texts in order, each as a ``vocabulary`` index and a text index."""

    vocabulary: pa.Array
    codes: np.ndarray
    owners: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        """Split non-null texts into words."""
        token_lists = pc.ascii_split_whitespace(texts)
        tokens = token_lists.flatten()
        is_word = pc.binary_length(tokens).to_numpy() > 0
        encoded = tokens.dictionary_encode()
        text_indices = pc.list_parent_indices(token_lists).to_numpy()[is_word]
        counts = np.bincount(text_indices, minlength=len(texts))
        return cls(
            encoded.dictionary,
            encoded.indices.to_numpy()[is_word],
            text_indices,
            counts,
        )

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word that is stable across batches."""
        word_bytes = self.vocabulary.cast(pa.large_binary()).to_numpy(
            zero_copy_only=False
        )
        hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, word_bytes), np.uint64, len(word_bytes)
        )
        return hashes[self.codes]

    def shapes(self) -> np.ndarray:
        """Return the combined ``CharClass`` flags of the characters in each word."""
        data, offsets = utf8_bytes(self.vocabulary)
        # Pad by one byte so that the offset of a trailing empty string is still in bounds.
        char_classes = np.append(_CHAR_CLASS_TABLE[data], np.uint8(0))
        return np.bitwise_or.reduceat(char_classes, offsets[:-1])[self.codes]

    def n_characters(self) -> np.ndarray:
        """Return the number of code points in each word."""
        return pc.utf8_length(self.vocabulary).to_numpy()[self.codes]

    def n_symbols(self) -> np.ndarray:
        """Return the number of ``SYMBOLS`` in each word."""
        data, offsets = utf8_bytes(self.vocabulary)
        return segment_sums(_CHAR_CLASS_TABLE[data] == CharClass.SYMBOL, offsets)[
            self.codes
        ]

    def matching(self, pattern: str) -> np.ndarray:
        """Flag the words that contain a match for the regex ``pattern``."""
        matches = pc.match_substring_regex(self.vocabulary, pattern)
        return matches.to_numpy(zero_copy_only=False)[self.codes]

    def is_stutter(self) -> np.ndarray:
        """Flag the words that repeat the previous word in the same text."""
        return (np.diff(self.codes, prepend=-1) == 0) & (
            np.diff(self.owners, prepend=-1) == 0
        )

    def total(self, values: np.ndarray) -> np.ndarray:
        """Sum per-word integer values within each text."""
        return segment_sums(values, sizes_to_offsets(self.counts))
