"""Licence notice detection using fuzzy string matching.

Texts and notices are normalized to lowercase words separated by single spaces. A notice that allows
k edits is split into k + 1 seeds, at least one of which must appear unchanged in any match
(Wu and Manber, "Fast Text Searching Allowing Errors", 1992). An Aho-Corasick automaton finds all
seeds in a single pass, and fuzzy matching runs only on a short window around each seed.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import lru_cache
from itertools import islice
from typing import NamedTuple

import ahocorasick
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_distinct,
    array_max,
    coalesce,
    length,
    lit,
    sort_array,
    transform,
)

from postpulse.llm.batches import make_text_udf, with_struct_fields

# In this module, a word is a run of ASCII letters, digits and non-ASCII characters.
_WORD = regex.compile(r"[0-9A-Za-z\x80-\U0010FFFF]+")
_NORMALIZATION_TABLE = bytes(
    byte if byte >= 0x80 or chr(byte).isalnum() else ord(" ") for byte in range(256)
).lower()

_MATCH_TYPE = pa.struct(
    {
        "label": pa.string(),
        "phrase": pa.string(),
        "edits": pa.int32(),
        "first_word": pa.int64(),
        "start": pa.int64(),
        "end": pa.int64(),
    }
)
_SCAN_RESULT_TYPE = pa.struct({"n_words": pa.int64(), "notices": pa.list_(_MATCH_TYPE)})


def _normalize_text(text: bytes) -> str:
    """Normalize UTF-8 text to words separated by single spaces, lowercasing ASCII letters only."""
    return b" ".join(text.translate(_NORMALIZATION_TABLE).split()).decode(
        errors="replace"
    )


@dataclass(frozen=True)
class Notice:
    """A phrase that identifies a licence, and the maximum edit distance allowed for a match."""

    label: str
    phrase: str
    max_edits: int = 0

    def __post_init__(self) -> None:
        if self.phrase != _normalize_text(self.phrase.encode()):
            raise ValueError(
                f"a phrase is lower-case words with single spaces: {self.phrase!r}"
            )
        if not 0 <= 2 * self.max_edits < len(self.phrase):
            raise ValueError(
                f"fewer than half the characters may be edited: {self.phrase!r}"
            )


# Short names allow no edits, as one edit would turn them into another licence or ordinary words.
NOTICES = (
    Notice("agpl", "affero general public license", 2),
    Notice("apache", "apache license", 1),
    Notice("apache", "apache org licenses", 2),
    Notice("bsd", "bsd license"),
    Notice("bsd", "redistribution and use in source and binary forms", 3),
    Notice("cc-by", "cc by"),
    Notice("cc-by", "creative commons attribution", 3),
    Notice("cc-by-nc", "cc by nc"),
    Notice("cc-by-nc", "attribution noncommercial", 2),
    Notice("cc-by-nd", "cc by nd"),
    Notice("cc-by-nd", "attribution noderivatives", 2),
    Notice("cc-by-sa", "cc by sa"),
    Notice("cc-by-sa", "attribution sharealike", 2),
    Notice("cc0", "cc0 1 0"),
    Notice("cc0", "public domain dedication", 2),
    Notice("gpl", "general public license", 2),
    Notice("lgpl", "lesser general public license", 2),
    Notice("mit", "mit license"),
    Notice("mit", "under the mit license", 1),
    Notice("mit", "permission is hereby granted free of charge", 3),
    Notice("mpl", "mozilla public license", 2),
    Notice("reserved", "all rights reserved", 2),
)


class _NoticeMatch(NamedTuple):
    """A match in normalized text. ``start`` and ``end`` are the offsets of the enclosing spaces."""

    start: int
    end: int
    edits: int
    notice_no: int


class _NoticeScanner:
    """Matches notices using a seed automaton and precompiled fuzzy regexes."""

    def __init__(self, notices: tuple[Notice, ...]) -> None:
        self._notices = notices
        self._seeds = ahocorasick.Automaton()
        self._patterns = []
        for notice_idx, notice in enumerate(notices):
            padded, n_seeds = f" {notice.phrase} ", notice.max_edits + 1
            for seed_idx in range(n_seeds):
                start, end = (
                    len(padded) * n // n_seeds for n in (seed_idx, seed_idx + 1)
                )
                entries = self._seeds.get(padded[start:end], ())
                self._seeds.add_word(padded[start:end], (*entries, (notice_idx, end)))
            fuzzy_patterns = (
                f" (?:{regex.escape(notice.phrase)}){{e<={n}}} " for n in range(n_seeds)
            )
            self._patterns.append(
                [regex.compile(pattern) for pattern in fuzzy_patterns]
            )
        self._seeds.make_automaton()

    def _hits(self, normalized: str) -> Iterator[_NoticeMatch]:
        """Yield the match with the fewest edits near each candidate position found by a seed."""
        candidates = {
            (notice_idx, last_pos + 1 - seed_end)
            for last_pos, entries in self._seeds.iter(normalized)
            for notice_idx, seed_end in entries
        }
        for notice_idx, start in candidates:
            end = start + len(self._notices[notice_idx].phrase) + 2
            for edits, pattern in enumerate(self._patterns[notice_idx]):
                if match := pattern.search(
                    normalized, max(0, start - edits), end + edits
                ):
                    yield _NoticeMatch(
                        match.start(),
                        match.end() - 1,
                        sum(match.fuzzy_counts),
                        notice_idx,
                    )
                    break

    def _best_hits(self, normalized: str) -> list[_NoticeMatch]:
        """Return exact hits, plus fuzzy hits that don't overlap a better one of the same notice."""
        selected, covered = [], set()
        for hit in sorted(
            set(self._hits(normalized)), key=lambda hit: (hit.edits, hit)
        ):
            boundaries = {
                (hit.notice_no, i)
                for i in range(hit.start, hit.end)
                if normalized[i] == " "
            }
            if hit.edits == 0 or covered.isdisjoint(boundaries):
                selected.append(hit)
                covered |= boundaries
        return sorted(selected)

    def scan(self, text: bytes) -> tuple[int, list[tuple]]:
        """Return the word count of a UTF-8 text and one tuple per match, ordered by position."""
        normalized = f" {_normalize_text(text)}".rstrip(" ") + " "
        hits = self._best_hits(normalized)
        original = text.decode(errors="replace") if hits else ""
        matches = []
        word_idx = 0
        normalized_pos = 0
        start = 0
        for hit in hits:
            n_skipped = normalized.count(" ", normalized_pos, hit.start)
            n_words = normalized.count(" ", hit.start, hit.end)
            words = list(
                islice(_WORD.finditer(original, start), n_skipped, n_skipped + n_words)
            )
            word_idx = word_idx + n_skipped
            normalized_pos = hit.start
            start = words[0].start()
            notice = self._notices[hit.notice_no]
            end = words[-1].end()
            matches.append(
                (notice.label, notice.phrase, hit.edits, word_idx, start, end)
            )
        return normalized.count(" ") - 1, matches


@lru_cache(maxsize=4)
def _get_scanner(notices: tuple[Notice, ...]) -> _NoticeScanner:
    return _NoticeScanner(notices)


def find_notices(texts: pa.Array, notices: Sequence[Notice] = NOTICES) -> pa.Array:
    """Return ``n_words`` and the matched ``notices`` for each text. Texts must be non-null."""
    scanner = _get_scanner(tuple(notices))
    encoded = texts.cast(pa.large_binary()).to_pylist()
    return pa.array([scanner.scan(text) for text in encoded], _SCAN_RESULT_TYPE)


def with_notices(
    docs: DataFrame, notices: Sequence[Notice] = NOTICES, text: str = "text"
) -> DataFrame:
    """Add ``n_words`` and ``notices`` (the ordered matches in the full text) without a shuffle.

    Matches align to word boundaries. Each has the notice's ``label`` and ``phrase``, the number of
    ``edits``, the zero-based ``first_word`` index, and ``start`` and ``end`` (exclusive) code point
    offsets into the original text. Every exact match is reported. When fuzzy matches of the same
    notice overlap, the one with the fewest edits is kept, with ties broken by earliest position.

    Null or empty texts have no matches. Duplicate rows get identical results, other columns pass
    through, and existing result columns are overwritten.
    """
    if not notices:
        raise ValueError("there are no notices to look for")
    scan_udf = make_text_udf(
        docs.sparkSession, lambda texts: find_notices(texts, notices), _SCAN_RESULT_TYPE
    )
    return with_struct_fields(docs, scan_udf(text))


def match_labels(matches: Column) -> Column:
    """Return the sorted, distinct labels of the matches."""
    return sort_array(array_distinct(matches["label"]))


def match_confidence(matches: Column) -> Column:
    """Return the highest match score (1 - edits / phrase length), or 0 if there are no matches."""
    scores = transform(
        matches, lambda match: 1 - match["edits"] / length(match["phrase"])
    )
    return coalesce(array_max(scores), lit(0.0))
