"""Classify lines as content or boilerplate, and filter documents by their share of content.

A conditional random field (CRF) labels the lines of a document jointly, so a short line counts as
content between paragraphs but as boilerplate inside a menu. Features depend only on the document
itself, so duplicates elsewhere in the corpus don't affect its result.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    lit,
    split,
    when,
    xxhash64,
    zip_with,
)

from postpulse.llm.batches import (
    balanced_slices,
    ship_library,
    to_struct_array,
    make_text_udf,
    with_struct_fields,
)
from postpulse.llm.crf import UNKNOWN_LABEL, ChainModel, Chains
from postpulse.llm.sampling import bounded_sample
from postpulse.llm.words import (
    CharClass,
    Words,
    sizes_to_offsets,
    factorize,
    is_repeat,
    segment_sums,
)

# Line feature weights before training; positive values favour content.
# Each "_share" feature is a fraction of the line's words.
PRIOR_WEIGHTS = {
    "bias": -1.0,
    "length": 4.0,
    "ends_sentence": 1.5,
    "is_duplicate": -4.0,
    "symbol_share": -12.0,
    "capital_share": -5.0,
    "exclamation_share": -3.0,
    "number_share": -3.0,
    "link_share": -8.0,
    "echo_share": -6.0,
    "stutter_share": -6.0,
}
PRIOR_MODEL = ChainModel(np.array(list(PRIOR_WEIGHTS.values())), transitions=np.eye(2))

_LINK = r"^(https?://|www\.)"
_SENTENCE_END = "[.!?…。！？][\"')”’»]*$"
# The length feature is 0.5 at this many word characters and approaches 1 for longer lines.
_TYPICAL_LINE_LENGTH = 30
_REPEAT_WINDOW = 3
_TRAINING_CHAIN_LINES = 24

_QUALITY_RESULT_TYPE = pa.struct(
    {
        "n_words": pa.int64(),
        "word_chars": pa.int64(),
        "n_symbols": pa.int64(),
        "n_dup_lines": pa.int64(),
        "n_repeat_words": pa.int64(),
        "base_failed": pa.bool_(),
        "kept": pa.bool_(),
        "content_share": pa.float64(),
        "content_lines": pa.list_(pa.bool_()),
    }
)


@dataclass(frozen=True)
class QualityRules:
    """Thresholds a document must meet to pass the quality filter. All bounds are inclusive."""

    min_words: int = 50
    max_repeat_percent: int = 50
    min_content_share: float = 0.5


def _window_coverage_mask(starts: np.ndarray, n_words: int) -> np.ndarray:
    """Return a mask of the words covered by the n-gram windows beginning at ``starts``."""
    covered = np.zeros(n_words, bool)
    for offset in range(_REPEAT_WINDOW):
        covered[starts + offset] = True
    return covered


class _LineBatch:
    """The lines of a batch of texts. Lines with at least one word form each text's CRF chain."""

    def __init__(self, texts: pa.Array) -> None:
        line_lists = pc.split_pattern(texts, "\n")
        lines = line_lists.flatten()
        doc_indices = pc.list_parent_indices(line_lists).to_numpy()
        self.bounds = sizes_to_offsets(line_lists.value_lengths().to_numpy())
        self.words = Words.of(lines)
        self.has_word = self.words.counts > 0
        self.chain_bounds = sizes_to_offsets(self.has_word)[self.bounds]
        self.n_characters = self.words.total(self.words.n_characters())
        doc_line_codes = factorize(doc_indices * len(lines) + factorize(lines))
        self.is_duplicate = is_repeat(doc_line_codes) & self.has_word
        self.is_repeated, self._is_echo = self._repeats(doc_indices[self.words.owners])

    def _repeats(self, texts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return word masks for n-grams repeated in a text: all occurrences, and all but the first."""
        span = _REPEAT_WINDOW - 1
        starts = np.flatnonzero(texts[:-span] == texts[span:])
        ngram_keys = texts[starts]
        for offset in range(_REPEAT_WINDOW):
            extended = (
                ngram_keys * len(self.words.vocabulary)
                + self.words.codes[starts + offset]
            )
            # A text index and two word codes fit in 64 bits; factorize so more words don't overflow.
            ngram_keys = factorize(extended) if offset else extended
        repeated = np.bincount(ngram_keys)[ngram_keys] > 1
        seen_before = is_repeat(ngram_keys)
        return _window_coverage_mask(
            starts[repeated], len(texts)
        ), _window_coverage_mask(starts[seen_before], len(texts))

    def total(self, values: np.ndarray) -> np.ndarray:
        """Sum per-line integer values for each text."""
        return segment_sums(values, self.bounds)

    def features(self) -> dict[str, np.ndarray]:
        """Compute features for each line with at least one word."""
        words, shapes = self.words, self.words.shapes()
        word_counts = words.counts[self.has_word]
        char_counts = self.n_characters[self.has_word]
        case_flags = shapes & (CharClass.LOWER | CharClass.UPPER)

        def word_share(mask: np.ndarray) -> np.ndarray:
            return words.total(mask)[self.has_word] / word_counts

        return {
            "bias": np.ones(len(word_counts)),
            "length": char_counts / (char_counts + _TYPICAL_LINE_LENGTH),
            "ends_sentence": words.matching(_SENTENCE_END)[np.cumsum(word_counts) - 1],
            "is_duplicate": self.is_duplicate[self.has_word],
            "symbol_share": word_share(shapes & CharClass.SYMBOL > 0),
            "capital_share": word_share(case_flags == CharClass.UPPER),
            "exclamation_share": word_share(shapes & CharClass.EXCLAMATION > 0),
            "number_share": word_share(shapes & CharClass.DIGIT > 0),
            "link_share": word_share(words.matching(_LINK)),
            "echo_share": word_share(self._is_echo),
            "stutter_share": word_share(words.is_stutter()),
        }


def _build_feature_matrix(features: dict[str, np.ndarray]) -> np.ndarray:
    return np.column_stack([features[name] for name in PRIOR_WEIGHTS])


def _assign_weak_labels(features: dict[str, np.ndarray]) -> np.ndarray:
    """Label obvious content and boilerplate lines, and assign ``UNKNOWN_LABEL`` to the rest."""
    max_noise = np.max(
        [features[f"{kind}_share"] for kind in ("capital", "link", "echo")], axis=0
    )
    symbol_share = features["symbol_share"]
    is_long = features["length"] >= 0.5
    is_fragment = (features["length"] < 0.3) & ~features["ends_sentence"]
    is_boilerplate = (
        features["is_duplicate"]
        | is_fragment
        | (symbol_share >= 0.3)
        | (max_noise >= 0.8)
    )
    is_content = (
        is_long
        & (symbol_share < 0.1)
        & (max_noise < 0.3)
        & (features["number_share"] < 0.3)
    )
    return np.select([is_boilerplate, is_content], [0, 1], UNKNOWN_LABEL)


def _build_training_chains(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield line features and weak labels, split into chains of bounded length."""
    for batch in batches:
        for row_slice in balanced_slices(batch[0]):
            lines = _LineBatch(batch[0][row_slice])
            features = lines.features()
            spans = pairwise(lines.chain_bounds)
            starts = [
                i
                for start, end in spans
                for i in range(start, end, _TRAINING_CHAIN_LINES)
            ]
            bounds = np.array([*starts, lines.chain_bounds[-1]])
            flat_features = _build_feature_matrix(features).ravel()
            yield pa.record_batch(
                {
                    "features": pa.ListArray.from_arrays(
                        bounds * len(features), flat_features
                    ),
                    "labels": pa.ListArray.from_arrays(
                        bounds, _assign_weak_labels(features)
                    ),
                }
            )


def fit_line_model(
    docs: DataFrame,
    text: str = "text",
    max_chains: int = 2000,
    prior_strength: float = 10.0,
    seed: int = 0,
) -> ChainModel:
    """Train the CRF on a corpus, using weak labels from strict heuristics.

    Training uses at most ``max_chains`` chains of up to 24 lines, from a sample of at most that many
    documents. ``prior_strength`` regularizes toward ``PRIOR_MODEL``, so a model trained on a clean
    corpus still detects boilerplate. Returns ``PRIOR_MODEL`` if the corpus has no words.
    """
    ship_library(docs.sparkSession)
    texts = docs.select(coalesce(col(text).cast("string"), lit("")).alias("text"))
    chains = (
        bounded_sample(texts, max_chains, seed, "text")
        .mapInArrow(
            _build_training_chains, "features array<double>, labels array<bigint>"
        )
        .orderBy(xxhash64("features"))
        .limit(max_chains)
        .collect()
    )
    if not chains:
        return PRIOR_MODEL
    features = [np.reshape(chain.features, (len(chain.labels), -1)) for chain in chains]
    labels = [np.array(chain.labels) for chain in chains]
    return PRIOR_MODEL.fitted(Chains.of(features, labels), prior_strength)


def judge_texts(
    texts: pa.Array, model: ChainModel, rules: QualityRules
) -> pa.StructArray:
    """Compute counts, line labels and the filter decision per text. Texts must be non-null."""
    lines = _LineBatch(texts)
    is_content = np.zeros_like(lines.has_word)
    is_content[lines.has_word] = model.decode(
        _build_feature_matrix(lines.features()), lines.chain_bounds
    )
    n_words = lines.total(lines.words.counts)
    word_chars = lines.total(lines.n_characters)
    n_repeat_words = lines.total(lines.words.total(lines.is_repeated))
    is_repetitive = 100 * n_repeat_words > rules.max_repeat_percent * n_words
    base_failed = (n_words < rules.min_words) | is_repetitive
    content_share = lines.total(lines.n_characters * is_content) / np.maximum(
        word_chars, 1
    )
    return to_struct_array(
        n_words=n_words,
        word_chars=word_chars,
        n_symbols=lines.total(lines.words.total(lines.words.n_symbols())),
        n_dup_lines=lines.total(lines.is_duplicate),
        n_repeat_words=n_repeat_words,
        base_failed=base_failed,
        kept=~base_failed & (content_share >= rules.min_content_share),
        content_share=content_share,
        content_lines=pa.ListArray.from_arrays(lines.bounds, is_content),
    )


def _evaluate_quality(
    docs: DataFrame, model: ChainModel, rules: QualityRules, text: str
) -> Column:
    evaluate_batch = partial(judge_texts, model=model, rules=rules)
    return make_text_udf(docs.sparkSession, evaluate_batch, _QUALITY_RESULT_TYPE)(text)


def with_line_quality(
    docs: DataFrame,
    model: ChainModel,
    rules: QualityRules = QualityRules(),
    text: str = "text",
) -> DataFrame:
    """Evaluate each full text without a shuffle, adding or overwriting these columns:

    - ``n_words``, ``word_chars``, ``n_symbols``: counts of words and their characters and symbols.
    - ``n_dup_lines``: number of lines that contain a word and duplicate an earlier line.
    - ``n_repeat_words``: number of words in trigrams that occur more than once.
    - ``base_failed``: whether the text has too few words or too many repeated words.
    - ``content_lines``: whether each line is content; always false for blank lines.
    - ``content_share``: fraction of ``word_chars`` in content lines.
    - ``kept``: whether the base rules pass and ``content_share`` meets the threshold.

    Null or empty texts get all-zero metrics and aren't kept. Duplicate rows get identical results.
    """
    return with_struct_fields(docs, _evaluate_quality(docs, model, rules, text))


def filter_by_line_quality(
    docs: DataFrame,
    model: ChainModel,
    rules: QualityRules = QualityRules(),
    text: str = "text",
) -> DataFrame:
    """Return the rows that ``with_line_quality`` marks as ``kept``, with the schema unchanged."""
    return docs.filter(_evaluate_quality(docs, model, rules, text)["kept"])


def strip_boilerplate(
    text: str = "text", content_lines: str = "content_lines"
) -> Column:
    """Remove boilerplate lines from the text. Returns null for null input."""
    lines = zip_with(
        split(text, "\n"),
        content_lines,
        lambda line, is_content: when(is_content, line),
    )
    return array_join(lines, "\n")
