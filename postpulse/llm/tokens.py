"""Token counts and token ids that exactly match the tokenizer library's output.

Texts are split into segments at boundaries that no token crosses: whitespace after a word and, for
most tokenizers, punctuation after a word. This keeps tokenizer calls small regardless of text
length. Since most segments are common words, each distinct segment is encoded once and cached,
which saves most of the tokenization work.
"""

import os
import re
from collections.abc import Sequence
from dataclasses import dataclass
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tokenizers
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession

from postpulse.llm.batches import balanced_slices, make_text_udf
from postpulse.llm.words import sizes_to_offsets, segment_sums, utf8_bytes

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"
# Each batch of texts costs one scan of the segment cache and about 15 times its size in memory.
TEXT_BATCH_BYTES = 2 << 20
# A tokenizer needs over 100 bytes of memory per input byte in a single call.
_ENCODING_BATCH_BYTES = 32 << 10
_MEMORY_BYTES = 48 << 20
_PAGE_BYTES = 1 << 20
_TOKEN_IDS_TYPE = pa.list_(pa.uint32())
_PAGE_SCHEMA = pa.schema({"segment": pa.string(), "ids": _TOKEN_IDS_TYPE})
# Longer segments (e.g. Chinese, Japanese or minified code) are searched for more split points.
_LONG_SEGMENT_BYTES = 1 << 10

# SentencePiece's space marker, which it also treats as a space when it appears in the input.
_SPACE_MARK = "\N{LOWER ONE EIGHTH BLOCK}".encode()
# The second-to-last UTF-8 byte of each non-ASCII whitespace character.
_WIDE_SPACE_BYTES = (0x80, 0x81, 0x9A, 0xC2)
# Matches between a digit, Latin letter, hiragana or ideograph and the punctuation after it.
_BEFORE_PUNCTUATION = re.compile(
    '(?<=[0-9A-Za-zぁ-ゖ一-龥])(?=[!"&()+,./:;=?、。！，？])'
)
# Splitting is disabled for a tokenizer if it changes how these probes are encoded.
_BOUNDARY_PROBE = (
    " It's one, of the  2,048\n\n ways:\tof\r\nthe.e caf\xe9 ́.\n  中 - 1 2 "
)
_PUNCTUATION_PROBE = '{"A":f(x1)+2.5/y;z=3}?a&b!c? 中文，是。は、中！は？'


def resolve_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in ``directory``, which defaults to $TOKENIZER_DIR."""
    return os.path.join(directory or os.environ[TOKENIZER_DIR_ENV_VAR], name)


def _is_in(data: np.ndarray, values: Sequence[int]) -> np.ndarray:
    mask = np.zeros(len(data), bool)
    for value in values:
        mask |= data == value
    return mask


def _punctuation_split_offsets(segment: np.ndarray) -> np.ndarray:
    """Split a UTF-8 segment before punctuation and return the byte offsets of the parts."""
    parts = _BEFORE_PUNCTUATION.split(segment.tobytes().decode())
    return sizes_to_offsets([len(part.encode()) for part in parts])


class _JsonModel:
    """Adapter for a Hugging Face ``tokenizers`` model."""

    lead = ""

    def __init__(self, content: bytes) -> None:
        # Disable parallelism by default because a Spark task has only one core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = tokenizers.Tokenizer.from_buffer(content)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        pre_tokenizer = self._tokenizer.pre_tokenizer
        self.parts_punctuation = (
            pre_tokenizer and len(pre_tokenizer.pre_tokenize_str("a, b.")) == 4
        )
        self.added_tokens = [
            t.content for t in self._tokenizer.get_added_tokens_decoder().values()
        ]

    def encode(self, segments: list[str]) -> list[list[int]]:
        encodings = self._tokenizer.encode_batch_fast(
            segments, add_special_tokens=False
        )
        return [encoding.ids for encoding in encodings]

    def is_safe_cut(self, data: np.ndarray, is_start: np.ndarray) -> np.ndarray:
        """Return a mask over ``data[1:]`` of the bytes where a segment may start."""
        is_space = _is_in(data, b" \t\n\v\f\r")
        is_boundary = is_space[1:] & ~is_space[:-1]
        is_boundary[1:] &= ~_is_in(data[:-2], _WIDE_SPACE_BYTES)
        if self.parts_punctuation:
            is_boundary |= (
                _is_in(data[1:], b",.")
                & (data[:-1] >= ord("a"))
                & (data[:-1] <= ord("z"))
            )
        return is_boundary


class _SentencePieceModel:
    """SentencePiece adapter. Strips each segment's leading space, since the model prepends one."""

    lead = " "
    added_tokens = ()
    parts_punctuation = False

    def __init__(self, content: bytes) -> None:
        self._processor = sentencepiece.SentencePieceProcessor(model_proto=content)

    def encode(self, segments: list[str]) -> list[list[int]]:
        return self._processor.encode(
            [segment[1:] for segment in segments], num_threads=1
        )

    def is_safe_cut(self, data: np.ndarray, is_start: np.ndarray) -> np.ndarray:
        """Return a mask over ``data[1:]`` of safe segment starts. Never splits off a lone space."""
        follows_space = _is_in(data[:-1], [ord(" "), _SPACE_MARK[-1]])
        return (data[1:] == ord(" ")) & ~follows_space & ~is_start[2:]


class Encoder:
    """Encodes Arrow batches of non-null texts in bounded memory."""

    def __init__(self, model: bytes, is_sentencepiece: bool) -> None:
        self._model = (
            _SentencePieceModel(model) if is_sentencepiece else _JsonModel(model)
        )
        self._pages: list[pa.RecordBatch] = []
        probes = _BOUNDARY_PROBE, _BOUNDARY_PROBE.strip(), _PUNCTUATION_PROBE
        probe_texts = pa.array([*probes, *self._model.added_tokens])
        # Treat every segment as long while probing, so that all boundary types are tested.
        self.cuts_texts, self._long_bytes = False, 0
        unsplit_ids, _ = self.ids(probe_texts)
        self.cuts_texts = True
        self.cuts_texts = np.array_equal(unsplit_ids, self.ids(probe_texts)[0])
        self._long_bytes = _LONG_SEGMENT_BYTES

    def _segments(self, texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
        """Return the dictionary-encoded segments of all texts and each text's offsets into them."""
        if self._model.lead:
            texts = pc.binary_replace_slice(texts, 0, 0, self._model.lead)
        data, offsets = utf8_bytes(texts)
        is_start = np.zeros(len(data) + 1, bool)
        is_start[offsets] = True
        if self.cuts_texts:
            is_start[1:-1] |= self._model.is_safe_cut(data, is_start)
        starts = np.flatnonzero(is_start)
        long_segments = np.flatnonzero(np.diff(starts) > self._long_bytes)
        if self.cuts_texts and self._model.parts_punctuation and len(long_segments):
            for start, end in zip(starts[long_segments], starts[long_segments + 1]):
                is_start[start + _punctuation_split_offsets(data[start:end])] = True
            starts = np.flatnonzero(is_start)
        buffers = pa.py_buffer(starts.astype(np.int32)), pa.py_buffer(data)
        segments = pa.StringArray.from_buffers(len(starts) - 1, *buffers)
        return segments.dictionary_encode(), np.searchsorted(starts, offsets)

    def _remember(self, page: pa.RecordBatch) -> None:
        """Add segments and their token ids to the cache. Full pages are never copied."""
        if self._pages and self._pages[-1].nbytes < _PAGE_BYTES:
            page = pa.concat_batches([self._pages.pop(), page])
        self._pages.append(page)
        cumulative_bytes = np.cumsum(
            [cached_page.nbytes for cached_page in self._pages]
        )
        if cumulative_bytes[-1] > _MEMORY_BYTES:
            # Evict the newest pages, since common segments are cached early.
            del self._pages[np.searchsorted(cumulative_bytes, _MEMORY_BYTES * 3 // 4) :]

    def _learn(self, segments: pa.Array) -> pa.ListArray:
        """Look up the token ids of distinct segments, encoding and caching any cache misses."""
        cache = pa.Table.from_batches(self._pages, _PAGE_SCHEMA)
        matches = pc.index_in(cache["segment"], segments)
        cached_ids = cache["ids"].filter(matches.is_valid())
        hit_indices = matches.drop_null().to_numpy()
        miss_indices = np.delete(np.arange(len(segments)), hit_indices)
        new_segments = segments.take(miss_indices)
        encoded = [
            pa.array(
                self._model.encode(new_segments[rows].to_pylist()), _TOKEN_IDS_TYPE
            )
            for rows in balanced_slices(new_segments, limit=_ENCODING_BATCH_BYTES)
        ]
        new_ids = pa.chunked_array(encoded, _TOKEN_IDS_TYPE).combine_chunks()
        self._remember(pa.record_batch([new_segments, new_ids], _PAGE_SCHEMA))
        order = np.empty(len(segments), np.int64)
        order[np.append(hit_indices, miss_indices)] = np.arange(len(segments))
        return pa.concat_arrays([*cached_ids.chunks, new_ids]).take(order)

    def _coded(self, texts: pa.Array) -> tuple[pa.ListArray, np.ndarray, np.ndarray]:
        """Return token ids per distinct segment, dictionary codes, and token counts per text."""
        segments, offsets = self._segments(texts)
        ids = self._learn(segments.dictionary)
        codes = segments.indices.to_numpy()
        # Arrow would otherwise retain its hash table memory, which NumPy and the model can't reuse.
        pa.default_memory_pool().release_unused()
        return ids, codes, segment_sums(ids.value_lengths().to_numpy()[codes], offsets)

    def lengths(self, texts: pa.Array) -> np.ndarray:
        """Return the number of tokens in each text."""
        return self._coded(texts)[-1]

    def ids(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and each text's offsets into them."""
        ids, codes, lengths = self._coded(texts)
        return ids.take(codes).flatten().to_numpy(), sizes_to_offsets(lengths)


@lru_cache(maxsize=1)
def _get_encoder(model: bytes, is_sentencepiece: bool) -> Encoder:
    return Encoder(model, is_sentencepiece)


@dataclass(frozen=True)
class SharedTokenizer:
    """A tokenizer file that is broadcast to the executors and loaded once per Python worker."""

    model: Broadcast
    is_sentencepiece: bool

    @classmethod
    def read(cls, spark: SparkSession, path: str) -> "SharedTokenizer":
        """Read and broadcast a Hugging Face ``.json`` or SentencePiece ``.model`` file."""
        source = Path(path)
        if source.suffix not in (".json", ".model"):
            raise ValueError(f"a tokenizer file ends in .json or .model: {path}")
        return cls(
            spark.sparkContext.broadcast(source.read_bytes()), source.suffix == ".model"
        )

    def encoder(self) -> Encoder:
        """Return this worker's encoder, whose segment cache persists across tasks."""
        return _get_encoder(self.model.value, self.is_sentencepiece)


def with_token_counts(
    docs: DataFrame, tokenizer_file: str, text: str = "text"
) -> DataFrame:
    """Add ``n_tokens``, the token count of each full text, without a shuffle.

    No special tokens are added, nothing is truncated or padded, and special-token strings in a text
    follow the library's default handling. A null or empty text has 0 tokens. Duplicate rows get
    equal counts, other columns pass through, and an existing ``n_tokens`` is replaced.
    """
    tokenizer = SharedTokenizer.read(docs.sparkSession, tokenizer_file)
    count_tokens = make_text_udf(
        docs.sparkSession,
        lambda texts: pa.array(tokenizer.encoder().lengths(texts)),
        pa.int64(),
        TEXT_BATCH_BYTES,
    )
    return docs.withColumn("n_tokens", count_tokens(text))
