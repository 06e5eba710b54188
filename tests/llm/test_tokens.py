"""Test token counts and IDs against each tokenizer's encoding of the full text."""

from functools import cache
from unittest.mock import patch

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
import tokenizers
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from postpulse.llm import queries, tokens
from postpulse.llm.batches import balanced_slices
from tests.compare import assert_rows, physical_plan
from tests.llm import corpus

TOKENIZER_FILES = ("word_bpe_49k.json", "byte_bpe_50k.json", "piece_bpe_32k.model")
EDGE_CASE_FRAGMENTS = [
    *" \n\t\r\x0b\x1c\x85\xa0    　'sé́Σ1.,中▁",
    "  ",
    "the",
    "<|endoftext|>",
]
EDGE_CASE_TEXT_STRATEGY = st.lists(
    st.sampled_from(EDGE_CASE_FRAGMENTS), max_size=30
).map("".join)
FRAGMENTS_WITH_PUNCTUATION = [
    *EDGE_CASE_FRAGMENTS,
    *'Azはー!"&()+/:;=?、。！，？|',
    "\N{COMBINING LONG SOLIDUS OVERLAY}",
]
PUNCTUATED_TEXT_STRATEGY = st.lists(
    st.sampled_from(FRAGMENTS_WITH_PUNCTUATION), max_size=30
).map("".join)


@cache
def whole_encoding(name):
    path = tokens.resolve_tokenizer_path(name)
    if name.endswith(".model"):
        return sentencepiece.SentencePieceProcessor(model_file=path).encode
    tokenizer = tokenizers.Tokenizer.from_file(path)
    return lambda text: tokenizer.encode(text, add_special_tokens=False).ids


@cache
def encoder(name):
    with open(tokens.resolve_tokenizer_path(name), "rb") as model_file:
        return tokens.Encoder(model_file.read(), name.endswith(".model"))


def assert_lengths_match_full_encoding(name, texts):
    expected = [whole_encoding(name)(text) for text in texts]
    ids, offsets = encoder(name).ids(pa.array(texts))
    assert [
        token_ids.tolist() for token_ids in np.split(ids, offsets[1:-1])
    ] == expected
    assert encoder(name).lengths(pa.array(texts)).tolist() == [
        len(token_ids) for token_ids in expected
    ]


@pytest.mark.parametrize("name", TOKENIZER_FILES)
@settings(max_examples=150, deadline=None)
@given(texts=st.lists(EDGE_CASE_TEXT_STRATEGY, min_size=1, max_size=6))
def test_segmented_encoding_matches_full_encoding(name, texts):
    assert encoder(name).cuts_texts
    assert_lengths_match_full_encoding(name, texts)


@pytest.mark.parametrize("name", TOKENIZER_FILES)
@settings(max_examples=150, deadline=None)
@given(texts=st.lists(PUNCTUATED_TEXT_STRATEGY, min_size=1, max_size=6))
def test_splitting_before_punctuation_preserves_tokens(name, texts):
    with patch.object(encoder(name), "_long_bytes", 0):
        assert_lengths_match_full_encoding(name, texts)


@pytest.mark.parametrize("name", TOKENIZER_FILES[:2])
def test_long_texts_without_spaces_are_encoded_in_small_segments(name):
    chinese = "".join(f"第{number}句话没有空格，但是有标点。" for number in range(3000))
    minified = "".join(f'{{"ID":{number}}}' for number in range(10_000))
    model = encoder(name)._model
    with patch.object(model, "encode", wraps=model.encode) as encode_spy:
        assert_lengths_match_full_encoding(name, [chinese, minified])
    assert (
        max(
            len(segment)
            for call in encode_spy.call_args_list
            for segment in call.args[0]
        )
        < 50
    )


@pytest.mark.parametrize("memory_bytes", [2000, 20_000])
def test_segment_cache_eviction_preserves_tokens(monkeypatch, memory_bytes):
    monkeypatch.setattr(tokens, "_MEMORY_BYTES", memory_bytes)
    monkeypatch.setattr(tokens, "_PAGE_BYTES", 500)
    for seed in range(5):
        assert_lengths_match_full_encoding(
            TOKENIZER_FILES[1], [corpus.prose(seed, 300), corpus.prose(0)]
        )
        assert (
            sum(page.nbytes for page in encoder(TOKENIZER_FILES[1])._pages)
            <= memory_bytes
        )


def test_segmentation_is_disabled_when_tokens_span_spaces():
    model = tokenizers.models.BPE({"e": 0, " ": 1, "e ": 2}, [("e", " ")])
    bpe_encoder = tokens.Encoder(tokenizers.Tokenizer(model).to_str().encode(), False)
    assert not bpe_encoder.cuts_texts
    assert bpe_encoder.ids(pa.array(["e e "]))[0].tolist() == [2, 2]


def test_batches_are_bounded_by_bytes():
    texts = pa.array(["a" * 30, None, "b" * 500, "c" * 30, "d" * 30, "e" * 30])
    batches = [(rows.start, rows.stop) for rows in balanced_slices(texts, limit=100)]
    assert batches == [(0, 2), (2, 3), (3, 5), (5, 6)]


def test_token_counts_handle_edge_cases_long_texts_and_null_ids(spark):
    texts = [*corpus.EDGE_CASE_TEXTS, corpus.LONG_TEXT]
    docs = corpus.make_documents_df(spark, texts, ids=[None] * len(texts))
    docs = docs.withColumn("N_TOKENS", lit("x"))
    counts_df = tokens.with_token_counts(
        docs, tokens.resolve_tokenizer_path(TOKENIZER_FILES[0])
    )
    assert len(counts_df.columns) == len(docs.columns)
    assert "Exchange" not in physical_plan(counts_df)
    expected = [
        (len(whole_encoding(TOKENIZER_FILES[0])(text or "")),) for text in texts
    ]
    assert_rows(counts_df.select("n_tokens"), expected)


def test_query_counts_tokens_for_every_document(spark, odd_corpus_dir):
    expected = []
    for doc in spark.read.parquet(f"{odd_corpus_dir}/documents.parquet").collect():
        n_tokens = len(whole_encoding(TOKENIZER_FILES[0])(doc.text or ""))
        expected.append(
            (doc.doc_id, len((doc.text or "").encode()), n_tokens, n_tokens > 2048)
        )
    assert_rows(queries.token_counts(spark, odd_corpus_dir), expected)


def test_rejects_unsupported_tokenizer_file_extension(spark):
    with pytest.raises(ValueError, match="ends in"):
        tokens.SharedTokenizer.read(spark, "vocabulary.txt")
