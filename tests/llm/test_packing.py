"""Test packing plans against lower bounds and best-fit decreasing, and token ID round trips."""

import math
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
import tokenizers
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from postpulse.llm import packing, queries, recipe
from postpulse.llm.packing_plan import plan_packing
from postpulse.llm.tokens import resolve_tokenizer_path
from tests.compare import assert_rows
from tests.llm import corpus


@pytest.fixture(scope="module")
def encode():
    tokenizer = tokenizers.Tokenizer.from_file(
        resolve_tokenizer_path(recipe.PACKING_TOKENIZER)
    )
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]


def count_planned_sequences(counts, capacity, n_groups=128):
    runs = plan_packing(counts, capacity, n_groups)
    placed_counts = Counter()
    for run in runs:
        assert (
            run.n_sequences > 0
            and 0 < sum(length * n for length, n in run.contents) <= capacity
        )
        for length, copies in run.contents:
            placed_counts[length] += copies * run.n_sequences
    assert placed_counts == counts
    return sum(run.n_sequences for run in runs)


def count_best_fit_decreasing_bins(lengths, capacity):
    free_per_bin = []
    for length in sorted(lengths, reverse=True):
        free_space = min(
            (free for free in free_per_bin if free >= length), default=capacity
        )
        if free_space < capacity:
            free_per_bin.remove(free_space)
        free_per_bin.append(free_space - length)
    return len(free_per_bin)


def assert_gapless(placements, capacity):
    end_offsets = defaultdict(int)
    for row in sorted(placements, key=lambda row: row.offset):
        assert row.offset == end_offsets[row.sequence_id]
        end_offsets[row.sequence_id] += row.length
    assert max(end_offsets.values()) <= capacity and sorted(end_offsets) == list(
        range(len(end_offsets))
    )


@settings(deadline=None)
@given(st.dictionaries(st.integers(1, 64), st.integers(1, 10**11)), st.integers(1, 40))
def test_plan_assigns_every_item_exactly_once(counts, n_groups):
    count_planned_sequences(counts, 64, n_groups)


def test_plan_beats_best_fit_decreasing_on_its_worst_case():
    counts = {1030: 60, 520: 60, 517: 60, 500: 120}
    assert count_best_fit_decreasing_bins(Counter(counts).elements(), 2048) == 110
    assert count_planned_sequences(counts, 2048) == 90


@pytest.mark.parametrize("copies", [1, 10**8])
def test_plan_is_near_optimal_for_lognormal_lengths(copies):
    lengths = (
        np.random.default_rng(0).lognormal(6.4, 0.9, 3000).astype(int) % 2048 + 1
    ).tolist()
    counts = {length: n * copies for length, n in Counter(lengths).items()}
    assert count_planned_sequences(counts, 2048) <= 1.005 * math.ceil(
        sum(lengths) * copies / 2048
    )


def test_packing_round_trips_edge_case_and_duplicate_documents(spark, encode):
    texts = [
        *corpus.EDGE_CASE_TEXTS,
        *(" the" * n for n in (62, 63, 64, 127)),
        *["hello there"] * 200,
    ]
    ids = [*range(len(texts) - 3), 1000, 1000, None]
    docs = corpus.make_documents_df(spark, texts, ids=ids).withColumn(
        "length", lit("mine")
    )
    chunks_df = packing.tokenize_and_chunk(
        docs, resolve_tokenizer_path(recipe.PACKING_TOKENIZER), capacity=64
    )
    conflicting_cols = dict.fromkeys(("rank", "slot", "cell", "offset"), lit("mine"))
    placements_df = packing.with_placements(
        chunks_df.withColumns(conflicting_cols), capacity=64
    )
    rows = placements_df.collect()
    assert_gapless(rows, 64)
    repartitioned_df = chunks_df.repartition(3).withColumns(conflicting_cols)
    assert_rows(packing.with_placements(repartitioned_df, capacity=64), rows)

    sequences = {
        row.sequence_id: np.frombuffer(row.ids, packing.ID_TYPE).tolist()
        for row in packing.build_packed_sequences(placements_df).collect()
    }
    actual = [
        (
            row.doc_id,
            row.piece,
            row.start,
            sequences[row.sequence_id][row.offset :][: row.length],
        )
        for row in rows
    ]
    expected = []
    for doc_id, tokens in zip(ids, map(encode, texts)):
        for chunk_index, end in enumerate(reversed(range(len(tokens), 0, -64))):
            expected.append(
                (doc_id, chunk_index, max(0, end - 64), tokens[max(0, end - 64) : end])
            )
    assert_rows(actual, expected)


def test_long_document_is_split_into_full_chunks(spark, encode):
    chunks = recipe.tokenize_with_checksums(
        corpus.make_documents_df(spark, [corpus.LONG_TEXT])
    ).collect()
    assert {chunk.length for chunk in chunks[1:]} == {2048}
    ids = np.frombuffer(b"".join(chunk.ids for chunk in chunks), "<u4")
    assert ids.tolist() == encode(corpus.LONG_TEXT)


def test_query_returns_correct_checksum_for_every_chunk(spark, odd_corpus_dir, encode):
    docs = spark.read.parquet(f"{odd_corpus_dir}/documents.parquet").collect()
    tokens = {doc.doc_id: np.array(encode(doc.text), "<u4") for doc in docs}
    rows = queries.packed_pieces(spark, odd_corpus_dir).collect()
    assert_gapless(rows, 2048)
    assert sum(row.length for row in rows) == sum(map(len, tokens.values()))
    for row in rows:
        assert row.ids_crc32 == zlib.crc32(
            tokens[row.doc_id][row.start :][: row.length]
        )


def test_rejects_chunk_exceeding_capacity(spark):
    with pytest.raises(ValueError, match="capacity"):
        packing.with_placements(
            spark.range(1).withColumn("length", lit(65)), 64, key=["id"]
        )
