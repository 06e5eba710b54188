"""Test near-duplicate detection against brute force, and the accuracy of similarity sketches."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql.functions import lit

from postpulse.llm import buckets, shared_shingles
from postpulse.llm.batches import ship_library
from postpulse.llm.near_duplicates import (
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from postpulse.llm.shingles import ShingleSets, band_keys
from postpulse.llm.similarity import SimilarityConfig
from tests.compare import assert_rows
from tests.llm import corpus


def make_numbered_words(prefix, start, end):
    return " ".join(f"{prefix}{number}" for number in range(start, end))


def shingles(text):
    words = [word.encode().lower() for word in corpus.split(text)]
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))}


def brute_force_duplicates(texts):
    sets = [shingles(text) for text in texts]
    edges = [
        (left, right)
        for (left, a), (right, b) in combinations(enumerate(sets), 2)
        if (overlap := len(a & b)) and 100 * overlap >= 75 * (len(a) + len(b) - overlap)
    ]
    component_ids = corpus.reference_components(range(len(texts)), edges)
    return [
        (n, len(sets[n]), component_ids[n], n == component_ids[n])
        for n in component_ids
    ]


def apply_random_edits(words, seed, n_edits):
    edited = list(words)
    for index in random.Random(seed).sample(range(len(words)), n_edits):
        edited[index] = f"edit{seed}"
    return " ".join(edited)


def test_shingle_set_sizes_and_overlaps_on_edge_cases():
    texts = [text or "" for text in corpus.EDGE_CASE_TEXTS]
    texts += [
        apply_random_edits(corpus.words(0, 2000), seed, 100) for seed in range(20)
    ]
    sets = ShingleSets.of(pa.array(texts), 5)
    reference_sets = [shingles(text) for text in texts]
    assert sets.sizes().tolist() == [len(members) for members in reference_sets]
    expected = [
        [len(left & right) for right in reference_sets] for left in reference_sets
    ]
    assert sets.overlaps(np.arange(len(texts))).tolist() == expected


def test_sketches_are_fully_populated_and_batch_independent():
    texts = ["alone", make_numbered_words("a", 0, 7), make_numbered_words("b", 0, 5000)]
    batch_sketches = ShingleSets.of(pa.array(["", *texts]), 5).sketches(128)[1:]
    assert (batch_sketches >> 40 < 256).all()
    for text, sketch in zip(texts, batch_sketches):
        assert (ShingleSets.of(pa.array([text]), 5).sketches(128) == sketch).all()


def test_jaccard_estimates_are_unbiased_with_low_variance_at_threshold():
    for scale in (1, 10, 100):
        pairs = [
            make_numbered_words(f"p{n}-", start, start + 7 * scale)
            for n in range(400)
            for start in (0, scale)
        ]
        sketches = ShingleSets.of(pa.array(pairs), 1).sketches(128)
        estimates = (sketches[::2] == sketches[1::2]).mean(axis=1)
        assert abs(estimates.mean() - 0.75) < 0.01
        assert estimates.std() < 1.1 * np.sqrt(0.75 * 0.25 / 128)
        keys = band_keys(sketches, 32)
        assert (keys[::2] == keys[1::2]).any(axis=1).all()


def test_threshold_is_inclusive():
    def count_edges(*texts):
        return (
            SimilarityConfig()
            .links(pa.table({"component": [1, 2], "text": texts}))
            .num_rows
        )

    assert (
        count_edges(make_numbered_words("w", 0, 104), make_numbered_words("W", 0, 79))
        == 1
    )
    assert (
        count_edges(make_numbered_words("w", 0, 104), make_numbered_words("w", 0, 78))
        == 0
    )
    assert count_edges("", " ") == 0


def test_adversarial_groups_match_brute_force_with_bounded_tiles(spark, monkeypatch):
    base = corpus.words(1, 200)
    hub = corpus.words(2, 200)
    passage = make_numbered_words("passage", 0, 100)
    texts = [
        *(apply_random_edits(base, seed, 1 + seed % 7) for seed in range(300)),
        *(apply_random_edits(hub, seed, 5) for seed in range(300, 400)),
        " ".join(hub),
        *(
            f"{passage} " + make_numbered_words(f"own{n}-", 0, 12 + n % 40)
            for n in range(300)
        ),
        *(make_numbered_words("chain", 12 * n, 12 * n + 100) for n in range(12)),
        *["one text many times over and over"] * 200,
        *corpus.EDGE_CASE_TEXTS,
        corpus.LONG_TEXT,
        corpus.LONG_TEXT + " and more",
    ]
    random.Random(0).shuffle(texts)
    sizes_per_pass = []
    original_tiles = buckets._tiles

    def record_tile_sizes(*args):
        tiles_df = original_tiles(*args)
        sizes_per_pass.append(
            Counter(tiles_df.select("centre", "low", "high").collect())
        )
        return tiles_df

    monkeypatch.setattr(buckets, "_tiles", record_tile_sizes)
    groups_df = find_near_duplicate_groups(
        corpus.make_documents_df(spark, texts), SimilarityConfig(block_shingles=16_000)
    )
    assert_rows(groups_df, brute_force_duplicates(texts))
    assert (
        len(sizes_per_pass) > 1
        and max(max(sizes.values()) for sizes in sizes_per_pass) < 150
    )
    assert sum(sizes.total() for sizes in sizes_per_pass) < 20 * len(texts)


def test_shared_shingle_bound_holds_and_ignores_own_component(spark):
    ship_library(spark)
    texts = [
        make_numbered_words("all", 0, 20)
        + " "
        + make_numbered_words(f"pair{n // 2}-", 0, 30)
        for n in range(40)
    ]
    components = [n // 2 if n < 20 else n for n in range(40)]
    table = pa.table({"id": range(40), "component": components, "text": texts})
    docs = spark.createDataFrame(table)
    expected = [(n, 16 if n < 20 else 46) for n in range(40)]
    assert_rows(
        shared_shingles.shared_shingle_bounds(docs.repartition(9), 5, 40 * 46), expected
    )


def test_oversized_hash_range_counts_all_shingles_as_shared(monkeypatch):
    sets = ShingleSets.of(
        pa.array([make_numbered_words("a", 0, 14), make_numbered_words("b", 0, 9)]), 5
    )
    entries = shared_shingles._build_entries(sets, np.array([1, 2]), np.array([1, 2]))
    batches = [pa.record_batch({"entries": [entry.tobytes()]}) for entry in entries]

    def compute_bounds():
        shared_counts = pa.Table.from_batches(
            shared_shingles._count_shared(iter(batches))
        )
        return shared_counts.group_by("id").aggregate([("shared", "sum")])

    assert_rows(compute_bounds(), [])
    monkeypatch.setattr(shared_shingles, "_MAX_RANGE_BYTES", 100)
    assert_rows(compute_bounds(), [(1, 10), (2, 5)])


def test_deduplication_keeps_one_row_per_group_and_preserves_columns(spark):
    rows = [(7, "a b"), (7, "a b"), (9, "A B"), (9, "c"), (11, "c")]
    rows += [(None, "a b"), (None, "a b"), (3, None), (4, None)]
    ids, texts = zip(*rows)
    column_names = ("id", "key", "kept", "n_kept", "place", "size", "component")
    conflicting_cols = dict.fromkeys(column_names, lit("mine"))
    docs = corpus.make_documents_df(spark, texts, ids=ids).withColumns(conflicting_cols)
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.dtypes == docs.dtypes
    assert_rows(
        deduplicated_df.select("doc_id", "key"),
        [(n, "mine") for n in (7, None, None, 3, 4)],
    )
