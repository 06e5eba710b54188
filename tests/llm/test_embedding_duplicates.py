"""Test the pivot index against brute-force pairwise cosine similarity."""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql.functions import lit

from postpulse.llm import embedding_duplicates, queries
from postpulse.llm.embedding_duplicates import find_embedding_duplicate_groups
from postpulse.llm.pivot_index import PivotSearch
from tests.compare import assert_rows
from tests.llm import corpus


def make_embeddings_df(spark, vectors, ids=None):
    embeddings = pa.array(list(vectors), pa.list_(pa.float32()))
    return spark.createDataFrame(
        pa.table({"vec_id": ids or range(len(embeddings)), "embedding": embeddings})
    )


def l2_normalize(vectors):
    return vectors / np.linalg.norm(vectors, axis=-1, keepdims=True)


def random_vectors_at_cosine(vectors, cosine, rng):
    """Return a random unit vector with the given cosine similarity to each input unit vector."""
    noise = rng.normal(size=vectors.shape)
    orthogonal = l2_normalize(
        noise - (noise * vectors).sum(axis=1, keepdims=True) * vectors
    )
    return cosine * vectors + math.sqrt(1 - cosine**2) * orthogonal


def brute_force_duplicates(vectors):
    normalized = l2_normalize(vectors.astype(np.float32).astype(np.float64))
    adjacency = normalized @ normalized.T >= 0.95
    components = corpus.reference_components(
        range(len(normalized)), np.argwhere(np.triu(adjacency, 1)).tolist()
    )
    return [
        (n, int(adjacency[n].sum()) - 1, components[n], n == components[n])
        for n in components
    ]


def test_high_recall_just_above_threshold_and_no_false_positives_below(spark):
    rng = np.random.default_rng(0)
    originals = l2_normalize(rng.normal(size=(4000, 64)))
    above = random_vectors_at_cosine(originals[:2000], 0.9501, rng)
    below = random_vectors_at_cosine(originals[2000:], 0.9499, rng)
    vectors = np.vstack([originals, above, below])
    rows = sorted(
        find_embedding_duplicate_groups(make_embeddings_df(spark, vectors)).collect()
    )
    assert (
        np.mean([row.component_id == row.vec_id - 4000 for row in rows[4000:6000]])
        >= 0.98
    )
    assert {row.n_links for row in rows[2000:4000] + rows[6000:]} == {0}
    assert max(row.n_links for row in rows) == 1


def test_query_matches_brute_force_on_the_sample_table(spark, sample_dir):
    embeddings_df = spark.read.parquet(f"{sample_dir}/embeddings.parquet").select(
        "vec_id", "embedding"
    )
    ids, vectors = zip(*sorted(embeddings_df.collect()))
    reference = brute_force_duplicates(np.array(vectors))
    expected = [
        (ids[i], n_links, ids[component], is_kept)
        for i, n_links, component, is_kept in reference
    ]
    assert_rows(queries.embedding_duplicates(spark, sample_dir), expected)


def test_skewed_groups_have_exact_counts_and_bounded_tile_size(spark, monkeypatch):
    rng = np.random.default_rng(1)
    base_vectors = l2_normalize(rng.normal(size=(600, 32)))
    angles = np.arange(8)[:, None] * 0.25
    vectors = np.vstack(
        [
            base_vectors,
            random_vectors_at_cosine(base_vectors[[0] * 700], 0.995, rng),
            random_vectors_at_cosine(base_vectors[[0] * 150], 0.96, rng),
            base_vectors[[1] * 500] * rng.choice([1, 2], (500, 1)),
            np.cos(angles) * np.eye(32)[0] + np.sin(angles) * np.eye(32)[1],
        ]
    )
    rng.shuffle(vectors)
    tile_sizes = []
    original_tiles = embedding_duplicates._tiles

    def record_tile_sizes(*args):
        tiles_df = original_tiles(*args)
        tile_sizes.extend(
            row["count"]
            for row in tiles_df.groupBy("pivot", "low", "high").count().collect()
        )
        return tiles_df

    monkeypatch.setattr(embedding_duplicates, "_tiles", record_tile_sizes)
    result_df = find_embedding_duplicate_groups(
        make_embeddings_df(spark, vectors), PivotSearch(max_block=64)
    )
    assert_rows(result_df, brute_force_duplicates(vectors))
    assert max(tile_sizes) < 3 * 64


def test_handles_edge_case_vectors_ids_and_conflicting_columns(spark):
    invalid_vectors = [None, [], [0, 0], [0, -0.0]]
    invalid_vectors += [[1, value] for value in (None, math.nan, math.inf, -math.inf)]
    valid_vectors = [
        [1, 1],
        [1e30, 1e30],
        [1e-30, 1e-30],
        *[[1, 1]] * 3,
        [-1, -1],
        [1, 1, 0],
        [2, 2, 0],
    ]
    ids = [*range(16), 20, 21, 22, 23, 23, None, 24, 25, 26]
    embeddings_df = make_embeddings_df(spark, invalid_vectors * 2 + valid_vectors, ids)
    conflicting_columns = dict.fromkeys(("id", "vector", "kept"), lit(0))
    result_df = find_embedding_duplicate_groups(
        embeddings_df.withColumns(conflicting_columns)
    )
    expected = [(n, 0, n, True) for n in (*range(16), 24, None)]
    expected += [(n, 3, 20, n == 20) for n in (20, 21, 22, 23, 23)]
    expected += [(25, 1, 25, True), (26, 1, 25, False)]
    assert_rows(result_df, expected)
