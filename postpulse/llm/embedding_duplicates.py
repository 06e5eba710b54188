"""Find groups of near-duplicate embeddings using a pivot-permutation index.

Tasks scan each pivot's inverted list and return an edge count and one spanning edge per vector,
never the pairs. Three measures keep a large duplicate group from skewing a single task: identical
vectors are indexed once, long lists are split into blocks, and vectors in a pivot's oversized core
are known to be linked without being compared.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    ceil,
    coalesce,
    col,
    concat,
    count,
    exists,
    explode,
    forall,
    greatest,
    least,
    lit,
    lpad,
    sequence,
    size,
    struct,
    unhex,
    when,
    xxhash64,
)

from postpulse.llm import pivot_index
from postpulse.llm.batches import ship_library, with_struct_fields
from postpulse.llm.forests import merge_roots
from postpulse.llm.pivot_index import NO_CORE, PivotSearch
from postpulse.llm.sampling import bounded_sample, random_bits
from postpulse.plans.graphs import connected_components
from postpulse.plans.joins import Lookup, join_skewed
from postpulse.plans.rows import empty_dataframe
from postpulse.plans.workspace import stage_to_parquet, staged_after

_LINKS_SCHEMA = "id bigint, n_links bigint, root bigint"


def _is_finite_nonzero(vector: Column) -> Column:
    """Check that a vector is nonzero and all elements are finite. NaN sorts above infinity."""
    is_finite = forall(vector, lambda x: F.abs(x) < math.inf)
    return coalesce(is_finite & exists(vector, lambda x: x != 0), lit(False))


def _fingerprint() -> Column:
    """Return a 128-bit hash of the ``vector`` column."""
    hashes = (lpad(F.hex(xxhash64(lit(salt), "vector")), 16, "0") for salt in range(2))
    return unhex(concat(*hashes))


def _with_pivot_assignments(
    vectors_df: DataFrame, pivots: np.ndarray, search: PivotSearch
) -> DataFrame:
    broadcast_pivots = vectors_df.sparkSession.sparkContext.broadcast(pivots)

    @arrow_udf("nearest array<int>, core int")
    def assign_pivots_udf(batch: pa.Array) -> pa.Array:
        return pivot_index.assign_pivots(batch, broadcast_pivots.value, search)

    return with_struct_fields(vectors_df, assign_pivots_udf("vector"))


def _tiles(described: DataFrame, block_size: int, search: PivotSearch) -> DataFrame:
    """Replicate each vector to every block pair (``low``, ``high``) that needs to compare it."""
    pivot = explode(F.slice("nearest", 1, search.n_posted)).alias("pivot")
    postings_df = described.select("*", pivot)
    n_blocks = ceil(count("*") / block_size).alias("n_blocks")
    block_counts_df = postings_df.groupBy("pivot", "width", "core").agg(n_blocks)
    other_counts_df = block_counts_df.toDF(
        "pivot", "width", "other_core", "n_other_blocks"
    )
    needs_comparison = (col("core") == NO_CORE) | (col("core") != col("other_core"))
    core_pairs_df = block_counts_df.join(other_counts_df, ["pivot", "width"]).filter(
        needs_comparison
    )
    assigned_block = struct(
        "core", (random_bits(63, search.seed, "id") % col("n_blocks")).alias("block")
    )
    other_block = struct(
        col("other_core").alias("core"), col("other_block").alias("block")
    )
    return (
        Lookup(core_pairs_df, ["pivot", "width", "core"])
        .attach(postings_df, "inner")
        .withColumn("other_block", explode(sequence(lit(0), col("n_other_blocks") - 1)))
        .withColumns(
            {
                "low": least(assigned_block, other_block),
                "high": greatest(assigned_block, other_block),
            }
        )
        .withColumn(
            "side",
            when(assigned_block < other_block, 0).when(assigned_block > other_block, 1),
        )
        .select(
            "pivot", "width", "low", "high", "side", "id", "copies", "nearest", "vector"
        )
    )


def _compute_tile_links(tile: pa.Table, search: PivotSearch) -> pa.Table:
    """Return each linked vector's edge count and its component's minimum id within a tile."""
    tile = tile.sort_by([("side", "ascending"), ("id", "ascending")])
    ids = tile["id"].to_numpy()
    copy_counts = tile["copies"].to_numpy()
    n_left = tile["side"].to_pylist().count(0)
    n_links = np.zeros(len(ids), np.int64)
    roots = np.arange(len(ids))
    if n_left < len(ids) and (n_left or tile["side"].null_count):
        unit_vectors = pivot_index.normalize_rows(
            tile["vector"].combine_chunks(), tile["width"][0].as_py()
        )
        pivot = tile["pivot"][0].as_py()
        nearest_pivots = pivot_index.to_matrix(tile["nearest"])
        for left, right in pivot_index.find_similar_pairs(
            pivot, nearest_pivots, unit_vectors, n_left, search
        ):
            np.add.at(n_links, left, copy_counts[right])
            np.add.at(n_links, right, copy_counts[left])
            roots = merge_roots(roots, left, right)
    min_ids = ids.copy()
    np.minimum.at(min_ids, roots, ids)
    return pa.table({"id": ids, "n_links": n_links, "root": min_ids[roots]}).filter(
        n_links > 0
    )


def _find_links(
    distinct_df: DataFrame, vectors_df: DataFrame, search: PivotSearch
) -> DataFrame:
    """Return partial ``(id, n_links, root)`` rows that sum to the edges between distinct vectors.

    ``distinct_df`` has each vector's ``fingerprint``, minimum ``id`` and number of ``copies``.
    """
    n_vectors = distinct_df.count()
    if not n_vectors:
        return empty_dataframe(vectors_df.sparkSession, _LINKS_SCHEMA)
    sample_size = min(search.max_pivots, math.ceil(4 * math.sqrt(n_vectors)))
    sampled_keys_df = broadcast(
        bounded_sample(distinct_df, sample_size, search.seed, "fingerprint")
    )
    sample = (
        vectors_df.join(sampled_keys_df, "fingerprint", "semi")
        .distinct()
        .toArrow()
        .sort_by("fingerprint")
    )
    pivots = pivot_index.choose_pivots(sample["vector"].combine_chunks(), search)
    # Blocks of twice the average list length leave most lists unsplit and keep tile sizes balanced.
    block_size = min(
        search.max_block, math.ceil(2 * search.n_posted * n_vectors / sample_size)
    )

    unique_vectors_df = distinct_df.join(
        vectors_df.dropDuplicates(["fingerprint"]), "fingerprint"
    )
    assigned_df = stage_to_parquet(
        _with_pivot_assignments(unique_vectors_df.drop("fingerprint"), pivots, search)
    )
    oversized_cores_df = (
        assigned_df.filter(
            (col("core") != NO_CORE) & (size("vector") == pivots.shape[1])
        )
        .groupBy("core", size("vector").alias("width"))
        .agg(
            count("*").alias("n"),
            F.sum("copies").alias("total"),
            F.min("id").alias("root"),
        )
        .filter(col("n") > block_size)
    )
    # Safe to broadcast: there is at most one oversized core per pivot. Other cores become NO_CORE.
    flagged_df = (
        assigned_df.withColumn("width", size("vector"))
        .join(broadcast(oversized_cores_df), ["core", "width"], "left")
        .withColumn(
            "core", when(col("root").isNotNull(), col("core")).otherwise(NO_CORE)
        )
    )
    core_edges_df = flagged_df.filter(col("core") != NO_CORE).select(
        "id", col("total") - col("copies"), "root"
    )
    tiles = _tiles(flagged_df, block_size, search).groupBy(
        "pivot", "width", "low", "high"
    )
    tile_edges_df = tiles.applyInArrow(
        lambda tile: _compute_tile_links(tile, search), _LINKS_SCHEMA
    )
    return staged_after(tile_edges_df.union(core_edges_df), assigned_df)


def find_embedding_duplicate_groups(
    embeddings: DataFrame,
    search: PivotSearch = PivotSearch(),
    vector_column: str = "embedding",
    id_column: str = "vec_id",
) -> DataFrame:
    """Return the integer id, ``n_links``, ``component_id`` and ``kept`` flag for each input row.

    Candidates from the index are linked if their double-precision cosine similarity is at least the
    threshold. ``n_links`` is the number of other vectors linked directly. Each connected component
    is identified by its minimum id, which is the one kept. Identical vectors are always linked.

    Vectors that are null, empty, zero or contain a null or non-finite element are never linked, nor
    are vectors of different dimensions. A row with a null id is kept, with no links and a null
    component. Rows that share an id are treated as one vector, chosen by hash, and all get its
    result. Other columns are ignored, and empty input produces no rows.
    """
    ship_library(embeddings.sparkSession)
    vectors_df = embeddings.select(col(id_column).cast("bigint"), vector_column).toDF(
        "id", "vector"
    )
    keyed_df = vectors_df.filter(col("id").isNotNull())
    valid_df = keyed_df.filter(_is_finite_nonzero(col("vector"))).withColumn(
        "fingerprint", _fingerprint()
    )
    id_fingerprints_df = stage_to_parquet(
        valid_df.groupBy("id").agg(F.min("fingerprint").alias("fingerprint"))
    )
    distinct_df = stage_to_parquet(
        id_fingerprints_df.groupBy("fingerprint").agg(
            F.min("id").alias("id"), count("*").alias("copies")
        )
    )
    edges_df = _find_links(distinct_df, valid_df.drop("id"), search)
    spanning_edges_df = (
        edges_df.select("id", "root").toDF("source", "target").distinct()
    )
    components_df = connected_components(spanning_edges_df)
    n_links = coalesce("n_links", lit(0))
    results_df = (
        distinct_df.join(
            edges_df.groupBy("id").agg(F.sum("n_links").alias("n_links")), "id", "left"
        )
        .join(components_df.toDF("id", "component"), "id", "left")
        .select("fingerprint", n_links + col("copies") - 1, coalesce("component", "id"))
        .toDF("fingerprint", "n_links", "component")
        .filter("n_links > 0")
    )
    linked_df = join_skewed(id_fingerprints_df, results_df, ["fingerprint"])
    component = coalesce("component", "id")
    return (
        keyed_df.select("id")
        .join(linked_df, "id", "left")
        .unionByName(
            vectors_df.select("id").filter(col("id").isNull()), allowMissingColumns=True
        )
        .select("id", n_links, component, col("id").eqNullSafe(component))
        .toDF(id_column, "n_links", "component_id", "kept")
    )
