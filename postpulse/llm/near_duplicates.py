"""Near-duplicate detection using similarity sketches, LSH banding and exact verification.

A single pass computes each document's shingle set fingerprint and one key per band of its sketch.
Documents with identical sets are linked directly and reduced to one representative. Documents that
share a band key fall into the same bucket, and only these candidates' texts are kept for verification.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    explode,
    first,
    row_number,
    xxhash64,
)

from postpulse.llm.batches import make_text_udf, unique_column_name, with_struct_fields
from postpulse.llm.buckets import find_connected_components, with_components
from postpulse.llm.similarity import SKETCH_TYPE, SimilarityConfig
from postpulse.plans.joins import Lookup, join_skewed
from postpulse.plans.workspace import release, stage_to_parquet


def _find_components(
    texts: DataFrame, sketches: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return ``(node, component)`` for each id that is linked to another."""
    eligible = sketches.filter(col("id").isNotNull() & (col("size") > 0))
    min_id = F.min("id").alias("centre")
    n_rows = count("*").alias("n")
    duplicate_groups = (
        eligible.groupBy("fingerprint").agg(min_id, n_rows).filter("n > 1")
    )
    duplicates = join_skewed(
        eligible.select("fingerprint", "id"), duplicate_groups, ["fingerprint"]
    )
    banded = (
        eligible.groupBy("fingerprint", "size")
        .agg(F.min("id").alias("id"), first("bands").alias("bands"))
        .select(explode("bands").alias("bucket"), "id", "size")
    )
    shared_buckets = (
        banded.groupBy("bucket").agg(min_id, n_rows).filter("n > 1").drop("n")
    )
    candidates = stage_to_parquet(join_skewed(banded, shared_buckets, ["bucket"]))
    candidate_ids = Lookup(candidates.select("id").distinct(), ["id"], salts=1)
    candidate_texts = candidate_ids.attach(texts, "semi").distinct()
    components = find_connected_components(
        candidates, candidate_texts, duplicates.select("id", "centre"), similarity
    )
    release(candidates)
    return components


def find_near_duplicate_groups(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    text: str = "text",
    id_column: str = "doc_id",
) -> DataFrame:
    """Return the integer id, ``n_shingles``, ``component_id`` and ``kept`` flag for each row.

    Two documents are linked if the Jaccard similarity of their full shingle sets is at least the
    threshold. Each connected component is identified by its minimum id, which is the one kept.

    Texts that are null or have no words are never linked. Neither are rows with a null id, which
    are kept with a null component. Rows that share an id count as one document, linked through any
    of its texts, and each gets an output row. Other columns are ignored. Empty input returns no rows.
    """
    id_expr = col(id_column).cast("bigint")
    texts = docs.select(id_expr.alias("id"), col(text).cast("string").alias("text"))
    sketch_udf = make_text_udf(docs.sparkSession, similarity.sketch, SKETCH_TYPE)
    sketches = stage_to_parquet(
        with_struct_fields(texts, sketch_udf("text")).drop("text")
    )
    components = _find_components(texts, sketches, similarity)
    sizes = sketches.select("id", "size")
    has_id = col("id").isNotNull()
    # Null ids bypass the join to avoid skew, since they would all land in one partition.
    return (
        with_components(sizes.filter(has_id), components)
        .unionByName(sizes.filter(~has_id), allowMissingColumns=True)
        .select("id", "size", "component", col("id").eqNullSafe(col("component")))
        .toDF(id_column, "n_shingles", "component_id", "kept")
    )


def drop_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    text: str = "text",
    id_column: str = "doc_id",
) -> DataFrame:
    """Keep one row per group from ``find_near_duplicate_groups``, with the schema unchanged.

    If several rows share the kept id, a hash of the text breaks the tie. Rows with a null id are
    always kept.
    """
    key_col, n_kept_col, rank_col = (
        unique_column_name(docs, name) for name in ("key", "n_kept", "place")
    )
    groups = find_near_duplicate_groups(docs, similarity, text, id_column)
    counts = groups.groupBy(col(id_column).alias(key_col)).agg(
        count_if("kept").alias(n_kept_col)
    )
    needs_dedup = col(key_col).isNotNull() & (col(n_kept_col) != 1)
    dedup_lookup = Lookup(counts.filter(needs_dedup), [key_col], salts=1)
    keyed = docs.withColumn(key_col, col(id_column).cast("bigint"))
    has_id = col(key_col).isNotNull()
    deduplicated = dedup_lookup.attach(keyed.filter(has_id), "anti").unionByName(
        keyed.filter(~has_id)
    )
    if not dedup_lookup.table.filter(col(n_kept_col) > 1).isEmpty():
        duplicate_id_rows = dedup_lookup.attach(keyed, "inner").filter(
            col(n_kept_col) > 1
        )
        rank = row_number().over(Window.partitionBy(key_col).orderBy(xxhash64(text)))
        first_rows = duplicate_id_rows.withColumn(rank_col, rank).filter(
            col(rank_col) == 1
        )
        deduplicated = deduplicated.unionByName(first_rows.drop(n_kept_col, rank_col))
    return deduplicated.drop(key_col)
