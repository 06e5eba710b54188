"""Queries that run the corpus operators on a directory of tables with production settings.

Every public function takes ``(spark, data_dir)`` and returns a DataFrame. The DuckDB statements are
reference implementations of the parts expressible in SQL, and the tests compare the two.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_max,
    array_min,
    coalesce,
    col,
    crc32,
    lit,
    octet_length,
    size,
)

from postpulse.llm import licenses, line_quality, mixing, packing, sharding, tokens
from postpulse.llm.embedding_duplicates import find_embedding_duplicate_groups
from postpulse.llm.near_duplicates import find_near_duplicate_groups
from postpulse.llm.quality_classifier import DEFAULT_THRESHOLD, fit_quality_classifier
from postpulse.llm.recipe import (
    COUNTING_TOKENIZER,
    SOURCE_WEIGHTS,
    tokenize_with_checksums,
    is_held_out,
    read_table,
    read_training_labels,
)

# Notices whose exact matches are reported separately.
_BASE_PHRASES = ("cc by", "general public license", "all rights reserved")

NEAR_DUPLICATES_SQL = r"""
WITH RECURSIVE words AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS words
    FROM documents
), shingles AS (
    SELECT DISTINCT doc_id, unnest([
        array_to_string(words[i:i + 4], ' ') FOR i IN range(1, greatest(len(words) - 3, 2))
    ]) AS shingle
    FROM words WHERE len(words) > 0
), sizes AS (
    SELECT doc_id, count(shingle) AS n FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY ALL
), overlaps_found AS (
    SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS n
    FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL
), links AS (
    SELECT one, other
    FROM overlaps_found o JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
    WHERE 100 * o.n >= 75 * (a.n + b.n - o.n)
), reached AS (
    SELECT doc_id, doc_id AS other FROM documents
    UNION SELECT doc_id, links.other FROM reached JOIN links ON links.one = reached.other
)
SELECT doc_id, n AS n_shingles, min(other) AS component_id, doc_id = min(other) AS kept
FROM sizes JOIN reached USING (doc_id) GROUP BY doc_id, n
"""

BASE_RULES_SQL = r"""
WITH texts AS (
    SELECT doc_id, coalesce(text, '') AS body,
        regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
        [l FOR l IN string_split(body, chr(10)) IF regexp_matches(l, '[^\x20\x09-\x0D]')] AS lines
    FROM documents
), windows AS (
    SELECT doc_id, unnest(range(1, len(words) - 1)) AS start,
        unnest([words[i:i + 2] FOR i IN range(1, len(words) - 1)]) AS window_words
    FROM texts
), repeated AS (
    SELECT doc_id, start FROM windows QUALIFY count(*) OVER (PARTITION BY doc_id, window_words) > 1
), covered AS (
    SELECT doc_id, count(DISTINCT start + step) AS n
    FROM repeated, range(3) AS steps(step) GROUP BY ALL
)
SELECT doc_id, len(words) AS n_words,
    length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
    len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
    len(lines) - len(list_distinct(lines)) AS n_dup_lines,
    coalesce(n, 0) AS n_repeat_words,
    n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed
FROM texts LEFT JOIN covered USING (doc_id)
"""

EXACT_NOTICES_SQL = r"""
WITH words AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM documents
), places AS (
    SELECT doc_id, unnest(range(len(words))) AS place, unnest([
        CASE WHEN words[i:i + 1] = ['cc', 'by'] THEN 'cc-by'
            WHEN words[i:i + 2] = ['general', 'public', 'license'] THEN 'gpl'
            WHEN words[i:i + 2] = ['all', 'rights', 'reserved'] THEN 'reserved' END
        FOR i IN range(1, len(words) + 1)
    ]) AS label
    FROM words
)
SELECT doc_id, len(words) AS n_words, count(label) AS n_base,
    min(place) AS first_word, max(place) AS last_word,
    coalesce(string_agg(DISTINCT label, ',' ORDER BY label), '') AS base_labels
FROM words LEFT JOIN (FROM places WHERE label IS NOT NULL) USING (doc_id) GROUP BY doc_id, n_words
"""


def _join_labels(matches: Column) -> Column:
    return array_join(licenses.match_labels(matches), ",")


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents using 5-word shingles and a Jaccard threshold of 0.75."""
    return find_near_duplicate_groups(read_table(spark, data_dir, "documents"))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word, symbol and repetition counts, content ratio and verdict."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    scored = line_quality.with_line_quality(docs, line_quality.fit_line_model(docs))
    return scored.drop("text", "content_lines")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the word count sampled from each document for a mix the same size as the corpus."""
    report = mixing.plan_mix(
        read_table(spark, data_dir, "documents"), SOURCE_WEIGHTS
    ).report()
    n_sampled = (col("size") * col("repeats")).alias("taken")
    doc_id = col("id").alias("doc_id")
    return report.select(
        doc_id, "size", "source_size", "target", n_sampled, "repeats", "source"
    )


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licences each document mentions, and locate exact matches of 3 common notices."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    notices = col("notices")
    base_matches = F.filter(
        notices, lambda m: m["phrase"].isin(*_BASE_PHRASES) & (m["edits"] == 0)
    )
    return licenses.with_notices(docs).select(
        "doc_id",
        "n_words",
        size(base_matches).cast("bigint").alias("n_base"),
        array_min(base_matches["first_word"]).alias("first_word"),
        array_max(base_matches["first_word"]).alias("last_word"),
        _join_labels(base_matches).alias("base_labels"),
        _join_labels(notices).alias("labels"),
        licenses.match_confidence(notices).alias("score"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a quality classifier trained without the held-out labels."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    scored = fit_quality_classifier(
        docs, read_training_labels(spark, data_dir)
    ).with_scores(docs)
    predicted = (col("score") >= DEFAULT_THRESHOLD).cast("int").alias("predicted")
    return scored.select("doc_id", is_held_out().alias("held_out"), "score", predicted)


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack document chunks into 2,048-token sequences and return their positions and checksums."""
    chunks = tokenize_with_checksums(read_table(spark, data_dir, "documents"))
    return packing.with_placements(chunks.drop("ids"))


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds one sequence."""
    docs = read_table(spark, data_dir, "documents")
    n_bytes = coalesce(octet_length("text"), lit(0)).cast("bigint").alias("n_bytes")
    sized = docs.select("doc_id", n_bytes, "text")
    counts = tokens.with_token_counts(
        sized, tokens.resolve_tokenizer_path(COUNTING_TOKENIZER)
    )
    return counts.drop("text").withColumn(
        "over_limit", col("n_tokens") > packing.CAPACITY
    )


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's match count and duplicate group at a cosine threshold of 0.95."""
    return find_embedding_duplicate_groups(read_table(spark, data_dir, "embeddings"))


def byte_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's position in 16 byte-balanced shards, with its size and checksum."""
    docs = read_table(spark, data_dir, "documents").select(
        "doc_id",
        sharding.text_size().alias("size"),
        coalesce(crc32("text"), lit(0)).alias("text_crc32"),
        lit("bytes").alias("law"),
        "text",
    )
    sharded = sharding.with_shards(docs).drop("text")
    return sharded.withColumn("grown_shard", lit(None).cast("int"))
