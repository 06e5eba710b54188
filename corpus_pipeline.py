"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the data directory, and processes
the full output of the previous stage. All stages but the last preserve the columns of ``docs``,
regardless of their names. Every stage reads the full text, treats null text as empty, allows nulls
in the other columns, and returns an empty result for empty input.
"""

from pyspark.sql import DataFrame, SparkSession

from postpulse.llm import line_quality, mixing, near_duplicates, packing, recipe
from postpulse.llm.quality_classifier import fit_quality_classifier
from postpulse.plans.workspace import staged_after


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a quality classifier on the labels in ``sf_dir`` and drop documents scoring below 0.7.

    Duplicate rows are either all kept or all dropped.
    """
    training_docs = recipe.read_table(spark, sf_dir, "documents")
    return fit_quality_classifier(
        training_docs, recipe.read_training_labels(spark, sf_dir)
    ).keep_good(docs)


def keep_content(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are empty, short, repetitive or mostly boilerplate.

    Duplicate rows are either all kept or all dropped.
    """
    return line_quality.filter_by_line_quality(docs, line_quality.fit_line_model(docs))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row with the lowest id per near-duplicate cluster, plus rows with a null id."""
    return near_duplicates.drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source, including null, to its target share of the word count."""
    return mixing.plan_mix(docs, recipe.SOURCE_WEIGHTS).apply(docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per chunk with its token ids and sequence position, including duplicates."""
    return packing.with_placements(recipe.tokenize_with_checksums(docs))


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("quality_rules", keep_content),
    ("near_dedup", drop_near_duplicates),
    ("source_mixing", mix_sources),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, staging each result as Parquet."""
    docs = recipe.read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = staged_after(stage(spark, docs, sf_dir), docs)
    return docs
