"""Test the corpus pipeline stage by stage on synthetic documents, and end to end."""

from collections import Counter

from pyspark.sql.functions import lit

import corpus_pipeline
from postpulse.plans.workspace import stage_to_parquet
from tests.llm import corpus


def test_each_stage_returns_expected_rows_and_preserves_schema(spark, odd_corpus_dir):
    rows = [(n, corpus.prose(n), "common") for n in range(30)]
    rows += [
        rows[0],
        (30, corpus.prose(1) + " And a few more words.", "common"),
        (31, corpus.prose(31, 20), "common"),
        (32, corpus.LONG_TEXT, "common"),
        (33, corpus.junk(1), "common"),
        (34, None, None),
        (35, "", None),
        (None, corpus.prose(36), None),
    ]
    ids, texts, sources = zip(*rows)
    conflicting_cols = dict.fromkeys(
        ("score", "kept", "key", "plan", "length", "id"), lit("mine")
    )
    docs = corpus.make_documents_df(spark, texts, ids=ids, sources=sources).withColumns(
        conflicting_cols
    )
    results = [docs]
    for _, stage in corpus_pipeline.STAGES:
        assert results[-1].dtypes == docs.dtypes
        results.append(stage_to_parquet(stage(spark, results[-1], odd_corpus_dir)))
    _, after_classifier, after_rules, after_dedup, after_mixing, after_packing = (
        Counter(row.doc_id for row in result.select("doc_id").collect())
        for result in results
    )
    assert {*range(33), None} <= set(after_classifier) and 33 not in after_classifier
    assert after_rules == Counter([0, *range(31), None])
    assert after_dedup == Counter([*range(30), None])
    assert after_mixing[None] == 3 and after_mixing.total() == 31
    assert after_packing == after_mixing


def test_run_packs_high_quality_documents(spark, odd_corpus_dir):
    packed = corpus_pipeline.run(spark, odd_corpus_dir).collect()
    assert all(len(row.ids) == 4 * row.length for row in packed)
    assert len(packed) >= 39 and {row.doc_id for row in packed}.isdisjoint(
        range(40, 90)
    )


def test_run_returns_no_rows_for_empty_input(spark, empty_corpus_dir):
    assert corpus_pipeline.run(spark, empty_corpus_dir).collect() == []
