"""Test water-filling against iterative capping, and source mixes against their target sizes."""

from collections import Counter, defaultdict
from fractions import Fraction

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from postpulse.llm import mixing, queries
from tests.compare import assert_rows, collect_rows
from tests.llm import corpus


def reference_capped_allocation(sizes, weights):
    capped = set()
    while True:
        remaining_budget = sum(sizes.values()) - sum(
            3 * sizes[source] for source in capped
        )
        remaining_weight = sum(
            weights[source] for source in sizes if source not in capped
        )
        targets = {
            source: (
                3 * size
                if source in capped
                else Fraction(remaining_budget * weights[source], remaining_weight)
            )
            for source, size in sizes.items()
        }
        if not (
            over_cap := {
                source for source in sizes if targets[source] > 3 * sizes[source]
            }
        ):
            return targets
        capped |= over_cap


@given(
    st.dictionaries(
        st.text(max_size=2), st.tuples(st.integers(0, 10**12), st.integers(1, 9))
    )
)
def test_water_fill_matches_iterative_capping(sources):
    sizes, weights = ({name: pair[i] for name, pair in sources.items()} for i in (0, 1))
    targets = mixing.water_fill(
        sizes, weights, Fraction(sum(sizes.values())), Fraction(3)
    )
    assert targets == reference_capped_allocation(sizes, weights)


def test_water_fill_handles_excess_budget_and_zero_or_missing_weights():
    sizes = {"a": 10, "b": 5, None: 7}
    targets = mixing.water_fill(sizes, {"a": 1, "b": 0}, Fraction(100), Fraction(3))
    assert targets == {"a": 30, "b": 0, None: 0}


def test_round_robin_weights_use_code_point_order_with_nulls_last():
    weights = mixing.round_robin_weights(5, 2, 1)([None, "s2", "é", "s10", "Z", ""])
    assert weights == {"": 5, "Z": 2, "s10": 1, "s2": 5, "é": 2, None: 1}


def test_query_meets_each_target_within_half_a_document(spark, sample_dir):
    docs_df = spark.read.parquet(f"{sample_dir}/documents.parquet")
    docs_by_id = {doc.doc_id: doc for doc in docs_df.collect()}
    rows_by_source = defaultdict(list)
    for row in queries.source_mix(spark, sample_dir).collect():
        assert (
            row.size == len(corpus.split(docs_by_id[row.doc_id].text))
            and row.taken <= 3 * row.size
        )
        rows_by_source[docs_by_id.pop(row.doc_id).source].append(row)
    assert not docs_by_id
    sizes = {
        source: sum(row.size for row in rows) for source, rows in rows_by_source.items()
    }
    targets = reference_capped_allocation(
        sizes, dict(zip(sorted(sizes), [5, 2, 1] * 7))
    )
    for source, rows in rows_by_source.items():
        target = targets[source]
        max_doc_size = max(row.size for row in rows)
        assert {(row.source_size, row.target) for row in rows} == {
            (sizes[source], float(target))
        }
        assert abs(sum(row.taken for row in rows) - target) <= (max_doc_size + 1) / 2


def test_mix_handles_skewed_source_and_edge_cases(spark):
    texts = ["one two"] * 3000 + ["a b c"] * 20 + [None, "", "x y", "x y", "z"]
    sources = ["hot"] * 3000 + ["small"] * 20 + ["blank", "blank", None, None, None]
    docs_df = corpus.make_documents_df(
        spark, texts, ids=[*range(3022), 7, 7, None], sources=sources
    )
    docs_df = docs_df.withColumns(
        dict.fromkeys(("plan", "copy", "size", "draw"), lit("mine"))
    )
    weights = {"hot": 1, "small": 1, "blank": 1, None: 1}
    mixed_df = mixing.plan_mix(docs_df, weights).apply(docs_df)
    assert mixed_df.dtypes == docs_df.dtypes
    assert Counter(row.source for row in mixed_df.collect()) == {
        "hot": 2935,
        "small": 60,
        None: 9,
    }
    assert_rows(
        mixing.plan_mix(docs_df.repartition(5), weights).apply(docs_df), mixed_df
    )
    assert collect_rows(
        mixing.plan_mix(docs_df, weights, seed=1).apply(docs_df)
    ) != collect_rows(mixed_df)


def test_counts_all_words_in_long_text(spark):
    report_df = mixing.plan_mix(
        corpus.make_documents_df(spark, [corpus.LONG_TEXT]), {None: 1}
    ).report()
    assert report_df.collect() == [(0, None, 400_000, 400_000, 400_000.0, 1)]


def test_rejects_too_many_sources(spark, monkeypatch):
    monkeypatch.setattr(mixing, "MAX_SOURCES", 2)
    with pytest.raises(ValueError, match="sources"):
        mixing.plan_mix(corpus.make_documents_df(spark, ["x"] * 3, sources="abc"), {})
