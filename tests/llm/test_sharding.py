"""Test shard balance guarantees, including under skew from a heavily duplicated text."""

import zlib
from collections import defaultdict
from itertools import accumulate

import pytest
from pyspark.sql.functions import lit

from postpulse.llm import queries, sharding
from postpulse.llm.sharding import Sharding
from tests.compare import assert_rows, physical_plan
from tests.llm import corpus


def assert_balanced(rows, config):
    shards = [
        [row for row in rows if row.shard == shard] for shard in range(config.n_shards)
    ]
    assert sum(map(len, shards)) == len(rows)
    assert all(
        sorted(row.slot for row in shard) == list(range(len(shard))) for shard in shards
    )
    mean_size = sum(row.size for row in rows) / config.n_shards
    max_deviation = max(config.tolerance * mean_size, max(row.size for row in rows) / 2)
    end_offsets = accumulate(sum(row.size for row in shard) for shard in shards)
    assert all(
        abs(end - i * mean_size) <= max_deviation
        for i, end in enumerate(end_offsets, 1)
    )


def test_query_balances_bytes_with_one_exchange(spark, sample_dir):
    result = queries.byte_shards(spark, sample_dir)
    assert physical_plan(result).count("Exchange") == 1
    rows = result.collect()
    assert_balanced(rows, Sharding())
    docs = spark.read.parquet(f"{sample_dir}/documents.parquet").collect()
    encoded = {doc.doc_id: doc.text.encode() for doc in docs}
    expected = [
        (n, len(text) + 1, zlib.crc32(text), "bytes", None)
        for n, text in encoded.items()
    ]
    assert_rows([(*row[:4], row.grown_shard) for row in rows], expected)


def test_hot_key_is_split_while_small_groups_stay_colocated(spark):
    texts = ["the one text that is everywhere"] * 6000 + [
        f"text {n // 3}" for n in range(12_000)
    ]
    docs = corpus.make_documents_df(spark, [*texts, "x" * 99]).withColumn(
        "size", sharding.text_size()
    )
    config = Sharding(n_shards=7, tolerance=0.0)
    rows = sharding.with_shards(docs, config).collect()
    assert_balanced(rows, config)
    shards_by_text = defaultdict(set)
    for row in rows:
        shards_by_text[row.text].add(row.shard)
    assert [text for text in shards_by_text if len(shards_by_text[text]) > 1] == texts[
        :1
    ]


def test_result_is_independent_of_partitioning_and_cell_size(spark, configure):
    docs = corpus.make_documents_df(spark, [f"text {n}" for n in range(5000)])
    expected = sharding.with_shards(docs, Sharding(tolerance=0.05)).collect()
    configure({"spark.sql.shuffle.partitions": "3"})
    small_cell_config = Sharding(tolerance=0.05, cell_bytes=200)
    assert_rows(sharding.with_shards(docs.repartition(2), small_cell_config), expected)


def test_edge_case_rows_round_trip_through_parquet(spark, tmp_path):
    texts = [*corpus.EDGE_CASE_TEXTS, *corpus.EDGE_CASE_TEXTS, corpus.LONG_TEXT]
    docs = corpus.make_documents_df(spark, texts, ids=[None] * len(texts))
    docs = docs.withColumns(dict.fromkeys(("key", "cell", "slot"), lit("mine")))
    sharding.write_shards(docs, str(tmp_path / "shards"), Sharding(n_shards=3))
    stored_df = spark.read.parquet(str(tmp_path / "shards"))
    assert_rows(stored_df.drop("shard", "slot"), docs.drop("slot"))
    assert_balanced(
        stored_df.withColumn("size", sharding.text_size()).collect(),
        Sharding(n_shards=3),
    )


def test_rejects_invalid_shard_count():
    with pytest.raises(ValueError):
        Sharding(n_shards=0)
