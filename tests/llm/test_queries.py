"""Test the corpus queries against their reference SQL and on empty tables."""

import pytest

from postpulse.llm import queries
from tests.compare import assert_rows, connect_duckdb

STATEMENTS = {
    queries.near_duplicates: queries.NEAR_DUPLICATES_SQL,
    queries.quality_verdicts: queries.BASE_RULES_SQL,
    queries.license_notices: queries.EXACT_NOTICES_SQL,
}
SCHEMAS = {
    queries.near_duplicates: "doc_id:bigint,n_shingles:bigint,component_id:bigint,kept:boolean",
    queries.quality_verdicts: (
        "doc_id:bigint,n_words:bigint,word_chars:bigint,n_symbols:bigint,n_dup_lines:bigint,"
        "n_repeat_words:bigint,base_failed:boolean,kept:boolean,content_share:double"
    ),
    queries.source_mix: (
        "doc_id:bigint,size:bigint,source_size:bigint,target:double,taken:bigint,repeats:int,"
        "source:string"
    ),
    queries.license_notices: (
        "doc_id:bigint,n_words:bigint,n_base:bigint,first_word:bigint,last_word:bigint,"
        "base_labels:string,labels:string,score:double"
    ),
    queries.quality_scores: "doc_id:bigint,held_out:boolean,score:double,predicted:int",
    queries.packed_pieces: (
        "doc_id:bigint,piece:int,start:bigint,length:bigint,ids_crc32:bigint,sequence_id:bigint,"
        "offset:bigint"
    ),
    queries.token_counts: "doc_id:bigint,n_bytes:bigint,n_tokens:bigint,over_limit:boolean",
    queries.embedding_duplicates: "vec_id:bigint,n_links:bigint,component_id:bigint,kept:boolean",
    queries.byte_shards: (
        "doc_id:bigint,size:bigint,text_crc32:bigint,law:string,shard:int,slot:bigint,"
        "grown_shard:int"
    ),
}


@pytest.mark.parametrize("folder", ["sample_dir", "odd_corpus_dir"])
@pytest.mark.parametrize("query", STATEMENTS)
def test_query_matches_sql(spark, request, query, folder):
    data_dir = request.getfixturevalue(folder)
    expected = connect_duckdb(data_dir).sql(STATEMENTS[query]).to_arrow_table()
    assert_rows(query(spark, data_dir).select(*expected.column_names), expected)


@pytest.mark.parametrize("query", SCHEMAS)
def test_empty_input_returns_no_rows_with_expected_schema(
    spark, empty_corpus_dir, query
):
    result = query(spark, empty_corpus_dir)
    assert result.schema.simpleString() == f"struct<{SCHEMAS[query]}>"
    assert result.collect() == []
