"""Tests for readers, path validation and KeyedTable."""

import gzip
import json
from random import Random

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, lit, raise_error, when

from postpulse import files, schemas
from postpulse.sources import keyed_table, readers
from postpulse.sources.keyed_table import KeyedTable
from tests.builders import at, make_df, parquet
from tests.compare import assert_rows, physical_plan

ID_VALUE_SCHEMA = "id bigint, value string"


def test_line_order_is_preserved_across_splits_and_files(spark, configure, tmp_path):
    configure(
        {
            "spark.sql.files.maxPartitionBytes": "700",
            "spark.sql.files.openCostInBytes": "1",
        }
    )
    lines = [f"line {n}" * (n % 3) for n in range(600)]
    (tmp_path / "a.txt").write_text("\n".join(lines[:30]) + "\n")
    (tmp_path / "b.txt").write_text("\n".join(lines[30:580]) + "\n")
    (tmp_path / "c.txt.gz").write_bytes(gzip.compress("\n".join(lines[580:]).encode()))
    assert_rows(
        readers.read_lexicon_lines(spark, str(tmp_path)), enumerate(lines, start=1)
    )


def test_posts_are_read_from_nested_json(spark, tmp_path):
    document = {
        "post_id": 1,
        "created_at": "2024-11-03T08:00:00Z",
        "received_at": "2024-11-03T01:00:01.5-07:00",
        "user_id": 2,
        "geo": {"latitude": 33.0},
        "retweeted_status": {},
    }
    (tmp_path / "posts.jsonl").write_text(json.dumps(document))
    expected_row = (
        1,
        at(),
        at(0, 1.5),
        2,
        None,
        None,
        33.0,
        None,
        True,
        None,
        None,
        None,
    )
    assert_rows(readers.read_posts(spark, str(tmp_path)), [expected_row])


def test_reads_parquet_files_without_extension(spark, tmp_path):
    rows = [(1, at(), "1,36,-105")]
    parquet(tmp_path / "000000_0", rows, schemas.SCORE_LINES_SCHEMA)
    assert_rows(readers.read_score_lines(spark, str(tmp_path)), rows)


@pytest.mark.parametrize(
    ("source", "output"),
    [
        ("missing", "out"),
        ("in", "in"),
        ("in", "in/out"),
        ("in/a.txt", "in"),
        ("in", "file"),
    ],
)
def test_rejects_missing_and_overlapping_paths(spark, tmp_path, source, output):
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "a.txt").touch()
    (tmp_path / "file").touch()
    with pytest.raises(ValueError):
        files.validate_paths(
            spark, str(tmp_path / output), source=str(tmp_path / source)
        )


def test_only_folders_created_in_this_run_are_removed(spark, tmp_path):
    existing_folder = tmp_path / "theirs"
    new_folder = tmp_path / "ours"
    existing_folder.mkdir()
    managed_folders = files.ManagedFolders(spark)
    for folder in (existing_folder, new_folder):
        managed_folders.create(str(folder))
        managed_folders.discard(str(folder))
    assert list(tmp_path.iterdir()) == [existing_folder]


def test_keyed_table_matches_reference_dict_across_compactions_and_retries(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(keyed_table, "MAX_FOLDERS", 3)
    rng, expected = Random(19), {}
    table = KeyedTable(spark, str(tmp_path), ID_VALUE_SCHEMA, ["id"])
    for batch_id in (0, 1, 2, 4, 5, 6, 7, 9, 10, 11):
        previous_snapshot = dict(expected)
        deleted_key, *upserted_keys = rng.sample(range(9), 4)
        updates = {key: f"batch {batch_id}" for key in upserted_keys}
        expected = {
            key: value
            for key, value in (expected | updates).items()
            if key != deleted_key
        }
        for _ in range(2 if batch_id % 3 == 1 else 1):
            deletes_df = make_df(spark, [(deleted_key,)], "id bigint")
            table.upsert(
                batch_id, make_df(spark, updates.items(), ID_VALUE_SCHEMA), deletes_df
            )
        assert_rows(table.read(before=batch_id), previous_snapshot.items())
    assert_rows(
        KeyedTable(spark, str(tmp_path), ID_VALUE_SCHEMA, ["id"]).read(),
        expected.items(),
    )
    keys_df = make_df(spark, [(2,), (2,), (5,), (77,)], "id bigint")
    assert_rows(
        table.read_keys(keys_df), [row for row in expected.items() if row[0] in (2, 5)]
    )
    assert table.next_batch_id() == 12
    assert len(list(tmp_path.iterdir())) < 8


def test_read_keys_pushes_down_separate_range_for_outlier_key(
    spark, configure, tmp_path
):
    configure({"spark.sql.maxMetadataStringLength": "1000"})
    table = KeyedTable(spark, str(tmp_path), ID_VALUE_SCHEMA, ["id"])
    table.upsert(0, spark.range(100_000).withColumn("value", lit("x")))
    keys_df = make_df(spark, [(3,), (99_990,), (99_995,)], "id bigint")
    assert keyed_table.compute_covering_ranges(keys_df) == [(3, 3), (99_990, 99_995)]
    matched_df = table.read_keys(keys_df)
    assert "GreaterThanOrEqual(id,99990)" in physical_plan(matched_df, "formatted")
    assert_rows(matched_df.select("id"), keys_df)


def test_failed_upsert_leaves_table_unchanged(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ID_VALUE_SCHEMA, ["id"])
    table.upsert(0, make_df(spark, [(1, "old")], ID_VALUE_SCHEMA))
    failing_expr = when(col("id") == 7, raise_error("disk full")).otherwise("new")
    with pytest.raises(PySparkException, match="disk full"):
        table.upsert(1, spark.range(8).withColumn("value", failing_expr))
    assert_rows(table.read(), [(1, "old")])
    table.upsert(table.next_batch_id(), make_df(spark, [(2, "new")], ID_VALUE_SCHEMA))
    assert_rows(table.read(), [(1, "old"), (2, "new")])
