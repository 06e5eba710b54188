"""Test the batch jobs' output files and rerun behaviour."""

import json
from datetime import date
from pathlib import Path

import pytest

from postpulse import schemas
from postpulse.jobs import state_means
from postpulse.jobs.archive import PostArchive, update_archive
from postpulse.jobs.audit import reconcile_collectors
from postpulse.jobs.reach import store_hashtag_reach
from postpulse.jobs.state_totals import StateTotals, merge_state_totals
from postpulse.jobs.trend_backfill import backfill_trend_reports
from postpulse.jobs.trend_import import load_trend_reports
from postpulse.operators import reports
from postpulse.queries.tables import table_path
from postpulse.sources import readers
from tests import awkward
from tests.builders import TABLE_SCHEMAS, at, make_df, parquet, make_post
from tests.compare import assert_matches_sql, assert_rows, collect_rows, fetch_sql_rows

HEADER = ["State", "Sentiment Score"]


@pytest.fixture
def paths(awkward_dir):
    return {name: table_path(awkward_dir, name) for name in TABLE_SCHEMAS}


@pytest.fixture
def outlines(paths):
    return {"shapes": paths["state_shapes"], "codes": paths["state_codes"]}


def list_data_files(directory: Path) -> set[Path]:
    return set(directory.rglob("part-*"))


def test_points_and_quarantine_account_for_every_line_once(spark, paths, tmp_path):
    points = state_means.load_points(spark, paths["score_lines"], str(tmp_path))
    quarantine = spark.read.parquet(str(tmp_path / "quarantine"))
    assert_rows(
        quarantine.select("line"), [(line,) for line in awkward.MALFORMED_SCORE_LINES]
    )
    line_ids = points.select("line_id").union(quarantine.select("line_id"))
    assert_rows(line_ids, spark.read.parquet(paths["score_lines"]).select("line_id"))


def test_rerun_overwrites_entire_export(spark, outlines, tmp_path):
    scores = tmp_path / "scores.csv"
    output = tmp_path / "out"

    def export(*lines):
        scores.write_text("\n".join(lines))
        state_means.export_from_outlines(
            spark, str(scores), output=str(output), **outlines
        )
        return json.loads((output / "state_sentiment.json").read_text())

    lines = [
        "3,36,-105",
        "3,36,-105",
        "0,31,-109",
        "1.5E-4,35,-99",
        "9,31,-102",
        "oops",
    ]
    assert export(*lines) == [HEADER, ["US-EL", 0.00015], ["US-WL", 2.0]]
    (malformed,) = spark.read.parquet(str(output / "quarantine")).collect()
    assert (malformed.line, Path(malformed.file).name, malformed.line_no) == (
        "oops",
        "scores.csv",
        6,
    )
    assert export("1,0,0") == [HEADER]


def test_address_export_reports_locations_with_only_timeouts(
    spark, paths, awkward_dir, tmp_path
):
    means = state_means.export_from_addresses(
        spark,
        paths["score_lines"],
        paths["geocoder_replies"],
        str(tmp_path),
        paths["state_codes"],
    )
    pairs = sorted(map(list, means.select("state_code", "mean_score").collect()))
    assert json.loads((tmp_path / "state_sentiment.json").read_text()) == [
        HEADER,
        *pairs,
    ]
    timed_out = fetch_sql_rows(
        awkward_dir, "geocode_backlog", "SELECT * FROM t WHERE n_timeouts > 0"
    )
    assert timed_out
    assert_rows(spark.read.parquet(str(tmp_path / "timed_out")), timed_out)


def test_post_scores_rerun_overwrites_only_affected_day_partitions(
    spark, paths, outlines, tmp_path
):
    def run_job(*rows):
        source = parquet(tmp_path / "posts.parquet", rows, schemas.POSTS_SCHEMA)
        stored_df = state_means.store_post_scores(
            spark,
            source,
            paths["lexicon_lines"],
            output=str(tmp_path / "out"),
            **outlines,
        )
        return sorted(row.post_id for row in stored_df.collect())

    day_minutes, location = 24 * 60, (36.0, -105.0)
    assert run_job(
        *(make_post("good", n * day_minutes, location, post_id=n) for n in range(3))
    ) == [0, 1, 2]
    assert run_job(
        make_post("bad", day_minutes, location, post_id=7),
        make_post("unlocated", 2 * day_minutes),
    ) == [0, 7]
    assert list_data_files(tmp_path / "out" / "post_scores" / "day=2024-11-04")


def test_state_totals_merge_is_resumable_and_idempotent(
    spark, paths, outlines, awkward_dir, tmp_path
):
    def merge(through=None):
        return merge_state_totals(
            spark,
            paths["score_lines"],
            output=str(tmp_path),
            through=through,
            **outlines,
        )

    merge(through=date(2024, 11, 3))
    totals = StateTotals(spark, str(tmp_path))
    assert totals.loaded_days() == [date(2024, 11, 2), date(2024, 11, 3)]
    initial_files = list_data_files(tmp_path)
    # Simulate a run that was interrupted while writing the third day's partition.
    incomplete_partition = tmp_path / "totals" / "load_date=2024-11-06"
    incomplete_partition.mkdir()
    (incomplete_partition / "part-0.parquet").write_text("half a file")

    assert_matches_sql(merge(), "state_totals_merge", awkward_dir)
    all_files = list_data_files(tmp_path)
    assert initial_files < all_files
    assert_matches_sql(merge(), "state_totals_merge", awkward_dir)
    assert list_data_files(tmp_path) == all_files


def test_state_totals_reject_out_of_order_day(spark, outlines, tmp_path):
    def merge(minute):
        rows = [(1, at(minute), "1,36,-105")]
        scores = parquet(tmp_path / "scores.parquet", rows, schemas.SCORE_LINES_SCHEMA)
        merge_state_totals(spark, scores, output=str(tmp_path / "out"), **outlines)

    merge(0)
    with pytest.raises(ValueError, match="later day"):
        merge(-24 * 60)


def test_state_totals_reload_partially_loaded_day(spark, outlines, tmp_path):
    lines = [
        (n, at(minute), f"{n},36,-105")
        for n, minute in enumerate([-1440, 0, 600, 1440])
    ]

    def merge(rows):
        scores = parquet(tmp_path / "scores.parquet", rows, schemas.SCORE_LINES_SCHEMA)
        return merge_state_totals(
            spark, scores, output=str(tmp_path / "out"), **outlines
        )

    merge(lines[:2])
    totals_by_day = {2: (1, 1, 0.0), 3: (2, 3, 1.0), 4: (1, 4, 1.5)}
    assert_rows(
        merge(lines),
        [(date(2024, 11, day), "US-WL", *totals_by_day[day]) for day in totals_by_day],
    )


def test_incremental_reach_merges_late_data_and_overwrites_only_its_own_hours(
    spark, tmp_path
):
    def run_job(*rows):
        source = parquet(tmp_path / "posts.parquet", rows, schemas.POSTS_SCHEMA)
        return store_hashtag_reach(spark, source, str(tmp_path / "out"))

    second_batch = [
        make_post("#a", 60, user_id=2),
        make_post("#a", 59, user_id=3, received_at=at(61)),
    ]
    run_job(make_post("#a", 0), second_batch[0])
    expected = [("hour", at(0), "a", 2, 2), ("hour", at(60), "a", 1, 1)]
    assert_rows(run_job(*second_batch), [*expected, ("day", at(-480), "a", 3, 3)])


def test_report_import_handles_dst_change_and_malformed_lines(spark, tmp_path):
    def make_block(end, *tags, retweets=()):
        header = reports.HASHTAG_HEADER % (
            25,
            "11/03/2024 00:00:00",
            end,
            "Pacific Time",
        )
        return [
            header,
            *tags,
            reports.RETWEET_HEADER % 3,
            *retweets,
            reports.SEPARATOR_LINE,
        ]

    # Synthetic report in which lines 1, 4, 8 and 21 to 23 are deliberately invalid.
    lines = [
        "(1,above all)",
        *make_block(
            "11/03/2024 01:59:00",
            "(2,a)\r)",
            "?",
            retweets=["(1,b) (retweeted 9 times)"],
        ),
        "(1,between)",
        *make_block("11/03/2024 01:00:00", "(3,)"),
        *make_block(
            "11/03/2024 01:01:00", retweets=[" (retweeted 1 times) (retweeted 4 times)"]
        ),
        *make_block("11/03/2024 02:00:00", "(5,c)"),
        *make_block("13/03/2024 02:01:00", "(6,d)"),
    ]
    (tmp_path / "report.txt").write_bytes("\n".join(lines).encode())
    entries = load_trend_reports(
        spark, str(tmp_path / "report.txt"), str(tmp_path / "out")
    )
    expected = [
        (at(59), "hashtag", 1, "a)\r", 2),
        (at(59), "retweet", 1, "(1,b)", 9),
        (at(60), "hashtag", 1, "", 3),
        (at(61), "retweet", 1, " (retweeted 1 times)", 4),
        (at(120), "hashtag", 1, "c", 5),
    ]
    assert_rows(entries, expected)
    quarantine = spark.read.parquet(str(tmp_path / "out/quarantine")).select(
        "line_no", "line"
    )
    assert_rows(quarantine, [(n, lines[n - 1]) for n in (1, 4, 8, 21, 22, 23)])


def make_post_payload(post_id, text):
    # Build a synthetic feed line.
    created_at = "Sun Nov 03 08:00:00 +0000 2024"
    return json.dumps(
        {"id": post_id, "user": {"id": 1}, "created_at": created_at, "text": text}
    )


def test_archive_upsert_handles_nulls_duplicates_and_empty_batches(spark, tmp_path):
    def merge(*lines):
        archive.merge_feed(make_df(spark, lines, schemas.FEED_LINES_SCHEMA))
        return archive.read().select("post_id", "text", "origin")

    archive = PostArchive(spark, str(tmp_path))
    initial_posts = [
        make_post(text, post_id=n)
        for n, text in ((1, None), (2, "old"), (3, ""), (None, "?"))
    ]
    archive.merge_posts(
        readers.flatten_posts(make_df(spark, initial_posts * 2, schemas.POSTS_SCHEMA))
    )
    delete_event = json.dumps({"delete": {"status": {"id": 3}}})
    payloads = [
        make_post_payload(2, "new"),
        make_post_payload(2, None),
        delete_event,
        make_post_payload(4, ""),
        "",
    ]
    lines = [(n, at(), payload) for n, payload in enumerate(payloads)]
    base_rows = [(None, "?", "posts"), (1, None, "posts"), (2, None, "feed_lines")]
    assert_rows(merge(*lines, *lines), [*base_rows, (4, "", "feed_lines")])

    # Synthetic line with deliberately truncated JSON.
    malformed = (7, at(), '{"id":')
    second_batch = [
        (5, at(1), make_post_payload(3, "back")),
        (6, at(1), make_post_payload(4, "edit")),
        malformed,
        malformed,
    ]
    assert_rows(merge(*second_batch), [*base_rows, (4, "edit", "feed_lines")])
    assert_rows(archive.quarantine.read(), [malformed])
    assert_rows(merge(), [*base_rows, (4, "edit", "feed_lines")])


def test_backfill_writes_blocks_in_order_and_overwrites_only_requested_dates(
    spark, paths, tmp_path
):
    def read_report(day):
        (file,) = list_data_files(tmp_path / "reports" / f"report_date={day}")
        return file.read_bytes().decode("utf-8")

    blocks = sorted(
        collect_rows(backfill_trend_reports(spark, paths["posts"], str(tmp_path)))
    )
    days = (date(2024, 11, 2), date(2024, 11, 3))
    expected = [
        "".join(f"{block}\n" for _, report_date, block in blocks if report_date == day)
        for day in days
    ]
    assert list(map(read_report, days)) == expected

    initial_files = list_data_files(tmp_path)
    backfill_trend_reports(spark, paths["posts"], str(tmp_path), dates=days[1:])
    assert list(map(read_report, days)) == expected
    (unchanged_file,) = initial_files & list_data_files(tmp_path)
    assert unchanged_file.parent.name == "report_date=2024-11-02"
