"""Tests for streaming jobs across micro-batches, out-of-order data, crashes and restarts."""

import json
import os
import time
from datetime import timedelta
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from postpulse import files, schemas
from postpulse.functions.times import epoch_micros
from postpulse.plans.joins import BROADCAST_LIMIT_SETTING
from postpulse.queries.tables import table_path
from postpulse.settings import HASHTAG_LEADERBOARD, RETWEET_LEADERBOARD
from postpulse.sources.keyed_table import KeyedTable
from postpulse.streaming import (
    deliveries,
    hashtags,
    outages,
    retweets,
    sentiment,
    trends,
)
from postpulse.streaming.job import StreamOptions, request_stop, run_until_stopped
from postpulse.streaming.panes import RetweetPanes, TimeRange, TagPanes
from postpulse.streaming.replay import replay
from tests import awkward
from tests.builders import at, write_data_dir, make_df, parquet, make_post, posts
from tests.compare import assert_matches_sql, assert_rows, collect_rows
from tests.traffic import capture_input_row_counts, capture_shuffle_row_counts

ONE_FILE_PER_TRIGGER = StreamOptions(max_files=1)
LOOKUPS = {"lexicon": "lexicon_lines", "shapes": "state_shapes", "codes": "state_codes"}
JOBS = {
    "stream_trend_report": (trends.TrendReport, ()),
    "stream_top_hashtags": (trends.TopHashtags, ()),
    "stream_top_hashtags_by_arrival": (trends.TopHashtagsByArrival, ()),
    "stream_top_retweets": (trends.TopRetweets, ()),
    "stream_hashtag_totals": (hashtags.HashtagTotals, ()),
    "stream_hashtag_sessions": (hashtags.HashtagSessions, ()),
    "stream_post_sentiment": (sentiment.PostScores, ("lexicon",)),
    "stream_state_sentiment": (sentiment.StateSentiment, LOOKUPS),
    "stream_sentiment_alerts": (sentiment.SentimentAlerts, LOOKUPS),
    "stream_first_deliveries": (deliveries.FirstDeliveries, ()),
    "stream_retweet_pickup": (retweets.RetweetPickup, ()),
    "stream_retweet_milestones": (retweets.RetweetMilestones, ()),
}


def write_batch_files(folder: Path, *batches, schema=schemas.POSTS_SCHEMA) -> None:
    """Write one Parquet file per batch, with strictly increasing modification times."""
    for rows in batches:
        file_index = len(list(folder.glob("*.parquet")))
        file = parquet(folder / f"{file_index}.parquet", rows, schema)
        os.utime(file, (1_700_000_000 + file_index,) * 2)


def split_into_thirds(rows):
    chunk_size = -(-len(rows) // 3)
    return [
        rows[start : start + chunk_size] for start in range(0, len(rows), chunk_size)
    ]


def get_deliveries_in_arrival_order():
    return sorted(
        awkward.generate_deliveries(),
        key=lambda row: (row["received_at"], row["post_id"]),
    )


def run_with_crash_before_commit(job, failing_batch: int) -> None:
    """Run the job and simulate a crash after `failing_batch` is written, before Spark commits it."""
    write_batch = job.write_batch

    def write_then_crash(batch_df, batch_id):
        write_batch(batch_df, batch_id)
        if batch_id == failing_batch:
            raise RuntimeError("simulated crash")

    job.write_batch = write_then_crash
    with pytest.raises(StreamingQueryException, match="simulated crash"):
        job.catch_up(ONE_FILE_PER_TRIGGER)


def count_all_written_rows(spark, table) -> int:
    return spark.read.parquet(f"{table.path}/batches-*").count()


@pytest.fixture
def source(tmp_path):
    (tmp_path / "source").mkdir()
    return tmp_path / "source"


@pytest.fixture
def build(spark, source, tmp_path, awkward_dir):
    def create_job(job_class, lookups=(), **options):
        lookup_paths = {
            name: table_path(awkward_dir, LOOKUPS[name]) for name in lookups
        }
        return job_class(
            spark,
            source=str(source),
            output=str(tmp_path / "out"),
            **lookup_paths,
            **options,
        )

    return create_job


def test_trend_report_writes_each_block_once_across_gaps_and_restarts(
    source, build, tmp_path
):
    batches = [
        [make_post("#b", 400.2, retweets=5)],
        [make_post("#b #é\r", 400.7), make_post("#c", 410)],
        [make_post("#early", 0, retweets=9)],
        [make_post("#after an outage", 790.5)],
    ]
    for rows in batches:
        write_batch_files(source, rows)
        report_df = build(trends.TrendReport).catch_up()
    input_dir = write_data_dir(tmp_path / "all", posts=sum(batches, []))
    assert_matches_sql(report_df, "stream_trend_report", input_dir)
    report_bytes = b"".join(
        file.read_bytes() for file in sorted(tmp_path.glob("out/report/*/part-*"))
    )
    assert report_bytes.decode("utf-8") == "".join(
        f"{row[2]}\n" for row in sorted(collect_rows(report_df))
    )


@pytest.mark.parametrize("name", ["stream_top_hashtags", "stream_retweet_milestones"])
def test_input_in_arrival_order_writes_each_row_once(
    spark, source, build, awkward_dir, name
):
    write_batch_files(source, *split_into_thirds(get_deliveries_in_arrival_order()))
    job = build(*JOBS[name])
    result_df = job.catch_up(ONE_FILE_PER_TRIGGER)
    assert_matches_sql(result_df, name, awkward_dir)
    assert count_all_written_rows(spark, job.table) == result_df.count()


def test_only_rows_over_ten_minutes_late_go_to_side_output(
    spark, source, build, tmp_path
):
    on_time_post = make_post("#kept", 0, received_at=at(10))
    late_post = make_post("#late", 0, received_at=at(10, 0.001))
    write_batch_files(source, [on_time_post, late_post, make_post("", 11)])
    assert_rows(build(trends.TopHashtags).catch_up(), [(at(1), 1, "kept", 1)])
    assert_rows(
        spark.read.parquet(str(tmp_path / "out/late_posts")).select("text"),
        [("#late",)],
    )


def test_arrival_windows_close_on_any_post_and_update_on_late_files(source, build):
    write_batch_files(
        source,
        [make_post("#a", 0), make_post("no tag", 165)],
        [make_post("#late", 4.5)],
    )
    result_df = build(trends.TopHashtagsByArrival).catch_up(ONE_FILE_PER_TRIGGER)
    expected = [
        (at(minute), 1, "a" if minute <= 5 else "late", 1) for minute in range(1, 10)
    ]
    assert_rows(result_df, [*expected, (at(5), 2, "late", 1)])


def test_replay_emits_balanced_column_pruned_batches_in_order(
    spark, awkward_dir, tmp_path
):
    history_path = table_path(awkward_dir, "posts")
    batches = []

    def create_recording_job(source):
        job = trends.TopHashtagsByArrival(spark, source, str(tmp_path))
        job.transform = lambda df: df.select("received_at", "user_id")
        job.write_batch = lambda batch_df, _: batches.append(
            sorted(collect_rows(batch_df))
        )
        return job

    replay(
        spark,
        history_path,
        create_recording_job,
        slice_bytes=os.path.getsize(history_path) // 4 + 1,
    )
    assert sum(batches, []) == [
        (row["received_at"], None) for row in get_deliveries_in_arrival_order()
    ]
    assert len(batches) == 4 and max(map(len, batches)) < 0.35 * len(
        awkward.generate_deliveries()
    )


def test_outage_log_is_unaffected_by_row_order_and_crash_recovery(
    source, build, awkward_dir
):
    until = get_deliveries_in_arrival_order()[-1]["received_at"] + timedelta(minutes=10)
    first_batch, *remaining_batches = split_into_thirds(awkward.generate_deliveries())
    write_batch_files(source, first_batch, sum(remaining_batches, []))
    run_with_crash_before_commit(
        build(outages.OutageReport, until=until), failing_batch=0
    )
    result_df = build(outages.OutageReport, until=until).catch_up(ONE_FILE_PER_TRIGGER)
    assert_matches_sql(result_df, "stream_outage_report", awkward_dir)


def test_live_outage_report_advances_without_input_and_resumes_mid_outage(
    source, build, tmp_path, monkeypatch
):
    clock_times = [at(1, 5), at(3, 5)]
    monkeypatch.setattr(
        outages, "wall_clock", lambda: clock_times.pop(0) if clock_times else at(3, 9)
    )
    write_batch_files(source, [make_post("#a", 0.5, retweets=7)])
    job = build(outages.OutageReport)
    run_until_stopped(
        job, StreamOptions(interval=timedelta(seconds=1)), lambda: not clock_times
    )
    assert_rows(job.silences.read(), [(at(2), at(0.5), 1), (at(3), at(0.5), 2)])

    clock_times += [at(3, 30), at(6)]
    log_rows = sorted(collect_rows(build(outages.OutageReport).catch_up()))
    assert [(minutes, "(1,a)" in block) for _, _, minutes, block in log_rows] == [
        (minutes, minutes < 5) for minutes in range(1, 6)
    ]
    (report_file,) = tmp_path.glob("out/report/*/part-*")
    assert report_file.read_text().count("#a (retweeted 7 times)") == 6


def test_outage_report_scans_batch_once_each_for_arrivals_tags_and_retweets(
    spark, source, build, tmp_path
):
    rows = [make_post("#a", n / 1000, retweets=n) for n in range(2000)]
    write_batch_files(source, rows)
    with capture_input_row_counts(spark, tmp_path) as row_counts:
        build(outages.OutageReport, until=at(3)).catch_up()
    assert len(rows) <= sum(row_counts) < 3.5 * len(rows)


def test_outage_log_handles_null_text_duplicates_and_empty_or_late_files(source, build):
    duplicate_post = make_post("#a", 0.9)
    write_batch_files(
        source,
        [
            make_post(None, 0),
            duplicate_post,
            duplicate_post,
            make_post("#never", received_at=None),
            make_post("", 5),
        ],
        [],
        [make_post(None, 2), make_post("#late", 2.5)],
    )
    log_rows = collect_rows(
        build(outages.OutageReport, until=at(7)).catch_up(ONE_FILE_PER_TRIGGER)
    )
    expected = [
        (at(2), at(0.9), 1, ["(2,a)"]),
        (at(4), at(2.5), 1, ["(2,a)", "(1,late)"]),
        (at(5), at(2.5), 2, ["(2,a)", "(1,late)"]),
        (at(7), at(5), 1, ["(1,late)"]),
    ]
    assert_rows(
        [
            (*outage_fields, block.split("\n")[1:-2])
            for *outage_fields, block in log_rows
        ],
        expected,
    )


@pytest.mark.parametrize(
    ("kind", "board", "leader"),
    [
        (TagPanes, HASHTAG_LEADERBOARD, ("new", 1)),
        (RetweetPanes, RETWEET_LEADERBOARD, (7, "#new")),
    ],
)
def test_out_of_range_panes_are_pruned_without_timestamp_statistics(
    spark, configure, tmp_path, kind, board, leader
):
    configure({"spark.sql.parquet.outputTimestampType": "INT96"})
    pane_store = kind(spark, str(tmp_path / "out"), board)
    window_end = epoch_micros(at(1000))
    pane_store.add(
        0,
        posts(spark, *(make_post("#old", n, retweets=n) for n in range(100))),
        "received_at",
    )
    pane_store.add(1, posts(spark, make_post("#new", 999, retweets=7)), "received_at")
    with capture_input_row_counts(spark, tmp_path) as row_counts:
        assert_rows(
            pane_store.leaders(TimeRange(window_end, window_end)),
            [(at(1000), 1, *leader)],
        )
    assert sum(row_counts) == 1


def test_legacy_panes_without_numeric_start_are_counted(spark, tmp_path):
    legacy_schema = "pane_start timestamp, tag string, batch_id bigint, n bigint"
    legacy_table = KeyedTable(
        spark, f"{tmp_path}/tag_panes", legacy_schema, ["pane_start", "tag", "batch_id"]
    )
    legacy_table.upsert(
        0, make_df(spark, [(at(0), "a", 0, 9), (at(1), "a", 0, 2)], legacy_schema)
    )
    pane_store = TagPanes(spark, str(tmp_path), HASHTAG_LEADERBOARD)
    window_end = epoch_micros(at(6))
    pane_store.add(
        1, posts(spark, make_post("#a", 5), make_post("#a", 6)), "received_at"
    )
    assert_rows(
        pane_store.leaders(TimeRange(window_end, window_end)), [(at(6), 1, "a", 3)]
    )


def test_retweet_after_first_hour_does_not_recompute_engagement(spark, source, build):
    def build_retweet_row(minute):
        return make_post(
            "RT", minute, retweets=minute, original_post_id=1, user_id=minute
        )

    write_batch_files(
        source,
        [make_post("new", post_id=1), build_retweet_row(60)],
        [build_retweet_row(61)],
    )
    job = build(retweets.RetweetPickup)
    assert_rows(job.catch_up(ONE_FILE_PER_TRIGGER), [(1, at(0), 1, 1, 3600, 60)])
    assert count_all_written_rows(spark, job.table) == 1


def test_engagement_joins_batch_without_rereading_it_from_storage(
    spark, source, build, tmp_path
):
    original_posts = [make_post(post_id=n) for n in range(500)]
    write_batch_files(source, [*original_posts, make_post("RT", 1, original_post_id=7)])
    with capture_input_row_counts(spark, tmp_path) as row_counts:
        result_df = build(retweets.RetweetPickup).catch_up()
    assert sum(row_counts) == len(original_posts) + 1
    assert_rows(result_df.filter("n_retweets > 0"), [(7, at(0), 1, 1, 60, None)])


def test_original_posts_are_shuffled_once_each_for_deduplication_and_aggregation(
    spark, source, build, configure, tmp_path
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    original_posts = [make_post(post_id=n) for n in range(500)]
    write_batch_files(source, [*original_posts, make_post("RT", 1, original_post_id=7)])
    with capture_shuffle_row_counts(spark, tmp_path) as row_counts:
        result_df = build(retweets.RetweetPickup).catch_up()
    assert sum(row_counts) < 2.5 * len(original_posts)
    assert result_df.count() == len(original_posts)


@pytest.mark.parametrize(
    "options", [StreamOptions(), ONE_FILE_PER_TRIGGER], ids=["at once", "file by file"]
)
def test_engagement_handles_nulls_duplicates_and_out_of_order_deliveries(
    source, build, options
):
    def build_retweet_row(post_id, original_post_id, minute, **overrides):
        return make_post(
            None,
            minute,
            post_id=post_id,
            original_post_id=original_post_id,
            **overrides,
        )

    earlier_arrival = {"received_at": at(-1)}
    first_batch = [
        *(make_post(post_id=n) for n in (1, 1, 2, 3)),
        make_post(post_id=4, created_at=None),
        build_retweet_row(10, 1, 1, retweets=5),
        build_retweet_row(10, 1, 1, retweets=5),
        build_retweet_row(11, 1, 2, user_id=None),
        build_retweet_row(12, 1, 3, created_at=None),
        build_retweet_row(13, 2, 4, retweets=9),
        build_retweet_row(14, 4, 5),
        build_retweet_row(15, 5, 6),
        build_retweet_row(16, 1, 7, user_id=2),
        build_retweet_row(17, 17, 8),
    ]
    late_batch = [
        build_retweet_row(3, 1, 9, user_id=3, **earlier_arrival),
        build_retweet_row(10, 2, 1, retweets=99, received_at=at(90)),
        build_retweet_row(13, 5, 4, retweets=8, **earlier_arrival),
        make_post(post_id=5),
        make_post(minute=7, post_id=16, **earlier_arrival),
    ]
    write_batch_files(source, first_batch, [], late_batch)
    expected = [
        (1, at(0), 3, 2, 60, 5),
        (2, at(0), 0, 0, None, None),
        (5, at(0), 2, 1, 240, 8),
        (16, at(7), 0, 0, None, None),
    ]
    assert_rows(build(retweets.RetweetPickup).catch_up(options), expected)


def test_live_export_matches_table_with_broadcast_disabled(
    source, build, configure, awkward_dir, tmp_path
):
    configure({BROADCAST_LIMIT_SETTING: "0"})
    first_batch, *remaining_batches = split_into_thirds(awkward.generate_deliveries())
    job = build(sentiment.StateSentiment, LOOKUPS)
    for rows in (first_batch, sum(remaining_batches, [])):
        write_batch_files(source, rows)
        state_scores = sorted(
            map(list, job.catch_up().select("state_code", "mean_score").collect())
        )
        export = json.loads((tmp_path / "out/state_sentiment.json").read_text())
        assert export == [["State", "Sentiment Score"], *state_scores]
    assert_matches_sql(job.result(), "stream_state_sentiment", awkward_dir)


def test_raw_post_versions_are_scored_exactly_once_after_crash_before_commit_marker(
    spark, source, build, tmp_path, monkeypatch
):
    # Two synthetic versions of the same post.
    base_post = {
        "id": 1,
        "user": {"id": 2},
        "created_at": "Sat Nov 02 20:00:01 +0000 2024",
    }
    base_post |= {"lang": "en", "geo": {"latitude": 36, "longitude": -105}}
    versions = [
        json.dumps(base_post | {"text": text}) for text in ("good day", "bad day")
    ]
    (source / "feed.log").write_text("\n".join(versions))
    (tmp_path / "words.tsv").write_text("a\t1\t0.5\t0\tgood#1\na\t2\t0\t0.5\tbad#1\n")
    move_data = files.move_data

    def move_then_crash(*args):
        move_data(*args)
        raise RuntimeError("simulated crash")

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="simulated"
    ):
        patch.setattr(files, "move_data", move_then_crash)
        build(deliveries.FeedIngest).catch_up()
    paths = (str(tmp_path / name) for name in ("out/posts", "words.tsv", "scored"))
    downstream_job = sentiment.PostScores(spark, *paths)
    assert downstream_job.catch_up().count() == 2

    first_row, second_row = sorted(build(deliveries.FeedIngest).catch_up().collect())
    assert (first_row.text, second_row.line_id - first_row.line_id) == ("good day", 1)
    assert_rows(downstream_job.catch_up().select("score"), [(25.0,), (-25.0,)])


def test_stop_request_allows_in_progress_batch_to_commit(
    spark, source, build, tmp_path
):
    job = build(sentiment.PostScores, ["lexicon"])
    write_batch = job.write_batch

    def request_stop_then_write(batch_df, batch_id):
        request_stop(spark, job.output)
        time.sleep(1.5)
        write_batch(batch_df, batch_id)

    job.write_batch = request_stop_then_write
    for run_index in range(2):
        write_batch_files(source, [make_post("good", place=(36.0, -105.0))])
        run_until_stopped(job, StreamOptions(interval=timedelta(seconds=1)))
        assert spark.streams.active == []
        assert (tmp_path / f"out/_checkpoint/commits/{run_index}").exists()
        assert job.result().count() == run_index + 1


def test_rejects_output_dir_reuse_with_different_job_or_settings(build):
    build(hashtags.HashtagSessions).catch_up()
    for other_job in (
        build(hashtags.HashtagTotals),
        build(hashtags.HashtagSessions, gap=timedelta(1)),
    ):
        with pytest.raises(ValueError, match="belongs to HashtagSessions"):
            other_job.catch_up()


@pytest.mark.parametrize(
    ("job", "lookups", "change"),
    [
        (sentiment.PostScores, ["lexicon"], {"lang": "es"}),
        (hashtags.HeavyHashtags, [], {"counters": 5}),
        (retweets.RetweetMilestones, [], {"milestones": [7]}),
    ],
)
def test_restart_rejects_changed_job_settings(build, job, lookups, change):
    build(job, lookups).catch_up()
    with pytest.raises(ValueError, match="belongs to"):
        build(job, lookups, **change).catch_up()


def test_write_error_fails_job(source, build, tmp_path):
    write_batch_files(source, [make_post("#a")])
    (tmp_path / "out").mkdir()
    (tmp_path / "out/report").write_text("a file where the report's folder belongs")
    with pytest.raises(StreamingQueryException):
        build(trends.TrendReport).catch_up()


def test_scoring_rejects_empty_lexicon(build, tmp_path):
    (tmp_path / "lexicon.tsv").write_text("# nothing but a comment\n")
    with pytest.raises(ValueError, match="no word"):
        build(sentiment.PostScores, lexicon=str(tmp_path / "lexicon.tsv"))
