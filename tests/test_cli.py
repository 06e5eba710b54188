"""Test the CLI, including an end-to-end run from raw files to the state sentiment export."""

import json
import signal
from threading import Timer

import pytest

from postpulse import cli, schemas
from postpulse.settings import HOME_COUNTRY
from tests.builders import parquet, make_post, rectangle


def run_cli(spark, command, **flags):
    args = [f"--{name.replace('_', '-')}={value}" for name, value in flags.items()]
    cli.main([*command.split(), *args], spark)


def test_raw_feed_to_state_export_end_to_end(spark, tmp_path):
    # Synthetic feed with one post from Austin, a keep-alive and a truncated line.
    payload = {
        "id": 1,
        "created_at": "Sat Nov 02 20:00:01 +0000 2024",
        "user": {"id": 2},
        "text": "good day",
        "lang": "en",
        "geo": {"latitude": 30.25, "longitude": -97.75},
    }
    feed, lexicon, shapes = (
        tmp_path / name for name in ("feed.log", "words.tsv", "shapes.json")
    )
    feed.write_text(f'{json.dumps(payload)}\n\n{{"id":')
    lexicon.write_text("a\t1\t0.5\t0\tgood#1\n")
    ring = [{"lon": lon, "lat": lat} for lon, lat in rectangle(-106, 26, -94, 36)]
    texas = {
        "region_id": 1,
        "state_name": "Texas",
        "country": HOME_COUNTRY,
        "rings": [ring],
    }
    shapes.write_text(json.dumps(texas))
    landing_dir, scored_dir, export_dir = (
        tmp_path / name for name in ("landed", "scored", "chart")
    )

    run_cli(spark, "ingest-feed --once", source=feed, output=landing_dir)
    run_cli(
        spark,
        "score-posts --once",
        source=landing_dir / "posts",
        lexicon=lexicon,
        output=scored_dir,
    )
    run_cli(
        spark,
        "export-states",
        scores=scored_dir / "scores",
        shapes=shapes,
        output=export_dir,
    )

    assert [file.read_text() for file in scored_dir.rglob("part-*.csv")] == [
        "25.0,30.25,-97.75\n"
    ]
    export = (export_dir / "state_sentiment.json").read_text()
    assert export == '[["State", "Sentiment Score"], ["US-TX", 25.0]]\n'


def test_streaming_report_applies_options_and_stops_on_sigint(spark, tmp_path):
    parquet(
        tmp_path / "in" / "0.parquet",
        [make_post("#a #b #b", 0.5)],
        schemas.POSTS_SCHEMA,
    )
    sigint_timer = Timer(3, signal.raise_signal, [signal.SIGINT])
    sigint_timer.start()
    try:
        run_cli(
            spark,
            "trend-report",
            source=tmp_path / "in",
            output=tmp_path / "out",
            hashtags="1,120,60",
            zone="UTC",
            zone_label="UTC",
        )
    finally:
        sigint_timer.cancel()
    assert spark.streams.active == []
    (report,) = tmp_path.glob("out/report/*/part-*")
    assert report.read_text().splitlines()[:3] == [
        "Top 1 hashtags captured from 11/03/2024 07:59:00 to 11/03/2024 08:01:00 (UTC):",
        "(2,b)",
        "3 most retweeted Tweets in this time window:",
    ]


def test_query_output_is_written_under_query_name(spark, awkward_dir, tmp_path):
    run_cli(spark, "query", name="top_mentions", data=awkward_dir, output=tmp_path)
    assert spark.read.parquet(str(tmp_path / "top_mentions")).first().handle == "ann"


@pytest.mark.parametrize(
    "command",
    [
        "",
        "trend-report --source {here}",
        "trend-report --source {here}/missing --output {out}",
        "trend-report --source {here} --output {here}/inside",
        "trend-report --source {here} --output {out} --hashtags 0,300,60",
        "trend-report --source {here} --output {out} --hashtags 25,300,30",
        "trend-report --source {here} --output {out} --max-files 0",
        "score-posts --source {here} --lexicon {here} --output {out} --box 1,2,3",
        "backfill-trend-report --posts {here} --output {out} --dates yesterday",
        "update-archive --output {out}",
        "query --name unheard_of --data {here} --output {out}",
    ],
)
def test_rejects_invalid_arguments_before_writing_output(spark, tmp_path, command):
    input_dir = tmp_path / "here"
    output_dir = tmp_path / "out"
    input_dir.mkdir()
    with pytest.raises(SystemExit) as exc_info:
        run_cli(spark, command.format(here=input_dir, out=output_dir))
    assert exc_info.value.code == 2
    assert list(tmp_path.rglob("*")) == [input_dir]


@pytest.mark.parametrize("command", [*cli.STREAM_JOBS, *cli.BATCH_JOBS])
def test_every_command_prints_help(capsys, command):
    with pytest.raises(SystemExit) as exc_info:
        cli.main([command, "--help"])
    assert exc_info.value.code == 0 and "--output" in capsys.readouterr().out
