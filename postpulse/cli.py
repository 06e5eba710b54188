"""Command-line interface with one subcommand per job."""

import argparse
import inspect
import signal
from collections.abc import Callable, Sequence
from datetime import date, datetime, timedelta
from threading import Event
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from postpulse import files
from postpulse.jobs import (
    archive,
    audit,
    profiles,
    reach,
    state_means,
    state_totals,
    training,
    trend_backfill,
    trend_import,
    word_table,
)
from postpulse.queries.catalog import QUERIES
from postpulse.session import LARGE_STATE_SETTINGS, build_session
from postpulse.settings import (
    ENGLISH,
    HASHTAG_LEADERBOARD,
    MAINLAND_BOUNDS,
    MINUTE,
    RETWEET_LEADERBOARD,
    DEFAULT_REPORT_SETTINGS,
    BoundingBox,
    Leaderboard,
    ReportSettings,
    SlidingWindow,
)
from postpulse.sources import writers
from postpulse.streaming import (
    deliveries,
    hashtags,
    outages,
    retweets,
    sentiment,
    trends,
)
from postpulse.streaming.job import (
    StreamJob,
    StreamOptions,
    request_stop,
    run_until_stopped,
)


def run_query(spark: SparkSession, name: str, data: str, output: str) -> DataFrame:
    """Run a built-in query on a directory of tables and write a result table of the same name."""
    files.validate_paths(spark, output, data=data)
    return writers.write_table(QUERIES[name](spark, data), output, name)


STREAM_JOBS: dict[str, type[StreamJob]] = {
    "trend-report": trends.TrendReport,
    "outage-report": outages.OutageReport,
    "score-posts": sentiment.PostScores,
    "state-sentiment": sentiment.StateSentiment,
    "sentiment-alerts": sentiment.SentimentAlerts,
    "ingest-feed": deliveries.FeedIngest,
    "first-deliveries": deliveries.FirstDeliveries,
    "top-hashtags": trends.TopHashtags,
    "top-hashtags-by-arrival": trends.TopHashtagsByArrival,
    "top-retweets": trends.TopRetweets,
    "hashtag-totals": hashtags.HashtagTotals,
    "hashtag-sessions": hashtags.HashtagSessions,
    "heavy-hashtags": hashtags.HeavyHashtags,
    "retweet-pickup": retweets.RetweetPickup,
    "retweet-milestones": retweets.RetweetMilestones,
}
BATCH_JOBS: dict[str, Callable[..., DataFrame | None]] = {
    "export-states": state_means.export_from_outlines,
    "export-states-from-addresses": state_means.export_from_addresses,
    "build-word-table": word_table.build_word_table,
    "load-senses": word_table.load_senses,
    "load-points": state_means.load_points,
    "store-post-scores": state_means.store_post_scores,
    "merge-state-totals": state_totals.merge_state_totals,
    "backfill-trend-report": trend_backfill.backfill_trend_reports,
    "load-trend-reports": trend_import.load_trend_reports,
    "update-archive": archive.update_archive,
    "reconcile-collectors": audit.reconcile_collectors,
    "store-account-profiles": profiles.store_account_profiles,
    "store-hashtag-reach": reach.store_hashtag_reach,
    "classify-sentiment": training.classify_sentiment,
    "classify-states": training.classify_states,
    "suggest-hashtags": training.suggest_hashtags,
    "forecast-hashtags": training.forecast_hashtags,
    "learn-word-table": training.learn_word_table,
    "query": run_query,
    "stop": request_stop,
}


def seconds(text: str) -> timedelta:
    """Parse a duration in seconds."""
    return timedelta(seconds=float(text))


def leaderboard(text: str) -> Leaderboard:
    """Parse leaderboard settings from ``PLACES,WINDOW_SECONDS,SLIDE_SECONDS``."""
    size, window_seconds, slide_seconds = text.split(",")
    return Leaderboard(
        SlidingWindow(seconds(window_seconds), seconds(slide_seconds)), int(size)
    )


def box(text: str) -> BoundingBox:
    """Parse a bounding box from ``SOUTH,NORTH,WEST,EAST``."""
    return BoundingBox(*map(float, text.split(",")))


_LEADERBOARD_ARG_OPTIONS = {
    "type": leaderboard,
    "metavar": "PLACES,WINDOW_SECONDS,SLIDE_SECONDS",
}

# argparse options for each flag, keyed by job parameter name.
_FLAGS: dict[str, dict[str, Any]] = {
    "source": {"help": "folder where the stream's files land"},
    "posts": {"help": "stored posts, as Parquet or JSON lines"},
    "feed": {"help": "raw feed lines, as text or Parquet"},
    "lexicon": {
        "help": "tab-separated lexicon; scoring jobs also take a stored word table"
    },
    "scores": {"help": "headerless score,lat,lon lines, as text or Parquet"},
    "shapes": {"help": "state outlines, as Parquet or JSON lines"},
    "codes": {"help": "state names and codes (default: the built-in US codes)"},
    "replies": {"help": "geocoder replies, as Parquet or JSON lines"},
    "labels": {"help": "human ratings, as Parquet or JSON lines"},
    "reports": {"help": "saved trend reports, as text"},
    "data": {"help": "folder with one NAME.parquet per table"},
    "output": {"help": "folder for everything that the job writes"},
    "name": {
        "choices": sorted(QUERIES),
        "metavar": "NAME",
        "help": "one of: %(choices)s",
    },
    "by_rank": {
        "action": "store_true",
        "help": "weight senses by rank, not in file order",
    },
    "dates": {
        "type": date.fromisoformat,
        "nargs": "+",
        "help": "report dates (default: all)",
    },
    "through": {
        "type": date.fromisoformat,
        "help": "last UTC day to load (default: all)",
    },
    "until": {
        "type": datetime.fromisoformat,
        "help": "replay to this time, by default in UTC",
    },
    "zone": {
        "default": DEFAULT_REPORT_SETTINGS.zone,
        "help": "time zone of the headers",
    },
    "lang": {"help": f"language code (default: {ENGLISH})"},
    "box": {
        "type": box,
        "metavar": "SOUTH,NORTH,WEST,EAST",
        "help": f"default: {MAINLAND_BOUNDS}",
    },
    "board": _LEADERBOARD_ARG_OPTIONS,
}


def _add_job_flags(parser: argparse.ArgumentParser, job: Callable[..., Any]) -> None:
    for name, parameter in inspect.signature(job).parameters.items():
        if name in _FLAGS:
            required = parameter.default is parameter.empty
            parser.add_argument(
                f"--{name.replace('_', '-')}", required=required, **_FLAGS[name]
            )
        elif name == "report":
            parser.add_argument(
                "--hashtags", default=HASHTAG_LEADERBOARD, **_LEADERBOARD_ARG_OPTIONS
            )
            parser.add_argument(
                "--retweets", default=RETWEET_LEADERBOARD, **_LEADERBOARD_ARG_OPTIONS
            )
            parser.add_argument("--zone", **_FLAGS["zone"])
            parser.add_argument(
                "--zone-label", default=DEFAULT_REPORT_SETTINGS.zone_label
            )


def _add_stream_flags(parser: argparse.ArgumentParser) -> None:
    trigger_group = parser.add_mutually_exclusive_group()
    trigger_group.add_argument(
        "--interval", type=seconds, default=MINUTE, help="seconds between batches"
    )
    trigger_group.add_argument(
        "--once",
        dest="interval",
        action="store_const",
        const=None,
        help="take in what has landed, then stop",
    )
    parser.add_argument("--max-files", type=int, default=None, help="files per batch")
    parser.add_argument(
        "--source-format", choices=["parquet", "json", "text"], default=None
    )


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job and a flag for each job path and option."""
    parser = argparse.ArgumentParser(
        prog="postpulse",
        description="Trend, sentiment and regional analytics for social posts.",
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, job in (STREAM_JOBS | BATCH_JOBS).items():
        description = inspect.getdoc(job).replace("``", "")
        subparser = subparsers.add_parser(
            name,
            help=description.splitlines()[0],
            description=description,
            argument_default=argparse.SUPPRESS,
        )
        _add_job_flags(subparser, job)
        if name in STREAM_JOBS:
            _add_stream_flags(subparser)
    return parser


def _take(args: dict[str, Any], *names: str) -> dict[str, Any]:
    return {name: args.pop(name) for name in names}


def _run_stream(job: StreamJob, options: StreamOptions) -> None:
    """Run until SIGINT, SIGTERM or a stop request, letting the current micro-batch finish."""
    stop_requested = Event()
    previous_handlers = {
        signum: signal.signal(signum, lambda *_: stop_requested.set())
        for signum in (signal.SIGINT, signal.SIGTERM)
    }
    try:
        run_until_stopped(job, options, stop_requested.is_set)
    finally:
        for signum, handler in previous_handlers.items():
            signal.signal(signum, handler)


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run one job. On invalid arguments, exit with status 2 before any data is written."""
    parser = build_parser()
    args = vars(parser.parse_args(argv))
    command = args.pop("command")
    try:
        if "zone_label" in args:
            report_args = _take(args, "hashtags", "retweets", "zone", "zone_label")
            args["report"] = ReportSettings(**report_args)
        spark = spark or build_session(f"postpulse {command}", LARGE_STATE_SETTINGS)
        if command in BATCH_JOBS:
            BATCH_JOBS[command](spark, **args)
        else:
            options = StreamOptions(
                **_take(args, "interval", "max_files", "source_format")
            )
            _run_stream(STREAM_JOBS[command](spark, **args), options)
    except ValueError as exc:
        parser.error(f"{command}: {exc}")
