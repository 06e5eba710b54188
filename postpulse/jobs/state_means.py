"""Jobs that build the state sentiment map data from scored points or stored posts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from postpulse import files, schemas
from postpulse.functions.times import utc_date
from postpulse.jobs import lookups
from postpulse.operators import addresses, score_lines, scoring, state_sentiment
from postpulse.plans.workspace import materialize_checkpoint, run_concurrently
from postpulse.sources import readers, writers


def _write_quarantine(lines: DataFrame, output: str) -> None:
    writers.write_table(score_lines.find_malformed_lines(lines), output, "quarantine")


def load_points(spark: SparkSession, scores: str, output: str) -> DataFrame:
    """Load valid score lines into the ``points`` table and malformed lines into ``quarantine``."""
    files.validate_paths(spark, output, scores=scores)
    lines = readers.read_score_lines(spark, scores)
    _write_quarantine(lines, output)
    return writers.write_table(score_lines.points(lines), output, "points")


def export_from_outlines(
    spark: SparkSession, scores: str, shapes: str, output: str, codes: str | None = None
) -> DataFrame:
    """Assign scored points to states by boundary polygon and export the mean score per state.

    Writes ``state_sentiment.json`` and the ``quarantine`` table, and returns the exported pairs.
    """
    files.validate_paths(spark, output, scores=scores, shapes=shapes, codes=codes)
    lines = readers.read_score_lines(spark, scores)
    state_lookup, _ = run_concurrently(
        spark,
        lambda: lookups.load_states(spark, shapes, codes),
        lambda: _write_quarantine(lines, output),
    )
    means = state_sentiment.state_means(
        state_lookup.in_states(score_lines.points(lines))
    )
    writers.write_state_export(means, output)
    return writers.read_state_export(spark, output)


def export_from_addresses(
    spark: SparkSession,
    scores: str,
    replies: str,
    output: str,
    codes: str | None = None,
) -> DataFrame:
    """Assign scored points to states by geocoded address and export the mean score per state.

    Writes ``state_sentiment.json``, the ``quarantine`` table, and a ``timed_out`` table of
    locations for which every lookup timed out. Returns the means with their point counts.
    """
    files.validate_paths(spark, output, scores=scores, replies=replies, codes=codes)
    lines = readers.read_score_lines(spark, scores)
    replies_df = readers.read_table(spark, replies, schemas.GEOCODER_REPLIES_SCHEMA)
    locations, _ = run_concurrently(
        spark,
        lambda: materialize_checkpoint(
            addresses.get_geocoded_locations(score_lines.points(lines), replies_df)
        ),
        lambda: _write_quarantine(lines, output),
    )
    timed_out = addresses.filter_pending_locations(locations).filter(
        col("n_timeouts") > 0
    )
    writers.write_table(timed_out, output, "timed_out")
    means = materialize_checkpoint(
        addresses.state_means(locations, readers.read_state_codes(spark, codes))
    )
    writers.write_state_export(means, output)
    return means


def store_post_scores(
    spark: SparkSession,
    posts: str,
    lexicon: str,
    shapes: str,
    output: str,
    codes: str | None = None,
) -> DataFrame:
    """Write each scored post and its state to the ``post_scores`` table, partitioned by UTC day.

    A rerun overwrites the partition for every day in its input, even one that now yields no rows.
    """
    files.validate_paths(
        spark, output, posts=posts, lexicon=lexicon, shapes=shapes, codes=codes
    )
    word_scores, state_lookup = lookups.load_words_and_states(
        spark, lexicon, shapes, codes
    )
    posts_df = readers.read_posts(spark, posts)
    located_df = state_sentiment.placed_posts(posts_df, state_lookup)
    scored_df = scoring.score_posts(
        located_df, word_scores, "post_id", "created_at", "user_id", "state_code"
    )
    day = utc_date("created_at").alias("day")
    stored_df = writers.overwrite_day_partitions(
        scored_df.select("*", day), posts_df.select(day), f"{output}/post_scores"
    )
    return stored_df.drop("day")
