"""Jobs that build the sense and word score tables from a raw lexicon."""

from pyspark.sql import DataFrame, SparkSession

from postpulse import files
from postpulse.operators.lexicon import (
    find_malformed_lines,
    parse_senses,
    compute_word_scores,
)
from postpulse.plans.workspace import materialize_checkpoint, run_concurrently
from postpulse.sources import readers, writers


def _write_quarantine(lines_df: DataFrame, output: str) -> None:
    writers.write_table(find_malformed_lines(lines_df), output, "quarantine")


def load_senses(spark: SparkSession, lexicon: str, output: str) -> DataFrame:
    """Parse a raw lexicon into the ``senses`` table, writing malformed lines to ``quarantine``."""
    files.validate_paths(spark, output, lexicon=lexicon)
    lines_df = readers.read_lexicon_lines(spark, lexicon)
    _write_quarantine(lines_df, output)
    return writers.write_table(parse_senses(lines_df), output, "senses")


def build_word_table(
    spark: SparkSession, lexicon: str, output: str, by_rank: bool = False
) -> DataFrame:
    """Build the ``word_scores`` table from a raw lexicon, for use by the scoring jobs.

    Malformed lines are written to ``quarantine``. If no words remain, the job fails without
    overwriting an existing word table.
    """
    files.validate_paths(spark, output, lexicon=lexicon)
    lines_df = readers.read_lexicon_lines(spark, lexicon)
    word_scores_df, _ = run_concurrently(
        spark,
        lambda: materialize_checkpoint(compute_word_scores(lines_df, by_rank)),
        lambda: _write_quarantine(lines_df, output),
    )
    if word_scores_df.isEmpty():
        raise ValueError(f"the lexicon at {lexicon} gives no word")
    return writers.write_table(word_scores_df, output, "word_scores")
