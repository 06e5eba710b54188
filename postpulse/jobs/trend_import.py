"""Import leaderboards from saved trend reports, for periods whose posts were not retained."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from postpulse import files
from postpulse.operators.report_entries import parse_report_lines
from postpulse.plans.workspace import cached
from postpulse.settings import PACIFIC, validate_time_zone
from postpulse.sources import readers, writers

_LINEAGE_COLUMNS = ("file", "line_no", "line")


def load_trend_reports(
    spark: SparkSession, reports: str, output: str, zone: str = PACIFIC
) -> DataFrame:
    """Parse saved text trend reports into the typed ``leaderboards`` table.

    Unparseable lines are written to ``quarantine`` with their source file and line number.
    """
    files.validate_paths(spark, output, reports=reports)
    validate_time_zone(zone)
    lines_df = readers.read_report_lines(spark, reports)
    is_entry = col("n").isNotNull()
    with cached(parse_report_lines(lines_df, zone)) as parsed_df:
        writers.write_table(
            parsed_df.filter(~is_entry).select(*_LINEAGE_COLUMNS), output, "quarantine"
        )
        return writers.write_table(
            parsed_df.filter(is_entry).drop(*_LINEAGE_COLUMNS), output, "leaderboards"
        )
