"""Streaming jobs that score post sentiment and aggregate it by state."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, explode, lit

from postpulse import files, schemas
from postpulse.functions.times import floor_time, duration_micros, shift_time
from postpulse.jobs import lookups
from postpulse.operators import scoring, state_sentiment
from postpulse.operators.posts import filter_mappable_posts
from postpulse.plans.ranking import first_per_group
from postpulse.plans.workspace import materialize_checkpoint
from postpulse.settings import ENGLISH, HOUR, MAINLAND_BOUNDS, BoundingBox
from postpulse.sources import writers
from postpulse.sources.keyed_table import KeyedTable
from postpulse.streaming.job import StreamJob
from postpulse.streaming.panes import TimeRange, get_time_range


class PostScores(StreamJob):
    """Score each post in one language and box, and append ``score,lat,lon`` lines to ``scores``."""

    def __init__(
        self,
        spark: SparkSession,
        source: str,
        lexicon: str,
        output: str,
        lang: str = ENGLISH,
        box: BoundingBox = MAINLAND_BOUNDS,
    ) -> None:
        super().__init__(spark, source, output, lexicon=lexicon)
        self.lang = lang
        self.box = box
        self.scores = f"{output}/scores"
        self._words = lookups.load_words(spark, lexicon)
        files.make_folder(spark, self.scores)

    def parameters(self) -> tuple:
        return (self.lang, self.box)

    def transform(self, df: DataFrame) -> DataFrame:
        posts_df = filter_mappable_posts(df, self.lang, self.box)
        return posts_df.select(*scoring.DELIVERY_KEY, "text", "lat", "lon")

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        scores_df = scoring.score_posts(batch_df, self._words, "lat", "lon").select(
            "score", "lat", "lon"
        )
        writers.append_batch(scores_df, self.scores, batch_id, "csv")

    def result(self) -> DataFrame:
        reader = self.spark.read.schema(schemas.SCORE_CSV_SCHEMA)
        return reader.csv(self.scores, mode="FAILFAST", recursiveFileLookup=True)


class _StatefulSentimentJob(StreamJob):
    """Base class for jobs that aggregate the sentiment of geocoded posts in Spark's state store."""

    output_mode = "update"
    table_name: str
    table_schema: str
    table_key: tuple[str, ...]

    def __init__(
        self,
        spark: SparkSession,
        source: str,
        lexicon: str,
        shapes: str,
        output: str,
        codes: str | None = None,
    ) -> None:
        super().__init__(
            spark, source, output, lexicon=lexicon, shapes=shapes, codes=codes
        )
        path = f"{output}/{self.table_name}"
        self.table = KeyedTable(spark, path, self.table_schema, self.table_key)
        self._words, self._states = lookups.load_words_and_states(
            spark, lexicon, shapes, codes
        )

    def _placed(self, posts_df: DataFrame) -> DataFrame:
        return scoring.with_tokens(state_sentiment.placed_posts(posts_df, self._states))

    def result(self) -> DataFrame:
        return self.table.read()


class StateSentiment(_StatefulSentimentJob):
    """Maintain mean sentiment per state in the ``states`` table and the map's JSON export."""

    table_name = "states"
    table_schema = (
        "state_code string, n_posts bigint, mean_score double, last_post_at timestamp"
    )
    table_key = ("state_code",)

    def transform(self, df: DataFrame) -> DataFrame:
        return scoring.aggregate_scores(
            self._placed(df),
            self._words,
            "state_code",
            last_post_at=F.max("created_at"),
        )

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        self.table.upsert(batch_id, batch_df)
        writers.write_state_export(self.table.read(), self.output)


class SentimentAlerts(_StatefulSentimentJob):
    """Maintain hourly sentiment per state in ``state_hours`` and flag large hour-over-hour changes."""

    table_name = "state_hours"
    table_schema = """
        state_code string, hour_start timestamp, n_posts bigint, mean_score double,
        swing double, alert boolean
    """
    table_key = ("hour_start", "state_code")

    def transform(self, df: DataFrame) -> DataFrame:
        hourly_df = self._placed(df).withColumn(
            "hour_start", floor_time("created_at", HOUR)
        )
        return scoring.aggregate_scores(
            hourly_df, self._words, "state_code", "hour_start"
        )

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        updates_df = materialize_checkpoint(batch_df)
        batch_range = get_time_range(updates_df, "hour_start")
        if batch_range is None:
            return
        in_padded_range = TimeRange(
            batch_range.first - duration_micros(HOUR),
            batch_range.last + duration_micros(HOUR),
        ).holds("hour_start")
        stored_df = (
            self.table.read(before=batch_id)
            .filter(in_padded_range)
            .select(*updates_df.columns)
        )
        versions_df = updates_df.withColumn("age", lit(0)).union(
            stored_df.withColumn("age", lit(1))
        )
        swings_df = state_sentiment.hourly_swings(
            first_per_group(versions_df, self.table_key, ["age"])
        )
        current_and_next_hour = explode(
            array("hour_start", shift_time("hour_start", HOUR))
        )
        affected_keys_df = updates_df.select(
            "state_code", current_and_next_hour.alias("hour_start")
        )
        self.table.upsert(
            batch_id, swings_df.join(affected_keys_df, self.table.key, "semi")
        )
