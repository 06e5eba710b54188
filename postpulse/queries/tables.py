"""Access to the input tables in a data directory, each stored as ``NAME.parquet``."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from postpulse import schemas
from postpulse.operators import lexicon, regions, score_lines, scoring
from postpulse.plans.joins import Lookup
from postpulse.plans.workspace import run_concurrently
from postpulse.sources.readers import flatten_posts


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a table in the data directory."""
    return f"{data_dir}/{name}.parquet"


@dataclass(frozen=True)
class Tables:
    """Reads the tables in a data directory and builds lookups from them."""

    spark: SparkSession
    data_dir: str

    def _read(self, name: str, schema: str) -> DataFrame:
        return self.spark.read.schema(schema).parquet(table_path(self.data_dir, name))

    def posts(self) -> DataFrame:
        """Read and flatten posts, including duplicate deliveries."""
        return flatten_posts(self._read("posts", schemas.POSTS_SCHEMA))

    def post_labels(self) -> DataFrame:
        """Read the human-annotated sentiment labels."""
        return self._read("post_labels", schemas.POST_LABELS_SCHEMA)

    def lexicon_lines(self) -> DataFrame:
        """Read the raw lexicon lines."""
        return self._read("lexicon_lines", schemas.LEXICON_LINES_SCHEMA)

    def points(self) -> DataFrame:
        """Parse the valid score lines into scored points."""
        return score_lines.points(self._read("score_lines", schemas.SCORE_LINES_SCHEMA))

    def geocoder_replies(self) -> DataFrame:
        """Read the log of reverse-geocoding calls."""
        return self._read("geocoder_replies", schemas.GEOCODER_REPLIES_SCHEMA)

    def state_shapes(self) -> DataFrame:
        """Read the boundary polygons of states and neighbouring provinces."""
        return self._read("state_shapes", schemas.STATE_SHAPES_SCHEMA)

    def state_codes(self) -> DataFrame:
        """Read the mapping from state name to state code."""
        return self._read("state_codes", schemas.STATE_CODES_SCHEMA)

    def words(self) -> Lookup:
        """Build the default word score lookup."""
        return scoring.build_word_lookup(
            lexicon.compute_word_scores(self.lexicon_lines())
        )

    def states(self) -> regions.RegionIndex:
        """Build the spatial index that maps points to states."""
        return regions.build_state_index(self.state_shapes(), self.state_codes())

    def words_and_states(self) -> tuple[Lookup, regions.RegionIndex]:
        """Build the word lookup and the state index concurrently."""
        return run_concurrently(self.spark, self.words, self.states)
