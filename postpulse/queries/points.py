"""Geospatial queries on scored points, by state polygon, geocoded address and grid cell."""

from pyspark.sql import DataFrame, SparkSession

from postpulse.jobs import state_means, state_totals
from postpulse.operators import addresses, estimates, map_cells, regions
from postpulse.plans.workspace import new_scratch_path
from postpulse.queries.tables import Tables, table_path


def _points_in_states(spark: SparkSession, data_dir: str) -> DataFrame:
    tables = Tables(spark, data_dir)
    return tables.states().in_states(tables.points())


def score_lines_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load valid score lines into a typed table and return it."""
    scores_path = table_path(data_dir, "score_lines")
    return state_means.load_points(
        spark, scores_path, new_scratch_path(spark, "points")
    )


def point_region_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each scored point's region with a point-in-polygon join, without a geocoder."""
    tables = Tables(spark, data_dir)
    located = regions.RegionIndex(tables.state_shapes()).locate(tables.points())
    return located.select("line_id", "region_id", "state_name", "country")


def nearest_state_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign points outside all polygons to the nearest state within half a degree."""
    tables = Tables(spark, data_dir)
    nearest = regions.find_nearest_states(
        tables.points(), tables.state_shapes(), tables.state_codes()
    )
    return nearest.select("line_id", "region_id", "state_code", "distance_degrees")


def state_sentiment_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pairs in the map's JSON export, assigning points to states by polygon."""
    return state_means.export_from_outlines(
        spark,
        scores=table_path(data_dir, "score_lines"),
        shapes=table_path(data_dir, "state_shapes"),
        codes=table_path(data_dir, "state_codes"),
        output=new_scratch_path(spark, "state-export"),
    )


def state_sentiment_from_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the mean score per state, assigning points to states by geocoded address."""
    return state_means.export_from_addresses(
        spark,
        scores=table_path(data_dir, "score_lines"),
        replies=table_path(data_dir, "geocoder_replies"),
        codes=table_path(data_dir, "state_codes"),
        output=new_scratch_path(spark, "address-export"),
    )


def state_totals_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a snapshot of the per-state totals after each daily load."""
    return state_totals.merge_state_totals(
        spark,
        scores=table_path(data_dir, "score_lines"),
        shapes=table_path(data_dir, "state_shapes"),
        codes=table_path(data_dir, "state_codes"),
        output=new_scratch_path(spark, "state-totals"),
    )


def address_state_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the state code from each geocoder response, with a status explaining missing codes."""
    tables = Tables(spark, data_dir)
    parsed = addresses.with_address_states(
        tables.geocoder_replies(), tables.state_codes()
    )
    return parsed.select("reply_id", "status", "state_name", "state_code")


def geocoder_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare address-based and polygon-based states, as a check before retiring the geocoder."""
    tables = Tables(spark, data_dir)
    return addresses.compute_state_agreement(
        tables.geocoder_replies(), tables.state_codes(), tables.states()
    )


def geocode_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct locations that still need geocoding."""
    tables = Tables(spark, data_dir)
    locations = addresses.get_geocoded_locations(
        tables.points(), tables.geocoder_replies()
    )
    return addresses.filter_pending_locations(locations)


def sentiment_map_tiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate scores per map cell at four zoom levels."""
    return map_cells.build_map_tiles(Tables(spark, data_dir).points())


def sentiment_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find areas whose sentiment is well above or below the overall mean."""
    return map_cells.find_hotspots(Tables(spark, data_dir).points())


def dense_area_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect urban areas by point density and return the mean sentiment of each."""
    return map_cells.find_dense_areas(Tables(spark, data_dir).points())


def approx_state_score_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each state's median and tail score quantiles, which the mean doesn't capture."""
    return estimates.state_quantiles(_points_in_states(spark, data_dir))


def state_point_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a weighted random sample of 200 points per state, small enough to render on a map."""
    return estimates.sample_points_by_state(_points_in_states(spark, data_dir))
