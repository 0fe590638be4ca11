"""Analytics queries over the events in a dataset's raw table."""

from pyspark.sql import DataFrame, SparkSession

from quakehouse.analytics import (
    aftershocks,
    areas,
    catalog,
    declustering,
    duplicates,
    places,
)
from quakehouse.functions.classes import HIGH_MAGNITUDE
from quakehouse.models.queries import fact_events
from quakehouse.sources.dataset import Dataset

DEFAULT_LOCAL_TIME_ZONE = "+07:00"


def strong_events(
    spark: SparkSession, data_dir: str, magnitude: float = HIGH_MAGNITUDE
) -> DataFrame:
    """Return all strong earthquakes, for investigating an anomaly warning."""
    return catalog.at_or_above(fact_events(spark, data_dir), magnitude)


def recent_strong_events(
    spark: SparkSession, data_dir: str, count: int = 10
) -> DataFrame:
    """Return the most recent strong earthquakes."""
    return catalog.get_latest_events(strong_events(spark, data_dir), count)


def depths_sorted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all events in the catalog by depth."""
    return catalog.rank_by_depth(Dataset(spark, data_dir).raw_events())


def daily_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily event counts and released energy, with 7-day rolling and cumulative counts."""
    return catalog.daily_series(fact_events(spark, data_dir))


def local_hourly_activity(
    spark: SparkSession, data_dir: str, time_zone: str = DEFAULT_LOCAL_TIME_ZONE
) -> DataFrame:
    """Count events per hour in the given local time zone."""
    return catalog.hourly_series(fact_events(spark, data_dir), time_zone)


def class_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate events by month, magnitude category and depth category, with all subtotals."""
    return catalog.class_cube(fact_events(spark, data_dir))


def grid_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events per grid cell at three zoom levels."""
    return areas.density_pyramid(fact_events(spark, data_dir))


def rate_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find days when a grid cell's event count far exceeds its trailing four-week baseline."""
    return areas.unusually_active_days(fact_events(spark, data_dir))


def quiet_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise natural event gaps per grid cell, which freshness checks can flag as outages."""
    return areas.pauses(fact_events(spark, data_dir))


def magnitude_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the Gutenberg-Richter law per grid cell."""
    return areas.gutenberg_richter(fact_events(spark, data_dir))


def magnitude_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the magnitude below which the feeds miss events, per grid cell."""
    return areas.completeness_limits(fact_events(spark, data_dir))


def active_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find seismically active zones of any shape as connected components of dense grid cells."""
    return areas.dense_zones(fact_events(spark, data_dir))


def region_top_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three largest events in each named region."""
    return places.largest_per_region(fact_events(spark, data_dir))


def felt_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse free-text felt reports into one intensity per event and place."""
    return places.felt_places(fact_events(spark, data_dir))


def felt_place_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the shaking history of each place."""
    return places.shaking_history(fact_events(spark, data_dir))


def aftershock_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise aftershocks in the first day after each major earthquake."""
    return aftershocks.aftershock_summary(fact_events(spark, data_dir))


def decluster_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace each event through its parent chain to an independent mainshock."""
    return declustering.decluster(fact_events(spark, data_dir))


def near_duplicate_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of event ids that likely refer to the same earthquake."""
    return duplicates.matching_pairs(fact_events(spark, data_dir))


def event_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve event ids to physical earthquakes, with one preferred record for each."""
    return duplicates.identity_clusters(fact_events(spark, data_dir))
