"""Registry of dataset queries and fact table analyses, keyed by name."""

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

from quakehouse.analytics import (
    aftershocks,
    areas,
    catalog,
    declustering,
    duplicates,
    places,
)
from quakehouse.learning.decay import decay_exponents
from quakehouse.learning.forecast import SelfExcitingModel, backtest
from quakehouse.learning.zones import zone_events
from quakehouse.quality.keys import key_aliases

FACT_ANALYSES: dict[str, Callable[[DataFrame], DataFrame]] = {
    "strong_events": catalog.at_or_above,
    "recent_strong_events": lambda fact: catalog.get_latest_events(
        catalog.at_or_above(fact), 10
    ),
    "daily_activity": catalog.daily_series,
    "class_matrix": catalog.class_cube,
    "grid_density": areas.density_pyramid,
    "rate_anomalies": areas.unusually_active_days,
    "quiet_periods": areas.pauses,
    "magnitude_frequency": areas.gutenberg_richter,
    "magnitude_completeness": areas.completeness_limits,
    "active_zones": areas.dense_zones,
    "region_top_events": places.largest_per_region,
    "felt_reports": places.felt_places,
    "felt_place_summary": places.shaking_history,
    "aftershock_counts": aftershocks.aftershock_summary,
    "aftershock_decay_fit": decay_exponents,
    "decluster_catalog": declustering.decluster,
    "event_key_aliases": key_aliases,
    "near_duplicate_events": duplicates.matching_pairs,
    "event_identity_clusters": duplicates.identity_clusters,
    "source_zones": zone_events,
    "seismicity_forecast": lambda fact: SelfExcitingModel.fit(fact).forecast(),
    "forecast_backtest": backtest,
}

PACKAGES = (
    "sources",
    "models",
    "plans",
    "quality",
    "monitoring",
    "analytics",
    "learning",
    "streaming",
)


def discover_dataset_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions defined in each package's ``queries`` module, keyed by name."""
    modules = [import_module(f"quakehouse.{package}.queries") for package in PACKAGES]
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }
