"""Queries that fit models to a dataset and log their fitted parameters and holdout metrics."""

import logging
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quakehouse.functions.classes import is_valid_depth
from quakehouse.functions.times import instant, utc
from quakehouse.learning.decay import decay_exponents
from quakehouse.learning.depths import DepthModel
from quakehouse.learning.forecast import SelfExcitingModel, backtest
from quakehouse.learning.intensity import IntensityModel, build_intensity_examples
from quakehouse.learning.revisions import RevisionModel, build_revision_examples
from quakehouse.learning.zones import zone_events
from quakehouse.models.queries import fact_events
from quakehouse.models.staging import filter_valid_locations
from quakehouse.operators.reuse import materialize
from quakehouse.sources.dataset import Dataset

log = logging.getLogger(__name__)

CATALOG_SPLIT = utc(2025, 6, 1)
REVISION_SPLIT = utc(2025, 6, 21)


def source_zones(spark: SparkSession, data_dir: str, zones: int = 12) -> DataFrame:
    """Cluster the events in the monitored area into compact source zones."""
    return zone_events(fact_events(spark, data_dir), zones)


def felt_intensity_model(
    spark: SparkSession, data_dir: str, split: datetime = CATALOG_SPLIT
) -> DataFrame:
    """Train on events before ``split`` and predict felt intensity for those at or after it."""
    examples = materialize(build_intensity_examples(fact_events(spark, data_dir)))
    is_training = F.col("event_datetime") < instant(split)
    model = IntensityModel.fit(examples.where(is_training))
    holdout = examples.where(~is_training)
    log.info(
        "%s has a root mean square error of %s on later events",
        model,
        model.error(holdout),
    )
    prediction = model.prediction().alias("predicted_intensity")
    return holdout.select("event_id", "observed_intensity", prediction)


def revision_risk_model(
    spark: SparkSession, data_dir: str, split: datetime = REVISION_SPLIT
) -> DataFrame:
    """Train on events first seen before ``split`` and predict revision probability for the rest."""
    examples = materialize(
        build_revision_examples(Dataset(spark, data_dir).feed_records())
    )
    is_training = F.col("first_seen") < instant(split)
    model = RevisionModel.fit(examples.where(is_training))
    holdout = examples.where(~is_training)
    log.info("%s reaches %s on later events", model, model.quality(holdout))
    probability = model.probability().alias("revision_probability")
    return holdout.select("event_id", "first_magnitude", "was_revised", probability)


def depth_imputation(
    spark: SparkSession, data_dir: str, split: datetime = CATALOG_SPLIT
) -> DataFrame:
    """Predict missing depths (``imputed``) and known depths from ``split`` on (``holdout``)."""
    events = filter_valid_locations(fact_events(spark, data_dir))
    has_valid_depth = is_valid_depth(F.col("depth_km"))
    is_training = has_valid_depth & (F.col("event_datetime") < instant(split))
    model = DepthModel.fit(events.where(is_training))
    predictions = materialize(
        model.predict(events.where(~is_training)).select(
            "event_id",
            "depth_km",
            F.when(has_valid_depth, "holdout").otherwise("imputed").alias("row_role"),
            "predicted_depth_km",
            "predicted_category",
        )
    )
    log.info(
        "Mean absolute holdout errors in km: %s",
        model.errors(predictions.where(has_valid_depth)),
    )
    return predictions


def aftershock_decay_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the aftershock decay exponent of each major earthquake."""
    return decay_exponents(fact_events(spark, data_dir))


def seismicity_forecast(
    spark: SparkSession, data_dir: str, origin: datetime | None = None
) -> DataFrame:
    """Forecast counts per grid cell and magnitude class for the week after the catalog ends."""
    model = SelfExcitingModel.fit(fact_events(spark, data_dir), origin)
    log.info(
        "Events triggered directly by one event of each size: %s", model.offspring()
    )
    return model.forecast()


def forecast_backtest(
    spark: SparkSession, data_dir: str, end: datetime | None = None
) -> DataFrame:
    """Backtest the forecast on the catalog's last week, per magnitude class."""
    return backtest(fact_events(spark, data_dir), end)
