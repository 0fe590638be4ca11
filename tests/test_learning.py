"""Tests for fitted models using brute-force references, synthetic data and held-out events."""

import math
from datetime import timedelta

import numpy as np
import pandas as pd
import pytest

from quakehouse import plain_sql
from quakehouse.functions.times import utc
from quakehouse.learning import queries
from quakehouse.learning.forecast import (
    CELLS_PER_DEGREE,
    SIZE_GROUPS,
    SelfExcitingModel,
)
from quakehouse.learning.intensity import IntensityModel, build_intensity_examples
from quakehouse.learning.poisson import fit_weights
from quakehouse.learning.triggering import ModelHyperparameters
from quakehouse.learning.zones import zone_events
from quakehouse.models.queries import fact_events
from quakehouse.operators.frames import create_local_df
from quakehouse.operators.reuse import materialize
from tests.builders import NOON, fact, make_raw_row
from tests.comparison import connect

LONG_AGO = utc(2000, 1, 1)


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def reported(caplog):
    """Return a function that gets the metrics most recently logged by a model query."""
    caplog.set_level("INFO", queries.log.name)
    return lambda: [
        entry.args for entry in caplog.records if entry.name == queries.log.name
    ][-1]


def run_reference_sql(data_dir: str, name: str, columns: str = "*") -> pd.DataFrame:
    with connect(data_dir) as conn:
        return conn.sql(f"SELECT {columns} FROM ({plain_sql.statement(name)})").df()


def has_valid_depth(events: pd.DataFrame) -> pd.Series:
    return np.isfinite(events.depth_km) & (events.depth_km > 0)


def test_zone_clustering_converges_to_compact_clusters(spark, data_dir):
    events = run_reference_sql(data_dir, "located_events")
    events = events[events.latitude.between(-11, 6) & events.longitude.between(95, 141)]
    assignments = queries.source_zones(spark, data_dir).toPandas()
    assert sorted(assignments.event_id) == sorted(events.event_id)
    assignments = assignments.merge(events, on="event_id")
    zones = assignments.groupby("zone_no").mean(numeric_only=True)
    assert list(zones.index) == list(range(12))

    points = (assignments.latitude + 1j * assignments.longitude).to_numpy()
    centroids = (zones.center_latitude + 1j * zones.center_longitude).to_numpy()
    centroid_distances = np.abs(points - centroids[assignments.zone_no])
    assert centroid_distances == pytest.approx(
        np.abs(points[:, None] - centroids).min(axis=1)
    )
    assert np.abs(centroids - (zones.latitude + 1j * zones.longitude)).max() <= 0.05
    assert (centroid_distances**2).mean() <= 0.12 * points.var()


@pytest.mark.parametrize(
    ("positions", "zones", "expected"), [(1, 12, 1), (3, 12, 3), (6, 4, 4)]
)
def test_closely_spaced_points_use_as_many_zones_as_possible(
    spark, positions, zones, expected
):
    rows = [make_raw_row(str(n), at=f"0.00{n % positions},100") for n in range(30)]
    assignments = zone_events(fact(spark, *rows), zones).collect()
    assert {row.zone_no for row in assignments} == set(range(expected))


def test_intensity_model_matches_least_squares_fit(spark, data_dir, reported):
    max_intensity = (
        run_reference_sql(data_dir, "felt_reports").groupby("event_id").intensity.max()
    )
    events = (
        run_reference_sql(data_dir, "fact_events")
        .set_index("event_id")
        .sort_index()
        .assign(felt=max_intensity)
    )
    events = events[events.magnitude_valid & has_valid_depth(events)]
    features = np.column_stack(
        [np.ones(len(events)), events.magnitude, np.log10(events.depth_km)]
    )
    is_holdout = events.event_datetime >= queries.CATALOG_SPLIT
    is_training = ~is_holdout & events.felt.notna()
    coefficients = np.linalg.lstsq(features[is_training], events.felt[is_training])[0]

    result = (
        queries.felt_intensity_model(spark, data_dir).toPandas().sort_values("event_id")
    )
    assert list(result.event_id) == list(events.index[is_holdout])
    np.testing.assert_array_equal(result.observed_intensity, events.felt[is_holdout])
    np.testing.assert_allclose(
        result.predicted_intensity, features[is_holdout] @ coefficients, rtol=1e-9
    )
    errors = result.predicted_intensity - result.observed_intensity
    assert reported()[1] == pytest.approx(math.sqrt((errors**2).mean()))


@pytest.mark.parametrize(
    "depths", [(33.0, 33.0, 33.0), (10.0, 100.0, 1000.0), (10.0, 20.0)]
)
def test_rank_deficient_intensity_model_has_no_coefficients(spark, depths):
    rows = [
        make_raw_row(str(n), magnitude=3.1 + n, depth=depth)
        for n, depth in enumerate(depths)
    ]
    events_df = fact(spark, *rows).replace("", "III Oskel", "dirasakan")
    assert IntensityModel.fit(build_intensity_examples(events_df)) == IntensityModel()


def test_revision_risk_scores_every_holdout_event(spark, data_dir):
    by_event = (
        run_reference_sql(data_dir, "ordered_records")
        .sort_values("turn")
        .groupby("event_id")
    )
    first, last = by_event.first(), by_event.last()
    is_holdout = first.magnitude.between(0, 10) & (
        first.ingestion_time >= queries.REVISION_SPLIT
    )
    result = (
        queries.revision_risk_model(spark, data_dir).toPandas().sort_values("event_id")
    )
    assert list(result.event_id) == list(first.index[is_holdout])
    assert list(result.first_magnitude) == list(first.magnitude[is_holdout])
    assert list(result.was_revised) == list(
        (first.magnitude != last.magnitude)[is_holdout]
    )
    assert result.revision_probability.between(0, 1).all()


def test_revision_risk_meets_auc_threshold_and_is_calibrated(
    spark, sample_dir, reported
):
    result = queries.revision_risk_model(spark, sample_dir).toPandas()
    risk = result.revision_probability.to_numpy()
    concordance = np.sign(risk[result.was_revised, None] - risk[~result.was_revised])
    assert (concordance.mean() + 1) / 2 >= 0.68
    assert risk.mean() == pytest.approx(result.was_revised.mean(), abs=0.05)
    assert reported()[1] == pytest.approx(
        {
            "roc_area": (concordance.mean() + 1) / 2,
            "mean_probability": risk.mean(),
            "revised_share": result.was_revised.mean(),
        }
    )


def test_models_handle_empty_training_set(spark, awkward_dir):
    risks = queries.revision_risk_model(spark, awkward_dir, split=LONG_AGO).toPandas()
    assert len(risks) and np.allclose(risks.revision_probability, 0.5)
    depths = queries.depth_imputation(spark, awkward_dir, split=LONG_AGO).toPandas()
    assert len(depths)
    assert depths[["predicted_depth_km", "predicted_category"]].isna().all(axis=None)


def test_depths_are_predicted_for_all_non_training_events(spark, data_dir):
    events = run_reference_sql(data_dir, "located_events").sort_values("event_id")
    is_training = has_valid_depth(events) & (
        events.event_datetime < queries.CATALOG_SPLIT
    )
    training_depths = events.depth_km[is_training]
    result = (
        queries.depth_imputation(spark, data_dir).toPandas().sort_values("event_id")
    )
    assert list(result.event_id) == list(events.event_id[~is_training])
    assert list(result.row_role == "holdout") == list(
        has_valid_depth(events)[~is_training]
    )
    assert result.predicted_depth_km.between(
        training_depths.min(), training_depths.max()
    ).all()


def test_depth_imputation_outperforms_median_baseline(spark, sample_dir, reported):
    events = run_reference_sql(sample_dir, "located_events")
    training_depths = events.depth_km[
        has_valid_depth(events) & (events.event_datetime < queries.CATALOG_SPLIT)
    ]
    holdout = (
        queries.depth_imputation(spark, sample_dir)
        .where("row_role = 'holdout'")
        .toPandas()
    )
    model_mae = (holdout.depth_km - holdout.predicted_depth_km).abs().mean()
    baseline_mae = (holdout.depth_km - training_depths.median()).abs().mean()
    assert model_mae <= 0.75 * baseline_mae
    assert reported() == pytest.approx(
        {"model": model_mae, "median": baseline_mae}, rel=0.01
    )


def test_decay_exponents_maximize_likelihood(spark, data_dir):
    columns = "a.event_id, delay / 864e8 AS days, km <= 50 AND b.magnitude < a.magnitude AS counts"
    aftershocks = run_reference_sql(data_dir, "mainshock_followers", columns).query(
        "counts"
    )
    sequences = {
        key: days
        for key, days in aftershocks.groupby("event_id").days
        if len(days) >= 5
    }
    exponents = np.linspace(0.01, 3, 20_000)
    normalizer = (1.05 ** (1 - exponents) - 0.05 ** (1 - exponents)) / (1 - exponents)

    fitted = queries.aftershock_decay_fit(spark, data_dir).collect()
    assert fitted and sorted(row.event_id for row in fitted) == sorted(sequences)
    for event_id, count, exponent in fitted:
        days = sequences[event_id]
        log_likelihood = -exponents * np.log(days + 0.05).sum() - len(days) * np.log(
            normalizer
        )
        assert count == len(days)
        assert exponent == pytest.approx(exponents[log_likelihood.argmax()], abs=2e-4)


def generate_aftershock_catalog(seed: int, days: int) -> pd.DataFrame:
    """Generate synthetic events at 30 locations, with aftershock decay following Omori's law."""
    rng = np.random.default_rng(seed)
    count = 20 * days
    generation = pd.DataFrame({"place": rng.integers(0, 30, count)})
    generation["day"] = rng.uniform(0, days, count)
    generations = []
    while len(generation):
        generation["magnitude"] = np.minimum(
            3 + rng.exponential(0.7, len(generation)), 8
        )
        generations.append(generation)
        offspring_counts = rng.poisson(0.04 * 10 ** (0.7 * (generation.magnitude - 3)))
        generation = generation.iloc[
            np.repeat(np.arange(len(generation)), offspring_counts)
        ].copy()
        generation["day"] += rng.pareto(0.8, len(generation))
    return pd.concat(generations, ignore_index=True)


def test_triggering_outperforms_background_only_model_on_holdout_weeks(spark):
    events = generate_aftershock_catalog(seed=0, days=140)
    rows = [
        make_raw_row(
            str(index),
            NOON + timedelta(days=day),
            magnitude,
            at=f"0.2,{3 * location}.2",
        )
        for index, location, day, magnitude in events.itertuples()
    ]
    catalog_df = materialize(fact(spark, *rows))

    def log_likelihood(hyperparameters: ModelHyperparameters, day: int) -> float:
        model = SelfExcitingModel.fit(
            catalog_df, NOON + timedelta(days=day), hyperparameters
        )
        forecast = model.forecast().toPandas()
        expected_by_cell = (
            forecast.query("cell_lat == 0").groupby("cell_lon").expected_events.sum()
        )
        observed_cells = 6 * events.place[events.day.between(day, day + 7)]
        return (
            np.log(expected_by_cell[observed_cells]).sum()
            - forecast.expected_events.sum()
        )

    gains = [
        log_likelihood(ModelHyperparameters(), day)
        - log_likelihood(ModelHyperparameters(memory_days=0), day)
        for day in range(112, 140, 7)
    ]
    assert sum(gains) > 0


def test_mainshock_just_before_forecast_origin_increases_cell_rate(spark, sample_dir):
    origin = utc(2025, 6, 29, 2, 50)
    catalog_df = fact_events(spark, sample_dir)
    mainshock_df = fact(
        spark,
        make_raw_row("shock", origin - timedelta(minutes=10), 7.8, at="5.2,140.2"),
    )
    baseline_model = SelfExcitingModel.fit(catalog_df, origin)
    mainshock_model = SelfExcitingModel.fit(catalog_df.union(mainshock_df), origin)
    events = run_reference_sql(sample_dir, "located_events").query("magnitude_valid")
    assert (
        mainshock_model.counts.toPandas().events.sum()
        == (events.event_datetime < origin).sum() + 1
    )

    baseline_rate, rate_after_mainshock = (
        model.forecast()
        .where("cell_lat = 10 AND cell_lon = 280")
        .toPandas()
        .expected_events.sum()
        for model in (baseline_model, mainshock_model)
    )
    assert rate_after_mainshock > baseline_rate + 1
    assert SelfExcitingModel.fit(mainshock_df).counts.count() == 1


def test_fit_weights_raises_when_not_converged(spark):
    rows = [(9, [1.0, 0.0]), (1, [1.0, 1.0])]
    design_df = create_local_df(spark, rows, "events LONG, terms ARRAY<DOUBLE>")
    with pytest.raises(ArithmeticError, match="not converged"):
        fit_weights(design_df, np.array([2.0, 1.0]), 10, max_steps=1)


@pytest.mark.parametrize("weeks", [-2, -1, 1, 2, 3, 4])
def test_forecast_is_accurate_on_holdout_weeks(spark, sample_dir, weeks):
    """Week 0 is excluded: a new sequence doubles the daily count after the forecast origin."""
    origin = utc(2025, 5, 24) + timedelta(weeks=weeks)
    cell_cols = ["cell_lat", "cell_lon"]
    events = run_reference_sql(sample_dir, "located_events").query("magnitude_valid")
    events[cell_cols] = np.floor(
        events[["latitude", "longitude"]] * CELLS_PER_DEGREE
    ).astype(int)
    holdout = events[
        events.event_datetime.between(origin, origin + timedelta(days=7), "left")
    ]

    forecast = queries.seismicity_forecast(spark, sample_dir, origin).toPandas()
    assert not forecast.duplicated([*cell_cols, "magnitude_category"]).any()
    assert forecast.expected_events.sum() == pytest.approx(len(holdout), rel=0.15)
    expected_by_category = forecast.groupby("magnitude_category").expected_events.sum()
    for category, count in holdout.magnitude_category.value_counts().items():
        assert expected_by_category[category] == pytest.approx(
            count, abs=0.15 * count + 3 * math.sqrt(count)
        )

    expected = forecast.groupby(cell_cols).expected_events.sum()
    observed = holdout.groupby(cell_cols).size().reindex(expected.index, fill_value=0)
    assert observed.sum() >= 0.98 * len(holdout)
    gain_over_uniform = (
        observed * np.log(expected / expected.mean())
    ).sum() / observed.sum()
    assert gain_over_uniform > 2


def test_backtest_scores_previous_week_forecast(spark, awkward_dir):
    join_keys = ["magnitude_category", "cell_lat", "cell_lon"]
    events = run_reference_sql(awkward_dir, "located_events").query("magnitude_valid")
    end = events.event_datetime.max().floor("D").to_pydatetime() + timedelta(days=1)
    origin = end - timedelta(days=7)
    events[join_keys[1:]] = np.floor(
        events[["latitude", "longitude"]] * CELLS_PER_DEGREE
    ).astype(int)
    forecast = queries.seismicity_forecast(spark, awkward_dir, origin).toPandas()
    holdout = events[events.event_datetime.between(origin, end, "left")].merge(
        forecast, "left", join_keys
    )

    scores = queries.forecast_backtest(spark, awkward_dir, end).toPandas()
    assert scores.observed_events.sum() == len(holdout) > 0
    for score in scores.itertuples():
        cell_rates, rates_at_events = (
            df.expected_events[df.magnitude_category == score.magnitude_category]
            for df in (forecast, holdout)
        )
        assert (score.observed_events, score.unforecast_events) == (
            len(rates_at_events),
            rates_at_events.isna().sum(),
        )
        assert score.expected_events == pytest.approx(cell_rates.sum())
        assert score.gain_per_event == pytest.approx(
            np.log(rates_at_events / cell_rates.mean()).mean(), nan_ok=True
        )


def test_mistyped_year_does_not_lower_forecast_rate(spark):
    hour_offsets = np.random.default_rng(0).uniform(0, 2400, 500).tolist()
    rows = [
        make_raw_row(str(offset), NOON - timedelta(hours=offset))
        for offset in hour_offsets
    ]
    model = SelfExcitingModel.fit(
        fact(spark, *rows, make_raw_row("mistyped", utc(1926, 3, 1))), NOON
    )
    assert model.forecast().toPandas().expected_events.sum() == pytest.approx(
        35, rel=0.1
    )


def test_forecast_recovers_simulated_triggering_rates(spark):
    """Simulate strong events at random times in 20 locations, each with 10 small aftershocks."""
    rng = np.random.default_rng(0)
    rows = []

    def add_event(location: int, hours_ago: float, magnitude: float) -> None:
        event_time = NOON - timedelta(hours=float(hours_ago))
        rows.append(
            make_raw_row(
                str(len(rows)), event_time, magnitude, at=f"0.2,{3 * location}.2"
            )
        )

    for location in range(20):
        for hours_ago in rng.uniform(0, 2400, 30):
            add_event(location, hours_ago, 3.0)
        for hours_ago in rng.uniform(200, 2400, 3):
            add_event(location, hours_ago, 6.5)
            for delay in rng.uniform(6, 70, 10):
                add_event(location, hours_ago - delay, 3.0)
    add_event(0, 1, 6.5)

    model = SelfExcitingModel.fit(fact(spark, *rows), NOON)
    assert model.offspring()[("strong",)] == pytest.approx(10, rel=0.2)
    assert model.offspring()[SIZE_GROUPS[0]] < 0.15
    minor_rows = (
        model.forecast()
        .where("cell_lat = 0 AND magnitude_category = 'minor'")
        .collect()
    )
    expected_by_cell = {row.cell_lon: row.expected_events for row in minor_rows}
    assert expected_by_cell[6] == pytest.approx(7 * 60 / 100, rel=0.3)
    assert expected_by_cell[0] - expected_by_cell[6] == pytest.approx(10, rel=0.3)
