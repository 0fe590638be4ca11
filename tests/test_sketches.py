"""Tests comparing sketch-based estimates with exact results."""

import pytest

from quakehouse.monitoring import queries
from tests.comparison import connect

NON_NULL_KEY_FILTER = "datetime_text IS NOT NULL AND coordinates IS NOT NULL"


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def run_exact_query(data_dir: str, sql: str) -> list[tuple]:
    with connect(data_dir) as conn:
        return conn.sql(sql).fetchall()


def test_approx_distinct_counts_are_within_five_percent(spark, data_dir):
    delivered = (
        "SELECT ingestion_time::DATE, datetime_text, coordinates FROM feed_records"
    )
    rows = run_exact_query(data_dir, delivered)
    estimates = queries.approx_distinct_events(spark, data_dir).collect()
    assert sorted(row.ingestion_date for row in estimates) == sorted(
        {row[0] for row in rows}
    )
    for day, delivered, *approx_counts in estimates:
        assert delivered == sum(row[0] == day for row in rows)
        for approx_count, window_days in zip(
            approx_counts, (1, 7, 10_000), strict=True
        ):
            distinct_keys = {
                row[1:]
                for row in rows
                if 0 <= (day - row[0]).days < window_days and None not in row
            }
            assert approx_count == pytest.approx(len(distinct_keys), rel=0.05, abs=2)


def test_approx_quantile_rank_error_is_within_half_a_percent(spark, data_dir):
    groups = run_exact_query(
        data_dir,
        """
        SELECT (event_month, measure), list(value)
        FROM (SELECT *, unnest([strftime(datetime, '%Y-%m'), 'all']) AS event_month
              FROM raw_earthquake UNPIVOT (value FOR measure IN (magnitude, depth_km)))
        WHERE if(measure = 'magnitude', value BETWEEN 0 AND 10, value > 0 AND isfinite(value))
        GROUP BY ALL
        """,
    )
    estimates = queries.approx_catalog_quantiles(spark, data_dir).collect()
    assert sorted(row[:2] for row in estimates) == sorted(dict(groups))
    for month, measure, n, *quantiles in estimates:
        values = dict(groups)[month, measure]
        assert n == len(values) and quantiles == sorted(quantiles)
        for probability, quantile in zip((0.1, 0.5, 0.9, 0.99), quantiles, strict=True):
            assert quantile in values
            assert (
                sum(value < quantile for value in values)
                <= (probability + 0.005) * n + 1
            )
            assert (
                sum(value <= quantile for value in values)
                >= (probability - 0.005) * n - 1
            )


def test_stuck_records_match_exact_heavy_hitters(spark, data_dir):
    heavy_hitters = run_exact_query(
        data_dir,
        f"""
        SELECT datetime_text, coordinates, count(*) AS n, sum(count(*)) OVER () AS total
        FROM feed_records WHERE {NON_NULL_KEY_FILTER} GROUP BY 1, 2 QUALIFY 500 * n >= total
        """,
    )
    assert heavy_hitters
    assert sorted(queries.approx_stuck_records(spark, data_dir).collect()) == sorted(
        heavy_hitters
    )
