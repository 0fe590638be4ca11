"""Test column functions against hand-computed values. Malformed inputs are synthetic."""

from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F

from quakehouse.functions import classes, parsing, text, times
from quakehouse.functions.documents import parse_object
from quakehouse.functions.times import utc
from quakehouse.operators.frames import create_local_df


@pytest.fixture
def check(spark):
    def assert_column_results(column_func, input_type: str, expected: dict) -> None:
        input_df = create_local_df(
            spark, [(value,) for value in expected], f"value {input_type}"
        )
        results = input_df.select(column_func(F.col("value"))).toArrow()[0].to_pylist()
        assert dict(zip(expected, results)) == expected

    return assert_column_results


def test_parse_number_accepts_only_finite_decimals(check):
    valid_cases = {"5.2": 5.2, " +4.\t\r\n": 4.0, "-.5": -0.5, "1E2": 100.0, "007": 7.0}
    invalid_inputs = [
        "4,6",
        "5f",
        "5d",
        "0x1p3",
        "NaN",
        "inf",
        "1e999",
        "1e",
        ".",
        "",
        "5\f",
        "٥",
        None,
    ]
    check(parsing.parse_number, "STRING", valid_cases | dict.fromkeys(invalid_inputs))


def test_parse_time_requires_valid_date_time_and_offset(check):
    valid_cases = {
        "2026-04-01T06:00:00+07:00": utc(2026, 3, 31, 23),
        "2024-02-29T00:00:00.000001Z": utc(2024, 2, 29) + timedelta(microseconds=1),
    }
    invalid_inputs = [
        "2026",
        "06:00:00",
        "2026-04-01T06:00:00",
        "2026-02-29T06:00:00Z",
        "2026-04-01T24:00:00Z",
        "2026-04-01T06:00:00.1234567Z",
        "2026-04-01T06:00:00Z\n",
        "0000-01-01T00:00:00Z",
    ]
    check(parsing.parse_time, "STRING", valid_cases | dict.fromkeys(invalid_inputs))


def test_parse_depth_rejects_malformed_unit_suffix(check):
    depths = {
        "15 km": 15.0,
        "15": 15.0,
        " 82 km ": 82.0,
        "15km": None,
        "15 KM": None,
        "": None,
    }
    check(parsing.parse_depth, "STRING", depths)


def test_coordinates_are_parsed_independently(check):
    check(
        lambda value: F.array(
            parsing.parse_latitude(value), parsing.parse_longitude(value)
        ),
        "STRING",
        {
            "-7.5, 110.3,9": [-7.5, 110.3],
            "-12.5": [-12.5, None],
            "x,1": [None, 1.0],
            ",,3": [None, None],
        },
    )


def test_event_key_hashes_raw_timestamp_string(check):
    check(
        lambda value: parsing.event_key(
            parsing.event_identity(value, F.lit("-7.5,110.3"))
        ),
        "STRING",
        {
            "2026-04-01T06:00:00+07:00": "04b1fc613cb77c68",
            "2026-03-31T23:00:00+00:00": "163fdfbf86c6cd53",
            None: None,
        },
    )


def test_category_lower_bounds_are_inclusive(check):
    boundary_values = [2.9, 3.0, 4.0, 5.0, 6.0, 7.0, 8.0]
    check(
        classes.magnitude_category,
        "DOUBLE",
        dict(zip(boundary_values, classes.MAGNITUDE_CLASSES)),
    )
    check(classes.magnitude_category, "INT", {-1: "micro", 99: "great"})
    depths = {69.9: "shallow", 70.0: "intermediate", 300.0: "deep", None: "deep"}
    check(classes.depth_category, "DOUBLE", depths)


def test_validates_magnitude_and_depth_ranges(check):
    check(
        classes.magnitude_valid,
        "DOUBLE",
        {-1.0: False, 0.0: True, 10.0: True, 10.1: False},
    )
    check(classes.depth_valid, "DOUBLE", {0.1: True, 0.0: False, None: None})


def test_datetime_functions_ignore_session_time_zone(check):
    late_evening = utc(2026, 3, 31, 23, 10)
    expected_dates = {
        late_evening: late_evening.date(),
        utc(1969, 12, 31, 1): date(1969, 12, 31),
    }
    check(times.utc_date, "TIMESTAMP", expected_dates)
    check(
        lambda t: times.local_date(t, "Asia/Jakarta"),
        "TIMESTAMP",
        {late_evening: date(2026, 4, 1)},
    )
    check(
        lambda t: times.hour_start(t, "+05:30"),
        "TIMESTAMP",
        {late_evening: utc(2026, 3, 31, 22, 30)},
    )


def test_region_name_strips_longest_bearing_prefix_once(check):
    regions = {
        " 37  KM Barat\tLaut ÖSKEL": "öskel",
        "9 km Timur Laut": "laut",
        "1 km Utara 2 km Utara X": "2 km utara x",
        "7 km Tenggara": "7 km tenggara",
    }
    check(text.region_name, "STRING", regions)


def test_parses_felt_reports(check):
    def make_felt_entries(*pairs):
        return [{"place": place, "intensity": intensity} for place, intensity in pairs]

    reports = {
        "II - III Oskel, xii-I Varu": make_felt_entries(("oskel", 3), ("varu", 12)),
        "ii - iii": make_felt_entries(("- iii", 2)),
        "XIII Oskel, IV, ": [],
        None: None,
    }
    check(text.felt_entries, "STRING", reports)


def test_unquoted_json_numbers_preserve_original_formatting(check):
    documents = {
        '{"Magnitude": 5.20}': "5.20",
        '{"Magnitude" :\n1e1 , "x": 2.50}': "1e1",
        '{"Magnitude":-0}': "-0",
        '{"Magnitude": 7}': "7",
        '{"Magnitude": "\\"Magnitude\\": 1.0,"}': '"Magnitude": 1.0,',
        '{"Magnitude": 05.2}': None,
    }
    check(
        lambda value: parse_object(value, "Magnitude: STRING")["Magnitude"],
        "STRING",
        documents,
    )


def test_parse_object_requires_single_complete_json_object(check):
    invalid_inputs = [
        "{} x",
        "{}{}",
        "{},{}",
        "{}]}",
        "[{}]",
        "null",
        '{"a": NaN}',
        '{"a": 1,}',
        "{",
    ]
    expected = {" {} \n": True} | dict.fromkeys(invalid_inputs, False)
    check(
        lambda value: parse_object(value, "a: STRING").isNotNull(), "STRING", expected
    )
