"""A small synthetic test dataset with many ties, boundary values and malformed strings."""

import hashlib
import json
import math
from datetime import date, datetime, timedelta, timezone
from itertools import product
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq

from quakehouse import schemas
from quakehouse.functions.times import utc

_SCHEMAS = {
    "feed_sources": schemas.FEED_SOURCES,
    "feed_polls": schemas.FEED_POLLS,
    "snapshot_files": schemas.SNAPSHOT_FILES,
    "feed_records": schemas.FEED_RECORDS,
    "raw_earthquake": schemas.RAW_EVENTS,
    "model_runs": schemas.MODEL_RUNS,
    "backfill_requests": schemas.BACKFILL_REQUESTS,
    "check_rules": schemas.CHECK_RULES,
}

_ARROW_TYPES = {
    "BIGINT": pa.int64(),
    "INT": pa.int32(),
    "DOUBLE": pa.float64(),
    "STRING": pa.string(),
    "DATE": pa.date32(),
    "TIMESTAMP": pa.timestamp("us", "UTC"),
    "ARRAY<STRING>": pa.list_(pa.string()),
}

_MAGNITUDES = [
    "2.9",
    "3",
    "4.0",
    "5.2",
    "6",
    "7.0",
    "8",
    "-1",
    "0",
    "10",
    "10.1",
    " 4.4\t",
    ".5e1",
]
_INVALID_NUMBERS = [
    "4,6",
    "NaN",
    "Infinity",
    "5f",
    "0x1p3",
    "1e999",
    "",
    "-",
    "1_0",
    "٥",
    None,
]
_DEPTHS = [
    "10 km",
    "10 km",
    "70 km",
    "300 km",
    "0 km",
    "-0 km",
    "-2 km",
    "12km",
    "5 km km",
    None,
]
_INVALID_TIMESTAMPS = [
    "2025-02-30T01:00:00Z",
    "2025-06-01 01:00:00Z",
    "2025-06-01T01:00:00Z\n",
    "",
    None,
]
_EDGE_CASE_COORDINATES = [
    "",
    "?",
    "-12.5",
    "0,0",
    "-0,0.0",
    "-11,95",
    "6,141,9",
    "110.3,-7.5",
    ",200",
]
_REGIONS = [
    "37 km Barat Laut Oskel",
    "5  KM\tbarat  OSKEL ",
    "9 km Timur Laut",
    "1 km utara 2 km utara Ö",
    "12 km Selatan ÖZELA",
    "özela",
    "7 km Tenggara",
    " ",
    "",
    None,
]
_FELT_REPORTS = [
    "II - III Oskel, ii OSKEL",
    "V Varu,IV-VI Özela , xiii nowhere",
    "XII-I varu",
    "ii - iii",
    "iv\n\tPulau  Kecil,,III",
    "IX- X Oskel",
    "tidak",
    "",
    None,
]
_MALFORMED_BODIES = [
    None,
    "",
    "<html>",
    "null",
    "5",
    "[]",
    "{}",
    "{} x",
    "{}{}",
    "{},{}",
    "{'Infogempa': {}}",
    '{"Infogempa": {}}',
    '{"Infogempa": null}',
    '{"Infogempa": []}',
    '{"Infogempa": "{}"}',
    '{"infogempa": {"gempa": [{}]}}',
    '{"Infogempa": {"Gempa": [{}]}}',
    '{"Infogempa": {"gempa": null}}',
    '{"Infogempa": {"gempa": {}}}',
    '{"Infogempa": {"gempa": "[]"}}',
    '{"Infogempa": {"gempa": [{}, null]}}',
    '{"Infogempa": {"gempa": [{}, 5]}}',
    '{"Infogempa": {"gempa": [[]]}}',
    '{"Infogempa": {"gempa": [{}]}}',
    '{"Infogempa": {"gempa": []}}',
    '{"Infogempa": {"gempa": []}',
    '{"Infogempa": {"gempa": []}}}',
    '[{"Infogempa": {}}]',
]
_EDGE_CASE_PATHS = [
    "ingestion_date=2025-06-31/a/earthquakes.json",
    "ingestion_date=2025-6-15/a/earthquakes.json",
    "ingestion_date=2025-06-15/earthquakes.json",
    "ingestion_date=2025-06-15//earthquakes.json",
    "ingestion_date=2025-06-15/a/b/earthquakes.json",
    "ingestion_date=2025-06-15/a/earthquakesXjson",
    "ingestion_date=2025-06-15/a/earthquakes.json\n",
    "x/ingestion_date=2025-06-15/a/earthquakes.json",
]

# Cluster centers for generated events: a hot spot, the date line, a pole and the origin.
_CENTERS = [(-4.2, 121.6)] * 4 + [
    (-20.0, 180.0),
    (89.9, 10.0),
    (0.0, 0.0),
    (5.9, 140.9),
]


def write_dataset(folder: Path, rows_by_table: dict[str, list[tuple]]) -> str:
    """Write every input table to ``folder`` as Parquet, including tables with no rows."""
    for name, ddl in _SCHEMAS.items():
        fields = map(str.split, ddl.split(","))
        schema = pa.schema(
            [(column, _ARROW_TYPES[sql_type]) for column, sql_type in fields]
        )
        rows = [dict(zip(schema.names, row)) for row in rows_by_table.get(name, [])]
        pq.write_table(pa.Table.from_pylist(rows, schema), folder / f"{name}.parquet")
    return str(folder)


def compute_event_id(time_text: str, coordinates: str) -> str:
    return hashlib.sha256((time_text + coordinates).encode()).hexdigest()[:16]


def tables(seed: int) -> dict[str, list[tuple]]:
    """Generate rows for all input tables, keyed by table name."""
    generator = _TableGenerator(Random(seed))
    return {
        "feed_sources": [
            (1, "u1", None, None),
            (2, "u2", 0.0, 900.0),
            (3, "ü", 900.0, None),
        ]
        + [(9, "silent", 1.0, 2.0)],
        "feed_polls": generator.polls(),
        "snapshot_files": generator.files(),
        "feed_records": generator.records(),
        "raw_earthquake": generator.raw(),
        "model_runs": list(enumerate(generator.moment(3, 28) for _ in range(60))),
        "backfill_requests": generator.requests(),
        "check_rules": generator.rules(),
    }


def generate_extreme_tables(seed: int) -> dict[str, list[tuple]]:
    """Extend ``tables`` with extreme numeric values and far-past and far-future timestamps."""
    rows = tables(seed)
    times = [
        utc(1500, 3, 1),
        utc(1582, 10, 10),
        utc(1969, 12, 31, 23, 59),
        utc(2205, 1, 1),
    ]
    numbers = [math.nan, -0.0, 1e300, 6.999999999, 7.0]
    locations = ["90,180", "-90,-180", "1e400,1", "1e300,-1e300", "1e-320,120"]
    ingestion_time = utc(2025, 6, 29)
    for n, (time, number, coordinates) in enumerate(product(times, numbers, locations)):
        lineage = (ingestion_time, time.date(), "stored")
        rows["raw_earthquake"].append(
            (f"x{n}", time, coordinates, number, number, None, None, *lineage)
        )
        text_fields = (
            time.isoformat(),
            coordinates,
            str(number),
            f"{number} km",
            None,
            None,
        )
        rows["feed_records"].append(
            (-(2**63), n, 2**63 - 1, ingestion_time, "file", *text_fields)
        )
    return rows


class _TableGenerator:
    def __init__(self, rng: Random):
        self.random, self.pick = rng, rng.choice
        self.events = sorted(
            (self.moment(0, 31), self.coordinates()) for _ in range(150)
        )

    def sometimes(self, probability: float, alternatives: list, default):
        return (
            self.pick(alternatives) if self.random.random() < probability else default
        )

    def moment(self, first_day: float, last_day: float) -> datetime:
        """Return a random timestamp on or near an hour or day boundary.

        ``first_day`` and ``last_day`` are offsets in days from 2025-06-01.
        """
        hours = self.random.randint(int(first_day * 24), int(last_day * 24))
        hours -= hours % self.pick([1, 2, 12, 24])
        jitter = self.sometimes(0.3, [1, -1, 18_000_000, 17_999_999], 0)
        return utc(2025, 6, 1) + timedelta(hours=hours, microseconds=jitter)

    def coordinates(self) -> str:
        lat, lon = (
            degrees + self.random.randint(-6, 6) / 16 for degrees in self.pick(_CENTERS)
        )
        return self.sometimes(
            0.08, _EDGE_CASE_COORDINATES, f"{lat},{lon - 360 * (lon > 180)}"
        )

    def record(self, now: datetime, error_rate: float) -> dict:
        nearby_events = [
            event
            for event in self.events
            if -3 < (now - event[0]).total_seconds() / 3600 < 40
        ]
        time, coordinates = self.sometimes(
            0.67, nearby_events or self.events, self.events[0]
        )
        tz = timezone(timedelta(hours=self.sometimes(0.1, [7, -3.5], 0)))
        return {
            "DateTime": self.sometimes(
                error_rate, _INVALID_TIMESTAMPS, time.astimezone(tz).isoformat()
            ),
            "Coordinates": self.sometimes(error_rate, [None], coordinates),
            "Magnitude": self.sometimes(
                error_rate, _INVALID_NUMBERS, self.sometimes(0.5, _MAGNITUDES, "5.0")
            ),
            "Kedalaman": self.sometimes(0.5, _DEPTHS, None),
            "Wilayah": self.pick(_REGIONS),
            "Dirasakan": self.pick(_FELT_REPORTS),
        }

    def json_records(self, now: datetime) -> list[dict]:
        extra_fields = [
            {"Jam": None},
            {"jam": [1]},
            {"x": {"y": 1.5}},
            {"ok": True},
            {"Magnitude": 6.5},
        ]
        records = [self.record(now, 0.01) for _ in range(self.random.randint(0, 5))]
        for record in records:
            record.update(self.sometimes(0.2, extra_fields, {}))
            record.pop(self.sometimes(0.1, list(schemas.RECORD_FIELDS), None), None)
        return records

    def polls(self) -> list[tuple]:
        rows = []
        for poll_id, malformed_body in enumerate([*_MALFORMED_BODIES, *[False] * 90]):
            time = self.moment(26, 30.5)
            valid_body = json.dumps({"Infogempa": {"gempa": self.json_records(time)}})
            status = (
                200
                if malformed_body is not False
                else self.sometimes(0.2, [None, 399, 400, 503], 200)
            )
            feed_id = self.pick([1, 1, 1, 2, 3, -4])
            body = valid_body if malformed_body is False else malformed_body
            rows.append((poll_id, feed_id, time, 'u"}', status, body))
        rows.append((999, 5, utc(2025, 6, 30), "u5", 500, None))
        return rows + self.random.choices(rows, k=15)

    def files(self) -> list[tuple]:
        invalid_overrides = [
            {"record_count": "3"},
            {"record_count": 2.0},
            {"record_count": None},
            {"records": None},
            {"records": {}},
            {"records": [None]},
            {"ingestion_time": "2025-06-15"},
            {"source_url": 5},
        ]
        paths = [
            f"ingestion_date=2025-06-{day:02d}/{feed}/earthquakes.json"
            for day in (9, 10, 11, 15, 16, 20, 24, 25)
            for feed in (
                "feed_id=1",
                "feed_id=10",
                "feed_id=1 ",
                "Z",
                "é",
                "～",
                "\U0001f30b",
            )
        ]
        rows = []
        for path in paths + _EDGE_CASE_PATHS:
            time = self.moment(12, 18)
            records = self.json_records(time)
            envelope = {
                "ingestion_time": time.isoformat(),
                "record_count": 3,
                "records": records,
            }
            text = json.dumps(
                envelope | self.sometimes(0.3, invalid_overrides, {}), indent=2
            )
            rows.append(
                (path, self.sometimes(0.1, [None, "", text[:-1], text + text], text))
            )
        return rows

    def records(self) -> list[tuple]:
        rows = []
        for delivery_id in range(200):
            feed_id = self.pick([1, 1, 1, 2, 3, -4])
            time = self.moment(0, 31)
            for position in range(self.random.randint(1, 7)):
                feed_id = self.sometimes(0.02, [2], feed_id)
                text_fields = self.record(time, 0.04).values()
                rows.append(
                    (
                        delivery_id,
                        position,
                        feed_id,
                        time,
                        f"file {delivery_id}",
                        *text_fields,
                    )
                )
        return rows + self.random.choices(rows, k=60) + rows[:1] * 100

    def raw(self) -> list[tuple]:
        feed_event_ids = dict.fromkeys(
            compute_event_id(time.isoformat(), coordinates)
            for time, coordinates in self.events[::2]
        )
        burst_starts = [self.moment(-45, 28) for _ in range(12)]
        rows = []
        for event_id in [
            *feed_event_ids,
            *[f"{self.pick('aZé')}{n}" for n in range(900)],
        ]:
            offset_seconds = self.sometimes(0.5, [1, 2, 3, 6, 12, 24, 25], 0) * 3600
            time = self.pick(burst_starts) + timedelta(
                seconds=offset_seconds + self.random.randint(0, 8) * 5
            )
            magnitude = self.sometimes(
                0.1, [-1, 0, 10, 99.9], self.random.randint(6, 16) / 2
            )
            depth = self.pick(
                [None, 0.0, -2.0, 10.0, 33.0, 70.0, 300.0, math.nan, math.inf]
            )
            text_fields = (self.pick(_REGIONS), self.pick(_FELT_REPORTS))
            ingestion_time = self.moment(-20, 27)
            lineage = (ingestion_time, ingestion_time.date(), "stored")
            rows.append(
                (
                    event_id,
                    time,
                    self.coordinates(),
                    magnitude,
                    depth,
                    *text_fields,
                    *lineage,
                )
            )
        return rows

    def requests(self) -> list[tuple]:
        date_bounds = [
            None,
            date(1, 1, 1),
            date(2025, 6, 10),
            date(2025, 6, 17),
            date(9999, 12, 31),
        ]
        return [(n, date_bounds[n // 5], date_bounds[n % 5]) for n in range(25)]

    def rules(self) -> list[tuple]:
        rule_types = ["not_null", "unique", "accepted_values", "range", "Range"]
        columns = [
            "wilayah",
            "depth_category",
            "depth_km",
            "magnitude",
            "event_datetime",
        ]
        columns += ["event_date", "depth_valid", "Magnitude", "no such`column"]
        accepted_values = [None, [], [None], ["deep", None, "deep", "Shallow", ""]]
        bounds = [None, 0.0, 70.0, math.nan]
        pick = self.pick
        return [
            (
                n,
                rule_types[n % 5],
                columns[n % 9],
                pick(accepted_values),
                pick(bounds),
                pick(bounds),
            )
            for n in range(135)
        ]
