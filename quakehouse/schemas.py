"""Input table schemas and feed field mappings."""

# Maps each feed record key to its string column.
RECORD_FIELDS = {
    "DateTime": "datetime_text",
    "Coordinates": "coordinates",
    "Magnitude": "magnitude_text",
    "Kedalaman": "kedalaman",
    "Wilayah": "wilayah",
    "Dirasakan": "dirasakan",
}

# Free-text fields that default to '' when missing from a record.
OPTIONAL_FIELDS = ("Wilayah", "Dirasakan")

FEED_SOURCES = """
    feed_id BIGINT, source_url STRING, freshness_warn_hours DOUBLE, freshness_fail_hours DOUBLE
"""

FEED_POLLS = """
    poll_id BIGINT, feed_id BIGINT, polled_at TIMESTAMP, source_url STRING, http_status INT,
    response_body STRING
"""

SNAPSHOT_FILES = "file_path STRING, file_text STRING"

FEED_RECORDS = """
    delivery_id BIGINT, record_pos INT, feed_id BIGINT, ingestion_time TIMESTAMP,
    source_file STRING, datetime_text STRING, coordinates STRING, magnitude_text STRING,
    kedalaman STRING, wilayah STRING, dirasakan STRING
"""

RAW_EVENTS = """
    event_id STRING, datetime TIMESTAMP, coordinates STRING, magnitude DOUBLE, depth_km DOUBLE,
    wilayah STRING, dirasakan STRING, ingestion_time TIMESTAMP, ingestion_date DATE,
    source_file STRING
"""

RAW_COLUMNS = tuple(field.split()[0] for field in RAW_EVENTS.split(","))

MODEL_RUNS = "run_id BIGINT, run_time TIMESTAMP"

BACKFILL_REQUESTS = "request_id BIGINT, date_from DATE, date_to DATE"

CHECK_RULES = """
    rule_id BIGINT, rule_kind STRING, column_name STRING, accepted_values ARRAY<STRING>,
    min_value DOUBLE, max_value DOUBLE
"""
