"""Feed data profiling: field violations, schema drift and unparseable values."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quakehouse.functions import parsing
from quakehouse.functions.documents import json_type
from quakehouse.functions.text import mask_digit_runs
from quakehouse.schemas import RECORD_FIELDS
from quakehouse.sources.polls import (
    RECORDS_KEY,
    WRAPPER_KEY,
    is_valid_response,
    with_records,
)


def find_field_violations(polls_df: DataFrame) -> DataFrame:
    """Find ``absent``, ``null`` or ``malformed`` fields that make live ingestion reject a poll."""
    record = F.col("record")

    def validate_field(field: str, nullable: bool = False, parser=None) -> Column:
        value = record[field]
        problem = F.when(~F.map_contains_key(record, field), "absent")
        if not nullable:
            problem = problem.when(value.isNull(), "null")
        if parser:
            problem = problem.when(parser(value).isNull(), "malformed")
        return F.struct(
            F.lit(field).alias("field"),
            problem.alias("problem"),
            value.alias("field_value"),
        )

    field_checks = F.array(
        validate_field("DateTime", parser=parsing.parse_time),
        validate_field("Coordinates"),
        validate_field("Magnitude", parser=parsing.parse_number),
        validate_field("Kedalaman", nullable=True),
    )
    return (
        with_records(polls_df)
        .select("poll_id", F.posexplode("records").alias("record_pos", "record"))
        .select("poll_id", "record_pos", F.inline(field_checks))
        .where(F.col("problem").isNotNull())
        .distinct()
    )


def profile_field_drift(polls_df: DataFrame) -> DataFrame:
    """Return record and feed counts and first/last seen per field and JSON type in valid polls."""
    schema = f"{WRAPPER_KEY} STRUCT<{RECORDS_KEY}: ARRAY<MAP<STRING, VARIANT>>>"
    records = F.from_json("response_body", schema)[WRAPPER_KEY][RECORDS_KEY]
    fields_df = (
        with_records(polls_df.distinct())
        .where(is_valid_response())
        .select("feed_id", "polled_at", F.explode(records).alias("record"))
        .select("feed_id", "polled_at", F.explode("record").alias("field", "value"))
    )
    return (
        fields_df.groupBy("field", json_type(F.col("value")).alias("json_type"))
        .agg(
            F.count("*").alias("records"),
            F.count_distinct("feed_id").alias("feeds"),
            F.min("polled_at").alias("first_seen"),
            F.max("polled_at").alias("last_seen"),
        )
        .withColumn("is_known", F.col("field").isin(list(RECORD_FIELDS)))
    )


def profile_unparsed_formats(records_df: DataFrame) -> DataFrame:
    """Profile the formats of unparseable values, including those that silently become null."""
    parsers = {
        "datetime_text": parsing.parse_time,
        "coordinates": lambda text: parsing.parse_latitude(text)
        + parsing.parse_longitude(text),
        "magnitude_text": parsing.parse_number,
        "kedalaman": parsing.parse_depth,
    }
    failures = [
        F.struct(
            F.lit(name).alias("column_name"),
            F.when(parser(F.col(name)).isNull(), F.col(name)).alias("text"),
        )
        for name, parser in parsers.items()
    ]
    return (
        records_df.select(
            "delivery_id", "record_pos", "feed_id", F.inline(F.array(*failures))
        )
        .where(F.col("text").isNotNull())
        .distinct()
        .groupBy("column_name", mask_digit_runs(F.col("text")).alias("shape"))
        .agg(
            F.count("*").alias("records"),
            F.count_distinct("feed_id").alias("feeds"),
            F.min("text").alias("example"),
        )
    )
