"""Parse landed feed responses and validate them for loading."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quakehouse.functions.documents import (
    RECORDS_TYPE,
    contains_only_objects,
    extract_json,
    parse_object,
    record_accepted,
    extract_record_fields,
)
from quakehouse.operators.reuse import with_pushdown_barrier

# Response format: {"Infogempa": {"gempa": [record, ...]}}.
WRAPPER_KEY = "Infogempa"
RECORDS_KEY = "gempa"

FIRST_ERROR_STATUS = 400
POLL_ORDER = ("polled_at", "poll_id")

# Poll outcomes, in evaluation order.
FAILED, BROKEN, EMPTY, REFUSED, LOADED = OUTCOMES = (
    "failed",
    "broken",
    "empty",
    "refused",
    "loaded",
)
USABLE_OUTCOMES = (EMPTY, LOADED)


def deduplicate_polls(polls: DataFrame) -> DataFrame:
    """Deduplicate polls. URLs and error bodies hold no records, so drop them before the shuffle."""
    body = F.when(_is_http_success(), F.col("response_body"))
    return polls.drop("source_url").withColumn("response_body", body).distinct()


def with_records(polls: DataFrame) -> DataFrame:
    """Add ``records`` parsed from the response body, or null for a failed or broken poll.

    A response missing a wrapper key is valid and empty. One that is truncated, is not JSON, or has
    a wrapper value of the wrong type is broken, and must never be treated as empty.
    """
    body = F.col("response_body")
    fields = f"{WRAPPER_KEY}: STRUCT<{RECORDS_KEY}: {RECORDS_TYPE}>"
    parsed = polls.withColumn(
        "_response", F.when(_is_http_success(), parse_object(body, fields))
    )

    response = F.col("_response")
    record_array = response[WRAPPER_KEY][RECORDS_KEY]
    is_wrapper_missing = ~F.array_contains(F.json_object_keys(body), WRAPPER_KEY)
    wrapper_keys = F.json_object_keys(F.get_json_object(body, f"$.{WRAPPER_KEY}"))
    is_key_missing = is_wrapper_missing | ~F.array_contains(wrapper_keys, RECORDS_KEY)
    records = F.when(contains_only_objects(record_array), record_array).when(
        response.isNotNull() & is_key_missing, F.array().cast(RECORDS_TYPE)
    )
    return with_pushdown_barrier(parsed, records=records).drop("_response")


def is_valid_response() -> Column:
    """Check whether a poll parsed by ``with_records`` has a valid, possibly empty, response."""
    return F.col("records").isNotNull()


def with_outcome(polls: DataFrame) -> DataFrame:
    """Add ``records``, ``replayable`` and ``outcome``.

    Loading is all-or-nothing per poll. A replay requires every record to pass validation; the live
    load also requires the depth key, though its value may be null.
    """
    records = F.col("records")
    validated = with_pushdown_barrier(
        with_records(polls), replayable=F.forall(records, record_accepted)
    )
    has_depth_keys = F.forall(
        records, lambda record: F.map_contains_key(record, "Kedalaman")
    )
    outcome = (
        _failure_outcome()
        .when(F.size(records) == 0, EMPTY)
        .when(F.col("replayable") & has_depth_keys, LOADED)
        .otherwise(REFUSED)
    )
    return validated.withColumn("outcome", outcome)


def explode_records(df: DataFrame, *keep_cols: Column | str) -> DataFrame:
    """Explode ``records`` into ``record_pos`` and the six text columns, retaining ``keep_cols``."""
    exploded = df.select(
        *keep_cols, F.posexplode("records").alias("record_pos", "_record")
    )
    return exploded.select("*", *extract_record_fields(F.col("_record"))).drop(
        "_record"
    )


def extract_poll_records(parsed: DataFrame) -> DataFrame:
    """Extract unvalidated text records from the valid polls in ``with_records`` output."""
    records = explode_records(parsed, "poll_id", "feed_id", "polled_at")
    key_cols = ["poll_id", "record_pos"]
    return records.select(
        *key_cols, *[name for name in records.columns if name not in key_cols]
    )


def bad_polls(parsed: DataFrame) -> DataFrame:
    """Return the failed or broken polls from ``with_records`` output."""
    return poll_problems(parsed.withColumn("outcome", _failure_outcome()))


def poll_problems(classified: DataFrame) -> DataFrame:
    """Return the failed, broken or refused polls from ``with_outcome`` output."""
    problems = classified.where(F.col("outcome").isin(FAILED, BROKEN, REFUSED))
    return problems.select(
        "poll_id", "feed_id", "polled_at", "http_status", "outcome"
    ).distinct()


def records_json() -> Column:
    """Return a valid poll's record array as JSON text, preserving keys, types and numbers."""
    array_json = extract_json(F.col("response_body"), f"$.{WRAPPER_KEY}.{RECORDS_KEY}")
    return F.coalesce(array_json, F.lit("[]"))


def _is_http_success() -> Column:
    return F.coalesce(F.col("http_status") < FIRST_ERROR_STATUS, F.lit(False))


def _failure_outcome() -> Column:
    return F.when(~_is_http_success(), FAILED).when(~is_valid_response(), BROKEN)
