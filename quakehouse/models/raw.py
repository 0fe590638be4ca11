"""Parse delivered text records into typed raw rows. Shared by live loads, replay and streaming."""

from collections.abc import Sequence
from datetime import datetime
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quakehouse.functions.parsing import (
    event_identity,
    event_key,
    parse_depth,
    parse_number,
    parse_time,
)
from quakehouse.functions.times import DAY, HOUR, SECOND, instant, add_micros, utc_date
from quakehouse.operators.frames import latest_by
from quakehouse.operators.reuse import with_pushdown_barrier
from quakehouse.operators.sizing import split_oversized_partitions
from quakehouse.schemas import RAW_COLUMNS

# Deduplication key: rows of the flat archive that match on these columns are duplicates.
RECORD_KEY = ("delivery_id", "record_pos")
LOAD_ORDER = ("ingestion_time", *RECORD_KEY)

_EVENT_TEXT_COLUMNS = ("datetime_text", "coordinates")

# UTC offset suffixes used by the feeds, most common first, mapped to hours ahead of UTC.
_COMMON_UTC_OFFSETS = {"+07:00": 7, "+00:00": 0, "Z": 0, "+08:00": 8, "+09:00": 9}


def with_typed_values(records: DataFrame) -> DataFrame:
    """Add the typed raw columns and an ``accepted`` flag. Rejected records get a null ``event_id``.

    ``ingestion_date`` defaults to the UTC date of ``ingestion_time`` if the column is missing.
    """
    parsed = with_pushdown_barrier(
        records,
        datetime=parse_time(F.col("datetime_text")),
        magnitude=parse_number(F.col("magnitude_text")),
    )
    is_accepted = (
        F.col("datetime").isNotNull()
        & F.col("coordinates").isNotNull()
        & F.col("magnitude").isNotNull()
    )
    derived_cols = {
        "accepted": is_accepted,
        "event_id": F.when(is_accepted, _key()),
        "depth_km": parse_depth(F.col("kedalaman")),
    }
    if "ingestion_date" not in records.columns:
        derived_cols["ingestion_date"] = utc_date("ingestion_time")
    return parsed.withColumns(derived_cols)


def normalize(records: DataFrame) -> DataFrame:
    """Return accepted records with their delivery metadata followed by the ten raw columns."""
    excluded_cols = {"datetime_text", "magnitude_text", "kedalaman", *RAW_COLUMNS}
    metadata_cols = [name for name in records.columns if name not in excluded_cols]
    return (
        with_typed_values(records)
        .where("accepted")
        .select(*metadata_cols, *RAW_COLUMNS)
    )


def rejected(records: DataFrame) -> DataFrame:
    """Return the distinct records that ``normalize`` rejects, with all their ``reasons``."""

    def rejection_reason(source_col: str, parsed_col: str) -> Column:
        return F.when(F.col(source_col).isNull(), f"{source_col} is null").when(
            F.col(parsed_col).isNull(), f"{source_col} is malformed"
        )

    reasons = F.concat_ws(
        "; ",
        rejection_reason("datetime_text", "datetime"),
        rejection_reason("coordinates", "coordinates"),
        rejection_reason("magnitude_text", "magnitude"),
    )
    rejected_records = with_typed_values(records).where(~F.col("accepted"))
    return rejected_records.select(
        *records.columns, reasons.alias("reasons")
    ).distinct()


def filter_by_ingestion_time(
    rows: DataFrame, after: datetime | None = None, until: datetime | None = None
) -> DataFrame:
    """Keep rows where ``after < ingestion_time <= until``. ``None`` leaves that side unbounded."""
    if after is not None:
        rows = rows.where(F.col("ingestion_time") > instant(after))
    if until is not None:
        rows = rows.where(F.col("ingestion_time") <= instant(until))
    return rows


def get_latest_events(records: DataFrame, as_of: datetime | None = None) -> DataFrame:
    """Return a raw row per archived event: its latest accepted record ingested by ``as_of``."""
    ingested = split_oversized_partitions(
        filter_by_ingestion_time(records, until=as_of), _EVENT_TEXT_COLUMNS
    )
    normalized = normalize(ingested).select(*RAW_COLUMNS, *RECORD_KEY)
    return latest_by(normalized, ["event_id"], LOAD_ORDER).select(*RAW_COLUMNS)


def get_latest_validated_events(accepted: DataFrame, order: Sequence[str]) -> DataFrame:
    """Return the latest raw row per event from validated records, deduplicating before parsing."""
    keyed = accepted.withColumn("event_id", _key())
    return with_typed_values(latest_by(keyed, ["event_id"], order)).select(*RAW_COLUMNS)


def has_irreproducible_key() -> Column:
    """Flag raw rows whose key cannot be recomputed from their timestamp and coordinates.

    Only the common UTC offsets are tried. A reproducible key hashes the timestamp, so its event
    can never be delivered with a different date.
    """

    def key_for_offset(offset: str, hours: int) -> Column:
        local_time = add_micros("datetime", hours * HOUR)
        seconds_of_day = F.pmod(F.unix_micros(local_time), F.lit(DAY)) / SECOND
        time_of_day = F.lit("1970-01-01").cast("timestamp_ntz") + F.make_dt_interval(
            secs=seconds_of_day
        )
        text = F.concat(
            utc_date(local_time).cast("string"),
            F.date_format(time_of_day, "'T'HH:mm:ss"),
        )
        return event_key(event_identity(F.concat(text, F.lit(offset)), "coordinates"))

    matches = [
        F.col("event_id").eqNullSafe(key_for_offset(*item))
        for item in _COMMON_UTC_OFFSETS.items()
    ]
    return ~reduce(or_, matches)


def _key() -> Column:
    return event_key(event_identity(*_EVENT_TEXT_COLUMNS))
