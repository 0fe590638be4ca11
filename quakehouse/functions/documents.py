"""Strict JSON parsing and accessors for feed records stored as string maps.

Records are maps rather than structs because a map preserves unknown keys and distinguishes a
missing key from a null value.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from quakehouse.functions.parsing import has_required_fields
from quakehouse.schemas import OPTIONAL_FIELDS, RECORD_FIELDS

RECORDS_TYPE = "ARRAY<MAP<STRING, STRING>>"

# Envelope serialization options: explicit nulls and UTC timestamps with microsecond precision.
JSON_OUTPUT = {
    "ignoreNullFields": "false",
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSxxx",
}

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "fault",
}

_LOSSY_NUMBER_PATTERN = r":\s*+(?:-0|-?\d++[.eE])"
_NUMERIC_FIELD_PATTERN = (
    rf'("(?:{"|".join(RECORD_FIELDS)})"\s*+:\s*+)'
    r"(-?(?:0|[1-9]\d*+)(?:\.\d++)?(?:[eE][+-]?\d++)?)(?=\s*+[,}])"
)

# Captures the text before the next unquoted number (skipping string literals), then the number.
_NEXT_NUMBER_PATTERN = r'\G((?:[^"\d-]++|"(?:[^"\\]++|\\.)*+")*+)(-?\d[\d.eE+-]*+)'


def parse_object(text: Column, fields: str) -> Column:
    """Parse exactly one JSON object into a struct of ``fields``. Return null for any other input.

    ``from_json`` stops after the first value and returns partial results for malformed input.
    The text is therefore wrapped in two sentinels containing its own hash, which it cannot forge.
    The sentinels detect trailing content, and the corrupt-record column catches other errors.
    """
    sentinel = _hash_text(text)
    wrapped = F.concat(
        *[F.lit('{"items":[{"seal":"'), sentinel, F.lit('"},')],
        _quote_numeric_fields(text),
        *[F.lit(',{"seal":"'), sentinel, F.lit('"}]}')],
    )
    schema = f"items ARRAY<STRUCT<{fields}, seal: STRING>>, fault STRING"
    parsed = F.from_json(wrapped, schema, _STRICT_JSON_OPTIONS)

    def unwrap_object(wrapper: Column) -> Column:
        first, item, last = (F.get(wrapper["items"], i) for i in range(3))
        sentinels_match = (first["seal"] == sentinel) & (last["seal"] == first["seal"])
        is_valid = (
            wrapper["fault"].isNull()
            & (F.size(wrapper["items"]) == 3)
            & sentinels_match
        )
        return F.when(is_valid, item.dropFields("seal"))

    # Transform a single-element array so the parsed value can be reused without parsing it again.
    return F.get(F.transform(F.array(parsed), unwrap_object), 0)


def extract_json(text: Column, path: str) -> Column:
    """Extract the object or array at a JSON path, preserving the original number formatting.

    ``get_json_object`` would turn ``5.20`` into ``5.2``, so numbers are temporarily encoded as
    tagged strings.
    """
    tag = F.concat(F.lit('"#'), _hash_text(text), F.lit(" "))
    tagged_json = F.regexp_replace(
        text, _NEXT_NUMBER_PATTERN, F.concat(F.lit("$1"), tag, F.lit('$2"'))
    )
    tagged_number_pattern = F.concat(tag, F.lit('([^"]*)"'))
    return F.regexp_replace(
        F.get_json_object(tagged_json, path), tagged_number_pattern, "$1"
    )


def contains_only_objects(records: Column) -> Column:
    """Check whether a parsed record array is non-null and has no null elements."""
    return records.isNotNull() & F.forall(records, lambda record: record.isNotNull())


def record_accepted(record: Column) -> Column:
    """Check whether a record can be loaded into the raw table."""
    return has_required_fields(
        record["DateTime"], record["Coordinates"], record["Magnitude"]
    )


def extract_record_fields(record: Column) -> list[Column]:
    """Extract the six known fields of a record as string columns."""

    def get_field(field: str) -> Column:
        if field in OPTIONAL_FIELDS:
            return F.when(F.map_contains_key(record, field), record[field]).otherwise(
                ""
            )
        return record[field]

    return [get_field(field).alias(name) for field, name in RECORD_FIELDS.items()]


def json_type(value: Column) -> Column:
    """Return the JSON type name of a variant value."""
    spark_type = F.schema_of_variant(value)
    return (
        F.when(spark_type == "STRING", "string")
        .when(spark_type == "VOID", "null")
        .when(spark_type == "BOOLEAN", "boolean")
        .when(spark_type.startswith("OBJECT"), "object")
        .when(spark_type.startswith("ARRAY"), "array")
        .otherwise("number")
    )


def _hash_text(text: Column) -> Column:
    return F.xxhash64(text).cast("string")


def _quote_numeric_fields(text: Column) -> Column:
    """Quote numbers in the known fields so the parser does not turn ``5.20`` into ``5.2``.

    The replacement costs more than parsing, so a cheaper regex check skips it for most documents.
    """
    quoted = F.regexp_replace(text, _NUMERIC_FIELD_PATTERN, '$1"$2"')
    return F.when(text.rlike(_LOSSY_NUMBER_PATTERN), quoted).otherwise(text)
