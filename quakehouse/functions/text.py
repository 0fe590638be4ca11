"""Parsers for the two free-text fields: region descriptions and felt reports."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# The eight compass points in Indonesian, clockwise from north.
DIRECTIONS = (
    "utara",
    "timur laut",
    "timur",
    "tenggara",
    "selatan",
    "barat daya",
    "barat",
    "barat laut",
)

# The twelve levels of the Modified Mercalli intensity scale.
INTENSITIES = ("i", "ii", "iii", "iv", "v", "vi", "vii", "viii", "ix", "x", "xi", "xii")

_BEARING_PATTERN = (
    rf"\A\d+ km (?:{'|'.join(sorted(DIRECTIONS, key=len, reverse=True))}) "
)
_NUMERAL_PATTERN = "|".join(INTENSITIES)
_FELT_ENTRY_PATTERN = (
    rf"(?s)\A({_NUMERAL_PATTERN})(?: ?- ?({_NUMERAL_PATTERN}))? (.+)\z"
)


def normalize_text(text: Column) -> Column:
    """Lowercase and trim text, collapsing each run of whitespace to a single space."""
    return F.trim(F.regexp_replace(F.lower(text), r"[ \t\r\n]+", " "))


def region_name(description: Column) -> Column:
    """The place in a description such as ``37 km Barat Laut Oskel``, tidied."""
    return F.regexp_replace(normalize_text(description), _BEARING_PATTERN, "")


def mask_digit_runs(text: Column) -> Column:
    """Build a format mask by replacing each run of digits with a single ``9``."""
    return F.regexp_replace(text, "[0-9]+", "9")


def felt_entries(report: Column) -> Column:
    """Parse a report such as ``III-IV Oskel, II Varu`` into ``(place, intensity)`` structs.

    Intensity ranges resolve to their upper bound. Malformed entries are dropped.
    """
    scale = F.lit(list(INTENSITIES))

    def parse_entry(entry: Column) -> Column:
        start, end, place = (
            F.regexp_extract(F.trim(entry), _FELT_ENTRY_PATTERN, n) for n in (1, 2, 3)
        )
        intensity = F.greatest(
            F.array_position(scale, start), F.array_position(scale, end)
        )
        return F.struct(place.alias("place"), intensity.cast("int").alias("intensity"))

    entries = F.transform(F.split(normalize_text(report), ","), parse_entry)
    return F.filter(entries, lambda entry: entry["intensity"] > 0)
