"""Strict conversions from strings. Each returns null where Spark's built-in cast would guess or be lenient.

None of them depends on the session's time zone or ANSI mode.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from gazette.functions.rules import map_code
from gazette.functions.text import ColumnOrName, column, matches_fully

PORTAL_TIMEZONE = "Europe/Zurich"
SECONDS_PER_DAY = 86_400

# Maps the type names that sheets may declare to Spark types.
DECLARED_TYPES = {
    "TEXT": "string",
    "INTEGER": "bigint",
    "DECIMAL": "double",
    "REAL": "double",
    "DOUBLE": "double",
    "NUMERIC": "double",
    "BOOLEAN": "boolean",
    "DATE": "date",
    "DATETIME": "timestamp_ntz",
}
UNSUPPORTED = "unsupported"

INTEGER = "[+-]?[0-9]++"
NUMBER = r"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?"
TRUE_WORDS = "true|t|yes|y|1"
FALSE_WORDS = "false|f|no|n|0"
BOOLEAN = f"(?i:{TRUE_WORDS}|{FALSE_WORDS})"
DATE = "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
TIME = "(?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"
OFFSET = "(?:Z|[+-](?:(?:0[0-9]|1[0-7]):[0-5][0-9]|18:00))"
INSTANT = f"{DATE}T{TIME}{OFFSET}"


def cast_matching(text: ColumnOrName, pattern: str, spark_type: str) -> Column:
    """Cast a string to ``spark_type``; null unless it fully matches the pattern and the cast succeeds."""
    text = column(text)
    return F.when(matches_fully(text, pattern), text.try_cast(spark_type))


def to_integer(text: ColumnOrName) -> Column:
    return cast_matching(text, INTEGER, "bigint")


def to_number(text: ColumnOrName) -> Column:
    """Parse a finite double. Overflow needs an exponent or hundreds of digits, so plain decimals skip that check."""
    text = column(text)
    number = text.try_cast("double")
    is_plain_decimal = matches_fully(text, r"[+-]?[0-9]{1,300}+(?:\.[0-9]*+)?")
    return F.when(
        is_plain_decimal
        | (matches_fully(text, NUMBER) & (F.abs(number) < float("inf"))),
        number,
    )


def to_boolean(text: ColumnOrName) -> Column:
    return cast_matching(text, BOOLEAN, "boolean")


def to_date(text: ColumnOrName) -> Column:
    """Parse a valid calendar date in YYYY-MM-DD format."""
    return cast_matching(text, DATE, "date")


def to_datetime(text: ColumnOrName) -> Column:
    """Parse a timestamp without a time zone."""
    return cast_matching(text, rf"{DATE}[T ]{TIME}(?:\.[0-9]{{1,6}})?", "timestamp_ntz")


def to_instant(text: ColumnOrName) -> Column:
    """Parse a second-precision timestamp with ``Z`` or an explicit UTC offset."""
    return cast_matching(text, INSTANT, "timestamp")


CONVERSIONS = {
    "bigint": to_integer,
    "double": to_number,
    "boolean": to_boolean,
    "date": to_date,
    "timestamp_ntz": to_datetime,
}


def column_type(declared_type: ColumnOrName) -> Column:
    """Map a declared type (case-insensitive) to its Spark type name, or ``unsupported``."""
    return F.coalesce(
        map_code(F.upper(declared_type), DECLARED_TYPES), F.lit(UNSUPPORTED)
    )


def convert(text: Column, spark_type: str) -> Column:
    """Convert a raw cell to ``spark_type``, trimming surrounding spaces for all types except string."""
    return text if spark_type == "string" else CONVERSIONS[spark_type](F.trim(text))


def to_local_timestamp(instant: ColumnOrName, timezone: str) -> Column:
    """Convert an instant to local time in ``timezone``, truncated to whole seconds."""
    seconds = F.unix_seconds(F.from_utc_timestamp(instant, timezone))
    return F.timestamp_add("SECOND", seconds, F.lit("1970-01-01").cast("timestamp_ntz"))


def to_portal_date(instant: ColumnOrName) -> Column:
    """Convert an instant to a date in the portal's time zone."""
    return to_local_timestamp(instant, PORTAL_TIMEZONE).cast("date")
