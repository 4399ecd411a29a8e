"""Strict JSON object parsing that distinguishes missing fields from null and the number 1 from the string "1"."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from gazette.functions.text import ColumnOrName, column

STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def parse_object(content: ColumnOrName, fields: Sequence[str]) -> Column:
    """Parse ``fields`` as variants from UTF-8 bytes or a string; null unless the content is exactly one JSON object."""
    text = F.try_validate_utf8(column(content).cast("string"))
    # The parser ignores content after the first value. To detect it, wrap the input in an array and require
    # the next element to be a sentinel: the input's own digest, which the input cannot contain.
    sentinel = F.sha2(text, 256)
    schema = ", ".join(f"{name} variant" for name in fields)
    wrapped = F.format_string('[%s,{"_end":"%s"}]', text, sentinel)
    parsed = F.from_json(
        wrapped, f"array<struct<{schema}, _end string>>", STRICT_JSON_OPTIONS
    )
    return F.when(
        text.rlike(r"\A[ \t\r\n]*+\{") & (F.get(parsed, 1)["_end"] == sentinel),
        F.get(parsed, 0),
    )


def json_literal(field: ColumnOrName) -> Column:
    """Serialize a field as a JSON literal, such as ``null``, ``1`` or ``"1"``; null if the field is missing."""
    return F.to_json(field)


def string_value(field: ColumnOrName) -> Column:
    """Return the field's value if it is a JSON string, otherwise null."""
    return F.when(json_literal(field).startswith('"'), column(field).cast("string"))
