"""The portal's CSV dialect: ``;`` as the delimiter, ``"`` as the quote character, ``""`` as an escaped quote.

Spark's CSV reader needs one schema for all files, repairs malformed quoting and renames duplicate headers.
Schemas vary between deliveries and errors must be reported, so records are parsed with column expressions instead.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from gazette.functions.text import ColumnOrName, column, matches_fully, replace_each

BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"

# Possessive quantifiers keep matching linear and avoid stack overflows on long fields.
QUOTED_TEXT = '[^"]*+(?:""[^"]*+)*+'
PLAIN_TEXT = '[^";]*+'
FIELD = f'(?:"{QUOTED_TEXT}"|{PLAIN_TEXT})'
RECORD = f"{FIELD}(?:;{FIELD})*+"


def strip_byte_order_mark(text: ColumnOrName) -> Column:
    text = column(text)
    return F.when(text.startswith(BYTE_ORDER_MARK), F.substr(text, F.lit(2))).otherwise(
        text
    )


def split_escaped(text: ColumnOrName) -> Column:
    """Split a record into fields without enclosing quotes ('' if empty); null if quoting or UTF-8 is invalid.

    Embedded quotes stay doubled. Deferring them to ``unescape`` avoids a higher-order function here, which
    keeps everything from the scan to the cells in whole-stage codegen.
    """
    text = column(text)
    field_pattern = F.lit(f'"?+((?<="){QUOTED_TEXT}|{PLAIN_TEXT})"?+;')
    regex_fields = F.regexp_extract_all(F.concat(text, F.lit(";")), field_pattern, 1)
    fields = F.when(~text.contains('"'), F.split(text, ";")).when(
        matches_fully(text, RECORD), regex_fields
    )
    return F.when(F.is_valid_utf8(text), fields)


def unescape(field: ColumnOrName) -> Column:
    """Unescape the doubled quotes in a field returned by ``split_escaped``."""
    return replace_each(field, {'""': '"'})


def split_record(text: ColumnOrName) -> Column:
    """Split a record into unescaped fields; null if its quoting is malformed."""
    return F.transform(split_escaped(text), unescape)


def quote_if_needed(text: Column) -> Column:
    quoted = F.concat(F.lit('"'), replace_each(text, {'"': '""'}), F.lit('"'))
    return F.when(text.rlike('[;"\r\n]'), quoted).otherwise(text)


def join_record(fields: list[Column]) -> Column:
    """Join already quoted fields into a record, writing nulls as empty fields."""
    return F.array_join(F.array(*fields), ";", "")


def canonical_record(text: ColumnOrName) -> Column:
    """Strip redundant quotes so that records are equal iff their fields are. Malformed records are unchanged."""
    text = column(text)
    normalized = F.regexp_replace(
        text, rf'\G(?:"({PLAIN_TEXT})"|({FIELD}))(;|\z)', "$1$2$3"
    )
    return F.when(
        text.contains('"') & matches_fully(text, RECORD), normalized
    ).otherwise(text)
