"""Parse and validate the headers of delivered files, and derive column layouts from the valid ones."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gazette.functions.csv_fields import (
    split_escaped,
    split_record,
    strip_byte_order_mark,
)
from gazette.functions.rules import (
    explode_faults,
    first_violated_rule,
    find_first_struct,
    is_true,
)
from gazette.functions.text import first_duplicate_position, is_blank, null_if_blank
from gazette.operators.skew import DeliveryLookup, repartition_if_needed

HEADER_RECORD = 0


def is_header() -> Column:
    return F.col("record_no") == HEADER_RECORD


def read_headers(records: DataFrame) -> DataFrame:
    """Return each file's raw ``header_text`` and parsed ``names``, which are null if the quoting is invalid."""
    text = F.col("record_text")
    return records.filter(is_header()).select(
        "delivery_id",
        text.alias("header_text"),
        split_record(strip_byte_order_mark(text)).alias("names"),
    )


def record_content() -> Column:
    """Return the record text, stripping any byte order mark from the header record."""
    return F.when(is_header(), strip_byte_order_mark("record_text")).otherwise(
        F.col("record_text")
    )


def scan_records(records: DataFrame) -> DataFrame:
    """Return each record's escaped ``fields`` and a ``status`` indicating whether it conforms to its file's header."""
    widths = read_headers(records).select(
        "delivery_id", F.array_size("names").alias("width")
    )
    status = first_violated_rule(
        {
            "bad_quotes": F.isnull("fields"),
            "no_header": F.isnull("width"),
            "ragged": F.array_size("fields") != F.col("width"),
        },
        otherwise="ok",
    )
    joined = DeliveryLookup.staged(widths, "widths").join(
        repartition_if_needed(records), how="left"
    )
    parsed = joined.withColumn("fields", split_escaped(record_content()))
    return parsed.select("delivery_id", "record_no", status.alias("status"), "fields")


def _header_violation(rule: str, position: Column) -> Column:
    return F.struct(F.lit(rule).alias("rule"), position.cast("int").alias("position"))


def check_headers(contracts: DataFrame, records: DataFrame) -> DataFrame:
    """Add each delivery's header and ``header_faults``, listing each violated rule and its first failing position."""
    names = F.col("names")
    # The shorter array is padded with nulls, which count as mismatches.
    mismatches = F.zip_with(
        names, "declared.column_name", lambda name, declared: ~is_true(name == declared)
    )
    name_checks = F.array(
        _header_violation(
            "blank_name", F.array_position(F.transform(names, is_blank), True)
        ),
        _header_violation("repeated_name", first_duplicate_position("folded")),
        _header_violation("mismatch", F.array_position(mismatches, True)),
    )
    violations = (
        F.when(
            F.isnull("header_text"),
            F.array(_header_violation("no_header", F.lit(None))),
        )
        .when(F.isnull(names), F.array(_header_violation("bad_quotes", F.lit(None))))
        .otherwise(F.filter(name_checks, lambda check: check["position"] > 0))
    )

    def normalize_name(name: Column, index: Column) -> Column:
        """Lowercase the name. Blank names get a unique uppercase placeholder so they never count as duplicates."""
        return F.coalesce(
            F.lower(null_if_blank(name)), F.format_string("BLANK %d", index)
        )

    headers = read_headers(records).withColumn(
        "folded", F.transform(names, normalize_name)
    )
    return (
        contracts.join(headers, "delivery_id", "left")
        .withColumn("header_faults", violations)
        .drop("folded")
    )


def explode_header_violations(checked_headers: DataFrame) -> DataFrame:
    """Explode the output of ``check_headers`` into ``(delivery_id, rule, position)`` rows."""
    return explode_faults(checked_headers, "header_faults").select(
        "delivery_id", "fault.*"
    )


def _with_field_rule(column: Column, rule: Column) -> Column:
    """Add a field rule to a column struct, flattening the fields every cell needs and casting the bounds to double."""
    return (
        column.withField("value_kind", rule["value_kind"])
        .withField("low", rule["min_value"].cast("double"))
        .withField("high", rule["max_value"].cast("double"))
        .withField("limits", rule.dropFields("name", "value_kind"))
    )


def with_column_layout(checked_headers: DataFrame) -> DataFrame:
    """Add ``columns`` with each field's position, name, type and mandatory flag; null if the header is invalid.

    If the contracts include value models, each column also gets its rule, and ``keys`` lists the
    unique keys that can be enforced on the file, with the field index of each key cell. Names are
    resolved here once per file, so records only need positional lookups.
    """

    def build_column(name: Column, index: Column) -> Column:
        declared = F.get("declared", index)
        return F.struct(
            (index + 1).alias("position"),
            name.alias("column_name"),
            F.coalesce(declared["column_type"], F.lit("string")).alias("column_type"),
            is_true(declared["mandatory"]).alias("mandatory"),
        )

    def build_key_cell(name: Column) -> Column:
        index = F.coalesce(F.array_position("names", name), F.lit(0)).cast("int") - 1
        is_integer = is_true(F.get("declared", index)["column_type"] == "bigint")
        return F.struct(index.alias("index"), is_integer.alias("is_integer"))

    def build_key(names: Column, index: Column) -> Column:
        return F.struct(
            (index + 1).alias("key_no"),
            F.transform(names, build_key_cell).alias("cells"),
        )

    layout = {
        "columns": F.when(
            F.size("header_faults") == 0, F.transform("names", build_column)
        )
    }
    if "field_rules" in checked_headers.columns:
        rules = F.transform(
            "names", lambda name: find_first_struct("field_rules", "name", name)
        )
        keys = F.filter(
            F.transform("unique_keys", build_key),
            lambda key: F.array_min(key["cells"]["index"]) >= 0,
        )
        layout = {
            "columns": F.zip_with(layout["columns"], rules, _with_field_rule),
            "keys": keys,
        }
    return checked_headers.withColumns(layout).drop(
        "names", "declared", "field_rules", "unique_keys"
    )
