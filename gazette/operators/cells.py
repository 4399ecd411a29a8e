"""Parse the cells of delivered files and validate them against their column's rules.

Each cell is a row holding its ``text`` (null if empty) and the column metadata from ``with_column_layout``.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gazette.functions.csv_fields import unescape
from gazette.functions.rules import first_violated_rule
from gazette.functions.text import matches_fully
from gazette.functions.values import CONVERSIONS

# Maps each Spark type to the column that holds its parsed values.
VALUE_COLUMNS = {
    "string": "text_value",
    "bigint": "long_value",
    "double": "double_value",
    "boolean": "boolean_value",
    "date": "date_value",
    "timestamp_ntz": "datetime_value",
}


def is_well_formed() -> Column:
    """Check whether a record has as many ``fields`` as its file has ``columns``."""
    return F.array_size("fields") == F.array_size("columns")


def explode_cells(records: DataFrame, keep_malformed: bool = False) -> DataFrame:
    """Explode each well-formed record into one row per field.

    With ``keep_malformed``, each malformed record is kept as a single row with a null ``position``.
    """
    inline = F.inline_outer if keep_malformed else F.inline
    field = F.get("fields", F.col("position") - 1)
    return (
        records.select("*", inline(F.when(is_well_formed(), F.col("columns"))))
        .withColumn("text", F.when(field != "", unescape(field)))
        .drop("fields", "columns")
    )


def with_values(cells: DataFrame, for_rules: bool = False) -> DataFrame:
    """Add the ``VALUE_COLUMNS``, populating the one for each cell's type if its text can be parsed.

    With ``for_rules``, also populate the column that its value rule needs, so that no text is parsed twice.
    """
    should_parse = {
        spark_type: F.col("column_type") == spark_type for spark_type in VALUE_COLUMNS
    }
    if for_rules:
        should_parse["double"] |= (F.col("value_kind") == "number") & F.isnull(
            "long_value"
        )
        should_parse["date"] |= F.col("value_kind") == "date"

    def parse_as(spark_type: str) -> Column:
        return F.when(
            should_parse[spark_type],
            (
                F.col("text")
                if spark_type == "string"
                else CONVERSIONS[spark_type]("bare")
            ),
        )

    other_columns = {
        name: parse_as(spark_type)
        for spark_type, name in VALUE_COLUMNS.items()
        if spark_type != "bigint"
    }
    with_integers = cells.withColumn("bare", F.trim("text")).withColumn(
        "long_value", parse_as("bigint")
    )
    return with_integers.withColumns(other_columns).drop("bare")


def fails_to_convert() -> Column:
    """Check whether a cell from ``with_values`` failed type conversion. Null cells are valid for every type."""
    failed = F.when(F.isnull("text"), False)
    for spark_type, name in VALUE_COLUMNS.items():
        failed = failed.when(F.col("column_type") == spark_type, F.isnull(name))
    return failed.otherwise(True)


def missing_value() -> Column:
    """Return ``empty`` or ``spaces`` for a missing value in a mandatory column, and null otherwise."""
    text = F.col("text")
    # No space separator sorts within the visible ASCII range, so the range check skips the regex for most cells.
    only_spaces = ~text.between("!", "~") & matches_fully(text, r"\p{Zs}++")
    return F.when(
        F.col("mandatory"),
        first_violated_rule({"empty": F.isnull(text), "spaces": only_spaces}),
    )


def domain_fault() -> Column:
    """Return the value model violation for a cell from ``with_values(for_rules=True)``, or null if it is valid."""
    text, kind = F.col("text"), F.col("value_kind")
    number = F.coalesce("double_value", F.col("long_value").cast("double"))
    # Double precision is enough strictly inside the range. Boundary values need an exact decimal comparison.
    decimal_value = text.try_cast("decimal(38,22)")
    number_violation = first_violated_rule(
        {
            "not_number": F.isnull(number),
            "below_min": (number <= F.col("low"))
            & F.coalesce(decimal_value < F.col("limits.min_value"), F.lit(True)),
            "above_max": (number >= F.col("high"))
            & F.coalesce(decimal_value > F.col("limits.max_value"), F.lit(True)),
        }
    )
    return (
        F.when(F.isnull(text), F.when(F.col("limits.mandatory"), "missing"))
        .when(kind == "number", number_violation)
        .when((kind == "date") & F.isnull("date_value"), "not_date")
        .when(
            (kind == "text") & (F.length(text) > F.col("limits.max_length")), "too_long"
        )
    )
