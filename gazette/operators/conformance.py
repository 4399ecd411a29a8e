"""Validate XML transfers element by element against the pinned metadata models.

The importer reads only known elements. Validation reports what it would silently drop: unknown,
misplaced and repeated elements, and values that are missing, too long or of the wrong type.
"""

from collections import defaultdict
from collections.abc import Iterable, Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from gazette import schemas
from gazette.functions.rules import any_of, explode_faults, first_violated_rule
from gazette.functions.text import (
    WHITE_SPACE,
    is_blank,
    matches_fully,
    or_empty,
    size_or_zero,
    null_if_blank,
)
from gazette.functions.values import to_date
from gazette.settings import collect_configuration_rows
from gazette.sources.xml import First
from gazette.sources.xml_documents import Documents
from gazette.sources.xml_elements import read_element_rows
from gazette.workspace import stage

UNREADABLE = "unreadable"
GROUP = "group"

# The regex that each value kind must match. Dates must be valid calendar dates; other kinds accept any text.
VALUE_PATTERNS = {
    "boolean": "true|false",
    "count": "[0-9]{1,18}",
    "uri": f"[A-Za-z][A-Za-z0-9+.-]*+:[^{WHITE_SPACE}]++",
}


class ValidationResult(NamedTuple):
    """Parsed rows and violations. A violation has its document's other columns and ``identifier, path, rule, value``."""

    rows: DataFrame
    violations: DataFrame


class PinnedModel:
    """Validates against one model's rules from ``metadata_models``. With no rules, documents need only be well-formed.

    Blank text is treated as missing. Enclosing tags copied into a chunk of a split transfer are not validated.
    """

    def __init__(
        self,
        spark: SparkSession,
        rules: Iterable[dict],
        join_keys: Sequence[str] = ("path", "namespace"),
    ):
        rules_by_path = {rule["path"]: rule for rule in rules}
        required_children = defaultdict(list)
        for path, rule in rules_by_path.items():
            parent, _, name = path.rpartition("/")
            required_children[parent] += [name] * rule["mandatory"]
        schema = to_arrow_schema(
            StructType.fromDDL(
                f"{schemas.TABLE_SCHEMAS['metadata_models']}, required array<string>"
            )
        )
        rows = [
            rule | {"required": required_children[path] or None}
            for path, rule in rules_by_path.items()
        ]
        self._rules = F.broadcast(
            spark.createDataFrame(pa.Table.from_pylist(rows, schema)).drop("model")
        )
        self._has_rules = bool(rows)
        self._matched_by = list(join_keys)

    @classmethod
    def named(cls, name: str, metadata_models: DataFrame) -> "PinnedModel":
        """Load a model by name from ``metadata_models``, a configuration table of bounded size."""
        rules = collect_configuration_rows(
            metadata_models.where(F.col("model") == name)
        )
        return cls(metadata_models.sparkSession, (rule.asDict() for rule in rules))

    def violations(self, documents: Documents) -> DataFrame:
        """Return all model violations, in the format described in ``ValidationResult``."""
        return _explode_violations(self._judged(documents))

    def read(self, documents: Documents, root: First) -> ValidationResult:
        """Return the ``read_in_pieces`` rows and the ``violations``, parsing each document only once."""
        validated = stage(self._judged(documents, root), "checked-documents")
        chunks = (
            validated.where(F.isnotnull("gathered"))
            .drop("identifier", "faults")
            .select("*", "gathered.*")
        )
        return ValidationResult(
            chunks.drop("gathered"), _explode_violations(validated.drop("gathered"))
        )

    def _judged(self, documents: Documents, root: First | None = None) -> DataFrame:
        """Validate elements and return those with violations (``faults``) or parsed data (``gathered``)."""
        elements = read_element_rows(documents, root)
        should_validate = F.lit(self._has_rules)
        if "borrowed_levels" in elements.columns:
            should_validate &= F.col("depth") > F.col("borrowed_levels")
        missing_children = F.when(
            should_validate, F.array_except("required", "children")
        )
        violated_rule = F.when(F.col("path") == "", UNREADABLE).when(
            should_validate, _first_violated_rule()
        )

        def build_violation(path: Column, rule: Column, value: Column) -> Column:
            return F.when(
                F.isnotnull(rule),
                F.struct(path.alias("path"), rule.alias("rule"), value.alias("value")),
            )

        def build_missing_violation(name: Column) -> Column:
            return build_violation(
                F.concat_ws("/", "path", name),
                F.lit("missing_element"),
                F.lit(None).cast("string"),
            )

        element_violation = build_violation(
            F.col("path"), violated_rule, null_if_blank("text")
        )
        violations = F.array_prepend(
            F.transform(or_empty(missing_children), build_missing_violation),
            element_violation,
        ).alias("faults")
        data_columns = ["gathered"] if root else []
        should_keep = any_of(
            [
                F.isnotnull(violated_rule),
                F.array_size(missing_children) > 0,
                *map(F.isnotnull, data_columns),
            ]
        )
        document_columns = [
            field.name
            for field in documents.other_fields
            if field.name != "borrowed_levels"
        ]
        validated = elements.join(self._rules, self._matched_by, "left").where(
            should_keep
        )
        return validated.select(
            *document_columns, "identifier", violations, *data_columns
        )


def _explode_violations(validated: DataFrame) -> DataFrame:
    return explode_faults(validated, "faults").select(
        *validated.drop("faults").columns, "fault.*"
    )


def _first_violated_rule() -> Column:
    text, kind = F.col("text"), F.col("value_kind")
    is_invalid = F.when(kind == "date", F.isnull(to_date(text)))
    for name, pattern in VALUE_PATTERNS.items():
        is_invalid = is_invalid.when(kind == name, ~matches_fully(text, pattern))
    value_rules = {
        "invalid_value": is_invalid,
        "too_long": F.length(text) > F.col("max_length"),
        "unknown_code": (size_or_zero("codes") > 0) & ~F.array_contains("codes", text),
    }
    value_violation = F.when(
        is_blank(text), F.when(F.col("mandatory"), "blank_value")
    ).otherwise(first_violated_rule(value_rules))
    structure_rules = {
        "unexpected_element": F.isnull(kind),
        "repeated_element": F.col("occurrence") > F.col("max_occurs"),
    }
    return first_violated_rule(
        structure_rules, otherwise=F.when(kind != GROUP, value_violation)
    )
