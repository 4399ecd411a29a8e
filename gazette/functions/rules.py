"""Named validation rules as column expressions. A rule's condition is true when violated; null counts as a pass."""

from collections.abc import Iterable, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gazette.functions.text import ColumnOrName

Rules = dict[str, Column]


def is_true(condition: ColumnOrName) -> Column:
    """Coalesce a null condition to false so that it can be negated safely."""
    return F.coalesce(condition, F.lit(False))


def any_of(conditions: Iterable[Column]) -> Column:
    return reduce(or_, conditions)


def find_first_struct(array_col: str, field: str, value: Column) -> Column:
    """Return the first struct in an array whose ``field`` equals ``value``, or null."""
    return F.get(
        array_col, F.array_position(f"{array_col}.{field}", value).cast("int") - 1
    )


def first_violated_rule(rules: Rules, otherwise: Column | str | None = None) -> Column:
    """Return the name of the first violated rule."""
    (name, condition), *remaining_rules = rules.items()
    case_expr = F.when(condition, name)
    for name, condition in remaining_rules:
        case_expr = case_expr.when(condition, name)
    return case_expr if otherwise is None else case_expr.otherwise(otherwise)


def violated_rule_names(rules: Rules) -> Column:
    """Return an array with one element per rule: its name if violated, otherwise null."""
    return F.array(*(F.when(condition, name) for name, condition in rules.items()))


def violations(df: DataFrame, keep: Sequence[ColumnOrName], rules: Rules) -> DataFrame:
    """Return one row per input row and violated rule, evaluating all rules in a single pass."""
    return df.select(*keep, F.explode(violated_rule_names(rules)).alias("rule")).filter(
        F.isnotnull("rule")
    )


def explode_faults(df: DataFrame, faults_col: str) -> DataFrame:
    """Explode a computed array of faults into one row per non-null element, in column ``fault``.

    With a plain ``explode``, Spark adds a filter on the array's size, which evaluates the array two more times.
    """
    return df.withColumn("fault", F.explode_outer(faults_col)).filter(
        F.isnotnull("fault")
    )


def map_code(code: ColumnOrName, mapping: dict) -> Column:
    """Look up a code in a small literal map; null for unknown codes."""
    return F.try_element_at(
        F.create_map(*(F.lit(item) for pair in mapping.items() for item in pair)), code
    )
