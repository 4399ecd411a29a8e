"""Validate vote files and select the latest accepted file for each sender and polling day."""

from functools import cached_property, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gazette.functions.rules import first_violated_rule
from gazette.functions.text import size_or_zero
from gazette.operators import vote_checks, vote_rows
from gazette.operators.skew import last_per_group, pair_with_previous
from gazette.operators.vote_rows import (
    CIRCLE_FIELDS,
    CIRCLE_KEY,
    LEVELS,
    VOTE_FIELDS,
    to_published_schema,
)
from gazette.operators.vote_totals import FULLY_COUNTED, yes_no_votes
from gazette.workspace import stage

POLLING_DAY_KEY = ["sender_id", "abstimmungstag"]
RECEIPT_ORDER = ["received_at", "file_id"]

# Validation stages in order, each mapped to the column that holds its violations.
VALIDATION_STAGES = {
    "file": "file_faults",
    "parents": "parent_faults",
    "fields": "field_faults",
    "balance": "balance_faults",
}


def check_circles(documents: DataFrame) -> DataFrame:
    """Run all four checks and parse the values in a single pass, returning one row per circle.

    File-level check results are stored on the file's first row. A file without circles keeps one row to hold them.
    """
    file_columns = ["sender_id", "received_at"]
    file_check_columns = [
        "file_faults",
        "parent_faults",
        "message_id",
        "first_repeated_id",
        "repeats",
    ]
    circle_columns = [
        *VOTE_FIELDS,
        *CIRCLE_FIELDS,
        "parsed.*",
        "field_faults",
        "balance_faults",
    ]
    return (
        documents.transform(vote_checks.with_file_faults)
        .transform(vote_checks.with_parent_faults)
        .transform(vote_checks.with_federal_repeats)
        .transform(
            vote_rows.explode_circles,
            keep=file_columns,
            keep_once=file_check_columns,
            keep_empty=True,
        )
        .transform(vote_rows.with_parsed_values)
        .transform(vote_checks.with_field_faults)
        .transform(vote_checks.with_balance_faults)
        .select(*CIRCLE_KEY, *file_columns, *file_check_columns, *circle_columns)
    )


class CheckedVoteFiles:
    """Validated vote files. The XML is parsed once, and all outputs derive from the staged ``check_circles`` result.

    Municipal votes are validated like all others, so a violation in one rejects its file even though
    its results are never published.
    """

    def __init__(self, documents: DataFrame):
        self._rows = stage(check_circles(documents), "vote-rows")

    @cached_property
    def files(self) -> DataFrame:
        """One row per file. ``rejected_at`` is the first failed validation stage, or null if the file is accepted."""
        is_exported = F.col("ebene_code").isin(*LEVELS)
        stage_failures = {
            name: F.max(size_or_zero(violations_column)) > 0
            for name, violations_column in VALIDATION_STAGES.items()
        }
        return self._rows.groupBy("file_id", *POLLING_DAY_KEY, "received_at").agg(
            first_violated_rule(stage_failures).alias("rejected_at"),
            F.count_if(is_exported).alias("result_rows"),
            F.count_if(~is_exported).alias("dropped_rows"),
        )

    @cached_property
    def accepted(self) -> DataFrame:
        return self.files.filter(F.isnull("rejected_at")).select(
            *POLLING_DAY_KEY, *RECEIPT_ORDER
        )

    @cached_property
    def current(self) -> DataFrame:
        """The latest accepted file for each sender and polling day."""
        return stage(
            last_per_group(self.accepted, POLLING_DAY_KEY, RECEIPT_ORDER),
            "current-files",
        )

    def results(self) -> DataFrame:
        """Return the federal and cantonal results of the current files in the published schema."""
        return to_published_schema(self._rows).join(
            self.current, "file_id", "left_semi"
        )

    def verdicts(self) -> DataFrame:
        """Return each file's status: the validation stage that rejected it, ``current`` or ``superseded``."""
        current_files = self.current.select(
            "file_id", F.lit("current").alias("standing")
        )
        is_accepted = F.isnull("rejected_at")
        detail_columns = {
            "polling_day": "abstimmungstag",
            "result_rows": "result_rows",
            "dropped_rows": "dropped_rows",
        }
        return self.files.join(current_files, "file_id", "left").select(
            "file_id",
            "sender_id",
            F.coalesce("rejected_at", "standing", F.lit("superseded")).alias("verdict"),
            *(
                F.when(is_accepted, F.col(source)).alias(name)
                for name, source in detail_columns.items()
            ),
        )

    def violations(self) -> DataFrame:
        """Return one row per violation, with its file, stage, rule and, where applicable, location and value."""

        def explode_violations(
            stage_name: str, *detail_columns: Column | str
        ) -> DataFrame:
            exploded = self._rows.withColumn(
                "fault", F.explode(VALIDATION_STAGES[stage_name])
            )
            return exploded.select(
                "file_id", F.lit(stage_name).alias("stage"), *detail_columns
            )

        violation = F.col("fault")
        location_columns = ["vote_no", "circle_no"]
        stage_violations = [
            explode_violations("file", violation.alias("rule")),
            explode_violations(
                "parents",
                violation["problem"].alias("rule"),
                "fault.vote_no",
                violation["parent_id"].alias("value"),
            ),
            explode_violations(
                "fields",
                "fault.rule",
                *location_columns,
                "fault.field_name",
                violation["field_value"].alias("value"),
            ),
            explode_violations(
                "balance",
                "fault.rule",
                *location_columns,
                violation["difference"].cast("string").alias("value"),
            ),
        ]
        return reduce(
            lambda left, right: left.unionByName(right, allowMissingColumns=True),
            stage_violations,
        )

    def quarantine(self, raw_files: DataFrame) -> DataFrame:
        """Return the rejected rows of ``raw_files``, each with an array of its ``violations``."""
        violations = self.violations()
        sorted_violations = F.sort_array(
            F.collect_list(F.struct(*violations.drop("file_id").columns))
        )
        return raw_files.join(
            violations.groupBy("file_id").agg(sorted_violations.alias("violations")),
            "file_id",
        )

    def warnings(self) -> DataFrame:
        return vote_checks.federal_id_warnings(self._rows)

    def changes(self) -> DataFrame:
        """Diff each accepted file against the previous one for the same sender and polling day."""
        join_keys = ["file_id", "geschaeft_id", "gemeinde_bfs_nr", "previous_file_id"]
        yes, no = yes_no_votes()
        counts = {"ballots": F.col("stimmzettel_eingegangen"), "yes": yes, "no": no}
        compared_values = F.struct(
            *(count.alias(name) for name, count in counts.items()), FULLY_COUNTED
        )
        results = to_published_schema(self._rows)
        file_pairs = pair_with_previous(
            self.accepted, POLLING_DAY_KEY, RECEIPT_ORDER, "file_id", "previous_file_id"
        )

        def build_diff_side(name: str, file_column: str) -> DataFrame:
            paired = results.withColumnRenamed("file_id", file_column).join(
                file_pairs, file_column
            )
            return paired.select(*join_keys, compared_values.alias(name))

        change_types = {
            "added": F.isnull("old"),
            "removed": F.isnull("new"),
            "corrected": F.col(f"old.{FULLY_COUNTED}"),
        }
        zero = F.lit(0)
        return (
            build_diff_side("new", "file_id")
            .join(build_diff_side("old", "previous_file_id"), join_keys, "full")
            .filter(~F.equal_null("new", "old"))
            .select(
                *join_keys,
                first_violated_rule(change_types, "progress").alias("change"),
                *(
                    (
                        F.coalesce(f"new.{name}", zero)
                        - F.coalesce(f"old.{name}", zero)
                    ).alias(f"{name}_change")
                    for name in counts
                ),
            )
        )
