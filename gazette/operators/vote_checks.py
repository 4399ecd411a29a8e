"""The four validation checks for vote files. Each adds an array of violations, so all can run in a single pass.

File-level checks read ``outline``, so they are only valid on each file's first part from ``split_vote_files``.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gazette.functions.rules import (
    any_of,
    first_violated_rule,
    is_true,
    violated_rule_names,
)
from gazette.functions.text import (
    first_duplicate_position,
    has_duplicates,
    matches_fully,
)
from gazette.functions.values import INSTANT, cast_matching, to_date, to_instant
from gazette.operators.vote_parts import SEPARATOR, has_padding
from gazette.operators.vote_rows import (
    ANSWER_COUNTS,
    BALLOT_COUNTS,
    CARD_COUNTS,
    COUNT_PATTERN,
    COUNTS,
    TIMESTAMP_FIELDS,
    MARGINALS,
    PERCENTAGE_PATTERN,
    TEXT_FIELDS,
    TURNOUT,
    circle_count,
    exported_votes,
    filter_federal_ids,
    first_value,
    filter_german_titles,
)
from gazette.sources.vote_files import count_of

ENTRY_COUNT_PATTERN = "[1-9][0-9]{0,2}"

OPTIONAL_COUNTS = [*MARGINALS, *CARD_COUNTS, "stimmen_ohne_antwort"]
OPTIONAL_FIELDS = [
    "hauptgeschaeft_id",
    "bund_id",
    "kurztitel",
    *TIMESTAMP_FIELDS,
    TURNOUT,
    *OPTIONAL_COUNTS,
]

# Maps each format or code list regex to the fields that must match it.
FIELDS_BY_PATTERN = {
    "CH|CT|MU": ["ebene_code"],
    "1|2|3": ["geschaeftstyp_code"],
    "MU": ["auszaehlkreis_code"],
    "[0-9]++": ["gemeinde_bfs_nr"],
    "true|false|1|0": ["fully_counted_code"],
    INSTANT: TIMESTAMP_FIELDS,
    PERCENTAGE_PATTERN: [TURNOUT],
    COUNT_PATTERN: COUNTS,
}


def _any_vote(flag: str) -> Column:
    return F.array_contains(f"outline.{flag}", True)


def with_file_faults(documents: DataFrame) -> DataFrame:
    """Add ``file_faults``, the violated file-level rules. A violation in the XML envelope suppresses all others."""
    votes = F.flatten("outline.votes")
    day = F.col("polling_day")
    declared_count = cast_matching("declared_entries", ENTRY_COUNT_PATTERN, "int")
    vote_ids = F.flatten("outline.untrimmed_vote_ids")
    parent_ids = F.flatten("outline.untrimmed_parent_ids")
    has_malformed_entry = F.exists(
        "outline",
        lambda entry: (F.size(entry["votes"]) != 1) | (entry["circle_count"] == 0),
    )
    envelope_violation = first_violated_rule(
        {
            "unreadable": ~F.col("well_formed"),
            "root": ~F.col("has_root"),
            "base_count": F.col("base_count") != 1,
        }
    )
    content_rules = {
        "polling_day": (F.col(count_of("polling_day")) != 1) | F.isnull(to_date(day)),
        "entry_count": (F.col(count_of("declared_entries")) != 1)
        | ~F.equal_null(declared_count, F.size("outline")),
        "no_results": circle_count() == 0,
        "no_exported_vote": exported_votes() == 0,
        "vote_day": F.exists(
            votes["polling_day"], lambda vote_day: ~is_true(vote_day == day)
        ),
        "repeated_vote": has_duplicates(vote_ids),
        "repeated_circle": _any_vote("has_repeated_circle"),
        "padded_id": has_padding(F.concat(vote_ids, parent_ids))
        | _any_vote("has_padded_circle"),
        "structure": has_malformed_entry | _any_vote("has_odd_circle"),
        "german_title": F.exists(
            votes["titles"], lambda titles: F.size(filter_german_titles(titles)) != 1
        ),
        "federal_id": F.exists(
            votes["other_ids"],
            lambda other_ids: F.size(filter_federal_ids(other_ids)) > 1,
        ),
    }
    violations = F.when(
        F.isnotnull(envelope_violation), F.array(envelope_violation)
    ).otherwise(F.array_compact(violated_rule_names(content_rules)))
    return documents.withColumn("file_faults", violations)


def with_parent_faults(documents: DataFrame) -> DataFrame:
    """Add ``parent_faults``, the votes that must reference a parent proposal in the same file but do not."""

    def find_parent_violations(invalid_refs: Column) -> Column:
        def validate_parent(entry: Column, index: Column) -> Column:
            vote_id = entry["geschaeft_id"]
            parent_id = entry["hauptgeschaeft_id"]
            violation = first_violated_rule(
                {
                    "missing": entry["geschaeftstyp_code"].isin("2", "3")
                    & F.isnull(parent_id),
                    "self": parent_id == vote_id,
                    "unknown": F.array_contains(invalid_refs["unknown"], parent_id),
                    "not_proposal": F.array_contains(
                        invalid_refs["improper"], parent_id
                    ),
                }
            )
            vote_no = (index + 1).alias("vote_no")
            return F.struct(
                vote_no,
                vote_id.alias("vote_id"),
                parent_id.alias("parent_id"),
                violation.alias("problem"),
            )

        return F.filter(
            F.transform("outline", validate_parent),
            lambda vote: F.isnotnull(vote["problem"]),
        )

    # Set differences narrow the search to the invalid references, usually none. Passing them to a lambda
    # evaluates them once per file; as plain columns they would be inlined and re-evaluated for every vote.
    proposals = F.filter("outline", lambda entry: entry["geschaeftstyp_code"] == "1")
    invalid_refs = F.struct(
        F.array_except("outline.hauptgeschaeft_id", "outline.geschaeft_id").alias(
            "unknown"
        ),
        F.array_except("outline.hauptgeschaeft_id", proposals["geschaeft_id"]).alias(
            "improper"
        ),
    )
    return documents.withColumn(
        "parent_faults",
        F.flatten(F.transform(F.array(invalid_refs), find_parent_violations)),
    )


def _all_fields_pass() -> Column:
    """Check all fields of a circle with one combined regex, so most circles can skip per-field validation."""
    pattern_by_field = {
        name: pattern for pattern, names in FIELDS_BY_PATTERN.items() for name in names
    }

    def build_field_pattern(name: str) -> str:
        pattern = pattern_by_field.get(name, f"[^{SEPARATOR}]++")
        return rf"(?>(?:{pattern}){'?' if name in OPTIONAL_FIELDS else ''}(?:{SEPARATOR}|\z))"

    has_valid_formats = matches_fully(
        F.array_join(F.array(*TEXT_FIELDS), SEPARATOR, ""),
        "".join(map(build_field_pattern, TEXT_FIELDS)),
    )
    return (
        has_valid_formats
        & (F.col("failed_fields") == 0)
        & (F.greatest(*map(count_of, TEXT_FIELDS)) <= 1)
    )


def with_field_faults(circles: DataFrame) -> DataFrame:
    """Add ``field_faults`` to the output of ``with_parsed_values``: each invalid field and its first violated rule."""

    def validate_field(name: Column, index: Column) -> Column:
        text = F.get("texts", index)
        is_malformed = any_of(
            name.isin(names) & ~matches_fully(text, pattern)
            for pattern, names in FIELDS_BY_PATTERN.items()
        )
        is_invalid_timestamp = (
            name.isin(TIMESTAMP_FIELDS) & F.isnotnull(text) & F.isnull(to_instant(text))
        )
        rules = {
            "repeated": F.get("occurrences", index) > 1,
            "missing": F.isnull(text) & ~name.isin(OPTIONAL_FIELDS),
            "invalid": is_malformed | is_invalid_timestamp,
        }
        return F.struct(
            name.alias("field_name"),
            first_violated_rule(rules).alias("rule"),
            text.alias("field_value"),
        )

    temp_columns = {
        "texts": F.array(*TEXT_FIELDS),
        "occurrences": F.array(*map(count_of, TEXT_FIELDS)),
    }
    violations = F.filter(
        F.transform(F.lit(TEXT_FIELDS), validate_field),
        lambda field: F.isnotnull(field["rule"]),
    )
    return (
        circles.withColumns(temp_columns)
        .withColumn("field_faults", F.when(~_all_fields_pass(), violations))
        .drop(*temp_columns)
    )


def with_balance_faults(circles: DataFrame) -> DataFrame:
    """Add ``balance_faults`` to the output of ``with_parsed_values``, skipping sums with a missing or invalid count."""
    received, invalid, empty, valid = (
        F.col(f"parsed.{name}") for name in BALLOT_COUNTS
    )
    yes, no, unanswered = (F.col(f"parsed.{name}") for name in ANSWER_COUNTS)
    ballot_diff = received - invalid - empty - valid
    answer_diff = (
        valid
        - yes
        - no
        - F.when(F.isnull("stimmen_ohne_antwort"), 0).otherwise(unanswered)
    )
    # The regex catches values just above 100 that round to 100 in double precision.
    turnout_exceeds_100 = (F.col(f"parsed.{TURNOUT}") > 100) | matches_fully(
        TURNOUT, r"0*100\.0*[1-9][0-9]*"
    )

    def build_violation(rule: str, is_violated: Column, difference: Column) -> Column:
        return F.when(
            is_violated,
            F.struct(F.lit(rule).alias("rule"), difference.alias("difference")),
        )

    violations = F.array(
        build_violation("ballots", ballot_diff != 0, ballot_diff),
        build_violation("answers", answer_diff != 0, answer_diff),
        build_violation("turnout", turnout_exceeds_100, F.lit(None).cast("bigint")),
    )
    return circles.withColumn("balance_faults", F.array_compact(violations))


def with_federal_repeats(documents: DataFrame) -> DataFrame:
    """Add ``repeats``, the number of duplicate federal ids in a file, and ``first_repeated_id``."""
    federal_id_entries = filter_federal_ids(
        F.flatten(F.flatten("outline.votes")["other_ids"])
    )
    ids = F.array_compact(F.transform(federal_id_entries["id"], first_value))
    warning_columns = {
        "first_repeated_id": F.get(
            "federal_ids", first_duplicate_position("federal_ids") - 1
        ),
        "repeats": F.array_size("federal_ids")
        - F.array_size(F.array_distinct("federal_ids")),
    }
    return (
        documents.withColumn("federal_ids", ids)
        .withColumns(warning_columns)
        .drop("federal_ids")
    )


def federal_id_warnings(files: DataFrame) -> DataFrame:
    """Return one warning for each file from ``with_federal_repeats`` that has duplicate federal ids."""
    return files.filter(F.col("repeats") > 0).select(
        "file_id", "message_id", "first_repeated_id", "repeats"
    )
