"""Strict string and array helpers: whitespace handling, full-string matching and array operations."""

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str

# Narrower than Java's \s and Unicode whitespace: a no-break space counts as a regular character.
WHITE_SPACE = " \t\r\n\f"
SHORT_DIGEST_LENGTH = 24


def column(value: ColumnOrName) -> Column:
    return F.col(value) if isinstance(value, str) else value


def matches_fully(text: ColumnOrName, pattern: str) -> Column:
    """Check whether the entire string matches. Unlike ``$``, this does not allow a trailing newline."""
    return F.rlike(text, F.lit(rf"\A(?:{pattern})\z"))


def trim_whitespace(text: ColumnOrName) -> Column:
    return F.btrim(text, F.lit(WHITE_SPACE))


def is_blank(text: ColumnOrName) -> Column:
    """Check whether a string is null, empty or whitespace-only. Never returns null."""
    return F.coalesce(matches_fully(text, f"[{WHITE_SPACE}]*+"), F.lit(True))


def null_if_blank(text: ColumnOrName) -> Column:
    """Return the untrimmed string, or null if it is blank."""
    return F.when(F.rlike(text, F.lit(f"[^{WHITE_SPACE}]")), column(text))


def null_if_empty(text: ColumnOrName) -> Column:
    text = column(text)
    return F.when(text != "", text)


def replace_each(text: ColumnOrName, replacements: dict[str, str]) -> Column:
    """Apply literal replacements in order."""
    for old, new in replacements.items():
        text = F.replace(text, F.lit(old), F.lit(new))
    return text


def short_digest(text: ColumnOrName) -> Column:
    """Return a stable id for a string: its truncated SHA-256 hex digest."""
    return F.substring(F.sha2(text, 256), 1, SHORT_DIGEST_LENGTH)


def join_with_pipes(values: ColumnOrName) -> Column:
    """Join an array with ``|``, rendering null elements and null arrays as empty strings."""
    return F.coalesce(F.array_join(values, "|", ""), F.lit(""))


def size_or_zero(values: ColumnOrName) -> Column:
    """Return the size of an array, or 0 if it is null."""
    return F.coalesce(F.array_size(values), F.lit(0))


def has_duplicates(values: ColumnOrName) -> Column:
    """Check whether an array contains duplicate non-null values."""
    non_null = F.array_compact(values)
    return F.size(non_null) > F.size(F.array_distinct(non_null))


def first_duplicate_position(values: ColumnOrName) -> Column:
    """Return the 1-based position of the first duplicate, or 0 if there is none. The array must not contain nulls."""
    # An array first differs from its deduplicated version at the first duplicate.
    mismatches = F.zip_with(
        values,
        F.array_distinct(values),
        lambda value, distinct: ~F.equal_null(value, distinct),
    )
    return F.array_position(mismatches, True).cast("int")


def or_empty(values: ColumnOrName) -> Column:
    return F.coalesce(values, F.array())
