"""Flatten parsed vote files to one row per vote and counting circle, cast the values and map codes to labels."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gazette.functions.rules import map_code
from gazette.functions.text import ColumnOrName, trim_whitespace, null_if_empty
from gazette.functions.values import cast_matching, to_date, to_instant
from gazette.operators.vote_parts import is_first_part
from gazette.schemas import VOTE_RESULT
from gazette.sources.vote_files import count_of

CIRCLE_KEY = ["file_id", "vote_no", "circle_no"]

COUNT_PATTERN = "0*[0-9]{1,7}"
PERCENTAGE_PATTERN = r"[0-9]++(?:\.[0-9]++)?"

# Published labels for vote levels and subtypes. Municipal votes (MU) are not published.
LEVELS = {"CH": "bund", "CT": "kanton"}
PROPOSAL = "vorlage"
COUNTER_PROPOSAL = "gegenvorschlag"
TIE_BREAK = "stichfrage"
SUBTYPES = {"1": PROPOSAL, "2": COUNTER_PROPOSAL, "3": TIE_BREAK}

# Maps each marginal subtotal to (dimension, code in that dimension, dimension that must be absent).
MARGINALS = {
    "stimmberechtigte_schweizer": ("voter_type", "1", "sex"),
    "stimmberechtigte_auslandschweizer": ("voter_type", "2", "sex"),
    "stimmberechtigte_maennlich": ("sex", "1", "voter_type"),
    "stimmberechtigte_weiblich": ("sex", "2", "voter_type"),
}
CARD_COUNTS = ["stimmrechtsausweise_urne", "stimmrechtsausweise_brieflich"]
BALLOT_COUNTS = [
    "stimmzettel_eingegangen",
    "stimmzettel_ungueltig",
    "stimmzettel_leer",
    "stimmzettel_gueltig",
]
ANSWER_COUNTS = ["yes_votes", "no_votes", "stimmen_ohne_antwort"]
COUNTS = ["stimmberechtigte", *MARGINALS, *CARD_COUNTS, *BALLOT_COUNTS, *ANSWER_COUNTS]
TIMESTAMP_FIELDS = ["freigegeben_am", "gesperrt_am"]
TURNOUT = "stimmbeteiligung_prozent"

VOTE_IDS = ["geschaeft_id", "hauptgeschaeft_id", "bund_id"]
VOTE_FIELDS = [
    *VOTE_IDS,
    "ebene_code",
    "einflussbereich_id",
    "titel",
    "kurztitel",
    "geschaeftstyp_code",
]
CIRCLE_FIELDS = [
    "auszaehlkreis_code",
    "gemeinde_bfs_nr",
    "gemeinde_name",
    "fully_counted_code",
]
TEXT_FIELDS = [*VOTE_FIELDS, *CIRCLE_FIELDS, *TIMESTAMP_FIELDS, TURNOUT, *COUNTS]


def first_value(texts: ColumnOrName) -> Column:
    """Return the trimmed text of an element's first occurrence, or null if it is absent or empty."""
    return null_if_empty(trim_whitespace(F.get(texts, 0)))


def to_count(text: ColumnOrName) -> Column:
    return cast_matching(text, COUNT_PATTERN, "bigint")


def filter_federal_ids(other_ids: Column) -> Column:
    """Filter a vote's other identifiers to the federal ids."""
    return F.filter(other_ids, lambda other_id: other_id["name"] == "idBund")


def filter_german_titles(titles: Column) -> Column:
    """Filter a vote's titles to those in German, the publication language."""
    return F.filter(titles, lambda title: title["language"] == "de")


def exported_votes() -> Column:
    """Return the number of federal and cantonal votes in a file."""
    return F.array_size(
        F.filter("outline.ebene_code", lambda level: level.isin(*LEVELS))
    )


def circle_count() -> Column:
    """Return the total number of circles across all votes in a file."""
    return F.aggregate(
        "outline.circle_count", F.lit(0), lambda total, count: total + count
    )


def file_headers(documents: DataFrame) -> DataFrame:
    """Select the header fields and control totals from each file's first part. All are null for unreadable files."""
    return documents.select(
        "file_id",
        F.col("has_root").alias("readable"),
        "message_id",
        "message_date",
        "test_flag",
        "polling_day",
        "declared_entries",
        "base_count",
        F.array_size("outline").alias("vote_count"),
        circle_count().alias("circle_count"),
        exported_votes().alias("exported_votes"),
    )


def _marginal(name: str) -> tuple[Column, Column]:
    """Return a circle's first subtotal entry matching the given marginal, and the number of matches."""
    dimension, code, absent_dimension = MARGINALS[name]
    subtotal_keys = F.arrays_zip(
        f"subtotals.{dimension}", f"subtotals.{count_of(absent_dimension)}"
    )
    target_key = F.struct(
        F.lit(code).alias(dimension), F.lit(0).alias(count_of(absent_dimension))
    )
    first_match = F.get(
        "subtotals", F.array_position(subtotal_keys, target_key).cast("int") - 1
    )
    return first_match, F.array_size("subtotals") - F.array_size(
        F.array_remove(subtotal_keys, target_key)
    )


def _vote_values() -> dict[str, Column]:
    """Return columns for an entry's federal id and German titles, each with its occurrence count."""
    votes = F.col("votes")
    titles = filter_german_titles(F.flatten(votes["titles"]))
    texts_by_field = {
        "bund_id": F.flatten(filter_federal_ids(F.flatten(votes["other_ids"]))["id"]),
        "titel": F.flatten(titles["title"]),
        "kurztitel": F.flatten(titles["short"]),
    }
    values = {name: first_value(texts) for name, texts in texts_by_field.items()}
    return values | {
        count_of(name): F.array_size(texts) for name, texts in texts_by_field.items()
    }


def _marginal_values() -> dict[str, Column]:
    """Return columns for a circle's marginal subtotals, each with its occurrence count."""
    values = {}
    for name in MARGINALS:
        first_match, match_count = _marginal(name)
        values |= {
            name: first_match["voters"],
            count_of(name): F.greatest(match_count, first_match[count_of("voters")]),
        }
    return values


def explode_circles(
    documents: DataFrame,
    *,
    keep: Sequence[str] = (),
    keep_once: Sequence[str] = (),
    keep_empty: bool = False,
) -> DataFrame:
    """Explode to one row per circle, with the value and occurrence count (``count_of``) of each of ``TEXT_FIELDS``.

    ``keep`` lists extra file-level columns to copy to every row; those in ``keep_once`` are set only on a file's
    first row. With ``keep_empty``, a file or vote without circles still produces one row.
    """
    position = F.col("index") + 1
    is_first_row = is_first_part() & (F.zeroifnull("index") == 0)
    first_row_columns = {name: F.when(is_first_row, F.col(name)) for name in keep_once}
    file_columns = ["file_id", "polling_day", "entries_before", *keep, *keep_once]
    vote_columns = [*file_columns, "vote_no", *VOTE_FIELDS, *map(count_of, VOTE_FIELDS)]
    circles = (
        documents.select(
            *file_columns, F.posexplode_outer("entries").alias("index", "entry")
        )
        .select(*file_columns, "index", "entry.*")
        .withColumns(
            {"vote_no": F.col("entries_before") + position}
            | _vote_values()
            | first_row_columns
        )
        .select(*vote_columns, F.posexplode_outer("circles").alias("index", "circle"))
        .select("*", "circle.*")
        .withColumns({"circle_no": position} | _marginal_values() | first_row_columns)
        .drop("index", "circle", "entries_before")
    )
    return circles if keep_empty else circles.filter(F.isnotnull("circle_no"))


def voter_subtotals(circles: DataFrame) -> DataFrame:
    """Return the four marginal subtotals as numbers. Cross-classified cells are counted but never summed."""
    aliases = dict(zip(MARGINALS, ["resident", "abroad", "male", "female"]))
    cross_cells = F.filter(
        "subtotals",
        lambda entry: F.least(entry[count_of("voter_type")], entry[count_of("sex")])
        > 0,
    )
    return circles.select(
        *CIRCLE_KEY,
        *(to_count(field).alias(name) for field, name in aliases.items()),
        F.size(cross_cells).alias("cross_cells"),
        (
            F.greatest(*(match_count for _, match_count in map(_marginal, MARGINALS)))
            > 1
        ).alias("ambiguous"),
    )


def with_parsed_values(circles: DataFrame) -> DataFrame:
    """Add a ``parsed`` struct with the polling day, counts, turnout and timestamps, each null unless strictly valid.

    ``failed_fields`` is the number of non-null inputs that failed to parse.
    """
    non_count_fields = {
        "abstimmungstag": to_date("polling_day"),
        TURNOUT: cast_matching(TURNOUT, PERCENTAGE_PATTERN, "double"),
        **{name: to_instant(name) for name in TIMESTAMP_FIELDS},
    }
    day, *rest = (value.alias(name) for name, value in non_count_fields.items())
    counts = (F.get("counts", index).alias(name) for index, name in enumerate(COUNTS))

    num_present = F.size(
        F.array_compact(F.array("polling_day", TURNOUT, *TIMESTAMP_FIELDS, *COUNTS))
    )
    num_parsed = F.size(F.array_compact("counts")) + sum(
        F.isnotnull(f"parsed.{name}").cast("int") for name in non_count_fields
    )
    return (
        circles.withColumn("counts", F.transform(F.array(*COUNTS), to_count))
        .withColumn("parsed", F.struct(day, *counts, *rest))
        .withColumn("failed_fields", num_present - num_parsed)
        .drop("counts")
    )


def to_published_schema(typed_circles: DataFrame) -> DataFrame:
    """Map typed circle rows to the published schema. In a tie-break, yes and no represent the two proposals."""
    subtype = map_code("geschaeftstyp_code", SUBTYPES)
    is_tie_break = subtype == TIE_BREAK
    yes = F.col("yes_votes")
    no = F.col("no_votes")
    derived_columns = {
        "geschaeftsgruppe_id": F.coalesce("hauptgeschaeft_id", "geschaeft_id"),
        "ebene": map_code("ebene_code", LEVELS),
        "geschaeftstyp": subtype,
        "vollstaendig_ausgezaehlt": F.col("fully_counted_code").isin("true", "1"),
        "ja_stimmen": F.when(~is_tie_break, yes),
        "nein_stimmen": F.when(~is_tie_break, no),
        "stichfrage_hauptvorlage_stimmen": F.when(is_tie_break, yes),
        "stichfrage_gegenvorschlag_stimmen": F.when(is_tie_break, no),
    }
    exported = typed_circles.filter(F.col("ebene_code").isin(*LEVELS))
    return exported.withColumns(derived_columns).select(
        "file_id", "sender_id", *VOTE_RESULT
    )
