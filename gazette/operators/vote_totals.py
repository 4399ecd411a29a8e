"""Aggregate municipal results into totals, outcomes and turnout. Percentages are always ratios of sums."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gazette.functions.rules import is_true
from gazette.functions.text import ColumnOrName, column
from gazette.operators.skew import join_skewed_aggregate
from gazette.operators.vote_rows import COUNTER_PROPOSAL, PROPOSAL, TIE_BREAK
from gazette.workspace import stage

VOTE_KEY = ["sender_id", "abstimmungstag", "geschaeft_id"]
RESULT_KEY = [*VOTE_KEY, "gemeinde_bfs_nr"]
MUNICIPALITY_KEY = ["sender_id", "gemeinde_bfs_nr"]
FULLY_COUNTED = "vollstaendig_ausgezaehlt"
RECENT_DAYS = 4


def deduplicate_results(results: DataFrame, *columns: ColumnOrName) -> DataFrame:
    """Deduplicate results. Rows with the same key are exact duplicates, so only the selected columns are shuffled."""
    return results.select(*RESULT_KEY, *columns).distinct()


def yes_no_votes() -> tuple[Column, Column]:
    """Return the yes and no vote columns. In a tie-break, these are the proposal and counter-proposal votes."""
    is_tie_break = F.col("geschaeftstyp") == TIE_BREAK
    return (
        F.when(is_tie_break, F.col("stichfrage_hauptvorlage_stimmen")).otherwise(
            F.col("ja_stimmen")
        ),
        F.when(is_tie_break, F.col("stichfrage_gegenvorschlag_stimmen")).otherwise(
            F.col("nein_stimmen")
        ),
    )


def coalesce_zero(count: ColumnOrName) -> Column:
    return F.coalesce(count, F.lit(0))


def percent(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    return F.try_divide(column(numerator) * 100.0, denominator)


def _yes_percent() -> Column:
    return percent("yes_votes", F.col("yes_votes") + F.col("no_votes"))


def compute_sender_totals(results: DataFrame) -> DataFrame:
    """Compute totals, turnout and yes percentage per sender and vote."""
    yes, no = yes_no_votes()
    counts = {
        "voters": F.col("stimmberechtigte"),
        "ballots": F.col("stimmzettel_eingegangen"),
        "yes_votes": yes,
        "no_votes": no,
        "unanswered": F.col("stimmen_ohne_antwort"),
    }
    return (
        deduplicate_results(
            results,
            "geschaeftstyp",
            FULLY_COUNTED,
            *(count.alias(name) for name, count in counts.items()),
        )
        .groupBy(*VOTE_KEY, "geschaeftstyp")
        .agg(
            F.count("*").alias("municipalities"),
            F.count_if(FULLY_COUNTED).alias("counted"),
            *(F.sum(name).alias(name) for name in counts),
        )
        .withColumns(
            {
                "turnout_percent": percent("ballots", "voters"),
                "yes_percent": _yes_percent(),
            }
        )
    )


def compute_federal_totals(results: DataFrame) -> DataFrame:
    """Aggregate federal votes across all senders, including the number of senders for and against."""
    federal_vote_key = ["abstimmungstag", "bund_id", "geschaeftstyp"]
    yes, no = yes_no_votes()
    federal_results = results.filter(
        (F.col("ebene") == "bund") & F.isnotnull("bund_id")
    )
    value_columns = [
        coalesce_zero(yes).alias("yes_votes"),
        coalesce_zero(no).alias("no_votes"),
        F.col(FULLY_COUNTED).alias("complete"),
    ]
    sums = [F.sum("yes_votes").alias("yes_votes"), F.sum("no_votes").alias("no_votes")]
    is_complete = F.every("complete").alias("complete")
    margin = F.col("yes_votes") - F.col("no_votes")
    sender_counts = {
        "senders": F.count("*"),
        "senders_yes": F.count_if(margin > 0),
        "senders_no": F.count_if(margin < 0),
    }
    return (
        deduplicate_results(federal_results, "bund_id", "geschaeftstyp", *value_columns)
        .groupBy(*federal_vote_key, "sender_id")
        .agg(*sums, is_complete)
        .groupBy(*federal_vote_key)
        .agg(
            *(count.alias(name) for name, count in sender_counts.items()),
            *sums,
            is_complete,
        )
        .select(
            *federal_vote_key,
            *sender_counts,
            "yes_votes",
            "no_votes",
            _yes_percent().alias("yes_percent"),
            "complete",
        )
    )


def compute_group_outcomes(results: DataFrame) -> DataFrame:
    """Compute the outcome of each group of proposal, counter-proposal and tie-break question."""
    yes, no = yes_no_votes()
    subtype = F.col("geschaeftstyp")
    margin = F.col("margin")
    subtype_by_column = {
        "proposal_margin": PROPOSAL,
        "counter_margin": COUNTER_PROPOSAL,
        "tie_break_margin": TIE_BREAK,
    }
    proposal_passed = is_true(F.col("proposal_margin") > 0)
    counter_passed = is_true(F.col("counter_margin") > 0)
    tie_break_margin = F.col("tie_break_margin")
    tie_break_outcome = (
        F.when(tie_break_margin > 0, "proposal")
        .when(tie_break_margin < 0, "counter_proposal")
        .otherwise("undecided")
    )
    outcome = (
        F.when(proposal_passed & counter_passed, tie_break_outcome)
        .when(proposal_passed, "proposal")
        .when(counter_passed, "counter_proposal")
    )
    return (
        deduplicate_results(
            results,
            "geschaeftsgruppe_id",
            "geschaeftstyp",
            (coalesce_zero(yes) - coalesce_zero(no)).alias("margin"),
        )
        .groupBy("sender_id", "abstimmungstag", "geschaeftsgruppe_id")
        .agg(
            *(
                F.sum(F.when(subtype == target_subtype, margin)).alias(name)
                for name, target_subtype in subtype_by_column.items()
            )
        )
        .dropna(how="all", subset=["counter_margin", "tie_break_margin"])
        .withColumn("outcome", outcome.otherwise("neither"))
    )


def compute_turnout_series(results: DataFrame) -> DataFrame:
    """Compute turnout per municipality and polling day, with its previous value, rolling mean and sender-level turnout.

    Windows run over daily sums, so a partition has at most one row per calendar day.
    """
    complete_results = results.filter(
        F.col(FULLY_COUNTED) & (F.col("stimmberechtigte") > 0)
    )
    count_columns = ["stimmzettel_eingegangen", "stimmberechtigte"]
    municipality_day_key = [*MUNICIPALITY_KEY, "abstimmungstag"]
    sender_day_key = ["sender_id", "abstimmungstag"]
    daily_sums = (
        deduplicate_results(complete_results, *count_columns)
        .groupBy(*municipality_day_key)
        .agg(*(F.sum(name).alias(name) for name in count_columns))
    )
    municipality_turnout = stage(daily_sums, "daily-sums").withColumn(
        "turnout_percent", percent(*count_columns)
    )
    sender_turnout = municipality_turnout.groupBy(*sender_day_key).agg(
        percent(*map(F.sum, count_columns)).alias("sender_percent")
    )
    window = Window.partitionBy(*MUNICIPALITY_KEY).orderBy("abstimmungstag")
    return join_skewed_aggregate(
        municipality_turnout, sender_turnout, sender_day_key
    ).select(
        *municipality_day_key,
        "turnout_percent",
        "sender_percent",
        F.lag("turnout_percent").over(window).alias("previous_percent"),
        F.avg("turnout_percent")
        .over(window.rowsBetween(1 - RECENT_DAYS, 0))
        .alias("recent_mean_percent"),
    )
