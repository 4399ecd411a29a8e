"""Merge converted results into the archive and validate them for publication as a portal dataset."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gazette.operators.skew import join_skewed_aggregate
from gazette.operators.vote_conversion import POLLING_DAY_KEY
from gazette.operators.vote_rows import TIMESTAMP_FIELDS
from gazette.operators.vote_totals import FULLY_COUNTED, RESULT_KEY, deduplicate_results
from gazette.schemas import VOTE_RESULT

# The published dataset omits the counting status columns and has stricter limits than a result file.
DATASET_COLUMNS = [
    name for name in VOTE_RESULT if name not in (FULLY_COUNTED, *TIMESTAMP_FIELDS)
]
DATASET_MAX_COUNT = 999_999
DATASET_MAX_LENGTHS = {
    "geschaeft_id": 50,
    "hauptgeschaeft_id": 50,
    "geschaeftsgruppe_id": 50,
    "bund_id": 20,
    "ebene": 20,
    "einflussbereich_id": 20,
    "titel": 500,
    "kurztitel": 200,
    "geschaeftstyp": 20,
    "gemeinde_bfs_nr": 10,
    "gemeinde_name": 100,
}


def replace_polling_days(archive: DataFrame, results: DataFrame) -> DataFrame:
    """Deduplicate the archive and replace all rows for each sender and polling day present in ``results``."""
    typed = results.select(
        "sender_id", *(F.col(name).cast(ddl) for name, ddl in VOTE_RESULT.items())
    )
    unchanged = join_skewed_aggregate(
        archive.distinct(),
        results.select(*POLLING_DAY_KEY).distinct(),
        POLLING_DAY_KEY,
        "left_anti",
    )
    return unchanged.unionByName(typed)


def filter_to_polling_days(archive: DataFrame, files: DataFrame) -> DataFrame:
    """Filter the archive to the polling days in ``files``. There are few enough dates to collect for predicate pushdown."""
    days = [day for (day,) in files.select("abstimmungstag").distinct().collect()]
    return archive.filter(F.col("abstimmungstag").isin(days))


def describe_merge(
    archive: DataFrame, new_days: DataFrame, merged: DataFrame
) -> DataFrame:
    """Return the merge action and summary metrics for each sender and polling day in the merged archive."""
    old_counts = (
        deduplicate_results(archive)
        .groupBy(*POLLING_DAY_KEY)
        .agg(F.count("*").alias("old_rows"))
    )
    metrics = {
        "result_rows": F.count("*"),
        "votes": F.count_distinct("geschaeft_id"),
        "unfinished_rows": F.count_if(~F.col(FULLY_COUNTED)),
        "ballots": F.sum("stimmzettel_eingegangen"),
    }
    action = (
        F.when(F.isnull("is_new"), "kept")
        .when(F.col("old_rows") > 0, "replaced")
        .otherwise("added")
    )
    return (
        merged.groupBy(*POLLING_DAY_KEY)
        .agg(*(metric.alias(name) for name, metric in metrics.items()))
        .join(old_counts, POLLING_DAY_KEY, "left")
        .join(
            new_days.select(*POLLING_DAY_KEY, F.lit(True).alias("is_new")),
            POLLING_DAY_KEY,
            "left",
        )
        .fillna(0, ["old_rows"])
        .select(*POLLING_DAY_KEY, action.alias("action"), "old_rows", *metrics)
    )


def with_dataset_violations(results: DataFrame) -> DataFrame:
    """Add ``too_long`` and ``out_of_range``, listing the columns that exceed the published dataset's limits."""
    count_columns = [name for name in DATASET_COLUMNS if VOTE_RESULT[name] == "bigint"]
    violations = {
        "too_long": [
            F.when(F.length(name) > limit, name)
            for name, limit in DATASET_MAX_LENGTHS.items()
        ],
        "out_of_range": [
            F.when(F.col(name) > DATASET_MAX_COUNT, name) for name in count_columns
        ],
    }
    return results.withColumns(
        {rule: F.array_compact(F.array(*names)) for rule, names in violations.items()}
    )


def filter_dataset_violations(checked: DataFrame) -> DataFrame:
    """Return the rows from ``with_dataset_violations`` that have at least one violation."""
    invalid_rows = checked.filter(F.size("too_long") + F.size("out_of_range") > 0)
    return invalid_rows.select(*RESULT_KEY, "too_long", "out_of_range")


def summarize_dataset_violations(checked: DataFrame) -> DataFrame:
    """Count invalid rows per sender and polling day. A single violation blocks publication of that group."""
    violation_counts = checked.groupBy(*POLLING_DAY_KEY).agg(
        F.count("*").alias("object_count"),
        *(
            F.count_if(F.size(rule) > 0).alias(rule)
            for rule in ("too_long", "out_of_range")
        ),
    )
    return violation_counts.withColumn(
        "published", F.col("too_long") + F.col("out_of_range") == 0
    )
