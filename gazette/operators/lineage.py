"""Trace the lineage of each release back to its root.

A release's ``walk`` holds its traversal state: the ancestor ``reached`` so far and the ``depth`` to it.
``broken`` is null until the walk is resolved to a root.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gazette import manifest
from gazette.functions.json_fields import parse_object, string_value
from gazette.operators.releases import LOG
from gazette.workspace import stage

# Pointer jumps per step. Each step multiplies the distance covered by HOPS_PER_STEP + 1.
HOPS_PER_STEP = 3


def release_sources(files: DataFrame) -> DataFrame:
    """Return each release with the ``source_id`` of the parent release named in its report, or null."""
    is_report = (F.col("area") == LOG) & (F.col("file_name") == manifest.REPORT_FILE)
    reports = files.filter(is_report).withColumn(
        "json", parse_object("file_bytes", ["sourceReleaseId"])
    )
    sources = reports.select(
        "release_id", string_value("json.sourceReleaseId").alias("source_id")
    )
    all_releases = files.select("release_id").unionByName(
        sources, allowMissingColumns=True
    )
    return all_releases.groupBy("release_id").agg(F.max("source_id").alias("source_id"))


def trace_lineage(sources: DataFrame) -> DataFrame:
    """Follow ``source_id`` from each release to its ``root_id`` using pointer jumping.

    Each step extends every unresolved walk by the walk of its current ancestor, so the number of
    steps is logarithmic in the length of the longest chain. Depths are contiguous, so once a step
    resolves no walks, all remaining walks lead into cycles.
    """
    walks = stage(_init_walks(stage(sources, "sources")), "walks")
    previous_count = None
    unresolved_count = walks.filter(_is_unresolved()).count()
    while unresolved_count not in (0, previous_count):
        walks = stage(_step(walks), "walks")
        previous_count = unresolved_count
        unresolved_count = walks.filter(_is_unresolved()).count()
    return walks.select(
        "release_id",
        "source_id",
        F.when(~_is_unresolved(), F.col("walk.reached")).alias("root_id"),
        F.when(~_is_unresolved(), F.col("walk.depth")).alias("depth"),
        F.coalesce("walk.broken", F.lit(True)).alias("broken"),
    )


def _is_unresolved() -> Column:
    return F.isnull("walk.broken")


def _init_walks(sources: DataFrame) -> DataFrame:
    known_releases = sources.select(
        F.col("release_id").alias("source_id"), F.lit(True).alias("known")
    )
    is_root = F.isnull("known")
    walk = F.struct(
        F.when(is_root, F.col("release_id"))
        .otherwise(F.col("source_id"))
        .alias("reached"),
        F.when(is_root, 0).otherwise(1).cast("bigint").alias("depth"),
        F.when(is_root, F.isnotnull("source_id")).alias("broken"),
    )
    return sources.join(known_releases, "source_id", "left").select(
        "release_id", "source_id", walk.alias("walk")
    )


def _step(walks: DataFrame) -> DataFrame:
    walk = F.col("walk")
    ancestor = F.col("ahead")
    is_unresolved = _is_unresolved()
    ancestor_walks = walks.select(
        F.col("release_id").alias("next"), walk.alias("ahead")
    )
    # Newly resolved walks join on their own release ID to avoid skew when many share the same root.
    next_release = F.when(is_unresolved, walk["reached"]).otherwise(F.col("release_id"))
    extended = F.when(
        is_unresolved, ancestor.withField("depth", walk["depth"] + ancestor["depth"])
    ).otherwise(walk)
    active_walks = walks.filter(is_unresolved)
    for _ in range(HOPS_PER_STEP):
        joined = active_walks.withColumn("next", next_release).join(
            ancestor_walks, "next"
        )
        active_walks = joined.select("release_id", "source_id", extended.alias("walk"))
    return walks.filter(~is_unresolved).union(active_walks)
