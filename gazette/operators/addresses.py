"""Build public resource URIs, landing page URLs, file names and download URLs."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gazette.functions.rules import first_violated_rule, is_true
from gazette.functions.urls import decode, encode_file_name, encode_segment
from gazette.operators.requests import SUBMISSION_ORDER
from gazette.operators.skew import join_skewed_aggregate
from gazette.schemas import DATASET, ISSUE, RESOURCE_KEY, SERIES
from gazette.settings import Settings
from gazette.workspace import stage

FORMATS = ["csv", "xlsx", "parquet"]
MAX_NAME_BYTES = 255
MAX_STEM_BYTES = 220
SHORTENED_TOPIC_LENGTH = 120


def resource_uri(identifier: Column, settings: Settings) -> Column:
    return F.concat(
        settings.column("baseUri"), F.lit("/dataset/"), encode_segment(identifier)
    )


def landing_page(identifier: Column, settings: Settings) -> Column:
    """Build the resource's landing page URL. An issue's page is nested under its series."""
    kind = F.col("kind")
    series_path = settings.column("seriesPath")
    path = (
        F.when(kind == DATASET, settings.column("datasetPath"))
        .when(kind == SERIES, series_path)
        .otherwise(
            F.concat(series_path, encode_segment("topic"), settings.column("issuePath"))
        )
    )
    return F.concat(settings.column("baseUri"), path, encode_segment(identifier))


def office_uri(identifier: Column, settings: Settings) -> Column:
    return F.concat(settings.column("baseUri"), F.lit("/agent/"), identifier)


def file_stem() -> Column:
    """Build the resource's file name without an extension, shortened if needed to fit file system limits."""
    suffix = F.when(
        F.col("kind") == ISSUE, F.concat(F.lit("_"), encode_file_name("label"))
    ).otherwise("")
    stem = F.concat("topic", suffix)
    shortened = F.concat(
        F.substring("topic", 1, SHORTENED_TOPIC_LENGTH),
        F.lit("_"),
        F.sha2("label", 256),
    )
    return F.when(F.octet_length(stem) > MAX_STEM_BYTES, shortened).otherwise(stem)


def published_url(distributions: Column, file_format: Column) -> Column:
    """Return the download URL of the first distribution in ``file_format``, or null if there is none."""
    index = F.array_position(distributions["format"], file_format).cast("int") - 1
    return F.get(distributions["download_url"], index)


def name_in(url: Column) -> Column:
    """Extract the file name from a download URL. Return null if it cannot be decoded."""
    return decode(F.regexp_extract(url, r"\A[^?#]*/([^/?#]*)", 1), plus_is_space=True)


def assign_file_names(
    requests: DataFrame, entries: DataFrame, keep: Sequence[str] = ()
) -> DataFrame:
    """Assign each data delivery one file name per format. Published names are reused so that links stay valid."""

    def get_published_name(file_format: Column) -> Column:
        url = published_url(F.col("distributions"), file_format)
        return F.when(F.isnotnull(url), F.struct(name_in(url).alias("name")))

    existing = F.get("published", F.col("index"))
    name = F.col("file_name")
    default_name = F.concat("stem", F.lit("."), "format")
    is_safe = ~name.isin("", ".", "..") & ~name.rlike(r"[/\\]")
    published_names = entries.select(
        *RESOURCE_KEY,
        F.transform(F.lit(FORMATS), get_published_name).alias("published")
    )
    return (
        requests.filter("has_data")
        .withColumn("stem", file_stem())
        .join(published_names, RESOURCE_KEY, "left")
        .select("*", F.posexplode(F.lit(FORMATS)).alias("index", "format"))
        .withColumn(
            "file_name",
            F.when(F.isnull(existing), default_name).otherwise(existing["name"]),
        )
        .withColumns({"reused": F.isnotnull(existing), "unsafe": ~is_true(is_safe)})
        .select("delivery_id", "format", name, "reused", "unsafe", *keep)
    )


def find_file_name_collisions(entries: DataFrame) -> DataFrame:
    """Return each entry's download file names that collide with another entry's, with a count of ``resources``."""
    links = F.arrays_zip("distributions.format", "distributions.download_url")
    supported_links = F.filter(links, lambda link: link["format"].isin(FORMATS))
    names = F.array_distinct(F.transform(supported_links["download_url"], name_in))
    entry_files = entries.select(
        F.explode(names).alias("file_name"), *RESOURCE_KEY
    ).filter(F.col("file_name") != "")
    collisions = (
        entry_files.groupBy("file_name")
        .agg(F.count("*").alias("resources"))
        .filter(F.col("resources") > 1)
    )
    return join_skewed_aggregate(entry_files, collisions, ["file_name"])


def build_distributions(
    identifier: Column, existing_distributions: Column, settings: Settings
) -> Column:
    """Build one distribution per format for a delivered resource, preserving published download URLs."""

    def build_distribution(file_format: Column) -> Column:
        name = encode_file_name(F.concat(file_stem(), F.lit("."), file_format))
        new_url = F.concat(settings.column("downloadBase"), F.lit("/"), name)
        uri = F.concat(
            resource_uri(identifier, settings), F.lit("/distribution/"), file_format
        )
        return F.struct(
            uri.alias("distribution_uri"),
            landing_page(identifier, settings).alias("access_url"),
            F.coalesce(
                published_url(existing_distributions, file_format), new_url
            ).alias("download_url"),
            file_format.alias("format"),
        )

    return F.transform(F.lit(FORMATS), build_distribution)


def plan_downloads(requests: DataFrame, entries: DataFrame) -> DataFrame:
    """Return the ``file_name`` of each requested download, with a ``problem`` if it cannot be published.

    ``requests`` must have a ``fits_workbook`` column. If resources share a file name, it is assigned to the
    latest delivery, as if they had been published sequentially.
    """
    name = F.col("file_name")
    sort_key = F.struct(*SUBMISSION_ORDER, "format")
    file_rules = {
        "unstorable_name": (F.octet_length(name) > MAX_NAME_BYTES)
        | name.contains("\0"),
        "too_large": (F.col("format") == "xlsx") & ~F.col("fits_workbook"),
    }
    downloads = assign_file_names(
        requests, entries, keep=[*RESOURCE_KEY, "submitted_at", "fits_workbook"]
    )
    downloads = stage(
        downloads.withColumn("problem", first_violated_rule(file_rules)), "downloads"
    )
    owners = (
        downloads.filter(F.isnull("problem"))
        .groupBy(name)
        .agg(F.max(sort_key).alias("owner"))
    )
    problem = F.coalesce(
        "problem", F.when(sort_key != F.col("owner"), "name_taken")
    ).alias("problem")
    return downloads.join(owners, "file_name", "left").select(
        *RESOURCE_KEY, "delivery_id", "format", name, problem
    )


def with_excluded_formats(resources: DataFrame, downloads: DataFrame) -> DataFrame:
    """Add a ``left_out`` column listing each resource's formats whose download has a ``problem``."""
    failed = downloads.filter(F.isnotnull("problem")).groupBy(*RESOURCE_KEY)
    return resources.join(
        failed.agg(F.collect_set("format").alias("left_out")), RESOURCE_KEY, "left"
    )


def drop_excluded_formats(distributions: Column) -> Column:
    """Filter out distributions that have no file, using the ``left_out`` column from ``with_excluded_formats``."""
    return F.filter(
        distributions,
        lambda link: ~is_true(F.array_contains("left_out", link["format"])),
    )
