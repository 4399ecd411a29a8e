"""Profiling jobs for reviewing delivered data and drafting value models."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gazette.operators import profiles
from gazette.operators.delivered_files import DeliveredFiles
from gazette.operators.redeliveries import diff_redeliveries
from gazette.operators.requests import SUBMISSION_ORDER
from gazette.operators.resources import issue_resources
from gazette.operators.skew import last_per_group
from gazette.operators.verdicts import data_violations, faultless_layouts
from gazette.plans.intake import load_contracts, load_delivered_files
from gazette.schemas import RESOURCE_KEY
from gazette.sources.tables import Source, open_tables


def profile_delivered_columns(spark: SparkSession, data_dir: Source) -> DataFrame:
    """Compute exact counts, the longest value and the most frequent value for every delivered column."""
    return profiles.profile_columns(load_delivered_files(open_tables(spark, data_dir)))


def diff_redelivered_data(spark: SparkSession, data_dir: Source) -> DataFrame:
    """Count added, removed and unchanged records in each redelivery, and flag header changes."""
    tables = open_tables(spark, data_dir)
    return diff_redeliveries(tables.requests, tables.csv_records)


def query_published_series(spark: SparkSession, data_dir: Source) -> DataFrame:
    """Sum each integer column per published issue and compute the change from the previous issue."""
    tables = open_tables(spark, data_dir)
    published_df = issue_resources(tables.datasheets).filter(
        F.col("publication_status") == "published"
    )
    contracts_df = load_contracts(tables, with_models=True).join(
        published_df, RESOURCE_KEY, "left_semi"
    )
    files = DeliveredFiles.under(contracts_df, tables.csv_records)
    latest_df = last_per_group(
        faultless_layouts(files, data_violations(files)), RESOURCE_KEY, SUBMISSION_ORDER
    )
    return profiles.sum_integer_columns(files.restricted_to(latest_df))


def approx_column_distincts(spark: SparkSession, data_dir: Source) -> DataFrame:
    """Estimate the distinct count per topic and column, to identify candidate keys and code lists."""
    return profiles.estimate_distinct_counts(
        load_delivered_files(open_tables(spark, data_dir))
    )


def approx_value_quantiles(spark: SparkSession, data_dir: Source) -> DataFrame:
    """Estimate lower, middle and upper quantiles per topic and numeric column, to help set plausible ranges."""
    return profiles.estimate_quantiles(
        load_delivered_files(open_tables(spark, data_dir))
    )


def approx_frequent_values(spark: SparkSession, data_dir: Source) -> DataFrame:
    """Estimate frequent values per text column name across all topics, as candidates for code lists."""
    return profiles.estimate_frequent_values(
        load_delivered_files(open_tables(spark, data_dir))
    )
