"""Jobs that analyse the archive of published vote results."""

from pyspark.sql import DataFrame, SparkSession

from gazette.operators import municipalities
from gazette.operators import vote_totals as totals
from gazette.sources.tables import Source, open_tables


def vote_totals(spark: SparkSession, data_dir: Source) -> DataFrame:
    """Compute totals, turnout and yes share per sender and vote."""
    return totals.compute_sender_totals(open_tables(spark, data_dir).vote_archive)


def federal_vote_totals(spark: SparkSession, data_dir: Source) -> DataFrame:
    """Compute the overall result of each federal vote, with the number of senders for and against."""
    return totals.compute_federal_totals(open_tables(spark, data_dir).vote_archive)


def tie_break_outcomes(spark: SparkSession, data_dir: Source) -> DataFrame:
    """Determine the outcome per sender of each vote group (proposal, counter-proposal and tie-break question)."""
    return totals.compute_group_outcomes(open_tables(spark, data_dir).vote_archive)


def turnout_history(spark: SparkSession, data_dir: Source) -> DataFrame:
    """Compute each municipality's turnout time series by polling day, alongside its sender's turnout."""
    return totals.compute_turnout_series(open_tables(spark, data_dir).vote_archive)


def project_pending_results(spark: SparkSession, data_dir: Source) -> DataFrame:
    """Predict the yes share of late-reporting municipalities from their voting history and the early results."""
    return municipalities.predict_pending_shares(
        open_tables(spark, data_dir).vote_archive
    )


def cluster_municipalities(spark: SparkSession, data_dir: Source) -> DataFrame:
    """Cluster municipalities into four peer groups by turnout, approval and postal voting."""
    return municipalities.cluster_profiles(
        municipalities.build_voting_profiles(open_tables(spark, data_dir).vote_archive)
    )
