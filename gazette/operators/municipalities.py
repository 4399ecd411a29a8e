"""Estimate voting bias and cluster similar municipalities based on historical results."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gazette.functions.rules import is_true
from gazette.functions.values import SECONDS_PER_DAY
from gazette.operators.skew import join_skewed_aggregate
from gazette.operators.vote_rows import PROPOSAL
from gazette.operators.vote_totals import (
    FULLY_COUNTED,
    MUNICIPALITY_KEY,
    RESULT_KEY,
    VOTE_KEY,
    coalesce_zero,
    deduplicate_results,
)
from gazette.workspace import stage

NUM_CLUSTERS = 4

# Pseudocount of neutral votes added to the bias average, which shrinks estimates from short histories toward zero.
NEUTRAL_VOTES = 0.5


def _estimate_municipality_bias(history: DataFrame) -> DataFrame:
    """Return the smoothed average deviation of each municipality's ``share`` from the per-vote mean."""
    vote_means = history.groupBy(*VOTE_KEY).agg(F.avg("share").alias("level"))
    bias = F.sum(F.col("share") - F.col("level")) / (F.count("*") + NEUTRAL_VOTES)
    return (
        join_skewed_aggregate(history, vote_means, VOTE_KEY)
        .groupBy(*MUNICIPALITY_KEY)
        .agg(bias.alias("lean"))
    )


def predict_pending_shares(results: DataFrame) -> DataFrame:
    """Predict the yes share of the municipalities that had not reported by noon UTC on the latest voting day.

    A share is modelled as the vote's baseline (``level``) plus the municipality's bias (``lean``). Biases are
    estimated from earlier voting days; the baseline is the mean of the bias-corrected early results.
    """
    yes = F.col("ja_stimmen")
    answers = F.col("answers")
    share = F.col("share")
    bias = F.col("lean")
    counted = results.withColumn("answers", yes + F.col("nein_stimmen")).filter(
        F.col(FULLY_COUNTED) & (answers > 0)
    )
    noon = (
        F.unix_date("abstimmungstag").cast("bigint") * SECONDS_PER_DAY
        + SECONDS_PER_DAY // 2
    )
    is_early = is_true(F.unix_seconds("freigegeben_am") < noon)
    metrics = [yes, answers, (yes / answers).alias("share"), is_early.alias("early")]
    latest_days = counted.groupBy("sender_id").agg(
        F.max("abstimmungstag").alias("last_day")
    )
    shares = stage(
        join_skewed_aggregate(
            deduplicate_results(counted, *metrics), latest_days, ["sender_id"]
        ),
        "shares",
    )

    is_latest_day = F.col("abstimmungstag") == F.col("last_day")
    history = shares.filter(~is_latest_day)
    latest = shares.filter(is_latest_day)
    with_bias = stage(
        latest.join(
            _estimate_municipality_bias(history), MUNICIPALITY_KEY, "left"
        ).fillna(0.0, ["lean"]),
        "leans",
    )

    early = with_bias.filter("early").groupBy(*VOTE_KEY)
    estimates = early.agg(
        (F.sum(yes) / F.sum(answers)).alias("early_share"),
        F.avg(share - bias).alias("level"),
    )
    predicted = F.least(F.greatest(F.col("level") + bias, F.lit(0.0)), F.lit(1.0))
    pending = join_skewed_aggregate(
        with_bias.filter(~F.col("early")), estimates, VOTE_KEY
    )
    return pending.select(
        *RESULT_KEY,
        "early_share",
        share.alias("actual_share"),
        predicted.alias("predicted_share"),
    )


def build_voting_profiles(results: DataFrame) -> DataFrame:
    """Compute each municipality's turnout, yes share and postal share over all fully counted proposals."""
    yes = coalesce_zero("ja_stimmen")
    postal = coalesce_zero("stimmrechtsausweise_brieflich")
    ratios = {
        "turnout": (F.col("stimmzettel_eingegangen"), F.col("stimmberechtigte")),
        "yes_share": (yes, yes + coalesce_zero("nein_stimmen")),
        "postal_share": (postal, postal + coalesce_zero("stimmrechtsausweise_urne")),
    }
    proposals = results.filter(
        F.col(FULLY_COUNTED) & (F.col("geschaeftstyp") == PROPOSAL)
    )
    terms = (
        F.struct(num.alias("part"), denom.alias("whole")).alias(name)
        for name, (num, denom) in ratios.items()
    )
    totals = {name: F.sum(f"{name}.whole") for name in ratios}
    shares = (
        F.when(total > 0, F.sum(f"{name}.part") / total).alias(name)
        for name, total in totals.items()
    )
    return (
        deduplicate_results(proposals, *terms)
        .groupBy(*MUNICIPALITY_KEY)
        .agg(*shares)
        .dropna()
    )


def cluster_profiles(
    profiles: DataFrame, num_clusters: int = NUM_CLUSTERS, seed: int = 1
) -> DataFrame:
    """Assign a ``cluster`` to each row of ``build_voting_profiles`` using k-means on the unscaled ratios."""
    profiles = stage(profiles, "profiles")
    if profiles.isEmpty():
        return profiles.withColumn("cluster", F.lit(0))
    feature_cols = [name for name in profiles.columns if name not in MUNICIPALITY_KEY]
    with_features = profiles.withColumn(
        "features", array_to_vector(F.array(*feature_cols))
    )
    model = KMeans(
        k=num_clusters, seed=seed, maxIter=100, tol=1e-4, predictionCol="cluster"
    ).fit(with_features)
    return model.transform(with_features).drop("features")
