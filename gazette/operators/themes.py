"""Suggest a theme for a sheet using multinomial naive Bayes, with the model stored as a table.

The vocabulary grows with the sheets, so it is never collected to the driver: a sheet's words are joined
to their per-theme counts, and themes in which a word does not occur use a smoothed default.
"""

import json
from math import log

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gazette.settings import collect_configuration_rows
from gazette.workspace import stage

TEXT_COLUMNS = ["title", "description", "keywords"]
SMOOTHING = 0.5

# Fixed-point sums are order-independent, so identical texts get identical scores.
DECIMAL_TYPE = "decimal(18,9)"


def main_theme() -> Column:
    return F.get("themes", 0)


def _words() -> Column:
    """Tokenize a sheet into distinct words. Deduplication keeps a long text from outweighing many short ones."""
    text = F.lower(F.concat_ws(" ", *TEXT_COLUMNS))
    return F.array_distinct(F.regexp_extract_all(text, F.lit(r"[\p{L}\p{N}]+"), 0))


def predict_themes(training: DataFrame, candidates: DataFrame, key: str) -> DataFrame:
    """Return ``(key, suggested_theme, confidence)`` for each candidate, or no rows if no training sheet has a theme."""
    labelled = training.select(
        main_theme().alias("theme"), _words().alias("words")
    ).filter(F.isnotnull("theme"))
    word_counts = stage(
        labelled.withColumn("word", F.explode("words"))
        .groupBy("word", "theme")
        .count(),
        "theme-counts",
    )
    vocabulary = stage(word_counts.select("word").distinct(), "vocabulary")
    smoothing_total = SMOOTHING * max(vocabulary.count(), 1)
    # Themes come from a manually maintained vocabulary, so their priors can be inlined in the plan as one literal.
    theme_stats = collect_configuration_rows(
        labelled.groupBy("theme").agg(F.count("*"), F.sum(F.size("words")))
    )
    priors = [
        {
            "theme": theme,
            "prior": log(n_sheets),
            "default": log(SMOOTHING / (n_words + smoothing_total)),
        }
        for theme, n_sheets, n_words in theme_stats
    ]
    priors = F.from_json(
        F.lit(json.dumps(priors)),
        "array<struct<theme string, prior double, default double>>",
    )

    candidate_words = candidates.select(key, F.explode(_words()).alias("word"))
    known_word_counts = (
        candidate_words.join(vocabulary, "word", "left_semi")
        .groupBy(key)
        .agg(F.count("*").alias("known_words"))
    )
    evidence = (
        F.sum(F.log1p(F.col("count") / SMOOTHING).cast(DECIMAL_TYPE))
        .cast("double")
        .alias("evidence")
    )
    score = (
        F.col("prior")
        + F.zeroifnull("evidence")
        + F.zeroifnull("known_words") * F.col("default")
    )
    # The collected list is bounded: each candidate has one score per theme.
    ranking = F.sort_array(
        F.collect_list(F.struct(score.alias("score"), "theme")), asc=False
    )
    best = F.get("ranking", 0)
    softmax_denominator = F.aggregate(
        "ranking",
        F.lit(0.0),
        lambda acc, item: acc + F.exp(item["score"] - best["score"]),
    )
    return (
        candidates.join(known_word_counts, key, "left")
        .select(key, "known_words", F.inline(priors))
        .join(
            candidate_words.join(word_counts, "word")
            .groupBy(key, "theme")
            .agg(evidence),
            [key, "theme"],
            "left",
        )
        .groupBy(key)
        .agg(ranking.alias("ranking"))
        .select(
            key,
            best["theme"].alias("suggested_theme"),
            (1 / softmax_denominator).alias("confidence"),
        )
    )
