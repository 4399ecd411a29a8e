"""Classify URLs with hand-written site rules, falling back to association rules mined from labelled pages."""

from collections.abc import Sequence
from math import ceil
from typing import NamedTuple

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gazette.llm.frames import left_join_as_struct, scratch_space
from gazette.operators.skew import BROADCAST_BYTES
from gazette.workspace import stage

_URL_PATTERN = r"://([^/?#]*)([^?#]*)\??([^#]*)"
_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


class SiteRule(NamedTuple):
    """An allow or block rule that matches ``host`` and its subdomains, for paths that start with ``path``."""

    verdict: str
    host: str
    path: str = "/"


def url_host(url: Column) -> Column:
    """Extract the host (after the first ``://``, up to ``/``, ``?`` or ``#``), ASCII-lowercased. Empty if absent."""
    return F.translate(_url_part(url, 1), _UPPER, _UPPER.lower())


def url_path(url: Column) -> Column:
    """Extract the path (after the host, up to ``?`` or ``#``). Empty if the URL has no host part."""
    return _url_part(url, 2)


def url_tokens(url: Column) -> Column:
    """Tokenize a URL into distinct lowercase runs of letters, prefixed by component, as in ``host:casino``."""

    def tokenize_component(group_index: int, prefix: str) -> Column:
        words = F.regexp_extract_all(
            F.lower(_url_part(url, group_index)), F.lit(r"\p{L}+"), 0
        )
        return F.transform(words, lambda word: F.concat(F.lit(f"{prefix}:"), word))

    return F.array_distinct(
        F.concat(
            tokenize_component(1, "host"),
            tokenize_component(2, "path"),
            tokenize_component(3, "query"),
        )
    )


def mine_block_rules(
    labelled_urls: DataFrame,
    min_support: float = 0.001,
    min_count: int = 10,
    min_confidence: float = 0.8,
    max_rule_tokens: int = 3,
    basket_tokens: int = 10,
) -> DataFrame:
    """Mine token itemsets that predict unwanted pages, from rows of ``url`` and the boolean ``unwanted``.

    FP-growth finds the itemsets that meet both ``min_support`` and ``min_count`` among the unwanted rows.
    Support and confidence are then computed over all rows. A rule is kept if it reaches ``min_confidence``
    and no shorter rule makes it redundant. Every such rule of up to ``max_rule_tokens`` is found: ``basket_tokens``
    only sets the token count above which a URL is split into several baskets, built from its frequent pairs.

    Returns ``tokens``, the rarest token as ``anchor``, ``support`` (unwanted rows) and ``confidence``. Rows with
    a null in either column are ignored, and duplicates count separately. The result is empty if no row is unwanted.
    """
    with scratch_space(labelled_urls.sparkSession) as scratch:
        examples = scratch.stage(_deduplicate_examples(labelled_urls), "examples")
        support_threshold = ceil(
            max(
                min_count,
                min_support * (examples.agg(F.sum("support")).first()[0] or 0),
                1,
            )
        )
        occurrences = examples.select(
            "example", "n_rows", "support", F.explode("url_tokens").alias("token")
        )
        frequent_tokens = scratch.stage(
            _compute_confidence(occurrences, "token").filter(
                F.col("support") >= support_threshold
            ),
            "tokens",
        )
        # A token or pair that is a rule by itself makes all its supersets redundant.
        is_confident = F.col("confidence") >= min_confidence

        def score_itemsets(itemsets: DataFrame) -> DataFrame:
            candidates = scratch.stage(
                _select_anchor_tokens(itemsets, frequent_tokens), "candidates"
            )
            scored = _compute_confidence(
                _match_rules(examples, candidates), "tokens", "anchor"
            ).drop("n_rows")
            return scratch.stage(
                scored.filter(F.col("support") >= support_threshold), "rules"
            )

        combinable = occurrences.filter("support > 0").join(
            frequent_tokens.filter(~is_confident), "token", "left_semi"
        )
        token_lists = combinable.groupBy("example", "support").agg(
            F.sort_array(F.collect_list("token")).alias("items")
        )
        token_lists = scratch.stage(
            token_lists.withColumn("is_long", F.size("items") > basket_tokens),
            "token-lists",
        )
        itemsets, baskets = frequent_tokens.filter(is_confident).select(
            F.array("token")
        ), token_lists.filter("not is_long")
        if max_rule_tokens > 1 and not token_lists.filter("is_long").isEmpty():
            token_pairs = _generate_token_pairs(token_lists)
            frequent_pairs = score_itemsets(
                token_pairs.groupBy("tokens")
                .agg(F.sum("support").alias("n"))
                .filter(F.col("n") >= support_threshold)
            )
            extensible_pairs = token_pairs.filter("is_long").join(
                frequent_pairs.filter(~is_confident), "tokens", "left_semi"
            )
            itemsets = itemsets.union(
                frequent_pairs.filter(is_confident).select("tokens")
            )
            baskets = baskets.unionByName(
                _build_bounded_baskets(
                    extensible_pairs, basket_tokens, max_rule_tokens
                ),
                True,
            )
        # Cap replication at the support threshold: that many copies already make every subset of a basket frequent.
        copies = F.array_repeat(
            "items", F.least("support", F.lit(support_threshold)).cast("int")
        )
        baskets = scratch.stage(
            baskets.select(F.explode(copies).alias("items")), "baskets"
        )

        rules = score_itemsets(
            _itemsets(baskets, support_threshold, max_rule_tokens).union(itemsets)
        ).filter(is_confident)
        implied = _match_rules(
            rules.select(F.col("tokens").alias("url_tokens")), rules
        ).filter("tokens != url_tokens")
        redundant = implied.select(F.col("url_tokens").alias("tokens"))
        return scratch.keep(rules.join(redundant, "tokens", "left_anti"), "url-rules")


def judge_urls(
    pages: DataFrame, block_rules: DataFrame, site_rules: Sequence[SiteRule] = ()
) -> DataFrame:
    """Classify each row's ``url``, adding or replacing ``host, path, rule, mined_rule`` and ``verdict`` (allow or block).

    The longest matching site rule takes precedence, and block wins ties. Otherwise the URL is blocked if it
    contains all tokens of one of the ``block_rules``; ``mined_rule`` is the match with the highest confidence.
    A null URL, or one without ``://``, has an empty host and path and is allowed. Rows are classified independently.
    """
    url = F.coalesce("url", F.lit(""))
    matches = _match_rules(
        pages.select(url.alias("url"), url_tokens(url).alias("url_tokens")), block_rules
    )
    best_matches = matches.groupBy("url").agg(
        F.max(F.struct("confidence", "support", "tokens"))["tokens"].alias("tokens")
    )
    df, mined_col = left_join_as_struct(
        pages, stage(best_matches, "blocked-urls"), url=url
    )
    df = df.withColumns({"host": url_host(url), "path": url_path(url)})
    site_match = _longest_matching_rule(site_rules, F.col("host"), F.col("path"))
    verdict = F.coalesce(
        site_match["verdict"], F.when(F.isnull(mined_col), "allow").otherwise("block")
    )
    columns = {
        "rule": site_match["rule"],
        "mined_rule": F.array_join(F.col(mined_col)["tokens"], " "),
        "verdict": verdict,
    }
    return df.withColumns(columns).drop(mined_col)


def _url_part(url: Column, number: int) -> Column:
    return F.regexp_extract(F.coalesce(url, F.lit("")), _URL_PATTERN, number)


def _longest_matching_rule(
    site_rules: Sequence[SiteRule], host: Column, path: Column
) -> Column:
    def evaluate_rule(rule: SiteRule) -> Column:
        is_match = (
            (host == rule.host) | host.endswith(f".{rule.host}")
        ) & path.startswith(rule.path)
        return F.when(
            is_match,
            F.struct(
                F.lit(rule.host + rule.path).alias("rule"),
                F.lit(rule.verdict).alias("verdict"),
            ),
        )

    sorted_rules = sorted(
        site_rules,
        key=lambda rule: (-len(rule.host + rule.path), rule.verdict != "block", rule),
    )
    return F.coalesce(
        *map(evaluate_rule, sorted_rules),
        F.lit(None).cast("struct<rule: string, verdict: string>"),
    )


def _deduplicate_examples(labelled_urls: DataFrame) -> DataFrame:
    """Aggregate to one row and id per set of ``url_tokens``, so that a frequent URL costs no more than a rare one."""
    valid_df = labelled_urls.select("url", "unwanted").dropna()
    grouped = valid_df.select(
        F.sort_array(url_tokens(F.col("url"))).alias("url_tokens"), "unwanted"
    ).groupBy("url_tokens")
    counts = grouped.agg(
        F.count("*").alias("n_rows"), F.count_if("unwanted").alias("support")
    )
    return counts.withColumn("example", F.monotonically_increasing_id())


def _compute_confidence(df: DataFrame, *keys: str) -> DataFrame:
    counts = df.groupBy(*keys).agg(
        F.sum("n_rows").alias("n_rows"), F.sum("support").alias("support")
    )
    return counts.withColumn("confidence", F.col("support") / F.col("n_rows"))


def _generate_token_pairs(token_lists: DataFrame) -> DataFrame:
    """Return every unordered pair from each URL's token list as ``tokens``."""
    first_tokens = token_lists.select(
        "*", F.posexplode("items").alias("index", "first")
    )
    pairs = first_tokens.withColumn(
        "second", F.explode(F.slice("items", F.col("index") + 2, F.size("items")))
    )
    return pairs.select(
        "example", "support", "is_long", F.array("first", "second").alias("tokens")
    )


def _build_bounded_baskets(
    pairs: DataFrame, size: int, max_rule_tokens: int
) -> DataFrame:
    """Build baskets of about ``size`` tokens that cover every rule derivable from a long URL's ``pairs``.

    FP-growth's output doubles with each token of a frequent basket. A rule's first token pairs with all its others,
    so a basket holds one token and its partners. Long partner lists are split into groups, one basket per combination.
    """
    by_first_token = pairs.groupBy(
        "example", "support", F.slice("tokens", 1, 1).alias("first")
    )
    baskets = by_first_token.agg(
        F.sort_array(F.collect_list(F.col("tokens")[1])).alias("partners")
    )
    group_size = F.when(F.size("partners") < size, size).otherwise(
        max(1, (size - 1) // (max_rule_tokens - 1))
    )
    n_groups = F.greatest(
        F.ceil(F.size("partners") / group_size).cast("int"), F.lit(max_rule_tokens - 1)
    )
    last_group, selected_groups = F.lit(-1), []
    for n_remaining in range(max_rule_tokens - 1, 0, -1):
        group_col = f"group_{n_remaining}"
        baskets = baskets.withColumn(
            group_col, F.explode(F.sequence(last_group + 1, n_groups - n_remaining))
        )
        last_group = F.col(group_col)
        selected_groups.append(
            F.slice("partners", last_group * group_size + 1, group_size)
        )
    return baskets.select(
        "support", F.concat("first", *selected_groups).alias("items")
    ).filter(F.size("items") > 2)


def _itemsets(baskets: DataFrame, least: int, max_size: int) -> DataFrame:
    if (n_baskets := baskets.count()) < least:
        return baskets.limit(0).toDF("tokens")
    parallelism = baskets.sparkSession.sparkContext.defaultParallelism
    itemsets = (
        FPGrowth(minSupport=(least - 0.5) / n_baskets, numPartitions=parallelism)
        .fit(baskets)
        .freqItemsets
    )
    return itemsets.filter(F.size("items") <= max_size).select(
        F.sort_array("items").alias("tokens")
    )


def _select_anchor_tokens(itemsets: DataFrame, frequent_tokens: DataFrame) -> DataFrame:
    itemset_tokens = itemsets.withColumn("token", F.explode("tokens")).join(
        frequent_tokens, "token"
    )
    return itemset_tokens.groupBy("tokens").agg(
        F.min(F.struct("n_rows", "token"))["token"].alias("anchor")
    )


def _match_rules(df: DataFrame, rules: DataFrame) -> DataFrame:
    """Join each row to the rules whose tokens are a subset of its ``url_tokens``.

    The inverted index keys each rule by its rarest token only, so the join produces few false candidates.
    The index is broadcast if its measured size is within the broadcast threshold.
    """
    n_bytes = rules.agg(F.sum(F.octet_length(F.to_json(F.struct("*"))))).first()[0] or 0
    index = F.broadcast(rules) if n_bytes <= BROADCAST_BYTES else rules
    candidates = df.withColumn("anchor", F.explode("url_tokens")).join(index, "anchor")
    return candidates.filter(F.size(F.array_except("tokens", "url_tokens")) == 0)
