"""Tests comparing URL rules with brute-force enumeration of token itemsets. All URLs and labels are synthetic."""

import random
import re
from collections import Counter
from itertools import combinations, product

import pytest

from gazette.llm import jobs, urls
from gazette.llm.urls import SiteRule, judge_urls, mine_block_rules
from tests.llm.made_up import table
from tests.support.compare import read_table, to_rows, to_sorted_tuples

LABELLED = "url string, unwanted boolean"
PAGES = "page_id long, url string"


def split_url(url: str | None) -> tuple[str, str, str]:
    host_and_path, _, query = (
        (url or "").partition("://")[2].partition("#")[0].partition("?")
    )
    host, slash, path = host_and_path.partition("/")
    return host.encode().lower().decode(), slash + path, query


def tokenize_url(url: str) -> set[str]:
    components = zip(["host", "path", "query"], split_url(url))
    return {
        f"{component}:{word}"
        for component, value in components
        for word in re.findall(r"[^\W\d_]+", value.lower())
    }


def match_site_rule(url: str | None) -> SiteRule | None:
    host, path, _ = split_url(url)
    matching_rules = [
        rule
        for rule in jobs.SITE_RULES
        if f".{host}".endswith(f".{rule.host}") and path.startswith(rule.path)
    ]
    return max(
        matching_rules, key=lambda rule: len(rule.host + rule.path), default=None
    )


def generate_examples(seed: int, count: int) -> list[tuple[str, bool]]:
    """Generate (url, unwanted) pairs, labelling all casino URLs and shop URLs under /pills as unwanted."""
    rng, examples = random.Random(seed), []
    for i in range(count):
        site = rng.choice(["news", "shop", "casino", "wiki"])
        topic = rng.choice(["pills", "books", "maps"])
        url = f"https://{site}.example.{rng.choice(['net', 'info'])}/{topic}/{i}{rng.choice(['', '?ref=x'])}"
        examples.append((url, site == "casino" or (site, topic) == ("shop", "pills")))
    return examples


NOISY_EXAMPLES = [
    (url, unwanted != (number % 20 == 0))
    for number, (url, unwanted) in enumerate(generate_examples(18, 900))
]


@pytest.fixture(scope="module")
def rules(spark):
    rows = [*NOISY_EXAMPLES, (None, True), ("https://wiki.example.net/", None)]
    return mine_block_rules(
        table(spark, rows, LABELLED, clashing="tokens support example")
    )


def find_minimal_rules(
    rows: list[tuple[str, bool]], max_tokens: int = 3
) -> list[tuple[list[str], int]]:
    total_counts = Counter()
    unwanted_counts = Counter()
    for url, label in rows:
        itemsets = [
            tokens
            for size in range(max_tokens)
            for tokens in combinations(sorted(tokenize_url(url)), size + 1)
        ]
        total_counts.update(itemsets)
        unwanted_counts.update(itemsets * label)
    confident_rules = {
        tokens
        for tokens, count in unwanted_counts.items()
        if count >= 10 and count / total_counts[tokens] >= 0.8
    }
    minimal_rules = (
        rule
        for rule in confident_rules
        if all(
            confident_rules.isdisjoint(combinations(rule, size))
            for size in range(len(rule))
        )
    )
    return sorted((list(rule), unwanted_counts[rule]) for rule in minimal_rules)


def test_mined_rules_are_minimal_high_confidence_itemsets(rules):
    assert to_sorted_tuples(rules, "tokens", "support") == find_minimal_rules(
        NOISY_EXAMPLES
    )
    assert [tokens for tokens, _ in find_minimal_rules(NOISY_EXAMPLES)] == [
        ["host:casino"],
        ["host:shop", "path:pills"],
    ]


@pytest.mark.parametrize("max_rule_tokens, basket_tokens", [(3, 10), (2, 1)])
def test_mines_all_rules_from_long_urls(spark, max_rule_tokens, basket_tokens):
    rng = random.Random(20)
    words = [letter * 2 for letter in "abcdefghijklmnopqrstuvwxyz"]
    paths = [set(rng.sample(words, rng.randint(1, 20))) for _ in range(300)]
    rows = [
        (
            f"http://a.example/{'/'.join(segments)}",
            segments >= {"aa", "mm", "zz"} or segments >= {"cc", "ww"},
        )
        for segments in paths
    ]
    rules_df = mine_block_rules(
        table(spark, rows, LABELLED),
        max_rule_tokens=max_rule_tokens,
        basket_tokens=basket_tokens,
    )
    expected = find_minimal_rules(rows, max_rule_tokens)
    assert max(len(tokens) for tokens, _ in expected) == max_rule_tokens
    assert to_sorted_tuples(rules_df, "tokens", "support") == expected


@pytest.mark.parametrize(
    "broadcast_bytes", [urls.BROADCAST_BYTES, -1], ids=["broadcast", "shuffled"]
)
def test_classifies_unseen_urls_correctly(spark, rules, monkeypatch, broadcast_bytes):
    monkeypatch.setattr(urls, "BROADCAST_BYTES", broadcast_bytes)
    classified_rows = to_rows(
        judge_urls(table(spark, generate_examples(19, 300), LABELLED), rules)
    )
    assert [row["verdict"] == "block" for row in classified_rows] == [
        row["unwanted"] for row in classified_rows
    ]


def test_longest_site_rule_takes_precedence_over_mined_rules(spark, rules):
    cases = {
        None: (None, "allow"),
        "casino.example.org/es/": (None, "allow"),
        "http://CASINO.Example.ORG/en/2": ("org/", "allow"),
        "http://a.example.org/en/10?x#y": ("example.org/en/1", "block"),
        "x://example.org/es/://com/fr/": ("example.org/es/", "block"),
        "http://notexample.org/es/": ("org/", "allow"),
        "http://casino.org?/": (None, "block"),
        "http://com/de/\n": ("com/de/", "block"),
        "http://Ä.com:80/de/": (None, "allow"),
        "http://a.com/DE/": (None, "allow"),
        "http://shop.net/" + "long/" * 100_000 + "pills": (None, "block"),
    }
    pages = [*enumerate(cases)] * 2
    classified_df = judge_urls(
        table(spark, pages, PAGES, clashing="host rule tokens anchor"),
        rules,
        jobs.SITE_RULES,
    )
    expected = sorted(
        (page_id, *split_url(url)[:2], *cases[url]) for page_id, url in pages
    )
    assert (
        to_sorted_tuples(classified_df, "page_id", "host", "path", "rule", "verdict")
        == expected
    )


def test_frequent_url_with_many_tokens_does_not_cause_combinatorial_explosion(spark):
    url = "http://a.example/" + "/".join("x" * size for size in range(1, 60))
    rules_df = mine_block_rules(
        table(spark, [(url, True), ("http://a.example/", False)] * 50, LABELLED)
    )
    assert [len(tokens) for (tokens,) in to_sorted_tuples(rules_df, "tokens")] == [
        1
    ] * 59


def test_long_urls_with_few_frequent_pairs_produce_few_baskets(spark, monkeypatch):
    rng = random.Random(23)
    words = ["".join(letters) for letters in product("abcdefghijklmno", repeat=3)]
    rows = [
        (f"x:///{'/'.join(rng.sample(words, 100))}", i % 2 == 0) for i in range(1_000)
    ]
    basket_counts = []
    original_itemsets = urls._itemsets
    monkeypatch.setattr(
        urls,
        "_itemsets",
        lambda df, *limits: basket_counts.append(df.count())
        or original_itemsets(df, *limits),
    )
    mine_block_rules(table(spark, rows, LABELLED))
    assert basket_counts[0] < len(rows)


def test_empty_inputs_produce_no_rules_or_verdicts(spark):
    empty_rules_df = mine_block_rules(table(spark, [], LABELLED))
    assert to_sorted_tuples(
        judge_urls(table(spark, [(1, "http://casino/")], PAGES), empty_rules_df),
        "verdict",
    ) == [("allow",)]
    assert judge_urls(table(spark, [], PAGES), empty_rules_df).isEmpty()


def classify_by_brute_force(pages: list[tuple], labels: list[tuple]) -> list[tuple]:
    urls_by_id, results = dict(pages), []
    examples = [
        (urls_by_id[doc_id], toxic == 1 or quality == 0)
        for doc_id, quality, toxic in labels
        if doc_id in urls_by_id
    ]
    mined_rules = find_minimal_rules(examples)
    for page_id, url in sorted(pages):
        site_rule = match_site_rule(url)
        matches_mined_rule = any(
            tokenize_url(url).issuperset(tokens) for tokens, _ in mined_rules
        )
        verdict = (
            site_rule.verdict
            if site_rule
            else "block" if matches_mined_rule else "allow"
        )
        results.append(
            (
                page_id,
                *split_url(url)[:2],
                site_rule and site_rule.host + site_rule.path,
                verdict,
            )
        )
    return results


def test_job_matches_brute_force_on_sample_data(spark, sample_dir):
    pages = [(page["page_id"], page["url"]) for page in read_table(sample_dir, "pages")]
    labels = [tuple(label.values()) for label in read_table(sample_dir, "labels")]
    assert to_sorted_tuples(
        jobs.url_verdicts(spark, sample_dir).drop("mined_rule")
    ) == classify_by_brute_force(pages, labels)


def test_job_matches_brute_force_on_labels_that_yield_rules(spark, tmp_path):
    pages = list(
        enumerate(
            [*(url for url, _ in NOISY_EXAMPLES), "https://casino.example.org/", None]
        )
    )
    labels = [
        (doc_id, int(not unwanted or doc_id % 2), int(unwanted and doc_id % 2))
        for doc_id, (_, unwanted) in enumerate(NOISY_EXAMPLES[:600])
    ]
    table(spark, pages, PAGES).write.parquet(f"{tmp_path}/pages.parquet")
    table(spark, labels, "doc_id long, quality int, toxic int").write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    expected = classify_by_brute_force(pages, labels)
    assert (
        to_sorted_tuples(jobs.url_verdicts(spark, tmp_path).drop("mined_rule"))
        == expected
    )
    assert {row[-2:] for row in expected} == {
        (None, "allow"),
        (None, "block"),
        ("org/", "allow"),
    }
