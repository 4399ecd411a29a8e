"""Extract the main text of a web page with a two-pass, rule-based block classifier.

The first pass scores each block independently by length, stop word density and link density. This leaves
headings and short paragraphs undecided, so the second pass labels them from their nearest good or bad
neighbours. Every visible block goes through both passes. Markup hints, such as ``nav``, ``article`` or a
class name, also contribute to the first-pass score.
"""

import re
from collections import Counter
from dataclasses import dataclass
from enum import Enum
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gazette.llm.frames import rebalance_partitions
from gazette.llm.html_blocks import (
    HEADING_TAGS,
    ParsedPage,
    BoilerplateLikelihood,
    TextBlock,
    parse_page,
)
from gazette.llm.words import iter_strings

# The most frequent function words of English, German, French and Spanish.
STOP_WORDS = frozenset(
    """a an and are as at be but by for from had has have he in is it not of on or she that the they this to was we
    were which will with you
    als auch auf aus bei das dem den der des die ein eine für im ist mit nach nicht sich sie sind und von wird zu
    au aux avec ce dans de du elle en est et il la le les ne ou par pas pour que qui se sont sur un une à
    al como con del el es las lo los más no para pero por su sus una y""".split()
)

_PUNCTUATION = ".,;:!?\"'()«»“”„"
_PROSE_TAGS = HEADING_TAGS | {"p", "li", "blockquote", "pre"}
_SENTENCE_END = re.compile(r"[^\W\d][.!?](?!\S)")
_NON_LATIN_CHAR = re.compile(r"[^\W\x00-\u024f]")

# Score adjustments for a block's enclosing elements and for its position relative to the main article.
_BOILERPLATE_SCORES = {
    BoilerplateLikelihood.NONE: 0,
    BoilerplateLikelihood.SLIGHT: -1,
    BoilerplateLikelihood.CLEAR: -6,
}
_INSIDE_POINTS = 1
_OUTSIDE_POINTS = -3
_OTHER_ARTICLE_POINTS = -5


@dataclass(frozen=True)
class BlockRules:
    """Block scoring thresholds. Lengths are in characters; densities are fractions of a block's words or characters."""

    stop_words: frozenset[str] = STOP_WORDS
    short_length: int = 70
    long_length: int = 200
    low_stop_density: float = 0.05
    high_stop_density: float = 0.15
    low_link_density: float = 0.2
    high_link_density: float = 0.5


class Label(Enum):
    GOOD = "good"
    BAD = "bad"
    # Resolved in the second pass: LIKELY is prose too short to classify confidently, UNKNOWN is everything else.
    LIKELY = "likely"
    UNKNOWN = "unknown"


class _Neighbour(NamedTuple):
    """The nearest good or bad block on one side (None at a boundary) and the depth of the common ancestor."""

    label: Label
    block: TextBlock | None
    shared_depth: int


def extract_main_text(pages: DataFrame, rules: BlockRules = BlockRules()) -> DataFrame:
    """Add or replace ``text`` with the article blocks from each row's full ``html``, joined by single spaces.

    Character references are decoded and whitespace within a block is collapsed. Blocks are kept or dropped whole.
    Prose outweighs a weak boilerplate hint, such as ``related-work``. It does not outweigh a clear boilerplate
    element, such as ``footer`` or ``comment-list``, unless that element wraps the title and most of the page.

    Null HTML or a page without an article yields an empty string. Rows are processed independently, with no shuffle.
    """

    def extract_batch(markup: pa.Array) -> pa.Array:
        return pa.array(
            (
                " ".join(extract_main_blocks(page, rules))
                for page in iter_strings(markup)
            ),
            pa.string(),
        )

    return rebalance_partitions(pages, "page_id").withColumn(
        "text", F.arrow_udf(extract_batch, "string").asNondeterministic()("html")
    )


def extract_main_blocks(markup: str, rules: BlockRules = BlockRules()) -> list[str]:
    """Return the text of each article block, in document order."""
    page = parse_page(markup.removeprefix("\ufeff"))
    blocks = page.blocks
    scores = [
        score_text(block, rules) + penalty
        for block, penalty in zip(blocks, _score_boilerplate(page))
    ]
    if any(in_article := _find_article_blocks(blocks, scores)):
        scores = [
            score + _score_position(block, is_inside)
            for score, block, is_inside in zip(scores, blocks, in_article)
        ]
    max_score = max(scores, default=0)
    labels = [classify(score, max_score) for score in scores]

    prev_neighbours = _find_neighbours(
        blocks, labels, in_article, [block.shared_depth for block in blocks]
    )
    next_neighbours = _find_neighbours(
        blocks[::-1],
        labels[::-1],
        in_article[::-1],
        [0, *(block.shared_depth for block in blocks[:0:-1])],
    )
    return [
        block.text
        for block, label, preceding, following in zip(
            blocks, labels, prev_neighbours, reversed(next_neighbours)
        )
        if label is Label.GOOD
        or label is not Label.BAD
        and _inherits_good_label(block, label, preceding, following)
    ]


def score_text(block: TextBlock, rules: BlockRules) -> int:
    """Score a block by length, stop words and links: 3 for long prose, 0 if inconclusive, negative for boilerplate."""
    text = block.text
    is_long = len(block.text) >= rules.long_length
    if block.place.block == "h1" and (
        block.place.article or block.link_density <= rules.high_link_density
    ):
        return 2
    if block.link_density > rules.high_link_density:
        return -3
    if not is_long and "©" in text:
        return -2
    if len(text) < rules.short_length:
        return 0
    words = text.lower().split()
    stop_density = sum(
        word.strip(_PUNCTUATION) in rules.stop_words for word in words
    ) / len(words)
    if stop_density < rules.low_stop_density and not _is_in_another_language(
        text, rules
    ):
        return 0 if block.place.block in _PROSE_TAGS else -2
    return (
        1
        + is_long
        + (stop_density >= rules.high_stop_density)
        - 2 * (block.link_density > rules.low_link_density)
    )


def classify(score: int, max_score: int) -> Label:
    """Return the first-pass label, ignoring neighbours. The page's top positive score is good even if it is low."""
    if score >= 3 or score == max_score > 0:
        return Label.GOOD
    return Label.BAD if score <= -2 else Label.LIKELY if score == 2 else Label.UNKNOWN


def _is_in_another_language(text: str, rules: BlockRules) -> bool:
    """Return whether sentence punctuation or a non-Latin script suggests a language the stop words do not cover."""
    has_sentences = 2 * rules.long_length * len(_SENTENCE_END.findall(text)) >= len(
        text
    )
    return has_sentences or 2 * len(_NON_LATIN_CHAR.findall(text)) > len(text)


def _score_boilerplate(page: ParsedPage) -> list[int]:
    """Return each block's penalty for boilerplate ancestors, ignoring any that wrap the title and most of the text."""
    n_chars, with_title = Counter(), set()
    for block in page.blocks:
        if block.place.block == "h1":
            with_title.add(block.place.suspect)
        else:
            n_chars[block.place.suspect] += len(block.text) * (1 - block.link_density)
    for element in reversed(page.suspects):
        n_chars[element.outer] += n_chars[element]
        if element in with_title:
            with_title.add(element.outer)

    likelihoods = {None: BoilerplateLikelihood.NONE}
    for element in page.suspects:
        is_wrapper = element in with_title and 2 * n_chars[element] > n_chars[None]
        likelihoods[element] = max(
            likelihoods[element.outer],
            BoilerplateLikelihood.NONE if is_wrapper else element.suspicion,
        )
    return [
        _BOILERPLATE_SCORES[likelihoods[block.place.suspect]] for block in page.blocks
    ]


def _find_article_blocks(blocks: list[TextBlock], scores: list[int]) -> list[bool]:
    """Flag the blocks in the primary ``article``, falling back to ``main``, extended back to a preceding title.

    Among multiple articles, prefer one with a title, then the first with at least a third of the longest one's prose.
    Elements without prose are treated as teasers and ignored, unless the whole page has no prose.
    """
    min_score, prose_chars, with_title, has_main = (
        2 if max(scores, default=0) >= 2 else 0,
        Counter(),
        set(),
        False,
    )
    for block in (block for block, score in zip(blocks, scores) if score >= min_score):
        has_main |= block.place.in_main
        if block.place.article:
            prose_chars[block.place.article] += len(block.text)
            if block.place.block == "h1":
                with_title.add(block.place.article)
    max_chars = max(prose_chars.values(), default=0)
    primary_id = max(sorted(with_title), key=prose_chars.get, default=0) or next(
        (
            article_id
            for article_id in prose_chars
            if 3 * prose_chars[article_id] >= max_chars
        ),
        0,
    )
    in_article = [
        (
            block.place.article == primary_id
            if primary_id
            else has_main and block.place.in_main
        )
        for block in blocks
    ]

    title_indices = [
        index
        for index, block in enumerate(blocks)
        if block.place.block == "h1" and scores[index] > 0
    ]
    if any(in_article) and not any(in_article[index] for index in title_indices):
        start = in_article.index(True)
        title_index = max(
            (index for index in title_indices if index < start), default=start
        )
        in_article[title_index:start] = [True] * (start - title_index)
    return in_article


def _score_position(block: TextBlock, is_inside: bool) -> int:
    return (
        _INSIDE_POINTS
        if is_inside
        else _OTHER_ARTICLE_POINTS if block.place.article else _OUTSIDE_POINTS
    )


def _find_neighbours(
    blocks: list[TextBlock],
    labels: list[Label],
    in_article: list[bool],
    shared_depths: list[int],
) -> list[_Neighbour]:
    """Return the nearest preceding good or bad neighbour of each block.

    ``shared_depths`` holds the depth of each block's common ancestor with the previous block. The page boundary
    counts as a bad neighbour, and the article boundary counts as a good one for blocks inside the article.
    """
    neighbours = []
    nearest = _Neighbour(Label.BAD, None, 0)
    entered_article = False
    for block, label, is_inside, shared_depth in zip(
        blocks, labels, in_article, shared_depths
    ):
        if is_inside and not entered_article:
            nearest = _Neighbour(Label.GOOD, None, 0)
            entered_article = True
        neighbours.append(
            nearest := _Neighbour(
                nearest.label, nearest.block, min(nearest.shared_depth, shared_depth)
            )
        )
        if label in (Label.GOOD, Label.BAD):
            nearest = _Neighbour(label, block, block.place.depth)
    return neighbours


def _inherits_good_label(
    block: TextBlock, label: Label, preceding: _Neighbour, following: _Neighbour
) -> bool:
    """Return whether the second pass keeps a block. If its neighbours disagree, prefer the closer one in the DOM."""
    if preceding.label is following.label:
        return preceding.label is Label.GOOD
    good, bad = (
        (preceding, following)
        if preceding.label is Label.GOOD
        else (following, preceding)
    )
    if block.place.block == "h1" and good is following:
        return True
    if not good.block:
        return label is Label.LIKELY or block.place.block in ("h1", "p")
    if good.shared_depth < good.block.place.depth - 1:
        return label is Label.LIKELY and good.shared_depth > max(
            bad.shared_depth, good.block.place.depth - 3
        )
    if good.shared_depth != bad.shared_depth:
        return good.shared_depth > bad.shared_depth
    return (
        good is following
        if block.place.block in HEADING_TAGS
        else block.place.block in _PROSE_TAGS
    )
