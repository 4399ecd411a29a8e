"""Test article extraction on synthetic pages, including deliberately malformed HTML."""

import html
import random
import re
import time

import pytest
from hypothesis import given
from hypothesis import strategies as st

from gazette.llm import jobs, main_text
from gazette.llm.main_text import Label, extract_main_text, extract_main_blocks
from tests.llm.made_up import table
from tests.support.compare import read_table, to_sorted_tuples

PAGE_SCHEMA = "page_id long, html string"


def make_paragraph(subject: str) -> str:
    return " ".join(
        [f"The {subject} is one of the things that we have to look at in this report."]
        * 4
    )


ARTICLE = [
    "Rivers",
    "A short lead.",
    make_paragraph("river"),
    "Lakes",
    "Yes.",
    make_paragraph("lake"),
    "That is all.",
]
BODY = "<h1>{}</h1><p>{}<p>{}</p><h2>{}</h2><p>{}</p><p>{}</p><p>{}</p>".format(
    *ARTICLE
)
LINKS = '<ul><li><a href="/">Home</a><li><a href="/a">All of the news</a></ul>'
BOILERPLATE = f"<p>{make_paragraph('offer')}</p>"
TAGS = " ".join(f"keyword{index}" for index in range(30))
HTML_FRAGMENTS = [
    *"<>/=\"'&; x",
    *"<p <a </a> </p> <h1> <![ <!-- <nav> <li> <script class=ad".split(),
]

LAYOUTS = {
    "semantic": f"""<header><h1>Site</h1>{BOILERPLATE}</header><nav>{LINKS}</nav><main><article>{BODY}</article>
        <div>{BOILERPLATE}</div></main><aside><article>{BOILERPLATE}</article></aside><footer>{BOILERPLATE}</footer>""",
    "named": f"""<div id="siteHeader"><h1>Site</h1></div><div class="cookie-notice">{BOILERPLATE}</div><div>{BODY}</div>
        <div class="comments"><article>{BOILERPLATE * 9}</article></div><div role="contentinfo">{BOILERPLATE}</div>""",
    "nameless": f"""<div>{LINKS}</div><div>Buy now</div><div>{BODY}</div><div><h3>More</h3>{LINKS}</div>
        <div>{TAGS}</div><div>Imprint</div><div>&copy; Somebody</div>""",
    "flat": f"<div>Menu</div>{LINKS}{BODY}<div>Share this</div>{LINKS}<p>Last updated today</p>",
    "table": f"<table><tr><td>{LINKS}<td>{BODY}<td>Weather: fine<tr><td>&copy; Somebody</table>",
    "wrapped": f'<form><div class="layout-sidebar">{BODY}<div class="sidebar">{BOILERPLATE}</div></div></form>',
    "furniture inside": '<article class="post has-comments">{}<form>{}</form><ol id="comments"><li>{}</ol>'.format(
        BODY.replace(
            "<h2>", f'<div class="ad">{BOILERPLATE}</div><p hidden>x</p>{LINKS}<h2>'
        ),
        BOILERPLATE,
        BOILERPLATE,
    ),
    "code": f"""<head><title>T</title><style>p {{}}</style><script>"</p>{BOILERPLATE}"</script></head><!-- {BOILERPLATE} -->
        <div>{BODY}<noscript>{BOILERPLATE}</noscript><button>Press</button><svg><title/><text>1</text></svg></div>""",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_only_article_from_each_layout(layout):
    assert (
        extract_main_blocks(
            f"<!DOCTYPE html><html><body class='sidebar'>{LAYOUTS[layout]}</body></html>"
        )
        == ARTICLE
    )


RIVER = make_paragraph("river")
LAKE = make_paragraph("lake")
RUSSIAN = " ".join(
    ["Река течёт через город, и люди гуляют по её берегам каждый день."] * 4
)
FINNISH = " ".join(
    ["Joki virtaa kaupungin halki, ja ihmiset kävelevät sen rannoilla."] * 4
)
MISLEADING_PAGES = {
    "section id": (
        f'<article><p>{RIVER}</p><section id="related-work"><h2>Work</h2><p>{LAKE}</p></section></article>',
        [RIVER, "Work", LAKE],
    ),
    "heading id": (
        f'<article><p>{RIVER}</p><h2 id="social-policy">Aid</h2><p>{LAKE}</article>',
        [RIVER, "Aid", LAKE],
    ),
    "phrase": (
        f'<p>{RIVER} <span class="share-price">12</span> <i class="ad">francs</i>.',
        [f"{RIVER} 12 francs."],
    ),
    "container": (
        f'<h1>T</h1><div class="elementor-widget-container"><p>{RIVER}<p>End.</div>',
        ["T", RIVER, "End."],
    ),
    "title before": (
        f"<main><h1>T</h1><p>Lead.</p><article><p>{RIVER}</article></main>",
        ["T", "Lead.", RIVER],
    ),
    "other script": (
        f"{LINKS}<div><p>{RUSSIAN}</p><div>{RUSSIAN}</div></div>{LINKS}",
        [RUSSIAN, RUSSIAN],
    ),
    "other language": (
        f"{LINKS}<div><p>{FINNISH}<p>Kiitos.</div><div>{TAGS}</div>",
        [FINNISH, "Kiitos."],
    ),
    "comment after": (
        f"<article><h1>T</h1><p>{RIVER}</article><article>{BOILERPLATE * 5}<p>Hi</article>",
        ["T", RIVER],
    ),
    "comment within": (
        f"<article><p>{RIVER}</p><article>{BOILERPLATE}</article></article>",
        [RIVER],
    ),
    "deep hidden phrase": (
        f"<p>{RIVER} <span hidden>{'<b>' * 40}no</span>Yes.",
        [f"{RIVER} Yes."],
    ),
}


@pytest.mark.parametrize("case", MISLEADING_PAGES)
def test_extracts_article_despite_misleading_markup(case):
    markup, expected = MISLEADING_PAGES[case]
    assert extract_main_blocks(markup) == expected


def classify_blocks_reference(
    sections: list[list[tuple[str, int, float, float]]],
) -> list[bool]:
    """Run a reference version of both passes on ``(tag, length, stopword density, link density)`` blocks in plain sections."""
    blocks = [
        (section_index, *block)
        for section_index, section in enumerate(sections)
        for block in section
    ]
    scores = [
        (
            -3
            if link_density > 0.5
            else (
                0
                if length < 70
                else (
                    (0 if tag == "p" else -2)
                    if stopword_density < 0.05
                    else 1
                    + (length >= 200)
                    + (stopword_density >= 0.15)
                    - 2 * (link_density > 0.2)
                )
            )
        )
        for _, tag, length, stopword_density, link_density in blocks
    ]
    labels = {
        index: score > 0
        for index, score in enumerate(scores)
        if score <= -2 or score == max(scores) > 0
    }

    def is_content(index: int) -> bool:
        neighbours = max((n for n in labels if n <= index), default=None), min(
            (n for n in labels if n >= index), default=None
        )
        votes = [labels.get(neighbour, False) for neighbour in neighbours]
        section_votes = [
            vote
            for neighbour, vote in zip(neighbours, votes)
            if neighbour is not None and blocks[neighbour][0] == blocks[index][0]
        ]
        return (
            votes[0]
            if votes[0] == votes[1]
            else (
                blocks[index][1] == "p"
                if len(section_votes) == 2
                else any(section_votes)
            )
        )

    return [is_content(index) for index in range(len(blocks))]


def test_job_matches_reference_classifier_on_generated_pages(spark, tmp_path):
    rng, pages, expected = random.Random(7), [], []

    def generate_block_words(length: int, stopword_density: float) -> list[str]:
        n_words = length // 4
        return [
            (
                "the"
                if position < stopword_density * n_words
                else f"x{rng.randrange(10, 99)}"
            )
            for position in range(n_words)
        ]

    for page_id in range(400):
        choices = [
            ["p", "div"],
            [20, 20, 120, 400],
            [0, 0.1, 0.4, 0.4],
            [0, 0, 0, 0.4, 1],
        ]
        sections = [
            [tuple(map(rng.choice, choices)) for _ in range(rng.randint(1, 4))]
            for _ in range(4)
        ]
        markup, texts = "", []
        for section in sections:
            markup += "<section>"
            for tag, length, stopword_density, link_density in section:
                texts.append(
                    " ".join(words := generate_block_words(length, stopword_density))
                )
                n_link_words = int(link_density * len(words))
                markup += f'<{tag}><a href="/">{" ".join(words[:n_link_words])}</a> {" ".join(words[n_link_words:])}</{tag}>'
            markup += "</section>"
        pages.append((page_id, markup))
        expected.append(
            (
                page_id,
                " ".join(
                    text
                    for text, is_content in zip(
                        texts, classify_blocks_reference(sections)
                    )
                    if is_content
                ),
            )
        )
    table(spark, pages, PAGE_SCHEMA, clashing="url").write.parquet(
        f"{tmp_path}/pages.parquet"
    )
    assert (
        to_sorted_tuples(jobs.page_texts(spark, tmp_path), "page_id", "text")
        == expected
    )


def test_short_block_inherits_label_from_neighbours():
    assert (
        extract_main_blocks(f"{BOILERPLATE}<div>Short.</div>{BOILERPLATE}")[1]
        == "Short."
    )
    assert "Short." not in extract_main_blocks(
        f"{BOILERPLATE}{LINKS}<div>Short.</div>{LINKS}{BOILERPLATE}"
    )


def test_text_is_unchanged_except_for_entities_and_whitespace():
    page = f"""<article><h1 title="a > b"> Caf&eacute;\n&amp;lt; &#x41;</h1><p>un<b>bro</b>ken<br>1 < 2 &#{'9' * 5000};
        <p>{TAGS}<p>See <a href="/x">this</a> for more.</article>"""
    assert extract_main_blocks(page) == [
        "Café &lt; A",
        "unbroken 1 < 2 �",
        TAGS,
        "See this for more.",
    ]


@given(st.lists(st.sampled_from(HTML_FRAGMENTS)))
def test_handles_malformed_markup(fragments):
    assert all(
        block == " ".join(block.split()) != ""
        for block in extract_main_blocks("<article>" + "".join(fragments))
    )


@pytest.mark.parametrize(
    "piece",
    [
        "<a ",
        '<a b="',
        "<div>x",
        "<b></i>",
        "<!--",
        "<script>",
        "<p>x",
        "<div class=ad>",
    ],
)
def test_pathological_markup_is_parsed_in_linear_time(piece):
    start_time = time.process_time()
    extract_main_blocks(piece * 50_000)
    assert time.process_time() - start_time < 10


def test_returns_non_null_text_for_every_row(spark):
    long_pages = [(4, BOILERPLATE * 5_000)]
    pages = [
        (1, None),
        (2, ""),
        (3, LINKS),
        (3, LINKS),
        *long_pages,
        (None, "<main>Hi</main>"),
    ]
    texts = to_sorted_tuples(
        extract_main_text(table(spark, pages, PAGE_SCHEMA, clashing="text")),
        "page_id",
        "text",
    )
    assert texts == [
        (1, ""),
        (2, ""),
        (3, ""),
        (3, ""),
        (4, " ".join([make_paragraph("offer")] * 5_000)),
        (None, "Hi"),
    ]
    assert extract_main_text(table(spark, [], PAGE_SCHEMA)).isEmpty()


def extract_article_text(page: dict) -> str:
    markup = re.search("(?s)<article>(.*)</article>", page["html"])[1]
    return " ".join(html.unescape(re.sub("<[^>]*>", " ", markup)).split())


def test_job_extracts_articles_from_sample_data(spark, sample_dir):
    pages = read_table(sample_dir, "pages")
    expected = [
        (
            page["page_id"],
            page["url"],
            extract_article_text(page),
            len(extract_article_text(page)),
        )
        for page in pages
    ]
    assert to_sorted_tuples(jobs.page_texts(spark, sample_dir)) == sorted(expected)


@pytest.mark.parametrize("label", [Label.GOOD, Label.BAD])
def test_job_output_depends_on_first_pass_classification(
    spark, sample_dir, monkeypatch, label
):
    monkeypatch.setattr(main_text, "classify", lambda *_: label)
    text_by_page_id = dict(
        to_sorted_tuples(jobs.page_texts(spark, sample_dir), "page_id", "text")
    )
    assert not any(
        text_by_page_id[page["page_id"]] == extract_article_text(page) != ""
        for page in read_table(sample_dir, "pages")
    )


def test_extracts_most_sample_articles_without_semantic_markup(sample_dir):
    pages = read_table(sample_dir, "pages")
    non_semantic_html = [
        re.sub(r'<(/?)(?:article|nav|footer|div class="ad")>', r"<\1div>", page["html"])
        for page in pages
    ]
    exact_matches = [
        " ".join(extract_main_blocks(markup)) == extract_article_text(page)
        for markup, page in zip(non_semantic_html, pages)
    ]
    assert sum(exact_matches) > 0.95 * len(pages)
