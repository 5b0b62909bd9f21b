"""Tests for HTML main text extraction. All pages are synthetic."""

import html
import re

import pytest

from gridloom.llm.frames import read_table
from gridloom.llm.html_blocks import parse_blocks
from gridloom.llm.html_extraction import (
    BAD,
    DOUBTFUL,
    GOOD,
    NEARLY_GOOD,
    classify_block,
    extract_main_text,
    main_text,
)
from gridloom.llm.queries import page_main_texts
from gridloom.llm.words import STOP_WORDS
from gridloom.sources.literals import literal_table
from tests.llm.corpus import (
    collect_by_id,
    get_executed_plan,
    generate_text,
    with_conflicting_columns,
)

LINES = [
    "The headline",
    "Short start.",
    generate_text(1, 60),
    "A subheading",
    "Yes.",
    generate_text(2, 70),
    "Short end.",
]
TAGS = ["h1", "p", "p", "h2", "p", "p", "p"]
ARTICLE = "".join(f"<{tag}>{line}</{tag}>" for tag, line in zip(TAGS, LINES))
MENU = "<ul><li><a href=/>Home</a><li><a href=/news>All the news of the day</a></ul>"
BOILERPLATE_PARAGRAPH = f"<p>{generate_text(3, 60)}</p>"
COMMENT_THREAD = "".join(
    f"<div class=x3><b>reader{seed}</b><p>{generate_text(seed, 90)}</p></div>"
    for seed in range(5, 11)
)


@pytest.mark.parametrize(
    "markup, label",
    [
        (generate_text(1, 60), GOOD),
        (generate_text(1, 20), NEARLY_GOOD),
        ("A few words.", DOUBTFUL),
        ("cheap watches " * 30, BAD),
        (f"<a href=x>{generate_text(1, 25)}</a> {generate_text(2, 60)}", BAD),
    ],
)
def test_classifies_blocks_by_length_stop_words_and_link_density(markup, label):
    assert [
        classify_block(block, STOP_WORDS)
        for block in parse_blocks(f"<div>{markup}</div>")
    ] == [label]


@pytest.mark.parametrize(
    "page",
    [
        ARTICLE,
        f"<header><h1>Site</h1>{MENU}</header><main>{ARTICLE}</main>"
        f"<aside>{BOILERPLATE_PARAGRAPH}</aside><footer>Us</footer>",
        f"<div>Site</div><div>{MENU}</div><div>{ARTICLE}</div><div>Since 1999</div><div>{MENU}</div>",
        f"<table><tr><td>{MENU}<td>{ARTICLE}<td>Buy now<tr><td>Since 1999</table>",
        f"<div class=cookieNotice>{BOILERPLATE_PARAGRAPH}</div><div>{ARTICLE}</div><div id=comments>{BOILERPLATE_PARAGRAPH * 9}</div>",
        f"<article>{ARTICLE}"
        f"<section class=comments><article>{BOILERPLATE_PARAGRAPH}</article></section></article>{BOILERPLATE_PARAGRAPH}",
        f"<article>{ARTICLE}<h2>Read on</h2>{MENU}"
        "<form><p>Your address</p><button>Go</button></form></article>",
        f"<body class=sidebar><form><div class='ad-frame'>{MENU}{ARTICLE}"
        f"<div class=ad>{BOILERPLATE_PARAGRAPH}</div></div></form>",
        f"<article>{ARTICLE.replace('<h2>', f'<div class=advert>{BOILERPLATE_PARAGRAPH}</div><h2>')}</article>",
        f"<div>{ARTICLE.replace('<p>Short', '<div class=advert>Buy now</div><p>Short')}</div>",
        f"<article><header>{ARTICLE.replace('</h1>', '</h1><p>By somebody</p></header>')}</article>",
        f"<div><div class=post-header>{ARTICLE.replace('</h1>', '</h1>By somebody</div>')}</div>",
        f"<div>{BOILERPLATE_PARAGRAPH}</div><div>{ARTICLE}</div><div>© {generate_text(4, 60)}</div>",
        f"<title>T</title><script>a='<p>'</script><!-- <p>x --><![odd]>"
        f"{ARTICLE}<div hidden>{BOILERPLATE_PARAGRAPH}</div><a hr",
    ],
)
def test_extracts_only_article_text(page):
    assert main_text(page).split("\n") == LINES


@pytest.mark.parametrize(
    "page",
    [
        f"{MENU}<div class=x1>{ARTICLE}</div><div class=x2>{COMMENT_THREAD}</div>",
        f"<div class=x1>{ARTICLE}</div><div class=x2><h3>About us</h3>{BOILERPLATE_PARAGRAPH}</div>",
        f"<main><article>{ARTICLE}</article><section><h2>Your turn</h2>{COMMENT_THREAD}</section></main>",
        f"<article>{ARTICLE}<section><h2>Kommentare</h2>{COMMENT_THREAD}</section></article>",
        f"{ARTICLE}<h3>2 comments</h3>{BOILERPLATE_PARAGRAPH * 2}",
    ],
)
def test_removes_trailing_boilerplate_without_class_or_id_hints(page):
    assert main_text(page).split("\n") == LINES


@pytest.mark.parametrize(
    "page",
    [
        f"<div class=x1><h1>Title</h1>{BOILERPLATE_PARAGRAPH}</div><div class=x2>{BOILERPLATE_PARAGRAPH}</div>",
        f"<div class=x1><h1>Title</h1>{BOILERPLATE_PARAGRAPH * 2}</div><div class=x2>{BOILERPLATE_PARAGRAPH * 3}</div>",
        f"<section><h1>Title</h1>{BOILERPLATE_PARAGRAPH * 2}</section><section><h2>More</h2>{BOILERPLATE_PARAGRAPH}</section>",
        f"<article><div class=x1><h1>Title</h1>{BOILERPLATE_PARAGRAPH * 2}</div><div class=x2>{BOILERPLATE_PARAGRAPH}</div></article>",
        f"<div><h1>Title</h1>{BOILERPLATE_PARAGRAPH}<h2>Comments</h2>{BOILERPLATE_PARAGRAPH}</div>",
    ],
)
def test_preserves_article_spanning_multiple_elements(page):
    assert main_text(page).split("\n") == [block.text for block in parse_blocks(page)]


def test_short_block_inherits_label_from_classified_neighbours():
    good = f"<div>{generate_text(1, 60)}</div>"
    short = "<div>In between.</div>"
    assert "In between." in main_text(good + short + short + good)
    assert "In between." not in main_text(good + MENU + short + MENU + good)


def test_handles_character_references_whitespace_and_inline_markup():
    page = "<article><p> a&amp;lt;\n b&#x1F600;&nbsp;<b>un<i>cut</b> x<br>y<br> <br>z &lt;p&gt;<p>1 < 2"
    assert main_text(page) == "a&lt; b😀 uncut x y\nz <p>\n1 < 2"
    assert (
        main_text(
            "<p><svg><path/><text>x</text></svg>a <my-tag>b</my-tag><noscript><p>x</noscript>!"
        )
        == "a b!"
    )
    assert main_text(f"<p>&#{'9' * 5000};</p>") == "�"


def test_handles_edge_case_rows_and_very_long_pages(spark):
    paragraphs = [generate_text(seed, 50) for seed in range(3000)]
    rows = [
        (1, None),
        (2, ""),
        (3, MENU),
        (None, ARTICLE),
        (None, ARTICLE),
        (4, "<div><p>".join(["", *paragraphs])),
    ]
    pages = with_conflicting_columns(
        literal_table(spark, "page_id bigint, html string", rows), "Text"
    )
    extracted = extract_main_text(pages)
    assert [row.text for row in extracted.collect()] == [
        "",
        "",
        "",
        *["\n".join(LINES)] * 2,
        "\n".join(paragraphs),
    ]
    assert "Exchange" not in get_executed_plan(extracted)
    assert extract_main_text(pages.limit(0)).collect() == []


def test_extracts_articles_from_sample_pages(spark, sample):
    extracted = collect_by_id(page_main_texts(spark, sample.path), "page_id")
    for page in read_table(spark, sample.path, "pages").collect():
        parts = re.split(
            "<[^>]*>", re.search("<article>(.*)</article>", page.html, re.DOTALL)[1]
        )
        text = "\n".join(
            " ".join(html.unescape(part).split()) for part in parts if part.strip()
        )
        assert extracted[page.page_id] == (page.page_id, page.url, text, len(text))
