"""Tests for main text extraction, using synthetic HTML pages."""

import time

import pytest

from tests.llm.support import documents
from tests.support import assert_rows_equal
from tillstone.llm.html_blocks import Block
from tillstone.llm.html_text import (
    BlockRules,
    Label,
    BlockLocation,
    classify_block,
    extract_main_text,
    main_text,
)

PROSE = " ".join(
    ["The tide was on the turn, and all of the boats in the harbour swung to face it."]
    * 3
)
KEYWORDS = " ".join(["anchors ropes sails pumps oars lamps"] * 8)
MENU = '<ul><li><a href="/">Home</a><li><a href="/a">About us</a></ul>'


@pytest.mark.parametrize(
    ("text", "link_density", "label"),
    [
        (PROSE, 0.0, Label.GOOD),
        (PROSE[:100], 0.0, Label.NEAR_GOOD),
        (PROSE[:30], 0.0, Label.UNSURE),
        (PROSE, 0.5, Label.BAD),
        (KEYWORDS, 0.0, Label.BAD),
    ],
)
def test_classifies_block_by_length_link_density_and_stop_words(
    text, link_density, label
):
    assert (
        classify_block(
            Block(text, "div", link_density, 0), BlockLocation.UNMARKED, BlockRules()
        )
        is label
    )


def test_short_blocks_inherit_nearest_classified_neighbour_labels_without_semantic_markup():
    page = f"""{MENU}<div>Since 1900</div><div>{KEYWORDS}</div>
        <div><h2>Tides</h2><p>{PROSE}<div>Between.</div><p>{PROSE}<p>The end.</div>
        <div>All rights kept</div><h3>See also</h3>{MENU}"""
    assert main_text(page).split("\n\n") == [
        "Tides",
        PROSE,
        "Between.",
        PROSE,
        "The end.",
    ]


@pytest.mark.parametrize("container", ["article", "main", "div"])
def test_removes_boilerplate_elements_even_when_they_contain_prose(container):
    page = f"""<body class="has-sidebar"><header><h1>Site</h1></header><div id="cookieNotice"><p>{PROSE}</div>
        <{container}><h1>Title</h1><p>{PROSE} 1<div class="ad-slot"><p>{PROSE}</div><p>{PROSE} 2<p>{KEYWORDS}<p>Bye.
        <section class=comments><article><p>{PROSE}</article></section></{container}>
        <aside>{PROSE}</aside><form><label>Name</label><p>{PROSE}</form><footer>{PROSE}</footer>"""
    assert main_text(page).split("\n\n") == [
        "Title",
        f"{PROSE} 1",
        f"{PROSE} 2",
        KEYWORDS,
        "Bye.",
    ]


def test_keeps_article_title_and_drops_byline_and_link_lists():
    page = f"<article><header><h1><a>Title</a></h1><p>By me</header>{MENU}<p>Short.<h2>More</h2>{MENU}</article>"
    assert main_text(page) == "Title\n\nShort."


def test_prefers_titled_article_over_enclosing_main_element():
    page = f"<main><article><h1>Title</h1><a name=top><p>Short.</article><section><p>{PROSE}</section></main>"
    assert main_text(page) == "Title\n\nShort."


@pytest.mark.parametrize("paragraph", [PROSE, PROSE[:99]], ids=["long", "medium"])
@pytest.mark.parametrize("container", ["body", "main"])
def test_applies_block_rules_to_content_outside_titled_article(container, paragraph):
    page = f"""<{container}>{MENU}<article><h1>Title</h1><p>By me</article>
        <div><p>{paragraph} 1<p>Between.<p>{paragraph} 2</div><div>{KEYWORDS}</div><p>All rights kept{MENU}"""
    assert main_text(page).split("\n\n") == [
        "Title",
        "By me",
        f"{paragraph} 1",
        "Between.",
        f"{paragraph} 2",
    ]


@pytest.mark.parametrize(
    "name", ["has-sidebar", "post withComments", "content-sidebar-wrap"]
)
@pytest.mark.parametrize("container", ["body", "article"])
def test_layout_class_names_do_not_mark_content_as_boilerplate(container, name):
    page = f"""<{container}><h1>Title</h1>
        <div class="{name}"><p>{PROSE} 1<p>{PROSE} 2<div class="sidebar"><p>{PROSE}</div></div>"""
    assert main_text(page).split("\n\n") == ["Title", f"{PROSE} 1", f"{PROSE} 2"]


def test_keeps_full_page_form_content_and_drops_teaser_article():
    page = f"<form><h1>Title</h1><p>{PROSE}</p></form><article><a>Read this next</a></article>"
    assert main_text(page) == f"Title\n\n{PROSE}"


@pytest.mark.parametrize(
    ("inside", "text"),
    [
        ("a &amp;lt; &eacute;&#x1F30A;&#000000000065; &nbsp;\n\t b", "a &lt; é🌊A b"),
        ("un<b>bro</b>ken<br>line<br> <BR/>block", "unbroken line\n\nblock"),
        ('a<script>x="</p>"</script><style>p{}</style><!-- <p>no -->b', "ab"),
        (
            '<span title="a > b">1 < 2</span><span hidden>no</span><button>no</button>',
            "1 < 2",
        ),
        ("a<![if x]>b<!-- never closed", "ab"),
        ("&#" + "9" * 5_000 + ";", "�"),
    ],
    ids=[
        "references",
        "breaks",
        "scripts",
        "attributes",
        "declarations",
        "huge reference",
    ],
)
def test_strips_markup_and_decodes_character_references_once(inside, text):
    assert main_text(f"<article><p>{inside}") == text


@pytest.mark.parametrize(
    "broken",
    ["<", "<a ", '<a b="', "<!--", "<div>", "</div>", "<script>", "<b>x", "<li>x", "&"],
)
def test_parses_malformed_markup_in_linear_time(broken):
    start = time.process_time()
    assert main_text("<article><h1>Title</h1></article>" + broken * 100_000) == "Title"
    assert time.process_time() - start < 20


def test_extracts_untruncated_text_for_every_row(spark):
    long_page = "<article>" + f"<p>{PROSE}" * 2_000 + "<p>🌊"
    long_text = "\n\n".join([PROSE] * 2_000 + ["🌊"])
    pages_df = documents(
        spark,
        [(1, None), (2, ""), (None, MENU), *[(3, long_page)] * 2],
        "page_id",
        "html",
    )
    extracted_df = extract_main_text(
        pages_df.selectExpr("*", "1 AS text", "'x' AS n_chars")
    )
    expected = [
        (1, "", 0),
        (2, "", 0),
        (None, "", 0),
        *[(3, long_text, len(long_text))] * 2,
    ]
    assert_rows_equal(extracted_df.select("page_id", "text", "n_chars"), expected)
    assert extract_main_text(pages_df.limit(0)).isEmpty()
