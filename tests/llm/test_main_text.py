"""Tests for main text extraction. All pages, notices and reader comments are synthetic."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from meterworks.llm.html_blocks import split_blocks
from meterworks.llm.main_text import (
    BAD,
    GOOD,
    NEAR_GOOD,
    SHORT,
    BlockRules,
    classify_block,
    extract_main_text,
    propagate_labels,
    extract_page_text,
)
from meterworks.runtime import create_small_dataframe
from tests.llm.corpora import keeps_clashing_columns, with_conflicting_columns

RULES = BlockRules()
MEDIUM_TEXT = "The river was higher than it had been in years, and the town watched it from the bridge."
LONG_TEXT = " ".join([MEDIUM_TEXT] * 3)
KEYWORDS = "cheap flights hotels deals " * 10
NAV_LINKS_HTML = '<div><a href="/">Home</a> | <a href="/news">News</a></div>'


def test_classifies_blocks_by_length_stop_words_and_links():
    html = f"<p>{LONG_TEXT}<p>{MEDIUM_TEXT}<p>Short.<p>{KEYWORDS}<p><a href=x>{LONG_TEXT}</a>"
    assert [classify_block(block, RULES) for block in split_blocks(html)] == [
        GOOD,
        NEAR_GOOD,
        SHORT,
        BAD,
        BAD,
    ]


def test_propagates_labels_from_nearest_good_or_bad_blocks():
    labels = [SHORT, GOOD, SHORT, SHORT, NEAR_GOOD, SHORT, BAD, NEAR_GOOD, BAD, SHORT]
    assert propagate_labels(labels, edge=BAD) == [
        BAD,
        GOOD,
        GOOD,
        GOOD,
        GOOD,
        BAD,
        BAD,
        BAD,
        BAD,
        BAD,
    ]


PAGES = {
    "no landmarks": (
        f"{NAV_LINKS_HTML}<div>Log in</div><h1>Flood</h1><div>{LONG_TEXT}</div><div>Yes.</div><div>{LONG_TEXT}</div>{NAV_LINKS_HTML}2031",
        f"Flood {LONG_TEXT} Yes. {LONG_TEXT}",
    ),
    "unnamed elements": (
        f"<body>{NAV_LINKS_HTML}<div>{MEDIUM_TEXT}</div><div><h1>Flood</h1><div><p>{LONG_TEXT}<p>{LONG_TEXT}</div><div><p>End.</div></div>"
        f"<div><div>A reader</div><div>{LONG_TEXT}</div></div>",
        f"Flood {LONG_TEXT} {LONG_TEXT} End.",
    ),
    "furniture": (
        f"<title>Site</title><header><h1>Site</h1></header><div class='cookieNotice'>{LONG_TEXT}</div><main><article>"
        f"<header><h1>Flood</h1></header><p>{LONG_TEXT}<div id=ad-2>{LONG_TEXT}</div><p>End.<footer>Tags</footer></article>"
        f"<section class=comments><article><p>{LONG_TEXT}</article></section><form><p>{LONG_TEXT}</form></main>"
        f"<aside>{LONG_TEXT}</aside><div>{LONG_TEXT}</div>",
        f"Flood {LONG_TEXT} End.",
    ),
    "unread": (
        "<article><p>a<script>x='</p>'</script><style>p{}</style><!-- c --><span hidden>h</span><button>b</button>z",
        "az",
    ),
    "references and spaces": (
        "<article><p> caf&eacute;&nbsp;&amp;amp;\n&#x1F642; in<b>li</b>ne<br>next &lt;p&gt;</p><li>one<li>two",
        "café &amp; 🙂 inline next <p> one two",
    ),
    "no stop words": (
        f"{NAV_LINKS_HTML}<article><p>{KEYWORDS}</article><footer>{LONG_TEXT}",
        KEYWORDS.strip(),
    ),
    "links in the article": (
        f"<article><p>{LONG_TEXT}</p>{NAV_LINKS_HTML}<p>See <a href=x>this</a> too.",
        f"{LONG_TEXT} See this too.",
    ),
    "wrapper": (
        f"<form><div class='has-sidebar'>{NAV_LINKS_HTML}<h1>Flood</h1><p>{LONG_TEXT}</p></div></form>",
        f"Flood {LONG_TEXT}",
    ),
    "misnested": (
        f"<a name=top><b><article><p>{LONG_TEXT}</b> <a href=x>More</a><p>End.</article>",
        f"{LONG_TEXT} More End.",
    ),
    "teaser": (
        f"<div><p>{LONG_TEXT}</p></div>{NAV_LINKS_HTML}<article>Read next</article>",
        LONG_TEXT,
    ),
    "only a menu": (NAV_LINKS_HTML, ""),
}


@pytest.mark.parametrize("name", PAGES)
def test_extract_page_text(name):
    html, expected = PAGES[name]
    assert extract_page_text(html, RULES) == expected


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.sampled_from(
            [
                *"<>/&#;'\" =![]-?x9",
                "<p>",
                "</p>",
                "<a href>",
                "<nav",
                "<article>",
                "<![",
                LONG_TEXT,
            ]
        )
    )
)
def test_handles_malformed_html(fragments):
    text = extract_page_text("".join(fragments), RULES)
    assert text == " ".join(text.split())


def test_handles_edge_case_rows(spark):
    deeply_nested_html = "<div>" * 20_000 + f"<p>{LONG_TEXT}" * 5_000
    rows = [
        (1, None),
        (2, ""),
        (None, "<article>🙂"),
        (None, "<article>🙂"),
        (3, deeply_nested_html),
    ]
    pages_df = with_conflicting_columns(
        create_small_dataframe(spark, rows, "page_id long, html string").coalesce(1),
        "text",
        "n_chars",
    )
    actual = extract_main_text(pages_df).collect()
    assert [row["text"] for row in actual] == [
        "",
        "",
        "🙂",
        "🙂",
        " ".join([LONG_TEXT] * 5_000),
    ]
    assert all(
        row["n_chars"] == len(row["text"]) and keeps_clashing_columns(row)
        for row in actual
    )
