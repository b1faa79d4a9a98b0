"""Tests for main-text extraction from HTML. All pages are synthetic."""

import html
import re

import pytest
from hypothesis import given
from hypothesis import strategies as st

from commitsift.llm.html_extraction import extract_main_text, main_text
from commitsift.llm.queries import page_texts
from tests.llm.support import collect_by_id, make_corpus_df

ARTICLE_BLOCKS = [
    "The title",
    "First words & more. " * 9 + "End.",
    "Yes.",
    "Last words. " * 12 + "End.",
]
ARTICLE_TEXT = "\n\n".join(ARTICLE_BLOCKS)
TITLE_HTML = f"<h1>{ARTICLE_BLOCKS[0]}</h1>"
ONE, TWO, THREE = (f"<p>{html.escape(block)}</p>" for block in ARTICLE_BLOCKS[1:])
BODY_HTML = TITLE_HTML + ONE + TWO + THREE
BOILERPLATE_TEXT = (
    "Something else that runs on for a good while, as such things do. " * 2
)
MENU_HTML = "<ul>" + '<li><a href="/x">Some section</a>' * 5 + "</ul>"

LAYOUTS = {
    "semantic tags": f"""<head><title>x</title><script>var a = "</p><p>{BOILERPLATE_TEXT}";</script></head>
        <header><h1>Site</h1></header><nav>{MENU_HTML}</nav><main><article><header>{TITLE_HTML}</header>
        {ONE}<aside>{BOILERPLATE_TEXT}</aside>{TWO}{THREE}<footer>Tags</footer></article>
        <section id="comments"><article><p>{BOILERPLATE_TEXT * 9}</p></article></section></main>""",
    "class names": f"""<body class="has-sidebar"><div class="cookieNotice">{BOILERPLATE_TEXT}</div>
        <div class="post">{TITLE_HTML}{ONE}<div class="ad-slot">{BOILERPLATE_TEXT}</div>{TWO}{THREE}
        <form><label>Your name</label><textarea>{BOILERPLATE_TEXT}</textarea></form></div>
        <div class="comment-list"><p>{BOILERPLATE_TEXT * 9}</p></div>""",
    "no hints": f"""<div>{MENU_HTML}</div><div>{BOILERPLATE_TEXT}</div><div>{BODY_HTML}</div>
        <div><p>{BOILERPLATE_TEXT}</p><p>{BOILERPLATE_TEXT * 3}</p></div><div>© Someone</div>""",
    "opaque names": f"""<div class="k1"><p>{BOILERPLATE_TEXT}</p></div><div class="k2">{BODY_HTML}</div>
        <div class="k3"><p>{BOILERPLATE_TEXT}</p><p>{BOILERPLATE_TEXT}</p></div>""",
    "a table": f"<table><tr><td>{MENU_HTML}<td>{BODY_HTML}<td><p>{BOILERPLATE_TEXT}</p></table>",
    "a division for each block": f"""<div>{MENU_HTML}</div><div>{TITLE_HTML}
        {(ONE + TWO + THREE).replace("p>", "div>")}</div><div><p>{BOILERPLATE_TEXT}</p></div>""",
    "a wrapper for each block": f"""<div class="a">{BOILERPLATE_TEXT}</div><div>{BOILERPLATE_TEXT}</div><div>{TITLE_HTML}
        <div class="c">{ONE}</div><div><div>{TWO}</div></div><div>{THREE}</div></div>
        <div>{BOILERPLATE_TEXT}</div>""",
    "text beside a marked article": f"<main>{BOILERPLATE_TEXT}<article>{BODY_HTML}</article>{BOILERPLATE_TEXT}</main>",
    "an interruption": f"""<div class="text">{TITLE_HTML}{ONE}{TWO}</div><div>{MENU_HTML}</div>
        <div class="text">{THREE}</div><div class="other">{BOILERPLATE_TEXT}</div>""",
    "a title apart": f"<div>{MENU_HTML}</div><div>{TITLE_HTML}</div><div>{ONE}{TWO}{THREE}</div>",
    "line breaks": f"<div>{'<br><br>'.join(map(html.escape, ARTICLE_BLOCKS))}</div>{MENU_HTML}<p>{BOILERPLATE_TEXT}</p>",
    "a form around all": f'<form><div class="layout-sidebar"><nav>{MENU_HTML}</nav>{BODY_HTML}</div></form>',
    "names that describe the page": f"""<div>{BOILERPLATE_TEXT * 30}</div><div role="main" class="no-ads">
        <div class="post tag-social">{TITLE_HTML}{ONE}<p class="with-notice">Yes.{THREE}</div></div>""",
    "broken markup": f"""</div></b><!-- <p>{BOILERPLATE_TEXT}</p> --><DIV data-x="a>b"><p class=ad>{BOILERPLATE_TEXT}
        {BODY_HTML.replace("</p>", "").replace("<p>", "<P><b>")}<p hidden>{BOILERPLATE_TEXT}<script>{BOILERPLATE_TEXT}""",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_full_article_without_boilerplate(layout):
    assert extract_main_text(LAYOUTS[layout]) == ARTICLE_TEXT


def test_normalizes_entities_whitespace_and_inline_markup():
    page = '<p> a &lt;b&gt;\n\t&#233;&#x41;&nbsp;&amp;amp; un<i>cut</i> <a href="/">link</a> 1 < 2'
    assert extract_main_text(page) == "a <b> éA &amp; uncut link 1 < 2"


@given(
    st.lists(
        st.sampled_from([*"<>/=\"' a&;", *"<p> </div> <div <nav> <!-- <h1>".split()])
    )
)
def test_malformed_html_yields_trimmed_blocks(fragments):
    text = extract_main_text("".join(fragments))
    assert not text or all(
        block == " ".join(block.split()) != "" for block in text.split("\n\n")
    )


def test_handles_edge_case_and_very_large_pages(spark):
    expected = {
        None: "",
        "": "",
        f"<nav>{BOILERPLATE_TEXT}</nav>{MENU_HTML}": "",
        "plain": "plain",
        f"<p>&#{'9' * 5_000};": "\ufffd",
        "<div>" * 50_000 + "deep" + "</span>" * 50_000: "deep",
        "<a " * 100_000: "",
        THREE * 20_000: "\n\n".join([ARTICLE_BLOCKS[3]] * 20_000),
    }
    actual = (
        make_corpus_df(spark, [*expected, *expected])
        .select("text", main_text("text"))
        .collect()
    )
    assert len(actual) == 2 * len(expected) and dict(actual) == expected
    assert make_corpus_df(spark, []).select(main_text("text")).collect() == []


def test_query_returns_article_element_text(spark, sample_dir, sample):
    actual = collect_by_id(page_texts(spark, sample_dir), "page_id")
    assert len(actual) == len(sample("pages"))
    for page in sample("pages"):
        article = re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        blocks = (
            " ".join(html.unescape(fragment).split())
            for fragment in re.split("<[^>]*>", article)
        )
        text = "\n\n".join(filter(None, blocks))
        assert actual[page["page_id"]] == {
            "url": page["url"],
            "text": text,
            "n_chars": len(text),
        }


def test_extracts_sample_articles_without_semantic_hints(sample):
    def strip_semantic_hints(page: str) -> str:
        return re.sub("(</?)(article|nav|footer)", r"\1div", page).replace(
            ' class="ad"', ""
        )

    pages = [page["html"] for page in sample("pages")]
    n_matches = sum(
        extract_main_text(strip_semantic_hints(page)) == extract_main_text(page)
        for page in pages
    )
    assert n_matches >= 0.98 * len(pages)
