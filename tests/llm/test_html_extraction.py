"""Tests for main text extraction using tag-path ratios. All pages are synthetic."""

import html
import re
import time

import pytest

from gistmill.llm import queries
from gistmill.llm.html_blocks import Page
from gistmill.llm.html_extraction import extract_main_text
from gistmill.sources.tables import create_small_table
from tests.comparison import get_physical_plan
from tests.llm.corpora import read_rows, with_conflicting_columns

FIRST_PARAGRAPH = "The river rose in the night, and by morning the lower town, its mill and its bridge, stood in water."
SECOND_PARAGRAPH = "Nobody was hurt, the mayor said, but repairs will take months, perhaps a year, and cost a great deal."
MENU = '<ul><li><a href="/">Home</a><li><a href="/news">News, views, and more.</a></ul>'
COMMENT_TEXT = (
    "I disagree, strongly, with this, and with that, and I shall say so at length, again and again. "
    * 5
)
COMMENT_THREAD = (
    f'<div class="c"><div class="d">A reader</div><p>{COMMENT_TEXT}</p></div>' * 6
)

PAGES = {
    "semantic": (
        f"""<html><head><title>Site</title><script>var p = "</p><p>no";</script></head><body class="has-sidebar">
        <header><h1>The Daily</h1>{MENU}</header><div class="cookieNotice">We use cookies, as you know.</div>
        <main><article><header><h1>Flood</h1><p>By A. Writer</p></header><p>{FIRST_PARAGRAPH}</p><div class="ad">Buy, now.</div>
        <h2>Damage</h2><ul><li>mill<li>bridge</ul><blockquote><p>Oh.</p></blockquote><p class="last">{SECOND_PARAGRAPH}</p>
        <section id="comments"><article><p>{COMMENT_TEXT}</p></article></section></article></main>
        <aside><p>{COMMENT_TEXT}</p></aside><form><p>Sign up, today.</p></form><footer>&copy; The Daily</footer>""",
        ["Flood", FIRST_PARAGRAPH, "Damage", "mill", "bridge", "Oh.", SECOND_PARAGRAPH],
    ),
    "without any hints": (
        f"""<div class="x1">{MENU}</div><div class="x2"><h1>Flood</h1><div class="k"><p>{FIRST_PARAGRAPH}<p>Yes.<p>{SECOND_PARAGRAPH}</div>
        </div><div class="q"><p>Weather: mild.</p><p>Tides at six.</p></div><div>All rights reserved.</div>""",
        ["Flood", FIRST_PARAGRAPH, "Yes.", SECOND_PARAGRAPH],
    ),
    "paragraphs as divisions": (
        f"""<div class="post has-comments tag-ads"><div>{FIRST_PARAGRAPH}</div><ol><li>first<li>second</ol><div>{SECOND_PARAGRAPH}</div></div>
        <div class="x">Elsewhere.</div>""",
        [FIRST_PARAGRAPH, "first", "second", SECOND_PARAGRAPH],
    ),
    "without classes": (
        f"<div>Welcome!</div><div>{MENU}</div><div><h2>Flood</h2><p>{FIRST_PARAGRAPH}<p>{SECOND_PARAGRAPH}</div><div>Printed here.</div>",
        ["Flood", FIRST_PARAGRAPH, SECOND_PARAGRAPH],
    ),
    "table layout": (
        f"<table><tr><td>{MENU}<td class=c>{FIRST_PARAGRAPH}<br> <br>{SECOND_PARAGRAPH}<br>So.<tr><td>Printed here.</table>",
        [FIRST_PARAGRAPH, f"{SECOND_PARAGRAPH} So."],
    ),
    "wrapped in a form": (
        f'<form><div class="sidebar-wrap"><h1>Flood</h1><p>{FIRST_PARAGRAPH}</p><div class="sidebar">See, too.</div></div></form>',
        ["Flood", FIRST_PARAGRAPH],
    ),
    "inline markup": (
        """<P title="a > b">A <b>bo<i>ld</b> &amp;lt; <a href=x>link</a>,&nbsp;caf&eacute; &#x1F600;\n\t1 < 2
        <button>Share</button><span hidden>secret</span><!-- <p>gone --> end.</P>""",
        ["A bold &lt; link, café 😀 1 < 2 end."],
    ),
    "names that declare no furniture": (
        f"""<article><h2><span id="Social_life">Social life</span></h2><p>{FIRST_PARAGRAPH}</p>
        <h3><a class="header" href="#gauge">The gauge</a></h3><pre>rise() <i class="comment"># fast</i></pre>
        <table><thead><tr class="header"><th>Year<tbody><tr><th class="row-header">Worst<td>1910</table>
        <h4><a href="/next">Read on</a></h4></article>""",
        [
            "Social life",
            FIRST_PARAGRAPH,
            "The gauge",
            "rise() # fast",
            "Year",
            "Worst",
            "1910",
        ],
    ),
    "furniture by compound names and microdata": (
        f"""<article><h1>Flood <a class="share" href="/mail">Mail</a></h1><div class="toolbar">Print, or save.</div>
        <p>{FIRST_PARAGRAPH}</p><ol class="commentlist"><li>{COMMENT_TEXT}</ol><div itemprop="comment"><p>{COMMENT_TEXT}</div></article>""",
        ["Flood", FIRST_PARAGRAPH],
    ),
    "comments known by their heading": (
        f"<div><h1>Flood</h1><p>{FIRST_PARAGRAPH}<p>{SECOND_PARAGRAPH}<h3>2 Comments</h3><p>{COMMENT_TEXT}<div><p>{COMMENT_TEXT}</div></div>",
        ["Flood", FIRST_PARAGRAPH, SECOND_PARAGRAPH],
    ),
    "comments known by their form": (
        f'<div class="a"><h1>Flood</h1>{f"<p>{FIRST_PARAGRAPH}<p>{SECOND_PARAGRAPH}" * 3}</div><div class="b">{COMMENT_THREAD}</div>',
        ["Flood", *[FIRST_PARAGRAPH, SECOND_PARAGRAPH] * 3],
    ),
    "comments as inner articles": (
        f"<article><h1>Flood</h1><p>{FIRST_PARAGRAPH}<section><article><h1>No</h1><p>{COMMENT_TEXT}</article></section></article>",
        ["Flood", FIRST_PARAGRAPH],
    ),
    "an article that only wraps another": (
        f"<article><header><p>Today</p></header><article><h1>Flood</h1><p>{FIRST_PARAGRAPH}</article></article>",
        ["Flood", FIRST_PARAGRAPH],
    ),
    "a lead apart from the body": (
        f"""<div class="a"><h1>Flood</h1><div class="b"><p>In short.</div><div class="c"><p>{FIRST_PARAGRAPH}<p>{SECOND_PARAGRAPH}</div></div>
        <div class="d">Elsewhere.</div>""",
        ["Flood", "In short.", FIRST_PARAGRAPH, SECOND_PARAGRAPH],
    ),
    "the site's name as a title": (
        f'<div class="a"><h1>The Daily</h1><p>News since 1910</div><div class="b"><p>{FIRST_PARAGRAPH}<p>{SECOND_PARAGRAPH}</div>',
        [FIRST_PARAGRAPH, SECOND_PARAGRAPH],
    ),
    "sections with headers": (
        f"""<header><h2>The Daily</h2></header><main><header><h1>Flood</h1></header><section class="a"><p>{FIRST_PARAGRAPH}
        <p>{SECOND_PARAGRAPH}</section><section class="b"><header><h2>Outlook</h2></header><p>Dry.</section></main>""",
        ["Flood", FIRST_PARAGRAPH, SECOND_PARAGRAPH, "Outlook", "Dry."],
    ),
    "content by role": (
        f'<div role="main"><p>Hi there, all.</div><div><p>{FIRST_PARAGRAPH}</div>',
        ["Hi there, all."],
    ),
    "content by name": (
        f'<div class="entry-content"><p>Hi there, all.</div><div><p>{FIRST_PARAGRAPH}</div>',
        ["Hi there, all."],
    ),
    "furniture by whole names": (
        f'<div class="text-widget"><p>{FIRST_PARAGRAPH}</div><div class="widget"><p>{COMMENT_TEXT}</div><div id="side"><p>{COMMENT_TEXT}</div>',
        [FIRST_PARAGRAPH],
    ),
    "nested and hidden inline furniture": (
        """<script src="a.js" /><p>One <span class="share"><span>icon</span> Share</span>two
        <b style="DISPLAY : none">no</b><i style="visibility: hidden">no</i>three.""",
        ["One two three."],
    ),
    "shorter than its furniture": (
        f"<article><p>Hi</article><footer>{COMMENT_TEXT}</footer>",
        ["Hi"],
    ),
    "only furniture": (
        f"<nav>{MENU}</nav><article></article><footer>{FIRST_PARAGRAPH}</footer>",
        [],
    ),
    "no markup": ("just  words", ["just words"]),
    "null": (None, []),
}


def test_extracts_main_text_without_boilerplate(spark):
    pages_df = create_small_table(
        spark,
        [(name, page_html) for name, (page_html, _) in PAGES.items()],
        "name STRING, html STRING",
    )
    texts = {
        row.name: row.text
        for row in extract_main_text(with_conflicting_columns(pages_df)).collect()
    }
    assert texts == {name: "\n\n".join(blocks) for name, (_, blocks) in PAGES.items()}


def test_extracts_article_element_blocks_from_sample_pages(spark, sample_dir):
    expected = {}
    for page_id, url, page_html in read_rows(
        sample_dir, "pages", "page_id", "url", "html"
    ):
        article = re.search("<article>(.*)</article>", page_html, re.DOTALL)[1]
        text = "\n\n".join(
            filter(
                None,
                (
                    " ".join(html.unescape(part).split())
                    for part in re.split("<.*?>", article)
                ),
            )
        )
        expected[page_id] = (page_id, url, text, len(text))
    result_df = queries.page_texts(spark, sample_dir)
    assert get_physical_plan(result_df).count("main_texts(") == 1
    assert {row.page_id: tuple(row) for row in result_df.collect()} == expected


def test_extraction_preserves_row_count(spark, any_corpus):
    texts_df = queries.page_texts(spark, any_corpus).filter("n_chars >= 0")
    assert texts_df.count() == len(read_rows(any_corpus, "pages", "url"))


@pytest.mark.parametrize(
    "fragment",
    ["<div>x", "<a ", '<a b="', "<!--", "<script>", "</p>", "<![", "<", "&#1", "1"],
)
def test_parses_malformed_html_in_linear_time(fragment):
    start_time = time.process_time()
    Page("&#" + fragment * 100_000)
    assert time.process_time() - start_time < 10
