"""Tests for wikitext cleaning. The snippets are synthetic, and some are intentionally malformed."""

import itertools
import random
import re
import time

import pytest
from pyspark.sql import functions as F

from gistmill.functions import markup
from tests.odd_tables import MARKUP_FRAGMENTS
from tests.samples import assert_column_outputs


def reference_clean_markup(text: str) -> str:
    """Strip wikitext markup. This is the unoptimized reference implementation."""
    text = (
        text.replace("&lt;", "<")
        .replace("&gt;", ">")
        .replace("&quot;", '"')
        .replace("&amp;", "&")
    )
    footer = (
        r"\n==+\s*(?:See also|References|External links|Further reading|Notes)\s*==.*"
    )
    for pattern in ("<!--.*?-->", "<ref[^>]*/>", "<ref[^>]*>.*?</ref>", footer):
        text = re.sub(pattern, "", text, flags=re.DOTALL | re.ASCII)
    deleted = True
    while deleted:
        text, deleted = re.subn(r"\{\{[^{}]*\}\}|\{\|[^{}]*\|\}", "", text)
    media = r"\[\[(?:File|Image|Category):[^\[\]]*\]\]"
    link = r"\[\[(?:[^\[\]|]*\|)?([^\[\]|]*)\]\]"
    web_links = (r"\[https?://[^\s\]]+\s+([^\]]*)\]", r"\[https?://[^\]]*\]")
    for pattern in (
        media,
        link,
        media,
        *web_links,
        r"(?m)^==.*==[ \t]*$",
        "'{2,}",
        "<[^>]+>",
    ):
        text = re.sub(
            pattern, lambda match: "".join(match.groups()), text, flags=re.ASCII
        )
    return text.strip("".join(map(chr, range(0x21))))


def test_removes_each_markup_type(spark):
    cases = {
        None: "",
        "a&lt;!-- two\nlines --&gt;b": "ab",
        'a&lt;ref name="x"/&gt; b&lt;ref&gt;note&lt;/ref&gt;.': "a b.",
        "a{{b|{{c}}}}{|\n| cell {{d}}\n|}e": "ae",
        "[[Target]] and [[Target|label]]": "Target and label",
        "a[[File:x.png|thumb|of [[Target]] here]][[Category:Z]]b": "ab",
        "[http://example.org the label] [https://example.org]": "the label",
        "a\n== Heading == \nb": "a\n\nb",
        "'''bold''' ''italic'' it's": "bold italic it's",
        "&lt;b&gt;a&lt;/b&gt; &quot;b&quot;": 'a "b"',
        "\t\n a \x01\r\n": "a",
    }
    assert_column_outputs(spark, markup.plain_text, cases)


def test_truncates_page_at_footer_heading(spark):
    cases = {
        f"a\n=== {heading} ===\nb\n== More ==\nc": "a"
        for heading in markup.FOOTER_HEADINGS
    }
    cases["a\n== see also ==\nb"] = "a\n\nb"
    cases["a&lt;!--\n== Notes ==--&gt;b"] = "ab"
    assert_column_outputs(spark, markup.plain_text, cases)


def test_preserves_unrecognized_markup(spark):
    unchanged = [
        "a {{b",
        "a }} b",
        "[[a|b|c]]",
        "[[a",
        "{|}",
        "a\n== Heading ==\r\nb",
        "&apos;",
    ]
    assert_column_outputs(
        spark,
        markup.plain_text,
        {**dict(zip(unchanged, unchanged)), "&amp;lt;b&amp;gt;": "&lt;b&gt;"},
    )


def test_removes_nested_templates_at_any_depth(spark):
    assert_column_outputs(
        spark,
        markup.plain_text,
        {"a" + "{{b|{|c" * depth + "|}}}" * depth + "d": "ad" for depth in range(60)},
    )


def test_matches_reference_on_all_short_brace_sequences(spark):
    texts = map("".join, itertools.product("{}|", repeat=9))
    assert_column_outputs(
        spark, markup.plain_text, {text: reference_clean_markup(text) for text in texts}
    )


@pytest.mark.parametrize(
    "pieces",
    [
        ["{{", "{{a", "}}", "a}}", "{|", "|}", "{", "}", "|", "a"],
        [
            "<!--",
            "-->",
            "-",
            "<ref",
            "<ref>",
            "</ref>",
            "/>",
            "/",
            "<",
            ">",
            "''",
            "a",
            "𝒜",
            "\n",
            "$1\\",
        ],
        [
            "[http://",
            "[https://",
            "[http:/",
            "[",
            "]",
            "[[",
            "]]",
            "File:",
            "|",
            " ",
            "\n",
            "a",
            "𝒜",
        ],
        MARKUP_FRAGMENTS,
    ],
    ids=["braces", "tags", "links", "everything"],
)
def test_matches_reference_on_random_markup(spark, pieces):
    rng = random.Random(0)
    texts = ("".join(rng.choices(pieces, k=rng.randrange(30))) for _ in range(20_000))
    assert_column_outputs(
        spark, markup.plain_text, {text: reference_clean_markup(text) for text in texts}
    )


def test_cleans_large_pages_with_unclosed_markup_within_time_limit(spark):
    unclosed_fragments = [
        "<!-- a",
        "<ref>a",
        "<ref a",
        "a < b",
        "[http://a b",
        "[http://a",
        "{{a",
        "[[a|b",
    ]
    cases = {
        "</ref>" + fragment * 200_000: fragment.removeprefix("<ref>") * 200_000
        for fragment in unclosed_fragments
    }
    start_time = time.monotonic()
    assert_column_outputs(spark, markup.plain_text, cases)
    assert time.monotonic() - start_time < 60


def test_lead_ends_at_first_heading_after_newline(spark):
    cases = {
        "é\n== A ==\nb": ["é", "\n== A ==\nb"],
        "\n==A": ["", "\n==A"],
        "== A ==\na\n== B ==": ["== A ==\na", "\n== B =="],
        "a == b": ["a == b", ""],
    }
    assert_column_outputs(
        spark,
        lambda text: F.array(markup.extract_lead(text), markup.extract_sections(text)),
        cases,
    )


def test_line_kind_returns_first_matching_drop_reason(spark):
    cases = {
        "": "empty",
        "File:a.png": "file",
        " File:a.png": "kept",
        "History": "unpunctuated",
        "12": "unpunctuated",
        "1. 2.": "letterless",
        "éé.": "letterless",
        **{f"a{punctuation}": "kept" for punctuation in ".|:*"},
    }
    assert_column_outputs(spark, markup.line_kind, cases)


def test_strips_level_markers_from_headings(spark):
    assert_column_outputs(
        spark,
        markup.headings,
        {"==A==\nb\n=== ''C'' ===\t\n====\n==Open": ["A", "''C''"]},
    )
