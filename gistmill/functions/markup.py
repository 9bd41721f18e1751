"""Wikitext processing: extract the lead, convert markup to plain text, and filter prose lines."""

import re
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from gistmill.functions.strings import (
    nested_lit,
    contains_any,
    null_to_empty,
    replace_literals,
    trim_controls,
)


class Rule(NamedTuple):
    """A regex replacement rule. Every match contains one of the ``markers``, so texts without any are skipped."""

    markers: Sequence[str]
    pattern: str
    replacement: str = ""

    @classmethod
    def enclosed(
        cls, marker: str, opening: str, remainder: str, *, unclosed: str
    ) -> "Rule":
        """Build a rule that replaces ``opening`` plus ``remainder`` with the capture groups of ``remainder``, if any.

        If ``remainder`` fails to match, it would also fail at every opening within ``unclosed``. That span is consumed
        and emitted unchanged, which keeps the runtime linear on pages with thousands of unclosed delimiters.
        """
        # The second branch must never fail: Java would carry its captured opening over to the next match.
        pattern = f"(?s){opening}(?:{remainder}|(?<=({opening}))({unclosed}|))"
        groups = range(1, re.compile(remainder).groups + 3)
        return cls([marker], pattern, "".join(f"${group}" for group in groups))


HEADING_START = "\n=="

# Headings that start the page footer, which contains only references to other material.
FOOTER_HEADINGS = (
    "See also",
    "References",
    "External links",
    "Further reading",
    "Notes",
)

# Entities decoded before any markup rule is applied.
MARKUP_ENTITIES = {"&lt;": "<", "&gt;": ">", "&quot;": '"', "&amp;": "&"}

# A cleaned body line is prose if it lacks this prefix and contains one of these punctuation marks and an ASCII letter.
FILE_LINE_PREFIX = "File:"
LINE_PUNCTUATION = (".", "|", ":", "*")
LINE_LETTERS = "[a-zA-Z]"

_HEADING_LINE = r"(?md)^==.*==[ \t]*$"

_COMMENTS = Rule.enclosed("<!--", "<!--", ".*?-->", unclosed=".*")
_SELF_CLOSING_REFS = Rule.enclosed("/>", "<ref", "[^>]*/>", unclosed="[^>]*")
_REF_TAGS = Rule.enclosed("</ref>", "<ref", "[^>]*>.*?</ref>", unclosed=".*")
_FOOTER = Rule([HEADING_START], rf"(?s)\n==+\s*(?:{'|'.join(FOOTER_HEADINGS)})\s*==.*")
_MEDIA = Rule(
    ["[[File:", "[[Image:", "[[Category:"], r"\[\[(?:File|Image|Category):[^\[\]]*\]\]"
)
_LINKS = Rule(["[["], r"\[\[(?:[^\[\]|]*\|)?([^\[\]|]*)\]\]", "$1")
_LABELLED_EXTERNAL_LINKS = Rule.enclosed(
    "[http", r"\[https?://", r"[^\s\]]++\s++([^\]]*)\]", unclosed=r"[^\s\]][^\]]*"
)
_BARE_EXTERNAL_LINKS = Rule.enclosed(
    "[http", r"\[https?://", r"[^\]]*\]", unclosed=r"[^\]]*"
)
_HEADINGS = Rule(["=="], _HEADING_LINE)
_EMPHASIS = Rule(["''"], "'{2,}")
_TAGS = Rule.enclosed("<", "<", "[^>]+>", unclosed="[^>]*")

_RULES_BEFORE_TEMPLATES = (_COMMENTS, _SELF_CLOSING_REFS, _REF_TAGS, _FOOTER)
# The media rule runs twice because an image with a link in its caption only matches after that link is unwrapped.
_RULES_AFTER_TEMPLATES = (
    _MEDIA,
    _LINKS,
    _MEDIA,
    _LABELLED_EXTERNAL_LINKS,
    _BARE_EXTERNAL_LINKS,
    _HEADINGS,
    _EMPHASIS,
    _TAGS,
)

_TEMPLATE_LEVELS_PER_PASS = 4
_TEMPLATE_PASS_BUDGETS = (2, 2**5, 2**10, 2**15, 2**30)

# Removal order only affects the result for texts containing one of these sequences, where a table can end up
# inside an extra pair of braces and be mistaken for a template.
_AMBIGUOUS_BRACES = ("{{{", "{{|", "}{|")


def extract_lead(wikitext: Column) -> Column:
    """Return the text before the first line that starts a heading. The first line is never treated as a heading."""
    return F.substring_index(wikitext, HEADING_START, 1)


def extract_sections(wikitext: Column) -> Column:
    """Return the text after the lead, including the newline before the first heading."""
    return F.substr(wikitext, F.length(extract_lead(wikitext)) + 1)


def headings(wikitext: Column) -> Column:
    """Return the non-empty section headings in document order, without their level markers."""
    lines = F.regexp_extract_all(wikitext, F.lit(_HEADING_LINE), 0)
    return F.array_remove(
        F.transform(lines, lambda line: F.btrim(line, F.lit("= \t"))), ""
    )


def plain_text(escaped_wikitext: Column) -> Column:
    """Convert XML-escaped wikitext to trimmed plain text. Unbalanced markup is kept; null becomes an empty string."""
    text = replace_literals(null_to_empty(escaped_wikitext), MARKUP_ENTITIES)
    text = _apply_rules(text, _RULES_BEFORE_TEMPLATES)
    text = _strip_templates(text)
    return trim_controls(_apply_rules(text, _RULES_AFTER_TEMPLATES))


def line_kind(line: Column) -> Column:
    """Return ``kept`` for a prose line, otherwise the first matching drop reason."""
    return (
        F.when(line == "", "empty")
        .when(line.startswith(FILE_LINE_PREFIX), "file")
        .when(~contains_any(line, LINE_PUNCTUATION), "unpunctuated")
        .when(~line.rlike(LINE_LETTERS), "letterless")
        .otherwise("kept")
    )


def is_prose(line: Column) -> Column:
    """Check whether a cleaned line should be kept in the article body."""
    return line_kind(line) == "kept"


def join_prose_lines(lines: Column) -> Column:
    """Join prose lines with LF, dropping remnants of headings, galleries and tables."""
    return F.array_join(F.filter(lines, is_prose), "\n")


def _apply_rules(text: Column, rules: Sequence[Rule]) -> Column:
    """Apply the rules in order. Folding over rule indices keeps the expression tree flat despite the guards."""

    def apply_rule(acc: Column, rule_index: Column) -> Column:
        branches = []
        for i, rule in enumerate(rules):
            should_apply = (rule_index == i) & contains_any(acc, rule.markers)
            branches.append(
                F.when(
                    should_apply, F.regexp_replace(acc, rule.pattern, rule.replacement)
                )
            )
        return F.coalesce(*branches, acc)

    return F.aggregate(F.sequence(F.lit(0), F.lit(len(rules) - 1)), text, apply_rule)


def _strip_templates(text: Column) -> Column:
    """Remove templates and tables, innermost first, until a pass changes nothing.

    Each pass removes several nesting levels, unless the braces are ambiguous. Spark's ``aggregate`` cannot exit early
    and copies the text at every step, so passes run in batches of increasing size. Most texts need only the first batch.
    """
    single_level = _template_pattern(1)
    multi_level = _template_pattern(_TEMPLATE_LEVELS_PER_PASS)

    def update_unless_converged(state: Column, next_state: Column) -> Column:
        return F.when(
            F.octet_length(state["text"]) == state["length_before"], state
        ).otherwise(next_state)

    def run_pass(state: Column, _: Column) -> Column:
        current = state["text"]
        pattern = F.when(
            contains_any(current, _AMBIGUOUS_BRACES), single_level
        ).otherwise(multi_level)
        stripped = F.when(
            current.contains("{"), F.regexp_replace(current, pattern, "")
        ).otherwise(current)
        return update_unless_converged(
            state,
            F.struct(
                stripped.alias("text"), F.octet_length(current).alias("length_before")
            ),
        )

    def run_batch(state: Column, max_passes: Column) -> Column:
        passes = F.array_repeat(
            F.lit(0), F.least(max_passes, F.octet_length(state["text"]))
        )
        return update_unless_converged(state, F.aggregate(passes, state, run_pass))

    initial_state = F.struct(text.alias("text"), F.lit(-1).alias("length_before"))
    return F.aggregate(
        nested_lit(_TEMPLATE_PASS_BUDGETS, "ARRAY<INT>"), initial_state, run_batch
    )["text"]


def _template_pattern(max_depth: int) -> str:
    """Build a regex for a ``{{template}}`` or ``{|table|}`` nested at most ``max_depth`` levels deep."""
    content = "[^{}]*+"
    if max_depth > 1:
        content = f"{content}(?:{_template_pattern(max_depth - 1)}{content})*+"
    template = r"\{" + content + r"\}"
    table = r"\|(?!\})" + content + r"(?<=\|)"
    return r"\{(?:" + template + "|" + table + r")\}"
