"""Extract the main text of web pages using tag-path ratios (based on Wu, Li, Hu and Wu, 2013).

An article's blocks share a few root-to-leaf tag paths, and those paths contain long, punctuated text.

1. **Aggregate.** Sum text length and punctuation counts per path, and normalize by its block count.
2. **Smooth.** Propagate each ratio to blocks in the same region and, with strong decay, to nearby regions. This
   retains the headings, lists and short quotations between an article's paragraphs.
3. **Fuse and threshold.** Keep a block if the geometric mean of its two ratios is close to the page's maximum.

Paths with high link density or marked as boilerplate are excluded. Ratios are boosted near the title and inside
content landmarks, and penalized for repeated records with bylines, such as reader comments.
Pages are processed independently, so no shuffle is needed.
"""

import math
import re
from collections import Counter
from collections.abc import Callable, Iterator
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gistmill.llm.html_blocks import HEADINGS, PROSE_TAGS, Block, Element, Page
from gistmill.llm.rows import iter_strings

THRESHOLD = 0.6

_DECAY_PER_LEVEL = 0.25
_LANDMARK_WEIGHT = 8.0
_TITLE_WEIGHT = 2.0
_MAX_LINK_DENSITY = 0.5

# Sentence and clause punctuation: Latin, Arabic, Devanagari and East Asian.
_PUNCTUATION = re.compile("[.,;:!?…،؛؟।。、，；：！？]")

# Headings that start a comment thread, in English, German, French and Spanish.
_COMMENT_HEADING = re.compile(
    r"""(?: (?:\d+\ |reader\ |user\ )? (?:comments|kommentare|commentaires|comentarios) (?:\ \(\d+\))?
    | \d+\ (?:comment|replies|reply|responses?) | leave\ a\ (?:comment|reply) ) :?""",
    re.IGNORECASE | re.VERBOSE,
)


def extract_main_text(pages_df: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """Replace ``html`` with ``text`` (the content blocks joined by blank lines) and ``n_chars`` (its length).

    Character references are decoded, and whitespace within a block is collapsed to a single space. Null and
    boilerplate-only pages produce an empty string. All rows and all other columns are preserved.
    """
    text_df = pages_df.withColumn("text", main_text(F.col("html"), threshold))
    return text_df.withColumn("n_chars", F.length("text").cast("bigint")).drop("html")


def main_text(html_col: Column, threshold: float = THRESHOLD) -> Column:
    """Return the text of the blocks that score at least ``threshold`` times the page's highest score."""

    @F.arrow_udf("string")
    def main_texts(html_batch: pa.Array) -> pa.Array:
        page_blocks = (
            _select_content_blocks(Page(markup), threshold)
            for markup in iter_strings(html_batch)
        )
        return pa.array(
            [
                "\n\n".join(block.text for block in blocks).encode()
                for blocks in page_blocks
            ],
            pa.string(),
        )

    return main_texts(html_col)


def _select_content_blocks(page: Page, threshold: float) -> list[Block]:
    articles = _find_nearest_ancestors(
        page, lambda element: element.landmark == "article"
    )
    candidates = _find_candidate_blocks(page, articles)
    text_ratios, punct_ratios = (
        _smooth_ratios(page, articles, ratios)
        for ratios in _path_ratios(page, articles, candidates)
    )
    scores = {
        element: math.sqrt(text_ratios[element] * punct_ratios[element])
        for element, _, _ in candidates
    }
    # A heading scores at least as high as the next block, even if that block is in another region.
    for next_block, block in pairwise(reversed(page.blocks)):
        if block.element.tag in HEADINGS and block.element in scores:
            scores[block.element] = max(
                scores[block.element], scores.get(next_block.element, 0.0)
            )
    min_score = threshold * max(scores.values(), default=0.0)
    selected = [block for block in candidates if scores[block.element] >= min_score]
    return selected and _find_intro_blocks(candidates, selected[0]) + selected


def _find_intro_blocks(candidates: list[Block], first_selected: Block) -> list[Block]:
    """Return the blocks from the title up to ``first_selected``, if the title's container includes both."""
    ancestors = set(_iter_self_and_ancestors(first_selected.element))
    for start in range(end := candidates.index(first_selected), -1, -1):
        if candidates[start].element.tag == "h1":
            return (
                candidates[start:end]
                if _find_heading_container(candidates[start].element) in ancestors
                else []
            )
    return []


def _find_candidate_blocks(page: Page, articles: dict) -> list[Block]:
    """Return the non-boilerplate blocks whose path is within the link density limit.

    Titles are exempt from the limit because they often link to their own page.
    """
    boilerplate = _find_boilerplate(page, articles)
    link_excess = Counter()
    for element, text, linked_chars in page.blocks:
        link_excess[element.path] += (
            0 if element.tag == "h1" else linked_chars - _MAX_LINK_DENSITY * len(text)
        )
    return [
        block
        for block in page.blocks
        if link_excess[block.element.path] <= 0 and block.element not in boilerplate
    ]


def _path_ratios(
    page: Page, articles: dict, blocks: list[Block]
) -> list[dict[Element, float]]:
    """Compute the path's text and punctuation ratios for each block's element, weighted by its location."""
    block_counts = Counter()
    char_counts = Counter()
    punct_counts = Counter()
    for element, text, linked_chars in blocks:
        block_counts[element.path] += 1
        char_counts[element.path] += len(text) - linked_chars
        punct_counts[element.path] += len(_PUNCTUATION.findall(text))
    main_ancestors = _find_nearest_ancestors(
        page, lambda element: element.landmark in ("main", "named")
    )
    title_containers = {
        _find_heading_container(block.element)
        for block in blocks
        if block.element.tag == "h1"
    }
    title_ancestors = _find_nearest_ancestors(page, title_containers.__contains__)
    record_counts = _count_records_with_byline(page)

    def compute_weight(element: Element) -> float:
        boost = _LANDMARK_WEIGHT ** (
            bool(articles[element]) + bool(main_ancestors[element])
        )
        boost *= _TITLE_WEIGHT if title_ancestors[element] else 1.0
        # Dividing by the square root of the block count weights a path's total and its per-block mean equally.
        return (
            boost
            / math.sqrt(block_counts[element.path])
            / max(record_counts[element.path], 1)
        )

    weights = [(block.element, compute_weight(block.element)) for block in blocks]
    return [
        {element: weight * (totals[element.path] + 1) for element, weight in weights}
        for totals in (char_counts, punct_counts)
    ]


def _count_records_with_byline(page: Page) -> Counter:
    """Count, per path, the parents where its blocks follow a byline: a non-heading first block with another path."""
    first_elements, records = {}, set()
    for element, _, _ in page.blocks:
        first_elements.setdefault(element, element)
        first_element = first_elements.setdefault(element.parent, element)
        if first_element.path != element.path and first_element.tag not in HEADINGS:
            records.add((element.path, element.parent))
    return Counter(path for path, _ in records)


def _smooth_ratios(
    page: Page, articles: dict, ratios: dict[Element, float]
) -> dict[Element, float]:
    """Assign each element the highest ratio among its enclosing regions and, decayed per level, nearby regions."""
    regions = {}
    smoothed = dict.fromkeys(page.elements, 0.0)
    div_counts = Counter(element.path for element in ratios if element.tag == "div")
    for element in page.elements:
        is_content_section = (
            element.tag == "section" and regions[element.parent].landmark is not None
        )
        is_prose = (
            is_content_section
            or element.tag in PROSE_TAGS
            or div_counts[element.path] > 1
            and element in ratios
        )
        region = articles[element] or (regions[element.parent] if is_prose else element)
        regions[element], smoothed[region] = region, max(
            smoothed[region], ratios.get(element, 0.0)
        )
    for element in page.elements[:0:-1]:
        smoothed[element.parent] = max(
            smoothed[element.parent], _DECAY_PER_LEVEL * smoothed[element]
        )
    for element in page.elements[1:]:
        smoothed[element] = max(smoothed[element], smoothed[element.parent])
    return smoothed


def _find_nearest_ancestors(
    page: Page, predicate: Callable[[Element], bool]
) -> dict[Element, Element | None]:
    """Map each element to its nearest ancestor, including itself, that satisfies ``predicate``."""
    nearest = {}
    for element in page.elements:
        nearest[element] = (
            element if predicate(element) else nearest.get(element.parent)
        )
    return nearest


def _iter_self_and_ancestors(element: Element | None) -> Iterator[Element]:
    while element:
        yield element
        element = element.parent


def _find_heading_container(heading: Element) -> Element | None:
    """Return the element that a heading introduces, or None if that is the whole page."""
    container = (
        heading.parent.parent
        if heading.parent.tag in ("header", "hgroup")
        else heading.parent
    )
    return None if container.tag in ("", "body") else container


def _find_comment_threads(page: Page, articles: dict) -> set[Element]:
    """Return comment headings, their following siblings, and nested articles that follow the outer article's text."""
    headings = (
        block
        for block in page.blocks
        if block.element.tag in HEADINGS and block.element.tag != "h1"
    )
    threads = {
        element for element, text, _ in headings if _COMMENT_HEADING.fullmatch(text)
    }
    thread_parents, articles_with_text = set(), set()
    for element in page.elements[1:]:
        if element in threads:
            thread_parents.add(element.parent)
        elif (
            element.parent in thread_parents
            or element.tag == "article"
            and articles[element.parent] in articles_with_text
        ):
            threads.add(element)
        elif (
            element.tag == "p" and articles[element] and element.parent.tag != "header"
        ):
            articles_with_text.add(articles[element])
    return threads


def _find_boilerplate(page: Page, articles: dict) -> set[Element]:
    """Return the elements inside marked boilerplate or comment threads, excluding the main content's headings.

    A boilerplate flag is ignored if the element contains all of the page's content markers and most of its text.
    Such an element is a wrapper, for example a form around the whole page.
    """
    tags = {element.tag for element in page.elements}
    marker_tag = next((tag for tag in ("main", "article", "h1") if tag in tags), None)
    marker_counts = Counter(
        element for element in page.elements if element.tag in (marker_tag, "h1")
    )
    char_counts = Counter()
    for element, text, linked_chars in page.blocks:
        char_counts[element] += len(text) - linked_chars
    for element in page.elements[:0:-1]:
        marker_counts[element.parent] += marker_counts[element]
        char_counts[element.parent] += char_counts[element]

    root = page.elements[0]
    boilerplate = _find_comment_threads(page, articles)
    landmarks = _find_nearest_ancestors(
        page, lambda element: element.landmark in ("article", "main")
    )
    for element in page.elements:
        has_content = (
            0 < marker_counts[element] == marker_counts[root]
            and 2 * char_counts[element] > char_counts[root]
        )
        is_wrapper = has_content and element.tag in ("div", "form", "article")
        if element.tag == "h1" and articles[element]:
            ancestor = articles[element]
        elif (
            element.tag in HEADINGS
            and element.parent.tag == "header"
            and landmarks[element]
        ):
            ancestor = element.parent.parent
        else:
            ancestor = element.parent
        if ancestor in boilerplate or element.is_furniture and not is_wrapper:
            boilerplate.add(element)
    return boilerplate
