"""Article extraction from raw page records. No step requires a shuffle, so all of them support streaming.

Every function takes a DataFrame with a ``page_xml`` column and passes its other columns through.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gistmill.functions import markup, page_xml, titles
from gistmill.functions.strings import null_to_empty
from gistmill.schemas import TEXT_FIELDS

ARTICLE = "article"


def parse_page_fields(records: DataFrame) -> DataFrame:
    """Replace ``page_xml`` with the decoded page fields, for articles and non-articles alike."""
    record = F.col("page_xml")
    return records.withColumns(
        {
            "id": page_xml.page_id(record),
            "namespace_id": page_xml.extract_namespace_id(record),
            "title": page_xml.extract_title(record),
            "redirect_title": page_xml.extract_redirect_title(record),
            "revised_at": page_xml.extract_revision_timestamp(record),
            "wikitext": page_xml.decode_entities(
                page_xml.extract_escaped_wikitext(record)
            ),
        }
    ).drop("page_xml")


def clean_pages(records: DataFrame) -> DataFrame:
    """Replace ``page_xml`` with the ``plain_text`` of the whole page."""
    cleaned = markup.plain_text(page_xml.extract_escaped_wikitext(F.col("page_xml")))
    return records.withColumn("plain_text", cleaned).drop("page_xml")


def split_at_first_heading(records: DataFrame) -> DataFrame:
    """Replace ``page_xml`` with the raw ``lead_text`` and ``body_text``, keeping only pages with a heading."""
    wikitext = F.col("wikitext")
    return (
        _with_column_no_pushdown(
            records, "wikitext", page_xml.extract_escaped_wikitext(F.col("page_xml"))
        )
        .filter(wikitext.contains(markup.HEADING_START))
        .withColumns(
            {
                "lead_text": markup.extract_lead(wikitext),
                "body_text": markup.extract_sections(wikitext),
            }
        )
        .drop("page_xml", "wikitext")
    )


def classify_records(records: DataFrame, *, keep_body: bool = True) -> DataFrame:
    """Add the article columns and a ``verdict``: ``article``, or the first matching rejection reason.

    The article columns are valid only where the verdict is ``article``. Cheap checks run first, so a rejected
    page's lead is rarely cleaned and its body never is. Spark prunes any columns that are not selected.
    """
    record = F.col("page_xml")
    wikitext = F.col("wikitext")
    title = F.col("title")
    rejection_reason = (
        F.when(record.isNull(), "null_record")
        .when(~wikitext.contains(markup.HEADING_START), "no_heading")
        .when(F.col("id").isNull(), "bad_id")
        .when(null_to_empty(title) == "", "empty_title")
        .when(titles.is_disambiguation(title), "disambiguation")
        .when(titles.is_meta_title(title), "meta_title")
    )
    fields = {
        "id": page_xml.page_id(record),
        "title": page_xml.extract_title(record),
        "wikitext": null_to_empty(page_xml.extract_escaped_wikitext(record)),
    }
    validated = (
        records.withColumns(fields)
        .withColumn("objection", rejection_reason)
        .withColumn(
            "summary",
            F.when(
                F.col("objection").isNull(),
                markup.plain_text(markup.extract_lead(wikitext)),
            ),
        )
    )
    verdict = F.coalesce(
        "objection", F.when(F.col("summary") == "", "empty_summary").otherwise(ARTICLE)
    )
    body = (
        markup.join_prose_lines(
            F.split(markup.plain_text(markup.extract_sections(wikitext)), "\n")
        )
        if keep_body
        else F.lit("")
    )
    return (
        _with_column_no_pushdown(validated, "verdict", verdict)
        .withColumns(
            {
                "body": F.when(is_article(), body),
                "internal_links": titles.extract_plain_links(record),
            }
        )
        .drop("wikitext", "objection")
    )


def is_article() -> Column:
    """Return a predicate matching the rows that ``classify_records`` classified as articles."""
    return F.col("verdict") == ARTICLE


def extract_articles(
    records: DataFrame,
    *,
    keep_body: bool = True,
    newline_replacement: str | None = None
) -> DataFrame:
    """Replace ``page_xml`` with ``id, title, summary, body, internal_links``, keeping only articles.

    The summary is the cleaned lead and the body is the prose of the sections. If ``keep_body`` is false, the body
    is left empty and cleaning it is skipped, but its links are still extracted.
    """
    articles = (
        classify_records(records, keep_body=keep_body)
        .filter(is_article())
        .drop("page_xml", "verdict")
    )
    return (
        articles
        if newline_replacement is None
        else replace_newlines(articles, newline_replacement)
    )


def replace_newlines(articles: DataFrame, replacement: str) -> DataFrame:
    """Replace each LF in the summary and body with the literal string ``replacement``."""
    replaced = {
        field: F.replace(null_to_empty(field), F.lit("\n"), F.lit(replacement))
        for field in TEXT_FIELDS
    }
    return articles.withColumns(replaced)


def _with_column_no_pushdown(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add a column and block predicate pushdown on it, so a downstream filter does not recompute it.

    Spark pushes a filter below a projection by inlining the projected expression. It cannot do that
    with the output of a generator.
    """
    return df.withColumn(name, F.explode(F.array(expr)))
