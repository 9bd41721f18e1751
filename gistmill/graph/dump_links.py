"""Extract links and redirects directly from raw ``(record_id, page_xml)`` records."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gistmill.functions import page_xml, titles
from gistmill.functions.strings import null_to_empty
from gistmill.functions.token_lists import paired_token_counts
from gistmill.graph.pointers import follow_pointers
from gistmill.operators.extraction import is_article, classify_records
from gistmill.operators.joins import lookup_join
from gistmill.sources.scratch import Stored, store


def plain_links(records: DataFrame) -> DataFrame:
    """Return a ``(record_id, link)`` row for each distinct plain link anywhere in a record."""
    return records.select(
        "record_id",
        F.explode(titles.extract_plain_links(F.col("page_xml"))).alias("link"),
    )


def count_link_mentions(records: DataFrame) -> DataFrame:
    """Count total and piped links in each record's wikitext, per target page."""
    links = F.col("links")
    piped_links = F.filter(links, lambda link: link.contains("|"))
    counts = paired_token_counts(
        mentions=_extract_link_targets(links),
        piped_mentions=_extract_link_targets(piped_links),
    )
    return (
        records.select(
            "record_id", _extract_link_texts(F.col("page_xml")).alias("links")
        )
        .select("record_id", F.explode(counts).alias("target", "counts"))
        .select("record_id", "target", "counts.*")
    )


def resolve_redirects(records: DataFrame) -> DataFrame:
    """Return each redirect's outcome: ``resolved`` (with the final record and hop count), ``missing``, or ``loop``."""
    pages = store(records.select("record_id", *_title_columns()), "page-names").frame
    is_resolved = F.col("arrived") & F.col("target").isNotNull()
    return _resolve_redirect_chains(pages, _build_title_index(pages)).select(
        F.col("node").alias("record_id"),
        F.when(is_resolved, "resolved")
        .when(F.col("arrived"), "missing")
        .otherwise("loop")
        .alias("outcome"),
        F.when(is_resolved, F.col("target")).alias("final_record_id"),
        F.when(is_resolved, F.col("hops")).cast("int").alias("hops"),
    )


def build_article_edges(records: DataFrame) -> DataFrame:
    """Build ``(source_id, target_id, direct)`` edges between articles. ``direct`` is false if linked only via redirects.

    The records are read once. Redirects are resolved per title before joining with the much larger set of links.
    """
    page_links = classify_records(records).select(
        "record_id",
        *_title_columns(),
        F.when(is_article(), F.col("id")).alias("article_id"),
        F.when(
            is_article(),
            F.array_distinct(
                _extract_link_targets(_extract_link_texts(F.col("page_xml")))
            ),
        ).alias("targets"),
    )
    pages = store(page_links, "page-links").frame
    articles = pages.filter(F.col("article_id").isNotNull())

    title_index = _build_title_index(pages)
    redirect_targets = _resolve_redirect_chains(pages, title_index).select(
        F.col("node").alias("bearer"),
        F.when(F.col("arrived"), F.col("target")).alias("end"),
        "hops",
    )
    is_direct = F.col("hops").isNull()
    resolved_titles = title_index.frame.join(redirect_targets, "bearer", "left").select(
        "name",
        F.when(is_direct, F.col("bearer")).otherwise(F.col("end")).alias("record_id"),
        is_direct.alias("direct"),
    )
    article_ids = articles.select("record_id", F.col("article_id").alias("target_id"))
    target_lookup = lookup_join(resolved_titles, article_ids, "record_id").drop(
        "record_id"
    )

    links = articles.select(
        F.col("article_id").alias("source_id"), F.explode("targets").alias("name")
    )
    return (
        lookup_join(links, target_lookup, "name")
        .filter(F.col("source_id") != F.col("target_id"))
        .groupBy("source_id", "target_id")
        .agg(F.bool_or("direct").alias("direct"))
    )


def _extract_link_texts(record: Column) -> Column:
    return titles.extract_link_texts(
        page_xml.decode_entities(
            null_to_empty(page_xml.extract_escaped_wikitext(record))
        )
    )


def _extract_link_targets(link_texts: Column) -> Column:
    return F.array_compact(F.transform(link_texts, titles.link_target))


def _title_columns() -> list[Column]:
    record = F.col("page_xml")
    redirect_title = page_xml.extract_redirect_title(record)
    return [
        titles.title_form(page_xml.extract_title(record)).alias("name"),
        redirect_title.isNotNull().alias("is_redirect"),
        titles.title_form(redirect_title).alias("redirect_name"),
    ]


def _build_title_index(pages: DataFrame) -> Stored:
    """Build a ``(name, bearer)`` lookup from title to record id, keeping the largest id for duplicate titles."""
    return store(
        pages.groupBy("name").agg(F.max("record_id").alias("bearer")), "name-bearers"
    )


def _resolve_redirect_chains(pages: DataFrame, title_index: Stored) -> DataFrame:
    redirects = pages.filter("is_redirect").select(
        "record_id", F.col("redirect_name").alias("name")
    )
    first_hops = lookup_join(redirects, title_index, "name", "left").select(
        "record_id", "bearer"
    )
    return follow_pointers(first_hops.toDF("node", "target")).frame
