"""Audit reports on raw page records: dump contents and extraction results."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gistmill.functions import markup, page_xml
from gistmill.functions.lengths import char_count
from gistmill.functions.strings import count_occurrences, sha256_digest, split_lines
from gistmill.operators.counting import count_elements
from gistmill.operators.extraction import (
    is_article,
    classify_records,
    split_at_first_heading,
)
from gistmill.schemas import TEXT_FIELDS

LINE_KINDS = ("kept", "empty", "file", "unpunctuated", "letterless")

# Markup fragments that should not appear in fully cleaned text.
RESIDUE_MARKERS = ("{{", "}}", "{|", "|}", "[[", "]]", "<ref", "<!--", "&nbsp;")


def body_line_counts(records: DataFrame) -> DataFrame:
    """Return the filtered body and the line count per line kind for each record with a heading."""
    kinds = F.col("kinds")
    return (
        split_at_first_heading(records)
        .select("record_id", markup.plain_text(F.col("body_text")).alias("cleaned"))
        .select("record_id", split_lines(F.col("cleaned")).alias("lines"))
        .withColumn("kinds", F.transform("lines", markup.line_kind))
        .select(
            "record_id",
            markup.join_prose_lines(F.col("lines")).alias("body"),
            *(
                (F.size(kinds) - F.size(F.array_remove(kinds, kind))).alias(
                    f"{kind}_lines"
                )
                for kind in LINE_KINDS
            ),
        )
    )


def summarize_dump_files(records: DataFrame) -> DataFrame:
    """Count records, articles and characters per ``dump_file``, plus a grand total row with a null file name."""
    metrics = {
        "record_count": F.lit(1),
        "raw_chars": char_count("page_xml"),
        "article_count": is_article().cast("int"),
        "summary_chars": char_count(F.when(is_article(), F.col("summary"))),
        "body_chars": char_count("body"),
    }
    record_metrics = classify_records(records).select(
        "dump_file",
        F.when(is_article(), F.col("id")).alias("id"),
        *(expr.alias(name) for name, expr in metrics.items()),
    )
    with_total_rows = record_metrics.withColumn(
        "dump_file", F.explode(F.array("dump_file", F.lit(None)))
    )
    # Add a row of zeros so an empty dump still gets a grand total, which a rollup would omit.
    zero_row = records.sparkSession.range(1, numPartitions=1).select(
        *(F.lit(0).alias(name) for name in metrics)
    )
    return (
        with_total_rows.unionByName(zero_row, allowMissingColumns=True)
        .groupBy("dump_file")
        .agg(
            F.count_distinct("id").alias("distinct_ids"),
            *(F.sum(name).alias(name) for name in metrics),
        )
        .select(
            "dump_file",
            "record_count",
            "raw_chars",
            "article_count",
            "distinct_ids",
            "summary_chars",
            "body_chars",
        )
    )


def count_residual_markup(articles: DataFrame) -> DataFrame:
    """Count affected articles and occurrences per field and marker, with the lowest article id as an example."""
    marker_counts = [
        F.struct(
            F.lit(field).alias("field"),
            F.lit(marker).alias("marker"),
            F.when(
                F.col(field).contains(marker), count_occurrences(F.col(field), marker)
            )
            .otherwise(0)
            .alias("found"),
        )
        for field in TEXT_FIELDS
        for marker in RESIDUE_MARKERS
    ]
    # Add a blank article so every marker gets an output row, even for empty input.
    blank = articles.sparkSession.range(1, numPartitions=1).withColumns(
        {field: F.lit("") for field in TEXT_FIELDS}
    )
    has_marker = F.col("found") > 0
    return (
        articles.select("id", *TEXT_FIELDS)
        .unionByName(blank)
        .select("id", F.inline(F.array(*marker_counts)))
        .groupBy("field", "marker")
        .agg(
            F.count_if(has_marker).alias("article_count"),
            F.sum("found").alias("occurrences"),
            F.min(F.when(has_marker, F.col("id"))).alias("smallest_id"),
        )
    )


def heading_counts(records: DataFrame) -> DataFrame:
    """Count each section heading's occurrences, the records that contain it, and the records where it comes first."""
    pages = records.select(
        markup.headings(page_xml.extract_escaped_wikitext(F.col("page_xml"))).alias(
            "headings"
        )
    )
    arrays_by_metric = {
        "occurrences": F.col("headings"),
        "record_count": F.array_distinct("headings"),
        "first_count": F.slice("headings", 1, 1),
    }
    return count_elements(pages, arrays_by_metric, element="heading")


def get_latest_records(records: DataFrame) -> DataFrame:
    """Return the latest record for each page id, with the page's record count and distinct version count.

    Versions are compared by SHA-256 digest to avoid shuffling page text. Pre-aggregating by version mitigates
    skew by distributing a page with many records across tasks.
    """
    record = F.col("page_xml")
    versions = (
        records.select(
            page_xml.page_id(record).alias("id"),
            sha256_digest(record).alias("digest"),
            page_xml.extract_revision_timestamp(record).alias("revised_at"),
            "record_id",
        )
        .filter(F.col("id").isNotNull())
        .groupBy("id", "digest", "revised_at")
        .agg(F.max("record_id").alias("record_id"), F.count("*").alias("copies"))
    )
    return (
        versions.groupBy("id")
        .agg(
            F.max(F.struct("revised_at", "record_id")).alias("newest"),
            F.sum("copies").alias("record_count"),
            F.count("*").alias("version_count"),
        )
        .select(
            "id",
            "newest.record_id",
            "newest.revised_at",
            "record_count",
            "version_count",
        )
    )
