"""Validation of a stored article dataset against the extraction rules."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gistmill.functions import markup, titles
from gistmill.functions.strings import null_to_empty, split_lines
from gistmill.operators.joins import lookup_join


def find_rule_violations(articles: DataFrame) -> DataFrame:
    """Return one ``(id, rule_name)`` row for each rule that an article violates."""
    failures = F.array(
        *(F.when(is_violated, name) for name, is_violated in _row_rules().items())
    )
    row_violations = articles.select(
        "id", F.explode(failures).alias("rule_name")
    ).filter(F.col("rule_name").isNotNull())
    return row_violations.unionByName(_find_duplicate_titles(articles))


def _row_rules() -> dict[str, Column]:
    title = F.col("title")
    body = F.col("body")
    links = F.col("internal_links")
    return {
        "empty_title": null_to_empty(title) == "",
        "meta_title": titles.is_disambiguation(title) | titles.is_meta_title(title),
        "empty_summary": null_to_empty("summary") == "",
        "null_body": body.isNull(),
        "bad_body_line": ~F.forall(split_lines(body), markup.is_prose),
        "bad_links": (
            links.isNull()
            | (F.size(F.array_distinct(links)) < F.size(links))
            | ~F.forall(links, titles.is_plain_link)
        ),
    }


def _find_duplicate_titles(articles: DataFrame) -> DataFrame:
    """Find articles with duplicate titles. Runs separately from the row rules so only ids and titles are shuffled."""
    with_title = articles.select("id", "title").filter(F.col("title") != "")
    duplicates = (
        with_title.groupBy("title").count().filter(F.col("count") > 1).select("title")
    )
    return lookup_join(with_title, duplicates, "title", "left_semi").select(
        "id", F.lit("repeated_title").alias("rule_name")
    )
