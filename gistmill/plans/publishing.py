"""Dataset writers. Statistics are collected during the write to avoid a second pass."""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from gistmill import schemas
from gistmill.functions.lengths import text_length_metrics, token_count_metrics
from gistmill.operators.extraction import is_article, classify_records
from gistmill.operators.preprocessing import join_tokens
from gistmill.operators.statistics import stats_aggregates
from gistmill.plans.reports import OutputReport
from gistmill.sources import outputs

PREVIEW_PAGES = 10


def write_articles(articles: DataFrame, path: str) -> OutputReport:
    """Write the article dataset to a new Parquet directory."""
    stats = _write_with_stats(
        articles,
        text_length_metrics(),
        lambda df: df.select(*schemas.ARTICLE_COLUMNS),
        path,
    )
    return OutputReport(path, lengths=stats)


def write_lemmatized(token_pages: DataFrame, path: str) -> OutputReport:
    """Write tokenized pages as space-separated text to a new Parquet directory."""
    columns = ("id", "title", *schemas.TEXT_FIELDS)
    stats = _write_with_stats(
        token_pages,
        token_count_metrics(),
        lambda df: join_tokens(df).select(*columns),
        path,
    )
    preview = read_lemmatized(token_pages.sparkSession, path).take(PREVIEW_PAGES)
    return OutputReport(path, lengths=stats, preview=preview)


def report_on_articles(spark: SparkSession, path: str) -> OutputReport:
    """Recompute the ``write_articles`` report from its existing output."""
    return OutputReport(
        path,
        reused=True,
        lengths=_compute_stats(read_articles(spark, path), text_length_metrics()),
    )


def report_on_lemmatized(spark: SparkSession, path: str) -> OutputReport:
    """Recompute the ``write_lemmatized`` report from its existing output."""
    pages = read_lemmatized(spark, path)
    token_pages = pages.withColumns(
        {
            field: F.array_remove(F.split(field, " "), "")
            for field in schemas.TEXT_FIELDS
        }
    )
    stats = _compute_stats(token_pages, token_count_metrics())
    return OutputReport(
        path, reused=True, lengths=stats, preview=pages.take(PREVIEW_PAGES)
    )


def read_articles(spark: SparkSession, path: str) -> DataFrame:
    """Read a dataset written by ``write_articles``."""
    return spark.read.schema(schemas.ARTICLES).parquet(path)


def read_lemmatized(spark: SparkSession, path: str) -> DataFrame:
    """Read a dataset written by ``write_lemmatized``."""
    return spark.read.schema(schemas.LEMMATIZED_PAGES).parquet(path)


def triage_records(records: DataFrame, path: str) -> DataFrame:
    """Classify each record once, write the results to a new directory, and return ``(record_id, verdict)``.

    The ``shelf=quarantine`` partition contains the rejected records with their file name, raw XML and verdict.
    ``shelf=accepted`` lists the articles, without their XML.
    """
    classified = classify_records(records, keep_body=False).select(
        "record_id",
        "dump_file",
        F.when(~is_article(), F.col("page_xml")).alias("page_xml"),
        "verdict",
        F.when(is_article(), "accepted").otherwise("quarantine").alias("shelf"),
    )
    outputs.write_parquet(classified, path, partition_by=["shelf"])
    return (
        records.sparkSession.read.schema(classified.schema)
        .parquet(path)
        .select("record_id", "verdict")
    )


def _compute_stats(
    df: DataFrame, metrics: Mapping[str, Column]
) -> dict[str, dict[str, float | None]]:
    return (
        df.withColumns(dict(metrics))
        .agg(*stats_aggregates(metrics))
        .first()
        .asDict(recursive=True)
    )


def _write_with_stats(
    df: DataFrame,
    metrics: Mapping[str, Column],
    to_output_schema: Callable[[DataFrame], DataFrame],
    path: str,
) -> dict[str, dict[str, float | None]]:
    observation = Observation()
    observed = df.withColumns(dict(metrics)).observe(
        observation, *stats_aggregates(metrics)
    )
    outputs.write_parquet(to_output_schema(observed), path)
    return {name: observation.get[name].asDict() for name in metrics}
