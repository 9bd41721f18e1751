"""Length statistics for articles and tokenized pages."""

from collections.abc import Iterable, Mapping, Sequence
from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gistmill.functions.lengths import char_count
from gistmill.schemas import TEXT_FIELDS
from gistmill.sources.tables import create_small_table

STATISTICS = {
    "count": F.count,
    "mean": F.avg,
    "stddev": F.stddev_samp,
    "min": F.min,
    "max": F.max,
}

PERCENTILES = (5, 25, 50, 75, 95, 99)


def stats_aggregates(names: Iterable[str]) -> list[Column]:
    """Build one struct of all ``STATISTICS`` aggregates per column, aliased to that column's name."""
    return [
        F.struct(
            *(
                aggregate(name).alias(statistic)
                for statistic, aggregate in STATISTICS.items()
            )
        ).alias(name)
        for name in names
    ]


def describe(df: DataFrame, metrics: Mapping[str, Column]) -> DataFrame:
    """Return one row per ``statistic`` and one unrounded double column per metric."""
    rows = [
        F.struct(
            F.lit(statistic).alias("statistic"),
            *(F.col(name)[statistic].cast("double").alias(name) for name in metrics),
        )
        for statistic in STATISTICS
    ]
    return _aggregate_stats(df, metrics).select(F.inline(F.array(*rows)))


def describe_by_measure(df: DataFrame, metrics: Mapping[str, Column]) -> DataFrame:
    """Return one row per metric and one column per statistic, or no rows for empty input. Supports streaming."""
    stats = _aggregate_stats(df, metrics).unpivot(
        [], list(metrics), "measure_name", "spread"
    )
    return stats.filter(F.col("spread.count") > 0).select(
        "measure_name",
        F.col("spread.count").alias("article_count"),
        *(
            F.col("spread")[name].alias(f"{name}_value")
            for name in ("mean", "stddev", "min", "max")
        ),
    )


def length_quantiles(
    articles: DataFrame, percentiles: Sequence[int] = PERCENTILES
) -> DataFrame:
    """Compute quantiles of summary and body lengths from a histogram with one row per distinct length."""
    lengths = articles.select(
        *(char_count(field).alias(field) for field in TEXT_FIELDS)
    )
    histogram = (
        lengths.unpivot([], list(TEXT_FIELDS), "field", "length")
        .groupBy("field", "length")
        .count()
    )
    window = Window.partitionBy("field")
    totals = {
        "up_to_here": F.sum("count").over(window.orderBy("length")),
        "in_all": F.sum("count").over(window),
    }
    quantiles = (
        histogram.withColumns(totals)
        .withColumn("percent_point", F.explode(F.lit(list(percentiles))))
        .filter(100 * F.col("up_to_here") >= F.col("percent_point") * F.col("in_all"))
        .groupBy("field", "percent_point")
        .agg(
            F.max("in_all").alias("article_count"),
            F.min("length").alias("length_chars"),
        )
    )
    requested = create_small_table(
        articles.sparkSession,
        product(TEXT_FIELDS, percentiles),
        "field STRING, percent_point INT",
    )
    return requested.join(quantiles, requested.columns, "left").fillna(
        {"article_count": 0}
    )


def compression_by_band(articles: DataFrame) -> DataFrame:
    """Compute summary length statistics per body length band, with a band starting at each power of two.

    The exact median is computed from a histogram of summary lengths. Each band's histogram has one row per
    distinct length, regardless of how many articles the band contains.
    """
    summary_length = F.col("summary_length")
    body_length = F.col("body_length")
    highest_bit = F.call_function(
        "shiftleft", F.lit(1).cast("bigint"), F.length(F.bin(body_length)) - 1
    )
    histogram = (
        articles.select(
            *(char_count(field).alias(f"{field}_length") for field in TEXT_FIELDS)
        )
        .groupBy(
            F.when(body_length > 0, highest_bit).otherwise(0).alias("band_start"),
            summary_length,
        )
        .agg(
            F.count("*").alias("articles"),
            F.sum(body_length).alias("body_chars"),
            F.count_if(summary_length > body_length).alias("longer"),
        )
    )

    band_window = Window.partitionBy("band_start")
    cumulative_count = F.sum("articles").over(band_window.orderBy(summary_length))
    band_total = F.sum("articles").over(band_window)
    is_median_bin = (2 * cumulative_count >= band_total) & (
        2 * (cumulative_count - F.col("articles")) <= band_total
    )
    summary_chars = F.sum(summary_length * F.col("articles"))
    return (
        histogram.withColumn("middle_length", F.when(is_median_bin, summary_length))
        .groupBy("band_start")
        .agg(
            F.sum("articles").alias("article_count"),
            (summary_chars / F.sum("articles")).alias("mean_summary_length"),
            F.avg("middle_length").alias("median_summary_length"),
            F.try_divide(summary_chars, F.sum("body_chars")).alias("compression"),
            F.sum("longer").alias("longer_summaries"),
        )
    )


def _aggregate_stats(df: DataFrame, metrics: Mapping[str, Column]) -> DataFrame:
    metric_values = df.select(*(metric.alias(name) for name, metric in metrics.items()))
    return metric_values.agg(*stats_aggregates(metrics))
