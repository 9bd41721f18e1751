"""Schemas and a reader for the tables in a corpus directory."""

from pyspark.sql import DataFrame, SparkSession

from gistmill.sources.tables import repartition_if_small, table_path

CORPUS_SCHEMAS = {
    "documents": "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT",
    "labels": "doc_id BIGINT, quality INT",
    "pages": "page_id BIGINT, url STRING, html STRING",
}

# Spark's minimum input split size. A table with less data per core leaves cores idle.
_MIN_SPLIT_BYTES = 4 << 20


def read_corpus_table(
    spark: SparkSession, data_dir: str, name: str, *, spread: bool = False
) -> DataFrame:
    """Read a corpus table. If ``spread`` is set, repartition a small table (a few megabytes) across all cores."""
    path = table_path(data_dir, name)
    df = spark.read.schema(CORPUS_SCHEMAS[name]).parquet(path)
    return repartition_if_small(df, path, _MIN_SPLIT_BYTES) if spread else df
