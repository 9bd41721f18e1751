"""Batch and streaming readers for Parquet tables with explicit schemas."""

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from gistmill import schemas
from gistmill.sources import filesystem

TABLE_SCHEMAS = {
    "articles": schemas.ARTICLES,
    "documents": schemas.DOCUMENTS,
    "dump_blocks": schemas.DUMP_BLOCKS,
    "dump_pages": schemas.DUMP_PAGES,
    "lemma_forms": schemas.LEMMA_FORMS,
    "page_edits": schemas.PAGE_EDITS,
    "stop_words": schemas.STOP_WORDS,
    "tagged_sentences": schemas.TAGGED_SENTENCES,
    "token_pages": schemas.TOKEN_PAGES,
}

# Below this size per core, a table may have fewer row groups than the cluster has cores.
_REPARTITION_THRESHOLD_BYTES_PER_CORE = 32 << 20


class SchemaMismatchError(ValueError):
    """Raised when a stored dataset is missing a column or has a column of the wrong type."""


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a table in ``data_dir``, which may be a single file or a folder."""
    return filesystem.join(data_dir, f"{name}.parquet")


def read_table(
    spark: SparkSession, data_dir: str, name: str, *, spread: bool = False
) -> DataFrame:
    """Read a table from ``data_dir``.

    Set ``spread`` for expensive per-row processing: a table too small to provide one input split per core
    is then repartitioned by its first column. Large tables are never repartitioned.
    """
    path = table_path(data_dir, name)
    df = spark.read.schema(TABLE_SCHEMAS[name]).parquet(path)
    return repartition_if_small(df, path) if spread else df


def stream_table(
    spark: SparkSession, data_dir: str, name: str, *, spread: bool = False
) -> DataFrame:
    """Read a table from ``data_dir`` as a file stream."""
    # The streaming file source rejects a path to a single file, but accepts a glob that matches one.
    stream = read_parquet_stream(
        spark, filesystem.join(data_dir, f"{{{name}}}.parquet"), TABLE_SCHEMAS[name]
    )
    return (
        repartition_if_small(stream, table_path(data_dir, name)) if spread else stream
    )


def read_parquet_stream(
    spark: SparkSession, path: str, schema: str, files_per_batch: int = 10_000
) -> DataFrame:
    """Stream Parquet files from a folder or glob, processing any backlog in bounded micro-batches."""
    return (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(path)
    )


def read_validated_parquet(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read a Parquet dataset and validate it against ``schema``, reporting every missing or mismatched column."""
    df = spark.read.parquet(path)
    actual_types = dict(df.dtypes)
    expected_types = {
        field.name: field.dataType.simpleString()
        for field in StructType.fromDDL(schema)
    }
    errors = [
        (
            f"column {name} is {actual_types[name]} instead of {expected_type}"
            if name in actual_types
            else f"column {name} is missing"
        )
        for name, expected_type in expected_types.items()
        if actual_types.get(name) != expected_type
    ]
    if errors:
        raise SchemaMismatchError(f"{path}: {'; '.join(errors)}")
    return df.select(*expected_types)


def create_small_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame via Arrow, which embeds the rows in the query plan and needs no Python worker."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [dict(zip(arrow_schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, arrow_schema), schema)


def repartition_if_small(
    df: DataFrame,
    path: str,
    bytes_per_core: int = _REPARTITION_THRESHOLD_BYTES_PER_CORE,
) -> DataFrame:
    """Repartition ``df`` across all cores by its first column if ``path`` holds under ``bytes_per_core`` per core."""
    spark = df.sparkSession
    num_cores = spark.sparkContext.defaultParallelism
    if filesystem.total_bytes(spark, path) >= num_cores * bytes_per_core:
        return df
    return df.repartition(num_cores, df.columns[0])
