"""Helpers for building small test inputs and collecting results as plain Python values."""

from collections.abc import Callable, Iterable, Sequence
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from gistmill.sources.tables import TABLE_SCHEMAS

FEED_START = datetime(2024, 3, 1, tzinfo=UTC)


def make_page_xml(
    page_id: object = 1,
    title: str = "Title",
    text: str = "Lead.\n== A ==\nBody.",
    extra: str = "",
) -> str:
    """Build a raw page XML record. Values are not escaped, so tests can inject arbitrary markup."""
    return (
        f"<page>\n  <title>{title}</title>\n  <ns>0</ns>\n  <id>{page_id}</id>{extra}\n"
        f'  <revision>\n    <id>777</id>\n    <text xml:space="preserve">{text}</text>\n  </revision>\n</page>'
    )


def make_article_xml(page_id: int, lead: str, body: str = "Body.") -> str:
    """Build a raw page XML record that parses as an article."""
    return make_page_xml(page_id, f"Page {page_id}", f"{lead}\n== Section ==\n{body}")


def make_dump_xml(pages: Iterable[str]) -> str:
    """Build a complete XML dump from page records."""
    return "\n".join(
        [
            "<mediawiki>",
            "<siteinfo><sitename>Test</sitename></siteinfo>",
            *pages,
            "</mediawiki>",
        ]
    )


def make_edit_row(
    edit_id: int, page_id: int, offset_minutes: int, lead: str | None
) -> tuple:
    """Build an edit feed row that upserts a page with the given lead, or deletes it if `lead` is None."""
    edited_at = FEED_START + timedelta(minutes=offset_minutes)
    return (
        edit_id,
        page_id,
        edited_at,
        edited_at,
        lead is None,
        None if lead is None else make_article_xml(page_id, lead),
    )


def to_arrow_table(rows: Iterable[Sequence], schema: str) -> pa.Table:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row, strict=True)) for row in rows], arrow_schema
    )


def frame(spark: SparkSession, rows: Iterable[Sequence], schema: str) -> DataFrame:
    return spark.createDataFrame(to_arrow_table(rows, schema), schema)


def write_tables(data_dir: Path, **tables: Iterable[Sequence]) -> str:
    """Write all tables to `data_dir` as Parquet and return its path. Omitted tables are written empty."""
    for name, schema in TABLE_SCHEMAS.items():
        pq.write_table(
            to_arrow_table(tables.get(name, ()), schema), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def read_rows(data_dir: str, table_name: str) -> list[dict]:
    """Read a Parquet table from `data_dir` without Spark."""
    return pq.read_table(Path(data_dir) / f"{table_name}.parquet").to_pylist()


def read_tokens_by_page(data_dir: str) -> dict[int, dict[str, list[str]]]:
    """Return the non-null summary and body tokens, keyed by page ID."""
    return {
        row["id"]: {
            field: [word for word in row[field] or [] if word is not None]
            for field in ("summary", "body")
        }
        for row in read_rows(data_dir, "token_pages")
    }


def get_file_stats(directory: Path) -> dict[Path, tuple[int, int]]:
    """Return the size and modification time of every path under `directory`."""
    return {
        path: (path.stat().st_size, path.stat().st_mtime_ns)
        for path in directory.rglob("*")
    }


def sorted_rows(df: DataFrame) -> list[tuple]:
    """Collect the rows as tuples in ascending order, nulls first."""
    return sorted(
        map(tuple, df.collect()),
        key=lambda row: [(value is not None, value) for value in row],
    )


def evaluate_column_function(
    spark: SparkSession,
    column_fn: Callable[[Column], Column],
    inputs: Iterable,
    data_type: str = "STRING",
) -> list:
    """Apply a column function to each input and return the results in input order."""
    input_df = frame(spark, enumerate(inputs), f"number INT, input {data_type}")
    results = input_df.select(
        "number", column_fn(F.col("input")).alias("result")
    ).collect()
    return [row.result for row in sorted(results, key=lambda row: row.number)]


def assert_column_outputs(
    spark: SparkSession, column_fn: Callable[[Column], Column], cases: dict
) -> None:
    """Assert that a column function maps each input string in `cases` to its expected value."""
    results = zip(cases, evaluate_column_function(spark, column_fn, cases), strict=True)
    assert not [
        (text, result, cases[text]) for text, result in results if result != cases[text]
    ]
