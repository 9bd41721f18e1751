"""Small test corpora. All texts, including the low-quality ones, are synthetic."""

import random
import re
from collections import Counter
from collections.abc import Iterable
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from gistmill.llm.tables import CORPUS_SCHEMAS
from gistmill.sources.tables import create_small_table

# Column names that operators use internally, plus one that requires quoting.
CONFLICTING_COLUMNS = "carried id version marks bucket copies spilled rank group row draw weight views fingerprint a.b".split()

_SYLLABLES = "ka to mi ra ne lo su vi de an or el ün é".split()


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_prose(seed: int, num_words: int) -> str:
    rng = random.Random(seed)
    words = [
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(num_words)
    ]
    separators = rng.choices([" ", ", ", ". ", ".\n"], [30, 2, 2, 1], k=num_words)
    return (
        "".join(word + separator for word, separator in zip(words, separators))
        .strip()
        .capitalize()
    )


def generate_low_quality_text(seed: int, num_words: int) -> str:
    words = words_of(generate_prose(seed, num_words))
    variants = [
        "!! ".join(words).upper(),
        " | ".join(words),
        "$$$ ".join(words),
        " ".join(sorted(words[:3] * num_words)),
    ]
    return variants[seed % len(variants)]


def edge_case_texts() -> list[tuple[int | None, str | None]]:
    """Return rows with nulls, blanks, exact and near duplicates, shared passages, duplicate IDs and very long text."""
    story = generate_prose(1, 400)
    passage = generate_prose(2, 70)
    texts = [
        None,
        "",
        " \t\n",
        " ",
        "one",
        "One two three",
        story,
        story.replace(" ", " \t"),
        f" {story}",
        story,
    ]
    texts += [
        story.replace("ka ", "KA ", 1),
        f"{generate_prose(3, 33)} {passage}",
        f"{passage}\n\n{generate_prose(4, 90)}",
    ]
    texts += ["la " * 300, "la " * 120, "naïve café 𝒳 日本語 \x00 <|endoftext|> " * 40]
    texts += [generate_prose(5, 30_000), "x" * 30_000]
    duplicate_id_rows = [
        (7, texts[7]),
        (7, generate_prose(6, 60) + " " + passage),
        (None, story),
        (None, None),
        (None, generate_prose(7, 80)),
    ]
    return [
        *enumerate(texts),
        *duplicate_id_rows,
        (-(2**63), generate_prose(8, 55)),
        (2**63 - 1, generate_prose(8, 55)),
    ]


def create_documents_df(
    spark: SparkSession, rows: Iterable[tuple], num_partitions: int = 3
) -> DataFrame:
    return create_small_table(
        spark, map(_document_row, rows), CORPUS_SCHEMAS["documents"]
    ).repartition(num_partitions)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    extra_columns = [F.lit(name).alias(name) for name in CONFLICTING_COLUMNS]
    return df.select(
        "*", *extra_columns, F.create_map(F.lit("k"), F.lit(1)).alias("tags")
    )


def collect_row_counts(df: DataFrame) -> Counter:
    return Counter(map(repr, df.collect()))


def read_rows(data_dir: str, table_name: str, *columns: str) -> list[tuple]:
    table = pq.read_table(Path(data_dir) / f"{table_name}.parquet")
    return list(zip(*(table[column].to_pylist() for column in columns)))


def write_corpus(
    data_dir: Path,
    texts: Iterable[tuple] = (),
    labels: Iterable[tuple] = (),
    pages: Iterable = (),
) -> str:
    for table_name, rows in {
        "documents": map(_document_row, texts),
        "labels": labels,
        "pages": pages,
    }.items():
        schema = to_arrow_schema(StructType.fromDDL(CORPUS_SCHEMAS[table_name]))
        records = [dict(zip(schema.names, row)) for row in rows]
        pq.write_table(
            pa.Table.from_pylist(records, schema), data_dir / f"{table_name}.parquet"
        )
    return str(data_dir)


def _document_row(row: tuple) -> tuple:
    doc_id, text, source = (*row, None)[:3]
    return doc_id, text, text and "en", source, text and len(text) or None
