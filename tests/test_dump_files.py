"""Tests for reading dump files in splits and restoring them from blocks. Dumps are synthetic; some are truncated."""

import bz2
import random
import re
from itertools import pairwise
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from gistmill import schemas
from gistmill.queries.dumps_sql import DUMP_SCAN
from gistmill.sources.dump_files import read_dump, restore_dump_files
from gistmill.sources.tables import read_table
from tests.comparison import assert_matches_sql
from tests.samples import make_dump_xml, frame, make_page_xml


def read_page_records(spark, path: Path) -> list[str]:
    return sorted(row.page_xml for row in read_dump(spark, str(path)).collect())


def random_pages(count: int) -> list[str]:
    rng = random.Random(count)
    return [
        make_page_xml(page_id, "Título 𝒜", rng.randbytes(rng.randrange(200)).hex())
        for page_id in range(count)
    ]


@pytest.mark.parametrize("name", ["dump.xml", "dump.xml.bz2"])
def test_reads_each_page_exactly_once_across_splits(spark, tmp_path, configure, name):
    pages = [*random_pages(4000), make_page_xml(text="longer than a piece " * 10_000)]
    content = make_dump_xml(pages).encode()
    (tmp_path / name).write_bytes(
        bz2.compress(content, compresslevel=1) if name.endswith(".bz2") else content
    )
    configure("spark.sql.files.maxPartitionBytes", 50_000)
    assert (
        read_dump(spark, str(tmp_path))
        .select(F.spark_partition_id())
        .distinct()
        .count()
        > 5
    )
    assert read_page_records(spark, tmp_path) == sorted(pages)


def test_handles_split_boundary_at_any_byte(spark, tmp_path, configure):
    pages = ["<page>é</page>", "<page></page>", "<page><<page</page>"]
    (tmp_path / "dump.xml").write_text(
        f"x</page>{pages[0]}<page>{pages[1]}<{pages[2]}<page>", encoding="utf-8"
    )
    configure("spark.sql.files.maxPartitionBytes", 1)
    assert read_page_records(spark, tmp_path) == sorted(pages)


def test_handles_compressed_block_boundary_anywhere_in_a_tag(
    spark, tmp_path, configure
):
    pages = random_pages(70)
    content = "".join(pages).encode()
    tag_offsets = [tag.start() for tag in re.finditer(b"<page>", content)]
    boundaries = [
        0,
        *(start + i % 10 - 2 for i, start in enumerate(tag_offsets[1::2])),
        len(content),
    ]
    (tmp_path / "dump.xml.bz2").write_bytes(
        b"".join(
            bz2.compress(content[start:end]) for start, end in pairwise(boundaries)
        )
    )
    configure("spark.sql.files.maxPartitionBytes", 300)
    assert read_page_records(spark, tmp_path) == sorted(pages)


def test_truncated_files_in_one_partition_yield_only_complete_pages(
    spark, tmp_path, configure
):
    pages = random_pages(12)
    for i, complete_page in enumerate(pages):
        (tmp_path / f"{i}.xml").write_text(
            make_page_xml()[i + 1 :] + complete_page + make_page_xml()[: -i - 1],
            encoding="utf-8",
        )
    (tmp_path / "bare.xml").write_text(make_page_xml())
    (tmp_path / "empty.xml").touch()
    configure("spark.sql.files.minPartitionNum", 1)
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 2)
    assert read_page_records(spark, tmp_path) == sorted([*pages, make_page_xml()])


def test_reads_only_files_matching_glob(spark, tmp_path):
    for page_id, name in enumerate(["a1.xml", "a2.xml", "b.xml"]):
        (tmp_path / name).write_text(make_dump_xml([make_page_xml(page_id)]))
    assert read_page_records(spark, tmp_path / "a*.xml") == [
        make_page_xml(0),
        make_page_xml(1),
    ]


def test_restore_infers_compression_from_file_extension(spark, tmp_path):
    text = make_dump_xml(random_pages(3))
    blocks = [
        (name, offset, text[offset : offset + 7])
        for name in ("a.xml", "b.xml.bz2")
        for offset in range(0, len(text), 7)
    ]
    restore_dump_files(frame(spark, blocks, schemas.DUMP_BLOCKS), str(tmp_path))
    (plain,), (compressed,) = tmp_path.glob("*/*a.xml/part-*"), tmp_path.glob(
        "*/*b.xml.bz2/part-*"
    )
    assert (
        plain.read_bytes()
        == bz2.decompress(compressed.read_bytes())
        == f"{text}\n".encode()
    )


@pytest.mark.parametrize("size", [1, 5, 100, 5_000])
def test_restores_large_file_in_multiple_parts_for_any_block_size(
    spark, tmp_path, size
):
    pages = random_pages(300)
    text = make_dump_xml(pages)
    blocks = [
        ("a.xml", block_number, text[offset : offset + size])
        for block_number, offset in enumerate(range(0, len(text), size))
    ]
    restore_dump_files(
        frame(spark, blocks, schemas.DUMP_BLOCKS), str(tmp_path), part_bytes=1600
    )
    assert max(part.stat().st_size for part in tmp_path.rglob("part-*")) < len(text) / 3
    assert read_page_records(spark, tmp_path) == sorted(pages)


def test_part_size_does_not_affect_restored_pages(spark, odd_dir, tmp_path):
    restore_dump_files(
        read_table(spark, odd_dir, "dump_blocks"), str(tmp_path), part_bytes=1
    )
    assert_matches_sql(read_dump(spark, str(tmp_path)), DUMP_SCAN, odd_dir)
