"""Tests for output writers, schema-validated reads and the shared scratch directory."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from gistmill import schemas
from gistmill.plans.publishing import write_lemmatized
from gistmill.sources import filesystem, outputs
from gistmill.sources.scratch import get_checkpoint_folder, store, store_result
from gistmill.sources.tables import SchemaMismatchError, read_validated_parquet
from gistmill.sources.versions import VersionedFolder
from tests.samples import get_file_stats, frame, sorted_rows


@pytest.mark.parametrize(
    "counts", [[], [("", 1), ("a\tb", 2), ("née", 2**40)]], ids=["empty", "odd"]
)
def test_vocabulary_round_trips_through_single_text_file(spark, tmp_path, counts):
    path = tmp_path / "words.tsv"
    outputs.write_vocabulary(
        frame(spark, counts, schemas.VOCABULARY).repartition(3), str(path)
    )
    assert [entry for entry in tmp_path.iterdir() if entry.suffix != ".crc"] == [path]
    assert sorted(path.read_text(encoding="utf-8").splitlines()) == [
        f"{word}\t{count}" for word, count in counts
    ]
    assert sorted_rows(outputs.read_vocabulary(spark, str(path))) == counts


def test_export_previews_ten_untruncated_pages_and_refuses_to_overwrite(
    spark, tmp_path
):
    pages_df = frame(
        spark,
        [(page_id, "Title", None, ["word"] * 500) for page_id in range(12)],
        schemas.TOKEN_PAGES,
    )
    report = write_lemmatized(pages_df, str(tmp_path / "pages"))
    assert report.article_count == 12
    assert str(report).count(" ".join(["word"] * 500)) == 10

    stats_before = get_file_stats(tmp_path)
    with pytest.raises(FileExistsError):
        write_lemmatized(pages_df, str(tmp_path / "pages"))
    assert get_file_stats(tmp_path) == stats_before


def test_schema_validation_reports_all_mismatched_columns(spark, tmp_path):
    path = str(tmp_path / "articles")
    frame(
        spark,
        [("1", "", "", "")],
        "id STRING, title STRING, summary STRING, body STRING",
    ).write.parquet(path)
    with pytest.raises(
        SchemaMismatchError,
        match="id is string instead of bigint; column internal_links is missing",
    ):
        read_validated_parquet(spark, path, schemas.ARTICLES)


def test_uncommitted_version_is_ignored_and_overwritten(spark, tmp_path):
    versions = VersionedFolder(spark, str(tmp_path))
    versions.publish(9, spark.range(1).write.parquet)
    spark.range(5).write.parquet(versions.path(10))
    Path(versions.path(10), "_SUCCESS").unlink()
    assert versions.numbers() == [9]
    versions.publish_next(spark.range(2).write.parquet)
    assert versions.numbers() == [9, 10]
    assert sorted_rows(versions.read_latest("id BIGINT")) == [(0,), (1,)]
    assert sorted_rows(spark.read.parquet(str(tmp_path))) == [(0, 9), (0, 10), (1, 10)]


@pytest.mark.parametrize(
    "content",
    ["text", "array(text)", "struct(text)", "map(id, text)", "array_repeat(id, 125)"],
)
def test_store_writes_to_checkpoint_dir_and_collects_metrics(spark, content):
    df = (
        spark.range(100)
        .withColumn("text", F.lit("x" * 1000))
        .selectExpr("id", f"{content} AS content")
    )
    stored = store(df, "numbers", highest=F.max("id"))
    assert all(
        spark.conf.get("spark.checkpoint.dir") in path
        for path in stored.frame.inputFiles()
    )
    assert (stored.rows, stored.metrics) == (100, {"highest": 99})
    assert 100_000 < stored.memory_bytes < 110_000


def test_bucketed_table_has_no_catalog_entry_and_is_deleted_on_release(spark):
    stored = store(spark.range(100), "numbers", bucket_by=["id"])
    files = stored.frame.inputFiles()
    assert (
        stored.rows == stored.frame.count() == 100 and spark.catalog.listTables() == []
    )
    stored.release()
    assert files and not any(filesystem.exists(spark, file) for file in files)


def test_store_result_releases_only_its_own_intermediate_tables(spark):
    source = store(spark.range(5), "source")
    intermediate_dfs = []

    def compute():
        intermediate_dfs.append(store(source.frame.filter("id > 1"), "step").frame)
        return intermediate_dfs[0].filter("id < 4")

    assert sorted_rows(store_result(compute, "result").frame) == [(2,), (3,)]
    assert source.frame.count() == 5 and not any(
        filesystem.exists(spark, file) for file in intermediate_dfs[0].inputFiles()
    )


def test_checkpoint_dir_is_required_on_cluster():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_folder(cluster_session)
