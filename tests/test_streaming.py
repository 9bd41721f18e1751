"""Tests for streaming jobs across multiple micro-batches, including restarts and crash recovery."""

import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame

from gistmill import schemas
from gistmill.queries import streams_sql
from gistmill.queries.inputs import read_lexicon
from gistmill.sources.tables import (
    TABLE_SCHEMAS,
    read_parquet_stream,
    stream_table,
    table_path,
)
from gistmill.streaming import jobs
from gistmill.streaming.keyed_table import KeyedTable
from tests.comparison import assert_matches_sql
from tests.samples import to_arrow_table, make_edit_row, frame, sorted_rows

INPUTS_AND_RESULTS = {
    jobs.ArticleExtraction: ("dump_pages", streams_sql.ARTICLES_BY_RECORD),
    jobs.ArticleLemmatization: ("articles", streams_sql.LEMMATIZED_ARTICLES),
    jobs.RunningVocabulary: ("token_pages", streams_sql.WORD_AND_PAGE_COUNTS),
    jobs.LengthReport: ("articles", streams_sql.LENGTH_REPORT),
    jobs.CurrentArticlesJob: ("page_edits", streams_sql.CURRENT_ARTICLES),
    jobs.DailyEditReport: ("page_edits", streams_sql.DAILY_EDIT_REPORT),
}


def ingest_batch(
    job: jobs.StreamJob, input_dir: Path, batch: pa.Table, schema: str
) -> DataFrame:
    """Write a new input file and run the job from its checkpoint until all available data is processed."""
    input_dir.mkdir(exist_ok=True)
    pq.write_table(batch, input_dir / f"{len(list(input_dir.iterdir()))}.parquet")
    return job.catch_up(read_parquet_stream(job.spark, str(input_dir), schema))


def delete_checkpoint_commit(job: jobs.StreamJob, batch_id: int) -> None:
    """Delete a commit log entry to simulate a crash between writing a batch and committing it."""
    for name in (str(batch_id), f".{batch_id}.crc"):
        Path(job.checkpoint, "commits", name).unlink()


@pytest.mark.parametrize("job_type", INPUTS_AND_RESULTS)
def test_result_is_independent_of_order_batching_and_restarts(
    spark, odd_dir, tmp_path, job_type
):
    table_name, reference_sql = INPUTS_AND_RESULTS[job_type]
    table = pq.read_table(table_path(odd_dir, table_name))
    row_order = random.Random(0).sample(range(len(table)), len(table))
    extra_args = (
        [read_lexicon(spark, odd_dir)] if job_type is jobs.ArticleLemmatization else []
    )
    for batch_id in range(3):
        job = job_type(spark, str(tmp_path / "job"), *extra_args)
        result_df = ingest_batch(
            job,
            tmp_path / "inbox",
            table.take(row_order[batch_id::3]),
            TABLE_SCHEMAS[table_name],
        )
        if batch_id == 1:
            delete_checkpoint_commit(job, batch_id)
    assert_matches_sql(result_df, reference_sql, odd_dir)


def test_late_edit_does_not_override_newer_update_or_delete(spark, tmp_path):
    job = jobs.CurrentArticlesJob(spark, str(tmp_path / "job"))

    def ingest_edits(*edits: tuple) -> list[tuple]:
        articles_df = ingest_batch(
            job,
            tmp_path / "inbox",
            to_arrow_table(edits, schemas.PAGE_EDITS),
            schemas.PAGE_EDITS,
        )
        return sorted_rows(articles_df.select("id", "summary"))

    assert ingest_edits(
        make_edit_row(1, 1, 10, "One"), make_edit_row(2, 2, 10, "Two")
    ) == [(1, "One"), (2, "Two")]
    assert ingest_edits(
        make_edit_row(5, 1, 30, "Newer"), make_edit_row(6, 2, 30, None)
    ) == [(1, "Newer")]
    assert ingest_edits(
        make_edit_row(7, 1, 20, "Late"), make_edit_row(4, 2, 30, "Late")
    ) == [(1, "Newer")]
    assert ingest_edits(make_edit_row(8, 2, 40, "Back")) == [(1, "Newer"), (2, "Back")]


def test_daily_report_counts_late_edits_and_ignores_duplicates(spark, tmp_path):
    job = jobs.DailyEditReport(spark, str(tmp_path / "job"))

    def ingest_edits(*edits: tuple) -> list[int]:
        report_df = ingest_batch(
            job,
            tmp_path / "inbox",
            to_arrow_table(edits, schemas.PAGE_EDITS),
            schemas.PAGE_EDITS,
        )
        return [
            count
            for _, count in sorted_rows(report_df.select("edit_day", "edit_count"))
        ]

    assert ingest_edits(
        make_edit_row(1, 1, 0, "First day"), make_edit_row(3, 1, 500_000, "Next year")
    ) == [1, 1]
    assert ingest_edits(
        make_edit_row(1, 1, 0, "First day"), make_edit_row(2, 1, 5, None)
    ) == [2, 1]


def test_unbounded_state_uses_rocksdb_without_changing_session_config(
    spark, odd_dir, tmp_path
):
    job = jobs.RunningVocabulary(spark, str(tmp_path))
    job.catch_up(stream_table(spark, odd_dir, "token_pages"))
    assert (
        "RocksDBStateStoreProvider" in Path(job.checkpoint, "offsets", "0").read_text()
    )
    assert not any(spark.conf.get(key, None) for key in jobs.ROCKSDB_STATE_OPTIONS)


def test_keyed_table_is_consistent_across_snapshots_and_replays(spark, tmp_path):
    schema = "key INT, time INT"
    table = KeyedTable(
        spark, str(tmp_path), schema, "key", ["time"], batches_per_snapshot=2
    )
    batches = [[(1, 5), (2, 5)], [(1, 7)], [(2, 1), (3, 1)], [], [(3, 2)]]
    expected = {}
    for batch_id in (0, 1, 1, 2, 3, 4, 4):
        table.upsert(frame(spark, batches[batch_id], schema), batch_id)
        expected |= {
            key: max(time, expected.get(key, time)) for key, time in batches[batch_id]
        }
        assert sorted_rows(table.read()) == sorted(expected.items())
    assert len(list(tmp_path.glob("snapshots/version=*"))) == 2


def test_retention_removes_only_superseded_snapshots_from_same_run(spark, tmp_path):
    schema = "key INT, time INT"
    for batch_ids in ([0], [1, 2, 3]):
        table = KeyedTable(
            spark,
            str(tmp_path),
            schema,
            "key",
            ["time"],
            batches_per_snapshot=1,
            keep_snapshots=1,
        )
        for batch_id in batch_ids:
            table.upsert(frame(spark, [(batch_id, 0)], schema), batch_id)
    assert sorted(path.name for path in tmp_path.glob("snapshots/version=*")) == [
        "version=0",
        "version=3",
    ]
    assert table.read().count() == 4
