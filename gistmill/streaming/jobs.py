"""Structured Streaming jobs.

Each job has its own base directory, with results in ``output`` and the Spark checkpoint in ``checkpoint``. A job
restarted on the same directory resumes from its checkpoint without losing or duplicating rows. No job uses a watermark,
because results must not depend on how late the input arrives. Jobs that upsert into a table snapshot it periodically;
``keep_snapshots`` limits retention to the latest N of the snapshots written since the job started.
"""

from abc import ABC, abstractmethod
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from gistmill import schemas
from gistmill.functions.lengths import text_length_metrics
from gistmill.operators.edits import EDIT_ORDER, daily_edit_counts, latest_page_states
from gistmill.operators.extraction import extract_articles
from gistmill.operators.lexicon import Lexicon
from gistmill.operators.preprocessing import join_tokens, preprocess
from gistmill.operators.statistics import describe_by_measure
from gistmill.operators.vocabulary import word_and_page_counts
from gistmill.session import default_settings
from gistmill.sources import filesystem
from gistmill.sources.versions import VersionedFolder
from gistmill.streaming.keyed_table import KeyedTable

# For unbounded state: store it on executor disks in RocksDB and checkpoint only each batch's changelog.
ROCKSDB_STATE_OPTIONS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


class StreamJob(ABC):
    """Base class for a streaming job with its own directory. ``settings`` are defaults for unset session configs."""

    settings: Mapping[str, str] = {}

    def __init__(self, spark: SparkSession, base_dir: str):
        self.spark = spark
        self.output = filesystem.join(base_dir, "output")
        self.checkpoint = filesystem.join(base_dir, "checkpoint")

    def start(self, stream_df: DataFrame, **trigger) -> StreamingQuery:
        """Start processing ``stream_df``; ``trigger`` is passed to ``DataStreamWriter.trigger``."""
        writer = self._writer(stream_df).option("checkpointLocation", self.checkpoint)
        with default_settings(stream_df.sparkSession, self.settings):
            return (writer.trigger(**trigger) if trigger else writer).start()

    def catch_up(self, stream_df: DataFrame) -> DataFrame:
        """Process all available input, stop, and return the result."""
        self.start(stream_df, availableNow=True).awaitTermination()
        return self.result()

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the output as of the last completed batch. Safe to read while the job is running."""

    @abstractmethod
    def _writer(self, stream_df: DataFrame) -> DataStreamWriter:
        """Apply the job's transformations and configure its sink."""


class ArticleExtraction(StreamJob):
    """Extracts articles from incoming ``(record_id, page_xml)`` records and appends them to a Parquet directory."""

    def result(self) -> DataFrame:
        return self.spark.read.schema(f"record_id BIGINT, {schemas.ARTICLES}").parquet(
            self.output
        )

    def _writer(self, stream_df: DataFrame) -> DataStreamWriter:
        articles_df = extract_articles(stream_df.select("record_id", "page_xml"))
        return articles_df.writeStream.format("parquet").option("path", self.output)


class ArticleLemmatization(StreamJob):
    """Lemmatizes incoming articles and appends them to a Parquet directory, one subdirectory per batch.

    Micro-batches are processed as static DataFrames, which supports both small lexicons and those that require a join.
    """

    def __init__(self, spark: SparkSession, base_dir: str, lexicon: Lexicon):
        super().__init__(spark, base_dir)
        self._lexicon = lexicon
        self._batches = VersionedFolder(spark, self.output)

    def result(self) -> DataFrame:
        return self._batches.read(self._batches.numbers(), schemas.LEMMATIZED_PAGES)

    def _writer(self, stream_df: DataFrame) -> DataStreamWriter:
        return stream_df.drop("internal_links").writeStream.foreachBatch(self._append)

    def _append(self, articles_df: DataFrame, batch_id: int) -> None:
        self._batches.publish_batch(
            join_tokens(preprocess(articles_df, self._lexicon)), batch_id
        )


class RunningVocabulary(StreamJob):
    """Maintains running ``(word, count, page_count)`` totals over tokenized pages, upserting only changed words."""

    settings = ROCKSDB_STATE_OPTIONS

    def __init__(
        self, spark: SparkSession, base_dir: str, keep_snapshots: int | None = None
    ):
        super().__init__(spark, base_dir)
        schema = f"{schemas.VOCABULARY}, page_count BIGINT, batch_id BIGINT"
        self._table = KeyedTable(
            spark,
            self.output,
            schema,
            "word",
            ["batch_id"],
            keep_snapshots=keep_snapshots,
        )

    def result(self) -> DataFrame:
        return self._table.read().drop("batch_id")

    def _writer(self, stream_df: DataFrame) -> DataStreamWriter:
        return (
            word_and_page_counts(stream_df)
            .writeStream.outputMode("update")
            .foreachBatch(self._update)
        )

    def _update(self, counts_df: DataFrame, batch_id: int) -> None:
        self._table.upsert(
            counts_df.withColumn("batch_id", F.lit(batch_id).cast("bigint")), batch_id
        )


class CurrentArticlesJob(StreamJob):
    """Maintains the latest article for each page from a stream of edits.

    A page that was deleted or is no longer an article keeps a tombstone row, so a late-arriving older edit
    cannot restore it. The table is the job's only state.
    """

    def __init__(
        self, spark: SparkSession, base_dir: str, keep_snapshots: int | None = None
    ):
        super().__init__(spark, base_dir)
        schema = schemas.PAGE_STATES
        self._table = KeyedTable(
            spark, self.output, schema, "id", EDIT_ORDER, keep_snapshots=keep_snapshots
        )

    def result(self) -> DataFrame:
        return self._table.read().filter("is_article").drop("is_article")

    def _writer(self, stream_df: DataFrame) -> DataStreamWriter:
        return stream_df.writeStream.foreachBatch(self._update)

    def _update(self, edits_df: DataFrame, batch_id: int) -> None:
        self._table.upsert(latest_page_states(edits_df), batch_id)


class _AggregateReport(StreamJob):
    """Base class for a small aggregate that is published in full after each batch."""

    schema: str

    def __init__(self, spark: SparkSession, base_dir: str):
        super().__init__(spark, base_dir)
        self._editions = VersionedFolder(spark, self.output)

    def result(self) -> DataFrame:
        return self._editions.read_latest(self.schema)

    def _writer(self, stream_df: DataFrame) -> DataStreamWriter:
        return (
            self._aggregate(stream_df)
            .writeStream.outputMode("complete")
            .foreachBatch(self._editions.publish_batch)
        )

    @abstractmethod
    def _aggregate(self, stream_df: DataFrame) -> DataFrame:
        """Aggregate all input received so far."""


class LengthReport(_AggregateReport):
    """Reports the count and length statistics of all articles received so far."""

    schema = (
        "measure_name STRING, article_count BIGINT, mean_value DOUBLE, stddev_value DOUBLE, "
        "min_value INT, max_value INT"
    )

    def _aggregate(self, stream_df: DataFrame) -> DataFrame:
        return describe_by_measure(stream_df, text_length_metrics())


class DailyEditReport(_AggregateReport):
    """Reports daily edit counts, updating past days when late edits arrive.

    The state holds one ID per edit, so duplicates are detected no matter how far apart they arrive.
    """

    settings = ROCKSDB_STATE_OPTIONS
    schema = (
        "edit_day DATE, edit_count BIGINT, deleted_count BIGINT, article_count BIGINT, "
        "rejected_count BIGINT, late_count BIGINT"
    )

    def _aggregate(self, stream_df: DataFrame) -> DataFrame:
        return daily_edit_counts(stream_df)
