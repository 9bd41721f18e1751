"""Incremental updates of stored results from a feed of edits. Inputs are never modified."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gistmill import schemas
from gistmill.operators.edits import EDIT_ORDER, apply_page_states, latest_page_states
from gistmill.operators.joins import lookup_join
from gistmill.operators.lexicon import Lexicon
from gistmill.operators.vocabulary import article_word_counts
from gistmill.sources import filesystem
from gistmill.sources.scratch import store
from gistmill.sources.versions import VersionedFolder

_COUNTS, _EDITED_PAGES = "counts", "edited_pages"


class ArticleStore:
    """A versioned article dataset starting from ``base``. Each edit batch that changes it adds a version in ``path``."""

    def __init__(self, spark: SparkSession, path: str, base: DataFrame):
        self._versions = VersionedFolder(spark, path)
        self._base = base

    def read(self) -> DataFrame:
        """Read the latest complete version."""
        latest = self._versions.latest()
        return (
            self._base
            if latest is None
            else self._versions.read([latest], schemas.ARTICLES)
        )

    def upsert(self, edits: DataFrame) -> None:
        """Apply edits and write a new version if anything changed. Edits must not predate those already applied."""
        states = store(latest_page_states(edits), "page-states")
        updated = apply_page_states(self.read(), states.frame)
        if updated is not None:
            self._versions.publish_next(updated.write.parquet)
        states.release()


class VocabularyStore:
    """The vocabulary of the ``base`` articles, updated incrementally in ``path`` by recounting only edited pages.

    Each version stores the counts together with the last applied state of every edited page. Edits that are
    not newer than that state are ignored, so batches may overlap, be replayed, or arrive out of order.
    """

    def __init__(
        self, spark: SparkSession, path: str, base: DataFrame, lexicon: Lexicon
    ):
        self._versions = VersionedFolder(spark, path)
        self._base = base
        self._lexicon = lexicon

    def read(self) -> DataFrame:
        """Read the current ``(word, count)`` rows, initializing them from the base articles if no version exists."""
        return self._versions.read(
            [self._current_version()], schemas.VOCABULARY, _COUNTS
        )

    def refresh(self, edits: DataFrame) -> None:
        """Subtract the word counts of the replaced texts, add those of the new ones, and drop words that reach zero."""
        applied = self._versions.read(
            [self._current_version()], schemas.PAGE_STATES, _EDITED_PAGES
        )
        applied_edits = applied.select(
            "id", F.struct(*EDIT_ORDER).alias("counted_edit")
        )
        is_newer = F.col("counted_edit").isNull() | (
            F.struct(*EDIT_ORDER) > F.col("counted_edit")
        )
        newer_states = (
            latest_page_states(edits)
            .join(applied_edits, "id", "left")
            .filter(is_newer)
            .drop("counted_edit")
        )
        changed = store(newer_states, "changed-pages")
        if not changed.rows:
            changed.release()
            return

        changed_ids = store(changed.frame.select("id"), "changed-ids")
        columns = ["id", *schemas.TEXT_FIELDS]
        from_base = lookup_join(
            self._base.select(*columns), changed_ids, "id", "left_semi"
        ).join(applied, "id", "left_anti")
        from_edits = lookup_join(
            applied.select(*columns), changed_ids, "id", "left_semi"
        )
        retractions = from_base.unionByName(from_edits).withColumn("sign", F.lit(-1))
        additions = changed.frame.select(*columns, F.lit(1).alias("sign"))
        deltas = article_word_counts(
            retractions.unionByName(additions), self._lexicon, by=("sign",)
        )
        counts = (
            deltas.select("word", (F.col("sign") * F.col("count")).alias("count"))
            .unionByName(self.read())
            .groupBy("word")
            .agg(F.sum("count").alias("count"))
            .filter(F.col("count") > 0)
        )
        self._publish(
            counts,
            lookup_join(applied, changed_ids, "id", "left_anti").unionByName(
                changed.frame
            ),
        )
        changed.release()
        changed_ids.release()

    def _current_version(self) -> int:
        if self._versions.latest() is None:
            empty_states = self._versions.read([], schemas.PAGE_STATES)
            self._publish(article_word_counts(self._base, self._lexicon), empty_states)
        return self._versions.latest()

    def _publish(self, counts: DataFrame, edited_pages: DataFrame) -> None:
        def write_version(path: str) -> None:
            counts.write.parquet(filesystem.join(path, _COUNTS))
            edited_pages.write.parquet(filesystem.join(path, _EDITED_PAGES))

        self._versions.publish_next(write_version)
