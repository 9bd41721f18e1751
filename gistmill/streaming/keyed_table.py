"""A merge-on-read Parquet table for streaming upserts by key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from gistmill.operators.ordering import latest_per_key
from gistmill.sources import filesystem
from gistmill.sources.versions import VersionedFolder

BATCHES_PER_SNAPSHOT = 32


class KeyedTable:
    """Holds the latest row per ``key`` according to ``order_by``, regardless of which batch it arrived in.

    Each batch writes only its own rows, so write cost does not grow with the table. Reads merge the latest
    snapshot with subsequent batches, and every ``batches_per_snapshot`` batches that result is saved as a snapshot.
    ``keep_snapshots`` limits retention to the latest N of the snapshots written since startup.
    """

    def __init__(
        self,
        spark: SparkSession,
        base_dir: str,
        schema: str,
        key: str,
        order_by: Sequence[str],
        batches_per_snapshot: int = BATCHES_PER_SNAPSHOT,
        keep_snapshots: int | None = None,
    ):
        self._changes = VersionedFolder(spark, filesystem.join(base_dir, "changes"))
        self._snapshots = VersionedFolder(
            spark, filesystem.join(base_dir, "snapshots"), keep_snapshots
        )
        self._schema = schema
        self._key = key
        self._order = order_by
        self._batches_per_snapshot = batches_per_snapshot

    def upsert(self, batch_df: DataFrame, batch_id: int) -> None:
        """Upsert a batch idempotently: a batch replayed after a restart is written only once."""
        self._changes.publish_batch(batch_df, batch_id)
        if (
            len(self._changes.numbers(after=self._snapshots.latest()))
            >= self._batches_per_snapshot
        ):
            self._snapshots.publish(batch_id, self.read().write.parquet)

    def read(self) -> DataFrame:
        """Return the table as of the last completed batch."""
        snapshot_version = self._snapshots.latest()
        snapshot_df = self._snapshots.read(
            [] if snapshot_version is None else [snapshot_version], self._schema
        )
        changes_df = self._changes.read(
            self._changes.numbers(after=snapshot_version), self._schema
        )
        return latest_per_key(
            snapshot_df.unionByName(changes_df), self._key, self._order
        )
