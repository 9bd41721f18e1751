"""Versioned outputs stored as numbered Parquet folders.

Complete versions are immutable, and readers only see complete versions. A job that fails midway
therefore leaves the previous state readable, and republishing a complete version is a no-op.
"""

from collections import deque
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from gistmill.sources import filesystem, outputs
from gistmill.sources.tables import create_small_table

# Hive-style partition names let the folders of an append-mode stream also be read as a single Parquet table.
_PREFIX = "version="


class VersionedFolder:
    """A folder with one numbered subfolder per version.

    ``keep`` limits how many versions written by this instance are retained. Those from earlier runs are never deleted.
    """

    def __init__(self, spark: SparkSession, folder: str, keep: int | None = None):
        if keep is not None and keep < 1:
            raise ValueError("the latest version has to be kept")
        self.spark = spark
        self.folder = folder
        self._keep = keep
        self._removers = deque()

    def path(self, version: int) -> str:
        """Return the path of the given version."""
        return filesystem.join(self.folder, f"{_PREFIX}{version}")

    def numbers(self, after: int | None = None) -> list[int]:
        """Return the complete versions in ascending order, optionally only those greater than ``after``."""
        candidates = (
            version for version in self._started() if after is None or version > after
        )
        return [version for version in candidates if self._is_complete(version)]

    def latest(self) -> int | None:
        """Return the latest complete version number, or None if there is none."""
        return next(filter(self._is_complete, reversed(self._started())), None)

    def publish(self, version: int, write: Callable[[str], None]) -> None:
        """Publish a version by calling ``write`` with its path, unless the version is already complete."""
        if not self._is_complete(version):
            outputs.move_incomplete_output(self.spark, self.path(version))
            cleanup = filesystem.write_with_cleanup(
                self.spark, self.path(version), write
            )
            outputs.mark_complete(self.spark, self.path(version))
            if self._keep:
                self._removers.append(cleanup)
                if len(self._removers) > self._keep:
                    self._removers.popleft()()

    def publish_next(self, write: Callable[[str], None]) -> None:
        """Publish the next version by calling ``write`` with its path."""
        latest = self.latest()
        self.publish(0 if latest is None else latest + 1, write)

    def publish_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        """Idempotently publish a micro-batch, using its id as the version number."""
        if self._is_complete(batch_id):
            # Spark only commits streaming state when the batch is computed, so a replay must not be skipped.
            batch_df.write.format("noop").mode("append").save()
        else:
            self.publish(batch_id, batch_df.write.parquet)

    def read(self, versions: Sequence[int], schema: str, *subfolder: str) -> DataFrame:
        """Read the union of the given versions, or return an empty DataFrame if none are given."""
        paths = [
            filesystem.join(self.path(version), *subfolder) for version in versions
        ]
        return (
            self.spark.read.schema(schema).parquet(*paths)
            if paths
            else create_small_table(self.spark, [], schema)
        )

    def read_latest(self, schema: str) -> DataFrame:
        """Read the latest complete version, or return an empty DataFrame if there is none."""
        latest = self.latest()
        return self.read([] if latest is None else [latest], schema)

    def _started(self) -> list[int]:
        names = filesystem.list_child_names(self.spark, self.folder)
        return sorted(
            int(name.removeprefix(_PREFIX))
            for name in names
            if name.startswith(_PREFIX)
        )

    def _is_complete(self, version: int) -> bool:
        return outputs.is_complete(self.spark, self.path(version))
