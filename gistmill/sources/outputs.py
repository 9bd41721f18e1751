"""Output writers that never overwrite existing data and distinguish complete outputs from partial ones."""

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gistmill.sources import filesystem

_COMPLETION_MARKER = "_SUCCESS"


def require_absent(spark: SparkSession, *paths: str) -> None:
    """Raise ``FileExistsError`` if any of the paths exists. Jobs call this before they write anything."""
    existing_paths = [path for path in paths if filesystem.exists(spark, path)]
    if existing_paths:
        raise FileExistsError(f"output already exists: {', '.join(existing_paths)}")


def mark_complete(spark: SparkSession, folder: str) -> None:
    """Write a ``_SUCCESS`` marker to indicate that the folder is complete."""
    filesystem.touch(spark, filesystem.join(folder, _COMPLETION_MARKER))


def is_complete(spark: SparkSession, path: str) -> bool:
    """Return whether an output is complete. Folders need a marker; single files only appear once fully written."""
    return filesystem.is_file(spark, path) or filesystem.exists(
        spark, filesystem.join(path, _COMPLETION_MARKER)
    )


def move_incomplete_output(spark: SparkSession, path: str) -> None:
    """Move an incomplete output to a hidden name that Spark's readers ignore, so its path can be reused."""
    if filesystem.exists(spark, path):
        parent, name = filesystem.split(spark, path)
        filesystem.rename(
            spark,
            path,
            filesystem.join(parent, f".{name}.unfinished-{uuid.uuid4().hex[:12]}"),
        )


def write_parquet(
    frame: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> None:
    """Write a new Parquet folder and mark it complete, even if the cluster's output committer writes no marker."""
    require_absent(frame.sparkSession, path)
    frame.write.parquet(path, partitionBy=list(partition_by) or None)
    mark_complete(frame.sparkSession, path)


def write_vocabulary(counts: DataFrame, path: str) -> None:
    """Write ``(word, count)`` rows to a single new tab-separated UTF-8 file.

    The aggregation still runs in parallel; only the formatted lines pass through the single writer task.
    """
    spark = counts.sparkSession
    require_absent(spark, path)
    parent, _ = filesystem.split(spark, path)
    with filesystem.temporary_folder(spark, parent) as folder:
        staging = filesystem.join(folder, "lines")
        counts.select(F.concat_ws("\t", "word", "count")).repartition(1).write.text(
            staging, compression="none"
        )
        (part_file,) = [
            name
            for name in filesystem.list_child_names(spark, staging)
            if name.startswith("part-")
        ]
        filesystem.rename(spark, filesystem.join(staging, part_file), path)


def read_vocabulary(spark: SparkSession, path: str) -> DataFrame:
    """Read a vocabulary file as ``(word, count)`` rows."""
    count = F.substring_index("value", "\t", -1)
    word = F.left("value", F.length("value") - F.length(count) - 1)
    return spark.read.text(path, lineSep="\n").select(
        word.alias("word"), count.cast("bigint").alias("count")
    )
