"""Path operations on any file system accessible through the session's Hadoop configuration."""

import uuid
from collections.abc import Callable, Iterator
from contextlib import closing, contextmanager
from pathlib import Path

from pyspark import SparkContext
from pyspark.sql import SparkSession


def join(base: str, *segments: str) -> str:
    """Append segments to a path or URI, separated by single slashes."""
    return "/".join([base.removesuffix("/"), *segments])


def split(spark: SparkSession, path: str) -> tuple[str, str]:
    """Split a path into its fully qualified parent folder and its base name."""
    fs, hadoop_path = _resolve(spark, path)
    return fs.makeQualified(hadoop_path).getParent().toString(), hadoop_path.getName()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at the path."""
    fs, hadoop_path = _resolve(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether the path is an existing regular file."""
    fs, hadoop_path = _resolve(spark, path)
    return fs.exists(hadoop_path) and fs.getFileStatus(hadoop_path).isFile()


def total_bytes(spark: SparkSession, path: str) -> int:
    """Return the size in bytes of a file, or of all files under a folder."""
    fs, hadoop_path = _resolve(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def list_child_names(spark: SparkSession, path: str) -> list[str]:
    """Return the sorted entry names of a folder, or an empty list if it does not exist."""
    fs, hadoop_path = _resolve(spark, path)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def read_text(path: str) -> str:
    """Read a small UTF-8 file, resolving the path in the same way as ``read_bytes``."""
    return read_bytes(path).decode("utf-8")


def read_bytes(path: str) -> bytes:
    """Read a small file from local disk if it exists there, falling back to Hadoop.

    This does not require a session, because the file may hold the configuration needed to create one.
    """
    if Path(path).is_file():
        return Path(path).read_bytes()
    SparkContext._ensure_initialized()
    hadoop = SparkContext._jvm.org.apache.hadoop
    spark = SparkSession.getActiveSession()
    hadoop_path = hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(
        spark._jsc.hadoopConfiguration() if spark else hadoop.conf.Configuration()
    )
    if not fs.exists(hadoop_path):
        raise FileNotFoundError(f"{path} does not exist")
    with closing(fs.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes())


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small UTF-8 file. The path must not already exist."""
    fs, hadoop_path = _resolve(spark, path)
    with closing(fs.create(hadoop_path, False)) as stream:
        stream.write(text.encode("utf-8"))


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty file if the path does not exist."""
    fs, hadoop_path = _resolve(spark, path)
    fs.createNewFile(hadoop_path)


def rename(spark: SparkSession, source: str, target: str) -> None:
    """Move a file or folder. The target must not already exist."""
    fs, source_path = _resolve(spark, source)
    _, target_path = _resolve(spark, target)
    if fs.exists(target_path):
        raise FileExistsError(f"{target} already exists")
    if not fs.rename(source_path, target_path):
        raise OSError(f"could not rename {source} to {target}")


@contextmanager
def temporary_folder(spark: SparkSession, parent: str) -> Iterator[str]:
    """Create a hidden folder in ``parent`` and delete it when the context exits."""
    fs, folder = _create_folder(spark, parent, ".writing")
    try:
        yield folder.toString()
    finally:
        fs.delete(folder, True)


def create_temp_folder(spark: SparkSession, parent: str) -> str:
    """Create a folder in ``parent`` that is deleted when the application exits."""
    fs, folder = _create_folder(spark, parent, "gistmill")
    fs.deleteOnExit(folder)
    return folder.toString()


def removable_folder(
    spark: SparkSession, parent: str, prefix: str
) -> tuple[str, Callable[[], object]]:
    """Create a folder in ``parent`` and return its path with a callback that deletes it."""
    fs, folder = _create_folder(spark, parent, prefix)
    return folder.toString(), lambda: fs.delete(folder, True)


def write_with_cleanup(
    spark: SparkSession, path: str, write: Callable[[str], None]
) -> Callable[[], object]:
    """Call ``write`` to create a folder at ``path``, which must not exist, and return a callback that deletes it."""
    fs, folder = _resolve(spark, path)
    if fs.exists(folder):
        raise FileExistsError(f"{path} already exists")
    write(path)
    return lambda: fs.delete(folder, True)


def _create_folder(spark: SparkSession, parent: str, prefix: str):
    fs, hadoop_path = _resolve(spark, join(parent, f"{prefix}-{uuid.uuid4().hex}"))
    if fs.exists(hadoop_path) or not fs.mkdirs(hadoop_path):
        raise OSError(f"could not create a new folder in {parent}")
    return fs, hadoop_path


def _resolve(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
