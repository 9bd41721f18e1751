"""Helpers for passing a caller's columns through an operator and splitting Arrow batches into smaller ones."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gistmill.functions.strings import quoted_col

_MAX_BATCH_BYTES = 2 << 20


def wrap_columns(frame: DataFrame, *exposed: str, **derived: Column) -> DataFrame:
    """Select ``exposed`` and ``derived`` columns, nesting the rest in a ``carried`` struct to avoid name collisions."""
    passthrough = [
        quoted_col(name).alias(f"_{index}")
        for index, name in enumerate(frame.columns)
        if name not in exposed
    ]
    # Parquet does not support empty structs.
    fields = passthrough or [F.lit(True).alias("_none")]
    derived_columns = [value.alias(name) for name, value in derived.items()]
    return frame.select(*exposed, *derived_columns, F.struct(*fields).alias("carried"))


def unwrap_columns(wrapped: DataFrame, original: DataFrame, *added: str) -> DataFrame:
    """Restore the columns of ``original`` in order, then append ``added``, replacing columns with the same name."""
    passthrough = wrapped.schema["carried"].dataType.names
    columns = [
        F.col(f"carried._{index}" if f"_{index}" in passthrough else name).alias(name)
        for index, name in enumerate(original.columns)
        if name.lower() not in added
    ]
    return wrapped.select(*columns, *added)


def split_batches_by_size(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Split batches so that each holds at most 2 MiB of ``text``, not counting its first row."""
    for batch in batches:
        chunk_ids = (
            np.cumsum(
                pc.binary_length(batch["text"]).fill_null(0).to_numpy(), dtype=np.int64
            )
            // _MAX_BATCH_BYTES
        )
        yield from split_batch_by_key(batch, chunk_ids)


def split_batch_by_key(
    batch: pa.RecordBatch, keys: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """Yield one slice per run of consecutive rows with the same key. ``keys`` must be non-negative."""
    starts = np.flatnonzero(np.diff(keys, prepend=-1)).tolist()
    return (
        batch.slice(start, end - start)
        for start, end in zip(starts, [*starts[1:], batch.num_rows])
    )


def iter_utf8_bytes(texts: pa.Array) -> Iterator[bytes]:
    """Yield each text as bytes, treating nulls as empty."""
    return (text.as_py() or b"" for text in texts.cast(pa.large_binary()))


def iter_strings(texts: pa.Array) -> Iterator[str]:
    """Yield each text as a string, treating nulls as empty and replacing invalid UTF-8 with U+FFFD."""
    return (text.decode(errors="replace") for text in iter_utf8_bytes(texts))
