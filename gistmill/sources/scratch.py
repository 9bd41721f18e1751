"""Intermediate tables materialized in the cluster's shared checkpoint folder.

A materialized table survives executor loss, truncates the lineage of iterative jobs, and gives the optimizer
accurate size statistics, whereas a checkpoint would propagate ever-growing estimates across iterations.
"""

import tempfile
import uuid
from collections.abc import Callable, Sequence
from contextvars import ContextVar
from dataclasses import dataclass, replace
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    NumericType,
    StringType,
    StructType,
)

from gistmill.functions.strings import quoted_col
from gistmill.session import broadcast_limit, shuffle_partitions
from gistmill.sources import filesystem

_SLOT_BYTES = 8

_application_folders: dict[str, str] = {}
_intermediate_tables: ContextVar[list["Stored"]] = ContextVar("steps_of_result")


@dataclass(frozen=True)
class Stored:
    """A materialized intermediate table and the metrics collected while writing it.

    ``release()`` deletes its files. Call it only after all downstream results have been written.
    """

    frame: DataFrame
    rows: int
    memory_bytes: int
    metrics: dict[str, Any]
    release: Callable[[], object]

    @property
    def fits_broadcast(self) -> bool:
        """Whether the measured size is within the session's ``spark.sql.autoBroadcastJoinThreshold``."""
        return self.memory_bytes <= broadcast_limit(self.frame.sparkSession)

    def narrowed(self, *columns: Column | str) -> "Stored":
        """Select a subset of the columns, optionally aliased. The measured size remains an upper bound."""
        return replace(self, frame=self.frame.select(*columns))


def scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path that all executors can access and that is cleaned up when the application exits."""
    return filesystem.join(
        _application_folder(spark), f"{label}-{uuid.uuid4().hex[:12]}"
    )


def get_checkpoint_folder(spark: SparkSession) -> str:
    """Return the session's checkpoint folder, falling back to the system temp folder in local mode only."""
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if spark.sparkContext.master.startswith("local"):
        return f"file://{tempfile.gettempdir()}"
    raise RuntimeError("set spark.checkpoint.dir to a folder that all executors share")


def store(
    frame: DataFrame,
    label: str,
    *,
    bucket_by: Sequence[str] = (),
    partitioned: bool = False,
    **metrics: Column,
) -> Stored:
    """Write ``frame`` to the scratch folder, computing its size and the given ``metrics`` in the same pass.

    With ``bucket_by``, the table is bucketed by those columns, so later joins on them do not shuffle it.
    Set ``partitioned`` if ``frame`` is already partitioned that way, to skip the shuffle before the write.
    """
    spark = frame.sparkSession
    folder, release = filesystem.removable_folder(
        spark, _application_folder(spark), label
    )
    path = filesystem.join(folder, "rows")
    row_bytes = sum(
        (
            _estimate_memory_bytes(quoted_col(field.name), field.dataType)
            for field in frame.schema
        ),
        F.lit(_SLOT_BYTES),
    )
    aggregates = {"rows": F.count("*"), "memory_bytes": F.sum(row_bytes), **metrics}
    observation = Observation()
    output_df = (
        frame.repartition(shuffle_partitions(spark), *bucket_by)
        if bucket_by and not partitioned
        else frame
    )
    observed_df = output_df.observe(
        observation, *(value.alias(name) for name, value in aggregates.items())
    )
    stored_df = (
        _write_buckets(observed_df, path, bucket_by)
        if bucket_by
        else _write(observed_df, path)
    )
    metric_values = dict(observation.get)
    table = Stored(
        stored_df,
        metric_values.pop("rows"),
        metric_values.pop("memory_bytes") or 0,
        metric_values,
        release,
    )
    _intermediate_tables.get([]).append(table)
    return table


def store_result(compute: Callable[[], DataFrame], label: str) -> Stored:
    """Materialize the result of ``compute``, then release all intermediate tables it created."""
    intermediates = []
    context_token = _intermediate_tables.set(intermediates)
    try:
        result = compute()
    finally:
        _intermediate_tables.reset(context_token)
    table = store(result, label)
    for intermediate in intermediates:
        intermediate.release()
    return table


def _application_folder(spark: SparkSession) -> str:
    app_id = spark.sparkContext.applicationId
    if app_id not in _application_folders:
        _application_folders[app_id] = filesystem.create_temp_folder(
            spark, get_checkpoint_folder(spark)
        )
    return _application_folders[app_id]


def _write(frame: DataFrame, path: str) -> DataFrame:
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def _write_buckets(frame: DataFrame, path: str, columns: Sequence[str]) -> DataFrame:
    """Write a bucketed table. Bucketing requires a catalog entry, which is dropped once the DataFrame is resolved."""
    spark = frame.sparkSession
    name = f"gistmill_scratch_{uuid.uuid4().hex}"
    frame.write.bucketBy(shuffle_partitions(spark), *columns).saveAsTable(
        name, format="parquet", path=path
    )
    try:
        return spark.table(name)
    finally:
        spark.sql(f"DROP TABLE {name}")


def _estimate_memory_bytes(value: Column, data_type: DataType) -> Column | int:
    """Estimate the size in bytes of a value in an in-memory row."""
    if isinstance(data_type, MapType):
        keys_type = ArrayType(data_type.keyType)
        values_type = ArrayType(data_type.valueType)
        data_bytes = _estimate_memory_bytes(
            F.map_keys(value), keys_type
        ) + _estimate_memory_bytes(F.map_values(value), values_type)
    elif isinstance(data_type, (StringType, BinaryType)):
        data_bytes = F.octet_length(value)
    elif isinstance(data_type, StructType):
        data_bytes = F.lit(
            sum(
                _estimate_memory_bytes(value[field.name], field.dataType)
                for field in data_type
            )
        )
    elif isinstance(data_type, ArrayType) and isinstance(
        data_type.elementType, NumericType
    ):
        data_bytes = F.array_size(value) * _SLOT_BYTES
    elif isinstance(data_type, ArrayType):
        data_bytes = F.aggregate(
            value,
            F.lit(0),
            lambda acc, item: acc + _estimate_memory_bytes(item, data_type.elementType),
        )
    else:
        return _SLOT_BYTES
    return F.coalesce(data_bytes, F.lit(0)) + 2 * _SLOT_BYTES
