"""Broadcast a tokenizer so that workers reuse it, along with its cached state, across tasks."""

import pickle

from pyspark import Broadcast, cloudpickle
from pyspark.sql import SparkSession

MAX_BROADCAST_BYTES = 128 << 20


def broadcast_by_value(spark: SparkSession, value: object) -> Broadcast:
    """Broadcast an object together with its class, so that executors do not need the package installed."""
    pickled = cloudpickle.dumps(value)
    if len(pickled) > MAX_BROADCAST_BYTES:
        raise ValueError(f"{len(pickled)} bytes are too many to send to every worker")
    return spark.sparkContext.broadcast(_PickledObject(pickled))


class _PickledObject:
    """Wrapper that deserializes to the original object when a worker unpickles it."""

    def __init__(self, pickled: bytes) -> None:
        self._pickled = pickled

    def __reduce__(self) -> tuple:
        return pickle.loads, (self._pickled,)
