"""Resolve pointer chains by pointer jumping, in a number of passes logarithmic in the longest chain."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gistmill.operators.joins import lookup_join
from gistmill.sources.scratch import Stored, store

# A broadcast join needs no shuffle, so several jumps per pass are cheap.
_JUMPS_PER_BROADCAST = 5


def follow_pointers(pointers: DataFrame) -> Stored:
    """Resolve ``(node, target)`` rows, one per node, to ``(node, target, hops, arrived)``.

    ``arrived`` is true if the node's chain terminates, after ``hops`` steps, at a ``target`` that is null or has no
    pointer itself. All other nodes lead into a cycle. Each pass advances unresolved nodes to their target's current
    target, which at least doubles the distance covered. If a pass resolves no nodes, no later pass can.
    """
    state = _store_pointer_state(
        pointers.withColumns({"hops": F.lit(1).cast("bigint"), "arrived": F.lit(False)})
    )
    prev_unresolved_count = None
    while state.metrics["open"] not in (0, prev_unresolved_count):
        prev_unresolved_count = state.metrics["open"]
        lookup = state.narrowed(
            F.col("node").alias("target"),
            F.struct("target", "hops", "arrived").alias("ahead"),
        )
        unresolved = state.frame.filter(~F.col("arrived"))
        for _ in range(_JUMPS_PER_BROADCAST if lookup.fits_broadcast else 1):
            unresolved = _jump_pointers(unresolved, lookup)
        state = _store_pointer_state(
            state.frame.filter("arrived").unionByName(unresolved)
        )
        lookup.release()
    return state


def _jump_pointers(unresolved: DataFrame, lookup: Stored) -> DataFrame:
    is_terminal = F.col("ahead").isNull()
    return lookup_join(unresolved, lookup, "target", "left").select(
        "node",
        F.when(is_terminal, F.col("target"))
        .otherwise(F.col("ahead.target"))
        .alias("target"),
        (F.col("hops") + F.coalesce("ahead.hops", F.lit(0))).alias("hops"),
        (is_terminal | F.col("ahead.arrived")).alias("arrived"),
    )


def _store_pointer_state(state: DataFrame) -> Stored:
    return store(state, "pointers", open=F.count_if(~F.col("arrived")))
