"""Tests for skewed joins: the lookup table is too large to broadcast and one hot key has a third of the rows."""

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gistmill.operators.joins import lookup_join, lookup_join_by_frequency
from gistmill.operators.ordering import add_group_index
from gistmill.session import broadcast_limit
from gistmill.sources.scratch import store
from tests.comparison import get_physical_plan
from tests.samples import sorted_rows

ROW_COUNT = 9000


@pytest.fixture
def rows(spark) -> DataFrame:
    return spark.range(ROW_COUNT).selectExpr(
        "CASE WHEN id % 3 = 0 THEN 0 WHEN id > 9 THEN id % 1100 END AS key", "id"
    )


@pytest.fixture
def table(spark) -> DataFrame:
    return spark.range(1000).selectExpr(
        "id AS key", "IF(id = 0, 3000, 5) AS frequency", "repeat('x', 50) AS value"
    )


@pytest.mark.parametrize(
    ("setting", "size"),
    [("-1", -1), ("2048", 2048), ("10485760b", 10 << 20), ("1GB", 1 << 30)],
)
def test_broadcast_threshold_reads_session_config(spark, configure, setting, size):
    configure("spark.sql.autoBroadcastJoinThreshold", setting)
    assert broadcast_limit(spark) == size


def test_broadcast_depends_on_in_memory_size_not_disk_size(rows, table, configure):
    assert "SortMergeJoin" not in get_physical_plan(
        lookup_join(rows, table, "key", "left")
    )
    configure("spark.sql.autoBroadcastJoinThreshold", "50k")
    assert "SortMergeJoin" in get_physical_plan(lookup_join(rows, table, "key", "left"))


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_plain_join(rows, table, no_broadcasts, how):
    assert sorted_rows(lookup_join(rows, table, "key", how)) == sorted_rows(
        rows.join(table, "key", how)
    )


def test_salting_spreads_hot_key_across_partitions(
    rows, table, no_broadcasts, configure
):
    configure("spark.sql.adaptive.enabled", False)
    partition_sizes = (
        lookup_join(rows, table, "key", "left").groupBy(F.spark_partition_id()).count()
    )
    assert partition_sizes.agg(F.max("count")).first()[0] < ROW_COUNT / 4


@pytest.mark.parametrize(
    ("limit", "is_split"), [("1m", False), ("20k", True), ("-1", False)]
)
def test_join_split_by_key_frequency_matches_plain_join(
    rows, table, configure, limit, is_split
):
    configure("spark.sql.autoBroadcastJoinThreshold", limit)
    joined = lookup_join_by_frequency(rows, store(table, "table"), "key", "frequency")
    assert ("Union" in get_physical_plan(joined)) == is_split
    assert sorted_rows(joined) == sorted_rows(rows.join(table, "key"))


def test_group_index_is_contiguous_independent_of_partitioning_and_avoids_skew(
    rows, configure
):
    configure("spark.sql.adaptive.enabled", False)
    indexed_df = add_group_index(rows.dropna(), "key", ["id"], "number")
    assert (
        indexed_df.groupBy(F.spark_partition_id())
        .agg(F.count("number").alias("n"))
        .filter("n > 2000")
        .isEmpty()
    )
    indexed_rows = sorted_rows(indexed_df.select("key", "number", "id"))
    assert [index for key, index, _ in indexed_rows if key == 0] == list(
        range(rows.filter("key = 0").count())
    )
    configure("spark.sql.shuffle.partitions", 3)
    assert (
        sorted_rows(
            add_group_index(rows.dropna(), "key", ["id"], "number").select(
                "key", "number", "id"
            )
        )
        == indexed_rows
    )
