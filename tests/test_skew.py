from bisect import bisect_left

from moatlog.operators.skew import (
    count_below,
    salted_left_join,
    add_global_positions,
    add_exclusive_prefix_sum,
)
from tests.support import rows


def test_salted_join_spreads_hot_key_across_partitions(spark):
    isolated_spark = spark.newSession()
    isolated_spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    isolated_spark.conf.set("spark.sql.adaptive.enabled", False)
    skewed = isolated_spark.range(8000).selectExpr("id", "IF(id < 7000, 0, id) AS key")
    joined = salted_left_join(
        skewed,
        isolated_spark.range(7500).selectExpr("id AS key", "id + 1 AS found"),
        "key",
        "id",
    )
    result = rows(joined, "id", "found", "spark_partition_id()")
    assert [value for _, value, _ in result] == [1] * 7000 + list(range(7001, 7501)) + [
        None
    ] * 500
    partition_ids = [partition_id for _, _, partition_id in result]
    assert max(map(partition_ids.count, set(partition_ids))) < 8000 / 3


def test_prefix_sum_accumulates_across_chunks(spark):
    result = add_exclusive_prefix_sum(
        spark.range(100).selectExpr("id", "id % 2 AS side"),
        ["side"],
        "id DIV 7",
        "id",
        "id",
    )
    assert rows(result, "id", "before") == [
        (n, sum(range(n % 2, n, 2))) for n in range(100)
    ]


def test_count_below_matches_bisect_left(spark):
    for bounds in ([], [3], [0, 2, 2, 5, 9]):
        assert rows(spark.range(-1, 11), "id", count_below(bounds, "id")) == [
            (n, bisect_left(bounds, n)) for n in range(-1, 11)
        ]


def test_global_positions_are_contiguous_across_range_partitions(spark):
    unsorted = spark.range(0, 200_000, numPartitions=5).selectExpr(
        "id * 7919 % 200000 AS value", "uuid() AS filler"
    )
    result = add_global_positions(unsorted, "value")
    assert len(result.inputFiles()) > 1
    assert result.filter("position = value").count() == 200_000
    assert add_global_positions(unsorted.limit(0), "value").count() == 0
