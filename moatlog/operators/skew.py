"""Joins, prefix sums and row numbering that tolerate skewed keys."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr
from pyspark.sql.types import NumericType, StringType, TimestampType

from moatlog.functions.sql import identifier, quote
from moatlog.operators.frames import aggregate, broadcast_if_small, derive, materialize

# monotonically_increasing_id() stores the row index in this many low bits, and the partition ID in the upper bits.
_ROW_BITS = 33


def get_salt_count(df: DataFrame) -> int:
    """Return the number of salt buckets, enough to spread a hot key across all shuffle partitions."""
    return 4 * int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def salted_left_join(
    rows: DataFrame, lookup_df: DataFrame, key: str, salt_by: str
) -> DataFrame:
    """Left join to ``lookup_df``, which should have at most a few rows per ``key``, with salting.

    Rows are salted by the hash of ``salt_by``, and each lookup row is replicated only for the salt
    values that occur with its key.
    """
    return _salted_join(rows, lookup_df, [key], salt_by, "left")


def _salted_join(
    rows: DataFrame, lookup_df: DataFrame, keys: Sequence[str], salt_by: str, how: str
) -> DataFrame:
    salted_df = derive(rows, salt=f"pmod(xxhash64({salt_by}), {get_salt_count(rows)})")
    replicated_df = salted_df.select(*keys, "salt").distinct().join(lookup_df, [*keys])
    return salted_df.join(replicated_df, [*keys, "salt"], how).drop("salt")


def lookup(
    rows: DataFrame,
    lookup_df: DataFrame,
    key: str,
    salt_by: str,
    source: DataFrame | None = None,
) -> DataFrame:
    """Left join to ``lookup_df``, broadcasting it if it is small and using ``salted_left_join`` otherwise.

    If given, ``source`` is used for the size estimate and must be at least as large as ``lookup_df``.
    """
    hinted_df = broadcast_if_small(lookup_df, source)
    return (
        salted_left_join(rows, lookup_df, key, salt_by)
        if hinted_df is lookup_df
        else rows.join(hinted_df, key, "left")
    )


def salted_inner_join(
    rows: DataFrame, lookup_df: DataFrame, keys: Sequence[str], salt_by: str
) -> DataFrame:
    """Inner join to ``lookup_df`` on ``keys``, broadcasting it if it is small and salting otherwise."""
    hinted_df = broadcast_if_small(lookup_df)
    return (
        _salted_join(rows, lookup_df, keys, salt_by, "inner")
        if hinted_df is lookup_df
        else rows.join(hinted_df, [*keys])
    )


def salt_hot_keys_join(
    rows: DataFrame, lookup_df: DataFrame, key: str, key_counts_df: DataFrame
) -> DataFrame:
    """Like ``salted_left_join``, but salt only hot keys, using the per-key ``rows`` counts in ``key_counts_df``.

    Keys that exceed an even share of the rows are salted by the hash of the numeric, string and timestamp columns.
    There can be at most ``get_salt_count`` such keys, so they are broadcast.
    """
    skew_threshold = (
        key_counts_df.selectExpr("sum(rows)").first()[0] or 0
    ) // get_salt_count(rows) + 1
    hot_keys_df = broadcast(
        key_counts_df.filter(f"rows > {skew_threshold}").selectExpr(
            key, f"rows DIV {skew_threshold} + 1 AS _parts"
        )
    )
    hash_cols = [
        f.name
        for f in rows.schema
        if isinstance(f.dataType, NumericType | StringType | TimestampType)
    ]
    row_hash = f"xxhash64({', '.join(map(identifier, [key, *hash_cols]))})"
    salted_df = derive(
        rows.join(hot_keys_df, key, "left"),
        _salt=f"IF(_parts IS NULL, 0, pmod({row_hash}, _parts))",
    )
    replicated_df = derive(
        lookup_df.join(hot_keys_df, key, "left"),
        _salt="explode(sequence(0L, coalesce(_parts, 1) - 1))",
    )
    return (
        salted_df.drop("_parts")
        .join(replicated_df.drop("_parts"), [key, "_salt"], "left")
        .drop("_salt")
    )


def repartition_by_weight(
    rows: DataFrame,
    key: str,
    weights: Mapping[int, float],
    max_partition_weight: float,
    salt_by: str,
) -> DataFrame:
    """Repartition by the integer ``key``, bin-packing keys into partitions of up to about ``max_partition_weight``.

    Heavier keys are split evenly by the hash of ``salt_by``, and light keys share a partition. Keys missing from
    ``weights`` are assumed to be very light. Unlike adaptive query execution, this can account for the size
    the rows will have downstream.
    """
    bin_capacity = min(
        max_partition_weight,
        sum(weights.values()) / rows.sparkSession.sparkContext.defaultParallelism,
    )
    map_entries = []
    num_partitions = 0
    remaining_capacity = -1.0
    for key_value, weight in sorted(
        weights.items(), key=lambda item: (-item[1], item[0])
    ):
        num_splits = max(math.ceil(weight / max_partition_weight), 1)
        if weight > remaining_capacity:
            num_partitions = num_partitions + num_splits
            remaining_capacity = bin_capacity
        remaining_capacity -= weight
        map_entries.append(
            f"{key_value}L, array({num_partitions - num_splits}, {num_splits})"
        )
    if not map_entries:
        return rows
    partition_range = (
        f"try_element_at(map({', '.join(map_entries)}), CAST({key} AS BIGINT))"
    )
    partition_id = f"coalesce({partition_range}[0] + pmod(hash({salt_by}), {partition_range}[1]), pmod(hash({key}), {num_partitions}))"
    return rows.repartitionById(num_partitions, expr(partition_id))


def add_exclusive_prefix_sum(
    rows: DataFrame,
    group_cols: Sequence[str],
    chunk_expr: str,
    order_by: str,
    value: str,
) -> DataFrame:
    """Add ``before``, the sum of ``value`` over the preceding rows in each row's group.

    ``chunk_expr`` must be non-decreasing in ``order_by`` order. Each window sorts either one chunk of a group
    or the group's chunk totals, never the whole group.
    """
    rows = derive(rows, chunk=chunk_expr)
    group_list = ", ".join(group_cols)
    window_frame = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    chunk_totals_df = aggregate(rows, [*group_cols, "chunk"], total=f"sum({value})")
    offsets_df = derive(
        chunk_totals_df,
        carried=f"sum(total) OVER (PARTITION BY {group_list} ORDER BY chunk {window_frame})",
    ).drop("total")
    chunk_prefix_sum = f"sum({value}) OVER (PARTITION BY {group_list}, chunk ORDER BY {order_by} {window_frame})"
    summed_df = derive(
        rows.join(offsets_df, [*group_cols, "chunk"]),
        before=f"coalesce(carried, 0) + coalesce({chunk_prefix_sum}, 0)",
    )
    return summed_df.drop("chunk", "carried")


def add_global_positions(rows: DataFrame, *order_cols: str) -> DataFrame:
    """Add ``position``, a zero-based global row number by ``order_cols``, materializing the rows to shared storage.

    Each range partition is sorted and numbered independently, and only the partition sizes are collected.
    Tied rows land in the same partition, so add a tiebreaker column if there are many. Sampling the range
    boundaries costs an extra scan of ``rows``.
    """
    sorted_df = rows.repartitionByRange(*order_cols).sortWithinPartitions(*order_cols)
    numbered_df = materialize(
        derive(sorted_df, position="monotonically_increasing_id()")
    )
    partition_id = f"shiftright(position, {_ROW_BITS})"
    partition_sizes = dict(
        numbered_df.selectExpr(f"{partition_id} AS task")
        .groupBy("task")
        .count()
        .collect()
    )
    offsets = accumulate(
        (
            partition_sizes.get(index, 0)
            for index in range(max(partition_sizes, default=0))
        ),
        initial=0,
    )
    offset_expr = (
        f"get(array({', '.join(f'{offset}L' for offset in offsets)}), {partition_id})"
    )
    return derive(
        numbered_df, position=f"{offset_expr} + (position & {2**_ROW_BITS - 1})"
    )


def count_below(bounds: Sequence[float] | Sequence[bytes], value: str) -> str:
    """Build a binary search expression that counts the ascending ``bounds`` less than ``value``; 0 for null."""
    if not bounds:
        return "0"
    bounds_array = f"array({', '.join(f'{bound}L' if isinstance(bound, int) else quote(bound) for bound in bounds)})"
    steps_array = f"array({', '.join(str(1 << power) for power in reversed(range(len(bounds).bit_length())))})"
    return f"aggregate({steps_array}, 0, (below, step) -> below + IF(get({bounds_array}, below + step - 1) < {value}, step, 0))"
