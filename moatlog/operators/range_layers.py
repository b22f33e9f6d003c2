"""Flatten tables of overlapping address ranges into one table of disjoint ranges.

A sweep line over all addresses would run in a single task. Instead, the range endpoints are numbered (coordinate
compression), which turns each range into an interval of positions. Each interval splits into a few segment tree
nodes, and only the highest-priority value of each node is propagated to its elementary intervals. The total work
is O(n log n) regardless of how the ranges overlap.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame

from moatlog.functions.addresses import (
    address_key,
    cidr_bounds,
    cidr_address,
    cidr_prefix_length,
    next_key,
    previous_key,
)
from moatlog.functions.sql import identifier, case_when, struct
from moatlog.operators.frames import (
    aggregate,
    derive,
    derive_without_pushdown,
    materialize,
    select,
    union_all,
)
from moatlog.operators.skew import lookup, get_salt_count, add_global_positions

# Nodes are exploded in tiles of 2 ** _TILE_BITS elementary intervals to spread a wide range across many tasks.
_TILE_BITS = 10


class Layer(NamedTuple):
    """A table that maps address ranges to attribute ``columns``.

    Each row specifies either a ``cidr`` block or an inclusive range from ``first_address`` to ``last_address``.
    Overlaps resolve to the highest ``priority``, with ties broken by the highest column values. For CIDR blocks,
    the ``priority`` expression may reference ``prefix_length``.
    """

    table: DataFrame
    columns: Sequence[str]
    priority: str = "0"

    def bounded(self) -> DataFrame:
        """Return all rows with ``first_key``, ``last_key`` and a ``usable`` flag that marks valid ranges."""
        if "cidr" in self.table.columns:
            cidr_exprs = {
                "_base": address_key(cidr_address("cidr")),
                "prefix_length": cidr_prefix_length("cidr"),
            }
            df, (first, last) = derive_without_pushdown(
                self.table, **cidr_exprs
            ), cidr_bounds("_base", "prefix_length")
            is_valid = "prefix_length <= 4 * (length(first_key) - 1)"
        else:
            df = self.table
            first = address_key("first_address")
            last = address_key("last_address")
            is_valid = "length(first_key) = length(last_key) AND first_key <= last_key"
        return derive(
            derive_without_pushdown(df, first_key=first, last_key=last),
            usable=f"coalesce({is_valid}, FALSE)",
        )

    def unusable(self) -> DataFrame:
        """Return rows with a malformed address, invalid prefix length, reversed bounds or mixed address families."""
        return (
            self.bounded()
            .filter("NOT usable")
            .select(*map(identifier, self.table.columns))
        )


def flatten_layers(layers: Sequence[Layer]) -> DataFrame:
    """Return ``first_key``, ``last_key`` and all layer columns for each maximal address range with constant values.

    A layer's columns are null where it has no matching row, and nulls compare as equal. Addresses not covered
    by any layer are omitted.
    """
    column_names = [column for layer in layers for column in layer.columns]
    if not column_names or len(set(column_names)) < len(column_names):
        raise ValueError(
            f"the layers must give columns of different names, got {column_names}"
        )
    layers_by_alias = {f"layer{index}": layer for index, layer in enumerate(layers)}
    max_priority_aggs = {alias: f"max({alias})" for alias in layers_by_alias}
    candidates = union_all(
        select(
            layer.bounded().filter("usable"),
            start="first_key",
            end=next_key("last_key"),
            **{
                alias: struct(
                    {
                        "_priority": layer.priority,
                        **{name: identifier(name) for name in layer.columns},
                    }
                )
            },
        )
        for alias, layer in layers_by_alias.items()
    )
    ranges = materialize(aggregate(candidates, ["start", "end"], **max_priority_aggs))
    endpoints = add_global_positions(
        select(ranges, point="explode(array(start, end))").distinct(), "point"
    )
    indexed_ranges = lookup(
        ranges, select(endpoints, start="point", low="position"), "start", "end"
    )
    indexed_ranges = lookup(
        indexed_ranges, select(endpoints, end="point", high="position"), "end", "start"
    )

    nodes = aggregate(
        _split_into_tree_nodes(indexed_ranges), ["level", "node"], **max_priority_aggs
    )
    intervals = aggregate(
        _explode_to_intervals(nodes), ["tile", "position"], **max_priority_aggs
    )
    context_expr = struct(
        {
            name: f"{alias}.{identifier(name)}"
            for alias, layer in layers_by_alias.items()
            for name in layer.columns
        }
    )
    return _merge_adjacent_intervals(
        select(intervals, "position", context=context_expr), endpoints
    )


def _split_into_tree_nodes(indexed_ranges: DataFrame) -> DataFrame:
    """Split each half-open range ``[low, high)`` into aligned segment tree nodes, at most two per ``level``."""
    levels = derive(
        indexed_ranges, level="explode(sequence(0, length(bin(high - low)) - 1))"
    )
    level_bounds = derive(
        levels, low="shiftright(low - 1, level) + 1", high="shiftright(high, level)"
    ).filter("low < high")
    unpaired_nodes = f"array({case_when('low % 2 = 1', 'low')}, {case_when('high % 2 = 1', 'high - 1')})"
    return derive(level_bounds, node=f"explode({unpaired_nodes})").filter(
        "node IS NOT NULL"
    )


def _explode_to_intervals(nodes: DataFrame) -> DataFrame:
    """Explode each node into one row per elementary interval that it covers, identified by ``position``."""
    spans = derive(
        nodes, first="shiftleft(node, level)", last="shiftleft(node + 1, level) - 1"
    )
    tiles = derive(
        spans,
        tile=f"explode(sequence(shiftright(first, {_TILE_BITS}), shiftright(last, {_TILE_BITS})))",
    )
    tile_bounds = f"greatest(first, shiftleft(tile, {_TILE_BITS})), least(last, shiftleft(tile + 1, {_TILE_BITS}) - 1)"
    return derive(
        tiles.repartition(get_salt_count(nodes), "tile"),
        position=f"explode(sequence({tile_bounds}))",
    )


def _merge_adjacent_intervals(intervals: DataFrame, endpoints: DataFrame) -> DataFrame:
    """Merge adjacent intervals with equal ``context`` into ranges that extend from one change point to the next."""
    stack_expr = "stack(2, position, context, NULL, position + 1, NULL, context) AS (position, context, earlier)"
    boundary_aggs = {
        name: f"any_value({name}, TRUE)" for name in ("point", "context", "earlier")
    }
    boundaries = aggregate(
        union_all([select(intervals, stack_expr), endpoints]),
        ["position"],
        **boundary_aggs,
    )
    change_points = add_global_positions(
        boundaries.filter("NOT context <=> earlier").select("point", "context"), "point"
    )
    range_ends = select(
        change_points, position="position - 1", last_key=previous_key("point")
    )
    merged = change_points.filter("context IS NOT NULL").join(range_ends, "position")
    return select(merged, "point AS first_key", "last_key", "context.*")
