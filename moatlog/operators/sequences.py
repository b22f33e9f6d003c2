"""Order-dependent operators that tolerate skewed keys.

A plain window would sort all of a key's rows in one task. These operators split the integer ordering
column into blocks and exchange only per-block summaries between tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from moatlog.operators.frames import aggregate, derive, materialize, select, union_all
from moatlog.operators.skew import salted_inner_join


def _block(position: str, block_size: int) -> str:
    """Build the block index expression, which is monotonic. Block 0 spans both sides of zero, which is harmless."""
    return f"(({position}) DIV {block_size})"


def add_previous_position(
    df: DataFrame, keys: Sequence[str], position: str, block_size: int
) -> DataFrame:
    """Add ``previous``, the next lower ``position`` for the same key. Positions must be unique per key.

    The lag is computed within each block first. Only the first and last row of each block are then
    grouped by key, to fill in the values across block boundaries.
    """
    key_list = ", ".join(keys)
    block_window = f"OVER (PARTITION BY {key_list}, _block ORDER BY {position})"
    lagged_df = derive(
        derive(df, _block=_block(position, block_size)),
        previous=f"lag({position}) {block_window}",
        _next=f"lead({position}) {block_window}",
    )
    regrouped_df = derive(
        lagged_df, _block="IF(previous IS NULL OR _next IS NULL, NULL, _block)"
    )
    return derive(
        regrouped_df, previous=f"coalesce(previous, lag({position}) {block_window})"
    ).drop("_block", "_next")


def cumulative_sums_at(
    deltas_df: DataFrame,
    probes_df: DataFrame,
    keys: Sequence[str],
    position: str,
    block_size: int,
) -> DataFrame:
    """Return the inclusive cumulative sum of each value column of ``deltas_df`` at each distinct probe position.

    Each block is seeded with an offset row holding the total of all earlier blocks, then summed independently.
    """
    value_cols = [name for name in deltas_df.columns if name not in (*keys, position)]
    sum_exprs = {name: f"coalesce(sum({name}), 0)" for name in value_cols}
    points_df = union_all(
        [deltas_df, select(probes_df, *keys, position, _probe="TRUE")]
    )
    points_df = aggregate(
        points_df, [*keys, position], _probe="bool_or(_probe)", **sum_exprs
    )
    points_df = derive(materialize(points_df), _block=_block(position, block_size))

    key_list = ", ".join(keys)
    window_frame = "ROWS UNBOUNDED PRECEDING"
    offset_exprs = {
        name: f"sum({name}) OVER (PARTITION BY {key_list} ORDER BY _block {window_frame}) - {name}"
        for name in value_cols
    }
    offsets_df = derive(
        aggregate(points_df, [*keys, "_block"], **sum_exprs), **offset_exprs
    )
    block_window = f"OVER (PARTITION BY {key_list}, _block ORDER BY {position} NULLS FIRST {window_frame})"
    cumulative_df = derive(
        union_all([points_df, offsets_df]),
        **{name: f"sum({name}) {block_window}" for name in value_cols},
    )
    return cumulative_df.filter("_probe").drop("_probe", "_block")


def nearest_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    position: str,
    tolerance: int,
) -> DataFrame:
    """As-of join each left row to the right row with the same key and nearest ``position``, within ``tolerance``.

    Returns the matched left rows, the right side's value columns, and ``offset``, the right position
    minus the left. Ties go to the row that sorts lowest by those value columns.
    To avoid generating all candidate pairs, both sides are unioned and sorted, and each left position
    is compared only with the preceding and following right row.
    """
    left = materialize(left)
    value_cols = [name for name in right.columns if name not in (*keys, position)]
    block_size = 4 * tolerance + 1
    first_block, last_block = (
        _block(f"{position} {sign} {tolerance}", block_size) for sign in "-+"
    )
    blocks_in_range = f"explode(sequence({first_block}, {last_block}))"
    row_struct = f"struct({', '.join(value_cols)}, {position})"
    probes_df = select(
        left, *keys, position, _block=_block(position, block_size), _wanted="TRUE"
    )
    points_df = union_all(
        [
            probes_df,
            select(right, *keys, position, _block=blocks_in_range, _row=row_struct),
        ]
    )
    points_df = aggregate(
        points_df,
        [*keys, "_block", position],
        _wanted="bool_or(_wanted)",
        _row="min(_row)",
    )

    neighbour_exprs = {
        f"_{order}": f"last(_row, TRUE) OVER (PARTITION BY {', '.join(keys)}, _block ORDER BY {position} {order})"
        for order in ("asc", "desc")
    }
    candidates = (
        f"CASE WHEN abs({neighbour}.{position} - {position}) <= {tolerance}"
        f" THEN named_struct('distance', abs({neighbour}.{position} - {position}), 'row', {neighbour}) END"
        for neighbour in neighbour_exprs
    )
    nearest_df = derive(
        derive(points_df, **neighbour_exprs).filter("_wanted"),
        _best=f"least({', '.join(candidates)}).row",
    )
    matched_df = select(
        nearest_df.filter("_best IS NOT NULL"),
        *keys,
        position,
        *(f"_best.{name}" for name in value_cols),
        offset=f"_best.{position} - {position}",
    )
    return salted_inner_join(
        left, materialize(matched_df), [*keys, position], ", ".join(left.columns)
    )
