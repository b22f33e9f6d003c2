"""DataFrame helpers for building query plans: derived columns, broadcast hints and lineage truncation."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from functools import reduce

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast

from moatlog.functions.sql import all_of, identifier, quote, struct
from moatlog.sources.storage import OwnedFolder, new_scratch_dir, get_shared_dir

BROADCAST_BYTES = 16 * 2**20


def alias_exprs(columns: Mapping[str, str]) -> list[str]:
    return [
        expr if expr == identifier(name) else f"{expr} AS {identifier(name)}"
        for name, expr in columns.items()
    ]


def select(df: DataFrame, /, *kept: str, **columns: str) -> DataFrame:
    """Select the ``kept`` columns, followed by one column per named expression."""
    return df.selectExpr(*kept, *alias_exprs(columns))


def derive(df: DataFrame, /, **columns: str) -> DataFrame:
    """Add or replace a column for each named expression."""
    if columns.keys() & set(df.columns):
        return select(df, **({name: identifier(name) for name in df.columns} | columns))
    return select(df, "*", **columns) if columns else df


def derive_missing(df: DataFrame, /, **columns: str) -> DataFrame:
    """Like ``derive``, but leave existing columns unchanged."""
    existing = set(df.columns)
    return derive(
        df, **{name: expr for name, expr in columns.items() if name not in existing}
    )


def derive_without_pushdown(df: DataFrame, /, **columns: str) -> DataFrame:
    """Add expensive columns while blocking predicate pushdown for filters that reference them.

    Catalyst pushes a filter below a projection by inlining the projected expression, once per
    reference. It cannot do this for a generator's output, while filters on other columns are still
    pushed down to the scan.
    """
    return df.selectExpr("*", f"inline(array({struct(columns)}))")


def coalesce_columns(df: DataFrame, /, **columns: str) -> DataFrame:
    """Like ``derive``, but only fill nulls in columns that already exist."""
    existing = set(df.columns)
    coalesced = {
        name: f"coalesce({identifier(name)}, {expr})"
        for name, expr in columns.items()
        if name in existing
    }
    return derive(df, **(columns | coalesced))


def explode_variants(
    df: DataFrame,
    kept: Iterable[str],
    tag_column: str,
    variants: Mapping[str | int, Mapping[str, str]],
) -> DataFrame:
    """Emit one row per input row and variant in a single scan, with the variant name in ``tag_column``."""
    structs = ", ".join(
        struct({tag_column: quote(name), **columns})
        for name, columns in variants.items()
    )
    return df.selectExpr(*kept, f"inline(array({structs}))")


def aggregate(df: DataFrame, keys: Iterable[str], /, **measures: str) -> DataFrame:
    """Group by the ``keys`` columns and compute named aggregates. Null keys form their own group."""
    return df.groupBy(*keys).agg(*map(F.expr, alias_exprs(measures)))


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by name, keeping duplicates. Missing columns and nested fields are filled with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Equi-join with null-safe equality, keeping only the left side's join keys."""
    right_keys = {key: f"_right_{key}" for key in keys}
    condition = all_of(
        f"{identifier(key)} <=> {identifier(right_key)}"
        for key, right_key in right_keys.items()
    )
    return left.join(right.withColumnsRenamed(right_keys), F.expr(condition), how).drop(
        *right_keys.values()
    )


def estimated_bytes(df: DataFrame) -> int:
    """Return Catalyst's size estimate: the total file size for a scan, or a very large value without statistics."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def broadcast_if_small(df: DataFrame, source: DataFrame | None = None) -> DataFrame:
    """Add a broadcast hint if ``df``, or the ``source`` table it was reduced from, is small.

    Larger tables fall back to a shuffle join, where adaptive query execution handles skewed keys.
    """
    return (
        broadcast(df)
        if estimated_bytes(df if source is None else source) <= BROADCAST_BYTES
        else df
    )


def collect_bounded(df: DataFrame, limit: int, description: str) -> list[Row]:
    """Collect settings or statistics needed to build a plan, raising ``ValueError`` above ``limit`` rows."""
    rows = df.limit(limit + 1).collect()
    if len(rows) > limit:
        raise ValueError(f"expected at most {limit} {description}")
    return rows


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared directory and read it back.

    This truncates the lineage, survives executor loss and gives the planner accurate size statistics.
    """
    return _write_and_reload(df, new_scratch_dir(df.sparkSession))


@contextmanager
def materialized(df: DataFrame) -> Iterator[DataFrame]:
    """Like ``materialize``, but delete the files on exit so that long-running jobs don't leak storage."""
    scratch_dir = OwnedFolder(
        df.sparkSession, get_shared_dir(df.sparkSession), "scratch-"
    )
    try:
        yield _write_and_reload(df, scratch_dir.path)
    finally:
        scratch_dir.remove()


def _write_and_reload(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
