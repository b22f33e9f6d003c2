"""Top-k reports."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from moatlog.operators.frames import derive

DEFAULT_TOP_K = 25


def top_k(
    df: DataFrame, order_by: str, k: int = DEFAULT_TOP_K, per: Sequence[str] = ()
) -> DataFrame:
    """Return the rows in the top ``k`` dense ranks by ``order_by`` per group, with the 1-based rank as ``place``.

    Tied rows share a rank. Spark keeps only each task's local top ``k`` ranks before the shuffle,
    so a very large group is never sent to a single task in full.
    """
    partition_clause = f"PARTITION BY {', '.join(per)}" if per else ""
    return derive(
        df, place=f"dense_rank() OVER ({partition_clause} ORDER BY {order_by})"
    ).filter(f"place <= {k}")
