"""Shared SQL expressions and helpers for stored session logs, where each row counts as one session."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame

from moatlog.functions import network
from moatlog.functions.times import HOUR, MINUTE, period_start, utc_date
from moatlog.operators.frames import aggregate, derive, derive_without_pushdown

BYTES = "try_add(sentbyte, rcvdbyte)"
PACKETS = "try_add(sentpkt, rcvdpkt)"
IS_DENIED = "(action <=> 'deny' OR utmaction <=> 'block')"
USER_NAME = "coalesce(srcuser, unauthuser)"
RULE_LABEL = network.rule_label("policyid", "policyname")
# The firewall emits interim reports for long-running sessions; these repeat the session's counters.
IS_INTERIM_REPORT = "(logid <=> '0000000020')"

MINUTE_START = period_start("ts", MINUTE)
HOUR_START = period_start("ts", HOUR)
EVENT_DATE = utc_date("ts")


def total(value: str) -> str:
    """Build a sum expression that returns 0 instead of null when there are no values."""
    return f"coalesce(sum({value}), 0)"


# Metrics common to all dashboard panels.
METRICS = {
    "sessions": "count(*)",
    "bytes": total(BYTES),
    "risk_score": total("crscore"),
}


def with_direction(
    df: DataFrame,
    networks: Iterable[str] = network.INTERNAL_NETWORKS,
    output_col: str = "direction",
    source: str = "srcip",
    destination: str = "dstip",
) -> DataFrame:
    """Add the traffic direction column, treating ``networks`` (names or CIDR blocks) as internal.

    An existing column is left unchanged. A site with its own public IP ranges can therefore call this
    first to override the direction for all downstream reports and detections.
    """
    if output_col in df.columns:
        return df
    networks = list(networks)
    # One address per projection keeps each generated method small enough for the JIT compiler.
    flagged_df = derive_without_pushdown(
        df, _source_inside=network.is_internal(source, networks)
    )
    flagged_df = derive_without_pushdown(
        flagged_df, _destination_inside=network.is_internal(destination, networks)
    )
    flag_cols = ("_source_inside", "_destination_inside")
    return derive(flagged_df, **{output_col: network.direction(*flag_cols)}).drop(
        *flag_cols
    )


def filter_by_direction(sessions: DataFrame, direction: str | None = None) -> DataFrame:
    """Keep sessions with the given direction, or with any non-null direction if none is given."""
    return with_direction(sessions).filter(
        f"direction = '{direction}'" if direction else "direction IS NOT NULL"
    )


def filter_internal_sources(df: DataFrame) -> DataFrame:
    """Keep rows whose ``srcip`` is internal. After an aggregation, the check runs per host rather than per log."""
    return (
        derive_without_pushdown(df, _inside=network.is_internal("srcip"))
        .filter("_inside")
        .drop("_inside")
    )


def pre_aggregate(
    logs: DataFrame, keys: Sequence[str], /, **measures: str
) -> DataFrame:
    """Aggregate by keys that include both addresses, so direction can be derived per address pair afterwards."""
    return aggregate(logs, [*keys, *({"direction"} & set(logs.columns))], **measures)
