"""The contact graph table: connection statistics per source and destination IP address."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from moatlog.functions.addresses import is_address
from moatlog.functions.times import utc_date
from moatlog.operators.frames import aggregate, derive, derive_without_pushdown
from moatlog.operators.sessions import BYTES, IS_DENIED, total
from moatlog.sources.managed import Load, ManagedTable, Part

_DAY_PREFIX = "day "
_EDGE_KEYS = ("srcip", "dstip")
_EDGE_SCHEMA = (
    "srcip STRING, dstip STRING, first_seen TIMESTAMP, last_seen TIMESTAMP,"
    " connections BIGINT, denied_connections BIGINT, bytes BIGINT"
)


class ContactGraph(ManagedTable):
    """A directed graph with one edge per (source, destination) pair of valid IP addresses.

    New edges are appended to partitions by arrival ``day``. Once these are as large as the merged graph in the
    null partition, they are compacted into it, which keeps the total cost of all loads linear in their edge count.
    """

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root, f"{_EDGE_SCHEMA}, day DATE", ["day"])

    def edges(self) -> DataFrame:
        return (
            _merge_edges(self.read()) if self._appended() else self.read().drop("day")
        )

    def loaded_days(self) -> list[date]:
        """Return the arrival dates that have contributed edges. More logs for these dates can be loaded at any time."""
        return [
            date.fromisoformat(source.removeprefix(_DAY_PREFIX))
            for source in self.loaded_sources()
            if source.startswith(_DAY_PREFIX)
        ]

    def load(self, sessions: DataFrame, loads: Sequence[Load]) -> None:
        """Add the sessions from ``loads`` unless already loaded, recording their arrival dates in the same commit."""
        if self.pending(loads):
            staged_parts = self.stage(
                _build_daily_edges(derive(sessions, day=utc_date("received_at")))
            )
            self.commit(
                staged_parts,
                loads=[
                    *loads,
                    *self.pending(
                        Load(_DAY_PREFIX + part["day"]) for part in staged_parts
                    ),
                ],
            )
        if (appended_parts := self._appended()) and 2 * self.usage(appended_parts)[
            1
        ] >= self.usage(self.parts())[1]:
            self.rewrite(
                lambda existing_df: derive(
                    _merge_edges(existing_df), day="CAST(NULL AS DATE)"
                )
            )
            self.purge()

    def _appended(self) -> list[Part]:
        return [part for part in self.parts() if part["day"]]


def _build_daily_edges(sessions: DataFrame) -> DataFrame:
    edges = aggregate(
        sessions,
        ["day", *_EDGE_KEYS],
        first_seen="min(ts)",
        last_seen="max(ts)",
        connections="count(*)",
        denied_connections=f"count_if({IS_DENIED})",
        bytes=total(BYTES),
    )
    return (
        derive_without_pushdown(edges, valid=" AND ".join(map(is_address, _EDGE_KEYS)))
        .filter("valid")
        .drop("valid")
    )


def _merge_edges(edges: DataFrame) -> DataFrame:
    sums = {
        name: f"sum({name})" for name in ("connections", "denied_connections", "bytes")
    }
    return aggregate(
        edges,
        _EDGE_KEYS,
        first_seen="min(first_seen)",
        last_seen="max(last_seen)",
        **sums,
    )
