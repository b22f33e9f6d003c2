"""Ingestion metrics for each landed file: lines loaded into the log store and parse failures."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame

from moatlog.functions.sql import is_in, quote
from moatlog.functions.times import EPOCH
from moatlog.operators.frames import aggregate, select
from moatlog.operators.parsing import DEVICE_CLOCK_FAILURE_CONDITIONS
from moatlog.sources.log_store import LogStore
from moatlog.sources.managed import ManagedTable, Part


def build_failure_conditions(tags: Iterable[str], time_source: str) -> dict[str, str]:
    """Return the SQL condition for each report metric: all lines, each tag, receive-time fallback, and any tag."""
    return {
        "lines": "TRUE",
        **{tag: f"array_contains(tags, {quote(tag)})" for tag in tags},
        "receive_time_used": f"{time_source} = 'received'",
        "tagged": "tags IS NOT NULL",
    }


_KEYS = {
    "file": "origin.file",
    "product": "origin.product",
    "listener": "listener",
    "peer": "log.source.address",
}
_COUNT_CONDITIONS = build_failure_conditions(
    DEVICE_CLOCK_FAILURE_CONDITIONS, "event.time_source"
)


class LoadReport(ManagedTable):
    """A small table under the store root with line counts, failures and latest arrival per file, product and sender.

    Counts are computed from a few columns of the staged events, so nothing is parsed twice and task retries are not
    double-counted. A load that was interrupted and rerun is recorded twice, and only its latest attempt is counted.
    """

    def __init__(self, store: LogStore):
        columns = [
            *(f"{name} STRING" for name in _KEYS),
            *(f"{name} BIGINT" for name in _COUNT_CONDITIONS),
        ]
        schema = ", ".join(
            [*columns, "latest_arrival TIMESTAMP", "loaded_at TIMESTAMP"]
        )
        super().__init__(store.spark, f"{store.root}/_load_report", schema)
        self._store = store

    def record(self, staged_parts: Sequence[Part]) -> None:
        if staged_parts:
            events = select(
                self._store.read(staged_parts),
                "event.created",
                "event.ingested",
                **_KEYS,
                **_COUNT_CONDITIONS,
            )
            counts = {name: f"count_if({name})" for name in _COUNT_CONDITIONS}
            entries = aggregate(
                events,
                _KEYS,
                **counts,
                latest_arrival="max(created)",
                loaded_at="max(ingested)",
            )
            self.commit(self.stage(entries))

    def entries(self) -> DataFrame:
        return _get_latest_attempts(self.read())

    def totals(self, *keys: str) -> DataFrame:
        """Sum the counts, grouped by any subset of ``file``, ``product``, ``listener`` and ``peer``."""
        return aggregate(
            self.entries(), keys, **{name: f"sum({name})" for name in _COUNT_CONDITIONS}
        )

    def latest_arrival(self, listeners: Iterable[str]) -> datetime:
        """Return the latest receive time of these listeners' stored lines, or the Unix epoch if there are none."""
        df = self.read().filter(is_in("listener", listeners))
        return EPOCH + timedelta(
            microseconds=df.selectExpr("unix_micros(max(latest_arrival))").first()[0]
            or 0
        )

    def compact(self) -> None:
        """Compact the small files written by individual loads."""
        if len(self.parts()) > 1:
            self.rewrite(lambda df: _get_latest_attempts(df).hint("rebalance"))


def _get_latest_attempts(df: DataFrame) -> DataFrame:
    value_columns = ", ".join(name for name in df.columns if name not in _KEYS)
    return aggregate(
        df, _KEYS, last=f"max_by(struct({value_columns}), loaded_at)"
    ).select(*_KEYS, "last.*")
