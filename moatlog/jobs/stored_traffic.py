"""Read traffic events from the log store as session logs for downstream summary tables."""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame

from moatlog.jobs.retention import get_expired_dates
from moatlog.operators.frames import derive
from moatlog.operators.session_logs import TRAFFIC_DATASETS, to_session_logs
from moatlog.sources.log_store import LogStore
from moatlog.sources.managed import Load, ManagedTable, Part

_LOG = logging.getLogger(__name__)


class Backlog(NamedTuple):
    """A table's unprocessed ``sessions`` and their ``loads``.

    They are added to the still-valid parts in ``sound`` and replace the parts in ``stale``.
    """

    sessions: DataFrame
    loads: list[Load]
    sound: list[Part]
    stale: list[Part]


class StoredTraffic:
    """Session logs with their ``dataset`` and stored ``direction``, which is derived from the site's networks."""

    def __init__(self, store: LogStore, datasets: Sequence[str] = TRAFFIC_DATASETS):
        self.store, self.datasets = store, datasets

    def on_dates(self, date_filter: Callable[[str], bool]) -> DataFrame:
        """Return the session logs for matching dates. Raises ``ValueError`` if any of those dates has expired logs."""
        if expired_dates := sorted(
            {
                day
                for _, day in get_expired_dates(self.store, self.datasets)
                if date_filter(day)
            }
        ):
            raise ValueError(
                f"logs of {expired_dates[0]} have expired, so only whole minutes of that date can be charted"
            )
        parts = [
            part
            for part in self.store.parts()
            if part["dataset"] in self.datasets and date_filter(part["event_date"])
        ]
        return self._sessions(self.store.read(parts))

    def backlog(
        self, table: ManagedTable, get_partition_key: Callable[[Part], tuple[str, str]]
    ) -> Backlog:
        """Return the logs that ``table`` has not processed yet.

        Each part of ``table`` must cover a single (dataset, date), as returned by ``get_partition_key``. Backfilled
        dates are recomputed, except those with expired events, which keep their totals and only receive new lines.
        """
        expired_partitions = get_expired_dates(self.store, self.datasets)

        def can_recompute(dataset: str, day: str) -> bool:
            if (dataset, day) in expired_partitions:
                _LOG.warning(
                    "%s ignores the backfill of %s on %s, which has expired",
                    table.root,
                    dataset,
                    day,
                )
            return (dataset, day) not in expired_partitions

        while True:
            version, parts = table.snapshot()
            events_df, loads, backfilled_partitions = self.store.changes(
                table, self.datasets, can_recompute
            )
            # Retry after a concurrent update, which would leave the parts and the backlog inconsistent.
            if table.snapshot()[0] == version:
                break
        stale_parts = [
            part for part in parts if get_partition_key(part) in backfilled_partitions
        ]
        return Backlog(
            self._sessions(events_df),
            loads,
            sorted(set(parts).difference(stale_parts)),
            stale_parts,
        )

    def _sessions(self, events_df: DataFrame) -> DataFrame:
        return to_session_logs(
            derive(events_df, direction="stream.direction"),
            None,
            "dataset",
            "direction",
        )
