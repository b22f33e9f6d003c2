"""Traffic charts and exact session counts, maintained incrementally from the log store and kept past its retention.

Both summaries live under the store's root and process each stored line from either firewall exactly once. Queries
always return current results: unprocessed lines and backfilled dates are read directly from the store. A lagging
summary is therefore slower but still correct, provided it is updated before the logs expire.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame

from moatlog.jobs.load_report import LoadReport
from moatlog.jobs.rollup_table import LOOKBACK, RollupTable
from moatlog.jobs.rollup_tiers import RANKED_PANELS, TieredRollup
from moatlog.jobs.session_sets import Period, SessionSets
from moatlog.jobs.stored_traffic import Backlog, StoredTraffic
from moatlog.operators.ranking import DEFAULT_TOP_K
from moatlog.operators.rollups import DIRECTION_ROLLUP, MEASURES
from moatlog.sources.log_store import LogStore

# Only the columns the panels need. Partitioned by dataset because datasets have different retention periods.
_PANEL_ROLLUP = replace(
    DIRECTION_ROLLUP,
    dimensions=("dataset", "direction", *RANKED_PANELS, "action", "utmaction"),
    measures={name: MEASURES[name] for name in ("bytes", "crscore")},
    folders=("dataset",),
    located={},
)


def apply_backlog(
    rollup_table: RollupTable, traffic: StoredTraffic, backlog: Backlog
) -> None:
    """Merge a backlog into a rollup, partitioning the open minutes near the latest arrival apart from finalized ones."""
    if backlog.loads:
        latest_arrival = LoadReport(traffic.store).latest_arrival(
            name.partition(".")[0] for name in traffic.datasets
        )
        watermark = latest_arrival.replace(second=0, microsecond=0) - LOOKBACK
        rollup_table.accumulate(
            backlog.sessions, backlog.loads, final_before=watermark, stale=backlog.stale
        )


class StoreCharts:
    """Minute, hour and day rollups. Partial minutes at period boundaries are read directly from the log store."""

    def __init__(self, store: LogStore):
        root = f"{store.root}/_charts"
        self._traffic = StoredTraffic(store)
        self._minutes = RollupTable(store.spark, f"{root}/minutes", _PANEL_ROLLUP)
        self._tiers = TieredRollup(self._traffic, self._minutes, root)
        self.tables = (self._minutes, self._tiers.hours, self._tiers.days)

    def update(self) -> None:
        apply_backlog(self._minutes, self._traffic, self._backlog())
        self._tiers.update()

    def panels(
        self, periods: Mapping[str, tuple[datetime, datetime]], k: int = DEFAULT_TOP_K
    ) -> DataFrame:
        """See ``TieredRollup.panels``. Period boundaries on dates with expired logs must be minute-aligned."""
        return self._tiers.panels(periods, k, self._backlog())

    def _backlog(self) -> Backlog:
        return self._traffic.backlog(
            self._minutes, lambda part: (part["dataset"], part["day"])
        )


class StoreSessions:
    """Session ID sets per dataset, firewall, direction and hour."""

    def __init__(self, store: LogStore):
        self._traffic = StoredTraffic(store)
        self._sets = SessionSets(
            store.spark, f"{store.root}/_sessions", folders=["dataset"]
        )
        self.tables = (self._sets,)

    def update(self) -> None:
        backlog = self._backlog()
        self._sets.add(backlog.sessions, backlog.loads, backlog.stale)

    def count(self, periods: Mapping[str, Period]) -> DataFrame:
        """See ``SessionSets.count``. The result also includes each firewall's ``dataset``."""
        return self._sets.count(periods, self._backlog())

    def _backlog(self) -> Backlog:
        return self._traffic.backlog(
            self._sets, lambda part: (part["dataset"], part["event_date"])
        )


SUMMARIES = {"charts": StoreCharts, "sessions": StoreSessions}
