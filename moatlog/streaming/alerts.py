"""Scan alerts: one per host and hour in which the host contacts unusually many internal addresses."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from moatlog.detection.scans import MIN_SCAN_TARGETS
from moatlog.functions.times import HOUR, time_bucket_index
from moatlog.operators.frames import aggregate, derive, select
from moatlog.operators.ranking import top_k
from moatlog.operators.sessions import (
    IS_DENIED,
    EVENT_DATE,
    HOUR_START,
    filter_by_direction,
)
from moatlog.sources.managed import Load, ManagedTable, Part
from moatlog.streaming.runner import PURGE_GRACE_SECONDS, for_each_batch

# Each batch adds a folder of contacts to every affected hour partition; above this limit they are compacted.
MAX_FOLDERS_PER_HOUR = 24

_HOST_HOUR_KEYS = ["srcip", "hour_start", "event_date"]
_COUNTS_SCHEMA = (
    "srcip STRING, hour_start TIMESTAMP, connections BIGINT, denied_connections BIGINT"
)
_COUNT_AGGREGATES = {
    "connections": "sum(connections)",
    "denied_connections": "sum(denied_connections)",
}


class ScanAlerts:
    """Maintains scan alerts. Logs that arrive days late must still be counted, so state never expires.

    State is therefore stored on disk, in a contacts table partitioned by hour. Each batch reads only
    the affected partitions and re-evaluates only the affected hosts.
    """

    def __init__(
        self, spark: SparkSession, root: str, min_targets: int = MIN_SCAN_TARGETS
    ):
        self._min_targets = min_targets
        contacts_schema = f"{_COUNTS_SCHEMA}, dstip STRING, first_received TIMESTAMP, event_date DATE, hour BIGINT"
        alerts_schema = f"{_COUNTS_SCHEMA}, raised_at TIMESTAMP, unique_dests BIGINT, event_date DATE"
        self.contacts = ManagedTable(
            spark, f"{root}/contacts", contacts_schema, ["hour"]
        )
        self.alerts = ManagedTable(
            spark, f"{root}/alerts", alerts_schema, ["event_date"]
        )

    def read(self) -> DataFrame:
        return self.alerts.read().select(
            "srcip", "hour_start", "raised_at", "unique_dests", *_COUNT_AGGREGATES
        )

    def follow(
        self, sessions: DataFrame, checkpoint_dir: str, interval: str | None = None
    ) -> StreamingQuery:
        columns = {
            "hour_start": HOUR_START,
            "event_date": EVENT_DATE,
            "denied": IS_DENIED,
        }
        internal_sessions = select(
            filter_by_direction(sessions, "internal"),
            "srcip",
            "dstip",
            "received_at",
            **columns,
        )
        return for_each_batch(internal_sessions, self._update, checkpoint_dir, interval)

    def _update(self, batch_df: DataFrame, load: Load) -> None:
        """Process a micro-batch. Contacts are committed last, so a replay sees the same state and yields the same alerts."""
        if not self.contacts.pending([load]):
            return
        count_exprs = {
            "connections": "count(*)",
            "denied_connections": "count_if(denied)",
        }
        new_parts = self.contacts.stage(
            _aggregate_contacts(
                batch_df, first_received="min(received_at)", **count_exprs
            )
        )
        if new_parts and self.alerts.pending([load]):
            contacts = self.contacts.read(new_parts)
            if existing_parts := self.contacts.parts_like(new_parts):
                affected_keys = contacts.select(*_HOST_HOUR_KEYS).distinct()
                contacts = contacts.unionByName(
                    self.contacts.read(existing_parts).join(
                        affected_keys, _HOST_HOUR_KEYS, "left_semi"
                    )
                )
            self.alerts.commit_upsert(
                self.alerts.stage(self._alerts(contacts)), _HOST_HOUR_KEYS, loads=[load]
            )
            self.alerts.purge(PURGE_GRACE_SECONDS)
        self.contacts.commit(new_parts, loads=[load])
        self._merge_crowded_hours(new_parts)

    def _merge_crowded_hours(self, new_parts: list[Part]) -> None:
        parts = self.contacts.parts_like(new_parts)
        part_counts = Counter(part.partition for part in parts)
        if parts_to_compact := [
            part for part in parts if part_counts[part.partition] > MAX_FOLDERS_PER_HOUR
        ]:
            merge_exprs = {"first_received": "min(first_received)", **_COUNT_AGGREGATES}
            self.contacts.rewrite(
                lambda contacts: _aggregate_contacts(contacts, **merge_exprs),
                parts_to_compact,
            )
        self.contacts.purge()

    def _alerts(self, contacts: DataFrame) -> DataFrame:
        targets = aggregate(
            contacts, [*_HOST_HOUR_KEYS, "dstip"], raised_at="min(first_received)"
        )
        hourly_df = aggregate(
            contacts,
            _HOST_HOUR_KEYS,
            unique_dests="count(DISTINCT dstip)",
            **_COUNT_AGGREGATES,
        )
        earliest_targets = top_k(
            targets, "raised_at, dstip", self._min_targets, _HOST_HOUR_KEYS
        )
        threshold_crossings = earliest_targets.filter(
            f"place = {self._min_targets}"
        ).select(*_HOST_HOUR_KEYS, "raised_at")
        return threshold_crossings.join(
            hourly_df.filter(f"unique_dests >= {self._min_targets}"), _HOST_HOUR_KEYS
        )


def _aggregate_contacts(rows: DataFrame, **measures: str) -> DataFrame:
    contacts = aggregate(rows, [*_HOST_HOUR_KEYS, "dstip"], **measures)
    return derive(contacts, hour=time_bucket_index("hour_start", HOUR)).hint(
        "rebalance", "hour"
    )
