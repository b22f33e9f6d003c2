"""Expire stored logs according to a per-dataset retention policy."""

from __future__ import annotations

import re
from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field
from datetime import date, timedelta

from pyspark.sql import DataFrame

from moatlog.functions.sql import case, full_match, is_in
from moatlog.functions.text import wildcard_pattern
from moatlog.operators.frames import aggregate, derive, select, union_all
from moatlog.sources.log_store import LogStore
from moatlog.sources.managed import ManagedTable, Part

# Retention in days per dataset: shortest for high-volume session logs, longest for the system event audit trail.
DEFAULT_RETENTION_DAYS = {
    "fgt.traffic": 15,
    "fgt.utm": 30,
    "fgt.event": 90,
    **{
        pattern: 30
        for listener in ("edr", "mail", "agent")
        for pattern in (listener, f"{listener}.*")
    },
}


@dataclass(frozen=True)
class RetentionPolicy:
    """Retention periods by dataset. The first pattern that matches the full name applies; ``*`` is a wildcard."""

    days_by_dataset: Mapping[str, int] = field(
        default_factory=DEFAULT_RETENTION_DAYS.copy
    )
    default_days: int = 365

    def __post_init__(self) -> None:
        if min([self.default_days, *self.days_by_dataset.values()]) < 1:
            raise ValueError("logs must be kept for at least one day")

    def days(self, dataset: str) -> int:
        matches = (
            days
            for pattern, days in self.days_by_dataset.items()
            if re.fullmatch(wildcard_pattern(pattern), dataset)
        )
        return next(matches, self.default_days)

    def days_expression(self, dataset: str) -> str:
        branches = (
            (full_match(dataset, wildcard_pattern(pattern)), str(days))
            for pattern, days in self.days_by_dataset.items()
        )
        return case(branches, str(self.default_days))


def expire_logs(store: LogStore, policy: RetentionPolicy, as_of: date) -> list[Part]:
    """Drop the date partitions that lie entirely outside their dataset's retention period, and return their parts.

    Row counts are recorded for ``build_retention_report``, and no log data is rewritten. Orphaned files from earlier
    runs are not deleted; use ``store.leftovers()`` to list them.
    """
    cutoff_dates = {
        folder: as_of - timedelta(days=policy.days(name))
        for folder, name in store.dataset_names().items()
    }
    expired_parts = [
        part
        for part in store.parts()
        if part["event_date"] < cutoff_dates[part["dataset"]].isoformat()
    ]
    if expired_parts:
        expiry_table = _get_expiry_table(store)
        expiry_table.commit(
            expiry_table.stage(_count_events_per_load(store.read(expired_parts)))
        )
        store.commit(retired=expired_parts)
        store.purge()
    return expired_parts


def get_expired_dates(store: LogStore, datasets: Iterable[str]) -> set[tuple[str, str]]:
    """Return the (dataset, date) pairs with expired events in these datasets, even if late data has since arrived."""
    expiry_table = _get_expiry_table(store)
    if not expiry_table.parts():
        return set()
    dates_df = (
        expiry_table.read()
        .filter(is_in("dataset", datasets))
        .selectExpr("dataset", "CAST(event_date AS STRING)")
    )
    return set(map(tuple, dates_df.distinct().collect()))


def build_retention_report(store: LogStore, policy: RetentionPolicy) -> DataFrame:
    """Return the retention period and the row counts before and after expiry for each dataset and date ever stored."""
    counts_df = union_all(
        [
            derive(_count_events_per_load(store.read()), kept="events"),
            _get_expiry_table(store).read(),
        ]
    )
    # Deduplicate by load: an interrupted expiry can leave a load in both the store and the expiry table, or recorded twice.
    loads_df = aggregate(
        counts_df,
        ["dataset", "event_date", "load_id"],
        events="max(events)",
        kept="max(kept)",
    )
    retention_df = derive(loads_df, retention_days=policy.days_expression("dataset"))
    keys = ["dataset", "event_date", "retention_days"]
    return aggregate(
        retention_df,
        keys,
        rows_before="sum(events)",
        rows_after="coalesce(sum(kept), 0)",
    )


def _get_expiry_table(store: LogStore) -> ManagedTable:
    schema = "dataset STRING, event_date DATE, load_id STRING, events BIGINT"
    return ManagedTable(store.spark, f"{store.root}/_expired", schema)


def _count_events_per_load(events: DataFrame) -> DataFrame:
    keys_df = select(events, "data_stream.dataset", "event_date", "load_id")
    return aggregate(keys_df, keys_df.columns, events="count(*)")
