"""Rollup table storage, with incremental merges and upserts of minute-level aggregates."""

from __future__ import annotations

from collections.abc import Collection, Sequence
from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from moatlog.functions.sql import is_in, case_when
from moatlog.functions.times import utc_date
from moatlog.operators.filters import filter_time
from moatlog.operators.frames import derive
from moatlog.operators.lookups import Lookups
from moatlog.operators.rollups import (
    RollupSpec,
    enrich_rollup,
    merge_stats,
    build_rollup,
)
from moatlog.sources.managed import Load, ManagedTable, Part

# Late-data window: a minute is finalized this long after it starts.
LOOKBACK = timedelta(minutes=5)
# Interval between refresh runs.
REFRESH_INTERVAL = timedelta(minutes=2)
# A day with more folders than this is fully compacted on its next update.
MAX_FOLDERS_PER_DAY = 60
# Load label under which commits record the latest recomputed minute, in epoch seconds.
_RECOMPUTED_LABEL = "recomputed minutes"


class RollupTable(ManagedTable):
    """Enriched rollup rows, partitioned by period and day. Only affected days are rewritten.

    Within a day, the ``final_before=<t>`` partition holds minutes before epoch second ``t`` that
    were finalized at write time, and the null partition holds those still open. Incremental updates
    therefore rewrite a few open minutes instead of the whole day, while corrections can still update any minute.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        rollup: RollupSpec,
        lookups: Lookups = Lookups(),
    ):
        partition_columns = (
            *rollup.folders,
            rollup.period_column,
            "day",
            "final_before",
        )
        super().__init__(
            spark,
            root,
            f"{rollup.schema}, day DATE, final_before BIGINT",
            partition_columns,
        )
        self.rollup = rollup
        self._lookups = lookups

    def accumulate(
        self,
        sessions: DataFrame,
        loads: Sequence[Load],
        since: datetime | None = None,
        final_before: datetime | None = None,
        stale: Collection[Part] = (),
    ) -> None:
        """Merge the session aggregates into the table, unless all ``loads`` are already committed.

        Finalized partitions are left in place unless late logs overlap them. ``since`` guarantees that the logs
        contain no earlier minute, which avoids scanning those partitions. ``stale`` parts are removed in the
        same commit.
        """
        if not self.pending(loads):
            return
        new_parts = self._stage_groups(
            build_rollup(sessions, self.rollup, self._lookups), final_before
        )
        if affected_parts := set(self._parts_met_by(new_parts, since)).difference(
            stale
        ):
            affected_days = set(map(_get_day_partition, affected_parts))
            to_merge = [
                part for part in new_parts if _get_day_partition(part) in affected_days
            ]
            merged = self._stage_groups(
                merge_stats(self.read([*to_merge, *affected_parts]), self.rollup),
                final_before,
            )
            self.discard(to_merge)
            new_parts = [
                *merged,
                *(
                    part
                    for part in new_parts
                    if _get_day_partition(part) not in affected_days
                ),
            ]
        self.commit(new_parts, [*affected_parts, *stale], loads)

    def upsert(
        self,
        sessions: DataFrame,
        since: datetime | None = None,
        final_before: datetime | None = None,
    ) -> None:
        """Aggregate ``sessions``, replacing stored rows with matching keys and inserting the rest."""
        new_parts = self._stage_groups(
            build_rollup(sessions, self.rollup, self._lookups), final_before
        )
        latest_minute = (
            self.read(new_parts)
            .selectExpr("coalesce(unix_seconds(max(minute_start)), -1)")
            .first()[0]
        )
        if affected_parts := self._parts_met_by(new_parts, since):
            unmatched_df = self._filed(
                self.without_keys(affected_parts, new_parts, self.rollup.keys),
                final_before,
            )
            new_parts += self.stage(unmatched_df, ["minute_start"])
        self.commit(
            new_parts,
            affected_parts,
            self.pending([Load(_RECOMPUTED_LABEL, latest_minute)]),
        )

    def recomputed_through(self) -> datetime | None:
        """Return the latest minute written by ``upsert``.

        Up to that minute, the table may include logs that are not tracked by any load.
        """
        epoch_seconds = self.last_sequence(_RECOMPUTED_LABEL)
        return (
            None
            if epoch_seconds is None
            else datetime.fromtimestamp(epoch_seconds, UTC)
        )

    def refresh(
        self, sessions: DataFrame, as_of: datetime, lookback: timedelta = LOOKBACK
    ) -> None:
        """Recompute the minutes from ``as_of - lookback`` through ``as_of`` to include late-arriving logs."""
        start = (as_of - lookback).replace(second=0, microsecond=0)
        self.upsert(
            filter_time(sessions, start, as_of, "ts"), since=start, final_before=start
        )

    def _parts_met_by(
        self, new_parts: Sequence[Part], since: datetime | None
    ) -> list[Part]:
        """Return the stored parts to rewrite for the days covered by ``new_parts``.

        These are the open parts and any finalized parts that may share a minute with ``new_parts``.
        If a day exceeds ``MAX_FOLDERS_PER_DAY``, all of its parts are returned for compaction.
        """
        parts_by_day: dict[str, list[Part]] = {
            _get_day_partition(part): [] for part in new_parts
        }
        for part in self.parts():
            parts_by_day.get(_get_day_partition(part), []).append(part)
        prunable = [
            part
            for parts in parts_by_day.values()
            if len(parts) <= MAX_FOLDERS_PER_DAY
            for part in parts
        ]
        pruned = {part for part in prunable if part["final_before"] is not None}
        if since is not None:
            pruned = {
                part
                for part in pruned
                if int(part["final_before"]) <= since.timestamp()
            }
        elif pruned:
            minute_expr = "unix_seconds(minute_start)"
            days_to_check = set(map(_get_day_partition, pruned))
            minutes_df = (
                self.read(
                    part
                    for part in new_parts
                    if _get_day_partition(part) in days_to_check
                )
                .selectExpr(minute_expr)
                .distinct()
            )
            pruned -= set(
                self.parts_where(
                    is_in(
                        minute_expr, [seconds for (seconds,) in minutes_df.collect()]
                    ),
                    sorted(pruned),
                )
            )
        return [
            part
            for parts in parts_by_day.values()
            for part in parts
            if part not in pruned
        ]

    def _stage_groups(
        self, aggregates_df: DataFrame, final_before: datetime | None
    ) -> list[Part]:
        """Enrich and stage the aggregates.

        Rebalance by day before enrichment, while rows are narrow, unless enrichment would shuffle them again.
        """
        locations = (
            None if self._lookups.geo_ranges is None else self._lookups.locations
        )
        if self._lookups.locating_shuffles:
            enriched_df = self._filed(
                enrich_rollup(aggregates_df, self.rollup, locations), final_before
            )
        else:
            enriched_df = enrich_rollup(
                self._filed(aggregates_df, final_before), self.rollup, locations
            )
        return self.stage(enriched_df, ["minute_start"])

    def _filed(self, rows: DataFrame, final_before: datetime | None) -> DataFrame:
        cutoff_seconds = int(
            (final_before or datetime.min.replace(tzinfo=UTC)).timestamp()
        )
        final_before_expr = case_when(
            f"unix_seconds(minute_start) < {cutoff_seconds}", f"{cutoff_seconds}L"
        )
        with_partition_columns = derive(
            rows, day=utc_date("minute_start"), final_before=final_before_expr
        )
        return with_partition_columns.hint("rebalance", *self.rollup.folders, "day")


def _get_day_partition(part: Part) -> str:
    return part.partition.rpartition("/")[0]


def get_arrival_minute_range(sessions: DataFrame) -> tuple[datetime, datetime] | None:
    return get_minute_range(sessions, "received_at")


def get_minute_range(
    sessions: DataFrame, time: str
) -> tuple[datetime, datetime] | None:
    """Return the min and max of the ``time`` column, truncated to the minute, or None if it has no values."""
    bounds = sessions.selectExpr(
        f"unix_seconds(min({time}))", f"unix_seconds(max({time}))"
    ).first()
    if bounds[0] is None:
        return None
    first_minute, last_minute = (
        datetime.fromtimestamp(seconds, UTC).replace(second=0) for seconds in bounds
    )
    return first_minute, last_minute
