"""Traffic charts for any period, served from day, hour and minute rollups, with raw logs read only at the boundaries.

The one-minute rollup has about two dozen dimensions, so downsampling it would barely reduce its size. The hour and day
tiers instead store per-panel totals for every item, which keeps top-k results exact for any period.
"""

from __future__ import annotations

import hashlib
from collections.abc import Collection, Iterable, Mapping, Sequence
from datetime import datetime, timedelta
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from moatlog.functions.sql import any_of, explode_matching_names, is_in, quote
from moatlog.functions.times import (
    DAY,
    EPOCH,
    HOUR,
    MINUTE,
    to_utc,
    period_start,
    utc_date,
    utc_hour,
)
from moatlog.jobs.rollup_table import LOOKBACK, RollupTable, get_arrival_minute_range
from moatlog.jobs.session_store import SessionStore
from moatlog.jobs.stored_traffic import Backlog, StoredTraffic
from moatlog.operators.frames import (
    aggregate,
    derive,
    explode_variants,
    select,
    union_all,
)
from moatlog.operators.lookups import Lookups
from moatlog.operators.ranking import DEFAULT_TOP_K, top_k
from moatlog.operators.rollups import (
    DIRECTION_ROLLUP,
    EXACT_SUM_TYPE,
    MEASURES,
    filter_forwarded,
)
from moatlog.operators.sessions import filter_by_direction
from moatlog.sources.landing import read_new_session_logs
from moatlog.sources.managed import ManagedTable, Part

# Panels that show a dimension's top-k values. 'actions' and 'timeline' show every (action, utmaction) pair.
RANKED_PANELS = ("srcip", "dstip", "user_name", "service")
# Sentinel bucket width that selects raw logs instead of a rollup tier.
RAW_LOG_WIDTH = 0

_ITEM_KEYS = ("direction", "panel", "item", "action", "utmaction")
_MEASURE_TYPES = {
    "sessions": "BIGINT",
    "bytes": EXACT_SUM_TYPE,
    "with_bytes": "BIGINT",
    "risk_score": EXACT_SUM_TYPE,
}
_SUMMED_MEASURES = {name: f"sum({name})" for name in _MEASURE_TYPES}


class BucketSpan(NamedTuple):
    """The time range ``[start, end)``, aligned to buckets of ``width`` seconds."""

    width: int
    start: datetime
    end: datetime

    @property
    def condition(self) -> str:
        return f"instant >= {quote(self.start)} AND instant < {quote(self.end)}"

    def touches(self, day: str) -> bool:
        return (
            self.start.date().isoformat()
            <= day
            <= (self.end - timedelta.resolution).date().isoformat()
        )


def split_into_spans(
    start: datetime, end: datetime, widths: Sequence[int] = (DAY, HOUR, MINUTE)
) -> list[BucketSpan]:
    """Split a period into the coarsest buckets that fit, with finer ones at the edges and raw logs for the remainder."""
    start, end = to_utc(start), to_utc(end)
    if start >= end:
        return []
    if not widths:
        return [BucketSpan(RAW_LOG_WIDTH, start, end)]
    step = timedelta(seconds=widths[0])
    finer_widths = widths[1:]
    aligned_start = start + (EPOCH - start) % step
    aligned_end = end - (end - EPOCH) % step
    if aligned_start >= aligned_end:
        return split_into_spans(start, end, finer_widths)
    return [
        *split_into_spans(start, aligned_start, finer_widths),
        BucketSpan(widths[0], aligned_start, aligned_end),
        *split_into_spans(aligned_end, end, finer_widths),
    ]


class RollupTier(ManagedTable):
    """Totals per panel and item, in buckets of ``width`` seconds starting at ``instant``.

    Each day is sub-partitioned by ``basis``, a digest of the one-minute rollup part paths it was built from.
    """

    def __init__(self, spark: SparkSession, root: str, width: int):
        columns = [
            *(f"{name} STRING" for name in _ITEM_KEYS),
            *(f"{name} {data_type}" for name, data_type in _MEASURE_TYPES.items()),
        ]
        schema = f"instant TIMESTAMP, {', '.join(columns)}, day DATE, basis STRING"
        super().__init__(spark, root, schema, ("day", "basis"))
        self.width = width

    def current_parts(self, digests: Mapping[str, str]) -> list[Part]:
        """Return the parts whose ``basis`` matches the given digest for their day."""
        return [
            part for part in self.parts() if digests.get(part["day"]) == part["basis"]
        ]

    def outdated(self, digests: Mapping[str, str]) -> dict[str, str]:
        current_days = {part["day"] for part in self.current_parts(digests)}
        return {
            day: digest for day, digest in digests.items() if day not in current_days
        }

    def replace_days(self, source_df: DataFrame, digests: Mapping[str, str]) -> None:
        bucketed_df = derive(source_df, instant=period_start("instant", self.width))
        totals_df = derive(
            aggregate(bucketed_df, ["instant", *_ITEM_KEYS], **_SUMMED_MEASURES),
            day=utc_date("instant"),
        )
        map_entries = ", ".join(
            f"DATE {quote(day)}, {quote(digest)}" for day, digest in digests.items()
        )
        staged_parts = self.stage(
            derive(totals_df, basis=f"map({map_entries})[day]").hint(
                "rebalance", "day"
            ),
            ["panel", "instant"],
        )
        self.commit(
            staged_parts, [part for part in self.parts() if part["day"] in digests]
        )


class TieredRollup:
    """Stored logs, their one-minute rollup, and the hour and day tiers in ``tier_dir``."""

    def __init__(
        self, logs: SessionStore | StoredTraffic, minutes: RollupTable, tier_dir: str
    ):
        self.logs, self.minutes = logs, minutes
        self.hours = RollupTier(minutes.spark, f"{tier_dir}/hours", HOUR)
        self.days = RollupTier(minutes.spark, f"{tier_dir}/days", DAY)

    def update(self) -> None:
        """Rebuild both tiers for only the days whose minute rollup changed, regardless of which job changed it."""
        parts = self.minutes.parts()
        digests = _compute_daily_digests(parts)
        if stale_days := self.hours.outdated(digests):
            self.hours.replace_days(self._minute_rows(parts, stale_days), stale_days)
        if stale_days := self.days.outdated(digests):
            self.days.replace_days(
                self.hours.read(self.hours.current_parts(stale_days)), stale_days
            )

    def panels(
        self,
        periods: Mapping[str, tuple[datetime, datetime]],
        k: int = DEFAULT_TOP_K,
        backlog: Backlog | None = None,
    ) -> DataFrame:
        """Return sessions, bytes and risk score per panel item, direction and named period (end exclusive).

        Ranked panels keep the top ``k`` items by session count. Stale days in a tier fall back to the minute rollup.
        If the minute rollup's ``backlog`` is given, the result is computed as if it had already been applied.
        """
        spans_by_period = {
            name: split_into_spans(*period) for name, period in periods.items()
        }
        minute_parts = backlog.sound if backlog else self.minutes.parts()

        def filter_spans(*widths: int) -> dict[str, list[BucketSpan]]:
            return {
                name: [span for span in spans if span.width in widths]
                for name, spans in spans_by_period.items()
            }

        dfs = [
            _explode_by_period(
                self._rows(width, filter_spans(width), minute_parts),
                filter_spans(width),
            )
            for width in (DAY, HOUR, MINUTE, RAW_LOG_WIDTH)
        ]
        if backlog and backlog.loads:
            dfs.append(
                _explode_by_period(
                    _logs_to_panel_rows(backlog.sessions),
                    filter_spans(DAY, HOUR, MINUTE),
                )
            )
        totals_df = aggregate(
            union_all(dfs), ["period", *_ITEM_KEYS], **_SUMMED_MEASURES
        )
        is_ranked = is_in("panel", RANKED_PANELS)
        top_items_df = top_k(
            totals_df.filter(is_ranked),
            "sessions DESC, item",
            k,
            per=["period", "direction", "panel"],
        )
        return select(
            union_all([totals_df.filter(f"NOT {is_ranked}"), top_items_df]),
            "period",
            *_ITEM_KEYS,
            "sessions",
            **{name: f"try_cast({name} AS BIGINT)" for name in ("bytes", "risk_score")},
            avg_bytes="try_divide(CAST(bytes AS DOUBLE), with_bytes)",
        )

    def _rows(
        self,
        width: int,
        spans_by_period: Mapping[str, Sequence[BucketSpan]],
        minute_parts: Sequence[Part],
    ) -> DataFrame:
        """Return panel totals in buckets of at most ``width`` seconds for the days that overlap the spans."""

        def overlaps_spans(day: str | None) -> bool:
            return day is not None and any(
                span.touches(day)
                for spans in spans_by_period.values()
                for span in spans
            )

        if width == RAW_LOG_WIDTH:
            return _logs_to_panel_rows(self.logs.on_dates(overlaps_spans))
        digests = _compute_daily_digests(
            part for part in minute_parts if overlaps_spans(part["day"])
        )
        if width == MINUTE:
            return self._minute_rows(minute_parts, digests)
        tier = self.days if width == DAY else self.hours
        tier_df = tier.read(tier.current_parts(digests))
        stale_days = tier.outdated(digests)
        return (
            union_all([tier_df, self._minute_rows(minute_parts, stale_days)])
            if stale_days
            else tier_df
        )

    def _minute_rows(self, parts: Iterable[Part], days: Collection[str]) -> DataFrame:
        minutes_df = self.minutes.read(part for part in parts if part["day"] in days)
        measures = {
            "bytes": "stats.bytes_sum",
            "with_bytes": "stats.bytes_count",
            "risk_score": "stats.crscore_sum",
        }
        return _explode_by_panel(derive(minutes_df, instant="minute_start", **measures))


class TrafficTieredRollup(TieredRollup):
    """Tiered rollup over the typed session logs in a ``SessionStore``."""

    @classmethod
    def in_folder(
        cls, spark: SparkSession, root: str, lookups: Lookups = Lookups()
    ) -> TrafficTieredRollup:
        minutes = RollupTable(spark, f"{root}/minutes", DIRECTION_ROLLUP, lookups)
        return cls(SessionStore(spark, f"{root}/logs"), minutes, root)

    def load(self, landing_dir: str) -> None:
        """Ingest new session logs from ``landing_dir``. Each table tracks its own progress, so runs are idempotent."""
        self.logs.append(
            *read_new_session_logs(self.logs.spark, landing_dir, self.logs)
        )
        sessions, loads = read_new_session_logs(
            self.logs.spark, landing_dir, self.minutes
        )
        if arrival_range := get_arrival_minute_range(sessions):
            self.minutes.accumulate(
                sessions, loads, final_before=arrival_range[-1] - LOOKBACK
            )
        self.update()


def _explode_by_period(
    df: DataFrame, spans_by_period: Mapping[str, Sequence[BucketSpan]]
) -> DataFrame:
    """Emit each row once per ``period`` that has a span containing it."""
    conditions = {
        name: any_of(span.condition for span in spans)
        for name, spans in spans_by_period.items()
    }
    return select(
        df.filter(any_of(conditions.values())),
        *_ITEM_KEYS,
        *_MEASURE_TYPES,
        period=explode_matching_names(conditions),
    )


def _compute_daily_digests(minute_parts: Iterable[Part]) -> dict[str, str]:
    paths_by_day: dict[str, list[str]] = {}
    for part in minute_parts:
        paths_by_day.setdefault(part["day"], []).append(part.path)
    return {
        day: hashlib.blake2b(repr(paths).encode(), digest_size=8).hexdigest()
        for day, paths in paths_by_day.items()
        if day
    }


def _logs_to_panel_rows(sessions: DataFrame) -> DataFrame:
    measures = {
        "sessions": "CAST(sessionid IS NOT NULL AS BIGINT)",
        "bytes": f"CAST(coalesce({MEASURES['bytes']}, 0) AS {EXACT_SUM_TYPE})",
        "with_bytes": f"CAST({MEASURES['bytes']} IS NOT NULL AS BIGINT)",
        "risk_score": f"CAST(coalesce(crscore, 0) AS {EXACT_SUM_TYPE})",
    }
    return _explode_by_panel(
        derive(
            filter_by_direction(filter_forwarded(sessions)), instant="ts", **measures
        )
    )


def _explode_by_panel(df: DataFrame) -> DataFrame:
    """Emit each row once per panel it contributes to."""
    null_string = "CAST(NULL AS STRING)"
    action_cols = {"action": "action", "utmaction": "utmaction"}
    panels = {
        "actions": {"item": null_string, **action_cols},
        "timeline": {"item": utc_hour("instant"), **action_cols},
        **{
            name: {"item": name, **dict.fromkeys(action_cols, null_string)}
            for name in RANKED_PANELS
        },
    }
    exploded_df = explode_variants(
        df, ["instant", "direction", *_MEASURE_TYPES], "panel", panels
    )
    return exploded_df.filter("item IS NOT NULL OR panel = 'actions'")
