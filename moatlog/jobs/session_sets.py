"""Session ID sets per firewall, direction and hour, used for exact distinct session counts over any period.

IDs are bucketed into *pages* of 32,768. Firewalls assign IDs sequentially, so a busy hour produces a few dense pages,
which are stored as bitmaps. Sparse pages, such as those holding long-running sessions, are stored as offset lists,
because a bitmap takes 4 KB regardless of its cardinality.
"""

from __future__ import annotations

from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from moatlog.functions.sql import all_of, any_of, quote
from moatlog.functions.times import EPOCH, to_utc, utc_midnight
from moatlog.jobs.stored_traffic import Backlog
from moatlog.operators.frames import (
    aggregate,
    derive,
    explode_variants,
    materialize,
    materialized,
    select,
    union_all,
)
from moatlog.operators.sessions import EVENT_DATE, HOUR_START, with_direction
from moatlog.sources.managed import Load, ManagedTable, Part

ALL_DIRECTIONS = "any"
# Pages with at least this many IDs are stored as bitmaps.
BITMAP_THRESHOLD = 256
# Approximate maximum number of IDs per task. Unioning lists or building bitmaps sorts one row per ID.
IDS_PER_TASK = 1_000_000

_PAGE_BITS = 15
# Size of a bitmap during a sort, measured in single-ID rows.
_BITMAP_WEIGHT = 32
_PAGE_KEYS = ("event_date", "hour_start", "devname", "direction", "page")
_PERIOD_STARTS = {"hour": "hour_start", "day": utc_midnight("event_date")} | {
    unit: utc_midnight(f"trunc(event_date, '{unit}')") for unit in ("week", "month")
}


@dataclass(frozen=True)
class Period:
    """The hour-aligned range ``[start, end)``, optionally grouped by UTC hour, day, week or month via ``each``."""

    start: datetime | None = None
    end: datetime | None = None
    each: str | None = None

    def __post_init__(self) -> None:
        if any(
            (to_utc(bound) - EPOCH) % timedelta(hours=1)
            for bound in (self.start, self.end)
            if bound
        ):
            raise ValueError(
                f"a period begins and ends on the hour, got {self.start} to {self.end}"
            )
        if self.each not in _PERIOD_STARTS and (self.each or not self.start):
            raise ValueError(
                f"a period has a start, or is cut by one of {list(_PERIOD_STARTS)}"
            )

    @property
    def condition(self) -> str:
        bounds = ((">=", self.start), ("<", self.end))
        return all_of(
            f"hour_start {op} {quote(bound)}" for op, bound in bounds if bound
        )

    def touches(self, day: str) -> bool:
        first = self.start or datetime.min
        last = self.end - timedelta.resolution if self.end else datetime.max
        return (
            to_utc(first).date().isoformat() <= day <= to_utc(last).date().isoformat()
        )


class SessionSets(ManagedTable):
    """Hourly session ID sets. Each page has a ``bitmap`` row, an ``offsets`` row, or both, in which case IDs may overlap.

    Each row also stores its log count in ``logs``. Logs without a session ID go to the null page. ``folders`` lists
    additional string columns of the logs to partition and group by.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        bitmap_threshold: int = BITMAP_THRESHOLD,
        folders: Sequence[str] = (),
    ):
        base_schema = (
            "hour_start TIMESTAMP, devname STRING, direction STRING, page BIGINT,"
            " logs BIGINT, offsets ARRAY<SMALLINT>, bitmap BINARY, event_date DATE"
        )
        schema = ", ".join([base_schema, *(f"{name} STRING" for name in folders)])
        super().__init__(spark, root, schema, [*folders, "event_date"])
        self._is_long = f"size(offsets) >= {bitmap_threshold}"
        self._folders = folders
        self._page = [*folders, *_PAGE_KEYS]

    def add(
        self, sessions: DataFrame, loads: Sequence[Load], stale: Collection[Part] = ()
    ) -> None:
        """Merge the logs from ``loads``, including late arrivals, into the hourly sets unless already committed."""
        if not self.pending(loads):
            return
        with materialized(self._lists(sessions)) as offsets_df:
            sparse_df, dense_df = self._short_and_long(offsets_df)
            bitmaps_df = _offsets_to_bitmaps(
                _repartition_by_weight(
                    dense_df, _compute_total_weight(dense_df), self._page
                ),
                self._page,
            )
            self.merge(union_all([sparse_df, bitmaps_df]), self._combine, loads, stale)

    def count(
        self, periods: Mapping[str, Period], backlog: Backlog | None = None
    ) -> DataFrame:
        """Count ``logs`` and distinct ``sessions`` per period, firewall and direction, plus an ``ALL_DIRECTIONS`` total.

        If the table's ``backlog`` is given, the result is computed as if it had already been applied.
        """
        parts = backlog.sound if backlog else self.parts()
        hourly_df = self.read(
            part
            for part in parts
            if any(period.touches(part["event_date"]) for period in periods.values())
        )
        period_filter = any_of(period.condition for period in periods.values())
        hourly_df = hourly_df.filter(period_filter)
        if backlog and backlog.loads:
            hourly_df = union_all(
                [
                    hourly_df,
                    materialize(self._lists(backlog.sessions).filter(period_filter)),
                ]
            )
        # Each set is counted twice per period: for its own direction and for ALL_DIRECTIONS.
        hourly_df = _repartition_by_weight(
            hourly_df,
            2 * len(periods) * _compute_total_weight(hourly_df),
            [*self._folders, "devname", "page"],
        )
        variants = {
            name: {
                "period_start": _PERIOD_STARTS.get(period.each) or quote(period.start),
                "inside": period.condition,
            }
            for name, period in periods.items()
        }
        exploded_df = explode_variants(
            hourly_df, hourly_df.columns, "period", variants
        ).filter("inside")
        exploded_df = derive(
            exploded_df, direction=f"explode(array(direction, {quote(ALL_DIRECTIONS)}))"
        )

        keys = ["period", "period_start", *self._folders, "devname", "direction"]
        merged_df = union_all(
            [
                _union_offset_lists(exploded_df, [*keys, "page"]),
                _union_bitmaps(exploded_df, [*keys, "page"]),
            ]
        )
        set_aggs = {name: f"any_value({name}, TRUE)" for name in ("offsets", "bitmap")}
        pages_df = aggregate(merged_df, [*keys, "page"], logs="sum(logs)", **set_aggs)
        bitmap_byte = (
            "CAST(conv(hex(substring(bitmap, place DIV 8 + 1, 1)), 16, 10) AS INT)"
        )
        offsets_not_in_bitmap = f"filter(offsets, place -> bitmap IS NULL OR getbit({bitmap_byte}, place % 8) = 0)"
        page_cardinality = f"coalesce(bitmap_count(bitmap), 0) + coalesce(array_size({offsets_not_in_bitmap}), 0)"
        return aggregate(
            pages_df, keys, logs="sum(logs)", sessions=f"sum({page_cardinality})"
        )

    def _lists(self, sessions: DataFrame) -> DataFrame:
        ids_df = select(
            with_direction(sessions),
            *self._folders,
            "devname",
            "direction",
            event_date=EVENT_DATE,
            hour_start=HOUR_START,
            page=f"shiftright(sessionid, {_PAGE_BITS})",
            place=f"CAST(sessionid & {2**_PAGE_BITS - 1} AS SMALLINT)",
        )
        return aggregate(
            ids_df, self._page, logs="count(*)", offsets="collect_set(place)"
        )

    def _combine(self, df: DataFrame) -> DataFrame:
        df = _repartition_by_weight(df, _compute_total_weight(df), self._page)
        sparse_df, dense_df = self._short_and_long(_union_offset_lists(df, self._page))
        return union_all(
            [
                sparse_df,
                _union_bitmaps(
                    union_all([df, _offsets_to_bitmaps(dense_df, self._page)]),
                    self._page,
                ),
            ]
        )

    def _short_and_long(self, offsets_df: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split into sparse pages, which stay offset lists, and dense pages, which are converted to bitmaps."""
        return offsets_df.filter(f"NOT {self._is_long}"), offsets_df.filter(
            self._is_long
        )


def _compute_total_weight(sets_df: DataFrame) -> int:
    return (
        sets_df.selectExpr(
            f"sum(greatest(coalesce(array_size(offsets), {_BITMAP_WEIGHT}), 1))"
        ).first()[0]
        or 0
    )


def _repartition_by_weight(
    sets_df: DataFrame, total_weight: int, keys: Sequence[str]
) -> DataFrame:
    """Repartition by ``keys`` so that each task handles about ``IDS_PER_TASK`` IDs.

    An ID takes two bytes in a list but over a hundred once exploded, so partitions sized by input bytes are too large.
    This shuffle replaces the one that grouping by ``keys``, or a superset of them, would need anyway.
    """
    return sets_df.repartition(total_weight // IDS_PER_TASK + 1, *keys)


def _offsets_to_bitmaps(offsets_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    ids_df = select(offsets_df, *keys, "logs", place="explode(offsets)")
    return aggregate(ids_df, [*keys, "logs"], bitmap="bitmap_construct_agg(place)")


def _union_offset_lists(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    ids_df = select(
        df.filter("bitmap IS NULL"),
        *keys,
        "logs",
        "posexplode_outer(offsets) AS (number, place)",
    )
    return aggregate(
        ids_df, keys, logs="sum(IF(number > 0, 0, logs))", offsets="collect_set(place)"
    )


def _union_bitmaps(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    return aggregate(
        df.filter("bitmap IS NOT NULL"),
        keys,
        logs="sum(logs)",
        bitmap="bitmap_or_agg(bitmap)",
    )
