"""The log store: common-schema events from all products, partitioned by dataset and event date."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Sequence
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from moatlog.functions.addresses import address_key, pack_key
from moatlog.functions.sql import full_match, is_in, quote
from moatlog.functions.text import wildcard_pattern
from moatlog.functions.times import to_utc, utc_date
from moatlog.operators.filters import in_minute_range
from moatlog.operators.frames import coalesce_columns, union_all
from moatlog.schema import EVENT_DDL
from moatlog.sources.landing import IncrementalBatch
from moatlog.sources.managed import Load, ManagedTable, Part
from moatlog.sources.storage import unique_name

# Dataset names come partly from log text. Names that are unsafe in a partition path are replaced by their hash.
_SAFE_PARTITION_PATTERN = r"[A-Za-z0-9_.-]{1,100}"
_HASH_SEPARATOR = "~"
# Spark exposes these only as session configs. For duplicate JSON keys the last value must be used, and shredding
# would lose the distinction between 3 and 3.0.
_VARIANT_SETTINGS = {
    "spark.sql.variant.allowDuplicateKeys": "true",
    "spark.sql.variant.inferShreddingSchema": "false",
}
# Labels writes that replace existing events, whose values may have changed.
_REVISION_MARKER = "revised"


class ChangeBatch(NamedTuple):
    """An ``IncrementalBatch`` whose rows include all events of the ``revised`` (dataset, date) partitions."""

    rows: DataFrame
    loads: list[Load]
    revised: set[tuple[str, str]]


class LogStore(ManagedTable):
    """Column ``dataset`` names an event's folder; ``data_stream.dataset`` always holds the exact name.

    ``load_id`` tells which append brought an event, and stays with it through compaction and backfills. ``origin``
    tells where its line came from and holds the text before the payload, so that the line can be processed again.
    ``source_key`` and ``destination_key`` hold both addresses by value. Two columns are read only on request:
    ``typed`` vendor fields, and ``json``, a JSON payload with its nesting and types.
    """

    # A hash of the stream labels clusters each stream and sorts much faster than the labels themselves.
    ORDER = ("stream_id", "event_time")
    FILING_COLUMNS = (
        "origin",
        "json",
        "source_key",
        "destination_key",
        "stream_id",
        "load_id",
        "dataset",
        "event_date",
    )
    # Raw lines rarely repeat, so dictionaries don't help, and no filter can use min/max stats across all vendor fields.
    WRITER_OPTIONS = {
        **{
            f"parquet.enable.dictionary#{column}": "false"
            for column in ("message", "event.original", "origin.header")
        },
        **{
            f"parquet.column.statistics.enabled#fields.key_value.{leaf}": "false"
            for leaf in ("key", "value")
        },
        "parquet.size.statistics.enabled": "false",
    }

    def __init__(self, spark: SparkSession, root: str):
        schema = (
            f"{EVENT_DDL}, origin STRUCT<product: STRING, file: STRING, byte_offset: BIGINT, header: STRING>,"
            " source_key BINARY, destination_key BINARY, stream_id BIGINT, load_id STRING, dataset STRING,"
            " event_date DATE"
        )
        super().__init__(spark, root, schema, ("dataset", "event_date"))
        for setting, value in _VARIANT_SETTINGS.items():
            spark.conf.set(setting, value)

    def stage_events(self, events: DataFrame) -> list[Part]:
        """Stage events, clustered by stream labels within each file. The input should be partitioned by date.

        The write is labelled with the newly assigned ``load_id``, or as a revision if the events already have one.
        """
        dataset_col = "data_stream.dataset"
        load_id = unique_name()
        sides = [side for side in ("source", "destination") if side in events.columns]
        sides_with_ip = [
            side for side in sides if "ip" in events.schema[side].dataType.names
        ]
        keyed_events = coalesce_columns(
            events,
            **{
                f"{side}_key": pack_key(address_key(f"{side}.ip"))
                for side in sides_with_ip
            },
            stream_id="xxhash64(CAST(stream AS STRING))",
            load_id=quote(load_id),
            dataset=f"IF({full_match(dataset_col, _SAFE_PARTITION_PATTERN)}, {dataset_col}, concat({quote(_HASH_SEPARATOR)}, sha2({dataset_col}, 256)))",
            event_date=utc_date("event_time"),
        )
        return self.stage(
            keyed_events,
            self.ORDER,
            f"{_REVISION_MARKER if 'load_id' in events.columns else load_id}-",
        )

    def append(self, events: DataFrame, loads: Iterable[Load]) -> None:
        """Append the events from ``loads``, unless those loads are already committed."""
        if pending := self.pending(loads):
            self.commit(self.stage_events(events.drop("load_id")), loads=pending)

    def dataset_names(self) -> dict[str, str]:
        """Map each ``dataset`` partition value to the exact dataset name."""
        hashed_parts = [
            part for part in self.parts() if part["dataset"].startswith(_HASH_SEPARATOR)
        ]
        exact_names = (
            self.read(hashed_parts)
            .select("dataset", "data_stream.dataset")
            .distinct()
            .collect()
            if hashed_parts
            else ()
        )
        return {part["dataset"]: part["dataset"] for part in self.parts()} | dict(
            exact_names
        )

    def scan(
        self,
        datasets: Sequence[str] = ("*",),
        start: datetime | None = None,
        end: datetime | None = None,
        columns: StructType | None = None,
    ) -> DataFrame:
        """Read events whose dataset matches a pattern, from the minute of ``start`` through the minute of ``end``.

        ``*`` is the only wildcard. Partitions of other datasets and dates are pruned.
        """
        return self.read(self.parts_of(datasets, start, end), columns).filter(
            scan_predicate(datasets, start, end)
        )

    def parts_of(
        self,
        datasets: Sequence[str] = ("*",),
        start: datetime | None = None,
        end: datetime | None = None,
    ) -> list[Part]:
        """Return the parts that ``scan`` reads after partition pruning."""
        pattern = _datasets_regex(datasets)
        start_date, end_date = (
            to_utc(ts).date().isoformat()
            for ts in (start or datetime.min, end or datetime.max)
        )
        return [
            part
            for part in self.parts()
            if start_date <= part["event_date"] <= end_date
            and (
                re.fullmatch(pattern, part["dataset"])
                or part["dataset"].startswith(_HASH_SEPARATOR)
            )
        ]

    def undelivered(
        self, table: ManagedTable, datasets: Sequence[str]
    ) -> IncrementalBatch:
        """Return the events in ``datasets`` that the downstream ``table`` has not consumed yet.

        The table keeps one high-water mark per dataset: the last store version it consumed. Only parts written
        since then are read, and old events rewritten by a compaction or backfill are filtered out.
        """
        return IncrementalBatch(
            *self.changes(table, datasets, can_recount=lambda dataset, day: False)[:2]
        )

    def changes(
        self,
        table: ManagedTable,
        datasets: Sequence[str],
        can_recount: Callable[[str, str], bool],
    ) -> ChangeBatch:
        """Like ``undelivered``, but return backfilled date partitions in full where ``can_recount`` is true."""
        version, parts = self.snapshot()
        # Identify the store by its first write, which is stable if the store moves or its path is spelled differently.
        first_part = next(
            (min(added) for added, _ in self.commits_between(-1, version) if added),
            None,
        )
        dfs, loads, revised = [], [], set()
        for dataset in sorted(set(datasets)) if first_part else ():
            source, dataset_parts = f"{dataset} of {first_part['write']}", {
                part for part in parts if part["dataset"] == dataset
            }
            if (last_version := table.last_sequence(source)) is None:
                # Tables from earlier releases track individual appends instead of a high-water mark.
                dfs.append(
                    self.read(dataset_parts).filter(
                        f"NOT {is_in('load_id', table.loaded_sources())}"
                    )
                )
            else:
                added, backfilled_dates = self._written_between(
                    last_version, version, dataset
                )
                recompute_dates = {
                    day for day in backfilled_dates if can_recount(dataset, day)
                }
                recompute_parts = {
                    part
                    for part in dataset_parts
                    if part["event_date"] in recompute_dates
                }
                is_new_append = is_in("load_id", sorted(set(map(_label, added))))
                dfs.append(
                    self.read(added & (dataset_parts - recompute_parts)).filter(
                        is_new_append
                    )
                )
                dfs += [self.read(recompute_parts)] if recompute_parts else []
                revised.update((dataset, day) for day in recompute_dates)
            loads.append(
                Load(
                    source, version, after=-1 if last_version is None else last_version
                )
            )
        return ChangeBatch(
            union_all(dfs or [self.read(())]), table.pending(loads), revised
        )

    def _written_between(
        self, after: int, through: int, dataset: str
    ) -> tuple[set[Part], set[str]]:
        """Return all parts added in this version range, and the dates of ``dataset`` that its backfills read or wrote."""
        written_parts, backfilled_dates = set(), set()
        for added, removed in self.commits_between(after, through):
            written_parts |= added
            if _REVISION_MARKER in map(_label, added):
                backfilled_dates.update(
                    part["event_date"]
                    for part in added | removed
                    if part["dataset"] == dataset
                )
        return written_parts, backfilled_dates


def _label(part: Part) -> str:
    return part["write"].partition("-")[0]


def listener_dataset_patterns(listeners: Iterable[str]) -> list[str]:
    """Return wildcard patterns that match all datasets of the given listeners."""
    return [
        pattern for listener in listeners for pattern in (listener, f"{listener}.*")
    ]


def scan_predicate(
    datasets: Sequence[str], start: datetime | None, end: datetime | None
) -> str:
    """Build the SQL predicate that ``LogStore.scan`` uses to filter events."""
    return f"{full_match('data_stream.dataset', _datasets_regex(datasets))} AND {in_minute_range(start, end)}"


def _datasets_regex(datasets: Sequence[str]) -> str:
    return "|".join(map(wildcard_pattern, datasets))
