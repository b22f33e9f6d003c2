"""Base class for data-skipping indexes: sidecar tables that summarise each file in the log store."""

from __future__ import annotations

import hashlib
from abc import ABC, abstractmethod
from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame

from moatlog.operators.frames import derive_without_pushdown
from moatlog.search.criteria import Search
from moatlog.sources.log_store import LogStore
from moatlog.sources.managed import ManagedTable, Part

# Columns that identify an index entry's data file. The file ID comes from the leading hex digits of its path's MD5 hash.
FILE_COLUMNS = ("file", "described", "event_date")
_ID_DIGITS = 15


class FileScanEstimate(NamedTuple):
    """An upper bound (``to_read``) on how many of a file's ``rows`` a search reads; zero if the file cannot match."""

    to_read: int
    rows: int


class FileIndex(ManagedTable, ABC):
    """A data-skipping index, partitioned by the write ID and event date of the store partitions it covers.

    Data files are immutable, so comparing partition names is enough to detect additions and removals. Unindexed files
    are always read, so a stale index slows searches down but never causes missed matches.
    """

    def __init__(
        self, store: LogStore, name: str, columns_ddl: str, sort_columns: Sequence[str]
    ):
        schema = f"file BIGINT, {columns_ddl}, described STRING, event_date DATE"
        super().__init__(
            store.spark, f"{store.root}/{name}", schema, ("described", "event_date")
        )
        self.store = store
        self._order = sort_columns

    @abstractmethod
    def serves(self, search: Search) -> bool:
        """Return whether the index can prune data for this search."""

    @abstractmethod
    def _summarise(self, events: DataFrame) -> DataFrame:
        """Build index entries from events that include ``FILE_COLUMNS`` and ``row``, the row index within the file."""

    @abstractmethod
    def _assess(self, entries: DataFrame, searches: Sequence[Search]) -> DataFrame:
        """Return each ``file`` and its total ``rows``, followed by one column per search with the row count to read."""

    def update(self) -> None:
        """Update the index incrementally, reading only new files and dropping the entries of removed files."""
        store_parts = self.store.parts()
        store_keys = set(map(_store_partition_key, store_parts))
        indexed_keys = set(map(_index_partition_key, self.parts()))
        new_parts = [
            part
            for part in store_parts
            if _store_partition_key(part) not in indexed_keys
        ]
        stale_parts = [
            part
            for part in self.parts()
            if _index_partition_key(part) not in store_keys
        ]
        if new_parts or stale_parts:
            self.commit(self._describe(new_parts) if new_parts else (), stale_parts)
            self.purge()

    def shares(
        self, searches: Mapping[str, Search], files: Mapping[str, Part]
    ) -> dict[tuple[str, str], FileScanEstimate]:
        """Return scan estimates keyed by (search name, file), omitting unsupported searches and unindexed files."""
        supported_searches = {
            name: search for name, search in searches.items() if self.serves(search)
        }
        partition_keys = set(map(_store_partition_key, files.values()))
        parts = [
            part
            for part in self.parts()
            if _index_partition_key(part) in partition_keys
        ]
        if not (supported_searches and parts):
            return {}
        paths_by_id = {_file_id(path): path for path in files}
        return {
            (search_name, paths_by_id[file_id]): FileScanEstimate(to_read, rows)
            for file_id, rows, *counts in self._assess(
                self.read(parts), list(supported_searches.values())
            ).collect()
            if file_id in paths_by_id
            for search_name, to_read in zip(supported_searches, counts)
        }

    def _describe(self, parts: Sequence[Part]) -> list[Part]:
        path_expr = self.store.file_of_row
        events = derive_without_pushdown(
            self.store.read(parts).select(
                "message", "source_key", "destination_key", "event_date"
            ),
            file=f"CAST(conv(left(md5({path_expr}), {_ID_DIGITS}), 16, 10) AS BIGINT)",
            described=f"substring_index(substring_index({path_expr}, '/', 1), '=', -1)",
            row="_metadata.row_index",
        )
        return self.stage(
            self._summarise(events).hint("rebalance", *self.partitions), self._order
        )


def _file_id(path: str) -> int:
    return int(
        hashlib.md5(path.encode(), usedforsecurity=False).hexdigest()[:_ID_DIGITS], 16
    )


def _store_partition_key(part: Part) -> tuple[str, str]:
    return part["write"], part["event_date"]


def _index_partition_key(part: Part) -> tuple[str, str]:
    return part["described"], part["event_date"]
