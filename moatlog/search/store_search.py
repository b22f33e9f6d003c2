"""Run searches against the log store and report scan statistics."""

from __future__ import annotations

import logging
from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame

from moatlog.functions.sql import any_of, explode_matching_names
from moatlog.operators.frames import derive
from moatlog.search.address_index import AddressIndex
from moatlog.search.criteria import Search
from moatlog.search.file_index import FileScanEstimate
from moatlog.search.text_index import TextIndex
from moatlog.sources.log_store import LogStore

INDEXES = {"text": TextIndex, "address": AddressIndex}

_LOG = logging.getLogger(__name__)


class ScanStats(NamedTuple):
    """Files and rows read or skipped by one search, within its datasets and dates. Row counts cover only indexed files."""

    files_read: int
    files_skipped: int
    files_unindexed: int
    rows_read: int
    rows_skipped: int

    def __str__(self) -> str:
        return (
            f"read {self.files_read} files ({self.files_unindexed} without an index) and skipped {self.files_skipped};"
            f" of the indexed rows, read at most {self.rows_read} and skipped {self.rows_skipped}"
        )


class SearchResult(NamedTuple):
    """Matching ``events``, one row per event and ``search_name``, with per-search scan statistics in ``effort``."""

    events: DataFrame
    effort: dict[str, ScanStats]


def search_store(store: LogStore, searches: Mapping[str, Search]) -> SearchResult:
    """Prune files with one query per index for all searches, then filter the remaining files in a single scan.

    Indexes only skip files that cannot match, so the result is the same as that of a full scan.
    """
    parts_by_search = {
        name: set(store.parts_of(search.datasets, search.start, search.end))
        for name, search in searches.items()
    }
    files = store.files(set().union(*parts_by_search.values()))
    estimates: dict[tuple[str, str], FileScanEstimate] = {}
    for index_cls in INDEXES.values():
        for key, estimate in index_cls(store).shares(searches, files).items():
            estimates[key] = min(estimate, estimates.get(key, estimate))

    files_to_scan, scan_stats = set(), {}
    for name, parts in parts_by_search.items():
        in_scope = {
            file: estimates.get((name, file))
            for file, part in files.items()
            if part in parts
        }
        candidates = [
            file
            for file, estimate in in_scope.items()
            if estimate is None or estimate.to_read
        ]
        indexed = [estimate for estimate in in_scope.values() if estimate is not None]
        rows_read = sum(estimate.to_read for estimate in indexed)
        total_rows = sum(estimate.rows for estimate in indexed)
        scan_stats[name] = ScanStats(
            len(candidates),
            len(in_scope) - len(candidates),
            len(in_scope) - len(indexed),
            rows_read,
            total_rows - rows_read,
        )
        _LOG.info("search %s %s", name, scan_stats[name])
        files_to_scan.update(candidates)

    conditions = {name: search.condition for name, search in searches.items()}
    # Spark pushes an OR down to Parquet only if every branch is supported, so also apply the range predicates separately.
    in_range_df = store.read_files(files_to_scan).filter(
        any_of(search.ranges for search in searches.values())
    )
    matched_df = in_range_df.filter(any_of(conditions.values()))
    return SearchResult(
        derive(matched_df, search_name=explode_matching_names(conditions)), scan_stats
    )
