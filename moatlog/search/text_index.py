"""An inverted index of the byte trigrams of all stored payloads."""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from moatlog.functions.sql import is_in
from moatlog.operators.frames import aggregate, select
from moatlog.search.criteria import Search
from moatlog.search.file_index import FILE_COLUMNS, FileIndex
from moatlog.sources.log_store import LogStore

ROWS_PER_GRANULE = 32
# Sentinel trigram code that covers every row; its postings carry the row counts.
_ALL_ROWS_MASK = -1
_BYTES_AT_ONCE = 4 * 2**20


def required_trigrams(search: Search) -> list[int]:
    """Return the codes of the trigrams that every match must contain. CRC-32 is collision-free on three-byte inputs."""
    terms = [term.encode().lower() for term in search.terms]
    return sorted(
        {
            zlib.crc32(term[offset : offset + 3])
            for term in terms
            for offset in range(len(term) - 2)
        }
    )


class TextIndex(FileIndex):
    """A trigram index. Each posting is a bitmap of which of the 64 granules in a file's ``stripe`` contain a trigram.

    A large file contains nearly every common trigram, so postings are intersected per granule (a few consecutive rows).
    A file is read only if one granule contains all trigrams of the required terms. Postings are sorted by trigram, so
    a search reads little of the index. Terms shorter than three bytes and excluded terms cannot be used for pruning.
    """

    def __init__(self, store: LogStore, rows_per_granule: int = ROWS_PER_GRANULE):
        columns_ddl = "trigram BIGINT, stripe BIGINT, granules BIGINT, rows BIGINT"
        super().__init__(
            store, "_text_index", columns_ddl, ("trigram", "file", "stripe")
        )
        self._rows_per_granule = rows_per_granule

    def serves(self, search: Search) -> bool:
        return bool(required_trigrams(search))

    def _summarise(self, events: DataFrame) -> DataFrame:
        payloads_df = select(
            events,
            *FILE_COLUMNS,
            granule=f"row DIV {self._rows_per_granule}",
            payload="CAST(coalesce(message, '') AS BINARY)",
        )
        postings_df = payloads_df.mapInArrow(_make_postings_udf(), self.schema)
        return aggregate(
            postings_df,
            [*FILE_COLUMNS, "trigram", "stripe"],
            granules="bit_or(granules)",
            rows="sum(rows)",
        )

    def _assess(self, entries: DataFrame, searches: Sequence[Search]) -> DataFrame:
        trigrams_by_search = {
            f"search{i}": required_trigrams(search) for i, search in enumerate(searches)
        }
        postings_df = entries.filter(
            is_in(
                "trigram", sorted({_ALL_ROWS_MASK}.union(*trigrams_by_search.values()))
            )
        ).distinct()
        any_granule_matches = {
            name: f"count_if({is_required}) = {len(codes)} AND bit_and(IF({is_required}, granules, -1)) <> 0"
            for name, codes in trigrams_by_search.items()
            for is_required in [is_in("trigram", codes)]
        }
        stripes_df = aggregate(
            postings_df, ["file", "stripe"], size="sum(rows)", **any_granule_matches
        )
        rows_to_read = {
            name: f"IF(bool_or({name}), sum(size), 0)" for name in trigrams_by_search
        }
        return aggregate(stripes_df, ["file"], rows="sum(size)", **rows_to_read)


def _make_postings_udf() -> (
    Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]
):
    """Return a ``mapInArrow`` function that pre-aggregates each chunk of a stripe's rows into postings.

    This saves Spark from grouping one row per payload byte. The functions are nested so that they are pickled by
    value and executors do not need this package installed.
    """

    def compute_trigram_bitmaps(
        payloads: Sequence[bytes], granules: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        sizes = np.fromiter(map(len, payloads), np.int64, len(payloads))
        text = np.frombuffer(b"".join([*payloads, b"  "]).lower(), np.uint8).astype(
            np.int32
        )
        packed = (
            text[:-2] << 22
            | text[1:-1] << 14
            | text[2:] << 6
            | np.repeat(granules.astype(np.int32), sizes)
        )
        # No trigram starts in the last two bytes of a payload.
        for offset_from_end in (1, 2):
            packed[(np.cumsum(sizes) - offset_from_end)[sizes >= offset_from_end]] = -1
        packed.sort()
        packed = packed[np.diff(packed, prepend=np.int32(-1)) != 0].astype(np.int64)
        group_starts = np.flatnonzero(np.diff(packed >> 6, prepend=-1))
        codes = [
            zlib.crc32(trigram.to_bytes(3))
            for trigram in (packed[group_starts] >> 6).tolist()
        ]
        bitmaps = np.bitwise_or.reduceat(1 << (packed & 63), group_starts)
        return np.array([*codes, _ALL_ROWS_MASK]), np.append(
            bitmaps, np.bitwise_or.reduce(1 << granules)
        )

    def build_postings(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            file_ids = batch["file"].to_numpy()
            granules = batch["granule"].to_numpy()
            chunk_ids = (
                np.cumsum(pc.binary_length(batch["payload"]).to_numpy(), dtype=np.int64)
                // _BYTES_AT_ONCE
            )
            boundaries = (
                np.flatnonzero(
                    np.diff(file_ids) | np.diff(granules >> 6) | np.diff(chunk_ids)
                )
                + 1
            )
            for start, end in pairwise([0, *boundaries.tolist(), len(batch)]):
                codes, bitmaps = compute_trigram_bitmaps(
                    batch["payload"][start:end].to_pylist(), granules[start:end] & 63
                )
                file_id, write_id, event_date = (
                    pa.repeat(batch[name][start], len(codes)) for name in FILE_COLUMNS
                )
                yield pa.record_batch(
                    {
                        "file": file_id,
                        "trigram": codes,
                        "stripe": np.full(len(codes), granules[start] >> 6),
                        "granules": bitmaps,
                        "rows": pa.array(
                            np.full(len(codes), end - start),
                            mask=codes != _ALL_ROWS_MASK,
                        ),
                        "described": write_id,
                        "event_date": event_date,
                    }
                )

    return build_postings
