"""Z-order clustering of stored events by source and destination address, with a zone map for data skipping."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from moatlog.functions.sql import let, struct
from moatlog.functions.times import HOUR, time_bucket_index
from moatlog.jobs.compaction import TARGET_FILE_BYTES, FileLayout, compact
from moatlog.operators.enrich import SIDES
from moatlog.operators.frames import aggregate, derive
from moatlog.operators.skew import count_below
from moatlog.search.criteria import Search
from moatlog.search.file_index import FILE_COLUMNS, FileIndex
from moatlog.sources.log_store import LogStore
from moatlog.sources.managed import Part

ROWS_PER_ZONE = 128
ZONES_PER_GROUP = 128
# Approximate sample size for estimating ranks. Ranks affect only the file layout, never search results.
EVENT_SAMPLE_SIZE = 20_000

_RANK_BITS = 10
_LABEL_PREFIX = "by-address-"


def z_order_value(coordinates: Sequence[str], bits: int) -> str:
    """Interleave the low ``bits`` of the coordinates into a Z-order value, which preserves locality on each axis."""
    point = {
        f"axis{axis_index}": f"CAST({value} AS BIGINT)"
        for axis_index, value in enumerate(reversed(coordinates))
    }
    shifted_bits = (
        f"shiftleft(point.{axis} & {1 << bit}, {bit * (len(point) - 1) + axis_index})"
        for bit in range(bits)
        for axis_index, axis in enumerate(point)
    )
    return let("point", struct(point), " | ".join(shifted_bits))


class AddressIndex(FileIndex):
    """A zone map of the min and max source and destination keys per *zone*, a short range of rows in a file.

    A file is read only if one of its zones can match. Within that file, Parquet skips row groups that cannot match.
    """

    def __init__(
        self,
        store: LogStore,
        rows_per_zone: int = ROWS_PER_ZONE,
        zones_per_group: int = ZONES_PER_GROUP,
    ):
        bounds_ddl = ", ".join(
            f"{side}_{stat} BINARY" for side in SIDES for stat in ("min", "max")
        )
        super().__init__(
            store,
            "_address_index",
            f"row_group BIGINT, rows BIGINT, {bounds_ddl}",
            ("file", "row_group"),
        )
        self._rows_per_zone = rows_per_zone
        self._rows_per_group = rows_per_zone * zones_per_group

    def arrange(
        self, parts: Sequence[Part] | None = None, target_bytes: int = TARGET_FILE_BYTES
    ) -> None:
        """Compact and Z-order ``parts`` of the store, by default those not yet clustered. Call ``update`` afterwards.

        Sorting by one address alone would leave each file spanning the full range of the other. The Z-order uses
        address *ranks* because nearly all traffic is concentrated in a few small networks. The hour of day is a third
        dimension, which takes effect only after each address dimension has been split into 32 rank buckets.
        """
        if parts is None:
            parts = [
                part
                for part in self.store.parts()
                if not FileLayout(_LABEL_PREFIX).holds(part)
            ]
        sample_parts = [
            part for part in parts if not FileLayout(_LABEL_PREFIX).holds(part)
        ] or parts[-1:]
        keys_df = self.store.read(sample_parts).select(
            *(f"{side}_key" for side in SIDES)
        )
        sample = keys_df.sample(
            min(1.0, EVENT_SAMPLE_SIZE / (keys_df.count() + 1)), seed=0
        ).take(2 * EVENT_SAMPLE_SIZE)
        ranks = [
            count_below(_quantile_bounds([row[column] for row in sample]), column)
            for column in keys_df.columns
        ]
        z_value = z_order_value(
            [*ranks, f"pmod({time_bucket_index('event_time', HOUR)}, 24)"], _RANK_BITS
        )
        layout = FileLayout(
            _LABEL_PREFIX,
            {"address_cell": z_value},
            {"parquet.block.row.count.limit": str(self._rows_per_group)},
        )
        compact(
            self.store,
            parts,
            ["address_cell", "event_time"],
            target_bytes=target_bytes,
            layout=layout,
        )

    def serves(self, search: Search) -> bool:
        return bool(search.sources or search.destinations or search.addresses)

    def _summarise(self, events: DataFrame) -> DataFrame:
        row_group = f"IF(startswith(described, '{_LABEL_PREFIX}'), row DIV {self._rows_per_group}, 0)"
        zoned_df = derive(
            events, zone=f"row DIV {self._rows_per_zone}", row_group=row_group
        )
        bounds = {
            f"{side}_{stat}": f"{stat}({side}_key)"
            for side in SIDES
            for stat in ("min", "max")
        }
        return aggregate(
            zoned_df, [*FILE_COLUMNS, "row_group", "zone"], rows="count(*)", **bounds
        ).drop("zone")

    def _assess(self, entries: DataFrame, searches: Sequence[Search]) -> DataFrame:
        def overlaps(side: str, lower: str, upper: str) -> str:
            return f"{side}_max >= {lower} AND {side}_min <= {upper}"

        predicates = {
            f"search{i}": search.address_test(overlaps)
            for i, search in enumerate(searches)
        }
        bounds = {
            f"{side}_{stat}": f"{stat}({side}_{stat})"
            for side in SIDES
            for stat in ("min", "max")
        }
        any_zone_matches = {name: f"bool_or({name})" for name in predicates}
        row_groups_df = aggregate(
            derive(entries, **predicates),
            ["file", "row_group"],
            size="sum(rows)",
            **bounds,
            **any_zone_matches,
        )
        rows_to_read = {
            name: f"IF(bool_or({name}), sum(IF({predicate}, size, 0)), 0)"
            for name, predicate in predicates.items()
        }
        return aggregate(row_groups_df, ["file"], rows="sum(size)", **rows_to_read)


def _quantile_bounds(keys: Sequence[bytes | None]) -> list[bytes]:
    """Return the quantile boundaries of the keys. A hot key spans several quantiles, so it gets its own rank range."""
    sorted_keys = sorted(bytes(key) for key in keys if key is not None)
    return (
        [
            sorted_keys[len(sorted_keys) * quantile >> _RANK_BITS]
            for quantile in range(1, 2**_RANK_BITS)
        ]
        if sorted_keys
        else []
    )
