"""Match IP addresses to their containing CIDR blocks using equi-joins.

A plain ``BETWEEN`` join would compare every log row with every block.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import count
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from moatlog.functions.addresses import (
    address_key,
    cidr_bounds,
    cidr_address,
    cidr_prefix_length,
)
from moatlog.functions.sql import case, first_non_null, identifier
from moatlog.operators.frames import (
    aggregate,
    collect_bounded,
    derive,
    derive_without_pushdown,
    materialize,
    select,
)
from moatlog.operators.skew import salted_left_join, salt_hot_keys_join

ADDRESS_BITS = {4: 32, 6: 128}
BROADCAST_ROWS = 1_000_000
# A bucket holds at most 2 ** _BUCKET_BITS blocks.
_BUCKET_BITS = 4
# Each tier's row budget is _ROWS_PER_BLOCK bucket rows per block, with a minimum of _BASE_ROW_BUDGET.
_ROWS_PER_BLOCK = 8
_BASE_ROW_BUDGET = 100_000


class PrefixTier(NamedTuple):
    """The blocks of one address family and prefix length range, bucketed by their first ``digits`` hex digits."""

    family: int
    level: int
    longest: int
    digits: int
    rows: int


def _with_prefix_length(blocks: DataFrame) -> DataFrame:
    """Add ``_family`` and ``_length``, and drop rows whose ``cidr`` has an invalid prefix length."""
    with_length = derive_without_pushdown(
        blocks,
        _family="IF(contains(cidr, ':'), 6, 4)",
        _length=cidr_prefix_length("cidr"),
    )
    return with_length.filter(
        f"_length <= IF(_family = 6, {ADDRESS_BITS[6]}, {ADDRESS_BITS[4]})"
    )


def _add_range_bounds(blocks: DataFrame) -> DataFrame:
    """Add the family, prefix length and address keys ``_first`` and ``_last``, and drop rows with an invalid ``cidr``."""
    keyed = derive_without_pushdown(
        _with_prefix_length(blocks), _base=address_key(cidr_address("cidr"))
    ).filter("_base IS NOT NULL")
    first, last = cidr_bounds("_base", "_length")
    return derive(keyed, _first=first, _last=last)


def _count_by_prefix_length(blocks: DataFrame) -> dict[int, dict[int, int]]:
    """Count blocks by address family and prefix length."""
    counts_df = aggregate(
        _with_prefix_length(blocks.select("cidr")),
        ["_family", "_length"],
        blocks="count(*)",
    )
    counts: dict[int, dict[int, int]] = {family: {} for family in ADDRESS_BITS}
    for family, length, num_blocks in collect_bounded(
        counts_df, sum(ADDRESS_BITS.values()) + 2, "prefix lengths"
    ):
        counts[family][length] = num_blocks
    return counts


def plan_bucket_tiers(family: int, counts: Mapping[int, int]) -> list[PrefixTier]:
    """Choose the finest bucket granularity at which replicating the widest blocks stays within the row budget.

    Blocks too narrow for those buckets go into the next tier. Typical tables need two or three tiers.
    """
    budget = max(_BASE_ROW_BUDGET, _ROWS_PER_BLOCK * sum(counts.values()))
    tiers: list[PrefixTier] = []
    while counts:
        for digits in count():
            max_length = 4 * digits + _BUCKET_BITS
            num_rows = sum(
                num_blocks << max(0, 4 * digits - length)
                for length, num_blocks in counts.items()
                if length <= max_length
            )
            if num_rows > budget:
                break
            tier = PrefixTier(family, len(tiers), max_length, digits, num_rows)
            if max_length >= max(counts):
                break
        tiers.append(tier)
        counts = {
            length: num_blocks
            for length, num_blocks in counts.items()
            if length > tier.longest
        }
    return tiers


class RangeIndex:
    """Index for looking up addresses in a table of non-overlapping ``cidr`` blocks, such as geolocation data.

    Each block is replicated into the address-prefix buckets that it overlaps, and an address is compared
    only with the blocks in its bucket. No aggregation is required, so streaming DataFrames are supported.
    Tiers use different prefix lengths and share one bucket table, which is broadcast only if its precomputed
    row count is small. Otherwise ``shuffles`` is true and a lookup shuffles its input.
    """

    def __init__(self, blocks: DataFrame):
        self._tiers = [
            tier
            for family, counts in _count_by_prefix_length(blocks).items()
            for tier in plan_bucket_tiers(family, counts)
        ]
        self._tiers = self._tiers or [PrefixTier(4, 0, 0, 0, 0)]
        tier_conditions = [
            f"_family = {tier.family} AND _length <= {tier.longest}"
            for tier in self._tiers
        ]
        tiered_blocks = derive(
            _add_range_bounds(blocks),
            _digits=case(
                zip(tier_conditions, (str(tier.digits) for tier in self._tiers))
            ),
        )
        # A block spans few buckets, so their keys differ only in the last eight characters.
        bucket_number_template = (
            "CAST(conv(right(left({}, 1 + _digits), 8), 16, 10) AS BIGINT)"
        )
        bucket_numbers = f"sequence({bucket_number_template.format('_first')}, {bucket_number_template.format('_last')})"
        buckets = select(
            tiered_blocks.selectExpr("*", f"explode({bucket_numbers}) AS _number"),
            "_first",
            "_last",
            _bucket="concat(left(_first, _digits - 7), lpad(hex(_number), least(1 + _digits, 8), '0'))",
            _block=f"struct({', '.join(name for name in blocks.columns if name != 'cidr')})",
        )
        self.shuffles = sum(tier.rows for tier in self._tiers) > BROADCAST_ROWS
        self._buckets = buckets if self.shuffles else broadcast(buckets)

    def lookup(self, df: DataFrame, /, **keys: str) -> DataFrame:
        """Add the matching block as a struct, or null if none. ``keys`` maps output columns to address key columns."""
        return (
            self._probe_distinct(df, keys)
            if self.shuffles and not df.isStreaming
            else self._probe(df, keys)
        )

    def _probe_distinct(self, df: DataFrame, keys: Mapping[str, str]) -> DataFrame:
        """Resolve each distinct address once, and join the results back with one shuffle of ``df`` for all columns.

        Only the distinct address combinations go through the lookup joins, rather than the full rows.
        """
        keyed = derive(df, _addresses=f"array({', '.join(keys.values())})")
        key_counts = materialize(aggregate(keyed, ["_addresses"], rows="count(*)"))
        exploded = select(
            key_counts, "_addresses", "posexplode(_addresses) AS (_place, _key)"
        ).filter("_key IS NOT NULL")
        resolved = self._probe(exploded.select("_key").distinct(), {"_found": "_key"})
        matches = salted_left_join(exploded, resolved, "_key", "_addresses").filter(
            "_found IS NOT NULL"
        )
        block_aggs = {
            output_col: f"any_value(IF(_place = {position}, _found, NULL), TRUE)"
            for position, output_col in enumerate(keys)
        }
        joined = salt_hot_keys_join(
            keyed,
            aggregate(matches, ["_addresses"], **block_aggs),
            "_addresses",
            key_counts,
        )
        return joined.select(*map(identifier, df.columns), *keys)

    def _probe(self, df: DataFrame, keys: Mapping[str, str]) -> DataFrame:
        joined, block_exprs = df, {}
        for output_col, key in keys.items():
            aliases = {
                level: f"_{output_col}_{level}"
                for level in sorted({tier.level for tier in self._tiers})
            }
            for level, alias in aliases.items():
                bucket = case(
                    (
                        f"startswith({key}, '{tier.family}')",
                        f"substr({key}, 1, {1 + tier.digits})",
                    )
                    for tier in self._tiers
                    if tier.level == level
                )
                join_condition = f"{bucket} = {alias}._bucket AND {key} >= {alias}._first AND {key} <= {alias}._last"
                joined = joined.join(
                    self._buckets.alias(alias), expr(join_condition), "left"
                )
            block_exprs[output_col] = first_non_null(
                *(f"{alias}._block" for alias in aliases.values())
            )
        return select(joined, *map(identifier, df.columns), **block_exprs)


def longest_prefix_match(
    addresses: DataFrame, blocks: DataFrame, precedence: str, columns: Sequence[str]
) -> DataFrame:
    """Return ``columns`` from the most specific ``cidr`` block containing each distinct ``address``.

    Duplicate blocks resolve to the highest ``precedence``, and unmatched addresses are omitted. Each
    address is masked to every prefix length in use and equi-joined, so both sides may be large.
    """
    prefix_lengths = {
        family: f"CAST(array({', '.join(map(str, sorted(counts)))}) AS ARRAY<INT>)"
        for family, counts in _count_by_prefix_length(blocks).items()
    }
    block_agg = f"max_by(struct({', '.join(columns)}), {precedence})"
    deduped_blocks = aggregate(
        _add_range_bounds(blocks), ["_first", "_length"], _block=block_agg
    )
    keyed = derive_without_pushdown(addresses, _key=address_key("address")).filter(
        "_key IS NOT NULL"
    )
    exploded = keyed.selectExpr(
        "*",
        f"explode(IF(startswith(_key, '6'), {prefix_lengths[6]}, {prefix_lengths[4]})) AS _length",
    )
    matches = derive_without_pushdown(
        exploded, _first=cidr_bounds("_key", "_length")[0]
    ).join(deduped_blocks, ["_first", "_length"])
    return aggregate(matches, ["address"], _block="max_by(_block, _length)").select(
        "address", "_block.*"
    )
