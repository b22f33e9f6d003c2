"""Build and query a table of disjoint IP address ranges, flattened from layers that may overlap."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from moatlog.functions.addresses import range_to_cidrs, key_to_address
from moatlog.functions.sql import identifier, quote
from moatlog.operators.frames import (
    aggregate,
    derive,
    derive_without_pushdown,
    explode_variants,
    select,
    union_all,
)
from moatlog.operators.lookups import locate
from moatlog.operators.range_layers import Layer, flatten_layers
from moatlog.operators.ranges import RangeIndex


class RangeTable:
    """An IP range table, read from the ``folder`` written by ``build``.

    Attributes:
        ranges: One row per range, with ``first_key``, ``last_key``, the layer columns, ``ip_version``, and the minimal
            set of CIDR ``blocks`` that cover it.
        rejected: Each input ``row`` that contains no valid address, as JSON, with the name of its ``layer``.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.ranges = spark.read.parquet(f"{folder}/ranges")
        self.rejected = spark.read.parquet(f"{folder}/rejected")

    @classmethod
    def build(cls, layers: Mapping[str, Layer], folder: str) -> RangeTable:
        ranges_df = flatten_layers(list(layers.values()))
        rejected_dfs = (
            select(layers[name].unusable(), layer=quote(name), row="to_json(struct(*))")
            for name in layers
        )
        union_all(rejected_dfs).write.parquet(f"{folder}/rejected")
        blocks = range_to_cidrs("first_key", "last_key")
        derive(
            ranges_df, ip_version="CAST(left(first_key, 1) AS INT)", blocks=blocks
        ).write.parquet(f"{folder}/ranges")
        return cls(ranges_df.sparkSession, folder)

    def as_blocks(self, *columns: str) -> DataFrame:
        """Return one row per ``cidr`` with the given columns. With location columns, it can serve as ``geo_ranges``."""
        blocks_df = derive(self.ranges, _block="explode(blocks)")
        cidr_df = derive_without_pushdown(
            blocks_df,
            cidr=f"concat({key_to_address('_block.key')}, '/', _block.length)",
        )
        return cidr_df.select("cidr", *map(identifier, columns))

    def count_rows(self, logs: DataFrame, **addresses: str) -> DataFrame:
        """Return every range with the number of ``logs`` whose address falls within it.

        ``addresses`` maps each output count column to an address column in ``logs``. Logs are pre-aggregated by
        address, so each distinct address is looked up only once.
        """
        unpivoted_df = explode_variants(
            logs,
            [],
            "side",
            {name: {"address": column} for name, column in addresses.items()},
        )
        address_counts = aggregate(
            unpivoted_df,
            ["address"],
            **{name: f"count_if(side = {quote(name)})" for name in addresses},
        )
        matched_df = locate(
            address_counts, RangeIndex(self.as_blocks("first_key")), found="address"
        ).filter("found IS NOT NULL")
        range_counts = aggregate(
            matched_df,
            ["found.first_key"],
            **{name: f"sum({name})" for name in addresses},
        )
        joined_df = self.ranges.join(range_counts, "first_key", "left")
        return derive(joined_df, **{name: f"coalesce({name}, 0)" for name in addresses})
