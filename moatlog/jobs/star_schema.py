"""Star schema of hourly traffic facts with source, destination, service and application dimensions."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from moatlog.detection.context import resolve_assets
from moatlog.functions.times import utc_date
from moatlog.operators.frames import aggregate, derive, materialize, select
from moatlog.operators.lookups import (
    Lookups,
    locate,
    lookup_protocol_category,
    lookup_transport,
)
from moatlog.operators.sessions import BYTES, IS_DENIED, HOUR_START, total
from moatlog.operators.skew import lookup, get_salt_count, add_exclusive_prefix_sum
from moatlog.sources.managed import Load, ManagedTable

# Maps each foreign key to its dimension and natural key expression. Structs make the joins null-safe.
_DIMENSION_KEYS = {
    "source_key": ("address", "named_struct('address', srcip)"),
    "destination_key": ("address", "named_struct('address', dstip)"),
    "service_key": ("service", "struct(proto, dstport)"),
    "application_key": ("application", "struct(app)"),
}
# Dimension attributes joined onto the facts for each foreign key.
_DIMENSION_ATTRIBUTES = {
    "source_key": {
        "srcip": "value.address",
        "source_role": "asset_role",
        "source_country": "country",
    },
    "destination_key": {
        "dstip": "value.address",
        "destination_role": "asset_role",
        "destination_country": "country",
    },
    "service_key": {
        "proto": "value.proto",
        "dstport": "value.dstport",
        "protocol_category": "category",
    },
    "application_key": {"app": "value.app"},
}
_GRAIN = ("hour_start", "srcip", "dstip", "proto", "dstport", "app")
_MEASURES = {
    "connections": "count(*)",
    "denied_connections": f"count_if({IS_DENIED})",
    "bytes": total(BYTES),
}
_FACTS_SCHEMA = f"hour_start TIMESTAMP, {', '.join(f'{name} BIGINT' for name in (*_DIMENSION_KEYS, *_MEASURES))}, event_date DATE"


class Dimension(ManagedTable):
    """Dimension table with one row per ``value``, a stable surrogate ``key`` and the attributes added by ``enrich``."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        schema: str,
        enrich: Callable[[DataFrame], DataFrame],
    ):
        super().__init__(spark, root, f"key BIGINT, {schema}")
        self._describe = enrich

    def add(self, values_df: DataFrame) -> None:
        """Insert new values with sequential surrogate keys. Existing values are skipped, so this is idempotent."""
        existing_df = self.read()
        new_df = materialize(
            values_df.distinct().join(existing_df, "value", "left_anti")
        )
        if new_df.isEmpty():
            return
        max_key = existing_df.selectExpr("coalesce(max(key), 0)").first()[0]
        salt_expr = f"pmod(xxhash64(value), {get_salt_count(new_df)})"
        numbered_df = add_exclusive_prefix_sum(
            derive(new_df, highest=f"{max_key}L"), ["highest"], salt_expr, "value", "1"
        )
        enriched_df = self._describe(
            materialize(derive(numbered_df, key="highest + before + 1"))
        )
        # Recording the key offset as a load makes a concurrent writer fail instead of assigning duplicate keys.
        self.commit(
            self.stage(enriched_df.select(*existing_df.columns)),
            loads=[Load("keys", max_key)],
        )


class StarSchema:
    """The ``facts`` table and the ``address``, ``service`` and ``application`` dimensions under one root directory."""

    def __init__(
        self, spark: SparkSession, root: str, assets: DataFrame, lookups: Lookups
    ):
        self._assets, self._lookups = assets, lookups
        self.facts = ManagedTable(spark, f"{root}/facts", _FACTS_SCHEMA, ["event_date"])
        address_schema = (
            "value STRUCT<address: STRING>, asset_role STRING, country STRING"
        )
        service_schema = "value STRUCT<proto: BIGINT, dstport: BIGINT>, category STRING"
        self.dimensions = {
            "address": Dimension(
                spark, f"{root}/address", address_schema, self._describe_addresses
            ),
            "service": Dimension(
                spark, f"{root}/service", service_schema, self._describe_services
            ),
            "application": Dimension(
                spark, f"{root}/application", "value STRUCT<app: STRING>", lambda df: df
            ),
        }

    def load(self, sessions: DataFrame, loads: Sequence[Load]) -> None:
        """Merge in the logs from ``loads``. The fact table commits last, so an interrupted load is safe to retry."""
        if not self.facts.pending(loads):
            return
        hourly_df = materialize(
            aggregate(derive(sessions, hour_start=HOUR_START), _GRAIN, **_MEASURES)
        )
        for name, dimension in self.dimensions.items():
            natural_keys = ", ".join(
                natural_key
                for dim_name, natural_key in _DIMENSION_KEYS.values()
                if dim_name == name
            )
            dimension.add(select(hourly_df, value=f"explode(array({natural_keys}))"))

        for foreign_key, (name, natural_key) in _DIMENSION_KEYS.items():
            keys_df = select(
                self.dimensions[name].read(), "value", **{foreign_key: "key"}
            )
            hourly_df = lookup(
                derive(hourly_df, value=natural_key),
                keys_df,
                "value",
                ", ".join(_GRAIN),
            ).drop("value")
        grain = ["event_date", "hour_start", *_DIMENSION_KEYS]
        sums = {name: f"sum({name})" for name in _MEASURES}
        facts_df = derive(hourly_df, event_date=utc_date("hour_start")).select(
            *grain, *sums
        )
        self.facts.merge(
            facts_df, lambda combined_df: aggregate(combined_df, grain, **sums), loads
        )

    def joined(self) -> DataFrame:
        """Return all facts joined with the natural keys and attributes of their dimensions."""
        facts_df = self.facts.read()
        for foreign_key, (name, _) in _DIMENSION_KEYS.items():
            attributes = select(
                self.dimensions[name].read(),
                **{foreign_key: "key"},
                **_DIMENSION_ATTRIBUTES[foreign_key],
            )
            facts_df = lookup(
                facts_df,
                attributes,
                foreign_key,
                ", ".join(["hour_start", *_DIMENSION_KEYS]),
            )
        attributes = (
            "source_role",
            "destination_role",
            "source_country",
            "destination_country",
            "protocol_category",
        )
        return facts_df.select(*_GRAIN, *_DIMENSION_KEYS, *attributes, *_MEASURES)

    def _describe_addresses(self, df: DataFrame) -> DataFrame:
        df = derive(df, address="value.address")
        with_roles_df = df.join(
            resolve_assets(df.select("address"), self._assets), "address", "left"
        )
        geolocated_df = locate(
            with_roles_df, self._lookups.locations, location="address"
        )
        return derive(geolocated_df, country="location.country_iso_code")

    def _describe_services(self, df: DataFrame) -> DataFrame:
        with_transport_df = lookup_transport(
            df, self._lookups.ip_protocols, "value.proto", "transport"
        )
        return lookup_protocol_category(
            with_transport_df,
            self._lookups.code_labels,
            "transport",
            "value.dstport",
            "category",
        )
