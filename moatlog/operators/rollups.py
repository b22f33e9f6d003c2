"""One-minute rollups of forwarded traffic, pre-aggregated so that long time ranges are cheap to chart."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame

from moatlog.functions.addresses import address_key
from moatlog.functions.network import LOCALITIES, classify_address
from moatlog.functions.sql import all_of, case_when, quote, struct
from moatlog.functions.text import array_of_non_null, seconds_to_nanos
from moatlog.functions.times import utc_date
from moatlog.operators import sessions as terms
from moatlog.operators.frames import aggregate, derive, derive_without_pushdown, select
from moatlog.operators.lookups import (
    Lookups,
    locate,
    lookup_protocol_category,
    lookup_transport,
)
from moatlog.operators.ranges import RangeIndex
from moatlog.sources.tables import ENGINES

MEASURES = {
    "crscore": "crscore",
    "bytes": terms.BYTES,
    "sentbyte": "sentbyte",
    "rcvdbyte": "rcvdbyte",
    "packets": terms.PACKETS,
    "sentpkt": "sentpkt",
    "rcvdpkt": "rcvdpkt",
    "duration_ns": seconds_to_nanos("duration"),
    **{f"count{engine}": f"count{engine}" for engine in ENGINES},
}
# Wide enough to sum 64-bit values without overflow, regardless of aggregation order.
EXACT_SUM_TYPE = "DECIMAL(38, 0)"
STATISTIC_TYPES = {
    "count": "BIGINT",
    "min": "BIGINT",
    "max": "BIGINT",
    "avg": "DOUBLE",
    "sum": EXACT_SUM_TYPE,
}

# Constant across all rolled-up logs, so excluded from the grouping keys and added back to the stored rows.
CONSTANT_COLUMNS = {
    "stream_type": "transforms",
    "log_type": "traffic",
    "subtype": "forward",
    "policytype": "policy",
}

_NUMERIC_DIMENSIONS = ("srcreputation", "dstport", "tranport", "dstreputation", "proto")
_LOCATION_TYPE = (
    "STRUCT<country_iso_code: STRING, country_name: STRING, city: STRING,"
    " lat: DOUBLE, lon: DOUBLE, asn: BIGINT, as_org: STRING>"
)


@dataclass(frozen=True)
class RollupSpec:
    """Definition of a rollup table.

    Attributes:
        classify: Filters the forwarded logs to those in scope and adds the derived dimensions.
        dimensions: Grouping columns in addition to ``minute_start``.
        measures: SQL expression for each measure. The ``stats`` struct holds ``<measure>_<statistic>`` fields.
        period: Partition granularity, 'month' or 'week'. The partition column is ``<period>_start``.
        folders: Dimensions used as additional partition columns.
        located: Maps each location column to the expression for the IP address, if any, to geolocate.
    """

    classify: Callable[[DataFrame, Lookups], DataFrame]
    dimensions: Sequence[str]
    measures: Mapping[str, str]
    period: str
    folders: Sequence[str]
    located: Mapping[str, str]

    @property
    def keys(self) -> list[str]:
        return ["minute_start", *self.dimensions]

    @property
    def period_column(self) -> str:
        return f"{self.period}_start"

    @property
    def schema(self) -> str:
        """DDL schema of the enriched rollup."""
        stats_fields = ", ".join(
            f"{name}_{statistic}: {sql_type}"
            for name in self.measures
            for statistic, sql_type in STATISTIC_TYPES.items()
        )
        columns = {
            "minute_start": "TIMESTAMP",
            **{
                name: "BIGINT" if name in _NUMERIC_DIMENSIONS else "STRING"
                for name in self.dimensions
            },
            "sessions": "BIGINT",
            **({"stats": f"STRUCT<{stats_fields}>"} if self.measures else {}),
            **dict.fromkeys(self.located, _LOCATION_TYPE),
            **dict.fromkeys(CONSTANT_COLUMNS, "STRING"),
            **dict.fromkeys(("related_ips", "related_users"), "ARRAY<STRING>"),
            self.period_column: "DATE",
        }
        return ", ".join(f"{name} {sql_type}" for name, sql_type in columns.items())


def filter_forwarded(sessions: DataFrame) -> DataFrame:
    """Keep the logs eligible for rollups: traffic forwarded under a policy, excluding interim reports."""
    eligible_df = sessions.filter(
        f"subtype = 'forward' AND policytype = 'policy' AND NOT {terms.IS_INTERIM_REPORT}"
    )
    return derive(
        eligible_df,
        minute_start=terms.MINUTE_START,
        user_name=terms.USER_NAME,
        rule_label=terms.RULE_LABEL,
    )


def _classify_by_locality(sessions: DataFrame, lookups: Lookups) -> DataFrame:
    """Keep logs between private or public addresses, nulling dimensions that don't apply to the locality pair."""
    address_cols = {"_source": "srcip", "_destination": "dstip"}
    localities = {
        side: classify_address(address_key(address), LOCALITIES)
        for side, address in address_cols.items()
    }
    is_valid_pair = all_of(f"{side} IN ('private', 'public')" for side in address_cols)
    df = derive_without_pushdown(sessions, **localities).filter(is_valid_pair)
    df = lookup_transport(df, lookups.ip_protocols, "proto", "transport_name")
    df = lookup_protocol_category(
        df, lookups.code_labels, "transport_name", "dstport", "protocol_category"
    )
    return derive(
        df,
        locality_pair="concat(_source, '2', _destination)",
        **{
            name: case_when("_source = 'private'", name)
            for name in ("user_name", "srcgroup", "srcname", "srchwvendor")
        },
        dstuser=case_when(
            "_source = 'private' AND _destination = 'private'", "dstuser"
        ),
        dsthwvendor=case_when(
            "_source = 'public' OR _destination = 'private'", "dsthwvendor"
        ),
    )


DIRECTION_ROLLUP = RollupSpec(
    classify=lambda sessions, _: terms.filter_by_direction(sessions),
    dimensions=(
        "direction",
        "srcip",
        "transip",
        "user_name",
        "srcgroup",
        "crlevel",
        "srcinetsvc",
        "srcreputation",
        "srcintf",
        "dstip",
        "dstport",
        "tranip",
        "tranport",
        "dstinetsvc",
        "dstreputation",
        "dstintf",
        "rule_label",
        "proto",
        "service",
        "app",
        "appcat",
        "action",
        "utmaction",
        "devname",
        "vd",
    ),
    measures=MEASURES,
    period="month",
    folders=("direction",),
    located={
        "source_location": "srcip",
        "source_nat_location": "transip",
        "destination_location": "dstip",
        "destination_nat_location": "tranip",
    },
)

# Source/destination pairs without measures, which keeps the table small enough for map visualizations.
ADDRESS_ROLLUP = replace(
    DIRECTION_ROLLUP,
    dimensions=("direction", "srcip", "transip", "dstip", "tranip", "user_name"),
    measures={},
)

LOCALITY_ROLLUP = RollupSpec(
    classify=_classify_by_locality,
    dimensions=(
        "locality_pair",
        "srcip",
        "dstip",
        "srcintf",
        "dstintf",
        "devname",
        "rule_label",
        "service",
        "protocol_category",
        "app",
        "appcat",
        "action",
        "utmaction",
        "vd",
        "user_name",
        "srcgroup",
        "srcname",
        "srchwvendor",
        "dstuser",
        "dsthwvendor",
    ),
    measures=MEASURES,
    period="week",
    folders=(),
    located={
        "source_location": case_when("startswith(locality_pair, 'public')", "srcip"),
        "destination_location": case_when("endswith(locality_pair, 'public')", "dstip"),
    },
)


def aggregate_stats(
    df: DataFrame, keys: Sequence[str], measures: Mapping[str, str]
) -> DataFrame:
    """Per group, count the logs with a session ID and compute count, min, max, avg and sum of each measure.

    Null keys form their own groups. Sums are exact, and 0 when a group has no non-null values.
    """
    stat_exprs = {
        name: {
            "count": f"count({name})",
            "min": f"min({name})",
            "max": f"max({name})",
            **_avg_and_sum_exprs(_exact_sum(name), f"count({name})"),
        }
        for name in measures
    }
    return aggregate(
        select(df, *keys, "sessionid", **measures),
        keys,
        sessions="count(sessionid)",
        **_stats_struct(stat_exprs),
    )


def merge_stats(partial_df: DataFrame, rollup: RollupSpec) -> DataFrame:
    """Merge partial aggregates from ``aggregate_stats``. They must cover disjoint sets of logs."""
    stat_exprs = {}
    for name in rollup.measures:
        count_col, min_col, max_col, _, sum_col = (
            f"stats.{name}_{statistic}" for statistic in STATISTIC_TYPES
        )
        stat_exprs[name] = {
            "count": f"sum({count_col})",
            "min": f"min({min_col})",
            "max": f"max({max_col})",
            **_avg_and_sum_exprs(f"sum({sum_col})", f"sum({count_col})"),
        }
    return aggregate(
        partial_df, rollup.keys, sessions="sum(sessions)", **_stats_struct(stat_exprs)
    )


def _exact_sum(value: str) -> str:
    """Build an expression for the exact sum of up to 2^31 64-bit values.

    The high and low 32 bits are summed separately, which is much cheaper than summing decimals.
    """
    high_sum = f"sum(shiftright(CAST({value} AS BIGINT), 32))"
    low_sum = f"sum({value} & {2**32 - 1}L)"
    combined_sum = f"CAST(CAST({high_sum} AS DECIMAL(20, 0)) * {2**32} + {low_sum} AS {EXACT_SUM_TYPE})"
    return f"IF({high_sum} <> 0, {combined_sum}, CAST({low_sum} AS {EXACT_SUM_TYPE}))"


def _avg_and_sum_exprs(sum_expr: str, count_expr: str) -> dict[str, str]:
    return {
        "avg": f"try_divide(CAST({sum_expr} AS DOUBLE), {count_expr})",
        "sum": f"coalesce({sum_expr}, 0)",
    }


def _stats_struct(stat_exprs: Mapping[str, Mapping[str, str]]) -> dict[str, str]:
    """Pack all statistics into one struct, which downstream steps copy as a unit and Parquet still stores by column."""
    fields = {
        f"{name}_{statistic}": expr
        for name, exprs in stat_exprs.items()
        for statistic, expr in exprs.items()
    }
    return {"stats": struct(fields)} if fields else {}


def build_rollup(
    sessions: DataFrame,
    rollup: RollupSpec = DIRECTION_ROLLUP,
    lookups: Lookups = Lookups(),
) -> DataFrame:
    """Build the rollup for all directions, or all private/public pairs, in a single pass."""
    return aggregate_stats(
        rollup.classify(filter_forwarded(sessions), lookups),
        rollup.keys,
        rollup.measures,
    )


def enrich_rollup(
    df: DataFrame, rollup: RollupSpec, locations: RangeIndex | None = None
) -> DataFrame:
    """Add constant columns, related IPs and users, and geolocations, once per group rather than per log."""
    address_cols, user_cols = (
        [name for name in names if name in rollup.dimensions]
        for names in (("srcip", "transip", "dstip", "tranip"), ("user_name", "dstuser"))
    )
    return derive(
        df if locations is None else _join_locations(df, locations, rollup.located),
        **{name: quote(value) for name, value in CONSTANT_COLUMNS.items()},
        related_ips=array_of_non_null(*address_cols),
        related_users=array_of_non_null(*user_cols),
        **{
            rollup.period_column: f"trunc({utc_date('minute_start')}, {quote(rollup.period)})"
        },
    )


def _join_locations(
    df: DataFrame, locations: RangeIndex, address_exprs: Mapping[str, str]
) -> DataFrame:
    """Add a geolocation column for each address expression.

    Spark copies rows this wide column by column at every broadcast join, so they are packed into a struct first.
    """
    if locations.shuffles:
        return locate(df, locations, **address_exprs)
    ip_cols = {output_col: f"_{output_col}_ip" for output_col in address_exprs}
    packed_df = select(
        df, _row="struct(*)", **dict(zip(ip_cols.values(), address_exprs.values()))
    )
    return locate(packed_df, locations, **ip_cols).select("_row.*", *address_exprs)


def pack_statistics(df: DataFrame, rollup: RollupSpec, *extra_cols: str) -> DataFrame:
    """Select the keys, ``extra_cols``, the session count, and one array per statistic in measure order.

    Sums are cast to BIGINT and become null on overflow.
    """

    def format_array_elements(statistic: str) -> str:
        fields = [f"stats.{name}_{statistic}" for name in rollup.measures]
        return ", ".join(
            f"try_cast({field} AS BIGINT)" if statistic == "sum" else field
            for field in fields
        )

    array_exprs = {
        f"stats_{statistic}": f"array({format_array_elements(statistic)})"
        for statistic in STATISTIC_TYPES
    }
    return select(df, *rollup.keys, *extra_cols, "sessions", **array_exprs)
