"""Traffic dashboard queries over session logs. Every panel is grouped by direction.

Distinct counts use Spark's built-in aggregation, which first shuffles by the grouping key *and* the counted
value. Even a host with a third of all logs is therefore spread across all tasks, which avoids skew.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from moatlog.functions.addresses import ipv4_network
from moatlog.functions.network import transport_port
from moatlog.functions.sql import any_of, case_when
from moatlog.functions.times import HOUR, period_start
from moatlog.operators.frames import (
    aggregate,
    derive,
    derive_without_pushdown,
    explode_variants,
    select,
)
from moatlog.operators.lookups import lookup_transport
from moatlog.operators.ranking import DEFAULT_TOP_K, top_k
from moatlog.operators.sessions import (
    METRICS,
    USER_NAME,
    pre_aggregate,
    filter_by_direction,
    with_direction,
)
from moatlog.sources.tables import ENGINES

ENTITIES = {
    **{
        name: name
        for name in (
            "srcip",
            "dstip",
            "transip",
            "tranip",
            "srcreputation",
            "dstreputation",
        )
    },
    "user_name": USER_NAME,
    "dstuser": "dstuser",
}
HOST_ATTRIBUTES = {
    "host_name": "srcname",
    "host_mac": "mastersrcmac",
    "os_name": "osname",
    "os_version": "srcswversion",
    "os_family": "srcfamily",
    "host_type": "devtype",
    "host_vendor": "srchwvendor",
    "user_name": "srcuser",
    "user_group": "srcgroup",
}

_SIDES = {
    "source": {"entity": "srcip", "peer": "dstip"},
    "destination": {"entity": "dstip", "peer": "srcip"},
}
_SUMMED_METRICS = {name: f"sum({name})" for name in METRICS}


def traffic_summary(sessions: DataFrame, group_by: Sequence[str] = ()) -> DataFrame:
    """Aggregate sessions, bytes and risk score by direction and the ``group_by`` columns."""
    return aggregate(with_direction(sessions), ["direction", *group_by], **METRICS)


def count_distinct_sessions(sessions: DataFrame) -> DataFrame:
    """Return the exact session count per firewall, alongside the log count commonly used as a proxy for it."""
    return aggregate(
        with_direction(sessions),
        ["devname", "direction"],
        logs="count(*)",
        logs_without_id="count(*) - count(sessionid)",
        sessions="count(DISTINCT sessionid)",
        logs_per_session="try_divide(count(sessionid), count(DISTINCT sessionid))",
    )


def summarize_actions(sessions: DataFrame) -> DataFrame:
    """Aggregate metrics by firewall action and inspection verdict, with percentages of each direction's total."""
    pct_columns = {
        "sessions_pct": "sessions",
        "bytes_pct": "bytes",
        "risk_pct": "risk_score",
    }
    return derive(
        traffic_summary(sessions, ["action", "utmaction"]),
        **{
            name: f"try_divide(100D * {metric}, sum({metric}) OVER (PARTITION BY direction))"
            for name, metric in pct_columns.items()
        },
    )


def build_action_timeline(
    sessions: DataFrame, bucket_seconds: int = HOUR, bucket_column: str = "hour_start"
) -> DataFrame:
    bucketed_sessions = derive(
        with_direction(sessions), **{bucket_column: period_start("ts", bucket_seconds)}
    )
    return aggregate(
        bucketed_sessions,
        [bucket_column, "direction", "action", "utmaction"],
        **METRICS,
    )


def summarize_engines(sessions: DataFrame) -> DataFrame:
    """Summarize inspection verdicts per triggered engine, including how often it was the only one triggered."""
    hit_conditions = [f"count{engine} > 0" for engine in ENGINES]
    inspected = with_direction(sessions.filter(any_of(hit_conditions)))
    inspected = derive(
        inspected,
        engines=" + ".join(f"IF({condition}, 1, 0)" for condition in hit_conditions),
    )
    hits = explode_variants(
        inspected,
        ["*"],
        "engine",
        {engine: {"hits": f"count{engine}"} for engine in ENGINES},
    )
    return aggregate(
        hits.filter("hits > 0"),
        ["direction", "utmaction", "engine"],
        sessions="count(*)",
        hits="sum(hits)",
        sole_sessions="count_if(engines = 1)",
    )


def rank_top_entities(
    sessions: DataFrame, entities: Mapping[str, str] = ENTITIES, k: int = DEFAULT_TOP_K
) -> DataFrame:
    """Return the top ``k`` values of each entity dimension by each metric, using a single scan."""
    variants = {
        name: {"entity": f"CAST({expr} AS STRING)"} for name, expr in entities.items()
    }
    unpivoted = explode_variants(
        filter_by_direction(sessions), ["*"], "dimension", variants
    ).filter("entity IS NOT NULL")
    keys = ["direction", "dimension", "entity"]
    totals = explode_variants(
        aggregate(unpivoted, keys, **METRICS),
        keys,
        "metric",
        {name: {"total": name} for name in METRICS},
    )
    ranked = top_k(
        totals, "total DESC, entity", k, per=["direction", "dimension", "metric"]
    )
    return ranked.select("direction", "dimension", "metric", "place", "entity", "total")


def build_entity_timeline(sessions: DataFrame, k: int = DEFAULT_TOP_K) -> DataFrame:
    """Return hourly metrics for the top ``k`` sources and destinations by total session count.

    Ranking the hourly aggregates, which have at most one row per address and hour, avoids a second scan.
    """
    endpoints = explode_variants(
        derive(filter_by_direction(sessions), hour_start=period_start("ts", HOUR)),
        ["*"],
        "side",
        _SIDES,
    )
    keys = ["direction", "side", "entity", "hour_start"]
    total_sessions_expr = "sum(sessions) OVER (PARTITION BY direction, side, entity)"
    hourly = derive(aggregate(endpoints, keys, **METRICS), overall=total_sessions_expr)
    return top_k(hourly, "overall DESC, entity", k, per=["direction", "side"]).select(
        *keys, "place", *METRICS
    )


def compute_fan_out_fan_in(sessions: DataFrame) -> DataFrame:
    """Count distinct peers and ports per source and destination, to help identify scanners and popular targets."""
    connections = filter_by_direction(
        pre_aggregate(sessions, ["srcip", "dstip", "dstport"], sessions="count(*)")
    )
    return aggregate(
        explode_variants(connections, ["*"], "side", _SIDES),
        ["direction", "side", "entity"],
        peers="count(DISTINCT peer)",
        ports="count(DISTINCT dstport)",
        sessions="sum(sessions)",
    )


def summarize_subnets(sessions: DataFrame, prefix_length: int = 24) -> DataFrame:
    """Aggregate metrics per source and destination IPv4 subnet."""
    endpoints = explode_variants(with_direction(sessions), ["*"], "side", _SIDES)
    hosts = aggregate(endpoints, ["direction", "side", "entity"], **METRICS)
    ipv4_hosts = derive_without_pushdown(
        hosts, network=ipv4_network("entity", prefix_length)
    ).filter("network IS NOT NULL")
    return aggregate(
        ipv4_hosts,
        ["direction", "side", "network"],
        hosts="count(*)",
        **_SUMMED_METRICS,
    )


def summarize_services(sessions: DataFrame, protocols: DataFrame) -> DataFrame:
    """Aggregate metrics by configured service name, observed transport and port, and detected application."""
    enriched_sessions = lookup_transport(
        with_direction(sessions), protocols, "proto", "transport_name"
    )
    services = derive(
        enriched_sessions, transport_port=transport_port("transport_name", "dstport")
    )
    keys = ["direction", "service", "transport_port", "app"]
    return aggregate(services, keys, **METRICS, sources="count(DISTINCT srcip)")


def host_profiles(sessions: DataFrame) -> DataFrame:
    """Return the latest non-null value of each attribute for every source host.

    Selecting the latest string requires a sort-based aggregation, so the logs are first hash-aggregated
    down to the few distinct attribute combinations of each host.
    """
    logs = select(
        sessions.filter("srcip IS NOT NULL"),
        "ts",
        host_ip="srcip",
        **HOST_ATTRIBUTES,
        # Pack the timestamp and log id (the tiebreaker) into a single numeric sort key.
        recency=f"CAST(unix_micros(ts) AS DECIMAL(18)) * {2**64} + log_id",
    )
    attribute_sets = aggregate(
        logs,
        ["host_ip", *HOST_ATTRIBUTES],
        recency="max(recency)",
        since="min(ts)",
        until="max(ts)",
    )
    latest_exprs = {
        name: f"max_by({name}, {case_when(f'{name} IS NOT NULL', 'recency')})"
        for name in HOST_ATTRIBUTES
    }
    return aggregate(
        attribute_sets,
        ["host_ip"],
        **latest_exprs,
        first_seen="min(since)",
        last_seen="max(until)",
    )
