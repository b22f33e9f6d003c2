"""Per-host model features. For every feature, higher values are more suspicious."""

from __future__ import annotations

from pyspark.sql import DataFrame

from moatlog.detection.spread import REMOTE_ACCESS_PORTS
from moatlog.functions.network import is_internal
from moatlog.functions.sql import is_in
from moatlog.functions.times import HOUR, time_bucket_index
from moatlog.operators.frames import aggregate, derive, derive_without_pushdown
from moatlog.operators.sessions import (
    IS_DENIED,
    EVENT_DATE,
    filter_internal_sources,
    total,
)

# Daily aggregates over the services a host contacted, where a service is a destination address and port.
DAY_FEATURES = {
    "connections": "sum(calls)",
    "unique_dests": "count(DISTINCT dstip)",
    "unique_ports": "count(DISTINCT dstport)",
    "risk_score": "greatest(sum(risk), 0)",
    # Scanning: many internal services contacted, many with denied connections.
    "inside_services": "count_if(inside)",
    "refusing_services": "count_if(inside AND denied > 0)",
    "remote_access_services": f"count_if(inside AND {is_in('dstport', REMOTE_ACCESS_PORTS)})",
    "denied_pct": "100D * sum(denied) / sum(calls)",
    # Command and control, and exfiltration: repeated connections to one external service, or high outbound volume.
    "top_outside_calls": "max(IF(NOT inside, calls, 0))",
    "top_outside_pct": "100D * max(IF(NOT inside, calls - 1, 0)) / sum(calls)",
    "top_outside_hours": "max(IF(NOT inside, bit_count(hours), 0))",
    "bytes_sent_outside": "sum(IF(NOT inside, sent, 0))",
}


def aggregate_host_days(sessions: DataFrame) -> DataFrame:
    """Compute ``DAY_FEATURES`` per ``srcip`` and ``activity_date``."""
    keys = ["srcip", "activity_date"]
    services = aggregate(
        derive(sessions, activity_date=EVENT_DATE),
        [*keys, "dstip", "dstport"],
        calls="count(*)",
        denied=f"count_if({IS_DENIED})",
        sent=total("sentbyte"),
        risk=total("crscore"),
        hours=f"bit_or(shiftleft(1, CAST(pmod({time_bucket_index('ts', HOUR)}, 24) AS INT)))",
    )
    return aggregate(
        derive_without_pushdown(services, inside=is_internal("dstip")),
        keys,
        **DAY_FEATURES,
    )


def aggregate_host_totals(sessions: DataFrame) -> DataFrame:
    """Aggregate the overall activity of each internal ``srcip``."""
    totals = aggregate(
        sessions,
        ["srcip"],
        connections="count(*)",
        unique_dests="count(DISTINCT dstip)",
        unique_ports="count(DISTINCT dstport)",
        sent_bytes=total("sentbyte"),
        denied_share=f"count_if({IS_DENIED}) / count(*)",
    )
    return filter_internal_sources(totals)
