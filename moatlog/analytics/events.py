"""Reports over parsed firewall logs. Inputs need a ``fields`` column and, where noted, flattened common fields."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import DataFrame

from moatlog.functions.addresses import is_address
from moatlog.functions.sql import full_match, is_in, case_when
from moatlog.functions.text import field, integer
from moatlog.functions.times import HOUR, MINUTE, period_start, utc_date
from moatlog.operators.frames import (
    aggregate,
    derive,
    derive_without_pushdown,
    explode_variants,
    materialize,
    select,
    union_all,
)
from moatlog.operators.parsing import filter_by_fields
from moatlog.operators.sessions import total
from moatlog.operators.skew import salted_inner_join

# Larger gaps between sequence numbers are treated as counter resets rather than lost logs.
MAX_SEQUENCE_GAP = 1_000_000
SEVERE_LEVELS = ("high", "critical")


def build_flow_edges(logs: DataFrame, stages: Sequence[str]) -> DataFrame:
    """Build flow diagram edges by counting logs per direction and pair of values in consecutive stages."""
    edges = {
        stage: {"from_node": src, "to_node": dst}
        for stage, (src, dst) in enumerate(pairwise(stages), start=1)
    }
    keys = ["direction", "stage", "from_node", "to_node"]
    return aggregate(
        explode_variants(logs, ["direction"], "stage", edges), keys, sessions="count(*)"
    )


def summarize_threats(threats: DataFrame) -> DataFrame:
    """Summarize hits, distinct hosts and first/last seen times per engine, threat and action.

    Requires ``threat_name``, ``source_ip`` and ``destination_ip``.
    """
    return aggregate(
        derive(
            threats,
            subtype=field("subtype"),
            threat="threat_name",
            action=field("action"),
        ),
        ["listener", "direction", "subtype", "threat", "action"],
        hits="count(*)",
        sources="count(DISTINCT source_ip)",
        destinations="count(DISTINCT destination_ip)",
        first_seen="min(event_time)",
        last_seen="max(event_time)",
    )


def summarize_system_events(system_logs: DataFrame) -> DataFrame:
    """Count events, distinct users and distinct sources per day, device, subtype, level and action.

    Requires ``user_name`` and ``source_ip``.
    """
    dimensions = {
        name: field(name) for name in ("devname", "subtype", "level", "action")
    }
    return aggregate(
        derive(system_logs, event_date=utc_date("event_time"), **dimensions),
        ["event_date", *dimensions],
        events="count(*)",
        users="count(DISTINCT lower(user_name))",
        sources="count(DISTINCT source_ip)",
    )


def summarize_link_health(system_logs: DataFrame) -> DataFrame:
    """Summarize probe counts and latency in milliseconds per firewall, SD-WAN interface and day."""
    probes = select(
        system_logs.filter(
            f"contains(value, 'sdwan') AND {field('subtype')} = 'sdwan'"
        ),
        devname=field("devname"),
        interface=field("interface"),
        event_date=utc_date("event_time"),
        latency=case_when(
            full_match(field("latency"), r"\d{1,9}(?:\.\d+)?"),
            f"try_cast({field('latency')} AS DOUBLE)",
        ),
    )
    return aggregate(
        probes,
        ["devname", "interface", "event_date"],
        probes="count(*)",
        unmeasured="count(*) - count(latency)",
        **{
            f"{statistic}_latency": f"{statistic}(latency)"
            for statistic in ("min", "avg", "max")
        },
    )


def summarize_ingest_volume(decoded_logs: DataFrame) -> DataFrame:
    """Summarize ingested lines, bytes and peak lines per second for each listener, sending host and hour."""
    sender_keys = ["listener", "hostname"]
    bucketed_logs = derive(decoded_logs, second=period_start("received_at", 1))
    per_second = aggregate(
        bucketed_logs,
        [*sender_keys, "second"],
        lines="count(*)",
        bytes=total("octet_length(value)"),
    )
    return aggregate(
        derive(per_second, hour_start=period_start("second", HOUR)),
        [*sender_keys, "hour_start"],
        lines="sum(lines)",
        bytes="sum(bytes)",
        peak_lines_per_second="max(lines)",
    )


def build_address_index(events: DataFrame) -> DataFrame:
    """Summarize occurrences of each valid address in ``related_ip``, counting each log line once per address."""
    occurrences = select(
        derive(
            events,
            log_type=field("type"),
            endpoints=f"array({field('srcip')}, {field('dstip')})",
        ),
        "event_time",
        "log_type",
        "endpoints",
        address="explode(array_distinct(related_ip))",
    )
    index = aggregate(
        occurrences,
        ["address"],
        traffic_lines="count_if(log_type = 'traffic')",
        utm_lines="count_if(log_type = 'utm')",
        endpoint_lines="count_if(array_contains(endpoints, address))",
        first_seen="min(event_time)",
        last_seen="max(event_time)",
    )
    return (
        derive_without_pushdown(index, valid=is_address("address"))
        .filter("valid")
        .drop("valid")
    )


def vpn_login_failures(system_logs: DataFrame) -> DataFrame:
    """Count failed VPN logins, usernames tried and successes after the first failure per remote address and day."""
    keys = ["remip", "event_date"]
    is_vpn_login = f"{field('subtype')} = 'vpn' AND {is_in(field('action'), ['ssl-login-fail', 'tunnel-up'])}"
    logins = materialize(
        select(
            filter_by_fields(system_logs, "remip").filter(is_vpn_login),
            "event_time",
            remip=field("remip"),
            event_date=utc_date("event_time"),
            failed=f"{field('action')} = 'ssl-login-fail'",
            name=f"lower({field('user')})",
        )
    )
    failures = aggregate(
        logins.filter("failed"),
        keys,
        failures="count(*)",
        users_tried="count(DISTINCT name)",
        first_failure="min(event_time)",
        last_failure="max(event_time)",
    )
    failures = materialize(failures)
    later_successes = salted_inner_join(
        logins.filter("NOT failed"), failures, keys, "event_time"
    ).filter("event_time > first_failure")
    report = failures.join(
        aggregate(later_successes, keys, later_successes="count(*)"), keys, "left"
    )
    return derive(report, later_successes="coalesce(later_successes, 0)")


def detect_log_loss(logs: DataFrame) -> DataFrame:
    """Detect lost and duplicated logs from the sequence numbers of each firewall and log type."""
    keys = ["serial", "log_type"]
    sequence_numbers = select(
        logs,
        serial=field("serial"),
        log_type=field("type"),
        number=integer(field("seqno")),
    )
    sequence_counts = aggregate(
        sequence_numbers.filter("serial IS NOT NULL AND number IS NOT NULL"),
        [*keys, "number"],
        copies="count(*)",
    )
    # A predecessor within MAX_SEQUENCE_GAP is at most one block back, so copy each block's maximum into the next.
    blocks = derive(
        materialize(sequence_counts), block=f"number DIV {MAX_SEQUENCE_GAP}"
    )
    previous_block_max = derive(
        aggregate(blocks, [*keys, "block"], number="max(number)"), block="block + 1"
    )
    delta_expr = f"number - lag(number) OVER (PARTITION BY {', '.join(keys)}, block ORDER BY number)"
    deltas = derive(union_all([blocks, previous_block_max]), step=delta_expr).filter(
        "copies IS NOT NULL"
    )
    return aggregate(
        derive(deltas, lost=case_when(f"step <= {MAX_SEQUENCE_GAP}", "step - 1")),
        keys,
        lines="sum(copies)",
        repeats="sum(copies) - count(*)",
        gaps="count_if(lost > 0)",
        lost=total("lost"),
        largest_gap="coalesce(max(lost), 0)",
        jumps="count(*) - 1 - count(lost)",
    )


def summarize_performance(parsed_logs: DataFrame) -> DataFrame:
    """Summarize hourly load and health per firewall from CSV-format traffic and system logs.

    Peak rates come from the busiest minute. A session's bytes are attributed to the minute it was logged.
    """
    is_traffic, is_system = (
        f"{field('type')} = '{log_type}'" for log_type in ("TRAFFIC", "SYSTEM")
    )
    logs = derive(
        parsed_logs.filter(f"{is_traffic} OR {is_system}"),
        serial=field("serial"),
        minute_start=period_start("event_time", MINUTE),
    )
    # Counters arrive as unvalidated strings, so sum them as doubles to avoid overflow.
    counters = {
        name: f"CAST({integer(field(name))} AS DOUBLE)"
        for name in ("bytes", "packets", "elapsed")
    }
    count_exprs = {
        "sessions": f"count_if({is_traffic})",
        "denied_sessions": f"count_if({is_traffic} AND {field('action')} <> 'allow')",
        "reset_sessions": f"count_if(startswith({field('session_end_reason')}, 'tcp-rst'))",
        "aged_out_sessions": f"count_if({field('session_end_reason')} = 'aged-out')",
        "system_events": f"count_if({is_system})",
        "severe_system_events": f"count_if({is_system} AND {is_in(field('severity'), SEVERE_LEVELS)})",
    }
    per_minute = aggregate(
        logs,
        ["serial", "minute_start"],
        device_name=f"max({field('device_name')})",
        **count_exprs,
        **{name: total(expr) for name, expr in counters.items()},
        timed=f"count({counters['elapsed']})",
    )
    return aggregate(
        derive(per_minute, hour_start=period_start("minute_start", HOUR)),
        ["serial", "hour_start"],
        device_name="max(device_name)",
        **{name: f"sum({name})" for name in count_exprs},
        sessions_per_second=f"sum(sessions) / {HOUR}",
        peak_sessions_per_second=f"max(sessions) / {MINUTE}",
        bits_per_second=f"8 * sum(bytes) / {HOUR}",
        peak_bits_per_second=f"8 * max(bytes) / {MINUTE}",
        packets_per_second=f"sum(packets) / {HOUR}",
        mean_session_seconds="try_divide(sum(elapsed), sum(timed))",
    )
