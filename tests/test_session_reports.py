"""Compare session log reports with hand-computed expected rows."""

from datetime import date
from itertools import count

import pytest

from moatlog.analytics import streams, traffic
from moatlog.operators import frames
from moatlog.plans import dashboards, detection, enrichment, hunting
from tests.support import at, create_data_dir, rows, session, make_sessions_df

A = "10.0.0.1"
B = "10.0.0.2"
C = "10.0.1.3"
WEB = "8.8.8.8"
TODAY = date(2024, 2, 1)


@pytest.fixture
def report(spark, tmp_path):
    run_ids = count()

    def run(plan, logs, *columns, **tables):
        return rows(
            plan(
                spark,
                create_data_dir(
                    tmp_path / str(next(run_ids)), fw_traffic=logs, **tables
                ),
            ),
            *columns,
        )

    return run


@pytest.fixture(params=[frames.BROADCAST_BYTES, 0], ids=["broadcast", "salted"])
def either_join(request, monkeypatch):
    monkeypatch.setattr(frames, "BROADCAST_BYTES", request.param)


def reaching(source: str, num_destinations: int, **overrides) -> list[dict]:
    return [
        session(source, f"10.9.0.{n}", **overrides) for n in range(num_destinations)
    ]


def test_counts_distinct_sessions_per_firewall(report):
    logs = [session(devname="a")] * 3 + [
        session(devname="a", sessionid=n) for n in (2, None)
    ]
    logs += [session(), session("N/A", None, sessionid=None)]
    assert report(dashboards.distinct_sessions, logs) == [
        (None, None, 1, 1, 0, None),
        (None, "internal", 1, 0, 1, 1.0),
        ("a", "internal", 5, 1, 2, 2.0),
    ]
    assert report(dashboards.distinct_sessions_approx, logs) == [
        (TODAY, None, 1, 0, 1, 0),
        (TODAY, "internal", 6, 3, 1, 1),
    ]


def test_action_percentages_and_hourly_timeline_by_event_time(report):
    logs = [
        *[session(sentbyte=10, rcvdbyte=5)] * 2,
        session(sentbyte=99, ts=at(hours=3), received_at=at(days=2)),
        session(utmaction="block", sentbyte=5, rcvdbyte=5, ts=at(minutes=59)),
        session(None, action=None, crscore=7),
    ]
    assert report(dashboards.action_breakdown, logs) == [
        (None, None, None, 1, 0, 7, 100, None, 100),
        ("internal", "accept", None, 3, 30, 0, 75, 75, None),
        ("internal", "accept", "block", 1, 10, 0, 25, 25, None),
    ]
    assert report(dashboards.action_timeline, logs) == [
        (at(), None, None, None, 1, 0, 7),
        (at(), "internal", "accept", None, 2, 30, 0),
        (at(), "internal", "accept", "block", 1, 10, 0),
        (at(hours=3), "internal", "accept", None, 1, 0, 0),
    ]


def test_session_is_counted_for_each_triggered_utm_engine(report):
    logs = [
        session(countweb=2, countips=0),
        session(countweb=1, countips=4),
        session(countav=0, utmaction="allow"),
    ]
    assert report(dashboards.utm_engine_breakdown, logs) == [
        ("internal", None, "ips", 1, 4, 0),
        ("internal", None, "web", 2, 3, 1),
    ]


def test_top_entities_break_ties_lexicographically_and_require_a_direction(spark):
    logs = [
        session(B, srcreputation=9),
        session(A, srcreputation=10, unauthuser="u"),
        session(C, crscore=1, ts=at(hours=1)),
    ]
    logs = make_sessions_df(spark, [*logs, session(C), *[session("N/A")] * 9])
    top_entities = traffic.rank_top_entities(logs, k=2).filter(
        "dimension <> 'dstip' AND metric <> 'bytes'"
    )
    assert rows(top_entities, "dimension", "metric", "place", "entity", "total") == [
        ("srcip", "risk_score", 1, C, 1),
        ("srcip", "risk_score", 2, A, 0),
        ("srcip", "sessions", 1, C, 2),
        ("srcip", "sessions", 2, A, 1),
        ("srcreputation", "risk_score", 1, "10", 0),
        ("srcreputation", "risk_score", 2, "9", 0),
        ("srcreputation", "sessions", 1, "10", 1),
        ("srcreputation", "sessions", 2, "9", 1),
        ("user_name", "risk_score", 1, "u", 0),
        ("user_name", "sessions", 1, "u", 1),
    ]
    assert rows(
        traffic.build_entity_timeline(logs, k=2),
        "side",
        "place",
        "entity",
        "hour_start",
        "sessions",
        "risk_score",
    ) == [
        ("destination", 1, B, at(), 3, 0),
        ("destination", 1, B, at(hours=1), 1, 1),
        ("source", 1, C, at(), 1, 0),
        ("source", 1, C, at(hours=1), 1, 1),
        ("source", 2, A, at(), 1, 0),
    ]


def test_fan_out_and_fan_in_count_the_same_pairs(report):
    logs = [
        session(A, A),
        session(A, B, dstport=22),
        session(A, B, dstport=22),
        session(C, B, dstport=23),
        session(A, None),
    ]
    assert report(
        dashboards.fan_out_fan_in, logs, "side", "entity", "peers", "ports", "sessions"
    ) == [
        ("destination", A, 1, 0, 1),
        ("destination", B, 2, 2, 3),
        ("source", A, 2, 1, 3),
        ("source", C, 1, 1, 1),
    ]


def test_subnet_summary_includes_only_valid_ipv4_addresses(report):
    logs = [
        session(A, "fd00::1", crscore=2),
        session(B, C),
        session(B, C),
        session("10.0.0.01", C),
    ]
    assert report(dashboards.subnet_summary, logs) == [
        (None, "destination", "10.0.1.0/24", 1, 1, 0, 0),
        ("internal", "destination", "10.0.1.0/24", 1, 2, 0, 0),
        ("internal", "source", "10.0.0.0/24", 2, 3, 0, 2),
    ]


SERVICE_TABLES = {
    "ip_protocols": [(1, "ICMP"), (6, "TCP"), (47, "GRE"), (61, None)],
    "code_labels": [
        ("port_category", "445", "files"),
        ("port_category", "80", "web"),
        ("transport_category", "icmp", "control"),
    ],
}


def test_service_keys_and_categories(report):
    proto_ports = [
        (6, 80),
        (6, 81),
        (6, None),
        (1, 80),
        (47, None),
        (61, 80),
        (None, None),
    ]
    logs = [
        session(log_id=n, proto=proto, dstport=port)
        for n, (proto, port) in enumerate(proto_ports)
    ]
    assert [
        row[1:]
        for row in report(enrichment.lookup_protocol_category, logs, **SERVICE_TABLES)
    ] == [
        ("tcp", "tcp/80", "web"),
        ("tcp", "tcp/81", "uncategorized"),
        ("tcp", "tcp/", "uncategorized"),
        ("icmp", "icmp/80", "control"),
        ("gre", "gre/", "uncategorized"),
        (None, "/80", None),
        (None, None, None),
    ]
    logs = [
        logs[5],
        {**logs[5], "proto": 200, "srcip": C},
        logs[6],
        {**logs[0], "service": "HTTP", "app": "Web"},
    ]
    assert report(
        dashboards.service_breakdown,
        logs,
        "service",
        "transport_port",
        "app",
        "sessions",
        "sources",
        **SERVICE_TABLES,
    ) == [
        (None, None, None, 1, 1),
        (None, "/80", None, 2, 2),
        ("HTTP", "tcp/80", "Web", 1, 1),
    ]


def test_cascading_filters_count_only_rows_matching_upstream_options(spark):
    pairs = [
        ("b", "root"),
        ("b", "dmz"),
        ("a", "root"),
        ("a", None),
        ("c", "dmz"),
        ("c", "dmz"),
        *[(None, "lab")] * 5,
    ]
    logs = make_sessions_df(
        spark, [session(devname=name, vd=domain) for name, domain in pairs]
    )
    assert rows(
        streams.build_cascading_filters(
            logs, [{"firewall": "devname"}, {"vdom": "vd"}], k=2
        )
    ) == [
        ("firewall", "a", 1, 2),
        ("firewall", "b", 2, 2),
        ("vdom", "dmz", 2, 1),
        ("vdom", "root", 1, 2),
    ]


def test_host_profile_uses_latest_non_null_value_per_attribute(report):
    later = {"ts": at(hours=1)}
    logs = [
        session(srcname="old", osname="os"),
        session(srcname="a", log_id=3, **later),
        session(srcname="z", log_id=2, **later),
    ]
    columns = (
        "host_ip",
        "host_name",
        "os_name",
        "user_name",
        "first_seen",
        "last_seen",
    )
    assert report(hunting.host_profiles, [*logs, session(None)], *columns) == [
        (A, "a", "os", None, at(), at(hours=1))
    ]


def test_named_networks_exclude_cgnat_and_routable_multicast(report):
    targets = ["100.64.0.1", "224.0.0.9", "224.0.1.9", "203.0.113.5", "N/A"]
    logs = [session(A, target, log_id=n) for n, target in enumerate(targets)]
    assert report(
        enrichment.network_direction,
        logs,
        "log_id",
        "direction",
        "site_direction",
        "named_direction",
    ) == [
        (0, "internal", "internal", "outbound"),
        (1, "internal", "internal", "internal"),
        (2, "internal", "internal", "outbound"),
        (3, "outbound", "internal", "outbound"),
        (4, None, None, None),
    ]


def test_geo_lookup_prefers_public_nat_address_without_fallback_on_miss(report):
    address_pairs = [(A, WEB), (WEB, B), (WEB, "9.9.9.9"), ("127.0.0.1", "N/A")]
    logs = [
        session(source_ip, log_id=n, transip=nat_ip)
        for n, (source_ip, nat_ip) in enumerate(address_pairs)
    ]
    ranges = [("8.0.0.0/8", "AA", "Aland"), ("127.0.0.0/8", "BB", "Bland")]
    result = report(
        enrichment.lookup_geo_effective,
        logs,
        "log_id",
        "source_located_ip",
        "source_country",
        geo_ranges=ranges,
    )
    assert result == [
        (0, WEB, "Aland"),
        (1, WEB, "Aland"),
        (2, "9.9.9.9", None),
        (3, None, None),
    ]


def test_slow_scan_requires_twenty_denied_targets(report):
    seconds = [0] * 18 + [1000, 4000]
    scan_logs = [
        session(
            A,
            f"10.9.0.{n}",
            at(seconds=s),
            action="deny",
            dstport=(445, 22, None)[n % 3],
        )
        for n, s in enumerate(seconds)
    ]
    logs = [
        *scan_logs,
        *[session()] * 5,
        session(A, WEB),
        *reaching(B, 19, utmaction="block"),
        *reaching(B, 30),
    ]
    assert report(detection.slow_scan_summary, logs) == [
        (A, TODAY, 20, 20, [22, 445], at(), at(seconds=4000), 2000, 20)
    ]


ASSETS = [
    (1, "10.0.0.0/24", "old", False),
    (2, "10.0.0.9/24", "desk", False),
    (0, f"{B}/32", "server", True),
    (3, "10.0.1.0/24", None, None),
]


def test_asset_role_uses_longest_prefix_match_then_latest_entry(report, either_join):
    logs = [
        session(action="deny"),
        session("10.0.0.7", sentbyte=1, rcvdbyte=1),
        session(C, A),
        session(None, A),
    ]
    assert report(
        detection.asset_role_matrix,
        logs,
        assets=[*ASSETS, (9, "10.0.0.0/8", "any", True)],
    ) == [
        (None, None, "desk", False, 1, 0, 0, 0),
        ("internal", None, "desk", False, 1, 0, 1, 0),
        ("internal", "desk", "server", True, 2, 1, 2, 2),
    ]


def test_hourly_baseline_uses_active_hours_of_preceding_week(report):
    fan_outs = {0: 9, 1: 1, 2: 1, 30: 1, 40: 1, 168: 6, 169: 8, 400: 3}
    logs = [
        log
        for source in (A, WEB)
        for hour, n in fan_outs.items()
        for log in reaching(source, n, ts=at(hours=hour))
    ]
    assert report(detection.own_baseline_anomalies, logs * 2) == [
        (
            A,
            at(hours=168),
            6,
            5,
            pytest.approx(2.6),
            pytest.approx(3.2),
            9,
            pytest.approx(1.0625),
            False,
        ),
        (A, at(hours=169), 8, 5, 2, pytest.approx(2), 6, pytest.approx(3), True),
    ]


def test_peer_baseline_uses_daily_median_per_role(report):
    logs = [
        *reaching("10.0.0.3", 1),
        *reaching("10.0.0.4", 2),
        *reaching("10.0.0.5", 6),
        *reaching("10.0.0.6", 14),
    ]
    assert report(
        detection.peer_baseline_anomalies,
        [*logs, *logs, session(B, None), session(C)],
        assets=ASSETS,
    ) == [
        (B, TODAY, "server", 0, 1, 0, 0, 0),
        ("10.0.0.3", TODAY, "desk", 1, 4, 4, 2.5, -1.2),
        ("10.0.0.4", TODAY, "desk", 2, 4, 4, 2.5, -0.8),
        ("10.0.0.5", TODAY, "desk", 6, 4, 4, 2.5, 0.8),
        ("10.0.0.6", TODAY, "desk", 14, 4, 4, 2.5, 4),
    ]


def test_spike_must_exceed_three_times_trailing_mean(report):
    logs = [
        session(ts=at(hours=hour), proto=6, dstport=445, sentbyte=2)
        for hour, n in enumerate([2, 6, 13])
        for _ in range(n)
    ]
    logs += [
        session(ts=at(hours=2), proto=proto, dstport=80)
        for proto in (17, 1)
        for _ in range(7)
    ]
    assert report(detection.service_slice_spikes, logs, **SERVICE_TABLES) == [
        (A, "files", at(hours=2), 13, 2, 4, 26, 65)
    ]


def test_tightened_policy_allows_any_combination_of_historical_values(
    spark, tmp_path, either_join
):
    before_cutoff = {"ts": at(microseconds=-1)}
    http = {"proto": 6, "dstport": 80}
    history = [
        session(A, B, **before_cutoff, **http),
        session(C, None, **before_cutoff),
        session(WEB, action="deny", **before_cutoff),
    ]
    replay_logs = [
        session(C, B),
        session(A, None, **http),
        session(WEB, A),
        session(A, B, proto=17, dstport=80, ts=at(hours=1)),
    ]
    logs = (
        [{**log, "policyid": 1} for log in history + replay_logs]
        + [session(policyid=2, vd="dmz")] * 2
        + [session()]
    )
    result = dashboards.policy_tightening_replay(
        spark, create_data_dir(tmp_path / "data", fw_traffic=logs), f"{tmp_path}/lists"
    )
    assert rows(result.drop("devname", "policytype")) == [
        (None, 1, 2, 4, 2, 2, 2, 1, 1, 1, 2, at(hours=1)),
        ("dmz", 2, 0, 2, 0, 0, 0, 2, 2, 2, 2, at()),
    ]
    allowlists = spark.read.parquet(f"{tmp_path}/lists")
    assert rows(
        allowlists.filter("kind <> 'destination'"), "kind", "srcip", "dstport"
    ) == [
        ("service", None, None),
        ("service", None, 80),
        ("source", A, None),
        ("source", C, None),
    ]
