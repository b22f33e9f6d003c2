"""Tests for dashboard, hunt and timeline queries against the log store. All log lines are synthetic."""

from collections import defaultdict
from contextlib import suppress
from datetime import UTC, date
from ipaddress import ip_address

import pytest

from moatlog.analytics import hunts
from moatlog.analytics.panels import build_dashboard_panels
from moatlog.detection.timeline import build_incident_timelines
from moatlog.jobs.compaction import compact
from moatlog.operators import frames
from moatlog.plans.detection import incident_timeline
from moatlog.plans.hunting import SAVED_HUNTS, hunt_typed_fields
from moatlog.plans.inputs import ingested
from moatlog.plans.registry import load_reference_queries
from moatlog.settings import IngestSettings
from moatlog.sources.tables import RAW_LINES_SCHEMA, SCHEMAS
from tests.support import (
    at,
    create_data_dir,
    make_df,
    write_parquet,
    make_line_records,
    physical_plan,
    rows,
    run_sql,
)


def logged(timestamp, payload: str) -> str:
    return f"<189>1 {timestamp.isoformat()} fw - - - - {payload}"


OUTBOUND_LOG_PREFIX = "type=traffic vd=root subtype=forward policytype=policy sessionid=1 srcip=10.0.0.1 action=accept"
FGT_LOGS = [
    logged(
        at(),
        f"{OUTBOUND_LOG_PREFIX} dstip=8.8.8.8 sentbyte=100000 rcvdbyte=1 dstport=1024",
    ),
    logged(
        at(hours=1),
        f"{OUTBOUND_LOG_PREFIX} dstip=198.18.255.1 sentbyte=99999 dstport=65536",
    ),
    logged(
        at(hours=1, microseconds=1),
        f"{OUTBOUND_LOG_PREFIX} dstip=8.8.8.8 sentbyte=1e9 dstport=x novel=kept",
    ),
    logged(at(days=-3), f"{OUTBOUND_LOG_PREFIX} dstip=10.0.0.1"),
    logged(
        at(minutes=5),
        "type=utm vd=root locip=10.0.0.1 remip=FD00:0::9 sentbyte=200000 rcvdbyte=1 Case=7 case=8",
    ),
    logged(at(minutes=6), "type=event vd=lab subtype=vpn remip=fd00::9 dstport=2000"),
    logged(at(minutes=7), "type=other srcip=10.0.0.1"),
]
CATALOG = [
    ("fgt", log_type, version, ordinal, name, data_type)
    for ordinal, (log_type, version, name, data_type) in enumerate(
        [
            ("traffic", "7.6", "sentbyte", "string"),
            ("traffic", "7.10", "sentbyte", "NUMBER"),
            ("traffic", "7.6", "dstport", "number"),
            ("traffic", "7.6", "dstip", "ip"),
            ("utm", "7.6", "remip", "ip"),
            ("utm", "7.6", "sentbyte", "uint64"),
            ("utm", "7.6", "Case", "number"),
            ("utm", "7.6", "case", "number"),
        ]
    )
]


@pytest.fixture(scope="module")
def store(spark, tmp_path_factory):
    """Return a log store that was ingested in two batches and then compacted."""
    base_dir = tmp_path_factory.mktemp("site")
    mail_records = make_line_records("mail", [logged(at(), "client_ip=[10.0.0.1]")])
    input_dir = create_data_dir(
        base_dir / "data",
        fgt_syslog=make_line_records("fgt", FGT_LOGS[:2]),
        appliance_syslog=mail_records,
        field_catalog=CATALOG,
    )
    ingest_args = (
        spark,
        input_dir,
        f"{base_dir}/store",
        ["fgt", "mail"],
        ["field_catalog"],
        IngestSettings(typed_fields=True),
    )
    ingested(*ingest_args)
    write_parquet(
        base_dir / "data/fgt_syslog.parquet/second.parquet",
        RAW_LINES_SCHEMA,
        make_line_records("fgt", FGT_LOGS[2:], 2),
    )
    log_store = ingested(*ingest_args)
    compact(log_store, log_store.parts(), log_store.ORDER)
    return log_store


def test_panels_aggregate_selected_streams_within_exact_time_range(store):
    selectors = {
        "stream.log_type": ["traffic", "utm"],
        "observer.type": "firewall",
        "observer.vendor": "ftnt",
        "stream.logid": "*",
    }
    panels_df = build_dashboard_panels(store, at(), at(hours=1), selectors)
    assert rows(
        panels_df.filter("log_type = 'traffic' AND direction = 'outbound'").drop(
            "listener", "log_type", "direction"
        )
    ) == [
        ("action", "accept", 2, 2, 100_001),
        ("destination", "198.18.255.1", 1, 1, 0),
        ("destination", "8.8.8.8", 1, 1, 100_001),
        ("hostname", "fw", 2, 2, 100_001),
        ("source", "10.0.0.1", 2, 2, 100_001),
        ("subtype", "forward", 2, 2, 100_001),
        ("timeline", "2024-02-01 00", 1, 1, 100_001),
        ("timeline", "2024-02-01 01", 1, 1, 0),
        ("total", None, 2, 2, 100_001),
    ]
    assert rows(panels_df.filter("panel = 'action' AND log_type <> 'traffic'")) == [
        ("fgt", "utm", "internal", "action", None, 1, 1, 0)
    ]
    assert all(
        "2024-02-01" in path and ("fgt.traffic" in path or "fgt.utm" in path)
        for path in panels_df.inputFiles()
    )


def test_hunt_requires_well_formed_field_of_declared_type(store):
    matches_df = hunts.run_hunts(
        store,
        SAVED_HUNTS,
        [hunts.TypedField("long", "sentbyte"), hunts.TypedField("ip", "remip")],
    )
    assert rows(
        matches_df, "hunt", "line_id", "sentbyte", "remip", "malformed_fields"
    ) == [
        ("high_port", 0, 100_000, None, []),
        ("large_upload", 0, 100_000, None, []),
        ("malformed", 2, None, None, ["dstport", "sentbyte"]),
        ("watched_network", 1, 99_999, None, []),
        ("watched_network", 4, None, "FD00:0::9", []),
    ]
    assert rows(
        store.scan(["fgt.traffic"]).filter("line_id = 2"),
        "fields.novel",
        "fields.dstport",
    ) == [("kept", "x")]


def test_hunt_prunes_columns_and_pushes_down_predicate(store):
    predicates = {
        "upper": hunts.number_between("Case", 7, 7),
        "text": hunts.text_among("sentbyte", "200000"),
    }
    matches_df = hunts.run_hunts(store, predicates, [hunts.TypedField("long", "case")])
    assert rows(matches_df, "hunt", "line_id", "`case`") == [
        ("text", 4, 8),
        ("upper", 4, 8),
    ]
    plan = physical_plan(matches_df)
    assert "EqualTo(typed.string.sentbyte,200000)" in plan
    assert "message" not in plan and "dstport" not in plan


def count_scan_output_rows(df) -> int:
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .collectLeaves()
        .head()
        .metrics()
        .apply("numOutputRows")
        .value()
    )


def test_ip_and_malformed_field_hunts_skip_row_groups(spark, tmp_path):
    extra_field_by_day = {
        3: "srcip=198.18.7.7",
        4: "dstip=FD00:0::9",
        5: "sentbyte=many",
        6: "srcip=::ffff:198.18.7.7",
    }
    lines = [
        f"date=2024-02-0{day} time=12:00:00 type=traffic srcip=10.0.0.{host} dstport=443 {extra_field_by_day.get(day, '')}"
        for day in range(1, 9)
        for host in range(5)
    ]
    field_types = {
        "srcip": "ip",
        "dstip": "ip",
        "dstport": "number",
        "sentbyte": "number",
    }
    catalog = [
        ("fgt", "traffic", "7.6", ordinal, *field)
        for ordinal, field in enumerate(field_types.items())
    ]
    input_dir = create_data_dir(
        tmp_path / "data",
        fgt_syslog=make_line_records("fgt", lines),
        field_catalog=catalog,
    )
    matches_df = hunt_typed_fields(spark, input_dir, f"{tmp_path}/store")
    matched_days = rows(matches_df, "hunt", "line_id DIV 5 + 1")
    assert set(matched_days) == {
        ("watched_network", 3),
        ("watched_network", 4),
        ("malformed", 5),
    }
    assert count_scan_output_rows(matches_df) == 15


@pytest.mark.parametrize("broadcast_bytes", [0, frames.BROADCAST_BYTES])
def test_timeline_joins_confirmed_cases_on_normalized_ip_and_date(
    spark, store, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(frames, "BROADCAST_BYTES", broadcast_bytes)
    today = date(2024, 2, 1)
    earlier = date(2024, 1, 29)
    cases = [
        ("10.0.0.1", today),
        ("10.0.0.1", earlier),
        ("fd00::9", today),
        ("Fd00::0:9", today),
        ("N/A", today),
        ("8.8.8.8", today),
    ]
    verdicts = [
        (verdict_id, *case, "true_positive", at(days=2))
        for verdict_id, case in enumerate(cases)
    ] + [(9, *cases[-1], None, at(days=2))]
    timeline_df = build_incident_timelines(
        store, make_df(spark, SCHEMAS["analyst_verdicts"], verdicts)
    )
    assert rows(
        timeline_df,
        "case_ip",
        "activity_date",
        "position",
        "listener",
        "line_id",
        "host_side",
    ) == [
        ("10.0.0.1", earlier, 1, "fgt", 3, "both"),
        ("10.0.0.1", today, 1, "fgt", 0, "source"),
        ("10.0.0.1", today, 2, "mail", 0, "source"),
        ("10.0.0.1", today, 3, "fgt", 4, "source"),
        ("10.0.0.1", today, 4, "fgt", 1, "source"),
        ("10.0.0.1", today, 5, "fgt", 2, "source"),
        *(
            (ip, today, *entry)
            for ip in ("Fd00::0:9", "fd00::9")
            for entry in [(1, "fgt", 4, "destination"), (2, "fgt", 5, "source")]
        ),
    ]


def test_timeline_plan_finds_events_for_confirmed_hosts_across_products(
    spark, data_dir
):
    def try_parse_ip(text):
        with suppress(ValueError):
            return ip_address(text)

    case_ips_by_host_date = defaultdict(list)
    qualify_latest = "QUALIFY row_number() OVER (PARTITION BY srcip, activity_date ORDER BY decided_at DESC, verdict_id DESC)"
    for case in run_sql(
        data_dir, f"SELECT * FROM analyst_verdicts {qualify_latest} = 1"
    ).to_pylist():
        if case["verdict"] == "true_positive" and try_parse_ip(case["srcip"]):
            case_ips_by_host_date[
                try_parse_ip(case["srcip"]), case["activity_date"]
            ].append(case["srcip"])
    ingest_queries = (
        sql
        for name, sql in load_reference_queries().items()
        if name.startswith("ingest_") and "AS source_port" in sql
    )
    ingest_queries = {
        *ingest_queries,
        load_reference_queries()["ingest_edr"],
        load_reference_queries()["ingest_mail"],
    }
    expected = [
        (case_ip, event["event_time"], event["line_id"])
        for query in ingest_queries
        for event in run_sql(data_dir, query).to_pylist()
        for host in {
            try_parse_ip(event.get(column))
            for column in ("source_ip", "destination_ip")
        }
        for case_ip in case_ips_by_host_date[
            host, event["event_time"].astimezone(UTC).date()
        ]
    ]
    assert (
        rows(incident_timeline(spark, data_dir), "case_ip", "event_time", "line_id")
        == sorted(expected)
        != []
    )
