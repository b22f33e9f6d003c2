"""Reports over raw lines, against rows worked out by hand. The lines are made up for the tests."""

from datetime import date

import pytest

from moatlog.operators.catalog import csv_layouts
from moatlog.plans import dashboards, extraction, hunting, storage
from moatlog.sources.tables import SCHEMAS, read_lookup_csv, write_lookup_csv
from tests.support import at, create_data_dir, make_df, make_line_records, rows

TODAY = date(2024, 2, 1)
BASE_LAYOUT = ("FUTURE_USE", "serial", "type", "subtype", "src", "dst", "action")
LAYOUTS = {
    "TRAFFIC": (*BASE_LAYOUT, "session_end_reason", "vsys", "bytes", "elapsed"),
    "THREAT": (*BASE_LAYOUT, "threatid"),
    "SYSTEM": (*BASE_LAYOUT[:3], "severity"),
}
CATALOG = [
    ("panos", name, "1.0", n, column, "string")
    for name, layout in LAYOUTS.items()
    for n, column in enumerate(layout)
]
CATALOG += [
    ("fgt", "utm", "7.6", 0, "size", "string"),
    ("fgt", "utm", "7.10", 0, "size", "ip"),
    ("fgt", "utm", "7.10", 1, "size", "Number"),
    ("fgt", "utm", "7.6", 1, "srcip", "IP"),
    ("fgt", "event", "7.6", 0, "unused", "uint8"),
]


def logged(payload: str, **delay: float) -> str:
    return f"<189>1 {at(**delay).isoformat()} fw - - - - {payload}"


@pytest.fixture
def report(spark, tmp_path):
    def run(plan, *columns, fgt=(), panos=()):
        lines = {
            "fgt_syslog": make_line_records("fgt", fgt),
            "panos_syslog": make_line_records("panos", panos),
        }
        return rows(
            plan(
                spark,
                create_data_dir(
                    tmp_path / plan.__name__, field_catalog=CATALOG, **lines
                ),
            ),
            *columns,
        )

    return run


SESSIONS = [
    *[logged(",s1,TRAFFIC,end,10.0.0.1,8.8.8.8,allow,tcp-rst-from-client,vsys1,450,2")]
    * 2,
    logged(",s1,TRAFFIC,drop,10.0.0.1,8.8.8.8,deny,,Vsys2,many,8", minutes=1),
    ",s1,SYSTEM,critical",
    "junk",
]


def test_streams_are_label_tuples_with_nulls(report):
    fgt = [
        logged("type=traffic vd=root logid=13 srcip=10.0.0.1 dstip=10.0.0.2"),
        "type=utm logid=1 locip=8.8.8.8 remip=::1",
    ]
    fgt += ["type=event logid=2 srcip=10.0.0.1 dstip=10.0.0.2"] * 2
    assert report(
        hunting.stream_inventory, fgt=fgt, panos=SESSIONS[:2] + SESSIONS[4:]
    ) == [
        ("fgt", None, None, None, "event", None, None, None, None, 2),
        ("fgt", None, None, None, "utm", None, None, None, "inbound", 1),
        ("fgt", "fw", None, "root", "traffic", None, None, "13", "internal", 1),
        ("panos", None, None, None, None, None, None, None, None, 1),
        ("panos", "fw", None, "vsys1", "TRAFFIC", "end", None, None, "outbound", 2),
    ]


def test_every_label_lists_its_values_even_if_it_has_none(report):
    assert report(hunting.label_value_sets, panos=SESSIONS) == [
        ("device_name", [], 0),
        ("direction", ["outbound"], 1),
        ("hostname", ["fw"], 1),
        ("subtype", ["drop", "end"], 2),
        ("type", ["SYSTEM", "TRAFFIC"], 2),
        ("vsys", ["Vsys2", "vsys1"], 2),
    ]


def test_what_flows_into_an_action_flows_out_of_it(report):
    assert report(dashboards.panos_action_flows, panos=SESSIONS) == [
        ("outbound", 1, "drop", "deny", 1),
        ("outbound", 1, "end", "allow", 2),
        ("outbound", 2, "allow", "tcp-rst-from-client", 2),
        ("outbound", 2, "deny", None, 1),
    ]


def test_performance_rates_and_their_busiest_minute(report):
    counts = (
        "sessions",
        "denied_sessions",
        "reset_sessions",
        "system_events",
        "severe_system_events",
    )
    rates = (
        "bits_per_second",
        "peak_bits_per_second",
        "peak_sessions_per_second",
        "mean_session_seconds",
    )
    assert report(
        dashboards.firewall_performance_overview, *counts, *rates, panos=SESSIONS
    ) == [(3, 1, 2, 1, 1, 2, 120, 2 / 60, 4)]


def test_threats_of_both_firewalls_with_fallback_keys(report):
    fgt = [
        logged(
            "type=utm subtype=ips attack=Worm virus=other srcip=10.0.0.1 locip=1.1.1.1 dstip=8.8.8.8"
        ),
        logged("type=utm subtype=ips virus=Worm locip=10.0.0.2 remip=8.8.8.8", hours=1),
        logged("type=traffic attack=Worm"),
    ]
    assert report(
        dashboards.threat_overview,
        fgt=fgt,
        panos=[",s1,THREAT,url,N/A,,alert,Phish", *SESSIONS],
    ) == [
        ("fgt", "outbound", "ips", "Worm", None, 2, 2, 1, at(), at(hours=1)),
        ("panos", None, "url", "Phish", "alert", 1, 1, 0, at(), at()),
    ]


def test_only_successes_after_the_first_failure_of_the_day_count(report):
    failure, success = (
        f"type=event subtype=vpn remip=8.8.8.8 action={action}"
        for action in ("ssl-login-fail", "tunnel-up")
    )
    fgt = [
        logged(f"{failure} user={user}", hours=hour)
        for hour, user in enumerate(["Ann", "ann", "bob", ""], 1)
    ]
    fgt += [logged(success, hours=hour) for hour in (0, 1, 2, 24)] + [
        logged(f"{failure} remip=")
    ]
    assert report(dashboards.vpn_login_failures, fgt=fgt) == [
        ("8.8.8.8", TODAY, 4, 2, at(hours=1), at(hours=4), 1)
    ]
    assert report(
        dashboards.system_event_overview,
        "event_date",
        "action",
        "events",
        "users",
        "sources",
        fgt=fgt[:7],
    ) == [
        (TODAY, "ssl-login-fail", 4, 2, 1),
        (TODAY, "tunnel-up", 3, 0, 1),
    ]


def test_a_line_names_an_address_once_in_any_role(report):
    fgt = [
        logged("type=traffic srcip=10.0.0.1 transip=10.0.0.1 dstip=N/A ipaddr=1.1.1.1"),
        logged('type=utm locip=10.0.0.1 ipaddr="::1, ::1"', hours=1),
        logged("type=event srcip=10.0.0.1", hours=2),
    ]
    assert report(hunting.pivot_on_address, fgt=fgt) == [
        ("10.0.0.1", 1, 1, 1, at(), at(hours=1)),
        ("::1", 0, 1, 0, at(hours=1), at(hours=1)),
    ]


def test_probes_without_a_latency_are_counted_apart(report):
    fgt = [
        f"type=event subtype=sdwan interface=wan latency={latency}"
        for latency in ("1.5", "4.5", "-1", "NaN")
    ]
    assert report(dashboards.sdwan_link_health, fgt=fgt) == [
        (None, "wan", TODAY, 4, 2, 1.5, 3, 4.5)
    ]


def test_ingest_volume_counts_bytes_by_arrival(report):
    assert report(
        dashboards.ingest_volume, fgt=["é", "abc"], panos=[logged("x", days=-9)]
    ) == [
        ("fgt", None, at(), 2, 5, 2),
        ("panos", "fw", at(), 1, len(logged("x")), 1),
    ]


def test_fields_take_their_newest_type_and_are_compared_with_the_catalogue(report):
    fgt = [
        "type=utm size=12 srcip=N/A",
        "type=utm size=+3 srcip=::1",
        "type=utm size=12",
        "type=other size=1",
    ]
    assert [
        row for row in report(extraction.type_fields_by_catalog, fgt=fgt) if row[0] != 2
    ] == [
        (0, "size", "long", None, 12, None, False),
        (0, "srcip", "ip", None, None, None, True),
        (0, "type", "string", "utm", None, None, False),
        (1, "size", "long", None, None, None, True),
        (1, "srcip", "ip", None, None, "::1", False),
        (1, "type", "string", "utm", None, None, False),
    ]
    assert [
        row[1:] for row in report(extraction.profile_fields, fgt=fgt) if row[0] == "fgt"
    ] == [
        ("event", "unused", True, 0, 0, None),
        ("utm", "size", True, 3, 2, 1),
        ("utm", "srcip", True, 2, 2, 2 / 3),
        ("utm", "type", False, 3, 1, 1),
    ]


def test_exports_keep_quotes_microseconds_and_absent_labels(report):
    payload = r'type=event vd=root user=É msg="say \"hi\" \\ 😀"'
    fgt = [logged(payload, microseconds=7), logged(payload, hours=1), "junk"]
    assert report(storage.export_json_by_type, fgt=fgt) == [
        (n, "event", instant, payload, 4, "É", r'say "hi" \ 😀')
        for n, instant in enumerate([at(microseconds=7), at(hours=1)])
    ]
    assert report(storage.export_labelled_streams, fgt=fgt) == [
        (None, None, None, None, None, 1, at(), at()),
        (None, "fw", "root", "event", None, 2, at(microseconds=7), at(hours=1)),
    ]


def test_a_lookup_csv_keeps_its_values_and_refuses_wrong_ones(spark, tmp_path):
    schema = SCHEMAS["ip_protocols"]
    protocols = [(0, None), (1, ""), (2, ' a, "b"\nc ')]
    write_lookup_csv(make_df(spark, schema, protocols), f"{tmp_path}/good")
    assert rows(read_lookup_csv(spark, f"{tmp_path}/good", schema)) == protocols
    for name, text in {
        "type": "proto,keyword\nsix,TCP\n",
        "header": "number,keyword\n6,TCP\n",
    }.items():
        (tmp_path / name).write_text(text)
        with pytest.raises(Exception, match="FAILED_READ_FILE"):
            read_lookup_csv(spark, f"{tmp_path}/{name}", schema).collect()


def test_catalogue_versions_are_layered_from_their_csv_folders(spark, tmp_path):
    for version, listed in {
        "7.10": "utm,0,size,number",
        "7.6": "utm,0,size,string\nutm,1,srcip,ip",
    }.items():
        (folder := tmp_path / f"fw_version={version}").mkdir()
        (folder / "fields.csv").write_text(
            f"log_type,ordinal,field_name,data_type\n{listed}\n"
        )
    assert rows(
        extraction.merge_field_catalog(spark, str(tmp_path), versions_dir=str(tmp_path))
    ) == [
        ("utm", "size", "long", "7.6", "7.10", True),
        ("utm", "srcip", "ip", "7.6", "7.6", False),
    ]


def test_an_impossible_csv_position_is_refused(spark):
    with pytest.raises(ValueError, match="ordinal"):
        csv_layouts(
            make_df(
                spark,
                SCHEMAS["field_catalog"],
                [("panos", "TRAFFIC", "1.0", 10**9, "far", "string")],
            )
        )
