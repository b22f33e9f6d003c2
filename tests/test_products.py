"""Tests for each product's normalization, using synthetic log lines and hand-computed expected events."""

import pytest

from moatlog.operators.lookups import Lookups
from moatlog.operators.normalize import normalize
from moatlog.operators.parsing import parse_lines
from moatlog.products import PRODUCTS, select_products
from moatlog.settings import IngestSettings
from moatlog.sources.tables import MIXED_RAW_LINES_SCHEMA, SCHEMAS
from tests.support import (
    at,
    make_df,
    make_line_records,
    make_lines_df,
    collect_dicts,
    rows,
)
from tests.test_ingest import get_nested_value

LAYOUT = (
    "FUTURE_USE serial type subtype src dst natsrc natsport dport proto bytes bytes_sent elapsed misc"
    " characteristic_of_app"
)
TABLES = {
    "field_catalog": [
        ("panos", "THREAT", "1.0", n, name, "string")
        for n, name in enumerate(LAYOUT.split())
    ],
    "ip_protocols": [(6, "TCP"), (17, "UDP"), (200, "ipv6-icmp"), (58, "IPv6-ICMP")],
    "code_labels": [
        ("waf_attack", "20", "Injection"),
        ("port_category", "53", "naming"),
    ],
    "public_suffixes": [("test",), ("co.test",)],
    "agent_rules": [
        (2, "browser", "Kite", "Other"),
        (1, "browser", r"Kite/(\d+)", "Kite"),
    ],
    "geo_ranges": [("8.0.0.0/8", "AA")],
}

CASES = {
    "threat log with fallback keys": (
        "fgt",
        "type=utm subtype=virus action=blocked logid=0211008192 locip=10.0.0.1 src_port=x locport=9"
        " remip=8.8.8.8 dst_port=53"
        ' proto=17 src_int=lan policy_id=4 voip_proto=sip scertcname=cert qname=A.b.Co.Test. ipaddr=" 1.1.1.1,,1.1.1.1"'
        " trueclntip=::1 filesize=1.5 unauthuser=guest dstuser=bob crscore=5",
        {
            "source.ip": "10.0.0.1",
            "source.port": None,
            "destination.ip": "8.8.8.8",
            "network.direction": "outbound",
            "network.transport_port": "udp/53",
            "network.protocol_category": "naming",
            "network.protocol": "sip",
            "observer.ingress.interface.name": "lan",
            "rule.id": "4",
            "tls.client.server_name": "cert",
            "file.size": None,
            "dns.question.registered_domain": "b.co.test",
            "dns.resolved_ip": ["1.1.1.1", "1.1.1.1"],
            "related.ip": ["1.1.1.1", "1.1.1.1", "10.0.0.1", "8.8.8.8", "::1"],
            "related.user": ["guest", "bob"],
            "event.category": "malware",
            "event.type": ["connection", "denied"],
            "event.kind": "alert",
            "event.message_id": "008192",
            "observer.vendor": "ftnt",
            "observer.product": "fgt",
            "observer.type": "firewall",
        },
    ),
    "threat log of an unknown kind": (
        "fgt",
        "type=utm subtype=new action=new logid=12345",
        {
            "event.category": None,
            "event.type": ["connection"],
            "event.kind": "event",
            "event.message_id": None,
            "related": None,
        },
    ),
    "session with a host profile": (
        "fgt",
        "type=traffic srcip=10.0.0.1 srcname=pc mastersrcmac=aa osname=Pane devtype=Laptop unauthuser=guest crscore=3",
        {
            "host.ip": "10.0.0.1",
            "host.name": "pc",
            "host.mac": ["aa"],
            "host.os.name": "Pane",
            "host.type": "Laptop",
            "host.user.name": "guest",
            "host.risk.static_score": 3,
            "rule.id_name": " - ",
        },
    ),
    "vpn event": (
        "fgt",
        "type=event subtype=vpn remip=8.8.8.8 dstip=10.0.0.1 dstport=any sess_duration=2"
        ' dst_host=gw file=f seq="1, ,2"',
        {
            "source.ip": "8.8.8.8",
            "destination.port": None,
            "network.transport_port": "/any",
            "network.direction": None,
            "event.duration": 2 * 10**9,
            "destination.address": "gw",
            "file.name": "f",
            "field_lists.seq": ["1", "2"],
        },
    ),
    "system event": (
        "fgt",
        "type=event subtype=system remip=8.8.8.8 proto=6 duration=9223372037 sess_duration=1",
        {"source": None, "network.transport_port": None, "event.duration": None},
    ),
    "line of no route": (
        "fgt",
        'msg="type=traffic" type=Traffic srcip=10.0.0.1',
        {
            "source": None,
            "fields.srcip": "10.0.0.1",
            "data_stream.dataset": "fgt.Traffic",
        },
    ),
    "positional url log": (
        "panos",
        ',s,THREAT,url,10.0.0.1,8.8.8.8,1.1.1.1,99,,IPv6-ICMP,7,100,3,a.test/x,"evasive, ,tunnels"',
        {
            "source.nat.port": 99,
            "network.transport_port": "ipv6-icmp/",
            "network.iana_number": 58,
            "network.bytes": 7,
            "event.duration": 3 * 10**9,
            "url.original": "a.test/x",
            "file": None,
            "observer.vendor": "panw",
            "field_lists.characteristic_of_app": ["evasive", "tunnels"],
            "destination.geo.country_iso_code": "AA",
        },
    ),
    "relayed positional file log": (
        "panos",
        "relay,,s,THREAT,wildfire,N/A,,,,443,odd,,,,bad.exe",
        {
            "file.name": "bad.exe",
            "url": None,
            "source.ip": "N/A",
            "network.direction": None,
            "network.iana_number": None,
        },
    ),
    "endpoint detection": (
        "edr",
        "Message Type: Security Event;Source IP: host 10.0.0.1:80;Destination: none;MAC Address: aa, bb;"
        "Process Name: a: b;First Seen: 01-Feb-2024, 01:00:00;Last Seen: 31-Feb-2024, 01:00:00",
        {
            "data_stream.dataset": "edr.security_event",
            "source.ip": "10.0.0.1",
            "destination": None,
            "host.mac": ["aa", "bb"],
            "process.name": "a: b",
            "field_times": {"FirstSeen": at(hours=1)},
        },
    ),
    "mail": (
        "mail",
        'hfrom=author from=envelope client_ip="mx [2001:db8::1]" disposition="Tag; ;Reject" subtype=smtp msg="to=<x>"',
        {
            "email.from.address": "author",
            "email.sender.address": "envelope",
            "email.to": None,
            "source.ip": "2001:db8::1",
            "field_lists.disposition": ["Tag", "Reject"],
            "observer.type": "antispam",
        },
    ),
    "json web request": (
        "waf_json",
        '{"src":"8.8.8.8","src_port":"80","dst_port":443,"http_retcode":1e3,"http_version":1.10,'
        '"policy":"a 1.10 \\" 2.50",'
        '"log_id":12345678901234567890.10,"http_host":"www.shop.test","inner":{"dst":"1.1.1.1","n":[-0,2.50]}}',
        {
            "source.port": 80,
            "destination.port": 443,
            "http.response": None,
            "fields.http_retcode": "1e3",
            "http.version": "1.10",
            "rule.name": 'a 1.10 " 2.50',
            "event.code": "12345678901234567890.10",
            "fields.inner": '{"dst":"1.1.1.1","n":[-0,2.50]}',
            "destination.ip": None,
            "url.registered_domain": "shop.test",
            "source.geo.country_iso_code": "AA",
        },
    ),
    "json with an impossible number": (
        "waf_json",
        '{"src":"8.8.8.8","n":01.5}',
        {"fields": {}, "source": None},
    ),
    "cloud web request": (
        "waf_cloud",
        "cat=attack src=1.1.1.1 src_ip=8.8.8.8 http_agent=Kite/7 http_retcode=OK",
        {
            "stream.log_type": "attack",
            "source.ip": "8.8.8.8",
            "user_agent.name": "Kite",
            "user_agent.version": "7",
            "http": None,
        },
    ),
    "key/value web attack": (
        "waf_kv",
        "type=attack log_id=20 src=N/A signature_id=7 signature_cve_id=CVE-0 msg=why policy=set",
        {
            "source": None,
            "rule.description": "why",
            "rule.ruleset": "set",
            "vulnerability.id": "7",
            "event.description": "Injection",
        },
    ),
    "key/value web traffic": (
        "waf_kv",
        "type=traffic log_id=20 src=n/a signature_id=7 signature_cve_id=CVE-0 msg=why",
        {
            "source.ip": "n/a",
            "rule": None,
            "vulnerability.id": "CVE-0",
            "event.description": None,
        },
    ),
    "endpoint alert": (
        "xdr",
        r"CEF:0|Maker|Agent|1|42|Odd \| run|9|src=10.0.0.1 spt=x filePath=C:\\a b\=c.exe act=Blocked",
        {
            "threat.name": "Odd | run",
            "event.code": "42",
            "host.ip": "10.0.0.1",
            "source.port": None,
            "file.path": r"C:\a b=c.exe",
        },
    ),
    "endpoint agent": (
        "agent",
        "timestamp=1706749200 srcip=10.0.0.1:5 dstip=cdn.test deviceip=10.0.0.1"
        " emshostname=ems srcname=app remotename=a.cdn.test",
        {
            "event_time": at(hours=1),
            "source.address": "10.0.0.1:5",
            "destination.ip": None,
            "observer.hostname": "ems",
            "related.ip": ["10.0.0.1", "10.0.0.1"],
            "process.executable": "app",
            "url.registered_domain": "cdn.test",
        },
    ),
    "load balancer": (
        "adc",
        "type=traffic, subtype=dns ,src=10.0.0.1,dst=8.8.8.8,proto=udp,fqdn=co.test,resip=1.1.1.1",
        {
            "data_stream.dataset": "adc.traffic.dns",
            "source.geo": None,
            "destination.geo.country_iso_code": "AA",
            "network": None,
            "dns.question.registered_domain": None,
            "dns.resolved_ip": ["1.1.1.1"],
        },
    ),
    "file scan": (
        "sandbox",
        "date=2024-02-01 time=02:00:00 srcip=N/A cip=10.0.0.1 sip=8.8.8.8 sport=25 susr=ann"
        " stime=soon scanstart=1 scaned=1706745600",
        {
            "event_time": at(hours=2),
            "source.ip": "10.0.0.1",
            "source.port": None,
            "destination.port": 25,
            "source.user.name": ["ann"],
            "event.start": None,
            "event.end": at(),
        },
    ),
}


@pytest.fixture(scope="module")
def events(spark):
    lookups = Lookups(
        **{
            name: make_df(spark, SCHEMAS[name], records)
            for name, records in TABLES.items()
        }
    )
    lines = (
        make_line_records(listener, [line], n)[0]
        for n, (listener, line, _) in enumerate(CASES.values())
    )
    normalized_events = collect_dicts(
        normalize(
            make_df(spark, MIXED_RAW_LINES_SCHEMA, lines),
            list(PRODUCTS.values()),
            lookups,
        )
    )
    return dict(
        zip(
            CASES,
            sorted(normalized_events, key=lambda event: event["line_id"]),
            strict=True,
        )
    )


@pytest.mark.parametrize("name", CASES)
def test_line_is_normalized_to_expected_event(events, name):
    expected = CASES[name][2]
    assert {path: get_nested_value(events[name], path) for path in expected} == expected


def test_device_clock_mode_tags_missing_timezone_and_invalid_time(spark):
    lines = [
        "<1>date=2024-02-01 time=00:00:00 tz=+0100",
        "<1>date=2024-02-01 time=00:00:00",
        "<1>time=25 tz=+0100",
        "<1>a=1",
    ]
    settings = IngestSettings(device_clock=True)
    tagged_df = normalize(
        make_lines_df(spark, "fgt", lines),
        select_products(["fgt_unmatched"]),
        Lookups(),
        settings,
    )
    assert rows(tagged_df, "line_id", "tags") == [
        (0, None),
        (1, ["default_timezone"]),
        (2, ["clock_failed"]),
        (3, ["default_timezone", "clock_failed"]),
    ]


def test_rfc3164_header_requires_space_padded_day(spark):
    lines = make_lines_df(
        spark, "fgt", [f"<1>Feb {day} 10:00:00 fw a=1" for day in (" 5", "15", "05")]
    )
    assert rows(parse_lines(lines, ["fgt"]), "line_id", "header_form") == [
        (0, "rfc3164"),
        (1, "rfc3164"),
        (2, "bare"),
    ]
