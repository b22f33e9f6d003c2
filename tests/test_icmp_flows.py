"""Tests for ICMP Community ID hashes, checked against the published algorithm. The sessions are synthetic."""

import base64
import hashlib
import struct
from ipaddress import ip_address

from moatlog.plans.enrichment import community_id, icmp_flow_ids
from tests.support import create_data_dir, rows, session

ICMP_REPLY_TYPES = {
    1: {8: 0, 10: 9, 13: 14, 15: 16, 17: 18},
    58: {128: 129, 130: 131, 133: 134, 135: 136, 139: 140, 144: 145},
}


def reference_community_id(source, destination, protocol, message_type, code):
    paired_types = ICMP_REPLY_TYPES[protocol] | {
        reply: request for request, reply in ICMP_REPLY_TYPES[protocol].items()
    }
    ports = (message_type, paired_types.get(message_type, code))
    endpoints = [
        (ip_address(address).packed, port)
        for address, port in zip((source, destination), ports)
    ]
    (first_ip, first_port), (second_ip, second_port) = (
        sorted(endpoints) if message_type in paired_types else endpoints
    )
    flow_bytes = (
        b"\0\0"
        + first_ip
        + second_ip
        + struct.pack("!BBHH", protocol, 0, first_port, second_port)
    )
    return "1:" + base64.b64encode(hashlib.sha1(flow_bytes).digest()).decode()


def test_all_icmp_types_match_reference_in_both_directions(spark, tmp_path):
    hosts_by_protocol = {1: ("10.0.0.1", "9.0.0.2"), 58: ("fd00::1", "3fff::2")}
    messages = [
        (source, destination, protocol, message_type, message_type % 5)
        for protocol, (host_a, host_b) in hosts_by_protocol.items()
        for source, destination in (
            (host_a, host_b),
            (host_b, host_a),
            (host_a, host_a),
        )
        for message_type in range(256)
    ]
    logs = [
        session(
            source,
            destination,
            log_id=n,
            proto=protocol,
            service=f"icmp/{message_type}/{code}",
        )
        for n, (source, destination, protocol, message_type, code) in enumerate(
            messages
        )
    ]
    actual = rows(
        icmp_flow_ids(spark, create_data_dir(tmp_path, fw_traffic=logs)),
        "log_id",
        "community_id",
    )
    assert actual == [
        (n, reference_community_id(*message)) for n, message in enumerate(messages)
    ]


def test_ping_and_reply_share_hash_and_unknown_messages_get_null(spark, tmp_path):
    hosts = ("192.168.0.89", "192.168.0.1")
    cases = [
        (hosts, 1, "PING"),
        (hosts[::-1], 1, "icmp/0/0"),
        (hosts, 1, None),
        (hosts, 1, "icmp/256/0"),
        ((hosts[0], "::1"), 1, "PING"),
        (hosts, 6, "PING"),
    ]
    logs = [
        session(*endpoints, log_id=n, proto=protocol, service=service)
        for n, (endpoints, protocol, service) in enumerate(cases)
    ]
    data_dir = create_data_dir(tmp_path, fw_traffic=logs)
    published_hash = "1:X0snYXpgwiv9TZtqg64sgzUn6Dk="
    assert rows(icmp_flow_ids(spark, data_dir), "log_id", "community_id") == [
        *enumerate([published_hash] * 2 + [None] * 3)
    ]
    assert community_id(spark, data_dir).filter("community_id IS NOT NULL").count() == 0
