"""Tests for IP address handling, checked against Python's ``ipaddress`` and ``hashlib``."""

import base64
import hashlib
import ipaddress
import random
import struct

import pytest

from moatlog.functions import addresses, network
from moatlog.operators import ranges
from moatlog.operators.lookups import locate
from moatlog.operators.sessions import with_direction
from tests.support import evaluate_expression, make_df, rows, session, make_sessions_df

EDGE_CASES = [
    None,
    "",
    "N/A",
    " 10.0.0.7",
    "10.0.0.7 ",
    "10.0.0.7\n",
    "10.0.7",
    "10.0.0.256",
    "010.0.0.1",
    "1.2.3.4.5",
    "१.2.3.4",
    "0.0.0.0",
    "255.255.255.255",
    "172.31.255.255",
    "172.32.0.0",
    "100.127.255.255",
    "100.128.0.0",
    "192.0.0.8",
    "::",
    "::1",
    "1::",
    ":::",
    "1::2::3",
    ":1",
    "1:",
    "FD00::A",
    "fe80::1%eth0",
    "12345::",
    "100::1",
    "2001::1",
    "2002::1",
    "1:2:3:4:5:6:7:8",
    "1:2:3:4:5:6:7::",
    "::2:3:4:5:6:7:8",
    "1:2:3:4::5:6:7:8",
    "1:2:3:4:5:6:7",
    "1:2:3:4:5:6:7:8:9",
    "::ffff:10.0.0.9",
    "::ffff:0:a00:9",
    "1:2:3:4:5:6:1.2.3.4",
    "1:2:3:4:5::1.2.3.4",
    "1:2:3:4:5:6::1.2.3.4",
    "1.2.3.4::",
    "1:" * 50_000,
]


def try_parse_ip(text):
    try:
        return None if text is None or "%" in text else ipaddress.ip_address(text)
    except ValueError:
        return None


@pytest.fixture(scope="module")
def texts():
    """Return the edge cases, each named network's boundary addresses and their neighbours, and random mutations."""
    rng = random.Random(1)
    samples = list(EDGE_CASES)
    for cidr in network.expand_networks(network.NAMED_NETWORKS):
        block = ipaddress.ip_network(cidr)
        for address_int in (
            int(block[0]) - 1,
            int(block[0]),
            int(block[-1]),
            int(block[-1]) + 1,
        ):
            address = type(block[0])(address_int % 2**block.max_prefixlen)
            samples += [str(address), address.exploded.upper()]
    for text in rng.choices(
        [text for text in samples if text and len(text) < 50], k=3000
    ):
        position = rng.randrange(len(text))
        samples.append(
            text[:position]
            + rng.choice(["", ":", "::", ".", "0", "5", "f", "g"])
            + text[position + rng.randrange(2) :]
        )
    return samples


def test_address_key_encodes_valid_addresses_and_is_null_otherwise(spark, texts):
    expected = [
        (a := try_parse_ip(text)) and f"{a.version}{a.packed.hex().upper()}"
        for text in texts
    ]
    assert evaluate_expression(spark, addresses.address_key("text"), texts) == expected


def test_classify_address_returns_first_matching_class(spark, texts):
    def classify(address):
        matching_classes = (
            name
            for name, cidrs in network.ADDRESS_CLASSES.items()
            for c in cidrs
            if address in ipaddress.ip_network(c)
        )
        return next(matching_classes, "public")

    expected = [(a := try_parse_ip(text)) and classify(a) for text in texts]
    assert (
        evaluate_expression(
            spark, network.classify_address(addresses.address_key("text")), texts
        )
        == expected
    )


@pytest.mark.parametrize(
    "cidrs",
    [
        [],
        ["0.0.0.0/0"],
        ["::/0", "10.0.0.0/32", "127.255.255.25/32", "0.0.0.0/5"],
        network.expand_networks(network.INTERNAL_NETWORKS),
        network.expand_networks(["documentation", "ipv4_mapped", "reserved"]),
        ["::ffff:10.0.0.8/127", "192.168.255.248/29"],
    ],
)
def test_cidr_membership(spark, texts, cidrs):
    expected = [
        (a := try_parse_ip(text))
        and any(a in ipaddress.ip_network(cidr) for cidr in cidrs)
        for text in texts
    ]
    assert (
        evaluate_expression(spark, addresses.in_cidrs("text", cidrs), texts) == expected
    )


@pytest.mark.parametrize("length", [0, 13, 24, 27, 32])
def test_ipv4_network(spark, length):
    expected = [
        str(ipaddress.ip_network(f"172.31.200.77/{length}", strict=False)),
        None,
        None,
    ]
    assert (
        evaluate_expression(
            spark,
            addresses.ipv4_network("text", length),
            ["172.31.200.77", "::1", "1.2.3"],
        )
        == expected
    )


def test_extract_address_matches_only_standalone_addresses(spark):
    cases = {
        "mx.example.org [8.8.8.8]": "8.8.8.8",
        "1.2.3.4:443 then 5.6.7.8": "1.2.3.4",
        "relay (3fff:5::9)": "3fff:5::9",
        "v1.2.3.4 1.2.3.4.5 1.2.3.4:x 1.2.3.999 9.9.9.9": "9.9.9.9",
        "ends a sentence 1.2.3.4.": None,
        "File Access": None,
    }
    assert evaluate_expression(spark, addresses.extract_address("text"), cases) == list(
        cases.values()
    )


def test_direction_respects_custom_internal_networks(spark):
    logs_df = make_sessions_df(
        spark,
        [
            session("10.0.0.1", "203.0.113.5"),
            session("8.8.8.8", "fd00::1"),
            session("N/A"),
        ],
    )
    assert rows(with_direction(logs_df), "direction") == [
        (None,),
        ("inbound",),
        ("outbound",),
    ]
    custom_direction_df = with_direction(
        logs_df, [*network.INTERNAL_NETWORKS, "203.0.113.0/24"]
    )
    assert rows(with_direction(custom_direction_df), "direction") == [
        (None,),
        ("inbound",),
        ("internal",),
    ]


def reference_community_id(
    source, source_port, destination, destination_port, protocol, seed
):
    (first_ip, first_port), (second_ip, second_port) = sorted(
        [
            (try_parse_ip(source).packed, source_port),
            (try_parse_ip(destination).packed, destination_port),
        ]
    )
    ports = (
        struct.pack("!HH", first_port, second_port) if protocol in (6, 17, 132) else b""
    )
    digest = hashlib.sha1(
        struct.pack("!H", seed) + first_ip + second_ip + bytes([protocol, 0]) + ports
    ).digest()
    return "1:" + base64.b64encode(digest).decode()


@pytest.mark.parametrize("seed", [0, 513])
def test_community_id(spark, seed):
    valid_flows = [
        ("128.232.110.120", 34855, "66.35.250.204", 80, 6),
        ("66.35.250.204", 80, "128.232.110.120", 34855, 6),
        ("10.0.0.1", 65535, "10.0.0.1", 0, 17),
        ("FD00::A", 1, "fd00:0::9", 2, 132),
        ("10.0.0.2", None, "10.0.0.1", 99999, 47),
    ]
    invalid_flows = [
        *(
            ("10.0.0.1", 1, "10.0.0.2", 2, protocol)
            for protocol in (1, 58, 256, -1, None)
        ),
        *(("10.0.0.1", port, "10.0.0.2", 2, 6) for port in (None, -1, 65536)),
        *(("10.0.0.1", 1, destination, 2, 6) for destination in ("::1", "N/A", None)),
    ]
    schema = "n INT, a STRING, a_port BIGINT, b STRING, b_port BIGINT, proto BIGINT"
    flows_df = make_df(
        spark,
        schema,
        [(n, *flow) for n, flow in enumerate(valid_flows + invalid_flows)],
    )
    expression = network.community_id(
        addresses.address_key("a"),
        "a_port",
        addresses.address_key("b"),
        "b_port",
        "proto",
        seed,
    )
    hashes = [value for _, value in rows(flows_df, "n", expression)]
    assert hashes == [reference_community_id(*flow, seed) for flow in valid_flows] + [
        None
    ] * len(invalid_flows)
    assert (
        reference_community_id(*valid_flows[0], seed=0)
        == "1:LQU9qZlK+B5F3KDmev6m5PMibrg="
    )


def random_networks(rng, count):
    for _ in range(count):
        network_cls, bits = rng.choice(
            [(ipaddress.IPv4Network, 32), (ipaddress.IPv6Network, 128)]
        )
        yield network_cls((rng.getrandbits(bits), rng.randint(3, bits)), strict=False)


def boundary_addresses(blocks):
    boundaries = (
        (block, int(block[end]) + offset)
        for block in blocks
        for end in (0, -1)
        for offset in (-1, 0, 1)
    )
    return sorted(
        {
            str(type(block[0])(address_int % 2**block.max_prefixlen))
            for block, address_int in boundaries
        }
    ) + ["N/A"]


@pytest.mark.parametrize("broadcast_rows", [ranges.BROADCAST_ROWS, 0])
def test_range_lookup_handles_any_prefix_length(spark, monkeypatch, broadcast_rows):
    monkeypatch.setattr(ranges, "BROADCAST_ROWS", broadcast_rows)
    blocks = []
    for block in random_networks(random.Random(2), 200):
        if not any(
            other.version == block.version and other.overlaps(block) for other in blocks
        ):
            blocks.append(block)
    probes = boundary_addresses(blocks)
    index = ranges.RangeIndex(
        make_df(spark, "cidr STRING, name STRING", [(str(b), str(b)) for b in blocks])
    )
    result_df = locate(
        make_df(spark, "address STRING", zip(probes)), index, block="address"
    )
    expected = [
        (
            p,
            next(
                (str(b) for b in blocks if try_parse_ip(p) and try_parse_ip(p) in b),
                None,
            ),
        )
        for p in probes
    ]
    assert rows(result_df, "address", "block.name") == sorted(expected)


def test_wide_cidr_does_not_coarsen_buckets_of_narrow_cidrs():
    wide_tier, narrow_tier = ranges.plan_bucket_tiers(6, {3: 1, 48: 5000})
    assert wide_tier.rows <= 100_000
    assert (narrow_tier.digits, narrow_tier.rows) == (11, 5000)


def test_longest_prefix_match_breaks_ties_by_latest_entry(spark):
    entries = [
        *[
            (1, "10.0.0.0/8"),
            (2, "10.1.2.77/23"),
            (3, "10.1.3.0/23"),
            (4, "10.1.2.9/32"),
            (5, "::/0"),
            (6, "FD00::/127"),
        ],
        *[
            (7, "10.1.2.8"),
            (8, "10.1.2.8/33"),
            (9, "10.1.2/24"),
            (10, "10.1.2.8/32/32"),
            (11, None),
        ],
    ]
    probes_df = make_df(
        spark,
        "address STRING",
        zip(
            [
                "10.9.9.9",
                "10.1.2.8",
                "10.1.2.9",
                "11.0.0.1",
                "fd00::1",
                "fd00::2",
                "x",
                None,
            ]
        ),
    )
    matched_df = ranges.longest_prefix_match(
        probes_df, make_df(spark, "id INT, cidr STRING", entries), "id", ["id"]
    )
    assert rows(matched_df) == [
        ("10.1.2.8", 3),
        ("10.1.2.9", 4),
        ("10.9.9.9", 1),
        ("fd00::1", 6),
        ("fd00::2", 5),
    ]
