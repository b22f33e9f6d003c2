"""Tests for IP range flattening, using synthetic ranges and a pure-Python sweep-line reference implementation."""

import json
import random
from ipaddress import (
    IPv4Address,
    IPv6Address,
    ip_address,
    ip_network,
    summarize_address_range,
)
from itertools import groupby, pairwise

import pytest

from moatlog.functions.addresses import range_to_cidrs
from moatlog.jobs.range_table import RangeTable
from moatlog.operators import range_layers
from moatlog.operators.lookups import locate
from moatlog.operators.range_layers import Layer, flatten_layers
from moatlog.operators.ranges import RangeIndex
from tests.support import make_df, collect_dicts, rows

ADDRESS_FAMILIES = {4: IPv4Address, 6: IPv6Address}
RANGE_SCHEMA = "first_address STRING, last_address STRING, rank INT, city STRING"


def key(address):
    return f"{address.version}{address.packed.hex().upper()}"


def random_range(rng):
    family = ADDRESS_FAMILIES[rng.choice([4, 6])]
    max_address = 2 ** family(0).max_prefixlen - 1
    base = rng.choice(
        [0, max_address // 2, max_address - 300, 0xFFFFFF00 & max_address >> 1]
    )
    bounds = (
        rng.choice(
            [base + rng.randrange(301)] * 30
            + [rng.randrange(max_address), 0, max_address]
        )
        for _ in range(2)
    )
    return tuple(map(family, sorted(bounds)))


def reference_flatten_layers(*layers):
    """Yield non-overlapping ranges with the highest-priority value from each layer.

    Each layer is a list of (first address, last address, priority, value) tuples.
    """
    for version, family in ADDRESS_FAMILIES.items():
        family_layers = [
            [
                (int(a), int(b), rank, v)
                for a, b, rank, v in layer
                if a.version == version
            ]
            for layer in layers
        ]
        boundaries = sorted(
            {
                point
                for layer in family_layers
                for first, last, *_ in layer
                for point in (first, last + 1)
            }
        )

        def resolve_values(interval):
            candidates = [
                [
                    (rank, v is not None, v)
                    for a, b, rank, v in layer
                    if a <= interval[0] <= b
                ]
                for layer in family_layers
            ]
            return (
                tuple(max(matches)[2] if matches else None for matches in candidates)
                if any(candidates)
                else None
            )

        for values, intervals in groupby(pairwise(boundaries), resolve_values):
            if values is not None:
                intervals = list(intervals)
                yield family(intervals[0][0]), family(intervals[-1][1] - 1), values


def test_overlaps_are_resolved_by_priority_and_lookups_preserve_all_rows(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(range_layers, "_TILE_BITS", 3)
    rng = random.Random(4)
    places = [
        (*random_range(rng), rng.randrange(40), rng.choice([None, "A", "a", "B"]))
        for _ in range(300)
    ]
    # Bias priority toward narrow ranges; otherwise a few wide ranges would shadow them all.
    places = [
        (a, b, rank - 9 * (int(b) - int(a)).bit_length(), city)
        for a, b, rank, city in places
    ]
    blocks = [
        ip_network(f"{first}/{first.max_prefixlen - rng.randrange(7)}", False)
        for first, *_ in places[:60]
    ]
    roles = [
        (block[0], block[-1], (block.prefixlen, n), rng.choice(["x", "y"]))
        for n, block in enumerate(blocks)
    ]

    invalid_rows = [
        ("10.0.0.9", "10.0.0.1", 99, "reversed"),
        ("10.0.0.1", "::9", 99, "mixed"),
        ("N/A", None, 99, "bad"),
    ]
    valid_rows = [
        (str(first), last.exploded.upper(), rank, city)
        for first, last, rank, city in places
    ]
    assets = [
        (f"{block[-1]}/{block.prefixlen}", n, roles[n][3])
        for n, block in enumerate(blocks)
    ]
    assets += [
        (cidr, 999, "z")
        for cidr in ("10.0.0.0/33", "::/129", "10.0.0.0", "10.0.0/8", None)
    ]
    layers = {
        "places": Layer(
            make_df(
                spark, RANGE_SCHEMA, [*valid_rows, *invalid_rows, *valid_rows[:1] * 150]
            ),
            ["city"],
            "rank",
        ),
        "assets": Layer(
            make_df(spark, "cidr STRING, id INT, role STRING", assets),
            ["role"],
            "(prefix_length, id)",
        ),
    }
    table = RangeTable.build(layers, f"{tmp_path}/ranges")

    segments = list(reference_flatten_layers(places, roles))
    assert len(segments) > 100
    assert rows(table.ranges, "first_key", "last_key", "city", "role") == [
        (key(a), key(b), *v) for a, b, v in segments
    ]
    rejected_rows = [(layer, json.loads(row)) for layer, row in rows(table.rejected)]
    assert [layer for layer, _ in rejected_rows] == ["assets"] * 5 + ["places"] * 3
    assert {row["city"] for _, row in rejected_rows[5:]} == {"reversed", "mixed", "bad"}

    lookup_ips = [ip for first, last, _ in segments for ip in (first, last)] + [
        random_range(rng)[0] for _ in range(200)
    ]
    logs = make_df(
        spark, "n INT, ip STRING", enumerate([*map(str, lookup_ips), "N/A", None])
    )
    matches_per_ip = [
        [
            segment
            for segment in segments
            if key(segment[0]) <= key(ip) <= key(segment[1])
        ]
        for ip in lookup_ips
    ] + [[], []]
    enriched_df = locate(logs, RangeIndex(table.as_blocks("city", "role")), at="ip")
    expected = [
        (n, *(matches[0][2] if matches else (None, None)))
        for n, matches in enumerate(matches_per_ip)
    ]
    assert rows(enriched_df, "n", "at.city", "at.role") == expected
    hit_counts = rows(table.count_rows(logs, hits="ip"), "first_key", "hits")
    assert hit_counts == [
        (key(segment[0]), matches_per_ip.count([segment])) for segment in segments
    ]


def test_flatten_splits_at_gaps_and_keeps_ranges_with_null_values(spark):
    range_rows = [
        ("10.0.0.0", "10.0.0.4", 0, None),
        ("10.0.0.5", "10.0.0.7", 0, None),
        ("10.0.0.9", "10.0.0.9", 0, None),
    ]
    flattened_df = flatten_layers(
        [Layer(make_df(spark, RANGE_SCHEMA, range_rows), ["city"])]
    )
    assert rows(flattened_df) == [
        ("40A000000", "40A000007", None),
        ("40A000009", "40A000009", None),
    ]
    assert (
        flatten_layers([Layer(make_df(spark, RANGE_SCHEMA, []), ["city"])]).count() == 0
    )
    with pytest.raises(ValueError, match="different names"):
        flatten_layers([Layer(flattened_df, ["city"])] * 2)


def test_range_to_cidrs_returns_minimal_set_of_blocks(spark):
    rng = random.Random(5)
    edge_cases = [
        ("0.0.0.0", "255.255.255.255"),
        ("0.0.0.1", "255.255.255.254"),
        ("::", "ffff:" * 7 + "ffff"),
        ("::", "::"),
    ]
    ranges = [tuple(map(ip_address, bounds)) for bounds in edge_cases] + [
        random_range(rng) for _ in range(400)
    ]
    ranges_df = make_df(
        spark,
        "n INT, a STRING, b STRING",
        [(n, *map(key, bounds)) for n, bounds in enumerate(ranges)],
    )
    for row in collect_dicts(
        ranges_df.selectExpr("n", f"{range_to_cidrs('a', 'b')} AS blocks")
    ):
        expected = summarize_address_range(*ranges[row["n"]])
        assert row["blocks"] == [
            {"key": key(block[0]), "length": block.prefixlen} for block in expected
        ]
