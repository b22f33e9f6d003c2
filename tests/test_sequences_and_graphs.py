"""Compare block-wise and iterative operators with pure-Python references on small random inputs."""

import random
from collections import defaultdict

import pytest

from moatlog.analytics.events import detect_log_loss
from moatlog.detection.context import add_alert_context
from moatlog.detection.scans import detect_beacons
from moatlog.operators import frames, graph
from moatlog.operators.sequences import (
    nearest_join,
    cumulative_sums_at,
    add_previous_position,
)
from tests.support import at, make_df, rows, session, make_sessions_df


@pytest.fixture(params=[1, 2])
def rng(request):
    return random.Random(request.param)


def test_previous_position_crosses_block_boundaries(spark, rng):
    points = {
        (rng.choice(["hot", "hot", "cold", None]), rng.randint(-200, 200))
        for _ in range(300)
    }
    result = add_previous_position(
        make_df(spark, "key STRING, n BIGINT", points), ["key"], "n", block_size=7
    )
    assert set(rows(result)) == {
        (key, n, max((m for k, m in points if k == key and m < n), default=None))
        for key, n in points
    }


def test_cumulative_sums(spark, rng):
    deltas = [
        (rng.choice("ab"), rng.randint(-50, 50), rng.choice([None, -3, 1, 8]))
        for _ in range(120)
    ]
    query_points = [(rng.choice("abc"), rng.randint(-60, 60)) for _ in range(60)]
    result = cumulative_sums_at(
        make_df(spark, "key STRING, n BIGINT, amount BIGINT", deltas),
        make_df(spark, "key STRING, n BIGINT", query_points),
        ["key"],
        "n",
        9,
    )
    assert rows(result) == sorted(
        (key, n, sum(a or 0 for k, m, a in deltas if k == key and m <= n))
        for key, n in set(query_points)
    )


def test_nearest_join(spark, rng):
    left, right = (
        [(rng.choice("ab"), rng.randint(-150, 150), n) for n in range(size)]
        for size in (200, 70)
    )
    result = nearest_join(
        make_df(spark, "key STRING, t BIGINT, a INT", left),
        make_df(spark, "key STRING, t BIGINT, b INT", right),
        ["key"],
        "t",
        4,
    )
    expected = []
    for key, t, a in left:
        if candidates := [
            (abs(u - t), b, u - t) for k, u, b in right if k == key and abs(u - t) <= 4
        ]:
            expected.append((a, *min(candidates)[1:]))
    assert rows(result, "a", "b", "offset") == expected


@pytest.mark.parametrize("broadcast_bytes", [0, frames.BROADCAST_BYTES])
def test_connected_components_on_path_star_and_random_graphs(
    spark, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(frames, "BROADCAST_BYTES", broadcast_bytes)
    rng = random.Random(5)
    edges = [(n, n + 1) for n in range(150)] + [(500, n) for n in range(501, 600)]
    edges += [(rng.randrange(1000, 1100), rng.randrange(1000, 1100)) for _ in range(60)]
    expected = {node: frozenset([node]) for edge in edges for node in edge}
    for a, b in edges:
        expected |= dict.fromkeys(expected[a] | expected[b], expected[a] | expected[b])
    nodes_by_component = defaultdict(list)
    for node, component in rows(
        graph.connected_components(make_df(spark, "source INT, target INT", edges))
    ):
        nodes_by_component[component].append(node)
    assert sorted(nodes_by_component.values()) == sorted(
        map(sorted, set(expected.values()))
    )


def test_connected_components_spreads_hub_neighbours_across_partitions(
    spark, monkeypatch
):
    monkeypatch.setattr(frames, "BROADCAST_BYTES", 0)
    isolated_spark = spark.newSession()
    isolated_spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    isolated_spark.conf.set("spark.sql.adaptive.enabled", False)
    nodes = isolated_spark.range(8000)
    # Use the lowest-hash node as the hub so every neighbour merges into it. The tail forces a second iteration.
    hub = nodes.selectExpr("min_by(id, xxhash64(0, id))").first()[0]
    tail = isolated_spark.range(7999, 8003).selectExpr(
        "id AS source", "id + 1 AS target"
    )
    labels = graph.connected_components(
        nodes.selectExpr("id AS source", f"{hub}L AS target").union(tail)
    )
    components, partition_ids = zip(*rows(labels, "component", "spark_partition_id()"))
    assert len(components) == 8004 and len(set(components)) == 1
    assert max(map(partition_ids.count, set(partition_ids))) < 8000 / 3


def random_edges(rng):
    """Return random edges with many tied timestamps, plus a path of 11 edges."""
    times = {
        (rng.randrange(25), rng.randrange(25)): rng.randrange(15) for _ in range(70)
    }
    return [(a, b, time) for (a, b), time in times.items() if a != b] + [
        (100 + n, 101 + n, n) for n in range(11)
    ]


def test_longest_chains(spark, rng, monkeypatch):
    monkeypatch.setattr(graph, "_BLOCK_SECONDS", 4)
    edges = random_edges(rng)
    chains_by_end = defaultdict(list)
    for a, b, time in sorted(edges, key=lambda edge: edge[2]):
        neg_length, origin = min(
            [(0, a), *(chain for arrival, chain in chains_by_end[a] if arrival < time)]
        )
        chains_by_end[b].append((time, (neg_length - 1, origin)))
    longest = {
        node: min(chain for _, chain in chains)
        for node, chains in chains_by_end.items()
        if chains
    }
    result = graph.longest_chains(
        make_df(spark, "source INT, target INT, time INT", edges)
    )
    assert rows(result) == sorted(
        (node, -neg_length, origin) for node, (neg_length, origin) in longest.items()
    )


def test_earliest_arrival(spark, rng):
    edges = random_edges(rng)
    seeds = {0: 2, 1: 14, 2: 0, 100: -1}
    arrival_times = dict(seeds)
    for a, b, time in sorted(edges, key=lambda edge: edge[2]):
        if arrival_times.get(a, time) < time < arrival_times.get(b, time + 1):
            arrival_times[b] = time
    result = graph.earliest_arrival(
        make_df(spark, "source INT, target INT, time INT", edges),
        make_df(spark, "node INT, reached INT", seeds.items()),
    )
    assert rows(result) == sorted(arrival_times.items())


def test_earliest_arrival_prunes_traversed_and_late_edges(spark, monkeypatch):
    path = [(n, n + 1, n + 1) for n in range(4)]
    late_edges = [(3, 1, time) for time in range(10, 60)]
    original_materialize = graph.materialize
    edge_counts = []

    def materialize_spy(df):
        materialized = original_materialize(df)
        if "source" in materialized.columns:
            edge_counts.append(materialized.count())
        return materialized

    monkeypatch.setattr(graph, "materialize", materialize_spy)
    edges = make_df(spark, "source INT, target INT, time INT", path + late_edges)
    result = graph.earliest_arrival(
        edges, make_df(spark, "node INT, reached INT", [(0, 0)])
    )
    assert rows(result) == [(n, n) for n in range(5)]
    assert edge_counts == [54, 3, 2, 1, 0]


def test_alert_context_includes_sessions_on_window_boundaries(spark, rng):
    def random_timestamp():
        return at(minutes=5 * rng.randrange(40), microseconds=rng.choice([-1, 0, 0, 1]))

    logs = [
        session(
            rng.choice(["hot", "hot", "cold"]),
            rng.choice([None, *"uvwxyz"]),
            random_timestamp(),
            action=rng.choice(["deny", None]),
            sentbyte=n,
            rcvdbyte=rng.choice([0, None]),
        )
        for n in range(150)
    ]
    alerts = [
        (n, rng.choice(["hot", "cold", "silent"]), random_timestamp())
        for n in range(80)
    ]
    expected = []
    for n, host, time in alerts:
        in_window = [
            log
            for log in logs
            if log["srcip"] == host and abs((log["ts"] - time).total_seconds()) <= 900
        ]
        before = sum(log["ts"] < time for log in in_window)
        denied = sum(log["action"] == "deny" for log in in_window)
        sent = sum(log["sentbyte"] for log in in_window if log["rcvdbyte"] is not None)
        expected.append(
            (
                n,
                before,
                len(in_window) - before,
                denied,
                len({log["dstip"] for log in in_window} - {None}),
                sent,
            )
        )
    result = add_alert_context(
        make_df(spark, "n INT, host_ip STRING, alert_time TIMESTAMP", alerts),
        make_sessions_df(spark, logs),
    )
    assert (
        rows(
            result,
            "n",
            "sessions_before",
            "sessions_after",
            "denied_sessions",
            "unique_dests",
            "bytes",
        )
        == expected
    )


def test_periodic_beacon_has_zero_jitter_despite_duplicate_logs(spark):
    periodic = [
        session(dstip="8.8.8.8", ts=at(microseconds=n * 3_600_000_001))
        for n in range(11)
    ]
    too_few = [session(dstip="8.8.4.4", ts=at(hours=n)) for n in range(10)]
    irregular = [session(dstip="1.1.1.1", ts=at(days=n**3)) for n in range(40)]
    result = detect_beacons(
        make_sessions_df(spark, periodic * 3 + too_few * 2 + irregular)
    )
    assert rows(result, "dstip", "calls", "mean_gap_seconds", "jitter") == [
        ("8.8.8.8", 11, 3600.000001, 0.0)
    ]


def test_log_loss_handles_full_64_bit_sequence_numbers(spark):
    seqnos = [-(2**63), 5, 5, 6, 1_000_006, 2_000_007, 2**63 - 3, 2**63 - 1, "junk"]
    lines = make_df(
        spark,
        "fields MAP<STRING, STRING>",
        [([("serial", "a"), ("type", "T"), ("seqno", str(n))],) for n in seqnos],
    )
    assert rows(
        detect_log_loss(lines),
        "lines",
        "repeats",
        "gaps",
        "lost",
        "largest_gap",
        "jumps",
    ) == [(8, 1, 2, 1_000_000, 999_999, 3)]
