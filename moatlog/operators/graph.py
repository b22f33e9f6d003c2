"""Iterative graph algorithms over edge tables with ``source`` and ``target`` columns.

Each runs until convergence and checkpoints its state to the shared directory, so losing an
executor costs at most one iteration.
"""

from __future__ import annotations

from itertools import count, pairwise

from pyspark.sql import DataFrame

from moatlog.operators.frames import (
    aggregate,
    derive,
    explode_variants,
    materialize,
    select,
    union_all,
)
from moatlog.operators.skew import lookup

# A node's edges are sorted within time blocks of this many seconds.
_BLOCK_SECONDS = 600


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` that has an edge with its connected ``component``.

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020): every node merges into the
    neighbour with the lowest hash. The graph shrinks by a constant factor per iteration, so even a long
    path takes a logarithmic number of iterations. Label values are arbitrary. To avoid skew, a high-degree
    node's edges, and the nodes that merge into it, are distributed across all tasks.
    """
    both_directions = {
        0: {"node": "source", "other": "target"},
        1: {"node": "target", "other": "source"},
    }
    contractions = []
    for iteration in count():
        ranks = ", ".join(
            f"named_struct('rank', xxhash64({iteration}, {endpoint}), 'id', {endpoint})"
            for endpoint in ("node", "other")
        )
        contraction = materialize(
            aggregate(
                explode_variants(edges, [], "end", both_directions),
                ["node"],
                into=f"min(least({ranks})).id",
            )
        )
        contractions.append(contraction)
        for endpoint, other_endpoint in (("source", "target"), ("target", "source")):
            edges = lookup(
                edges,
                select(contraction, **{endpoint: "node", f"new_{endpoint}": "into"}),
                endpoint,
                other_endpoint,
            )
        edges = select(edges, source="new_source", target="new_target").filter(
            "source <> target"
        )
        edges = materialize(
            select(
                edges, source="least(source, target)", target="greatest(source, target)"
            ).distinct()
        )
        if edges.isEmpty():
            break

    labels = select(contractions[-1], "node", component="into")
    for next_contraction, contraction in pairwise(reversed(contractions)):
        labelled = lookup(
            contraction,
            labels.withColumnRenamed("node", "into"),
            "into",
            "node",
            source=next_contraction,
        )
        labels = select(labelled, "node", component="coalesce(component, into)")
    return labels


def longest_chains(edges: DataFrame) -> DataFrame:
    """For each ``node`` with an incoming edge, find the longest chain ending there with strictly increasing times.

    ``edges`` has one row per source and target, with a ``time``. The result has the chain's ``depth``
    and its ``origin`` (start node), with ties broken by the lowest origin. Chains are never enumerated:
    each edge tracks only one depth and one origin.
    """
    frontiers = [
        materialize(
            select(edges, "source", "target", "time", depth="1", origin="source")
        )
    ]
    while not frontiers[-1].isEmpty():
        frontiers.append(materialize(_extend_chains(frontiers[-1])))
    longest = aggregate(
        union_all(frontiers),
        ["target"],
        best="min(named_struct('shortness', -depth, 'origin', origin))",
    )
    return select(longest, node="target", depth="-best.shortness", origin="best.origin")


def _extend_chains(edges: DataFrame) -> DataFrame:
    """Return the edges that leave a node strictly after another edge arrives there, with ``depth`` incremented.

    To avoid skew on high-degree nodes, edges are partitioned by node and time block, and each block is
    seeded with the minimum origin of the preceding blocks.
    """
    endpoints = explode_variants(
        edges, edges.columns, "arriving", {0: {"node": "source"}, 1: {"node": "target"}}
    )
    endpoints = derive(
        endpoints,
        block=f"CAST(time AS BIGINT) DIV {_BLOCK_SECONDS}",
        arrived="IF(arriving = 1, origin, NULL)",
    )
    prior_blocks_min = "min(arrived) OVER (PARTITION BY node ORDER BY block ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    block_seeds = derive(
        aggregate(endpoints, ["node", "block"], arrived="min(arrived)"),
        arrived=prior_blocks_min,
    )
    running_min = "min(arrived) OVER (PARTITION BY node, block ORDER BY time NULLS FIRST, arriving)"
    outgoing = derive(union_all([endpoints, block_seeds]), arrived=running_min).filter(
        "arriving = 0 AND arrived IS NOT NULL"
    )
    return select(
        outgoing, "source", "target", "time", depth="depth + 1", origin="arrived"
    )


def earliest_arrival(edges: DataFrame, seeds: DataFrame) -> DataFrame:
    """Return the earliest time each ``node`` is ``reached`` from ``seeds``, which has the same two columns.

    An edge can be traversed only if its ``time`` is strictly after its source was reached. Each iteration
    relaxes only the edges of nodes whose arrival time improved in the previous one, and prunes edges that
    have already been traversed or are too late to improve their target.
    """
    arrivals = materialize(derive(seeds, improved="TRUE"))
    while not (frontier := arrivals.filter("improved")).isEmpty():
        with_target_arrival = lookup(
            edges, select(arrivals, "reached", target="node"), "target", "source, time"
        )
        candidates = with_target_arrival.filter(
            "reached IS NULL OR time < reached"
        ).drop("reached")
        with_source_arrival = materialize(
            lookup(
                candidates,
                select(frontier, "reached", source="node"),
                "source",
                "target, time",
            )
        )
        edges = with_source_arrival.filter("reached IS NULL OR time <= reached").drop(
            "reached"
        )
        arrival_times = union_all(
            [
                arrivals.drop("improved"),
                select(
                    with_source_arrival.filter("time > reached"), "time", node="target"
                ),
            ]
        )
        arrivals = materialize(
            aggregate(
                arrival_times,
                ["node"],
                reached="least(min(reached), min(time))",
                improved="min(reached) IS NULL OR min(time) < min(reached)",
            )
        )
    return arrivals.drop("improved")
