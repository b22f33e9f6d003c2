"""Measure filter overlap and per-filter removals for every filter order by counting paths in the subset lattice.

The documents that remain depend on which filters have run, not on their order. Each state is therefore a subset of
the filters, an edge applies one more filter, and an order is a path from the empty set to the full set. Document
counts are computed once per edge. An edge's Shapley weight is the number of orders that use it: the paths to its
start times the paths from its end. The per-step counts of any order are read from the edges on its path.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Mapping, Sequence
from itertools import permutations
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast

from moatlog.llm.corpus import DOC_ID, TEXT, word_count_stats, words
from moatlog.llm.tasks import arrow_schema
from moatlog.operators.frames import aggregate, derive, materialize, select
from moatlog.operators.skew import lookup

# Eight filters produce 1,024 edges and 322,560 steps across all orders. Both tables are broadcast.
MAX_FILTERS = 8
# Sentinel condition for exact deduplication: a document fails if one with a smaller id has the same text.
DUPLICATE_FILTER = "<later copy>"

_EDGE_WEIGHT_SCHEMA = "state INT, bit INT, filter STRING, orders BIGINT"
_STEP_SCHEMA = "filter_order ARRAY<STRING>, step INT, state INT, filter STRING"


class Edge(NamedTuple):
    """A lattice edge that applies the filter ``bit`` after the filters in ``state``.

    ``reaching`` counts the paths to its start, and ``leaving`` counts the paths from its end.
    """

    state: int
    bit: int
    reaching: int
    leaving: int


def lattice_edges(n_filters: int) -> list[Edge]:
    """Return all lattice edges, with path counts from one forward and one backward pass."""
    bits = [1 << i for i in range(n_filters)]
    transitions = [
        (state, bit) for state in range(2**n_filters) for bit in bits if not state & bit
    ]
    forward = [0] * 2**n_filters
    backward = [0] * 2**n_filters
    forward[0] = backward[-1] = 1
    for state, bit in transitions:
        forward[state | bit] += forward[state]
    for state, bit in reversed(transitions):
        backward[state] += backward[state | bit]
    return [
        Edge(state, bit, forward[state], backward[state | bit])
        for state, bit in transitions
    ]


class FilterAudit(NamedTuple):
    """The result of ``audit_filters``.

    ``edges`` has one row per ``part``, ``state`` and ``filter``, with the number of ``orders`` that use the edge. Its
    document counts are ``kept`` (remaining after the edge), ``removed`` (dropped at the edge), ``redundant`` (failing
    this filter but already removed) and ``unique_fails`` (failing only this filter). Each of the ``losses`` is a
    column that counts the removed documents matching that condition.
    """

    names: Sequence[str]
    losses: Sequence[str]
    edges: DataFrame

    def shapley(self) -> DataFrame:
        """Return removals per part and filter, summed (``shapley``) and averaged (``mean_removed``) over all orders."""
        totals = aggregate(
            self.edges, ["part", "filter"], shapley="sum(orders * removed)"
        )
        return derive(
            totals, mean_removed=f"shapley / {math.factorial(len(self.names))}"
        )

    def steps(self, orders: Iterable[Sequence[str]] | None = None) -> DataFrame:
        """Return counts per part, ``filter_order`` and 1-based ``step`` for the given orders (default: all)."""
        bits = {name: 1 << i for i, name in enumerate(self.names)}
        rows = []
        for order in dict.fromkeys(
            map(tuple, permutations(self.names) if orders is None else orders)
        ):
            if len(bits.keys() & order) < len(order):
                raise ValueError(
                    f"an order names each of {list(bits)} at most once, got {order}"
                )
            rows += [
                (order, step + 1, sum(map(bits.get, order[:step])), name)
                for step, name in enumerate(order)
            ]
        paths = _table(self.edges.sparkSession, _STEP_SCHEMA, rows)
        metrics = (
            "kept",
            "removed",
            "redundant",
            "unique_fails",
            *self.losses,
            "shapley",
        )
        with_shapley = self.edges.join(self.shapley(), ["part", "filter"])
        return with_shapley.join(paths, ["state", "filter"]).select(
            "part", "filter_order", "step", *metrics, "filter"
        )


def audit_filters(
    docs: DataFrame,
    filters: Mapping[str, str],
    part: str = "''",
    labels: DataFrame | None = None,
    losses: Mapping[str, str] | None = None,
) -> FilterAudit:
    """Count what the ``filters`` remove from each ``part`` of the corpus in every order, reading each text once.

    A filter is a SQL condition that is true for failing documents, or ``DUPLICATE_FILTER``. Conditions can reference
    the document's columns plus ``n_words``, ``n_distinct_words`` and the ``words`` array, which replace input columns
    of the same names. A document passes if the condition is null. Unlike the array, the two counts use little memory
    even for very long texts. ``losses`` maps names to conditions on ``labels``, which is joined on ``doc_id``; a
    document matches a condition if any of its labels does.

    Null texts and null parts are treated as empty strings, and texts are never truncated. Duplicate rows are counted
    separately. For deduplication, null ids sort last, and rows with equal ids do not count as duplicates of each
    other. Empty input returns no rows, and other columns are ignored.
    """
    if not 1 <= len(filters) <= MAX_FILTERS:
        raise ValueError(f"expected 1 to {MAX_FILTERS} filters, got {len(filters)}")
    if bool(losses) != (labels is not None):
        raise ValueError("labels and losses must be given together")
    masks = _compute_failure_masks(docs, filters, part)
    flags = {f"mark{i}": name for i, name in enumerate(losses or ())}
    if flags:
        flagged = aggregate(
            labels,
            ["doc_id"],
            **{flag: f"bool_or({losses[name]})" for flag, name in flags.items()},
        )
        masks = masks.join(flagged, "doc_id", "left")
    mask_counts = aggregate(
        masks,
        ["part", "failed"],
        docs="count(*)",
        **{flag: f"count_if({flag})" for flag in flags},
    )

    names = list(filters)
    lattice = lattice_edges(len(filters))
    explode_edges = f"inline(array({', '.join(f'({edge.state}, {edge.bit})' for edge in lattice)})) AS (state, bit)"
    is_removed = "failed & (state | bit) = bit"
    edge_counts = aggregate(
        select(mask_counts, "*", explode_edges),
        ["part", "state", "bit"],
        kept="sum(IF(failed & (state | bit) = 0, docs, 0))",
        removed=f"sum(IF({is_removed}, docs, 0))",
        redundant="sum(IF(failed & bit <> 0 AND failed & state <> 0, docs, 0))",
        unique_fails="sum(IF(failed = bit, docs, 0))",
        **{name: f"sum(IF({is_removed}, {flag}, 0))" for flag, name in flags.items()},
    )
    weights = [
        (*edge[:2], names[edge.bit.bit_length() - 1], edge.reaching * edge.leaving)
        for edge in lattice
    ]
    weighted_edges = edge_counts.join(
        _table(docs.sparkSession, _EDGE_WEIGHT_SCHEMA, weights), ["state", "bit"]
    )
    return FilterAudit(
        names, list(flags.values()), materialize(weighted_edges.drop("bit"))
    )


def _compute_failure_masks(
    docs: DataFrame, filters: Mapping[str, str], part: str
) -> DataFrame:
    """Return each row's ``doc_id``, ``part`` and ``failed`` bitmask (one bit per filter) without shuffling text."""
    conditions = {1 << i: condition for i, condition in enumerate(filters.values())}
    dedup_bits = sum(
        bit for bit, condition in conditions.items() if condition == DUPLICATE_FILTER
    )
    bit_exprs = [
        f"IF({condition}, {bit}, 0)"
        for bit, condition in conditions.items()
        if condition != DUPLICATE_FILTER
    ]
    with_stats = docs.drop("n_words", "n_distinct_words").selectExpr(
        "*", f"inline(array({word_count_stats(TEXT)}))"
    )
    masks = select(
        derive(with_stats, text=TEXT, words=words(TEXT)),
        doc_id=DOC_ID,
        part=f"coalesce(CAST({part} AS STRING), '')",
        failed=" | ".join(["0", *bit_exprs]),
        digest="unhex(sha2(text, 256))",
    )
    if not dedup_bits:
        return masks
    masks = materialize(masks)
    duplicates = aggregate(
        masks, ["digest"], first_id="min(doc_id)", copies="count(*)"
    ).filter("copies > 1")
    with_first_id = lookup(masks, materialize(duplicates), "digest", "doc_id")
    is_duplicate = "first_id IS NOT NULL AND doc_id IS DISTINCT FROM first_id"
    return derive(with_first_id, failed=f"failed | IF({is_duplicate}, {dedup_bits}, 0)")


def _table(spark: SparkSession, schema: str, rows: Sequence[Sequence]) -> DataFrame:
    """Create a DataFrame with a broadcast hint. ``MAX_FILTERS`` bounds the row count."""
    fields = arrow_schema(schema)
    return broadcast(
        spark.createDataFrame(
            pa.Table.from_pylist([dict(zip(fields.names, r)) for r in rows], fields)
        )
    )
