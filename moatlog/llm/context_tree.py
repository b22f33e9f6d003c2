"""Language-model scores by context-tree weighting (Willems, Shtarkov and Tjalkens, 1995).

A byte is predicted as eight binary decisions. Each bit prefix has its own context tree, which branches on the
preceding bytes. A node's weighted probability is the average of its Krichevsky-Trofimov (KT) estimate and the
product of its children's weighted probabilities, so the root mixes all trees up to the full depth.

The deepest levels hold nearly all nodes, so they are partitioned into subtrees (branches) that tasks process
independently. Each upper level (the trunk) is a DataFrame: weights are aggregated bottom-up and predictions are
propagated top-down with joins.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame

from moatlog.llm.tasks import byte_view, lengths_to_offsets, ship_package
from moatlog.llm.terms import (
    FREQUENT_TERM_BYTES,
    TermSplitter,
    count_terms,
    sum_over_terms,
)
from moatlog.operators.frames import aggregate, derive, materialize, select

MAX_DEPTH = 6
# This byte never occurs in UTF-8, so it is safe to use as padding at the start and end of a text.
BOUNDARY = b"\xff"
# Target number of n-grams per batch. A branch is never split across batches.
NGRAMS_PER_BATCH = 2**17

# Bytes of context spanned by a branch. This caps a branch at 256^3 n-grams for any corpus.
_BRANCH_BYTES = 2
# Limits memory use, since each byte of text expands to an eight-byte n-gram.
_SLICE_BYTES = 2**20
_LOG_GAMMA_OF_HALVES = np.array(
    [math.inf, *(math.lgamma(halves / 2) for halves in range(1, 2**13))]
)


def byte_grams(
    texts: pa.Array, stretch_bytes: int, depth: int
) -> Iterator[pa.ListArray]:
    """Yield integer-packed n-grams: each byte of a text, and its end marker, with the ``depth`` preceding bytes."""
    data, offsets = byte_view(
        pc.binary_join_element_wise(
            BOUNDARY * 7, texts.cast(pa.binary()), BOUNDARY, b""
        )
    )
    for start in range(0, len(data) - 7, stretch_bytes):
        size = min(stretch_bytes, len(data) - 7 - start)
        bounds = offsets - start
        windows = np.ndarray(size, ">i8", data, start, strides=1)
        cross_boundary = bounds[1:-1, None] - np.arange(1, 8)
        in_one_text = np.ones(size, bool)
        in_one_text[cross_boundary[(cross_boundary >= 0) & (cross_boundary < size)]] = (
            False
        )
        lengths = (bounds[1:] - 7).clip(0, size) - bounds[:-1].clip(0, size)
        yield pa.ListArray.from_arrays(
            lengths_to_offsets(lengths),
            (windows & (256 ** (depth + 1) - 1))[in_one_text],
        )


class Branches(NamedTuple):
    """Branch weights and predictions for one bit position.

    Per branch: ``roots`` (sorted keys that pack a context and a bit prefix), ``zeros``, ``ones`` and ``log_weighted``.
    Per n-gram: the index of its ``root``, its observed ``bit`` and the ``probability`` its branch assigns to that bit.
    """

    roots: np.ndarray
    zeros: np.ndarray
    ones: np.ndarray
    log_weighted: np.ndarray
    root: np.ndarray
    bit: np.ndarray
    probability: np.ndarray


def compute_branch_weights(
    ngrams: pa.Table, prefix_bits: int, depth: int, trunk_depth: int
) -> Branches:
    """Compute weights bottom-up from ``depth`` to ``trunk_depth`` for the bit after the first ``prefix_bits`` bits."""
    terms = ngrams["term"].to_numpy()
    counts = ngrams["count"].to_numpy()
    bit = terms >> 7 - prefix_bits & 1
    nodes = terms & -256 | (terms & 255 | 256) >> 8 - prefix_bits
    node_idx = np.arange(len(terms))
    zeros = counts * (1 - bit)
    ones = counts * bit
    log_weighted = None
    probability = 0
    for length in range(depth, trunk_depth - 1, -1):
        nodes, parent_idx = np.unique(
            nodes & 256 ** (length + 1) - 1, return_inverse=True
        )
        node_idx = parent_idx[node_idx]
        zeros = np.bincount(parent_idx, zeros)
        ones = np.bincount(parent_idx, ones)
        log_kt = _log_kt_estimates(zeros, ones)
        estimate = (np.where(bit, ones[node_idx], zeros[node_idx]) + 0.5) / (
            zeros + ones + 1
        )[node_idx]
        if length == depth:
            log_weighted, probability = log_kt, estimate
        else:
            log_split = np.bincount(parent_idx, log_weighted)
            kt_weight = np.exp(-np.logaddexp(0, log_split - log_kt))[node_idx]
            log_weighted = np.logaddexp(log_kt, log_split) - math.log(2)
            probability = kt_weight * estimate + (1 - kt_weight) * probability
    return Branches(nodes, zeros, ones, log_weighted, node_idx, bit, probability)


def _log_kt_estimates(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    def log_gamma(x: np.ndarray) -> np.ndarray:
        values = _LOG_GAMMA_OF_HALVES.take((2 * x).astype(np.int64), mode="clip")
        out_of_range = 2 * x >= len(_LOG_GAMMA_OF_HALVES)
        values[out_of_range] = list(map(math.lgamma, x[out_of_range]))
        return values

    return (
        log_gamma(zeros + 0.5)
        + log_gamma(ones + 0.5)
        - log_gamma(zeros + ones + 1)
        - math.log(math.pi)
    )


def compute_code_lengths(
    counts: DataFrame, depth: int, ngrams_per_batch: int = NGRAMS_PER_BATCH
) -> DataFrame:
    """Return each n-gram ``term`` with its ``occurrences`` and the code length of its last byte in ``bits``.

    The model is fitted on the training ``count`` column. N-grams with a count of 0 are scored but do not affect it.
    """
    ship_package(counts.sparkSession)
    trunk_depth = max(depth - _BRANCH_BYTES, 0)
    n_batches = counts.count() // ngrams_per_batch + 1
    batch_id = f"pmod(xxhash64({_context_suffix(trunk_depth)}), {n_batches})"

    def summarize_branches(ngrams: pa.Table) -> pa.Table:
        branches = (
            compute_branch_weights(ngrams, prefix_bits, depth, trunk_depth)
            for prefix_bits in range(8)
        )
        names = ["root", "zeros", "ones", "log_weighted"]
        return pa.concat_tables(
            pa.table([b.roots, b.zeros, b.ones, b.log_weighted], names)
            for b in branches
        )

    def score_ngrams(ngrams: pa.Table, trunk: pa.Table) -> pa.Table:
        roots, p_zero, p_one, residual = (
            column.to_numpy() for column in trunk.drop("bundle").sort_by("root")
        )
        bits = np.zeros(len(ngrams))
        for prefix_bits in range(8):
            branches = compute_branch_weights(ngrams, prefix_bits, depth, trunk_depth)
            row = np.searchsorted(roots, branches.roots)[branches.root]
            bits -= np.log2(
                np.where(branches.bit, p_one[row], p_zero[row])
                + residual[row] * branches.probability
            )
        return ngrams.select(["term", "occurrences"]).append_column("bits", [bits])

    batches = (
        derive(derive(counts, context="shiftright(term, 8)"), bundle=batch_id)
        .drop("context")
        .groupBy("bundle")
    )
    summaries = batches.applyInArrow(
        summarize_branches,
        "root BIGINT, zeros DOUBLE, ones DOUBLE, log_weighted DOUBLE",
    )
    mixed = _mix_trunk(
        derive(
            materialize(summaries), context="shiftright(root, 8)", prefix="root & 255"
        ),
        trunk_depth,
    )
    trunk_batches = select(
        mixed, "root", "p_zero", "p_one", "unspent", bundle=batch_id
    ).groupBy("bundle")
    return batches.cogroup(trunk_batches).applyInArrow(
        score_ngrams, "term BIGINT, occurrences BIGINT, bits DOUBLE"
    )


def _mix_trunk(roots: DataFrame, trunk_depth: int) -> DataFrame:
    """Add each root's ancestor contributions, ``p_zero`` and ``p_one``, and the residual weight ``unspent``."""
    levels = [roots]
    for length in reversed(range(trunk_depth)):
        levels.append(_compute_parent_weights(levels[-1], length))
    mixed = derive(levels.pop(), p_zero="0D", p_one="0D", unspent="1D")
    for length, level in enumerate(reversed(levels)):
        parents = _accumulate_node_estimate(mixed).withColumnRenamed(
            "context", "parent"
        )
        mixed = derive(level, parent=_context_suffix(length)).join(
            parents, ["prefix", "parent"]
        )
    return mixed


def _context_suffix(length: int) -> str:
    return f"context & {256**length - 1}"


def _log_gamma(x: str) -> str:
    """Return SQL for log-gamma, using Stirling's series at ``x + 8``, where it is accurate to eleven digits."""
    z = f"({x} + 8D)"
    factors = " * ".join(f"({x} + {offset}D)" for offset in range(8))
    series = f"1 / (12 * {z}) - 1 / (360 * pow({z}, 3)) + 1 / (1260 * pow({z}, 5)) - 1 / (1680 * pow({z}, 7))"
    return (
        f"(({z} - 0.5D) * ln({z}) - {z} + ln(2 * pi()) / 2 + {series} - ln({factors}))"
    )


# Log probability of a node's zeros and ones under the KT estimator, which does not depend on their order.
_LOG_ESTIMATE = f"{_log_gamma('zeros + 0.5D')} + {_log_gamma('ones + 0.5D')} - {_log_gamma('zeros + ones + 1')} - ln(pi())"


def _compute_parent_weights(children: DataFrame, length: int) -> DataFrame:
    """Aggregate nodes into parents with ``length`` bytes of context.

    ``own_share`` is the posterior probability that the tree ends at the parent.
    """
    parents = aggregate(
        derive(children, context=_context_suffix(length)),
        ["prefix", "context"],
        zeros="sum(zeros)",
        ones="sum(ones)",
        log_split="sum(log_weighted)",
    )
    return derive(
        derive(parents, log_own=_LOG_ESTIMATE),
        log_weighted="greatest(log_own, log_split) + log1p(exp(-abs(log_own - log_split))) - ln(2)",
        own_share="1 / (1 + exp(log_split - log_own))",
    )


def _accumulate_node_estimate(nodes: DataFrame) -> DataFrame:
    weight = "unspent * own_share / (zeros + ones + 1)"
    return select(
        nodes,
        "prefix",
        "context",
        p_zero=f"p_zero + {weight} * (zeros + 0.5D)",
        p_one=f"p_one + {weight} * (ones + 0.5D)",
        unspent="unspent * (1 - own_share)",
    )


def context_tree_scores(
    docs: DataFrame,
    training: Column,
    depth: int = 4,
    frequent_bytes: int = FREQUENT_TERM_BYTES,
) -> DataFrame:
    """Train a model with ``depth`` bytes of context on the documents matching ``training``, then score all documents.

    Returns one row per input row: its ``document`` key, ``doc_id``, ``n_bytes``, the log10 probability
    ``score`` of the text and its end marker, and ``bits_per_byte``, which counts the end marker as a byte.

    Null text is treated as empty, so only its end marker is scored. A null ``training`` value is treated as false,
    and with no training text each byte costs eight bits. Duplicate rows each count toward training. Ids may be null,
    and other columns are ignored. Very long texts are scored in full, two megabytes at a time. Empty input returns
    no rows.
    """
    if not 0 <= depth <= MAX_DEPTH:
        raise ValueError(f"depth must be between 0 and {MAX_DEPTH}")
    splitter = TermSplitter(partial(byte_grams, depth=depth), "BIGINT", _SLICE_BYTES)
    model = materialize(
        compute_code_lengths(count_terms(docs, splitter, training), depth)
    )
    return select(
        sum_over_terms(docs, splitter, model, ["bits"], frequent_bytes),
        "document",
        doc_id="document.doc_id",
        n_bytes="n_terms - 1",
        score="-bits * log10(2)",
        bits_per_byte="bits / n_terms",
    )
