"""Exact top-k inner-product search in buckets of similar length (LEMP: Teflioudi, Gemulla and Mykytiuk, 2015).

Vectors are sharded by descending length, and each task splits its shard into buckets. A query's current k-th best
score, divided by its length and the bucket's maximum length, is the cosine threshold a vector must reach. Above 1
the bucket is skipped; a high threshold prunes by coordinates; a low one prunes by length only. The remaining
candidates are verified by their exact inner product. Shards are searched in a few rounds, longest first. Each round
passes its thresholds to the next, and a query is never sent to a shard whose cosine threshold would exceed 1.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from moatlog.llm.tasks import run_starts, ship_package
from moatlog.operators.frames import aggregate, derive, materialize, select, union_all
from moatlog.operators.skew import count_below, lookup, add_global_positions

BLOCK_COMPONENTS = 2**20
BUCKET_SIZE = 512
# Once a bucket has the minimum size, it ends before lengths drop below this fraction of its maximum length.
_BUCKET_LENGTH_RATIO = 0.9
_MIN_BUCKET_SIZE = 32
# Below this cosine threshold, coordinate pruning excludes too few vectors to be worth its cost.
_COORDINATE_PRUNING_COSINE = 0.85
_FOCUS_COORDINATES = 4
_QUERY_BATCH_SIZE = 1024
# Each round multiplies the total number of shards searched by this factor.
_ROUND_GROWTH_FACTOR = 8
# Bounds are relaxed by a margin larger than any rounding error.
_TOLERANCE = 1e-7
_INT64 = np.iinfo(np.int64)


def quantize(vector: str, scale: int) -> str:
    """Return SQL that multiplies each component by ``scale`` and floors it; null unless all components are finite."""
    all_finite = f"forall({vector}, x -> abs(x) < CAST('Infinity' AS DOUBLE))"
    return f"IF({all_finite}, transform({vector}, x -> floor({scale} * CAST(x AS DOUBLE))), NULL)"


class Vectors(NamedTuple):
    ids: np.ndarray
    values: np.ndarray
    lengths: np.ndarray

    @classmethod
    def of(cls, table: pa.Table, width: int) -> Vectors:
        values = np.zeros((len(table), width), np.int64)
        sizes = pc.list_value_length(table["vector"]).to_numpy()
        values[np.arange(width) < sizes[:, None]] = pc.list_flatten(table["vector"])
        return cls(table["id"].to_numpy(), values, np.linalg.norm(values, axis=1))

    def take(self, rows: np.ndarray | slice) -> Vectors:
        return Vectors(*(column[rows] for column in self))

    def directions(self) -> np.ndarray:
        return self.values / np.maximum(self.lengths, 1)[:, None]


def bucket_by_length(vectors: Vectors, bucket_size: int) -> Iterator[Vectors]:
    vectors = vectors.take(np.lexsort((vectors.ids, -vectors.lengths)))
    start = 0
    while start < len(vectors.ids):
        cutoff = np.searchsorted(
            -vectors.lengths, -_BUCKET_LENGTH_RATIO * vectors.lengths[start], "right"
        )
        end = min(max(cutoff, start + _MIN_BUCKET_SIZE), start + bucket_size)
        yield vectors.take(slice(start, end))
        start = end


def prune_by_length(
    queries: Vectors, bucket: Vectors, cosines: np.ndarray
) -> np.ndarray:
    """Return a per-query mask of the vectors long enough to reach the query's threshold."""
    return bucket.lengths >= cosines[:, None] * bucket.lengths[0]


def prune_by_coordinates(
    queries: Vectors, bucket: Vectors, cosines: np.ndarray
) -> np.ndarray:
    """Return a per-query mask of the vectors whose angles to the query's dominant axes are close to the query's."""
    directions = queries.directions()
    query_angles = np.arccos(directions.clip(-1, 1))
    vector_angles = np.arccos(bucket.directions().clip(-1, 1)).T
    max_angles = np.arccos(cosines)[:, None] + _TOLERANCE
    candidates = np.ones((len(cosines), len(bucket.ids)), bool)
    for axes in np.argsort(-np.abs(directions))[:, :_FOCUS_COORDINATES].T:
        candidates &= (
            np.abs(
                vector_angles[axes] - np.take_along_axis(query_angles, axes[:, None], 1)
            )
            <= max_angles
        )
    return candidates


def exact_inner_products(queries: Vectors, vectors: Vectors) -> np.ndarray:
    """Compute exact inner products.

    Doubles represent every partial sum exactly while the product of the lengths is below 2^53. Larger inputs
    fall back to Python integers.
    """
    if queries.lengths.max() * vectors.lengths.max() < 2.0**52:
        return (queries.values.astype(float) @ vectors.values.astype(float).T).astype(
            np.int64
        )
    products = queries.values.astype(object) @ vectors.values.astype(object).T
    return products.clip(_INT64.min + 1, _INT64.max).astype(np.int64)


class TopKResults:
    """The running top k vectors for each query, best first. Empty slots hold the score threshold to exceed."""

    def __init__(self, thresholds: np.ndarray, k: int):
        self.scores = np.repeat(thresholds[:, None], k, axis=1)
        self.ids = np.full((len(thresholds), k), _INT64.min)

    def offer(
        self, rows: np.ndarray, ids: np.ndarray, scores: np.ndarray, allowed: np.ndarray
    ) -> None:
        """Merge in the ``allowed`` entries of the ``scores`` matrix for the queries ``rows`` and vectors ``ids``."""
        k = self.scores.shape[1]
        kth_score = self.scores[rows, -1:]
        kth_id = self.ids[rows, -1:]
        row, column = np.nonzero(
            allowed & ((scores > kth_score) | (scores == kth_score) & (ids < kth_id))
        )
        changed_rows = rows[np.unique(row)]
        all_rows = np.r_[rows[row], np.repeat(changed_rows, k)]
        all_scores = np.r_[scores[row, column], self.scores[changed_rows].flat]
        all_ids = np.r_[ids[column], self.ids[changed_rows].flat]
        order = np.lexsort((all_ids, ~all_scores, all_rows))
        top_indices = order[run_starts(all_rows[order])[:, None] + np.arange(k)]
        self.scores[changed_rows], self.ids[changed_rows] = (
            all_scores[top_indices],
            all_ids[top_indices],
        )


def search_buckets(
    queries: Vectors,
    buckets: list[Vectors],
    k: int,
    exclude_self: bool,
    thresholds: np.ndarray | int = _INT64.min,
) -> TopKResults:
    top_k = TopKResults(np.broadcast_to(thresholds, len(queries.ids)), k)
    for bucket in buckets:
        cosines = (
            top_k.scores[:, -1] / np.maximum(queries.lengths * bucket.lengths[0], 0.5)
            - _TOLERANCE
        )
        selective = cosines >= _COORDINATE_PRUNING_COSINE
        for prune, mask in (
            (prune_by_length, ~selective),
            (prune_by_coordinates, selective & (cosines <= 1)),
        ):
            rows = np.flatnonzero(mask)
            if not len(rows):
                continue
            candidates = prune(queries.take(rows), bucket, cosines[rows])
            if exclude_self:
                candidates &= queries.ids[rows, None] != bucket.ids
            query_mask = candidates.any(axis=1)
            vector_mask = candidates.any(axis=0)
            if query_mask.any():
                scores = exact_inner_products(
                    queries.take(rows[query_mask]), bucket.take(vector_mask)
                )
                top_k.offer(
                    rows[query_mask],
                    bucket.ids[vector_mask],
                    scores,
                    candidates[query_mask][:, vector_mask],
                )
    return top_k


def top_inner_products(
    queries: DataFrame,
    vectors: DataFrame,
    k: int,
    exclude_self: bool = True,
    block_components: int = BLOCK_COMPONENTS,
    bucket_size: int = BUCKET_SIZE,
) -> DataFrame:
    """Return each query's top ``k`` vectors by inner product: ``query_id``, ``rank``, ``vec_id``, ``score``.

    Both DataFrames need an ``id`` and an integer ``vector``; other columns are ignored. Ties go to the smaller
    ID, and ``exclude_self`` skips the vector with the query's own ID. Each task holds about ``block_components``
    components from each side, regardless of how many vectors are duplicates.

    Rows with a null ID, vector or component are dropped. Duplicate IDs are resolved by keeping the greatest
    vector. Short and empty vectors are zero-padded, and scores are clamped to the 64-bit range. If either input
    is empty, the result is empty.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    ship_package(vectors.sparkSession)
    queries = _prepare_vectors(queries)
    vectors = _prepare_vectors(vectors)
    width = (
        union_all([queries, vectors])
        .selectExpr("greatest(max(size(vector)), 1)")
        .first()[0]
    )
    block_rows = max(block_components // width, 1)
    ordered = add_global_positions(
        derive(vectors, shortness="-length"), "shortness", "id"
    )
    shards = select(
        ordered, "id", "vector", shard=f"CAST(position DIV {block_rows} AS INT)"
    )
    bounds = sorted(
        bound
        for (bound,) in ordered.filter(f"position % {block_rows} = 0")
        .select("shortness")
        .collect()
    )

    def search_block(query_rows: pa.Table, vector_rows: pa.Table) -> pa.Table:
        buckets = list(bucket_by_length(Vectors.of(vector_rows, width), bucket_size))
        matches = [np.empty((3, 0), np.int64)]
        for start in range(0, len(query_rows), _QUERY_BATCH_SIZE):
            rows = query_rows.slice(start, _QUERY_BATCH_SIZE)
            query_batch = Vectors.of(rows, width)
            thresholds = rows["floor"].to_numpy()
            top_k = search_buckets(query_batch, buckets, k, exclude_self, thresholds)
            row, slot = np.nonzero(top_k.scores > thresholds[:, None])
            matches.append(
                np.stack(
                    [
                        query_batch.ids[row],
                        top_k.ids[row, slot],
                        top_k.scores[row, slot],
                    ]
                )
            )
        return pa.table(list(np.hstack(matches)), ["query_id", "vec_id", "score"])

    def run_round(
        query_df: DataFrame, start: int, end: int, *previous: DataFrame
    ) -> DataFrame:
        min_length = f"floor / greatest(length, 0.5D) * {1 - _TOLERANCE}D"
        active = derive(
            query_df, reach=f"least({count_below(bounds, f'-({min_length})')}, {end})"
        ).filter(f"reach > {start}")
        query_blocks, vector_blocks = _cells(
            derive(active, shard=f"explode(sequence({start}, reach - 1))"),
            shards,
            block_rows,
        )
        cogrouped = query_blocks.groupBy("shard", "block").cogroup(
            vector_blocks.groupBy("shard", "block")
        )
        matches = union_all(
            [
                cogrouped.applyInArrow(
                    search_block, "query_id BIGINT, vec_id BIGINT, score BIGINT"
                ),
                *previous,
            ]
        )
        ranked = derive(
            matches,
            rank="row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)",
        )
        return ranked.filter(f"rank <= {k}").select(
            "query_id", "rank", "vec_id", "score"
        )

    min_score = f"CAST({_INT64.min} AS BIGINT)"
    result = run_round(derive(queries, floor=min_score), 0, 1)
    n_searched = 1
    while n_searched < len(bounds):
        result = materialize(result)
        # Set the threshold one below the k-th score, since a tie with a smaller ID would still win.
        threshold_df = select(
            result.filter(f"rank = {k}"), id="query_id", floor="score - 1"
        )
        query_df = derive(
            queries.join(threshold_df, "id", "left"),
            floor=f"coalesce(floor, {min_score})",
        )
        result = run_round(
            query_df, n_searched, n_searched * _ROUND_GROWTH_FACTOR, result
        )
        n_searched = n_searched * _ROUND_GROWTH_FACTOR
    return result


def _cells(
    visits: DataFrame, shards: DataFrame, block_rows: int
) -> tuple[DataFrame, DataFrame]:
    """Hash-partition each shard's queries into as few blocks as needed, and replicate the shard for each block."""
    block_counts = materialize(
        aggregate(visits, ["shard"], blocks=f"(count(*) - 1) DIV {block_rows} + 1")
    )
    query_blocks = derive(
        lookup(visits, block_counts, "shard", "id"), block="pmod(xxhash64(id), blocks)"
    )
    vector_blocks = derive(
        shards.join(block_counts, "shard"), block="explode(sequence(0L, blocks - 1))"
    )
    return query_blocks.drop("blocks"), vector_blocks.drop("blocks")


def _prepare_vectors(rows: DataFrame) -> DataFrame:
    typed_df = select(
        rows, id="CAST(id AS BIGINT)", vector="CAST(vector AS ARRAY<BIGINT>)"
    )
    valid_df = typed_df.filter("id IS NOT NULL AND forall(vector, x -> x IS NOT NULL)")
    l2_norm = "sqrt(aggregate(vector, 0D, (total, x) -> total + CAST(x AS DOUBLE) * x))"
    return materialize(
        derive(aggregate(valid_df, ["id"], vector="max(vector)"), length=l2_norm)
    )
