"""Near-duplicate detection with SimHash (Charikar, 2002) and an exact, tiled Hamming distance search.

Distinct fingerprints are grouped into tiles by popcount. Two tiles are compared pairwise, using XOR and popcount,
unless their popcounts differ by more than the radius. To keep the number of tile pairs proportional to the input
size, tiles are built within buckets (the ``lane`` column). The bits are split into bands, and fingerprints within
the radius differ in at most ``radius`` bands. For each combination of all but ``radius`` bands, fingerprints that
match on those bands hash to the same bucket. Neither pruning step introduces false negatives.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from xxhash import xxh64_intdigest

from moatlog.llm.corpus import DOCUMENT_KEY, KEY_TYPE, TEXT, keyed
from moatlog.llm.tasks import (
    CHUNK_BYTES,
    WHITE_SPACE,
    as_bytes,
    map_texts,
    ship_package,
    iter_chunk_bounds,
)
from moatlog.operators.frames import aggregate, derive, materialize, select
from moatlog.operators.graph import connected_components
from moatlog.operators.skew import salted_left_join

SEED = 42
TILE_SIZE = 1024
BUCKET_SIZE = 16 * TILE_SIZE


def simhash(text: bytes, shingle_words: int, chunk_bytes: int = CHUNK_BYTES) -> bytes:
    """Return the little-endian SimHash of ``text``: the bits set in more than half of its shingles' XXH64 hashes."""
    bit_counts, n_shingles, words = 0, 0, []
    for start, end in iter_chunk_bounds(text, WHITE_SPACE, chunk_bytes):
        words = (
            words[max(len(words) - shingle_words + 1, 0) :]
            + text[start:end].lower().split()
        )
        shingles = map(
            b" ".join, zip(*(words[offset:] for offset in range(shingle_words)))
        )
        hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(SEED)), "<u8")
        bit_counts += (
            np.unpackbits(hashes.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.int32)
        )
        n_shingles += len(hashes)
    if words and not n_shingles:
        return xxh64_intdigest(b" ".join(words), SEED).to_bytes(8, "little")
    return np.packbits(2 * bit_counts > n_shingles).tobytes()


def simhash_fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """Return the ``document`` key and 64-bit ``fingerprint`` of each row."""

    def fingerprint_batch(batch: pa.RecordBatch) -> dict:
        packed = b"".join(
            simhash(text, shingle_words) for text in as_bytes(batch["text"])
        )
        return {
            "document": batch["document"],
            "fingerprint": np.frombuffer(packed, "<i8"),
        }

    texts_df = select(docs, document=DOCUMENT_KEY, text=TEXT)
    return map_texts(
        texts_df, fingerprint_batch, f"document {KEY_TYPE}, fingerprint BIGINT"
    )


def bucket_masks(n_fingerprints: int, radius: int, lane_size: int) -> list[int]:
    """Return bitmasks such that any two fingerprints within Hamming distance ``radius`` match on at least one.

    More bands produce more masks, but each is wider and more selective. The band count is chosen to minimise
    the number of comparisons, which keeps bucket sizes close to ``lane_size`` regardless of input size.
    """

    def estimate_cost(n_bands: int) -> float:
        return comb(n_bands, radius) * max(
            lane_size, n_fingerprints / 2 ** (64 * (n_bands - radius) / n_bands)
        )

    n_bands = min(range(radius + 1, 65), key=estimate_cost)
    band_masks = [
        sum(1 << bit for bit in range(band, 64, n_bands)) for band in range(n_bands)
    ]
    return [sum(subset) for subset in combinations(band_masks, n_bands - radius)]


def _build_tiles(
    fingerprints_df: DataFrame, radius: int, tile_size: int, lane_size: int
) -> DataFrame:
    n_fingerprints = fingerprints_df.count()
    masks = np.array(bucket_masks(n_fingerprints, radius, lane_size), np.uint64).view(
        np.int64
    )
    explode_masks = f"posexplode(array({', '.join(f'{mask}L' for mask in masks)})) AS (choice, mask)"
    bucketed_df = select(
        select(fingerprints_df, "fingerprint", explode_masks),
        "fingerprint",
        lane=f"choice + {len(masks)}L * pmod(xxhash64(fingerprint & mask), {n_fingerprints // lane_size + 1})",
        ones="bit_count(fingerprint)",
    )
    # Range partitioning avoids skew by spreading even one huge near-duplicate cluster across many tasks and tiles.
    sorted_df = bucketed_df.orderBy("lane", "ones", "fingerprint")
    tiled_df = derive(sorted_df, tile=f"monotonically_increasing_id() DIV {tile_size}")
    return materialize(
        aggregate(
            tiled_df, ["lane", "ones", "tile"], members="collect_list(fingerprint)"
        )
    )


def _candidate_tile_pairs(tiles_df: DataFrame, radius: int) -> DataFrame:
    """Return ``members`` and ``others`` for tile pairs in a bucket with popcounts within ``radius``, including self-pairs."""
    right_df = select(
        tiles_df, "lane", other_ones="ones", other_tile="tile", others="members"
    )
    left_df = select(
        tiles_df,
        "lane",
        "ones",
        "tile",
        other_ones=f"explode(sequence(ones, ones + {radius}))",
    )
    pairs_df = left_df.join(right_df.drop("others"), ["lane", "other_ones"]).filter(
        "ones < other_ones OR tile <= other_tile"
    )
    joined_df = pairs_df.join(tiles_df, ["lane", "ones", "tile"]).join(
        right_df, ["lane", "other_ones", "other_tile"]
    )
    return joined_df.select("members", "others")


def compare_tiles(
    left_tile: np.ndarray, right_tile: np.ndarray, radius: int
) -> tuple[np.ndarray, np.ndarray]:
    """Union-find all cross-tile pairs within ``radius`` and return edges from each node to its component's minimum."""
    within_radius = (
        np.bitwise_count(
            left_tile.view(np.uint64)[:, None] ^ right_tile.view(np.uint64)
        )
        <= radius
    )
    rows, columns = np.divmod(np.flatnonzero(within_radius), len(right_tile))
    nodes, node_ids = np.unique(np.r_[left_tile, right_tile], return_inverse=True)
    left = node_ids[rows]
    right = node_ids[len(left_tile) + columns]
    roots = np.arange(len(nodes))
    while (unmerged := left != right).any():
        left, right = left[unmerged], right[unmerged]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while (roots[roots] != roots).any():
            roots = roots[roots]
        left, right = roots[left], roots[right]
    non_root = nodes != nodes[roots]
    return nodes[non_root], nodes[roots][non_root]


def find_spanning_edges(
    fingerprints_df: DataFrame,
    radius: int = 3,
    tile_size: int = TILE_SIZE,
    lane_size: int = BUCKET_SIZE,
) -> DataFrame:
    """Return ``(source, target)`` edges between distinct fingerprints.

    The edges yield the same connected components as the full set of pairs within Hamming distance ``radius``.
    """
    if not 0 <= radius < 64:
        raise ValueError("radius must be between 0 and 63 bits")
    ship_package(fingerprints_df.sparkSession)

    def compare_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for left_tile, right_tile in zip(batch["members"], batch["others"]):
                source, target = compare_tiles(
                    left_tile.values.to_numpy(), right_tile.values.to_numpy(), radius
                )
                if len(source):
                    yield pa.RecordBatch.from_pydict(
                        {"source": source, "target": target}
                    )

    pairs_df = _candidate_tile_pairs(
        _build_tiles(fingerprints_df, radius, tile_size, lane_size), radius
    )
    return pairs_df.mapInArrow(
        compare_batches, "source BIGINT, target BIGINT"
    ).distinct()


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 3,
    radius: int = 3,
    tile_size: int = TILE_SIZE,
    lane_size: int = BUCKET_SIZE,
) -> DataFrame:
    """Group documents into connected components, linking fingerprints within Hamming distance ``radius``.

    Returns one row per input row with its ``document`` key, ``doc_id``, ``fingerprint``, ``component_id`` (the
    smallest id in its group) and ``is_first`` (whether it is the group's canonical document). Fingerprints are
    deduplicated before comparison.

    Text is split on ASCII whitespace, with A-Z lowercased. A text shorter than one shingle is hashed as a single
    shingle; a null or blank text has fingerprint 0 and is grouped like any other. Duplicate rows get identical
    results, null ids sort last, and other columns are ignored. Long texts are hashed in full, in 1 MB chunks.
    Empty input returns no rows.
    """
    fingerprints_df = materialize(simhash_fingerprints(docs, shingle_words))
    sort_key = "named_struct('unnamed', document.doc_id IS NULL, 'document', document)"
    distinct_df = materialize(
        aggregate(fingerprints_df, ["fingerprint"], first=f"min({sort_key})")
    )
    edges_df = materialize(
        find_spanning_edges(distinct_df, radius, tile_size, lane_size)
    )

    components_df = connected_components(edges_df).withColumnRenamed(
        "node", "fingerprint"
    )
    members_df = materialize(distinct_df.join(components_df, "fingerprint"))
    component_min_df = aggregate(members_df, ["component"], leader="min(first)")
    mapping_df = salted_left_join(
        members_df, component_min_df, "component", "fingerprint"
    ).select("fingerprint", "leader")
    canonical_df = select(
        distinct_df.join(mapping_df, "fingerprint", "left"),
        "fingerprint",
        first="coalesce(leader, first).document",
    )
    return select(
        salted_left_join(fingerprints_df, canonical_df, "fingerprint", "document"),
        "document",
        doc_id="document.doc_id",
        fingerprint="fingerprint",
        component_id="first.doc_id",
        is_first="document = first",
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, radius: int = 3
) -> DataFrame:
    """Keep one unchanged row with the smallest id from each group found by ``near_duplicate_groups``."""
    canonical_keys_df = (
        near_duplicate_groups(docs, shingle_words, radius)
        .filter("is_first")
        .select("document")
    )
    canonical_df = keyed(docs).join(canonical_keys_df, "document", "left_semi")
    ranked_df = derive(
        canonical_df, copy="row_number() OVER (PARTITION BY document ORDER BY document)"
    )
    return ranked_df.filter("copy = 1").select("row.*")
