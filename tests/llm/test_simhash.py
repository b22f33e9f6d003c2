import random
from collections.abc import Iterable
from itertools import combinations

import pytest
from xxhash import xxh64_intdigest

from moatlog.llm import plans
from moatlog.llm.simhash import (
    drop_near_duplicates,
    bucket_masks,
    near_duplicate_groups,
    find_spanning_edges,
)
from tests.llm.corpora import (
    ascii_words,
    documents,
    sort_records,
    edge_case_rows,
    generate_prose,
    read_table_rows,
)
from tests.support import make_df, rows


def reference_simhash(text: str | None) -> int:
    words = ascii_words(text)
    shingles = (
        [" ".join(words[i : i + 3]) for i in range(max(len(words) - 2, 1))]
        if words
        else []
    )
    bit_columns = zip(
        *(f"{xxh64_intdigest(shingle.encode(), 42):064b}" for shingle in shingles)
    )
    return int(
        "0"
        + "".join(
            "01"[2 * column.count("1") > len(shingles)] for column in bit_columns
        ),
        2,
    )


def connected_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, frozenset]:
    components = {node: frozenset([node]) for node in nodes}
    for left, right in edges:
        if left not in components[right]:
            merged = components[left] | components[right]
            components |= dict.fromkeys(merged, merged)
    return components


def hamming_components(fingerprints: set[int], radius: int) -> dict[int, frozenset]:
    return connected_components(
        fingerprints,
        (
            (a, b)
            for a, b in combinations(fingerprints, 2)
            if (a ^ b).bit_count() <= radius
        ),
    )


def reference_simhash_clusters(
    records: list[tuple[int | None, str | None]],
) -> list[tuple]:
    hashed = [(doc_id, reference_simhash(text)) for doc_id, text in records]
    components = hamming_components({fingerprint for _, fingerprint in hashed}, 3)
    return sort_records(
        (
            doc_id,
            fingerprint,
            min(
                (
                    n
                    for n, other in hashed
                    if other in components[fingerprint] and n is not None
                ),
                default=None,
            ),
        )
        for doc_id, fingerprint in hashed
    )


@pytest.mark.parametrize(
    ("radius", "tile_size", "lane_size"),
    [(3, 4, 100), (3, 1024, 10**6), (6, 16, 300), (0, 8, 100), (12, 64, 4)],
)
def test_spanning_edges_match_brute_force_components(
    spark, radius, tile_size, lane_size
):
    rng = random.Random(radius)
    fingerprints = [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(100))]
    for _ in range(900):
        fingerprints.append(
            rng.choice(fingerprints)
            ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, radius + 2)))
        )
    fingerprints = {
        *fingerprints,
        *(fingerprints[5] ^ 1 << a ^ 1 << b for a, b in combinations(range(20), 2)),
    }
    signed_df = make_df(
        spark,
        "fingerprint BIGINT",
        [((fingerprint ^ 2**63) - 2**63,) for fingerprint in fingerprints],
    )
    edges = [
        (a % 2**64, b % 2**64)
        for a, b in rows(find_spanning_edges(signed_df, radius, tile_size, lane_size))
    ]
    assert connected_components(fingerprints, edges) == hamming_components(
        fingerprints, radius
    )


@pytest.mark.parametrize(
    ("n_fingerprints", "n_masks"), [(0, 4), (10**9, 4), (10**11, 10), (10**13, 20)]
)
def test_masks_bound_bucket_size_and_cover_all_pairs_within_radius(
    n_fingerprints, n_masks
):
    masks = bucket_masks(n_fingerprints, radius=3, lane_size=2**14)
    assert len(masks) == n_masks
    assert all(n_fingerprints / 2 ** mask.bit_count() <= 2**14 for mask in masks)
    differences = (sum(1 << bit for bit in bits) for bits in combinations(range(64), 3))
    assert all(
        any(difference & mask == 0 for mask in masks) for difference in differences
    )


def test_clusters_edge_case_rows_duplicates_and_near_duplicates(spark):
    long_text = generate_prose(11, 3000)
    records = [
        *edge_case_rows(),
        *((n, f"{long_text} and {n}") for n in range(60, 70)),
        *((n, "Same  old\ttext") for n in range(100, 400)),
    ]
    groups = rows(
        near_duplicate_groups(documents(spark, records)),
        "doc_id",
        "fingerprint",
        "component_id",
    )
    assert sort_records(
        (n, fingerprint % 2**64, component_id)
        for n, fingerprint, component_id in groups
    ) == reference_simhash_clusters(records)
    assert {component_id for n, _, component_id in groups if n in range(60, 70)} == {60}


def test_dedup_keeps_one_unchanged_row_per_group(spark):
    duplicate_text = generate_prose(1, 60)
    unique_text = generate_prose(2, 60)
    docs = documents(
        spark,
        [
            (5, duplicate_text),
            (5, duplicate_text),
            (6, duplicate_text),
            (None, duplicate_text),
            (None, unique_text),
            (8, None),
            (9, ""),
        ],
    )
    expected = documents(spark, [(5, duplicate_text), (None, unique_text), (8, None)])
    assert sort_records(rows(drop_near_duplicates(docs))) == sort_records(
        rows(expected)
    )
    assert drop_near_duplicates(documents(spark, [])).count() == 0


def test_plan_matches_brute_force_reference(spark, data_dir):
    expected = reference_simhash_clusters(
        [(row["doc_id"], row["text"]) for row in read_table_rows(data_dir)]
    )
    assert rows(plans.simhash_groups(spark, data_dir)) == sorted(
        (n, f"{fingerprint:016x}", component_id)
        for n, fingerprint, component_id in expected
    )
