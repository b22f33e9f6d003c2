"""Test the Merkle manifest against a pure-Python reference implementation. All rows and corruption are synthetic."""

import hashlib
import random

import pytest

from moatlog.llm.manifest import (
    Manifest,
    build_manifest,
    compute_root_from_proof,
    proof_digest,
)
from moatlog.llm.octopus import TOP_TREE, MerkleMultiproof
from moatlog.llm.plans import verify_copy
from tests.llm.corpora import documents, sort_records, edge_case_rows
from tests.support import make_df, rows

SCHEMA = "doc_id BIGINT, source STRING, lang STRING, n_chars BIGINT, text STRING"


def digest(*texts):
    return hashlib.sha256("".join(texts).encode()).hexdigest()


def leaf_hash(row):
    return digest(
        *(
            "-" if value is None else f"{len(str(value).encode())}:{value}"
            for value in row
        )
    )


def merkle_root_and_proof(nodes, index, arity):
    """Return the Merkle root and the inclusion proof for ``nodes[index]``, as (left, right) siblings per level."""
    proof = []
    while len(nodes) > 1:
        group_start = index - index % arity
        proof.append((nodes[group_start:index], nodes[index + 1 : group_start + arity]))
        nodes, index = [
            digest(*nodes[i : i + arity]) for i in range(0, len(nodes), arity)
        ], index // arity
    return nodes[0], proof


def reference_merkle_manifest(docs, tamper=lambda row: row, arity=3):
    sources = sorted(
        {row[1] for row in docs},
        key=lambda source: (source is not None, (source or "").encode()),
    )
    trees = [
        sorted(
            (row for row in docs if row[1] == source),
            key=lambda row: (row[0] is not None, row[0], leaf_hash(row)),
        )
        for source in sources
    ]
    leaves = [[leaf_hash(row) for row in tree] for tree in trees]
    subroots = [
        merkle_root_and_proof(tree_leaves, 0, arity)[0] for tree_leaves in leaves
    ]
    for tree_id, tree in enumerate(trees):
        root, top_proof = merkle_root_and_proof(subroots, tree_id, arity)
        for index, row in enumerate(tree):
            proof, node_hash = merkle_root_and_proof(leaves[tree_id], index, arity)[
                1
            ] + top_proof, leaf_hash(tamper(row))
            for left, right in proof:
                node_hash = digest(*left, node_hash, *right)
            proof_hash = digest(
                *(sibling for left, right in proof for sibling in left + right)
            )
            yield row[0], leaves[tree_id][index], subroots[
                tree_id
            ], root, proof_hash, node_hash, node_hash == root


def make_corpus():
    rng = random.Random(2)
    sizes = {
        "hot": 244,
        None: 4,
        "": 1,
        "Z": 2,
        "a": 3,
        "～": 9,
        "😀": 10,
        "é": 27,
        "b": 28,
        "c": 1,
    }
    sources = [source for source, size in sizes.items() for _ in range(size)]
    doc_keys = zip(rng.sample(range(100, 10_000), len(sources)), sources)
    docs = [
        (doc_id, source, rng.choice(["en", None]), 7, rng.choice(["a\nb", "ab"]))
        for doc_id, source in doc_keys
    ]
    return docs + [(doc_id, "odd", "", None, text) for doc_id, text in edge_case_rows()]


def without_line_feeds(row):
    return (*row[:4], row[4].replace("\n", "")) if row[4] and (row[0] or 0) % 2 else row


def test_tampered_copy_verification_matches_reference(spark):
    docs = make_corpus()
    result_df = verify_copy(
        documents(spark, docs, SCHEMA),
        documents(spark, map(without_line_feeds, docs), SCHEMA),
    )
    expected = sort_records(reference_merkle_manifest(docs, without_line_feeds))
    assert sort_records(rows(result_df)) == expected
    assert {row[-1] for row in expected} == {True, False}


@pytest.mark.parametrize(("arity", "batch_nodes"), [(3, 10), (2, 37)])
def test_proofs_match_reference_when_trees_span_batches(spark, arity, batch_nodes):
    docs = make_corpus()
    manifest = build_manifest(
        documents(spark, docs, SCHEMA), arity=arity, batch_nodes=batch_nodes
    )
    actual = rows(
        manifest.proofs(batch_nodes=batch_nodes),
        "doc_id",
        "leaf",
        "subroot",
        "root",
        proof_digest("proof"),
    )
    assert sort_records(actual) == sort_records(
        row[:5] for row in reference_merkle_manifest(docs, arity=arity)
    )


@pytest.mark.parametrize("n_rows", [0, 1, 2])
def test_empty_and_minimal_tables_match_reference(spark, n_rows):
    docs = [(doc_id, None, None, None, None) for doc_id in range(n_rows)]
    docs_df = documents(spark, docs, SCHEMA)
    assert rows(verify_copy(docs_df, docs_df)) == list(reference_merkle_manifest(docs))


def test_stored_manifest_detects_modified_deleted_and_inserted_rows(spark, tmp_path):
    docs = [(doc_id, f"s{doc_id % 4}", "en", 1, "x") for doc_id in range(40)]
    build_manifest(make_df(spark, SCHEMA, docs), f"{tmp_path}/manifest")
    manifest = Manifest(spark, f"{tmp_path}/manifest")
    assert (manifest.commitment.n_rows, manifest.commitment.root) == (
        40,
        next(reference_merkle_manifest(docs))[3],
    )

    copy_df = make_df(
        spark, SCHEMA, [(0, "s1", "en", 1, "x"), *docs[2:], (99, "s0", "en", 1, "x")]
    )
    assert rows(
        manifest.verify(copy_df).filter("NOT verified"), "doc_id", "folded_root IS NULL"
    ) == [(0, False), (1, True)]
    assert rows(manifest.unlisted(copy_df), "doc_id") == [(99,)]
    proofs_df = manifest.proofs(
        make_df(spark, "doc_id BIGINT", [(3,), (3,), (38,), (99,)])
    )
    assert rows(
        proofs_df, "doc_id", f"{compute_root_from_proof('leaf', 'proof')} = root"
    ) == [(3, True), (38, True)]


def test_multiproof_fetches_only_siblings_outside_all_leaf_paths():
    assert (
        MerkleMultiproof([(0, index, 27) for index in range(27)], 1, 3).missing()
        == set()
    )
    assert MerkleMultiproof(
        [(1, index, 27) for index in range(1, 12)], 2, 3
    ).missing() == {(1, 0, 0), (1, 1, 4), (1, 1, 5), (1, 2, 2), (TOP_TREE, 0, 0)}
    contiguous_leaves = [(0, index, 10**9) for index in range(123_456_789, 123_466_789)]
    assert len(MerkleMultiproof(contiguous_leaves, 1, 3).missing()) <= 4 * 19
