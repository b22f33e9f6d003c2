"""A Merkle manifest: one root digest that commits to a whole corpus, and a short inclusion proof for each row.

Each source has a tree over its rows, sorted by ``doc_id``. A top tree combines their roots (subroots), sorted by
source with null first. Each parent is the SHA-256 of the hex digests of ``arity`` consecutive nodes, or fewer at the
end of a level, until one node remains. Proofs are generated for batches of adjacent leaves. A batch fetches only the
few nodes it cannot compute locally, so leaves are never joined with their ancestors.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import asdict, dataclass
from itertools import batched

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from moatlog.functions.sql import identifier, quote
from moatlog.llm.corpus import DOC_ID
from moatlog.llm.octopus import TOP_TREE, MerkleMultiproof, parent_digest, subroot_node
from moatlog.llm.tasks import arrow_schema, ship_package
from moatlog.operators.frames import (
    aggregate,
    derive,
    join_null_safe,
    materialize,
    select,
    union_all,
)
from moatlog.operators.skew import lookup, salted_left_join, add_global_positions
from moatlog.sources.storage import Storage, new_scratch_dir

FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
# Maximum number of adjacent leaves or nodes that a task processes per batch.
BATCH_NODES = 8192

_NODE_SCHEMA = "tree BIGINT, level INT, index BIGINT, width BIGINT, digest STRING"
_NODE_ID_TYPE = "STRUCT<tree: BIGINT, level: INT, index: BIGINT>"
_PROOF_SCHEMA = "subroot STRING, proof ARRAY<STRUCT<before: STRING, after: STRING>>"


def leaf_digest(fields: Sequence[str] = FIELDS) -> str:
    """Return SQL for the SHA-256 of a row's fields, each encoded as ``<byte length>:<text>``, or ``-`` if null."""
    texts = (f"CAST({identifier(name)} AS STRING)" for name in fields)
    encoded = (
        f"coalesce(concat(octet_length({text}), ':', {text}), '-')" for text in texts
    )
    return f"sha2(concat({', '.join(encoded)}), 256)"


def compute_root_from_proof(leaf: str, proof: str) -> str:
    """Return SQL that recomputes the Merkle root from a leaf and its proof, with no other data required."""
    return f"aggregate({proof}, {leaf}, (node, step) -> sha2(concat(step.before, node, step.after), 256))"


def proof_digest(proof: str) -> str:
    """Return SQL for the SHA-256 of all sibling digests in a proof, level by level and from left to right."""
    return f"sha2(array_join(transform({proof}, step -> concat(step.before, step.after)), ''), 256)"


@dataclass(frozen=True)
class Commitment:
    """The published Merkle root and metadata of a corpus. ``root`` is None for an empty corpus."""

    root: str | None
    n_rows: int
    n_sources: int
    arity: int
    fields: Sequence[str]


class Manifest:
    """A manifest written to ``folder`` by ``build_manifest``.

    Attributes:
        leaves: Each row's ``doc_id``, ``source`` and ``leaf`` digest, with its global ``position``, its ``tree``, its
            ``index`` within that tree and the tree's ``width``.
        nodes: The ``digest`` at each ``tree``, ``level`` and ``index``, including leaves.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.commitment = Commitment(
            **Storage(spark, folder).read_json(f"{folder}/commitment.json")
        )
        self.leaves = spark.read.parquet(f"{folder}/leaves")
        self.nodes = _leaves_to_nodes(self.leaves).unionByName(
            spark.read.schema(_NODE_SCHEMA).parquet(f"{folder}/nodes")
        )

    def proofs(
        self, doc_ids: DataFrame | None = None, batch_nodes: int = BATCH_NODES
    ) -> DataFrame:
        """Return ``doc_id``, ``leaf``, ``subroot``, ``root`` and ``proof`` for all leaves, or only for ``doc_ids``.

        A proof lists the sibling digests ``before`` and ``after`` the path node at each level, from leaf to root.
        """
        leaves = (
            self.leaves
            if doc_ids is None
            else join_null_safe(self.leaves, doc_ids, ["doc_id"], "left_semi")
        )
        return self._prove(leaves, "doc_id BIGINT, leaf STRING", batch_nodes)

    def verify(self, docs: DataFrame, batch_nodes: int = BATCH_NODES) -> DataFrame:
        """Verify a copy of the corpus, returning all ``proofs`` with the recomputed ``folded_root`` and ``verified``.

        Each leaf is checked against the row of ``docs`` with the same id. If there are several, a row whose digest
        matches is used, or else the one with the smallest digest. If there is none, ``folded_root`` is null and
        ``verified`` is false.
        """
        hashed = materialize(
            select(docs, doc_id=DOC_ID, leaf=leaf_digest(self.commitment.fields))
        )
        min_digests = aggregate(hashed, ["doc_id"], lowest="min(leaf)")
        rows = join_null_safe(
            self.leaves,
            derive(hashed.distinct(), intact="leaf"),
            ["doc_id", "leaf"],
            "left",
        )
        rows = derive(
            join_null_safe(rows, min_digests, ["doc_id"], "left"),
            offered="coalesce(intact, lowest)",
        )
        with_proofs = self._prove(
            rows, "doc_id BIGINT, leaf STRING, offered STRING", batch_nodes
        )
        with_roots = derive(
            with_proofs, folded_root=compute_root_from_proof("offered", "proof")
        ).drop("offered")
        return derive(with_roots, verified="folded_root <=> root")

    def unlisted(self, docs: DataFrame) -> DataFrame:
        """Return the rows of ``docs`` whose ids are not in the manifest. ``verify`` does not report these rows."""
        return join_null_safe(
            docs, self.leaves.select("doc_id").distinct(), ["doc_id"], "left_anti"
        )

    def _prove(
        self, leaves: DataFrame, base_schema: str, batch_nodes: int
    ) -> DataFrame:
        ship_package(leaves.sparkSession)
        n_trees = self.commitment.n_sources
        arity = self.commitment.arity
        missing_schema = f"batch BIGINT, node {_NODE_ID_TYPE}"
        schema = f"{base_schema}, {_PROOF_SCHEMA}"
        missing_fields = arrow_schema(missing_schema)
        fields = arrow_schema(schema)
        base_cols = arrow_schema(base_schema).names

        def build_multiproof(batch: pa.Table) -> MerkleMultiproof:
            return MerkleMultiproof(
                zip(*(batch[name].to_pylist() for name in ("tree", "index", "width"))),
                n_trees,
                arity,
            )

        def find_missing_nodes(batch: pa.Table) -> pa.Table:
            missing = list(build_multiproof(batch).missing())
            return pa.table(
                {"batch": [batch["batch"][0].as_py()] * len(missing), "node": missing},
                missing_fields,
            )

        def build_proofs(batch: pa.Table, fetched: pa.Table) -> pa.Table:
            multiproof = build_multiproof(batch)
            fetched_digests = {
                tuple(row["node"].values()): row["digest"]
                for row in fetched.to_pylist()
            }
            digests = multiproof.derive(batch["leaf"].to_pylist(), fetched_digests)
            steps, paths = multiproof.expand(digests)
            step_idx = pa.array(paths, pa.list_(pa.int32()))
            proofs = pa.array(steps, fields.field("proof").type.value_type).take(
                step_idx.values
            )
            subroots = [
                digests[subroot_node(tree)] for tree in batch["tree"].to_pylist()
            ]
            columns = [
                *batch.select(base_cols).columns,
                subroots,
                pa.ListArray.from_arrays(step_idx.offsets, proofs),
            ]
            return pa.table(columns, schema=fields)

        batches = select(
            leaves,
            *base_cols,
            "tree",
            "index",
            "width",
            batch=f"position DIV {batch_nodes}",
        )
        missing = batches.groupBy("batch").applyInArrow(
            find_missing_nodes, missing_schema
        )
        # Every batch requests the nodes near the root, so salt the join to avoid skew.
        nodes = select(
            self.nodes, "digest", node=f"CAST((tree, level, index) AS {_NODE_ID_TYPE})"
        )
        fetched = salted_left_join(missing, nodes, "node", "batch")
        with_proofs = (
            batches.groupBy("batch")
            .cogroup(fetched.groupBy("batch"))
            .applyInArrow(build_proofs, schema)
        )
        return derive(
            with_proofs, root=f"CAST({quote(self.commitment.root)} AS STRING)"
        )


def build_manifest(
    docs: DataFrame,
    folder: str | None = None,
    fields: Sequence[str] = FIELDS,
    arity: int = 3,
    batch_nodes: int = BATCH_NODES,
) -> Manifest:
    """Hash the ``fields`` of every row and write the Merkle trees to a new ``folder`` (default: a scratch directory).

    Texts are read once and never truncated or shuffled. Null and empty texts produce different leaves. Null ids and
    the null source sort first. Duplicate rows each get a leaf, and rows with the same source and id are ordered by
    leaf digest. Empty input has no root, and other columns are ignored.
    """
    if not 2 <= arity <= batch_nodes:
        raise ValueError(f"a node has 2 to {batch_nodes} children, got {arity}")
    spark = docs.sparkSession
    folder = folder or new_scratch_dir(spark)
    # The struct makes joins on the source null-safe. The serial number breaks ties so duplicate rows don't cause skew.
    hashed = select(
        docs,
        doc_id=DOC_ID,
        group="named_struct('source', CAST(source AS STRING))",
        leaf=leaf_digest(fields),
        serial="monotonically_increasing_id()",
    )
    ordered = add_global_positions(
        materialize(hashed), "group", "doc_id", "leaf", "serial"
    )
    trees = add_global_positions(
        aggregate(ordered, ["group"], first="min(position)", width="count(*)"), "first"
    )
    joined = lookup(
        ordered, trees.withColumnRenamed("position", "tree"), "group", "position"
    )
    leaves = select(
        joined,
        "doc_id",
        "group.source",
        "leaf",
        "position",
        "tree",
        "width",
        index="position - first",
    )
    leaves.write.parquet(f"{folder}/leaves")

    n_sources, n_rows, max_width = (
        n or 0 for n in trees.selectExpr("count(*)", "sum(width)", "max(width)").first()
    )
    leaf_nodes = _leaves_to_nodes(spark.read.parquet(f"{folder}/leaves"))
    source_levels = _build_ancestor_levels(leaf_nodes, max_width, arity, batch_nodes)
    roots = union_all([leaf_nodes, *source_levels]).filter("width = 1")
    subroots = select(
        roots,
        "digest",
        index="tree",
        tree=f"{TOP_TREE}L",
        level="0",
        width=f"{n_sources}L",
    )
    nodes = union_all(
        [
            *source_levels,
            subroots,
            *_build_ancestor_levels(subroots, n_sources, arity, batch_nodes),
        ]
    )
    nodes.write.parquet(f"{folder}/nodes")

    root_node = (
        spark.read.schema(_NODE_SCHEMA)
        .parquet(f"{folder}/nodes")
        .filter(f"tree = {TOP_TREE} AND width = 1")
    )
    commitment = Commitment(
        root_node.selectExpr("max(digest)").first()[0],
        n_rows,
        n_sources,
        arity,
        list(fields),
    )
    Storage(spark, folder).create_json(f"{folder}/commitment.json", asdict(commitment))
    return Manifest(spark, folder)


def _leaves_to_nodes(leaves: DataFrame) -> DataFrame:
    return select(leaves, "tree", "index", "width", level="0", digest="leaf")


def _build_ancestor_levels(
    nodes: DataFrame, max_width: int, arity: int, batch_nodes: int
) -> list[DataFrame]:
    """Compute all ancestors of the leaf nodes. A task hashes a whole subtree, so one shuffle covers many levels."""
    ship_package(nodes.sparkSession)
    fields, height = arrow_schema(_NODE_SCHEMA), 1
    while arity ** (height + 1) <= batch_nodes:
        height += 1

    def hash_subtree(subtree: pa.Table) -> pa.Table:
        subtree = subtree.sort_by("index")
        tree, level, start, width = (
            subtree[name][0].as_py() for name in ("tree", "level", "index", "width")
        )
        digests, ancestors = subtree["digest"].to_pylist(), []
        for level in range(level + 1, level + height + 1):
            if width > 1:
                digests = [
                    parent_digest(children) for children in batched(digests, arity)
                ]
                start, width = start // arity, -(-width // arity)
                ancestors += [
                    (tree, level, index, width, digest)
                    for index, digest in enumerate(digests, start)
                ]
        return pa.table(list(zip(*ancestors)), schema=fields)

    rounds: list[DataFrame] = []
    while arity ** (height * len(rounds)) < max_width:
        frontier = nodes.filter(f"level = {height * len(rounds)} AND width > 1")
        subtrees = derive(frontier, part=f"index DIV {arity**height}")
        nodes = materialize(
            subtrees.groupBy("tree", "part").applyInArrow(hash_subtree, _NODE_SCHEMA)
        )
        rounds.append(nodes)
    return rounds
