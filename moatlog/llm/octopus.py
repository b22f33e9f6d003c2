"""Octopus multiproofs for a batch of leaves in a forest of Merkle trees joined by a top-level tree."""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Mapping, Sequence

# Id of the top-level tree, whose leaves are the roots of all other trees.
TOP_TREE = -1

# (tree id, level counted from the leaves, index within the level)
Node = tuple[int, int, int]
# The concatenated digests of a node's left siblings and of its right siblings.
Step = tuple[str, str]


def parent_digest(children: Iterable[str]) -> str:
    return hashlib.sha256("".join(children).encode()).hexdigest()


def subroot_node(tree: int) -> Node:
    return TOP_TREE, 0, tree


def _canonical_node(tree: int, level: int, index: int, width: int) -> Node:
    """Return the node's key, identifying a subtree root by its leaf position in the top-level tree."""
    return (
        subroot_node(tree) if width == 1 and tree != TOP_TREE else (tree, level, index)
    )


class MerkleMultiproof:
    """Merged authentication paths from a batch of leaves to the root. Each leaf is (tree, index, tree width)."""

    def __init__(
        self, leaves: Iterable[tuple[int, int, int]], n_trees: int, arity: int
    ):
        self._leaves: list[Node] = []
        indices_by_tree: dict[tuple[int, int], set[int]] = {}
        for tree, index, width in leaves:
            self._leaves.append(_canonical_node(tree, 0, index, width))
            indices_by_tree.setdefault((tree, width), set()).add(index)
        indices_by_tree[TOP_TREE, n_trees] = {tree for tree, _ in indices_by_tree}

        # Maps each internal node on a path to its children, in bottom-up order.
        self._runs: dict[Node, list[Node]] = {}
        for (tree, width), indices in indices_by_tree.items():
            level = 0
            while width > 1:
                indices, parent_width = {index // arity for index in indices}, -(
                    -width // arity
                )
                for parent in indices:
                    children = range(parent * arity, min((parent + 1) * arity, width))
                    self._runs[
                        _canonical_node(tree, level + 1, parent, parent_width)
                    ] = [(tree, level, i) for i in children]
                level, width = level + 1, parent_width

    def missing(self) -> set[Node]:
        """Return the minimal set of nodes needed to prove all leaves: the siblings that are not on any path."""
        return {
            child for children in self._runs.values() for child in children
        }.difference(self._runs, self._leaves)

    def derive(
        self, leaves: Sequence[str], sibling_digests: Mapping[Node, str]
    ) -> dict[Node, str]:
        """Return the digests of the leaves, the missing siblings and all path nodes, hashing each path node once."""
        digests = dict(zip(self._leaves, leaves)) | dict(sibling_digests)
        for parent, children in self._runs.items():
            digests[parent] = parent_digest(digests[child] for child in children)
        return digests

    def expand(self, digests: Mapping[Node, str]) -> tuple[list[Step], list[list[int]]]:
        """Return the shared proof steps and, for each leaf, the indices of the steps on its path to the root."""
        steps: list[Step] = []
        paths: dict[Node, list[int]] = {}
        for parent, children in reversed(self._runs.items()):
            siblings = [digests[child] for child in children]
            for position, child in enumerate(children):
                paths[child] = [len(steps), *paths.get(parent, ())]
                steps.append(
                    ("".join(siblings[:position]), "".join(siblings[position + 1 :]))
                )
        return steps, [paths.get(leaf, []) for leaf in self._leaves]
