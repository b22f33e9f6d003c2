"""Viterbi segmentation of sorted words into SentencePiece pieces, reusing results for common prefixes.

A unigram model selects the path with the highest sum of piece scores. A BPE model uses the same lattice, but
allows two pieces to be adjacent only if running BPE on their concatenation yields the same two pieces. Exactly one
path satisfies this rule, and it matches running BPE on the whole word (Berglund and van der Merwe, 2023).
"""

from __future__ import annotations

import math
from array import array
from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import partial

# Maximum prefix length, in characters, for which results are reused between words.
TRIE_DEPTH = 4096

_UNKNOWN_PENALTY = 10.0


class _MemoCache(dict):
    def __init__(self, compute: Callable):
        self._compute = compute

    def __missing__(self, key):
        value = self[key] = self._compute(key)
        return value


class Lattice:
    """Lattice of the pieces that can end at each character. Each edge is a piece's text or an unknown character."""

    def __init__(
        self,
        pieces: Mapping[str, tuple[int, float]],
        byte_ids: Sequence[int],
        is_bpe: bool,
    ):
        self._scores = {piece: score for piece, (_, score) in pieces.items()}
        self._unknown_score = min(self._scores.values()) - _UNKNOWN_PENALTY
        self._prefixes = {
            piece[:end] for piece in pieces for end in range(1, len(piece) + 1)
        }
        self._longest_piece = max(map(len, pieces))
        self._merges = is_bpe
        self._ids = _MemoCache(
            lambda unknown: [byte_ids[byte] for byte in unknown.encode()]
        )
        self._ids.update((piece, [piece_id]) for piece, (piece_id, _) in pieces.items())
        self._may_follow = _MemoCache(
            lambda edge: _MemoCache(partial(self._can_adjoin, right=edge))
        )
        self._states = _MemoCache(self._state)

    def remembered(self) -> int:
        """Return the number of cached transitions."""
        return sum(map(len, self._may_follow.values())) + sum(
            len(cache) for cache, _ in self._states.values()
        )

    def _state(self, suffix: str) -> tuple[Mapping[str, tuple], list[tuple]]:
        """Return the transitions and incoming edges for the longest suffix of a text that is a prefix of a piece."""

        def next_state(character: str) -> tuple:
            next_suffix = suffix + character
            while len(next_suffix) > 1 and next_suffix not in self._prefixes:
                next_suffix = next_suffix[1:]
            return self._states[next_suffix]

        edges = [
            edge
            for start in range(len(suffix))
            if (edge := suffix[start:]) in self._scores or len(edge) == 1
        ]
        return _MemoCache(next_state), [
            (
                edge,
                len(edge),
                self._scores.get(edge, self._unknown_score),
                self._may_follow[edge],
            )
            for edge in edges
        ]

    def _can_adjoin(self, left: str, right: str) -> bool:
        if not self._merges:
            return True
        symbols = list(left + right)
        while len(symbols) > 1:
            scores = [
                self._scores.get(first + second, -math.inf)
                for first, second in zip(symbols, symbols[1:])
            ]
            if (best_score := max(scores)) == -math.inf:
                break
            index = scores.index(best_score)
            symbols[index : index + 2] = [symbols[index] + symbols[index + 1]]
        return symbols == ([left, right] if left else [right])

    def segment(
        self, words: Iterable[str], depth: int = TRIE_DEPTH
    ) -> tuple[array, array]:
        """Return the concatenated piece IDs of all ``words``, and the offsets that delimit each word's IDs.

        Sorted words are the leaves of their trie in depth-first order. ``nodes`` holds one node per character of
        the current word, with its state, forward score and last edge; the next word reuses the common prefix.
        """
        ids, offsets = array("i"), array("i", [0])
        nodes = [(self._states[""][0], 0.0, "")]
        prev_word = ""
        for word in words:
            prefix_length = 0
            for char, prev_char in zip(word, prev_word):
                if char != prev_char:
                    break
                prefix_length += 1
            del nodes[prefix_length + 1 :]
            self._extend(nodes, word[prefix_length:depth])

            if len(word) > depth:
                ids.extend(self._ids_beyond_trie(word, nodes))
            else:
                path, end = [], len(word)
                while end:
                    path.append(edge := nodes[end][2])
                    end -= len(edge)
                for edge in reversed(path):
                    ids.extend(self._ids[edge])
            offsets.append(len(ids))
            prev_word = word[:depth]
        return ids, offsets

    @staticmethod
    def _extend(nodes: list[tuple], characters: str) -> None:
        transitions = nodes[-1][0]
        for character in characters:
            transitions, edges = transitions[character]
            best_score, best_edge = -math.inf, ""
            for edge, length, score, may_follow in edges:
                _, forward_score, prev_edge = nodes[-length]
                if forward_score + score > best_score and may_follow[prev_edge]:
                    best_score = forward_score + score
                    best_edge = edge
            nodes.append((transitions, best_score, best_edge))

    def _ids_beyond_trie(self, word: str, nodes: list[tuple]) -> array:
        """Finish segmenting a word longer than the trie depth.

        For nodes further back than the longest piece, only the length of their last edge is kept.
        """
        depth = len(nodes) - 1
        window = nodes[-self._longest_piece :]
        lengths = array("H", (len(edge) for _, _, edge in nodes))
        for start in range(depth, len(word), depth):
            self._extend(window, characters := word[start : start + depth])
            lengths.extend(len(edge) for _, _, edge in window[-len(characters) :])
            del window[: -self._longest_piece]

        ids, end = array("i"), len(word)
        while end:
            ids.extend(reversed(self._ids[word[end - lengths[end] : end]]))
            end -= lengths[end]
        ids.reverse()
        return ids
