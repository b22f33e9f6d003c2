"""Incremental token counting that applies edits without re-encoding whole documents.

A text is split into segments: runs of whole pre-tokens whose encoding does not depend on context. A
segment tree sums their character and token counts. An edit locates its segments by character offset,
re-encodes only those, and updates their ancestors in the tree.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import cached_property
from pathlib import Path

import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from xxhash import xxh3_64_intdigest, xxh3_128_digest

from moatlog.llm.corpus import DOC_ID, TEXT
from moatlog.llm.tasks import passthrough_column_ddl, map_texts
from moatlog.operators.frames import select

EDITS_TYPE = "ARRAY<STRUCT<start: BIGINT, end: BIGINT, replacement: STRING>>"
TREE_TYPE = "STRUCT<chars: ARRAY<INT>, tokens: ARRAY<INT>, seal: BINARY>"

# GPT-2 pre-tokenization. The rule that splits the last character off a whitespace run for the next pre-token is
# applied separately, because a lookahead in the pattern makes the tokenizer fail on very long runs.
PRE_TOKEN_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+"""
)
_BEFORE_LAST_SPACE = re.compile(r"(?<=[^\S\x1c-\x1f])(?=[^\S\x1c-\x1f][\S\x1c-\x1f])")
# Matches two characters that have a pre-token boundary between them in any context.
_SAFE_BOUNDARY = re.compile(r"\S[ \t-\r]|[^\W_][!-/:-@\[-`{-~、。，]")


class RankFileTokenizer:
    """Byte-level BPE tokenizer loaded from a rank file, which only needs to exist on the driver."""

    def __init__(self, path: str):
        self._content = Path(path).read_bytes()
        self.identity = xxh3_64_intdigest(self._content)

    @cached_property
    def _encoding(self) -> tiktoken.Encoding:
        ranks = {
            base64.b64decode(token): int(rank)
            for token, rank in map(bytes.split, self._content.splitlines())
        }
        return tiktoken.Encoding(
            "ranks", pat_str=PRE_TOKEN_PATTERN, mergeable_ranks=ranks, special_tokens={}
        )

    def count(self, text: str) -> int:
        return sum(
            len(self._encoding.encode_ordinary(part))
            for part in _BEFORE_LAST_SPACE.split(text)
        )


class SegmentTree:
    """Character and token sums in heap order: node 1 is the root, and the second half holds the leaves."""

    def __init__(self, chars: list[int], tokens: list[int]):
        self.chars, self.tokens = chars, tokens

    @classmethod
    def over(cls, chars: Sequence[int], tokens: Sequence[int]) -> SegmentTree:
        return cls(_build_sum_tree(chars), _build_sum_tree(tokens))

    @property
    def _first_leaf(self) -> int:
        return len(self.chars) // 2

    def locate(self, position: int) -> tuple[int, int]:
        """Return the leaf containing ``position``, clamped to the text, and the start offset of its segment."""
        position = max(0, min(position, self.chars[1] - 1))
        node, start = 1, 0
        while node < self._first_leaf:
            node *= 2
            if position >= start + self.chars[node]:
                start += self.chars[node]
                node += 1
        return node, start

    def replace(
        self, first: int, last: int, chars: list[int], tokens: list[int]
    ) -> None:
        """Replace the leaves ``first`` through ``last`` with new segments. Unused leaves are set to zero."""
        n_unused = last + 1 - first - len(chars)
        first_leaf = self._first_leaf
        for sums, values in ((self.chars, chars), (self.tokens, tokens)):
            sums[first : last + 1] = values + [0] * n_unused
            if n_unused < 0:
                sums[:] = _build_sum_tree(
                    [value for value in sums[first_leaf:] if value]
                )
                continue
            low, high = first, last
            while low > 1:
                low, high = low // 2, high // 2
                sums[low : high + 1] = [
                    sums[2 * node] + sums[2 * node + 1] for node in range(low, high + 1)
                ]


def _build_sum_tree(leaves: Sequence[int]) -> list[int]:
    width = 1 << max(len(leaves) - 1, 0).bit_length()
    sums = [0] * width + [*leaves] + [0] * (width - len(leaves))
    for node in range(width - 1, 0, -1):
        sums[node] = sums[2 * node] + sums[2 * node + 1]
    return sums


def split_segments(text: str, segment_chars: int) -> list[str]:
    """Split at the first safe boundary after every ``segment_chars`` characters, avoiding a short last segment."""
    segments, start = [], 0
    while len(text) - start >= 2 * segment_chars and (
        match := _SAFE_BOUNDARY.search(text, start + segment_chars - 1)
    ):
        segments.append(text[start : match.start() + 1])
        start = match.start() + 1
    return [*segments, text[start:]]


class CountedText:
    """A text and its segment tree of token counts. A stored tree is reused only if its checksum matches."""

    def __init__(
        self,
        text: str,
        tree: Mapping | None,
        count: Callable[[str], int],
        segment_chars: int,
        tokenizer_id: int = 0,
    ):
        self.text, self.encoded_chars = text, 0
        self._count = count
        self._segment_chars = segment_chars
        self._tokenizer_id = tokenizer_id
        self.tree = SegmentTree(tree["chars"], tree["tokens"]) if tree else None
        if not tree or tree != self.sealed_tree():
            self.tree = SegmentTree.over(*self._measure(text))

    def sealed_tree(self) -> dict:
        """Return the tree as a dict, with ``seal`` set to a checksum of its sums, the text and the tokenizer."""
        payload = f"{self.tree.chars}{self.tree.tokens}{self.text}"
        return {
            **vars(self.tree),
            "seal": xxh3_128_digest(payload.encode(), self._tokenizer_id),
        }

    def _measure(self, region: str) -> tuple[list[int], list[int]]:
        self.encoded_chars += len(region)
        segments = split_segments(region, self._segment_chars)
        return list(map(len, segments)), list(map(self._count, segments))

    def edit(self, start: int, end: int, replacement: str) -> None:
        # A safe boundary depends only on its two adjacent characters, so one character of context per side is enough.
        first, region_start = self.tree.locate(start - 1)
        last, last_start = self.tree.locate(end)
        region = (
            self.text[region_start:start]
            + replacement
            + self.text[end : last_start + self.tree.chars[last]]
        )
        self.tree.replace(first, last, *self._measure(region))
        self.text = self.text[:start] + replacement + self.text[end:]


def normalize_edits(
    edits: Iterable[Mapping | None], text_length: int
) -> list[tuple[int, int, str]]:
    """Deduplicate and sort the edits, clamping each to the text bounds and the end of the previous edit."""
    unique_edits = {
        (edit["start"], edit["end"], edit["replacement"] or "")
        for edit in edits
        if edit and None not in (edit["start"], edit["end"])
    }
    normalized, last_end = [], 0
    for start, end, replacement in sorted(unique_edits):
        start = min(max(start, last_end), text_length)
        last_end = min(max(end, start), text_length)
        normalized.append((start, last_end, replacement))
    return normalized


def count_tokens(
    docs: DataFrame,
    rank_file: str,
    edits: str | None = None,
    tree: str | None = None,
    segment_chars: int = 256,
    kept: Sequence[str] = (),
) -> DataFrame:
    """Count each document's tokens before and after its edits, without a shuffle.

    ``edits`` names a column of type ``EDITS_TYPE``. Each edit replaces the code points from ``start`` up to
    ``end`` of the original text. ``tree`` names a column holding the ``tree`` from a previous result for the
    same text and tokenizer; if given, only the edited segments are encoded.

    Returns one row per input row: ``doc_id``, the edited ``text``, its ``tree``, ``n_tokens_before``,
    ``n_tokens``, ``n_edits`` and ``encoded_chars``, the number of characters passed to the tokenizer.

    Null text is treated as empty and has no tokens. Very long texts are encoded segment by segment. A tree that is
    null, corrupt, or built for another text or tokenizer is rebuilt. Edits without a position are ignored, duplicate
    edits are applied once, and a null replacement is a deletion. If edits overlap, the later one starts where the
    earlier one ends. IDs may be null or duplicated. Other columns are dropped unless listed in ``kept``. Empty
    input returns no rows.
    """
    tokenizer_bc = docs.sparkSession.sparkContext.broadcast(
        RankFileTokenizer(rank_file)
    )
    columns = (
        "text",
        "tree",
        "n_tokens_before",
        "n_tokens",
        "n_edits",
        "encoded_chars",
    )

    def count_row(row: Mapping) -> tuple:
        tokenizer = tokenizer_bc.value
        doc = CountedText(
            row["text"],
            row["given_tree"],
            tokenizer.count,
            segment_chars,
            tokenizer.identity,
        )
        n_tokens_before = doc.tree.tokens[1]
        row_edits = normalize_edits(row["given_edits"] or (), len(doc.text))
        for edit in reversed(row_edits):
            doc.edit(*edit)
        return (
            doc.text,
            doc.sealed_tree(),
            n_tokens_before,
            doc.tree.tokens[1],
            len(row_edits),
            doc.encoded_chars,
        )

    def count_slice(batch: pa.RecordBatch) -> dict:
        rows = batch.select(["text", "given_tree", "given_edits"]).to_pylist()
        return {name: batch[name] for name in ("doc_id", *kept)} | dict(
            zip(columns, zip(*map(count_row, rows)))
        )

    inputs = select(
        docs,
        *kept,
        doc_id=DOC_ID,
        text=f"make_valid_utf8({TEXT})",
        given_edits=f"CAST({edits or 'NULL'} AS {EDITS_TYPE})",
        given_tree=f"CAST({tree or 'NULL'} AS {TREE_TYPE})",
    )
    extra_ddl = ", ".join(
        [
            *(f"{name} BIGINT" for name in columns[2:]),
            *passthrough_column_ddl(docs, kept),
        ]
    )
    return map_texts(
        inputs,
        count_slice,
        f"doc_id BIGINT, text STRING, tree {TREE_TYPE}, {extra_ddl}",
    )
