"""Corpus term counts, and per-document sums of term values.

Shared by the word and byte n-gram language models. No step produces one row per term occurrence.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from moatlog.llm.corpus import DOCUMENT_KEY, KEY_TYPE, TEXT
from moatlog.llm.integer_tables import IntegerCounter, IntegerIndex
from moatlog.llm.tasks import SLICE_BYTES, map_slices
from moatlog.operators.frames import aggregate, materialize, select

FREQUENT_TERM_BYTES = 16 * 2**20

# Terms are bucketed by occurrence count, with four buckets per doubling: at most 256 buckets.
_FREQUENCY_BUCKET = "CAST(4 * log2(occurrences) AS INT)"
# Each task pre-aggregates integer terms in 32 MB tables. Terms that do not fit are aggregated in the shuffle.
_COUNTER_BITS = 21


class TermSplitter(NamedTuple):
    """Splits each text into one or more terms of SQL type ``type``, processing ``slice_bytes`` of text at a time.

    ``split`` reads the texts in chunks of about the given size in bytes, and yields every text's terms per chunk.
    """

    split: Callable[[pa.Array, int], Iterator[pa.ListArray]]
    type: str
    slice_bytes: int = SLICE_BYTES

    @property
    def are_integers(self) -> bool:
        return self.type == "BIGINT"

    def of(self, texts: pa.Array) -> Iterator[pa.ListArray]:
        """Split ``texts`` into terms. A typical slice fits in one chunk, while a very long text spans many."""
        return self.split(texts, 2 * self.slice_bytes)


def count_terms(
    docs: DataFrame, splitter: TermSplitter, is_training: Column
) -> DataFrame:
    """Return each ``term`` with its ``occurrences`` in all documents and its ``count`` in the training documents."""

    def to_columns(term, occurrences, in_training: bool) -> dict:
        return {
            "term": term,
            "occurrences": occurrences,
            "count": np.asarray(occurrences) * in_training,
        }

    def count_partition(slices: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        counters = {
            flag: IntegerCounter(_COUNTER_BITS)
            for flag in (True, False)
            if splitter.are_integers
        }
        for batch in slices:
            for in_training in (True, False):
                for chunk in splitter.of(
                    batch["text"].filter(pc.equal(batch["training"], in_training))
                ):
                    terms = chunk.flatten()
                    uncounted = (
                        counters[in_training].add(terms.to_numpy())
                        if counters
                        else terms
                    )
                    if len(uncounted):
                        yield to_columns(
                            *pc.value_counts(uncounted).flatten(), in_training
                        )
        for in_training, counter in counters.items():
            yield to_columns(*counter.totals(), in_training)

    inputs = docs.select(
        expr(TEXT).alias("text"), is_training.eqNullSafe(True).alias("training")
    )
    partials = map_slices(
        inputs,
        count_partition,
        f"term {splitter.type}, occurrences BIGINT, count BIGINT",
        splitter.slice_bytes,
    )
    return materialize(
        aggregate(
            partials, ["term"], occurrences="sum(occurrences)", count="sum(count)"
        )
    )


def sum_over_terms(
    docs: DataFrame,
    splitter: TermSplitter,
    table: DataFrame,
    values: Sequence[str],
    frequent_bytes: int = FREQUENT_TERM_BYTES,
) -> DataFrame:
    """Return one row per input row with its ``document`` key, ``n_terms`` and the sum of each ``values`` column.

    ``table`` holds every term with its ``occurrences`` and ``values``. The most frequent terms are broadcast,
    up to ``frequent_bytes``. Only the remaining terms are joined, so the join has no hot keys.
    """
    row_bytes = f"{8 if splitter.are_integers else 'octet_length(term) + 4'} + {8 * len(values)}"
    is_frequent = f"{_FREQUENCY_BUCKET} > {_max_joined_frequency_bucket(table, row_bytes, frequent_bytes)}"
    frequent_terms = (
        table.filter(is_frequent).select("term", "occurrences", *values).toArrow()
    )
    lookup_bc = docs.sparkSession.sparkContext.broadcast(
        _TermLookup(frequent_terms, values, splitter.are_integers)
    )

    def sum_chunk(batch: pa.RecordBatch, chunk: pa.ListArray) -> dict:
        offsets, terms, lookup = (
            chunk.offsets.to_numpy(),
            chunk.flatten(),
            lookup_bc.value,
        )
        nonempty_rows = np.flatnonzero(np.diff(offsets))
        offsets, indices = np.r_[offsets[nonempty_rows], len(terms)], lookup.find(terms)
        missing = np.flatnonzero(indices == lookup.size)
        return {
            **{
                name: batch[name].take(nonempty_rows) for name in ("row_id", "document")
            },
            "n_terms": np.diff(offsets),
            "rare": pa.ListArray.from_arrays(
                np.searchsorted(missing, offsets), terms.take(missing)
            ),
            **{
                name: np.add.reduceat(column.take(indices), offsets[:-1])
                for name, column in lookup.values.items()
            },
        }

    def sum_partition(slices: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        return (
            sum_chunk(batch, chunk)
            for batch in slices
            for chunk in splitter.of(batch["text"])
        )

    inputs = select(
        docs, row_id="monotonically_increasing_id()", document=DOCUMENT_KEY, text=TEXT
    )
    sums_ddl = ", ".join(f"{name} DOUBLE" for name in values)
    schema = f"row_id BIGINT, document {KEY_TYPE}, n_terms BIGINT, rare ARRAY<{splitter.type}>, {sums_ddl}"
    partials = materialize(
        map_slices(inputs, sum_partition, schema, splitter.slice_bytes)
    )

    # Repartition once so that aggregating a text's chunks and joining its rare-term sums share a shuffle.
    by_row = partials.drop("rare").repartition("row_id")
    row_sums = aggregate(
        by_row,
        ["row_id", "document"],
        **{name: f"sum({name})" for name in ("n_terms", *values)},
    )
    rare_terms = select(partials, "row_id", term="explode(rare)").join(
        table.filter(f"NOT {is_frequent}"), "term"
    )
    rare_sums = aggregate(
        rare_terms, ["row_id"], **{f"rare_{name}": f"sum({name})" for name in values}
    )
    totals = {name: f"{name} + coalesce(rare_{name}, 0)" for name in values}
    return select(
        row_sums.join(rare_sums, "row_id", "left"), "document", "n_terms", **totals
    )


class _TermLookup:
    """Lookup table of term ``values``, most frequent first. Unknown terms map to index ``size``, with value 0."""

    def __init__(self, table: pa.Table, values: Sequence[str], are_integers: bool):
        table = table.sort_by([("occurrences", "descending")])
        self.size = len(table)
        self.values = {name: np.append(table[name], 0.0) for name in values}
        self._terms = (
            IntegerIndex(table["term"].to_numpy())
            if are_integers
            else table["term"].combine_chunks()
        )

    def find(self, terms: pa.Array) -> np.ndarray:
        if isinstance(self._terms, IntegerIndex):
            return self._terms.find(terms.to_numpy())
        return pc.index_in(terms, value_set=self._terms).fill_null(self.size).to_numpy()


def _max_joined_frequency_bucket(
    table: DataFrame, row_bytes: str, frequent_bytes: int
) -> int:
    term_sizes = select(table, frequency=_FREQUENCY_BUCKET, size=row_bytes)
    bucket_sizes = aggregate(term_sizes, ["frequency"], size="sum(size)").collect()
    for bucket, bucket_bytes in sorted(bucket_sizes, reverse=True):
        frequent_bytes -= bucket_bytes
        if frequent_bytes < 0:
            return bucket
    return -1
