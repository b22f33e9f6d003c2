"""Mix sources to target weights using a low-discrepancy schedule.

Each source's documents are randomly ordered, concatenated and split into fixed-size blocks. The van der Corput
sequence, mapped through the cumulative weights, assigns a source to every slot in the schedule, and a source's
n-th slot gets its n-th block. Any contiguous range of the schedule therefore approximates the target mixture.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from itertools import accumulate, cycle
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, expr

from moatlog.llm.corpus import DOCUMENT_KEY, KEY_TYPE, TEXT, word_count
from moatlog.llm.tasks import arrow_schema
from moatlog.operators.frames import (
    aggregate,
    collect_bounded,
    derive,
    materialize,
    select,
)
from moatlog.operators.skew import count_below, get_salt_count, add_exclusive_prefix_sum

MAX_SOURCES = 100_000
WORD_COUNT = word_count(TEXT)
# Batch size for numbering the duplicates of a row; each batch is handled by one task.
COPIES_PER_LOT = 2**16

_ITEM_KEY = (
    f"CAST(({DOCUMENT_KEY}, source) AS STRUCT<document: {KEY_TYPE}, source: STRING>)"
)
_COPY_NUMBER = "row_number() OVER (PARTITION BY item ORDER BY item)"

Source = str | None
Weights = Callable[[Sequence[Source]], Mapping[Source, float]]


def cyclic_weights(*pattern: float) -> Weights:
    """Assign weights round-robin to the sources, which are passed in code point order with null last."""
    return lambda sources: dict(zip(sources, cycle(pattern)))


def compute_source_targets(
    sizes: Mapping[Source, int],
    weights: Mapping[Source, float],
    budget: float,
    max_epochs: float,
) -> dict[Source, float]:
    """Allocate ``budget`` by weight, capping each source at ``max_epochs`` times its size and redistributing the excess."""
    targets = dict.fromkeys(sizes, 0.0)
    weighted_sources = [source for source in sizes if weights.get(source, 0) > 0]
    remaining_weight = sum(weights[source] for source in weighted_sources)
    for source in sorted(
        weighted_sources, key=lambda source: sizes[source] / weights[source]
    ):
        targets[source] = float(
            min(budget * weights[source] / remaining_weight, max_epochs * sizes[source])
        )
        budget -= targets[source]
        remaining_weight -= weights[source]
    return targets


class Mixture(NamedTuple):
    """A data mixing plan.

    ``members`` has one row per input row: ``member``, ``size``, ``source_size`` and the source's ``target``.

    ``schedule`` has one row per document segment: its ``slot``, its ``position`` within the slot, the ``member``,
    the zero-based ``epoch``, and the segment's ``start`` and ``length``. Slots are ordered but not contiguous.
    """

    members: DataFrame
    schedule: DataFrame

    def usage(self) -> DataFrame:
        """Return usage per input row: ``doc_id``, ``size``, ``source_size``, ``target``, amount ``taken`` and ``slots``."""
        usage_df = aggregate(
            self.schedule,
            ["member"],
            taken="sum(length)",
            slots="sort_array(collect_set(slot))",
        )
        return select(
            self.members.join(usage_df, "member", "left"),
            "member.item.document.doc_id",
            "size",
            "source_size",
            "target",
            taken="coalesce(taken, 0)",
            source="member.item.source",
            slots="coalesce(slots, array())",
        )

    def arrange(self, docs: DataFrame) -> DataFrame:
        """Return each full row of ``docs`` once per epoch that samples it, with its ``slot`` and ``position``.

        These two columns define the read order and replace existing columns with the same names. Rows with the
        same id, text and source are all represented by one of them.
        """
        first_segments_df = self.schedule.filter("start = 0").select(
            "member.item", "slot", "position"
        )
        deduped_df = derive(
            select(docs, item=_ITEM_KEY, row="struct(*)"), copy=_COPY_NUMBER
        ).filter("copy = 1")
        scheduled_row = (
            col("row")
            .withField("slot", col("slot"))
            .withField("position", col("position"))
        )
        return (
            deduped_df.join(first_segments_df, "item")
            .select(scheduled_row.alias("row"))
            .select("row.*")
        )


def mix_sources(
    docs: DataFrame,
    weights: Weights,
    size: str = WORD_COUNT,
    corpus_fraction: float = 1.0,
    max_epochs: float = 3,
    block_size: int = 2048,
    seed: int = 0,
) -> Mixture:
    """Plan a mixture over the ``source`` column, totalling ``corpus_fraction`` times the corpus size.

    Document size is measured by the SQL expression ``size``. Each source contributes its target, rounded down,
    and uses all its documents before repeating any. The plan is deterministic given the rows and ``seed``.
    Raises an error if there are more than ``MAX_SOURCES`` sources.

    Null is treated as a regular source, and sources without a weight contribute nothing. Null or empty texts have
    size 0 and are never sampled; very long texts span multiple slots. Rows with the same id, text and source are
    each counted, using the largest of their sizes. Ids may be null, other columns are ignored, and empty input
    returns an empty mixture.
    """
    spark = docs.sparkSession
    members = materialize(
        _members(select(docs, item=_ITEM_KEY, size=f"greatest({size}, 0L)"))
    )
    totals_df = aggregate(members, ["member.item.source"], size="sum(size)")
    sizes = dict(
        sorted(
            collect_bounded(totals_df, MAX_SOURCES, "sources"),
            key=lambda row: (row[0] is None, row[0]),
        )
    )
    targets = compute_source_targets(
        sizes, weights(list(sizes)), corpus_fraction * sum(sizes.values()), max_epochs
    )

    source_table = pa.table(
        [
            list(sizes),
            list(range(len(sizes))),
            list(sizes.values()),
            list(targets.values()),
        ],
        arrow_schema(
            "name STRING, source_number INT, source_size BIGINT, target DOUBLE"
        ),
    )
    members = members.join(
        broadcast(spark.createDataFrame(source_table)),
        expr("member.item.source <=> name"),
    )
    slots_df = compute_slot_ranks(
        spark, [-(-int(target) // block_size) for target in targets.values()]
    )
    schedule_df = _pieces(members, block_size, seed).join(
        slots_df, ["source_number", "block"]
    )
    return Mixture(
        members.select("member", "size", "source_size", "target"),
        schedule_df.select("slot", "position", "member", "epoch", "start", "length"),
    )


def _members(sizes_df: DataFrame) -> DataFrame:
    """Number the duplicates of each ``item``. Counting them and generating the numbers in batches avoids a sort."""
    counts_df = aggregate(sizes_df, ["item"], size="max(size)", copies="count(*)")
    batches_df = derive(
        counts_df, first=f"explode(sequence(1L, copies, {COPIES_PER_LOT}L))"
    ).repartition("item", "first")
    numbered_df = derive(
        batches_df,
        number=f"explode(sequence(first, least(first + {COPIES_PER_LOT - 1}, copies)))",
    )
    return select(
        numbered_df, "size", member="struct(item, CAST(number AS INT) AS copy)"
    )


def compute_slot_ranks(spark: SparkSession, quotas: Sequence[int]) -> DataFrame:
    """Return each ``slot`` with its ``source_number`` and ``block``, its rank among that source's slots.

    The first 2^m van der Corput points, scaled by 2^m, are the bit-reversed integers below 2^m. Each occurs
    once, so every source gets exactly its quota. Points beyond the total quota are unused.
    """
    n_bits = max(sum(quotas) - 1, 1).bit_length()
    bit_reversed_id = (
        f"CAST(conv(reverse(lpad(bin(id), {n_bits}, '0')), 2, 10) AS BIGINT)"
    )
    points_df = select(
        spark.range(2**n_bits), slot="id", point=bit_reversed_id
    ).filter(f"point < {sum(quotas)}")
    slots_df = select(
        points_df,
        "slot",
        source_number=count_below(list(accumulate(quotas)), "point + 1"),
    )
    bucket = f"slot DIV {2**n_bits // get_salt_count(slots_df) + 1}"
    return add_exclusive_prefix_sum(
        slots_df, ["source_number"], bucket, "slot", "1"
    ).withColumnRenamed("before", "block")


def _pieces(members: DataFrame, block_size: int, seed: int) -> DataFrame:
    """Concatenate each source's documents up to its target, in a new random order per epoch, and split into blocks."""
    epochs = "explode(sequence(0, CAST((floor(target) - 1) DIV source_size AS INT)))"
    epochs_df = select(members.filter("size > 0 AND target >= 1"), "*", epoch=epochs)
    hashed_df = derive(
        epochs_df, draw=f"shiftrightunsigned(xxhash64({seed}, epoch, member), 1)"
    )
    bucket = f"draw DIV {2**63 // get_salt_count(members)}"
    offsets_df = add_exclusive_prefix_sum(
        hashed_df, ["source_number", "epoch"], bucket, "draw, member", "size"
    )
    sampled_df = derive(offsets_df, first="epoch * source_size + before").filter(
        "first < floor(target)"
    )
    truncated_df = derive(sampled_df, last="least(first + size, floor(target)) - 1")
    segments_df = select(
        truncated_df,
        "*",
        block=f"explode(sequence(first DIV {block_size}, last DIV {block_size}))",
    )
    return derive(
        segments_df,
        position=f"greatest(first - block * {block_size}, 0)",
        start=f"greatest(block * {block_size} - first, 0)",
        length=f"least(last + 1, (block + 1) * {block_size}) - greatest(first, block * {block_size})",
    )
