from collections import Counter, defaultdict

import pytest

from moatlog.llm import mixing, plans
from moatlog.llm.mixing import (
    mix_sources,
    cyclic_weights,
    compute_slot_ranks,
    compute_source_targets,
)
from tests.llm.corpora import (
    ascii_words,
    documents,
    sort_records,
    edge_case_rows,
    read_table_rows,
)
from tests.support import collect_dicts, rows

SCHEMA = "doc_id BIGINT, text STRING, source STRING"
WEIGHTS = cyclic_weights(5, 2, 1)


def test_source_targets_redistribute_excess_over_epoch_cap():
    sizes = {"a": 10, "b": 100, "c": 590, "d": 300, "e": 0}
    weights = {"a": 5, "b": 2, "c": 1, "d": 3, "e": 9}
    assert compute_source_targets(sizes, weights, 1000, 3) == {
        "a": 30,
        "b": 300,
        "c": 167.5,
        "d": 502.5,
        "e": 0,
    }
    assert compute_source_targets(sizes, {"a": 1}, 1000, 3) == {
        "a": 30,
        "b": 0,
        "c": 0,
        "d": 0,
        "e": 0,
    }


def test_every_schedule_prefix_is_proportional_to_quotas(spark):
    quotas = [500, 0, 210, 1, 37]
    block_counts = Counter()
    for position, (_, source, rank) in enumerate(
        rows(compute_slot_ranks(spark, quotas), "slot", "source_number", "block"), 1
    ):
        assert rank == block_counts[source]
        block_counts[source] += 1
        assert all(
            abs(block_counts[n] - position * quota / sum(quotas)) < 4
            for n, quota in enumerate(quotas)
        )
    assert [block_counts[n] for n in range(len(quotas))] == quotas


def check_usage(usage: list[dict]) -> dict:
    by_source = defaultdict(list)
    for row in usage:
        by_source[row["source"]].append(row)
    for source_rows in by_source.values():
        size = sum(row["size"] for row in source_rows)
        target = source_rows[0]["target"]
        assert sum(row["taken"] for row in source_rows) == int(target)
        for row in source_rows:
            assert (row["source_size"], row["target"]) == (size, target)
            epochs = int(target) // max(size, 1)
            assert (
                epochs * row["size"] <= row["taken"] <= min(epochs + 1, 3) * row["size"]
            )
    return {
        source: source_rows[0]["target"] for source, source_rows in by_source.items()
    }


def test_weights_are_assigned_in_code_point_order_with_nulls_last(spark):
    sources = ["é", None, "a", "Z", "😀", "￮"]
    usage = collect_dicts(
        mix_sources(
            documents(
                spark, [(n, "w " * 8, sources[n % 6]) for n in range(60)], SCHEMA
            ),
            WEIGHTS,
        ).usage()
    )
    assert check_usage(usage) == {
        "Z": 150,
        "a": 60,
        "é": 30,
        "￮": 150,
        "😀": 60,
        None: 30,
    }


def test_mixing_edge_case_rows_is_independent_of_partitioning(spark):
    records = [
        (doc_id, text, "blank" if n < 3 else ("x", None)[(doc_id or 0) % 2])
        for n, (doc_id, text) in enumerate(edge_case_rows())
    ]
    docs = documents(spark, records, SCHEMA)
    usage = collect_dicts(mix_sources(docs, WEIGHTS, block_size=16).usage())
    assert check_usage(usage)["blank"] == 0
    assert sort_records((row["doc_id"], row["size"]) for row in usage) == sort_records(
        (n, len(ascii_words(t))) for n, t, _ in records
    )
    assert sort_records(
        collect_dicts(mix_sources(docs.repartition(7), WEIGHTS, block_size=16).usage())
    ) == sort_records(usage)
    large_block_usage = collect_dicts(
        mix_sources(docs, WEIGHTS, block_size=100).usage()
    )
    assert sort_records(
        row | {"slots": ()} for row in large_block_usage
    ) == sort_records(row | {"slots": ()} for row in usage)


def test_usage_and_slots_match_python_reference(spark):
    records = [(n, "w " * (1 + n * n % 41), "ccccba"[n % 6]) for n in range(200)]
    mixture = mix_sources(documents(spark, records, SCHEMA), WEIGHTS, block_size=16)
    sort_key_exprs = (
        f"shiftrightunsigned(xxhash64(0, {epoch}, member), 1)" for epoch in range(3)
    )
    members = rows(
        mixture.members,
        "member.item.source",
        "member.item.document.doc_id",
        "size",
        "target",
        *sort_key_exprs,
    )
    streams = {}
    for source in "abc":
        source_members = [member for member in members if member[0] == source]
        shuffled = [
            member
            for epoch in range(3)
            for member in sorted(source_members, key=lambda member: member[4 + epoch])
        ]
        streams[source] = [member[1] for member in shuffled for _ in range(member[2])][
            : int(source_members[0][3])
        ]

    block_sources = [
        source for source, words in streams.items() for _ in range(0, len(words), 16)
    ]
    n_bits = (len(block_sources) - 1).bit_length()
    sampled_words = Counter()
    slots = defaultdict(set)
    for slot in range(2**n_bits):
        if (block_index := int(f"{slot:0{n_bits}b}"[::-1], 2)) < len(block_sources):
            block, streams[block_sources[block_index]] = (
                streams[block_sources[block_index]][:16],
                streams[block_sources[block_index]][16:],
            )
            sampled_words.update(block)
            for doc_id in block:
                slots[doc_id].add(slot)
    assert rows(mixture.usage(), "doc_id", "taken", "slots") == [
        (n, sampled_words[n], sorted(slots[n])) for n in range(200)
    ]


def test_blocks_are_full_and_documents_follow_schedule_order(spark):
    docs = documents(
        spark,
        [(n, "w " * (1 + n % 23), "hot" if n % 10 else "cold") for n in range(300)],
        SCHEMA,
    )
    mixture = mix_sources(docs, lambda sources: {"cold": 1, "hot": 3}, block_size=32)
    segments = rows(
        mixture.schedule,
        "slot",
        "position",
        "length",
        "start",
        "member.item.document.doc_id",
    )
    slot_sizes = Counter()
    for slot, position, length, _, _ in segments:
        assert position == slot_sizes[slot]
        slot_sizes[slot] += length
    assert sum(size != 32 for size in slot_sizes.values()) <= 2
    arranged = mixture.arrange(docs)
    assert arranged.columns == docs.columns
    doc_starts = [
        (slot, position, doc_id)
        for slot, position, _, start, doc_id in segments
        if start == 0
    ]
    assert rows(arranged, "slot", "position", "doc_id") == doc_starts


def test_duplicate_rows_are_numbered_consecutively_across_batches(spark, monkeypatch):
    monkeypatch.setattr(mixing, "COPIES_PER_LOT", 7)
    copy_counts = {1: 100, 2: 7, 3: 8, 4: 1}
    docs = documents(
        spark,
        [(n, "w w", "hot") for n, count in copy_counts.items() for _ in range(count)],
        SCHEMA,
    )
    members = rows(
        mix_sources(docs, WEIGHTS).members, "member.item.document.doc_id", "member.copy"
    )
    assert members == [
        (n, copy + 1) for n, count in copy_counts.items() for copy in range(count)
    ]


def test_empty_input_returns_empty_mixture(spark):
    empty_df = documents(spark, [], SCHEMA)
    mixture = mix_sources(empty_df, WEIGHTS)
    assert mixture.usage().collect() == mixture.arrange(empty_df).collect() == []


def test_plan_targets_sum_to_corpus_word_count(spark, data_dir):
    targets = check_usage(collect_dicts(plans.source_mixture(spark, data_dir)))
    assert sum(targets.values()) == pytest.approx(
        sum(len(ascii_words(row["text"])) for row in read_table_rows(data_dir))
    )
