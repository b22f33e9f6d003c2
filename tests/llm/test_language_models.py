import math
import zlib
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import col, lit

from moatlog.llm import plans
from moatlog.llm.context_tree import compute_code_lengths, context_tree_scores
from moatlog.llm.unigram import unigram_scores
from tests.llm.corpora import (
    ascii_words,
    documents,
    sort_records,
    edge_case_rows,
    generate_prose,
    read_table_rows,
)
from tests.support import make_df, collect_dicts, rows


def bit_contexts(text: str, depth: int) -> list[tuple[str, tuple, int]]:
    """Return (bit prefix, context, bit) for each bit of the text and its end marker.

    The prefix is the earlier bits of the same byte. The context is the previous ``depth`` bytes, most recent first.
    """
    data = [255] * depth + list(text.encode()) + [255]
    return [
        (
            f"{data[pos]:08b}"[:n],
            tuple(reversed(data[pos - depth : pos])),
            int(f"{data[pos]:08b}"[n]),
        )
        for pos in range(depth, len(data))
        for n in range(8)
    ]


def weighted_probability(observations: list[tuple[tuple, int]], depth: int) -> float:
    """Compute the standard context tree weighting (CTW) recursion, updating the KT estimator bit by bit."""
    estimate = 1.0
    counts = [0, 0]
    children = defaultdict(list)
    for context, bit in observations:
        estimate *= (counts[bit] + 0.5) / (sum(counts) + 1)
        counts[bit] += 1
        children[context[:1]].append((context[1:], bit))
    if depth == 0:
        return estimate
    return (
        estimate
        + math.prod(
            weighted_probability(child, depth - 1) for child in children.values()
        )
    ) / 2


@pytest.mark.parametrize(("depth", "frequent_bytes"), [(0, 10**6), (3, 600), (4, 0)])
def test_context_tree_scores_match_reference(spark, depth, frequent_bytes):
    train = ["abracadabra abracadabra", "a cab, a bar é", "", "abab abab"]
    held_out = ["cadabra cab", "Zq 漢", ""]
    trees = defaultdict(list)
    for prefix, context, bit in (
        observation for text in train for observation in bit_contexts(text, depth)
    ):
        trees[prefix].append((context, bit))

    def reference_score(text):
        return sum(
            math.log10(
                weighted_probability([*trees[p], (context, bit)], depth)
                / weighted_probability(trees[p], depth)
            )
            for p, context, bit in bit_contexts(text, depth)
        )

    docs_df = documents(spark, enumerate(train + held_out))
    actual = rows(
        context_tree_scores(docs_df, col("doc_id") < len(train), depth, frequent_bytes),
        "doc_id",
        "score",
    )
    assert [value for _, value in actual] == pytest.approx(
        [reference_score(text) for text in train + held_out], rel=1e-9
    )


def test_next_byte_probabilities_sum_to_one_for_any_branch_grouping(spark):
    contexts = [
        int.from_bytes(context)
        for context in (b"the ", b"she ", b"and ", b" the", b"athe")
    ]
    ngrams = [
        (context << 8 | byte, 1, (context * byte % 7) ** 9 * (byte % 5 == 0))
        for context in contexts
        for byte in range(256)
    ]
    counts_df = make_df(spark, "term BIGINT, occurrences BIGINT, count BIGINT", ngrams)
    unsplit, split = (
        dict(rows(compute_code_lengths(counts_df, 4, size), "term", "bits"))
        for size in (10**6, 10)
    )
    assert split == pytest.approx(unsplit)
    totals = [
        sum(2 ** -split[context << 8 | byte] for byte in range(256))
        for context in contexts
    ]
    assert totals == pytest.approx([1] * len(contexts))


def test_untrained_model_scores_edge_cases_at_eight_bits_per_byte(spark):
    scored_df = context_tree_scores(
        documents(spark, edge_case_rows()), lit(None).cast("boolean"), depth=1
    )
    expected = [
        (doc_id, len((text or "").encode()), 8) for doc_id, text in edge_case_rows()
    ]
    assert sort_records(
        rows(scored_df, "doc_id", "n_bytes", "CAST(round(bits_per_byte, 9) AS INT)")
    ) == sort_records(expected)


def test_empty_corpus_returns_no_scores(spark):
    assert context_tree_scores(documents(spark, []), lit(True), depth=1).count() == 0
    assert unigram_scores(documents(spark, []), lit(True)).count() == 0


def reference_unigram_scores(
    docs: list[tuple[int | None, str | None]], is_training
) -> list[tuple]:
    counts = Counter(
        token
        for doc_id, text in docs
        if is_training(doc_id)
        for token in [*ascii_words(text), None]
    )
    total = counts.total()
    return sort_records(
        (
            doc_id,
            len(tokens := [*ascii_words(text), None]),
            sum(token in counts for token in tokens),
            total,
            math.fsum(
                math.log10((counts[token] + 0.1) / (total + 0.1 * (len(counts) + 1)))
                for token in tokens
            ),
        )
        for doc_id, text in docs
    )


@pytest.mark.parametrize("frequent_bytes", [0, 2000, 10**8])
def test_unigram_scores_are_independent_of_broadcast_size(spark, frequent_bytes):
    docs = [*edge_case_rows(), (100, generate_prose(9, 300) + " unseen words")]
    scored_df = unigram_scores(
        documents(spark, docs), col("doc_id") < 100, frequent_bytes=frequent_bytes
    )
    actual = sort_records(
        rows(
            scored_df, "document.doc_id", "n_tokens", "n_known", "train_tokens", "score"
        )
    )
    assert actual == [
        pytest.approx(row)
        for row in reference_unigram_scores(docs, lambda n: n is not None and n < 100)
    ]


def test_plan_scores_all_documents_and_compresses_held_out_text(spark, data_dir):
    def is_training(doc_id):
        return zlib.crc32(str(doc_id).encode()) % 10 != 0

    scored = collect_dicts(plans.language_model_scores(spark, data_dir))
    expected = reference_unigram_scores(
        [(row["doc_id"], row["text"]) for row in read_table_rows(data_dir)], is_training
    )
    columns = ("doc_id", "n_tokens", "n_known", "train_tokens", "base_score")
    assert sort_records(tuple(row[name] for name in columns) for row in scored) == [
        pytest.approx(row) for row in expected
    ]
    assert all(row["held_out"] != is_training(row["doc_id"]) for row in scored)
    held_out = [row for row in scored if row["held_out"]]
    assert (
        sum(row["score"] for row in held_out)
        / -math.log10(2)
        / sum(row["n_bytes"] for row in held_out)
        < 3
    )
