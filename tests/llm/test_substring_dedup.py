"""Test substring deduplication against a brute-force word n-gram reference. All texts are synthetic."""

import random
import re
from collections import Counter

import pyarrow as pa
import pytest

from moatlog.llm import plans, substring_dedup
from moatlog.llm.substring_dedup import (
    dedup_substrings,
    doubling_lengths,
    longest_repeats,
)
from moatlog.llm.word_windows import WordIndex
from tests.llm.corpora import (
    COLLIDING_COLUMN_NAMES,
    documents,
    sort_records,
    edge_case_rows,
    generate_prose,
    run_sql,
)
from tests.support import (
    START,
    assert_same_table,
    make_df,
    physical_plan,
    collect_dicts,
    rows,
)

WORD_PATTERN = re.compile(r"[^ \t-\r]+")


def word_ngrams(text, length):
    words = WORD_PATTERN.findall(text or "")
    return [
        tuple(words[start : start + length]) for start in range(len(words) - length + 1)
    ]


def reference_substring_dedup(docs, length):
    min_doc_ids = {}
    for doc_id, text in docs:
        for window in word_ngrams(text, length):
            min_doc_ids[window] = min(
                min_doc_ids.get(window, 2**63), 2**63 if doc_id is None else doc_id
            )
    for doc_id, text in docs:
        seen, removed = set(), set()
        for start, window in enumerate(word_ngrams(text, length)):
            if window in seen or min_doc_ids[window] < (
                2**63 if doc_id is None else doc_id
            ):
                removed.update(range(start, start + length))
            seen.add(window)
        words = WORD_PATTERN.findall(text or "")
        yield doc_id, len(words), sorted(removed), [
            word for i, word in enumerate(words) if i not in removed
        ]


def collect_dedup_results(result):
    for row in collect_dicts(result):
        removed = [
            i for span in row["removed"] for i in range(span["start"], span["end"])
        ]
        assert row["n_removed"] == len(removed)
        yield row["doc_id"], row["n_words"], removed, WORD_PATTERN.findall(row["text"])


def make_overlapping_corpus():
    """Build documents sharing substrings shorter and longer than the window; about a third also share one passage."""
    rng = random.Random(5)
    shared_words = generate_prose(9, 400).split()
    docs = []
    for doc_id in rng.sample(range(100, 1000), 150):
        segments = [
            generate_prose(doc_id, rng.randrange(30)),
            generate_prose(77, 55) if doc_id % 3 == 0 else "",
        ]
        for _ in range(rng.randrange(3)):
            start = rng.randrange(380)
            segments += [
                " ".join(shared_words[start : start + rng.randrange(3, 45)]),
                f"only{doc_id}",
            ]
        docs.append((doc_id, rng.choice([" ", "\n", " \t "]).join(segments)))
    return docs


@pytest.mark.parametrize(
    ("window", "block_bytes"), [(20, 2**23), (20, 4000), (13, 20_000), (1, 50_000)]
)
def test_matches_brute_force_reference(spark, window, block_bytes):
    docs = [
        *edge_case_rows(),
        *make_overlapping_corpus(),
        (2000, "la " * 90),
        (2001, "la " * 19),
    ]
    result = dedup_substrings(documents(spark, docs), window, block_bytes=block_bytes)
    assert sort_records(collect_dedup_results(result)) == sort_records(
        reference_substring_dedup(docs, window)
    )


def test_window_is_not_duplicate_when_halves_only_repeat_separately(spark):
    docs = [
        (1, "a b x c d"),
        (2, "a b c d"),
        (3, "a b"),
        (4, "c d"),
        (5, "A b c d"),
        (6, "q a  b\nc d r"),
    ]
    result = dedup_substrings(documents(spark, docs), window=4, seed_words=1)
    assert rows(result.filter("n_removed > 0"), "doc_id", "text") == [(6, "q r")]


def test_preserves_whitespace_and_other_columns(spark):
    docs = [
        (1, "a b c", START, None),
        (2, " x\n\na b c\ty é\n a b c \n", START, {"k": 1}),
    ]
    df = documents(
        spark,
        docs,
        "doc_id INT, text STRING, fetched TIMESTAMP, extras MAP<STRING, INT>",
    )
    result = dedup_substrings(df, window=3)
    assert result.columns == [*df.columns, "n_removed", "removed"]
    row = collect_dicts(result.filter("doc_id = 2"))[0]
    assert (row["text"], row["n_words"]) == (" x\n\ny é\n ", 9)
    assert row["removed"] == [{"start": 1, "end": 4}, {"start": 6, "end": 9}]
    assert (row["fetched"], row["extras"]) == (START, {"k": 1})
    assert {row[name] for name in COLLIDING_COLUMN_NAMES if name != "n_words"} == {7}


def test_empty_input_returns_no_rows(spark):
    assert (
        dedup_substrings(documents(spark, [])).count()
        == longest_repeats(documents(spark, [])).count()
        == 0
    )


def test_handles_document_larger_than_block_size(spark):
    long_text = " ".join(f"w{number}" for number in range(1_500_000))
    docs = [(1, long_text[-5000:]), (2, long_text)]
    result = dedup_substrings(make_df(spark, "doc_id BIGINT, text STRING", docs))
    assert rows(result, "n_words", "n_removed") == [(556, 0), (1_500_000, 555)]


def test_only_windows_with_repeated_halves_remain_candidates(spark):
    passage = " ".join(f"shared{number}" for number in range(12))
    docs = [
        (n, " ".join(f"{n}.{i}" for i in range(100)) + " " + passage) for n in range(2)
    ]
    corpus = substring_dedup._BlockedCorpus(documents(spark, docs), 2**20)
    matches_df, candidate_counts = corpus.no_answers(), []
    for length in doubling_lengths(20):
        matches_df = corpus.compare(
            matches_df, length, is_seed=length == 5, deciding=False
        )
        bitmaps = [
            row["content"] for row in collect_dicts(matches_df.filter("bucket < 0"))
        ]
        candidate_counts.append(
            sum(byte.bit_count() for bitmap in bitmaps for byte in bitmap)
        )
    assert candidate_counts == [2 * 108, 2 * 3, 0]


def test_text_shuffle_is_reused_across_levels(spark, small_data_dir):
    result = plans.deduplicated_passages(spark, small_data_dir)
    result.collect()
    final_plan = physical_plan(result).partition("== Initial Plan ==")[0]
    assert (final_plan.count("Scan parquet"), final_plan.count("ReusedExchange")) == (
        1,
        3,
    )


def test_longest_repeats_doubles_window_until_no_candidates_remain(spark):
    docs = [
        *make_overlapping_corpus(),
        (1, None),
        (2, generate_prose(8, 200)),
        (2, generate_prose(8, 200)),
    ]
    expected = [0] * len(docs)
    for length in (5, 10, 20, 40, 80, 160, 320):
        counts = Counter(
            window for _, text in docs for window in word_ngrams(text, length)
        )
        for i, (_, text) in enumerate(docs):
            if any(counts[window] > 1 for window in word_ngrams(text, length)):
                expected[i] = length
    result = longest_repeats(documents(spark, docs), block_bytes=20_000)
    assert rows(result, "doc_id", "longest_repeat") == sorted(
        zip((doc_id for doc_id, _ in docs), expected)
    )
    assert set(expected) == {0, 5, 10, 20, 40, 160}


def test_window_hashes_do_not_collide_on_thue_morse_sequences():
    sequence = [number.bit_count() % 2 for number in range(4096)]
    texts = [
        "".join(f"{letters[bit]} " for bit in sequence) for letters in ("ab", "ba")
    ]
    for hash_index in (0, 1):
        hashes = WordIndex(pa.array(texts)).window_hashes(4096, hash_index)
        assert hashes[0] != hashes[4096]


def test_doubling_lengths_range_from_seed_to_window():
    assert [doubling_lengths(window) for window in (3, 20, 50)] == [
        [3],
        [5, 10, 20],
        [4, 7, 13, 25, 50],
    ]
    with pytest.raises(ValueError):
        doubling_lengths(0)


def test_plan_matches_reference_sql(spark, data_dir):
    expected = run_sql(data_dir, plans.read_reference_sql("deduplicated_passages"))
    assert_same_table(plans.deduplicated_passages(spark, data_dir).toArrow(), expected)
