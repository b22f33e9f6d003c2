"""Test chunked processing of long texts: results are independent of chunk boundaries and memory use is bounded."""

import random
import tracemalloc
from collections import Counter, deque
from functools import partial

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit
from sentencepiece import SentencePieceProcessor

from moatlog.llm import corpus
from moatlog.llm.context_tree import byte_grams
from moatlog.llm.minhash import MinHash
from moatlog.llm.pieces import PieceModel
from moatlog.llm.quality import text_statistics
from moatlog.llm.simhash import simhash
from moatlog.llm.terms import TermSplitter, count_terms, sum_over_terms
from moatlog.llm.unigram import END, words_and_end
from moatlog.llm.viterbi import TRIE_DEPTH
from tests.llm.corpora import (
    ascii_words,
    documents,
    sort_records,
    edge_case_rows,
    generate_prose,
)
from tests.llm.test_minhash import reference_fingerprint
from tests.llm.test_pieces import FRAGMENTS
from tests.llm.test_simhash import reference_simhash
from tests.llm.test_substring_dedup import WORD_PATTERN
from tests.support import evaluate_expression, rows

TEXT = (
    st.lists(FRAGMENTS | st.sampled_from(["END", "\t", "\x0b", "\x1c", "\x85"])).map(
        "".join
    )
    | st.text()
)
SIZES = st.integers(1, 24)
many_examples = settings(max_examples=300, deadline=None, database=None)


@pytest.fixture(scope="module")
def library(piece_model_file):
    return SentencePieceProcessor(model_file=piece_model_file)


@pytest.fixture(scope="module")
def model(piece_model_file):
    return PieceModel(piece_model_file)


def grams_by_hand(text: str | None) -> list[int]:
    data = b"\xff" * 4 + (text or "").encode() + b"\xff"
    return [int.from_bytes(data[i : i + 5]) for i in range(len(data) - 4)]


def tokens_by_hand(text: str | None) -> list[str]:
    return [*ascii_words(text), END]


SPLITTER_CASES = [
    (partial(byte_grams, depth=4), "BIGINT", grams_by_hand),
    (words_and_end, "STRING", tokens_by_hand),
]


def measure_peak_memory(func) -> int:
    """Return the peak memory, in bytes, allocated by Python and NumPy while ``func`` runs."""
    tracemalloc.start()
    try:
        func()
        return tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()


@many_examples
@given(text=TEXT, size=SIZES)
def test_shingles_span_chunk_boundaries(text, size):
    assert int.from_bytes(
        simhash(text.encode(), 3, size), "little"
    ) == reference_simhash(text)
    assert all(
        simhash(text.encode(), n_words, size) == simhash(text.encode(), n_words)
        for n_words in (1, 5)
    )


@many_examples
@given(
    text=TEXT | st.lists(st.sampled_from(["a", "A", "b", ""])).map(" ".join), size=SIZES
)
def test_quality_statistics_are_independent_of_chunk_size(text, size):
    assert (
        text_statistics([text.encode()], size).tolist()
        == text_statistics([text.encode()]).tolist()
    )


@pytest.mark.parametrize(
    ("split", "by_hand"), [(split, by_hand) for split, _, by_hand in SPLITTER_CASES]
)
@many_examples
@given(texts=st.lists(TEXT), size=SIZES)
def test_each_term_belongs_to_exactly_one_chunk(split, by_hand, texts, size):
    chunks = [chunk.to_pylist() for chunk in split(pa.array(texts, pa.string()), size)]
    assert [
        [term for terms in doc_chunks for term in terms or ()]
        for doc_chunks in zip(*chunks)
    ] == list(map(by_hand, texts))


@many_examples
@given(texts=st.lists(TEXT, min_size=1), size=SIZES)
def test_sentencepiece_tokenization_is_independent_of_chunk_size(
    model, library, texts, size
):
    encoded = model.encode(pa.array(texts), trie_bytes=size)
    assert encoded.to_pylist() == library.encode(texts)
    assert model.decode(encoded, ids_at_once=size) == [
        text.replace("▁", " ") for text in texts
    ]


def test_encodes_words_longer_than_trie_depth(model, library):
    letters = "".join(generate_prose(1, 4000).split())
    lengths = [
        TRIE_DEPTH + offset
        for offset in (-2, -1, 0, 1, 5, TRIE_DEPTH - 1, TRIE_DEPTH, 9000)
    ]
    texts = [
        *(letters[:length] for length in lengths),
        letters[:5000] + "🫠" + letters,
        "a" * 10_001,
        "=" * 9999,
    ]
    assert model.encode(pa.array(texts)).to_pylist() == library.encode(texts)


@pytest.mark.parametrize(("split", "sql_type", "by_hand"), SPLITTER_CASES)
def test_term_sums_aggregate_across_chunks(spark, split, sql_type, by_hand):
    docs_df = documents(spark, edge_case_rows())
    splitter = TermSplitter(split, sql_type, slice_bytes=700)
    counts_df = count_terms(docs_df, splitter, lit(True)).selectExpr(
        "term", "occurrences", "double(count) AS weight"
    )
    sums_df = sum_over_terms(
        docs_df, splitter, counts_df, ["weight"], frequent_bytes=4000
    )

    doc_terms = [(doc_id, by_hand(text)) for doc_id, text in edge_case_rows()]
    term_counts = Counter(term for _, terms in doc_terms for term in terms)
    expected = [
        (doc_id, len(terms), float(sum(map(term_counts.get, terms))))
        for doc_id, terms in doc_terms
    ]
    assert sort_records(
        rows(sums_df, "document.doc_id", "n_terms", "weight")
    ) == sort_records(expected)


@pytest.mark.parametrize("run_words", [1, 3, 7])
def test_word_counts_and_fingerprints_are_independent_of_chunk_size(
    spark, monkeypatch, run_words
):
    monkeypatch.setattr(corpus, "RUN_WORDS", run_words)
    rng = random.Random(run_words)
    separators = [" ", " ", "\n", " \t\r\x0b\x0c ", " " * 40]
    vocabulary = [
        "a",
        "A",
        "b\x1c\x85\xa0c",
        "😀",
        "x" * 50,
        *generate_prose(1, 20).split(),
    ]
    texts = [
        rng.choice(["", *separators])
        + "".join(
            rng.choice(vocabulary) + rng.choice(separators) for _ in range(n_words)
        )
        + suffix
        for n_words in range(30)
        for suffix in ("", "End")
    ]
    word_lists = list(map(WORD_PATTERN.findall, texts))
    scheme = MinHash()
    assert evaluate_expression(spark, corpus.word_count("text"), texts) == list(
        map(len, word_lists)
    )
    expected_stats = [
        {"n_words": len(words), "n_distinct_words": len(set(words))}
        for words in word_lists
    ]
    assert (
        evaluate_expression(spark, corpus.word_count_stats("text"), texts)
        == expected_stats
    )
    assert evaluate_expression(
        spark, corpus.normalize_whitespace("text"), texts
    ) == list(map(" ".join, word_lists))
    assert evaluate_expression(spark, scheme.fingerprint("text"), texts) == [
        reference_fingerprint(text, scheme) for text in texts
    ]
    chunk_lists = evaluate_expression(
        spark, corpus.split_word_chunks("text", overlap=4), texts
    )
    assert (
        max(
            len(WORD_PATTERN.findall(chunk))
            for chunks in chunk_lists
            for chunk in chunks
        )
        == run_words + 4
    )


def test_chunking_keeps_peak_memory_below_text_size(model):
    text = (generate_prose(2, 500) + " ") * 600
    size = 2**14
    data, texts = text.encode(), pa.array([text])
    model.encode(pa.array([text[: 4 * size]]))
    assert measure_peak_memory(lambda: simhash(data, 3, size)) < len(data)
    assert measure_peak_memory(lambda: text_statistics([data], size)) < len(data)
    assert measure_peak_memory(
        lambda: deque(byte_grams(texts, size, 4), maxlen=0)
    ) < len(data)
    assert measure_peak_memory(lambda: model.encode(texts, size)) < len(data)
