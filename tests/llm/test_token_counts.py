import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from moatlog.llm.corpus import tokenizer_file
from moatlog.llm.plans import recount_after_edits
from moatlog.llm.token_counts import (
    EDITS_TYPE,
    TREE_TYPE,
    CountedText,
    RankFileTokenizer,
    count_tokens,
)
from moatlog.operators.frames import derive
from tests.llm.corpora import documents, sort_records, edge_case_rows, generate_prose
from tests.support import make_df, physical_plan, collect_dicts, rows

FRAGMENTS = st.lists(
    st.sampled_from(
        [
            "the",
            "a",
            "'",
            "s",
            "ll",
            " ",
            "  ",
            "\n",
            "12",
            ".",
            "!",
            "é",
            "漢",
            "。",
            " ",
        ]
    )
)
TEXTS = FRAGMENTS.map("".join)


@pytest.fixture(scope="module")
def whole_count():
    """Return a reference token counter that uses Hugging Face tokenizers and a separate file of the same vocabulary."""
    tokenizer = Tokenizer.from_file(tokenizer_file("byte_bpe_50k.json"))
    return lambda text: len(tokenizer.encode(text or "", add_special_tokens=False))


@pytest.fixture(scope="module")
def tokenizer(rank_file):
    return RankFileTokenizer(rank_file)


@settings(max_examples=400, deadline=None, database=None)
@given(
    text=TEXTS,
    edits=st.lists(st.tuples(st.integers(0, 80), st.integers(0, 9), TEXTS)),
    size=st.integers(1, 6),
)
def test_incremental_count_matches_full_recount_after_edits(
    tokenizer, whole_count, text, edits, size
):
    counted = CountedText(text, None, tokenizer.count, size)
    for offset, n_removed, replacement in edits:
        start = offset % (len(text) + 1)
        end = min(start + n_removed, len(text))
        counted.edit(start, end, replacement)
        text = text[:start] + replacement + text[end:]
    assert (counted.text, counted.tree.chars[1], counted.tree.tokens[1]) == (
        text,
        len(text),
        whole_count(text),
    )


def test_counts_very_long_whitespace_run(tokenizer):
    assert tokenizer.count(" " * 1_100_000 + "x") == 1_100_000


def test_edge_case_row_counts_match_reference(spark, rank_file, whole_count):
    counted = count_tokens(documents(spark, edge_case_rows()), rank_file)
    expected = [
        (doc_id, whole_count(text), whole_count(text), 0)
        for doc_id, text in edge_case_rows()
    ]
    assert sort_records(
        rows(counted, "doc_id", "n_tokens_before", "n_tokens", "n_edits")
    ) == sort_records(expected)
    assert count_tokens(documents(spark, []), rank_file).count() == 0


def test_stored_tree_limits_retokenization_to_edited_segments(
    spark, rank_file, whole_count, tmp_path
):
    text = generate_prose(7, 20_000)
    count_tokens(documents(spark, [(1, text)]), rank_file).write.parquet(
        str(tmp_path / "trees")
    )
    stored = spark.read.parquet(str(tmp_path / "trees")).selectExpr(
        "*", "array((5, 9, ' new'), (70000, 70400, '')) AS fixes"
    )
    updated = count_tokens(stored, rank_file, edits="fixes", tree="tree")
    (result,) = collect_dicts(updated)
    assert result["text"] == text[:5] + " new" + text[9:70000] + text[70400:]
    assert (result["n_tokens_before"], result["n_tokens"]) == (
        whole_count(text),
        whole_count(result["text"]),
    )
    assert result["encoded_chars"] < 1000
    assert "Exchange" not in physical_plan(updated)


def test_handles_null_overlapping_and_out_of_range_edits(spark, rank_file, whole_count):
    def make_edit(start, end, replacement):
        return {"start": start, "end": end, "replacement": replacement}

    cases = {
        "abcdef": ("abcdef", [None, make_edit(None, 2, "x")]),
        "aXcdef": ("abcdef", [make_edit(1, 2, "X"), make_edit(1, 2, "X")]),
        "aXYf": ("abcdef", [make_edit(2, 5, "Y"), make_edit(1, 4, "X")]),
        "<abef>": (
            "abcdef",
            [make_edit(-5, -1, "<"), make_edit(2, 4, None), make_edit(99, 3, ">")],
        ),
        "fresh": (None, [make_edit(0, 0, "fresh")]),
        "": ("abcdef", [make_edit(0, 6, "")]),
    }
    docs = make_df(
        spark,
        f"doc_id BIGINT, text STRING, edits {EDITS_TYPE}",
        [(n, *case) for n, case in enumerate(cases.values())],
    )
    expected = [(n, text, whole_count(text)) for n, text in enumerate(cases)]
    assert (
        rows(count_tokens(docs, rank_file, edits="edits"), "doc_id", "text", "n_tokens")
        == expected
    )


def test_rebuilds_stale_and_corrupt_trees(spark, rank_file, whole_count):
    text = "the the the the"
    other_text = "x1;y2;z3;q4;w5;"
    ((tree,),) = rows(
        count_tokens(
            make_df(spark, "doc_id BIGINT, text STRING", [(0, text)]), rank_file
        ),
        "tree",
    )
    corrupt_trees = [{"chars": [], "tokens": []}, {}, tree | {"tokens": [0, 9]}]
    cases = [
        (text, tree),
        (other_text, tree),
        *((text, corrupt_tree) for corrupt_tree in corrupt_trees),
    ]
    docs = make_df(
        spark,
        f"doc_id BIGINT, text STRING, tree {TREE_TYPE}",
        [(n, *row) for n, row in enumerate(cases)],
    )
    assert rows(
        count_tokens(docs, rank_file, tree="tree"),
        "doc_id",
        "n_tokens",
        "encoded_chars",
    ) == [
        (n, whole_count(text), len(text) if n else 0)
        for n, (text, _) in enumerate(cases)
    ]
    assert CountedText(text, tree, len, 256, tokenizer_id=1).encoded_chars == len(text)


def test_plan_recounts_incrementally_from_stored_trees(spark, whole_count):
    edits = "array(named_struct('start', 3, 'end', 5, 'replacement', ' new'))"
    result = recount_after_edits(
        derive(documents(spark, edge_case_rows()), edits=edits)
    )
    records = [(doc_id, text or "") for doc_id, text in edge_case_rows()]
    expected = [
        (doc_id, whole_count(text), whole_count(text[:3] + " new" + text[5:]))
        for doc_id, text in records
    ]
    assert sort_records(
        rows(result, "doc_id", "n_tokens", "n_tokens_edited")
    ) == sort_records(expected)
    assert rows(result.filter("doc_id = 8"), "encoded_chars < 1000") == [(True,)]
