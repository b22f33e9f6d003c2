import random
import re

import numpy as np
import pytest
from xxhash import xxh3_64_intdigest

from moatlog.llm import bloom, plans
from moatlog.llm.line_dedup import dedup_lines
from tests.llm.corpora import (
    COLLIDING_COLUMN_NAMES,
    documents,
    sort_records,
    edge_case_rows,
    run_sql,
)
from tests.support import assert_same_table, make_df, physical_plan, rows


def reference_line_dedup(docs: list[tuple[int | None, str | None]]) -> list[tuple]:
    def dedup_key(line):
        return "".join(
            c.lower() if c.isascii() else c for c in line.strip(" \t\n\x0b\x0c\r")
        )

    min_id_by_key = {}
    for doc_id, text in sorted(docs, key=lambda row: (row[0] is None, row[0] or 0)):
        for line in (text or "").split("\n"):
            min_id_by_key.setdefault(dedup_key(line), doc_id)
    results = []
    for doc_id, text in docs:
        lines = (text or "").split("\n")
        retained_lines = [
            line
            for line in lines
            if len(dedup_key(line)) < 10 or min_id_by_key[dedup_key(line)] == doc_id
        ]
        results.append(
            (
                doc_id,
                "\n".join(retained_lines),
                len(lines),
                len(lines) - len(retained_lines),
            )
        )
    return sort_records(results)


def result(docs_df, **options) -> list[tuple]:
    return sort_records(
        rows(dedup_lines(docs_df, **options), "doc_id", "text", "n_lines", "n_dropped")
    )


def test_keeps_duplicate_line_only_in_lowest_doc_id(spark):
    docs = [
        (
            3,
            "All rights kept\nown line of three\n\t ALL RIGHTS KEPT\r\nnine char\nÉÉÉÉÉÉÉÉÉÉ",
        ),
        (
            1,
            "all rights kept\nall rights kept\nnine char\néééééééééé\n漢字漢字漢字漢字漢",
        ),
        (4, "all rights kept"),
        (5, "said twice in here\nsaid twice in here\n漢字漢字漢字漢字漢\néééééééééé\n"),
    ]
    assert result(documents(spark, docs)) == [
        (1, docs[1][1], 5, 0),
        (3, "own line of three\nnine char\nÉÉÉÉÉÉÉÉÉÉ", 5, 2),
        (4, "", 1, 1),
        (5, "said twice in here\nsaid twice in here\n漢字漢字漢字漢字漢\n", 5, 1),
    ]


@pytest.mark.parametrize("max_filter_bytes", [8, bloom.MAX_FILTER_BYTES])
def test_edge_cases_and_hot_key_match_reference_for_any_bloom_filter_size(
    spark, max_filter_bytes
):
    rng = random.Random(1)
    pages = (
        "\n".join(
            [
                "the same footer",
                *(f"line number {rng.randrange(3000)}" for _ in range(6)),
            ]
        )
        for _ in range(400)
    )
    docs = [
        *edge_case_rows(),
        *enumerate(pages, 100),
        (999, "the same footer\n" * 20_000),
    ]
    assert result(
        documents(spark, docs), max_filter_bytes=max_filter_bytes
    ) == reference_line_dedup(docs)


def test_preserves_other_columns_and_handles_empty_input(spark):
    deduped_df = dedup_lines(documents(spark, [(1, "a")]))
    assert deduped_df.first().asDict() == {
        "doc_id": 1,
        "text": "a",
        **dict.fromkeys(COLLIDING_COLUMN_NAMES, 7),
        "n_lines": 1,
        "n_dropped": 0,
    }
    assert dedup_lines(documents(spark, [])).count() == 0


@pytest.mark.parametrize(
    ("n_singles", "max_bytes"), [(20_000, bloom.MAX_FILTER_BYTES), (100_000, 2000)]
)
def test_bloom_filter_flags_all_duplicates_with_few_false_positives(
    spark, n_singles, max_bytes
):
    def hash_texts(texts):
        return np.array(
            [xxh3_64_intdigest(str(text).encode()) for text in texts], np.uint64
        )

    uniques = [f"once {n}" for n in range(n_singles)]
    duplicates = [f"twice {n}" for n in range(1000)]
    texts_df = documents(spark, enumerate(duplicates + uniques + duplicates)).select(
        "text"
    )
    duplicate_filter = bloom.build_duplicate_filter(
        texts_df, hash_texts, n_singles + 2000, max_bytes
    )
    assert duplicate_filter.nbytes <= max_bytes
    assert bloom.might_contain(duplicate_filter, hash_texts(duplicates)).all()
    assert bloom.might_contain(duplicate_filter, hash_texts(uniques)).mean() < 0.02


def test_plan_matches_reference_sql(spark, data_dir):
    expected = run_sql(data_dir, plans.read_reference_sql("deduplicated_lines"))
    assert_same_table(plans.deduplicated_lines(spark, data_dir).toArrow(), expected)


def test_shuffles_only_documents_with_candidate_duplicates(spark):
    docs = [
        (n, f"a line of its own {n}" + "\na shared footer" * (n < 7))
        for n in range(300)
    ]
    deduped_df = dedup_lines(make_df(spark, "doc_id BIGINT, text STRING", docs))
    assert sum(row.n_dropped for row in deduped_df.collect()) == 6
    final_plan = physical_plan(deduped_df).partition("== Initial Plan ==")[0]
    assert (
        max(map(int, re.findall(r"ShuffleQueryStage .*rowCount=(\d+)", final_plan)))
        < 15
    )
