from collections import Counter

import corpus_pipeline
from moatlog.llm.corpus import read_corpus_table
from moatlog.operators.frames import materialize
from tests.llm.corpora import (
    COLLIDING_COLUMN_NAMES,
    ascii_words,
    documents,
    edge_case_rows,
    read_table_rows,
)
from tests.support import write_parquet, collect_dicts

SCHEMA = "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT"
POSITION_COLUMNS = ("slot", "position")


def run_pipeline_stages(spark, docs, data_dir: str) -> dict[str, list[dict]]:
    outputs = {}
    input_dtypes = docs.drop(*POSITION_COLUMNS).dtypes
    for name, stage in corpus_pipeline.STAGES:
        docs = materialize(stage(spark, docs, data_dir))
        assert name == "encode" or docs.drop(*POSITION_COLUMNS).dtypes == input_dtypes
        outputs[name] = collect_dicts(docs)
    return outputs


def ids(docs: list[dict]) -> Counter:
    return Counter(row["doc_id"] for row in docs)


def test_each_stage_produces_expected_output(spark, data_dir):
    outputs = run_pipeline_stages(spark, read_corpus_table(spark, data_dir), data_dir)
    good_ids = ids(outputs["quality"])
    assert all(
        (row["doc_id"] in good_ids) == row["quality"]
        for row in read_table_rows(data_dir, "labels")
    )

    assert ids(outputs["line_dedup"]) == good_ids
    assert all(row["n_chars"] == len(row["text"]) for row in outputs["line_dedup"])
    line_counts = Counter(
        line
        for row in outputs["line_dedup"]
        for line in set(row["text"].split("\n"))
        if len(line.strip()) >= 10
    )
    assert max(line_counts.values()) == 1

    distinct_texts = {row["text"] for row in outputs["near_dedup"]}
    assert (
        0.9 * len(good_ids)
        < len(distinct_texts)
        == len(outputs["near_dedup"])
        < len(good_ids)
    )

    assert {row["text"] for row in outputs["mix"]} < distinct_texts
    assert set(ids(outputs["mix"]).values()) == {1, 2, 3}
    assert ids(outputs["encode"]) == ids(outputs["mix"])
    assert all(row["round_trip"] for row in outputs["encode"])

    mixed_docs = {
        row["doc_id"]: (row["source"], len(ascii_words(row["text"])))
        for row in outputs["mix"]
    }
    schedule = sorted(
        (row["slot"], row["position"], row["doc_id"]) for row in outputs["encode"]
    )
    assert len({entry[:2] for entry in schedule}) == len(schedule)
    totals, running_totals = Counter(), Counter()
    for source, size in (mixed_docs[doc_id] for *_, doc_id in schedule):
        totals[source] += size
    tolerance = max(size for _, size in mixed_docs.values()) + 2 * 2048
    for source, size in (mixed_docs[doc_id] for *_, doc_id in schedule):
        running_totals[source] += size
        assert all(
            abs(running_totals[name] - total * running_totals.total() / totals.total())
            < tolerance
            for name, total in totals.items()
        )


def test_handles_edge_case_rows_without_labels(spark, tmp_path):
    write_parquet(tmp_path / "labels.parquet", "doc_id BIGINT, quality INT", [])
    docs = documents(
        spark,
        [(doc_id, text, None, None, None) for doc_id, text in edge_case_rows()],
        SCHEMA,
    )
    outputs = run_pipeline_stages(spark, docs, str(tmp_path))
    assert (
        len(outputs["quality"]) == len(outputs["line_dedup"]) == len(edge_case_rows())
    )
    assert ids(outputs["near_dedup"]) == Counter(
        [0, *range(3, 9), 50, 52, 52, None, -(2**62)]
    )
    assert ids(outputs["encode"]) == ids(outputs["near_dedup"]) - Counter([0])
    assert all(
        row[name] == 7
        for row in outputs["mix"]
        for name in COLLIDING_COLUMN_NAMES
        if name not in POSITION_COLUMNS
    )
    assert all(
        row[name] == 7
        for row in outputs["near_dedup"]
        for name in COLLIDING_COLUMN_NAMES
    )


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    write_parquet(tmp_path / "labels.parquet", "doc_id BIGINT, quality INT", [(1, 1)])
    write_parquet(tmp_path / "documents.parquet", SCHEMA, [])
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
