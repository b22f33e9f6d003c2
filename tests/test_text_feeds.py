"""Tests for line IDs and ingest reports of plain-text feeds. All log lines are synthetic."""

import gzip
import random
from itertools import accumulate

import pytest

from moatlog.jobs.ingest import IngestJob
from moatlog.plans.ingest import ingest_text_feeds
from moatlog.sources.landing import Feed
from tests.support import START, at, create_data_dir, rows

VALID_CEF_LINE = (
    "<14>1 2024-02-01T09:00:00Z box - - - - CEF:0|v|p|1|2|alert|3|act=Blocked"
)


def test_offsets_and_line_ids_are_independent_of_input_split_size(spark, tmp_path):
    rng = random.Random(8)
    lines = [
        rng.choice(["", "same", "é漢😀" * rng.randrange(90), "a\rb", "windows\r"])
        for _ in range(400)
    ] + ["last"]
    (tmp_path / "plain.log").write_bytes("\n".join(lines).encode())
    (tmp_path / "2023-01-01.2024-02-03.log.gz").write_bytes(
        gzip.compress("".join(f"{line}\n" for line in lines).encode())
    )
    offsets = accumulate((len(line.encode()) + 1 for line in lines), initial=0)
    expected = [
        (offset, line.removesuffix("\r")) for offset, line in zip(offsets, lines)
    ]

    results = []
    for split_bytes in (777, 2**27):
        session = spark.newSession()
        session.conf.set("spark.sql.files.maxPartitionBytes", split_bytes)
        lines_df = Feed(str(tmp_path), "fgt", "text", dated_paths=True).read_traced(
            session
        )
        results.append(
            rows(lines_df, "file", "line_id", "byte_offset", "value", "received_at")
        )
    assert results[0] == results[1]
    assert [row[2:4] for row in results[0]] == expected * 2
    assert len({row[1] for row in results[0]}) == 2 * len(lines)
    assert results[0][0][4] == at(days=2) < results[0][-1][4]


def test_rerun_ingests_and_reports_only_new_files(spark, tmp_path):
    feed_dir = tmp_path / "data/text_feeds/listener=xdr"
    feed_dir.mkdir(parents=True)
    create_data_dir(tmp_path / "data")
    for name, content in (
        ("2024-02-01.log", f"{VALID_CEF_LINE}\n\n{VALID_CEF_LINE}\n"),
        ("2024-02-02.log", "<14>junk"),
        ("empty", ""),
    ):
        (feed_dir / name).write_text(content)
        stored_df = ingest_text_feeds(spark, f"{tmp_path}/data", f"{tmp_path}/store")
    assert rows(
        stored_df,
        "day(file_date)",
        "byte_offset",
        "event_time",
        "tags",
        "file_lines",
        "file_tagged",
    ) == [
        (1, 0, at(hours=9), [], 3, 1),
        (1, len(VALID_CEF_LINE) + 1, START, ["no_header", "no_fields"], 3, 1),
        (1, len(VALID_CEF_LINE) + 2, at(hours=9), [], 3, 1),
        (2, 0, at(days=1), ["no_fields"], 1, 1),
    ]
