"""Tests for the trigram postings of the text index."""

import zlib
from collections import defaultdict

from moatlog.search import text_index
from moatlog.search.text_index import TextIndex
from moatlog.sources.log_store import LogStore
from tests.support import START, make_df, physical_plan, rows


def test_postings_are_exact_without_exploding_to_one_row_per_byte(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(text_index, "_BYTES_AT_ONCE", 100)
    # Synthetic payloads.
    payloads = ["Login FAILED", None, "", "a", "ab", "abc", "PRÜfung 請求", "\0\0\0\0"]
    messages_by_file = {7: [*payloads * 20, "only here"], 8: [None, ""], 9: ["ab", "c"]}
    events = [
        (file, "w", START.date(), row, message)
        for file, messages in messages_by_file.items()
        for row, message in enumerate(messages)
    ]
    expected_bitmaps = defaultdict(int)
    expected_counts = defaultdict(int)
    for file, _, _, row, message in events:
        lowercase_bytes = (message or "").encode().lower()
        expected_counts[file, -1, row // 128] += 1
        for trigram_hash in [
            -1,
            *(
                zlib.crc32(lowercase_bytes[i : i + 3])
                for i in range(len(lowercase_bytes) - 2)
            ),
        ]:
            expected_bitmaps[file, trigram_hash, row // 128] |= 1 << row // 2 % 64

    events_df = make_df(
        spark,
        "file BIGINT, described STRING, event_date DATE, row BIGINT, message STRING",
        events,
    )
    postings_df = TextIndex(
        LogStore(spark, str(tmp_path)), rows_per_granule=2
    )._summarise(events_df.coalesce(2))
    actual = rows(postings_df, "file", "trigram", "stripe", "granules", "rows")
    assert [(row[:3], row[3] % 2**64, row[4]) for row in actual] == [
        (k, expected_bitmaps[k], expected_counts.get(k))
        for k in sorted(expected_bitmaps)
    ]
    assert "explode" not in physical_plan(postings_df)
