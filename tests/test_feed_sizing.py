"""Tests for task sizing of plain text feeds."""

from moatlog.jobs import ingest
from moatlog.operators.lookups import Lookups
from moatlog.sources.landing import Feed
from tests.support import physical_plan, rows


def test_text_feed_sizing_avoids_byte_offset_shuffle(spark, tmp_path, monkeypatch):
    (tmp_path / "landed").mkdir()
    # Synthetic log lines.
    (tmp_path / "landed/2024-02-01.log").write_bytes(b"out of paper\r\n\nout of ink\n")
    feed = Feed(f"{tmp_path}/landed", "printer", "text", dated_paths=True)
    sizing_dfs = []
    monkeypatch.setattr(
        ingest,
        "_event_bytes_by_day",
        lambda lines_df, *_: sizing_dfs.append(lines_df) or {},
    )
    store = ingest.IngestJob(
        spark, ["unknown"], [feed], f"{tmp_path}/store", Lookups()
    ).run()

    assert rows(store.read(), "origin.byte_offset") == [(0,), (14,), (15,)]
    assert "Exchange" not in physical_plan(sizing_dfs[0])
    columns = ("listener", "unix_seconds(received_at)", "value")
    assert rows(sizing_dfs[0], *columns) == rows(feed.read(spark), *columns)
