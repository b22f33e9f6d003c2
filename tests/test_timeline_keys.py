"""Tests that timelines join on the IP address keys stored at ingest time."""

from datetime import date

from moatlog.detection.timeline import build_incident_timelines
from moatlog.sources.log_store import LogStore
from moatlog.sources.tables import SCHEMAS
from tests.support import START, make_df, rows


def test_ip_is_parsed_only_when_stored_key_is_null(spark, tmp_path):
    day = date(2024, 2, 1)
    store = LogStore(spark, str(tmp_path))
    # Synthetic events. The first matches only on its stored key, and the second only on its IP string.
    sources = [
        ({"ip": "withheld"}, bytes([4, 10, 0, 0, 1])),
        ({"ip": "10.0.0.1"}, None),
        ({"ip": "N/A"}, None),
    ]
    base_schema = "line_id BIGINT, source STRUCT<ip: STRING>, source_key BINARY, event_time TIMESTAMP"
    events = [
        (line_id, *source, START, "fgt", day) for line_id, source in enumerate(sources)
    ]
    store.commit(
        store.stage(
            make_df(spark, f"{base_schema}, dataset STRING, event_date DATE", events)
        )
    )
    verdicts_df = make_df(
        spark,
        SCHEMAS["analyst_verdicts"],
        [(1, "10.0.0.1", day, "true_positive", START)],
    )
    actual = rows(
        build_incident_timelines(store, verdicts_df), "line_id", "position", "host_side"
    )
    assert actual == [(0, 1, "source"), (1, 2, "source")]
