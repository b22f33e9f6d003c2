"""Tests for jobs that share a log store or rollup table. All log lines and sessions are synthetic."""

import json
from datetime import date
from functools import partial

import pytest
from moatlog.analytics.stream_picker import TopValues, build_stream_filters
from moatlog.detection.indicators import collect_indicators, find_indicator_sightings
from moatlog.jobs.load_report import LoadReport
from moatlog.plans import hunting, ingest, rollups, storage, streams
from moatlog.plans.inputs import ingested
from moatlog.sources.log_store import LogStore
from moatlog.sources.tables import SESSION_LOGS_SCHEMA
from tests.support import (
    START,
    at,
    create_data_dir,
    write_parquet,
    make_line_records,
    rows,
    session,
)


def line(day, payload, host="fw-a", hour=10):
    return f"<189>1 2024-02-{day:02}T{hour}:00:00Z {host} - - - - {payload}"


SHARED_STORE_JOBS = {
    "ingest": (ingest.ingest_fgt_traffic, 2),
    "retention": (partial(storage.apply_retention, as_of=date(2024, 2, 5)), 3),
    "scan": (storage.scan_datasets_by_pattern, 2),
    "hunt": (hunting.hunt_typed_fields, 2),
}


@pytest.mark.parametrize(
    "order",
    ["ingest scan retention hunt", "retention hunt ingest scan", "hunt scan ingest"],
)
def test_each_line_is_stored_once_regardless_of_job_order(spark, tmp_path, order):
    lines = [
        line(1, "type=traffic sentbyte=200000"),
        line(2, "type=traffic sentbyte=x"),
        line(2, "type=utm"),
    ]
    catalog = [
        ("fgt", "traffic", "7.6", 0, "sentbyte", "number"),
        ("panos", "TRAFFIC", "1.0", 0, "src", "string"),
    ]
    data_dir = create_data_dir(
        tmp_path / "data",
        fgt_syslog=make_line_records("fgt", lines),
        field_catalog=catalog,
    )
    for job, expected_count in map(SHARED_STORE_JOBS.get, order.split()):
        assert job(spark, data_dir, f"{tmp_path}/store").count() == expected_count
    assert rows(LogStore(spark, f"{tmp_path}/store").read(), "line_id") == [
        (0,),
        (1,),
        (2,),
    ]


def test_stream_filters_cascade_from_earlier_selections(spark, tmp_path):
    lines = [
        *[line(1, "type=event vd=root subtype=vpn", "fw-b")] * 2,
        line(1, "type=event vd=dmz subtype=user", "fw-a"),
        line(1, "junk", "fw-a"),
        line(1, "type=event vd=root", "-"),
        line(2, "type=event vd=root", "fw-b"),
    ]
    store = ingested(
        spark,
        create_data_dir(tmp_path, fgt_syslog=make_line_records("fgt", lines)),
        None,
        ["fgt"],
    )
    assert LoadReport(store).latest_arrival(["fgt"]) == START

    def panels(**selections):
        label_expr = "concat_ws('/', hostname, virtual_domain, subtype)"
        return rows(
            build_stream_filters(store, selections, end=at(hours=10)),
            "panel",
            "place",
            label_expr,
            "hits",
        )

    assert panels(firewall=TopValues(1), vdom="*") == [
        ("firewall", 1, "fw-a", 2),
        ("firewall", 2, "fw-b", 2),
        ("streams", None, "fw-a", 1),
        ("streams", None, "fw-a/dmz/user", 1),
        ("subtype", 1, "user", 1),
        ("vdom", 1, "dmz", 1),
    ]
    assert panels(vdom=["root"], subtype="vpn")[2:] == [
        ("streams", None, "fw-b/root/vpn", 2),
        ("subtype", 1, "vpn", 2),
        ("vdom", 1, "root", 3),
        ("vdom", 2, "dmz", 1),
    ]


def test_refresh_between_stream_runs_preserves_counts(spark, tmp_path):
    data_dir = create_data_dir(
        tmp_path / "data", fw_traffic=[session(ts=at(seconds=5))]
    )
    streams.stream_locality_rollup(spark, data_dir, f"{tmp_path}/state")
    write_parquet(
        tmp_path / "data/fw_traffic.parquet/second.parquet",
        SESSION_LOGS_SCHEMA,
        [session(ts=at(seconds=9))],
    )
    rollups.refresh_locality_rollup(spark, data_dir, f"{tmp_path}/state")
    next_batch = [
        session(received_at=at(minutes=3)),
        session(received_at=at(minutes=9)),
        session(ts=at(minutes=9)),
    ]
    write_parquet(
        tmp_path / "data/fw_traffic.parquet/third.parquet",
        SESSION_LOGS_SCHEMA,
        next_batch,
    )
    resumed_df = streams.stream_locality_rollup(spark, data_dir, f"{tmp_path}/state")
    assert rows(resumed_df, "minute_start", "sessions") == [
        (START, 3),
        (at(minutes=9), 1),
    ]
