"""Tests for normalising, storing, expiring and exporting events. The log lines are synthetic."""

import json
from datetime import date

import pytest

from moatlog.jobs.ingest import IngestJob, quarantine_failures
from moatlog.operators import filters
from moatlog.operators.documents import nullify_empty_fields, drop_fields, to_documents
from moatlog.operators.lookups import Lookups
from moatlog.operators.normalize import normalize
from moatlog.operators.parsing import LISTENERS, parse_lines
from moatlog.plans.inputs import read_parsed_lines, read_raw_lines
from moatlog.plans.storage import build_common_schema_documents
from moatlog.products import PRODUCTS, select_products
from moatlog.schema import FIELD_TYPES, flat_name
from moatlog.settings import IngestSettings
from moatlog.sources.landing import Feed
from moatlog.sources.tables import MIXED_RAW_LINES_SCHEMA
from moatlog.streaming.ingest import stream_ingest
from tests.support import (
    at,
    make_df,
    write_parquet,
    make_line_records,
    make_lines_df,
    collect_dicts,
    rows,
)

TRAFFIC = (
    '<189>1 2024-01-01T10:00:05Z fw-a - - - - logid="0000000013" type="traffic" subtype="forward" vd="root" tz="-0500"'
    " srcip=10.0.0.1 srcport=1234 dstip=203.0.113.9 dstport=80 proto=6 action=accept policyid=3 duration=12"
    ' sentbyte=900 rcvdbyte=4100 sentpkt=many rcvdpkt=9 url="https://www.shop.co.test/cart?id=1" novel=kept'
    ' agent="Webcore/5.0 (Pane 11.2; x64) Kitewing/115.0"'
)


def get_nested_value(document, path):
    for name in path.split("."):
        document = (document or {}).get(name)
    return document


def test_flat_names_are_unique():
    assert len({flat_name(path).lower() for path in FIELD_TYPES}) == len(FIELD_TYPES)


def test_session_log_is_normalized_and_enriched(spark, data_dir):
    settings = IngestSettings(
        ["203.0.113.0/24"], keep_original=True, vendors={"fgt": "Maker"}
    )
    lookups = Lookups.load(spark, data_dir, *Lookups.names())
    (event,) = collect_dicts(
        normalize(
            make_lines_df(spark, "fgt", [TRAFFIC]),
            select_products(["fgt_traffic"]),
            lookups,
            settings,
        )
    )
    expected = {
        "fields.novel": "kept",
        "log.syslog.facility.name": "local7",
        "log.syslog.severity.name": "notice",
        "log.source.address": "192.0.2.1",
        "observer.vendor": "Maker",
        "observer.hostname": "fw-a",
        "event.original": TRAFFIC,
        "event.duration": 12_000_000_000,
        "event.hour_of_day": "05",
        "event.type": ["connection", "allowed", "end"],
        "source.ip_type": "private",
        "source.packets": None,
        "source.nat": None,
        "destination.ip_type": "documentation",
        "destination.locality": "public",
        "destination.is_internal": True,
        "network.direction": "internal",
        "network.bytes": 5000,
        "network.packets": None,
        "network.transport_port": "tcp/80",
        "rule.id_name": "3 - ",
        "url.query": "id=1",
        "url.registered_domain": "shop.co.test",
        "user_agent.os.version": "11.2",
    }
    assert {path: get_nested_value(event, path) for path in expected} == expected
    assert event["network"]["community_id"].startswith("1:")
    assert event["network"]["protocol_category"] not in (None, "uncategorized")
    assert event["event"]["ingested"] > event["event"]["created"]


def collect_documents(spark, data_dir, products):
    lookups = Lookups.load(
        spark,
        data_dir,
        "field_catalog",
        "ip_protocols",
        "code_labels",
        "public_suffixes",
        "agent_rules",
    )
    events_df = normalize(read_raw_lines(spark, data_dir), products, lookups)
    return {
        (row["listener"], row["line_id"]): row["document"]
        for row in collect_dicts(to_documents(events_df, LISTENERS))
    }


def test_ingesting_products_separately_or_together_gives_same_events(spark, data_dir):
    per_product_documents = {}
    for product in PRODUCTS.values():
        per_product_documents |= collect_documents(spark, data_dir, [product])
    assert per_product_documents == collect_documents(
        spark, data_dir, list(PRODUCTS.values())
    )


def test_ingest_writes_one_file_per_date(spark, tmp_path):
    lines = [
        "<22>date=2024-01-01 time=23:00:00",
        "<22>1 2024-01-02T00:00:00Z mx - - - - a=1",
        "timeless",
    ]
    for file_index in range(4):
        write_parquet(
            tmp_path / f"in/{file_index}.parquet",
            MIXED_RAW_LINES_SCHEMA,
            make_line_records("mail", lines, 3 * file_index),
        )
    events_df = (
        IngestJob(
            spark, ["mail"], [Feed(f"{tmp_path}/in")], f"{tmp_path}/store", Lookups()
        )
        .run()
        .read()
    )
    assert rows(events_df.groupBy("event_date").count()) == [
        (date(2024, 1, 2), 8),
        (date(2024, 2, 1), 4),
    ]
    assert len(events_df.inputFiles()) == 2


def test_switching_from_batch_to_streaming_does_not_duplicate_events(spark, tmp_path):
    write_parquet(
        tmp_path / "landed here/first 1%.parquet",
        MIXED_RAW_LINES_SCHEMA,
        make_line_records("mail", ["a=1"] * 3),
    )
    job = IngestJob(
        spark,
        ["mail"],
        [Feed(f"{tmp_path}/landed here")],
        f"{tmp_path}/store",
        Lookups(),
    )
    job.run()
    write_parquet(
        tmp_path / "landed here/second 2%.parquet",
        MIXED_RAW_LINES_SCHEMA,
        make_line_records("mail", ["a=2"], 3),
    )
    stream_ingest(job, f"{tmp_path}/checkpoint").awaitTermination()
    assert rows(job.store.read(), "line_id") == [(0,), (1,), (2,), (3,)]
    with pytest.raises(ValueError, match="fed by a stream"):
        job.run()


@pytest.mark.parametrize(
    ("products", "feed", "store", "complaint"),
    [
        ([], Feed("in"), "store", "no products"),
        (["fax"], Feed("in"), "store", "unknown products"),
        (["mail"], Feed("in", "fgt"), "store", "no feed carries"),
        (["panos"], Feed("in"), "store", "field_catalog"),
        (["mail"], Feed("in"), "in/store", "overlaps"),
        (["mail"], Feed("missing"), "store", "does not exist"),
    ],
)
def test_invalid_ingest_job_is_rejected_before_writing(
    spark, tmp_path, products, feed, store, complaint
):
    (tmp_path / "in").mkdir()
    with pytest.raises(ValueError, match=complaint):
        IngestJob(
            spark,
            products,
            [Feed(f"{tmp_path}/{feed.path}", feed.listener)],
            f"{tmp_path}/{store}",
            Lookups(),
        )
    assert not (tmp_path / store).exists()


@pytest.mark.parametrize(
    "setting",
    [
        {"internal_networks": ["10.0.0.0/33"]},
        {"default_offset": "EST"},
        {"community_seed": -1},
        {"namespace": "A-b"},
    ],
)
def test_invalid_settings_are_rejected(setting):
    with pytest.raises(ValueError):
        IngestSettings(**setting)


EDGE_CASE_LOG_TYPES = ["traffic/../é", "traffic" + "x" * 400, "traffic_", "Traffic"]


def test_unparseable_lines_are_quarantined(spark, tmp_path):
    report_df = quarantine_failures(
        parse_lines(make_lines_df(spark, "fgt", [TRAFFIC, TRAFFIC, "junk"]), ["fgt"]),
        f"{tmp_path}/q",
    )
    assert rows(report_df, "lines", "no_fields", "tagged") == [(3, 1, 1)]
    assert rows(spark.read.parquet(f"{tmp_path}/q"), "line_id", "tags", "value") == [
        (2, ["no_header", "no_fields"], "junk")
    ]


def test_null_field_matches_no_filter_term(spark):
    logs_df = make_df(
        spark,
        "n INT, level STRING, message STRING",
        [(1, "low", "HTTPS"), (2, "high", "httpſ"), (3, None, "a.c")],
    )
    assert rows(filters.filter_terms(logs_df, must_not={"level": "low"}), "n") == [
        (2,),
        (3,),
    ]
    assert rows(
        filters.filter_terms(
            logs_df, must={"n": [1, 3]}, should={"level": "low", "n": 2}
        ),
        "n",
    ) == [(1,)]
    assert rows(
        filters.filter_streams(logs_df, {"level": filters.ANY_VALUE, "n": [2, 3]}), "n"
    ) == [(2,), (3,)]
    assert rows(filters.filter_text(logs_df, "https"), "n") + rows(
        filters.filter_text(logs_df, "."), "n"
    ) == [(1,), (3,)]


def test_nullify_and_drop_handle_nested_fields(spark):
    schema = "a STRUCT<b: STRUCT<c: STRING, d: ARRAY<STRING>>, e: MAP<STRING, STRING>, f: INT>, g STRING"
    nested_df = make_df(
        spark,
        schema,
        [
            {
                "a": {
                    "b": {"c": "", "d": ["", None]},
                    "e": [("x", ""), ("y", "1")],
                    "f": 0,
                },
                "g": "",
            }
        ],
    )
    assert collect_dicts(nullify_empty_fields(nested_df)) == [
        {"a": {"b": None, "e": {"y": "1"}, "f": 0}, "g": None}
    ]
    assert collect_dicts(
        drop_fields(nested_df, ["a.b.c", "a.b.d", "a.e", "g", "a.f.x", "none"])
    ) == [{"a": {"f": 0}}]


def has_empty_value(value):
    children = (
        value.values()
        if isinstance(value, dict)
        else value if isinstance(value, list) else []
    )
    return value in (None, "", [], {}) or any(map(has_empty_value, children))


def test_documents_contain_all_vendor_fields_and_no_empty_values(spark, data_dir):
    parsed_by_key = {
        (row["listener"], row["line_id"]): row
        for row in collect_dicts(read_parsed_lines(spark, data_dir, "fgt", "panos"))
    }
    document_rows = collect_dicts(build_common_schema_documents(spark, data_dir))
    assert sorted((row["listener"], row["line_id"]) for row in document_rows) == sorted(
        parsed_by_key
    )
    for row in document_rows:
        document = json.loads(row["document"])
        line = parsed_by_key[row["listener"], row["line_id"]]
        assert (document.get(row["listener"], {}), document.get("message")) == (
            line["fields"],
            line["message"],
        )
        assert document["@timestamp"] == line["event_time"].strftime(
            "%Y-%m-%dT%H:%M:%S.%fZ"
        )
        assert not has_empty_value(document)
        assert get_nested_value(document, "log.source") is None
    assert any('"country_iso_code"' in row["document"] for row in document_rows)
