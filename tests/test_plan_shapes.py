"""Tests for the physical plan properties that determine whether a job scales."""

import re
from collections import Counter

import pytest
from moatlog.operators import frames, ranges
from moatlog.operators.lookups import Lookups, locate
from moatlog.operators.normalize import normalize
from moatlog.operators.rollups import build_rollup
from moatlog.plans import dashboards, detection, hunting
from moatlog.plans.inputs import read_raw_lines, session_logs
from moatlog.products import select_products
from tests.support import physical_plan, rows


def plan_operators(df):
    return re.findall(r"^\(\d+\) (\w+)", physical_plan(df), re.MULTILINE)


def test_normalize_scans_and_parses_once_without_shuffle(spark, data_dir):
    lookups = Lookups.load(spark, data_dir, *Lookups.names())
    events = normalize(
        read_raw_lines(spark, data_dir, ["fgt"]), select_products(["fgt"]), lookups
    )
    plan = physical_plan(events)
    assert plan.count("fgt_syslog.parquet") == 1
    assert (
        len(
            [line for line in plan.splitlines() if "regexp_extract_all(message" in line]
        )
        == 1
    )
    assert "Exchange" not in plan_operators(events)


def test_field_filters_do_not_duplicate_parsing(spark, data_dir):
    plan = physical_plan(hunting.search_logs(spark, data_dir))
    assert (
        len([line for line in plan.splitlines() if "regexp_extract_all(" in line]) == 1
    )


def test_traffic_summary_prunes_columns_and_shuffles_once(spark, data_dir):
    summary = dashboards.traffic_summary(spark, data_dir)
    (read_schema,) = re.findall(r"ReadSchema: struct<(.*)>", physical_plan(summary))
    assert set(re.findall(r"(\w+):", read_schema)) == {
        "srcip",
        "dstip",
        "action",
        "crscore",
        "sentbyte",
        "rcvdbyte",
    }
    assert plan_operators(summary).count("Exchange") == 1


def test_rollup_filter_is_pushed_down_to_scan(spark, data_dir):
    rollup = build_rollup(session_logs(spark, data_dir))
    assert "EqualTo(subtype,forward)" in physical_plan(rollup)
    assert plan_operators(rollup).count("Exchange") == 1


@pytest.mark.parametrize("plan", [dashboards.top_entities, dashboards.entity_timeline])
def test_top_n_limit_is_applied_before_shuffle(spark, data_dir, plan):
    operators = plan_operators(plan(spark, data_dir))
    assert operators.count("Scan") == 1
    assert operators[operators.index("WindowGroupLimit") + 1] == "Exchange"


def test_large_lookup_table_is_not_broadcast(spark, data_dir, monkeypatch):
    df = session_logs(spark, data_dir)
    assert frames.broadcast_if_small(df) is not df
    monkeypatch.setattr(frames, "BROADCAST_BYTES", 1000)
    assert frames.broadcast_if_small(df) is df


def test_beacon_detection_pre_aggregates_before_final_shuffle(spark, data_dir):
    operators = [
        op
        for op in plan_operators(detection.beaconing_pairs(spark, data_dir))
        if op in ("Exchange", "HashAggregate")
    ]
    assert operators.count("Exchange") == 3
    assert operators[-4:] == [
        "HashAggregate",
        "Exchange",
        "HashAggregate",
        "HashAggregate",
    ]


def test_large_geo_lookup_shuffles_logs_once_without_skew_or_materialization(
    spark, data_dir, monkeypatch
):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set("spark.sql.adaptive.enabled", False)
    # Both join keys are skewed: most logs come from one host, and the NAT address is almost always null.
    logs = session_logs(session, data_dir).selectExpr(
        "log_id", "IF(log_id % 4 = 0, dstip, '198.18.0.1') AS hot", "tranip"
    )

    def geolocate(*columns):
        index = Lookups.load(session, data_dir, "geo_ranges").locations
        return locate(logs, index, **{f"{column}_at": column for column in columns})

    expected = rows(
        geolocate("tranip", "hot"), "log_id", "hot_at.city", "tranip_at.city"
    )
    monkeypatch.setattr(ranges, "BROADCAST_ROWS", 0)
    for columns in (("tranip", "hot"), ("hot", "tranip")):
        shuffled_df = geolocate(*columns)
        assert (
            len(re.findall(r"\) Exchange\nInput .*log_id", physical_plan(shuffled_df)))
            == 1
        )
        assert "ExistingRDD" not in physical_plan(shuffled_df)
        actual = rows(
            shuffled_df,
            "log_id",
            "hot_at.city",
            "tranip_at.city",
            "spark_partition_id()",
        )
        assert [row[:3] for row in actual] == expected
        assert max(Counter(row[3] for row in actual).values()) < len(actual) / 3
