"""Tests that plans return the same results as their reference SQL queries."""

import re
from pathlib import Path

import pytest

from moatlog.operators import frames, ranges
from moatlog.plans.registry import discover_plans, load_reference_queries
from tests.damaged_data import write_corrupted_copy
from tests.support import assert_same_table, run_sql

EXPECTED_RESULTS = load_reference_queries()

# Together, these jobs cover every payload format and every type of address lookup.
CORRUPTION_SENSITIVE_JOBS = (
    "decode_syslog_envelope",
    "extract_fgt_fields",
    "extract_panos_fields",
    "extract_smtp_detail",
    "resolve_cef_labels",
    "extract_edr_audit",
    "tag_collector_logs",
    "parse_failure_report",
    "ingest_edr",
    "registered_domains",
    "split_urls",
    "network_direction",
    "community_id",
    "lookup_geo_effective",
    "asset_role_matrix",
    "host_profiles",
    "slow_scan_summary",
    "beaconing_pairs",
)
# These jobs switch join strategy when a joined table is too large to broadcast.
SIZE_AWARE_JOBS = (
    "anomaly_components",
    "peer_baseline_anomalies",
    "alert_traffic_context",
    "match_flows_across_firewalls",
    "vpn_login_failures",
    "lookup_geo",
)


@pytest.fixture(scope="module")
def damaged_dir(spark, data_dir, tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("damaged")
    write_corrupted_copy(Path(data_dir), output_dir)
    return str(output_dir)


@pytest.mark.parametrize("name", CORRUPTION_SENSITIVE_JOBS)
def test_plan_matches_reference_sql_on_corrupted_logs(spark, damaged_dir, name):
    assert_same_table(
        discover_plans()[name](spark, damaged_dir).toArrow(),
        run_sql(damaged_dir, EXPECTED_RESULTS[name]),
    )


@pytest.mark.parametrize("name", SIZE_AWARE_JOBS)
def test_plan_matches_reference_sql_above_broadcast_threshold(
    spark, data_dir, monkeypatch, name
):
    monkeypatch.setattr(frames, "BROADCAST_BYTES", -1)
    monkeypatch.setattr(ranges, "BROADCAST_ROWS", 0)
    assert_same_table(
        discover_plans()[name](spark, data_dir).toArrow(),
        run_sql(data_dir, EXPECTED_RESULTS[name]),
    )
