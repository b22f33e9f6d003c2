"""Tests that streaming output is independent of micro-batch boundaries, batch order and job failures."""

import random
from collections import Counter

import pytest

from moatlog.jobs.rollup_table import RollupTable
from moatlog.operators.rollups import ADDRESS_ROLLUP
from moatlog.plans import streams
from moatlog.streaming import alerts
from moatlog.streaming.rollups import stream_rollup
from moatlog.streaming.runner import stream_sessions
from tests.support import (
    at,
    collect_dicts,
    rows,
    session,
)


def address_rollup(spark, data_dir, output_dir, **options):
    table = RollupTable(spark, f"{output_dir}/rollup", ADDRESS_ROLLUP)
    sessions_df = stream_sessions(spark, f"{data_dir}/fw_traffic.parquet")
    stream_rollup(
        sessions_df, table, f"{output_dir}/checkpoint", **options
    ).awaitTermination()
    return table.read()


def test_heavy_talker_estimates_are_within_error_bounds(spark, data_dir):
    logs = collect_dicts(
        spark.read.parquet(f"{data_dir}/fw_traffic.parquet").select("srcip", "dstip")
    )
    column_by_side = {"source": "srcip", "destination": "dstip"}
    exact_counts = Counter(
        (side, log[column])
        for log in logs
        for side, column in column_by_side.items()
        if log[column] is not None
    )
    estimated_counts = {
        (side, address): count
        for side, address, count in rows(streams.stream_heavy_talkers(spark, data_dir))
    }
    assert {
        key for key, count in exact_counts.items() if count >= 0.01 * len(logs)
    } <= estimated_counts.keys()
    assert all(
        exact_counts[key] >= 0.005 * len(logs) >= abs(exact_counts[key] - count)
        for key, count in estimated_counts.items()
    )


def make_hourly_traffic(source_ip, destination_counts_by_hour):
    return [
        session(source_ip, f"10.9.0.{n}", at(hours=hour, seconds=n), sentbyte=100)
        for hour, destination_count in destination_counts_by_hour.items()
        for n in range(destination_count)
    ]
