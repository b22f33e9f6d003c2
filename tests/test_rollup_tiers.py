"""Compare dashboard panels from tiered rollups with a pure-Python reference, using synthetic sessions."""

import random
import re
from collections import defaultdict
from datetime import timedelta
from itertools import pairwise

import pytest
from hypothesis import given
from hypothesis import strategies as st

from moatlog.functions.times import DAY, HOUR, MINUTE
from moatlog.jobs.rollup_tiers import (
    RAW_LOG_WIDTH,
    TrafficTieredRollup,
    split_into_spans,
)
from moatlog.sources.tables import SESSION_LOGS_SCHEMA
from tests.support import at, write_parquet, rows, session

PERIODS = {
    "ragged": (
        at(hours=7, minutes=13, seconds=20),
        at(days=3, hours=7, minutes=47, seconds=20, microseconds=1),
    ),
    "whole days": (at(days=1), at(days=3)),
    "across midnight": (at(hours=23, minutes=47), at(days=1, minutes=13, seconds=21)),
    "within a minute": (
        at(days=1, hours=7, seconds=1),
        at(days=1, hours=7, seconds=59),
    ),
    "empty": (at(days=2), at(days=2)),
}
TOP_K = 3


def random_logs(seed, count, days):
    rng = random.Random(seed)
    return [
        session(
            f"10.0.0.{rng.choice([1, rng.randrange(9)])}",
            rng.choice(["10.0.1.1", "198.18.0.1", "198.18.0.2", "N/A"]),
            at(
                days=rng.choice(days),
                hours=rng.choice([0, 7, 8, 23]),
                minutes=rng.choice([0, 13, 14, 47]),
                seconds=rng.choice([0, 19, 20, 21, 59]),
            ),
            sessionid=rng.choice([None, 1, 2]),
            logid=rng.choice([None] * 9 + ["0000000020"]),
            utmaction=rng.choice([None, "block"]),
            srcuser=rng.choice([None, "ann", "Ann", "é", "z"]),
            service=rng.choice([None, "DNS"]),
            sentbyte=rng.choice([None, 0, 7, 2**40]),
            rcvdbyte=1,
            crscore=rng.choice([None, 5]),
        )
        for _ in range(count)
    ]


def reference_panels(logs):
    groups = defaultdict(list)
    for log in logs:
        direction = {"10.": "internal", "198": "outbound"}.get(log["dstip"][:3])
        for period, (start, end) in PERIODS.items():
            if direction and log["logid"] is None and start <= log["ts"] < end:
                for panel, item in (
                    ("actions", None),
                    ("timeline", f"{log['ts']:%Y-%m-%d %H}"),
                ):
                    groups[
                        period, direction, panel, item, log["action"], log["utmaction"]
                    ].append(log)
                for panel in ("srcip", "dstip", "user_name", "service"):
                    if item := log[panel.replace("user_name", "srcuser")]:
                        groups[period, direction, panel, item, None, None].append(log)
    totals = {}
    for key, group_logs in groups.items():
        sizes = [
            log["sentbyte"] + 1 for log in group_logs if log["sentbyte"] is not None
        ]
        sessions, scored = (
            sum(log[name] is not None for log in group_logs)
            for name in ("sessionid", "crscore")
        )
        totals[key] = (
            sessions,
            sum(sizes),
            5 * scored,
            sum(sizes) / len(sizes) if sizes else None,
        )

    def rank(key):
        panel_keys = [other for other in totals if other[:3] == key[:3]]
        return sorted(
            panel_keys, key=lambda other: (-totals[other][0], other[3])
        ).index(key)

    return {
        key: total
        for key, total in totals.items()
        if key[2] in ("actions", "timeline") or rank(key) < TOP_K
    }


def collect_panels(tiers):
    return {row[:6]: row[6:] for row in rows(tiers.panels(PERIODS, TOP_K))}


def scanned_partitions(tiers, period):
    files = tiers.panels({"only": period}).inputFiles()
    partition_pattern = re.compile(
        r"/(logs|minutes|hours|days)/.*/(?:day|event_date)=2024-02-(\d\d)"
    )
    return {partition_pattern.search(file).groups() for file in files}


def test_empty_input_produces_no_panels(spark, tmp_path):
    write_parquet(tmp_path / "landed/empty.parquet", SESSION_LOGS_SCHEMA, [])
    tiers = TrafficTieredRollup.in_folder(spark, f"{tmp_path}/tiers")
    tiers.load(f"{tmp_path}/landed")
    assert collect_panels(tiers) == {}


@given(st.integers(-DAY, 3 * DAY), st.integers(1, 4 * DAY))
def test_spans_are_contiguous_and_use_coarsest_granularity(offset, seconds):
    start = at(seconds=offset)
    end = at(seconds=offset + seconds)
    spans = split_into_spans(start, end)
    assert (spans[0].start, spans[-1].end) == (start, end)
    assert all(span.end == next_span.start for span, next_span in pairwise(spans))
    for span in spans:
        assert (
            span.start.timestamp() % (span.width or 1)
            == span.end.timestamp() % (span.width or 1)
            == 0
        )
        if coarser_width := {RAW_LOG_WIDTH: MINUTE, MINUTE: HOUR, HOUR: DAY}.get(
            span.width
        ):
            assert (
                span.start
                + timedelta(
                    seconds=-span.start.timestamp() % coarser_width + coarser_width
                )
                > span.end
            )
