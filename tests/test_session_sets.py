"""Compare distinct counts from stored session ID sets with Python sets, using synthetic sessions."""

import random
from collections import defaultdict
from datetime import timedelta

import pytest

from moatlog.jobs.session_sets import Period, SessionSets
from tests.support import at, rows, session

PERIODS = {
    "hour": Period(at(days=1), each="hour"),
    "day": Period(each="day"),
    "week": Period(each="week"),
    "span": Period(at(hours=1), at(days=4, hours=1)),
}
EDGE_CASE_IDS = [None, 0, -1, -32768, 32767, 32768, 2**63 - 1, -(2**63)]


def random_logs(seed, count):
    """Generate sessions with most IDs in two adjacent pages, stored as bitmaps in dense hours and lists in sparse ones."""
    rng = random.Random(seed)
    return [
        session(
            dstip=rng.choice(["10.0.0.2", "198.18.0.1", None]),
            ts=at(
                days=rng.choice([0, 0, 0, 1, 4]),
                hours=rng.choice([0, 1, 1, 1]),
                minutes=rng.choice([0, 59]),
            ),
            devname=rng.choice(["fw", "fw", None]),
            sessionid=rng.choice(
                [
                    rng.choice(EDGE_CASE_IDS),
                    rng.getrandbits(63),
                    *[65_500 + rng.randrange(70)] * 4,
                ]
            ),
        )
        for _ in range(count)
    ]


def reference_distinct_counts(logs):
    groups = defaultdict(list)
    for log in logs:
        hour = log["ts"].replace(minute=0)
        day = hour.replace(hour=0)
        period_starts = {
            "hour": hour,
            "day": day,
            "week": day - timedelta(day.weekday()),
            "span": at(hours=1),
        }
        for name, period in PERIODS.items():
            if (period.start or hour) <= hour < (period.end or at(days=9)):
                for direction in (
                    {"10.0.0.2": "internal", "198.18.0.1": "outbound"}.get(
                        log["dstip"]
                    ),
                    "any",
                ):
                    groups[name, period_starts[name], log["devname"], direction].append(
                        log["sessionid"]
                    )
    return {key: (len(ids), len(set(ids) - {None})) for key, ids in groups.items()}


def test_empty_table_returns_no_periods(spark, tmp_path):
    assert SessionSets(spark, str(tmp_path)).count(PERIODS).count() == 0


@pytest.mark.parametrize(
    "given", [{"start": at(minutes=30)}, {"end": at()}, {"each": "fortnight"}]
)
def test_rejects_periods_unsupported_by_hourly_sets(given):
    with pytest.raises(ValueError):
        Period(**given)
