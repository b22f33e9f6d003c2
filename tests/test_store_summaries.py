"""Tests that compare log store summary tables with aggregates computed in plain Python. All log lines are synthetic."""

import random
import re
from collections import defaultdict
from dataclasses import dataclass
from datetime import date, datetime, timedelta
from unittest import mock

import pytest

from moatlog.jobs.backfill import backfill
from moatlog.jobs.compaction import compact
from moatlog.jobs.retention import RetentionPolicy, expire_logs
from moatlog.jobs.session_sets import Period
from moatlog.jobs.store_summaries import StoreCharts, StoreSessions
from moatlog.operators.lookups import Lookups
from moatlog.plans.inputs import ingested
from moatlog.settings import IngestSettings
from moatlog.sources.log_store import LogStore
from moatlog.sources.tables import RAW_LINES_SCHEMA
from tests.support import at, write_parquet, make_line_records, rows

FULL_DAY_PERIODS = {"days": (at(), at(days=9))}
PERIODS = FULL_DAY_PERIODS | {
    "ragged": (
        at(hours=2, minutes=13, seconds=20),
        at(days=2, hours=2, minutes=13, seconds=20),
    )
}
SESSION_COUNT_PERIODS = {"daily": Period(each="day"), "all": Period(at())}
# These settings shift device-local timestamps four hours later and reclassify one destination as internal.
UPDATED_SETTINGS = IngestSettings(["203.0.113.0/24"], default_offset="-0900")
DIRECTIONS = {"10.0.1.1": "internal", "203.0.113.9": "outbound", "N/A": None}


@dataclass
class LogRecord:
    time: datetime
    has_header: bool = True
    dstip: str = "10.0.1.1"
    sessionid: int = 1
    sentbyte: int = 1

    def __post_init__(self):
        self.direction = DIRECTIONS[self.dstip]

    @property
    def line(self):
        header = f"1 {self.time:%Y-%m-%dT%H:%M:%SZ} fw - - - - "
        local_time_fields = (
            f"{self.time - timedelta(hours=5):date=%Y-%m-%d time=%H:%M:%S} "
        )
        return (
            f"<189>{header if self.has_header else local_time_fields}type=traffic subtype=forward policytype=policy"
            f" srcip=10.0.0.1 dstip={self.dstip} sessionid={self.sessionid} sentbyte={self.sentbyte} rcvdbyte=0"
        )

    def reprocess(self):
        self.time += timedelta(hours=0 if self.has_header else 4)
        self.direction = self.direction and "internal"


def random_logs(seed, count, days):
    rng = random.Random(seed)

    def random_timestamp():
        hour = rng.choice([2, 3, 22])
        minute = rng.choice([0, 13, 14])
        second = rng.choice([19, 20])
        return at(days=rng.choice(days), hours=hour, minutes=minute, seconds=second)

    return [
        LogRecord(
            random_timestamp(),
            rng.random() < 0.5,
            rng.choice([*DIRECTIONS]),
            rng.randrange(300),
            n,
        )
        for n in range(count)
    ]


@pytest.fixture
def load(spark, tmp_path):
    def load_file(name, logs):
        write_parquet(
            tmp_path / f"data/fgt_syslog.parquet/{name}",
            RAW_LINES_SCHEMA,
            make_line_records("fgt", [log.line for log in logs]),
        )
        return ingested(spark, f"{tmp_path}/data", f"{tmp_path}/store", ["fgt_traffic"])

    return load_file


def update(store):
    StoreCharts(store).update()
    StoreSessions(store).update()


def check(store, logs, periods=PERIODS):
    sent_bytes = defaultdict(list)
    session_ids = defaultdict(list)
    for log in logs:
        for name, (start, end) in periods.items():
            if log.direction and start <= log.time < end:
                sent_bytes[name, log.direction, f"{log.time:%Y-%m-%d %H}"].append(
                    log.sentbyte
                )
        for direction in (log.direction, "any"):
            session_ids[
                "daily", log.time.replace(hour=0, minute=0, second=0), direction
            ].append(log.sessionid)
            session_ids["all", at(), direction].append(log.sessionid)
    timeline_df = StoreCharts(store).panels(periods).filter("panel = 'timeline'")
    timeline_rows = rows(
        timeline_df, "period", "direction", "item", "sessions", "bytes"
    )
    assert {row[:3]: row[3:] for row in timeline_rows} == {
        key: (len(sizes), sum(sizes)) for key, sizes in sent_bytes.items()
    }
    count_rows = rows(
        StoreSessions(store).count(SESSION_COUNT_PERIODS),
        "period",
        "period_start",
        "direction",
        "logs",
        "sessions",
    )
    assert {row[:3]: row[3:] for row in count_rows} == {
        key: (len(ids), len(set(ids))) for key, ids in session_ids.items()
    }


def summary_parts(store):
    return {
        part
        for table in (*StoreCharts(store).tables, *StoreSessions(store).tables)
        for part in table.parts()
    }


def test_summaries_are_preserved_after_retention_and_backfill_of_expired_date(
    load, caplog
):
    initial_logs = random_logs(3, 200, range(3))
    late_logs = [LogRecord(at(hours=2), sessionid=999)]
    store = load("first", initial_logs)
    update(store)
    expire_logs(store, RetentionPolicy({}, default_days=1), date(2024, 2, 3))
    store = load("late", late_logs)
    backfill(store, date(2024, 2, 1), date(2024, 2, 1), Lookups(), UPDATED_SETTINGS)
    update(store)
    assert "ignores the backfill of fgt.traffic on 2024-02-01" in caplog.text
    check(
        store,
        initial_logs + late_logs,
        {"on the minute": (at(hours=2, minutes=13), PERIODS["ragged"][1])}
        | FULL_DAY_PERIODS,
    )
    with pytest.raises(ValueError, match="2024-02-01 have expired"):
        StoreCharts(store).panels(PERIODS)


def test_concurrent_update_during_query_does_not_double_count(spark, load):
    store = load("first", [LogRecord(at()), LogRecord(at(hours=1))])
    original_changes = store.changes

    def changes_with_concurrent_update(*args):
        result = original_changes(*args)
        StoreSessions(LogStore(spark, store.root)).update()
        return result

    with mock.patch.object(store, "changes", changes_with_concurrent_update):
        counts_df = StoreSessions(store).count({"all": Period(at())})
    assert rows(counts_df, "direction", "logs", "sessions") == [
        ("any", 2, 1),
        ("internal", 2, 1),
    ]


def test_empty_store_has_empty_summaries(spark, tmp_path):
    store = LogStore(spark, str(tmp_path))
    update(store)
    check(store, [])
