"""Tests for partitioning raw lines by event date. The log lines are synthetic."""

from datetime import date

from moatlog.operators.parsing import add_event_date
from moatlog.settings import IngestSettings
from tests.support import make_lines_df, physical_plan, rows


def test_event_date_uses_device_clock_without_full_key_value_parsing(spark):
    expected_day_by_line = {
        "date=2024-02-03 time=18:00:00": 3,
        "date=2024-02-03 time=20:00:00 tz=": 4,
        '<189>1 2024-02-20T10:00:00Z fw - - - - update=2024-02-09 date="2024-02-03" time=00:30:00 tz="+0100"': 2,
        "date=2024-02-30 time=10:00:00": 1,
        "": 1,
    }
    result_df = add_event_date(
        make_lines_df(spark, "fgt", expected_day_by_line).repartition(2),
        ["fgt"],
        IngestSettings(device_clock=True),
    )
    assert rows(result_df, "line_id", "event_date") == [
        (n, date(2024, 2, day)) for n, day in enumerate(expected_day_by_line.values())
    ]
    assert "regexp_extract_all" not in physical_plan(result_df)
