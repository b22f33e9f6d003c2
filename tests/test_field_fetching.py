"""Tests for extracting multiple vendor fields from stored events."""

from moatlog.operators.rollups import filter_forwarded
from moatlog.operators.session_logs import to_session_logs
from moatlog.plans.inputs import read_parsed_lines
from tests.support import physical_plan


def test_session_log_filters_do_not_repeat_field_extraction(spark, small_data_dir):
    sessions_df = filter_forwarded(
        to_session_logs(read_parsed_lines(spark, small_data_dir, "fgt"), None)
    )
    assert physical_plan(sessions_df).count("map_zip_with(") == 1
