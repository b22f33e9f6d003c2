"""Tests that a load avoids unnecessary rewriting and copying of rollup data."""

import re
from moatlog.operators.lookups import Lookups
from moatlog.operators.rollups import DIRECTION_ROLLUP, enrich_rollup, build_rollup
from moatlog.plans.inputs import session_logs
from tests.support import at, physical_plan, rows


def test_dimensions_stay_packed_through_location_joins(spark, small_data_dir):
    locations = Lookups.load(spark, small_data_dir, "geo_ranges").locations
    plan = physical_plan(
        enrich_rollup(
            build_rollup(session_logs(spark, small_data_dir)),
            DIRECTION_ROLLUP,
            locations,
        )
    )
    join_inputs = re.findall(r"^Input .*_key#.*_block#.*", plan, re.MULTILINE)
    assert join_inputs and not any("appcat" in columns for columns in join_inputs)
