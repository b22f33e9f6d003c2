"""Tests that rerunning a job in the same directory after new logs arrive matches a single run over all the logs."""

import shutil
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from moatlog.plans.registry import discover_plans
from moatlog.sources.tables import SCHEMAS
from tests.support import assert_same_table

LOG_TABLES = ("fw_traffic", "fgt_syslog", "panos_syslog", "appliance_syslog")


def write_input_half(source_dir: str, target_dir: Path, is_second_half: bool) -> None:
    """Write one half of each log table and copy the remaining tables in full.

    The split falls in the middle of a day. Every seventh row of the first half is deferred to the second
    to simulate late-arriving data.
    """
    for name in LOG_TABLES:
        logs = pq.read_table(f"{source_dir}/{name}.parquet").sort_by("received_at")
        late_mask = [
            2 * position >= len(logs) or position % 7 == 0
            for position in range(len(logs))
        ]
        (target_dir / f"{name}.parquet").mkdir(parents=True, exist_ok=True)
        pq.write_table(
            logs.filter([is_late == is_second_half for is_late in late_mask]),
            target_dir / f"{name}.parquet/{is_second_half:d}.parquet",
        )
    for name in SCHEMAS.keys() - LOG_TABLES:
        shutil.copyfile(f"{source_dir}/{name}.parquet", target_dir / f"{name}.parquet")


@pytest.mark.parametrize(
    "name", ["anomaly_scores", "parse_failure_report", "policy_tightening_replay"]
)
def test_full_refresh_plans_write_one_directory_per_run(
    spark, small_data_dir, tmp_path, name
):
    assert_same_table(
        *(
            discover_plans()[name](spark, small_data_dir, str(tmp_path)).toArrow()
            for _ in range(2)
        )
    )
    assert len(list(tmp_path.glob("run=*"))) == 2
