"""Tests for feeds that contain lines from multiple listeners."""

from moatlog.jobs import ingest
from moatlog.plans.inputs import ingested
from tests.support import create_data_dir, make_line_records, collect_dicts


def test_high_volume_listener_is_normalized_separately_with_same_result(
    spark, tmp_path, monkeypatch
):
    # Synthetic log lines.
    mail_lines = make_line_records(
        "mail", ['type=statistics subject="Hello" client_ip=198.18.0.1'] * 3
    )
    other_lines = [
        *make_line_records("sandbox", ["type=event fname=a.exe"], 3),
        *make_line_records("printer", ["out of paper"], 4),
    ]
    input_dir = create_data_dir(
        tmp_path / "tables", appliance_syslog=[*mail_lines, *other_lines]
    )

    def run_ingest(store_name):
        store = ingested(
            spark,
            input_dir,
            f"{tmp_path}/{store_name}",
            ["mail", "sandbox", "unknown", "edr"],
        )
        # Both IDs are write-specific: load_id identifies the write and stream_id only orders its files.
        events = store.read().drop("load_id", "stream_id")
        return store, collect_dicts(
            events.withColumn("event", events["event"].dropFields("ingested")).orderBy(
                "line_id"
            )
        )

    combined_store, expected = run_ingest("together")
    monkeypatch.setattr(ingest, "BUSY_LISTENER_LINES", 3)
    split_store, events = run_ingest("apart")
    assert events == expected and len(events) == 5
    assert (
        "email"
        in combined_store.written_columns(combined_store.parts_of(["sandbox*"])).names
    )
    assert (
        "email"
        not in split_store.written_columns(split_store.parts_of(["sandbox*"])).names
    )
    assert (
        len({part.write for part in split_store.parts()}) == 2
        and split_store.snapshot()[0] == 0
    )
