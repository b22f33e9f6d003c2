"""End-to-end CLI tests, from site config to search results. The log lines are synthetic."""

import json
from pathlib import Path

import pytest

from moatlog import cli
from moatlog.config import SiteConfig

MAIL_LOG_TEMPLATE = '<22>date=2024-02-{day} time=10:00:00 type=spam to="{to}@example.test" subject="Offer {day}"'


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda: spark)


@pytest.fixture
def site(tmp_path):
    (tmp_path / "mail").mkdir()
    (tmp_path / "site.toml").write_text(f"""
        store = "{tmp_path}/store"
        checkpoint = "{tmp_path}/checkpoint"
        products = ["mail"]
        indexes = []
        feeds = [{{ path = "{tmp_path}/mail", listener = "mail", format = "text" }}]
        ingest = {{ default_offset = "+0100" }}
        retention = {{ default_days = 5, days_by_dataset = {{}} }}
    """)
    return str(tmp_path / "site.toml")


@pytest.mark.parametrize("command", ["ingest", "stream"])
def test_load_maintain_and_search(site, tmp_path, capsys, command):
    def search(*options):
        assert cli.main(["search", site, *options]) == 0
        return [json.loads(line) for line in capsys.readouterr().out.splitlines()]

    for recipient in ("ann", "bob"):
        (tmp_path / f"mail/{recipient}.log").write_text(
            "\n".join(
                MAIL_LOG_TEMPLATE.format(day=day, to=recipient) for day in ("01", "09")
            )
        )
        assert cli.main([command, site]) == 0
    assert len(search()) == 4

    assert cli.main(["maintain", site, "--as-of", "2024-02-10"]) == 0
    obsolete_dirs = capsys.readouterr().out.splitlines()
    assert ["_load_report" in path for path in obsolete_dirs] == [False] * 4 + [
        True
    ] * 2
    assert all(Path(path).is_dir() for path in obsolete_dirs)
    (event,) = search(
        "--dataset",
        "mail.*",
        "--text",
        "OFFER",
        "--exclude",
        "email.to.address=bob@example.test",
    )
    assert (event["event_time"], event["email"]["subject"]) == (
        "2024-02-09T09:00:00.000000Z",
        "Offer 09",
    )


def test_indexes_stay_in_sync_after_ingest_backfill_and_maintenance(
    site, tmp_path, capsys
):
    def run_cli(*args):
        assert cli.main([args[0], site, *args[1:]]) == 0
        return capsys.readouterr()

    Path(site).write_text(
        Path(site).read_text().replace("indexes = []", 'indexes = ["text", "address"]')
    )
    lines = [
        f"{MAIL_LOG_TEMPLATE.format(day=f'0{day}', to='ann')} client_ip=192.0.2.{day}"
        for day in (7, 8, 9)
    ]
    (tmp_path / "mail/first.log").write_text("\n".join(lines))
    run_cli("ingest")
    Path(site).write_text(Path(site).read_text().replace("+0100", "+0300"))
    run_cli("backfill", "2024-02-08", "2024-02-08")
    run_cli("maintain", "--as-of", "2024-02-10")
    for options in (
        ["--text", "offer 08", "--without", "bob"],
        ["--source", "192.0.2.8/32"],
    ):
        captured = run_cli("search", *options)
        assert json.loads(captured.out)["event_time"] == "2024-02-08T07:00:00.000000Z"
        assert "read 1 files (0 without an index) and skipped 2" in captured.err
    assert json.loads(run_cli("loads", "--by", "listener").out)["default_timezone"] == 3


def test_charts_and_session_counts_remain_queryable_after_logs_expire(
    site, tmp_path, capsys
):
    def run_cli(*args):
        assert cli.main([args[0], site, *args[1:]]) == 0
        return capsys.readouterr().out.splitlines()

    config_text = (
        Path(site).read_text().replace("/mail", "/fgt").replace('"mail"', '"fgt"')
    )
    Path(site).write_text(
        config_text.replace('["fgt"]', '["fgt_traffic"]')
        + 'summaries = ["charts", "sessions"]'
    )
    line = "<189>date=2024-02-01 time=10:00:00 type=traffic subtype=forward policytype=policy srcip=10.0.0.1 dstip=::1"
    (tmp_path / "fgt").mkdir()
    (tmp_path / "fgt/first.log").write_text(
        "\n".join(f"{line} sessionid={session_id}" for session_id in (7, 7, 8))
    )
    run_cli("ingest")
    run_cli("maintain", "--as-of", "2024-03-01")
    assert run_cli("search") == []
    (top_source,) = map(
        json.loads, run_cli("chart", "2024-01-01", "2024-03-01", "--panel", "srcip")
    )
    assert (top_source["direction"], top_source["item"], top_source["sessions"]) == (
        "internal",
        "10.0.0.1",
        3,
    )
    counts = map(
        json.loads, run_cli("sessions", "2024-01-01", "2024-03-01", "--each", "month")
    )
    assert [(row["direction"], row["logs"], row["sessions"]) for row in counts] == [
        ("any", 3, 2),
        ("internal", 3, 2),
    ]


def test_run_saves_plan_result(spark, data_dir, tmp_path):
    assert (
        cli.main(["run", "traffic_summary", data_dir, "--save", f"{tmp_path}/result"])
        == 0
    )
    total_sessions = (
        spark.read.parquet(f"{tmp_path}/result").selectExpr("sum(sessions)").first()[0]
    )
    assert (
        total_sessions == spark.read.parquet(f"{data_dir}/fw_traffic.parquet").count()
    )


def test_list_shows_description_for_every_plan(capsys):
    assert cli.main(["list"]) == 0
    assert all(len(line.split()) > 3 for line in capsys.readouterr().out.splitlines())


def test_unknown_config_key_and_plan_name_are_reported(site, capsys):
    Path(site).write_text(Path(site).read_text() + "\nstoer = 1")
    assert cli.main(["ingest", site]) == cli.main(["run", "nothing", "nowhere"]) == 2
    stderr = capsys.readouterr().err
    assert "stoer" in stderr and "nothing" in stderr


def test_example_site_config_is_valid():
    assert (
        len(SiteConfig.load(Path(__file__).parents[1] / "examples/site.toml").feeds)
        == 3
    )
