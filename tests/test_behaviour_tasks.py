"""Tests for how the behaviour facts aggregation is partitioned."""

import re

from moatlog.detection import behaviour
from tests.support import at, physical_plan, rows, session, make_sessions_df


def test_pairs_are_repartitioned_into_bounded_tasks_before_aggregation(
    spark, monkeypatch
):
    logs_df = make_sessions_df(
        spark, [session(dstip=f"10.0.1.{n}", ts=at(minutes=n % 2)) for n in range(30)]
    )
    expected = rows(behaviour.build_behaviour_facts(logs_df))
    monkeypatch.setattr(behaviour, "PAIRS_PER_TASK", 10)
    facts_df = behaviour.build_behaviour_facts(logs_df)
    assert re.search(
        r"hashpartitioning\(.*dstip#\d+, 13\), REPARTITION_BY_NUM",
        physical_plan(facts_df),
    )
    assert len(re.findall(r"\) Exchange", physical_plan(facts_df))) == 2
    assert rows(facts_df) == expected == rows(behaviour.merge_facts(facts_df))
