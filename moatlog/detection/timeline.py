"""Forensic timelines of events from all products for each confirmed incident's host and date."""

from __future__ import annotations

from pyspark.sql import DataFrame

from moatlog.detection.context import get_latest_verdicts
from moatlog.functions.addresses import address_key, pack_key
from moatlog.functions.sql import case, first_non_null, case_when
from moatlog.functions.times import MINUTE, time_bucket_index
from moatlog.operators.enrich import SIDES
from moatlog.operators.frames import (
    derive,
    derive_without_pushdown,
    materialize,
    select,
)
from moatlog.operators.skew import salted_inner_join, add_exclusive_prefix_sum
from moatlog.sources.log_store import LogStore


def build_incident_timelines(store: LogStore, verdicts: DataFrame) -> DataFrame:
    """Return each true positive's events, numbered chronologically and matched on normalised source or destination address."""
    true_positives = derive_without_pushdown(
        get_latest_verdicts(verdicts).filter("verdict = 'true_positive'"),
        host=address_key("srcip"),
    )
    valid_cases = true_positives.filter("host IS NOT NULL")
    cases = materialize(
        select(valid_cases, "activity_date", case_ip="srcip", host=pack_key("host"))
    )

    case_dates = {
        day
        for (day,) in cases.selectExpr("CAST(activity_date AS STRING)")
        .distinct()
        .collect()
    }
    events = select(
        store.read(part for part in store.parts() if part["event_date"] in case_dates),
        "listener",
        "line_id",
        "event_time",
        "data_stream.dataset",
        "message",
        activity_date="event_date",
        source_ip="source.ip",
        destination_ip="destination.ip",
        # Files written by earlier releases lack the address key columns, so fall back to computing them.
        **{
            side: first_non_null(f"{side}_key", pack_key(address_key(f"{side}.ip")))
            for side in SIDES
        },
    )
    host_events = derive(
        events,
        host=f"explode(array(source, {case_when('NOT destination <=> source', 'destination')}))",
    )

    case_events = materialize(
        salted_inner_join(
            host_events, cases, ["host", "activity_date"], "line_id, event_time"
        )
    )
    minute_bucket = time_bucket_index("event_time", MINUTE)
    order_by = "event_time, listener, line_id"
    side = case(
        [("source = destination", "'both'"), ("source = host", "'source'")],
        "'destination'",
    )
    numbered_events = add_exclusive_prefix_sum(
        case_events, ["case_ip", "activity_date"], minute_bucket, order_by, "1"
    )
    return derive(numbered_events, position="before + 1", host_side=side).select(
        "case_ip",
        "activity_date",
        "listener",
        "line_id",
        "position",
        "event_time",
        "dataset",
        "host_side",
        "source_ip",
        "destination_ip",
        "message",
    )
