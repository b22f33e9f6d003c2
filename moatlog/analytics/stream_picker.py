"""Query the log store for a dashboard's cascading filter options and the streams that match the selections."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from moatlog.analytics.panels import FIREWALL_PRODUCTS
from moatlog.analytics.streams import count_streams
from moatlog.functions.sql import all_of, is_in, quote
from moatlog.operators.filters import ANY_VALUE, filter_streams
from moatlog.operators.frames import aggregate, derive, materialize, union_all
from moatlog.operators.ranking import DEFAULT_TOP_K, top_k
from moatlog.sources.log_store import LogStore, listener_dataset_patterns

STREAM_LABELS = (
    "hostname",
    "device_name",
    "virtual_domain",
    "log_type",
    "subtype",
    "policytype",
    "logid",
    "direction",
)
# Each stage maps filter names to labels. A filter counts only logs that match the selections of earlier stages.
FILTER_STAGES = (
    {"firewall": "hostname"},
    {"vdom": "virtual_domain"},
    {"subtype": "subtype", "direction": "direction"},
)


@dataclass(frozen=True)
class TopValues:
    """Selects a filter's top ``count`` options, as a dashboard does by default before the user makes a selection."""

    count: int


def build_stream_filters(
    store: LogStore,
    selections: Mapping[str, str | Sequence[str] | TopValues],
    start: datetime | None = None,
    end: datetime | None = None,
    listeners: Sequence[str] = FIREWALL_PRODUCTS,
    k: int = DEFAULT_TOP_K,
) -> DataFrame:
    """Return each filter's ``k`` most frequent values per listener, ranked in ``place``, plus the 'streams' panel.

    ``selections`` maps filter names to selected values. A filter that is omitted or set to ``ANY_VALUE`` matches
    all logs. Only the labels of events from ``start`` to ``end`` inclusive are read, in a single scan.
    """
    if unknown := selections.keys() - {
        filter_name for stage in FILTER_STAGES for filter_name in stage
    }:
        raise ValueError(f"there are no filter boxes {sorted(unknown)}")
    time_bounds = [
        f"event_time {op} {quote(timestamp)}"
        for op, timestamp in ((">=", start), ("<=", end))
        if timestamp
    ]
    predicate = all_of([is_in("listener", listeners), *time_bounds])
    events = store.scan(listener_dataset_patterns(listeners), start, end).filter(
        predicate
    )
    streams = materialize(
        count_streams(
            events,
            {
                "listener": "listener",
                **{name: f"stream.{name}" for name in STREAM_LABELS},
            },
        )
    )

    panels = {}
    for stage in FILTER_STAGES:
        for filter_name, label in stage.items():
            totals = aggregate(
                streams.filter(f"{label} IS NOT NULL"),
                ["listener", label],
                hits="sum(hits)",
            )
            panels[filter_name] = top_k(
                totals, f"hits DESC, {label}", k, per=["listener"]
            )
        for filter_name, label in stage.items():
            selection = selections.get(filter_name, ANY_VALUE)
            if isinstance(selection, TopValues):
                top_values = panels[filter_name].filter(f"place <= {selection.count}")
                streams = streams.join(
                    broadcast(top_values), ["listener", label], "left_semi"
                )
            else:
                streams = filter_streams(streams, {label: selection})
    panel_dfs = (
        derive(df, panel=quote(name))
        for name, df in {**panels, "streams": streams}.items()
    )
    return union_all(panel_dfs).select(
        "listener", "panel", *STREAM_LABELS, "place", "hits"
    )
