"""Log store queries for the firewall traffic, threat and event dashboards."""

from __future__ import annotations

from datetime import datetime
from itertools import product

from pyspark.sql import DataFrame

from moatlog.functions.sql import is_in, case_when, quote
from moatlog.functions.times import utc_hour
from moatlog.operators.filters import ANY_VALUE, Terms, filter_streams, normalize_terms
from moatlog.operators.frames import aggregate, explode_variants, select
from moatlog.operators.session_logs import TRAFFIC_DATASETS
from moatlog.sources.log_store import LogStore

FIREWALL_PRODUCTS = ("fgt", "panos")

# Group-by expression for each panel.
PANELS = {
    "total": "CAST(NULL AS STRING)",
    "timeline": utc_hour("event_time"),
    "hostname": "stream.hostname",
    "subtype": "stream.subtype",
    "action": "event.action",
    "source": "source.ip",
    "destination": "destination.ip",
}


def build_dashboard_panels(
    store: LogStore, start: datetime, end: datetime, selectors: Terms
) -> DataFrame:
    """Aggregate hits, distinct destinations and traffic bytes per panel item, from ``start`` to ``end`` inclusive.

    ``selectors`` filter on ``listener``, device fields (such as ``observer.vendor``) and labels (such as
    ``stream.subtype``). Only the partitions for the selected listeners, log types and dates are read.
    """
    active_filters = normalize_terms(
        {name: values for name, values in selectors.items() if values != ANY_VALUE}
    )
    suffixes = (
        [f".{name}" for name in active_filters["stream.log_type"]]
        if "stream.log_type" in active_filters
        else ["", ".*"]
    )
    datasets = [
        listener + suffix
        for listener, suffix in product(
            active_filters.get("listener", FIREWALL_PRODUCTS), suffixes
        )
    ]
    events = store.scan(datasets, start, end).filter(
        f"event_time >= {quote(start)} AND event_time <= {quote(end)}"
    )

    keys = ["listener", "log_type", "direction"]
    logs = select(
        filter_streams(events, selectors),
        "listener",
        "stream.log_type",
        "stream.direction",
        bytes=case_when(
            is_in("dataset", TRAFFIC_DATASETS), "CAST(network.bytes AS DECIMAL(19))"
        ),
        **PANELS,
    )
    return aggregate(
        explode_variants(
            logs,
            [*keys, "destination", "bytes"],
            "panel",
            {name: {"item": name} for name in PANELS},
        ),
        [*keys, "panel", "item"],
        hits="count(*)",
        destinations="count(DISTINCT destination)",
        bytes="try_cast(coalesce(sum(bytes), 0) AS BIGINT)",
    )
