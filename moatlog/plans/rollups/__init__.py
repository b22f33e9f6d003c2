"""Plans that build and refresh the one-minute rollup tables."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from moatlog.functions.sql import quote
from moatlog.jobs.ingest import IngestJob
from moatlog.jobs.rollup_table import (
    LOOKBACK,
    REFRESH_INTERVAL,
    RollupTable,
    get_arrival_minute_range,
)
from moatlog.jobs.store_summaries import apply_backlog
from moatlog.jobs.stored_traffic import StoredTraffic
from moatlog.operators.frames import select
from moatlog.operators.lookups import Lookups
from moatlog.operators.rollups import (
    ADDRESS_ROLLUP,
    DIRECTION_ROLLUP,
    LOCALITY_ROLLUP,
    CONSTANT_COLUMNS,
    RollupSpec,
    pack_statistics,
)
from moatlog.plans.inputs import read_new_sessions, session_logs
from moatlog.sources.landing import standard_feeds
from moatlog.sources.storage import resolve_output_dir


def _update_rollup(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None,
    spec: RollupSpec,
    *lookup_tables: str,
) -> DataFrame:
    lookups = Lookups.load(spark, data_dir, "geo_ranges", *lookup_tables)
    table = RollupTable(
        spark, resolve_output_dir(spark, "rollup", output_dir), spec, lookups
    )
    table.accumulate(*read_new_sessions(spark, data_dir, table))
    return table.read()


def rollup_by_direction(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Aggregate forwarded traffic by minute, direction and 24 dimensions, partitioned by direction and month."""
    return pack_statistics(
        _update_rollup(spark, data_dir, output_dir, DIRECTION_ROLLUP), DIRECTION_ROLLUP
    )


def rollup_by_locality(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Aggregate forwarded traffic by minute for the four private/public locality pairs, partitioned by week."""
    rollup_df = _update_rollup(
        spark, data_dir, output_dir, LOCALITY_ROLLUP, "ip_protocols", "code_labels"
    )
    return pack_statistics(rollup_df, LOCALITY_ROLLUP, "week_start")


def rollup_from_log_store(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    lookup_dir: str | None = None,
    store_dir: str | None = None,
    rollup_dir: str | None = None,
) -> DataFrame:
    """Ingest new key/value firewall lines and incrementally update the direction rollup from the log store.

    The store and the rollup are written under ``output_dir`` unless ``store_dir`` or ``rollup_dir`` overrides
    the location. Dates modified by a backfill are recomputed.
    """
    base_dir = resolve_output_dir(spark, "logs", output_dir)
    lookups = Lookups.load(
        spark, lookup_dir or data_dir, "ip_protocols", "public_suffixes", "agent_rules"
    )
    store = IngestJob(
        spark,
        ["fgt"],
        standard_feeds(data_dir, ["fgt"]),
        store_dir or f"{base_dir}/store",
        lookups,
    ).run()
    geo_lookups = Lookups.load(spark, lookup_dir or data_dir, "geo_ranges")
    table = RollupTable(
        spark, rollup_dir or f"{base_dir}/rollup", DIRECTION_ROLLUP, geo_lookups
    )
    traffic = StoredTraffic(store, ["fgt.traffic"])
    apply_backlog(
        table,
        traffic,
        traffic.backlog(table, lambda part: ("fgt.traffic", part["day"])),
    )
    return pack_statistics(table.read(), DIRECTION_ROLLUP)


def enrich_rollup(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Aggregate sessions by minute and address, with countries for all four IPs, partitioned by direction and month."""
    rollup_df = _update_rollup(spark, data_dir, output_dir, ADDRESS_ROLLUP)
    country_exprs = [
        f"{name}.country_iso_code AS {name.replace('location', 'country')}"
        for name in ADDRESS_ROLLUP.located
    ]
    return select(
        rollup_df,
        *ADDRESS_ROLLUP.keys,
        "sessions",
        *country_exprs,
        "related_ips",
        *CONSTANT_COLUMNS,
        "month_start",
    )


def refresh_rollup_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Recompute and upsert the direction rollup's last five minutes, up to the latest arrival; older minutes are final.

    An empty table is first bootstrapped to the state the previous run would have produced.
    """
    sessions = session_logs(spark, data_dir)
    table = RollupTable(
        spark, resolve_output_dir(spark, "rollup", output_dir), DIRECTION_ROLLUP
    )
    if arrival_range := get_arrival_minute_range(sessions):
        now = arrival_range[-1]
        if not table.parts():
            previous_run = now - REFRESH_INTERVAL
            prior_sessions = sessions.filter(f"received_at < {quote(previous_run)}")
            table.upsert(prior_sessions, final_before=previous_run - LOOKBACK)
        table.refresh(sessions, now)
    return pack_statistics(table.read(), DIRECTION_ROLLUP)


def refresh_locality_rollup(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the first locality rollup refresh scheduled after the latest arrival as a standalone batch job.

    ``output_dir`` can be shared with ``stream_locality_rollup`` while that stream is stopped. An empty table is
    first bootstrapped with all sessions received up to the previous refresh.
    """
    sessions = session_logs(spark, data_dir)
    lookups = Lookups.load(spark, data_dir, "ip_protocols", "code_labels", "geo_ranges")
    table = RollupTable(
        spark,
        f"{resolve_output_dir(spark, 'rollup', output_dir)}/rollup",
        LOCALITY_ROLLUP,
        lookups,
    )
    if arrival_range := get_arrival_minute_range(sessions):
        previous_run = (
            arrival_range[-1]
            - timedelta(seconds=arrival_range[-1].timestamp()) % REFRESH_INTERVAL
        )
        if not table.parts():
            table.upsert(
                sessions.filter(f"received_at <= {quote(previous_run)}"),
                final_before=previous_run - LOOKBACK,
            )
        table.refresh(sessions, previous_run + REFRESH_INTERVAL)
    return pack_statistics(table.read(), LOCALITY_ROLLUP, "week_start")
