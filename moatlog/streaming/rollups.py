"""Incrementally update per-minute aggregates from streaming session logs."""

from __future__ import annotations

from collections.abc import Callable
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from moatlog.functions.sql import quote
from moatlog.functions.times import MINUTE, period_start, utc_date
from moatlog.jobs.rollup_table import (
    LOOKBACK,
    RollupTable,
    get_arrival_minute_range,
    get_minute_range,
)
from moatlog.operators.filters import filter_time
from moatlog.operators.frames import aggregate, derive
from moatlog.operators.sessions import METRICS, MINUTE_START, with_direction
from moatlog.sources.managed import Load, ManagedTable
from moatlog.streaming.runner import PURGE_GRACE_SECONDS, for_each_batch


def stream_rollup(
    sessions: DataFrame,
    table: RollupTable,
    checkpoint_dir: str,
    lookback: timedelta = LOOKBACK,
    refresh_every: timedelta = timedelta(minutes=1),
    interval: str | None = None,
    read_landed: Callable[[], DataFrame] | None = None,
) -> StreamingQuery:
    """Update the rollup table as if its ``lookback`` window were refreshed at each multiple of ``refresh_every``.

    A log is included if the collector received it by the last refresh that covers its minute.
    No watermark is used: one device clock running ahead would close the windows of every device, and the
    result would depend on file order. Lateness is instead determined by each row's event time and arrival
    time, and open windows are stored in the table, so the stream is stateless.

    A standalone batch refresh may have counted logs that the stream has not read yet. To avoid double counting,
    minutes up to that refresh are recomputed from ``read_landed``, and only later ones are updated incrementally.
    """
    lookback_end = f"timestamp_seconds(unix_seconds({MINUTE_START}) + {int(lookback.total_seconds())})"
    is_on_time = f"received_at <= {period_start(lookback_end, int(refresh_every.total_seconds()))}"

    def recompute_minutes(logs_df: DataFrame) -> None:
        if bounds := get_minute_range(logs_df, "ts"):
            if read_landed is None:
                raise ValueError(
                    f"{table.root} was refreshed outside the stream, which now needs read_landed"
                )
            table.upsert(
                filter_time(read_landed().filter(is_on_time), *bounds, "ts"),
                bounds[0],
                bounds[0],
            )

    def merge_batch(batch_df: DataFrame, load: Load) -> None:
        if not table.pending([load]):
            return
        if recomputed_through := table.recomputed_through():
            recompute_minutes(
                batch_df.filter(f"{MINUTE_START} <= {quote(recomputed_through)}")
            )
            batch_df = batch_df.filter(f"{MINUTE_START} > {quote(recomputed_through)}")
        if arrival_range := get_arrival_minute_range(batch_df):
            table.accumulate(
                batch_df, [load], *(minute - lookback for minute in arrival_range)
            )
        table.purge(PURGE_GRACE_SECONDS)

    return for_each_batch(
        sessions.filter(is_on_time), merge_batch, checkpoint_dir, interval
    )


class LiveTraffic(ManagedTable):
    """Session, byte and risk totals by arrival minute, firewall, direction and action, for live dashboards.

    Each micro-batch's totals are added to the stored totals, so late-arriving files are always counted.
    """

    _KEYS = ("minute_start", "devname", "direction", "action", "received_date")

    def __init__(self, spark: SparkSession, root: str):
        schema = (
            "minute_start TIMESTAMP, devname STRING, direction STRING, action STRING,"
            " sessions BIGINT, bytes BIGINT, risk_score BIGINT, received_date DATE"
        )
        super().__init__(spark, root, schema, ["received_date"])

    def follow(
        self, sessions: DataFrame, checkpoint_dir: str, interval: str | None = None
    ) -> StreamingQuery:
        time_cols = {
            "minute_start": period_start("received_at", MINUTE),
            "received_date": utc_date("received_at"),
        }
        traffic_df = derive(with_direction(sessions), **time_cols).select(
            *self._KEYS, "sentbyte", "rcvdbyte", "crscore"
        )
        return for_each_batch(traffic_df, self._add, checkpoint_dir, interval)

    def _add(self, batch_df: DataFrame, load: Load) -> None:
        sums = {name: f"sum({name})" for name in METRICS}
        self.merge(
            aggregate(batch_df, self._KEYS, **METRICS),
            lambda df: aggregate(df, self._KEYS, **sums),
            [load],
        )
        self.purge(PURGE_GRACE_SECONDS)
