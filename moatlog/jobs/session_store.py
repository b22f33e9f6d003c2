"""Storage for session logs as typed vendor fields, read by dashboards and detections."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import date
from itertools import groupby

from pyspark.sql import DataFrame, SparkSession

from moatlog.functions.sql import quote, struct
from moatlog.functions.times import utc_date
from moatlog.jobs.compaction import TARGET_FILE_BYTES, compact
from moatlog.operators.frames import derive
from moatlog.operators.sessions import EVENT_DATE
from moatlog.session import tuned
from moatlog.sources.managed import Load, ManagedTable
from moatlog.sources.tables import SESSION_LOGS_SCHEMA

# Logs arrive roughly in order, so each task writes to few partitions. Keeping a writer open per partition avoids
# sorting and spilling. If a task exceeds this limit, Spark sorts only the remaining rows.
_UNSORTED_WRITE_CONF = {"spark.sql.maxConcurrentOutputFileWriters": "32"}
# Each open writer buffers a row group in memory.
_SMALL_ROW_GROUP_OPTIONS = {"parquet.block.size": str(16 * 2**20)}


class SessionStore(ManagedTable):
    """Session logs partitioned by event date and, until that date is compacted, by arrival date."""

    ORDER = ("devname", "vd", "subtype", "policytype", "logid", "ts")

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(
            spark,
            root,
            f"{SESSION_LOGS_SCHEMA}, event_date DATE, arrival STRING",
            ("event_date", "arrival"),
        )

    def append(self, sessions: DataFrame, loads: Sequence[Load]) -> None:
        """Append logs without shuffling or sorting, unless their ``loads`` are already committed."""
        if self.pending(loads):
            output_df = derive(
                sessions,
                event_date=EVENT_DATE,
                arrival=f"CAST({utc_date('received_at')} AS STRING)",
            )
            with tuned(output_df.sparkSession, _UNSORTED_WRITE_CONF):
                self.commit(
                    self.stage(output_df, **_SMALL_ROW_GROUP_OPTIONS), loads=loads
                )

    def on_dates(self, date_filter: Callable[[str], bool]) -> DataFrame:
        return self.read(
            part for part in self.parts() if date_filter(part["event_date"])
        )

    def latest_arrival(self) -> date | None:
        return self.read().selectExpr(utc_date("max(received_at)")).first()[0]

    def compact_before(
        self, cutoff_date: date, target_bytes: int = TARGET_FILE_BYTES
    ) -> None:
        """Compact the partitions before ``cutoff_date``, sorting by stream labels and time. Later ones are unchanged."""
        parts_to_compact = [
            part
            for part in self.parts()
            if part["event_date"] < cutoff_date.isoformat()
        ]
        compact(
            self,
            parts_to_compact,
            self.ORDER,
            merged_folders=["arrival"],
            target_bytes=target_bytes,
        )

    def file_counts(self, output_col: str) -> DataFrame:
        """Return the current number of data files per ``event_date``."""
        parts_by_date = groupby(
            sorted(self.parts(), key=lambda part: part.partition),
            lambda part: part["event_date"],
        )
        rows_sql = ", ".join(
            struct({"event_date": quote(day), output_col: str(self.usage(parts)[0])})
            for day, parts in parts_by_date
        )
        return self.spark.sql(
            f"SELECT inline(CAST(array({rows_sql}) AS ARRAY<STRUCT<event_date: DATE, {output_col}: BIGINT>>))"
        )
