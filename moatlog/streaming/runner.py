"""Run a function on each micro-batch with a load ID that is stable across replays."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from moatlog.sources.landing import DEFAULT_BATCH_BYTES, stream_files
from moatlog.sources.managed import STREAM_PREFIX, Load
from moatlog.sources.storage import Storage
from moatlog.sources.tables import SESSION_LOGS_SCHEMA

# Retention period for files superseded by a stream, so that in-flight queries can finish reading them.
PURGE_GRACE_SECONDS = 3600


def stream_sessions(
    spark: SparkSession, path: str, max_bytes_per_batch: int = DEFAULT_BATCH_BYTES
) -> DataFrame:
    """Read session logs as a stream from a directory of Parquet files."""
    return stream_files(
        spark, path, "parquet", SESSION_LOGS_SCHEMA, max_bytes_per_batch
    )


def for_each_batch(
    stream_df: DataFrame,
    handler: Callable[[DataFrame, Load], None],
    checkpoint_dir: str,
    interval: str | None = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a streaming query that calls ``handler`` on each micro-batch.

    Spark replays interrupted batches, so ``handler`` must commit each batch with its ``Load`` to be idempotent.
    Loads are identified by the query ID in the checkpoint, so a stream restarted with an empty
    checkpoint is treated as new input rather than a replay.
    """
    storage = Storage(stream_df.sparkSession, checkpoint_dir)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        handler(
            batch_df,
            Load(
                STREAM_PREFIX + storage.read_json(f"{checkpoint_dir}/metadata")["id"],
                batch_id,
            ),
        )

    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    writer = (
        stream_df.writeStream.outputMode(output_mode)
        .foreachBatch(process_batch)
        .trigger(**trigger)
    )
    return writer.start(checkpointLocation=checkpoint_dir)
