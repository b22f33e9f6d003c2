"""Streaming ingestion into the log store and, optionally, a directory of bulk requests."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from moatlog.jobs.ingest import IngestJob
from moatlog.operators.documents import COLLECTOR_METADATA, to_documents
from moatlog.operators.frames import aggregate, derive, union_all
from moatlog.sources.exports import BULK_EXCLUDED_FIELDS, export_bulk
from moatlog.sources.landing import DEFAULT_BATCH_BYTES
from moatlog.sources.log_store import LogStore
from moatlog.sources.managed import Load
from moatlog.streaming.runner import for_each_batch


def stream_ingest(
    job: IngestJob,
    checkpoint_dir: str,
    bulk_dir: str | None = None,
    interval: str | None = None,
    max_bytes_per_batch: int = DEFAULT_BATCH_BYTES,
    after_batch: Callable[[LogStore], None] = lambda store: None,
) -> StreamingQuery:
    """Normalise log lines as they land in the job's feeds, skipping files already loaded by ``IngestJob.run``.

    Each micro-batch is parsed once. Bulk documents are built from the staged store files, and the store commits
    last, so a committed batch is present in both sinks and an uncommitted one is completed on restart.
    Use ``after_batch`` for work that can catch up after a missed call, such as updating the search indexes.
    """
    store = job.store
    listeners = sorted({product.listener for product in job.products})

    def process_batch(batch_df: DataFrame, load: Load) -> None:
        if not store.pending([load]):
            return
        files_by_feed = aggregate(
            batch_df.distinct(), ["feed"], files="collect_list(file)"
        ).collect()
        staged_parts, _ = job.stage_new(
            {job.feeds[feed_index]: files for feed_index, files in files_by_feed}
        )
        if bulk_dir is not None:
            events_df = store.read(
                staged_parts, store.written_columns(staged_parts)
            ).drop(*store.FILING_COLUMNS)
            export_bulk(
                to_documents(
                    events_df, listeners, COLLECTOR_METADATA + BULK_EXCLUDED_FIELDS
                ),
                bulk_dir,
                [load],
            )
        job.commit(staged_parts, [load])
        after_batch(store)

    feed_dfs = (
        derive(feed.watch(job.spark, max_bytes_per_batch), feed=str(i))
        for i, feed in enumerate(job.feeds)
    )
    return for_each_batch(union_all(feed_dfs), process_batch, checkpoint_dir, interval)
