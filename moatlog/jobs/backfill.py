"""Reprocess stored events after a setting or lookup table changes, without rereading the landed files."""

from __future__ import annotations

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from datetime import date, datetime, time
from itertools import batched

from pyspark import inheritable_thread_target
from pyspark.sql.types import StructType

from moatlog.functions.sql import identifier, is_in
from moatlog.jobs.compaction import swap_parts
from moatlog.jobs.ingest import PARALLEL_JOBS, stage_lines
from moatlog.operators.frames import select
from moatlog.operators.lookups import Lookups
from moatlog.operators.typed_fields import TYPED_COLUMNS, add_typed_fields
from moatlog.products import select_products
from moatlog.products.mapping import Product
from moatlog.settings import IngestSettings
from moatlog.sources.log_store import (
    LogStore,
    scan_predicate,
    listener_dataset_patterns,
)
from moatlog.sources.managed import Part

DAYS_PER_COMMIT = 7


def backfill(
    store: LogStore,
    start_date: date,
    end_date: date,
    lookups: Lookups,
    settings: IngestSettings,
    datasets: Sequence[str] = ("*",),
    days_per_commit: int = DAYS_PER_COMMIT,
) -> None:
    """Reprocess the events from ``start_date`` to ``end_date`` (inclusive) with the given lookups and settings.

    Dates are replaced in batches. Each batch is committed atomically and only if its row count is unchanged, so an
    interrupted run is safe to retry. An event whose date changes under the new settings is appended to its new date
    partition without rewriting the files there. Events keep their ``load_id``, so downstream tables do not
    double-count them, and ``LogStore.changes`` tells those tables which dates to recompute.
    """
    parts_by_date: dict[str, list[Part]] = {}
    parts = store.parts_of(
        datasets,
        datetime.combine(start_date, time()),
        datetime.combine(end_date, time()),
    )
    for part in store.parts_where(scan_predicate(datasets, None, None), parts):
        parts_by_date.setdefault(part["event_date"], []).append(part)
    for batch in batched(sorted(parts_by_date), days_per_commit):
        old_parts = [part for day in batch for part in parts_by_date[day]]
        swap_parts(store, old_parts, _reprocess(store, old_parts, lookups, settings))


def _reprocess(
    store: LogStore, parts: Sequence[Part], lookups: Lookups, settings: IngestSettings
) -> list[Part]:
    lines = select(
        store.read(parts),
        "listener",
        "line_id",
        "origin.file",
        "origin.byte_offset",
        "load_id",
        received_at="event.created",
        peer="log.source.address",
        value="concat(origin.header, coalesce(message, ''))",
        stored_as="origin.product",
    )
    product_names = {name for (name,) in lines.select("stored_as").distinct().collect()}
    if None in product_names:
        raise ValueError(
            f"{store.root} holds events without their origin, which only their landed files can replace"
        )
    products_by_listener: dict[str, list[Product]] = {}
    for product in select_products(product_names):
        products_by_listener.setdefault(product.listener, []).append(product)
    thread_target = inheritable_thread_target(store.spark)
    futures = []
    with ThreadPoolExecutor(PARALLEL_JOBS) as pool:
        for products in products_by_listener.values():
            listener_lines = lines.filter(
                is_in("stored_as", [product.name for product in products])
            ).drop("stored_as")
            futures.append(
                pool.submit(
                    thread_target(stage_lines),
                    store,
                    listener_lines,
                    products,
                    lookups,
                    settings,
                )
            )
    return [part for future in futures for part in future.result()]


def find_untyped_parts(
    store: LogStore, parts: Sequence[Part], datasets: Sequence[str]
) -> list[Part]:
    """Return the ``parts`` that contain events of the given datasets stored without typed fields."""
    schema = StructType.fromDDL(
        "data_stream STRUCT<dataset: STRING>, typed STRUCT<malformed: INT>"
    )
    return store.parts_where(
        f"typed.malformed IS NULL AND {scan_predicate(datasets, None, None)}",
        parts,
        schema,
    )


def type_stored_fields(
    store: LogStore, listeners: Sequence[str], lookups: Lookups
) -> None:
    """Backfill missing typed fields for these listeners from the stored vendor fields. Other columns are unchanged."""
    datasets = listener_dataset_patterns(listeners)
    if untyped_parts := find_untyped_parts(store, store.parts_of(datasets), datasets):
        events = store.read(untyped_parts, store.written_columns(untyped_parts)).drop(
            *TYPED_COLUMNS
        )
        typed_df = add_typed_fields(events, lookups.field_types, listeners)
        output_df = select(
            typed_df, *map(identifier, [*events.columns, *TYPED_COLUMNS])
        )
        swap_parts(store, untyped_parts, store.stage(output_df, store.ORDER))
