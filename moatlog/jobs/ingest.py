"""Ingest landed files of raw log lines into the log store."""

from __future__ import annotations

from collections.abc import Collection, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import ExitStack, contextmanager

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from moatlog.functions.addresses import pack_key
from moatlog.functions.payloads import parse_json_variant
from moatlog.functions.sql import any_of, is_in, case_when, quote, struct
from moatlog.functions.times import utc_date
from moatlog.jobs.load_report import LoadReport, build_failure_conditions
from moatlog.operators.enrich import SIDES
from moatlog.operators.frames import (
    aggregate,
    derive,
    derive_missing,
    materialize,
    select,
)
from moatlog.operators.lookups import Lookups
from moatlog.operators.normalize import normalize
from moatlog.operators.parsing import (
    FAILURE_CONDITIONS,
    JSON_LISTENERS,
    LISTENERS,
    add_event_date,
    tag_failures,
)
from moatlog.operators.skew import repartition_by_weight
from moatlog.products import select_products
from moatlog.products.mapping import UNKNOWN, Product
from moatlog.settings import DEFAULT_SETTINGS, IngestSettings
from moatlog.sources.landing import Feed, make_file_load
from moatlog.sources.log_store import LogStore
from moatlog.sources.managed import STREAM_PREFIX, Load, Part
from moatlog.sources.storage import Storage

# Approximate limit on event data per task, since each task sorts its events before writing them.
EVENT_BYTES_PER_TASK = 256 * 2**20
# Minimum line count at which a listener in a mixed feed justifies the planning overhead of a separate job.
BUSY_LISTENER_LINES = 50_000
PARALLEL_JOBS = 6

# Large enough that two dates rarely hash to the same shuffle partition.
_DATE_PARTITIONS = 1024
# In memory, an event holds its raw line, its parsed fields, and slots for on the order of a hundred common fields.
_ESTIMATED_EVENT_BYTES = "2500L + 3L * coalesce(octet_length(value), 0)"
_SAMPLED_LINES_PER_TASK = 500
_EPOCH_DAY = "coalesce(unix_date(event_date), 0)"


class IngestJob:
    """Normalizes log lines of the selected products from the given feeds into a single log store.

    The constructor runs all validation that does not require reading logs, and writes nothing.
    """

    def __init__(
        self,
        spark: SparkSession,
        products: Sequence[str],
        feeds: Sequence[Feed],
        store_dir: str,
        lookups: Lookups,
        settings: IngestSettings = DEFAULT_SETTINGS,
    ):
        self.spark = spark
        self.products = select_products(products)
        self.feeds = [feed for feed in feeds if self.products_of(feed)]
        self.lookups = lookups
        self.settings = settings
        self._check(store_dir)
        self.store = LogStore(spark, store_dir)

    def _check(self, store_dir: str) -> None:
        if not self.products:
            raise ValueError("no products to ingest")
        if not store_dir:
            raise ValueError("no store folder")
        covered_products = {
            product.name for feed in self.feeds for product in self.products_of(feed)
        }
        if missing_products := [
            product.name
            for product in self.products
            if product.name not in covered_products
        ]:
            raise ValueError(f"no feed carries {missing_products}")
        if (
            "panos" in covered_products or self.settings.typed_fields
        ) and self.lookups.field_catalog is None:
            raise ValueError(
                "panos and typed fields need the lookup table field_catalog"
            )
        folders = [
            f"{path.rstrip('/')}/"
            for path in (store_dir, *(feed.path for feed in self.feeds))
        ]
        for index, folder in enumerate(folders):
            if any(
                folder.startswith(other) or other.startswith(folder)
                for other in folders[:index]
            ):
                raise ValueError(f"{folder} overlaps the store or another feed")
        for feed in self.feeds:
            if not Storage(self.spark, feed.path).exists(feed.path):
                raise ValueError(f"the feed {feed.path} does not exist")

    def products_of(self, feed: Feed) -> list[Product]:
        listener = feed.listener if feed.listener in (None, *LISTENERS) else UNKNOWN
        return [
            product for product in self.products if listener in (None, product.listener)
        ]

    def run(self) -> LogStore:
        """Ingest new data and commit it atomically. The store tracks loads per (file, product) pair."""
        if any(
            source.startswith(STREAM_PREFIX) for source in self.store.loaded_sources()
        ):
            raise ValueError(
                f"{self.store.root} is fed by a stream, whose checkpoint alone knows what is loaded"
            )
        parts, loads = self.stage_new(
            {feed: feed.read(self.spark).inputFiles() for feed in self.feeds}
        )
        if loads:
            self.commit(parts, loads)
        return self.store

    def commit(self, staged_parts: Sequence[Part], loads: Sequence[Load]) -> None:
        """Commit the staged parts. The load report is written first so that it always covers every stored line."""
        LoadReport(self.store).record(staged_parts)
        self.store.commit(staged_parts, loads=loads)

    def stage_new(
        self, files_by_feed: Mapping[Feed, Sequence[str]]
    ) -> tuple[list[Part], list[Load]]:
        """Stage the data in these files that has not been loaded yet, processing all feeds concurrently."""
        batches = [
            (feed, *batch)
            for feed, files in files_by_feed.items()
            for batch in self._unloaded(feed, files).items()
        ]
        thread_target, futures = inheritable_thread_target(self.spark), []
        with ExitStack() as stack, ThreadPoolExecutor(PARALLEL_JOBS) as pool:
            for feed, products, files in batches:
                lines, skimmed = feed.read_traced(self.spark, files), feed.skim(
                    self.spark, files
                )
                groups = (
                    _group_products(lines, products)
                    if feed.format == "parquet"
                    else [products]
                )
                if len(groups) > 1:
                    skimmed, _ = stack.enter_context(_sample_by_size(skimmed))
                futures += (
                    pool.submit(
                        thread_target(stage_lines),
                        self.store,
                        lines,
                        group,
                        self.lookups,
                        self.settings,
                        skimmed,
                    )
                    for group in groups
                )
        loads = [
            make_file_load(uri, product.name)
            for _, products, uris in batches
            for uri in uris
            for product in products
        ]
        return [part for future in futures for part in future.result()], loads

    def _unloaded(
        self, feed: Feed, files: Sequence[str]
    ) -> dict[tuple[Product, ...], list[str]]:
        """Group files by the products that have not been loaded from them yet."""
        products = self.products_of(feed)
        pending = set(
            self.store.pending(
                make_file_load(uri, product.name)
                for uri in files
                for product in products
            )
        )
        groups: dict[tuple[Product, ...], list[str]] = {}
        for uri in sorted(files):
            if missing := tuple(
                product
                for product in products
                if make_file_load(uri, product.name) in pending
            ):
                groups.setdefault(missing, []).append(uri)
        return groups


def _group_products(
    lines: DataFrame, products: Sequence[Product]
) -> list[Sequence[Product]]:
    """Group products into normalization jobs: one per high-volume listener, and one for all other listeners present.

    Every line in a job incurs the field and lookup cost of all the job's products, whereas counting lines per
    listener only scans one small column.
    """
    conditions = {product.listener: product.listens for product in products}
    if len(conditions) == 1:
        return [products]
    counts = dict(
        zip(
            conditions,
            lines.selectExpr(
                *(f"count_if({condition})" for condition in conditions.values())
            ).first(),
        )
    )
    groups: dict[str | None, list[Product]] = {}
    for product in products:
        if count := counts[product.listener]:
            groups.setdefault(
                product.listener if count >= BUSY_LISTENER_LINES else None, []
            ).append(product)
    return list(groups.values())


def stage_lines(
    store: LogStore,
    lines: DataFrame,
    products: Sequence[Product],
    lookups: Lookups,
    settings: IngestSettings = DEFAULT_SETTINGS,
    skimmed: DataFrame | None = None,
) -> list[Part]:
    """Normalize and stage raw lines that have ``file`` and ``byte_offset`` columns and, optionally, ``load_id``.

    Lines are repartitioned by date before normalization, while they are a fraction of their size as events. If the
    join with a large geolocation table would shuffle them again, they are repartitioned after normalization instead.
    Task sizes are estimated from ``skimmed`` if given: the same lines as read by ``Feed.skim``, or a weighted sample.
    """
    listeners = {product.listener for product in products}
    origin = {
        "product": "product",
        "file": "file",
        "byte_offset": "byte_offset",
        "header": "header_text",
    }
    extra_columns = {"origin": struct(origin)}
    if listeners.intersection(JSON_LISTENERS):
        extra_columns["json"] = case_when(
            is_in("listener", JSON_LISTENERS), parse_json_variant("message")
        )
    if "load_id" in lines.columns:
        extra_columns["load_id"] = "load_id"
    for side in SIDES:
        if any(f"{side}.ip" in product.sources for product in products):
            extra_columns[f"{side}_key"] = pack_key(f"{side}_key")
    is_candidate = any_of(product.candidates for product in products)
    candidates = lines.filter(is_candidate)
    bytes_by_day = _event_bytes_by_day(
        candidates if skimmed is None else skimmed.filter(is_candidate),
        listeners,
        settings,
    )
    # Assign row IDs at read time: after a lookup's shuffle, a retried task could see the rows in a different order.
    numbered_df = derive(candidates, serial="monotonically_increasing_id()")
    if lookups.locating_shuffles:
        extra_columns |= {"serial": "serial", "event_date": utc_date("event_time")}
        return store.stage_events(
            _repartition_by_date(
                normalize(numbered_df, products, lookups, settings, **extra_columns),
                bytes_by_day,
            )
        )
    repartitioned_df = _repartition_by_date(
        add_event_date(numbered_df, listeners, settings), bytes_by_day
    )
    return store.stage_events(
        normalize(repartitioned_df, products, lookups, settings, **extra_columns)
    )


@contextmanager
def _sample_by_size(lines: DataFrame) -> Iterator[tuple[DataFrame, float]]:
    """Yield a cached sample of the lines, weighted by ``event_bytes``, and its total weight, using a single scan.

    Sampling probability is proportional to line size, so rare very large lines are not missed. Resampling a sample
    returns it unchanged.
    """
    bytes_per_sample = quote(EVENT_BYTES_PER_TASK / _SAMPLED_LINES_PER_TASK)
    sampled_lines = derive_missing(lines, event_bytes=_ESTIMATED_EVENT_BYTES).filter(
        f"rand(0) * {bytes_per_sample} < event_bytes"
    )
    sample_df = select(
        sampled_lines,
        "listener",
        "received_at",
        "value",
        event_bytes=f"greatest(event_bytes, {bytes_per_sample})",
    ).persist()
    try:
        yield sample_df, sample_df.selectExpr("sum(event_bytes)").first()[0] or 0
    finally:
        sample_df.unpersist()


def _event_bytes_by_day(
    lines: DataFrame, listeners: Collection[str], settings: IngestSettings
) -> dict[int, float]:
    """Estimate in-memory event bytes per epoch day from a sample. Return an empty dict if all events fit in one task."""
    with _sample_by_size(lines) as (sample_df, total_bytes):
        if total_bytes <= EVENT_BYTES_PER_TASK:
            return {}
        dated_df = derive(
            add_event_date(sample_df, listeners, settings), day=_EPOCH_DAY
        )
        return dict(aggregate(dated_df, ["day"], size="sum(event_bytes)").collect())


def _repartition_by_date(df: DataFrame, bytes_by_day: Mapping[int, float]) -> DataFrame:
    """Repartition by event date so that late-arriving lines don't make every task write small files to many dates.

    Adaptive query execution only sees compressed lines, which grow about 20x as events, so it is only used for small
    loads. Skewed dates are salted with ``serial``, which also spreads duplicate lines with identical or missing IDs.
    """
    if not bytes_by_day:
        return df.hint("rebalance", _DATE_PARTITIONS, "event_date").drop(
            "event_date", "serial"
        )
    return repartition_by_weight(
        df, _EPOCH_DAY, bytes_by_day, EVENT_BYTES_PER_TASK, "serial"
    ).drop("event_date", "serial")


def quarantine_failures(parsed_df: DataFrame, folder: str) -> DataFrame:
    """Write lines with parse failures to a new folder, and return failure counts per listener and sender."""
    # Valid lines are pre-aggregated into counts before any shuffle or write, so one parsing pass serves both outputs.
    tagged_df = derive(
        tag_failures(parsed_df),
        line=case_when("tags IS NOT NULL", "struct(line_id, received_at, value)"),
    )
    counts_df = materialize(
        aggregate(
            tagged_df,
            ["listener", "peer", "time_source", "tags", "line"],
            copies="count(*)",
        )
    )
    failed_df = counts_df.filter("line IS NOT NULL").select(
        "listener", "peer", "tags", "line.*", "copies"
    )
    failed_df.write.parquet(folder)

    conditions = build_failure_conditions(FAILURE_CONDITIONS, "time_source")
    return aggregate(
        counts_df,
        ["listener", "peer"],
        **{
            name: f"sum(IF({condition}, copies, 0))"
            for name, condition in conditions.items()
        },
    )
