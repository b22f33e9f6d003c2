"""Readers for a syslog collector's landing zone, with incremental loading of new files."""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable, Collection, Iterable, Sequence
from dataclasses import dataclass
from typing import NamedTuple, Protocol
from urllib.parse import unquote, urlsplit

from pyspark.sql import DataFrame, SparkSession

from moatlog.functions.sql import regex_extract, first_non_null, quote
from moatlog.functions.times import utc_midnight
from moatlog.operators.frames import select, union_all
from moatlog.operators.skew import add_exclusive_prefix_sum
from moatlog.sources.managed import Load
from moatlog.sources.storage import Storage
from moatlog.sources.tables import (
    MIXED_RAW_LINES_SCHEMA,
    RAW_LINES_SCHEMA,
    SESSION_LOGS_SCHEMA,
    table_path,
)

FORMATS = ("parquet", "json", "text")
DEFAULT_BATCH_BYTES = 64 * 2**30

_LAST_DATE_PATTERN = r".*(\d{4}-\d\d-\d\d)"
_TEXT_LINE_EXPR = "IF(endswith(value, '\\r'), left(value, length(value) - 1), value)"


class LoadTracker(Protocol):
    """A table or export folder that tracks which loads it has committed."""

    def pending(self, loads: Iterable[Load]) -> list[Load]: ...


class IncrementalBatch(NamedTuple):
    """The ``rows`` read from a set of files, and the ``loads`` that identify those files."""

    rows: DataFrame
    loads: list[Load]


def make_file_load(uri: str, purpose: str = "") -> Load:
    return Load(
        hashlib.blake2b(
            f"{purpose} {urlsplit(uri).geturl()}".encode(), digest_size=12
        ).hexdigest()
    )


def read_new_files(
    tracker: LoadTracker, *readers: Callable[[Sequence[str]], DataFrame]
) -> IncrementalBatch:
    """Read the files that ``tracker`` has not loaded yet. Each reader takes a list of files; empty means all."""
    dfs, loads = [], []
    for read in readers:
        source_df = read(())
        uri_by_load = {make_file_load(uri): uri for uri in source_df.inputFiles()}
        pending = tracker.pending(uri_by_load)
        dfs.append(
            read([uri_by_load[load] for load in pending])
            if pending
            else source_df.limit(0)
        )
        loads += pending
    return IncrementalBatch(union_all(dfs), loads)


def read_new_session_logs(
    spark: SparkSession, path: str, tracker: LoadTracker
) -> IncrementalBatch:
    return read_new_files(
        tracker,
        lambda files: read_files(spark, path, "parquet", SESSION_LOGS_SCHEMA, files),
    )


def read_files(
    spark: SparkSession,
    path: str,
    file_format: str,
    schema: str,
    files: Sequence[str] = (),
) -> DataFrame:
    """Read all files currently at ``path``, or only ``files``, a subset of its ``inputFiles()``."""
    patterns = [re.sub(r"[][{}*?\\]", r"\\\g<0>", unquote(uri)) for uri in files]
    # Byte offsets can only be computed from line lengths if the line separator is fixed.
    options = {"lineSep": "\n"} if file_format == "text" else {}
    return spark.read.load(patterns or path, file_format, schema, **options)


def stream_files(
    spark: SparkSession,
    path: str,
    file_format: str,
    schema: str,
    max_bytes_per_batch: int,
) -> DataFrame:
    """Stream files as they arrive, in micro-batches of bounded size regardless of the backlog."""
    if Storage(spark, path).is_file(path):
        # The file source requires a directory or a glob, so a single file is passed as a glob.
        folder, _, name = path.rpartition("/")
        path = f"{folder}/{{{name}}}"
    return spark.readStream.load(
        path, file_format, schema, maxBytesPerTrigger=max_bytes_per_batch
    )


@dataclass(frozen=True)
class Feed:
    """A file or directory of raw log lines.

    Attributes:
        path: The landing path. Files must be written atomically and never modified afterwards.
        listener: The listener that received all lines, or None if the rows have a ``listener`` column.
        format: Parquet or JSON records with ``line_id``, ``received_at``, ``peer`` and ``value``; or
            plain text, where ``peer`` is null and ``line_id`` is derived from the file path and byte offset.
        dated_paths: For plain text, set ``received_at`` to midnight UTC of the last yyyy-MM-dd in the file path.
            If false, or if the path has no such date, the file's modification time is used.
    """

    path: str
    listener: str | None = None
    format: str = "parquet"
    dated_paths: bool = False

    def __post_init__(self) -> None:
        if self.format not in FORMATS:
            raise ValueError(
                f"a feed's format is one of {FORMATS}, got {self.format!r}"
            )
        if self.format == "text" and self.listener is None:
            raise ValueError(f"the text feed {self.path} must name its listener")

    def read(self, spark: SparkSession, files: Sequence[str] = ()) -> DataFrame:
        return self.read_traced(spark, files).drop("file", "byte_offset")

    def read_traced(self, spark: SparkSession, files: Sequence[str] = ()) -> DataFrame:
        """Read lines with their lineage: the source ``file`` and, for plain text, the ``byte_offset``."""
        raw_df = read_files(spark, self.path, self.format, self._schema, files)
        if self.format == "text":
            lines = self._placed_lines(raw_df)
        else:
            lines = select(
                raw_df,
                "*",
                file="_metadata.file_path",
                byte_offset="CAST(NULL AS BIGINT)",
            )
        return select(
            lines,
            self._listener,
            "line_id",
            "received_at",
            "peer",
            "value",
            "file",
            "byte_offset",
        )

    def skim(self, spark: SparkSession, files: Sequence[str] = ()) -> DataFrame:
        """Read only ``listener``, ``received_at`` and ``value``, which takes a single scan even for plain text."""
        raw_df = read_files(spark, self.path, self.format, self._schema, files)
        if self.format == "text":
            return select(
                raw_df,
                self._listener,
                received_at=self._text_arrival,
                value=_TEXT_LINE_EXPR,
            )
        return select(raw_df, self._listener, "received_at", "value")

    def watch(
        self, spark: SparkSession, max_bytes_per_batch: int = DEFAULT_BATCH_BYTES
    ) -> DataFrame:
        """Return a stream with the source ``file`` of each incoming line."""
        stream_df = stream_files(
            spark, self.path, self.format, self._schema, max_bytes_per_batch
        )
        return select(stream_df, file="_metadata.file_path")

    @property
    def _schema(self) -> str:
        return (
            "value STRING"
            if self.format == "text"
            else RAW_LINES_SCHEMA if self.listener else MIXED_RAW_LINES_SCHEMA
        )

    @property
    def _listener(self) -> str:
        return f"{quote(self.listener)} AS listener" if self.listener else "listener"

    @property
    def _text_arrival(self) -> str:
        path_date = utc_midnight(
            f"try_cast({regex_extract('_metadata.file_path', _LAST_DATE_PATTERN)} AS DATE)"
        )
        modified_at = "_metadata.file_modification_time"
        return (
            first_non_null(path_date, modified_at) if self.dated_paths else modified_at
        )

    def _placed_lines(self, raw_df: DataFrame) -> DataFrame:
        """Add byte offsets and line IDs using a prefix sum of line lengths, independent of how a file is split.

        Offsets count decompressed bytes and exclude any byte order mark. IDs increase within a file, starting at a
        hash of its path; the ID ranges of two files collide with a probability of about their combined size / 2^62.
        """
        lines = select(
            raw_df,
            "value",
            received_at=self._text_arrival,
            file="_metadata.file_path",
            split="_metadata.file_block_start",
            serial="monotonically_increasing_id()",
        )
        return select(
            add_exclusive_prefix_sum(
                lines, ["file"], "split", "serial", "octet_length(value) + 1"
            ),
            "received_at",
            "file",
            byte_offset="before",
            line_id="shiftrightunsigned(xxhash64(file), 2) + before",
            peer="CAST(NULL AS STRING)",
            value=_TEXT_LINE_EXPR,
        )


def standard_feeds(data_dir: str, listeners: Collection[str]) -> list[Feed]:
    """Return the raw table feeds for ``listeners``. Each firewall has its own table; all other listeners share one."""
    firewalls = ("fgt", "panos")
    feeds = [
        Feed(table_path(data_dir, f"{name}_syslog"), name)
        for name in firewalls
        if name in listeners
    ]
    if set(listeners).difference(firewalls):
        feeds.append(Feed(table_path(data_dir, "appliance_syslog")))
    return feeds


def text_feeds(spark: SparkSession, data_dir: str) -> list[Feed]:
    """Return a plain text feed with ``dated_paths`` for each ``text_feeds/listener=<name>`` in ``data_dir``."""
    root = f"{data_dir}/text_feeds"
    if not Storage(spark, root).exists(root):
        raise ValueError(f"{root} does not exist")
    listener_dirs = Storage(spark, root).glob(root, "listener=*")
    return [
        Feed(
            f"{root}/{name}", unquote(name.partition("=")[2]), "text", dated_paths=True
        )
        for name in listener_dirs
    ]
