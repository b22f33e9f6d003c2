"""Exports for downstream systems: bulk requests, JSON partitioned by log type and labelled entries.

Each export is published atomically as ``<folder>/export=<name>``. Its name is a hash of its loads, which it also
lists in a manifest, so reruns and replayed batches are idempotent and add only new data.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Mapping
from dataclasses import astuple

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from moatlog.functions.sql import quote, struct
from moatlog.operators.documents import JSON_OPTIONS, to_json
from moatlog.operators.frames import select
from moatlog.sources.managed import Load
from moatlog.sources.storage import OwnedFolder, Storage

# Query strings hold arbitrary keys and often secrets, so they are kept out of search indexes.
BULK_EXCLUDED_FIELDS = ("url.query",)

# Each document line has a trailing space, which JSON ignores. It lets readers split files on pair boundaries.
_BULK_PAIR_DELIMITER = " \n"
_LOADS_FILE = "_loads.json"
_TYPED_EVENTS_SCHEMA = "line_id BIGINT, event_time TIMESTAMP, message STRING, fields MAP<STRING, STRING>, log_type STRING"
_LABELLED_ENTRIES_SCHEMA = (
    "labels MAP<STRING, STRING>, event_time TIMESTAMP, message STRING"
)


class ExportFolder:
    def __init__(self, spark: SparkSession, path: str):
        self._spark, self._path = spark, path

    def pending(self, loads: Iterable[Load]) -> list[Load]:
        """Return the ``loads`` that have not been exported yet."""
        storage = Storage(self._spark, self._path)
        manifests = (
            storage.read_json(f"{self._path}/{name}")
            for name in storage.glob(self._path, f"export=*/{_LOADS_FILE}")
        )
        exported = {Load(*load) for manifest in manifests for load in manifest}
        return [load for load in loads if load not in exported]

    def add(self, writer: DataFrameWriter, loads: Iterable[Load]) -> None:
        manifest = sorted(map(astuple, loads))
        target = f"{self._path}/export=x{hashlib.blake2b(repr(manifest).encode(), digest_size=12).hexdigest()}"
        staging = OwnedFolder(self._spark, self._path, "_draft-")
        if manifest and not staging.exists(target):
            writer.save(staging.path)
            if not (
                staging.create_json(f"{staging.path}/{_LOADS_FILE}", manifest)
                and staging.publish(staging.path, target)
            ):
                raise OSError(f"could not publish {target}")


def export_bulk(documents: DataFrame, folder: str, loads: Iterable[Load]) -> None:
    """Write ``to_documents`` rows as bulk requests: a create action line followed by a document line."""
    index = "concat_ws('-', data_stream.type, lower(data_stream.dataset), data_stream.namespace)"
    action = to_json(struct({"create": struct({"_index": index})}))
    pairs = select(documents, value=f"concat({action}, chr(10), document)")
    ExportFolder(documents.sparkSession, folder).add(
        pairs.write.format("text").option("lineSep", _BULK_PAIR_DELIMITER), loads
    )


def read_bulk(spark: SparkSession, folder: str, document_schema: str) -> DataFrame:
    """Read one row per bulk request: ``operation``, ``index_name`` and ``document``, parsed with the given DDL schema."""
    pairs = select(
        spark.read.text(folder, lineSep=_BULK_PAIR_DELIMITER, recursiveFileLookup=True),
        action="map_entries(from_json(substring_index(value, chr(10), 1), 'MAP<STRING, STRUCT<_index: STRING>>'))[0]",
        document=f"from_json(substr(value, instr(value, chr(10)) + 1), {quote(document_schema)})",
    )
    return select(
        pairs, "document", operation="action.key", index_name="action.value._index"
    )


def export_json_by_type(parsed: DataFrame, folder: str, loads: Iterable[Load]) -> None:
    """Write parsed lines as JSON Lines, partitioned by log type."""
    events = select(
        parsed, "line_id", "event_time", "message", "fields", log_type="fields['type']"
    )
    writer = events.write.format("json").options(**JSON_OPTIONS).partitionBy("log_type")
    ExportFolder(parsed.sparkSession, folder).add(writer, loads)


def read_json_by_type(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.json(folder, schema=_TYPED_EVENTS_SCHEMA, mode="FAILFAST")


def export_labelled(
    parsed: DataFrame, labels: Mapping[str, str], folder: str, loads: Iterable[Load]
) -> None:
    """Write JSON entries for label-indexed log stores. ``labels`` are SQL expressions; null labels are omitted."""
    entries = select(parsed, "event_time", "message", labels=struct(labels))
    ExportFolder(parsed.sparkSession, folder).add(
        entries.write.format("json").options(**JSON_OPTIONS), loads
    )


def read_labelled(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.json(folder, schema=_LABELLED_ENTRIES_SCHEMA, mode="FAILFAST")
