"""The field catalog table, updated incrementally by merging in each new firmware version."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from moatlog.functions.sql import quote
from moatlog.operators.catalog import (
    FIELD_KEY,
    LAYERED_CATALOG_SCHEMA,
    to_layered_catalog,
    layer,
)
from moatlog.operators.frames import derive, select
from moatlog.sources.managed import ManagedTable
from moatlog.sources.storage import Storage
from moatlog.sources.tables import read_lookup_csv

VERSION_CSV_SCHEMA = (
    "log_type STRING, ordinal BIGINT, field_name STRING, data_type STRING"
)


class CatalogTable(ManagedTable):
    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root, LAYERED_CATALOG_SCHEMA)

    def merge_version(self, version_df: DataFrame) -> None:
        """Upsert catalog rows by log type and field. Merges are idempotent and order-independent."""
        self.rewrite(
            lambda existing_df: layer(
                existing_df.unionByName(to_layered_catalog(version_df))
            )
        )
        self.purge()

    def merge_csv_folders(self, folder: str) -> None:
        """Merge the CSV data in each ``fw_version=<version>`` subfolder, read with ``VERSION_CSV_SCHEMA``."""
        for subfolder in Storage(self.spark, folder).glob(folder, "fw_version=*"):
            version_df = read_lookup_csv(
                self.spark, f"{folder}/{subfolder}", VERSION_CSV_SCHEMA
            )
            self.merge_version(
                derive(version_df, fw_version=quote(subfolder.partition("=")[2]))
            )

    def fields(self) -> DataFrame:
        version_columns = {
            "first_version": "first_version.name",
            "last_version": "last_version.name",
        }
        return select(
            self.read(),
            *FIELD_KEY,
            "field_type",
            **version_columns,
            type_conflict="type_conflict",
        )
