"""A site's deployment, as described by one TOML file. ``examples/site.toml`` shows every key."""

from __future__ import annotations

import tomllib
from collections.abc import Sequence
from dataclasses import dataclass
from pathlib import Path

from pyspark.sql import SparkSession

from moatlog.jobs.ingest import IngestJob
from moatlog.jobs.retention import RetentionPolicy
from moatlog.jobs.store_summaries import SUMMARIES
from moatlog.operators.lookups import Lookups
from moatlog.search.store_search import INDEXES
from moatlog.settings import IngestSettings
from moatlog.sources.landing import Feed
from moatlog.sources.log_store import LogStore
from moatlog.sources.tables import SCHEMAS, read_lookup_csv


@dataclass(frozen=True)
class SiteConfig:
    store: str
    products: Sequence[str]
    feeds: Sequence[Feed]
    lookups: dict[str, str]
    ingest: IngestSettings
    retention: RetentionPolicy
    checkpoint: str | None = None
    bulk_folder: str | None = None
    indexes: Sequence[str] = ()
    summaries: Sequence[str] = ()

    @classmethod
    def load(cls, path: str) -> SiteConfig:
        """Load a TOML config file. Raises ``ValueError`` for unknown or missing keys and invalid values."""
        raw_config = tomllib.loads(Path(path).read_text("utf-8"))
        if unknown := raw_config.get("lookups", {}).keys() - Lookups.names():
            raise ValueError(f"{path}: unknown lookup tables {sorted(unknown)}")
        for key, registry in (("indexes", INDEXES), ("summaries", SUMMARIES)):
            if unknown := set(raw_config.get(key, ())) - registry.keys():
                raise ValueError(f"{path}: unknown {key} {sorted(unknown)}")
        try:
            sections = {
                "feeds": [Feed(**feed) for feed in raw_config.get("feeds", ())],
                "lookups": raw_config.get("lookups", {}),
                "ingest": IngestSettings(**raw_config.get("ingest", {})),
                "retention": RetentionPolicy(**raw_config.get("retention", {})),
            }
            return cls(**(raw_config | sections))
        except TypeError as error:
            raise ValueError(f"{path}: {error}") from error

    def lookup_tables(self, spark: SparkSession) -> Lookups:
        tables = {
            name: (
                read_lookup_csv(spark, path, SCHEMAS[name])
                if path.endswith(".csv")
                else spark.read.schema(SCHEMAS[name]).parquet(path)
            )
            for name, path in self.lookups.items()
        }
        return Lookups(**tables)

    def ingest_job(self, spark: SparkSession) -> IngestJob:
        return IngestJob(
            spark,
            self.products,
            self.feeds,
            self.store,
            self.lookup_tables(spark),
            self.ingest,
        )

    def update_indexes(self, store: LogStore) -> None:
        for name in self.indexes:
            INDEXES[name](store).update()

    def update_summaries(self, store: LogStore) -> None:
        for name in self.summaries:
            SUMMARIES[name](store).update()

    def follow(self, store: LogStore) -> None:
        """Update all configured indexes and summary tables from the store."""
        self.update_indexes(store)
        self.update_summaries(store)
