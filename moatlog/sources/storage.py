"""Shared storage, accessed through the Hadoop FileSystem API so that any cluster path works."""

from __future__ import annotations

import json
import tempfile
import uuid
from datetime import UTC, datetime
from typing import Any

from pyspark.sql import SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"


class Storage:
    """File system operations that Spark's readers and writers don't provide."""

    def __init__(self, spark: SparkSession, location: str):
        self._jvm = spark._jvm
        self._path = getattr(self._jvm, "org.apache.hadoop.fs.Path")
        self._fs = self._path(location).getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self, path: str) -> bool:
        return self._fs.exists(self._path(path))

    def is_file(self, path: str) -> bool:
        return self._fs.isFile(self._path(path))

    def usage(self, folder: str) -> tuple[int, int]:
        """Return the count and total size in bytes of the Parquet files directly under ``folder``."""
        sizes = [
            status.getLen()
            for status in self._fs.globStatus(self._path(f"{folder}/*.parquet"))
        ]
        return len(sizes), sum(sizes)

    def glob(self, folder: str, pattern: str) -> list[str]:
        """Return the sorted paths under ``folder`` that match ``pattern``, relative to ``folder``."""
        paths = (
            status.getPath().toString()
            for status in self._fs.globStatus(self._path(f"{folder}/{pattern}")) or ()
        )
        depth = pattern.count("/") + 1
        return sorted("/".join(path.split("/")[-depth:]) for path in paths)

    def read_json(self, path: str) -> Any:
        stream = self._fs.open(self._path(path))
        try:
            return json.loads(stream.readAllBytes())
        finally:
            stream.close()

    def create(self, path: str, content: bytes) -> None:
        """Write a new file, failing if it already exists."""
        stream = self._fs.create(self._path(path), False)
        try:
            stream.write(content)
        finally:
            stream.close()

    def create_json(self, path: str, content: Any) -> bool:
        """Create a JSON file atomically. Return False if ``path`` already exists."""
        staging_path = f"{path.rpartition('/')[0]}/_draft-{unique_name()}"
        self.create(staging_path, json.dumps(content).encode())
        return self.publish(staging_path, path)

    def publish(self, staging_path: str, path: str) -> bool:
        """Rename a staged file or directory to its final ``path``, unless that path already exists."""
        return not self.exists(path) and self._fs.rename(
            self._path(staging_path), self._path(path)
        )


class OwnedFolder(Storage):
    """A directory with a unique random name, containing only data written by this run.

    This is the only place where the library deletes files.
    """

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        super().__init__(spark, parent)
        self.name = prefix + unique_name()
        self.path = f"{parent}/{self.name}"

    def remove(self, subfolder: str = "") -> None:
        """Recursively delete ``subfolder``, or the whole directory by default."""
        if ".." in subfolder.split("/"):
            raise ValueError(f"{subfolder!r} lies outside {self.path}")
        self._fs.delete(self._path(f"{self.path}/{subfolder}"), True)

    def remove_at_exit(self) -> None:
        self._fs.mkdirs(self._path(self.path))
        self._fs.deleteOnExit(self._path(self.path))


_SCRATCH_ROOTS: dict[tuple[str, str], OwnedFolder] = {}


def unique_name() -> str:
    return uuid.uuid4().hex[:16]


def get_shared_dir(spark: SparkSession) -> str:
    """The folder for intermediate data that the cluster names in ``spark.checkpoint.dir``.

    Only a single-machine session may leave it unset, and then gets a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if checkpoint_dir is None:
        if sc.master.partition("[")[0] != "local":
            raise ValueError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="moatlog-"))
        checkpoint_dir = sc.getCheckpointDir()
    return f"{checkpoint_dir.rstrip('/')}/moatlog"


def new_scratch_dir(spark: SparkSession) -> str:
    """Return a unique path in the shared directory for temporary data that is deleted when the application exits."""
    key = (spark.sparkContext.applicationId, get_shared_dir(spark))
    if key not in _SCRATCH_ROOTS:
        _SCRATCH_ROOTS[key] = OwnedFolder(spark, key[1], "scratch-")
        _SCRATCH_ROOTS[key].remove_at_exit()
    return f"{_SCRATCH_ROOTS[key].path}/{unique_name()}"


def resolve_output_dir(
    spark: SparkSession, job: str, output_dir: str | None = None
) -> str:
    """Return ``output_dir`` if given, otherwise a unique path in the shared directory for one run of ``job``."""
    return output_dir or f"{get_shared_dir(spark)}/{job}-{unique_name()}"


def new_run_dir(spark: SparkSession, job: str, output_dir: str | None = None) -> str:
    """Return a unique path in the job's output directory for per-run output. Names sort chronologically."""
    return f"{resolve_output_dir(spark, job, output_dir)}/run={datetime.now(UTC):%Y%m%dT%H%M%S%f}-{unique_name()}"
