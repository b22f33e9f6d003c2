"""Helpers for running NumPy and Arrow code in Spark tasks on size-bounded slices of text."""

from __future__ import annotations

import io
import re
import zipfile
from collections.abc import Callable, Iterator, Mapping, Sequence
from functools import partial
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from moatlog.functions.sql import identifier
from moatlog.sources.storage import Storage, new_scratch_dir

SLICE_BYTES = 4 * 2**20
# Very long texts are split into words in chunks of this size.
CHUNK_BYTES = 2**20
WHITE_SPACE = re.compile(rb"\s")

_PACKAGE_DIR = Path(__file__).parents[1]
_SHIPPED_APP_IDS: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable on the executors, unless it was already loaded from an archive."""
    sc = spark.sparkContext
    if sc.applicationId in _SHIPPED_APP_IDS or not _PACKAGE_DIR.is_dir():
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for module in _PACKAGE_DIR.rglob("*.py"):
            archive.writestr(
                module.relative_to(_PACKAGE_DIR.parent).as_posix(), module.read_bytes()
            )
    path = f"{new_scratch_dir(spark)}-{_PACKAGE_DIR.name}.zip"
    Storage(spark, path).create(path, buffer.getvalue())
    sc.addPyFile(path)
    _SHIPPED_APP_IDS.add(sc.applicationId)


def arrow_schema(schema: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(schema))


def passthrough_column_ddl(df: DataFrame, columns: Sequence[str]) -> list[str]:
    """Return the DDL of each column, for the output schema of a function that passes them through."""
    return [
        f"{identifier(name)} {df.schema[name].dataType.simpleString()}"
        for name in columns
    ]


def map_texts(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Mapping],
    schema: str,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Apply ``func`` to slices of whole rows, each with about ``slice_bytes`` in its ``text`` column.

    ``func`` must return the columns declared in ``schema``, with any number of rows.
    """
    return map_slices(df, partial(map, func), schema, slice_bytes)


def map_slices(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterator[Mapping]],
    schema: str,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Like ``map_texts``, but ``func`` takes an iterator over a partition's slices and can keep state across them."""
    ship_package(df.sparkSession)
    output_schema = arrow_schema(schema)

    def iter_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            slice_ids = (
                np.cumsum(pc.binary_length(batch["text"]).to_numpy()) // slice_bytes
            )
            for start, end in pairwise([*run_starts(slice_ids), len(batch)]):
                yield batch[start:end]

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            pa.RecordBatch.from_pydict(columns, output_schema)
            for columns in func(iter_slices(batches))
        )

    return df.mapInArrow(map_partition, schema)


def iter_chunk_bounds(
    data: bytes | np.ndarray, boundary: re.Pattern[bytes], size: int
) -> Iterator[tuple[int, int]]:
    """Yield the bounds of one or more chunks covering ``data``. Each ends at the first ``boundary`` past ``size``."""
    start = 0
    while start + size < len(data) and (match := boundary.search(data, start + size)):
        yield start, match.start()
        start = match.start()
    yield start, len(data)


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    return np.flatnonzero(np.r_[True, values[1:] != values[:-1]][: len(values)])


def lengths_to_offsets(lengths) -> np.ndarray:
    """Convert the lengths of consecutive elements to an Arrow offsets array."""
    return np.r_[0, np.cumsum(lengths, dtype=np.int64)].astype(np.int32)


def as_bytes(texts: pa.Array) -> list[bytes]:
    return texts.cast(pa.binary()).to_pylist()


def byte_view(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the texts' concatenated UTF-8 bytes, and the offsets that delimit each text."""
    texts = texts.cast(pa.binary())
    _, offset_buffer, data = texts.buffers()
    offsets = np.frombuffer(offset_buffer, np.int32, len(texts) + 1, 4 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_byte_view(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)
