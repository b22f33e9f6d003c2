"""Compact partitions fragmented by repeated appends into a small number of sorted files."""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, expr

from moatlog.functions.sql import quote
from moatlog.operators.frames import aggregate, derive, select
from moatlog.sources.managed import ManagedTable, Part

TARGET_FILE_BYTES = 128 * 2**20
# Partitions with at most this many output files are batched, since one alone would underutilize the cluster.
_SMALL_FILE_COUNT = 64
_FILES_PER_JOB = 256
# Approximate number of rows sampled per output file to estimate range boundaries.
_SAMPLED_ROWS_PER_FILE = 500


class CompactionError(RuntimeError):
    """Raised when the row counts of the rewritten and original files differ. The original files are kept."""


@dataclass(frozen=True)
class FileLayout:
    """A custom file layout. Its writes are prefixed with ``label`` so that the layout is not applied twice.

    ``sort_keys`` are stored as columns that the sort order can reference. ``options`` are passed to the Parquet writer.
    """

    label: str = ""
    sort_keys: Mapping[str, str] = field(default_factory=dict)
    options: Mapping[str, str] = field(default_factory=dict)

    def holds(self, part: Part) -> bool:
        return part["write"].startswith(self.label)


def compact(
    table: ManagedTable,
    parts: Iterable[Part],
    sort_order: Sequence[str],
    merged_folders: Sequence[str] = (),
    target_bytes: int = TARGET_FILE_BYTES,
    layout: FileLayout = FileLayout(),
) -> None:
    """Compact each partition in ``parts`` into at most ``ceil(size / target_bytes)`` files.

    Rows are sorted by the ``sort_order`` expressions. ``merged_folders`` are string partition columns that
    only distinguish appends; they are set to null. Partitions that are already compacted are skipped,
    so an interrupted run resumes where it stopped.
    """

    def read_parts(old_parts: list[Part]) -> DataFrame:
        return derive(
            table.read(old_parts, table.written_columns(old_parts)), **layout.sort_keys
        )

    def replace_parts(old_parts: list[Part], df: DataFrame) -> None:
        merged_df = derive(
            df, **{name: f"nullif({name}, {name})" for name in merged_folders}
        )
        swap_parts(
            table,
            old_parts,
            table.stage(merged_df, sort_order, layout.label, **layout.options),
        )

    partition_cols = [name for name in table.partitions if name not in merged_folders]
    partitions: dict[tuple, list[Part]] = {}
    for part in parts:
        partitions.setdefault(tuple(part[name] for name in partition_cols), []).append(
            part
        )

    partition_sizes: dict[tuple, int] = {}
    for key, old_parts in partitions.items():
        num_files, size = table.usage(old_parts)
        target_files = math.ceil(size / target_bytes)
        is_merged = not any(part[name] for part in old_parts for name in merged_folders)
        if (
            num_files <= target_files
            and is_merged
            and all(map(layout.holds, old_parts))
        ):
            continue
        if target_files <= _SMALL_FILE_COUNT:
            partition_sizes[key] = size
            continue
        # Use the source row index as a tiebreaker so that even identical rows are spread across files.
        df = derive(read_parts(old_parts), _position="_metadata.row_index")
        replace_parts(
            old_parts,
            df.repartitionByRange(
                target_files, *map(expr, sort_order), "_position"
            ).drop("_position"),
        )
    for file_counts in _plan_jobs(partition_sizes, target_bytes):
        old_parts = [part for key in file_counts for part in partitions[key]]
        split_parts = [
            part
            for key, num_files in file_counts.items()
            if num_files > 1
            for part in partitions[key]
        ]
        replace_parts(
            old_parts,
            _repartition_by_output_file(
                read_parts(old_parts),
                read_parts(split_parts) if split_parts else None,
                partition_cols,
                file_counts,
                sort_order,
            ),
        )


def _plan_jobs(
    partition_sizes: Mapping[tuple, int], target_bytes: int
) -> Iterator[dict[tuple, int]]:
    """Yield each job's output file count per partition. The largest partitions go first to avoid stragglers."""
    file_counts: dict[tuple, int] = {}
    for key in sorted(partition_sizes, key=partition_sizes.get, reverse=True):
        num_files = math.ceil(partition_sizes[key] / target_bytes)
        if sum(file_counts.values()) + num_files > _FILES_PER_JOB:
            yield file_counts
            file_counts = {}
        file_counts[key] = num_files
    if file_counts:
        yield file_counts


def _repartition_by_output_file(
    df: DataFrame,
    split_df: DataFrame | None,
    partition_cols: Sequence[str],
    file_counts: Mapping[tuple, int],
    sort_order: Sequence[str],
) -> DataFrame:
    """Repartition to one task per output file.

    Unlike hash partitioning, this never assigns two table partitions to one task while other tasks sit idle.
    Partitions that span several files are range-partitioned by ``sort_order``, with boundaries sampled from their
    rows in ``split_df``. Spark's built-in range partitioning would rescan every column to compute the boundaries.
    """
    partition_keys = ", ".join(
        f"array({', '.join(map(quote, key))})" for key in file_counts
    )
    row_partition_key = (
        f"array({', '.join(f'CAST({name} AS STRING)' for name in partition_cols)})"
    )
    partition_index = (
        f"CAST(array_position(array({partition_keys}), {row_partition_key}) AS INT) - 1"
    )
    if split_df is None:
        return df.repartitionById(len(file_counts), expr(partition_index))

    def lookup_by_partition(values: Iterable[int]) -> str:
        return f"array({', '.join(map(str, values))})[_number]"

    key_columns = {
        "_number": partition_index,
        "_key": f"struct({', '.join([*sort_order, '_metadata.row_index'])})",
    }
    sample_size = _SAMPLED_ROWS_PER_FILE * sum(
        count for count in file_counts.values() if count > 1
    )
    sample_df = select(split_df, **key_columns).sample(
        min(1.0, sample_size / (split_df.count() + 1)), seed=0
    )
    num_files = lookup_by_partition(file_counts.values())
    task_offset = lookup_by_partition(accumulate(file_counts.values(), initial=0))
    bounds_df = select(
        aggregate(sample_df, ["_number"], keys="sort_array(collect_list(_key))"),
        "_number",
        _bounds=f"transform(sequence(1L, {num_files} - 1), file -> keys[CAST(file * size(keys) DIV {num_files} AS INT)])",
    )
    joined_df = derive(df, **key_columns).join(broadcast(bounds_df), "_number", "left")
    assigned_df = derive(
        joined_df,
        _task=f"{task_offset} + coalesce(array_size(filter(_bounds, bound -> bound <= _key)), 0)",
    )
    return (
        assigned_df.drop("_bounds", *key_columns)
        .repartitionById(sum(file_counts.values()), col("_task"))
        .drop("_task")
    )


def swap_parts(
    table: ManagedTable, old_parts: Sequence[Part], new_parts: Sequence[Part]
) -> None:
    """Replace ``old_parts`` with the staged ``new_parts`` in one commit, after checking that their row counts match."""
    old_count = table.read(old_parts).count()
    new_count = table.read(new_parts).count()
    if old_count != new_count:
        raise CompactionError(
            f"{old_count} rows of {table.root} were rewritten as {new_count}"
        )
    table.commit(new_parts, retired=old_parts)
    table.purge()
