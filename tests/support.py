"""Test helpers for building small inputs and comparing results."""

from __future__ import annotations

import io
import math
from collections.abc import Iterable, Mapping, Sequence
from contextlib import redirect_stdout
from datetime import UTC, datetime, timedelta
from itertools import count
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from moatlog.jobs.ingest import stage_lines
from moatlog.sources.tables import MIXED_RAW_LINES_SCHEMA, SCHEMAS, SESSION_LOGS_SCHEMA

START = datetime(2024, 2, 1, tzinfo=UTC)


def at(**delta: float) -> datetime:
    return START + timedelta(**delta)


def make_arrow_table(schema: str, records: Iterable[Mapping | Sequence]) -> pa.Table:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return pa.Table.from_pylist(
        [
            r if isinstance(r, Mapping) else dict(zip(arrow_schema.names, r))
            for r in records
        ],
        arrow_schema,
    )


def make_df(
    spark: SparkSession, schema: str, records: Iterable[Mapping | Sequence]
) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(schema, records))


def write_parquet(
    path: Path, schema: str, records: Iterable[Mapping | Sequence]
) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(make_arrow_table(schema, records), path)


def create_data_dir(path: Path, **tables: Iterable[Mapping | Sequence]) -> str:
    """Create a data directory with the given rows, leaving all other tables empty."""
    for name, schema in SCHEMAS.items():
        write_parquet(
            path / f"{name}.parquet/first.parquet", schema, tables.get(name, ())
        )
    return str(path)


def session(
    srcip: str | None = "10.0.0.1",
    dstip: str | None = "10.0.0.2",
    ts: datetime = START,
    **others,
) -> dict:
    """Build a forwarded, accepted session record with no ingest lag. ``others`` overrides or adds fields."""
    defaults = {
        "log_id": 1,
        "sessionid": 1,
        "subtype": "forward",
        "policytype": "policy",
        "action": "accept",
    }
    return {
        **defaults,
        "srcip": srcip,
        "dstip": dstip,
        "ts": ts,
        "received_at": ts,
        **others,
    }


def make_sessions_df(spark: SparkSession, records: Iterable[Mapping]) -> DataFrame:
    return make_df(spark, SESSION_LOGS_SCHEMA, records)


def make_line_records(
    listener: str, values: Iterable[str], first_id: int = 0
) -> list[dict]:
    common_fields = {"received_at": START, "peer": "192.0.2.1", "listener": listener}
    return [
        {**common_fields, "line_id": line_id, "value": value}
        for line_id, value in enumerate(values, first_id)
    ]


def make_lines_df(
    spark: SparkSession, listener: str, values: Iterable[str]
) -> DataFrame:
    return make_df(spark, MIXED_RAW_LINES_SCHEMA, make_line_records(listener, values))


def collect_dicts(df: DataFrame) -> list[dict]:
    """Collect rows as dictionaries, with timestamps that compare correctly in any local time zone."""
    return df.toArrow().to_pylist(maps_as_pydicts="strict")


def rows(df: DataFrame, *expressions: str) -> list[tuple]:
    """Collect rows as sorted tuples, optionally selecting the given SQL expressions first."""
    selected_df = (
        df.selectExpr(*(f"{expr} AS c{n}" for n, expr in enumerate(expressions)))
        if expressions
        else df
    )
    return sorted(
        (tuple(record.values()) for record in collect_dicts(selected_df)), key=_sort_key
    )


def evaluate_expression(
    spark: SparkSession, expression: str, texts: Iterable[str | None]
) -> list:
    """Evaluate a SQL expression for each input, exposed as the ``text`` column. Exercises Spark codegen."""
    input_df = make_df(
        spark, "position INT, text STRING", enumerate(texts)
    ).repartition(2)
    return [value for _, value in rows(input_df, "position", expression)]


def run_sql(data_dir: str, statement: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS SELECT * FROM '{data_dir}/{name}.parquet'"
            )
        return connection.sql(statement).to_arrow_table()


def _sort_key(row: Sequence) -> list:
    return [
        (value is not None, value)
        for value in row
        if not isinstance(value, float | list | dict)
    ]


def _approx_equal(actual, expected) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(actual, list) and isinstance(expected, list):
        return len(actual) == len(expected) and all(
            map(_approx_equal, actual, expected)
        )
    return actual == expected


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that two tables have the same columns and rows, ignoring row order and comparing floats approximately."""
    assert actual.column_names == expected.column_names
    assert actual.num_rows == expected.num_rows
    sort_keys = [
        (f.name, "ascending")
        for f in actual.schema
        if not (pa.types.is_floating(f.type) or pa.types.is_nested(f.type))
    ]
    for actual_row, expected_row in zip(
        actual.sort_by(sort_keys).to_pylist(), expected.sort_by(sort_keys).to_pylist()
    ):
        if actual_row != expected_row:
            differences = {
                name: (actual_row[name], expected_row[name])
                for name in actual_row
                if not _approx_equal(actual_row[name], expected_row[name])
            }
            assert not differences, f"{differences} in {expected_row}"


class SimulatedCrash(Exception):
    """Raised to simulate a job failure."""


def count_scanned_rows(df: DataFrame) -> int:
    """Run a shuffle-free query and return the number of rows scanned after Parquet data skipping."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .collectLeaves()
        .head()
        .metrics()
        .apply("numOutputRows")
        .value()
    )


def physical_plan(df: DataFrame) -> str:
    with redirect_stdout(io.StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()
