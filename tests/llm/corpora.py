"""Small test corpora. All texts, including the edge cases and corrupted ones, are synthetic."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable, Sequence

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tests.support import make_df

# Column names the operators use internally, added to test inputs to catch name collisions.
COLLIDING_COLUMN_NAMES = (
    "document",
    "row",
    "key",
    "lines",
    "salt",
    "term",
    "count",
    "size",
    "score",
    "item",
    "member",
    "copy",
    "value",
    "words",
    "hash",
    "bin",
    "start",
    "end",
    "span",
    "spans",
    "found",
    "n",
    "a",
    "b",
    "at",
    "fingerprint",
    "edits",
    "tree",
    "n_lines",
    "target",
    "training",
    "odd.name",
    "block",
    "rank",
    "n_words",
    "part",
    "failed",
    "digest",
    "leaf",
    "position",
    "group",
    "slot",
)

_SYLLABLES = "ka lo mi nu pe ra si to ve zu é ñ".split()


def generate_prose(seed: int, n_words: int) -> str:
    rng = random.Random(seed)
    words = (
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(n_words)
    )
    cased_words = (word.title() if rng.random() < 0.1 else word for word in words)
    return "".join(
        word + rng.choices((" ", ", ", ". ", ".\n"), (80, 8, 10, 2))[0]
        for word in cased_words
    ).strip()


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "one",
    "Two WORDS",
    "Ünïcode ÄÖ İstanbul 漢字、かな。 😀😀 a b c\x00d\x1ce",
    "  leading and trailing  \n\nit's they'll   x\r\ny\n",
    "x" * 30_000,
    generate_prose(0, 30_000),
]


def edge_case_rows() -> list[tuple[int | None, str | None]]:
    """Return the edge-case texts plus a duplicate row, a duplicate text, a duplicate ID, and null and negative IDs."""
    dup_text = generate_prose(1, 60)
    extras = [
        (50, dup_text),
        (50, dup_text),
        (51, dup_text),
        (52, generate_prose(2, 40)),
        (52, generate_prose(3, 40)),
    ]
    return [
        *enumerate(EDGE_CASE_TEXTS),
        *extras,
        (None, dup_text),
        (None, generate_prose(4, 30)),
        (-(2**62), generate_prose(5, 30)),
    ]


def documents(
    spark: SparkSession,
    records: Iterable[Sequence],
    schema: str = "doc_id BIGINT, text STRING",
) -> DataFrame:
    """Build a multi-partition DataFrame with an extra column set to 7 for each of ``COLLIDING_COLUMN_NAMES``."""
    return (
        make_df(spark, schema, records)
        .repartition(3)
        .selectExpr("*", *(f"7 AS `{name}`" for name in COLLIDING_COLUMN_NAMES))
    )


def ascii_words(text: str | None) -> list[str]:
    return re.findall(
        r"[^ \t-\r]+", re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    )


def sort_records(records: Iterable[tuple]) -> list[tuple]:
    return sorted(records, key=repr)


def read_table_rows(data_dir: str, name: str = "documents") -> list[dict]:
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def run_sql(data_dir: str, statement: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in ("documents", "embeddings", "labels"):
            connection.execute(
                f"CREATE VIEW {name} AS SELECT * FROM '{data_dir}/{name}.parquet'"
            )
        return connection.sql(statement).to_arrow_table()
