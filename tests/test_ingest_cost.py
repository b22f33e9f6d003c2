"""Tests for the optimizations that keep per-line normalization cheap."""

from zlib import crc32

from moatlog.functions.text import field, array_of_non_null, array_of_non_null_strings
from moatlog.operators.frames import select
from moatlog.operators.lookups import Lookups
from moatlog.operators.normalize import normalize
from moatlog.operators.parsing import index_fields
from moatlog.plans.inputs import read_raw_lines
from moatlog.products import select_products
from tests.support import make_df, rows

MAX_JIT_METHOD_BYTES = 8000


def test_generated_methods_stay_under_jit_size_limit(spark, large_data_dir):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", False)
    lookups = Lookups.load(session, large_data_dir, *Lookups.names())
    events = normalize(
        read_raw_lines(session, large_data_dir, ["fgt"]),
        select_products(["fgt"]),
        lookups,
    )
    stages = events._jdf.queryExecution().debug().codegenToSeq()
    assert (
        0
        < max(stages.apply(n)._3().maxMethodCodeSize() for n in range(stages.size()))
        < MAX_JIT_METHOD_BYTES
    )


def test_indexed_fields_match_map_lookups_despite_hash_collisions(spark):
    assert crc32(b"plumless") == crc32(b"buckeroo")
    field_maps = [
        [("buckeroo", "a"), ("key3", "b"), ("plumless", "c")],
        [("buckeroo", "d")],
        [],
        None,
    ]
    parsed_df = make_df(
        spark, "id INT, fields MAP<STRING, STRING>", enumerate(field_maps)
    )
    for colliding_keys, is_indexed in (
        (["plumless"], True),
        (["plumless", "buckeroo"], False),
    ):
        columns = {
            key: field(key)
            for key in [*colliding_keys, *(f"key{number}" for number in range(20))]
        }
        indexed_df, rewritten_columns = index_fields(parsed_df, columns)
        assert ("_codes" in indexed_df.columns) == is_indexed
        assert rows(select(indexed_df, "id", **rewritten_columns)) == rows(
            select(parsed_df, "id", **columns)
        )


def test_string_arrays_preserve_order_and_duplicates(spark):
    df = make_df(
        spark,
        "id INT, a STRING, b STRING",
        [(1, "y", "x"), (2, None, "x"), (3, None, None)],
    )
    assert rows(df, "id", array_of_non_null_strings("a", "b", "a")) == rows(
        df, "id", array_of_non_null("a", "b", "a")
    )
