import math
import random

import numpy as np
import pytest

from moatlog.llm import plans, top_k
from moatlog.llm.top_k import (
    Vectors,
    bucket_by_length,
    search_buckets,
    top_inner_products,
)
from tests.llm.corpora import documents, run_sql
from tests.support import assert_same_table, write_parquet, rows

SCHEMA = "id BIGINT, vector ARRAY<BIGINT>"


def reference_top_k(queries: list[tuple], vectors: list[tuple], k: int) -> list[tuple]:
    return sorted(
        (query_id, rank, vec_id, -negated)
        for query_id, query in queries
        for rank, (negated, vec_id) in enumerate(
            sorted(
                (-sum(a * b for a, b in zip(query, vector)), n)
                for n, vector in vectors
                if n != query_id
            )[:k],
            1,
        )
    )


def random_vectors(count: int, width: int, spread: float) -> list[tuple]:
    rng = random.Random(width)
    scales = (8 * rng.lognormvariate(0, spread) for _ in range(count))
    return [
        (n, [round(rng.gauss(0, scale)) for _ in range(width)])
        for n, scale in enumerate(scales)
    ]


@pytest.mark.parametrize(("width", "spread"), [(2, 0.1), (3, 1.5), (24, 0.5)])
def test_results_equal_a_full_scan_even_with_a_third_of_copies(spark, width, spread):
    vectors = random_vectors(600, width, spread)
    vectors += [(1000 - n, vectors[0][1]) for n in range(300)] + [(-20, [0] * width)]
    queries = [row for row in vectors if row[0] % 20 == 0]
    frames = (documents(spark, side, SCHEMA) for side in (queries, vectors))
    found = top_inner_products(
        *frames, 5, block_components=(300 if width < 24 else 40) * width, bucket_size=16
    )
    assert rows(found) == reference_top_k(queries, vectors, 5)


def test_both_kinds_of_pruning_spare_most_products(monkeypatch):
    listed = random_vectors(4000, 3, 0.3)
    values = np.array([vector for _, vector in listed])
    vectors = Vectors(np.arange(len(values)), values, np.linalg.norm(values, axis=1))
    survivors = {}

    def watched(prune):
        def run(*arguments):
            survivors.setdefault(prune.__name__, []).extend(
                (possible := prune(*arguments)).flat
            )
            return possible

        return run

    for prune in (top_k.prune_by_length, top_k.prune_by_coordinates):
        monkeypatch.setattr(top_k, prune.__name__, watched(prune))
    leaders = search_buckets(
        vectors.take(slice(30)),
        list(bucket_by_length(vectors, 64)),
        5,
        exclude_self=True,
    )
    assert leaders.ids.ravel().tolist() == [
        row[2] for row in reference_top_k(listed[:30], listed, 5)
    ]
    assert np.mean(survivors["prune_by_coordinates"]) < 0.2
    assert sum(map(sum, survivors.values())) < 0.2 * 30 * len(values)


def test_with_varied_lengths_most_cells_are_never_made(spark, monkeypatch):
    make_cells, made = top_k._cells, []

    def watched(*arguments):
        asked, offered = make_cells(*arguments)
        made.append(offered.select("shard", "block").distinct().count())
        return asked, offered

    monkeypatch.setattr(top_k, "_cells", watched)
    vectors = random_vectors(3000, 8, 1.0)
    found = top_inner_products(
        *(documents(spark, side, SCHEMA) for side in (vectors[:300], vectors)),
        5,
        True,
        100 * 8,
    )
    assert rows(found) == reference_top_k(vectors[:300], vectors, 5)
    assert sum(made) < 0.15 * 3 * 30


def test_odd_vectors(spark):
    usable = [
        (0, [1, 2]),
        (1, [3]),
        (2, []),
        (3, [-1, -1, 9]),
        (4, [2**40 + 1, 2**20]),
        (5, [2**21 + 1, 1]),
    ]
    others = [(None, [9, 9]), (6, None), (7, [9, None]), (0, [1, 2]), (1, [2, 50])]
    vectors = documents(spark, usable + others, SCHEMA)
    assert rows(top_inner_products(vectors, vectors, 20)) == reference_top_k(
        usable, usable, 20
    )
    empty = documents(spark, [], SCHEMA)
    assert (
        top_inner_products(vectors, empty, 3).collect()
        == top_inner_products(empty, vectors, 3).collect()
        == []
    )


def test_the_plan_floors_components_and_skips_those_that_are_not_finite(
    spark, tmp_path
):
    embeddings = [
        (0, [1.0, -0.001]),
        (1, [0.5, 0.5]),
        (2, [math.nan, 1]),
        (20, [math.inf, 1]),
        (3, [None, 1]),
        (40, None),
    ]
    write_parquet(
        tmp_path / "embeddings.parquet",
        "vec_id BIGINT, embedding ARRAY<FLOAT>",
        [*embeddings, (4, [-math.inf, 0])],
    )
    assert rows(plans.nearest_embeddings(spark, str(tmp_path))) == [
        (0, 1, 1, 64 * 32 - 32)
    ]


def test_the_plan_equals_its_sql(spark, large_data_dir):
    expected = run_sql(large_data_dir, plans.read_reference_sql("nearest_embeddings"))
    assert_same_table(
        plans.nearest_embeddings(spark, large_data_dir).toArrow(), expected
    )
