"""Vector operators and components against brute force, with odd rows."""

from __future__ import annotations

import numpy as np
import pytest

from starhouse.operators.components import connected_components
from starhouse.llm.nearest import nearest_neighbours
from starhouse.llm.vector_duplicates import fit_centres, fit_overlap, vector_duplicates
from starhouse.llm.vectors import first_vectors, sample_vectors, unit, usable_vectors


@pytest.fixture(scope="module")
def vectors():
    """Random vectors, two tight groups, exact copies, and vectors that cannot be compared."""
    rng = np.random.default_rng(1)
    x = rng.standard_normal((600, 16))
    x[100:160] = x[100] + 0.05 * rng.standard_normal((60, 16))
    x[200:205] = x[200]
    rows = [(i, [float(v) for v in r]) for i, r in enumerate(x)]
    return x, rows + [(900, None), (901, [0.0] * 16), (902, [None] + [1.0] * 15), (903, [float("nan")] * 16), (904, [1.0])]


def test_links_equal_all_pairs(spark, vectors):
    x, rows = vectors
    u = x / np.linalg.norm(x, axis=1, keepdims=True)
    linked = u @ u.T >= 0.95
    got = {r["vec_id"]: r for r in vector_duplicates(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()}
    assert len(got) == len(rows)
    found = sum(got[i]["n_links"] for i in range(600))
    assert 0.95 * (linked.sum() - 600) <= found <= linked.sum() - 600
    assert all(got[i]["component_id"] == 200 for i in range(200, 205))
    assert np.mean([got[i]["component_id"] == 100 for i in range(100, 160)]) > 0.95
    assert all(got[i]["n_links"] == 0 and got[i]["component_id"] == i and got[i]["kept"] for i in range(900, 905))


def test_a_large_group_hides_no_other_links(spark):
    rng = np.random.default_rng(2)
    x = rng.standard_normal((400, 16))
    x[:120] = x[0] + 0.01 * rng.standard_normal((120, 16))
    x[300:] = x[200:300] + 0.05 * rng.standard_normal((100, 16))
    u = x / np.linalg.norm(x, axis=1, keepdims=True)
    want = (u @ u.T >= 0.95).sum(axis=1) - 1
    table = spark.createDataFrame([(i, r.tolist()) for i, r in enumerate(x)], "vec_id long, embedding array<double>")
    got = {r["vec_id"]: r for r in vector_duplicates(table).collect()}
    assert [got[i]["n_links"] for i in range(400)] == want.tolist()
    assert all(got[i]["component_id"] == got[i - 100]["component_id"] for i in range(300, 400) if u[i] @ u[i - 100] >= 0.95)


def test_nearest_equal_brute_force(spark, vectors):
    x, rows = vectors
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = nearest_neighbours(table, table.where("vec_id % 100 = 0"), k=10).orderBy("query_id", "rank").collect()
    hits = 0
    for q in range(0, 600, 100):
        away = np.sqrt(np.square(x - x[q]).sum(axis=1))
        away[q] = np.inf
        found = [r for r in got if r["query_id"] == q]
        assert [r["rank"] for r in found] == list(range(1, 11))
        assert all(r["score"] == pytest.approx(away[r["vec_id"]], abs=1e-12) for r in found)
        hits += len({r["vec_id"] for r in found} & set(np.lexsort((np.arange(600), away))[:10].tolist()))
    assert hits >= 0.9 * 60 and {r["query_id"] for r in got} == set(range(0, 600, 100))


def test_small_and_empty_tables(spark):
    schema = "vec_id long, embedding array<float>"
    few = spark.createDataFrame([(0, [1.0, 0.0]), (1, [0.0, 1.0]), (2, [1.0, 0.1])], schema)
    assert [(r["rank"], r["vec_id"]) for r in nearest_neighbours(few, few.where("vec_id = 0")).orderBy("rank").collect()] == [(1, 2), (2, 1)]
    odd = spark.createDataFrame([(7, [1.0]), (8, [2.0]), (9, [1.0, 0.1])], schema)
    assert {r["query_id"] for r in nearest_neighbours(few, odd).collect()} == {9}
    assert nearest_neighbours(few.limit(0), few.limit(0)).count() == 0
    assert vector_duplicates(few.limit(0)).count() == 0


def test_components_of_a_chain_and_a_star(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 130)] + [(7, 7), (200, 200), (None, 3)]
    got = {r["node"]: r["component"] for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert got == {**{i: 0 for i in range(41)}, **{i: 100 for i in range(100, 130)}}


def test_partners_at_the_least_cosine_meet_in_a_shard():
    rng = np.random.default_rng(4)
    x = unit(rng.standard_normal((6000, 32)))
    centres = fit_centres(x, 60)
    overlap = fit_overlap(x, centres, 0.95)
    away = rng.standard_normal(x.shape)
    away = unit(away - (away * x).sum(axis=1, keepdims=True) * x)
    partners = 0.95 * x + np.sqrt(1 - 0.95 ** 2) * away
    near, other = (np.argsort(-(v @ centres.T), axis=1)[:, :overlap] for v in (x, partners))
    assert (near[:, :, None] == other[:, None]).any(axis=(1, 2)).mean() > 0.999


def test_a_sample_sorts_few_rows_of_a_large_table(spark):
    made = spark.range(0, 20_000, 1, 16).selectExpr("id", "array(double(id % 15000), 1d) AS vector")
    rows = usable_vectors(made, "id", "vector").localCheckpoint()
    first = rows.select("key", "vector").distinct().orderBy("key").limit(100).collect()
    assert 100 <= first_vectors(rows, 100).count() < 400
    assert sample_vectors(rows, 100).tobytes() == b"".join(r["vector"] for r in first)
    assert len(sample_vectors(rows.where("id < 30"), 100)) == 30
