"""Operators against brute-force versions on skewed, odd inputs.

Inputs are made up for the tests: one group holds a third of the rows,
another is many exact copies of one row, and NULL keys are common.
"""

from __future__ import annotations

import random

import pytest

from pyspark.sql import Window
from pyspark.sql import functions as F

from starhouse.operators.lookup import (
    fanout_left_join,
    hot_keys,
    lookup_join,
    possible_matches,
)
from starhouse.operators.ordering import asc, columns
from starhouse.operators.sequence import dense_key
from starhouse.operators.versions import next_in_group
from starhouse.plans import gold


def skewed_rows(n=3000, seed=7):
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        r = rng.random()
        if r < 0.33:
            key = "HOT"
        elif r < 0.43:
            key = None
        else:
            key = f"K{rng.randint(0, 200)}"
        start = None if rng.random() < 0.05 else rng.randint(0, 50)
        rows.append((key, start, rng.randint(0, 5), rng.choice(["a", "b", None])))
    rows += [("COPY", 7, 1, "same")] * 400
    return rows


@pytest.mark.parametrize("partitions", [13, None])
def test_dense_key_matches_row_number(spark, partitions):
    df = spark.createDataFrame(skewed_rows(), "k string, s int, i int, t string")
    keys = [asc("k"), asc("s"), asc("i"), asc("t")]
    got = dense_key(df, keys, "key", num_partitions=partitions)
    want = df.withColumn("key", F.row_number().over(Window.orderBy(*columns(keys))))
    cols = ["key", "k", "s", "i", "t"]
    assert sorted(map(tuple, got.select(cols).collect()), key=repr) == sorted(
        map(tuple, want.select(cols).collect()), key=repr)


def test_dense_key_splits_copies(spark):
    df = spark.createDataFrame([("COPY", 1)] * 1000, "k string, v int")
    got = dense_key(df, [asc("k")], "key", num_partitions=8)
    assert sorted(r.key for r in got.collect()) == list(range(1, 1001))


def test_dense_key_on_empty_input(spark):
    df = spark.createDataFrame([], "k string")
    assert dense_key(df, [asc("k")], "key").count() == 0


@pytest.mark.parametrize("partitions", [11, None])
def test_next_in_group_matches_lead(spark, partitions):
    df = spark.createDataFrame(skewed_rows(), "k string, s int, i int, t string")
    order = [asc("s"), asc("i"), asc("t")]
    got = next_in_group(df, ["k"], order, "s", "next_s", num_partitions=partitions)
    w = Window.partitionBy("k").orderBy(*columns(order))
    want = df.withColumn("next_s", F.lead("s").over(w))
    cols = ["k", "s", "i", "t", "next_s"]
    assert sorted(map(tuple, got.select(cols).collect()), key=repr) == sorted(
        map(tuple, want.select(cols).collect()), key=repr)


def test_lookup_join_matches_plain_join(spark):
    probe = spark.createDataFrame([(k, s) for k, s, _, _ in skewed_rows()],
                                  "k string, s int")
    lookup = spark.createDataFrame(
        [(f"K{i}", i) for i in range(0, 150)] + [("HOT", -1), (None, -2)],
        "lk string, v int")
    for null_safe in (False, True):
        got = lookup_join(probe, lookup, "k", "lk", null_safe=null_safe,
                          hot={"HOT": 7, "K3": 2, None: 3})
        cond = (probe.k.eqNullSafe(lookup.lk) if null_safe else probe.k == lookup.lk)
        want = probe.join(lookup, cond, "left")
        cols = ["k", "s", "lk", "v"]
        assert sorted(map(tuple, got.select(cols).collect()), key=repr) == sorted(
            map(tuple, want.select(cols).collect()), key=repr)


def test_hot_keys_finds_the_dominant_key(spark):
    probe = spark.createDataFrame([(k,) for k, _, _, _ in skewed_rows(6000)], "k string")
    hot = hot_keys(probe, ["k"], min_share=0.05, sample_fraction=0.5)[0]
    assert "HOT" in hot and None in hot
    assert len(hot) <= 20


def test_fanout_left_join_matches_plain_join(spark):
    left = spark.createDataFrame(
        [(f"K{i}", i) for i in range(60)] + [("HOT", 1), (None, 2), (None, 3), ("K5", 9)],
        "k string, s int")
    right = spark.createDataFrame([(k, s) for k, s, _, _ in skewed_rows()], "rk string, v int")
    got = fanout_left_join(left, right, "k", "rk")
    want = left.join(right, left.k == right.rk, "left")
    cols = ["k", "s", "rk", "v"]
    assert sorted(map(tuple, got.select(cols).collect()), key=repr) == sorted(
        map(tuple, want.select(cols).collect()), key=repr)


def test_possible_matches_keep_every_match_and_few_others(spark):
    rows = spark.range(5000).selectExpr("if(id = 7, null, id) AS a", "if(id % 10 = 3, null, concat('p', id)) AS b")
    wanted = {"a": spark.createDataFrame([(None,), (11,), (9999,)], "k long"),
              "b": spark.createDataFrame([("p12",), ("p12",)], "k string")}
    found = possible_matches(rows, wanted)
    assert found.columns == ["a", "b"]
    got = {(r["a"], r["b"]) for r in found.collect()}
    assert {(None, "p7"), (11, "p11"), (12, "p12")} <= got
    assert found.count() == len(got) < 50
    assert possible_matches(rows, {"b": wanted["b"].where("k is null")}).count() == 0


def test_quarantine_looks_up_only_lines_that_may_lack_a_key(spark, monkeypatch):
    sales = spark.range(4000).selectExpr(
        "concat('o', id) AS sls_ord_num", "if(id % 500 = 1, null, concat('p', id % 50)) AS sls_prd_key",
        "if(id % 400 = 2, null, id % 1000) AS sls_cust_id", "date'2024-01-01' AS sls_order_dt",
        "date'2024-01-02' AS sls_ship_dt", "date'2024-01-03' AS sls_due_dt", "1 AS sls_sales", "1 AS sls_quantity",
        "1 AS sls_price")
    customers = spark.range(990).selectExpr("id AS customer_id", "int(id) AS customer_key")
    products = spark.range(50).selectExpr("concat('p', id) AS product_number", "int(id) AS product_key")
    keyed = gold.resolve_with_maps(sales, customers, products, hot=({}, {}))
    expected = gold.rejected_rows(keyed).drop("dwh_create_date").collect()
    looked_up = []
    monkeypatch.setattr(gold, "lookup_join", lambda probe, *a, **k: looked_up.append(probe.count()) or lookup_join(
        probe, *a, **k))
    got = gold.unknown_key_lines(sales, customers, products, hot=({}, {})).drop("dwh_create_date").collect()
    assert sorted(map(str, got)) == sorted(map(str, expected))
    assert len(expected) <= max(looked_up) < 200
