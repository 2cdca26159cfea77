"""Product sets, forecasts, buyer summaries and warehouse comparison against direct computations."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest
from starhouse.plans import baskets, buyers, changes, forecast
from starhouse.plans import queries as q
from starhouse.sources.warehouse import Warehouse


def test_frequent_sets_equal_a_count_of_all_subsets(spark):
    rng = random.Random(3)
    orders = [(f"o{i}", p) for i in range(150) for p in rng.choices(range(1, 9), k=rng.randrange(1, 8))]
    # One product set repeated often, an order without number and one of a rare product.
    orders += [(f"x{i}", p) for i in range(30) for p in (2, 4, 6, 8, 9)] + [(None, p) for p in range(1, 9)] + [("o1", 10)]
    names = {p: None if p == 3 else f"name {p % 4}" for p in range(1, 11)}
    held = defaultdict(set)
    for order, product in orders:
        if order is not None:
            held[order].add(product)
    counts = Counter(s for products in held.values() for k in range(3, 10) for s in combinations(sorted(products), k))
    got = baskets.frequent_product_sets(
        spark.createDataFrame(orders, "order_number string, product_key int"),
        spark.createDataFrame(list(names.items()), "product_key int, product_name string"), min_orders=6).collect()
    assert {(tuple(r[0]), tuple(r[1]), r[2]) for r in got} == {
        (s, tuple(names[p] for p in s), n) for s, n in counts.items() if n >= 6}
    assert len(got) == len({tuple(r[0]) for r in got}) and max(len(r[0]) for r in got) > 4


def test_no_frequent_sets(spark):
    fact = spark.createDataFrame([("a", 1), ("a", 2)], "order_number string, product_key int")
    products = spark.createDataFrame([(1, "x"), (2, "y")], "product_key int, product_name string")
    for rows in (fact, fact.limit(0)):
        got = baskets.frequent_product_sets(rows, products)
        assert got.collect() == []
        assert got.schema.simpleString() == "struct<product_keys:array<int>,product_names:array<string>,nb_orders:bigint>"


def month_after(n: int) -> dt.date:
    return dt.date(2020 + n // 12, n % 12 + 1, 1)


def test_forecast_equals_least_squares(spark):
    rng = random.Random(4)
    # Product 1 has gaps, product 2 starts late, product 3 is too young.
    lines = [(p, month_after(t) + dt.timedelta(days=rng.randrange(28)), rng.randrange(50, 150) + 3 * t)
             for p, start in ((1, 0), (2, 20), (3, 30)) for t in range(start, 47) if p > 1 or t % 5
             for _ in range(3)]
    odd = [(1, dt.date(2021, 5, 5), 10 ** 8), (2, None, 7), (2, dt.date(2022, 5, 5), None)]
    fact = spark.createDataFrame(lines + odd, "product_key int, order_date date, sales_amount int")
    products = spark.createDataFrame([(1, "a"), (2, "b"), (3, "c")], "product_key int, category string")
    got = {(r["category"], r["month"]): r for r in forecast.category_forecast(fact, products).collect()}
    assert len(got) == 24
    for product, category, start in ((1, "a", 1), (2, "b", 20)):
        sales = np.zeros(47)
        for p, day, amount in lines:
            if p == product:
                sales[(day.year - 2020) * 12 + day.month - 1] += amount
        t = np.arange(start, 59)
        design = np.column_stack([t, *((t % 12 == m).astype(float) for m in range(12))])
        fitted = np.linalg.lstsq(design[:47 - start], sales[start:], rcond=None)[0]
        for k in range(47, 59):
            row = got[category, month_after(k)]
            assert row["forecast"] == pytest.approx(design[k - start] @ fitted)
            assert row["last_year_sales"] == sales[k - 12]


def test_buyers_of_periods(spark, tmp_path):
    rng = random.Random(5)
    lines = [(dt.date(2023, 1, 1) + dt.timedelta(days=rng.randrange(200)), int(rng.paretovariate(0.3)) % 40_000)
             for _ in range(60_000)]
    lines += [(dt.date(2024, 3, 31), 1)] * 50 + [(None, 99_999)]
    old = [r for r in lines if r[0] is None or r[0].month != 5]
    wh = Warehouse(spark, str(tmp_path / "summaries"))
    schema = "order_date date, customer_key int"
    buyers.store_daily_buyers(spark.createDataFrame(old, schema), wh)
    new = spark.createDataFrame([r for r in lines if r[0] is not None and r[0].month == 5], schema)
    for _ in range(2):  # a repeated delivery changes nothing
        buyers.add_daily_buyers(new, wh)

    def exact(first, last):
        return len({c for d, c in lines if d is not None and first <= d <= last})

    got = buyers.buyers_by_months(wh).collect()
    months = {d.replace(day=1) for d, _ in lines if d is not None}
    assert len(got) == len(set(got)) == len(months) * (len(months) + 1) // 2
    for r in got:
        n = exact(r["first_day"], r["last_day"])
        assert r["first_day"] in months and abs(r["nb_buyers"] - n) <= max(1, 0.05 * n)
    period = dt.date(2023, 2, 11), dt.date(2023, 5, 9)
    assert buyers.buyers_between(wh, *period) == pytest.approx(exact(*period), rel=0.05)
    assert buyers.buyers_between(wh, dt.date(1999, 1, 1), dt.date(1999, 1, 2)) == 0


def test_row_copies(spark):
    schema = "a string, b int"
    before = [("x", 1)] * 3 + [("X", 1), (None, None), (None, None)]
    after = [("x", 1)] * 2 + [("x ", 1), (None, None)]
    got = changes.row_copies(spark.createDataFrame(before, schema), spark.createDataFrame(after, schema)).collect()
    assert {tuple(r) for r in got} == {
        (*row, before.count(row), after.count(row)) for row in {*before, *after}}


def test_parts_that_hold_the_same_rows_are_left_out(spark):
    schema = "day int, a string, b string"
    before = [(1, "x", None), (1, "y", "y"), (None, "x", "x"), (2, "x", None), (3, "x", "x"), (3, "x", "x"), (4, "x", "x")]
    after = [(None, "x", "x"), (1, "y", "y"), (1, "x", None), (2, None, "x"), (3, "y", "y"), (3, "y", "y"), (5, "x", "x")]
    frames = [spark.createDataFrame(rows, schema) for rows in (before, after)]
    for rows, left in zip((before, after), changes.without_equal_parts(*frames, ("day",))):
        assert sorted(map(str, map(tuple, left.collect()))) == sorted(str(r) for r in rows if r[0] not in (None, 1))
    assert not any(left.count() for left in changes.without_equal_parts(frames[0], frames[0]))


def test_changes_between_warehouses(spark, data_dir):
    raw_dir = f"{data_dir}/sf0.001"
    before, after, rows = q.built_warehouse(spark, raw_dir), q.new_warehouse(spark, "after"), q.new_warehouse(spark, "rows")
    for layer, table in changes.TABLES:
        stored = before.read(layer, table)
        after.write(stored.where("quantity > 1") if table == "fact_sales" else stored, layer, table)
    got = {r["table_name"]: r for r in changes.warehouse_changes(spark, before, after, rows).collect()}
    assert len(got) == 9
    all_sales, kept = (wh.read("gold", "fact_sales").count() for wh in (before, after))
    assert tuple(got.pop("fact_sales"))[2:] == (all_sales, kept, kept, all_sales - kept, 0)
    assert all(r["rows_before"] == r["unchanged"] == r["rows_after"] and not r["removed"] + r["added"]
               for r in got.values())
    stored = rows.read("gold", "fact_sales").selectExpr("sum(copies_before - copies_after)").first()[0]
    assert stored == all_sales - kept
