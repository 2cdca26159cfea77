"""Held sales lines: admitted once, whatever arrives first, and kept over a stop."""

from __future__ import annotations

import os

import pytest
import small_warehouse as small
from pyspark.sql import functions as F
from starhouse.plans.silver import silver_products, silver_sales
from starhouse.sources.raw import read_raw
from starhouse.streaming import waiting_sales as waiting


def rows(df) -> list[tuple]:
    return sorted(map(tuple, df.drop("dwh_create_date").collect()), key=repr)


def deliver(df, folder: str, part: int, parts: int) -> None:
    """Add one of ``parts`` shares of the rows to the stream's folder."""
    share = df.where(F.pmod(F.xxhash64(*df.columns), F.lit(parts)) == part).coalesce(1)
    share.write.mode("append").parquet(folder)


@pytest.mark.parametrize("order", ["sales first", "customers first", "in turn"])
def test_lines_wait_for_their_customer(spark, tmp_path, order):
    raw = small.write_raw(spark, str(tmp_path / "raw"))
    sales, customers = (read_raw(spark, raw, t) for t in ("crm_sales_details", "crm_cust_info"))
    sales = sales.unionByName(sales.where("sls_ord_num in ('SO1', 'SO5')"))  # repeated lines stay
    products = silver_products(read_raw(spark, raw, "crm_prd_info"))
    folders = [str(tmp_path / t) for t in ("sales", "customers")]
    for folder, df in zip(folders, (sales, customers), strict=True):
        df.limit(0).coalesce(1).write.parquet(folder)
    steps = {"sales first": [(0, 0), (0, 1), (1, 0), (1, 1)], "customers first": [(1, 0), (1, 1), (0, 0), (0, 1)],
             "in turn": [(0, 0), (1, 1), (0, 1), (1, 0)]}[order]
    out, checkpoint = str(tmp_path / "out"), str(tmp_path / "checkpoint")
    for which, part in steps:  # the stream stops after each delivery and goes on with the next
        deliver((sales, customers)[which], folders[which], part, 2)
        waiting.run_waiting_sales_stream(spark, *folders, products, out, checkpoint, max_files_per_trigger=1)

    cleaned = silver_sales(sales)
    ids, numbers = ({r[0] for r in df.collect()} for df in (customers.select("cst_id"), products.select("prd_key")))
    fits = {name: [] for name in ("admitted", "apart", "held")}
    for row in rows(cleaned):
        number, customer = row[1], row[2]
        kind = "apart" if customer is None or number not in numbers else "admitted" if customer in ids else "held"
        fits[kind].append(row)
    assert all(fits.values())
    assert rows(waiting.stored(spark, out, "admitted")) == fits["admitted"]
    assert rows(waiting.stored(spark, out, "apart")) == fits["apart"]
    assert rows(waiting.still_waiting(spark, out)) == fits["held"]


def test_a_repeated_batch_replaces_its_own_rows(spark, tmp_path):
    raw = small.write_raw(spark, str(tmp_path / "raw"))
    lines = silver_sales(read_raw(spark, raw, "crm_sales_details")).drop("dwh_create_date")
    batch = lines.withColumns({"customer_id": F.lit(None).cast("long"), "is_line": F.lit(True)})
    arrivals = spark.createDataFrame([(1, False), (1, False), (None, False)], "customer_id long, is_line boolean")
    products = spark.createDataFrame([("R1", True), ("H1", True)], "_number string, _sold boolean")
    out = str(tmp_path / "out")
    for batch_id, df in ((0, batch), (1, arrivals), (1, arrivals), (2, arrivals)):
        waiting._store_batch(batch.limit(0).unionByName(df, allowMissingColumns=True), batch_id, products, out)
    assert os.path.isdir(os.path.join(out, "admitted", "batch_id=2"))
    assert rows(waiting.stored(spark, out, "admitted")) == rows(lines.where("sls_cust_id = 1 and sls_prd_key in ('R1', 'H1')"))


def test_only_lines_that_may_have_to_wait_are_looked_up(spark, tmp_path, monkeypatch):
    lines = spark.range(4000).selectExpr(
        "concat('o', id) AS sls_ord_num", "if(id % 500 = 1, null, concat('p', id % 50)) AS sls_prd_key",
        "if(id % 400 = 2, null, id % 1000) AS sls_cust_id", "date'2024-01-01' AS sls_order_dt",
        "date'2024-01-02' AS sls_ship_dt", "date'2024-01-03' AS sls_due_dt", "1 AS sls_sales", "1 AS sls_quantity",
        "1 AS sls_price", "cast(null AS long) AS customer_id", "true AS is_line")
    arrivals = spark.range(990).selectExpr("id AS customer_id", "false AS is_line")
    products = spark.range(50).selectExpr("concat('p', id) AS _number", "true AS _sold")
    looked_up, lookup_join, out = [], waiting.lookup_join, str(tmp_path / "out")
    monkeypatch.setattr(waiting, "lookup_join", lambda probe, *a, **k: looked_up.append(probe.count()) or lookup_join(
        probe, *a, **k))
    waiting._store_batch(lines.unionByName(arrivals, allowMissingColumns=True), 0, products, out)
    counts = {t: waiting.stored(spark, out, t).count() for t in ("apart", "held", "admitted")}
    assert counts == {"apart": 18, "held": 40, "admitted": 3942}
    assert max(looked_up) < 200
