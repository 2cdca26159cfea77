"""Streams: results independent of the batch split, and of a stop and restart."""

from __future__ import annotations

import datetime as dt
import os

import pytest

import small_warehouse as sw
from starhouse.plans import loads
from starhouse.plans.silver import silver_sales
from starhouse.sources.raw import read_raw
from starhouse.sources.warehouse import Warehouse
from starhouse.streaming import sales_stream as stream

LOAD_TS = dt.datetime(2025, 1, 1, 12, 0, 0)


def split_into_files(spark, raw_dir, folder, parts):
    """Write the raw sales lines as ``parts`` files, in file order, into ``folder``."""
    sales = read_raw(spark, raw_dir, "crm_sales_details").coalesce(1)
    rows = sales.collect()
    size = -(-len(rows) // parts)
    paths = []
    for i in range(parts):
        chunk = rows[i * size:(i + 1) * size]
        path = os.path.join(folder, f"part-{i:03d}")
        spark.createDataFrame(chunk, sales.schema).coalesce(1).write.parquet(path)
        paths.append(path)
    return paths


def stage(paths, folder, upto):
    """Make the first ``upto`` files visible in the stream folder."""
    os.makedirs(folder, exist_ok=True)
    for i, path in enumerate(paths[:upto]):
        for name in os.listdir(path):
            if name.endswith(".parquet"):
                target = os.path.join(folder, f"{i:03d}-{name}")
                if not os.path.exists(target):
                    os.link(os.path.join(path, name), target)


def rows(df, drop=()):
    cols = [c for c in df.columns if c not in drop]
    return sorted(map(tuple, df.select(*cols).collect()), key=repr)


@pytest.fixture(scope="module")
def setup(spark, data_dir, tmp_path_factory):
    raw_dir = os.path.join(data_dir, "sf0.001")
    base = tmp_path_factory.mktemp("streams")
    paths = split_into_files(spark, raw_dir, str(base / "parts"), 5)
    dims = Warehouse(spark, str(base / "dims"))
    loads.full_load(spark, raw_dir, dims, load_ts=LOAD_TS)
    return raw_dir, base, paths, dims


@pytest.mark.parametrize("per_trigger", [1, 2])
def test_silver_stream_with_restart(spark, setup, per_trigger):
    raw_dir, base, paths, _ = setup
    run = base / f"silver-{per_trigger}"
    source, sink, ckpt = str(run / "in"), str(run / "out"), str(run / "ckpt")
    stage(paths, source, 2)
    stream.run_silver_sales_stream(spark, source, sink, ckpt, max_files_per_trigger=per_trigger)
    stage(paths, source, 5)
    stream.run_silver_sales_stream(spark, source, sink, ckpt, max_files_per_trigger=per_trigger)
    got = spark.read.parquet(sink)
    want = silver_sales(read_raw(spark, raw_dir, "crm_sales_details"))
    assert rows(got, ("dwh_create_date",)) == rows(want, ("dwh_create_date",))


def test_fact_stream_with_restart(spark, setup):
    raw_dir, base, paths, dims = setup
    run = base / "fact"
    source, out, ckpt = str(run / "in"), str(run / "out"), str(run / "ckpt")
    stage(paths, source, 3)
    stream.run_fact_sales_stream(spark, source, dims, out, ckpt, max_files_per_trigger=1)
    stage(paths, source, 5)
    stream.run_fact_sales_stream(spark, source, dims, out, ckpt, max_files_per_trigger=2)
    drop = ("sale_key", "dwh_create_date", "batch_id")
    fact = spark.read.parquet(os.path.join(out, "fact"))
    assert fact.select("sale_key").distinct().count() == fact.count()
    rejected = spark.read.parquet(os.path.join(out, "rejected"))
    assert rows(fact, drop) == rows(dims.read("gold", "fact_sales"), drop)
    assert rows(rejected, drop) == rows(dims.read("gold", "rejected_sales"), drop)


def test_monthly_stream_with_restart(spark, setup):
    raw_dir, base, paths, dims = setup
    run = base / "monthly"
    source, out, ckpt = str(run / "in"), str(run / "out"), str(run / "ckpt")
    stage(paths, source, 1)
    stream.run_monthly_revenue_stream(spark, source, dims, out, ckpt, max_files_per_trigger=1)
    stage(paths, source, 5)
    stream.run_monthly_revenue_stream(spark, source, dims, out, ckpt, max_files_per_trigger=1)
    want = loads.kpi.kpi_monthly_revenue(dims.read("gold", "fact_sales"))
    assert rows(spark.read.parquet(out)) == rows(want)


def test_fact_stream_keeps_no_copy_of_keyed_lines(spark, setup, monkeypatch):
    raw_dir, base, paths, dims = setup
    run = base / "fact-copies"
    source, out, ckpt = str(run / "in"), str(run / "out"), str(run / "ckpt")
    stage(paths, source, 1)
    kind, kept = type(spark.range(1)), []
    persist = kind.persist
    monkeypatch.setattr(kind, "persist", lambda df, *a: kept.append(df.columns) or persist(df, *a))
    stream.run_fact_sales_stream(spark, source, dims, out, ckpt)
    assert kept and not any("customer_key" in columns for columns in kept)
