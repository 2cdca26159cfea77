"""Distinct buyers of any period, from one small stored summary of each day.

A summary is a sketch of a day's customer keys. It has at most 16 KB, however
many customers bought, and sketches merge without counting anyone twice. So a
period is answered without reading the sales again. The standard error is under
1 %; small numbers are practically exact.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.dates import month_start
from ..sources.warehouse import Warehouse

SUMMARIES = "summaries"
DAILY_BUYERS = "daily_buyers"
_SKETCH_BITS = 14


def daily_buyers(fact: DataFrame) -> DataFrame:
    """``order_date`` and ``buyers``, the sketch of that day's customers."""
    return fact.where("order_date is not null").groupBy("order_date").agg(
        F.hll_sketch_agg("customer_key", _SKETCH_BITS).alias("buyers"))


def store_daily_buyers(fact: DataFrame, warehouse: Warehouse) -> int:
    """Replace the stored summaries by those of ``fact``; returns the number of days."""
    return warehouse.write(daily_buyers(fact), SUMMARIES, DAILY_BUYERS)


def add_daily_buyers(new_lines: DataFrame, warehouse: Warehouse) -> int:
    """Add the summaries of newly arrived sales lines; earlier ones stay as they are.

    A day that already has a summary then has two, which count as one. Adding
    the same lines again changes no answer.
    """
    return warehouse.append(daily_buyers(new_lines), SUMMARIES, DAILY_BUYERS)


def buyers_between(warehouse: Warehouse, first_day: dt.date, last_day: dt.date) -> int:
    """Distinct buyers from ``first_day`` to ``last_day``, both included."""
    days = warehouse.read(SUMMARIES, DAILY_BUYERS).where(F.col("order_date").between(first_day, last_day))
    return days.agg(F.hll_sketch_estimate(F.hll_union_agg("buyers"))).first()[0] or 0


def buyers_by_months(warehouse: Warehouse) -> DataFrame:
    """Distinct buyers of every period from one month with sales to the same or a later one."""
    months = (warehouse.read(SUMMARIES, DAILY_BUYERS).groupBy(month_start("order_date").alias("month"))
              .agg(F.hll_union_agg("buyers").alias("buyers")))
    # One row per pair of calendar months, however many sales there are.
    periods = months.select(F.col("month").alias("first_day")).join(months, F.col("first_day") <= F.col("month"))
    so_far = F.hll_union_agg("buyers").over(Window.partitionBy("first_day").orderBy("month"))
    return periods.withColumn("buyers", so_far).select(
        "first_day", F.last_day("month").alias("last_day"), F.hll_sketch_estimate("buyers").alias("nb_buyers"))
