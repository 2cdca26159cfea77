"""Every branch of the column rules, on small hand-made inputs."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from starhouse.functions import dates, labels, measures, text


def apply(spark, rule, values, type_name="string"):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], f"i int, v {type_name}")
    return [r[0] for r in df.orderBy("i").select(rule(F.col("v"))).collect()]


def test_strip_names(spark):
    # Made-up names padded with tab, CR/LF and no-break space.
    got = apply(spark, text.strip, [" Ana\t", "  ", None, " Bo\r\n", "Cy 　"])
    assert got == ["Ana", "", None, "Bo", "Cy"]
    assert apply(spark, text.strip, got) == got


def test_strip_matches_python_whitespace(spark):
    values = [f"{c}x{c}" for c in text.WHITESPACE]
    assert apply(spark, text.strip, values) == [v.strip() for v in values]


def test_decode_marital_status(spark):
    got = apply(spark, text.decode_marital_status, [" m ", "S", "Married", None, "", "x"])
    assert got == ["Married", "Single", "n/a", "n/a", "n/a", "n/a"]


def test_decode_crm_gender(spark):
    got = apply(spark, text.decode_crm_gender, ["f", "M\r\n", "Male", None, ""])
    assert got == ["Female", "Male", "n/a", "n/a", "n/a"]


def test_decode_erp_gender(spark):
    got = apply(spark, text.decode_erp_gender,
                [" female ", "F", "Male", "m", "", None, "U", "FEMALE"])
    assert got == ["Female", "Female", "Male", "Male", "n/a", "n/a", "n/a", "Female"]


def test_decode_product_line(spark):
    got = apply(spark, text.decode_product_line, ["M", "r ", "S", "T", "X", None, "\tt"])
    assert got == ["Mountain", "Road", "Other Sales", "Touring", "n/a", "n/a", "Touring"]


def test_normalize_country(spark):
    got = apply(spark, text.normalize_country,
                [" DE ", "US", "USA", "de", " France", " ", None, "", "Usa"])
    assert got == ["Germany", "United States", "United States", "de", "France", "n/a",
                   "n/a", "n/a", "Usa"]


def test_strip_id_prefix(spark):
    got = apply(spark, text.strip_id_prefix, ["NASAW1", "NASNAS1", "nasAW1", "NAS", None,
                                               " NASAW1", "AW1 "])
    assert got == ["AW1", "NAS1", "nasAW1", "", None, " NASAW1", "AW1 "]


def test_strip_id_dashes(spark):
    assert apply(spark, text.strip_id_dashes, ["A-W-1", " AW-1", None, "AW1"]) == [
        "AW1", " AW1", None, "AW1"]


def test_derive_category_id(spark):
    assert apply(spark, text.derive_category_id, ["BI-RB-R1", "BI-RB", "A-B", None, ""]) == [
        "BI_RB", "BI_RB", "A-B", None, ""]


def test_derive_product_number(spark):
    got = apply(spark, text.derive_product_number,
                ["BI-RB-R1-44", "BI-RB-R", "BI-RB-", None, "ÉÉ-ÉÉ-Ü1"])
    assert got == ["R1-44", "R", "BI-RB-", None, "Ü1"]


def test_parse_yyyymmdd(spark):
    got = apply(spark, dates.parse_yyyymmdd,
                [20240229, 20230229, 20231301, 2023011, -2023011, 0, None, 10000101,
                 99991231, 20241131],
                "int")
    assert got == [dt.date(2024, 2, 29), None, None, None, None, None, None,
                   dt.date(1000, 1, 1), dt.date(9999, 12, 31), None]


def test_default_blank_and_zero(spark):
    assert apply(spark, text.default_blank, ["", " ", None, " Yes"]) == ["n/a", " ", "n/a",
                                                                          " Yes"]
    assert apply(spark, text.default_zero, [None, -5, 3], "int") == [0, -5, 3]


def test_null_after(spark):
    def rule(c):
        return dates.null_after(c, dt.date(2025, 1, 1))

    got = apply(spark, rule, [dt.date(2025, 1, 1), dt.date(2025, 1, 2), dt.date(1900, 1, 1),
                              None], "date")
    assert got == [dt.date(2025, 1, 1), None, dt.date(1900, 1, 1), None]


REPAIRS = [
    # amount, quantity, price, expected amount, expected price
    (20, 2, 10, 20, 10), (99, 2, 10, 20, 10), (None, 2, 10, 20, 10), (-20, 2, 10, 20, 10),
    (20, 2, -10, 20, 10), (20, 2, None, 0, 0), (20, 2, 0, 0, 0), (20, 0, 10, 0, 10),
    (20, 0, -10, 0, 0), (20, None, 10, 0, 10), (20, None, -10, 0, 0), (20, -2, -10, -20, 10),
]


def test_amount_and_price_repair(spark):
    df = spark.createDataFrame([r[:3] for r in REPAIRS], "a int, q int, p int")
    got = df.select(measures.repaired_amount("q", "p"), measures.repaired_price("q", "p"))
    assert [tuple(r) for r in got.collect()] == [r[3:] for r in REPAIRS]


def test_amount_overflow_fails(spark):
    df = spark.createDataFrame([(2_000_000_000, 2)], "q int, p int")
    with pytest.raises(Exception, match="(?i)overflow"):
        df.select(measures.repaired_amount("q", "p")).collect()


def test_full_name_and_shorten(spark):
    df = spark.createDataFrame([("Ana", "Ruiz"), ("Cy", None), (" A", "B ")], "f string, l string")
    assert [r[0] for r in df.select(text.full_name("f", "l")).collect()] == [
        "Ana Ruiz", None, " A B "]
    names = ["x" * 30, "y" * 31, None, "é" * 40]
    assert apply(spark, text.shorten, names) == ["x" * 30, "y" * 30 + "...", None,
                                                 "é" * 30 + "..."]


def test_labels(spark):
    df = spark.createDataFrame([(1234.0, 1_234_567.0, 12.345, dt.date(2024, 1, 15))],
                               "a double, m double, p double, d date")
    row = df.select(labels.euros("a"), labels.millions("m"), labels.millions("m", 2, True),
                    labels.euros_short("a"), labels.count_label("a"), labels.percent("p"),
                    labels.year_month("d")).first()
    assert tuple(row) == ("1,234 €", "1.2M€", "1.23M €", "1234€", "1,234", "12.3%", "2024-01")
