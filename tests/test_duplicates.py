"""Duplicate customers against a comparison of all pairs, and percentiles against sorted lists."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict

from pyspark.sql import functions as F
from starhouse.operators.percentiles import exact_percentiles
from starhouse.plans.duplicates import duplicate_customers, similar_names, similar_pairs

CUSTOMERS = "cst_id long, cst_key string, cst_firstname string, cst_lastname string"
DEMOGRAPHICS = "cid string, bdate date"


def one_edit(a: str, b: str) -> bool:
    """At most one character inserted, deleted or replaced."""
    if len(a) > len(b):
        a, b = b, a
    k = next((i for i in range(len(a)) if a[i] != b[i]), len(a))
    return a == b or len(b) - len(a) < 2 and b[k + 1:] == a[k + (len(a) == len(b)):]


def grouped(customers: list[tuple], demographics: list[tuple]) -> set[tuple]:
    """The expected rows, comparing every customer with every other."""
    born = defaultdict(set)
    for number, date in demographics:
        if number is not None and date is not None:
            born[number].add(date)
    group = {c[0]: c[0] for c in customers}

    def root(i):
        while group[i] != i:
            i = group[i]
        return i

    for i, key, first, last in customers:
        for j, other_key, other_first, other_last in customers:
            names = [first, last, other_first, other_last]
            if i >= j or not all(n and n.strip() for n in names):
                continue
            dates, other_dates = born[key], born[other_key]
            if (one_edit(first.lower(), other_first.lower()) and one_edit(last.lower(), other_last.lower())
                    and (dates & other_dates or not dates or not other_dates)):
                a, b = sorted((root(i), root(j)))
                group[b] = a
    members = defaultdict(list)
    for i in group:
        members[root(i)].append(i)
    named = {c[0]: c[2:] for c in customers}
    return {(i, r, len(ids), *named[i]) for r, ids in members.items() if len(ids) > 1 for i in ids}


def test_groups_equal_a_comparison_of_all_pairs(spark):
    rng = random.Random(5)
    # Made-up people: similar short names, accents, blanks, shared and missing birth dates.
    firsts = ["Ana", "Anna", "ana", "Hana", "Jo", "Joe", "é", "e", "ee", "", " ", None, "Zoë", "Zoe", "Maximilian" * 30]
    lasts = ["Li", "Lee", "Lie", "Ruiz", "Ruis", "Rui", "Wu", None, "Smith", "Smyth", "Smithe"]
    for n_dates in (1, 6):
        customers = [(i - 5, f"K{i}", rng.choice(firsts), rng.choice(lasts)) for i in range(90)]
        customers += [(500 + i, None, "Same", "Name") for i in range(20)]
        dates = [None, *(dt.date(1980, 1, d) for d in range(1, 1 + n_dates))]
        people = [(f"K{rng.randrange(95)}", rng.choice(dates)) for _ in range(110)] + [(None, dates[1])]
        got = duplicate_customers(spark.createDataFrame(customers, CUSTOMERS),
                                  spark.createDataFrame(people, DEMOGRAPHICS)).collect()
        assert len(got) == len(set(map(tuple, got)))
        assert set(map(tuple, got)) == grouped(customers, people)


def test_similar_names(spark):
    names = ["ab", "ba", "a", "abc", "xbc", "", "é"]
    got = similar_names(spark.createDataFrame([(n,) for n in names if n], "name string")).collect()
    assert {tuple(r) for r in got} == {(a, b) for a in names for b in names if a and b and one_edit(a, b)}


def test_exact_percentiles(spark):
    rng = random.Random(6)
    rows = [(g, rng.choice([-2 ** 31, -70_000, -1, 0, 1, 65_535, 65_536, rng.randrange(2 ** 31)]))
            for g in ("a", "b", None) for _ in range(57)] + [("one", 7)]
    frame = spark.createDataFrame(rows, "g string, v int").withColumn("n", F.lit(1))
    got = {r["g"]: r for r in exact_percentiles(frame, "g", "v", "n", [1, 50, 99, 100]).collect()}
    for group in {g for g, _ in rows}:
        values = sorted(v for g, v in rows if g == group)
        assert got[group]["rows"] == len(values)
        for p in (1, 50, 99, 100):
            assert got[group][f"p{p}"] == values[-(-p * len(values) // 100) - 1]


def test_similar_name_pairs_are_listed_once_by_id(spark):
    pairs = spark.createDataFrame(
        [("anna", "berg", 1, False), ("ana", "berg", 2, True), ("anna", "bergh", 3, False), ("otto", "berg", 4, False)],
        "first string, last string, pair_id long, undated boolean")
    found = similar_pairs(pairs)
    assert found.columns == ["pair_id", "undated", "other_id", "other_undated"]
    rows = found.collect()
    assert sorted(sorted((r.pair_id, r.other_id)) for r in rows) == [
        [1, 1], [1, 2], [1, 3], [2, 2], [2, 3], [3, 3], [4, 4]]
    assert all(r.undated == (r.pair_id == 2) and r.other_undated == (r.other_id == 2) for r in rows)
