"""Numbering of rows in order, for groups of any size."""

import random

from moundkit.operators.ids import number_in_order


def test_rows_are_numbered_in_order_within_their_group(spark):
    rnd = random.Random(1)
    rows = [(rnd.choice(["a", "a", "a", "b", None]), rnd.randrange(50), i) for i in range(3_000)]
    df = spark.createDataFrame(rows, "g string, x int, i long").repartition(7)
    expected = {}
    for g in ("a", "b", None):
        own = sorted((x, i) for group, x, i in rows if group == g)
        expected |= {i: n for n, (_, i) in enumerate(own, 1)}
    assert {r["i"]: r["number"] for r in number_in_order(df, ["x", "i"], ["g"]).collect()} == expected


def test_all_rows_are_numbered_once_even_when_they_are_equal(spark):
    df = spark.createDataFrame([(1,)] * 500 + [(2,)] * 10, "x int")
    rows = number_in_order(df, ["x"], column="n").collect()
    assert sorted(r["n"] for r in rows) == list(range(1, 511))
    assert all(r["n"] > 500 for r in rows if r["x"] == 2)
    assert number_in_order(df.limit(0), ["x"]).count() == 0
