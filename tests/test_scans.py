"""Blocked scans equal a plain window over the whole key."""

from __future__ import annotations

import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from salarium.operators.scans import carry_last, carry_max, crowded, running_sum


def _rows():
    rng = random.Random(11)
    rows = []
    # one hot key holding most rows, a few small keys, and a NULL key
    for k, n in [("hot", 300), ("a", 7), ("b", 1), (None, 5)]:
        for order in rng.sample(range(1000), n):
            v = rng.choice([None, None, rng.randint(-50, 50)])
            rows.append((k, order, v, rng.randint(-9, 9)))
    return rows


def test_carry_last_equals_window(spark):
    df = spark.createDataFrame(_rows(), "k string, o long, v int, x int")
    before = Window.partitionBy("k").orderBy("o").rowsBetween(Window.unboundedPreceding, -1)
    want = df.withColumn("prev", F.last("v", ignorenulls=True).over(before))
    for block in [1, 3, 64, 5000]:
        got = carry_last(df, ["k"], "o", {"prev": F.col("v")}, block_size=block)
        assert sorted(map(tuple, got.select("k", "o", "prev").collect()), key=repr) == sorted(
            map(tuple, want.select("k", "o", "prev").collect()), key=repr
        )


def test_running_sum_equals_window(spark):
    rows = [(k, o, i % 2, x) for i, (k, o, _v, x) in enumerate(_rows())]
    df = spark.createDataFrame(rows, "k string, o long, t int, x int")
    upto = Window.partitionBy("k").orderBy("o", "t").rowsBetween(Window.unboundedPreceding, 0)
    want = df.withColumn("rs", F.sum("x").over(upto))
    for block in [1, 7, 5000]:
        got = running_sum(df, ["k"], ["o", "t"], {"rs": "x"}, block_size=block)
        assert sorted(map(tuple, got.select("k", "o", "t", "rs").collect()), key=repr) == sorted(
            map(tuple, want.select("k", "o", "t", "rs").collect()), key=repr
        )


def test_quantiles_with_small_blocks_equal_nearest_rank(spark):
    from salarium.operators.summary import salary_quantiles_by_group

    # made-up rows: id 1 repeated on both sides, a null salary, a null level
    sal = spark.createDataFrame(
        [(1, "DA", 2024, "IN", 100), (1, "DA", 2024, "IN", 300), (1, "DA", 2024, "IN", 300),
         (2, "DA", 2024, "IN", 50), (3, "DA", 2024, "IN", None), (4, "DA", 2024, "IN", 900),
         (5, "DS", 2023, "US", 70)],
        "id long, job_title string, work_year long, company_location string, salary_in_usd long",
    )
    lvl = spark.createDataFrame(
        [(1, "EN"), (1, "EN"), (2, "EN"), (3, "EN"), (4, None), (5, "SE"), (5, "EN")], "id long, level string"
    )
    pairs = {}
    for i, j, y, c, v in sal.collect():
        for li, lv in lvl.collect():
            if li == i and lv is not None and v is not None:
                pairs.setdefault((j, y, c, lv), []).append(v)

    def at(vals, p):
        import math

        return sorted(vals)[math.ceil(p * len(vals)) - 1]

    want = sorted((*k, len(v), at(v, 0.5), at(v, 0.9)) for k, v in pairs.items())
    for block in [1, 64, 1 << 16]:
        got = sorted(map(tuple, salary_quantiles_by_group(sal, lvl, block_size=block).collect()))
        assert got == want


def test_one_window_where_no_key_is_crowded(spark):
    """Without blocks the values are the same, and all scans of a key share one shuffle."""
    df = spark.createDataFrame(_rows(), "k string, o long, v int, x int")
    assert crowded(df, ["k"], 299) and not crowded(df, ["k"], 300)

    def scanned(blocks):
        rows = carry_last(df, ["k"], "o", {"prev": F.col("v")}, 64, blocks)
        rows = carry_max(rows, ["k"], "o", "most", F.col("x"), 64, blocks)
        return running_sum(rows, ["k"], ["o"], {"rs": "x"}, 64, blocks).select("k", "o", "prev", "most", "rs")

    assert sorted(map(tuple, scanned(False).collect()), key=repr) == sorted(map(tuple, scanned(True).collect()), key=repr)
    assert scanned(False)._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 1
