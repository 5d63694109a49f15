"""Generic keyed operations, path-based CSV readers and the export dialect."""

from __future__ import annotations

import csv
import glob
import io
import os
import uuid

from pyspark.sql import functions as F

from salarium.functions.columns import round_year, series_title
from salarium.operators.keyed import delete_by_key, run_sql, select_series, split_valid, upsert_by_key


def test_upsert_and_delete_by_key(spark):
    target = spark.createDataFrame(
        [(1, "a", 10), (2, "b", 20), (None, "n", 30), (3, "c", 40)], "k bigint, v string, o int"
    )
    rows = spark.createDataFrame(
        [(1, "a2", 1), (1, "a3", 2), (None, "m", 3), (4, "d", 4)], "k bigint, v string, o int"
    )
    got = sorted(map(tuple, upsert_by_key(target, rows, ["k"], ["o"]).collect()), key=str)
    want = sorted([(2, "b", 20), (None, "n", 30), (3, "c", 40), (1, "a3", 2), (None, "m", 3), (4, "d", 4)], key=str)
    assert got == want
    keys = spark.createDataFrame([(2,), (None,)], "k bigint")
    left = sorted(map(tuple, delete_by_key(target, keys, ["k"]).collect()), key=str)
    assert left == sorted([(1, "a", 10), (None, "n", 30), (3, "c", 40)], key=str)


def test_split_valid(spark):
    rows = spark.createDataFrame(
        [(1, 1, 5), (2, 1, 6), (3, None, 7), (4, 2, -1), (5, 9, 1), (6, 2, 3)],
        "rid int, k bigint, x int",
    )
    existing = spark.createDataFrame([(9,)], "k bigint")
    acc, rej = split_valid(
        rows, existing, unique=["k"], not_null=["x"], checks={"negative": F.col("x") >= 0}, order_by=["rid"]
    )
    assert sorted(r.rid for r in acc.collect()) == [1, 3, 6]
    assert {r.rid: r.reason for r in rej.collect()} == {2: "duplicate_key", 4: "negative", 5: "duplicate_key"}


def _write(folder, name, text):
    with open(os.path.join(folder, name), "w", encoding="utf-8", newline="") as fh:
        fh.write(text)


def test_small_functions(spark):
    row = spark.range(1).select(
        round_year(F.lit(2022.5)).alias("a"),
        round_year(F.lit(2023.5)).alias("b"),
        series_title(F.lit("Data Analyst"), F.lit("EN"), F.lit("IN")).alias("t"),
    ).first()
    assert (row.a, row.b) == (2022, 2024)
    assert row.t == "Log salary model: Data Analyst (EN) in IN"


def test_run_sql_and_select_series(spark):
    df = spark.createDataFrame([("J", "IN", "EN", 1), ("J", "US", "EN", 2)], "job_title string, company_location string, level string, v int")
    assert run_sql(spark, "SELECT sum(v) AS s FROM t", t=df).first().s == 3
    assert [r.v for r in select_series(df, "IN", "J", "EN").collect()] == [1]
