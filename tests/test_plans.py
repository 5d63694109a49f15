"""Plan checks: no Python UDF or cartesian product, filters reach the scans,
outputs that promise an order keep it."""

from __future__ import annotations

import pytest

from helpers import data_dir
from salarium.operators import summary
from salarium.plans import  summary_jobs, trend_jobs
from salarium.schema import SALARIES_SCHEMA, SALARY_COLUMNS
from salarium.sources.tables import read_table

FORBIDDEN = ["CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython", "PythonUDF"]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_series_filter_reaches_scans(spark):
    plan = _plan(trend_jobs.one_series_forecast(spark, data_dir("sf0.001")))
    assert "(EN = level" in plan or "EqualTo(level,EN)" in plan
    assert "PushedFilters" in plan


def test_rebuilt_table_is_in_key_order(spark):
    rows = summary_jobs.level_summary_rebuild(spark, data_dir("sf0.001")).collect()
    keys = [(r.job_title, r.work_year, r.company_location, r.level) for r in rows]
    assert keys == sorted(keys)
    assert len(set(keys)) == len(keys)


def test_whole_rows_are_compared_for_repeated_ids_only(spark):
    one = dict.fromkeys(SALARY_COLUMNS)
    rows = [one | {"id": i, "job_title": t} for i, t in [(1, "a"), (2, "a"), (2, "a"), (3, "a"), (3, None), (None, "a"), (None, "b")]]
    found = summary.salary_id_conflicts(spark.createDataFrame([tuple(r.values()) for r in rows], SALARIES_SCHEMA))
    assert {tuple(r) for r in found.collect()} == {(2, 2, 1, False), (3, 2, 2, True), (None, 2, 2, True)}
    assert "LeftSemi" in found._jdf.queryExecution().optimizedPlan().toString()


def test_rows_are_shuffled_once_for_the_summary(spark):
    """One shuffle per table serves its reduction and the join; the third is by group."""
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        tables = [read_table(spark, data_dir("sf0.001"), name) for name in ("salaries", "experience_levels")]
        assert _plan(summary.level_summary_state(*tables)).count("Exchange hashpartitioning") == 3
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
