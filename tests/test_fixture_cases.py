"""Hand-checked cases: the small fixture's summary and models, each change case
and the CSV edge cases."""

from __future__ import annotations

import math
from datetime import datetime

import pytest

import fixture_data as FX
from salarium.operators import summary as S
from salarium.operators import trend as TR
from salarium.plans.change_jobs import apply_change_batch


def _summary_dict(df):
    return {(r.job_title, r.work_year, r.company_location, r.level): r.salary_in_usd for r in df.collect()}


def test_fixture_summary(spark):
    got = _summary_dict(S.level_summary(FX.salaries_df(spark), FX.levels_df(spark)))
    assert got == FX.EXPECTED_SUMMARY


def _close(a, b):
    if a is None or b is None:
        return a is None and b is None
    return math.isclose(a, b, rel_tol=1e-6, abs_tol=1e-6)


def test_fixture_models(spark):
    summary = S.level_summary(FX.salaries_df(spark), FX.levels_df(spark))
    fitted = {(r.job_title, r.company_location, r.level): r for r in TR.fit_series(summary).collect()}
    assert set(fitted) == set(FX.EXPECTED_MODELS)
    for key, (status, s0, a, b, rank, sse, sv1, sv2) in FX.EXPECTED_MODELS.items():
        r = fitted[key]
        assert r.status == status, key
        assert _close(r.s0, s0), key
        for got, want in [(r.a, a), (r.b, b), (r.sse, sse), (r.sv1, sv1), (r.sv2, sv2)]:
            assert _close(got, want), (key, got, want)
        assert r.fit_rank == rank, key


def test_fixture_names_labels_and_curves(spark):
    summary = S.level_summary(FX.salaries_df(spark), FX.levels_df(spark))
    fitted = TR.fit_series(summary)
    models = {(r.job_title, r.company_location, r.level): r for r in TR.model_table(fitted).collect()}
    m = models[("Data Analyst", "IN", "EN")]
    assert m.name == "IN_Data_Analyst_EN_log_salary_model"
    assert m.label == "ln(S) = 0.6931t + 9.2103"
    curve = TR.forecast(fitted).collect()
    assert len(curve) == 300
    da = sorted((r.i, r.pred) for r in curve if r.job_title == "Data Analyst")
    assert math.isclose(da[0][1], 10000, rel_tol=1e-9)
    assert math.isclose(da[-1][1], 1280000, rel_tol=1e-9)
    chart = TR.chart_data(summary, fitted).collect()
    kinds = [r.kind for r in chart]
    assert (kinds.count("model"), kinds.count("observed"), kinds.count("base")) == (300, 6, 3)


def test_fixture_requests(spark):
    summary = S.level_summary(FX.salaries_df(spark), FX.levels_df(spark))
    models = TR.model_table(TR.fit_series(summary))
    # made-up requests: one stored series, one without data
    req = spark.createDataFrame(
        [(1, datetime(2025, 1, 1), "Data Analyst", "IN", "EN"), (2, datetime(2025, 1, 1), "Data Analyst", "US", "EN")],
        "request_id bigint, requested_at timestamp, job_title string, company_location string, level string",
    )
    got = {r.request_id: r.status for r in TR.requested_status(req, models).collect()}
    assert got == {1: "ok", 2: "no_data"}


def test_fixture_cohort_average(spark):
    cohorts = {
        (r.job_title, r.work_year, r.company_location): r.salary_in_usd
        for r in S.cohort_avg(FX.salaries_df(spark)).collect()
    }
    assert cohorts[("Data Analyst", 2023, "IN")] == 45000.0


@pytest.mark.parametrize("name,sal_rows,lvl_rows,expected", FX.CHANGE_CASES, ids=[c[0] for c in FX.CHANGE_CASES])
def test_change_cases(spark, scratch_dir, name, sal_rows, lvl_rows, expected):
    salaries, levels = FX.salaries_df(spark), FX.levels_df(spark)
    sal_c = FX.salary_changes_df(spark, sal_rows)
    lvl_c = FX.level_changes_df(spark, lvl_rows)
    out = apply_change_batch(spark, salaries, levels, sal_c, lvl_c, f"{scratch_dir}/case_{name}")
    got = _summary_dict(out["summary"])
    da = {k: v for k, v in got.items() if k[0] == "Data Analyst" and k[2] == "IN"}
    assert da.keys() == expected.keys()
    for k, v in expected.items():
        assert _close(da[k], v), (k, da[k], v)
    rebuilt = _summary_dict(S.level_summary(out["salaries"], out["experience_levels"]))
    assert got == rebuilt


def test_rerun_same_batch_same_snapshots(spark, scratch_dir):
    salaries, levels = FX.salaries_df(spark), FX.levels_df(spark)
    sal_c = FX.salary_changes_df(spark, [(1, "U", 3, 2024, "Data Analyst", "IN", 18000)])
    lvl_c = FX.level_changes_df(spark, [(2, "U", 4, "SE")])
    first = apply_change_batch(spark, salaries, levels, sal_c, lvl_c, f"{scratch_dir}/rerun")
    a = sorted(map(tuple, first["salaries"].collect())), sorted(map(tuple, first["summary"].collect()))
    second = apply_change_batch(spark, salaries, levels, sal_c, lvl_c, f"{scratch_dir}/rerun")
    b = sorted(map(tuple, second["salaries"].collect())), sorted(map(tuple, second["summary"].collect()))
    assert a == b
