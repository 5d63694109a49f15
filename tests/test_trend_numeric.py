"""The per-series fit agrees with numpy's least-squares solver on generated series."""

from __future__ import annotations

import math

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from salarium.operators import trend as TR

years = st.lists(st.integers(min_value=2023, max_value=2032), min_size=1, max_size=8, unique=True)
series = st.lists(
    st.tuples(years, st.lists(st.floats(min_value=1000, max_value=1e7), min_size=8, max_size=8)),
    min_size=1,
    max_size=6,
)


@settings(max_examples=15, deadline=None)
@given(series)
def test_fit_matches_lstsq(spark, data):
    rows = []
    for k, (yrs, vals) in enumerate(data):
        rows.append(("J", f"L{k}", "EN", 2022, 50000.0))
        rows += [("J", f"L{k}", "EN", y, v) for y, v in zip(yrs, vals)]
    summary = spark.createDataFrame(
        rows, "job_title string, company_location string, level string, work_year bigint, salary_in_usd double"
    )
    fitted = {r.company_location: r for r in TR.fit_series(summary).collect()}
    for k, (yrs, vals) in enumerate(data):
        r = fitted[f"L{k}"]
        t = np.array([y - 2022 for y in yrs], dtype=float)
        y = np.log(np.array(vals[: len(yrs)]))
        X = np.c_[t, np.ones(len(t))]
        (a, b), res, rank, sv = np.linalg.lstsq(X, y, rcond=None)
        assert r.status == "ok"
        assert math.isclose(r.a, a, rel_tol=1e-6, abs_tol=1e-9)
        assert math.isclose(r.b, b, rel_tol=1e-6, abs_tol=1e-9)
        assert r.fit_rank == rank
        assert math.isclose(r.sv1, sv[0], rel_tol=1e-9)
        if len(t) > 1:
            assert math.isclose(r.sv2, sv[1], rel_tol=1e-6)
        if len(t) > 2:
            assert math.isclose(r.sse, float(res[0]), rel_tol=1e-6, abs_tol=1e-9)
