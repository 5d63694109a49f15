"""Forecasts of known years against a plain fit of every series."""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pytest

from helpers import data_dir
from salarium.plans import summary_jobs, trend_jobs
from salarium.schema import BASE_YEAR


@pytest.mark.parametrize("sf", ["sf0.001", "odd"])
def test_backtest_equals_plain_fits(spark, sf):
    series = defaultdict(dict)
    for r in summary_jobs.level_summary_rebuild(spark, data_dir(sf)).collect():
        series[r.job_title, r.company_location, r.level][r.work_year] = r.salary_in_usd
    want = {}
    for key, means in series.items():
        later = sorted(y for y in means if y > BASE_YEAR)
        if BASE_YEAR not in means or len(later) < 3 or any(means[y] is None or means[y] <= 0 for y in later):
            continue
        t = np.array(later[:-1]) - BASE_YEAR
        a, b = np.polyfit(t, np.log([means[y] for y in later[:-1]]), 1)
        want[key] = (later[-1], means[later[-1]], np.exp(a * (later[-1] - BASE_YEAR) + b))
    got = {(r.job_title, r.company_location, r.level): r for r in trend_jobs.forecast_backtest(spark, data_dir(sf)).collect()}
    assert got.keys() == want.keys() and (want or sf == "odd")
    for key, (last, observed, pred) in want.items():
        r = got[key]
        assert (r.last_year, r.observed) == (last, observed)
        assert r.pred == pytest.approx(pred, rel=1e-6)
        assert r.abs_pct_error == pytest.approx(abs(pred - observed) / observed, rel=1e-5, abs=1e-8)
