"""The summary's history against summaries computed for single moments."""

from __future__ import annotations

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from helpers import data_dir, same_rows
from salarium.operators import trend as TR
from salarium.plans import change_jobs, history_jobs
from salarium.schema import GROUP_KEY, SERIES_KEY
from salarium.sources.tables import read_table


@pytest.mark.parametrize("sf", ["sf0.001", "odd"])
def test_history_holds_every_summary(spark, sf):
    folder = data_dir(sf)
    history = history_jobs.summary_history(spark, folder).cache()
    columns = [*GROUP_KEY, "salary_in_usd"]
    now = history.where("valid_to IS NULL").select(*columns)
    ok, message = same_rows(now.toPandas(), change_jobs.change_batch_apply(spark, folder).toPandas())
    assert ok, message
    moment = read_table(spark, folder, "salary_changes").agg(F.min("changed_at")).first()[0]
    for time in (moment, datetime(2024, 1, 1), datetime(2025, 8, 3, 4)):
        at = F.lit(time).cast("timestamp_ntz")
        held = history.where((F.col("valid_from").isNull() | (F.col("valid_from") <= at)) & (F.col("valid_to").isNull() | (F.col("valid_to") > at)))
        ok, message = same_rows(held.select(*columns).toPandas(), change_jobs.summary_as_of_time(spark, folder, time).toPandas())
        assert ok, message
    # Neighbouring spans of a group differ.
    ends = history.select(*GROUP_KEY, F.col("valid_to").alias("valid_from"), "salary_in_usd")
    assert history.join(ends, [*GROUP_KEY, "valid_from", "salary_in_usd"]).isEmpty()


def test_forecasts_as_they_stood(spark):
    folder = data_dir("sf0.001")
    got = {r.request_id: r for r in history_jobs.outdated_forecasts(spark, folder).collect()}
    requests = read_table(spark, folder, "forecast_requests")
    assert len(got) == requests.count() and any(r.changed for r in got.values())
    now = TR.fit_series(change_jobs.change_batch_apply(spark, folder))
    some = requests.orderBy(F.desc(F.col("request_id") % 7), "request_id").limit(4).collect()
    for request in some:
        then = TR.fit_series(change_jobs.summary_as_of_time(spark, folder, request.requested_at))
        for models, suffix in ((then, "then"), (now, "now")):
            model = models.where(F.struct(*SERIES_KEY) == F.struct(*[F.lit(request[c]) for c in SERIES_KEY]))
            row = model.select("status", F.exp(7 * F.col("a") + F.col("b")).alias("pred")).first()
            want = (row.status, row.pred) if row else ("no_data", None)
            assert got[request.request_id][f"status_{suffix}"] == want[0]
            assert got[request.request_id][f"pred_{suffix}"] == (want[1] and pytest.approx(want[1], rel=1e-9))


def test_months_equal_single_moments(spark):
    folder = data_dir("sf0.001")
    months = change_jobs.monthly_summary_snapshots(spark, folder).cache()
    for month, end in ((1, datetime(2025, 1, 31, 23, 59, 59, 999999)), (9, datetime(2025, 9, 30, 23, 59, 59, 999999))):
        got = months.where(F.col("month") == month).drop("month").toPandas()
        ok, message = same_rows(got, change_jobs.summary_as_of_time(spark, folder, end).toPandas())
        assert ok, message
