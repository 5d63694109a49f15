"""Every job with a reference SQL statement matches DuckDB over the same tables."""

from __future__ import annotations

import pytest

from helpers import data_dir, duck, same_rows
from salarium.plans import change_jobs, lookup_jobs, summary_jobs, trend_jobs

CASES = [
    (summary_jobs.level_summary_rebuild, summary_jobs.LEVEL_SUMMARY_SQL),
    (summary_jobs.salary_level_join, summary_jobs.SALARY_LEVEL_JOIN_SQL),
    (summary_jobs.unmatched_ids, summary_jobs.UNMATCHED_IDS_SQL),
    (summary_jobs.cohort_avg, summary_jobs.COHORT_AVG_SQL),
    (summary_jobs.level_premium_by_cohort, summary_jobs.LEVEL_PREMIUM_SQL),
    (summary_jobs.salary_id_conflicts, summary_jobs.SALARY_ID_CONFLICTS_SQL),
    (summary_jobs.salary_quantiles_by_group, summary_jobs.SALARY_QUANTILES_SQL),
    (change_jobs.change_feed_validation, change_jobs.CHANGE_FEED_VALIDATION_SQL),
    (change_jobs.change_feed_latest, change_jobs.CHANGE_FEED_LATEST_SQL),
    (change_jobs.salaries_merge, change_jobs.SALARIES_MERGE_SQL),
    (change_jobs.levels_merge, change_jobs.LEVELS_MERGE_SQL),
    (change_jobs.change_batch_apply, change_jobs.CHANGE_BATCH_SUMMARY_SQL),
    (change_jobs.affected_groups_refresh, change_jobs.AFFECTED_GROUPS_SQL),
    (change_jobs.summary_change_log, change_jobs.SUMMARY_CHANGE_LOG_SQL),
    (change_jobs.summary_as_of, change_jobs.SUMMARY_AS_OF_SQL),
    (change_jobs.maintain_salary_insert, change_jobs.MAINTAIN_SALARY_INSERT_SQL),
    (change_jobs.maintain_salary_update, change_jobs.MAINTAIN_SALARY_UPDATE_SQL),
    (change_jobs.maintain_salary_delete, change_jobs.MAINTAIN_SALARY_DELETE_SQL),
    (change_jobs.maintain_level_insert, change_jobs.MAINTAIN_LEVEL_INSERT_SQL),
    (change_jobs.maintain_level_update, change_jobs.MAINTAIN_LEVEL_UPDATE_SQL),
    (change_jobs.maintain_level_delete, change_jobs.MAINTAIN_LEVEL_DELETE_SQL),
    (trend_jobs.series_points, trend_jobs.SERIES_POINTS_SQL),
    (trend_jobs.series_model_table, trend_jobs.SERIES_MODEL_TABLE_SQL),
    (trend_jobs.log_trend_diagnostics, trend_jobs.LOG_TREND_DIAGNOSTICS_SQL),
    (trend_jobs.salary_forecast, trend_jobs.SALARY_FORECAST_SQL),
    (trend_jobs.requested_series_status, trend_jobs.REQUESTED_SERIES_STATUS_SQL),
    (trend_jobs.series_status_counts, trend_jobs.SERIES_STATUS_COUNTS_SQL),
    (trend_jobs.yearly_salary_forecast, trend_jobs.YEARLY_SALARY_FORECAST_SQL),
    (trend_jobs.fastest_growing_series, trend_jobs.FASTEST_GROWING_SERIES_SQL),
    (trend_jobs.trend_chart_data, trend_jobs.TREND_CHART_DATA_SQL),
    (trend_jobs.one_series_forecast, trend_jobs.ONE_SERIES_FORECAST_SQL),
    (lookup_jobs.level_lookup, lookup_jobs.LEVEL_LOOKUP_SQL),
    (lookup_jobs.cohort_lookup, lookup_jobs.COHORT_LOOKUP_SQL),
    (lookup_jobs.has_salary_semi_join, lookup_jobs.HAS_SALARY_SQL),
    (lookup_jobs.salary_count_by_id, lookup_jobs.SALARY_COUNT_BY_ID_SQL),
    (lookup_jobs.changed_level_filter, lookup_jobs.CHANGED_LEVEL_FILTER_SQL),
    (lookup_jobs.cohort_peer_summary, lookup_jobs.COHORT_PEER_SUMMARY_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_job_matches_sql(spark, job, sql, scale):
    folder = data_dir(scale)
    got = job(spark, folder).toPandas()
    want = duck(sql, folder)
    ok, msg = same_rows(got, want, rel=1e-7)
    assert ok, msg
