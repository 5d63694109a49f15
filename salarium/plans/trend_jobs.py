"""Trend jobs: fit ln(salary) = a*t + b to every series of the level summary.

The summary is built from the input tables in the same plan; Catalyst pushes
series filters (such as one named series) through both aggregations down to
the Parquet scans.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salarium.operators import maintenance as M
from salarium.operators import summary as S
from salarium.operators import trend as TR
from salarium.plans.summary_jobs import LEVEL_SUMMARY_SQL
from salarium.schema import LEVEL_FEED, SALARY_FEED, SERIES_KEY
from salarium.sources.tables import new_run_dir, read_table, write_table

# The series the single-series forecast looks at when none is named.
DEFAULT_SERIES = ("Data Analyst", "IN", "EN")


def _summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.level_summary(read_table(spark, data_dir, "salaries"), read_table(spark, data_dir, "experience_levels"))


def series_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yearly means after the base year per series, with t, position and log."""
    return TR.series_points(_summary(spark, data_dir))


def series_model_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Status, base salary, coefficients, name and label of every series."""
    return TR.model_table(TR.fit_series(_summary(spark, data_dir)))


def log_trend_diagnostics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit diagnostics of every ok series."""
    return TR.diagnostics(TR.fit_series(_summary(spark, data_dir)))


def salary_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """100-point fitted curve of every ok series."""
    return TR.forecast(TR.fit_series(_summary(spark, data_dir)))


def trend_chart_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Observed, model and base layers of every ok series' chart."""
    summary = _summary(spark, data_dir)
    return TR.chart_data(summary, TR.fit_series(summary))


def requested_series_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each forecast request answered with its series' status and model."""
    models = TR.model_table(TR.fit_series(_summary(spark, data_dir)))
    return TR.requested_status(read_table(spark, data_dir, "forecast_requests"), models)


def one_series_forecast_for(
    spark: SparkSession, data_dir: str, job_title: str, location: str, level: str
) -> DataFrame:
    """Check, fit and draw one named series, or give the reason it cannot be."""
    return TR.one_series(TR.fit_series(_summary(spark, data_dir)), job_title, location, level)


def one_series_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """The default series' forecast: Data Analyst, IN, EN."""
    return one_series_forecast_for(spark, data_dir, *DEFAULT_SERIES)


def yearly_salary_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted and observed mean per whole year up to the horizon."""
    summary = _summary(spark, data_dir)
    return TR.yearly_forecast(summary, TR.fit_series(summary))


def fastest_growing_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten fastest growing series of each level."""
    return TR.fastest_growing(TR.fit_series(_summary(spark, data_dir)))


def forecast_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast error on each series' latest year when fitted without it."""
    return TR.backtest(_summary(spark, data_dir))


def series_status_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many series have each status, ok series split by fit rank."""
    return TR.status_counts(TR.fit_series(_summary(spark, data_dir)))


def refresh_models(
    spark: SparkSession,
    salaries: DataFrame,
    levels: DataFrame,
    versions: M.Versions,
    stored_state: DataFrame,
    stored_models: DataFrame,
    out_dir: str,
) -> dict[str, DataFrame]:
    """Bring stored summary state and models up to date after a batch of changes.

    Only series with a changed summary group are fitted again.  The new model table
    takes the others over as they are and drops series that left the summary.
    Returns the written state, models and changes (the touched series' models before
    and after).
    """
    state = write_table(M.patched_state(salaries, levels, versions, stored_state), f"{out_dir}/summary_state")
    log = M.summary_change_log(state)
    touched = write_table(log.groupBy(*SERIES_KEY).agg(F.count("*").alias("n_groups")), f"{out_dir}/touched")
    refitted = write_table(TR.refit(S.state_to_summary(state), touched), f"{out_dir}/refitted")
    untouched = stored_models.join(touched, SERIES_KEY, "left_anti")
    return {
        "state": state,
        "models": write_table(untouched.unionByName(refitted), f"{out_dir}/models"),
        "changes": TR.model_changes(touched, stored_models, refitted),
    }


def series_model_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The models that both change feeds touch, before and after, with the stored models brought up to date."""
    run_dir = new_run_dir(spark, "series_model_changes")
    salaries, levels = read_table(spark, data_dir, "salaries"), read_table(spark, data_dir, "experience_levels")
    state = write_table(S.level_summary_state(salaries, levels), f"{run_dir}/before/summary_state")
    models = write_table(TR.model_table(TR.fit_series(S.state_to_summary(state))), f"{run_dir}/before/models")
    versions = M.versions_from_feeds(*[read_table(spark, data_dir, feed) for feed in (SALARY_FEED, LEVEL_FEED)])
    versions = M.Versions(
        write_table(versions.salaries, f"{run_dir}/salary_versions"),
        write_table(versions.levels, f"{run_dir}/level_versions"),
    )
    return refresh_models(spark, salaries, levels, versions, state, models, f"{run_dir}/after")["changes"]


# Reference SQL (DuckDB) of the per-series fit over the level summary.
_FIT_SQL = f"""
g AS ({LEVEL_SUMMARY_SQL}),
p AS (SELECT *, CASE WHEN work_year > 2022 AND salary_in_usd > 0 THEN CAST(work_year - 2022 AS DOUBLE) END AS t,
             CASE WHEN work_year > 2022 AND salary_in_usd > 0 THEN ln(salary_in_usd) END AS y
      FROM g),
f AS (SELECT job_title, company_location, level,
             count(*) FILTER (WHERE work_year = 2022) AS n_base,
             max(salary_in_usd) FILTER (WHERE work_year = 2022) AS s0,
             count(*) FILTER (WHERE work_year > 2022) AS n_post,
             count(*) FILTER (WHERE work_year > 2022 AND (salary_in_usd IS NULL OR salary_in_usd <= 0)) AS n_bad,
             max(work_year - 2022) FILTER (WHERE work_year > 2022) AS max_t,
             count(t) AS n, sum(t) AS st, sum(t * t) AS stt, sum(y) AS sy,
             regr_slope(y, t) AS slope, regr_intercept(y, t) AS intercept,
             regr_sxx(y, t) AS sxx, regr_sxy(y, t) AS sxy, regr_syy(y, t) AS syy
      FROM p GROUP BY job_title, company_location, level),
m AS (SELECT *, CASE WHEN n_base = 0 THEN 'no_base_year' WHEN n_post = 0 THEN 'no_post_base'
                     WHEN n_bad > 0 THEN 'invalid_salary' ELSE 'ok' END AS status
      FROM f),
fit AS (SELECT *,
               CASE WHEN status = 'ok' THEN CASE WHEN n = 1 THEN st * sy / (st * st + 1) ELSE slope END END AS a,
               CASE WHEN status = 'ok' THEN CASE WHEN n = 1 THEN sy / (st * st + 1) ELSE intercept END END AS b,
               CASE WHEN status = 'ok' THEN greatest(max_t, 7) END AS horizon
        FROM m)
"""

# Reference SQL of the model table.
SERIES_MODEL_TABLE_SQL = "WITH " + _FIT_SQL + """
SELECT job_title, company_location, level, status, CAST(s0 AS DOUBLE) AS s0, a, b,
       company_location || '_' || replace(job_title, ' ', '_') || '_' || replace(level, ' ', '_')
           || '_log_salary_model' AS name,
       CASE WHEN status = 'ok' THEN 'ln(S) = ' || printf('%.4f', a) || 't + ' || printf('%.4f', b) END AS label
FROM fit
"""

# Reference SQL of the fit diagnostics.
LOG_TREND_DIAGNOSTICS_SQL = "WITH " + _FIT_SQL + """
SELECT job_title, company_location, level, CAST(n AS BIGINT) AS n,
       CAST(CASE WHEN n >= 2 THEN 2 ELSE 1 END AS INTEGER) AS fit_rank,
       CASE WHEN n > 2 THEN greatest(syy - sxy * sxy / sxx, 0.0) END AS sse,
       sqrt((stt + n + sqrt(greatest((stt + n) * (stt + n) - 4 * (n * stt - st * st), 0.0))) / 2) AS sv1,
       CASE WHEN n > 1 THEN sqrt((n * stt - st * st)
            / ((stt + n + sqrt(greatest((stt + n) * (stt + n) - 4 * (n * stt - st * st), 0.0))) / 2)) END AS sv2,
       CAST(horizon AS BIGINT) AS horizon
FROM fit WHERE status = 'ok'
"""

# Reference SQL of the yearly points after the base year.
SERIES_POINTS_SQL = f"""
WITH g AS ({LEVEL_SUMMARY_SQL})
SELECT job_title, company_location, level, work_year, CAST(work_year - 2022 AS BIGINT) AS t,
       CAST(row_number() OVER (PARTITION BY job_title, company_location, level ORDER BY work_year) - 1 AS BIGINT) AS pos,
       salary_in_usd AS mean_salary,
       CASE WHEN salary_in_usd > 0 THEN ln(salary_in_usd) END AS ln_salary
FROM g WHERE work_year > 2022
"""

# Reference SQL of the 100-point curves.
SALARY_FORECAST_SQL = "WITH " + _FIT_SQL + """
SELECT job_title, company_location, level, CAST(i AS INTEGER) AS i, i * horizon / 99.0 AS t,
       a * (i * horizon / 99.0) + b AS ln_pred, exp(a * (i * horizon / 99.0) + b) AS pred
FROM fit, range(100) r(i) WHERE status = 'ok'
"""

# Reference SQL of the answers to forecast requests.
REQUESTED_SERIES_STATUS_SQL = "WITH " + _FIT_SQL + """
SELECT r.request_id, COALESCE(fit.status, 'no_data') AS status, CAST(fit.s0 AS DOUBLE) AS s0, fit.a, fit.b,
       CASE WHEN fit.status IS NOT NULL THEN fit.company_location || '_' || replace(fit.job_title, ' ', '_')
            || '_' || replace(fit.level, ' ', '_') || '_log_salary_model' END AS name,
       CASE WHEN fit.status = 'ok' THEN 'ln(S) = ' || printf('%.4f', fit.a) || 't + ' || printf('%.4f', fit.b) END AS label
FROM forecast_requests r LEFT JOIN fit
  ON r.job_title = fit.job_title AND r.company_location = fit.company_location AND r.level = fit.level
"""

# Reference SQL of the series counts per status and rank.
SERIES_STATUS_COUNTS_SQL = "WITH " + _FIT_SQL + """
SELECT status, CAST(CASE WHEN status = 'ok' THEN CASE WHEN n >= 2 THEN 2 ELSE 1 END END AS INTEGER) AS fit_rank,
       CAST(count(*) AS BIGINT) AS n_series
FROM fit GROUP BY ALL
"""

# Reference SQL of the yearly forecast next to the observed means.
YEARLY_SALARY_FORECAST_SQL = "WITH " + _FIT_SQL + """,
yrs AS (SELECT job_title, company_location, level, a, b, CAST(t AS BIGINT) AS t
        FROM fit, LATERAL (SELECT unnest(range(0, horizon + 1)) AS t) WHERE status = 'ok')
SELECT y.job_title, y.company_location, y.level, CAST(2022 + y.t AS BIGINT) AS work_year, y.t,
       exp(y.a * y.t + y.b) AS pred, g.salary_in_usd AS observed
FROM yrs y LEFT JOIN g ON g.job_title = y.job_title AND g.company_location = y.company_location
                      AND g.level = y.level AND g.work_year = 2022 + y.t
"""

# Reference SQL of the ten fastest growing series per level.
FASTEST_GROWING_SERIES_SQL = "WITH " + _FIT_SQL + """,
r AS (SELECT level, job_title, company_location, a, exp(a) - 1 AS growth,
             row_number() OVER (PARTITION BY level ORDER BY a DESC, job_title, company_location) AS pos
      FROM fit WHERE status = 'ok' AND n >= 2)
SELECT level, CAST(pos AS INTEGER) AS pos, job_title, company_location, a, growth FROM r WHERE pos <= 10
"""

# Reference SQL of the chart layers of every ok series.
TREND_CHART_DATA_SQL = "WITH " + _FIT_SQL + """,
ok AS (SELECT * FROM fit WHERE status = 'ok')
SELECT g.job_title, g.company_location, g.level, 'observed' AS kind,
       CAST(row_number() OVER (PARTITION BY g.job_title, g.company_location, g.level ORDER BY g.work_year) - 1 AS INTEGER) AS i,
       CAST(g.work_year - 2022 AS DOUBLE) AS t, g.salary_in_usd AS value
FROM g JOIN ok ON g.job_title = ok.job_title AND g.company_location = ok.company_location AND g.level = ok.level
WHERE g.work_year > 2022
UNION ALL
SELECT job_title, company_location, level, 'model' AS kind, CAST(i AS INTEGER) AS i, i * horizon / 99.0 AS t,
       exp(a * (i * horizon / 99.0) + b) AS value
FROM ok, range(100) r(i)
UNION ALL
SELECT job_title, company_location, level, 'base' AS kind, 0 AS i, 0.0 AS t, CAST(s0 AS DOUBLE) AS value FROM ok
"""

# Reference SQL of the default single-series forecast (Data Analyst, IN, EN).
ONE_SERIES_FORECAST_SQL = "WITH " + _FIT_SQL + """,
one AS (SELECT COALESCE(MAX(status), 'no_data') AS status, MAX(a) AS a, MAX(b) AS b, MAX(horizon) AS horizon
        FROM fit WHERE job_title = 'Data Analyst' AND company_location = 'IN' AND level = 'EN')
SELECT status, CAST(i AS INTEGER) AS i, i * horizon / 99.0 AS t, a * (i * horizon / 99.0) + b AS ln_pred,
       exp(a * (i * horizon / 99.0) + b) AS pred, a, b,
       'ln(S) = ' || printf('%.4f', a) || 't + ' || printf('%.4f', b) AS label
FROM one, range(100) r(i) WHERE status = 'ok'
UNION ALL
SELECT status, NULL, NULL, NULL, NULL, NULL, NULL, NULL FROM one WHERE status <> 'ok'
"""
