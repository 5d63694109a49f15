"""Jobs that look at the level summary through time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from salarium.operators import timeline
from salarium.schema import LEVEL_FEED, MIN_HORIZON, SALARY_FEED
from salarium.sources.tables import new_run_dir, read_table, write_table


def _events(spark: SparkSession, data_dir: str, job: str) -> DataFrame:
    tables = [read_table(spark, data_dir, t) for t in ("salaries", "experience_levels", SALARY_FEED, LEVEL_FEED)]
    return write_table(timeline.group_events(*tables), f"{new_run_dir(spark, job)}/events")


def summary_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every mean of every group of the level summary, with the time it held."""
    return timeline.summary_history(_events(spark, data_dir, "summary_history"))


def outdated_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which answered forecast requests later changes have made out of date."""
    requests = read_table(spark, data_dir, "forecast_requests")
    return timeline.outdated_forecasts(requests, _events(spark, data_dir, "outdated_forecasts"), MIN_HORIZON)
