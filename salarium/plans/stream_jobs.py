"""Streaming jobs over a folder of input tables.

Each job streams the change feed files of the folder through the maintenance
stream until no input is left and returns a table of the last snapshot.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salarium.schema import LEVEL_FEED, SALARY_COLUMNS, SALARY_FEED
from salarium.sources.tables import is_folder, new_run_dir, table_path
from salarium.streaming.change_stream import (
    ChangeStreamPaths,
    compact,
    current_table,
    latest_complete,
    load_snapshot,
    run_change_stream,
)


def _feed(spark: SparkSession, data_dir: str, name: str) -> tuple[str, str | None]:
    """Folder to stream a feed from, and the file in it where the feed is a single file."""
    path = table_path(data_dir, name)
    return (path, None) if is_folder(spark, path) else (data_dir, f"{name}.parquet")


def _paths(spark: SparkSession, data_dir: str, state_dir: str) -> ChangeStreamPaths:
    salary_feed, salary_glob = _feed(spark, data_dir, SALARY_FEED)
    level_feed, level_glob = _feed(spark, data_dir, LEVEL_FEED)
    return ChangeStreamPaths(
        salary_feed=salary_feed,
        level_feed=level_feed,
        salaries=table_path(data_dir, "salaries"),
        levels=table_path(data_dir, "experience_levels"),
        state_dir=f"{state_dir}/state",
        salary_glob=salary_glob,
        level_glob=level_glob,
    )


def _run(spark: SparkSession, data_dir: str, job: str, with_models: bool) -> ChangeStreamPaths:
    run_dir = new_run_dir(spark, job)
    paths = _paths(spark, data_dir, run_dir)
    run_change_stream(spark, paths, f"{run_dir}/checkpoint", with_models=with_models)
    return paths


def summary_maintenance_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """The level summary kept current by the streamed change feeds."""
    paths = _run(spark, data_dir, "summary_maintenance_stream", with_models=False)
    return current_table(spark, paths, "avg_salaries_with_level")


def series_models_refresh_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-series trend models refreshed after every streamed batch."""
    paths = _run(spark, data_dir, "series_models_refresh_stream", with_models=True)
    return current_table(spark, paths, "models")


def salary_snapshot_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """The salaries table maintained from the streamed change feeds."""
    paths = _run(spark, data_dir, "salary_snapshot_stream", with_models=False)
    return current_table(spark, paths, "salaries")


def stored_bases(spark: SparkSession, paths: ChangeStreamPaths) -> DataFrame:
    """Every row of the two base tables that the newest snapshot rests on."""
    snap = load_snapshot(spark, paths, latest_complete(spark, paths.state_dir))
    sal = snap.salaries.base.select(F.lit("salaries").alias("table_name"), *SALARY_COLUMNS)
    lvl = snap.levels.base.select(F.lit("experience_levels").alias("table_name"), "id", "level")
    return sal.unionByName(lvl, allowMissingColumns=True)


def snapshot_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream both feeds in, then merge the overlays that outgrew their bases; the bases after it."""
    run_dir = new_run_dir(spark, "snapshot_compaction")
    paths = _paths(spark, data_dir, run_dir)
    run_change_stream(spark, paths, f"{run_dir}/checkpoint", compact_every=None)
    compact(spark, paths)
    return stored_bases(spark, paths)
