"""Change feeds are read whole, whatever their layout and age, and sums past BIGINT are exact."""

from __future__ import annotations

import os
import time
import uuid

from helpers import data_dir, same_rows
from salarium.operators import summary as S
from salarium.plans import change_jobs, stream_jobs, summary_jobs
from salarium.schema import LEVEL_FEED, SALARY_FEED
from salarium.sources.tables import table_path


def test_feeds_stored_in_parts_with_an_old_part(spark, scratch_dir):
    folder, copy = data_dir("sf0.001"), f"{scratch_dir}/{uuid.uuid4().hex}"
    for name in ("salaries", "experience_levels", SALARY_FEED, LEVEL_FEED):
        spark.read.parquet(table_path(folder, name)).repartition(3).write.parquet(table_path(copy, name))
    for name in (SALARY_FEED, LEVEL_FEED):
        parts = sorted(f for f in os.listdir(table_path(copy, name)) if f.endswith(".parquet"))
        old = time.time() - 30 * 86400
        os.utime(os.path.join(table_path(copy, name), parts[0]), (old, old))
    got = stream_jobs.salary_snapshot_stream(spark, copy).toPandas()
    ok, message = same_rows(got, change_jobs.salaries_merge(spark, folder).toPandas())
    assert ok, message


def test_sums_past_bigint(spark):
    salaries = spark.createDataFrame(
        [(i, "x", 2022, "US", 9 * 10**18) for i in (1, 2)],
        "id long, job_title string, work_year long, company_location string, salary_in_usd long",
    )
    levels = spark.createDataFrame([(1, "SE"), (2, "SE")], "id long, level string")
    assert S.level_summary(salaries, levels).first().salary_in_usd == 9e18
    assert S.cohort_avg(salaries).first().salary_in_usd == 9e18


def test_summary_is_returned_in_key_order(spark):
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        rows = summary_jobs.level_summary_rebuild(spark, data_dir("sf0.001")).drop("salary_in_usd").collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    keys = [(r.job_title.encode(), r.work_year, r.company_location.encode(), r.level.encode()) for r in rows]
    assert keys == sorted(keys)
