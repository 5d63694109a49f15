"""Streams end equal to the batch jobs, across arrivals, restarts and replays."""

from __future__ import annotations

import os
import random
import shutil
import uuid

import duckdb
import pytest

from helpers import data_dir, same_rows
from salarium.operators.summary import level_summary
from salarium.plans import change_jobs, stream_jobs
from salarium.schema import LEVEL_FEED, SALARY_FEED
from salarium.sources.tables import table_path
from salarium.streaming import change_stream as CS
from salarium.streaming.upload_stream import (
    UploadPaths,
    run_upload_stream,
)


def _split_feed(src: str, dest: str, parts: int) -> list[str]:
    """Write a feed in `parts` files by row position (arrival order), return them."""
    os.makedirs(dest, exist_ok=True)
    con = duckdb.connect()
    n = con.execute(f"SELECT count(*) FROM read_parquet('{src}')").fetchone()[0]
    out = []
    for k in range(parts):
        lo, hi = k * n // parts, (k + 1) * n // parts
        path = os.path.join(dest, f"part-{k:03d}.parquet")
        con.execute(
            f"COPY (SELECT * FROM read_parquet('{src}') LIMIT {hi - lo} OFFSET {lo}) TO '{path}' (FORMAT parquet)"
        )
        out.append(path)
    return out


def test_change_stream_over_arrivals_and_restarts(spark, scratch_dir):
    folder = data_dir("sf0.001")
    run = f"{scratch_dir}/stream-{uuid.uuid4().hex}"
    staged_sal, staged_lvl = f"{run}/in_sal", f"{run}/in_lvl"
    pending_sal = f"{run}/pending_sal"
    pending_lvl = f"{run}/pending_lvl"
    sal_files = _split_feed(table_path(folder, SALARY_FEED), pending_sal, 3)
    lvl_files = _split_feed(table_path(folder, LEVEL_FEED), pending_lvl, 3)
    os.makedirs(staged_sal)
    os.makedirs(staged_lvl)
    paths = CS.ChangeStreamPaths(
        salary_feed=staged_sal,
        level_feed=staged_lvl,
        salaries=table_path(folder, "salaries"),
        levels=table_path(folder, "experience_levels"),
        state_dir=f"{run}/state",
    )
    for k in range(3):
        os.link(sal_files[k], os.path.join(staged_sal, os.path.basename(sal_files[k])))
        os.link(lvl_files[k], os.path.join(staged_lvl, os.path.basename(lvl_files[k])))
        # Compacting every second batch: batch 1 rewrites the tables, batches 0
        # and 2 only write overlays (over the initial tables, then over batch 1).
        CS.run_change_stream(spark, paths, f"{run}/checkpoint", with_models=True, max_files=1, compact_every=2)
    latest = CS.latest_complete(spark, paths.state_dir)
    # Replaying the last batch on its own input changes nothing.
    before = sorted(map(tuple, CS.current_table(spark, paths, "avg_salaries_with_level").collect()))
    spark.read.parquet(f"{CS.batch_dir(paths.state_dir, latest)}/input").write.parquet(f"{run}/replay")
    replay = spark.read.parquet(f"{run}/replay")
    CS.process_batch(spark, replay, latest, paths, with_models=True, compact_every=2)
    after = sorted(map(tuple, CS.current_table(spark, paths, "avg_salaries_with_level").collect()))
    assert before == after
    want = change_jobs.change_batch_apply(spark, folder).toPandas()
    got = CS.current_table(spark, paths, "avg_salaries_with_level").toPandas()
    assert same_rows(got, want)[0]
    sal_want = change_jobs.salaries_merge(spark, folder).toPandas()
    assert same_rows(CS.current_table(spark, paths, "salaries").toPandas(), sal_want)[0]
    lvl_want = change_jobs.levels_merge(spark, folder).toPandas()
    assert same_rows(CS.current_table(spark, paths, "experience_levels").toPandas(), lvl_want)[0]
    assert latest >= 2
    snap = CS.load_snapshot(spark, paths, latest)
    assert (snap.salaries.base_folder, snap.levels.base_folder) == ("batch=1/salaries", "batch=1/experience_levels")


@pytest.mark.parametrize("compact_every", [1, 16])
def test_late_lower_seq_is_ignored(spark, scratch_dir, compact_every):
    import fixture_data as FX

    run = f"{scratch_dir}/late-{uuid.uuid4().hex}"
    sal_dir, lvl_dir = f"{run}/sal", f"{run}/lvl"
    FX.salaries_df(spark).write.parquet(f"{run}/salaries")
    FX.levels_df(spark).write.parquet(f"{run}/levels")
    paths = CS.ChangeStreamPaths(sal_dir, lvl_dir, f"{run}/salaries", f"{run}/levels", f"{run}/state")
    # seq 5 moves salary 3 to 2024; seq 4 (older, delivered later) must not undo it
    FX.salary_changes_df(spark, [(5, "U", 3, 2024, "Data Analyst", "IN", 18000)]).write.parquet(f"{sal_dir}/a")
    FX.level_changes_df(spark, []).write.parquet(f"{lvl_dir}/a")
    # compact_every=1 moves the applied seq into the compacted base before seq 4 arrives
    CS.run_change_stream(spark, paths, f"{run}/checkpoint", compact_every=compact_every)
    FX.salary_changes_df(spark, [(4, "U", 3, 2025, "Data Analyst", "IN", 1)]).write.parquet(f"{sal_dir}/b")
    CS.run_change_stream(spark, paths, f"{run}/checkpoint", compact_every=compact_every)
    rows = {r.id: r for r in CS.current_table(spark, paths, "salaries").collect()}
    assert rows[3].work_year == 2024 and rows[3].salary_in_usd == 18000


def test_only_the_given_feed_is_streamed(spark, scratch_dir):
    """A file of the same name in a sub-folder belongs to another table."""
    folder, copy = data_dir("sf0.001"), f"{scratch_dir}/{uuid.uuid4().hex}"
    os.makedirs(f"{copy}/older")
    for name in ("salaries", "experience_levels", SALARY_FEED, LEVEL_FEED):
        shutil.copy(table_path(folder, name), copy)
    shutil.copy(table_path(data_dir("sf0.01"), SALARY_FEED), f"{copy}/older")
    got = stream_jobs.salary_snapshot_stream(spark, copy).toPandas()
    assert same_rows(got, change_jobs.salaries_merge(spark, folder).toPandas())[0]


def test_records_are_stored_with_their_verdict(spark, scratch_dir):
    """Later steps of a batch read the verdicts instead of judging every record again."""
    folder = data_dir("sf0.001")
    run = f"{scratch_dir}/verdicts-{uuid.uuid4().hex}"
    paths = UploadPaths(f"{run}/incoming", table_path(folder, "salaries"), f"{run}/state")
    os.makedirs(paths.folder)
    with open(f"{paths.folder}/1.csv", "w", encoding="utf-8") as file:
        file.write("id,work_year\n-5, 2024.0 \n-6,soon\n-7\n")
    run_upload_stream(spark, paths, f"{run}/checkpoint")
    judged = spark.read.parquet(f"{paths.state_dir}/judged").select("record_no", "id", "reason")
    assert {tuple(r) for r in judged.collect()} == {(1, -5, None), (2, -6, "bad_type"), (3, -7, "malformed")}
