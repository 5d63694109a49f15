"""Stored tables kept over several runs: models, bases, releases, corrections and loads."""

from __future__ import annotations

import csv
import random
from collections import Counter, defaultdict
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from helpers import data_dir, same_rows
from salarium.operators import cleaning
from salarium.operators import trend as TR
from salarium.operators.summary import level_summary
from salarium.plans import change_jobs, stream_jobs, trend_jobs
from salarium.schema import SALARIES_SCHEMA, SALARY_COLUMNS, SERIES_KEY
from salarium.sources.csv_release import write_indexed_csv
from salarium.sources.load_store import load_files, read_store, withdraw_loads, write_run
from salarium.sources.tables import new_run_dir, read_table
from salarium.streaming import change_stream as CS


@pytest.mark.parametrize("sf", ["sf0.001", "odd"])
def test_refreshed_models_equal_a_full_refit(spark, sf):
    folder = data_dir(sf)
    changes = trend_jobs.series_model_changes(spark, folder).toPandas()
    before = trend_jobs.series_model_table(spark, folder)
    after = TR.model_table(TR.fit_series(change_jobs.change_batch_apply(spark, folder)))
    touched = change_jobs.summary_change_log(spark, folder).groupBy(*SERIES_KEY).agg(F.count("*").alias("n_groups"))
    ok, message = same_rows(changes, TR.model_changes(touched, before, after).toPandas())
    assert ok, message
    assert changes.status_before.isna().any() or sf == "odd"
    # Series that are not listed have the same model before and after.
    rest = [m.join(touched, SERIES_KEY, "left_anti").toPandas() for m in (before, after)]
    ok, message = same_rows(*rest)
    assert ok, message


def test_stored_models_after_refresh(spark, monkeypatch):
    written = {}
    refresh = trend_jobs.refresh_models
    monkeypatch.setattr(trend_jobs, "refresh_models", lambda *args: written.setdefault("out", refresh(*args)))
    folder = data_dir("sf0.001")
    trend_jobs.series_model_changes(spark, folder)
    full = TR.model_table(TR.fit_series(change_jobs.change_batch_apply(spark, folder)))
    ok, message = same_rows(written["out"]["models"].toPandas(), full.toPandas())
    assert ok, message


def test_compaction_on_demand(spark, tmp_path):
    """Only tables whose overlay is large enough get a new base, and the stream goes on from it."""
    salaries = [(i, 2024, "SE", "FT", "Engineer", "USD", 10 * i, "US", 0, "US", "M") for i in range(1, 11)]
    sal_dir, lvl_dir = str(tmp_path / "sal"), str(tmp_path / "lvl")
    spark.createDataFrame(salaries + salaries[:1], SALARIES_SCHEMA).write.parquet(str(tmp_path / "salaries"))
    spark.createDataFrame([(i, "SE") for i in range(1, 11)], "id bigint, level string").write.parquet(str(tmp_path / "levels"))

    def change(seq: int, op: str, i: int, usd: int) -> tuple:
        return (seq, op, datetime(2025, 1, 1), i, 2024, "SE", "FT", "Engineer", "USD", usd, "US", 0, "US", "M")

    def deliver(*rows: tuple) -> None:
        spark.createDataFrame(rows, CS.SALARY_FEED_SCHEMA).coalesce(1).write.mode("append").parquet(sal_dir)

    deliver(change(50, "U", 1, 7), change(51, "D", 2, 0), change(52, "I", 99, 5))
    spark.createDataFrame([(60, "U", datetime(2025, 1, 1), 3, "EX")], CS.LEVEL_FEED_SCHEMA).write.parquet(lvl_dir)
    paths = CS.ChangeStreamPaths(sal_dir, lvl_dir, str(tmp_path / "salaries"), str(tmp_path / "levels"), str(tmp_path / "state"))
    CS.run_change_stream(spark, paths, str(tmp_path / "checkpoint"), compact_every=None)

    def tables() -> list[list[tuple]]:
        names = ("salaries", "experience_levels", "avg_salaries_with_level")
        return [sorted(map(tuple, CS.current_table(spark, paths, n).collect())) for n in names]

    before = tables()
    # 3 entries over 11 rows and 1 entry over 10.
    assert CS.compact(spark, paths, share=0.2) == ["salaries"]
    bases = stream_jobs.stored_bases(spark, paths)
    assert sorted(r.id for r in bases.where("table_name = 'salaries'").collect()) == [1, 3, 4, 5, 6, 7, 8, 9, 10, 99]
    assert {r.level for r in bases.where("table_name = 'experience_levels'").collect()} == {"SE"}
    assert tables() == before and CS.compact(spark, paths, share=0.2) == []
    assert CS.compact(spark, paths, share=0.05) == ["experience_levels"] and tables() == before
    # A late change stays ignored on the new base, a newer one counts.
    deliver(change(49, "U", 1, 1000), change(48, "I", 2, 1000), change(70, "U", 99, 6))
    CS.run_change_stream(spark, paths, str(tmp_path / "checkpoint"), compact_every=None)
    now = {r.id: r.salary_in_usd for r in CS.current_table(spark, paths, "salaries").collect()}
    assert now == {1: 7, 99: 6} | {i: 10 * i for i in range(3, 11)}
    rebuilt = level_summary(CS.current_table(spark, paths, "salaries"), CS.current_table(spark, paths, "experience_levels"))
    assert same_rows(CS.current_table(spark, paths, "avg_salaries_with_level").toPandas(), rebuilt.toPandas())[0]


def test_compacted_bases_equal_the_merges(spark):
    folder = data_dir("sf0.001")
    bases = stream_jobs.snapshot_compaction(spark, folder).cache()
    for name, merge in (("salaries", change_jobs.salaries_merge), ("experience_levels", change_jobs.levels_merge)):
        want = merge(spark, folder)
        got = bases.where(F.col("table_name") == name).select(*want.columns)
        changed = change_jobs.change_feed_latest(spark, folder).where(F.col("feed") == {"salaries": "salary_changes"}.get(name, "level_changes")).count()
        initial = read_table(spark, folder, name)
        ok, message = same_rows(got.toPandas(), (want if changed > 0.05 * initial.count() else initial).select(*want.columns).toPandas())
        assert ok, message


def test_one_file_with_an_index(spark, tmp_path):
    rng = random.Random(2)
    titles = ["a", 'q "x", y', "two\r\nlines", "é", "\U0001f600", "", None, "￿", " z "]
    rows = [(rng.randint(-20, 300), 2024, "SE", "FT", rng.choice(titles), "USD", i % 3, "US", None, "US", "M") for i in range(900)]
    files = []
    for k in range(2):
        rng.shuffle(rows)
        df = spark.createDataFrame(rows, SALARIES_SCHEMA).repartition(3 + k)
        index = write_indexed_csv(df, str(tmp_path / str(k)), "out.csv").orderBy("record_no").collect()
        files.append((tmp_path / str(k) / "out.csv").read_bytes())
    assert files[0] == files[1]
    data, end = files[0], files[0].index(b"\r\n") + 2
    assert data[:end].decode() == ",".join(SALARY_COLUMNS) + "\r\n"
    pieces = []
    for n, r in enumerate(index, 1):
        assert (r.record_no, r.start) == (n, end)
        end += r.n_bytes
        pieces.append((r.id, data[r.start : end - 2]))
        assert data[end - 2 : end] == b"\r\n" and int(pieces[-1][1].split(b",")[0]) == r.id
    assert end == len(data) and pieces == sorted(pieces)
    with open(tmp_path / "0" / "out.csv", newline="", encoding="utf-8") as file:
        read = list(csv.reader(file))[1:]
    assert Counter(map(tuple, read)) == Counter(tuple("" if v is None else str(v) for v in r) for r in rows)
    empty = write_indexed_csv(spark.createDataFrame([], SALARIES_SCHEMA), str(tmp_path / "none"), "out.csv")
    assert empty.isEmpty() and (tmp_path / "none" / "out.csv").read_bytes() == data[: data.index(b"\r\n") + 2]


def _corrected(rows: list[tuple]) -> list[tuple]:
    """Plain version of the correction."""
    texts = [i for i, f in enumerate(SALARIES_SCHEMA) if f.dataType.typeName() == "string"]
    best = {}
    for i in texts:
        counts = Counter(r[i] for r in rows if r[i] is not None)
        for value in sorted(counts, key=lambda v: (-counts[v], v.encode())):
            best.setdefault((i, cleaning.fold(value)), value)
    by_id = defaultdict(set)
    for r in rows:
        by_id[r[0]].add(tuple(best[i, cleaning.fold(v)] if i in texts and v is not None else v for i, v in enumerate(r)))
    return [next(iter(s)) for s in by_id.values() if len(s) == 1]


@pytest.mark.parametrize("sf", ["sf0.001", "odd"])
def test_corrected_salaries(spark, tmp_path, sf):
    salaries = read_table(spark, data_dir(sf), "salaries").select(*SALARY_COLUMNS)
    rows = [tuple(r) for r in salaries.collect()]
    out = cleaning.correct_rows(salaries, str(tmp_path / "once"))
    got = sorted(map(tuple, out["correct"].collect()), key=str)
    assert got == sorted(_corrected(rows), key=str)
    kept = {r[0] for r in got}
    assert Counter(map(tuple, out["quarantine"].collect())) == Counter(r for r in rows if r[0] not in kept)
    again = cleaning.correct_rows(out["correct"], str(tmp_path / "twice"))
    assert sorted(map(tuple, again["correct"].collect()), key=str) == got and again["quarantine"].isEmpty()


def test_folded_spellings():
    assert cleaning.fold(" DATA   Engineer\n") == "data engineer"
    assert cleaning.fold("Café") == cleaning.fold("CAFÉ") == "café"
    assert cleaning.fold("a​b") != cleaning.fold("a b")


def test_loads_repeated_and_withdrawn(spark):
    """Made-up files: a withdrawn load gives back the ids it had taken."""
    files = [
        (1, "a", datetime(2025, 1, 2), "salaries", "id,job_title\n1,first\n2,first\n,none\nx,bad\n"),
        (2, "b", datetime(2025, 1, 1), "salaries", "id,job_title\n1,second\n1,again\n3,second\n"),
        (3, "c", datetime(2025, 1, 3), "salaries", "id,job_title\n1,third\n2,third\n4,third,long\n"),
    ]
    uploads = spark.createDataFrame(files, "file_id bigint, file_name string, received_at timestamp_ntz, target string, content string")
    store = f"{new_run_dir(spark, 'test')}/store"

    def titles() -> list[tuple]:
        return sorted((r.id or 0, r.job_title, r.load) for r in read_store(spark, store)["salaries"].collect())

    def refused() -> dict[tuple, str]:
        return {(r.load, r.record_no): r.reason for r in read_store(spark, store)["quarantine"].collect()}

    assert titles() == []
    write_run(uploads, store)
    assert titles() == [], "a run that was not finished is not seen"
    everything = [(0, "none", 1), (1, "second", 2), (2, "first", 1), (3, "second", 2)]
    for _ in range(2):
        load_files(uploads, store)
        assert titles() == everything
    assert refused() == {
        (1, 1): "duplicate_key", (1, 4): "bad_type", (2, 2): "duplicate_key",
        (3, 1): "duplicate_key", (3, 2): "duplicate_key", (3, 3): "malformed",
    }
    second = spark.createDataFrame([(2,)], "load bigint")
    for _ in range(2):
        withdraw_loads(second, store)
        assert titles() == [(0, "none", 1), (1, "first", 1), (2, "first", 1)]
    assert (1, 1) not in refused() and (2, 2) not in refused()
    withdraw_loads(spark.createDataFrame([(1,)], "load bigint"), store)
    assert titles() == [(1, "third", 3), (2, "third", 3)]
    load_files(uploads.where("file_id < 3"), store)
    assert titles() == everything
