"""Trigger-style maintenance equals a plain sequential replay of the same rules."""

from __future__ import annotations

import math

import fixture_data as FX
from helpers import data_dir
from salarium.operators import trigger_replay as TR
from salarium.operators.trigger_replay import trigger_replay
from salarium.schema import LEVEL_FEED, SALARY_FEED
from salarium.sources.tables import read_table, write_table


def _mean(vals):
    vals = [v for v in vals if v is not None]
    return sum(vals) / len(vals) if vals else None


def brute_replay(sal_rows, lvl_rows, sal_events, lvl_events):
    """Apply events one at a time in seq order and run each trigger's rule."""
    sal, lvl = {}, {}  # id -> rows [year, job, loc, salary], id -> levels
    for i, *row in sal_rows:
        sal.setdefault(i, []).append(row)
    for i, level in lvl_rows:
        lvl.setdefault(i, []).append(level)
    events = [("s",) + e for e in sal_events] + [("l",) + e for e in lvl_events]
    events = [e for e in events if e[2] in ("I", "U", "D") and e[3] is not None]
    events = sorted({e[1]: e for e in events}.values(), key=lambda e: e[1])

    def pairs():
        return [(s, lv) for i, rows in sal.items() for s in rows for lv in lvl.get(i, [])]

    def first_row(i):
        order = lambda s: [(v is not None, v) for v in (s[1], s[0], s[2], s[3])]
        return min(sal[i], key=order) if i in sal else None

    def first_level(i):
        return min((lv for lv in lvl.get(i, []) if lv is not None), default=None)

    def group_mean(k):
        if None in k:
            return None
        return _mean([s[3] for s, lv in pairs() if (s[1], s[0], s[2], lv) == k])

    def cohort_mean(c):
        if None in c:
            return None
        return _mean([s[3] for rows in sal.values() for s in rows if (s[1], s[0], s[2]) == c])

    summary = {}
    for s, lv in pairs():
        k = (s[1], s[0], s[2], lv)
        if None not in k:
            summary.setdefault(k, [])
            summary[k].append(s[3])
    summary = {k: _mean(v) for k, v in summary.items()}
    loose = []

    def write(k, v):
        if None in k:
            loose.append((k, v))
        else:
            summary[k] = v

    def delete(k):
        if None not in k:
            summary.pop(k, None)

    for feed, _seq, op, i, *img in events:
        if feed == "s":
            year, job, loc, pay = img
            now = first_level(i)
            old = {(s[1], s[0], s[2], now) for s in sal.get(i, [])}
            if op == "I":
                sal[i] = [[year, job, loc, pay]]
                k = (job, year, loc, now)
                write(k, group_mean(k))
            elif op == "U" and old:
                sal[i] = [[year, job, loc, pay]]
                for ok in old:
                    write(ok, group_mean(ok))
                nk = (job, year, loc, now)
                write(nk, group_mean(nk))
            elif op == "D" and old:
                del sal[i]
                for ok in old:
                    write(ok, group_mean(ok))
        else:
            (new,) = img
            s = first_row(i)
            c = (s[1], s[0], s[2]) if s else (None, None, None)
            if op == "I":
                lvl[i] = [new]
                if s:
                    write(c + (new,), cohort_mean(c))
            elif op == "U" and i in lvl:
                oldl = first_level(i)
                lvl[i] = [new]
                if s and oldl is not None and new is not None and oldl != new:
                    delete(c + (oldl,))
                    write(c + (oldl,), cohort_mean(c))
                    write(c + (new,), cohort_mean(c))
            elif op == "D" and i in lvl:
                oldl = first_level(i)
                del lvl[i]
                delete(c + (oldl,))
                write((None, None, None, oldl), None)
    return [k + (v,) for k, v in summary.items()] + [k + (v,) for k, v in loose]


DA = "Data Analyst"
# Made-up change events over the fixture, out of arrival order, with a
# redelivery, junk ops and changes of absent rows.
SAL_EVENTS = [
    (10, "I", 99, 2023, DA, "IN", 120000),
    (12, "I", 20, 2023, DA, "IN", 30000),
    (14, "U", 3, 2024, DA, "IN", 18000),
    (14, "U", 3, 2024, DA, "IN", 18000),
    (16, "D", 6, None, None, None, None),
    (18, "U", 555, 2024, DA, "IN", 1),
    (20, "D", 556, None, None, None, None),
    (22, "X", 5, 2024, DA, "IN", 1),
    (27, "U", 7, 2024, "Data Engineer", "US", 95000),
    (9, "U", 8, 2023, "Data Engineer", "US", 110000),
]
LVL_EVENTS = [
    (11, "I", 10, "EN"),
    (13, "U", 4, "SE"),
    (15, "D", 1, None),
    (17, "U", 2, "EN"),
    (19, "I", 98, "EN"),
    (21, "U", 18, None),
    (23, "I", 13, None),
    (25, "D", 7, None),
    (26, "U", 9, "MI"),
]


def _rows(spark):
    sal_rows = [(r[0], r[1], r[2], r[3], r[4]) for r in FX.SALARY_ROWS]
    sal_c = FX.salary_changes_df(spark, SAL_EVENTS)
    lvl_c = FX.level_changes_df(spark, LVL_EVENTS)
    return sal_rows, sal_c, lvl_c


def _key(row):
    return tuple((x is None, str(x)) for x in row)


def test_trigger_replay_equals_sequential(spark, scratch_dir):
    sal_rows, sal_c, lvl_c = _rows(spark)
    replayed = trigger_replay(
        FX.salaries_df(spark), FX.levels_df(spark), sal_c, lvl_c, work_dir=f"{scratch_dir}/replay-fixture"
    )
    got = [tuple(r) for r in replayed.collect()]
    brute_sal = [(r[0], r[1], r[2], r[3], r[4]) for r in sal_rows]
    want = brute_replay(brute_sal, FX.LEVEL_ROWS, SAL_EVENTS, LVL_EVENTS)
    got, want = sorted(got, key=_key), sorted(want, key=_key)
    assert len(got) == len(want)
    for g, w in zip(got, want):
        assert g[:4] == w[:4]
        assert (g[4] is None and w[4] is None) or math.isclose(g[4], w[4], rel_tol=1e-12)
    # the trigger side effects are there
    assert any(r[:3] == (None, None, None) and r[3] == "EN" and r[4] is None for r in got)
    assert any(r[3] is None for r in got)


def test_trigger_replay_random_sequences(spark, scratch_dir):
    import random

    rng = random.Random(7)
    ids = [1, 2, 3, 4, 5, 6, 10, 11, 12, 18, 19, 40, 41]
    titles = [DA, "BI Analyst", None]
    for _round in range(3):
        sal_ev, lvl_ev, seq = [], [], 100
        for _ in range(25):
            seq += 1
            i = rng.choice(ids)
            if rng.random() < 0.55:
                op = rng.choice(["I", "U", "D"])
                sal_ev.append((seq, op, i, rng.choice([2022, 2023, 2024]), rng.choice(titles), "IN",
                               rng.choice([None, 10000, 20000, 35000])))
            else:
                lvl_ev.append((seq, rng.choice(["I", "U", "D"]), i, rng.choice(["EN", "SE", None])))
        rng.shuffle(sal_ev)
        # Small blocks make each id's and cohort's events span several scan blocks.
        got = [tuple(r) for r in trigger_replay(
            FX.salaries_df(spark), FX.levels_df(spark),
            FX.salary_changes_df(spark, sal_ev), FX.level_changes_df(spark, lvl_ev), block_size=4,
            work_dir=f"{scratch_dir}/replay-random-{_round}").collect()]
        brute_sal = [(r[0], r[1], r[2], r[3], r[4]) for r in FX.SALARY_ROWS]
        want = brute_replay(brute_sal, FX.LEVEL_ROWS, sal_ev, lvl_ev)
        got, want = sorted(got, key=_key), sorted(want, key=_key)
        assert len(got) == len(want)
        for g, w in zip(got, want):
            assert g[:4] == w[:4], (g, w)
            assert (g[4] is None) == (w[4] is None), (g, w)
            assert g[4] is None or math.isclose(g[4], w[4], rel_tol=1e-12), (g, w)


def test_trigger_replay_keeps_repeated_rows(spark, scratch_dir):
    """Made-up ids with several salary rows and levels; updates that change nothing leave all means alone."""
    sal = [(1, 2023, DA, "IN", 100), (1, 2023, DA, "IN", 500), (1, 2024, DA, "US", 700), (2, 2023, DA, "IN", 300),
           (3, 2023, DA, "IN", 900), (3, 2023, DA, "IN", 900), (3, 2024, None, "IN", 50)]
    lvl = [(1, "EN"), (2, "EN"), (3, "SE"), (3, "SE"), (3, "EN")]
    salaries = spark.createDataFrame(
        sal, "id long, work_year long, job_title string, company_location string, salary_in_usd long"
    )
    levels = spark.createDataFrame(lvl, "id long, level string")
    cases = [
        ([], [(5, "U", 1, "EN")]),
        ([(5, "U", 1, 2023, DA, "IN", 40)], [(6, "U", 1, "SE"), (7, "U", 3, "MI")]),
        ([(8, "D", 3, None, None, None, None), (9, "I", 3, 2024, DA, "US", 10)], [(5, "U", 3, "SE"), (10, "D", 1, None)]),
        ([(5, "U", 3, 2024, DA, "US", 20), (6, "U", 3, 2023, DA, "IN", 30)], []),
    ]
    for number, (sal_ev, lvl_ev) in enumerate(cases):
        got = trigger_replay(
            salaries, levels, FX.salary_changes_df(spark, sal_ev), FX.level_changes_df(spark, lvl_ev), block_size=4,
            work_dir=f"{scratch_dir}/replay-repeated-{number}",
        )
        got, want = sorted(map(tuple, got.collect()), key=_key), sorted(brute_replay(sal, lvl, sal_ev, lvl_ev), key=_key)
        assert got == want


def test_timelines_need_one_shuffle_of_the_events(spark, scratch_dir):
    """Unless an id has very many events, its joins and scans share the same shuffle."""
    salaries, levels, *feeds = (read_table(spark, data_dir("sf0.001"), t) for t in ("salaries", "experience_levels", SALARY_FEED, LEVEL_FEED))
    events = write_table(TR._events(*feeds), f"{scratch_dir}/replay-events")
    initial = [write_table(t, f"{scratch_dir}/replay-initial-{k}") for k, t in enumerate(TR._initial_rows(salaries, levels, events))]
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = TR._timelines(events, *initial, TR.DEFAULT_BLOCK)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert plan.count("Exchange hashpartitioning") == 3
