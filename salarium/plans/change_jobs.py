"""Jobs that apply the salary and level change feeds.

`apply_change_batch` is the maintenance step a scheduler or a stream runs per
batch: it quarantines unusable change rows, writes the new salaries and levels
snapshots, then the patched summary state and the summary, in that order.  All
outputs of a batch go to one folder and are overwritten on a rerun, so rerunning
a batch on the same inputs leaves the same snapshots.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salarium.operators import changes as C
from salarium.operators import maintenance as M
from salarium.operators.summary import level_summary, level_summary_state
from salarium.operators.trigger_replay import trigger_replay
from salarium.schema import GROUP_KEY, LEVEL_FEED, SALARY_COLUMNS, SALARY_FEED
from salarium.sources.tables import new_run_dir, read_table, write_table

SALARY_PAYLOAD = [c for c in SALARY_COLUMNS if c != "id"]

# Cut-off of the as-of summary when none is given.
DEFAULT_AS_OF = datetime(2025, 7, 1)
# Year whose month ends the monthly snapshots are taken at.
SNAPSHOT_YEAR = 2025


def _tables(spark: SparkSession, data_dir: str):
    return (
        read_table(spark, data_dir, "salaries"),
        read_table(spark, data_dir, "experience_levels"),
        read_table(spark, data_dir, SALARY_FEED),
        read_table(spark, data_dir, LEVEL_FEED),
    )


def quarantine(salary_changes: DataFrame | None, level_changes: DataFrame | None) -> DataFrame:
    """Invalid rows of both feeds with their reason."""
    parts = []
    if salary_changes is not None:
        parts.append(C.invalid_changes(salary_changes, SALARY_FEED))
    if level_changes is not None:
        parts.append(C.invalid_changes(level_changes, LEVEL_FEED))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _winner_versions(sal_w: DataFrame | None, lvl_w: DataFrame | None, spark: SparkSession) -> M.Versions:
    """Single-snapshot versions from both feeds' winners."""
    sal_cols = ["id", "seq", "op", *SALARY_PAYLOAD]
    if sal_w is None:
        sal_w = spark.createDataFrame([], ", ".join(["id bigint", "seq bigint", "op string"]
                                                    + [f"{c} {t}" for c, t in _payload_types()]))
    if lvl_w is None:
        lvl_w = spark.createDataFrame([], "id bigint, seq bigint, op string, level string")
    return M.Versions(
        sal_w.select(*sal_cols).withColumn("snap", F.lit(1)),
        lvl_w.select("id", "seq", "op", "level").withColumn("snap", F.lit(1)),
        1,
    )


def _payload_types():
    from salarium.schema import SALARY_COLUMN_TYPES

    return [(c, t) for c, t in SALARY_COLUMN_TYPES.items() if c != "id"]


def apply_change_batch(
    spark: SparkSession,
    salaries: DataFrame,
    levels: DataFrame,
    salary_changes: DataFrame | None,
    level_changes: DataFrame | None,
    out_dir: str,
    base_state: DataFrame | None = None,
    salary_ops: list[str] | None = None,
    level_ops: list[str] | None = None,
) -> dict[str, DataFrame]:
    """Apply one batch of both feeds and write every output under `out_dir`.

    `base_state` is the stored summary state of `salaries` and `levels`; when
    absent it is rebuilt.  `salary_ops` / `level_ops` restrict which operations
    are applied.  Returns the written tables read back.
    """
    out: dict[str, DataFrame] = {}
    if salary_changes is not None or level_changes is not None:
        out["quarantine"] = write_table(quarantine(salary_changes, level_changes), f"{out_dir}/quarantine")
    # Every later step reads the winners, so they are chosen once.
    sal_w = lvl_w = None
    if salary_changes is not None:
        sal_w = write_table(C.latest_changes(salary_changes, SALARY_PAYLOAD, salary_ops), f"{out_dir}/salary_winners")
    if level_changes is not None:
        lvl_w = write_table(C.latest_changes(level_changes, ["level"], level_ops), f"{out_dir}/level_winners")
    out.update(apply_winner_batch(spark, salaries, levels, sal_w, lvl_w, out_dir, base_state))
    return out


def apply_winner_batch(
    spark: SparkSession,
    salaries: DataFrame,
    levels: DataFrame,
    sal_w: DataFrame | None,
    lvl_w: DataFrame | None,
    out_dir: str,
    base_state: DataFrame | None = None,
) -> dict[str, DataFrame]:
    """Apply already chosen winners: write both snapshots, then the summary state
    and, last, the summary.

    A stored state is patched; without one the new snapshots are aggregated."""
    out: dict[str, DataFrame] = {}
    new_sal, new_lvl = M.merged_tables(salaries, levels, sal_w, lvl_w)
    out["salaries"] = write_table(new_sal, f"{out_dir}/salaries")
    out["experience_levels"] = write_table(new_lvl, f"{out_dir}/experience_levels")
    if base_state is None:
        state = level_summary_state(out["salaries"], out["experience_levels"])
        out.update(_write_summary(state, out_dir))
    else:
        out.update(write_winner_summary(spark, salaries, levels, sal_w, lvl_w, out_dir, base_state))
    return out


def _write_summary(state: DataFrame, out_dir: str) -> dict[str, DataFrame]:
    state = write_table(state, f"{out_dir}/summary_state")
    summary = write_table(M.summary_from_state(state), f"{out_dir}/avg_salaries_with_level", order_by=GROUP_KEY)
    return {"summary_state": state, "summary": summary}


def write_winner_summary(
    spark: SparkSession,
    salaries: DataFrame,
    levels: DataFrame,
    sal_w: DataFrame | None,
    lvl_w: DataFrame | None,
    out_dir: str,
    base_state: DataFrame | None = None,
) -> dict[str, DataFrame]:
    """Write the summary state and the summary after the winners, from the tables
    as they were before them (only the changed ids' rows are looked up)."""
    state = M.patched_state(salaries, levels, _winner_versions(sal_w, lvl_w, spark), base_state)
    return _write_summary(
        state.where("snap = 1 AND n_pairs > 0").drop("snap", "touched", "n_pairs_before", "sum_before", "n_salaries_before"), out_dir
    )


def change_feed_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine change rows with a missing or unknown op, or a missing id."""
    _, _, sal_c, lvl_c = _tables(spark, data_dir)
    return write_table(quarantine(sal_c, lvl_c), f"{new_run_dir(spark, 'change_feed_validation')}/quarantine")


def change_feed_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The winning change per feed and id, with the number of distinct changes."""
    _, _, sal_c, lvl_c = _tables(spark, data_dir)
    cols = ["feed", "id", "seq", "op", "changed_at", "n_changes"]
    sal = C.latest_changes(sal_c, []).withColumn("feed", F.lit(SALARY_FEED)).select(*cols)
    lvl = C.latest_changes(lvl_c, []).withColumn("feed", F.lit(LEVEL_FEED)).select(*cols)
    return sal.unionByName(lvl)


def salaries_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """The salaries snapshot after the salary feed's upserts and deletes."""
    salaries, _, sal_c, _ = _tables(spark, data_dir)
    merged = C.apply_winners(salaries, C.latest_changes(sal_c, SALARY_PAYLOAD), SALARY_COLUMNS)
    return write_table(merged, f"{new_run_dir(spark, 'salaries_merge')}/salaries")


def levels_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """The experience_levels snapshot after the level feed's upserts and deletes."""
    _, levels, _, lvl_c = _tables(spark, data_dir)
    merged = C.apply_winners(levels, C.latest_changes(lvl_c, ["level"]), ["id", "level"])
    return write_table(merged, f"{new_run_dir(spark, 'levels_merge')}/experience_levels")


def change_batch_apply(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply both feeds in one batch; the maintained summary equals a rebuild."""
    salaries, levels, sal_c, lvl_c = _tables(spark, data_dir)
    out = apply_change_batch(spark, salaries, levels, sal_c, lvl_c, new_run_dir(spark, "change_batch_apply"))
    return out["summary"]


def _maintain(spark: SparkSession, data_dir: str, job: str, feed: str, op: str) -> DataFrame:
    salaries, levels, sal_c, lvl_c = _tables(spark, data_dir)
    if feed == SALARY_FEED:
        out = apply_change_batch(spark, salaries, levels, sal_c, None, new_run_dir(spark, job), salary_ops=[op])
    else:
        out = apply_change_batch(spark, salaries, levels, None, lvl_c, new_run_dir(spark, job), level_ops=[op])
    return out["summary"]


def maintain_salary_insert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply only salary inserts; the summary equals a rebuild."""
    return _maintain(spark, data_dir, "maintain_salary_insert", SALARY_FEED, "I")


def maintain_salary_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply only salary updates; records leave old groups and join new ones."""
    return _maintain(spark, data_dir, "maintain_salary_update", SALARY_FEED, "U")


def maintain_salary_delete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply only salary deletes; groups losing their last pair vanish."""
    return _maintain(spark, data_dir, "maintain_salary_delete", SALARY_FEED, "D")


def maintain_level_insert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply only level inserts; groups get the per-level mean."""
    return _maintain(spark, data_dir, "maintain_level_insert", LEVEL_FEED, "I")


def maintain_level_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply only level updates; records move between level groups."""
    return _maintain(spark, data_dir, "maintain_level_update", LEVEL_FEED, "U")


def maintain_level_delete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply only level deletes; groups are recomputed from remaining pairs."""
    return _maintain(spark, data_dir, "maintain_level_delete", LEVEL_FEED, "D")


def affected_groups_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """New means of just the groups the change feeds touch: the patch rows."""
    salaries, levels, sal_c, lvl_c = _tables(spark, data_dir)
    state = M.patched_state(salaries, levels, M.versions_from_feeds(sal_c, lvl_c))
    return M.affected_groups(state)


def summary_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups inserted, deleted or updated when both feeds are applied."""
    salaries, levels, sal_c, lvl_c = _tables(spark, data_dir)
    state = M.patched_state(salaries, levels, M.versions_from_feeds(sal_c, lvl_c))
    return M.summary_change_log(state)


def summary_as_of_time(
    spark: SparkSession, data_dir: str, cutoff: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """The level summary as it stood at `cutoff`."""
    salaries, levels, *feeds = _tables(spark, data_dir)
    until = F.col("changed_at") <= F.lit(cutoff.isoformat(sep=" ")).cast("timestamp_ntz")
    sal_w, lvl_w = (C.latest_changes(f.where(until), p) for f, p in zip(feeds, (SALARY_PAYLOAD, ["level"])))
    return level_summary(*M.merged_tables(salaries, levels, sal_w, lvl_w))


def summary_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """The level summary as of the default cut-off, mid 2025."""
    return summary_as_of_time(spark, data_dir, DEFAULT_AS_OF)


def monthly_summary_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """The level summary at each month end of 2025, all months in one pass.

    Written partitioned by month, one folder per snapshot.
    """
    salaries, levels, sal_c, lvl_c = _tables(spark, data_dir)
    cutoffs = M.month_end_cutoffs(SNAPSHOT_YEAR)
    state = M.patched_state(salaries, levels, M.versions_from_feeds(sal_c, lvl_c, cutoffs))
    monthly = M.summary_from_state(state, with_snap=True).withColumn("month", F.col("snap").cast("int"))
    path = f"{new_run_dir(spark, 'monthly_summary_snapshots')}/monthly_summary"
    written = write_table(monthly.drop("snap"), path, partition_by=["month"])
    return written.select(F.col("month").cast("int"), *GROUP_KEY, "salary_in_usd")


# Reference SQL (DuckDB) fragments: the winning valid change per id of each feed
# and both tables after applying them.
_WINNERS_SQL = """
sw AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY seq DESC) AS rn
                      FROM salary_changes WHERE op IN ('I', 'U', 'D') AND id IS NOT NULL) WHERE rn = 1),
lw AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY seq DESC) AS rn
                      FROM level_changes WHERE op IN ('I', 'U', 'D') AND id IS NOT NULL) WHERE rn = 1)
"""
_MERGED_SQL = """
s2 AS (SELECT id, work_year, job_title, company_location, salary_in_usd FROM salaries
       WHERE id NOT IN (SELECT id FROM sw)
       UNION ALL
       SELECT id, work_year, job_title, company_location, salary_in_usd FROM sw WHERE op IN ('I', 'U')),
l2 AS (SELECT id, level FROM experience_levels WHERE id NOT IN (SELECT id FROM lw)
       UNION ALL
       SELECT id, level FROM lw WHERE op IN ('I', 'U'))
"""
_SUMMARY_OVER_SQL = """
SELECT s.job_title, s.work_year, s.company_location, e.level,
       CAST(AVG(s.salary_in_usd) AS DOUBLE) AS salary_in_usd
FROM {s} s JOIN {l} e ON s.id = e.id
WHERE s.job_title IS NOT NULL AND s.work_year IS NOT NULL
  AND s.company_location IS NOT NULL AND e.level IS NOT NULL
GROUP BY s.job_title, s.work_year, s.company_location, e.level
"""

# Reference SQL of the summary after both feeds are applied.
CHANGE_BATCH_SUMMARY_SQL = (
    "WITH " + _WINNERS_SQL + "," + _MERGED_SQL + _SUMMARY_OVER_SQL.format(s="s2", l="l2")
)

# Reference SQL of the quarantined change rows.
CHANGE_FEED_VALIDATION_SQL = """
SELECT DISTINCT feed, seq, op, id,
       CASE WHEN op IS NULL OR op NOT IN ('I', 'U', 'D') THEN 'bad_op' ELSE 'null_id' END AS reason
FROM (SELECT 'salary_changes' AS feed, seq, op, id FROM salary_changes
      UNION ALL SELECT 'level_changes' AS feed, seq, op, id FROM level_changes)
WHERE op IS NULL OR op NOT IN ('I', 'U', 'D') OR id IS NULL
"""

# Reference SQL of the winning change per feed and id.
CHANGE_FEED_LATEST_SQL = """
WITH c AS (SELECT 'salary_changes' AS feed, seq, op, changed_at, id FROM salary_changes
           UNION ALL SELECT 'level_changes' AS feed, seq, op, changed_at, id FROM level_changes),
v AS (SELECT * FROM c WHERE op IN ('I', 'U', 'D') AND id IS NOT NULL),
w AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY feed, id ORDER BY seq DESC) AS rn FROM v)
      WHERE rn = 1),
n AS (SELECT feed, id, CAST(COUNT(DISTINCT seq) AS BIGINT) AS n_changes FROM v GROUP BY feed, id)
SELECT w.feed, w.id, w.seq, w.op, w.changed_at, n.n_changes FROM w JOIN n USING (feed, id)
"""

# Reference SQL of the salaries snapshot after the salary feed.
SALARIES_MERGE_SQL = "WITH " + _WINNERS_SQL + """
SELECT id, work_year, experience_level, employment_type, job_title, salary_currency, salary_in_usd,
       employee_residence, remote_ratio, company_location, company_size
FROM salaries WHERE id NOT IN (SELECT id FROM sw)
UNION ALL
SELECT id, work_year, experience_level, employment_type, job_title, salary_currency, salary_in_usd,
       employee_residence, remote_ratio, company_location, company_size
FROM sw WHERE op IN ('I', 'U')
"""

# Reference SQL of the experience_levels snapshot after the level feed.
LEVELS_MERGE_SQL = "WITH " + _WINNERS_SQL + """
SELECT id, level FROM experience_levels WHERE id NOT IN (SELECT id FROM lw)
UNION ALL
SELECT id, level FROM lw WHERE op IN ('I', 'U')
"""


def _single_op_summary_sql(feed: str, op: str) -> str:
    """Reference SQL of the summary after applying one operation of one feed."""
    src, alias = ("salary_changes", "sw") if feed == SALARY_FEED else ("level_changes", "lw")
    other = "lw" if alias == "sw" else "sw"
    winners = (
        f"{alias} AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY seq DESC) AS rn "
        f"FROM {src} WHERE op = '{op}' AND id IS NOT NULL) WHERE rn = 1), "
        f"{other} AS (SELECT * FROM {'level_changes' if other == 'lw' else 'salary_changes'} WHERE FALSE)"
    )
    return "WITH " + winners + "," + _MERGED_SQL + _SUMMARY_OVER_SQL.format(s="s2", l="l2")


# Reference SQL of each single-operation maintenance job.
MAINTAIN_SALARY_INSERT_SQL = _single_op_summary_sql(SALARY_FEED, "I")
MAINTAIN_SALARY_UPDATE_SQL = _single_op_summary_sql(SALARY_FEED, "U")
MAINTAIN_SALARY_DELETE_SQL = _single_op_summary_sql(SALARY_FEED, "D")
MAINTAIN_LEVEL_INSERT_SQL = _single_op_summary_sql(LEVEL_FEED, "I")
MAINTAIN_LEVEL_UPDATE_SQL = _single_op_summary_sql(LEVEL_FEED, "U")
MAINTAIN_LEVEL_DELETE_SQL = _single_op_summary_sql(LEVEL_FEED, "D")

# Reference SQL of the summary as of the default cut-off.
SUMMARY_AS_OF_SQL = "WITH " + _WINNERS_SQL.replace(
    "WHERE op IN ('I', 'U', 'D') AND id IS NOT NULL",
    "WHERE op IN ('I', 'U', 'D') AND id IS NOT NULL AND changed_at <= TIMESTAMP '2025-07-01 00:00:00'",
) + "," + _MERGED_SQL + _SUMMARY_OVER_SQL.format(s="s2", l="l2")

# Reference SQL of the groups the feeds touch, with their new means.
AFFECTED_GROUPS_SQL = (
    "WITH " + _WINNERS_SQL + "," + _MERGED_SQL + """,
ch AS (SELECT id FROM sw UNION SELECT id FROM lw),
keys AS (SELECT s.job_title, s.work_year, s.company_location, e.level
         FROM salaries s JOIN experience_levels e ON s.id = e.id WHERE s.id IN (SELECT id FROM ch)
         UNION
         SELECT s.job_title, s.work_year, s.company_location, e.level
         FROM s2 s JOIN l2 e ON s.id = e.id WHERE s.id IN (SELECT id FROM ch)),
new AS (""" + _SUMMARY_OVER_SQL.format(s="s2", l="l2") + """)
SELECT new.* FROM new JOIN keys USING (job_title, work_year, company_location, level)
"""
)

# Reference SQL of the summary change log.
SUMMARY_CHANGE_LOG_SQL = (
    "WITH " + _WINNERS_SQL + "," + _MERGED_SQL + """,
old AS (""" + _SUMMARY_OVER_SQL.format(s="salaries", l="experience_levels") + """),
new AS (""" + _SUMMARY_OVER_SQL.format(s="s2", l="l2") + """),
j AS (SELECT COALESCE(o.job_title, n.job_title) AS job_title, COALESCE(o.work_year, n.work_year) AS work_year,
             COALESCE(o.company_location, n.company_location) AS company_location,
             COALESCE(o.level, n.level) AS level,
             o.job_title IS NOT NULL AS bp, n.job_title IS NOT NULL AS ap,
             o.salary_in_usd AS old_salary, n.salary_in_usd AS new_salary
      FROM old o FULL OUTER JOIN new n
        ON o.job_title = n.job_title AND o.work_year = n.work_year
       AND o.company_location = n.company_location AND o.level = n.level)
SELECT job_title, work_year, company_location, level,
       CASE WHEN NOT bp THEN 'insert' WHEN NOT ap THEN 'delete' ELSE 'update' END AS action,
       old_salary, new_salary
FROM j
WHERE NOT bp OR NOT ap OR ((old_salary IS NULL) <> (new_salary IS NULL))
   OR abs(new_salary - old_salary) > 1e-9 * greatest(abs(old_salary), abs(new_salary))
"""
)


def trigger_faithful_maintenance(spark: SparkSession, data_dir: str) -> DataFrame:
    """The summary as row-by-row triggers leave it after both feeds, side effects
    (NULL-keyed rows, emptied groups with NULL means, cohort means under one
    level, groups lost to level deletes) included."""
    salaries, levels, sal_c, lvl_c = _tables(spark, data_dir)
    run_dir = new_run_dir(spark, "trigger_faithful_maintenance")
    replayed = trigger_replay(salaries, levels, sal_c, lvl_c, work_dir=run_dir)
    return write_table(replayed, f"{run_dir}/avg_salaries_with_level")
