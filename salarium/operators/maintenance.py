"""Keeping the level summary equal to a rebuild as change feeds are applied.

The summary state holds, per group, the exact integer salary sum, the number of
non-null salaries and the number of joined pairs (see `operators.summary`).
Only records whose id has a winning change can move between groups, so

    state after = state before - contributions of the changed ids' old pairs
                               + contributions of the changed ids' new pairs

and the work outside the full-table snapshot writes grows with the number of
changed ids, not with the tables.  Integer arithmetic keeps the result exact,
so the maintained means equal a rebuild's.

The same algebra yields several snapshots in one pass: each snapshot is a
cut-off time, a change belongs to the first snapshot whose cut-off it meets,
and an id's version in a snapshot is its highest-seq change up to that cut-off.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salarium.operators.changes import apply_winners, is_valid_change
from salarium.operators.summary import level_summary_state, mean_column, pair_state
from salarium.schema import GROUP_KEY, SALARY_COLUMN_TYPES, SALARY_COLUMNS


def snapshot_versions(
    changes: DataFrame,
    payload: list[str],
    cutoffs: list[datetime] | None = None,
    ops: list[str] | None = None,
) -> DataFrame:
    """Each changed id's winning change in every snapshot from its first change on.

    Without cut-offs all valid rows form snapshot 1.  With cut-offs
    c1 < ... < ck, a row belongs to snapshot s when c(s-1) < changed_at <= cs and
    rows after ck are ignored.  Result: id, snap, seq, op and `payload`.
    A window per id spans at most one row per snapshot.
    """
    valid = changes.where(is_valid_change())
    if ops is not None:
        valid = valid.where(F.col("op").isin(*ops))
    n_snaps = 1
    if cutoffs:
        n_snaps = len(cutoffs)
        ts_type = changes.schema["changed_at"].dataType
        marks = F.array(*[F.lit(c.isoformat(sep=" ")).cast(ts_type) for c in cutoffs])
        snap = F.size(F.filter(marks, lambda c: c < F.col("changed_at"))) + 1
        valid = valid.withColumn("snap", snap).where(F.col("snap") <= n_snaps)
    else:
        valid = valid.withColumn("snap", F.lit(1))
    per_snap = valid.groupBy("id", "snap").agg(
        F.max_by(F.struct("seq", "op", *payload), "seq").alias("w")
    )
    by_id = Window.partitionBy("id").orderBy("snap")
    running = per_snap.select(
        "id",
        "snap",
        F.max("w").over(by_id.rowsBetween(Window.unboundedPreceding, Window.currentRow)).alias("w"),
        F.coalesce(F.lead("snap").over(by_id) - 1, F.lit(n_snaps)).alias("last_snap"),
    )
    return running.select(
        "id", F.explode(F.sequence("snap", "last_snap")).alias("snap"), "w.*"
    )


@dataclass
class Versions:
    """Winning versions per snapshot of both feeds and how many snapshots there are."""

    salaries: DataFrame
    levels: DataFrame
    n_snaps: int = 1


def versions_from_feeds(
    salary_changes: DataFrame | None,
    level_changes: DataFrame | None,
    cutoffs: list[datetime] | None = None,
    salary_ops: list[str] | None = None,
    level_ops: list[str] | None = None,
) -> Versions:
    """Versions of both feeds; a missing feed contributes no change."""
    spark = (salary_changes if salary_changes is not None else level_changes).sparkSession
    sal_payload = [c for c in SALARY_COLUMNS if c != "id"]
    if salary_changes is None:
        salary_changes = spark.createDataFrame([], _feed_schema(SALARY_COLUMN_TYPES))
    if level_changes is None:
        level_changes = spark.createDataFrame([], _feed_schema({"id": "bigint", "level": "string"}))
    sal = snapshot_versions(salary_changes, sal_payload, cutoffs, salary_ops)
    lvl = snapshot_versions(level_changes, ["level"], cutoffs, level_ops)
    return Versions(sal, lvl, len(cutoffs) if cutoffs else 1)


def _feed_schema(columns: dict[str, str]) -> str:
    """DDL of a change feed carrying `columns`."""
    return ", ".join(["seq bigint", "op string", "changed_at timestamp_ntz"] + [f"{c} {t}" for c, t in columns.items()])


def _rows_per_snapshot(
    base: DataFrame, versions: DataFrame, grid: DataFrame, columns: list[str]
) -> DataFrame:
    """Rows of the changed ids in every snapshot: the version's image, or none
    after a delete, or the base rows while the id has no version yet."""
    unchanged = grid.join(versions.select("id", "snap"), ["id", "snap"], "left_anti")
    base_rows = unchanged.join(base.select(*columns), "id", "inner")
    images = versions.where(F.col("op").isin("I", "U")).select("snap", *columns)
    return base_rows.select("snap", *columns).unionByName(images)


def patched_state(
    salaries: DataFrame,
    levels: DataFrame,
    versions: Versions,
    base_state: DataFrame | None = None,
) -> DataFrame:
    """Summary state per snapshot after applying the versions.

    `base_state` is the stored state over `salaries` and `levels`; it is
    rebuilt when absent.  The result has snap, the group key, the state columns
    and `touched`, true for groups with a pair of a changed id before or after.
    """
    if base_state is None:
        base_state = level_summary_state(salaries, levels)
    changed = versions.salaries.select("id").unionByName(versions.levels.select("id")).distinct()
    old_sal = salaries.join(changed, "id", "left_semi")
    old_lvl = levels.join(changed, "id", "left_semi")
    old = pair_state(old_sal, old_lvl)

    grid = changed.select("id", F.explode(F.sequence(F.lit(1), F.lit(versions.n_snaps))).alias("snap"))
    sal_cols = ["id", "job_title", "work_year", "company_location", "salary_in_usd"]
    new_sal = _rows_per_snapshot(old_sal, versions.salaries, grid, sal_cols)
    new_lvl = _rows_per_snapshot(old_lvl, versions.levels, grid, ["id", "level"])
    new = pair_state(new_sal, new_lvl, by=["snap", "id"], extra=["snap"])

    # One row per touched group: the old pairs' state (snapshot 0) and each snapshot's new one.
    # The base state is joined once, and only the result has a row per snapshot.
    sums = ["sum_salary", "n_salaries", "n_pairs"]
    moved = old.select(F.lit(0).alias("snap"), *GROUP_KEY, *sums).unionByName(new.select("snap", *GROUP_KEY, *sums))
    moved = moved.groupBy(*GROUP_KEY).agg(F.map_from_entries(F.collect_list(F.struct("snap", F.struct(*sums)))).alias("moved"))
    snaps = F.explode(F.sequence(F.lit(1), F.lit(versions.n_snaps))).alias("snap")
    rows = base_state.select(*GROUP_KEY, *sums).join(moved, GROUP_KEY, "full_outer").select(*GROUP_KEY, *sums, "moved", snaps)
    left, came = F.try_element_at("moved", F.lit(0)), F.try_element_at("moved", F.col("snap"))

    def patched(c: str):
        return (F.coalesce(c, F.lit(0)) - F.coalesce(left[c], F.lit(0)) + F.coalesce(came[c], F.lit(0))).alias(c)

    return rows.select(
        "snap",
        *GROUP_KEY,
        *[patched(c) for c in sums],
        (left.isNotNull() | came.isNotNull()).alias("touched"),
        F.col("n_pairs").alias("n_pairs_before"),
        F.col("sum_salary").alias("sum_before"),
        F.col("n_salaries").alias("n_salaries_before"),
    )


def summary_from_state(state: DataFrame, with_snap: bool = False) -> DataFrame:
    """Summary rows (optionally per snapshot) of groups that still have a pair."""
    cols = (["snap"] if with_snap else []) + GROUP_KEY
    return state.where(F.col("n_pairs") > 0).select(*cols, mean_column().alias("salary_in_usd"))


def affected_groups(state: DataFrame) -> DataFrame:
    """Groups touched by a changed id that still have a pair, with their new mean."""
    return state.where(F.col("touched") & (F.col("n_pairs") > 0)).select(
        *GROUP_KEY, mean_column().alias("salary_in_usd")
    )


def summary_change_log(state: DataFrame, rel_tol: float = 1e-9) -> DataFrame:
    """Groups added, removed or given a new mean, with the old and new mean."""
    before_present = F.coalesce(F.col("n_pairs_before"), F.lit(0)) > 0
    after_present = F.col("n_pairs") > 0
    old = F.when(before_present, mean_column("sum_before", "n_salaries_before"))
    new = F.when(after_present, mean_column())
    t = state.where(F.col("touched")).select(
        *GROUP_KEY,
        before_present.alias("bp"),
        after_present.alias("ap"),
        old.alias("old_salary"),
        new.alias("new_salary"),
    )
    one_null = F.col("old_salary").isNull() != F.col("new_salary").isNull()
    differ = F.abs(F.col("new_salary") - F.col("old_salary")) > F.lit(rel_tol) * F.greatest(
        F.abs("old_salary"), F.abs("new_salary")
    )
    action = (
        F.when(~F.col("bp") & F.col("ap"), F.lit("insert"))
        .when(F.col("bp") & ~F.col("ap"), F.lit("delete"))
        .when(F.col("bp") & F.col("ap") & (one_null | F.coalesce(differ, F.lit(False))), F.lit("update"))
    )
    return (
        t.withColumn("action", action)
        .where(F.col("action").isNotNull())
        .select(*GROUP_KEY, "action", "old_salary", "new_salary")
    )


def merged_tables(
    salaries: DataFrame, levels: DataFrame, sal_winners: DataFrame | None, lvl_winners: DataFrame | None
) -> tuple[DataFrame, DataFrame]:
    """Both tables after their feeds' winners (a missing feed leaves its table)."""
    new_sal = apply_winners(salaries, sal_winners, SALARY_COLUMNS) if sal_winners is not None else salaries
    new_lvl = apply_winners(levels, lvl_winners, ["id", "level"]) if lvl_winners is not None else levels
    return new_sal, new_lvl


def month_end_cutoffs(year: int) -> list[datetime]:
    """The last microsecond of each month of `year`."""
    starts = [datetime(year, m, 1) for m in range(2, 13)] + [datetime(year + 1, 1, 1)]
    return [s - timedelta(microseconds=1) for s in starts]
