"""The level summary and the other aggregates over salaries and levels.

The summary is kept as additive state per group: the exact integer sum of the
non-null salaries, their number and the number of joined pairs.  Means are
derived from that state, so a maintained summary can add and subtract the
contributions of changed records and still equal a full rebuild bit for bit.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salarium.functions.columns import no_null
from salarium.operators.scans import DEFAULT_BLOCK, running_sum
from salarium.schema import COHORT_KEY, GROUP_KEY, SALARY_COLUMNS


def salary_level_join(salaries: DataFrame, levels: DataFrame) -> DataFrame:
    """Pair every salary row with every level row of the same non-null id.

    Unmatched rows on either side drop and repeated ids multiply, as an inner
    equi-join does.  Adaptive execution broadcasts a side that proves small at
    run time and falls back to a sort-merge join otherwise.
    """
    return salaries.select(
        "id", "job_title", "work_year", "company_location", "salary_in_usd"
    ).join(levels.select("id", "level"), "id", "inner")


def exact_sum(column: str | Column) -> Column:
    """Sum of whole numbers that may pass the range of BIGINT."""
    value = F.col(column) if isinstance(column, str) else column
    return F.sum(value.cast("decimal(38,0)"))


def mean_column(sum_col: str = "sum_salary", n_col: str = "n_salaries"):
    """Mean from an exact sum and count; null when nothing was averaged."""
    return F.try_divide(F.col(sum_col).cast("double"), F.col(n_col))


def group_state(pairs: DataFrame, keys: list[str] = GROUP_KEY, extra: list[str] | None = None) -> DataFrame:
    """Additive state per group of the pairs whose key has no null part.

    Partial aggregation runs before the shuffle, so a hot group costs one row
    per map task, not one task holding all its rows.
    """
    extra = extra or []
    return (
        pairs.where(no_null(keys))
        .groupBy(*extra, *keys)
        .agg(
            exact_sum("salary_in_usd").alias("sum_salary"),
            F.count("salary_in_usd").alias("n_salaries"),
            F.count(F.lit(1)).alias("n_pairs"),
        )
    )


def state_to_summary(state: DataFrame, extra: list[str] | None = None) -> DataFrame:
    """Summary rows (key and mean) of the groups that still have a pair."""
    extra = extra or []
    return state.where(F.col("n_pairs") > 0).select(
        *extra, *GROUP_KEY, mean_column().alias("salary_in_usd")
    )


def pair_state(
    salaries: DataFrame, levels: DataFrame, by: list[str] | None = None, extra: list[str] | None = None
) -> DataFrame:
    """Additive state per group of the salary-level pairs, without forming them.

    Equal to `group_state` over the inner join on `by` (default: id), but both
    sides are first reduced to one row per `by` and distinct cohort or level,
    and the pairs are counted as products.  An id repeated on both sides then
    costs a row per distinct cohort and level, not one row per pair.  `extra`
    columns (part of `by`) are kept in the group.  Both sides are dealt by `by`, which
    serves the reductions and the join, so each row is shuffled once.
    """
    by = by or ["id"]
    extra = extra or []
    sal = (
        salaries.where(no_null(COHORT_KEY))
        .select(*by, *COHORT_KEY, "salary_in_usd")
        .repartition(*by)
        .groupBy(*by, *COHORT_KEY)
        .agg(
            exact_sum("salary_in_usd").alias("s"),
            F.count("salary_in_usd").alias("c"),
            F.count(F.lit(1)).alias("r"),
        )
    )
    lvl = levels.where(F.col("level").isNotNull()).select(*by, "level").repartition(*by)
    lvl = lvl.groupBy(*by, "level").agg(F.count(F.lit(1)).alias("m"))
    return (
        sal.join(lvl, by, "inner")
        .groupBy(*extra, *GROUP_KEY)
        .agg(
            exact_sum(F.col("s") * F.col("m")).alias("sum_salary"),
            F.sum(F.col("c") * F.col("m")).alias("n_salaries"),
            F.sum(F.col("r") * F.col("m")).alias("n_pairs"),
        )
    )


def level_summary_state(salaries: DataFrame, levels: DataFrame) -> DataFrame:
    """Additive state of the level summary, one row per group."""
    return pair_state(salaries, levels)


def level_summary(salaries: DataFrame, levels: DataFrame) -> DataFrame:
    """Mean non-null salary per exact (job title, year, location, level)."""
    return state_to_summary(level_summary_state(salaries, levels))


def cohort_avg(salaries: DataFrame) -> DataFrame:
    """Mean salary per (job title, year, location) over all rows, any level."""
    return (
        salaries.where(no_null(COHORT_KEY))
        .groupBy(*COHORT_KEY)
        .agg(
            exact_sum("salary_in_usd").alias("sum_salary"),
            F.count(F.lit(1)).alias("n_records"),
            F.count("salary_in_usd").alias("n_salaries"),
        )
        .select(
            *COHORT_KEY,
            mean_column().alias("salary_in_usd"),
            "n_records",
            "n_salaries",
        )
    )


def level_premium_by_cohort(salaries: DataFrame, levels: DataFrame) -> DataFrame:
    """Each level group's mean next to its cohort's all-level mean and their ratio."""
    summary = level_summary(salaries, levels).withColumnRenamed("salary_in_usd", "level_salary")
    cohorts = cohort_avg(salaries).select(*COHORT_KEY, F.col("salary_in_usd").alias("cohort_salary"))
    return summary.join(cohorts, COHORT_KEY, "left").select(
        *GROUP_KEY,
        "level_salary",
        "cohort_salary",
        F.when(F.col("cohort_salary") != 0, F.col("level_salary") / F.col("cohort_salary")).alias("ratio"),
    )


def unmatched_ids(salaries: DataFrame, levels: DataFrame) -> DataFrame:
    """Ids present in exactly one of salaries and levels, with their row count.

    One tagged union and one aggregation: a single shuffle with map-side
    combining instead of a full outer join of two aggregates.
    """
    tagged = salaries.select("id", F.lit(1).alias("s"), F.lit(0).alias("l")).unionByName(
        levels.select("id", F.lit(0).alias("s"), F.lit(1).alias("l"))
    )
    counts = (
        tagged.where(F.col("id").isNotNull())
        .groupBy("id")
        .agg(F.sum("s").alias("n_s"), F.sum("l").alias("n_l"))
    )
    return counts.where((F.col("n_s") == 0) | (F.col("n_l") == 0)).select(
        "id",
        F.when(F.col("n_l") == 0, F.lit("salary_only")).otherwise(F.lit("level_only")).alias("side"),
        F.greatest("n_s", "n_l").cast("bigint").alias("n_rows"),
    )


def salary_id_conflicts(salaries: DataFrame) -> DataFrame:
    """Ids loaded more than once: row count, distinct versions and a conflict flag.

    Versions are counted by grouping on all columns first (nulls group
    together), so no id's rows are ever gathered in one place.  Most ids have one row:
    they are found by their count alone, and tasks keep whole rows of the others only.
    """
    repeated = salaries.groupBy("id").count().where("count > 1").select(F.col("id").alias("_id"))
    rows = salaries.join(repeated, F.col("id").eqNullSafe(F.col("_id")), "left_semi")
    versions = rows.groupBy(*SALARY_COLUMNS).agg(F.count(F.lit(1)).alias("n"))
    return (
        versions.groupBy("id")
        .agg(F.sum("n").alias("n_rows"), F.count(F.lit(1)).alias("n_versions"))
        .where(F.col("n_rows") >= 2)
        .select(
            "id",
            F.col("n_rows").cast("bigint"),
            F.col("n_versions").cast("bigint"),
            (F.col("n_versions") > 1).alias("conflicting"),
        )
    )


def salary_quantiles_by_group(
    salaries: DataFrame, levels: DataFrame, block_size: int = DEFAULT_BLOCK
) -> DataFrame:
    """Median and 90th percentile salary per level group, by nearest rank.

    Pairs are never formed: each side is reduced per id first, and every
    distinct salary of a group carries its number of pairs as a weight.  A
    blocked running sum of the weights in salary order gives each value's last
    rank, so p50 and p90 are the exact values at ranks ceil(0.5 n) and
    ceil(0.9 n), and a group with many distinct salaries is ranked by many
    tasks (at most `block_size` salary units per task and group).
    """
    sal = (
        salaries.where(no_null(COHORT_KEY) & F.col("salary_in_usd").isNotNull())
        .groupBy("id", *COHORT_KEY, "salary_in_usd")
        .agg(F.count(F.lit(1)).alias("r"))
    )
    lvl = levels.where(F.col("level").isNotNull()).groupBy("id", "level").agg(F.count(F.lit(1)).alias("m"))
    weights = (
        sal.join(lvl, "id", "inner")
        .groupBy(*GROUP_KEY, "salary_in_usd")
        .agg(F.sum(F.col("r") * F.col("m")).alias("w"))
    )
    ranked = running_sum(weights, GROUP_KEY, ["salary_in_usd"], {"upto": "w"}, block_size)
    totals = weights.groupBy(*GROUP_KEY).agg(F.sum("w").alias("n"))
    at = ranked.join(totals, GROUP_KEY, "inner")

    def value_at(p: float):
        return F.min(F.when(F.col("upto") >= F.ceil(F.lit(p) * F.col("n")), F.col("salary_in_usd")))

    return at.groupBy(*GROUP_KEY).agg(
        F.first("n").cast("bigint").alias("n"),
        value_at(0.5).cast("bigint").alias("p50"),
        value_at(0.9).cast("bigint").alias("p90"),
    )
