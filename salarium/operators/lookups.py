"""Lookups from change rows into the current tables.

These are the per-change questions a maintenance step asks: which level a
changed salary has, which cohort a changed level belongs to, whether the id
has a salary at all, and whether a level update changes anything.  Each is a
join keyed on id (or on the cohort after aggregating), never a per-row query.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salarium.functions.columns import no_null
from salarium.operators.summary import mean_column, pair_state
from salarium.schema import COHORT_KEY


def distinct_changes(changes: DataFrame) -> DataFrame:
    """One row per seq: redelivered copies of an event collapse."""
    return changes.dropDuplicates(["seq"])


def level_lookup(salary_changes: DataFrame, levels: DataFrame) -> DataFrame:
    """Every salary change with each current level row of its id, or a null level."""
    return (
        distinct_changes(salary_changes)
        .select("seq", "op", "id")
        .join(levels.select("id", "level"), "id", "left")
        .select("seq", "op", "id", "level")
    )


def cohort_lookup(level_changes: DataFrame, salaries: DataFrame) -> DataFrame:
    """Every level change with the cohort of each salary row of its id, or nulls."""
    return (
        distinct_changes(level_changes)
        .select("seq", "id", "level")
        .join(salaries.select("id", *COHORT_KEY), "id", "left")
        .select("seq", "id", "level", "job_title", "work_year", "company_location")
    )


def has_salary(level_changes: DataFrame, salaries: DataFrame) -> DataFrame:
    """Level changes whose id has at least one salary row."""
    return (
        distinct_changes(level_changes)
        .where(F.col("id").isNotNull())
        .join(salaries.select("id"), "id", "left_semi")
        .select("seq", "op", "changed_at", "id", "level")
    )


def salary_count_by_id(level_changes: DataFrame, salaries: DataFrame) -> DataFrame:
    """Salary rows per id named by a level change, zero included.

    Salaries are cut to the named ids with a semi-join before counting, so the
    aggregation only sees rows that can matter.
    """
    ids = level_changes.where(F.col("id").isNotNull()).select("id").distinct()
    counts = salaries.join(ids, "id", "left_semi").groupBy("id").agg(F.count(F.lit(1)).alias("n"))
    return ids.join(counts, "id", "left").select(
        "id", F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n_salaries")
    )


def changed_level_filter(level_changes: DataFrame, levels: DataFrame) -> DataFrame:
    """Level updates that change the stored level, nulls compared as values.

    An update passes when its id has no level row or any stored level row
    differs from it.  Stored rows are reduced to one row per id (smallest and
    largest level, whether a null is among them) before the join, so an id
    with very many level rows costs one row, not one comparison per row.
    """
    cands = (
        distinct_changes(level_changes)
        .where((F.col("op") == "U") & F.col("id").isNotNull())
        .select("seq", "id", "level")
    )
    stored = levels.where(F.col("id").isNotNull()).groupBy("id").agg(
        F.max(F.col("level").isNull()).alias("any_null"),
        F.min("level").alias("lo"),
        F.max("level").alias("hi"),
    )
    all_same = F.when(F.col("level").isNull(), F.col("lo").isNull()).otherwise(
        ~F.col("any_null") & (F.col("lo") == F.col("level")) & (F.col("hi") == F.col("level"))
    )
    return (
        cands.join(stored, "id", "left")
        .where(F.col("any_null").isNull() | ~all_same)
        .select("seq", "id", "level")
    )


def cohort_peer_summary(level_changes: DataFrame, salaries: DataFrame, levels: DataFrame) -> DataFrame:
    """For each level change and salary row of its id, the cohort's size and means.

    The cohort side is aggregated first (all rows per cohort, and pairs per
    cohort and level) and joined to the anchors afterwards, so a large cohort
    with many changed records costs one aggregate row, not anchors x peers.
    """
    anchors = (
        distinct_changes(level_changes)
        .where(F.col("id").isNotNull())
        .select("seq", "id", F.col("level").alias("new_level"))
        .join(salaries.select("id", *COHORT_KEY), "id", "inner")
    )
    cohort = (
        salaries.where(no_null(COHORT_KEY))
        .groupBy(*COHORT_KEY)
        .agg(
            F.count(F.lit(1)).alias("n_peers"),
            F.sum("salary_in_usd").alias("sum_salary"),
            F.count("salary_in_usd").alias("n_salaries"),
        )
        .select(*COHORT_KEY, "n_peers", mean_column().alias("cohort_salary"))
    )
    per_level = pair_state(salaries, levels).select(
        *COHORT_KEY,
        F.col("level").alias("new_level"),
        F.col("n_pairs").alias("n_same_level"),
        mean_column().alias("level_salary"),
    )
    return (
        anchors.join(cohort, COHORT_KEY, "left")
        .join(per_level, [*COHORT_KEY, "new_level"], "left")
        .select(
            "seq",
            "id",
            *COHORT_KEY,
            F.coalesce(F.col("n_peers"), F.lit(0)).cast("bigint").alias("n_peers"),
            F.coalesce(F.col("n_same_level"), F.lit(0)).cast("bigint").alias("n_same_level"),
            "cohort_salary",
            "level_salary",
        )
    )
