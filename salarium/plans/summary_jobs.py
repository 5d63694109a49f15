"""Jobs over the loaded salaries and experience levels.

Each job takes a session and the folder holding the input tables and returns
its result as a DataFrame.  Jobs that maintain a table write it under a fresh
folder of the session's shared root and return what they wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from salarium.operators import summary as S
from salarium.schema import GROUP_KEY
from salarium.sources.tables import new_run_dir, read_table, write_table


def _inputs(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "salaries"), read_table(spark, data_dir, "experience_levels")


def rebuild_level_summary(
    spark: SparkSession, salaries: DataFrame, levels: DataFrame, out_dir: str
) -> DataFrame:
    """Replace the avg_salaries_with_level table and its additive state.

    The table is written and returned in key order; the state beside it lets later change
    batches patch the summary instead of rebuilding it.
    """
    state = write_table(S.level_summary_state(salaries, levels), f"{out_dir}/summary_state")
    return write_table(
        S.state_to_summary(state), f"{out_dir}/avg_salaries_with_level", order_by=GROUP_KEY
    ).orderBy(*GROUP_KEY)


def level_summary_rebuild(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean salary per job title, year, location and level, rebuilt from scratch."""
    salaries, levels = _inputs(spark, data_dir)
    return rebuild_level_summary(spark, salaries, levels, new_run_dir(spark, "level_summary_rebuild"))


def salary_level_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Salary records paired with their experience levels by id."""
    return S.salary_level_join(*_inputs(spark, data_dir))


def unmatched_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ids the level summary loses: salaries without levels and levels without salaries."""
    return S.unmatched_ids(*_inputs(spark, data_dir))


def cohort_avg(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean salary per job title, year and location over all levels."""
    return S.cohort_avg(read_table(spark, data_dir, "salaries"))


def level_premium_by_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each level group's mean against its cohort's all-level mean."""
    return S.level_premium_by_cohort(*_inputs(spark, data_dir))


def salary_id_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ids loaded more than once, exact reloads told apart from conflicting versions."""
    return S.salary_id_conflicts(read_table(spark, data_dir, "salaries"))


def salary_quantiles_by_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median and 90th percentile salary per level group (exact nearest rank)."""
    return S.salary_quantiles_by_group(*_inputs(spark, data_dir))


# Reference SQL (DuckDB) of the per-group salary quantiles: the salary at rank
# ceil(0.5 n) and ceil(0.9 n) of the group's pairs in ascending order.
SALARY_QUANTILES_SQL = """
WITH pairs AS (
  SELECT s.job_title, s.work_year, s.company_location, e.level, s.salary_in_usd
  FROM salaries s JOIN experience_levels e ON s.id = e.id
  WHERE s.job_title IS NOT NULL AND s.work_year IS NOT NULL
    AND s.company_location IS NOT NULL AND e.level IS NOT NULL
    AND s.salary_in_usd IS NOT NULL
), ranked AS (
  SELECT *,
         row_number() OVER (PARTITION BY job_title, work_year, company_location, level
                            ORDER BY salary_in_usd) AS rn,
         count(*) OVER (PARTITION BY job_title, work_year, company_location, level) AS n
  FROM pairs
)
SELECT job_title, work_year, company_location, level, CAST(n AS BIGINT) AS n,
       CAST(min(CASE WHEN rn >= ceil(0.5 * n) THEN salary_in_usd END) AS BIGINT) AS p50,
       CAST(min(CASE WHEN rn >= ceil(0.9 * n) THEN salary_in_usd END) AS BIGINT) AS p90
FROM ranked
GROUP BY job_title, work_year, company_location, level, n
"""

# Reference SQL (DuckDB) of the level summary rebuild.
LEVEL_SUMMARY_SQL = """
SELECT s.job_title, s.work_year, s.company_location, e.level,
       CAST(AVG(s.salary_in_usd) AS DOUBLE) AS salary_in_usd
FROM salaries s JOIN experience_levels e ON s.id = e.id
WHERE s.job_title IS NOT NULL AND s.work_year IS NOT NULL
  AND s.company_location IS NOT NULL AND e.level IS NOT NULL
GROUP BY s.job_title, s.work_year, s.company_location, e.level
"""

# Reference SQL of the salary-level join.
SALARY_LEVEL_JOIN_SQL = """
SELECT s.id, s.job_title, s.work_year, s.company_location, s.salary_in_usd, e.level
FROM salaries s JOIN experience_levels e ON s.id = e.id
"""

# Reference SQL of ids present in only one of salaries and experience_levels.
UNMATCHED_IDS_SQL = """
WITH s AS (SELECT id, COUNT(*) AS n FROM salaries WHERE id IS NOT NULL GROUP BY id),
     l AS (SELECT id, COUNT(*) AS n FROM experience_levels WHERE id IS NOT NULL GROUP BY id)
SELECT s.id, 'salary_only' AS side, CAST(s.n AS BIGINT) AS n_rows FROM s WHERE s.id NOT IN (SELECT id FROM l)
UNION ALL
SELECT l.id, 'level_only' AS side, CAST(l.n AS BIGINT) AS n_rows FROM l WHERE l.id NOT IN (SELECT id FROM s)
"""

# Reference SQL of the all-level cohort mean.
COHORT_AVG_SQL = """
SELECT job_title, work_year, company_location,
       CAST(AVG(salary_in_usd) AS DOUBLE) AS salary_in_usd,
       CAST(COUNT(*) AS BIGINT) AS n_records, CAST(COUNT(salary_in_usd) AS BIGINT) AS n_salaries
FROM salaries
WHERE job_title IS NOT NULL AND work_year IS NOT NULL AND company_location IS NOT NULL
GROUP BY job_title, work_year, company_location
"""

# Reference SQL of each level group's mean against its cohort mean.
LEVEL_PREMIUM_SQL = f"""
WITH g AS ({LEVEL_SUMMARY_SQL}), c AS ({COHORT_AVG_SQL})
SELECT g.job_title, g.work_year, g.company_location, g.level,
       g.salary_in_usd AS level_salary, c.salary_in_usd AS cohort_salary,
       CASE WHEN c.salary_in_usd <> 0 THEN g.salary_in_usd / c.salary_in_usd END AS ratio
FROM g LEFT JOIN c USING (job_title, work_year, company_location)
"""

# Reference SQL of ids with several rows and how many distinct versions they have.
SALARY_ID_CONFLICTS_SQL = """
WITH v AS (SELECT id, work_year, experience_level, employment_type, job_title, salary_currency,
                  salary_in_usd, employee_residence, remote_ratio, company_location, company_size,
                  COUNT(*) AS n
           FROM salaries GROUP BY ALL)
SELECT id, CAST(SUM(n) AS BIGINT) AS n_rows, CAST(COUNT(*) AS BIGINT) AS n_versions,
       COUNT(*) > 1 AS conflicting
FROM v GROUP BY id HAVING SUM(n) >= 2
"""
