"""Jobs answering per-change questions against the current tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from salarium.operators import lookups as LK
from salarium.schema import LEVEL_FEED, SALARY_FEED
from salarium.sources.tables import read_table


def level_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current experience level of every salary change's id."""
    return LK.level_lookup(read_table(spark, data_dir, SALARY_FEED), read_table(spark, data_dir, "experience_levels"))


def cohort_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Job title, year and location of every level change's id."""
    return LK.cohort_lookup(read_table(spark, data_dir, LEVEL_FEED), read_table(spark, data_dir, "salaries"))


def has_salary_semi_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Level changes whose id has a salary record."""
    return LK.has_salary(read_table(spark, data_dir, LEVEL_FEED), read_table(spark, data_dir, "salaries"))


def salary_count_by_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Salary records per id named by a level change."""
    return LK.salary_count_by_id(read_table(spark, data_dir, LEVEL_FEED), read_table(spark, data_dir, "salaries"))


def changed_level_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Level updates that really change an id's level."""
    return LK.changed_level_filter(
        read_table(spark, data_dir, LEVEL_FEED), read_table(spark, data_dir, "experience_levels")
    )


def cohort_peer_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cohort size and means around every level change."""
    return LK.cohort_peer_summary(
        read_table(spark, data_dir, LEVEL_FEED),
        read_table(spark, data_dir, "salaries"),
        read_table(spark, data_dir, "experience_levels"),
    )


# Reference SQL (DuckDB) of the level lookup.
LEVEL_LOOKUP_SQL = """
WITH c AS (SELECT DISTINCT ON (seq) seq, op, id FROM salary_changes ORDER BY seq)
SELECT c.seq, c.op, c.id, e.level FROM c LEFT JOIN experience_levels e ON c.id = e.id
"""

# Reference SQL of the cohort lookup.
COHORT_LOOKUP_SQL = """
WITH c AS (SELECT DISTINCT ON (seq) seq, id, level FROM level_changes ORDER BY seq)
SELECT c.seq, c.id, c.level, s.job_title, s.work_year, s.company_location
FROM c LEFT JOIN salaries s ON c.id = s.id
"""

# Reference SQL of the level changes whose id has a salary.
HAS_SALARY_SQL = """
SELECT DISTINCT ON (seq) seq, op, changed_at, id, level FROM level_changes
WHERE id IS NOT NULL AND id IN (SELECT id FROM salaries)
ORDER BY seq
"""

# Reference SQL of salary rows per id named by a level change.
SALARY_COUNT_BY_ID_SQL = """
WITH ids AS (SELECT DISTINCT id FROM level_changes WHERE id IS NOT NULL)
SELECT ids.id, CAST(COUNT(s.id) AS BIGINT) AS n_salaries FROM ids LEFT JOIN salaries s ON s.id = ids.id
GROUP BY ids.id
"""

# Reference SQL of the level updates that change the stored level.
CHANGED_LEVEL_FILTER_SQL = """
WITH c AS (SELECT DISTINCT ON (seq) seq, id, level FROM level_changes WHERE op = 'U' AND id IS NOT NULL ORDER BY seq)
SELECT c.seq, c.id, c.level FROM c
WHERE NOT EXISTS (SELECT 1 FROM experience_levels e WHERE e.id = c.id)
   OR EXISTS (SELECT 1 FROM experience_levels e WHERE e.id = c.id AND e.level IS DISTINCT FROM c.level)
"""

# Reference SQL of the cohort measures around each level change.
COHORT_PEER_SUMMARY_SQL = """
WITH c AS (SELECT DISTINCT ON (seq) seq, id, level FROM level_changes WHERE id IS NOT NULL ORDER BY seq),
a AS (SELECT c.seq, c.id, c.level AS new_level, s.job_title, s.work_year, s.company_location
      FROM c JOIN salaries s ON s.id = c.id),
co AS (SELECT job_title, work_year, company_location, COUNT(*) AS n_peers, AVG(salary_in_usd) AS cohort_salary
       FROM salaries WHERE job_title IS NOT NULL AND work_year IS NOT NULL AND company_location IS NOT NULL
       GROUP BY ALL),
lv AS (SELECT s.job_title, s.work_year, s.company_location, e.level, COUNT(*) AS n_same_level,
              AVG(s.salary_in_usd) AS level_salary
       FROM salaries s JOIN experience_levels e ON s.id = e.id
       WHERE s.job_title IS NOT NULL AND s.work_year IS NOT NULL AND s.company_location IS NOT NULL
         AND e.level IS NOT NULL
       GROUP BY ALL)
SELECT a.seq, a.id, a.job_title, a.work_year, a.company_location,
       CAST(COALESCE(co.n_peers, 0) AS BIGINT) AS n_peers, CAST(COALESCE(lv.n_same_level, 0) AS BIGINT) AS n_same_level,
       CAST(co.cohort_salary AS DOUBLE) AS cohort_salary, CAST(lv.level_salary AS DOUBLE) AS level_salary
FROM a
LEFT JOIN co ON co.job_title = a.job_title AND co.work_year = a.work_year AND co.company_location = a.company_location
LEFT JOIN lv ON lv.job_title = a.job_title AND lv.work_year = a.work_year AND lv.company_location = a.company_location
            AND lv.level = a.new_level
"""
