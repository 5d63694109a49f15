"""Column names, declared types and model constants shared by every job."""

from __future__ import annotations

from pyspark.sql import types as T

# Declared column types of the salaries table, in table order.
SALARY_COLUMN_TYPES: dict[str, str] = {
    "id": "bigint",
    "work_year": "bigint",
    "experience_level": "string",
    "employment_type": "string",
    "job_title": "string",
    "salary_currency": "string",
    "salary_in_usd": "bigint",
    "employee_residence": "string",
    "remote_ratio": "bigint",
    "company_location": "string",
    "company_size": "string",
}
SALARY_COLUMNS: list[str] = list(SALARY_COLUMN_TYPES)
INTEGER_COLUMNS: list[str] = [c for c, t in SALARY_COLUMN_TYPES.items() if t == "bigint"]

SALARIES_SCHEMA = T.StructType(
    [
        T.StructField(c, T.LongType() if t == "bigint" else T.StringType(), True)
        for c, t in SALARY_COLUMN_TYPES.items()
    ]
)
LEVELS_SCHEMA = T.StructType(
    [T.StructField("id", T.LongType(), True), T.StructField("level", T.StringType(), True)]
)

# Group of the level summary, the cohort (all levels) and a yearly series.
GROUP_KEY: list[str] = ["job_title", "work_year", "company_location", "level"]
COHORT_KEY: list[str] = ["job_title", "work_year", "company_location"]
SERIES_KEY: list[str] = ["job_title", "company_location", "level"]

# Trend model defaults: the base year, the shortest forecast horizon in years
# and the number of points on a fitted curve.
BASE_YEAR = 2022
MIN_HORIZON = 7
CURVE_POINTS = 100

# Change feed operations: insert, update (new full image) and delete.
VALID_OPS: list[str] = ["I", "U", "D"]
SALARY_FEED = "salary_changes"
LEVEL_FEED = "level_changes"
