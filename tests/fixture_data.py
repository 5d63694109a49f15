"""A small hand-checked salary fixture and change cases built in the tests."""

from __future__ import annotations

from datetime import datetime

from salarium.schema import SALARY_COLUMNS

# (id, work_year, job_title, company_location, salary_in_usd); None is a null.
SALARY_ROWS = [
    (1, 2022, "Data Analyst", "IN", 10000),
    (2, 2022, "Data Analyst", "IN", 20000),
    (3, 2023, "Data Analyst", "IN", 18000),
    (4, 2023, "Data Analyst", "IN", 22000),
    (5, 2024, "Data Analyst", "IN", 40000),
    (6, 2023, "Data Analyst", "IN", 80000),
    (7, 2022, "Data Engineer", "US", 90000),
    (8, 2023, "Data Engineer", "US", 100000),
    (9, 2022, "ML Engineer", "DE", 70000),
    (10, 2023, "Data Analyst", "IN", 60000),
    (11, 2023, None, "US", 50000),
    (12, 2024, "Data Analyst", "IN", None),
    (13, 2024, "ML Engineer", "FR", None),
    (14, 2022, "Data Scientist", "GB", 100000),
    (15, 2023, "Data Scientist", "GB", 100000),
    (16, 2024, "Data Scientist", "GB", 200000),
    (17, 2025, "Data Scientist", "GB", 200000),
    (18, 2022, "BI Analyst", "ES", 50000),
    (19, 2023, "BI Analyst", "ES", 0),
]
# Level per id; salary 10 has no level and level 99 has no salary.
LEVEL_ROWS = (
    [(i, "EN") for i in (1, 2, 3, 4, 5, 11, 12, 18, 19)]
    + [(i, "MI") for i in (7, 8, 13)]
    + [(i, "SE") for i in (6, 9, 14, 15, 16, 17)]
    + [(99, "EX")]
)

EXPECTED_SUMMARY = {
    ("BI Analyst", 2022, "ES", "EN"): 50000.0,
    ("BI Analyst", 2023, "ES", "EN"): 0.0,
    ("Data Analyst", 2022, "IN", "EN"): 15000.0,
    ("Data Analyst", 2023, "IN", "EN"): 20000.0,
    ("Data Analyst", 2023, "IN", "SE"): 80000.0,
    ("Data Analyst", 2024, "IN", "EN"): 40000.0,
    ("Data Engineer", 2022, "US", "MI"): 90000.0,
    ("Data Engineer", 2023, "US", "MI"): 100000.0,
    ("Data Scientist", 2022, "GB", "SE"): 100000.0,
    ("Data Scientist", 2023, "GB", "SE"): 100000.0,
    ("Data Scientist", 2024, "GB", "SE"): 200000.0,
    ("Data Scientist", 2025, "GB", "SE"): 200000.0,
    ("ML Engineer", 2022, "DE", "SE"): 70000.0,
    ("ML Engineer", 2024, "FR", "MI"): None,
}

# series -> (status, s0, a, b, rank, sse, sv1, sv2), six decimals.
EXPECTED_MODELS = {
    ("BI Analyst", "ES", "EN"): ("invalid_salary", 50000, None, None, None, None, None, None),
    ("Data Analyst", "IN", "EN"): ("ok", 15000, 0.693147, 9.210340, 2, None, 2.618034, 0.381966),
    ("Data Analyst", "IN", "SE"): ("no_base_year", None, None, None, None, None, None, None),
    ("Data Engineer", "US", "MI"): ("ok", 90000, 5.756463, 5.756463, 1, None, 1.414214, None),
    ("Data Scientist", "GB", "SE"): ("ok", 100000, 0.346574, 11.281876, 2, 0.080076, 4.079143, 0.600491),
    ("ML Engineer", "DE", "SE"): ("no_post_base", 70000, None, None, None, None, None, None),
    ("ML Engineer", "FR", "MI"): ("no_base_year", None, None, None, None, None, None, None),
}

T0 = datetime(2025, 3, 1)


def salaries_df(spark, rows=SALARY_ROWS):
    full = [(r[0], r[1], None, None, r[2], None, r[4], None, None, r[3], None) for r in rows]
    return spark.createDataFrame(full, _salary_ddl())


def levels_df(spark, rows=LEVEL_ROWS):
    return spark.createDataFrame(rows, "id bigint, level string")


def _salary_ddl():
    types = {"id": "bigint", "work_year": "bigint", "salary_in_usd": "bigint", "remote_ratio": "bigint"}
    return ", ".join(f"{c} {types.get(c, 'string')}" for c in SALARY_COLUMNS)


def salary_changes_df(spark, rows):
    """rows of (seq, op, id, work_year, job_title, company_location, salary_in_usd)."""
    full = [
        (s, op, T0, i, y, None, None, j, None, sal, None, None, loc, None)
        for (s, op, i, y, j, loc, sal) in rows
    ]
    ddl = "seq bigint, op string, changed_at timestamp_ntz, " + _salary_ddl()
    return spark.createDataFrame(full, ddl)


def level_changes_df(spark, rows):
    """rows of (seq, op, id, level)."""
    full = [(s, op, T0, i, lv) for (s, op, i, lv) in rows]
    return spark.createDataFrame(full, "seq bigint, op string, changed_at timestamp_ntz, id bigint, level string")


# Change cases: (name, salary change rows, level change rows, expected Data Analyst / IN groups).
DA = "Data Analyst"
BASE_DA = {k: v for k, v in EXPECTED_SUMMARY.items() if k[0] == DA and k[2] == "IN"}


def _da(**changes):
    out = dict(BASE_DA)
    for key, value in changes.items():
        year, level = key.split("_")
        k = (DA, int(year[1:]), "IN", level)
        if value == "gone":
            out.pop(k, None)
        else:
            out[k] = value
    return out


CHANGE_CASES = [
    ("insert_salary_with_level", [(1, "I", 99, 2023, DA, "IN", 120000)], [], _da(y2023_EX=120000.0)),
    ("insert_salary_without_level", [(1, "I", 20, 2023, DA, "IN", 30000)], [], _da()),
    ("move_salary_year", [(1, "U", 3, 2024, DA, "IN", 18000)], [], _da(y2023_EN=22000.0, y2024_EN=29000.0)),
    ("delete_salary", [(1, "D", 1, None, None, None, None)], [], _da(y2022_EN=20000.0)),
    ("delete_last_salary", [(1, "D", 6, None, None, None, None)], [], _da(y2023_SE="gone")),
    ("insert_level", [], [(1, "I", 10, "EN")], _da(y2023_EN=100000.0 / 3)),
    ("insert_level_without_salary", [], [(1, "I", 98, "EN")], _da()),
    ("update_level", [], [(1, "U", 4, "SE")], _da(y2023_EN=18000.0, y2023_SE=51000.0)),
    ("update_level_same", [], [(1, "U", 3, "EN")], _da()),
    ("delete_level", [], [(1, "D", 3, None)], _da(y2023_EN=22000.0)),
    (
        "both_feeds_one_id",
        [(1, "U", 6, 2024, DA, "IN", 80000)],
        [(2, "U", 6, "EN")],
        _da(y2023_SE="gone", y2024_EN=60000.0),
    ),
]

# Made-up upload for the CSV edge cases: quotes, a line break, text, bad numbers,
# a repeated id and short and long rows.
EDGE_CSV = (
    'id,work_year,job_title,salary_in_usd,note\n'
    '1,2022,"Analyst, ""Senior""",100,plain\n'
    '2,2022.0,Аналитик,200,"two\nlines"\n'
    '3,2023,Engineer,,NA\n'
    '4,2023,Engineer,abc,bad number\n'
    '5,2023,Engineer,12.5,not whole\n'
    '1,2024,Engineer,300,repeated id\n'
    '6,2023\n'
    '7,2023,Engineer,400,long,extra\n'
)
EDGE_EXPECTED = {
    1: (1, None),
    2: (2, None),
    3: (3, None),
    4: (4, "bad_type"),
    5: (5, "bad_type"),
    6: (1, "duplicate_key"),
    7: (6, "malformed"),
    8: (7, "malformed"),
}
