"""Small column expressions used across the jobs."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F


def no_null(cols: list[str]) -> Column:
    """True when none of `cols` is null."""
    return reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in cols])


def series_name(location: Column, job_title: Column, level: Column) -> Column:
    """`{location}_{job}_{level}_log_salary_model`, spaces in job and level as `_`."""
    return F.concat(
        location,
        F.lit("_"),
        F.replace(job_title, F.lit(" "), F.lit("_")),
        F.lit("_"),
        F.replace(level, F.lit(" "), F.lit("_")),
        F.lit("_log_salary_model"),
    )


def model_label(a: Column, b: Column) -> Column:
    """The fitted equation, `ln(S) = {a}t + {b}`, both to four decimals."""
    return F.format_string("ln(S) = %.4ft + %.4f", a, b)


def round_year(year: Column) -> Column:
    """A year rounded to a whole number, ties to even."""
    return F.bround(year, 0)


def series_title(job_title: Column, level: Column, location: Column) -> Column:
    """Chart title of a series: `Log salary model: {job} ({level}) in {location}`."""
    return F.format_string("Log salary model: %s (%s) in %s", job_title, level, location)
