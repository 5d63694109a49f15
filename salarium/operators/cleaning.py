"""Correcting a loaded salaries table: one spelling per text, one row per id.

Spellings are compared on the distinct values of each column, which are counted
before they are shuffled, so a title that a tenth of all rows carry costs one row per task.
Only values that change are looked up for the rows.
"""

from __future__ import annotations

import re
import unicodedata

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salarium.sources.tables import write_table

# The characters with the Unicode property White_Space.
WHITE_SPACE = re.compile(r"[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]+")


def fold(text: str) -> str:
    """What spellings of the same text have in common: letters without case, single spaces, composed accents."""
    return unicodedata.normalize("NFC", WHITE_SPACE.sub(" ", text.lower()).strip(" "))


@F.pandas_udf(T.StringType())
def folded(texts: pd.Series) -> pd.Series:
    return texts.map(fold)


def respellings(table: DataFrame) -> DataFrame:
    """Values to replace: column, value and the commonest spelling of the same text in that column.

    Of equally common spellings the first in byte order is taken.
    """
    texts = [f.name for f in table.schema if isinstance(f.dataType, T.StringType)]
    cells = F.explode(F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).alias("value")) for c in texts]))
    counts = table.select(cells.alias("c")).where("c.value IS NOT NULL").groupBy("c.column", "c.value").count()
    spellings = counts.withColumn("text", folded("value"))
    best = spellings.groupBy("column", "text").agg(F.min(F.struct(-F.col("count"), "value")).getField("value").alias("spelling"))
    return spellings.join(best, ["column", "text"]).where("value != spelling").select("column", "value", "spelling")


def correct_rows(table: DataFrame, work_dir: str, key: str = "id") -> dict[str, DataFrame]:
    """The corrected table and the quarantined rows.

    Every text takes the commonest spelling.  Rows that are then equal count once.  Keys
    that still have several rows, and rows without a key, are quarantined as they were loaded.
    """
    # Written first, so that Spark knows how small the list is when it plans the look-ups.
    changed = write_table(respellings(table), f"{work_dir}/respellings")
    rows = table
    for field in table.schema:
        if isinstance(field.dataType, T.StringType):
            c = field.name
            one = changed.where(F.col("column") == c).select(F.col("value").alias(c), "spelling")
            rows = rows.join(one, c, "left").withColumn(c, F.coalesce("spelling", c)).drop("spelling")
    row = F.struct(*table.columns)
    by_key = rows.groupBy(key).agg(F.min(row).alias("row"), F.max(row).alias("other"))
    judged = write_table(by_key.select("row", (F.col("row") == F.col("other")).alias("single")), f"{work_dir}/judged")
    good = F.col("single") & F.col(f"row.{key}").isNotNull()
    refused = judged.where(~good).select(F.col(f"row.{key}").alias("refused"))
    return {
        "correct": write_table(judged.where(good).select("row.*"), f"{work_dir}/salaries_correct"),
        "quarantine": write_table(
            table.join(refused, table[key].eqNullSafe(refused["refused"]), "left_semi"), f"{work_dir}/quarantine"
        ),
    }
