"""Keyed table operations: upserts, deletes, constraint checks, appends and SQL.

Tables are Parquet snapshots, so every operation returns the new rows as a
DataFrame to be written to a new location.  A key containing NULL never
matches or conflicts, as with a SQL unique key.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salarium.functions.columns import no_null


def run_sql(spark: SparkSession, text: str, **tables: DataFrame) -> DataFrame:
    """Run a SELECT over DataFrames registered as temporary views by name."""
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
    return spark.sql(text)


def append_table(df: DataFrame, path: str) -> DataFrame:
    """Append rows to the table at `path`; columns are matched by name on read."""
    df.write.mode("append").parquet(path)
    return df.sparkSession.read.option("mergeSchema", "true").parquet(path)


def delete_by_key(target: DataFrame, key_rows: DataFrame, keys: list[str]) -> DataFrame:
    """Rows of `target` whose key is not among `key_rows`' keys."""
    return target.join(key_rows.select(*keys).where(no_null(keys)), keys, "left_anti")


def upsert_by_key(target: DataFrame, rows: DataFrame, keys: list[str], order_by: list[str]) -> DataFrame:
    """Insert `rows`, replacing target rows with the same key.

    Among new rows sharing a key the last by `order_by` wins.  Rows with a NULL
    key part are all inserted and replace nothing.
    """
    cols = rows.columns
    keyed = rows.where(no_null(keys))
    latest = keyed.groupBy(*keys).agg(
        F.max_by(F.struct(*cols), F.struct(*order_by)).alias("r")
    ).select("r.*")
    loose = rows.where(~no_null(keys))
    kept = target.join(latest.select(*keys), keys, "left_anti")
    return kept.unionByName(latest.select(*cols), allowMissingColumns=True).unionByName(
        loose, allowMissingColumns=True
    )


def split_valid(
    df: DataFrame,
    existing: DataFrame | None = None,
    unique: list[str] | None = None,
    not_null: list[str] | None = None,
    checks: dict[str, Column] | None = None,
    order_by: list[str] | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Split rows into (accepted, rejected with a `reason`) under constraints.

    Reasons, first match: `null_value` (a `not_null` column is null), a name of
    `checks` whose condition is false, `duplicate_key` (the `unique` key is in
    `existing` or in an earlier accepted row by `order_by`).  `order_by` must
    identify rows.  The earliest candidate per key is found by aggregation and
    joined back, so a hot key is never gathered in one task.
    """
    reason = None
    for c in not_null or []:
        cond = F.col(c).isNull()
        reason = F.when(cond, F.lit("null_value")) if reason is None else reason.when(cond, F.lit("null_value"))
    for name, ok in (checks or {}).items():
        cond = ~F.coalesce(ok, F.lit(False))
        reason = F.when(cond, F.lit(name)) if reason is None else reason.when(cond, F.lit(name))
    marked = df.withColumn("reason", reason if reason is not None else F.lit(None).cast("string"))
    if unique:
        order_by = order_by or unique
        cands = marked.where(F.col("reason").isNull() & no_null(unique)).select(*unique, *order_by)
        if existing is not None:
            cands = cands.join(existing.select(*unique).where(no_null(unique)), unique, "left_anti")
        first = cands.groupBy(*unique).agg(F.min(F.struct(*order_by)).alias("f")).select(
            *unique, *[F.col(f"f.{c}").alias(f"_first_{c}") for c in order_by]
        )
        joined = marked.join(first, unique, "left")
        is_first = reduce(
            lambda a, b: a & b, [F.col(c).eqNullSafe(F.col(f"_first_{c}")) for c in order_by]
        )
        dup = no_null(unique) & F.col("reason").isNull() & ~F.coalesce(is_first, F.lit(False))
        marked = joined.withColumn(
            "reason", F.when(dup, F.lit("duplicate_key")).otherwise(F.col("reason"))
        ).drop(*[f"_first_{c}" for c in order_by])
    accepted = marked.where(F.col("reason").isNull()).drop("reason")
    rejected = marked.where(F.col("reason").isNotNull())
    return accepted, rejected


def select_series(df: DataFrame, country: str, job_title: str, level: str) -> DataFrame:
    """Rows of one series, matched exactly."""
    return df.where(
        (F.col("company_location") == country) & (F.col("job_title") == job_title) & (F.col("level") == level)
    )
