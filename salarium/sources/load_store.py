"""Uploaded salary records stored by load, so that a load can be repeated or withdrawn.

Each run of a load writes its records to a folder of its own and is then entered in a log.
Readers see the records of the last logged run of every load: a run that stopped
half-way was never logged, and a repeated load replaces the one before.  A withdrawal is
an entry without a run.

Which record owns an id is worked out from the loads in force whenever the table is read:
the first by (received_at, file_id, record_no).  So records that a withdrawn load had
displaced come back, whatever the order of loads and withdrawals.  One writer at a time
may change a store.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salarium.operators import loading as LD
from salarium.schema import SALARY_COLUMN_TYPES, SALARY_COLUMNS
from salarium.sources.tables import path_exists

LOG_SCHEMA = "entry bigint, load bigint, run string"
RECORD_SCHEMA = ", ".join(
    ["load bigint", "file_id bigint", "received_at timestamp_ntz", "record_no bigint", "reason string", "raw string"]
    + [f"{c} {t}" for c, t in SALARY_COLUMN_TYPES.items()]
    + ["run string"]
)


def _log(spark: SparkSession, store: str) -> DataFrame:
    path = f"{store}/log"
    return spark.read.schema(LOG_SCHEMA).parquet(path) if path_exists(spark, path) else spark.createDataFrame([], LOG_SCHEMA)


def _enter(spark: SparkSession, store: str, loads: DataFrame, run: str | None) -> None:
    """Log the loads in one file, so that all of them count from the same moment."""
    last = _log(spark, store).agg(F.max("entry")).first()[0] or 0
    entries = loads.select(F.lit(last + 1).cast("bigint").alias("entry"), F.col("load").cast("bigint"), F.lit(run).cast("string").alias("run"))
    entries.distinct().coalesce(1).write.mode("append").parquet(f"{store}/log")


def write_run(uploads: DataFrame, store: str) -> str:
    """Write the records of some files, each a load numbered by its file_id, without making them count.

    Every record is kept: those that do not fit the declared types with the reason and no values.
    """
    run = f"run-{uuid.uuid4().hex}"
    judged = LD.judge_fields(LD.file_records(uploads)).withColumn("load", F.col("file_id"))
    about = ["load", "file_id", "received_at", "record_no", "reason", "raw"]
    sound = LD.accepted_rows(judged, [], keep=tuple(F.col(c) for c in about))
    unsound = judged.where(F.col("reason").isNotNull()).select(*about)
    sound.unionByName(unsound, allowMissingColumns=True).write.parquet(f"{store}/records/run={run}")
    return run


def load_files(uploads: DataFrame, store: str) -> None:
    """Load some files; loading them again changes nothing."""
    run = write_run(uploads, store)
    _enter(uploads.sparkSession, store, uploads.select(F.col("file_id").alias("load")), run)


def withdraw_loads(loads: DataFrame, store: str) -> None:
    """Withdraw the loads listed in column load; withdrawing them again changes nothing."""
    _enter(loads.sparkSession, store, loads, None)


def read_store(spark: SparkSession, store: str) -> dict[str, DataFrame]:
    """The salaries table with each record's load, and the quarantine of the loads in force."""
    latest = _log(spark, store).groupBy("load").agg(F.max_by("run", "entry").alias("run"))
    in_force = latest.where(F.col("run").isNotNull())
    if path_exists(spark, f"{store}/records"):
        records = spark.read.schema(RECORD_SCHEMA).parquet(f"{store}/records")
    else:
        records = spark.createDataFrame([], RECORD_SCHEMA)
    judged = records.join(in_force, ["load", "run"], "left_semi")
    nothing_taken = spark.createDataFrame([], "id bigint")
    judged = LD.refuse_others(judged, LD.earliest_claims(judged, nothing_taken))
    return {
        "salaries": judged.where(F.col("reason").isNull()).select("load", "file_id", "record_no", *SALARY_COLUMNS),
        "quarantine": judged.where(F.col("reason").isNotNull()).select("load", "file_id", "record_no", "reason", "raw"),
    }
