"""Load salary CSV files as they arrive in a watched folder, late ones included.

A file's path names its id, `<file_id>.csv` or a folder `file_id=<file_id>`, and may name
the microsecond it was received in a folder `received=<microseconds>`; otherwise its
modification time counts.  Files may arrive in any order.  Of several sound records
with one id the earliest by (received_at, file_id, record_no) is accepted, so a late file
can displace a record that an earlier batch accepted.

Batch n reads what batches before it wrote and overwrites its own `batch=n` folders, so a
replay changes nothing, and Spark's checkpoint loads no file twice and skips none:

- `records`: every record with the outcome it had on arrival;
- `accepted`: salary rows added, with the record they come from;
- `displaced`: records of earlier batches that are no longer accepted;
- `quarantine`: rejected and displaced records with reason and raw text;
- with a table of experience levels, `summary_state` and, last, the level summary.

The stored tables are the initial ones with the accepted rows that were not displaced.
The summary is carried along by adding the pairs of new rows to the exact state and
taking away those of displaced ones.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salarium.operators import loading as LD
from salarium.operators.summary import level_summary_state, pair_state, state_to_summary
from salarium.schema import GROUP_KEY
from salarium.sources.tables import path_exists, write_table
from salarium.streaming.change_stream import ANY_AGE

FILE_ID = r"(?:/|file_id=)([0-9]+)(?:\.csv|/[^/]*)$"
RECEIVED = r"/received=([0-9]+)/"
STATE = ["sum_salary", "n_salaries", "n_pairs"]
RECORD_SCHEMA = "id bigint, received_at timestamp_ntz, file_id bigint, record_no bigint"


@dataclass
class UploadPaths:
    """The watched folder, the initial tables and where the stream keeps its state.

    Without `levels` no summary is kept."""

    folder: str
    salaries: str
    state_dir: str
    levels: str | None = None


def upload_file_stream(spark: SparkSession, folder: str, max_files: int | None = None) -> DataFrame:
    """Files of `folder` as rows (file_id, file_name, received_at, content)."""
    reader = spark.readStream.format("text").option("wholetext", "true").option("recursiveFileLookup", "true")
    reader = reader.option("maxFileAge", ANY_AGE)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", str(max_files))
    path = F.col("_metadata.file_path")
    stated = F.timestamp_micros(F.regexp_extract(path, RECEIVED, 1).try_cast("bigint"))
    return reader.load(folder).select(
        F.regexp_extract(path, FILE_ID, 1).cast("bigint").alias("file_id"),
        F.regexp_extract(path, r"([^/]+)$", 1).alias("file_name"),
        F.coalesce(stated, F.col("_metadata.file_modification_time")).cast("timestamp_ntz").alias("received_at"),
        F.col("value").alias("content"),
    )


def _stored(spark: SparkSession, paths: UploadPaths, table: str, before: int | None = None, schema: str = RECORD_SCHEMA) -> DataFrame:
    """Rows that all batches (those below `before`) wrote to a table."""
    path = f"{paths.state_dir}/{table}"
    if not path_exists(spark, path):
        return spark.createDataFrame([], f"{schema}, batch int")
    rows = spark.read.option("mergeSchema", "true").parquet(path)
    return rows if before is None else rows.where(F.col("batch") < before)


def _standing(accepted: DataFrame, displaced: DataFrame) -> DataFrame:
    """Accepted rows that no later batch displaced."""
    gone = displaced.select(F.struct(*LD.ORDER_KEY).alias("_record"))
    return accepted.join(gone, "_record", "left_anti")


def _levels_of(rows: DataFrame, levels: DataFrame) -> DataFrame:
    """Levels of the accepted rows' ids: the stored ones, else the level the record names."""
    own = rows.where(F.col("id").isNotNull()).select("id", F.col("experience_level").alias("level"))
    stored = levels.select("id", "level")
    return stored.join(own.select("id"), "id", "left_semi").unionByName(own.join(stored.select("id"), "id", "left_anti"))


def _write_summary(
    spark: SparkSession, paths: UploadPaths, batch_id: int, new: DataFrame, gone: DataFrame
) -> None:
    levels = spark.read.parquet(paths.levels)
    earlier = _stored(spark, paths, "summary_state", batch_id, ", ".join(f"{c} string" for c in GROUP_KEY))
    last = earlier.agg(F.max("batch")).first()[0]
    if last is None:
        state = level_summary_state(spark.read.parquet(paths.salaries), levels)
    else:
        state = earlier.where(F.col("batch") == last)
    # The levels of all ids in question are looked up once; the joins below read this small table.
    ids = new.select("id").unionByName(gone.select("id"))
    levels = write_table(levels.select("id", "level").join(ids, "id", "left_semi"), f"{paths.state_dir}/touched_levels/batch={batch_id}")
    parts = [state.select(*GROUP_KEY, *STATE), pair_state(new, _levels_of(new, levels)).select(*GROUP_KEY, *STATE)]
    less = pair_state(gone, _levels_of(gone, levels))
    parts.append(less.select(*GROUP_KEY, *[(-F.col(c)).alias(c) for c in STATE]))
    total = parts[0].unionByName(parts[1]).unionByName(parts[2]).groupBy(*GROUP_KEY)
    total = total.agg(*[F.sum(c).cast(parts[0].schema[c].dataType).alias(c) for c in STATE]).where("n_pairs > 0")
    total = write_table(total, f"{paths.state_dir}/summary_state/batch={batch_id}")
    write_table(state_to_summary(total), f"{paths.state_dir}/avg_salaries_with_level/batch={batch_id}")


def process_upload_batch(spark: SparkSession, batch: DataFrame, batch_id: int, paths: UploadPaths) -> None:
    """Judge and load one micro-batch of files; safe to replay."""
    part = f"batch={batch_id}"
    # Stored with their verdict, as each of the joins below would otherwise judge every record again.
    judged = write_table(LD.judge_fields(LD.file_records(batch)), f"{paths.state_dir}/judged/{part}")
    claims = LD.earliest_claims(judged, spark.read.parquet(paths.salaries))
    accepted = _stored(spark, paths, "accepted", batch_id, f"_record struct<received_at timestamp_ntz, file_id bigint, record_no bigint>, id bigint")
    # Winners only become earlier, so the earliest accepted record of an id is the one that stands.
    held = accepted.join(claims.select("id"), "id", "left_semi").groupBy("id").agg(F.min("_record").alias("held"))
    claims = claims.join(held, "id", "left").where(F.col("held").isNull() | (F.struct(*LD.ORDER_KEY) < F.col("held")))
    claims = write_table(claims, f"{paths.state_dir}/claims/{part}")

    classified = LD.refuse_others(judged, claims).select(
        "file_id", "file_name", "received_at", "record_no", "id", "reason", "raw", "header", "fields"
    )
    classified = write_table(classified, f"{paths.state_dir}/records/{part}")
    record = F.struct(*LD.ORDER_KEY).alias("_record")
    new = write_table(LD.accepted_rows(classified, LD.extra_columns(classified), (record,)), f"{paths.state_dir}/accepted/{part}")
    displaced = claims.where(F.col("held").isNotNull()).select("id", "held.*")
    displaced = write_table(displaced, f"{paths.state_dir}/displaced/{part}")

    rejected = LD.rejected_rows(classified)
    if batch_id > 0:
        before = _stored(spark, paths, "records", batch_id, f"{RECORD_SCHEMA}, raw string")
        late = before.join(displaced.drop("id"), LD.ORDER_KEY, "left_semi")
        rejected = rejected.unionByName(late.select("file_id", "record_no", F.lit("duplicate_key").alias("reason"), "raw"))
    write_table(rejected, f"{paths.state_dir}/quarantine/{part}")
    if paths.levels:
        gone = accepted.join(displaced.select(record), "_record", "left_semi")
        if "experience_level" not in gone.columns:
            gone = new.limit(0)
        _write_summary(spark, paths, batch_id, new, gone)


def run_upload_stream(spark: SparkSession, paths: UploadPaths, checkpoint: str, max_files: int | None = None) -> None:
    """Load every file available now, then stop; rerun to continue."""
    query = (
        upload_file_stream(spark, paths.folder, max_files)
        .writeStream.foreachBatch(lambda df, batch_id: process_upload_batch(spark, df, batch_id, paths))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def upload_results(spark: SparkSession, paths: UploadPaths) -> DataFrame:
    """Outcome of every record loaded so far: file_id, record_no, id and reason (null: accepted)."""
    records = _stored(spark, paths, "records", schema=f"{RECORD_SCHEMA}, reason string")
    gone = _stored(spark, paths, "displaced").select(*LD.ORDER_KEY, F.lit("duplicate_key").alias("late"))
    return records.join(gone, LD.ORDER_KEY, "left").select("file_id", "record_no", "id", F.coalesce("reason", "late").alias("reason"))


def loaded_salaries(spark: SparkSession, paths: UploadPaths) -> DataFrame:
    """The salaries table: the initial rows and every record that is accepted now."""
    accepted = _stored(spark, paths, "accepted", schema="_record struct<received_at timestamp_ntz, file_id bigint, record_no bigint>, id bigint")
    standing = _standing(accepted, _stored(spark, paths, "displaced")).drop("_record", "batch")
    return spark.read.parquet(paths.salaries).unionByName(standing, allowMissingColumns=True)


def loaded_levels(spark: SparkSession, paths: UploadPaths) -> DataFrame:
    """The experience_levels table: the initial rows and the levels of accepted records whose id had none."""
    levels = spark.read.parquet(paths.levels).select("id", "level")
    added = loaded_salaries(spark, paths).join(spark.read.parquet(paths.salaries).select("id"), "id", "left_anti")
    added = added.where(F.col("id").isNotNull()).select("id", F.col("experience_level").alias("level"))
    return levels.unionByName(added.join(levels.select("id"), "id", "left_anti"))


def maintained_summary(spark: SparkSession, paths: UploadPaths) -> DataFrame:
    """The level summary after the last batch."""
    rows = spark.read.parquet(f"{paths.state_dir}/avg_salaries_with_level")
    last = rows.agg(F.max("batch")).first()[0]
    return rows.where(F.col("batch") == last).drop("batch")
