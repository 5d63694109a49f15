"""Keep salaries, levels, the level summary and the trend models current from
streamed change feeds.

Both feeds are read as file streams, tagged with their feed and carried in one
stream, so every micro-batch sees a consistent pair.  Each batch n:

1. quarantines its invalid rows;
2. picks the winning valid change per feed and id within the batch and keeps
   only winners whose seq is above the seq already applied for that id, so a
   redelivery or a row arriving after a later change is ignored;
3. reads snapshot n-1 (the initial tables for the first batch) and writes
   snapshot n under `state_dir/batch=n`: the salaries and experience_levels
   snapshots with the applied seqs, the summary state and, last, the summary
   (and the models when asked).

The table snapshots are stored merge-on-read: a base (the initial tables or
the last compacted snapshot) plus an overlay holding, per id changed since
that base, its latest applied change (so also its applied seq).  A batch
rewrites only the overlays, whose size follows the ids changed since the base,
not the tables; every `compact_every`-th batch writes the tables and the
applied seqs in full and starts a new, empty overlay.  `compact` does so on
demand between runs, for each table whose overlay has outgrown a share of its
base.  The summary is maintained from the exact state, looking up only the
changed ids' old rows.

A batch only reads its predecessor and overwrites its own folder, so replaying
it after a failure writes the same snapshot.  Spark's checkpoint records which
files each batch read; after a restart no file is loaded twice or skipped.
Readers take the newest snapshot whose summary finished writing.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salarium.operators import changes as C
from salarium.operators import trend as TR
from salarium.plans.change_jobs import SALARY_PAYLOAD, quarantine, write_winner_summary
from salarium.schema import LEVEL_FEED, SALARY_COLUMN_TYPES, SALARY_FEED
from salarium.sources.tables import path_exists, write_table

SALARY_FEED_SCHEMA = ", ".join(
    ["seq bigint", "op string", "changed_at timestamp_ntz"] + [f"{c} {t}" for c, t in SALARY_COLUMN_TYPES.items()]
)
LEVEL_FEED_SCHEMA = "seq bigint, op string, changed_at timestamp_ntz, id bigint, level string"
SALARY_OVERLAY_SCHEMA = ", ".join(
    ["id bigint", "seq bigint", "op string"] + [f"{c} {t}" for c, t in SALARY_COLUMN_TYPES.items() if c != "id"]
)
LEVEL_OVERLAY_SCHEMA = "id bigint, seq bigint, op string, level string"
APPLIED_SCHEMA = "id bigint, seq bigint"
FOLDERS_SCHEMA = "table_name string, base string, overlay string"
# Spark skips files much older than the newest one it has seen; a late delivery may be any age.
ANY_AGE = "36500d"
# Batches between full rewrites of the table snapshots.
DEFAULT_COMPACT_EVERY = 16
# Overlay entries per base row from which `compact` writes a new base.
DEFAULT_SHARE = 0.05


@dataclass
class ChangeStreamPaths:
    """Where the stream reads its feeds and initial tables and keeps its state.

    A feed is a folder of Parquet files; `*_glob` narrows it to some files
    (for example one table's file in a folder of tables).
    """

    salary_feed: str
    level_feed: str
    salaries: str
    levels: str
    state_dir: str
    salary_glob: str | None = None
    level_glob: str | None = None


def feed_stream(spark: SparkSession, folder: str, schema: str, feed: str, glob: str | None,
                max_files: int | None) -> DataFrame:
    """One change feed as a stream of Parquet files, tagged with its feed.

    In a folder of the feed's own, files are found in sub-folders too, so each delivery may
    be a folder of parts.  With `glob` the folder is shared, and only its own files count.
    """
    reader = spark.readStream.schema(schema).option("maxFileAge", ANY_AGE)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    else:
        reader = reader.option("recursiveFileLookup", "true")
    if max_files:
        reader = reader.option("maxFilesPerTrigger", str(max_files))
    return reader.parquet(folder).withColumn("feed", F.lit(feed))


def combined_stream(spark: SparkSession, paths: ChangeStreamPaths, max_files: int | None = None) -> DataFrame:
    """Both feeds in one stream, columns unioned by name."""
    sal = feed_stream(spark, paths.salary_feed, SALARY_FEED_SCHEMA, SALARY_FEED, paths.salary_glob, max_files)
    lvl = feed_stream(spark, paths.level_feed, LEVEL_FEED_SCHEMA, LEVEL_FEED, paths.level_glob, max_files)
    return sal.unionByName(lvl, allowMissingColumns=True)


def batch_dir(state_dir: str, batch_id: int) -> str:
    return f"{state_dir}/batch={batch_id}"


def latest_complete(spark: SparkSession, state_dir: str, before: int | None = None, marker: str = "avg_salaries_with_level") -> int | None:
    """Newest batch id (below `before`) whose `marker` table finished writing."""
    ids = _batch_ids(spark, state_dir)
    for b in sorted(ids, reverse=True):
        if before is not None and b >= before:
            continue
        if path_exists(spark, f"{batch_dir(state_dir, b)}/{marker}/_SUCCESS"):
            return b
    return None


def _batch_ids(spark: SparkSession, state_dir: str) -> list[int]:
    """Batch ids with a folder under `state_dir`."""
    jvm = spark.sparkContext._jvm
    root = jvm.org.apache.hadoop.fs.Path(state_dir)
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(root):
        return []
    out = []
    for status in fs.listStatus(root):
        name = status.getPath().getName()
        if name.startswith("batch="):
            out.append(int(name.split("=", 1)[1]))
    return out


@dataclass
class StoredTable:
    """One table as of a batch: a base, the seqs applied in it and an overlay of later changes.

    The folders lie in the state folder; no base folder means the initial table,
    no overlay folder an empty overlay.
    """

    base_folder: str | None
    overlay_folder: str | None
    base: DataFrame
    applied_base: DataFrame
    overlay: DataFrame

    def rows(self) -> DataFrame:
        columns = [c for c in self.overlay.columns if c not in ("seq", "op")]
        return C.apply_winners(self.base, self.overlay, columns)

    def applied(self) -> DataFrame:
        """Applied seqs per id: the base's, then the overlay's (which holds the
        latest applied change of every id changed since the base)."""
        return self.applied_base.unionByName(self.overlay.select("id", "seq"))

    def write_base(self, path: str) -> None:
        """Write the table as it reads now, and its applied seqs, as a new base."""
        write_table(self.rows(), f"{path}/rows")
        write_table(self.applied().groupBy("id").agg(F.max("seq").alias("seq")), f"{path}/applied")


@dataclass
class Snapshot:
    """Tables and summary state as of one batch."""

    salaries: StoredTable
    levels: StoredTable
    summary_state: DataFrame | None


def load_snapshot(spark: SparkSession, paths: ChangeStreamPaths, batch_id: int | None) -> Snapshot:
    """The snapshot written by `batch_id`, or the initial tables for None."""
    folders, state = {}, None
    if batch_id is not None:
        p = batch_dir(paths.state_dir, batch_id)
        compacted = path_exists(spark, f"{p}/compacted/folders/_SUCCESS")
        rows = spark.read.parquet(f"{p}/compacted/folders" if compacted else f"{p}/folders").collect()
        folders = {r.table_name: (r.base, r.overlay) for r in rows}
        state = spark.read.parquet(f"{p}/summary_state")

    def stored(name: str, initial: str, overlay_schema: str) -> StoredTable:
        base, overlay = folders.get(name, (None, None))
        root = paths.state_dir
        return StoredTable(
            base,
            overlay,
            spark.read.parquet(f"{root}/{base}/rows" if base else initial),
            spark.read.parquet(f"{root}/{base}/applied") if base else spark.createDataFrame([], APPLIED_SCHEMA),
            spark.read.parquet(f"{root}/{overlay}") if overlay else spark.createDataFrame([], overlay_schema),
        )

    return Snapshot(
        stored("salaries", paths.salaries, SALARY_OVERLAY_SCHEMA),
        stored("experience_levels", paths.levels, LEVEL_OVERLAY_SCHEMA),
        state,
    )


def _overlay(previous: DataFrame, winners: DataFrame) -> DataFrame:
    """Latest applied change per id since the base: this batch's fresh winners
    replace the earlier entries of their ids."""
    kept = previous.join(winners.select("id"), "id", "left_anti")
    return kept.select(*previous.columns).unionByName(winners.select(*previous.columns))


def process_batch(
    spark: SparkSession,
    batch: DataFrame,
    batch_id: int,
    paths: ChangeStreamPaths,
    with_models: bool = False,
    compact_every: int | None = DEFAULT_COMPACT_EVERY,
) -> None:
    """Apply one micro-batch of the combined stream; safe to replay."""
    out_dir = batch_dir(paths.state_dir, batch_id)
    prev = load_snapshot(spark, paths, latest_complete(spark, paths.state_dir, before=batch_id))

    rows = write_table(batch, f"{out_dir}/input")
    sal_c = rows.where(F.col("feed") == SALARY_FEED).drop("feed", "level")
    lvl_c = rows.where(F.col("feed") == LEVEL_FEED).select("seq", "op", "changed_at", "id", "level")
    write_table(quarantine(sal_c, lvl_c), f"{out_dir}/quarantine")

    sal_w = _fresh(C.latest_changes(sal_c, SALARY_PAYLOAD), prev.salaries.applied())
    lvl_w = _fresh(C.latest_changes(lvl_c, ["level"]), prev.levels.applied())
    sal_w = write_table(sal_w, f"{out_dir}/salary_winners")
    lvl_w = write_table(lvl_w, f"{out_dir}/level_winners")

    folders = []
    for name, table, winners in (("salaries", prev.salaries, sal_w), ("experience_levels", prev.levels, lvl_w)):
        now = replace(table, overlay=_overlay(table.overlay, winners))
        if compact_every and (batch_id + 1) % compact_every == 0:
            now.write_base(f"{out_dir}/{name}")
            folders.append((name, f"batch={batch_id}/{name}", None))
        else:
            write_table(now.overlay, f"{out_dir}/{name}_overlay")
            folders.append((name, table.base_folder, f"batch={batch_id}/{name}_overlay"))
    write_table(spark.createDataFrame(folders, FOLDERS_SCHEMA), f"{out_dir}/folders")

    out = write_winner_summary(spark, prev.salaries.rows(), prev.levels.rows(), sal_w, lvl_w, out_dir, prev.summary_state)
    if with_models:
        write_table(TR.model_table(TR.fit_series(out["summary"])), f"{out_dir}/models")


def compact(spark: SparkSession, paths: ChangeStreamPaths, share: float = DEFAULT_SHARE) -> list[str]:
    """Merge overlays into new bases, and return the names of the tables compacted.

    A table is compacted when its overlay has more entries than `share` times the
    rows of its base.  Run it while the stream stands still; the next batch goes on
    from the new bases.  The newest snapshot changes over when the list of its
    folders is written, last, so a run that fails leaves it as it was.  Tables read
    the same before and after, and the summary is not touched.
    """
    latest = latest_complete(spark, paths.state_dir)
    if latest is None:
        return []
    snap = load_snapshot(spark, paths, latest)
    folders, done = [], []
    for name, table in (("salaries", snap.salaries), ("experience_levels", snap.levels)):
        if table.overlay.count() > share * table.base.count():
            base = f"batch={latest}/compacted/{name}"
            table.write_base(f"{paths.state_dir}/{base}")
            folders.append((name, base, None))
            done.append(name)
        else:
            folders.append((name, table.base_folder, table.overlay_folder))
    if done:
        write_table(spark.createDataFrame(folders, FOLDERS_SCHEMA), f"{batch_dir(paths.state_dir, latest)}/compacted/folders")
    return done


def _fresh(winners: DataFrame, applied: DataFrame) -> DataFrame:
    """Winners whose seq is above the seq already applied for their id."""
    done = applied.select("id", F.col("seq").alias("applied_seq"))
    return winners.join(
        done, (winners["id"] == done["id"]) & (done["applied_seq"] >= winners["seq"]), "left_anti"
    )


def run_change_stream(
    spark: SparkSession,
    paths: ChangeStreamPaths,
    checkpoint: str,
    with_models: bool = False,
    max_files: int | None = None,
    compact_every: int | None = DEFAULT_COMPACT_EVERY,
) -> None:
    """Process every change file available now, then stop.

    Rerunning with the same checkpoint continues where the last run stopped.
    """
    stream = combined_stream(spark, paths, max_files)
    query = (
        stream.writeStream.foreachBatch(
            lambda df, bid: process_batch(spark, df, bid, paths, with_models, compact_every)
        )
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def current_table(spark: SparkSession, paths: ChangeStreamPaths, name: str) -> DataFrame:
    """A table of the newest complete snapshot, or the initial table before any batch."""
    marker = "models" if name == "models" else "avg_salaries_with_level"
    latest = latest_complete(spark, paths.state_dir, marker=marker)
    if name in ("salaries", "experience_levels"):
        snap = load_snapshot(spark, paths, latest)
        return snap.salaries.rows() if name == "salaries" else snap.levels.rows()
    if latest is None:
        raise FileNotFoundError(f"no complete snapshot of {name} under {paths.state_dir}")
    return spark.read.parquet(f"{batch_dir(paths.state_dir, latest)}/{name}")
