"""Reading the input tables and writing snapshots, results and quarantine tables.

Parquet files cannot be updated in place, so every job writes a new snapshot
directory and returns the DataFrame read back from it.  Reading back cuts the
lineage: the caller's actions scan the written files instead of recomputing the
plan, and a lost executor only costs the re-read of a few file splits.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def table_path(root: str, name: str) -> str:
    """Location of table `name` under a folder of `<name>.parquet` tables."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one input table of a data folder."""
    return spark.read.parquet(table_path(root, name))


def shared_root(spark: SparkSession) -> str:
    """The shared folder for job outputs: the session's checkpoint directory.

    On a cluster this is the shared folder named by `spark.checkpoint.dir`.  Only
    a local session without one gets a fresh temporary folder of its own.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running jobs")
    root = tempfile.mkdtemp(prefix="salarium-")
    spark.conf.set("spark.checkpoint.dir", root)
    spark.sparkContext.setCheckpointDir(root)
    return root


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh output folder for one run of a job under the shared root."""
    return f"{shared_root(spark)}/salarium/{job}/{uuid.uuid4().hex}"


def write_table(
    df: DataFrame,
    path: str,
    order_by: list[str] | None = None,
    partition_by: list[str] | None = None,
    mode: str = "overwrite",
) -> DataFrame:
    """Write `df` as Parquet and return it read back from `path`.

    `order_by` range-partitions and sorts the rows so the files hold them in key
    order; `partition_by` lays the table out in folders by those columns.
    """
    if order_by:
        df = df.orderBy(*order_by)
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.parquet(path)


def create_table_if_absent(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Create an empty table with `schema` unless one already exists at `path`."""
    spark.createDataFrame([], schema).write.mode("ignore").parquet(path)
    return spark.read.parquet(path)


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether a path is a folder, such as a table written in parts."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath)) and fs.getFileStatus(hpath).isDirectory()


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, on any file system Spark can reach."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))
