"""One CSV file written by many tasks, with an index of its records.

Records are sorted by key and then by their bytes, so the file depends only on the
table's rows.  Once every record's place in the file is known, each task writes its
own stretch of it in place.  A task that runs again writes the same bytes to the
same places.  The folder has to be mounted on every machine, as object stores have
no way to write into the middle of a file.
"""

from __future__ import annotations

import csv
import io
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salarium.functions import csv_text as CT
from salarium.sources.tables import write_table

LINE_END = "\r\n"


def mounted_path(spark: SparkSession, path: str) -> str:
    """The path as programs outside Hadoop see it; an error where it is not a mounted folder."""
    hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    scheme = hadoop.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).getUri().getScheme()
    if scheme != "file":
        raise ValueError(f"{path} lies on '{scheme}'; a single file is written in parallel only in a mounted folder")
    return hadoop.toUri().getPath()


def placed_records(records: DataFrame, first_byte: int, work_dir: str) -> DataFrame:
    """Sorted records (key, record) with record_no, start and n_bytes.

    Offsets are summed within each sorted partition and over the partitions' totals,
    so no task sees more than one partition, or one row for each of them.
    """
    # Written once, so that every later step sees the same partitions.
    rows = records.orderBy("key", "record").select(
        F.spark_partition_id().alias("part"),
        F.monotonically_increasing_id().alias("pos"),
        "key",
        "record",
        (F.octet_length("record") + len(LINE_END)).cast("bigint").alias("n_bytes"),
    )
    rows = write_table(rows, f"{work_dir}/sorted_records")
    earlier_parts = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = rows.groupBy("part").agg(F.sum("n_bytes").alias("size"), F.count("*").alias("n")).select(
        "part",
        F.coalesce(F.sum("size").over(earlier_parts), F.lit(0)).alias("bytes_before"),
        F.coalesce(F.sum("n").over(earlier_parts), F.lit(0)).alias("rows_before"),
    )
    in_part = Window.partitionBy("part").orderBy("pos")
    up_to_here = in_part.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return rows.join(parts, "part").select(
        (F.col("rows_before") + F.row_number().over(in_part)).alias("record_no"),
        "key",
        (F.col("bytes_before") + F.sum("n_bytes").over(up_to_here) - F.col("n_bytes") + first_byte).alias("start"),
        "n_bytes",
        "record",
    )


def write_indexed_csv(df: DataFrame, folder: str, name: str, key: str = "id") -> DataFrame:
    """Write `df` as the file `name` in `folder` and return the index of its records.

    The index (record_no from 1, the key, start and n_bytes in the file) is stored beside
    the file as `name`.index.  The file appears under its name once it is whole.
    """
    spark = df.sparkSession
    target = os.path.join(mounted_path(spark, folder), name)
    unfinished = f"{target}.unfinished"
    line = io.StringIO()
    csv.writer(line, lineterminator=LINE_END).writerow(df.columns)
    header = line.getvalue().encode()
    os.makedirs(os.path.dirname(target), exist_ok=True)
    with open(unfinished, "wb") as file:
        file.write(header)

    def write_stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with open(unfinished, "r+b") as file:
            for batch in batches:
                starts, sizes = (batch.column(c).to_numpy() for c in ("start", "n_bytes"))
                texts = batch.column("record").to_pylist()
                # Records of one partition follow each other; a task may hold several partitions.
                breaks = np.flatnonzero(starts[1:] != starts[:-1] + sizes[:-1]) + 1
                for first, last in zip([0, *breaks], [*breaks, len(texts)]):
                    if first < last:
                        file.seek(starts[first])
                        file.write("".join(t + LINE_END for t in texts[first:last]).encode())
                yield batch.drop_columns(["record"])

    records = df.select(F.col(key).alias("key"), CT.record(df.columns).alias("record"))
    placed = placed_records(records, len(header), f"{folder}/{name}.work")
    kind = df.schema[key].dataType.simpleString()
    written = placed.mapInArrow(write_stretches, f"record_no bigint, key {kind}, start bigint, n_bytes bigint")
    index = write_table(written.withColumnRenamed("key", key), f"{folder}/{name}.index")
    os.replace(unfinished, target)
    return index
