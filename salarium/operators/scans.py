"""Ordered scans within a key that stay bounded when one key is hot.

A window partitioned by a key sorts all of that key's rows in one task.  When
one key may hold a large share of all rows, these helpers split the key's rows
into blocks of consecutive order values (`order // block_size`), scan each
(key, block) on its own, scan the small per-block summaries per key, and
combine the two.  No task ever holds more than one block of rows of a key, and
the per-key pass sees one row per non-empty block.

Blocks cost further passes over the rows.  Where `crowded` finds no key with too many
rows, callers pass `blocks=False` and each key is scanned in one window.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_BLOCK = 1 << 16
# Rows of one key that a task can well sort on its own.
MOST_ROWS = 1 << 20


def crowded(df: DataFrame, keys: list[str], most: int = MOST_ROWS) -> bool:
    """Whether any key has more than `most` rows."""
    return not df.groupBy(*keys).count().where(F.col("count") > most).isEmpty()


def _attach(rows: DataFrame, blocks: DataFrame, keys: list[str], blk: str) -> DataFrame:
    """Left join of the per-block carries onto the rows; a NULL key part matches
    a NULL key part, as it does in a window partition."""
    renamed = blocks.withColumnsRenamed({k: f"_j_{k}" for k in [*keys, blk]})
    cond = [rows[k].eqNullSafe(renamed[f"_j_{k}"]) for k in keys] + [rows[blk] == renamed[f"_j_{blk}"]]
    return rows.join(renamed, cond, "left").drop(*[f"_j_{k}" for k in [*keys, blk]])


def carry_last(
    df: DataFrame, keys: list[str], order: str, values: dict[str, Column], block_size: int = DEFAULT_BLOCK, blocks: bool = True
) -> DataFrame:
    """Add, per name in `values`, the last non-null value of its expression on
    an earlier row of the same key (by `order`, which must be unique per key).
    """
    if not blocks:
        before = Window.partitionBy(*keys).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
        return df.select("*", *[F.last(expr, ignorenulls=True).over(before).alias(name) for name, expr in values.items()])
    blk = "_blk"
    d = df.withColumn(blk, F.floor(F.col(order) / F.lit(block_size)))
    for name, expr in values.items():
        d = d.withColumn(f"_v_{name}", expr)
    local = Window.partitionBy(*keys, blk).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    for name in values:
        d = d.withColumn(f"_l_{name}", F.last(f"_v_{name}", ignorenulls=True).over(local))
    carries = d.groupBy(*keys, blk).agg(
        *[
            F.max_by(f"_v_{name}", F.when(F.col(f"_v_{name}").isNotNull(), F.col(order))).alias(f"_b_{name}")
            for name in values
        ]
    )
    earlier = Window.partitionBy(*keys).orderBy(blk).rowsBetween(Window.unboundedPreceding, -1)
    carries = carries.select(
        *keys, blk, *[F.last(f"_b_{name}", ignorenulls=True).over(earlier).alias(f"_p_{name}") for name in values]
    )
    d = _attach(d, carries, keys, blk)
    for name in values:
        d = d.withColumn(name, F.coalesce(F.col(f"_l_{name}"), F.col(f"_p_{name}")))
    temps = [blk] + [f"_{p}_{name}" for name in values for p in ("v", "l", "p")]
    return d.drop(*temps)


def carry_max(
    df: DataFrame, keys: list[str], order: str, name: str, value: Column, block_size: int = DEFAULT_BLOCK, blocks: bool = True
) -> DataFrame:
    """Add as `name` the largest value on an earlier row of the same key (by `order`, unique per key)."""
    if not blocks:
        before = Window.partitionBy(*keys).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
        return df.withColumn(name, F.max(value).over(before))
    blk = "_blk"
    d = df.withColumn(blk, F.floor(F.col(order) / F.lit(block_size))).withColumn("_v", value)
    local = Window.partitionBy(*keys, blk).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    earlier = Window.partitionBy(*keys).orderBy(blk).rowsBetween(Window.unboundedPreceding, -1)
    carries = d.groupBy(*keys, blk).agg(F.max("_v").alias("_b")).select(*keys, blk, F.max("_b").over(earlier).alias("_p"))
    d = _attach(d.withColumn("_l", F.max("_v").over(local)), carries, keys, blk)
    return d.withColumn(name, F.greatest("_l", "_p")).drop(blk, "_v", "_l", "_p")


def running_sum(
    df: DataFrame,
    keys: list[str],
    order: list[str],
    sums: dict[str, str],
    block_size: int = DEFAULT_BLOCK,
    blocks: bool = True,
) -> DataFrame:
    """Add, per `out -> column` in `sums`, the sum of the column over the rows of
    the same key up to and including this one, by `order` (blocked on its first
    column)."""
    if not blocks:
        upto = Window.partitionBy(*keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
        return df.select("*", *[F.sum(col).over(upto).alias(out) for out, col in sums.items()])
    blk = "_blk"
    d = df.withColumn(blk, F.floor(F.col(order[0]) / F.lit(block_size)))
    local = Window.partitionBy(*keys, blk).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    for out, col in sums.items():
        d = d.withColumn(f"_l_{out}", F.sum(col).over(local))
    carries = d.groupBy(*keys, blk).agg(*[F.sum(col).alias(f"_b_{out}") for out, col in sums.items()])
    earlier = Window.partitionBy(*keys).orderBy(blk).rowsBetween(Window.unboundedPreceding, -1)
    carries = carries.select(*keys, blk, *[F.sum(f"_b_{out}").over(earlier).alias(f"_p_{out}") for out in sums])
    d = _attach(d, carries, keys, blk)
    for out in sums:
        d = d.withColumn(out, F.col(f"_l_{out}") + F.coalesce(F.col(f"_p_{out}"), F.lit(0)))
    return d.drop(blk, *[f"_{p}_{out}" for out in sums for p in ("l", "p")])
