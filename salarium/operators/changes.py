"""Change feeds: validation, quarantine, compaction to winners and merging.

A change row is (seq, op, changed_at, id, new values).  Only rows with op
exactly 'I', 'U' or 'D' and a non-null id can be applied.  Rows sharing a seq
are redeliveries of one event.  Per id the valid row with the highest seq wins,
whatever its arrival position or timestamp; a winning 'I' or 'U' replaces every
row of its id with its image, a winning 'D' removes them.

Winners are found with `max_by` in a grouped aggregation, which combines on the
map side: an id with many changes never gathers its rows in one task, and
redeliveries need no separate de-duplication because they tie on seq.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salarium.schema import VALID_OPS


def is_valid_change() -> Column:
    """A row that can be applied: op exactly I, U or D and a non-null id."""
    return F.col("op").isin(*VALID_OPS) & F.col("id").isNotNull()


def invalid_changes(changes: DataFrame, feed: str) -> DataFrame:
    """Quarantine rows of one feed with their reason, one row per seq."""
    bad_op = F.col("op").isNull() | ~F.col("op").isin(*VALID_OPS)
    return (
        changes.where(~F.coalesce(is_valid_change(), F.lit(False)))
        .groupBy("seq")
        .agg(F.first("op", ignorenulls=False).alias("op"), F.first("id", ignorenulls=False).alias("id"))
        .select(
            F.lit(feed).alias("feed"),
            "seq",
            "op",
            "id",
            F.when(bad_op, F.lit("bad_op")).otherwise(F.lit("null_id")).alias("reason"),
        )
    )


def latest_changes(changes: DataFrame, payload: list[str], ops: list[str] | None = None) -> DataFrame:
    """The winning valid change per id: id, seq, op, changed_at and `payload`.

    `ops` restricts the feed to some operations before the winner is chosen.
    `n_changes` counts the distinct seqs of the id's valid rows.
    """
    valid = changes.where(is_valid_change())
    if ops is not None:
        valid = valid.where(F.col("op").isin(*ops))
    winner = F.max_by(F.struct("seq", "op", "changed_at", *payload), "seq").alias("w")
    return (
        valid.groupBy("id")
        .agg(winner, F.count_distinct("seq").alias("n_changes"))
        .select("id", "w.*", "n_changes")
    )


def apply_winners(table: DataFrame, winners: DataFrame, columns: list[str]) -> DataFrame:
    """Upsert and delete by id: the table after its feed's winners.

    Rows of ids without a winner stay as they are, repeats included.  The
    anti-join shuffles the table by id unless adaptive execution finds the
    winners small enough to broadcast.
    """
    kept = table.join(winners.select("id"), "id", "left_anti").select(*columns)
    images = winners.where(F.col("op").isin("I", "U")).select(*columns)
    return kept.unionByName(images)
