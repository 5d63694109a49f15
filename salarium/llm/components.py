"""Connected components of a link table, as repeated grouped joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salarium.sources.tables import write_table


def connected_components(links: DataFrame, path: str) -> DataFrame:
    """Label every linked id with the smallest id it can reach.

    `links` has columns a and b.  Alternates two steps: every id passes its least
    neighbour to its larger neighbours, then to its smaller ones, so chains shorten
    by half or more each time and hubs are kept as one row per member.  It ends when
    every id has one neighbour, its component's smallest id.  Steps are written under
    `path`, which also cuts the lineage.  Returns (id, component) for ids with a link.
    """
    edges = links.where("a != b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct()
    edges = write_table(edges, f"{path}/0")
    step = 0
    while True:
        ends = edges.select(F.explode(F.array(F.struct("u", "v"), F.struct(F.col("v").alias("u"), "v"))).alias("e"))
        ends = ends.groupBy(F.col("e.u").alias("id")).agg(F.min("e.v").alias("component"), F.max("e.v").alias("other"))
        if ends.where("component < other").isEmpty():
            return ends.select("id", "component")
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("m", "u").alias("m"))
        large = both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        small = (
            large.join(least, "u")
            .select(F.explode(F.array(F.struct(F.col("v").alias("u"), F.col("m").alias("v")), F.struct("u", F.col("m").alias("v")))).alias("e"))
            .select("e.u", "e.v")
            .where("u != v")
            .distinct()
        )
        step += 1
        edges = write_table(small, f"{path}/{step}")
