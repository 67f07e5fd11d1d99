"""Connected components of a graph that fits no single machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake.session import new_location
from marketlake.sources.tables import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Smallest reachable node of every node that has an edge: columns ``node``, ``root``.

    ``edges`` has the columns ``a`` and ``b`` in any order; repeats, loops and
    missing ends are allowed.  Rounds of two steps hang every node onto smaller
    and smaller neighbours until nothing changes: first each node passes its
    smallest neighbour to the larger ones, then to the smaller ones.  Each
    round is stored, so a lost executor costs at most one.
    """
    spark = edges.sparkSession

    def stored(rows: DataFrame) -> tuple[DataFrame, tuple]:
        table = materialize(rows.distinct(), new_location(spark, "links"))
        return table, tuple(table.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())

    # Every link runs from the larger node a to the smaller node b.
    links, state = stored(edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")))
    while state[0]:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        large = (both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").select(
            F.explode(F.array(F.struct(F.col("b").alias("a"), F.col("m").alias("b")),
                              F.struct(F.col("a"), F.col("m").alias("b")))).alias("e")).select("e.*").where("a <> b")
        links, now = stored(small)
        if now == state:
            break
        state = now
    return links.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(
        links.select(F.col("b").alias("node"), F.col("b").alias("root"))).distinct()
