"""Approximate nearest neighbours by the order in which vectors see a set of pivots.

Close vectors rank the pivots alike.  Each vector keeps its nearest pivots in
order; in blocks of vectors an inverted file lists for each pivot who holds it
and where.  Walking the lists of a query's pivots gives the footrule distance
between the two orders.  Each block is ranked by the exact measure in that
order, a step at a time, until a step finds no better neighbour; vectors in a
tight cluster see the pivots alike, so there more steps are taken.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from marketlake.session import new_location
from marketlake.sources.tables import materialize

PIVOTS = 256
PREFIX = 96
# Share of a block that one step ranks exactly, and the least number per wanted neighbour.
STEP = 0.1
LEAST_PER_NEIGHBOUR = 12
BLOCK_ROWS = 16_384
BLOCK_QUERIES = 4_096


def usable(vectors: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """``id`` and ``vector`` (doubles) of the rows that take part.

    Left out are vectors that are missing, zero, or hold a missing or
    non-finite component, rows without an id, and vectors whose length isn't
    the most frequent one.
    """
    rows = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("vector"))
    bad = F.exists("vector", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    rows = rows.where(F.col("id").isNotNull() & (F.size("vector") > 0)).where(~bad & F.exists("vector", lambda x: x != 0))
    length = rows.groupBy(F.size("vector").alias("d")).count().orderBy(F.desc("count"), "d").first()
    return rows.where(F.size("vector") == (length["d"] if length else 0))


def pivot_orders(rows: DataFrame, pivots: np.ndarray, longest: float) -> DataFrame:
    """Add ``order``: the numbers of the nearest pivots, nearest first.

    Every vector gets one more component that brings it to the length of the
    longest, so that the nearest in space is the one with the largest inner product.
    """
    k = min(PREFIX, len(pivots))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            x = np.stack(batch["vector"].to_numpy()) if len(batch) else np.zeros((0, pivots.shape[1] - 1))
            rest = np.sqrt(np.maximum(longest ** 2 - (x * x).sum(1), 0))
            near = np.argsort(-(np.column_stack([x, rest]) @ pivots.T), axis=1, kind="stable")[:, :k]
            yield batch.assign(order=list(near.astype(np.int16)))

    return rows.mapInPandas(run, "id long, vector array<double>, order array<smallint>")


def search_block(index: pd.DataFrame, queries: pd.DataFrame, neighbours: int) -> pd.DataFrame:
    """The best ``neighbours`` of one block for each query."""
    columns = ["query_id", "id", "score"]
    if index.empty or queries.empty:
        return pd.DataFrame(columns=columns)
    index = index.sort_values("id", kind="stable")
    ids, vectors, orders = index["id"].to_numpy(), np.stack(index["vector"].to_numpy()), np.stack(index["order"].to_numpy())
    n, k = orders.shape
    # One list per pivot over all rows: k for its nearest pivot, down to 1, and 0 for rows that don't hold it.
    lists = np.zeros((PIVOTS, n), np.int16)
    lists[orders, np.arange(n)[:, None]] = np.arange(k, 0, -1)
    step = max(int(np.ceil(STEP * n)), LEAST_PER_NEIGHBOUR * neighbours)
    worth, asked, found, measures = np.empty(n, np.int16), [], [], []
    for query, vector, order in zip(queries["id"], queries["vector"], queries["order"]):
        # A shared pivot at places i and j lowers the footrule distance by 2 (k - max(i, j)) against a missing one.
        shared = np.zeros(n, np.int16)
        for i, pivot in enumerate(order):
            shared += np.minimum(lists[pivot], np.int16(k - i), out=worth)
        near = np.argsort(-shared, kind="stable")
        near = near[ids[near] != query]
        vector = np.asarray(vector)
        best, scores = np.zeros(0, np.int64), np.zeros(0)
        for at in range(0, len(near), step):
            new = near[at:at + step]
            met, measured = np.append(best, new), np.append(scores, np.einsum("ij,j->i", vectors[new], vector))
            if len(met) > neighbours:
                top = np.flatnonzero(measured >= np.partition(measured, -neighbours)[-neighbours])
            else:
                top = np.arange(len(met))
            top = top[np.lexsort((ids[met[top]], -measured[top]))][:neighbours]
            best, scores = met[top], measured[top]
            if at and (top < neighbours).all():
                break
        asked.append(np.full(len(best), query))
        found.append(ids[best])
        measures.append(scores)
    return pd.DataFrame(dict(zip(columns, map(np.concatenate, (asked, found, measures)))))


def nearest(vectors: DataFrame, queries: DataFrame, neighbours: int = 20, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """The ``neighbours`` vectors with the largest inner product for every query, but not the query itself.

    Both tables have ``id_col`` and ``vector_col``.  Returns ``query_id``,
    ``rank`` from 1, ``id_col`` and ``score``, the inner product in double
    precision; ties go to the smaller id.  The pivots are at most PIVOTS
    vectors chosen by a hash; every usable vector is indexed.  Unusable vectors
    (see ``usable``) take no part on either side.  A repeated query counts
    once; a repeated vector can appear repeatedly.
    """
    spark = vectors.sparkSession
    rows = usable(vectors, id_col, vector_col)
    chosen = [np.asarray(r.vector) for r in rows.orderBy(F.xxhash64("id", F.lit("pivot")), "id").limit(PIVOTS).collect()]
    schema = f"query_id long, rank int, `{id_col}` long, score double"
    if not chosen:
        return spark.createDataFrame([], schema)
    longest = float(rows.agg(F.max(F.sqrt(F.aggregate("vector", F.lit(0.0), lambda a, x: a + x * x)))).first()[0])
    pivots = np.stack(chosen)
    pivots = np.column_stack([pivots, np.sqrt(np.maximum(longest ** 2 - (pivots * pivots).sum(1), 0))])
    index = materialize(pivot_orders(rows, pivots, longest), new_location(spark, "pivot-orders"))
    asked = (index.join(queries.select(F.col(id_col).cast("long").alias("id")).distinct(), "id", "left_semi")
             .dropDuplicates(["id"]).select("id", "vector"))
    # Only the searched vectors are brought to one length; a query looks along its own direction.
    asked = materialize(pivot_orders(asked, pivots, 0.0), new_location(spark, "query-orders"))
    blocks = -(-index.count() // BLOCK_ROWS)
    query_blocks = max(1, -(-asked.count() // BLOCK_QUERIES))

    def spread(own: str, own_count: int, other: str, other_count: int, df: DataFrame) -> DataFrame:
        """Put rows into blocks of their own kind and copy them to every block of the other kind."""
        return (df.withColumn(own, F.pmod(F.xxhash64("id", F.lit("block")), F.lit(own_count)).cast("int"))
                .withColumn(other, F.explode(F.sequence(F.lit(0), F.lit(other_count - 1)))))

    left = spread("block", blocks, "query_block", query_blocks, index)
    right = spread("query_block", query_blocks, "block", blocks, asked)
    found = left.groupBy("block", "query_block").cogroup(right.groupBy("block", "query_block")).applyInPandas(
        lambda a, b: search_block(a, b, neighbours), "query_id long, id long, score double")
    order = W.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= neighbours)
            .select("query_id", "rank", F.col("id").alias(id_col), "score"))
