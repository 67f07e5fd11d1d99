"""Gapless numbers over many tasks: totals per part, summed in order, give each part its start."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F


def part_starts(totals: DataFrame, part: str, total: str, start: str, within: Sequence[str] = ()) -> DataFrame:
    """Replace each part's ``total`` by ``start``, the sum of the totals of all parts before it.

    ``totals`` has one small row per part (an input split), so the ordered sum
    handles thousands of rows where the data has billions.  With ``within``
    every combination of those columns counts from zero.
    """
    before = W.partitionBy(*within).orderBy(part).rowsBetween(W.unboundedPreceding, -1)
    return totals.select(*within, part, F.coalesce(F.sum(total).over(before), F.lit(0)).cast("long").alias(start))


def with_positions(rows: DataFrame, group: str, row_number: str, name: str) -> DataFrame:
    """Number the rows of each ``group`` from 0 without gaps, in the order of ``row_number``.

    ``row_number`` must be a stored result of ``monotonically_increasing_id``:
    its upper bits name the input split, so no task sorts more of a group than
    one split holds, however large the group is.
    """
    parted = rows.withColumn("_part", F.shiftright(row_number, 33))
    starts = part_starts(parted.groupBy(group, "_part").agg(F.count(F.lit(1)).alias("_n")),
                         "_part", "_n", "_start", within=[group])
    local = F.row_number().over(W.partitionBy(group, "_part").orderBy(row_number)) - 1
    return (parted.withColumn("_local", local).join(starts, [group, "_part"])
            .withColumn(name, F.col("_start") + F.col("_local")).drop("_part", "_local", "_start"))
