"""Approximate summaries that stay cheap at any scale.

Distinct counts use HyperLogLog++ and quantiles use Spark's Greenwald-Khanna
sketch; both are partial aggregates merged after the shuffle, so each group
costs a fixed-size buffer no matter how many rows it holds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake.functions.columns import utc_date


def approx_distinct_by_day(df: DataFrame, column: str, time_col: str,
                           relative_sd: float = 0.01) -> DataFrame:
    """Per UTC day: estimated distinct non-NULL ``column`` values and exact rows."""
    return (df.groupBy(utc_date(time_col).alias("day"))
            .agg(F.approx_count_distinct(column, relative_sd).cast("double").alias("markets_estimate"),
                 F.count(F.lit(1)).alias("rows")))


def approx_quantiles_by_day(df: DataFrame, column: str, time_col: str,
                            quantiles=(0.5, 0.9, 0.99), accuracy: int = 10000) -> DataFrame:
    """Per UTC day with at least one value: the exact count and approximate
    quantiles.  Each quantile is one of the day's values whose rank is within
    ``n / accuracy`` of the target rank."""
    names = [f"p{int(round(q * 100))}" for q in quantiles]
    out = (df.where(F.col(column).isNotNull())
           .groupBy(utc_date(time_col).alias("day"))
           .agg(F.count(F.lit(1)).alias("n"),
                F.percentile_approx(column, list(quantiles), accuracy).alias("_q")))
    return out.select("day", "n", *[F.col("_q")[i].alias(n) for i, n in enumerate(names)])


def heavy_hitters(df: DataFrame, column: str, min_share: float = 0.01) -> DataFrame:
    """Values holding at least ``min_share`` of all rows, with their row counts.

    Counts are a grouped count combined map-side, so even a value holding a
    third of the rows costs one partial count per task; the total is a
    column-free count of the same scan.  NULL is reported as a value.
    """
    total = df.count()
    if total == 0:
        return df.sparkSession.createDataFrame([], f"{column} string, estimated_rows double, share double")
    counts = df.groupBy(column).agg(F.count(F.lit(1)).cast("double").alias("estimated_rows"))
    return (counts.where(F.col("estimated_rows") >= F.lit(min_share * total))
            .withColumn("share", F.col("estimated_rows") / F.lit(float(total))))
