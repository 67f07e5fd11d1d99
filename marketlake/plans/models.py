"""Jobs for the market models: staging, facts, dimension, joins and the mart."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.functions import columns as C
from marketlake.operators import markets as M
from marketlake.plans.refresh import store_outcomes_fact, store_stats_fact
from marketlake.session import new_location, prepare
from marketlake.sources.tables import (
    read_partitioned,
    read_table,
    replace_table,
    write_partitioned_clustered as write_partitioned_clustered_table,
)


def snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw market history as delivered: the ``market_snapshots`` table."""
    prepare(spark)
    return read_table(spark, data_dir, "market_snapshots")


def staged(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.stage_markets(snapshots(spark, data_dir))


def store_by_day(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    """Write a model partitioned by day and clustered by market; read it back."""
    path = new_location(spark, name)
    write_partitioned_clustered_table(df, path)
    return read_partitioned(spark, path)


def stage_markets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staging layer over the whole raw history."""
    return staged(spark, data_dir)


def explode_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per outcome element of every staged row."""
    return M.explode_outcomes(staged(spark, data_dir))


def market_stats_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stats fact, stored by extraction day and clustered by market."""
    path = new_location(spark, "market_stats_fact")
    store_stats_fact(staged(spark, data_dir), path)
    return read_partitioned(spark, path)


def outcomes_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Outcomes fact, stored by extraction day and clustered by market."""
    path = new_location(spark, "outcomes_fact")
    store_outcomes_fact(staged(spark, data_dir), path)
    return read_partitioned(spark, path)


def market_dimension_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Market dimension, replacing the catalog table ``market_dimension`` as a whole."""
    dim = M.market_dimension(staged(spark, data_dir))
    replace_table(spark, dim, "market_dimension", new_location(spark, "tables"))
    return spark.table("market_dimension")


def normalize_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each raw row's categories as a plain array, NULL becoming empty."""
    return snapshots(spark, data_dir).select(
        F.col("slug").alias("market_slug"),
        F.col("extraction_timestamp").alias("data_extracted_at"),
        C.normalize_categories("categories").alias("categories"))


def flatten_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each raw row's categories joined by ', ' for dashboard filters."""
    return snapshots(spark, data_dir).select(
        F.col("slug").alias("market_slug"),
        F.col("extraction_timestamp").alias("data_extracted_at"),
        C.flatten_categories("categories").alias("categories_list"))


def join_market_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Outcomes fact rows with their market's current title and categories."""
    s = staged(spark, data_dir)
    return M.join_market_dimension(M.outcomes_fact(M.explode_outcomes(M.by_snapshot(s))), M.market_dimension(s))


def join_snapshot_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Outcomes fact rows with volume and liquidity of the same snapshot."""
    s = staged(spark, data_dir)
    return M.join_snapshot_stats(M.outcomes_fact(M.explode_outcomes(M.by_snapshot(s))), M.market_stats_fact(s))


def market_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """The dashboard mart over all history, stored by day and clustered by market."""
    return store_by_day(spark, M.market_performance(snapshots(spark, data_dir)), "market_performance")


# Reference SQL (DuckDB) for the jobs above, over the input tables as views.
STAGED_MARKETS_SQL = """
SELECT slug AS market_slug, title AS market_title, url AS market_url,
       volume AS total_volume, volume_24h AS volume_last_24h, liquidity,
       categories, outcomes, extraction_timestamp AS data_extracted_at
FROM market_snapshots
"""

OUTCOME_ROWS_SQL = """
SELECT market_slug, o.title AS outcome_title, o.probability AS probability,
       o.day_change AS day_change, data_extracted_at
FROM (SELECT slug AS market_slug, extraction_timestamp AS data_extracted_at,
             UNNEST(outcomes) AS o
      FROM market_snapshots)
"""

STATS_FACT_SQL = """
SELECT slug AS market_slug, max(volume) AS total_volume,
       max(volume_24h) AS volume_last_24h, max(liquidity) AS liquidity,
       extraction_timestamp AS data_extracted_at
FROM market_snapshots
GROUP BY slug, extraction_timestamp
"""

OUTCOMES_FACT_SQL = f"""
SELECT market_slug, outcome_title, max(probability) AS probability,
       max(day_change) AS day_change, data_extracted_at
FROM ({OUTCOME_ROWS_SQL})
GROUP BY market_slug, outcome_title, data_extracted_at
"""

DIMENSION_SQL = """
SELECT market_slug, market_title, market_url, categories, data_extracted_at
FROM (
  SELECT slug AS market_slug, title AS market_title, url AS market_url,
         coalesce(categories, []::VARCHAR[]) AS categories,
         extraction_timestamp AS data_extracted_at,
         row_number() OVER (PARTITION BY slug
                            ORDER BY extraction_timestamp DESC, title DESC NULLS LAST,
                                     url DESC NULLS LAST,
                                     coalesce(categories, []::VARCHAR[]) DESC) AS rn
  FROM market_snapshots)
WHERE rn = 1
"""

NORMALIZED_CATEGORIES_SQL = """
SELECT slug AS market_slug, extraction_timestamp AS data_extracted_at,
       coalesce(categories, []::VARCHAR[]) AS categories
FROM market_snapshots
"""

FLATTENED_CATEGORIES_SQL = """
SELECT slug AS market_slug, extraction_timestamp AS data_extracted_at,
       coalesce(array_to_string(list_filter(categories, lambda x: x IS NOT NULL), ', '), '')
         AS categories_list
FROM market_snapshots
"""

OUTCOMES_WITH_DIMENSION_SQL = f"""
SELECT d.market_slug, d.market_title,
       CASE WHEN d.market_slug IS NOT NULL THEN array_to_string(d.categories, ', ') END
         AS categories_list,
       o.outcome_title, o.probability, o.data_extracted_at
FROM ({OUTCOMES_FACT_SQL}) o
LEFT JOIN ({DIMENSION_SQL}) d ON o.market_slug = d.market_slug
"""

OUTCOMES_WITH_STATS_SQL = f"""
SELECT o.market_slug, o.outcome_title, o.probability, o.data_extracted_at,
       s.total_volume, s.liquidity
FROM ({OUTCOMES_FACT_SQL}) o
LEFT JOIN ({STATS_FACT_SQL}) s
  ON o.market_slug = s.market_slug AND o.data_extracted_at = s.data_extracted_at
"""

MARKET_PERFORMANCE_SQL = f"""
SELECT d.market_slug, d.market_title,
       CASE WHEN d.market_slug IS NOT NULL THEN array_to_string(d.categories, ', ') END
         AS categories_list,
       o.outcome_title, o.probability, s.total_volume, s.liquidity, o.data_extracted_at
FROM ({OUTCOMES_FACT_SQL}) o
LEFT JOIN ({DIMENSION_SQL}) d ON o.market_slug = d.market_slug
LEFT JOIN ({STATS_FACT_SQL}) s
  ON o.market_slug = s.market_slug AND o.data_extracted_at = s.data_extracted_at
"""


def write_partitioned_clustered(spark: SparkSession, data_dir: str) -> DataFrame:
    """The mart stored by extraction day, ordered by market inside each day,
    read back with its ``extracted_date`` partition column."""
    path = new_location(spark, "mart_by_day")
    write_partitioned_clustered_table(M.market_performance(snapshots(spark, data_dir)), path)
    return read_partitioned(spark, path, keep_day=True)


MART_BY_DAY_SQL = f"""
SELECT *, CAST(timezone('UTC', data_extracted_at) AS DATE) AS extracted_date
FROM ({MARKET_PERFORMANCE_SQL})
"""
