"""Jobs applying the generic table transforms to the market tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.functions.columns import utc_date
from marketlake.operators import markets as M
from marketlake.operators import transforms as X
from marketlake.plans.models import (
    DIMENSION_SQL,
    OUTCOME_ROWS_SQL,
    STATS_FACT_SQL,
    snapshots,
    staged,
)

# Outcome titles counted side by side per market.
PIVOT_OUTCOMES = ["Yes", "No", "Draw", "Other"]


def select_star_except(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw rows without the outcome list and load time, columns prefixed ``raw_``."""
    return X.select_star_except(snapshots(spark, data_dir), ["OUTCOMES", "Loaded_At"], prefix="raw_")


def blank_strings_to_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw rows with empty text turned into NULL."""
    return X.blank_strings_to_null(snapshots(spark, data_dir))


def unpivot_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stats fact in long format: one row per market snapshot and measure."""
    return X.unpivot_columns(M.market_stats_fact(staged(spark, data_dir)), cast_to="double",
                             exclude=["market_slug", "DATA_EXTRACTED_AT"])


def pivot_conditional(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per market, the number of outcome rows titled Yes, No, Draw and Other."""
    rows = M.explode_outcomes(staged(spark, data_dir))
    return X.pivot_conditional(rows, ["market_slug"], "outcome_title", PIVOT_OUTCOMES)


def deduplicate_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The last-loaded raw row of each market snapshot."""
    return X.deduplicate_rows(snapshots(spark, data_dir), ["slug", "extraction_timestamp"],
                              [("loaded_at", False)])


def top_column_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """End-date values of raw history with their row counts, most frequent first."""
    return X.top_column_values(snapshots(spark, data_dir), "end_date")


def union_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stats fact and dimension stacked by column name, with their source."""
    s = staged(spark, data_dir)
    return X.union_tables([("stats_fact", M.market_stats_fact(s)), ("dimension", M.market_dimension(s))])


def generate_number_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """1..N where N is the number of distinct snapshot times in raw history."""
    n = snapshots(spark, data_dir).agg(F.count_distinct("extraction_timestamp")).first()[0]
    return X.generate_number_series(spark, int(n))


def date_spine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every calendar day of raw history, first to last."""
    lo, hi = snapshots(spark, data_dir).agg(
        F.min(utc_date("extraction_timestamp")), F.max(utc_date("extraction_timestamp"))).first()
    return X.date_spine(spark, "day", lo, hi + dt.timedelta(days=1))


# Reference SQL (DuckDB).
RAW_COLUMNS_PREFIXED_SQL = """
SELECT slug AS raw_slug, title AS raw_title, url AS raw_url, volume AS raw_volume,
       volume_24h AS raw_volume_24h, liquidity AS raw_liquidity, categories AS raw_categories,
       end_date AS raw_end_date, extraction_timestamp AS raw_extraction_timestamp
FROM market_snapshots
"""

RAW_WITH_BLANKS_AS_NULL_SQL = """
SELECT nullif(slug, '') AS slug, nullif(title, '') AS title, nullif(url, '') AS url,
       volume, volume_24h, liquidity, categories, outcomes, nullif(end_date, '') AS end_date,
       extraction_timestamp, loaded_at
FROM market_snapshots
"""

STATS_LONG_SQL = f"""
SELECT market_slug, data_extracted_at, field_name, value FROM ({STATS_FACT_SQL})
UNPIVOT INCLUDE NULLS (value FOR field_name IN (total_volume, volume_last_24h, liquidity))
"""

OUTCOME_TITLE_COUNTS_SQL = f"""
SELECT market_slug,
       sum(CASE WHEN outcome_title = 'Yes' THEN 1 ELSE 0 END)::BIGINT AS yes,
       sum(CASE WHEN outcome_title = 'No' THEN 1 ELSE 0 END)::BIGINT AS no,
       sum(CASE WHEN outcome_title = 'Draw' THEN 1 ELSE 0 END)::BIGINT AS draw,
       sum(CASE WHEN outcome_title = 'Other' THEN 1 ELSE 0 END)::BIGINT AS other
FROM ({OUTCOME_ROWS_SQL}) GROUP BY market_slug
"""

LAST_LOADED_ROWS_SQL = """
SELECT slug, title, url, volume, volume_24h, liquidity, categories, outcomes, end_date,
       extraction_timestamp, loaded_at
FROM (SELECT *, row_number() OVER (
        PARTITION BY slug, extraction_timestamp
        ORDER BY loaded_at DESC, title DESC NULLS LAST, url DESC NULLS LAST,
                 volume DESC NULLS LAST, volume_24h DESC NULLS LAST, liquidity DESC NULLS LAST,
                 end_date DESC NULLS LAST, categories DESC NULLS LAST,
                 outcomes DESC NULLS LAST) AS rn
      FROM market_snapshots)
WHERE rn = 1
"""

END_DATE_FREQUENCIES_SQL = """
SELECT end_date AS value, count(*) AS row_count FROM market_snapshots GROUP BY end_date
"""

STATS_AND_DIMENSION_STACKED_SQL = f"""
SELECT 'stats_fact' AS source_table, market_slug, total_volume, volume_last_24h, liquidity,
       data_extracted_at, NULL::VARCHAR AS market_title, NULL::VARCHAR AS market_url,
       NULL::VARCHAR[] AS categories
FROM ({STATS_FACT_SQL})
UNION ALL
SELECT 'dimension', market_slug, NULL, NULL, NULL, data_extracted_at, market_title, market_url,
       categories
FROM ({DIMENSION_SQL})
"""

SNAPSHOT_TIME_NUMBERS_SQL = """
SELECT generate_series AS generated_number
FROM generate_series(1, (SELECT count(DISTINCT extraction_timestamp) FROM market_snapshots))
"""

HISTORY_DAYS_SQL = """
SELECT CAST(d AS DATE) AS date_day
FROM generate_series(
  (SELECT min(CAST(timezone('UTC', extraction_timestamp) AS DATE)) FROM market_snapshots)::TIMESTAMP,
  (SELECT max(CAST(timezone('UTC', extraction_timestamp) AS DATE)) FROM market_snapshots)::TIMESTAMP,
  INTERVAL 1 DAY) AS t(d)
"""
