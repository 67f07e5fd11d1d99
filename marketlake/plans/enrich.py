"""Jobs adding derived columns to the market tables with native expressions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.functions import columns as C
from marketlake.operators import markets as M
from marketlake.plans.models import OUTCOMES_FACT_SQL, STATS_FACT_SQL, snapshots, staged

# Parameters of the probability histogram: range [0, 1) in eight buckets.
PROBABILITY_BUCKETS = (0.0, 1.0, 8)
# Traffic-source parameter read from market URLs.
SOURCE_PARAMETER = "utm_source"


def _stats(spark, data_dir):
    return M.market_stats_fact(staged(spark, data_dir))


def add_surrogate_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Outcomes fact rows keyed by the MD5 of market slug and outcome title."""
    fact = M.outcomes_fact(M.explode_outcomes(M.by_snapshot(staged(spark, data_dir))))
    return fact.select("market_slug", "outcome_title", "data_extracted_at",
                       C.surrogate_key(["market_slug", "outcome_title"]).alias("surrogate_key"))


def null_safe_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """24-hour volume plus liquidity per market snapshot, NULL counted as zero."""
    return _stats(spark, data_dir).select(
        "market_slug", "data_extracted_at",
        C.null_safe_total(["volume_last_24h", "liquidity"]).alias("total"))


def null_safe_difference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Volume traded before the last day: total minus 24-hour volume."""
    return _stats(spark, data_dir).select(
        "market_slug", "data_extracted_at",
        C.null_safe_difference(["total_volume", "volume_last_24h"]).alias("difference"))


def zero_safe_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily turnover of liquidity: 24-hour volume over liquidity."""
    return _stats(spark, data_dir).select(
        "market_slug", "data_extracted_at",
        C.zero_safe_ratio("volume_last_24h", "liquidity").alias("ratio"))


def equi_width_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Outcome-fact probabilities counted in eight buckets over [0, 1)."""
    lo, hi, n = PROBABILITY_BUCKETS
    fact = M.outcomes_fact(M.explode_outcomes(M.by_snapshot(staged(spark, data_dir))))
    return (fact.select(C.width_bucket("probability", lo, hi, n).alias("bucket"))
            .groupBy("bucket").agg(F.count(F.lit(1)).alias("rows")))


def _distinct_urls(spark, data_dir):
    return snapshots(spark, data_dir).select("url").distinct()


def add_url_host(spark: SparkSession, data_dir: str) -> DataFrame:
    """Host of every distinct market URL."""
    return _distinct_urls(spark, data_dir).select("url", C.url_host("url").alias("host"))


def add_url_path(spark: SparkSession, data_dir: str) -> DataFrame:
    """Path of every distinct market URL."""
    return _distinct_urls(spark, data_dir).select("url", C.url_path("url").alias("path"))


def add_url_parameter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Traffic source parameter of every distinct market URL."""
    return _distinct_urls(spark, data_dir).select(
        "url", C.url_parameter("url", SOURCE_PARAMETER).alias(SOURCE_PARAMETER))


# Reference SQL (DuckDB).
OUTCOME_KEYS_SQL = f"""
SELECT market_slug, outcome_title, data_extracted_at,
       md5(coalesce(market_slug, '_surrogate_key_null_') || '-' ||
           coalesce(outcome_title, '_surrogate_key_null_')) AS surrogate_key
FROM ({OUTCOMES_FACT_SQL})
"""

VOLUME_24H_PLUS_LIQUIDITY_SQL = f"""
SELECT market_slug, data_extracted_at, coalesce(volume_last_24h, 0) + coalesce(liquidity, 0) AS total
FROM ({STATS_FACT_SQL})
"""

VOLUME_BEFORE_LAST_DAY_SQL = f"""
SELECT market_slug, data_extracted_at,
       coalesce(total_volume, 0) - coalesce(volume_last_24h, 0) AS difference
FROM ({STATS_FACT_SQL})
"""

LIQUIDITY_TURNOVER_SQL = f"""
SELECT market_slug, data_extracted_at,
       CASE WHEN liquidity <> 0 THEN volume_last_24h / liquidity END AS ratio
FROM ({STATS_FACT_SQL})
"""

PROBABILITY_BUCKET_COUNTS_SQL = f"""
SELECT CASE WHEN probability IS NULL THEN NULL WHEN probability < 0 THEN 0
            WHEN probability >= 1 THEN 9 ELSE floor(probability * 8)::BIGINT + 1 END AS bucket,
       count(*) AS rows
FROM ({OUTCOMES_FACT_SQL}) GROUP BY 1
"""

URL_HOSTS_SQL = """
SELECT url, split_part(split_part(replace(replace(replace(url, 'android-app://', ''), 'http://', ''),
                                          'https://', ''), '/', 1), '?', 1) AS host
FROM (SELECT DISTINCT url FROM market_snapshots)
"""

URL_PATHS_SQL = """
SELECT url,
       CASE WHEN strpos(r, '/') > 0 THEN split_part(substr(r, strpos(r, '/') + 1), '?', 1)
            WHEN strpos(r, '?') > 0 THEN ''
            ELSE r END AS path
FROM (SELECT url, replace(replace(url, 'http://', ''), 'https://', '') AS r
      FROM (SELECT DISTINCT url FROM market_snapshots))
"""

URL_SOURCES_SQL = """
SELECT url, nullif(split_part(split_part(url, 'utm_source=', 2), '&', 1), '') AS utm_source
FROM (SELECT DISTINCT url FROM market_snapshots)
"""
