"""Jobs applying the data checks to the market models.

Each job returns the offending rows of one check over the models built from
the raw history, so a failing check can be inspected directly.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.operators import checks as Q
from marketlake.operators import markets as M
from marketlake.plans.models import (
    MARKET_PERFORMANCE_SQL,
    OUTCOME_ROWS_SQL,
    OUTCOMES_FACT_SQL,
    STAGED_MARKETS_SQL,
    STATS_FACT_SQL,
    snapshots,
    staged,
)
from marketlake.sources.csvfiles import MARKET_WATCHLIST, csv_file
from marketlake.session import new_location
from marketlake.sources.tables import materialize, read_table

# Category tags the dashboard knows, compared exactly.
KNOWN_CATEGORIES = ["politics", "sports", "crypto", "economy", "science", "culture",
                    "weather", "world", "elections"]
# Placeholder end dates the feed must not send.
PLACEHOLDER_END_DATES = ["", "TBD", "N/A"]
# Reference time standing for "now" in the recency check.
RECENCY_AS_OF = dt.datetime(2025, 3, 17, tzinfo=dt.timezone.utc)


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged rows without a market slug."""
    return Q.check_not_null(staged(spark, data_dir), "market_slug")


def check_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Slugs occurring in more than one raw row."""
    return Q.check_unique(snapshots(spark, data_dir), "slug")


def check_unique_combination(spark: SparkSession, data_dir: str) -> DataFrame:
    """(slug, snapshot time) pairs occurring more than once in raw history."""
    return Q.check_unique_combination(snapshots(spark, data_dir), ["slug", "extraction_timestamp"])


def check_accepted_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Category tags that are not on the known list, with their counts."""
    tags = snapshots(spark, data_dir).select(F.explode("categories").alias("category"))
    return Q.check_accepted_values(tags, "category", KNOWN_CATEGORIES)


def check_not_accepted_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Placeholder end dates present in raw history."""
    return Q.check_not_accepted_values(snapshots(spark, data_dir), "end_date", PLACEHOLDER_END_DATES)


def check_accepted_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Outcome rows whose probability lies outside [0, 1]."""
    return Q.check_accepted_range(M.explode_outcomes(staged(spark, data_dir)), "probability", 0, 1)


def check_expression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stats rows whose 24-hour volume exceeds the total volume."""
    return Q.check_expression(M.market_stats_fact(staged(spark, data_dir)),
                              "volume_last_24h <= total_volume")


def check_not_empty_string(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw rows whose slug is empty or only white space."""
    return Q.check_not_empty_string(snapshots(spark, data_dir), "slug")


def check_at_least_one(spark: SparkSession, data_dir: str) -> DataFrame:
    """Markets whose outcomes never carry a day change."""
    fact = M.outcomes_fact(M.explode_outcomes(M.by_snapshot(staged(spark, data_dir))))
    return Q.check_at_least_one(fact, "day_change", ["market_slug"])


def check_not_constant(spark: SparkSession, data_dir: str) -> DataFrame:
    """Markets whose total volume never changes (a frozen feed)."""
    return Q.check_not_constant(M.market_stats_fact(staged(spark, data_dir)), "total_volume",
                                ["market_slug"])


def check_not_null_proportion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Markets whose outcome rows carry a day change less than 95% of the time."""
    fact = M.outcomes_fact(M.explode_outcomes(M.by_snapshot(staged(spark, data_dir))))
    return Q.check_not_null_proportion(fact, "day_change", 0.95, 1.0, ["market_slug"])


def check_recency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Markets not seen during the day before the reference time."""
    return Q.check_recency(snapshots(spark, data_dir), "extraction_timestamp", "day", 1,
                           RECENCY_AS_OF, ["slug"])


def check_sequential_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Market snapshots that do not follow the previous one by exactly ten minutes."""
    return Q.check_sequential_values(M.market_stats_fact(staged(spark, data_dir)),
                                     "data_extracted_at", 10, "minute", ["market_slug"])


def title_ranges(raw: DataFrame) -> DataFrame:
    """Validity range of each (slug, title): its first and last snapshot time."""
    return (raw.where(F.col("slug").isNotNull())
            .groupBy("slug", "title")
            .agg(F.min("extraction_timestamp").alias("valid_from"),
                 F.max("extraction_timestamp").alias("valid_to")))


def check_exclusive_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Title validity ranges of a market that overlap the next one."""
    return Q.check_exclusive_ranges(title_ranges(snapshots(spark, data_dir)), "valid_from", "valid_to",
                                    ["slug"], gaps="allowed", zero_length_range_allowed=True,
                                    keep=["title"]).select(
        "slug", "title", "valid_from", "valid_to", "next_valid_from")


def check_relationships(spark: SparkSession, data_dir: str) -> DataFrame:
    """Watch-list entries whose market is unknown to the dimension."""
    watch = csv_file(read_table(spark, data_dir, "csv_files"), "market_watchlist.csv", MARKET_WATCHLIST)
    dim = M.market_dimension(staged(spark, data_dir))
    return Q.check_relationships(watch, "slug", dim, "market_slug",
                                 from_condition="priority IS NOT NULL").select("slug", "priority")


def check_equal_rowcount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per snapshot time of the outcomes fact against the mart."""
    s = staged(spark, data_dir)
    fact = M.outcomes_fact(M.explode_outcomes(M.by_snapshot(s)))
    mart = M.build_mart(fact, M.market_stats_fact(s), M.market_dimension(s))
    return Q.check_equal_rowcount(fact, mart, ["data_extracted_at"])


def check_fewer_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The dimension must have fewer rows than the stats fact."""
    s = staged(spark, data_dir)
    return Q.check_fewer_rows(M.market_dimension(s), M.market_stats_fact(s))


def check_cardinality_equality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-market row counts of exploded outcomes against the outcomes fact."""
    rows = M.explode_outcomes(staged(spark, data_dir))
    return Q.check_cardinality_equality(rows, "market_slug", M.outcomes_fact(rows), "market_slug")


# Reference SQL (DuckDB).
NULL_SLUG_STAGED_ROWS_SQL = f"SELECT * FROM ({STAGED_MARKETS_SQL}) WHERE market_slug IS NULL"

REPEATED_SLUGS_SQL = """
SELECT slug AS unique_field, count(*) AS n_records FROM market_snapshots
WHERE slug IS NOT NULL GROUP BY slug HAVING count(*) > 1
"""

REPEATED_SLUG_TIMES_SQL = """
SELECT slug, extraction_timestamp FROM market_snapshots
GROUP BY slug, extraction_timestamp HAVING count(*) > 1
"""

UNKNOWN_CATEGORIES_SQL = f"""
SELECT category AS value_field, count(*) AS n_records
FROM (SELECT UNNEST(categories) AS category FROM market_snapshots)
WHERE category IS NOT NULL AND category NOT IN ({", ".join(f"'{c}'" for c in KNOWN_CATEGORIES)})
GROUP BY category
"""

PLACEHOLDER_END_DATES_SQL = """
SELECT DISTINCT end_date AS value_field FROM market_snapshots WHERE end_date IN ('', 'TBD', 'N/A')
"""

PROBABILITY_OUT_OF_RANGE_SQL = f"""
SELECT * FROM ({OUTCOME_ROWS_SQL}) WHERE probability < 0 OR probability > 1
"""

VOLUME_24H_ABOVE_TOTAL_SQL = f"""
SELECT * FROM ({STATS_FACT_SQL}) WHERE NOT (volume_last_24h <= total_volume)
"""

BLANK_SLUGS_SQL = r"""
SELECT slug FROM market_snapshots
WHERE regexp_matches(slug, '^[\t\n\x{0B}\f\r \x{85}\p{Z}]*$')
"""

MARKETS_WITHOUT_DAY_CHANGE_SQL = f"""
SELECT market_slug, count(day_change) AS non_null_count FROM ({OUTCOMES_FACT_SQL})
GROUP BY market_slug HAVING count(day_change) = 0
"""

FROZEN_VOLUME_MARKETS_SQL = f"""
SELECT market_slug, count(DISTINCT total_volume) AS distinct_values FROM ({STATS_FACT_SQL})
GROUP BY market_slug HAVING count(DISTINCT total_volume) = 1
"""

SPARSE_DAY_CHANGE_MARKETS_SQL = f"""
SELECT market_slug, not_null_proportion FROM (
  SELECT market_slug, count(day_change)::DOUBLE / count(*)::DOUBLE AS not_null_proportion
  FROM ({OUTCOMES_FACT_SQL}) GROUP BY market_slug)
WHERE not_null_proportion < 0.95 OR not_null_proportion > 1.0
"""

STALE_MARKETS_SQL = """
SELECT slug, max(extraction_timestamp) AS most_recent,
       TIMESTAMPTZ '2025-03-16 00:00:00+00' AS threshold
FROM market_snapshots GROUP BY slug
HAVING max(extraction_timestamp) < TIMESTAMPTZ '2025-03-16 00:00:00+00'
"""

SNAPSHOT_GAPS_SQL = f"""
SELECT market_slug, data_extracted_at, previous_data_extracted_at FROM (
  SELECT market_slug, data_extracted_at,
         lag(data_extracted_at) OVER (PARTITION BY market_slug ORDER BY data_extracted_at)
           AS previous_data_extracted_at
  FROM ({STATS_FACT_SQL}))
WHERE previous_data_extracted_at IS NOT NULL
  AND NOT (data_extracted_at = previous_data_extracted_at + INTERVAL 10 MINUTE)
"""

OVERLAPPING_TITLE_RANGES_SQL = """
WITH r AS (
  SELECT slug, title, min(extraction_timestamp) AS valid_from, max(extraction_timestamp) AS valid_to
  FROM market_snapshots WHERE slug IS NOT NULL GROUP BY slug, title),
n AS (
  SELECT *, lead(valid_from) OVER w AS next_valid_from, lead(1) OVER w IS NULL AS is_last
  FROM r WINDOW w AS (PARTITION BY slug ORDER BY valid_from, valid_to, title))
SELECT slug, title, valid_from, valid_to, next_valid_from FROM n
WHERE NOT (coalesce(valid_from <= valid_to, false)
           AND (is_last OR coalesce(valid_to <= next_valid_from, false)))
"""

ROWCOUNT_OUTCOMES_VS_MART_SQL = f"""
WITH a AS (SELECT data_extracted_at, count(*) AS first_rows FROM ({OUTCOMES_FACT_SQL}) GROUP BY 1),
b AS (SELECT data_extracted_at, count(*) AS second_rows FROM ({MARKET_PERFORMANCE_SQL}) GROUP BY 1)
SELECT coalesce(a.data_extracted_at, b.data_extracted_at) AS data_extracted_at,
       first_rows, second_rows, coalesce(abs(first_rows - second_rows), 0)::BIGINT AS diff_count
FROM a FULL JOIN b ON a.data_extracted_at = b.data_extracted_at
"""

DIMENSION_VS_STATS_ROWS_SQL = f"""
WITH a AS (SELECT count(*) AS first_rows FROM (SELECT DISTINCT slug FROM market_snapshots)),
b AS (SELECT count(*) AS second_rows FROM ({STATS_FACT_SQL}))
SELECT first_rows, second_rows,
       CASE WHEN first_rows > second_rows THEN first_rows - second_rows
            WHEN first_rows = second_rows THEN 1 ELSE 0 END::BIGINT AS row_count_delta
FROM a, b
"""

OUTCOME_ROW_CARDINALITY_DIFF_SQL = f"""
WITH a AS (SELECT market_slug AS value, count(*) AS num_rows FROM ({OUTCOME_ROWS_SQL}) GROUP BY 1),
b AS (SELECT market_slug AS value, count(*) AS num_rows FROM ({OUTCOMES_FACT_SQL}) GROUP BY 1)
(SELECT * FROM a EXCEPT SELECT * FROM b) UNION ALL (SELECT * FROM b EXCEPT SELECT * FROM a)
"""

UNKNOWN_WATCHLIST_MARKETS_SQL = """
WITH lines AS (
  SELECT UNNEST(string_split(replace(content, chr(13), ''), chr(10))) AS line
  FROM csv_files WHERE file_name = 'market_watchlist.csv'),
w AS (
  SELECT nullif(string_split(line, ',')[1], '') AS slug,
         TRY_CAST(nullif(string_split(line, ',')[4], '') AS BIGINT) AS priority
  FROM lines WHERE line <> '' AND line <> 'slug,added_on,owner_team,priority')
SELECT slug, priority FROM w
WHERE priority IS NOT NULL AND slug IS NOT NULL
  AND slug NOT IN (SELECT slug FROM market_snapshots WHERE slug IS NOT NULL)
"""


def configured_check_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Status of the market checks that have their own row filters, severities and limits."""
    s = staged(spark, data_dir)
    models = {
        "staging": s,
        "dimension": materialize(M.market_dimension(s), new_location(spark, "checked-dimension")),
        "stats_fact": M.market_stats_fact(s),
        "outcomes_fact": materialize(M.outcomes_fact(M.explode_outcomes(M.by_snapshot(s))), new_location(spark, "checked-outcomes")),
    }
    return Q.check_report(models, [
        Q.Check("probability_range", "outcomes_fact", lambda df: Q.check_accepted_range(df, "probability", 0, 1),
                error_above=100),
        Q.Check("negative_volume", "staging", lambda df: Q.check_accepted_range(df, "total_volume", 0),
                where="data_extracted_at >= TIMESTAMP '2025-03-10 00:00:00Z'", severity="warn"),
        Q.Check("blank_slug", "staging", lambda df: Q.check_not_empty_string(df, "market_slug")),
        Q.Check("frozen_volume", "stats_fact", lambda df: Q.check_not_constant(df, "total_volume", ["market_slug"]),
                where="market_slug IS NOT NULL", severity="warn"),
        Q.Check("no_outcomes", "dimension",
                lambda df: Q.check_relationships(df, "market_slug", models["outcomes_fact"], "market_slug"), severity="warn"),
    ])


CONFIGURED_CHECKS_SQL = f"""
WITH counts(check_id, model, severity, error_above, failures) AS (
  SELECT 'probability_range', 'outcomes_fact', 'error', 100, count(*)
  FROM ({OUTCOMES_FACT_SQL}) WHERE probability < 0 OR probability > 1
  UNION ALL SELECT 'negative_volume', 'staging', 'warn', 0, count(*) FROM market_snapshots
  WHERE volume < 0 AND extraction_timestamp >= TIMESTAMPTZ '2025-03-10 00:00:00+00'
  UNION ALL SELECT 'blank_slug', 'staging', 'error', 0, count(*) FROM ({BLANK_SLUGS_SQL})
  UNION ALL SELECT 'frozen_volume', 'stats_fact', 'warn', 0, count(*) FROM (
    SELECT market_slug FROM ({STATS_FACT_SQL}) WHERE market_slug IS NOT NULL
    GROUP BY 1 HAVING count(DISTINCT total_volume) = 1)
  UNION ALL SELECT 'no_outcomes', 'dimension', 'warn', 0, count(*) FROM (
    SELECT DISTINCT slug FROM market_snapshots WHERE slug IS NOT NULL
    EXCEPT SELECT market_slug FROM ({OUTCOMES_FACT_SQL})))
SELECT check_id, model, severity, failures,
       CASE WHEN severity = 'error' AND failures > error_above THEN 'error'
            WHEN failures > 0 THEN 'warn' ELSE 'pass' END AS status
FROM counts
"""
