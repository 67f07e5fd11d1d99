"""Jobs for the dashboard charts, leaderboards and feed-monitoring reports."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.functions.columns import utc_date
from marketlake.operators import markets as M
from marketlake.operators import reports as R
from marketlake.operators import sketches as S
from marketlake.operators import transforms as X
from marketlake.plans.models import (
    DIMENSION_SQL,
    MARKET_PERFORMANCE_SQL,
    OUTCOMES_FACT_SQL,
    STATS_FACT_SQL,
    snapshots,
    staged,
)
from marketlake.sources.csvfiles import CATEGORY_SECTORS, MARKET_WATCHLIST, csv_file
from marketlake.session import prepare
from marketlake.sources.payloads import field_profile
from marketlake.sources.tables import read_table

SNAPSHOT_STEP_MINUTES = 10


def _models(spark, data_dir):
    s = staged(spark, data_dir)
    return s, M.market_stats_fact(s), M.market_dimension(s)


def watchlist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Markets selected for the probability chart, from ``market_watchlist.csv``."""
    rows = csv_file(read_table(spark, data_dir, "csv_files"), "market_watchlist.csv", MARKET_WATCHLIST)
    return rows.select(F.col("slug").alias("market_slug"))


def daily_outcome_probability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily probability series of the watch-listed markets (mean and last value)."""
    selection = watchlist(spark, data_dir)
    mart = M.market_performance(R.selected_markets(snapshots(spark, data_dir), selection))
    return R.daily_outcome_probability(mart, selection)


def volume_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest traded volume per category, each market counted once per category."""
    _, stats, dim = _models(spark, data_dir)
    return R.volume_by_category(stats, dim)


def category_sector_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Category volumes rolled up to the sectors of ``category_sectors.csv``."""
    _, stats, dim = _models(spark, data_dir)
    sectors = csv_file(read_table(spark, data_dir, "csv_files"), "category_sectors.csv", CATEGORY_SECTORS)
    return R.category_sector_volume(stats, dim, sectors)


def top_markets_by_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten largest markets by latest volume in every category."""
    _, stats, dim = _models(spark, data_dir)
    return R.top_markets_by_volume(stats, dim, 10)


def url_source_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Markets per traffic source of their current URL."""
    _, _, dim = _models(spark, data_dir)
    return R.url_source_breakdown(dim)


def daily_volume_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Closing volume per market and day and its change from the previous day."""
    _, stats, _ = _models(spark, data_dir)
    return R.daily_volume_change(stats)


def _day_range(raw: DataFrame):
    return raw.agg(F.min(utc_date("extraction_timestamp")), F.max(utc_date("extraction_timestamp"))).first()


def market_lifecycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """First and last appearance of every market and whether it is still listed."""
    raw = snapshots(spark, data_dir)
    latest = raw.agg(F.max("extraction_timestamp")).first()[0]
    return R.market_lifecycle(raw, latest)


def market_activity_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Snapshots per market and day over the whole span, zero included."""
    raw = snapshots(spark, data_dir)
    lo, hi = _day_range(raw)
    return R.market_activity_calendar(raw, lo, hi)


def missed_snapshot_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten-minute feed slots without any snapshot in raw history."""
    raw = snapshots(spark, data_dir)
    lo, hi = raw.agg(F.min("extraction_timestamp"), F.max("extraction_timestamp")).first()
    return R.missed_snapshots(raw, lo, hi, SNAPSHOT_STEP_MINUTES)


def outcome_probability_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yes and No probabilities side by side per market snapshot."""
    return R.outcome_probability_pivot(M.outcomes_fact(M.explode_outcomes(M.by_snapshot(staged(spark, data_dir)))))


def outcome_probability_sum_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Market snapshots whose outcome probabilities do not add up to about one."""
    return R.outcome_probability_sum_check(M.outcomes_fact(M.explode_outcomes(M.by_snapshot(staged(spark, data_dir)))))


def market_title_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validity periods of every market title."""
    return R.market_title_history(snapshots(spark, data_dir))


def approx_distinct_markets_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct markets per day, with exact row counts."""
    return S.approx_distinct_by_day(snapshots(spark, data_dir), "slug", "extraction_timestamp")


def approx_probability_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate daily median, 90th and 99th percentile of outcome probabilities."""
    fact = M.outcomes_fact(M.explode_outcomes(M.by_snapshot(staged(spark, data_dir))))
    return S.approx_quantiles_by_day(fact, "probability", "data_extracted_at")


def heavy_hitter_markets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Markets holding at least 1% of raw rows, exposing feed skew."""
    return S.heavy_hitters(snapshots(spark, data_dir), "slug", 0.01)


# Reference SQL (DuckDB).
_UTC_DAY = "CAST(timezone('UTC', {}) AS DATE)"

_LATEST_VOLUME_SQL = f"""
SELECT market_slug, arg_max(total_volume, data_extracted_at) AS total_volume
FROM ({STATS_FACT_SQL}) WHERE market_slug IS NOT NULL AND total_volume IS NOT NULL
GROUP BY market_slug
"""

_MARKET_CATEGORIES_SQL = f"""
SELECT DISTINCT market_slug, UNNEST(categories) AS category
FROM ({DIMENSION_SQL}) WHERE market_slug IS NOT NULL
"""

WATCHLIST_DAILY_PROBABILITY_SQL = f"""
WITH lines AS (
  SELECT UNNEST(string_split(replace(content, chr(13), ''), chr(10))) AS line
  FROM csv_files WHERE file_name = 'market_watchlist.csv'),
w AS (SELECT DISTINCT nullif(string_split(line, ',')[1], '') AS market_slug FROM lines
      WHERE line <> '' AND line <> 'slug,added_on,owner_team,priority')
SELECT market_slug, outcome_title, {_UTC_DAY.format('data_extracted_at')} AS day,
       avg(probability) AS mean_probability,
       arg_max_null(probability, data_extracted_at) AS last_probability, count(*) AS snapshots
FROM ({MARKET_PERFORMANCE_SQL}) m
WHERE outcome_title IS NOT NULL AND market_slug IN (SELECT market_slug FROM w)
GROUP BY 1, 2, 3
"""

CATEGORY_VOLUME_SQL = f"""
SELECT category, sum(v.total_volume) AS total_volume, count(*) AS markets
FROM ({_MARKET_CATEGORIES_SQL}) c JOIN ({_LATEST_VOLUME_SQL}) v USING (market_slug)
GROUP BY category
"""

SECTOR_VOLUME_SQL = f"""
WITH lines AS (
  SELECT UNNEST(string_split(replace(content, chr(13), ''), chr(10))) AS line
  FROM csv_files WHERE file_name = 'category_sectors.csv'),
map AS (SELECT DISTINCT nullif(string_split(line, ',')[1], '') AS category,
               CASE WHEN line LIKE '%"%' THEN split_part(line, '"', 2)
                    ELSE nullif(string_split(line, ',')[2], '') END AS sector
        FROM lines WHERE line <> '' AND line <> 'category,sector,display_order,is_featured'),
pairs AS (SELECT DISTINCT c.market_slug, map.sector
          FROM ({_MARKET_CATEGORIES_SQL}) c LEFT JOIN map ON c.category = map.category)
SELECT sector, sum(v.total_volume) AS total_volume, count(*) AS markets
FROM pairs JOIN ({_LATEST_VOLUME_SQL}) v USING (market_slug)
GROUP BY sector
"""

CATEGORY_LEADERBOARD_SQL = f"""
SELECT category, rank, market_slug, total_volume FROM (
  SELECT category, market_slug, total_volume,
         CAST(row_number() OVER (PARTITION BY category ORDER BY total_volume DESC, market_slug)
              AS INTEGER) AS rank
  FROM ({_MARKET_CATEGORIES_SQL}) c JOIN ({_LATEST_VOLUME_SQL}) v USING (market_slug))
WHERE rank <= 10
"""

TRAFFIC_SOURCE_MARKETS_SQL = f"""
SELECT nullif(split_part(split_part(market_url, 'utm_source=', 2), '&', 1), '') AS utm_source,
       count(*) AS markets
FROM ({DIMENSION_SQL}) WHERE market_slug IS NOT NULL GROUP BY 1
"""

DAILY_VOLUME_CHANGE_SQL = f"""
WITH d AS (
  SELECT market_slug, {_UTC_DAY.format('data_extracted_at')} AS day,
         arg_max(total_volume, data_extracted_at) AS last_volume
  FROM ({STATS_FACT_SQL}) WHERE market_slug IS NOT NULL AND total_volume IS NOT NULL
  GROUP BY 1, 2)
SELECT market_slug, day, last_volume,
       lag(last_volume) OVER (PARTITION BY market_slug ORDER BY day) AS previous_volume,
       last_volume - coalesce(lag(last_volume) OVER (PARTITION BY market_slug ORDER BY day), 0)
         AS volume_change
FROM d
"""

ACTIVITY_CALENDAR_SQL = f"""
WITH days AS (
  SELECT CAST(d AS DATE) AS date_day FROM generate_series(
    (SELECT min({_UTC_DAY.format('extraction_timestamp')}) FROM market_snapshots)::TIMESTAMP,
    (SELECT max({_UTC_DAY.format('extraction_timestamp')}) FROM market_snapshots)::TIMESTAMP,
    INTERVAL 1 DAY) t(d)),
m AS (SELECT DISTINCT slug AS market_slug FROM market_snapshots WHERE slug IS NOT NULL),
c AS (SELECT slug AS market_slug, {_UTC_DAY.format('extraction_timestamp')} AS date_day,
             count(DISTINCT extraction_timestamp) AS snapshots
      FROM market_snapshots WHERE slug IS NOT NULL GROUP BY 1, 2)
SELECT m.market_slug, days.date_day, coalesce(c.snapshots, 0)::BIGINT AS snapshots
FROM m CROSS JOIN days LEFT JOIN c ON c.market_slug = m.market_slug AND c.date_day = days.date_day
"""

MISSED_SLOTS_SQL = f"""
WITH g AS (
  SELECT unnest(generate_series(min(extraction_timestamp), max(extraction_timestamp),
                                INTERVAL 10 MINUTE)) AS missing_at
  FROM market_snapshots)
SELECT missing_at, {_UTC_DAY.format('missing_at')} AS day FROM g
WHERE missing_at NOT IN (SELECT DISTINCT extraction_timestamp FROM market_snapshots)
"""

YES_NO_PIVOT_SQL = f"""
SELECT market_slug, data_extracted_at,
       max(CASE WHEN outcome_title = 'Yes' THEN probability END) AS yes_probability,
       max(CASE WHEN outcome_title = 'No' THEN probability END) AS no_probability,
       count(*) AS outcome_count
FROM ({OUTCOMES_FACT_SQL}) GROUP BY market_slug, data_extracted_at
"""

PROBABILITY_SUM_OFF_SQL = f"""
SELECT * FROM (
  SELECT market_slug, data_extracted_at, sum(probability) AS probability_sum, count(*) AS outcome_count
  FROM ({OUTCOMES_FACT_SQL}) GROUP BY market_slug, data_extracted_at)
WHERE abs(probability_sum - 1.0) > 0.02 + 1e-9
"""

TITLE_PERIODS_SQL = """
WITH t AS (SELECT slug, extraction_timestamp, min(title) AS title FROM market_snapshots
           WHERE slug IS NOT NULL GROUP BY 1, 2),
s AS (SELECT *, CASE WHEN lag(1) OVER w IS NULL THEN 1
                     WHEN title IS NOT DISTINCT FROM lag(title) OVER w THEN 0 ELSE 1 END AS new_run
      FROM t WINDOW w AS (PARTITION BY slug ORDER BY extraction_timestamp)),
r AS (SELECT *, sum(new_run) OVER (PARTITION BY slug ORDER BY extraction_timestamp
                                   ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS run FROM s),
p AS (SELECT slug, run, first(title) AS title, min(extraction_timestamp) AS valid_from,
             count(*) AS snapshots FROM r GROUP BY slug, run)
SELECT slug, title, valid_from, lead(valid_from) OVER (PARTITION BY slug ORDER BY valid_from) AS valid_to,
       snapshots FROM p
"""

MARKET_LIFECYCLE_SQL = f"""
SELECT slug AS market_slug, min(extraction_timestamp) AS first_seen_at,
       max(extraction_timestamp) AS last_seen_at,
       count(DISTINCT extraction_timestamp) AS snapshots,
       count(DISTINCT {_UTC_DAY.format('extraction_timestamp')}) AS active_days,
       max(extraction_timestamp) = (SELECT max(extraction_timestamp) FROM market_snapshots) AS still_listed
FROM market_snapshots WHERE slug IS NOT NULL GROUP BY slug
"""


def stale_market_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Markets missing from the feed for longer than is usual in their category."""
    raw = snapshots(spark, data_dir)
    latest = raw.agg(F.max("extraction_timestamp")).first()[0]
    return R.stale_markets(raw, latest)


def biggest_probability_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty largest daily shifts in market sentiment."""
    return R.biggest_probability_moves(M.outcomes_fact(M.explode_outcomes(M.by_snapshot(staged(spark, data_dir)))))


def payload_field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fields and JSON types of the feed's market objects, to notice schema drift."""
    prepare(spark)
    return field_profile(read_table(spark, data_dir, "landed_payloads"))


def dashboard_filter_values(spark: SparkSession, data_dir: str, sector_table: str = "category_sectors") -> DataFrame:
    """Values of the dashboard's filter lists: categories by volume, outcome titles, and
    sectors, which are just 'All' until ``sector_table`` exists in the catalog."""
    raw = snapshots(spark, data_dir)
    sectors = spark.table(sector_table) if spark.catalog.tableExists(sector_table) else None
    lists = {
        "category": X.distinct_values(raw.select(F.explode("categories").alias("category"), "volume"), "category", "volume"),
        "outcome": X.distinct_values(raw.select(F.inline("outcomes")), "title"),
        "sector": X.distinct_values(sectors, "sector", default=["All"], spark=spark),
    }
    return reduce(DataFrame.unionByName, [
        df.select(F.lit(name).alias("filter_name"), "position", "value") for name, df in lists.items()])


STALE_MARKETS_BY_CATEGORY_SQL = """
WITH t AS (SELECT DISTINCT slug, extraction_timestamp AS seen FROM market_snapshots WHERE slug IS NOT NULL),
gaps AS (SELECT slug, epoch_us(seen) - lag(epoch_us(seen)) OVER (PARTITION BY slug ORDER BY seen) AS gap FROM t),
last AS (SELECT slug, max(seen) AS last_seen_at FROM t GROUP BY slug),
tags AS (SELECT DISTINCT slug, category FROM (
  SELECT slug, UNNEST(categories) AS category FROM market_snapshots JOIN last USING (slug)
  WHERE extraction_timestamp = last_seen_at)),
members AS (SELECT last.slug, last_seen_at, category FROM last LEFT JOIN tags ON last.slug = tags.slug),
medians AS (SELECT category, median(gap) / 1e6 AS median_gap_seconds
            FROM members JOIN gaps USING (slug) WHERE gap IS NOT NULL GROUP BY category)
SELECT slug AS market_slug, members.category, last_seen_at,
       (epoch_us((SELECT max(extraction_timestamp) FROM market_snapshots)) - epoch_us(last_seen_at)) / 1e6 AS age_seconds,
       median_gap_seconds
FROM members JOIN medians ON members.category IS NOT DISTINCT FROM medians.category
WHERE age_seconds > median_gap_seconds
"""

BIGGEST_MOVES_SQL = f"""
WITH closing AS (
  SELECT market_slug, outcome_title, {_UTC_DAY.format('data_extracted_at')} AS day,
         arg_max(probability, data_extracted_at) AS probability
  FROM ({OUTCOMES_FACT_SQL})
  WHERE market_slug IS NOT NULL AND outcome_title IS NOT NULL AND probability BETWEEN 0 AND 1 GROUP BY ALL),
moves AS (
  SELECT *, lag(probability) OVER (PARTITION BY market_slug, outcome_title ORDER BY day) AS previous_probability,
         round(probability - previous_probability, 6) AS change FROM closing)
SELECT day, row_number() OVER (PARTITION BY day ORDER BY abs(change) DESC, market_slug, outcome_title) AS rank,
       market_slug, outcome_title, probability, previous_probability, change
FROM moves WHERE previous_probability IS NOT NULL QUALIFY rank <= 20
"""

FIELD_PROFILE_SQL = """
WITH files AS (
  SELECT timezone('UTC', try_strptime(regexp_extract(file_path, 'markets_raw_([0-9]{8}T[0-9]{6})[^/]*$', 1),
                                      '%Y%m%dT%H%M%S')) AS snapshot, body::JSON AS doc
  FROM landed_payloads WHERE CASE WHEN json_valid(body) THEN json_type(body::JSON) = 'OBJECT' ELSE false END),
objects AS (
  SELECT snapshot, m, row_number() OVER () AS id FROM (
    SELECT snapshot, UNNEST(from_json(doc->'$.markets', '["JSON"]')) AS m
    FROM files WHERE json_type(doc->'$.markets') = 'ARRAY')
  WHERE json_type(m) = 'OBJECT'),
fields AS (SELECT snapshot, id, m, UNNEST(json_keys(m)) AS field FROM objects),
typed AS (
  SELECT snapshot, id, field, CASE json_type(m, '$."' || field || '"')
    WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean' WHEN 'ARRAY' THEN 'array'
    WHEN 'OBJECT' THEN 'object' WHEN 'NULL' THEN 'null' ELSE 'number' END AS json_type FROM fields),
complete AS (
  SELECT o.snapshot, f.field, coalesce(t.json_type, 'missing') AS json_type
  FROM objects o CROSS JOIN (SELECT DISTINCT field FROM fields) f LEFT JOIN typed t ON t.id = o.id AND t.field = f.field)
SELECT field, json_type, count(*) AS entries, min(snapshot) AS first_snapshot, max(snapshot) AS last_snapshot
FROM complete GROUP BY field, json_type
"""

FILTER_VALUES_SQL = """
WITH c AS (SELECT value, max(volume) AS volume FROM (
  SELECT UNNEST(categories) AS value, volume FROM market_snapshots) GROUP BY value),
o AS (SELECT DISTINCT o.title AS value FROM (SELECT UNNEST(outcomes) AS o FROM market_snapshots))
SELECT 'category' AS filter_name, row_number() OVER (ORDER BY volume DESC NULLS LAST, value NULLS LAST) AS position, value FROM c
UNION ALL SELECT 'outcome', row_number() OVER (ORDER BY value NULLS LAST), value FROM o
UNION ALL SELECT 'sector', 1, 'All'
"""
