"""Jobs for the load pipeline: landed payloads -> lake -> raw history -> models."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark import StorageLevel

from marketlake.operators import checks as Q
from marketlake.operators import markets as M
from marketlake.plans.models import MARKET_PERFORMANCE_SQL, OUTCOME_ROWS_SQL, STAGED_MARKETS_SQL
from marketlake.plans.refresh import (
    Warehouse,
    backfill_late_loads,
    full_refresh,
    gated_refresh,
    incremental_run,
    load_raw,
    model_frames,
    replay_incremental_refresh,
    with_retry,
)
from marketlake.session import new_location, prepare
from marketlake.sources import payloads as P
from marketlake.sources import lake as L
from marketlake.sources.tables import RunLock, read_table, replace_table

# Logical time of the scheduled run the pipeline job performs.
SCHEDULED_RUN_AT = dt.datetime(2025, 3, 17, 4, 40, tzinfo=dt.timezone.utc)


def landed(spark: SparkSession, data_dir: str) -> DataFrame:
    prepare(spark)
    return read_table(spark, data_dir, "landed_payloads")


def ingest(files: DataFrame, root: str) -> tuple[DataFrame, DataFrame]:
    """Parse landed files, write their rows to the lake under ``root`` and
    quarantine unparsable files; returns (rows, quarantine)."""
    decoded = P.decode(files).persist(StorageLevel.MEMORY_AND_DISK)
    rows, bad = P.snapshot_rows(decoded), P.quarantined(decoded)
    L.write_lake_partitioned(rows, f"{root}/lake")
    run = F.coalesce(P.stamp_columns(F.col("source_file"))[-1], F.md5("source_file"))
    (bad.withColumn("run_id", run).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("run_id").parquet(f"{root}/quarantine"))
    return rows, bad


def stamp_snapshot_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Logical snapshot time and partition values of every landed file."""
    return P.stamp_snapshot_time(landed(spark, data_dir))


def ingest_landed_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed market rows of every landed file, also written to the lake."""
    rows, _ = ingest(landed(spark, data_dir), new_location(spark, "ingest"))
    return rows


def write_lake_partitioned(spark: SparkSession, data_dir: str) -> DataFrame:
    """The lake after ingesting all landed files twice, as a retry would."""
    root = new_location(spark, "lake")
    files = landed(spark, data_dir)
    ingest(files, root)
    ingest(files, root)
    return L.read_lake(spark, f"{root}/lake")


def _warehouse_with_history(spark: SparkSession, data_dir: str, label: str) -> Warehouse:
    wh = Warehouse.create(spark, label)
    prepare(spark)
    load_raw(wh, read_table(spark, data_dir, "market_snapshots"))
    return wh


def load_raw_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw history after appending one load of every landed file."""
    wh = _warehouse_with_history(spark, data_dir, "raw_history")
    rows, _ = ingest(landed(spark, data_dir), wh.path("landing"))
    load_raw(wh, rows, dt.datetime.now(dt.timezone.utc))
    return wh.raw()


def lake_vs_raw_rowcount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows written to the lake against rows appended to raw, per extraction day."""
    wh = _warehouse_with_history(spark, data_dir, "reconcile")
    rows, _ = ingest(landed(spark, data_dir), wh.path("landing"))
    load_at = dt.datetime.now(dt.timezone.utc).replace(microsecond=0)
    load_raw(wh, rows, load_at)
    lake = L.read_lake(spark, wh.path("landing/lake"))
    day = F.to_date(F.to_utc_timestamp("extraction_timestamp", F.current_timezone())).alias("day")
    appended = wh.raw().where(F.col("loaded_at") == F.lit(load_at))
    out = Q.check_equal_rowcount(lake.select(day), appended.select(day), ["day"])
    return out.select("day", F.col("first_rows").alias("lake_rows"),
                      F.col("second_rows").alias("raw_rows"), "diff_count")


def materialize_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """The staging view read again after rows were appended to raw history."""
    wh = _warehouse_with_history(spark, data_dir, "view")
    view = wh.define_staging_view()
    spark.table(view).count()
    rows, _ = ingest(landed(spark, data_dir), wh.path("landing"))
    load_raw(wh, rows, dt.datetime.now(dt.timezone.utc))
    return spark.table(view)


def full_refresh_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild all five models from the whole raw history; row count per model."""
    return full_refresh(_warehouse_with_history(spark, data_dir, "full_refresh"))


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Status of the fifteen checks over freshly rebuilt models."""
    wh = _warehouse_with_history(spark, data_dir, "quality")
    full_refresh(wh, run_id="quality_report")
    return wh.checks_log().where(F.col("run_id") == "quality_report").drop("run_id")


def gated_model_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the models behind their checks, once from all rows and once from rows with a market only."""
    prepare(spark)
    staged = M.stage_markets(read_table(spark, data_dir, "market_snapshots"))
    builds = {"all": staged, "named": staged.where("market_slug IS NOT NULL")}
    return reduce(DataFrame.unionByName, [
        gated_refresh(Warehouse.create(spark, f"gated-{name}"), rows, name).select(F.lit(name).alias("build"), "*")
        for name, rows in builds.items()])


def late_snapshot_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair incrementally maintained models after late loads; the snapshot times that changed."""
    wh, _ = replay_models(spark, data_dir, "backfill")
    raw = read_table(spark, data_dir, "market_snapshots")
    replace_table(spark, M.market_dimension(M.stage_markets(raw)), wh.dimension_table, wh.path("dimension"))
    return backfill_late_loads(wh, raw)


def replay_models(spark: SparkSession, data_dir: str, label: str) -> tuple[Warehouse, dict]:
    """Replay the recorded load runs of raw history into a new warehouse:
    stores the facts and mart by day and the per-run check log."""
    prepare(spark)
    wh = Warehouse.create(spark, label)
    from marketlake.sources.tables import read_partitioned, write_partitioned_clustered
    tables = {"stats_run": "stats_fact", "outcomes_run": "outcomes_fact", "mart_run": "mart"}

    def store(df: DataFrame, name: str) -> DataFrame:
        # Each model is stored once, by day and market, with the load run
        # (loaded_at) that wrote each row.
        path = wh.path(tables[name])
        write_partitioned_clustered(df, path)
        return read_partitioned(spark, path)

    out = replay_incremental_refresh(read_table(spark, data_dir, "market_snapshots"), store=store)
    out["checks"].write.mode("overwrite").parquet(wh.path("checks"))
    return wh, out


def incremental_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """The mart an incremental refresh holds after every recorded load run
    (stored with the facts and the per-run check log)."""
    wh, out = replay_models(spark, data_dir, "replay")
    return out["mart"]


def incremental_refresh_check_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Status of the fifteen checks for every replayed load run."""
    wh, _ = replay_models(spark, data_dir, "replay_checks")
    return wh.read("checks")


def check_table_equality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally maintained mart against a full rebuild, as a set difference."""
    raw = read_table(spark, data_dir, "market_snapshots")
    prepare(spark)
    return Q.check_table_equality(
        replay_incremental_refresh(raw)["mart"], M.market_performance(raw),
        ["market_slug", "outcome_title", "data_extracted_at", "probability"])


def scheduled_run(spark: SparkSession, data_dir: str, run_at: dt.datetime = SCHEDULED_RUN_AT) -> DataFrame:
    """One ten-minute run at ``run_at``: ingest its landed files (all pages),
    append them to raw and refresh the models incrementally.

    Each step is retried once after two minutes.  Returns the mart rows of
    the run's snapshot time.
    """
    wh = _warehouse_with_history(spark, data_dir, "scheduled")
    full_refresh(wh)
    return run_scheduled(wh, landed(spark, data_dir), run_at)


def run_scheduled(wh: Warehouse, files: DataFrame, run_at: dt.datetime,
                  retry_delay_seconds: float = 120.0) -> DataFrame:
    """Apply the scheduled run at ``run_at`` to a warehouse.

    Only files stamped with ``run_at`` are taken (missed earlier slots are not
    caught up), one run holds the warehouse lock at a time, each step is
    retried once after ``retry_delay_seconds``, and rerunning a completed run
    changes nothing.  Returns the mart rows of the run's snapshot time.
    """
    run_id = run_at.astimezone(dt.timezone.utc).strftime("%Y%m%dT%H%M%S")
    mine = files.where(P.stamp_columns(F.col("file_path"))[-1] == run_id)
    with RunLock(wh.spark, wh.path("_run.lock")):
        rows, _ = with_retry(lambda: ingest(mine, wh.path("landing")), delay_seconds=retry_delay_seconds)
        with_retry(lambda: incremental_run(wh, rows, run_id), delay_seconds=retry_delay_seconds)
    return wh.read("mart").where(F.col("data_extracted_at") == F.lit(run_at))


# Reference SQL (DuckDB).
_STAMP = r"regexp_extract(regexp_extract(file_path, '[^/]*$'), 'markets_raw_(\d{8}T\d{6})', 1)"

FILE_STAMPS_SQL = f"""
SELECT file_path AS source_file,
       timezone('UTC', try_strptime(stamp, '%Y%m%dT%H%M%S')) AS extraction_timestamp,
       CASE WHEN try_strptime(stamp, '%Y%m%dT%H%M%S') IS NOT NULL THEN substr(stamp, 1, 4) END AS year,
       CASE WHEN try_strptime(stamp, '%Y%m%dT%H%M%S') IS NOT NULL THEN substr(stamp, 5, 2) END AS month,
       CASE WHEN try_strptime(stamp, '%Y%m%dT%H%M%S') IS NOT NULL THEN substr(stamp, 7, 2) END AS day,
       CASE WHEN try_strptime(stamp, '%Y%m%dT%H%M%S') IS NOT NULL THEN stamp END AS run_id
FROM (SELECT file_path, {_STAMP} AS stamp FROM landed_payloads)
"""

INGESTED_ROWS_SQL = f"""
WITH f AS (
  SELECT file_path, body::JSON AS doc FROM landed_payloads
  WHERE CASE WHEN json_valid(body) THEN json_type(json(body)) = 'OBJECT' ELSE false END),
m AS (
  SELECT file_path, UNNEST(from_json(json_extract(doc, '$.markets'), '["JSON"]')) AS m
  FROM f WHERE json_type(json_extract(doc, '$.markets')) = 'ARRAY'),
s AS (SELECT file_path AS source_file, * FROM ({FILE_STAMPS_SQL}) JOIN landed_payloads
        ON file_path = source_file)
SELECT m->>'slug' AS slug, m->>'title' AS title, m->>'url' AS url,
       TRY_CAST(m->>'volume' AS DOUBLE) AS volume,
       TRY_CAST(m->>'volume_24h' AS DOUBLE) AS volume_24h,
       TRY_CAST(m->>'liquidity' AS DOUBLE) AS liquidity,
       from_json(m->'categories', '["VARCHAR"]') AS categories,
       list_transform(from_json(m->'outcomes', '["JSON"]'),
                      lambda o: {{'title': o->>'title',
                                 'probability': TRY_CAST(o->>'probability' AS DOUBLE),
                                 'day_change': TRY_CAST(o->>'day_change' AS DOUBLE)}}) AS outcomes,
       m->>'endDate' AS end_date,
       s.extraction_timestamp, s.year, s.month, s.day, s.run_id, m.file_path AS source_file
FROM m JOIN s ON s.source_file = m.file_path
"""

LAKE_ROWS_SQL = f"""
SELECT slug, title, url, volume, volume_24h, liquidity, categories, outcomes, end_date,
       extraction_timestamp, year, month, day, run_id
FROM ({INGESTED_ROWS_SQL}) WHERE run_id IS NOT NULL
"""

LAKE_RAW_RECONCILIATION_SQL = f"""
SELECT CAST(timezone('UTC', extraction_timestamp) AS DATE) AS day, count(*) AS lake_rows,
       count(*) AS raw_rows, 0::BIGINT AS diff_count
FROM ({LAKE_ROWS_SQL}) GROUP BY 1
"""

VIEW_AFTER_APPEND_SQL = f"""
{STAGED_MARKETS_SQL}
UNION ALL
SELECT slug, title, url, volume, volume_24h, liquidity, categories, outcomes, extraction_timestamp
FROM ({INGESTED_ROWS_SQL})
"""

MODEL_ROW_COUNTS_SQL = f"""
SELECT 'staging' AS model, count(*) AS rows FROM market_snapshots
UNION ALL SELECT 'dimension', count(DISTINCT coalesce(slug, chr(0) || 'null')) FROM market_snapshots
UNION ALL SELECT 'stats_fact', count(*) FROM (SELECT DISTINCT slug, extraction_timestamp FROM market_snapshots)
UNION ALL SELECT 'outcomes_fact', count(*) FROM (
  SELECT DISTINCT market_slug, outcome_title, data_extracted_at FROM ({OUTCOME_ROWS_SQL}))
UNION ALL SELECT 'mart', count(*) FROM ({MARKET_PERFORMANCE_SQL})
"""

SCHEDULED_RUN_SQL = """
SELECT * FROM ({mart}) WHERE data_extracted_at = TIMESTAMPTZ '2025-03-17 04:40:00+00'
""".format(mart=MARKET_PERFORMANCE_SQL.replace(
    "FROM market_snapshots",
    "FROM (SELECT slug, title, url, volume, volume_24h, liquidity, categories, outcomes, end_date,"
    " extraction_timestamp FROM market_snapshots UNION ALL SELECT slug, title, url, volume, volume_24h,"
    " liquidity, categories, outcomes, end_date, extraction_timestamp FROM (" + LAKE_ROWS_SQL + "))"))


def load_csv_typed(spark: SparkSession, data_dir: str) -> DataFrame:
    """The category-to-sector reference file loaded with its declared types."""
    from marketlake.sources.csvfiles import CATEGORY_SECTORS, csv_file
    prepare(spark)
    return csv_file(read_table(spark, data_dir, "csv_files"), "category_sectors.csv", CATEGORY_SECTORS)


_CSV_FIELD = ("CASE WHEN f[{i}] LIKE '\"%\"' THEN substr(f[{i}], 2, length(f[{i}]) - 2) "
              "ELSE nullif(f[{i}], '') END")

CATEGORY_SECTORS_SQL = f"""
WITH lines AS (
  SELECT UNNEST(string_split(replace(content, chr(13), ''), chr(10))) AS line
  FROM csv_files WHERE file_name = 'category_sectors.csv'),
f AS (SELECT regexp_extract_all(line || ',', '("[^"]*"|[^,]*),', 1) AS f FROM lines
      WHERE line <> '' AND line <> 'category,sector,display_order,is_featured')
SELECT {_CSV_FIELD.format(i=1)} AS category, {_CSV_FIELD.format(i=2)} AS sector,
       CAST({_CSV_FIELD.format(i=3)} AS BIGINT) AS display_order,
       CAST({_CSV_FIELD.format(i=4)} AS BOOLEAN) AS is_featured
FROM f
"""

INCREMENTAL_MART_SQL = """
WITH s AS (
  SELECT slug AS market_slug, title AS market_title, url AS market_url,
         coalesce(categories, []::VARCHAR[]) AS categories, volume, liquidity, outcomes,
         extraction_timestamp AS ts, loaded_at AS run
  FROM market_snapshots),
marks AS (
  SELECT run, max(m) OVER (ORDER BY run ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS mark
  FROM (SELECT run, max(ts) AS m FROM s GROUP BY run)),
stats AS (
  SELECT market_slug, ts, max(volume) AS total_volume, max(liquidity) AS liquidity
  FROM s JOIN marks USING (run) WHERE mark IS NULL OR ts > mark GROUP BY market_slug, ts),
ex AS (SELECT market_slug, ts, run, UNNEST(outcomes) AS o FROM s),
exmarks AS (
  SELECT run, max(m) OVER (ORDER BY run ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS mark
  FROM (SELECT run, max(ts) AS m FROM ex GROUP BY run)),
oc AS (
  SELECT market_slug, o.title AS outcome_title, ts, max(o.probability) AS probability, min(run) AS run
  FROM ex JOIN exmarks USING (run) WHERE mark IS NULL OR ts > mark
  GROUP BY market_slug, o.title, ts),
keys AS (SELECT DISTINCT market_slug, run FROM oc WHERE market_slug IS NOT NULL),
dim AS (
  SELECT market_slug, run, market_title, categories FROM (
    SELECT k.market_slug, k.run, s.market_title, s.categories,
           row_number() OVER (PARTITION BY k.market_slug, k.run
                              ORDER BY s.ts DESC, s.market_title DESC NULLS LAST,
                                       s.market_url DESC NULLS LAST, s.categories DESC) AS rn
    FROM keys k JOIN s ON s.market_slug = k.market_slug AND s.run <= k.run)
  WHERE rn = 1)
SELECT d.market_slug, d.market_title,
       CASE WHEN d.market_slug IS NOT NULL THEN array_to_string(d.categories, ', ') END AS categories_list,
       oc.outcome_title, oc.probability, st.total_volume, st.liquidity, oc.ts AS data_extracted_at
FROM oc
LEFT JOIN stats st ON st.market_slug = oc.market_slug AND st.ts = oc.ts
LEFT JOIN dim d ON d.market_slug = oc.market_slug AND d.run = oc.run
"""

INCREMENTAL_VS_FULL_SQL = f"""
WITH a AS (SELECT DISTINCT market_slug, outcome_title, data_extracted_at, probability
           FROM ({INCREMENTAL_MART_SQL})),
b AS (SELECT DISTINCT market_slug, outcome_title, data_extracted_at, probability
      FROM ({MARKET_PERFORMANCE_SQL}))
SELECT 'a_minus_b' AS which_diff, * FROM (SELECT * FROM a EXCEPT SELECT * FROM b)
UNION ALL
SELECT 'b_minus_a', * FROM (SELECT * FROM b EXCEPT SELECT * FROM a)
"""


def _count_sql(check: str, source: str, condition: str) -> str:
    model, test, _ = check.split(":")
    return (f"SELECT '{check}' AS check_id, '{model}' AS model, '{test}' AS test, "
            f"count(*) AS failures FROM ({source}) WHERE {condition}")


def _dup_sql(check: str, source: str, cols: str, where: str = "TRUE") -> str:
    model, test, _ = check.split(":")
    return (f"SELECT '{check}' AS check_id, '{model}' AS model, '{test}' AS test, count(*) AS failures "
            f"FROM (SELECT {cols} FROM ({source}) WHERE {where} GROUP BY {cols} HAVING count(*) > 1)")


def _quality_sql() -> str:
    from marketlake.plans.models import DIMENSION_SQL, OUTCOMES_FACT_SQL, STATS_FACT_SQL
    mart = MARKET_PERFORMANCE_SQL
    parts = [
        _count_sql("staging:not_null:market_slug", STAGED_MARKETS_SQL, "market_slug IS NULL"),
        _count_sql("staging:not_null:data_extracted_at", STAGED_MARKETS_SQL, "data_extracted_at IS NULL"),
        _dup_sql("dimension:unique:market_slug", DIMENSION_SQL, "market_slug", "market_slug IS NOT NULL"),
        _count_sql("dimension:not_null:market_slug", DIMENSION_SQL, "market_slug IS NULL"),
        _dup_sql("stats_fact:unique_combination:market_slug+data_extracted_at", STATS_FACT_SQL,
                 "market_slug, data_extracted_at"),
        _count_sql("stats_fact:not_null:market_slug", STATS_FACT_SQL, "market_slug IS NULL"),
        _count_sql("stats_fact:not_null:data_extracted_at", STATS_FACT_SQL, "data_extracted_at IS NULL"),
        _dup_sql("outcomes_fact:unique_combination:market_slug+outcome_title+data_extracted_at",
                 OUTCOMES_FACT_SQL, "market_slug, outcome_title, data_extracted_at"),
        _count_sql("outcomes_fact:not_null:market_slug", OUTCOMES_FACT_SQL, "market_slug IS NULL"),
        _count_sql("outcomes_fact:not_null:outcome_title", OUTCOMES_FACT_SQL, "outcome_title IS NULL"),
        _count_sql("outcomes_fact:not_null:data_extracted_at", OUTCOMES_FACT_SQL, "data_extracted_at IS NULL"),
        _dup_sql("mart:unique_combination:market_slug+outcome_title+data_extracted_at", mart,
                 "market_slug, outcome_title, data_extracted_at"),
        _count_sql("mart:not_null:market_slug", mart, "market_slug IS NULL"),
        _count_sql("mart:not_null:outcome_title", mart, "outcome_title IS NULL"),
        _count_sql("mart:not_null:data_extracted_at", mart, "data_extracted_at IS NULL"),
    ]
    body = "\nUNION ALL\n".join(parts)
    return (f"SELECT check_id, model, test, failures, "
            f"CASE WHEN failures > 0 THEN 'error' ELSE 'pass' END AS status FROM ({body})")


CHECK_STATUS_SQL = _quality_sql()

LATE_CHANGES_SQL = f"""
SELECT n.data_extracted_at, count(*) FILTER (o.held IS NULL) AS added_rows, count(*) FILTER (o.held) AS changed_rows
FROM ({MARKET_PERFORMANCE_SQL}) n LEFT JOIN (SELECT *, true AS held FROM ({INCREMENTAL_MART_SQL})) o
  ON n.market_slug IS NOT DISTINCT FROM o.market_slug AND n.outcome_title IS NOT DISTINCT FROM o.outcome_title
  AND n.data_extracted_at = o.data_extracted_at
WHERE o.held IS NULL OR n.probability IS DISTINCT FROM o.probability
   OR n.total_volume IS DISTINCT FROM o.total_volume OR n.liquidity IS DISTINCT FROM o.liquidity
GROUP BY n.data_extracted_at
"""

_NAMED_CHECK_STATUS_SQL = CHECK_STATUS_SQL.replace(
    "FROM market_snapshots", "FROM (SELECT * FROM market_snapshots WHERE slug IS NOT NULL)")

GATED_BUILD_SQL = f"""
WITH c AS (SELECT 'all' AS build, * FROM ({CHECK_STATUS_SQL})
           UNION ALL SELECT 'named', * FROM ({_NAMED_CHECK_STATUS_SQL})),
m AS (SELECT build, model, sum(failures) > 0 AS failed FROM c GROUP BY build, model),
s AS (SELECT build, model, model <> 'staging' AND bool_or(failed AND up) AS skipped FROM (
        SELECT m.build, m.model, u.failed, u.model = 'staging' OR (m.model = 'mart' AND u.model <> 'mart') AS up
        FROM m JOIN m u ON u.build = m.build) GROUP BY build, model)
SELECT build, model AS node, 'model' AS kind, NULL::BIGINT AS failures,
       CASE WHEN skipped THEN 'skipped' ELSE 'built' END AS status FROM s
UNION ALL
SELECT build, check_id, 'check', CASE WHEN NOT skipped THEN failures END,
       CASE WHEN skipped THEN 'skipped' WHEN failures > 0 THEN 'error' ELSE 'pass' END
FROM c JOIN s USING (build, model)
"""
