"""Upkeep of stored history: merging small files, undoing loads, publishing checked days, daily summaries."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketlake.operators import checks as Q
from marketlake.operators import markets as M
from marketlake.plans.models import DIMENSION_SQL, MARKET_PERFORMANCE_SQL
from marketlake.plans.refresh import Warehouse, build_models
from marketlake.schemas import MART, MART_KEY, RAW
from marketlake.session import new_location, prepare
from marketlake.sources.published import ENTRY, PublishedTable
from marketlake.sources.tables import DAY, LOAD, materialize, read_table, with_day

# Old bytes that go into one merged file; many small files shrink when merged.
MERGED_BYTES = 256_000_000


def raw_table(spark: SparkSession, root: str) -> PublishedTable:
    return PublishedTable(spark, root, RAW)


def append_loads(table: PublishedTable, rows: DataFrame, apart: bool = True) -> None:
    """Add raw rows below their days, each load (distinct ``loaded_at``) in files of its own unless they come as one load."""
    load = F.coalesce(F.unix_micros("loaded_at").cast("string"), F.lit("none")) if apart else F.lit("all")
    rows = with_day(rows.select(*RAW.names), "extraction_timestamp").withColumn(LOAD, load)
    together = [DAY, LOAD] if apart else [DAY, LOAD, F.hour("extraction_timestamp")]
    tasks = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))  # many small files take time, however few rows they hold
    table.publish(table.write(rows.repartition(tasks, *together), "loaded"))


def merge_closed_days(table: PublishedTable) -> list:
    """Merge the files of every day but the latest; days that hold nothing but merged files are left alone.

    Rows are spread over a day's files by market and time and sorted by them,
    so a filter on a market skips most row groups.  Returns the entries that
    were replaced.
    """
    entries = table.entries()
    latest = max((e.day for e in entries if e.day), default=None)
    days: dict = {}
    for e in entries:
        if e.day != latest:
            days.setdefault(e.day, []).append(e)
    small = {day: found for day, found in days.items() if any(e.label != "merged" for e in found)}
    if not small:
        return []
    replaced = [e for found in small.values() for e in found]
    sizes = table.spark.createDataFrame([(day, 1 + sum(e.bytes for e in found) // MERGED_BYTES) for day, found in small.items()],
                                        f"{DAY} date, _files bigint").alias("s")
    rows = table.read(replaced, keep_day=True).alias("r")
    rows = (rows.join(F.broadcast(sizes), F.col(f"r.{DAY}").eqNullSafe(F.col(f"s.{DAY}")))
            .withColumn("_file", F.pmod(F.xxhash64("slug", "extraction_timestamp"), "_files")).select("r.*", "_file"))
    rows = rows.repartition(DAY, "_file").sortWithinPartitions(DAY, "slug", "extraction_timestamp").drop("_file")
    table.publish(table.write(rows, "merged"), replaced)
    return replaced


def remove_loads_since(table: PublishedTable, since: dt.datetime) -> None:
    """Take every row loaded at or after ``since`` out of raw history; only folders that hold one are rewritten."""
    entries = table.entries()
    folder = F.regexp_extract(F.col("_metadata.file_path"), "/(batch=.*)/[^/]*$", 1)
    hit = {r[0] for r in table.read(entries, keep_day=True).where(F.col("loaded_at") >= since).select(folder).distinct().collect()}
    touched = [e for e in entries if "batch=" + e.folder.rpartition("/batch=")[2] in hit]
    if touched:
        kept = table.read(touched, keep_day=True).where(F.coalesce(F.col("loaded_at") < since, F.lit(True)))
        table.publish([] if kept.isEmpty() else table.write(kept.repartition(DAY), "loaded"), touched)


def roll_back_loads_since(table: PublishedTable, wh: Warehouse, since: dt.datetime) -> DataFrame:
    """Undo every load since a time in raw history and in all models built from it.

    The models are rebuilt from the rows that stay before raw history changes,
    so a run that breaks off finds the same rows again and ends in the same
    state.  Returns one row per market that lost a raw row.
    """
    spark, raw, work = wh.spark, table.read(), new_location(wh.spark, "rollback")
    lost = materialize(raw.where(F.col("loaded_at") >= since).groupBy(F.col("slug").alias("market_slug"))
                       .agg(F.count(F.lit(1)).alias("removed_rows")), f"{work}/lost").alias("l")
    schema = "market_slug string, removed_rows bigint, removed_mart_rows bigint, last_seen_before timestamp, last_seen_after timestamp"
    if lost.isEmpty():
        return spark.createDataFrame([], schema)

    def state(name: str) -> tuple[DataFrame, DataFrame]:
        return (materialize(wh.dimension().select("market_slug", F.col("data_extracted_at").alias(name)), f"{work}/{name}"),
                materialize(wh.read("mart").select(*MART_KEY), f"{work}/{name}_keys"))

    before, old_keys = state("last_seen_before")
    build_models(wh, M.stage_markets(raw.where(F.coalesce(F.col("loaded_at") < since, F.lit(True)))))
    after, new_keys = state("last_seen_after")
    remove_loads_since(table, since)
    # EXCEPT ALL takes NULL keys for equal and keeps repeated ones apart.
    gone = old_keys.exceptAll(new_keys).groupBy("market_slug").agg(F.count(F.lit(1)).alias("removed_mart_rows")).alias("g")
    same = lambda side: F.col("l.market_slug").eqNullSafe(F.col(f"{side}.market_slug"))
    return (lost.join(gone, same("g"), "left").join(before.alias("b"), same("b"), "left").join(after.alias("a"), same("a"), "left")
            .select("l.market_slug", "removed_rows", F.coalesce("removed_mart_rows", F.lit(0)).alias("removed_mart_rows"),
                    "last_seen_before", "last_seen_after"))


# What a day of the mart must fulfil before it is published; errors may reach one row in a thousand.
MART_AUDIT = (
    Q.Check("missing_key", "mart", lambda df: Q.check_expression(df, "market_slug IS NOT NULL AND outcome_title IS NOT NULL"), error_share=0.001),
    Q.Check("probability_range", "mart", lambda df: Q.check_accepted_range(df, "probability", 0, 1), error_share=0.001),
    Q.Check("negative_volume", "mart", lambda df: Q.check_accepted_range(df, "total_volume", 0), severity="warn"),
    Q.Check("missed_snapshots", "mart", lambda df: Q.check_missed_slots(df, DAY, "data_extracted_at"), severity="warn"),
)


def publish_checked_days(table: PublishedTable, rows: DataFrame, suite: Sequence[Q.Check], log_path: str,
                         time_col: str = "data_extracted_at") -> DataFrame:
    """Store ``rows`` by day and show readers the days on which no check of ``suite`` has failed.

    A passed day replaces what was published for it as a whole, a failed one
    leaves it as it was, and all days change at once.  The results of every
    check are appended at ``log_path`` and returned.
    """
    tasks = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    candidates = table.write(with_day(rows, time_col).repartitionByRange(tasks, DAY, *MART_KEY[:1], time_col)
                             .sortWithinPartitions(DAY, *MART_KEY[:1], time_col), "checked")
    report = Q.group_check_report(table.read(candidates, keep_day=True), suite, DAY).collect() if candidates else []
    failed = {r[DAY] for r in report if r.status == "error"}
    passed = [e for e in candidates if e.day not in failed]
    days = {e.day for e in passed}
    log = table.spark.createDataFrame([(*r, r[DAY] not in failed) for r in report],
                                      "day date, check_id string, severity string, failures bigint, status string, published boolean")
    log.coalesce(1).write.mode("append").parquet(log_path)
    table.publish(passed, [e for e in table.entries() if e.day in days])
    return log


DAILY_SUMMARY = T.StructType([T.StructField("row_count", T.LongType()), T.StructField("markets", T.BinaryType()),
                              T.StructField("probability_count", T.LongType()), T.StructField("probabilities", T.BinaryType())])


def summarize_days(table: PublishedTable, raw: DataFrame) -> None:
    """Store one summary for each day of ``raw``, which must hold these days whole; summaries of other days stay.

    Distinct markets and probabilities are kept as mergeable sketches of a few kilobytes.
    """
    staged = M.stage_markets(raw)
    market = F.when(F.col("market_slug").isNotNull(), F.xxhash64("market_slug"))  # a sketch of texts would pass over the empty one
    markets = (with_day(staged, "data_extracted_at").groupBy(DAY)
               .agg(F.count(F.lit(1)).alias("row_count"), F.hll_sketch_agg(market, 14).alias("markets")))
    probabilities = (with_day(M.outcomes_fact(M.explode_outcomes(M.by_snapshot(staged))), "data_extracted_at").groupBy(DAY)
                     .agg(F.count("probability").alias("probability_count"), F.kll_sketch_agg_double("probability", 1600).alias("probabilities")))
    new = table.write(markets.join(probabilities, DAY, "left").repartition(DAY), "summary")
    days = {e.day for e in new}
    table.publish(new, [e for e in table.entries() if e.day in days])


def summarize_ranges(table: PublishedTable) -> DataFrame:
    """Rows, distinct markets and typical probabilities of every range of days, from the stored summaries alone.

    The summaries are merged day by day onto each first day, so a range costs one merge more than the one before it.
    """
    stored = table.read(keep_day=True)
    firsts = F.array(*[F.lit(d) for d in sorted({e.day for e in table.entries()})]).cast("array<date>")
    pairs = stored.withColumn("first_day", F.explode(F.filter(firsts, lambda d: d <= F.col(DAY))))
    so_far = Window.partitionBy("first_day").orderBy(DAY).rowsBetween(Window.unboundedPreceding, 0)
    merged = pairs.select("first_day", F.col(DAY).alias("last_day"), F.sum("row_count").over(so_far).alias("row_count"),
                          F.hll_union_agg("markets").over(so_far).alias("_markets"),
                          F.coalesce(F.sum("probability_count").over(so_far), F.lit(0)).alias("probability_count"),
                          F.kll_merge_agg_double("probabilities").over(so_far).alias("_probabilities"))
    quantiles = [F.when(F.col("probability_count") > 0, F.kll_sketch_get_quantile_double("_probabilities", F.lit(q))).alias(name)
                 for name, q in (("p50", 0.5), ("p90", 0.9), ("p99", 0.99))]
    return merged.select("first_day", "last_day", "row_count", F.hll_sketch_estimate("_markets").cast("double").alias("markets_estimate"),
                         "probability_count", *quantiles)


# Time from which the feed's bad loads are undone.
BAD_LOADS_SINCE = dt.datetime(2025, 3, 14, tzinfo=dt.timezone.utc)


def compact_raw_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the load files of all closed days; rows, loads, files and bytes of every day."""
    prepare(spark)
    table = raw_table(spark, new_location(spark, "raw"))
    append_loads(table, read_table(spark, data_dir, "market_snapshots"))
    before = table.entries()
    merge_closed_days(table)
    table.clear_replaced()

    def sizes(entries: list, name: str) -> DataFrame:
        return (spark.createDataFrame(entries, ENTRY)
                .groupBy("day").agg(F.sum("files").alias(f"files_{name}"), F.sum("bytes").alias(f"bytes_{name}")))

    counts = table.read(keep_day=True).groupBy(F.col(DAY).alias("day")).agg(
        F.count(F.lit(1)).alias("row_count"), F.count_distinct("loaded_at").alias("loads"))
    return (counts.join(sizes(before, "before"), "day").join(sizes(table.entries(), "after"), "day")
            .select("day", "row_count", "loads", "files_before", "files_after", "bytes_after"))


def roll_back_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Undo all loads since BAD_LOADS_SINCE; what each market lost."""
    prepare(spark)
    wh = Warehouse.create(spark, "rollback")
    table = raw_table(spark, wh.path("history"))
    append_loads(table, read_table(spark, data_dir, "market_snapshots"), apart=False)
    build_models(wh, M.stage_markets(table.read()))
    return roll_back_loads_since(table, wh, BAD_LOADS_SINCE)


def audited_mart_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the days of the mart that pass their checks; the result of every check and day."""
    prepare(spark)
    table = PublishedTable(spark, new_location(spark, "published-mart"), MART)
    return publish_checked_days(table, M.market_performance(read_table(spark, data_dir, "market_snapshots")), MART_AUDIT,
                                new_location(spark, "mart-audit"))


def date_range_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store a summary of every day and answer all ranges of days from them."""
    prepare(spark)
    table = PublishedTable(spark, new_location(spark, "daily-summaries"), DAILY_SUMMARY)
    summarize_days(table, read_table(spark, data_dir, "market_snapshots"))
    return summarize_ranges(table)


# Reference SQL (DuckDB).
MERGED_DAYS_SQL = """
SELECT CAST(timezone('UTC', extraction_timestamp) AS DATE) AS day, count(*) AS row_count, count(DISTINCT loaded_at) AS loads
FROM market_snapshots GROUP BY 1
"""


def _kept_only(sql: str) -> str:
    return sql.replace("FROM market_snapshots", "FROM (SELECT * FROM market_snapshots WHERE loaded_at < TIMESTAMPTZ '2025-03-14 00:00:00+00')")


ROLLED_BACK_MARKETS_SQL = f"""
WITH l AS (SELECT slug AS market_slug, count(*) AS removed_rows FROM market_snapshots
           WHERE loaded_at >= TIMESTAMPTZ '2025-03-14 00:00:00+00' GROUP BY slug),
g AS (SELECT market_slug, count(*) AS n FROM (
        SELECT market_slug, outcome_title, data_extracted_at FROM ({MARKET_PERFORMANCE_SQL})
        EXCEPT ALL SELECT market_slug, outcome_title, data_extracted_at FROM ({_kept_only(MARKET_PERFORMANCE_SQL)})) GROUP BY 1)
SELECT l.market_slug, removed_rows, coalesce(g.n, 0) AS removed_mart_rows, b.data_extracted_at AS last_seen_before,
       a.data_extracted_at AS last_seen_after
FROM l LEFT JOIN g ON l.market_slug IS NOT DISTINCT FROM g.market_slug
LEFT JOIN ({DIMENSION_SQL}) b ON l.market_slug IS NOT DISTINCT FROM b.market_slug
LEFT JOIN ({_kept_only(DIMENSION_SQL)}) a ON l.market_slug IS NOT DISTINCT FROM a.market_slug
"""

AUDITED_DAYS_SQL = f"""
WITH m AS (SELECT *, CAST(timezone('UTC', data_extracted_at) AS DATE) AS day FROM ({MARKET_PERFORMANCE_SQL})),
f AS (SELECT day, count(*) AS n, count(*) FILTER (market_slug IS NULL OR outcome_title IS NULL) AS missing_key,
             count(*) FILTER (probability < 0 OR probability > 1) AS probability_range,
             count(*) FILTER (total_volume < 0) AS negative_volume,
             144 - count(DISTINCT data_extracted_at) AS missed_snapshots FROM m GROUP BY day),
c AS (SELECT day, n, check_id, CASE WHEN check_id IN ('missing_key', 'probability_range') THEN 'error' ELSE 'warn' END AS severity, failures
      FROM (UNPIVOT f ON missing_key, probability_range, negative_volume, missed_snapshots INTO NAME check_id VALUE failures)),
s AS (SELECT *, CASE WHEN severity = 'error' THEN CASE WHEN failures * 1000 > n THEN 'error' ELSE 'pass' END
                     WHEN failures > 0 THEN 'warn' ELSE 'pass' END AS status FROM c)
SELECT day, check_id, severity, failures, status, NOT bool_or(status = 'error') OVER (PARTITION BY day) AS published FROM s
"""
