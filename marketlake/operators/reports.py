"""Dashboard and monitoring reports over the market models.

Per-market reductions are grouped aggregates (combined map-side), windows are
only ever partitioned by market over at most one row per snapshot or day, and
calendars are generated per market with ``sequence`` rather than a cross join.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlake.functions.columns import url_parameter, utc_date


def latest_volume(stats: DataFrame) -> DataFrame:
    """Each market's total volume at its latest snapshot with a known volume.

    Markets with no known volume, and the NULL slug, are left out.
    """
    return (stats.where(F.col("market_slug").isNotNull() & F.col("total_volume").isNotNull())
            .groupBy("market_slug")
            .agg(F.max_by("total_volume", "data_extracted_at").alias("total_volume")))


def market_categories(dimension: DataFrame) -> DataFrame:
    """Distinct (market, category) pairs of the dimension, exact text."""
    return (dimension.where(F.col("market_slug").isNotNull())
            .select("market_slug", F.explode(F.array_distinct("categories")).alias("category")))


def volume_by_category(stats: DataFrame, dimension: DataFrame) -> DataFrame:
    """Per category: the summed latest volume of its markets and their number.

    A market counts once per category even if it lists the tag twice; a
    market in several categories counts in each, so totals overlap.
    """
    return (market_categories(dimension).join(latest_volume(stats), "market_slug")
            .groupBy("category")
            .agg(F.sum("total_volume").alias("total_volume"),
                 F.count(F.lit(1)).alias("markets")))


def category_sector_volume(stats: DataFrame, dimension: DataFrame, sectors: DataFrame) -> DataFrame:
    """Category volumes rolled up to dashboard sectors.

    A market joins every sector mapped from one of its categories; an
    unmapped category or an empty sector puts it in sector NULL.  Each market
    counts once per sector.
    """
    mapping = sectors.select("category", "sector").distinct()
    pairs = (market_categories(dimension).join(mapping, "category", "left")
             .select("market_slug", "sector").distinct())
    return (pairs.join(latest_volume(stats), "market_slug")
            .groupBy("sector")
            .agg(F.sum("total_volume").alias("total_volume"),
                 F.count(F.lit(1)).alias("markets")))


def top_markets_by_volume(stats: DataFrame, dimension: DataFrame, k: int = 10) -> DataFrame:
    """Per category, the ``k`` markets with the largest latest volume.

    Ties go to the smaller slug.  The rank filter becomes a per-task group
    limit before the shuffle, so a category with very many markets ships at
    most ``k`` rows per task.
    """
    w = Window.partitionBy("category").orderBy(F.col("total_volume").desc(), F.col("market_slug").asc())
    return (market_categories(dimension).join(latest_volume(stats), "market_slug")
            .withColumn("rank", F.row_number().over(w))
            .where(F.col("rank") <= k)
            .select("category", F.col("rank").cast("int").alias("rank"), "market_slug", "total_volume"))


def url_source_breakdown(dimension: DataFrame, parameter: str = "utm_source") -> DataFrame:
    """Number of markets per traffic-source value of their current URL."""
    return (dimension.where(F.col("market_slug").isNotNull())
            .select(url_parameter("market_url", parameter).alias(parameter))
            .groupBy(parameter).agg(F.count(F.lit(1)).alias("markets")))


def selected_markets(raw: DataFrame, markets: DataFrame) -> DataFrame:
    """Raw rows of the markets listed in ``markets.market_slug`` (exact match).

    Every model row of a market depends only on that market's raw rows, so
    restricting raw first lets a chart over a few markets read and aggregate
    only their rows.  The selection is a semi-join, so it can be any size.
    """
    keys = markets.select(F.col("market_slug").alias("_sel")).where(F.col("_sel").isNotNull()).distinct()
    return raw.join(keys, raw["slug"] == keys["_sel"], "left_semi")


def daily_outcome_probability(mart: DataFrame, markets: DataFrame) -> DataFrame:
    """Daily mean and last probability per outcome of the selected markets.

    ``markets`` holds the selected slugs in column ``market_slug``; it is
    semi-joined, so the selection can be any size.  Build ``mart`` from
    ``selected_markets`` raw rows to avoid computing other markets at all.
    """
    picked = mart.join(markets.select("market_slug").where(F.col("market_slug").isNotNull()).distinct(),
                       "market_slug", "left_semi")
    return (picked.where(F.col("outcome_title").isNotNull())
            .groupBy("market_slug", "outcome_title", utc_date("data_extracted_at").alias("day"))
            .agg(F.avg("probability").alias("mean_probability"),
                 F.max_by("probability", "data_extracted_at").alias("last_probability"),
                 F.count(F.lit(1)).alias("snapshots")))


def daily_volume_change(stats: DataFrame) -> DataFrame:
    """Per market and day: closing volume and its change from the previous day with data."""
    daily = (stats.where(F.col("market_slug").isNotNull() & F.col("total_volume").isNotNull())
             .groupBy("market_slug", utc_date("data_extracted_at").alias("day"))
             .agg(F.max_by("total_volume", "data_extracted_at").alias("last_volume")))
    w = Window.partitionBy("market_slug").orderBy("day")
    prev = F.lag("last_volume").over(w)
    return (daily.withColumn("previous_volume", prev)
            .withColumn("volume_change", F.col("last_volume") - F.coalesce("previous_volume", F.lit(0.0))))


def market_activity_calendar(raw: DataFrame, first_day: dt.date, last_day: dt.date) -> DataFrame:
    """Every (market, day) pair from ``first_day`` to ``last_day`` with the
    number of distinct snapshot times the market appeared in, zero included."""
    named = raw.where(F.col("slug").isNotNull())
    counts = (named.groupBy(F.col("slug").alias("market_slug"),
                            utc_date("extraction_timestamp").alias("date_day"))
              .agg(F.count_distinct("extraction_timestamp").alias("snapshots")))
    days = F.sequence(F.lit(first_day), F.lit(last_day), F.expr("INTERVAL 1 DAY"))
    grid = (named.select(F.col("slug").alias("market_slug")).distinct()
            .select("market_slug", F.explode(days).alias("date_day")))
    return (grid.join(counts, ["market_slug", "date_day"], "left")
            .select("market_slug", "date_day",
                    F.coalesce("snapshots", F.lit(0)).cast("bigint").alias("snapshots")))


def missed_snapshots(times: DataFrame, first: dt.datetime, last: dt.datetime,
                     step_minutes: int = 10, column: str = "extraction_timestamp") -> DataFrame:
    """Grid times from ``first`` to ``last`` (step ``step_minutes``) with no row in ``times``."""
    slots = int((last - first) // dt.timedelta(minutes=step_minutes)) + 1
    spark = times.sparkSession
    grid = spark.range(slots).select(
        F.timestamp_add("MINUTE", F.col("id") * step_minutes, F.lit(first)).alias("missing_at"))
    seen = times.select(F.col(column).alias("missing_at")).distinct()
    return (grid.join(seen, "missing_at", "left_anti")
            .select("missing_at", utc_date("missing_at").alias("day")))


def outcome_probability_pivot(outcomes: DataFrame) -> DataFrame:
    """Yes and No probabilities side by side for every market snapshot."""
    return (outcomes.groupBy("market_slug", "data_extracted_at")
            .agg(F.max(F.when(F.col("outcome_title") == "Yes", F.col("probability"))).alias("yes_probability"),
                 F.max(F.when(F.col("outcome_title") == "No", F.col("probability"))).alias("no_probability"),
                 F.count(F.lit(1)).alias("outcome_count")))


# Allowance for binary rounding when probabilities given in decimal are summed,
# so that a sum of exactly one plus the tolerance in decimal is not flagged.
SUM_NOISE = 1e-9


def outcome_probability_sum_check(outcomes: DataFrame, tolerance: float = 0.02) -> DataFrame:
    """Market snapshots whose known probabilities do not sum to one within ``tolerance``."""
    return (outcomes.groupBy("market_slug", "data_extracted_at")
            .agg(F.sum("probability").alias("probability_sum"),
                 F.count(F.lit(1)).alias("outcome_count"))
            .where(F.abs(F.col("probability_sum") - F.lit(1.0)) > F.lit(tolerance + SUM_NOISE)))


def market_title_history(raw: DataFrame) -> DataFrame:
    """One row per period during which a market's title stayed the same.

    The title at a snapshot time is the smallest of that time's titles; a
    title that returns later starts a new period.
    """
    per_time = (raw.where(F.col("slug").isNotNull())
                .groupBy("slug", "extraction_timestamp").agg(F.min("title").alias("title")))
    w = Window.partitionBy("slug").orderBy("extraction_timestamp")
    starts = per_time.withColumn(
        "_new", F.when(F.lag(F.lit(1)).over(w).isNull(), 1)
        .when(~F.col("title").eqNullSafe(F.lag("title").over(w)), 1).otherwise(0))
    runs = starts.withColumn("_run", F.sum("_new").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    periods = (runs.groupBy("slug", "_run")
               .agg(F.first("title").alias("title"),
                    F.min("extraction_timestamp").alias("valid_from"),
                    F.count(F.lit(1)).alias("snapshots")))
    w2 = Window.partitionBy("slug").orderBy("valid_from")
    return periods.select("slug", "title", "valid_from",
                          F.lead("valid_from").over(w2).alias("valid_to"), "snapshots")


def market_lifecycle(raw: DataFrame, latest_snapshot) -> DataFrame:
    """Per market: first and last snapshot time, distinct snapshots and active
    UTC days, and whether it appears in the feed's latest snapshot.

    The dimension keeps markets that left the feed; this tells them apart.
    """
    return (raw.where(F.col("slug").isNotNull())
            .groupBy(F.col("slug").alias("market_slug"))
            .agg(F.min("extraction_timestamp").alias("first_seen_at"),
                 F.max("extraction_timestamp").alias("last_seen_at"),
                 F.count_distinct("extraction_timestamp").alias("snapshots"),
                 F.count_distinct(utc_date("extraction_timestamp")).alias("active_days"))
            .withColumn("still_listed", F.col("last_seen_at") == F.lit(latest_snapshot)))


def stale_markets(raw: DataFrame, latest_snapshot: dt.datetime) -> DataFrame:
    """Markets not seen for longer than the median gap between snapshots in one of their categories.

    Gaps are counted per market and length first, so the median of a category
    weighs a few distinct lengths however many snapshots there are.  A market
    without categories at its latest time belongs to category NULL.
    """
    named = raw.where(F.col("slug").isNotNull()).withColumnRenamed("slug", "market_slug")
    times = named.select("market_slug", "extraction_timestamp").distinct()
    micros = F.unix_micros("extraction_timestamp")
    gap = micros - F.lag(micros).over(Window.partitionBy("market_slug").orderBy("extraction_timestamp"))
    gaps = (times.select("market_slug", gap.alias("gap")).where("gap IS NOT NULL")
            .groupBy("market_slug", "gap").agg(F.count(F.lit(1)).alias("n")))
    last = named.groupBy("market_slug").agg(F.max("extraction_timestamp").alias("last_seen_at"))
    tags = (named.select("market_slug", F.col("extraction_timestamp").alias("last_seen_at"), F.explode("categories").alias("category"))
            .distinct().join(last, ["market_slug", "last_seen_at"], "left_semi").drop("last_seen_at"))
    members = last.join(tags, "market_slug", "left")
    medians = (gaps.join(members.select("market_slug", "category"), "market_slug")
               .groupBy(F.col("category").alias("_category"), "gap").agg(F.sum("n").alias("n"))
               .groupBy("_category").agg((F.percentile("gap", 0.5, F.col("n")) / 1e6).alias("median_gap_seconds")))
    age = (F.unix_micros(F.lit(latest_snapshot)) - F.unix_micros("last_seen_at")) / 1e6
    return (members.join(medians, F.col("category").eqNullSafe(F.col("_category")))
            .select("market_slug", "category", "last_seen_at", age.alias("age_seconds"), "median_gap_seconds")
            .where("age_seconds > median_gap_seconds"))


def biggest_probability_moves(outcomes: DataFrame, per_day: int = 20) -> DataFrame:
    """Per day, the outcomes whose closing probability moved most since their previous day with one."""
    known = outcomes.where("market_slug IS NOT NULL AND outcome_title IS NOT NULL AND probability BETWEEN 0 AND 1")
    closing = (known.groupBy("market_slug", "outcome_title", utc_date("data_extracted_at").alias("day"))
               .agg(F.max_by("probability", "data_extracted_at").alias("probability")))
    previous = F.lag("probability").over(Window.partitionBy("market_slug", "outcome_title").orderBy("day"))
    moves = (closing.withColumn("previous_probability", previous).where("previous_probability IS NOT NULL")
             .withColumn("change", F.round(F.col("probability") - F.col("previous_probability"), 6)))
    order = Window.partitionBy("day").orderBy(F.abs("change").desc(), "market_slug", "outcome_title")
    return (moves.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= per_day)
            .select("day", "rank", "market_slug", "outcome_title", "probability", "previous_probability", "change"))
