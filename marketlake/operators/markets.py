"""The market models: staging, the two facts, the dimension and the mart.

All functions are lazy ``DataFrame -> DataFrame`` steps; nothing is collected.
Duplicates are collapsed with hash aggregates, which combine map-side before
the shuffle, so a market that repeats many times per snapshot costs no more
than one row per task at the exchange.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake.functions.columns import flatten_categories, normalize_categories
from marketlake.schemas import (
    DIMENSION_COLUMNS,
    MART_COLUMNS,
    OUTCOMES_FACT_COLUMNS,
    STAGING_COLUMNS,
    STATS_COLUMNS,
)

# Raw column -> staging column.
STAGING_NAMES = {
    "slug": "market_slug",
    "title": "market_title",
    "url": "market_url",
    "volume": "total_volume",
    "volume_24h": "volume_last_24h",
    "liquidity": "liquidity",
    "categories": "categories",
    "outcomes": "outcomes",
    "extraction_timestamp": "data_extracted_at",
}


def stage_markets(raw: DataFrame) -> DataFrame:
    """Staging layer: rename and type the raw columns and keep every row.

    Values are passed through unchanged (no trimming, re-casing or
    deduplication); ``end_date`` and ``loaded_at`` are dropped.
    """
    types = dict(raw.dtypes)
    cols = []
    for src, dst in STAGING_NAMES.items():
        c = F.col(src)
        if src in ("volume", "volume_24h", "liquidity") and types.get(src) != "double":
            c = c.cast("double")
        cols.append(c.alias(dst))
    return raw.select(*cols)


def by_snapshot(staged: DataFrame) -> DataFrame:
    """Deal staged rows by market and snapshot, before their outcomes become rows.

    The rows move once, with their outcomes still in one list.  Collapsing
    repeated outcomes and joining them to their snapshot's stats then need no
    further shuffle, and no task collapses more than its share of the outcomes.
    """
    return staged.repartition("market_slug", "data_extracted_at")


def explode_outcomes(staged: DataFrame, *keep: str) -> DataFrame:
    """One row per outcome element, with the columns ``keep``; rows with a NULL or empty list vanish."""
    return (staged
            .select("market_slug", "data_extracted_at", *keep, F.inline("outcomes"))
            .select(
                "market_slug",
                F.col("title").alias("outcome_title"),
                F.col("probability").cast("double").alias("probability"),
                F.col("day_change").cast("double").alias("day_change"),
                "data_extracted_at",
                *keep,
            ))


def market_stats_fact(staged: DataFrame, *keep: str) -> DataFrame:
    """One row per (market, snapshot): each measure's maximum, independently.

    ``keep`` names columns that follow from the time, such as its day.
    """
    return (staged
            .groupBy(*keep, "market_slug", "data_extracted_at")
            .agg(F.max("total_volume").alias("total_volume"),
                 F.max("volume_last_24h").alias("volume_last_24h"),
                 F.max("liquidity").alias("liquidity"))
            .select(*STATS_COLUMNS, *keep))


def outcomes_fact(outcome_rows: DataFrame, *keep: str) -> DataFrame:
    """One row per (market, outcome, snapshot): maximum probability and day change (``keep`` as for the stats)."""
    return (outcome_rows
            .groupBy(*keep, "market_slug", "outcome_title", "data_extracted_at")
            .agg(F.max("probability").alias("probability"),
                 F.max("day_change").alias("day_change"))
            .select(*OUTCOMES_FACT_COLUMNS, *keep))


def latest_market_attributes(staged: DataFrame, *keys: str) -> DataFrame:
    """Per group of ``keys``, the newest row's attributes as one struct ``latest``.

    A ``max`` over a struct led by the timestamp picks the newest row; ties on
    the timestamp are broken by title, URL and categories, so the result is
    deterministic.  It is an aggregate, not a window, so a market holding a
    large share of all rows is combined map-side instead of landing whole in
    one task.
    """
    keys = keys or ("market_slug",)
    latest = F.struct(
        F.col("data_extracted_at"),
        F.col("market_title"),
        F.col("market_url"),
        normalize_categories("categories").alias("categories"),
    )
    return staged.groupBy(*keys).agg(F.max(latest).alias("latest"))


def market_dimension(staged: DataFrame) -> DataFrame:
    """Market dimension: each market's newest row over all history.

    One row per distinct slug value (NULL is one value).  Title, URL and
    categories come together from one row at the newest time; a NULL category
    list becomes an empty array.
    """
    return (latest_market_attributes(staged)
            .select("market_slug", "latest.market_title", "latest.market_url",
                    "latest.categories", "latest.data_extracted_at")
            .select(*DIMENSION_COLUMNS))


def join_market_dimension(outcomes: DataFrame, dimension: DataFrame) -> DataFrame:
    """Left join giving each outcome row its market's current title and categories.

    The slug itself comes from the dimension, so an outcome whose market is
    missing (or whose slug is NULL) gets NULL slug, title and categories.
    """
    o = outcomes.alias("o")
    d = dimension.select("market_slug", "market_title", "categories").alias("d")
    return (o.join(d, F.col("o.market_slug") == F.col("d.market_slug"), "left")
            .select(F.col("d.market_slug").alias("market_slug"),
                    F.col("d.market_title").alias("market_title"),
                    F.when(F.col("d.market_slug").isNotNull(),
                           flatten_categories("d.categories")).alias("categories_list"),
                    F.col("o.outcome_title").alias("outcome_title"),
                    F.col("o.probability").alias("probability"),
                    F.col("o.data_extracted_at").alias("data_extracted_at")))


def join_snapshot_stats(outcomes: DataFrame, stats: DataFrame) -> DataFrame:
    """Left join adding volume and liquidity from exactly the same snapshot."""
    o = outcomes.alias("o")
    s = stats.select("market_slug", "data_extracted_at", "total_volume", "liquidity").alias("s")
    cond = ((F.col("o.market_slug") == F.col("s.market_slug"))
            & (F.col("o.data_extracted_at") == F.col("s.data_extracted_at")))
    return (o.join(s, cond, "left")
            .select(F.col("o.market_slug").alias("market_slug"),
                    F.col("o.outcome_title").alias("outcome_title"),
                    F.col("o.probability").alias("probability"),
                    F.col("o.data_extracted_at").alias("data_extracted_at"),
                    F.col("s.total_volume").alias("total_volume"),
                    F.col("s.liquidity").alias("liquidity")))


def build_mart(outcomes: DataFrame, stats: DataFrame, dimension: DataFrame,
               stats_cover_outcomes: bool = False) -> DataFrame:
    """Dashboard mart: one row per outcomes-fact row.

    The slug join to the dimension is the skew-prone one: one market can
    hold a large share of all outcome rows.  When every outcome's (slug,
    time) has a stats row, as in a full build from the same history
    (``stats_cover_outcomes``), the dimension is joined to the stats fact
    instead, which has at most one row per market and snapshot, and the
    outcome rows take stats and dimension columns in a single join on
    (slug, time), a key without a hot value.  Otherwise the outcome rows
    are joined to each side in turn and adaptive execution broadcasts the
    measured dimension or splits the hot market's partition.
    """
    o = outcomes.alias("o")
    d = dimension.select("market_slug", "market_title", "categories").alias("d")
    if stats_cover_outcomes:
        st = stats.select("market_slug", "data_extracted_at", "total_volume", "liquidity").alias("st")
        sd = (st.join(d, F.col("st.market_slug") == F.col("d.market_slug"), "left")
              .select(F.col("st.market_slug").alias("s_slug"),
                      F.col("st.data_extracted_at").alias("s_time"),
                      F.col("st.total_volume").alias("total_volume"),
                      F.col("st.liquidity").alias("liquidity"),
                      F.col("d.market_slug").alias("d_slug"),
                      F.col("d.market_title").alias("market_title"),
                      F.col("d.categories").alias("categories"))).alias("s")
        joined = o.join(sd, (F.col("o.market_slug") == F.col("s.s_slug"))
                        & (F.col("o.data_extracted_at") == F.col("s.s_time")), "left")
        return joined.select(
            F.col("s.d_slug").alias("market_slug"),
            F.col("s.market_title").alias("market_title"),
            F.when(F.col("s.d_slug").isNotNull(), flatten_categories("s.categories")).alias("categories_list"),
            F.col("o.outcome_title").alias("outcome_title"),
            F.col("o.probability").alias("probability"),
            F.col("s.total_volume").alias("total_volume"),
            F.col("s.liquidity").alias("liquidity"),
            F.col("o.data_extracted_at").alias("data_extracted_at"),
        ).select(*MART_COLUMNS)
    s = stats.select("market_slug", "data_extracted_at", "total_volume", "liquidity").alias("s")
    with_stats = o.join(
        s,
        (F.col("o.market_slug") == F.col("s.market_slug"))
        & (F.col("o.data_extracted_at") == F.col("s.data_extracted_at")),
        "left",
    )
    joined = with_stats.join(d, F.col("o.market_slug") == F.col("d.market_slug"), "left")
    return joined.select(
        F.col("d.market_slug").alias("market_slug"),
        F.col("d.market_title").alias("market_title"),
        F.when(F.col("d.market_slug").isNotNull(), flatten_categories("d.categories"))
        .alias("categories_list"),
        F.col("o.outcome_title").alias("outcome_title"),
        F.col("o.probability").alias("probability"),
        F.col("s.total_volume").alias("total_volume"),
        F.col("s.liquidity").alias("liquidity"),
        F.col("o.data_extracted_at").alias("data_extracted_at"),
    ).select(*MART_COLUMNS)


def build_mart_asof(outcomes: DataFrame, stats: DataFrame, dimension_asof: DataFrame,
                    run_col: str, keep_run: bool = False) -> DataFrame:
    """Mart whose title and categories come from the dimension as of the run
    that wrote each outcome row (``dimension_asof`` is keyed by market and run)."""
    o = outcomes.alias("o")
    s = stats.select("market_slug", "data_extracted_at", "total_volume", "liquidity").alias("s")
    d = dimension_asof.select("market_slug", run_col, "market_title", "categories").alias("d")
    joined = (o.join(s, (F.col("o.market_slug") == F.col("s.market_slug"))
                     & (F.col("o.data_extracted_at") == F.col("s.data_extracted_at")), "left")
              .join(d, (F.col("o.market_slug") == F.col("d.market_slug"))
                    & (F.col(f"o.{run_col}") == F.col(f"d.{run_col}")), "left"))
    return joined.select(
        F.col("d.market_slug").alias("market_slug"),
        F.col("d.market_title").alias("market_title"),
        F.when(F.col("d.market_slug").isNotNull(), flatten_categories("d.categories"))
        .alias("categories_list"),
        F.col("o.outcome_title").alias("outcome_title"),
        F.col("o.probability").alias("probability"),
        F.col("s.total_volume").alias("total_volume"),
        F.col("s.liquidity").alias("liquidity"),
        F.col("o.data_extracted_at").alias("data_extracted_at"),
        *([F.col(f"o.{run_col}").alias(run_col)] if keep_run else []),
    )


def market_performance(raw: DataFrame) -> DataFrame:
    """The whole model chain from raw history to the mart, as one lazy plan."""
    staged = stage_markets(raw)
    return build_mart(outcomes_fact(explode_outcomes(by_snapshot(staged))),
                      market_stats_fact(staged),
                      market_dimension(staged),
                      stats_cover_outcomes=True)


__all__ = [
    "STAGING_COLUMNS",
    "build_mart",
    "build_mart_asof",
    "by_snapshot",
    "explode_outcomes",
    "join_market_dimension",
    "join_snapshot_stats",
    "latest_market_attributes",
    "market_dimension",
    "market_performance",
    "market_stats_fact",
    "outcomes_fact",
    "stage_markets",
]
