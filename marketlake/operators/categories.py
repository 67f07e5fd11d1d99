"""Suggest categories for markets that the feed lists without one, from the words of their titles."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SMOOTHING = 0.1


def main_category(categories: Column) -> Column:
    """The first tag that isn't blank, trimmed and in lower case."""
    tags = F.transform(categories, lambda c: F.lower(F.regexp_replace(c, r"^\s+|\s+$", "")))
    return F.get(F.filter(tags, lambda c: c != ""), F.lit(0))


def current_markets(raw: DataFrame) -> DataFrame:
    """``slug``, ``title`` and main ``category`` of every named market as of its newest snapshot."""
    per_time = (raw.where("slug is not null").groupBy("slug", "extraction_timestamp")
                .agg(F.min("title").alias("title"), F.min(main_category(F.col("categories"))).alias("category")))
    newest = per_time.groupBy("slug").agg(F.max(F.struct("extraction_timestamp", "title", "category")).alias("m"))
    return newest.select("slug", "m.title", "m.category").where("title is not null")


def title_words(markets: DataFrame) -> DataFrame:
    """One row per market and distinct word of its title."""
    words = F.array_distinct(F.filter(F.split(F.lower("title"), r"(?U)[^\w]+"), lambda w: w != ""))
    return markets.select("slug", "category", F.explode(words).alias("word"))


def suggest_categories(known: DataFrame, asked: DataFrame) -> DataFrame:
    """Add ``predicted_category`` to ``asked`` markets, learned from the ``known`` ones (naive Bayes over words).

    Only categories that share a word with the title are compared; a title of
    unknown words gets the most frequent category.  Without known markets there
    are no rows.  Ties go to the first category in order.
    """
    counts = title_words(known).groupBy("word", "category").agg(F.count(F.lit(1)).alias("n"))
    sizes = known.groupBy("category").agg(F.count(F.lit(1)).alias("markets"))
    usual = sizes.agg(F.min(F.struct(-F.col("markets"), "category")).alias("u")).select(F.col("u.category").alias("usual")).where("usual is not null")
    words = title_words(asked).drop("category")
    lengths = words.groupBy("slug").agg(F.count(F.lit(1)).alias("words"))
    # A word that a category lacks counts as the smoothing alone, so only the words it has need a row.
    shared = (words.join(counts, "word").groupBy("slug", "category")
              .agg(F.sum(F.log((F.col("n") + SMOOTHING) / SMOOTHING)).alias("evidence")))
    score = F.log("markets") + F.col("evidence") - F.col("words") * F.log(F.col("markets") + 2 * SMOOTHING)
    best = (shared.join(sizes, "category").join(lengths, "slug")
            .groupBy("slug").agg(F.min(F.struct(-F.round(score, 9), F.col("category"))).alias("b")).select("slug", F.col("b.category").alias("best")))
    return (asked.join(best, "slug", "left").join(F.broadcast(usual))  # a single row
            .withColumn("predicted_category", F.coalesce("best", "usual")).drop("best", "usual"))
