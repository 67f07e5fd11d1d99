"""Training rows for preference learning from pairs of conversations."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from marketlake.llm.numbering import part_starts
from marketlake.session import new_location
from marketlake.sources.tables import materialize

# Turns that one row holds at most; longer conversations continue in further rows.
TURNS_PER_ROW = 256


def render(role: Column, text: Column) -> Column:
    """One turn as text, with its role in front and an end mark; a mark within role or text gets a space, so that it can't open or end a turn."""
    def plain(value: Column) -> Column:
        return F.replace(value, F.lit("<|"), F.lit("< |"))

    return F.concat(F.lit("<|"), plain(F.coalesce(role, F.lit("unknown"))), F.lit("|>\n"), plain(F.coalesce(text, F.lit(""))), F.lit("<|end|>\n"))


def placed_turns(chosen: DataFrame, rejected: DataFrame, id_col: str) -> DataFrame:
    """Both sides' turns by ``id`` and ``place``, their gapless number in the conversation.

    Turns with the same number follow each other by role and text, and take as
    many places as the side with more of them needs.  One sort over all tasks
    orders them, so that no task holds all turns of a conversation.
    """
    def side(rows: DataFrame, is_rejected: bool) -> DataFrame:
        return rows.select(F.col(id_col).alias("id"), F.coalesce(F.col("turn").cast("long"), F.lit(-1)).alias("turn"),
                           F.lit(is_rejected).alias("is_rejected"), F.struct("role", "text").alias("said"),
                           F.monotonically_increasing_id().alias("_spread"))  # parts even equal rows

    spark = chosen.sparkSession
    ordered = (side(chosen, False).union(side(rejected, True)).sort("id", "turn", "is_rejected", "said", "_spread").drop("_spread")
               .withColumn("_row", F.monotonically_increasing_id()))
    rows = materialize(ordered, new_location(spark, "turns")).withColumn("_part", F.shiftright("_row", 33))
    starts = part_starts(rows.groupBy("_part").agg(F.count(F.lit(1)).alias("_n")), "_part", "_n", "_start")
    rows = (rows.join(F.broadcast(starts), "_part")
            .withColumn("_at", F.col("_start") + F.col("_row").bitwiseAND((1 << 33) - 1)).drop("_part", "_start", "_row"))

    def of_side(value: Column) -> tuple[Column, Column]:
        return F.when(~F.col("is_rejected"), value), F.when(F.col("is_rejected"), value)

    at_chosen, at_rejected = of_side(F.col("_at"))
    numbers = (rows.groupBy("id", "turn")
               .agg(F.min(at_chosen).alias("_chosen"), F.min(at_rejected).alias("_rejected"),
                    F.greatest(F.count(at_chosen), F.count(at_rejected)).alias("_n"))
               .withColumn("_block", F.floor(F.col("turn") / TURNS_PER_ROW)))
    blocks = part_starts(numbers.groupBy("id", "_block").agg(F.sum("_n").alias("_n")), "_block", "_n", "_before", within=["id"])
    earlier = W.partitionBy("id", "_block").orderBy("turn").rowsBetween(W.unboundedPreceding, -1)
    numbers = numbers.withColumn("_within", F.coalesce(F.sum("_n").over(earlier), F.lit(0))).alias("n")
    first = (numbers.join(blocks.alias("b"), F.col("n.id").eqNullSafe(F.col("b.id")) & (F.col("n._block") == F.col("b._block")))
             .select(F.col("n.id").alias("id_n"), F.col("turn").alias("turn_n"), "_chosen", "_rejected",
                     (F.col("_before") + F.col("_within")).alias("_first")))
    place = F.col("_first") + F.col("_at") - F.when(F.col("is_rejected"), F.col("_rejected")).otherwise(F.col("_chosen"))
    said_chosen, said_rejected = of_side(F.col("said"))
    return (rows.join(first, F.col("id").eqNullSafe(F.col("id_n")) & (F.col("turn") == F.col("turn_n")))
            .groupBy("id", place.alias("place"))
            .agg(F.first(said_chosen, ignorenulls=True).alias("chosen"), F.first(said_rejected, ignorenulls=True).alias("rejected")))


def format_preferences(chosen: DataFrame, rejected: DataFrame, id_col: str = "conv_id") -> DataFrame:
    """Split pairs of conversations into their common prompt and two masked completions.

    Both tables have ``id_col``, ``turn``, ``role`` and ``text``; a pair shares
    its id.  The prompt is the longest run of equal turns from the start.
    Returns ``id_col``, ``part`` (0, and on for conversations over 256 turns),
    ``prompt`` (rendered once), ``chosen`` and ``rejected``: arrays of
    (``text``, ``trained``) where only the assistant's turns are trained.

    Equal conversations give a prompt and empty completions, and a conversation
    missing on one side an empty prompt.  Every row counts as a turn: those that
    share a number in a conversation are ordered by role and text, and a missing
    turn number sorts first.  Other columns are ignored.
    """
    both = placed_turns(chosen, rejected, id_col)
    same = F.col("chosen").eqNullSafe(F.col("rejected"))
    fork = both.groupBy("id").agg(F.min(F.when(~same, F.col("place"))).alias("fork")).withColumnRenamed("id", "id_f")
    parted = (both.join(fork, F.col("id").eqNullSafe(F.col("id_f"))).drop("id_f")
              .groupBy("id", F.floor(F.col("place") / TURNS_PER_ROW).alias("part"))
              .agg(F.array_sort(F.collect_list(F.struct("place", "chosen", "rejected"))).alias("turns"), F.first("fork").alias("fork")))

    def completion(side: str) -> Column:
        own = F.filter("turns", lambda t: (t["place"] >= F.col("fork")) & t[side].isNotNull())
        return F.transform(own, lambda t: F.struct(render(t[side]["role"], t[side]["text"]).alias("text"),
                                                   F.coalesce(t[side]["role"] == "assistant", F.lit(False)).alias("trained")))

    prompt = F.filter("turns", lambda t: F.col("fork").isNull() | (t["place"] < F.col("fork")))
    empty = F.array().cast("array<struct<text:string,trained:boolean>>")
    return parted.select(F.col("id").alias(id_col), "part",
                         F.array_join(F.transform(prompt, lambda t: render(t["chosen"]["role"], t["chosen"]["text"])), "").alias("prompt"),
                         F.coalesce(completion("chosen"), empty).alias("chosen"),
                         F.coalesce(completion("rejected"), empty).alias("rejected"))
