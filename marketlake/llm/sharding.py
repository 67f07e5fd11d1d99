"""Shards of near-equal size that never split a group of equal texts.

Best-fit decreasing: groups go in from the largest to the smallest, each into
the shard with the least room that still holds it.  Only groups above a fixed
share of the corpus are placed one by one; there can be no more of them than
the inverse of that share.  The many small groups are first bundled by a hash
of their text into a fixed number of bundles, which are placed like groups.
The driver therefore sees a bounded list at any corpus size.
"""

from __future__ import annotations

import random
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake.llm.numbering import with_positions
from marketlake.session import new_location
from marketlake.sources.tables import materialize

# Number of bundles, and at most as many groups placed on their own.
GRAINS = 16384
# Bins are even enough if the emptiest holds this part of an equal share.
LEAST_FILLED = 0.98


class RoomTree:
    """Remaining room of the open bins in a balanced search tree (a treap)."""

    def __init__(self) -> None:
        self._root: tuple | None = None
        self._random = random.Random(7)

    def add(self, room: int, bin_no: int) -> None:
        below, above = self._split(self._root, (room, bin_no))
        self._root = self._merge(self._merge(below, ((room, bin_no), self._random.random(), None, None)), above)

    def take_tightest(self, size: int) -> tuple[int, int] | None:
        """Remove and return the bin with the least room of at least ``size``, or None."""
        below, above = self._split(self._root, (size, -1))
        if above is None:
            self._root = below
            return None
        first = above
        while first[2] is not None:
            first = first[2]
        self._root = self._merge(below, self._without_first(above))
        return first[0]

    def _without_first(self, node):
        key, rank, left, right = node
        return right if left is None else (key, rank, self._without_first(left), right)

    def _split(self, node, key):
        """Two trees: keys below ``key``, and the rest."""
        if node is None:
            return None, None
        own, rank, left, right = node
        if own < key:
            low, high = self._split(right, key)
            return (own, rank, left, low), high
        low, high = self._split(left, key)
        return low, (own, rank, high, right)

    def _merge(self, low, high):
        if low is None or high is None:
            return low or high
        if low[1] > high[1]:
            return low[0], low[1], low[2], self._merge(low[3], high)
        return high[0], high[1], self._merge(low, high[2]), high[3]


def best_fit_decreasing(sizes: Iterable[int], capacity: int) -> tuple[list[int], int]:
    """Bin of each size in the given order, which must be descending, and the number of bins opened."""
    rooms, bins, opened = RoomTree(), [], 0
    for size in sizes:
        found = rooms.take_tightest(size)
        if found is None:
            found, opened = (capacity, opened), opened + 1
        rooms.add(found[0] - size, found[1])
        bins.append(found[1])
    return bins, opened


def tightest_fit(falling: Sequence[int], bins: int) -> list[int]:
    """Bin of each size, with the smallest capacity at which best-fit decreasing needs at most ``bins`` bins."""
    total = sum(falling)
    low = max([-(-total // bins), *falling[:1]])
    best, step = None, max(1, total // (bins * 2000))
    high = low
    while best is None:
        placed, opened = best_fit_decreasing(falling, high)
        if opened <= bins:
            best = placed
        else:
            low, high = high + 1, high + step
            step *= 2
    while high - low > total // (bins * 2000):
        middle = (low + high) // 2
        placed, opened = best_fit_decreasing(falling, middle)
        if opened <= bins:
            best, high = placed, middle
        else:
            low = middle + 1
    return best


def fill_bins(sizes: Sequence[int], bins: int) -> list[int]:
    """Bin of each size, with the bins as equal as the sizes allow.

    A size above an equal share gets a bin of its own, and the others share the
    remaining bins.  Where large sizes force a capacity that leaves some bins
    rather empty, the fullest bin is closed and the rest are placed anew.
    """
    out = [0] * len(sizes)
    left = sorted(range(len(sizes)), key=lambda i: -sizes[i])
    while left:
        total = sum(sizes[i] for i in left)
        if sizes[left[0]] * bins > total:
            closed = {left[0]}
        else:
            placed, loads = tightest_fit([sizes[i] for i in left], bins), [0] * bins
            for i, b in zip(left, placed):
                out[i] = b
                loads[b] += sizes[i]
            if min(loads) * bins >= LEAST_FILLED * total:
                break
            fullest = loads.index(max(loads))
            closed = {i for i, b in zip(left, placed) if b == fullest}
        bins -= 1
        for i in closed:
            out[i] = bins
        left = [i for i in left if i not in closed]
    return out


def shard_documents(docs: DataFrame, shards: int = 16, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Place every row into one of ``shards`` shards of near-equal bytes; equal texts share a shard.

    Returns ``id_col``, ``size`` (UTF-8 bytes plus one), ``text_crc32``,
    ``shard`` and ``slot`` (gapless from 0 in each shard).  A missing text
    counts as an empty one.  Every input row gets a row, also repeated rows and
    rows without an id; an empty table gives an empty result.  A group larger
    than an equal share gets a shard of its own, and the rest share what is left.
    """
    spark = docs.sparkSession
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = materialize(
        docs.select(F.col(id_col), (F.octet_length(text) + 1).cast("long").alias("size"),
                    F.crc32(text.cast("binary")).alias("text_crc32"), F.unhex(F.md5(text)).alias("_text_key"),
                    F.monotonically_increasing_id().alias("_row")),
        new_location(spark, "shard-rows"))
    groups = rows.groupBy("_text_key").agg(F.sum("size").alias("_bytes"))
    total = rows.agg(F.sum("size")).first()[0] or 0
    bundle = F.pmod(F.xxhash64("_text_key"), F.lit(GRAINS)).cast("int")
    large = groups.where(F.col("_bytes") * GRAINS > total)
    own = [(bytes(k), int(n)) for k, n in large.collect()]  # fewer than GRAINS rows: their sizes add up to the total at most
    small = (groups.where(F.col("_bytes") * GRAINS <= total).groupBy(bundle.alias("_bundle"))
             .agg(F.sum("_bytes").alias("_bytes")))
    bundles = [(int(b), int(n)) for b, n in small.collect()]  # at most GRAINS rows
    placed = fill_bins([n for _, n in own] + [n for _, n in bundles], shards) if own or bundles else []
    own_shards = spark.createDataFrame([(bytearray(k), s) for (k, _), s in zip(own, placed)],
                                       "_text_key binary, _own int")
    bundle_shards = spark.createDataFrame([(b, s) for (b, _), s in zip(bundles, placed[len(own):])],
                                          "_bundle int, _shared int")
    sharded = (rows.withColumn("_bundle", bundle)
               .join(F.broadcast(own_shards), "_text_key", "left")
               .join(F.broadcast(bundle_shards), "_bundle", "left")
               .select(id_col, "size", "text_crc32", F.coalesce("_own", "_shared").alias("shard"), "_row"))
    return with_positions(sharded, "shard", "_row", "slot").drop("_row")
