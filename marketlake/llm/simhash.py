"""Near-duplicate documents by SimHash fingerprints, found through the anchors of a covering code.

A fingerprint's first 46 bits are read as two words of 23 bits.  The anchors
are all pairs of codewords of the perfect binary Golay code, so every
fingerprint lies within 3 bits of an anchor in each half.  Two fingerprints
that differ in at most two bits have a point between them, one bit from either;
the anchor of that point is within the covering radius of 3 plus one bit of
both.  Each fingerprint is therefore sent to the anchors of all points one bit
around it, about ten of 16 million, and linked ones always meet.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake.llm.components import connected_components
from marketlake.session import new_location
from marketlake.sources.tables import materialize

HALF_BITS = 23
GOLAY_POLYNOMIAL = 0b110001110101
# An anchor with more fingerprints than this is not compared in one task.
ANCHOR_LIMIT = 1024


def text_fingerprint(text: str | None, shingle_words: int = 3) -> int:
    """Unsigned 64-bit SimHash of a text's word shingles; zero for a text without words."""
    words = (text or "").encode().lower().split()  # bytes: ASCII white space and ASCII letters only
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    k = min(shingle_words, len(words))
    starts = np.concatenate(([0], ends[:len(words) - k] + 1)).tolist()
    digest = xxhash.xxh64_digest
    hashes = b"".join([digest(joined[a:b], 42) for a, b in zip(starts, ends[k - 1:].tolist())])
    bits = np.zeros(64, np.int64)
    rows = np.frombuffer(hashes, np.uint8).reshape(-1, 8)
    for at in range(0, len(rows), 65536):
        bits += np.unpackbits(rows[at:at + 65536], axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * bits > len(rows)).tobytes(), "big")


def fingerprints(docs: DataFrame, shingle_words: int = 3, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id`` and signed 64-bit ``fingerprint`` of every row."""
    kind = dict(docs.dtypes)[id_col]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            marks = np.fromiter((text_fingerprint(t.as_py(), shingle_words) for t in batch.column(1)),
                                np.uint64, batch.num_rows)
            yield pa.record_batch([batch.column(0), pa.array(marks.view(np.int64))], names=["doc_id", "fingerprint"])

    return docs.select(id_col, text_col).mapInArrow(run, f"doc_id {kind}, fingerprint long")


def _remainders(words: np.ndarray) -> np.ndarray:
    """Remainder of each 23-bit word by the Golay polynomial; zero for codewords."""
    out = words.copy()
    for bit in range(HALF_BITS - 1, 10, -1):
        out = np.where(out >> bit & 1, out ^ (GOLAY_POLYNOMIAL << (bit - 11)), out)
    return out


def _nearest_codewords() -> np.ndarray:
    """For each remainder, the one pattern of at most 3 bits that leads to the codeword."""
    patterns = np.array([sum(1 << b for b in bits) for k in range(4) for bits in combinations(range(HALF_BITS), k)], np.int64)
    table = np.zeros(2048, np.int64)
    table[_remainders(patterns)] = patterns
    return table


def anchors(marks: np.ndarray, reach: int, table: np.ndarray) -> np.ndarray:
    """Anchors of all points within ``reach`` bits of each fingerprint, one row each, with repeats."""
    flips = np.array([sum(1 << b for b in bits) for k in range(reach + 1)
                      for bits in combinations(range(2 * HALF_BITS), k)], np.int64)
    points = (marks & ((1 << 2 * HALF_BITS) - 1))[:, None] ^ flips[None, :]
    out = np.zeros_like(points)
    for shift in (0, HALF_BITS):
        half = points >> shift & ((1 << HALF_BITS) - 1)
        out |= (half ^ table[_remainders(half)]) << shift
    return out


def _close_pairs(marks: np.ndarray, nodes: np.ndarray, max_distance: int) -> list[tuple]:
    """Links that join all fingerprints within ``max_distance`` bits, at most one for each but the first of a chain."""
    out, left = [], np.arange(len(marks))
    while len(left) > 1:
        # Walk from one fingerprint to all it reaches, each found once.
        reached, left = [left[0]], left[1:]
        while reached and len(left):
            at = reached.pop()
            near = np.bitwise_count((marks[left] ^ marks[at]).view(np.uint64)) <= max_distance
            for i in left[near]:
                out.append((nodes[at], nodes[i]))
                reached.append(i)
            left = left[~near]
    return out


def near_links(nodes: DataFrame, max_distance: int = 2) -> DataFrame:
    """Links ``a``, ``b`` that connect all fingerprints within ``max_distance`` bits of each other.

    ``nodes`` has distinct values in ``fingerprint`` and an id in ``node``.
    Fingerprints that share an anchor are compared there.  The few anchors
    that many similar fingerprints share are left to an exact way without
    comparisons: every fingerprint names all points half the distance around
    it, and fingerprints that name the same point are linked.
    """
    spark, reach, table = nodes.sparkSession, (max_distance + 1) // 2, _nearest_codewords()

    def spread(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at in range(0, len(batch), 8192):
                part = batch.iloc[at:at + 8192]
                found = np.sort(anchors(part["fingerprint"].to_numpy(), reach, table), axis=1)
                new = np.ones(found.shape, bool)
                new[:, 1:] = found[:, 1:] != found[:, :-1]
                row, _ = np.nonzero(new)
                yield pd.DataFrame({"anchor": found[new], "fingerprint": part["fingerprint"].to_numpy()[row],
                                    "node": part["node"].to_numpy()[row]})

    kind = dict(nodes.dtypes)["node"]
    placed = materialize(nodes.mapInPandas(spread, f"anchor long, fingerprint long, node {kind}"),
                         new_location(spark, "anchors"))
    shared = placed.groupBy("anchor").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    met = placed.join(shared, "anchor")

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            links = []
            for marks, ids in zip(batch["marks"], batch["nodes"]):
                links += _close_pairs(np.asarray(marks, np.int64), np.asarray(ids), max_distance)
            yield pd.DataFrame(links, columns=["a", "b"])

    compared = (met.where(F.col("n") <= ANCHOR_LIMIT).groupBy("anchor")
                .agg(F.sort_array(F.collect_list(F.struct("fingerprint", "node"))).alias("all"))
                .select(F.col("all.fingerprint").alias("marks"), F.col("all.node").alias("nodes"))
                .mapInPandas(compare, f"a {kind}, b {kind}"))
    flips = [sum(1 << b for b in bits) for k in range(reach + 1) for bits in combinations(range(64), k)]
    flips = [x - (1 << 64) if x >= 1 << 63 else x for x in flips]
    crowded = (met.where(F.col("n") > ANCHOR_LIMIT).select("fingerprint", "node").distinct()
               .withColumn("flip", F.explode(F.lit(flips).cast("array<bigint>")))
               .withColumn("point", F.col("fingerprint").bitwiseXOR(F.col("flip"))).select("point", "node"))
    if max_distance % 2:  # the point in the middle is nearer to one side, so a shared point doesn't prove a link
        raise ValueError("max_distance must be even")
    middle = crowded.groupBy("point").agg(F.min("node").alias("b"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n")
    return compared.unionByName(crowded.join(middle, "point").select(F.col("node").alias("a"), "b").where("a <> b"))


def near_duplicates(docs: DataFrame, shingle_words: int = 3, max_distance: int = 2,
                    id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Group documents whose SimHash fingerprints differ in at most ``max_distance`` bits, directly or by a chain.

    Returns ``doc_id``, the signed 64-bit ``fingerprint`` and ``component_id``,
    the smallest id of the document's group.  A missing text counts as empty;
    texts without words all have fingerprint zero and are linked like others.
    Every row is returned, repeated ones too; rows without an id get the group
    of their fingerprint, and no id if no other row has one.
    """
    spark = docs.sparkSession
    marks = materialize(fingerprints(docs, shingle_words, id_col, text_col), new_location(spark, "fingerprints"))
    nodes = materialize(marks.groupBy("fingerprint").agg(F.min("doc_id").alias("node")).where("node is not null"),
                        new_location(spark, "distinct-fingerprints"))
    # An id that comes with several texts stands for all of their fingerprints.
    groups = (nodes.join(connected_components(near_links(nodes, max_distance)), "node", "left")
              .select("fingerprint", F.coalesce("root", "node").alias("component_id")))
    return marks.join(groups, "fingerprint", "left").select("doc_id", "fingerprint", "component_id")


def keep_one_of_each(docs: DataFrame, shingle_words: int = 3, max_distance: int = 2) -> DataFrame:
    """Keep one row of each group of near duplicates, that with the smallest ``doc_id``; columns stay as they are.

    Every row is judged by its own text: repeated rows and copies without an id
    leave one (an id goes before none), and an id that comes with several texts
    loses only those that other rows have.
    """
    row = "_row_of_" + "_".join(docs.columns)  # no column has this name
    rows = materialize(docs.withColumn(row, F.monotonically_increasing_id()), new_location(docs.sparkSession, "numbered-documents"))
    groups = near_duplicates(rows, shingle_words, max_distance, id_col=row).select(F.col("doc_id").alias(row), "component_id")
    first = F.min(F.struct(F.col("doc_id").isNull(), F.col("doc_id"), F.col(row).alias("row")))
    kept = rows.select(row, "doc_id").join(groups, row).groupBy("component_id").agg(first.alias("first")).select(F.col("first.row").alias(row))
    return rows.join(kept, row, "left_semi").select(docs.columns)
