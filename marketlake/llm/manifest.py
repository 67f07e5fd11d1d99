"""A Merkle tree over a table: one digest per row, 16 nodes to a parent, a subtree per source and one over all sources.

The tree is stored in aligned blocks of 4,096 nodes and their ancestors.  Inside
a block the nodes lie in van Emde Boas order: the tree is cut at half its
height, the top half comes first, then every subtree below it, each laid out
the same way.  A path from leaf to root thus crosses few stretches of memory,
whatever their size, and addresses follow from depth and position alone.  The
roots of the blocks are the leaves of the next layer, until one root is left.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from hashlib import sha256

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlake.llm.numbering import with_positions
from marketlake.session import new_location
from marketlake.sources.tables import materialize

FAN_OUT = 16
BLOCK_HEIGHT = 3
DIGEST = 32


def hashed(*hex_digests: str) -> str:
    return sha256("".join(hex_digests).encode()).hexdigest()


def tree_size(levels: int) -> int:
    return (FAN_OUT ** levels - 1) // (FAN_OUT - 1)


def address(levels: int, depth: int, position: np.ndarray) -> np.ndarray:
    """Places of nodes, given by depth below the root and position at that depth, in a tree of ``levels`` levels."""
    if levels == 1:
        return np.zeros_like(position)
    top = levels // 2
    if depth < top:
        return address(top, depth, position)
    below = FAN_OUT ** (depth - top)
    return tree_size(top) + position // below * tree_size(levels - top) + address(levels - top, depth - top, position % below)


def block_height(leaves: int, only: bool, full: int) -> int:
    """Levels above the leaves: a tree's only block ends at its root, others at the ``full`` height."""
    height = 0
    while only and FAN_OUT ** height < leaves:
        height += 1
    return height if only else full


def build_block(leaves: list[str], only: bool, full: int = BLOCK_HEIGHT) -> bytes:
    """All digests of a block in van Emde Boas order; places without a node are zero."""
    height = block_height(len(leaves), only, full)
    nodes, level = np.zeros((tree_size(height + 1), DIGEST), np.uint8), leaves
    for depth in range(height, -1, -1):
        nodes[address(height + 1, depth, np.arange(len(level)))] = np.frombuffer(bytes.fromhex("".join(level)), np.uint8).reshape(-1, DIGEST)
        level = [hashed(*level[i:i + FAN_OUT]) for i in range(0, len(level), FAN_OUT)]
    return nodes.tobytes()


def sibling_runs(nodes: bytes, leaves: int, only: bool, full: int = BLOCK_HEIGHT) -> list[list[str]]:
    """For every level from the leaves up, the joined hex digests of each run of nodes with one parent."""
    height, table, out = block_height(leaves, only, full), np.frombuffer(nodes, np.uint8).reshape(-1, DIGEST), []
    for depth in range(height, 0, -1):
        text = table[address(height + 1, depth, np.arange(leaves))].tobytes().hex()
        step = 2 * DIGEST * FAN_OUT
        out.append([text[i:i + step] for i in range(0, len(text), step)])
        leaves = -(-leaves // FAN_OUT)
    return out


def path_of(runs: list[list[str]], position: int) -> list[tuple[str, str]]:
    """What stands before and after a leaf's ancestor among its siblings, level by level."""
    out = []
    for level in runs:
        at = position % FAN_OUT * 2 * DIGEST
        run = level[position // FAN_OUT]
        out.append((run[:at], run[at + 2 * DIGEST:]))
        position //= FAN_OUT
    return out


def fold(digest: str, path: list[tuple[str, str]]) -> str:
    """The root that follows from a leaf and its siblings."""
    for before, after in path:
        digest = hashed(before, digest, after)
    return digest


class Forest:
    """Stored layers of blocks, one tree per ``tree`` value; ``layers[-1]`` holds the block of every root."""

    def __init__(self, leaves: DataFrame, name: str, height: int = BLOCK_HEIGHT):
        """``leaves`` has ``tree``, ``position`` (gapless from 0) and ``digest``."""
        spark, self.layers, self.height = leaves.sparkSession, [], height
        width = FAN_OUT ** height
        while True:
            only = leaves.groupBy("tree").agg((F.max("position") < width).alias("only"))
            members = F.transform(F.array_sort(F.collect_list(F.struct("position", "digest"))), lambda m: m["digest"])
            grouped = leaves.groupBy("tree", F.floor(F.col("position") / width).alias("block")).agg(members.alias("leaves"))
            grouped = grouped.join(only, "tree")

            def build(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
                for batch in batches:
                    nodes = [build_block(list(x), only, height) for x, only in zip(batch["leaves"], batch["only"])]
                    yield pd.DataFrame({"tree": batch["tree"], "block": batch["block"], "n": batch["leaves"].map(len), "only": batch["only"],
                                        "nodes": nodes, "root": [x[:DIGEST].hex() for x in nodes]})

            self.layers.append(materialize(grouped.mapInPandas(build, "tree string, block long, n long, only boolean, nodes binary, root string"),
                                           new_location(spark, name)))
            leaves = self.layers[-1].where("not only").select("tree", F.col("block").alias("position"), F.col("root").alias("digest"))
            if leaves.isEmpty():
                break

    def roots(self) -> DataFrame:
        """``tree`` and its ``root``."""
        out = self.layers[0]
        for layer in self.layers[1:]:
            out = out.where("only").select("tree", "root", "only").unionByName(layer.select("tree", "root", "only"))
        return out.where("only").select("tree", "root")

    def upper_paths(self, above: DataFrame) -> DataFrame:
        """Every block of the lowest layer with ``above``, the siblings from its root to the top.

        ``above`` gives the siblings above the root of each ``tree``.
        """
        blocks = None
        for layer in reversed(self.layers):
            top = layer.where("only").join(above, "tree")
            blocks = top if blocks is None else top.unionByName(layer.where("not only").join(self.paths_below(blocks), ["tree", "block"]))
        return blocks

    def paths_below(self, blocks: DataFrame) -> DataFrame:
        """For the leaves of ``blocks``, as blocks of the layer below, all siblings from there to the top."""
        height = self.height

        def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                for r in batch.itertuples():
                    runs, above = sibling_runs(r.nodes, r.n, r.only, height), [tuple(x.values()) for x in r.above]
                    paths = [[dict(before=a, after=b) for a, b in path_of(runs, i) + above] for i in range(r.n)]
                    yield pd.DataFrame({"tree": r.tree, "block": np.arange(r.n) + r.block * FAN_OUT ** height, "above": paths})

        return blocks.mapInPandas(run, "tree string, block long, above array<struct<before:string,after:string>>")


def field(value: Column) -> Column:
    """A value with its length in bytes in front, so that fields can't run into each other; ``-`` for none."""
    text = value.cast("string")
    return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))


def build_manifest(rows: DataFrame, fields: list[str], changed: Callable[[DataFrame], DataFrame] | None = None,
                   source_col: str = "source", id_col: str = "doc_id", height: int = BLOCK_HEIGHT) -> DataFrame:
    """Digests of all rows in one tree, with a proof for each row.

    A row's ``leaf`` covers ``fields`` in their order.  Rows of a source are
    ordered by id (none first), equal ids by digest; sources by name (none
    first).  Returns ``id_col``, ``leaf``, ``subroot`` (of the source), ``root``,
    ``proof_sha256`` (of the row's siblings from leaf to root) and
    ``folded_root``, what follows from these siblings and the row as it is
    now: ``changed`` turns the rows into their present state, keeping their
    number and order, and by default they are as they were.  ``verified`` tells
    whether that equals ``root``.  Blocks of the stored tree span ``height``
    levels above their leaves.  An empty table has no rows.
    """
    spark = rows.sparkSession
    leaf = F.sha2(F.concat(*[field(F.col(c)) for c in fields]), 256)
    # Present fields stand beside the old ones, so that each row meets itself.
    now = rows.withColumn("_leaf", leaf)
    now = (changed(now) if changed else now).withColumn("_now", leaf)
    name = F.coalesce(F.concat(F.lit("="), F.col(source_col)), F.lit(""))  # no source sorts before the empty name
    slim = now.select(name.alias("tree"), F.col(id_col).alias("id"), F.col("_leaf").alias("leaf"), F.col("_now").alias("now"))
    ordered = materialize(slim.repartitionByRange("tree", "id", "leaf").sortWithinPartitions("tree", "id", "leaf")
                          .withColumn("_row", F.monotonically_increasing_id()), new_location(spark, "leaves"))
    leaves = materialize(with_positions(ordered, "tree", "_row", "position"), new_location(spark, "numbered-leaves"))
    forest = Forest(leaves.select("tree", "position", F.col("leaf").alias("digest")), "tree-blocks", height)
    subroots = materialize(forest.roots().repartitionByRange("tree").sortWithinPartitions("tree")
                           .withColumn("_row", F.monotonically_increasing_id()).withColumn("all", F.lit("")), new_location(spark, "subroots"))
    subroots = materialize(with_positions(subroots, "all", "_row", "position"), new_location(spark, "numbered-subroots"))
    crown = Forest(subroots.select(F.col("all").alias("tree"), "position", F.col("root").alias("digest")), "crown-blocks", height)
    nothing = F.array().cast("array<struct<before:string,after:string>>")
    paths = crown.paths_below(crown.upper_paths(crown.roots().select("tree", nothing.alias("above"))))
    above = (subroots.join(paths.select(F.col("block").alias("position"), "above"), "position")
             .join(crown.roots().select(F.col("tree").alias("all"), F.col("root").alias("top")), "all")
             .select("tree", "above", F.col("root").alias("subroot"), "top"))
    blocks = forest.upper_paths(above.select("tree", "above")).join(above.drop("above"), "tree")
    members = (leaves.groupBy("tree", F.floor(F.col("position") / FAN_OUT ** height).alias("block"))
               .agg(F.array_sort(F.collect_list(F.struct("position", "id", "leaf", "now"))).alias("rows")))

    def prove(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for r in batch.itertuples():
                runs, above = sibling_runs(r.nodes, r.n, r.only, height), [tuple(x.values()) for x in r.above]
                out = []
                for i, row in enumerate(r.rows):
                    path = path_of(runs, i) + above
                    out.append((row["id"], row["leaf"], r.subroot, r.top, hashed(*[x for pair in path for x in pair]), fold(row["now"], path)))
                yield pd.DataFrame(out, columns=["id", "leaf", "subroot", "root", "proof_sha256", "folded_root"], dtype=object)

    kind = dict(leaves.dtypes)["id"]
    return (members.join(blocks, ["tree", "block"])
            .mapInPandas(prove, f"id {kind}, leaf string, subroot string, root string, proof_sha256 string, folded_root string")
            .withColumn("verified", F.col("folded_root") == F.col("root")).withColumnRenamed("id", id_col))
