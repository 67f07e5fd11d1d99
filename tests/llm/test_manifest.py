"""The Merkle tree against plain recursion; all rows are made up."""

import random
from hashlib import sha256

import numpy as np
import pytest
from pyspark.sql import functions as F

from marketlake.llm import manifest as M


def H(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def climb(nodes, at):
    """Root of ``nodes`` and the siblings of the node at ``at`` on the way up."""
    path = []
    while len(nodes) > 1:
        run = nodes[at // 16 * 16:at // 16 * 16 + 16]
        path.append((run[:at % 16], run[at % 16 + 1:]))
        nodes, at = [H(*nodes[i:i + 16]) for i in range(0, len(nodes), 16)], at // 16
    return nodes[0], path


def leaf_of(*values):
    return H(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in values])


def brute_force(rows, change):
    sources = sorted({s for _, s, _ in rows}, key=lambda s: (s is not None, (s or "").encode()))
    leaves = {s: sorted((-1 if i is None else i, leaf_of(i, s, t), leaf_of(i, s, change(i, t))) for i, x, t in rows if x == s) for s in sources}
    subroots = [climb([x[1] for x in leaves[s]], 0)[0] for s in sources]
    out = []
    for number, s in enumerate(sources):
        root, upper = climb(subroots, number)
        for at, (i, leaf, now) in enumerate(leaves[s]):
            path = climb([x[1] for x in leaves[s]], at)[1] + upper
            for before, after in path:
                now = H(*before, now, *after)
            out.append((i, leaf, subroots[number], root, H(*[x for pair in path for side in pair for x in side]), now, now == root))
    return sorted(out)


@pytest.mark.parametrize("levels", range(1, 5))
def test_every_node_has_its_own_place(levels):
    places = [M.address(levels, d, np.arange(16 ** d)) for d in range(levels)]
    assert sorted(np.concatenate(places).tolist()) == list(range(M.tree_size(levels))) and places[0].tolist() == [0]


@pytest.mark.parametrize("height", [3, 1])
def test_manifest_equals_plain_recursion(spark, height):
    """With blocks of 16 leaves the trees take several layers."""
    r = random.Random(3)
    rows = [(i, r.choice(["a", "a", "a", "B", "é"]), r.choice([None, "", "Text", "long Text é " * 50])) for i in range(700)]
    rows += [(1000 + i, f"s{i}", "One") for i in range(20)] + [(2000, None, "x"), (2001, "", "y"), (2002, "", None), (5, "a", "again"), (5, "a", "again"), (None, "a", "X")]
    frame = spark.createDataFrame([(*row, 1, "z") for row in rows], "doc_id long, source string, text string, position int, leaf string").repartition(4)
    lower = F.when(F.col("doc_id") % 5 == 0, F.lower("text")).otherwise(F.col("text"))
    found = M.build_manifest(frame, ["doc_id", "source", "text"], lambda d: d.withColumn("text", lower), height=height).collect()
    expected = brute_force(rows, lambda i, t: t.lower() if t is not None and i is not None and i % 5 == 0 else t)
    assert sorted((-1 if x[0] is None else x[0], *x[1:]) for x in found) == expected
    assert M.build_manifest(frame.where("false"), ["doc_id"]).count() == 0
