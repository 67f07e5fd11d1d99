"""Removal of repeated passages against a comparison of all windows; all texts are made up."""

import hashlib
import random
import re

import pytest

from marketlake.llm import repeats

WORD = re.compile("[^\x20\x09-\x0D]+")


def brute_force(rows, n):
    """(id, words, words removed, text left) by a table of all windows."""
    first = {}
    for i, text in rows:
        words = WORD.findall(text or "")
        for at in range(len(words) - n + 1) if i is not None else ():
            key = tuple(words[at:at + n])
            first[key] = min(first.get(key, i), i)
    out = []
    for i, text in rows:
        words = WORD.findall(text or "")
        gone = {at + k for at in range(len(words) - n + 1) if i is not None and first[tuple(words[at:at + n])] < i for k in range(n)}
        out.append((i, len(words), len(gone), " ".join(w for k, w in enumerate(words) if k not in gone)))
    return out


def made_up_corpus(seed=1):
    r = random.Random(seed)

    def prose(n):
        return " ".join("".join(r.choice("aeiouénrst") for _ in range(r.randint(1, 4))) for _ in range(n))

    passage, article = prose(14), prose(70).split()
    rows = [(i, f"{prose(r.randint(0, 30))} \n{passage}\t{prose(5)}") for i in range(25)]
    for i in range(25, 60):  # near copies with a few words changed
        copy = list(article)
        for _ in range(i % 4):
            copy[r.randrange(len(copy))] = prose(1)
        rows.append((i, " ".join(copy)))
    rows += [(60, " ".join(article)), (61, "a b " * 40), (62, "b a " * 40), (63, None), (64, ""), (65, " \n "), (66, "ß" * 3000),
             (67, prose(3000) + " " + passage), (30, rows[3][1]), (30, rows[3][1]), (None, passage), (None, passage), (-1, passage + " x")]
    r.shuffle(rows)
    return rows


@pytest.mark.parametrize(("limit", "n"), [(2048, 10), (2, 10), (2048, 13), (2048, 3)])
def test_repeats_equal_a_comparison_of_all_windows(spark, monkeypatch, limit, n):
    monkeypatch.setattr(repeats, "SUBTREE_PASSAGES", limit)
    rows = made_up_corpus()
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in rows], "doc_id long, text string, key string, n_words int").repartition(3)
    found = sorted(((r.doc_id, r.n_words, r.n_removed, r.kept_sha256, r.text) for r in repeats.remove_repeats(docs, n).collect()), key=str)
    expected = sorted(((i, w, g, hashlib.sha256(t.encode()).hexdigest(), t if g else None) for i, w, g, t in brute_force(rows, n)), key=str)
    assert found == expected


def test_repeats_of_an_empty_table(spark):
    assert repeats.remove_repeats(spark.createDataFrame([], "doc_id string, text string")).count() == 0
