"""Collocations against plain counting; all texts are made up."""

import random
import re
from collections import Counter

import pytest

from marketlake.llm import collocations as C


def brute_force(rows, least, most):
    counts, totals = Counter(), Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        for piece in re.split("[.,;:!?\x0a-\x0d]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall("[^\x20\x09]+", piece)
            totals[lang] += len(words)
            counts.update((lang, tuple(words[i:i + k])) for k in (1, 2, 3) for i in range(len(words) - k + 1))
    out = {}
    frequent = {key: a for key, a in counts.items() if a >= least and len(key[1]) > 1}
    for (lang, words), a in frequent.items():
        score, k = min((1_000_000 * a * a // (counts[lang, words[:k]] * counts[lang, words[k:]]), k) for k in range(1, len(words)))
        if any(100 * b >= 50 * a for (other, longer), b in frequent.items() if other == lang and len(longer) == 3 and len(words) == 2 and words in (longer[:2], longer[1:])):
            continue
        out.setdefault(lang, []).append((-score, -a, " ".join(words).encode(), counts[lang, words[:k]], counts[lang, words[k:]]))
    return sorted((lang, rank, phrase.decode(), -a, left, right, totals[lang], -score) for lang, found in out.items()
                  for rank, (score, a, phrase, left, right) in enumerate(sorted(found)[:most], 1))


@pytest.mark.parametrize(("every", "most"), [(64, 2000), (3, 2000), (1, 15)])
def test_phrases_equal_plain_counts(spark, every, most):
    r = random.Random(4)
    vocabulary = ["new", "York", "city", "the", "of", "é", "Ö", "x-1", "#", "\xa0", "\x1c"]
    rows = [(r.choice(["en", "de", None, ""]), "".join(r.choice(vocabulary) + r.choice([" ", " ", " ", "  ", "\t", ", ", "\n", ". "])
                                                       for _ in range(r.randint(0, 60)))) for _ in range(120)]
    rows += rows[:40] + [("en", None), ("en", ""), (None, " .. "), ("fr", "a " * 5000), ("fr", "b" * 4000), ("en", "New York"), ("en", "new york city")]
    docs = spark.createDataFrame([(lang, text, 1, "x") for lang, text in rows], "lang string, text string, n int, phrase string").repartition(3)
    assert sorted(tuple(x) for x in C.collocations(docs, most=most, pairs_per_chunk=every).collect()) == brute_force(rows, 10, most)
    assert C.collocations(docs.where("false")).count() == 0
