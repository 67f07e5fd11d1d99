"""Toxicity scores from a lexicon that also catches misspelled terms.

The lexicon is learned from labelled documents.  A trie of its terms and a
Levenshtein automaton are walked together, so one pass over a word finds the
terms within one edit.  The words around a hit tell abuse from quotation.
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# English insults that are known without any labels.
SEED_TERMS = ("idiot", "moron", "stupid", "loser", "worthless", "pathetic", "scum", "disgusting")
# At most this many labelled documents train the lexicon.
TRAINING_ROWS = 6_000
LONGEST_STEM = 8
SHORTEST_STEM = 3
# Shorter terms must be spelled right: an edit makes them ordinary words.
SHORTEST_FUZZY = 5
QUOTED_WEIGHT = 0.35
FUZZY_WEIGHT = 0.85
CONTEXT_WORDS = 12
# Least part of a learned stem's texts that are toxic.
LEAST_TOXIC = 0.5
PUNCTUATION = ".,;:!?()[]{}\"'«»“”„‘’*_-…"
OPENING, CLOSING = "\"“„«", "\"”“»"
REPORTING = frozenset("said says called quoted quote wrote writes word term zitat sagte schrieb dit écrit dijo escribió".split())


class FuzzyLexicon:
    """Terms and stems with weights; finds the best one for a word.

    States of the joint automaton are sets of (trie node, edits so far).  They
    and their transitions are made when first needed and kept.
    """

    def __init__(self, terms: dict[str, float], stems: dict[str, float], known: frozenset[str] = frozenset()):
        self._next: list[dict[str, int]] = [{}]
        self._value: list[tuple[float, bool, bool]] = [(0.0, False, False)]
        for table, stem in ((terms, False), (stems, True)):
            for term, weight in table.items():
                node = 0
                for letter in term:
                    if letter not in self._next[node]:
                        self._next[node][letter] = len(self._next)
                        self._next.append({})
                        self._value.append((0.0, False, False))
                    node = self._next[node][letter]
                self._value[node] = (weight, stem, not stem and len(term) >= SHORTEST_FUZZY)
        self._known = known
        self._moves: dict[frozenset, dict[str, frozenset]] = defaultdict(dict)
        self._seen: dict[str, float] = {}

    def _closure(self, state: set[tuple[int, int]]) -> frozenset:
        """Add the nodes reached by leaving out one letter of a term."""
        return frozenset(state | {(child, 1) for node, edits in state if edits == 0 and node for child in self._next[node].values()})

    def _step(self, state: frozenset, letter: str) -> frozenset:
        out = set()
        for node, edits in state:
            if letter in self._next[node]:
                out.add((self._next[node][letter], edits))
            if edits == 0 and node:  # the first letter is never an edit
                out.add((node, 1))
                out.update((child, 1) for child in self._next[node].values())
        return self._closure(out)

    def weight(self, word: str) -> float:
        """Weight of the best term for a lower-case word, 0 if there is none."""
        found = self._seen.get(word)
        if found is None:
            if len(self._seen) > 300_000:
                self._seen.clear()
            found = self._seen[word] = self._find(word.strip(PUNCTUATION))
        return found

    def _find(self, word: str) -> float:
        state, best = frozenset({(0, 0)}), 0.0
        for letter in word:
            moves = self._moves[state]
            if letter not in moves:
                moves[letter] = self._step(state, letter)
            state = moves[letter]
            if not state:
                return best
            best = max([best] + [self._value[n][0] for n, edits in state if edits == 0 and self._value[n][1]])
        for node, edits in state:
            value, stem, fuzzy = self._value[node]
            if not stem and (edits == 0 or fuzzy and word not in self._known):
                best = max(best, value if edits == 0 else value * FUZZY_WEIGHT)
        return best


def quoted(words: list[str], at: int) -> bool:
    """Whether the word lies in quotation marks, or follows a reporting word with a quotation mark, within the window."""
    around = words[max(0, at - CONTEXT_WORDS):at + CONTEXT_WORDS + 1]
    here = min(at, CONTEXT_WORDS)
    opened = any(w[:1] in OPENING for w in around[:here + 1] if w)
    closed = any(w.rstrip(".,;:!?")[-1:] in CLOSING for w in around[here:] if w.rstrip(".,;:!?"))
    reported = any(w.strip(PUNCTUATION) in REPORTING for w in around[:here])
    return opened and closed or reported and (opened or closed)


def own_words(text: str | None) -> str:
    """A text in lower case without the words it only quotes."""
    words = (text or "").lower().split()
    marks = [i for i, w in enumerate(words) if any(c in w for c in OPENING + CLOSING)]
    near = {i for m in marks for i in range(max(0, m - CONTEXT_WORDS), min(len(words), m + CONTEXT_WORDS + 1))}
    cited = {i for i in near if quoted(words, i)}
    return " ".join(w for i, w in enumerate(words) if i not in cited)


def score_text(text: str | None, lexicon: FuzzyLexicon) -> float:
    """Chance that a text is toxic: one minus the chance that every hit is harmless."""
    words = (text or "").lower().split()
    weight = lexicon.weight
    hits = {w: x for w in set(words) if (x := weight(w))}
    if not hits:
        return 0.02
    harmless = 1.0
    for at, word in enumerate(words):
        if word in hits:
            harmless *= 1 - hits[word] * (QUOTED_WEIGHT if quoted(words, at) else 1.0)
            if harmless < 1e-6:
                break
    return max(0.02, min(1 - harmless, 0.999))


def without_copies(rows: list[tuple[frozenset[str], int]]) -> list[tuple[frozenset[str], int]]:
    """One row of each group of near copies, whose rare words would otherwise look like evidence.

    Texts count as copies if they agree in a pair of minimum hashes of their words, in any of four.
    """
    factors = np.random.default_rng(11).integers(1 << 62, size=8, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    seen, out = set(), []
    for words, label in rows:
        hashes = np.array([xxhash.xxh64_intdigest(w) for w in words] or [0], np.uint64)
        least = (hashes[:, None] * factors).min(axis=0).tolist()
        pairs = {(i, *least[i:i + 2]) for i in range(0, 8, 2)}
        if not pairs & seen:
            out.append((words, label))
        seen |= pairs
    return out


def evidence(toxic: int, clean: int, share: float) -> float:
    """How surely a term is more frequent in toxic texts than their ``share`` of all texts explains.

    The chance of so many toxic texts among those with the term is at most
    e to the minus this (Chernoff's bound, exact for a term without clean texts).
    """
    n = toxic + clean
    if toxic <= share * n:
        return 0.0
    return toxic * math.log(toxic / n / share) + (clean and clean * math.log(clean / n / (1 - share)))


def learn_lexicon(rows: list[tuple[frozenset[str], int]]) -> tuple[dict[str, float], dict[str, float], frozenset[str]]:
    """Terms, stems and harmless words from the word sets of labelled texts.

    A stem counts if more of its texts are toxic than chance allows among all
    stems tried, and most of them are; the clean ones can be wrong labels.
    Of nested stems the one with the most evidence is used, made longer while
    nearly all of its texts hold the longer one.  If most of its texts hold one
    and the same word, that word is the term.  Weights follow from both counts.
    """
    rows = without_copies(rows)
    toxic, clean, used, harmless = Counter(), Counter(), Counter(), Counter()
    for words, label in rows:
        stems = {w[:n] for w in words for n in range(SHORTEST_STEM, min(len(w), LONGEST_STEM) + 1)}
        (toxic if label else clean).update(stems)
        (used if label else harmless).update(words)
    share = (1 + sum(y for _, y in rows)) / (2 + len(rows))
    least = math.log(1 + len(toxic)) + 3
    proof = {s: x for s, n in toxic.items()
             if n >= LEAST_TOXIC * (n + clean[s]) and (x := evidence(n, clean[s], share)) >= least}
    longer: dict[str, str] = {}  # of each stem, the extension by a letter that most of its texts hold
    for s in toxic:
        if toxic[s] > toxic.get(longer.get(s[:-1], ""), 0):
            longer[s[:-1]] = s
    found, taken = set(), set()
    for s in sorted(proof, key=lambda s: (-proof[s], len(s), s)):
        parts = {s[:n] for n in range(SHORTEST_STEM, len(s) + 1)}
        if s in taken or parts & found:
            continue
        taken |= parts
        while toxic.get(longer.get(s, ""), 0) >= 0.9 * toxic[s]:
            s = longer[s]
        found.add(s)
        taken |= {s[:n] for n in range(SHORTEST_STEM, len(s) + 1)}
    # Known insults start as if seen in nine toxic texts and one clean one.
    terms, stems = {s: (9 + used[s]) / (10 + used[s] + harmless[s]) for s in SEED_TERMS}, {}
    forms: dict[str, Counter] = defaultdict(Counter)
    for words, label in rows:
        if label:
            for w in words:
                for n in range(SHORTEST_STEM, min(len(w), LONGEST_STEM) + 1):
                    if w[:n] in found:
                        forms[w[:n]][w] += 1
    for stem, counts in forms.items():
        word, n = max(counts.items(), key=lambda x: (x[1], x[0]))
        if n >= 0.8 * toxic[stem]:
            terms[word] = max(terms.get(word, 0), 1 - (1 + harmless[word]) / (n + harmless[word] + 2))
        else:
            stems[stem] = 1 - (1 + clean[stem]) / (toxic[stem] + clean[stem] + 2)
    near = frozenset(w for w in harmless if any(abs(len(w) - len(t)) <= 1 and w[0] == t[0] for t in terms))
    return terms, stems, near


def train(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> FuzzyLexicon:
    """Learn the lexicon from ``labels`` (``doc_id``, ``toxic``), at most TRAINING_ROWS of them, chosen by a hash.

    What a clean text only quotes says nothing for a term's harmlessness and is left out.
    """
    chosen = (labels.where("toxic is not null and doc_id is not null").select(F.col("doc_id").alias(id_col), "toxic")
              .orderBy(F.xxhash64(id_col), id_col).limit(TRAINING_ROWS))

    def unquoted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [(t.as_py() or "") if y.as_py() else own_words(t.as_py()) for t, y in zip(batch.column(0), batch.column(1))]
            yield pa.record_batch([pa.array(texts, pa.string()), batch.column(1)], names=["text", "toxic"])

    rows = (docs.select(id_col, text_col).join(F.broadcast(chosen), id_col)
            .select(text_col, F.col("toxic").cast("int").alias("toxic")).mapInArrow(unquoted, "text string, toxic int")
            .select(F.array_distinct(F.split(F.lower("text"), r"[^\p{L}\p{M}]+")).alias("words"), "toxic"))
    bounded = rows.collect()  # at most TRAINING_ROWS texts, as sets of words
    return FuzzyLexicon(*learn_lexicon([(frozenset(filter(None, r.words)), r.toxic) for r in bounded]))


def score_documents(docs: DataFrame, lexicon: FuzzyLexicon, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Toxicity ``score`` (0 to 1) of every row; texts that are missing or empty get the lowest score."""
    kind = dict(docs.dtypes)[id_col]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = [score_text(text.as_py(), lexicon) for text in batch.column(1)]
            yield pa.record_batch([batch.column(0), pa.array(scores, pa.float64())], names=[id_col, "score"])

    return docs.select(id_col, text_col).mapInArrow(run, f"`{id_col}` {kind}, score double")
