"""Phrases whose words stand together more often than chance explains, per language.

Texts are parsed into chunks that end at certain pairs of words, chosen by a
hash of the pair, and the next chunk starts with the same pair.  Copied text
falls into the same chunks wherever it stands, so phrases are counted once in
every distinct chunk, times the chunk's frequency.  Phrases within the shared
pair count for the chunk before it only.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from marketlake.llm.wordstream import Words, byte_table, mixed, run_hashes, text_slices
from marketlake.session import new_location
from marketlake.sources.tables import materialize

STOPS = b".,;:!?\n\v\f\r"
GAPS = byte_table(b" \t" + STOPS)
# One word pair in so many ends a chunk.
PAIRS_PER_CHUNK = 64
# Size of the table that marks frequent phrases, whatever the size of the corpus: 16 MB.
MARK_BITS = 27
_BLOCK_BITS = 15


def _sentences(words: Words) -> np.ndarray:
    """A number for each word that changes with the text and at every stop."""
    stops = np.concatenate((np.zeros(1, np.int64), np.cumsum(byte_table(STOPS)[words.data])))
    return stops[words.starts] + words.texts()


def chunk_texts(docs: DataFrame, pairs_per_chunk: int = PAIRS_PER_CHUNK) -> DataFrame:
    """Cut texts into overlapping chunks: ``joined`` if the first two words belong to the chunk before, too.

    ``docs`` has the language and the text.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pc.replace_substring_regex(pc.ascii_lower(batch.column(1)), "[ \t]+", " ")
            for a, b, words in text_slices(texts, GAPS):
                sentence, pairs = _sentences(words), run_hashes(words.hashes(), 2)
                ends = np.flatnonzero((pairs % np.uint64(pairs_per_chunk) == 0) & (sentence[1:] == sentence[:-1])) if len(pairs) else np.zeros(0, np.int64)
                filled = np.flatnonzero(np.diff(words.first))
                begin = np.sort(np.concatenate((words.first[filled], ends)), kind="stable")
                joined = np.ones(len(begin), bool)
                joined[np.searchsorted(begin, words.first[filled])] = False
                text = words.texts()[begin]
                last = words.first[text + 1] - 1
                follows = np.append(text[1:] == text[:-1], False) if len(begin) else np.zeros(0, bool)
                last[follows] = begin[1:][follows[:-1]] + 1
                data = words.data.tobytes()
                chunks = [data[s:e] for s, e in zip(words.starts[begin].tolist(), words.ends[last].tolist())]
                yield pa.record_batch([batch.column(0).take(pa.array(text + a)), pa.array(joined), pa.array(chunks, pa.binary()).cast(pa.string()),
                                       pa.array(last - begin + 1 - 2 * joined, pa.int64())], names=["lang", "joined", "chunk", "new_words"])

    return docs.mapInArrow(run, "lang string, joined boolean, chunk string, new_words long")


def phrase_keys(words: Words, length: int, salt: np.ndarray, joined: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For the ``length`` words from each word on: a hash, salted by language, and whether they are a phrase that counts here."""
    found, sentence, text = run_hashes(hashes, length), _sentences(words), words.texts()
    n = len(found)
    text, place = text[:n], np.arange(n) - words.first[text[:n]]
    return mixed(found ^ salt[text]), (sentence[:n] == sentence[length - 1:]) & ~(joined[text] & (place + length <= 2))


def _summed(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct keys, where each stands first, and the sum of its counts."""
    order = np.argsort(keys, kind="stable")
    ordered = keys[order]
    new = np.flatnonzero(np.append(True, ordered[1:] != ordered[:-1])) if len(keys) else np.zeros(0, np.int64)
    return ordered[new], order[new], np.add.reduceat(counts[order], new) if len(keys) else counts


def _slices(batch: pa.RecordBatch) -> Iterator[tuple]:
    """Words, hashes and attributes of the chunks in a batch of (salt, joined, chunk, n, ...)."""
    salt, joined, count = (batch.column(i).to_numpy(zero_copy_only=False) for i in (0, 1, 3))
    for a, b, words in text_slices(batch.column(2), GAPS):
        yield a, words, words.hashes(), salt[a:b].view(np.uint64), joined[a:b], count[a:b]


def frequent_marks(chunks: DataFrame, longest: int, least: int) -> np.ndarray:
    """A table of bits in which every phrase of fewer than ``longest`` words with ``least`` occurrences has its bit set.

    Other phrases may share a bit; they are counted in vain and dropped later.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0

        def merged() -> pa.RecordBatch:
            keys, _, counts = _summed(*map(np.concatenate, zip(*held)))
            return pa.record_batch([pa.array(keys.view(np.int64)), pa.array(counts)], names=["key", "n"])

        for batch in batches:
            for _, words, hashes, salt, joined, count in _slices(batch):
                text = words.texts()
                for length in range(1, longest):
                    keys, valid = phrase_keys(words, length, salt, joined, hashes)
                    keys, _, counts = _summed(keys[valid], count[text[:len(valid)][valid]])
                    held.append((keys, counts))
                    size += len(keys)
                if size > 4_000_000:
                    yield merged()
                    held, size = [], 0
        if held:
            yield merged()

    slot = F.shiftrightunsigned("key", 64 - MARK_BITS)
    blocks = (chunks.mapInArrow(run, "key long, n long").groupBy("key").agg(F.sum("n").alias("n")).where(F.col("n") >= least)
              .groupBy(F.shiftright(slot, _BLOCK_BITS).alias("block"))
              .agg(F.bitmap_construct_agg(slot.bitwiseAND((1 << _BLOCK_BITS) - 1)).alias("bits")).collect())
    marks = np.zeros((1 << MARK_BITS - _BLOCK_BITS, 1 << _BLOCK_BITS - 3), np.uint8)
    for r in blocks:
        marks[r.block] = np.frombuffer(r.bits, np.uint8)
    return marks.ravel()


def phrase_counts(chunks: DataFrame, marks: np.ndarray, longest: int, least: int) -> DataFrame:
    """``lang``, ``phrase``, ``words`` (its length) and ``a``, the occurrences, of all phrases with at least ``least``."""
    shared = chunks.sparkSession.sparkContext.broadcast(marks)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = shared.value
        for batch in batches:
            for first, words, hashes, salt, joined, count in _slices(batch):
                text, data, shorter = words.texts(), words.data.tobytes(), None
                for length in range(1, longest + 1):
                    keys, valid = phrase_keys(words, length, salt, joined, hashes)
                    if length < longest:
                        slot = keys >> np.uint64(64 - MARK_BITS)
                        marked = (bits[slot >> np.uint64(3)] >> (slot & np.uint64(7)).astype(np.uint8) & 1).astype(bool)
                        valid, shorter = valid & marked, marked
                    else:  # a phrase is no more frequent than the two within it
                        valid = valid & shorter[:-1] & shorter[1:] if longest > 1 else valid
                    at = np.flatnonzero(valid)
                    _, where, counts = _summed(keys[at], count[text[at]])
                    at = at[where]
                    found = [data[s:e] for s, e in zip(words.starts[at].tolist(), words.ends[at + length - 1].tolist())]
                    yield pa.record_batch([batch.column(4).take(pa.array(text[at] + first)), pa.array(found, pa.binary()).cast(pa.string()),
                                           pa.array(np.full(len(at), length, np.int32)), pa.array(counts)], names=["lang", "phrase", "words", "a"])

    return (chunks.mapInArrow(run, "lang string, phrase string, words int, a long")
            .groupBy("lang", "phrase", "words").agg(F.sum("a").alias("a")).where(F.col("a") >= least))


def _words(phrase: Column, start: int, length: Column | int) -> Column:
    return F.array_join(F.slice(F.split(phrase, " "), start, length), " ")


def collocations(docs: DataFrame, longest: int = 3, least: int = 10, absorbed: float = 0.5, most: int = 2000,
                 lang_col: str = "lang", text_col: str = "text", pairs_per_chunk: int = PAIRS_PER_CHUNK) -> DataFrame:
    """The ``most`` best phrases of two to ``longest`` words in each language.

    Words are lower-cased (A to Z) and separated by spaces and tabs; a phrase
    doesn't cross punctuation or line ends.  A phrase with ``a`` occurrences is
    cut where ``a * a / (l * r)`` is lowest, ``l`` and ``r`` being the
    occurrences of both parts; ``score`` is that value in millionths, rounded
    down.  Phrases need ``least`` occurrences, and are dropped if a longer one
    makes up the share ``absorbed`` of them.  Returns ``lang`` (``und`` for
    none), ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n`` (all words of the
    language) and ``score``; ties go to the more frequent phrase, then by bytes.
    Missing texts hold no words; other columns are ignored.  The size of the
    chunks changes the speed alone.
    """
    spark = docs.sparkSession
    texts = docs.select(F.coalesce(F.col(lang_col), F.lit("und")).alias("lang"), F.col(text_col))
    parsed = materialize(chunk_texts(texts, pairs_per_chunk).groupBy("lang", "joined", "chunk").agg(F.count(F.lit(1)).alias("n"), F.first("new_words").alias("new_words")),
                         new_location(spark, "chunks"))
    totals = parsed.groupBy("lang").agg(F.sum(F.col("n") * F.col("new_words")).alias("n"))
    chunks = parsed.select(F.xxhash64("lang").alias("salt"), "joined", "chunk", "n", "lang")
    counts = materialize(phrase_counts(chunks, frequent_marks(chunks, longest, least), longest, least), new_location(spark, "phrases"))
    whole = F.col("a").cast("decimal(16,0)")
    cuts = (counts.where("words > 1").withColumn("k", F.explode(F.expr("sequence(1, words - 1)")))
            .withColumns({"_left": _words(F.col("phrase"), 1, F.col("k")), "_right": F.expr("array_join(slice(split(phrase, ' '), k + 1, words - k), ' ')")}))
    left, right = (counts.select("lang", F.col("phrase").alias(f"_{s}"), F.col("a").alias(s[0])) for s in ("left", "right"))
    scored = cuts.join(left, ["lang", "_left"]).join(right, ["lang", "_right"]).withColumns({"_a": whole, "_l": F.col("l").cast("decimal(16,0)"), "_r": F.col("r").cast("decimal(16,0)")})
    best = (scored.withColumn("score", F.expr("(_a * _a * 1000000) div (_l * _r)"))
            .groupBy("lang", "phrase", "words", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut")))
    longer = (counts.where("words > 2").select("lang", F.col("a").alias("_longer"), F.explode(F.expr(
        "flatten(transform(sequence(2, words - 1), n -> transform(sequence(1, words - n + 1), i -> array_join(slice(split(phrase, ' '), i, n), ' '))))")).alias("phrase"))
        .groupBy("lang", "phrase").agg(F.max("_longer").alias("_longer")))
    kept = best.join(longer, ["lang", "phrase"], "left").where(F.col("_longer").isNull() | (F.col("_longer") < F.col("a") * absorbed))
    order = W.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    return (kept.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most).join(totals, "lang")
            .select("lang", "rank", "phrase", "a", "cut.l", "cut.r", "n", "cut.score"))
