"""Remove passages that an earlier document already has, found in suffix trees over parts of the corpus.

Every window of ``min_words`` words is filed under one short run of its own
words, the run with the smallest hash, so equal windows always meet under the
same prefix.  Neighbouring windows with the same prefix form one passage, and
equal passages count once, however many copies there are.  The suffixes of the
passages that share a prefix form one subtree, small enough for one task; its
nodes at a depth of ``min_words`` words hold the windows that repeat.  Where too
many different passages share a prefix, it is lengthened to the whole window:
each longer prefix then is such a node by itself and needs only its first document.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake.llm.wordstream import Words, mixed, powers, run_hashes, text_slices
from marketlake.session import new_location
from marketlake.sources.tables import materialize

PREFIX_WORDS = 12
# Different passages whose suffixes one task holds at a time.
SUBTREE_PASSAGES = 2048
_NAME_FACTORS = (0xA0761D6478BD642F, 0xE7037ED1A0B428DB)


def _extreme(values: np.ndarray, width: int, pick: np.ufunc) -> np.ndarray:
    """Smallest or largest of every ``width`` neighbours."""
    have = 1
    while have < width:
        step = min(have, width - have)
        values, have = pick(values[:-step], values[step:]), have + step
    return values


def passages(words: Words, min_words: int) -> tuple[np.ndarray, dict[str, np.ndarray]]:
    """Runs of windows filed under the same prefix: the text each is in, its columns, and a 128-bit name of its words."""
    prefix_words, hashes = min(PREFIX_WORDS, min_words), words.hashes()
    if len(hashes) < min_words:
        none = np.zeros(0, np.int64)
        return none, dict.fromkeys(("prefix", "name1", "name2", "at", "n"), none)
    text = words.texts()
    prefix = _extreme(run_hashes(hashes, prefix_words), min_words - prefix_words + 1, np.minimum)
    whole = text[:len(prefix)] == text[min_words - 1:]
    new = whole.copy()
    new[1:] &= ~whole[:-1] | (prefix[1:] != prefix[:-1]) | (text[1:len(prefix)] != text[:len(prefix) - 1])
    begin = np.flatnonzero(new)
    number = np.cumsum(new)[whole] - 1
    n = np.bincount(number, minlength=len(begin))
    end, out = begin + n + min_words - 1, {}
    for name, factor in zip(("name1", "name2"), _NAME_FACTORS):
        up, down = powers(factor, len(hashes) + 1)
        sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(hashes * up[:len(hashes)])))
        out[name] = mixed((sums[end] - sums[begin]) * down[begin] + n.astype(np.uint64)).view(np.int64)
    owner = text[begin]
    return owner, {"prefix": prefix[begin].view(np.int64), **out, "at": begin - words.first[owner], "n": n}


def scan(docs: DataFrame, min_words: int) -> DataFrame:
    """Number and SHA-256 of the words of every row, and its passages."""
    kind = dict(docs.dtypes)["id"]
    passage = "struct<prefix:bigint,name1:bigint,name2:bigint,at:bigint,n:bigint>"
    passage = "struct<prefix:bigint,name1:bigint,name2:bigint,at:bigint,n:bigint>"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b, words in text_slices(batch.column(2)):
                owner, columns = passages(words, min_words)
                bounds = np.searchsorted(owner, np.arange(b - a + 1))
                rows = pa.StructArray.from_arrays([pa.array(c, pa.int64()) for c in columns.values()], list(columns))
                texts = batch.column(2).slice(a, b - a)
                digests = [hashlib.sha256(b" ".join((t.as_py() or "").encode().split())).hexdigest() for t in texts]
                yield pa.record_batch([batch.column(0).slice(a, b - a), batch.column(1).slice(a, b - a),
                                       pa.array(np.diff(words.first), pa.int64()), pa.array(digests),
                                       pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), rows)],
                                      names=["id", "key", "n_words", "sha256", "passages"])

    return docs.mapInArrow(run, f"id {kind}, key long, n_words long, sha256 string, passages array<{passage}>")


def repeated_windows(passages: list[tuple], min_words: int) -> Iterator[tuple[int, int]]:
    """Passage number and place of every window that also starts in a passage of a smaller id.

    ``passages`` holds (id, words).  Suffixes in order are the leaves of their
    tree from left to right; neighbours that agree in ``min_words`` words hang
    below the same deep node.
    """
    leaves = sorted((words[at:], number, at) for number, (_, words) in enumerate(passages) for at in range(len(words) - min_words + 1))
    start = 0
    for i in range(1, len(leaves) + 1):
        if i < len(leaves) and leaves[i][0][:min_words] == leaves[start][0][:min_words]:
            continue
        if i - start > 1:
            first = min(passages[number][0] for _, number, _ in leaves[start:i])
            yield from ((number, at) for _, number, at in leaves[start:i] if passages[number][0] > first)
        start = i


def _cut_passages(found: DataFrame, min_words: int) -> DataFrame:
    """The words of every passage whose suffixes have to be compared."""
    kind = dict(found.dtypes)["id"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                wanted = [s for s in batch.column(2)[i].as_py() if s["compare"]]
                words = batch.column(1)[i].as_py().encode().split() if wanted else []
                texts = [b" ".join(words[s["at"]:s["at"] + s["n"] + min_words - 1]) for s in wanted]
                yield pa.record_batch([pa.array([s[c] for s in wanted], pa.int64()) for c in ("prefix", "name1", "name2")]
                                      + [pa.array([s["crowded"] for s in wanted], pa.bool_()),
                                         pa.array([batch.column(0)[i].as_py()] * len(wanted), batch.column(0).type), pa.array(texts, pa.binary())],
                                      names=["prefix", "name1", "name2", "crowded", "id", "words"])

    return found.select("id", "text", "passages").mapInArrow(
        run, f"prefix long, name1 long, name2 long, crowded boolean, id {kind}, words binary")


def _compare(cut: DataFrame, min_words: int) -> DataFrame:
    """Places in each passage, by its name, at which a window of an earlier document starts."""
    def subtree(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for group in batch.column(0):
                members = group.as_py()
                places = [[] for _ in members]
                for number, at in repeated_windows([(m["id"], m["words"].split(b" ")) for m in members], min_words):
                    places[number].append(at)
                yield pa.record_batch([pa.array([m[c] for m in members], pa.int64()) for c in ("name1", "name2")]
                                      + [pa.array(places, pa.list_(pa.int64()))], names=["name1", "name2", "places"])

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name1, name2, owner, words in zip(*(batch.column(i).to_pylist() for i in range(4))):
                split = words.split(b" ")
                digests = [hashlib.blake2b(b" ".join(split[at:at + min_words]), digest_size=16).digest() for at in range(len(split) - min_words + 1)]
                n = len(digests)
                yield pa.record_batch([pa.array([name1] * n, pa.int64()), pa.array([name2] * n, pa.int64()), pa.array([owner] * n, batch.column(2).type),
                                       pa.array(range(n), pa.int64()), pa.array(digests, pa.binary())],
                                      names=["name1", "name2", "id", "at", "window"])

    result = "name1 long, name2 long, places array<bigint>"
    small = (cut.where(~F.col("crowded")).groupBy("prefix").agg(F.collect_list(F.struct("name1", "name2", "id", "words")).alias("members"))
             .select("members").mapInArrow(subtree, result))
    kind = dict(cut.dtypes)["id"]
    long = materialize(cut.where("crowded").select("name1", "name2", "id", "words")
                       .mapInArrow(windows, f"name1 long, name2 long, id {kind}, at long, window binary"), new_location(cut.sparkSession, "windows"))
    nodes = long.groupBy("window").agg(F.min("id").alias("first"), F.max("id").alias("last")).where("first < last").drop("last")
    large = long.join(nodes, "window").where("id > first").groupBy("name1", "name2").agg(F.collect_list("at").alias("places"))
    return small.unionByName(large).where(F.size("places") > 0)


def _without(found: DataFrame, min_words: int) -> DataFrame:
    """What is left of each text without the words of its repeated windows."""
    kind = dict(found.dtypes)["id"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            removed, texts = [], []
            for text, spans in zip(batch.column(2), batch.column(3)):
                words = text.as_py().encode().split()
                change = np.zeros(len(words) + 1, np.int64)
                for span in spans.as_py():
                    change[span["at"]] += 1
                    change[span["at"] + span["n"] + min_words - 1] -= 1
                keep = np.cumsum(change[:-1]) == 0
                removed.append(len(words) - int(keep.sum()))
                texts.append(b" ".join([words[i] for i in np.flatnonzero(keep)]).decode())
            yield pa.record_batch([batch.column(0), batch.column(1), pa.array(removed, pa.int64()), pa.array(texts, pa.string())],
                                  names=["id", "key", "n_removed", "text"])

    return found.mapInArrow(run, f"id {kind}, key long, n_removed long, text string")


def remove_repeats(docs: DataFrame, min_words: int = 50, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Remove every word in a run of ``min_words`` words that also stands in a document with a smaller id.

    Runs are judged on the texts as given.  Returns one row for every row:
    ``id_col``, ``n_words``, ``n_removed``, ``text`` (the words left, joined by
    single spaces; NULL if none was removed) and ``kept_sha256`` of the words
    left.  A missing text counts as empty.  Rows without an id keep their text
    and take nothing from others; rows with the same id don't count as earlier
    than each other.  Other columns are ignored.
    """
    spark = docs.sparkSession
    keyed = docs.select(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("key"), F.col(text_col).alias("text"))
    scanned = materialize(scan(keyed, min_words), new_location(spark, "scanned-words"))
    every = scanned.where("id is not null").select("id", "key", F.inline("passages"))
    shared = every.groupBy("prefix").agg(F.min("id").alias("a"), F.max("id").alias("b")).where("a < b").select("prefix")
    met = materialize(every.join(shared, "prefix"), new_location(spark, "shared-passages"))
    place = F.struct("id", "key", "at")
    kinds = materialize(met.groupBy("prefix", "name1", "name2").agg(F.min(place).alias("first")), new_location(spark, "distinct-passages"))
    sizes = kinds.groupBy("prefix").agg(F.count(F.lit(1)).alias("size")).where("size > 1")
    kinds = kinds.join(sizes, "prefix", "left").drop("prefix")
    # A copy of another document's passage goes as a whole; a passage's first document compares it with its neighbours in the tree.
    spans = (met.join(kinds, ["name1", "name2"])
             .select("id", "key", F.struct("at", "n", "prefix", "name1", "name2", (F.col("id") > F.col("first.id")).alias("copy"),
                                           ((place == F.col("first")) & F.col("size").isNotNull()).alias("compare"),
                                           (F.coalesce("size", F.lit(0)) > SUBTREE_PASSAGES).alias("crowded")).alias("span"),
                     ((F.col("id") > F.col("first.id")) | F.col("size").isNotNull()).alias("open"))
             .where("open").groupBy("id", "key").agg(F.collect_list("span").alias("passages")))
    # Equal rows are worked on once.
    found = materialize(keyed.join(spans, ["id", "key"]).dropDuplicates(["id", "key"]), new_location(spark, "texts-with-passages"))
    places = _compare(materialize(_cut_passages(found, min_words), new_location(spark, "passage-words")), min_words)
    listed = found.select("id", "key", F.inline("passages"))
    one = F.transform("places", lambda p: F.struct((F.col("at") + p).alias("at"), F.lit(1).cast("long").alias("n")))
    cuts = (listed.where("copy").select("id", "key", F.array(F.struct("at", "n")).alias("cut"))
            .unionByName(listed.where("not copy").join(places, ["name1", "name2"]).select("id", "key", one.alias("cut")))
            .groupBy("id", "key").agg(F.flatten(F.collect_list("cut")).alias("cuts")))
    changed = materialize(_without(found.select("id", "key", "text").join(cuts, ["id", "key"]), min_words), new_location(spark, "texts-without-repeats"))
    return (scanned.drop("passages").join(changed, ["id", "key"], "left")
            .select(F.col("id").alias(id_col), "n_words", F.coalesce("n_removed", F.lit(0)).alias("n_removed"), "text",
                    F.coalesce(F.sha2("text", 256), "sha256").alias("kept_sha256")))
