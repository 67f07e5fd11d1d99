"""Pack documents into fixed-length token sequences: concatenate all ids, cut every window.

The first pass turns texts into token ids, stores them and counts the tokens of
each input split.  Summing those few totals gives every split its place in the
endless row of tokens, and with it every document, without moving any text.
The second pass cuts each document at the window borders.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache
from struct import pack

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake.llm.numbering import part_starts
from marketlake.session import new_location
from marketlake.sources.tables import materialize

ID_BYTES = 4
# What Python needs for a known word besides its letters and ids, and the most letters of a word to keep.
WORD_BYTES, LONG_WORD = 160, 64


class WordIds(dict):
    """Token ids of words as little-endian 32-bit integers, filled as words come up.

    This holds for tokenizers that drop white space and never join characters
    across it: a text's ids are then those of its words in a row.  The parts of
    the tokenizer are called one by one, which is much faster for short strings.
    ``most_bytes`` bounds the memory for known words; very long ones aren't kept.
    """

    def __init__(self, path: str, most_bytes: int = 200_000_000):
        from tokenizers import Tokenizer

        super().__init__()
        self._tokenizer, self._most, self._used = Tokenizer.from_file(path), most_bytes, 0
        if self._whole("a b") != self._whole("a") + self._whole("b"):
            raise ValueError(f"{path} encodes white space; its words can't be encoded one by one")
        self._marks = [t.content for t in self._tokenizer.get_added_tokens_decoder().values()]
        self._normalizer, self._splitter, self._model = (
            self._tokenizer.normalizer, self._tokenizer.pre_tokenizer, self._tokenizer.model)
        # Latin letters only need lower case, and those with accents a spelling of their own, before the model reads them.
        accented = [c for c in map(chr, range(0x80, 0x180)) if c.isalpha() and c.lower() == c]
        self._spelling = {ord(c): "".join(part for part, _ in self._splitter.pre_tokenize_str(c)) for c in accented}
        self._plain_letters = self._whole("WordÉß") == self._letters("wordéß")

    def _whole(self, text: str) -> list[int]:
        return self._tokenizer.encode(text, add_special_tokens=False).ids

    def _letters(self, word: str) -> list[int]:
        return [token.id for token in self._model.tokenize(word if word.isascii() else word.translate(self._spelling))]

    def _found(self, word: str) -> bytes:
        base = word.rstrip(".,")
        if base != word and base[-1:].isascii() and base[-1:].isalnum():  # stops behind a letter are tokens of their own
            return self[base] + self[word[len(base):]]
        if self._plain_letters and word.isalpha() and (word.isascii() or max(word) < "\u0180"):
            lower = word.lower()
            if lower == word:
                ids = self._letters(word)
                return pack(f"<{len(ids)}I", *ids)
            if lower.isalpha():  # one letter becomes a letter and an accent
                return self[lower]
        if any(mark in word for mark in self._marks):
            ids = self._whole(word)
        else:
            parts = self._splitter.pre_tokenize_str(self._normalizer.normalize_str(word)) if word else []
            ids = [token.id for part, _ in parts for token in self._model.tokenize(part)]
        return pack(f"<{len(ids)}I", *ids)

    def __missing__(self, word: str) -> bytes:
        found = self._found(word)
        if len(word) <= LONG_WORD:
            self[word] = found
            self._used += WORD_BYTES + 4 * len(word) + len(found)
        return found

    def of(self, text: str) -> bytes:
        """Ids of a text; the memory is cleared between texts when full."""
        if self._used > self._most:
            self.clear()
            self._used = 0
        return b"".join(map(self.__getitem__, text.replace("\n", " ").split(" ")))


@lru_cache(maxsize=1)
def word_ids(path: str) -> WordIds:
    """The words known so far to this worker process, which runs many tasks."""
    return WordIds(path)


def tokenize(docs: DataFrame, tokenizer_path: str, end_id: int, id_col: str, text_col: str) -> DataFrame:
    """Token ids of every row with the input split it came from and its start among that split's tokens.

    ``tokenizer_path`` must be readable on every executor.
    """
    end = np.array([end_id], "<u4").tobytes()
    id_type = pa.int64() if dict(docs.dtypes)[id_col] == "bigint" else pa.string()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, part, start = word_ids(tokenizer_path), TaskContext.get().partitionId(), 0
        for batch in batches:
            # Texts are handled a few at a time, so a batch of long ones doesn't pile up.
            for first in range(0, batch.num_rows, 128):
                piece = batch.slice(first, 128)
                ids = [words.of(text or "") + end for text in piece.column(1).to_pylist()]
                starts = []
                for x in ids:
                    starts.append(start)
                    start += len(x) // ID_BYTES
                yield pa.record_batch([piece.column(0).cast(id_type), pa.array(ids, pa.binary()),
                                       pa.array([part] * len(ids), pa.int64()), pa.array(starts, pa.int64())],
                                      names=["_id", "_ids", "_part", "_at"])

    kind = "long" if pa.types.is_int64(id_type) else "string"
    return (docs.select(F.col(id_col).cast(kind), F.col(text_col))
            .mapInArrow(run, f"_id {kind}, _ids binary, _part long, _at long"))


def pack_documents(docs: DataFrame, length: int = 4096, end_id: int = 2, tokenizer_path: str | None = None,
                   id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Cut the concatenated tokens of all rows into sequences of ``length`` tokens, one row per piece.

    Returns ``id_col``, ``start`` (tokens of the document before the piece),
    ``length``, ``ids`` (little-endian 32-bit integers), ``doc_tokens`` (with
    the closing ``end_id``), ``sequence_id``, ``offset`` (the piece's place in
    its sequence) and ``continues`` (the document goes on in the next
    sequence).  All sequences but the last are full.  A missing or empty text
    yields its closing token alone; repeated rows are packed each on their own;
    an empty table gives no piece.  ``tokenizer_path`` defaults to
    ``word_bpe_49k.json`` in the folder named by ``TOKENIZER_DIR``.
    """
    spark = docs.sparkSession
    path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokens = materialize(tokenize(docs, path, end_id, id_col, text_col), new_location(spark, "tokens"))
    n = F.octet_length("_ids") / ID_BYTES
    totals = tokens.groupBy("_part").agg(F.sum(n.cast("long")).alias("_n"))
    # One row per input split, so the starts fit every executor and the tokens stay where they are.
    placed = (tokens.join(F.broadcast(part_starts(totals, "_part", "_n", "_base")), "_part")
              .select("_id", "_ids", n.cast("long").alias("doc_tokens"), (F.col("_base") + F.col("_at")).alias("_from")))
    last = F.col("_from") + F.col("doc_tokens") - 1
    windows = F.sequence(F.floor(F.col("_from") / length), F.floor(last / length))
    start = F.greatest(F.col("_from"), F.col("sequence_id") * length)
    end = F.least(last + 1, (F.col("sequence_id") + 1) * length)
    return (placed.withColumn("sequence_id", F.explode(windows))
            .withColumns({"start": start - F.col("_from"), "length": end - start,
                          "offset": start - F.col("sequence_id") * length, "continues": end <= last})
            .select(F.col("_id").alias(id_col), "start", "length",
                    F.expr(f"substring(_ids, cast(start * {ID_BYTES} + 1 as int), cast(length * {ID_BYTES} as int))").alias("ids"),
                    "doc_tokens", "sequence_id", "offset", "continues"))
