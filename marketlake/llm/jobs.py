"""Jobs over a folder of tables, each applying one operator to a whole table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.llm import collocations, manifest, mixing, neighbours, packing, quality, repeats, secret_scan, sharding, simhash, toxicity, warc
from marketlake.session import new_location
from marketlake.sources.tables import read_table


def shard_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in 16 shards of near-equal bytes that keep equal texts together."""
    return sharding.shard_documents(read_table(spark, data_dir, "documents")).withColumns(
        {"law": F.lit("bytes"), "grown_shard": F.lit(None).cast("int")})


def mix_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often each document is used for the target weights of the languages."""
    docs = read_table(spark, data_dir, "documents")
    labelled = mixing.labelled_languages(docs, read_table(spark, data_dir, "labels"))
    return mixing.mix_documents(docs, labelled)


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth vector."""
    vectors = read_table(spark, data_dir, "embeddings")
    return neighbours.nearest(vectors, vectors.where("vec_id % 20 = 0"))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    groups = simhash.near_duplicates(read_table(spark, data_dir, "documents"))
    return groups.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def judge_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word statistics and verdict of every document."""
    return quality.measured(read_table(spark, data_dir, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")


def archive_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to web archives and describe the captures read back."""
    return warc.page_captures(read_table(spark, data_dir, "pages"), new_location(spark, "archives"))


def find_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number and places of the secrets in every document."""
    found = secret_scan.scan_documents(read_table(spark, data_dir, "documents"))

    def listed(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind):
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    base = F.filter("spans", lambda s: s["kind"].isin("assign", "access", "hex"))
    return found.select("doc_id", count("assign"), count("access"), count("hex"),
                        F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))


def score_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, learned from two thirds of the labels; the rest is held out."""
    docs = read_table(spark, data_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    lexicon = toxicity.train(docs, read_table(spark, data_dir, "labels").where(~held_out))
    return toxicity.score_documents(docs, lexicon).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))


def pack_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where every document's tokens lie in sequences of 4096."""
    pieces = packing.pack_documents(read_table(spark, data_dir, "documents"))
    return pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")


def remove_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number and checksum of the words of every document that no earlier document has in a run of 50."""
    return repeats.remove_repeats(read_table(spark, data_dir, "documents")).drop("text")


def frequent_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2,000 closest collocations of every language."""
    return collocations.collocations(read_table(spark, data_dir, "documents"))


def document_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests and proofs of all documents, checked after a fifth of them had their capital letters changed."""
    fifth = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    capitals = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    lowered = F.when(fifth, F.translate("text", capitals, capitals.lower())).otherwise(F.col("text"))
    return manifest.build_manifest(read_table(spark, data_dir, "documents"), ["doc_id", "source", "lang", "n_chars", "text"],
                                   lambda rows: rows.withColumn("text", lowered))
