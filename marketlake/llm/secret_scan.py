"""Secret scans that read every distinct text once per set of rules.

Texts are addressed by their SHA-256.  A ledger keeps the findings of each text
and rule version; a scan looks only at texts that the ledger lacks, adds them,
and joins the findings back to every document that holds the text.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.session import new_location
from marketlake.sources.tables import path_exists

# Raise with every change of RULES, so that old texts are scanned again.
RULE_VERSION = "3"
# A private key runs from its first line to its last.  If that is missing, it
# ends with its header fields and base64 lines; line ends can be escaped as in JSON.
LINE_END = r"(?:[\r\n]|\\[rn])"
PRIVATE_KEY = (
    r"-----BEGIN [A-Z ]*PRIVATE KEY-----"
    r"(?:[^-]*+(?:-(?!----)[^-]*+)*+-----END [A-Z ]*PRIVATE KEY-----"
    rf"|(?:{LINE_END}++[A-Za-z-]++:[^\r\n\\]*+)*+"
    rf"(?:(?:[\x20\t>]|{LINE_END})*+[A-Za-z0-9+/]{{32,}}+=*+)*+"
    rf"(?:{LINE_END}++[\x20\t>]*+[A-Za-z0-9+/]++=*+(?![^\r\n\\]))?+)")
# Kind, pattern, group whose length counts, least length.
RULES = (
    ("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 12),
    ("access", r"AKIA[A-Z0-9]+", 0, 18),
    ("hex", r"[0-9a-f]+", 0, 16),
    ("pem", PRIVATE_KEY, 0, 1),
)
SPANS = "array<struct<start:int,kind_no:int,end:int,kind:string>>"
LEDGER_SCHEMA = f"blob string, rule_version string, spans {SPANS}"


def _rule_spans(text: Column, number: int, kind: str, pattern: str, group: int, least: int) -> Column:
    """Spans of one rule: the texts between matches and the matches give every position."""
    gaps = F.split(text, pattern, -1)
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    counted = F.regexp_extract_all(text, F.lit(pattern), F.lit(group)) if group else found
    walk = F.aggregate(
        F.arrays_zip(gaps.alias("gap"), found.alias("match"), counted.alias("counted")),
        F.struct(F.lit(0).alias("at"), F.lit(None).cast(SPANS).alias("spans")),
        lambda acc, x: F.struct(
            (acc["at"] + F.length(x["gap"]) + F.coalesce(F.length(x["match"]), F.lit(0))).alias("at"),
            F.when(F.length(x["counted"]) >= least, F.concat(
                F.coalesce(acc["spans"], F.array().cast(SPANS)),
                F.array(F.struct((acc["at"] + F.length(x["gap"])).alias("start"), F.lit(number).alias("kind_no"),
                                 (acc["at"] + F.length(x["gap"]) + F.length(x["match"])).alias("end"),
                                 F.lit(kind).alias("kind"))))).otherwise(acc["spans"]).alias("spans")),
        lambda acc: F.coalesce(acc["spans"], F.array().cast(SPANS)))
    return F.when(text.rlike(_quick_pattern(pattern, group, least)), walk).otherwise(F.array().cast(SPANS))


def _quick_pattern(pattern: str, group: int, least: int) -> str:
    """Pattern that a text must match to hold a long enough span; cheaper to look for than all matches."""
    return pattern if group or least < 2 else pattern[:-1] + "{%d}" % (least - (4 if pattern.startswith("AKIA") else 0))


def may_hold_secrets(text: Column) -> Column:
    """False for texts in which no rule can find anything."""
    return reduce(or_, [text.rlike(_quick_pattern(pattern, group, least)) for _, pattern, group, least in RULES])


def secret_spans(text: Column) -> Column:
    """All secrets of a text as (start, kind_no, end, kind), ordered; positions in code points, end exclusive."""
    return F.array_sort(F.concat(*[_rule_spans(text, i, *rule) for i, rule in enumerate(RULES)]))


def _ledger(spark: SparkSession, path: str) -> DataFrame:
    if not path_exists(spark, path):
        return spark.createDataFrame([], LEDGER_SCHEMA)
    known = spark.read.schema(LEDGER_SCHEMA).parquet(path).where(F.col("rule_version") == RULE_VERSION)
    return known.dropDuplicates(["blob"])  # two runs at once can both have scanned a text


def scan_documents(docs: DataFrame, ledger_path: str | None = None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Find the secrets of every document: ``id_col``, ``blob`` (SHA-256 of the text) and ``spans``.

    ``ledger_path`` is a folder on shared storage that later calls can pass
    again to scan only what is new; without it everything counts as new.  A
    missing text counts as empty and has no spans.  Each input row gets a row;
    several versions of a document are several rows.
    """
    spark = docs.sparkSession
    ledger_path = ledger_path or new_location(spark, "secret-ledger")
    text = F.coalesce(F.col(text_col), F.lit(""))
    addressed = docs.select(F.col(id_col), F.sha2(text, 256).alias("blob"))
    unseen = addressed.join(_ledger(spark, ledger_path), "blob", "left_anti")
    # Of the documents with the same text, one is scanned.
    readers = unseen.groupBy("blob").agg(F.min(id_col).alias("_reader")).withColumnRenamed("blob", "_blob")
    texts = docs.select(F.col(id_col).alias("_id"), text.alias("_text"), F.sha2(text, 256).alias("_sha"))
    found = (texts.join(readers.hint("shuffle_hash"), F.col("_id").eqNullSafe(F.col("_reader")) & (F.col("_sha") == F.col("_blob")))
             .select(F.col("_blob").alias("blob"), F.lit(RULE_VERSION).alias("rule_version"),
                     secret_spans(F.col("_text")).alias("spans")))
    found.write.mode("append").parquet(ledger_path)
    with_secrets = _ledger(spark, ledger_path).where(F.size("spans") > 0).select("blob", "spans")
    return (addressed.join(with_secrets, "blob", "left")
            .select(id_col, "blob", F.coalesce("spans", F.array().cast(SPANS)).alias("spans")))


def redact(text: Column, spans: Column, mark: str = "[SECRET]") -> Column:
    """Replace every span by ``mark``; overlapping spans become one."""
    rest = F.aggregate(
        spans, F.struct(F.lit("").alias("out"), F.lit(0).alias("at")),
        lambda acc, x: F.struct(
            F.when(x["start"] >= acc["at"], F.concat(acc["out"], F.substring(text, acc["at"] + 1, x["start"] - acc["at"]),
                                                     F.lit(mark))).otherwise(acc["out"]).alias("out"),
            F.greatest(acc["at"], x["end"]).alias("at")),
        lambda acc: F.concat(acc["out"], F.substring(text, acc["at"] + 1, F.length(text))))
    return F.when(F.size(spans) > 0, rest).otherwise(text)


def redact_documents(docs: DataFrame, ledger_path: str | None = None) -> DataFrame:
    """Replace the secrets in ``text`` and adjust ``n_chars``; all rows and columns stay."""
    spark = docs.sparkSession
    found = (scan_documents(docs, ledger_path).where(F.size("spans") > 0)
             .select(F.col("blob").alias("_blob"), F.col("spans").alias("_spans")).dropDuplicates(["_blob"]))
    # Most texts can't hold a secret and stay where they are.
    suspect = F.coalesce(may_hold_secrets(F.col("text")), F.lit(False))
    new = {"text": redact(F.col("text"), F.col("_spans"))}
    if "n_chars" in docs.columns:
        new["n_chars"] = F.length(new["text"]).cast("long")
    joined = docs.where(suspect).join(found, F.sha2("text", 256) == F.col("_blob"), "left")
    changed = joined.select(*[F.when(F.col("_spans").isNotNull(), new[c]).otherwise(F.col(c)).alias(c) if c in new else F.col(f"`{c}`")
                              for c in docs.columns])
    return docs.where(~suspect).union(changed)
