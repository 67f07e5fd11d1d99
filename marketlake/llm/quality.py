"""Line-first cleaning: drop bad lines, then drop documents that lose too much of their text."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACE = r"[\x20\x09-\x0D]+"
SYMBOLS = r"[#*$%&|<>]"
WINDOW = 8

# Punctuation: a line with at least this many symbols per 100 characters is markup or noise.
MOST_SYMBOLS = 8
# Punctuation: a shouted line has no lower-case letter and at least this many exclamation marks,
# also per 100 characters.
MOST_SHOUTS = 3
# Navigation: separators between the entries of a menu line, at least so many.
MENU_SEPARATORS = r"\x20(?:\||»|›|·|•)\x20"
LEAST_SEPARATORS = 2
# Navigation: the entries of a menu have at most this many characters on average; longer ones are prose.
LONGEST_ENTRY = 30
# Boilerplate: lines of at most this many characters that open with or consist of these phrases, in any case.
LONGEST_BOILERPLATE = 120
BOILERPLATE = (
    "all rights reserved", "licensed under", "terms of (?:use|service)", "privacy policy", "cookie policy",
    "we use cookies", "accept (?:all )?cookies", "copyright (?:©|\\(c\\)|[0-9]{4})", "©", "subscribe to our newsletter",
    "click here", "read more", "sign (?:in|up)", "log ?in", "share (?:this|on)", "skip to (?:main )?content",
)
# A document must keep at least this share of its characters.
LEAST_KEPT = 0.5


def let(value: Column, body) -> Column:
    """``body(value)`` with the value computed once, however often the body uses it."""
    return F.element_at(F.transform(F.array(value), body), 1)


def words(text: Column) -> Column:
    """Words between ASCII white space; an empty array for a missing text."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), SPACE), "")


def _covered(keyed: Column) -> Column:
    """Words in windows that occur at least twice; ``keyed`` has (hash, position) of every window in order."""
    def repeated(x: Column, i: Column) -> Column:
        same_before = F.coalesce(F.get(keyed, i - 1)["h"] == x["h"], F.lit(False))
        return same_before | F.coalesce(F.get(keyed, i + 1)["h"] == x["h"], F.lit(False))

    places = F.array_sort(F.transform(F.filter(keyed, repeated), lambda x: x["i"]))
    return F.aggregate(
        places, F.struct(F.lit(0).alias("n"), F.lit(0).alias("end")),
        lambda acc, p: F.struct((acc["n"] + WINDOW - F.greatest(acc["end"] - p, F.lit(0))).alias("n"), (p + WINDOW).alias("end")),
        lambda acc: acc["n"])


def repeated_words(word_list: Column) -> Column:
    """Number of words that lie in an 8-word window found twice or more in the text."""
    def of_windows(hashes: Column) -> Column:
        return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), 0).otherwise(
            let(F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i")))), _covered))

    def of_words(own: Column) -> Column:
        return let(F.transform(F.sequence(F.lit(1), F.size(own) - WINDOW + 1),
                               lambda i: F.xxhash64(F.slice(own, i, WINDOW))), of_windows)

    return F.when(F.size(word_list) <= WINDOW, 0).otherwise(
        let(F.transform(word_list, lambda w: F.xxhash64(w)), of_words))


def good_line(line: Column) -> Column:
    """Whether a line passes the punctuation, navigation and boilerplate rules; blank lines pass."""
    noisy = F.regexp_count(line, F.lit(SYMBOLS)) * 100 >= F.length(line) * MOST_SYMBOLS
    shouts, separators = F.regexp_count(line, F.lit("!")), F.regexp_count(line, F.lit(MENU_SEPARATORS))
    shouted = (shouts >= MOST_SHOUTS) & (shouts * 100 >= F.length(line) * MOST_SHOUTS) & ~line.rlike(r"\p{Ll}")
    menu = (separators >= LEAST_SEPARATORS) & (F.length(line) <= (separators + 1) * LONGEST_ENTRY)
    boilerplate = (F.length(line) <= LONGEST_BOILERPLATE) & line.rlike(r"(?i)^\x20*(?:" + "|".join(BOILERPLATE) + ")")
    return (F.length(line) == 0) | ~(noisy | shouted | menu | boilerplate)


def measured(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Add the word counts, the base test, the cleaned text and the verdict to every row.

    New columns: ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines``,
    ``n_repeat_words``, ``base_failed`` (under 20 words, or over 30 % of them
    repeated), ``cleaned`` (the text without its bad lines) and ``kept``.  A
    missing text counts as empty and isn't kept.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    lines = F.split(text, "\n", -1)
    full_lines = F.filter(lines, lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    split = docs.withColumns({"_words": words(F.col(text_col)), "_lines": lines, "_full": full_lines})
    counted = split.withColumns({
        "n_words": F.size("_words").cast("long"),
        "word_chars": F.length(F.array_join("_words", "")).cast("long"),
        "n_symbols": F.regexp_count(text, F.lit(SYMBOLS)).cast("long"),
        "n_dup_lines": (F.size("_full") - F.size(F.array_distinct("_full"))).cast("long"),
        "n_repeat_words": repeated_words(F.col("_words")).cast("long"),
        "cleaned": F.array_join(F.filter("_lines", good_line), "\n")})
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    return (counted.withColumn("base_failed", failed)
            .withColumn("kept", ~failed & (F.length("cleaned") >= LEAST_KEPT * F.length(text)))
            .drop("_words", "_lines", "_full"))


def clean_documents(docs: DataFrame) -> DataFrame:
    """Keep the documents that pass, with their bad lines removed; columns stay as they are."""
    own = docs.select(F.struct(*docs.columns).alias("doc"), F.col("text"))
    kept = measured(own).where("kept")
    new = {"text": F.col("cleaned")} | ({"n_chars": F.length("cleaned").cast("long")} if "n_chars" in docs.columns else {})
    return kept.select(*[new.get(c, F.col(f"doc.`{c}`")).alias(c) for c in docs.columns])
