"""Mix documents to target language weights when a text belongs to its language only in part.

A classifier learned from labelled documents gives each text a probability for
every language.  Projected gradient descent then fits how often each document
is used, so that the expected tokens of every language match the targets.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlake.session import new_location
from marketlake.sources.tables import materialize

# Letter sequences whose frequencies tell the languages apart.
MARKS = ("th", "w", "y", "ß", "ä", "ö", "ü", "é", "è", "ç", "ñ", "ó", "í", "que", "ei")
# Share of all tokens that each language should have.
TARGETS = {"en": 0.6, "de": 0.15, "fr": 0.15, "es": 0.1}
# At most this many labelled documents train the classifier.
TRAINING_ROWS = 10_000
# No document is used more often than this; targets that would need more are an error.
MOST_RATE = 100.0
STEPS = 100
TOLERANCE = 0.002


def once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with the value computed once however often it is used."""
    return F.element_at(F.transform(F.array(value), use), 1)


def mark_counts(lower_text: Column) -> Column:
    """How often each of MARKS occurs in a lower-case text, from the bytes that go missing without it."""
    return F.array(*[((F.octet_length(lower_text) - F.octet_length(F.replace(lower_text, F.lit(m), F.lit("")))) / len(m.encode()))
                     for m in MARKS])


def train_classifier(labelled: DataFrame, domains: list[str]) -> dict[str, list[float]]:
    """Log probability of each mark in each domain, and the log share of the domain at the end.

    ``labelled`` has ``text`` and ``domain``; rows of other domains are ignored.
    Empty if no row is left.
    """
    import math

    lower = labelled.select("domain", F.lower(F.coalesce("text", F.lit(""))).alias("t"))
    counts = lower.select("domain", mark_counts(F.col("t")).alias("c"))
    rows = {r[0]: r[1:] for r in counts.where(F.col("domain").isin(domains)).groupBy("domain").agg(
        F.count(F.lit(1)), *[F.sum(F.col("c")[i]) for i in range(len(MARKS))]).collect()}
    documents = sum(r[0] for r in rows.values())
    if not documents:
        return {}
    out = {}
    for d in domains:
        n, *marks = rows.get(d, [0] + [0.0] * len(MARKS))
        total = sum(marks) + len(MARKS)
        out[d] = [math.log((m + 1) / total) for m in marks] + [math.log((n + 1) / (documents + len(domains)))]
    return out


def posteriors(counts: Column, model: dict[str, list[float]]) -> Column:
    """Probability of each domain, in the order of the model, given the marks of a text."""
    scores = F.array(*[reduce(lambda a, b: a + b, [counts[i] * w for i, w in enumerate(ws[:-1])]) + ws[-1] for ws in model.values()])
    weights = F.transform(F.array(scores), lambda s: F.transform(s, lambda x: F.exp(x - F.array_max(s))))
    return F.element_at(F.transform(weights, lambda w: F.transform(
        w, lambda x: x / F.aggregate(w, F.lit(0.0), lambda a, b: a + b))), 1)


def recognised(text: Column, model: dict[str, list[float]]) -> Column:
    """Posteriors of a text; its lower-case form and marks are computed once each."""
    return once(F.lower(text), lambda t: once(mark_counts(t), lambda c: posteriors(c, model)))


@dataclass(frozen=True)
class Mix:
    """A fitted mix; the use of a document follows from its own text and id."""

    model: dict[str, list[float]]
    steps: list[list[float]]
    least_rate: float
    most_rate: float

    def rate(self, p: Column) -> Column:
        """Rate for given posteriors: from one, follow every step and return to the allowed range after each."""
        if not self.steps:
            return F.lit(1.0)
        table = F.array(*[F.array(*[F.lit(float(x)) for x in s]) for s in self.steps])
        return F.aggregate(table, F.lit(1.0), lambda r, step: F.least(F.lit(float(self.most_rate)), F.greatest(
            F.lit(float(self.least_rate)), r + F.aggregate(F.zip_with(step, p, lambda a, b: a * b), F.lit(0.0), lambda a, b: a + b))))


def copies(rate: Column, draw: Column) -> Column:
    """A whole number with the rate as its mean over all hashes ``draw``."""
    return F.floor(rate + F.pmod(draw, F.lit(1 << 30)) / float(1 << 30)).cast("int")


def text_of(text_col: str) -> Column:
    return F.coalesce(F.col(text_col), F.lit(""))


def fit_steps(soft: DataFrame, model: dict[str, list[float]], shares: list[float], least_rate: float, most_rate: float) -> Mix:
    """Fit rates by projected gradient descent; ``soft`` has ``tokens`` and the posteriors ``p``.

    Each step needs one small sum per domain over all documents.
    """
    def totals(mix: Mix) -> list[float]:
        rated = soft.select("tokens", "p", mix.rate(F.col("p")).alias("r"))
        return [x or 0.0 for x in rated.agg(*[F.sum(F.col("tokens") * F.col("p")[i] * F.col("r")) for i in range(len(shares))]).first()]

    mix = Mix(model, [], least_rate, most_rate)
    first = have = totals(mix)
    # Enough tokens in total that no domain has to shrink below the least rate.
    total = max([least_rate * h / s for h, s in zip(have, shares) if s > 0] + [0.0]) or sum(have)
    targets = [total * s for s in shares]

    def missed(limit: list[float]) -> list[str]:
        return [f"{d} ({h / total:.1%} instead of {s:.1%})" for d, h, s in zip(model, limit, shares) if s - h / total > TOLERANCE]

    out_of_reach = missed([most_rate * h for h in first]) if total else []
    while not out_of_reach:
        error = [t - h for t, h in zip(targets, have)]
        if max(map(abs, error)) <= TOLERANCE * total:
            return mix
        if len(mix.steps) == STEPS:
            out_of_reach = missed(have) or ["all, since the fit doesn't settle"]
            break
        # A domain moves by its error against its own tokens: gradient descent scaled by the diagonal.
        mix = Mix(model, [*mix.steps, [e / max(h, 1.0) for e, h in zip(error, first)]], least_rate, most_rate)
        have = totals(mix)
    raise ValueError(f"too little text to reach the targets with at most {most_rate:g} uses of a document: {', '.join(out_of_reach)}")


def fit_mix(docs: DataFrame, labelled: DataFrame, targets: dict[str, float] | None = None, least_rate: float = 1.0,
            most_rate: float = MOST_RATE, id_col: str = "doc_id", text_col: str = "text") -> tuple[DataFrame, Mix]:
    """The fitted mix, and per document ``id_col``, ``draw``, ``tokens`` and the posteriors ``p``; see ``mix_documents``."""
    shares = dict(targets or TARGETS)
    whole, text = sum(shares.values()), text_of(text_col)
    model = train_classifier(labelled, list(shares))
    words = F.octet_length(text) - F.octet_length(F.replace(F.replace(text, F.lit(" "), F.lit("")), F.lit("\n"), F.lit(""))) + 1
    tokens = F.when(F.trim(text) == "", 0).otherwise(words)
    known = recognised(text, model) if model else F.array(*[F.lit(s / whole) for s in shares.values()])
    soft = materialize(docs.select(F.col(id_col), F.xxhash64(text, id_col).alias("draw"), tokens.cast("double").alias("tokens"), known.alias("p")),
                       new_location(docs.sparkSession, "posteriors"))
    if not model:
        return soft, Mix({}, [], least_rate, most_rate)
    return soft, fit_steps(soft, model, [s / whole for s in shares.values()], least_rate, most_rate)


def mix_documents(docs: DataFrame, labelled: DataFrame, targets: dict[str, float] | None = None, least_rate: float = 1.0,
                  most_rate: float = MOST_RATE, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Fit how often each document is used so that expected tokens per domain match ``targets``.

    ``labelled`` has ``text`` and ``domain``.  Returns ``id_col``, ``tokens``
    (words), ``posteriors`` (a map by domain), ``rate`` and ``copies``, a whole
    number with the rate as its mean that depends on the row's content only.
    With the default ``least_rate`` of 1 no document is lost: scarce domains
    are repeated instead, each document at most ``most_rate`` times.  0 allows
    any rate that isn't negative.

    Raises a ValueError that names the domains whose targets can't be reached so.
    A missing or blank text has no tokens and the classes' shares as posteriors.
    Without labelled rows nothing can be fitted and every rate is 1.
    """
    soft, mix = fit_mix(docs, labelled, targets, least_rate, most_rate, id_col, text_col)
    names = F.array(*map(F.lit, targets or TARGETS))
    return (soft.withColumn("_rate", mix.rate(F.col("p")))
            .select(id_col, F.col("tokens").cast("long").alias("tokens"), F.map_from_arrays(names, F.col("p")).alias("posteriors"),
                    F.col("_rate").alias("rate"), copies(F.col("_rate"), F.col("draw")).alias("copies")))


def labelled_languages(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Documents labelled as good, with their language as ``domain``: at most TRAINING_ROWS of them."""
    chosen = (labels.where("quality = 1").select("doc_id").where("doc_id is not null")
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(TRAINING_ROWS))
    return docs.join(F.broadcast(chosen), "doc_id", "left_semi").select("text", F.col("lang").alias("domain"))


def repeat_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Repeat each document as often as the mix asks for; columns stay as they are.

    The number follows from the row's own text and id, so no text moves between
    tasks and rows without an id are treated like any others.
    """
    mix = fit_mix(docs, labelled_languages(docs, labels))[1]
    if not mix.steps:
        return docs
    text = text_of("text")
    rate = once(recognised(text, mix.model), mix.rate)
    uses = docs.select(F.struct("*").alias("row"), copies(rate, F.xxhash64(text, "doc_id")).alias("copies"))
    return uses.select("row", F.explode(F.sequence(F.lit(1), "copies"))).select("row.*")
