"""Document rates that bring a corpus to target weights, from predicted domain memberships."""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stayledger.llm.storage import stored
from stayledger.session import materialize

TARGETS = {"clean": 0.88, "rough": 0.08, "toxic": 0.04}
LEARN_FROM = 20_000
KEYWORDS = 2_000
#: The most often that a document is used: repeats beyond about 16 teach a language model nothing more.
MOST_USES = 16.0
TOLERANCE = 1e-5

_SMOOTHING = 50.0
_log = logging.getLogger(__name__)


def labelled_domains(labels: DataFrame) -> DataFrame:
    """(doc_id, domain) of ``labels`` (doc_id, quality, toxic): toxic, else rough or clean by quality."""
    domain = F.when(F.col("toxic") == 1, "toxic").when(F.col("quality") == 0, "rough").when(F.col("quality") == 1, "clean")
    return labels.select("doc_id", domain.alias("domain")).where("domain is not null")


def _words(text: Column) -> Column:
    """The distinct lower-case words of a text, marks included."""
    return F.array_distinct(F.split(F.lower(F.coalesce(text, F.lit(""))), r"\s+"))


def domain_keywords(
    docs: DataFrame, labelled: DataFrame, domains: Sequence[str], learn_from: int = LEARN_FROM, keywords: int = KEYWORDS
) -> DataFrame:
    """(word, w_<domain>...): how much more likely than overall a word is in each domain, as logarithms.

    Learnt from at most about ``learn_from`` labelled texts, chosen by hash. Only the ``keywords``
    words that tell domains apart most surely are kept, so the table has a fixed bound. The row of
    the empty word holds the domains' prior weights.
    """
    share = min(1.0, learn_from / max(1, labelled.count()))
    chosen = labelled.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(share * 1_000_000))
    marked = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    words = marked.select("domain", F.explode(F.concat(F.array(F.lit("")), F.array_except(_words(F.col("text")), F.array(F.lit(""))))).alias("word"))
    table = materialize(words.groupBy("word").agg(
        F.count(F.lit(1)).alias("n"), *[F.count_if(F.col("domain") == d).alias(f"n_{d}") for d in domains]
    ))
    texts = table.where("word = ''").first()
    if texts is None:
        return docs.sparkSession.createDataFrame([("", *[0.0] * len(domains))], "word string, " + ", ".join(f"w_{d} double" for d in domains))
    rate = F.col("n") / texts["n"]
    weights = {d: F.log((F.col(f"n_{d}") + _SMOOTHING * rate) / ((texts[f"n_{d}"] + _SMOOTHING) * rate)) for d in domains}
    surprise = sum(
        (F.pow(F.col(f"n_{d}") - rate * texts[f"n_{d}"], 2) / (rate * texts[f"n_{d}"] + 1) for d in domains), F.lit(0.0)
    )
    best = table.where("word <> ''").withColumn("surprise", surprise).where("surprise > 12").orderBy(F.desc("surprise"), "word").limit(keywords)
    prior = table.where("word = ''").select("word", *[F.log((F.col(f"n_{d}") + 1) / (F.col("n") + len(domains))).alias(f"w_{d}") for d in domains])
    return materialize(prior.unionByName(best.select("word", *[weights[d].alias(f"w_{d}") for d in domains])))


def domain_posteriors(docs: DataFrame, keywords: DataFrame, domains: Sequence[str]) -> DataFrame:
    """(doc_id, version, tokens, p_<domain>...): each text's size and its chance to belong to each domain.

    Every text brings the empty word, so all stay in, and its words are summed where they are read.
    Chances are stated in hundredths, which bounds how many different memberships there are.
    """
    words = F.concat(F.array(F.lit("")), F.array_except(_words(F.col("text")), F.array(F.lit(""))))
    rows = docs.select(
        "doc_id", F.xxhash64("text").alias("version"), F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint").alias("tokens"),
        F.explode(words).alias("word"),
    )
    texts = F.count_if(F.col("word") == "")
    scored = rows.join(F.broadcast(keywords), "word").groupBy("doc_id", "version").agg(
        F.max("tokens").alias("tokens"), *[(F.sum(f"w_{d}") / texts).alias(f"w_{d}") for d in domains]
    )
    top = F.greatest(*[F.col(f"w_{d}") for d in domains]) if len(domains) > 1 else F.col(f"w_{domains[0]}")
    odds = {d: F.exp(F.col(f"w_{d}") - top) for d in domains}
    total = sum(odds.values(), F.lit(0.0))
    return scored.select("doc_id", "version", "tokens", *[F.round(odds[d] / total, 2).alias(f"p_{d}") for d in domains])


def _rate(steps: Sequence[Sequence[float]], domains: Sequence[str]) -> Column:
    """A document's rate after ``steps``: from 1, each step moves it along its memberships, within 0 and ``MOST_USES``."""
    if not steps:
        return F.lit(1.0)
    moves = F.array(*[F.array(*map(F.lit, step)) for step in steps])

    def moved(rate: Column, step: Column) -> Column:
        move = sum((F.col(f"p_{d}") * step[k] for k, d in enumerate(domains)), F.lit(0.0))
        return F.least(F.lit(MOST_USES), F.greatest(F.lit(0.0), rate - move))

    return F.aggregate(moves, F.lit(1.0), moved)


def fitted_steps(members: DataFrame, targets: Mapping[str, float]) -> list[list[float]]:
    """Projected gradient steps of the least-squares fit of expected domain tokens to ``targets``.

    Starts from a rate of 1 and keeps every rate within 0 and ``MOST_USES``. A pass over the
    documents sums the tokens that the present rates give every domain, and how far moving the
    documents between those bounds would move these sums; documents of the same memberships have
    the same rate, so the sums run over their few combinations. The step follows the gradient
    scaled by the second sums, or the plain one where that comes no closer. It ends when no step
    comes closer. Targets that can't be reached are logged as warnings.
    """
    domains = list(targets)
    chances = [F.col(f"p_{d}") for d in domains]
    groups = materialize(members.groupBy(*[f"p_{d}" for d in domains]).agg(F.sum("tokens").cast("double").alias("tokens")))

    def sums(steps: Sequence[Sequence[float]]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The tokens of each domain, and the second sums over documents between the bounds and over all."""
        rated = groups.withColumn("rate", _rate(steps, domains))
        free = F.when((F.col("rate") > 0) & (F.col("rate") < MOST_USES), F.col("tokens")).otherwise(0.0)
        pairs = [p * q for p in chances for q in chances]
        wanted = [F.col("tokens") * F.col("rate") * p for p in chances] + [free * pq for pq in pairs] + [F.col("tokens") * pq for pq in pairs]
        row = np.array(rated.agg(*[F.coalesce(F.sum(x), F.lit(0.0)).alias(f"s{i}") for i, x in enumerate(wanted)]).first(), float)
        k = len(domains)
        return row[:k], row[k : k + k * k].reshape(k, k), row[k + k * k :].reshape(k, k)

    steps: list[list[float]] = []
    now, free, every = sums(steps)
    # Rounded memberships needn't add up to 1, so the domains' sums don't give the total.
    tokens = groups.agg(F.sum("tokens")).first()[0]
    if not tokens:
        return steps
    goal = np.array([targets[d] for d in domains]) / sum(targets.values()) * tokens

    def closer() -> bool:
        """Add the first step that comes notably closer to the goal."""
        nonlocal now, free
        gap = now - goal
        scaled = np.linalg.lstsq(free, gap, rcond=1e-9)[0]
        for step in (scaled, scaled / 4, gap / np.linalg.eigvalsh(every)[-1]):
            found = sums([*steps, step.tolist()])
            if np.linalg.norm(found[0] - goal) < (1 - 1e-3) * np.linalg.norm(gap):
                steps.append(step.tolist())
                now, free = found[:2]
                return True
        return False

    while np.abs(now - goal).max() > TOLERANCE * tokens and closer():
        pass
    for domain, given, wanted in zip(domains, now / tokens, goal / tokens):
        if abs(given - wanted) > 0.001:
            _log.warning("domain %s gets %.4f of the tokens, not its target of %.4f", domain, given, wanted)
    return steps


def mixing_rates(docs: DataFrame, labelled: DataFrame, targets: Mapping[str, float] = TARGETS) -> DataFrame:
    """How often each document of ``docs`` (doc_id, text) should be used to reach ``targets``, as far as ``MOST_USES`` allows.

    ``labelled`` (doc_id, domain) teaches a classifier that gives every text its memberships.
    Returns (doc_id, version, tokens, p_<domain>..., rate, copies): ``rate`` is the fitted rate and
    ``copies`` its whole part, plus one with the chance of the rest, drawn from the document's id.
    ``tokens`` are UTF-8 bytes. ``version`` is the text's xxhash64: an id with several texts has a
    row for each, while repeated rows count once. Null and empty texts have no tokens and get the
    rate of their prior memberships. Without labels every rate is 1. Other columns are ignored.
    """
    domains = list(targets)
    keywords = domain_keywords(docs, labelled.where(F.col("domain").isin(domains)), domains)
    members = stored(domain_posteriors(docs, keywords, domains), "domain-memberships")
    steps = fitted_steps(members, targets) if labelled.take(1) else []
    chance = F.pmod(F.xxhash64("doc_id", F.lit("mixing")), F.lit(1 << 20)) / F.lit(float(1 << 20))
    rated = members.withColumn("rate", _rate(steps, domains))
    return rated.withColumn("copies", F.floor(F.col("rate") + chance).cast("int"))


def document_mixing_rates(spark, folder: str) -> DataFrame:
    """The mixing rate of every document of ``folder`` for the usual target weights."""
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    return mixing_rates(spark.read.parquet(f"{folder}/documents.parquet"), labelled_domains(labels)).drop("version")
