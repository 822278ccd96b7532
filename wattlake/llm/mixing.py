"""Mixing a corpus to target shares of domains, with soft membership.

A naive Bayes classifier learned from labelled texts gives every document a
probability for each domain. Projected-gradient least squares then finds
nonnegative rates, one per document, for which the expected tokens of every
domain meet the targets. Documents are only ever aggregated; a step sends one
total per domain to the driver and no Python runs on the executors.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wattlake.llm.corpus import WHITE_SPACE, ascii_lower, keyed_rows, read_corpus_table, stored, text_or_empty

# Labelled texts and words that the classifier is learned from, at most.
MAX_LABELLED = 4_000
MAX_WORDS = 5_000
TOLERANCE = 1e-4
MAX_STEPS = 40

# Shares of tokens by language for a corpus that leans on English less than the web does.
LANGUAGE_SHARES = {"en": 0.6, "de": 0.15, "fr": 0.15, "es": 0.1}


def _words(text: Column) -> Column:
    return F.array_remove(F.split(ascii_lower(text), f"[{WHITE_SPACE}]+"), "")


@dataclass(frozen=True)
class DomainModel:
    """``words`` has each word's log-likelihood by domain, relative to the mean."""

    domains: tuple[str, ...]
    log_prior: tuple[float, ...]
    words: DataFrame


def fit_domains(labelled: DataFrame, domains: tuple[str, ...], max_labelled: int = MAX_LABELLED,
                max_words: int = MAX_WORDS) -> DomainModel:
    """Learn from ``labelled`` (text, domain). Rows of other domains or none are
    left out and copies count once; of the rest a sample by hash of the text
    bounds the work."""
    known = labelled.where(F.col("domain").isin(*domains)).select(text_or_empty().alias("text"), "domain")
    order = F.xxhash64("text")
    # chosen by their hashes alone, so that only chosen texts are moved
    last = known.select(order.alias("order")).distinct().orderBy("order").limit(max_labelled).agg(F.max("order")).first()[0]
    sample = stored(known.where(order <= F.lit(last)).distinct(), "mixing")
    rows = {r["domain"]: r["count"] for r in sample.groupBy("domain").count().collect()}
    counts = (sample.select("domain", F.explode(_words(F.col("text"))).alias("word"))
              .groupBy("word").pivot("domain", list(domains)).count().fillna(0))
    counts = stored(counts.orderBy(F.desc(sum(F.col(f"`{d}`") for d in domains)), "word").limit(max_words), "mixing")
    totals = counts.agg(*[F.coalesce(F.sum(f"`{d}`"), F.lit(0)) for d in domains]).first()
    logs = [F.log((F.col(f"`{d}`") + 0.5) / float(t + 0.5 * max_words)) for d, t in zip(domains, totals)]
    mean = sum(logs) / len(logs)
    words = counts.select("word", *[(x - mean).alias(f"w{i}") for i, x in enumerate(logs)])
    total = sum(rows.values()) + len(domains)
    return DomainModel(domains, tuple(math.log((rows.get(d, 0) + 1) / total) for d in domains), words)


def domain_posteriors(docs: DataFrame, model: DomainModel) -> DataFrame:
    """doc_id, tokens and ``posterior`` (by domain, in the model's order) of
    every row. A text without known words has the prior."""
    n = len(model.domains)
    each = keyed_rows(docs, "text").select("row", "doc_id", F.explode_outer(_words(text_or_empty())).alias("word"))
    scores = (each.join(F.broadcast(model.words), "word", "left")  # at most MAX_WORDS rows
              .groupBy("row", "doc_id").agg(F.count("word").alias("tokens"), *[
                  (F.coalesce(F.sum(f"w{i}"), F.lit(0.0)) + model.log_prior[i]).alias(f"s{i}") for i in range(n)]))
    best = F.greatest(*[f"s{i}" for i in range(n)]) if n > 1 else F.col("s0")
    weights = [F.exp(F.col(f"s{i}") - best) for i in range(n)]
    return scores.select("doc_id", "tokens", F.array(*[w / sum(weights) for w in weights]).alias("posterior"))


def mixing_rates(docs: DataFrame, model: DomainModel, shares: dict[str, float],
                 total_tokens: float | None = None) -> DataFrame:
    """``domain_posteriors`` with the rate at which each document should be read.

    By default the mixture is as large as it must be for no domain to lose
    tokens, so that other domains are repeated rather than documents dropped.
    Domains without any tokens cannot be raised and are passed over; texts
    without tokens keep rates like others, which change nothing.
    """
    table = stored(domain_posteriors(docs, model), "mixing")
    part = [F.col("posterior")[i] for i in range(len(model.domains))]
    totals = lambda rate: [x or 0.0 for x in table.agg(*[F.sum(F.col("tokens") * rate * p) for p in part]).first()]
    have = totals(F.lit(1.0))
    weight = [shares[d] / sum(shares.values()) for d in model.domains]
    total = total_tokens or max((h / w for h, w in zip(have, weight) if w > 0), default=0.0)
    rate, now = F.lit(1.0), have
    for _ in range(MAX_STEPS):
        # gradient of the squared gaps, each relative to the tokens its domain has;
        # in these units a full step is never too long
        gap = [(x - w * total) / h if h > 0 else 0.0 for x, w, h in zip(now, weight, have)]
        if max(map(abs, gap)) < TOLERANCE:
            break
        rate = F.greatest(F.lit(0.0), rate - sum((p * g for p, g in zip(part, gap)), F.lit(0.0)))
        now = totals(rate)
    return table.withColumn("rate", rate)


def mixed(docs: DataFrame, model: DomainModel, shares: dict[str, float]) -> DataFrame:
    """The rows of ``docs``, each as often as its rate says. The fraction of a
    rate is decided by a hash of the doc_id. Rows that share a doc_id, or have
    none, share their mean rate."""
    rates = mixing_rates(docs, model, shares).groupBy(F.col("doc_id").alias("_rated_id")).agg(F.avg("rate").alias("rate"))
    chance = F.pmod(F.xxhash64("_rated_id"), F.lit(1_000_003)) / 1_000_003
    times = rates.select("_rated_id", F.floor(F.round("rate", 3) + chance).cast("int").alias("_times"))
    often = F.explode(F.when(F.col("_times") > 0, F.sequence(F.lit(1), F.col("_times"))))
    row = F.struct(*[docs[c].alias(c) for c in docs.columns]).alias("doc")
    return docs.join(times, docs["doc_id"].eqNullSafe(times["_rated_id"])).select(row, often).select("doc.*")


def fit_languages(docs: DataFrame) -> DomainModel:
    return fit_domains(docs.select("text", F.col("lang").alias("domain")), tuple(LANGUAGE_SHARES))


def mixing_report(spark: SparkSession, folder: str) -> DataFrame:
    """Language posterior and reading rate of every document."""
    docs = read_corpus_table(spark, folder, "documents")
    model = fit_languages(docs)
    rates = mixing_rates(docs, model, LANGUAGE_SHARES)
    return rates.select("doc_id", "tokens", *[F.col("posterior")[i].alias(f"p_{d}") for i, d in enumerate(model.domains)], "rate")
