"""Toxic documents found by a learned lexicon that tolerates misspelling.

The lexicon holds words that labelled toxic documents use in varied contexts
and other documents hardly use. Levenshtein automata for all its terms are
intersected with a trie of the lexicon: one deterministic automaton, built as
far as words need it, tells whether a word is within an edit of some term. Words
that clean documents use are no misspellings, however close they are to a term.
The words around a hit tell abuse from quotation. How much each kind of hit
counts is fitted to the labels.
"""

from __future__ import annotations

import functools
import math
import re
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wattlake.llm.corpus import read_corpus_table, stored, text_or_empty

# Labelled documents that the lexicon and the weights are learned from, at most.
MAX_LABELLED = 20_000
MAX_TERMS = 5_000
MIN_TERM_DOCS = 2
# Most documents with a term must be toxic; otherwise it is only a topic or a language they share.
MIN_TOXIC_SHARE = 0.8
# A term's left neighbours must vary: copies of one document repeat theirs.
MIN_CONTEXT_SHARE = 0.35
FUZZY_LENGTH = 4
# Clean words close to a term that only one labelled text has, by text: about as
# often a new text has another one, which would pass for a misspelling.
MAX_NEW_NEIGHBOURS = 0.0005
WINDOW_WORDS = 6
THRESHOLD = 0.3

WORD = re.compile(r"[^\W_]+")
QUOTE_MARKS = frozenset("\"“”„«»")
REPORTING = frozenset("said says wrote called quote quoted sagte schrieb nannte dit écrit dijo escribió".split())

HIT_KINDS = ("direct", "misspelled", "quoted")
MAX_HITS = 12
# Starting point of the fit, and what it stays near when labels say little.
PRIOR = np.array([-4.0, 2.0, 1.0, 0.5])


@dataclass(frozen=True)
class Lexicon:
    """Toxic terms, other words within an edit of one, and terms with so many
    such neighbours that only their exact spelling counts."""

    terms: tuple[str, ...]
    others: frozenset[str] = frozenset()
    exact: frozenset[str] = frozenset()

    def __iter__(self) -> Iterator[str]:
        return iter(self.terms)


class LexiconAutomaton:
    """Accepts words within one edit of a lexicon term (terms of up to three
    letters and those in ``exact``: none).

    A state is a set of (trie node, edits so far); states and transitions are
    made when a word first needs them and then reused.
    """

    MAX_STEPS = 400_000

    def __init__(self, terms: Iterable[str], exact: frozenset[str] = frozenset()):
        self.children: list[dict[str, int]] = [{}]
        self.term_at: dict[int, int] = {}
        for term in terms:
            node = 0
            for c in term:
                node = self.children[node].setdefault(c, len(self.children))
                if node == len(self.children):
                    self.children.append({})
            self.term_at[node] = 1 if len(term) >= FUZZY_LENGTH and term not in exact else 0
        self._reset()

    def _reset(self) -> None:
        self.steps: dict = {}
        self.edits: dict = {}
        self.start = self._closed({(0, 0)})

    def _closed(self, items: set) -> frozenset:
        """With the states reached by leaving out a character of the term."""
        skipped = {(child, 1) for node, edits in items if edits == 0 for child in self.children[node].values()}
        return frozenset(items | skipped)

    def _step(self, state: frozenset, c: str) -> frozenset | None:
        items = set()
        for node, edits in state:
            child = self.children[node].get(c)
            if child is not None:
                items.add((child, edits))
            if edits == 0:
                items.add((node, 1))
                items.update((other, 1) for other in self.children[node].values())
        return self._closed(items) if items else None

    def distance(self, word: str) -> int | None:
        """0 for a term, 1 for a misspelled one, None for other words."""
        if len(self.steps) > self.MAX_STEPS:
            self._reset()
        state = self.start
        for c in word:
            key = (state, c)
            if key not in self.steps:
                self.steps[key] = self._step(state, c)
            state = self.steps[key]
            if state is None:
                return None
        if state not in self.edits:
            self.edits[state] = min((e for node, e in state if e <= self.term_at.get(node, -1)), default=None)
        return self.edits[state]


class HitCounter:
    """Counts hits of a text by kind; remembers the verdict on each word."""

    MAX_WORDS = 500_000

    def __init__(self, lexicon: Lexicon):
        self.automaton = LexiconAutomaton(lexicon, lexicon.exact)
        self.others = lexicon.others
        self.known: dict[str, int | None] = {}

    def _distance(self, word: str) -> int | None:
        if word not in self.known:
            if len(self.known) >= self.MAX_WORDS:
                self.known.clear()
            self.known[word] = None if word in self.others else self.automaton.distance(word)
        return self.known[word]

    def __call__(self, text: str) -> tuple[int, int, int]:
        text = text.lower()
        distances = {w: d for w in set(WORD.findall(text)) if (d := self._distance(w)) is not None}
        counts = [0, 0, 0]
        if distances:
            words = [(m.group(), m.start(), m.end()) for m in WORD.finditer(text)]
            for i, (word, start, end) in enumerate(words):
                if word in distances:
                    near = words[max(0, i - WINDOW_WORDS):i + WINDOW_WORDS + 1]
                    before, after = text[near[0][1]:start], text[end:near[-1][2] + 1]
                    quoted = (QUOTE_MARKS & set(before) and QUOTE_MARKS & set(after)
                              or any(w in REPORTING for w, *_ in near))
                    counts[2 if quoted else distances[word]] += 1
        return tuple(min(n, MAX_HITS) for n in counts)


@functools.lru_cache(maxsize=2)
def hit_counter(lexicon: Lexicon) -> HitCounter:
    return HitCounter(lexicon)


def hits(lexicon: Lexicon):
    """A column function: text to the number of hits of each kind."""

    @F.pandas_udf("direct int, misspelled int, quoted int")
    def count(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        counter = hit_counter(lexicon)
        for series in texts:
            yield pd.DataFrame([counter(t) for t in series], columns=list(HIT_KINDS), dtype="int32")

    return count


def crowded_terms(terms: tuple[str, ...], words: list[str], most: float) -> frozenset[str]:
    """Terms with more than ``most`` of ``words`` close to them: equal once a
    character at most is left out of each."""
    shorter = lambda word: {word, *(word[:i] + word[i + 1:] for i in range(len(word)))}
    having = defaultdict(set)
    for term in terms:
        for rest in shorter(term):
            having[rest].add(term)
    close = Counter(term for word in words for term in set().union(*(having.get(rest, ()) for rest in shorter(word))))
    return frozenset(term for term, n in close.items() if n > most)


def learn_lexicon(labelled: DataFrame) -> tuple[Lexicon, Lexicon]:
    """Terms typical of toxic texts. ``labelled`` (text, toxic) is bounded by
    ``MAX_LABELLED``, and so is what comes back.

    The second lexicon is for fitting weights to the same texts: a word that only
    one clean text has is not among its other words, as if that text were new.
    """
    words = F.regexp_extract_all(F.lower("text"), F.lit(r"[\p{L}\p{N}]+"), 0)
    toxic = F.col("toxic") == 1
    totals = labelled.agg(F.count_if(toxic).alias("toxic"), F.count("*").alias("all")).first()
    share = (totals["toxic"] + 1) / (totals["all"] + 2)
    k, n = F.col("toxic_docs"), F.col("toxic_docs") + F.col("clean_docs")
    # log-likelihood ratio against 'as toxic as any word'; chance alone should pass about one word
    evidence = k * F.log(k / (n * share)) + F.when(n > k, (n - k) * F.log((n - k) / (n * (1 - share)))).otherwise(0.0)
    counts = stored(
        labelled.select("toxic", F.explode(F.array_distinct(words)).alias("word")).groupBy("word")
        .agg(F.count_if(toxic).alias("toxic_docs"), F.count_if(~toxic).alias("clean_docs")), "toxicity")
    typical = k / n >= max(share, MIN_TOXIC_SHARE)
    candidates = counts.where((k >= MIN_TERM_DOCS) & typical).select("word", "toxic_docs", evidence.alias("evidence"))
    with_before = F.arrays_zip(words.alias("word"), F.concat(F.array(F.lit("")), words).alias("before"))
    contexts = (labelled.where(toxic).select(F.explode(with_before).alias("w")).where("w.word IS NOT NULL")
                .groupBy("w.word").agg(F.count_distinct("w.before").alias("contexts")))
    chosen = (candidates.where(F.col("evidence") >= math.log(candidates.count() + 1)).join(contexts, "word")
              .where(F.col("contexts") >= F.greatest(F.lit(2), MIN_CONTEXT_SHARE * k))
              .orderBy(F.desc("evidence"), "word").limit(MAX_TERMS).select("word").collect())
    terms = tuple(r.word for r in chosen)

    @F.pandas_udf("boolean")
    def close(words: pd.Series) -> pd.Series:
        automaton = hit_counter(Lexicon(terms)).automaton
        return words.map(lambda w: automaton.distance(w) == 1).astype(bool)

    others = counts.where(~typical).where(close("word")).select("word", "clean_docs").collect()
    exact = crowded_terms(terms, [r.word for r in others if r.clean_docs == 1], 1 + MAX_NEW_NEIGHBOURS * totals["all"])
    return tuple(Lexicon(terms, frozenset(r.word for r in others if r.clean_docs >= least), exact) for least in (1, 2))


def fit_weights(counted: list[tuple], ridge: float = 0.5, steps: int = 60) -> np.ndarray:
    """Logistic regression on a histogram of (hits by kind, toxic, documents)
    by Newton's method, held near ``PRIOR``; no kind of hit speaks for a clean text.
    A misspelled term counts nearly as much as the term unless labels deny it."""
    if not counted:
        return PRIOR
    table = np.array(counted, dtype=float)
    # the third weight is fitted as its difference from the second
    apart = np.eye(4)
    apart[2, 1] = 1
    x, y, n = np.c_[np.ones(len(table)), table[:, :3]] @ apart, table[:, 3], table[:, 4]
    prior = np.linalg.solve(apart, PRIOR)
    w = prior.copy()
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        gradient = x.T @ (n * (p - y)) + ridge * (w - prior)
        hessian = (x * (n * p * (1 - p))[:, None]).T @ x + ridge * np.eye(4)
        w = w - np.clip(np.linalg.solve(hessian, gradient), -1, 1)
        w = apart @ w
        w[1:] = np.maximum(w[1:], 0)
        w = np.linalg.solve(apart, w)
    return apart @ w


def fit_toxicity(docs: DataFrame, labels: DataFrame, max_labelled: int = MAX_LABELLED) -> tuple[Lexicon, np.ndarray]:
    """Lexicon and weights from at most ``max_labelled`` labelled documents,
    chosen by a hash of their id. Rows without a label or an id are left out."""
    chosen = (labels.where("doc_id IS NOT NULL AND toxic IS NOT NULL").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_labelled))
    labelled = stored(docs.select("doc_id", text_or_empty().alias("text")).join(F.broadcast(chosen), "doc_id")
                      .select("text", "toxic"), "toxicity")
    lexicon, fitting = learn_lexicon(labelled)
    histogram = (labelled.select("toxic", hits(fitting)("text").alias("hit"))
                 .groupBy("hit.direct", "hit.misspelled", "hit.quoted", F.col("toxic").cast("int")).count().collect())
    return lexicon, fit_weights([tuple(r) for r in histogram])


def toxicity_score(lexicon: Lexicon, weights: np.ndarray) -> Column:
    """Probability that the row's text is toxic; a missing text counts as empty."""
    hit = hits(lexicon)(text_or_empty())
    total = sum((hit[k] * float(w) for k, w in zip(HIT_KINDS, weights[1:])), F.lit(float(weights[0])))
    return 1 / (1 + F.exp(-total))


def without_toxic(docs: DataFrame, labels: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """The rows whose text scores below ``threshold``, with all their columns."""
    lexicon, weights = fit_toxicity(docs, labels)
    return docs.where(toxicity_score(lexicon, weights) < threshold)


def toxicity_report(spark: SparkSession, folder: str) -> DataFrame:
    """Scores of all documents; a quarter of the labels is held out of the fit."""
    docs, labels = (read_corpus_table(spark, folder, t) for t in ("documents", "labels"))
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    lexicon, weights = fit_toxicity(docs, labels.where(~held_out))
    return (docs.select("doc_id", held_out.alias("held_out"), toxicity_score(lexicon, weights).alias("score"))
            .withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int")))
