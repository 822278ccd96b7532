"""Phrases whose words stand together more often than their parts suggest.

Every word position starts one window of up to ``MAX_WORDS`` words, padded where
its piece of text ends. Only these longest windows are counted; Spark's ROLLUP
over their columns then sums them to the counts of all shorter phrases, since a
phrase occurs wherever a longest window starts with it.

A phrase that is frequent enough consists of frequent words, pairs and triples.
Hashes of these are therefore counted first, and a window is cut where it would take
in a rare one. The frequent ones are known from tables of bits, whose size doesn't
depend on the corpus; others that share such a bit pass too. So no frequent phrase
is lost, and most windows that occur once or twice stay out of the shuffle.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wattlake.llm.corpus import LOWER, UPPER, read_corpus_table, shuffles_removed, stored, text_or_empty

MAX_WORDS = 4
MIN_COUNT = 30
BEST = 2000
# A phrase says nothing new if a longer one has this share of its occurrences, in percent.
CONTAINED = 80
# Lengths of the phrases that windows are cut by, and the logarithm of the number
# of bits that tell which of one length are frequent, 16 MB each.
CUT_BY = (1, 2, 3)
TABLE_BITS = 27
# Characters whose words are held in memory at a time.
SLICE_CHARS = 3_000_000

# Whatever ends a piece becomes a full stop, which no word contains.
_ENDS = ".,;:!?\n\x0b\x0c\r"
_SIGNS = bytes.maketrans((UPPER + _ENDS).encode(), (LOWER + "." * len(_ENDS)).encode())
END = b"."


def words_and_ends(text: str) -> list[bytes]:
    """Lower-cased words, with a full stop between pieces and after the last."""
    return text.encode().translate(_SIGNS).replace(END, b" . ").split() + [END]


class Codes(dict):
    """Consecutive numbers for distinct words, with a hash of each."""

    def __init__(self):
        super().__init__({END: 0})
        self.hashes = [0]

    def __missing__(self, word: bytes) -> int:
        code = self[word] = len(self)
        self.hashes.append(xxhash.xxh64_intdigest(word))
        return code


def _coded(batches: Iterator[pd.DataFrame]) -> Iterator[tuple[str, list[bytes], np.ndarray, np.ndarray]]:
    """By language and slice: distinct words, and for each position the code of
    its word (0 ends a piece) and a hash of it."""
    for batch in batches:
        for (lang, _), texts in batch["text"].groupby([batch["lang"], batch["text"].str.len().cumsum() // SLICE_CHARS]):
            known = Codes()
            codes = np.fromiter(map(known.__getitem__, itertools.chain.from_iterable(map(words_and_ends, texts))), dtype=np.int64)
            yield lang, list(known), codes, np.array(known.hashes, dtype=np.uint64)[codes] ^ np.uint64(xxhash.xxh64_intdigest(lang))


def _ahead(values: np.ndarray, by: int) -> np.ndarray:
    return np.concatenate((values[by:], np.zeros(min(by, len(values)), dtype=values.dtype)))


def phrases_at(codes: np.ndarray, hashes: np.ndarray, frequent: dict[int, np.ndarray]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For lengths from 1 word up: whether a phrase of that length starts at each
    position, all of whose parts are in their tables, and its hash."""
    there, mixed = codes > 0, hashes
    for size in range(1, MAX_WORDS + 1):
        if size > 1:
            there = there & _ahead(there, 1)
            mixed = (mixed ^ mixed >> np.uint64(29)) * np.uint64(0x9E3779B97F4A7C15) + _ahead(hashes, size - 1)
        key = (mixed * np.uint64(0xD6E8FEB86659FD93) >> np.uint64(16)).astype(np.int64)
        if size in frequent:
            bit = key & (1 << TABLE_BITS) - 1
            there = there & (frequent[size][bit >> 6] >> (bit & 63) & 1 == 1)
        yield there, key


def frequent_phrases(texts: DataFrame, size: int, shorter: Broadcast, min_count: int) -> np.ndarray:
    """A bit for the last digits of each hash whose phrases occur ``min_count`` times."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for _, _, codes, hashes in _coded(batches):
            there, key = next(itertools.islice(phrases_at(codes, hashes, shorter.value), size - 1, None))
            key, n = np.unique(key[there], return_counts=True)
            yield pd.DataFrame({"key": key, "n": n})

    with shuffles_removed(texts.sparkSession):
        often = texts.mapInPandas(count, "key long, n int").groupBy("key").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count)
        found = (often.select(F.col("key").bitwiseAND((1 << TABLE_BITS) - 1).alias("bit"))
                 .groupBy(F.shiftright("bit", 6).alias("at")).agg(F.bit_or(F.expr("shiftleft(1L, CAST(bit & 63 AS INT))")).alias("bits"))).toPandas()
    table = np.zeros(1 << TABLE_BITS - 6, dtype=np.int64)
    table[found["at"].to_numpy(dtype=np.int64)] = found["bits"]
    return table


def _unique_rows(columns: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """The first position and the number of each distinct row of codes."""
    key = columns[0]
    for column in columns[1:]:  # at most 2**31 distinct prefixes and codes each
        _, key = np.unique(key, return_inverse=True)
        key = (key << 32) + column
    _, first, n = np.unique(key, return_index=True, return_counts=True)
    return first, n


def longest_windows(texts: DataFrame, min_count: int) -> DataFrame:
    """``lang``, w1 to w4 (null where padded) and n, some partial counts of the
    windows that start at each word."""
    context, tables = texts.sparkSession.sparkContext, {}
    for size in CUT_BY:
        tables[size] = frequent_phrases(texts, size, context.broadcast(dict(tables)), min_count)
    frequent = context.broadcast(tables)
    names = [f"w{i + 1}" for i in range(MAX_WORDS)]

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for lang, known, codes, hashes in _coded(batches):
            columns = [np.where(there, _ahead(codes, by), 0) for by, (there, _) in enumerate(phrases_at(codes, hashes, frequent.value))]
            single = columns[1] == 0
            # rare words are counted together, without their names
            n = np.bincount(columns[0][single & (codes > 0)], minlength=len(known))
            alone = np.flatnonzero(n)
            rest = [c[~single] for c in columns]
            first, number = _unique_rows(rest)
            words = np.array([None] + [w.decode() for w in known[1:]], dtype=object)
            parts = [np.append(alone if i == 0 else np.zeros_like(alone), c[first]) for i, c in enumerate(rest)]
            yield pd.DataFrame({"lang": lang} | {c: words[p] for c, p in zip(names, parts)} | {"n": np.append(n[alone], number)})

    return texts.mapInPandas(count, f"lang string, {', '.join(f'{c} string' for c in names)}, n long")


def phrase_counts(docs: DataFrame, min_count: int = MIN_COUNT) -> tuple[DataFrame, DataFrame]:
    """Counts of phrases (lang, words, f) that occur ``min_count`` times, and of
    all words by language (lang, n)."""
    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), text_or_empty().alias("text"))
    names = [f"w{i + 1}" for i in range(MAX_WORDS)]
    totals = longest_windows(texts, min_count).rollup("lang", *names).agg(F.sum("n").alias("f"), F.grouping_id().alias("level"))
    # level has a bit for each column that was summed over, the last column first
    full = [F.col("level") == (1 << MAX_WORDS - size) - 1 for size in range(MAX_WORDS + 1)]
    whole = full[0]
    for size in range(1, MAX_WORDS + 1):
        whole = whole | (full[size] & F.col(names[size - 1]).isNotNull())
    table = stored(totals.where(whole & ((F.col("f") >= min_count) | full[0]))
                   .select("lang", F.array_compact(F.array(*names)).alias("words"), "f"), "collocations")
    return table.where("size(words) > 0"), table.where("size(words) = 0").select("lang", F.col("f").alias("n"))


def _exact(count: Column | str) -> Column:
    return (F.col(count) if isinstance(count, str) else count).cast("decimal(20,0)")


def scored_phrases(counts: DataFrame) -> DataFrame:
    """Every phrase of two words or more with its weakest cut: lang, words, a
    (its count), l and r (the counts of its parts) and score."""
    phrases = counts.where("size(words) > 1").select("lang", "words", F.col("f").alias("a"))
    cuts = phrases.select("*", F.explode(F.sequence(F.lit(1), F.size("words") - 1)).alias("k"))
    part = lambda words, name: counts.select("lang", F.col("words").alias(words), F.col("f").alias(name))
    cuts = (cuts.withColumns({"left": F.slice("words", 1, F.col("k")), "right": F.slice("words", F.col("k") + 1, F.size("words"))})
            .join(part("left", "l"), ["lang", "left"]).join(part("right", "r"), ["lang", "right"])
            .withColumn("score", F.expr("CAST(2000000 AS DECIMAL(7,0)) * CAST(a AS DECIMAL(20,0)) DIV (CAST(l AS DECIMAL(20,0)) + r)")))
    weakest = F.min_by(F.struct("l", "r", "score"), F.struct("score", "k")).alias("cut")
    return cuts.groupBy("lang", "words", "a").agg(weakest).select("lang", "words", "a", "cut.*")


def without_contained(phrases: DataFrame) -> DataFrame:
    """Phrases that no longer one contains nearly as often as they occur."""
    size = F.size("words")
    inner = F.expr("flatten(transform(sequence(2, size(words) - 1), n -> "
                   "transform(sequence(1, size(words) - n + 1), i -> slice(words, i, n))))")
    longest = (phrases.where(size > 2).select("lang", F.explode(inner).alias("words"), "a")
               .groupBy("lang", "words").agg(F.max("a").alias("longer")))
    contained = _exact("longer") * 100 >= _exact("a") * CONTAINED
    return phrases.join(longest, ["lang", "words"], "left").where(~F.coalesce(contained, F.lit(False))).drop("longer")


def collocations(docs: DataFrame, min_count: int = MIN_COUNT, best: int = BEST) -> DataFrame:
    """The ``best`` phrases of each language: lang, rank, phrase, a, l, r, n, score.

    Missing languages count as ``und`` and missing texts as empty; repeated rows
    count each time. Words are separated by blanks and tabs, pieces end at
    punctuation and line ends. Equal scores go by count, then by phrase.
    """
    counts, totals = phrase_counts(docs, min_count)
    left = without_contained(stored(scored_phrases(counts), "collocations")).withColumn("phrase", F.array_join("words", " "))
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = left.withColumn("rank", F.row_number().over(order).cast("long")).where(F.col("rank") <= best)
    return ranked.join(totals, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def collocation_report(spark: SparkSession, folder: str) -> DataFrame:
    """Phrases that stand out in each language of the documents."""
    return collocations(read_corpus_table(spark, folder, "documents"))
