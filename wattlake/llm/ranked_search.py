"""Ranked lexical search with range-maximum tables over posting lists.

Documents are indexed in shards. Within a shard every query starts from one
interval with all documents. The impacts of each posting list are held in a
sparse table that answers range maxima in constant time; their sum over the
query's terms bounds the score of any document in an interval. Intervals are
taken best first and split at the document with the largest single impact, which
is scored exactly. An interval whose bound is below the scores already found is
never opened. Shards are searched independently and their best documents merged.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wattlake.llm.corpus import LOWER, UPPER, read_corpus_table, stored, text_or_empty

BEST = 50
# Documents of a shard; a posting's place in it takes PLACE_BITS.
PLACE_BITS = 12
SHARD_DOCUMENTS = 1 << PLACE_BITS
# Query terms that are looked up in one pass over the corpus; more take further passes.
TERMS_PER_PASS = 20_000

_SIGNS = bytes(ord(" ") if chr(b) not in LOWER + UPPER + "0123456789" and b < 128 else b for b in range(256))
_SIGNS = _SIGNS.translate(bytes.maketrans(UPPER.encode(), LOWER.encode()))


def terms_of(text: str) -> list[bytes]:
    """Runs of digits, letters and characters beyond ASCII; only A to Z are lower-cased."""
    return text.encode().translate(_SIGNS).split()


def index_documents(docs: DataFrame, vocabulary: dict[bytes, int]) -> DataFrame:
    """Shards of posting lists for the terms in ``vocabulary``, one per row.

    documents and sizes describe documents by place, in ascending order of
    doc_id (missing ones last); terms and holders list the shard's terms with
    the number of their postings, which follow each other in places and counts.
    ``n_documents`` and ``n_terms`` cover documents without any of these terms too.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def shard(rows: list[tuple], with_terms: int, n_terms: int) -> pa.RecordBatch:
        rows = sorted(rows, key=lambda r: (r[0] is None, r[0] or 0))
        size = [len(r[2]) for r in rows]
        flat = lambda values: np.fromiter((x for v in values for x in v), dtype=np.int64, count=sum(size))
        term, count = flat(r[2].keys() for r in rows), flat(r[2].values() for r in rows)
        order = np.argsort(term, kind="stable")
        terms, holders = np.unique(term, return_counts=True)
        values = {"documents": [r[0] for r in rows], "sizes": [r[1] for r in rows], "terms": terms, "holders": holders,
                  "places": np.repeat(np.arange(len(rows)), size)[order], "counts": count[order]}
        lists = [pa.array([v], pa.list_(pa.int64())) for v in values.values()]
        return pa.RecordBatch.from_arrays([*lists, pa.array([with_terms]), pa.array([n_terms])], names=[*values, "n_documents", "n_terms"])

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        rows, with_terms, n_terms = [], 0, 0
        for batch in batches:
            for doc_id, text in zip(batch.column(0), batch.column(1)):
                words = terms_of(text.as_py())
                found = Counter(map(known.get, words))
                found.pop(None, None)
                with_terms += bool(words)
                n_terms += len(words)
                if found:
                    rows.append((doc_id.as_py(), len(words), found))
                if len(rows) == SHARD_DOCUMENTS:
                    yield shard(rows, with_terms, n_terms)
                    rows, with_terms, n_terms = [], 0, 0
        if with_terms:
            yield shard(rows, with_terms, n_terms)

    lists = ", ".join(f"{c} array<long>" for c in ("documents", "sizes", "terms", "holders", "places", "counts"))
    return (docs.select(F.col("doc_id").cast("long").alias("doc_id"), text_or_empty().alias("text"))
            .mapInArrow(index, f"{lists}, n_documents long, n_terms long"))


class Shard:
    """Range maxima over the impacts of each posting list.

    A table entry is an impact with the place of its document in the lowest
    bits; level k covers 2**k postings from its position on.
    """

    def __init__(self, terms: np.ndarray, holders: np.ndarray, places: np.ndarray, impacts: np.ndarray, documents: int):
        self.levels = [(impacts << PLACE_BITS) + places]
        for k in range(int(holders.max(initial=1)).bit_length() - 1):
            last = self.levels[-1]
            self.levels.append(np.maximum(last, np.append(last[1 << k:], np.zeros(min(1 << k, len(last)), dtype=np.int64))))
        self.levels = np.stack(self.levels)
        self.terms = terms
        # postings of each term before each place, counted from the first list on
        column = np.repeat(np.arange(len(terms)), holders)
        self.before = np.zeros((documents + 1, len(terms)), dtype=np.int32)
        self.before[places + 1, column] = 1
        np.cumsum(self.before, axis=0, out=self.before)
        self.before += (np.cumsum(holders) - holders).astype(np.int32)

    def largest(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """The largest entry between two positions of a list; 0 if there is none."""
        size = end - start
        level = np.frexp(np.maximum(size, 1))[1] - 1
        last = self.levels.shape[1] - 1
        found = np.maximum(self.levels[level, np.minimum(start, last)], self.levels[level, np.maximum(end - (1 << level), 0)])
        return np.where(size > 0, found, 0)


class Queries:
    """Terms of all queries one after the other, as columns of a shard."""

    def __init__(self, numbers: np.ndarray, terms: np.ndarray, shard: Shard):
        at = np.minimum(np.searchsorted(shard.terms, terms), len(shard.terms) - 1)
        here = shard.terms[at] == terms
        self.columns = at[here]
        self.numbers, self.first, self.size = np.unique(numbers[here], return_index=True, return_counts=True)

    def terms_of(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Columns of the terms of each of ``queries``, the entry they belong to
        and where each entry begins."""
        size = self.size[queries]
        begin = np.cumsum(size) - size
        entry = np.repeat(np.arange(len(queries)), size)
        return self.columns[np.arange(len(entry)) - begin[entry] + self.first[queries][entry]], entry, begin


def search_shard(shard: Shard, queries: Queries, floor: np.ndarray, best: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Query, place and score of the ``best`` documents of each query, as far as
    they reach ``floor``; equal scores go by place.

    All queries advance together: in each step, each opens the better half of
    its intervals, by their bounds.
    """
    number = len(queries.numbers)
    floor = floor[queries.numbers].copy()
    ends = len(shard.before) - 1

    def bounded(query: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        """Intervals as columns: query, from, to, the bound and where to split."""
        column, entry, begin = queries.terms_of(query)
        top = shard.largest(shard.before[low[entry], column], shard.before[high[entry], column])
        bound = np.add.reduceat(top >> PLACE_BITS, begin)
        return np.stack([query, low, high, bound, np.maximum.reduceat(top, begin) & (SHARD_DOCUMENTS - 1)])

    def scores(query: np.ndarray, place: np.ndarray) -> np.ndarray:
        column, entry, begin = queries.terms_of(query)
        at = shard.before[place[entry], column]
        held = shard.before[place[entry] + 1, column] > at
        return np.add.reduceat(np.where(held, shard.levels[0, np.minimum(at, shard.levels.shape[1] - 1)] >> PLACE_BITS, 0), begin)

    everything = np.arange(number)
    waiting = bounded(everything, np.zeros(number, dtype=np.int64), np.full(number, ends))
    found = np.zeros((3, 0), dtype=np.int64)
    while waiting.shape[1]:
        highest = np.zeros(number, dtype=np.int64)
        np.maximum.at(highest, waiting[0], waiting[3])
        opened = waiting[3] >= (floor + highest)[waiting[0]] // 2
        query, low, high, _, split = waiting[:, opened]
        found = np.concatenate((found, [query, split, scores(query, split)]), axis=1)
        found = found[:, found[2] >= np.maximum(floor, 1)[found[0]]]
        found = found[:, np.lexsort((found[1], -found[2], found[0]))]
        first = np.searchsorted(found[0], everything)
        rank = np.arange(found.shape[1]) - first[found[0]]
        floor[found[0, rank == best - 1]] = found[2, rank == best - 1]
        found = found[:, rank < best]
        halves = np.concatenate(([query, low, split], [query, split + 1, high]), axis=1)
        halves = halves[:, halves[1] < halves[2]]
        waiting = waiting[:, ~opened]
        if halves.shape[1]:
            waiting = np.concatenate((waiting, bounded(*halves)), axis=1)
        waiting = waiting[:, waiting[3] >= np.maximum(floor, 1)[waiting[0]]]
    return queries.numbers[found[0]], found[1], found[2]


def _numbered(column: pa.ChunkedArray) -> tuple[np.ndarray, pa.Array]:
    """The number of each value, and the distinct values; a missing one is a value too."""
    coded = column.combine_chunks().dictionary_encode(null_encoding="encode")
    return coded.indices.to_numpy().astype(np.int64), coded.dictionary


def _best_by_task(index: DataFrame, items: pa.ChunkedArray, term: np.ndarray, item_type: str, best: int) -> DataFrame:
    """item_id, doc_id and score of each item's best documents in every shard.
    ``items`` and ``term`` pair an item's id with the number of each of its terms."""
    totals = index.agg(F.sum("n_documents"), F.sum("n_terms")).first()
    n, length = (int(x or 0) for x in totals)
    held = (index.select(F.explode(F.arrays_zip("terms", "holders")).alias("t")).groupBy("t.terms")
            .agg(F.sum("t.holders").alias("df")).toPandas())
    weight = np.zeros(term.max() + 1, dtype=np.int64)
    weight[held["terms"].to_numpy(dtype=np.int64)] = [math.floor(1000 * math.log((2 * n + 2) / (2 * df + 1))) for df in held["df"]]
    number, ids = _numbered(items)
    order = np.lexsort((term, number))
    shared = index.sparkSession.sparkContext.broadcast((ids, number[order], term[order], weight))
    columns = ["documents", "sizes", "terms", "holders", "places", "counts"]

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, number, term, weight = shared.value
        floor = np.zeros(len(ids), dtype=np.int64)
        for lists in ([c[row].values for c in batch.columns] for batch in batches for row in range(batch.num_rows)):
            sizes, terms, holders, places, counts = (x.to_numpy() for x in lists[1:])
            if not len(terms):
                continue
            norm = 50 + 50 * sizes * n // length
            impacts = np.repeat(weight[terms], holders) * (1_000_000_000 * counts // (1000 * counts + 20 * norm[places]))
            shard = Shard(terms, holders, places, impacts, len(sizes))
            query, place, score = search_shard(shard, Queries(number, term, shard), floor, best)
            # documents of the task's later shards must do as well as the last of these
            least = np.full(len(ids), np.iinfo(np.int64).max)
            np.minimum.at(least, query, score)
            floor = np.where(np.bincount(query, minlength=len(ids)) == best, least, floor)
            yield pa.RecordBatch.from_arrays([ids.take(pa.array(query)), lists[0].take(pa.array(place)), pa.array(score)],
                                             names=["item_id", "doc_id", "score"])

    return index.select(*columns).mapInArrow(search, f"item_id {item_type}, doc_id long, score long")


def search(docs: DataFrame, items: DataFrame, best: int = BEST) -> DataFrame:
    """The ``best`` documents for each of ``items`` (item_id, text): item_id,
    rank, doc_id and score.

    Equal scores go by doc_id, missing ones last. Items that share an id, or have
    none, are one item with the terms of all. Items and documents without terms,
    missing texts among them, find nothing and are never found. Repeated
    documents are ranked each. Items with more terms than one pass looks up take
    further passes over the documents.
    """
    distinct_terms = F.udf(lambda text: sorted(set(terms_of(text))), "array<binary>")
    pairs = stored(items.select("item_id", F.explode(distinct_terms(text_or_empty())).alias("term")).distinct(), "ranked_search")
    passes = -(-pairs.count() // TERMS_PER_PASS)
    found = docs.sparkSession.createDataFrame([], f"item_id {dict(items.dtypes)['item_id']}, doc_id long, score long")
    for i in range(passes):
        chosen = pairs.where(F.pmod(F.xxhash64("item_id"), F.lit(passes)) == i).toArrow()
        if chosen.num_rows:
            term, words = _numbered(chosen["term"])
            index = stored(index_documents(docs, {w: c for c, w in enumerate(words.to_pylist())}), "ranked_search")
            found = found.unionByName(_best_by_task(index, chosen["item_id"], term, dict(items.dtypes)["item_id"], best))
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), F.col("doc_id").asc_nulls_last())
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= best).select("item_id", "rank", "doc_id", "score")


def search_report(spark: SparkSession, folder: str) -> DataFrame:
    """The documents that answer each benchmark item best."""
    return search(read_corpus_table(spark, folder, "documents"), read_corpus_table(spark, folder, "benchmark"))
