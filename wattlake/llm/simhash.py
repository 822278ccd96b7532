"""Near duplicates by SimHash with pivot distance tables.

A document's fingerprint is the bitwise majority of its shingles' hashes, and
fingerprints within a few bits of each other are linked. Two fingerprints whose
distances to any reference fingerprint differ by more than the limit cannot be
that close, so a table of distances to many references discards most pairs
before the bits are compared. Pairs come from buckets that agree in two of five
blocks of bits: with at most three differing bits, two blocks always agree.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wattlake.llm.components import connected_components
from wattlake.llm.corpus import read_corpus_table, stored, text_or_empty

SHINGLE_WORDS = 3
MAX_BITS = 3
HASH_SEED = 42
PIVOTS = np.random.default_rng(5).integers(0, 2**64, size=24, dtype=np.uint64)


def fingerprint(text: str, words_per_shingle: int = SHINGLE_WORDS) -> int:
    """Majority of the bits of all shingles' XXH64; 0 for a text without words."""
    words = text.encode().lower().split()  # of bytes, these only know ASCII letters and white space
    if not words:
        return 0
    n = min(words_per_shingle, len(words))
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), dtype=np.int64, count=len(words)) + 1)
    starts = np.concatenate(([0], ends[:len(words) - n]))
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(joined[a:b], HASH_SEED) for a, b in zip(starts.tolist(), (ends[n - 1:] - 1).tolist())),
                         dtype="<u8", count=len(starts))
    ones = np.zeros(64, dtype=np.int64)
    for at in range(0, len(hashes), 65536):  # bits of a long text in slices
        ones += np.unpackbits(hashes[at:at + 65536].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def simhash(words_per_shingle: int = SHINGLE_WORDS):
    """A column function from text to fingerprint, as a signed long."""

    @F.pandas_udf("long")
    def each(texts: pd.Series) -> pd.Series:
        return pd.Series(np.array([fingerprint(t, words_per_shingle) for t in texts], dtype=np.uint64).view(np.int64))

    return each


def _bucket_keys(print_: Column, max_bits: int) -> Column:
    """A key for every choice of two among ``max_bits + 2`` blocks of bits."""
    edges = [64 * i // (max_bits + 2) for i in range(max_bits + 3)]
    blocks = [((1 << b) - 1) ^ ((1 << a) - 1) for a, b in itertools.pairwise(edges)]
    masks = [x | y for x, y in itertools.combinations(blocks, 2)]
    signed = [m - (1 << 64) if m >> 63 else m for m in masks]
    return F.array(*[F.struct(F.lit(i).cast("byte").alias("blocks"), print_.bitwiseAND(F.lit(m)).alias("bits"))
                     for i, m in enumerate(signed)])


def spanning_links(prints: np.ndarray, max_bits: int, pivots: np.ndarray = PIVOTS) -> list[tuple[int, int]]:
    """Links that connect whatever is connected at ``max_bits``, without all
    pairs: a fingerprint that has been reached is not compared with again."""
    table = np.bitwise_count(prints[:, None] ^ pivots[None, :]).astype(np.int8)
    left, found = np.arange(len(prints)), []
    while len(left):
        reached, left = [left[0]], left[1:]
        while reached and len(left):
            x = reached.pop()
            near = np.flatnonzero(np.abs(table[left] - table[x]).max(axis=1) <= max_bits)
            near = near[np.bitwise_count(prints[left[near]] ^ prints[x]) <= max_bits]
            if len(near):
                found += [(int(x), int(y)) for y in left[near]]
                reached += left[near].tolist()
                left = np.delete(left, near)
    return found


def _linked(batches: Iterator[pd.DataFrame], max_bits: int) -> Iterator[pd.DataFrame]:
    """Links within runs of equal keys; rows arrive sorted by key."""
    rest = None
    for batch in itertools.chain(batches, [None]):
        last = batch is None
        rows = rest if last else batch if rest is None else pd.concat([rest, batch], ignore_index=True)
        if rows is None or not len(rows):
            continue
        blocks, bits, prints = (rows[c].to_numpy() for c in ("blocks", "bits", "print"))
        starts = np.flatnonzero(np.r_[True, (bits[1:] != bits[:-1]) | (blocks[1:] != blocks[:-1])])
        if last:
            rest = None
        else:  # the last key may go on in the next batch
            rest, starts = rows.iloc[starts[-1]:], starts
        ends = np.r_[starts[1:], len(rows)] if last else starts[1:]
        a, b = [], []
        for start, end in zip(starts[:len(ends)].tolist(), ends.tolist()):
            if end - start > 1:
                group = prints[start:end]
                for x, y in spanning_links(group.view(np.uint64), max_bits):
                    a.append(group[x])
                    b.append(group[y])
        yield pd.DataFrame({"a": np.array(a, dtype=np.int64), "b": np.array(b, dtype=np.int64)})


def _grouped(docs: DataFrame, order: Column, carry: tuple[str, ...], words_per_shingle: int, max_bits: int) -> DataFrame:
    """One row per input row: doc_id, ``carry``, print (the fingerprint) and
    first, the smallest ``order`` that links lead to."""
    rows = stored(docs.select("doc_id", *carry, simhash(words_per_shingle)(text_or_empty()).alias("print")), "simhash")
    classes = stored(rows.groupBy("print").agg(F.min(order).alias("least")), "simhash")
    keys = F.explode(_bucket_keys(F.col("print"), max_bits)).alias("key")
    links = (classes.select("print", keys).select("key.*", "print")
             .repartition("blocks", "bits").sortWithinPartitions("blocks", "bits")
             .mapInPandas(lambda batches: _linked(batches, max_bits), "a long, b long").distinct())
    roots = connected_components(links)
    named = classes.join(roots, classes["print"] == roots["node"], "left").select(
        "print", "least", F.coalesce("root", "print").alias("root"))
    named = stored(named, "simhash")
    names = named.groupBy("root").agg(F.min("least").alias("first"))
    components = stored(named.join(names, "root").select("print", "first"), "simhash")
    return rows.join(components, "print")


def near_duplicate_groups(docs: DataFrame, words_per_shingle: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """One row per input row: doc_id, fingerprint (long) and component_id, the
    smallest doc_id that links lead to.

    Equal fingerprints are one class from the start, so copies are never paired.
    Missing and empty texts have fingerprint 0 and are linked like others; rows
    without doc_id belong to groups but never name them.
    """
    return _grouped(docs, F.col("doc_id"), (), words_per_shingle, max_bits).select(
        "doc_id", F.col("print").alias("fingerprint"), F.col("first").alias("component_id"))


def without_near_duplicates(docs: DataFrame, words_per_shingle: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """One document of each group, with all its columns: the one with the
    smallest doc_id, or any if none has one.

    Rows are told apart by doc_id and a hash of the text, so different texts may
    share a doc_id or have none. Of rows that repeat both, one is kept.
    """
    hashed = docs.withColumn("_text_hash", F.sha2(text_or_empty(), 256))
    order = F.struct(F.col("doc_id").isNull().alias("unknown"), "doc_id", "_text_hash")
    groups = _grouped(hashed, order, ("_text_hash",), words_per_shingle, max_bits)
    stays = F.col("doc_id").eqNullSafe(F.col("first.doc_id")) & (F.col("_text_hash") == F.col("first._text_hash"))
    dropped = groups.where(~stays).select("doc_id", "_text_hash").distinct()
    keys = [F.col("d.doc_id").eqNullSafe(F.col("x.doc_id")), F.col("d._text_hash") == F.col("x._text_hash")]
    same = Window.partitionBy("doc_id", "_text_hash").orderBy("doc_id")
    return (hashed.alias("d").join(dropped.alias("x"), keys, "left_anti").withColumn("_repeat", F.row_number().over(same))
            .where("_repeat = 1").select(*docs.columns))


def near_duplicate_report(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and group of near duplicates of every document."""
    groups = near_duplicate_groups(read_corpus_table(spark, folder, "documents"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
