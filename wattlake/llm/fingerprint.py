"""Locality-sensitive document fingerprints: quartile bucket digests.

Byte triplets are hashed into buckets and counted. The digest keeps for each
bucket the quartile its count falls in, and the text's length on a logarithmic
scale. Two digests are compared by a difference score with an upper bound, so
similar texts have similar digests whatever their length.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattlake.llm.corpus import read_corpus_table, text_or_empty

BUCKETS = 256
LENGTH_STEPS = 4  # per doubling
# Unrelated texts differ by about this much; larger differences say no more.
MAX_DIFFERENCE = 416
STEP_COST = np.array([0, 1, 2, 6])


def digest(data: bytes) -> bytes:
    """One byte for the length, then two bits per bucket. Fewer than three
    bytes have no triplets; all their buckets are in the lowest quartile."""
    b = np.frombuffer(data, dtype=np.uint8).astype(np.uint32)
    if len(b) >= 3:
        mixed = (b[:-2] * np.uint32(0x9E3779B1) ^ b[1:-1] * np.uint32(0x85EBCA77)) + b[2:] * np.uint32(0xC2B2AE3D)
        counts = np.bincount((mixed * np.uint32(0x27D4EB2F)) >> np.uint32(24), minlength=BUCKETS)
    else:
        counts = np.zeros(BUCKETS, dtype=int)
    limits = np.sort(counts)[[BUCKETS // 4 - 1, BUCKETS // 2 - 1, 3 * BUCKETS // 4 - 1]]
    quartile = np.searchsorted(limits, counts, side="left").astype(np.uint8).reshape(-1, 4)
    packed = quartile @ np.array([64, 16, 4, 1], dtype=np.uint8)
    return bytes([min(255, int(LENGTH_STEPS * math.log2(len(data) + 1)))]) + packed.astype(np.uint8).tobytes()


def likeness(a: bytes, b: bytes) -> float:
    """1 for equal digests, 0 from ``MAX_DIFFERENCE`` on."""
    x, y = (np.frombuffer(d[1:], dtype=np.uint8)[:, None] >> np.array([6, 4, 2, 0], dtype=np.uint8) & 3 for d in (a, b))
    difference = abs(a[0] - b[0]) + STEP_COST[np.abs(x.astype(int) - y.astype(int))].sum()
    return float(max(0.0, 1 - difference / MAX_DIFFERENCE))


def fingerprints(docs: DataFrame) -> DataFrame:
    """``docs`` with a column ``fingerprint`` (hex); a missing text counts as empty."""

    @F.pandas_udf("string")
    def each(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: digest(t.encode()).hex())

    return docs.withColumn("fingerprint", each(text_or_empty()))


def _dealt_in_order(docs: DataFrame) -> DataFrame:
    """Rows in ranges of descending doc_id, each range followed by the first
    row of the next one (``ahead`` = 1), the last by the very first.

    Ranges start at ids that occur, found by an approximate quantile; only
    that list, one id per range, reaches the driver. Rows without id come last.
    """
    spark = docs.sparkSession
    ranges = 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    shares = [i / ranges for i in range(1, ranges)]
    found = docs.agg(F.max("doc_id").alias("top"), F.percentile_approx("doc_id", shares, 100 * ranges).alias("starts")).first()
    starts = np.array(sorted({*(found["starts"] or []), *([found["top"]] if found["top"] is not None else [])}, reverse=True), dtype="int64")
    last = max(0, len(starts) - 1)

    @F.pandas_udf("array<int>")
    def places(ids: pd.Series, missing: pd.Series) -> pd.Series:
        """The range of an id; for one that starts a range, also the range before."""
        values, missing = ids.to_numpy(), missing.to_numpy(dtype=bool)
        at = np.searchsorted(-starts, -values, side="right") - 1
        at[missing] = last
        first = ~missing & (starts[at] == values) if len(starts) else np.zeros(len(at), dtype=bool)
        return pd.Series([[a, a - 1 if a else last] if f else [a] for a, f in zip(at.tolist(), first.tolist())])

    # missing ids travel as a flag: beside them, pandas would round large ids
    rows = docs.select(F.coalesce("doc_id", F.lit(0)).cast("long").alias("doc_id"), F.col("doc_id").isNull().alias("missing"),
                       text_or_empty().alias("text"))
    return (rows.select("*", F.posexplode(places("doc_id", "missing")).alias("ahead", "range"))
            .repartition(ranges // 4, "range")
            .sortWithinPartitions("range", "ahead", "missing", F.desc("doc_id"), F.xxhash64("text")))


def edited(text: str, following: str) -> str:
    """``text`` with its last half replaced by as much of the next text's start."""
    half = len(text) // 2
    return text[:len(text) - half] + following[:half]


def edit_comparison(docs: DataFrame) -> DataFrame:
    """Per row, the fingerprint of its text and of its text with the last half
    taken from the next document, and how alike they are.

    Documents follow each other by descending doc_id (repeated ids by a hash of
    the text, missing ids last), and the first follows the last. Texts pass
    through one shuffle, and tasks hold one batch of rows at a time.
    """

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        pending, first = None, None  # the row that waits for its successor; the first row of a range without one ahead
        columns = ["doc_id", "missing", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"]

        def joined(row, following):
            mixed = edited(row[2], following[2]).encode()
            changed = digest(mixed)
            return (*row[1], len(row[2]), hashlib.sha256(mixed).hexdigest(), row[3].hex(), changed.hex(),
                    likeness(row[3], changed), likeness(row[3], following[3]))

        for batch in batches:
            rows = []
            for at, ahead, doc_id, missing, text in zip(*[batch[c] for c in ("range", "ahead", "doc_id", "missing", "text")]):
                if ahead and (pending is None or pending[0] != at):
                    continue  # a repeated first row of the next range
                row = (at, (doc_id, missing), text, digest(text.encode()))
                if pending is not None and pending[0] == at:
                    rows.append(joined(pending, row))
                elif pending is not None:  # only rows without any id have no row ahead
                    rows.append(joined(pending, first))
                if pending is None or pending[0] != at:
                    first = row
                pending = None if ahead else row
            if rows:
                yield pd.DataFrame(rows, columns=columns)
        if pending is not None:
            yield pd.DataFrame([joined(pending, first)], columns=columns)

    found = _dealt_in_order(docs).mapInPandas(
        compare, "doc_id long, missing boolean, n_chars long, edited_sha256 string, fingerprint string, "
                 "edited_fingerprint string, near_edited double, near_next double")
    return found.withColumn("doc_id", F.when(~F.col("missing"), F.col("doc_id"))).drop("missing")


def fingerprint_report(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of all documents, and how they respond to an edit."""
    return edit_comparison(read_corpus_table(spark, folder, "documents"))
