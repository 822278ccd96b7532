"""Removal of passages that earlier documents already have.

Every suffix of a text, cut off after ``depth`` bytes, is put into groups by
passes over ever finer digits, as a depth-limited radix sort does; groups that
are left after the last pass are exactly the repeated windows. The first digit
is the smallest hash among the short strings inside a window. Neighbouring
windows mostly share it, so a whole run of them travels as one row, and equal
windows of any two documents share it too. Runs whose digit no other document
has drop out. The second digit is the hash of the run's text, which settles
runs that are repeated as a whole. Only the windows of runs that agree in part,
at the edges of a passage, are told apart one by one.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wattlake.llm.corpus import read_corpus_table, stored, text_or_empty

DEPTH = 50
GRAM = 20
FACTOR = 0x9E3779B97F4A7C15
SYMBOLS = np.random.default_rng(11).integers(0, 2**64, size=256, dtype=np.uint64)
# Positions carry a checksum of their text, so that texts that share a doc_id are
# not mixed up. Those without one, of which there may be many, also have a hash.
TAG_BITS = 32
ROWS_PER_BATCH = 200_000


class RollingHash:
    """64-bit hashes of any substring of a text, from sums of weighted symbols."""

    powers = np.ones(1, dtype=np.uint64)
    inverse = np.ones(1, dtype=np.uint64)

    def __init__(self, data: bytes):
        n = len(data)
        if len(RollingHash.powers) <= n:
            size = max(2 * n, 1 << 16)
            for name, base in (("powers", FACTOR), ("inverse", pow(FACTOR, -1, 2**64))):
                steps = np.full(size, base, dtype=np.uint64)
                steps[0] = 1
                setattr(RollingHash, name, np.multiply.accumulate(steps))
        weighted = SYMBOLS[np.frombuffer(data, dtype=np.uint8)] * self.powers[:n]
        self.sums = np.concatenate((np.zeros(1, dtype=np.uint64), np.cumsum(weighted, dtype=np.uint64)))

    def between(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return self._mixed((self.sums[end] - self.sums[start]) * self.inverse[start])

    def windows(self, length: int) -> np.ndarray:
        n = len(self.sums) - length
        return self._mixed((self.sums[length:] - self.sums[:n]) * self.inverse[:n])

    @staticmethod
    def _mixed(h: np.ndarray) -> np.ndarray:
        return (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)


def _sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    reach = 1
    while 2 * reach <= width:
        values = np.minimum(values[:-reach], values[reach:])
        reach *= 2
    rest = width - reach
    return np.minimum(values[:len(values) - rest], values[rest:]) if rest else values


def window_runs(rolling: RollingHash, depth: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First digits of runs of windows, with each run's first and last window."""
    least = _sliding_min(rolling.windows(GRAM), depth - GRAM + 1)
    starts = np.concatenate(([0], np.flatnonzero(least[1:] != least[:-1]) + 1))
    return least[starts], starts, np.append(starts[1:], len(least)) - 1


def _tag(data: bytes) -> int:
    return zlib.crc32(data) & ((1 << TAG_BITS) - 1)


def _in_batches(rows: Iterator[dict[str, np.ndarray]]) -> Iterator[pd.DataFrame]:
    """Frames of bounded size from the arrays of single texts."""
    waiting, n = [], 0
    for row in rows:
        waiting.append(row)
        n += len(row["at"])
        if n >= ROWS_PER_BATCH:
            yield pd.DataFrame({c: np.concatenate([r[c] for r in waiting]) for c in waiting[0]})
            waiting, n = [], 0
    if waiting:
        yield pd.DataFrame({c: np.concatenate([r[c] for r in waiting]) for c in waiting[0]})


def _runs(docs: DataFrame, depth: int) -> DataFrame:
    def each(batches: Iterator[pd.DataFrame]):
        for batch in batches:
            for place, key, text in zip(batch["place"], batch["key"], batch["text"]):
                data = text.encode()
                if len(data) >= depth:
                    rolling = RollingHash(data)
                    digit, first, last = window_runs(rolling, depth)
                    yield {"digit": digit.view(np.int64), "whole": rolling.between(first, last + depth).view(np.int64),
                           "place": np.full(len(first), place), "key": np.full(len(first), key), "at": (first << TAG_BITS) + _tag(data)}

    return docs.mapInPandas(lambda batches: _in_batches(each(batches)), "digit long, whole long, place long, key long, at long")


def _single_windows(docs: DataFrame, depth: int) -> DataFrame:
    """Every window of the runs listed in ``runs``."""

    def each(batches: Iterator[pd.DataFrame]):
        for batch in batches:
            for place, key, text, runs in zip(batch["place"], batch["key"], batch["text"], batch["runs"]):
                data = text.encode()
                wanted = np.sort(runs[runs & ((1 << TAG_BITS) - 1) == _tag(data)] >> TAG_BITS)
                if len(wanted):
                    rolling = RollingHash(data)
                    _, first, last = window_runs(rolling, depth)
                    last = last[np.searchsorted(first, wanted)]
                    at = np.repeat(wanted, last - wanted + 1) + _counted(last - wanted + 1)
                    yield {"window": rolling.between(at, at + depth).view(np.int64), "place": np.full(len(at), place),
                           "key": np.full(len(at), key), "at": (at << TAG_BITS) + _tag(data)}

    return docs.mapInPandas(lambda batches: _in_batches(each(batches)), "window long, place long, key long, at long")


def _counted(sizes: np.ndarray) -> np.ndarray:
    """0, 1, ... up to each size, one after the other."""
    ends = np.cumsum(sizes)
    return np.arange(ends[-1]) - np.repeat(ends - sizes, sizes)


def kept_bytes(data: bytes, runs: np.ndarray, windows: np.ndarray, depth: int) -> tuple[bytes, int]:
    """What is left without the given runs and windows, and the number of gaps."""
    tagged = [x[x & ((1 << TAG_BITS) - 1) == _tag(data)] >> TAG_BITS for x in (runs, windows)]
    if not len(tagged[0]) and not len(tagged[1]):
        return data, 0
    change = np.zeros(len(data) + 1, dtype=np.int32)
    if len(tagged[0]):
        _, first, last = window_runs(RollingHash(data), depth)
        np.add.at(change, tagged[0], 1)
        np.add.at(change, last[np.searchsorted(first, tagged[0])] + depth, -1)
    np.add.at(change, tagged[1], 1)
    np.add.at(change, tagged[1] + depth, -1)
    covered = np.cumsum(change[:-1]) > 0
    return np.frombuffer(data, dtype=np.uint8)[~covered].tobytes(), int(covered[0]) + int((covered[1:] & ~covered[:-1]).sum())


def without_repeated_spans(docs: DataFrame, depth: int = DEPTH) -> DataFrame:
    """One row per input row: doc_id, n_bytes, n_spans removed and ``kept``, the
    UTF-8 bytes not covered by a window that also starts in a document with a
    smaller doc_id.

    Texts shorter than ``depth`` and missing ones stay whole. Rows without
    doc_id count as one last document, and so do rows that share a doc_id: they
    do not shorten each other.
    """
    place = F.coalesce(F.col("doc_id").cast("long"), F.lit(2**63 - 1))
    key = F.when(F.col("doc_id").isNull(), F.xxhash64(text_or_empty())).otherwise(F.lit(0).cast("long"))
    texts = docs.select("doc_id", place.alias("place"), key.alias("key"), text_or_empty().alias("text"))
    group = Window.partitionBy("digit")
    runs = stored(
        _runs(texts.select("place", "key", "text"), depth).repartition("digit")
        .withColumn("earliest", F.min("place").over(Window.partitionBy("digit", "whole")))
        .withColumns({"least": F.min("place").over(group), "most": F.max("place").over(group),
                      "one": F.min("whole").over(group), "other": F.max("whole").over(group)})
        .where("least < most AND (earliest < place OR one <> other)")
        .select("place", "key", "at", (F.col("earliest") < F.col("place")).alias("repeated")), "repeated_spans")
    partly = runs.where("NOT repeated").groupBy("place", "key").agg(F.collect_set("at").alias("runs"))
    windows = stored(
        _single_windows(texts.join(partly, ["place", "key"]).select("place", "key", "text", "runs"), depth)
        .withColumn("earliest", F.min("place").over(Window.partitionBy("window")))
        .where("earliest < place").select("place", "key", "at"), "repeated_spans")
    both = (runs.where("repeated").select("place", "key", F.col("at").alias("run"), F.lit(None).cast("long").alias("window"))
            .unionByName(windows.select("place", "key", F.lit(None).cast("long").alias("run"), F.col("at").alias("window")))
            .groupBy("place", "key").agg(F.collect_set("run").alias("runs"), F.collect_set("window").alias("windows")))
    none = F.array().cast("array<long>")

    @F.pandas_udf("kept binary, n_spans long")
    def cut(texts: pd.Series, runs: pd.Series, windows: pd.Series) -> pd.DataFrame:
        rows = [kept_bytes(t.encode(), r, w, depth) for t, r, w in zip(texts, runs, windows)]
        return pd.DataFrame(rows, columns=["kept", "n_spans"])

    return (texts.join(both, ["place", "key"], "left")
            .select("doc_id", F.octet_length("text").cast("long").alias("n_bytes"),
                    cut("text", F.coalesce("runs", none), F.coalesce("windows", none)).alias("cut"))
            .select("doc_id", "n_bytes", "cut.n_spans", "cut.kept"))


def repeated_span_report(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document earlier ones already have, and a hash of the rest."""
    found = without_repeated_spans(read_corpus_table(spark, folder, "documents"))
    return found.select("doc_id", "n_bytes", (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"), "n_spans",
                        F.sha2("kept", 256).alias("kept_sha256"))
