"""Packing documents into as few token sequences as possible: best fit decreasing.

Documents are placed from the longest to the shortest, each into the open
sequence with the least room that still takes it. A segment tree over the
remaining capacities finds that sequence in logarithmic time. Documents of one
length are alike, so the order of placement follows from how many there are of
each length: that count, bounded by the length of a sequence, is all the driver
needs, and every document then finds its own place. The result is that of one
best fit over the whole corpus, however it is partitioned.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wattlake.llm.corpus import read_corpus_table, stored
from wattlake.llm.tokens import token_pieces

MAX_TOKENS = 2048
END_ID = 0


def piece_lengths(tokens: int, max_tokens: int = MAX_TOKENS) -> list[int]:
    """The whole document, or full sequences after a first piece with the rest."""
    full, rest = divmod(tokens, max_tokens)
    return [rest] * (rest > 0) + [max_tokens] * full


class OpenSequences:
    """Sequences by remaining capacity, under a segment tree that tells which
    capacities occur. Sequences with equal contents are one range of numbers."""

    def __init__(self, capacity: int):
        self.leaves = 1 << capacity.bit_length()
        self.occurs = [False] * (2 * self.leaves)
        self.ranges: list[list[tuple[int, int]]] = [[] for _ in range(capacity + 1)]

    def _update(self, room: int) -> None:
        node = room + self.leaves
        self.occurs[node] = bool(self.ranges[room])
        while node > 1:
            node //= 2
            self.occurs[node] = self.occurs[2 * node] or self.occurs[2 * node + 1]

    def add(self, room: int, first: int, number: int) -> None:
        if number:
            self.ranges[room].append((first, number))
            self._update(room)

    def take(self, room: int) -> tuple[int, int]:
        found = self.ranges[room].pop()
        self._update(room)
        return found

    def tightest(self, length: int) -> int | None:
        """The smallest remaining capacity of at least ``length``."""
        node = length + self.leaves
        while not self.occurs[node]:
            while node & 1:  # a right child: go up until there is something to the right
                node //= 2
            if node == 0:
                return None
            node += 1
        while node < self.leaves:
            node = 2 * node if self.occurs[2 * node] else 2 * node + 1
        return node - self.leaves


def best_fit_plan(counts: dict[int, int], capacity: int) -> np.ndarray:
    """Where best fit decreasing puts ``counts[length]`` pieces of each length.

    A row (length, rank, per, sequence, offset) places the pieces of that length
    from number ``rank`` on, ``per`` of them in each sequence from ``sequence``
    on, the first at ``offset``. Each length uses up whole ranges but for the
    last one, so the number of rows depends on the capacity, not on the corpus.
    """
    free, opened, plan = OpenSequences(capacity), 0, []
    for length in sorted(counts, reverse=True):
        rank, left = 0, counts[length]
        while left:
            room = free.tightest(length)
            if room is None:
                room, first, number = capacity, opened, -(-left // (capacity // length))
                opened += number
            else:
                first, number = free.take(room)
            # a sequence that has taken a piece is the tightest until it is full
            per = room // length
            whole = min(number, left // per)
            rest = left % per if whole < number else 0
            for sequences, at, each in ((whole, first, per), (int(rest > 0), first + whole, rest)):
                if sequences:
                    plan.append((length, rank, each, at, capacity - room))
                    free.add(room - each * length, at, sequences)
                    rank += sequences * each
                    left -= sequences * each
            used = whole + (rest > 0)
            free.add(room, first + used, number - used)
    return np.array(plan, dtype=np.int64).reshape(-1, 5)


def fill_sequences(pieces: DataFrame, max_tokens: int = MAX_TOKENS) -> DataFrame:
    """``pieces`` with sequence_id (from 0, without gaps) and offset.

    ``length`` is at most ``max_tokens`` and at least 1; other columns are
    carried along. Pieces are numbered within a length and a partition, and
    shifted by the pieces of that length in earlier partitions, so a length that
    most pieces have is no hot key.
    """

    @F.pandas_udf("long")
    def number(lengths: Iterator[pd.Series]) -> Iterator[pd.Series]:
        seen = np.zeros(max_tokens + 1, dtype=np.int64)
        for batch in lengths:
            values = batch.to_numpy()
            yield pd.Series(batch.groupby(values).cumcount().to_numpy() + seen[values])
            seen += np.bincount(values, minlength=max_tokens + 1)

    columns = [F.col(f"piece.{c}") for c in pieces.columns]
    rows = stored(pieces.select(F.struct(*pieces.columns).alias("piece"), F.col("length").alias("size"),
                                F.spark_partition_id().alias("part"), number.asNondeterministic()("length").alias("number")), "best_fit")
    counts = stored(rows.groupBy("size", "part").count(), "best_fit")
    earlier = Window.partitionBy("size").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    shifts = counts.select("size", "part", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("shift"))
    totals = {r["size"]: r["total"] for r in counts.groupBy("size").agg(F.sum("count").alias("total")).collect()}
    plan = best_fit_plan(totals, max_tokens)
    plan = plan[np.lexsort((plan[:, 1], plan[:, 0]))]
    shared = rows.sparkSession.sparkContext.broadcast(plan)

    @F.pandas_udf("sequence_id long, offset long")
    def place(lengths: pd.Series, ranks: pd.Series) -> pd.DataFrame:
        size, first, per, sequence, offset = shared.value.T
        key = lambda length, rank: (length << 48) + rank
        at = np.searchsorted(key(size, first), key(lengths.to_numpy(), ranks.to_numpy()), side="right") - 1
        turn, within = np.divmod(ranks.to_numpy() - first[at], per[at])
        return pd.DataFrame({"sequence_id": sequence[at] + turn, "offset": offset[at] + within * size[at]})

    return (rows.join(shifts, ["size", "part"])
            .select("piece", place("size", F.col("number") + F.col("shift")).alias("place"))
            .select(*columns, "place.sequence_id", "place.offset"))


def cut_documents(docs: DataFrame, tokenizer_dir: str, max_tokens: int = MAX_TOKENS, end_id: int = END_ID) -> DataFrame:
    """Token ids of whole documents; only those longer than a sequence are cut.
    See ``token_pieces`` for the columns and for missing and repeated rows."""
    return token_pieces(docs, tokenizer_dir, end_id, lambda tokens: piece_lengths(tokens, max_tokens))


def pack_best_fit(docs: DataFrame, tokenizer_dir: str, max_tokens: int = MAX_TOKENS) -> DataFrame:
    """The pieces of ``cut_documents``, with their ids, and where they go."""
    return fill_sequences(cut_documents(docs, tokenizer_dir, max_tokens), max_tokens)


def best_fit_report(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """The place of every piece, with a checksum of its ids instead of the ids."""
    pieces = cut_documents(read_corpus_table(spark, folder, "documents"), tokenizer_dir or os.environ["TOKENIZER_DIR"])
    return fill_sequences(pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32")))
