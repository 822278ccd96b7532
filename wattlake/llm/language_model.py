"""Scoring texts with a word n-gram model smoothed by deleted interpolation.

A token is a word or the end of a text. The next token has a maximum-likelihood
estimate given the one before it, one on its own and a uniform one, mixed with
weights that depend on how often the context was seen. The weights are learned
by expectation-maximisation on counts held out of the estimates, of which only a
histogram is collected.

Every word and every pair of neighbouring tokens is counted, and most pairs are
rare. So texts are dealt into slices. A slice asks for the counts of its different
words and pairs, packed by hash into one row per bucket; a bucket sums what all
slices ask for and answers in the same order, so that keys travel only once.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wattlake.llm.corpus import keyed_rows, read_corpus_table, stored, text_or_empty

# Characters of a slice, whose tokens are held in memory at a time; a longer text is a slice of its own.
SLICE_CHARS = 4_000_000
# Characters of all texts per bucket of words and pairs: the number of buckets grows with the corpus.
BUCKET_CHARS = 24_000_000
EM_STEPS = 30
# What a text is for: scored only, counted, or counted and held out to tune the weights.
SCORED, COUNTED, TUNING = 0, 1, 2


class WordHashes(dict):
    """XXH64 by word; remembers the first words it meets."""

    MAX_WORDS = 300_000

    def __missing__(self, word: bytes) -> int:
        value = xxhash.xxh64_intdigest(word, 42)
        if len(self) < self.MAX_WORDS:
            self[word] = value
        return value


HASHES = WordHashes()  # shared by the slices that a Python worker meets


def packed(values: np.ndarray) -> bytes:
    """64-bit numbers, compressed byte by byte: the high bytes of small ones take no room."""
    return zstandard.compress(values.view(np.uint8).reshape(-1, 8).T.tobytes(), 1)


def unpacked(value: bytes) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(value), dtype=np.uint8).reshape(8, -1)
    return np.ascontiguousarray(planes.T).view(np.uint64).ravel()


def packed_rows(table: pa.Table) -> bytes:
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, table.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as writer:
        writer.write_table(table)
    return sink.getvalue().to_pybytes()


def unpacked_rows(value: bytes) -> pa.Table:
    return pa.ipc.open_stream(value).read_all()


def slices(docs: DataFrame) -> DataFrame:
    """Neighbouring rows of one role (row, role, text, ...) as one row: the slice's number,
    its role and characters, and its packed rows."""

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = pd.DataFrame({c: batch[c].to_numpy() for c in ("row", "role")} | {"chars": pc.utf8_length(batch["text"]).to_numpy()})
            part = rows.groupby("role")["chars"].cumsum() // SLICE_CHARS
            table = pa.Table.from_batches([batch]).drop_columns(["row", "role"])
            for (role, _), group in rows.groupby(["role", part.rename("part")]):
                yield pa.RecordBatch.from_pydict({
                    "slice": pa.array([group["row"].iloc[0]], pa.int64()), "role": pa.array([role], pa.int32()),
                    "chars": pa.array([group["chars"].sum()], pa.int64()), "rows": pa.array([packed_rows(table.take(pa.array(group.index)))], pa.binary())})

    return docs.mapInArrow(deal, "slice long, role int, chars long, rows binary")


def tokens(texts: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The position of each token's text, the token's hash and the hash of its pair
    with the one before. Words are lower-cased and the empty string ends a text;
    the end also stands before the first word."""
    # of bytes, lower and split only know ASCII letters and white space
    found = [t.encode().lower().split() + [b""] for t in texts.to_pylist()]
    lengths = np.fromiter(map(len, found), dtype=np.int64, count=len(found))
    words = np.fromiter(map(HASHES.__getitem__, itertools.chain.from_iterable(found)), dtype=np.uint64, count=lengths.sum())
    return np.repeat(np.arange(len(found)), lengths), words, (np.roll(words, 1) << np.uint64(1)) ^ words


def count_keys(texts: DataFrame, buckets: int) -> DataFrame:
    """Per slice and bucket the counts of the slice's different words and pairs in all
    training texts and in those that tune the weights, in the order of their hashes. One row of
    each bucket also has its number of different training words and of training and tuning tokens."""

    def ask(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for number, role, rows in batch[["slice", "role", "rows"]].itertuples(index=False):
                _, *kinds = tokens(unpacked_rows(rows)["text"])
                asked = {"slice": number, "role": role, "bucket": np.arange(buckets)}
                for name, found in zip(("words", "pairs"), kinds):
                    keys, n = np.unique(found, return_counts=True)
                    # a bucket is a range of hashes, so the steps between its sorted keys are small numbers
                    ends = np.searchsorted((keys >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32), np.arange(buckets + 1, dtype=np.uint64))
                    between = list(itertools.pairwise(ends))
                    asked[name] = [packed(np.diff(keys[a:b], prepend=np.uint64(0))) for a, b in between]
                    asked[f"{name}_n"] = [packed(n[a:b]) for a, b in between]
                yield pd.DataFrame(asked)

    def answer(asked: pd.DataFrame) -> pd.DataFrame:
        out = pd.DataFrame({"slice": asked["slice"], "bucket": asked["bucket"], "vocabulary": 0, "counted": 0, "tuning": 0})
        for name in ("words", "pairs"):
            keys = [np.cumsum(unpacked(x), dtype=np.uint64) for x in asked[name]]
            ends = np.cumsum([len(k) for k in keys])
            n, role = np.concatenate([unpacked(x) for x in asked[f"{name}_n"]]), np.repeat(asked["role"].to_numpy(), np.diff(ends, prepend=0))
            different, place = np.unique(np.concatenate(keys), return_inverse=True)
            counts = [np.bincount(place, weights=n * (role >= least), minlength=len(different)).astype(np.int64) for least in (COUNTED, TUNING)]
            if name == "words":
                out.loc[out.index[0], ["vocabulary", "counted", "tuning"]] = [(counts[0] > 0).sum(), counts[0].sum(), counts[1].sum()]
            out[name] = [packed(np.concatenate([c[p] for c in counts])) for p in np.split(place, ends[:-1])]
        return out

    return (texts.select("slice", "role", "rows")
            .mapInPandas(ask, "slice long, role int, bucket int, words binary, words_n binary, pairs binary, pairs_n binary")
            .groupBy("bucket").applyInPandas(answer, "slice long, bucket int, vocabulary long, counted long, tuning long, words binary, pairs binary"))


def token_counts(texts: pa.ChunkedArray, answers: pa.Table) -> tuple[np.ndarray, ...]:
    """Each token's text and the training and tuning counts of its pair, of itself and of
    the token before it."""
    at, *kinds = tokens(texts)
    answers = answers.sort_by("bucket")
    words, pairs = (
        np.concatenate([unpacked(x).view(np.int64).reshape(2, -1) for x in answers[name].to_pylist()], axis=1)[:, np.unique(found, return_inverse=True)[1]]
        for name, found in zip(("words", "pairs"), kinds))
    return at, pairs, words, np.roll(words, 1, axis=1)


def mixture_weights(parts: np.ndarray, group: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Weights per group that make ``counts`` likeliest under a mixture of the
    columns of ``parts``, by expectation-maximisation."""
    groups, n = int(group.max(initial=0)) + 1, parts.shape[1]
    weights = np.full((groups, n), 1 / n)
    for _ in range(EM_STEPS):
        joint = weights[group] * parts
        shares = joint / np.maximum(joint.sum(axis=1, keepdims=True), 1e-300) * counts[:, None]
        sums = np.stack([np.bincount(group, weights=s, minlength=groups) for s in shares.T], axis=1) + 0.01
        weights = sums / sums.sum(axis=1, keepdims=True)
    return weights


def context_class(context: np.ndarray) -> np.ndarray:
    """Contexts seen about equally often share their weights."""
    return np.floor(np.log2(context + 1)).astype(np.int64)


def fit_weights(texts: DataFrame, answers: DataFrame, n: int, uniform: float) -> np.ndarray:
    """Weights of the three estimates by class of the context, from estimates without the
    tuning texts. Tokens with nearly equal estimates are one cell of the histogram
    that is collected; ``n`` is the number of tokens that the estimates rest on."""

    def histogram(table: pa.Table, counts: pa.Table) -> pa.Table:
        _, *found = token_counts(unpacked_rows(table["rows"][0].as_py())["text"], counts)
        pair, word, context = (c[0] - c[1] for c in found)
        parts = pd.DataFrame({"pair": pair / np.maximum(context, 1), "alone": word / max(1, n)})
        # a cell below all others is for what was never seen
        cells = {f"{c}_cell": np.round(4 * np.log2(parts[c].clip(lower=1e-30))).astype(int) for c in ("pair", "alone")}
        parts = parts.assign(context=context_class(context), n=1, **cells)
        return pa.Table.from_pandas(parts.groupby(["context", *cells], as_index=False)[["n", "pair", "alone"]].sum(), preserve_index=False)

    schema = "context long, pair_cell long, alone_cell long, n long, pair double, alone double"
    tuning = texts.where(F.col("role") == TUNING).select("slice", "rows")
    cells = (tuning.groupBy("slice").cogroup(answers.join(tuning.select("slice"), "slice", "left_semi").groupBy("slice"))
             .applyInArrow(histogram, schema)
             .groupBy("context", "pair_cell", "alone_cell").agg(*[F.sum(c).alias(c) for c in ("n", "pair", "alone")]).toPandas())
    parts = np.c_[cells[["pair", "alone"]].to_numpy(dtype=float) / cells[["n"]].to_numpy(dtype=float), np.full(len(cells), uniform)]
    weights = mixture_weights(parts, cells["context"].to_numpy(dtype=int), cells["n"].to_numpy(dtype=float))
    weights = weights[np.minimum(np.arange(64), len(weights) - 1)]
    weights[0, 0] = 0  # a context that was never seen says nothing
    return weights / weights.sum(axis=1, keepdims=True)


def score_texts(docs: DataFrame, training: Column, tuning: Column, carry: tuple[str, ...] = ()) -> DataFrame:
    """One row per input row: doc_id, ``carry``, n_tokens, n_known, train_tokens,
    base_score and score, the sums of both log10 probabilities over its tokens.

    The model learns from rows where ``training`` holds, its weights from those
    where ``tuning`` holds too. A missing or empty text is its end alone. Repeated
    rows and missing or shared ids are rows like any other.
    """
    role = F.when(training & tuning, TUNING).when(training, COUNTED).otherwise(SCORED)
    rows = keyed_rows(docs, *carry, text_or_empty().alias("text"), role.alias("role"))
    texts = stored(slices(rows), "language_model")
    buckets = 1 + (texts.agg(F.sum("chars")).first()[0] or 0) // BUCKET_CHARS
    answers = stored(count_keys(texts, buckets), "language_model")
    v, n, held_out = (int(x or 0) for x in answers.agg(*[F.sum(c) for c in ("vocabulary", "counted", "tuning")]).first())
    answers = answers.select("slice", "bucket", "words", "pairs")
    uniform = 1 / (v + 1)  # words that training texts don't have count as one
    weights = fit_weights(texts, answers, n - held_out, uniform)
    kept = ["doc_id", *carry]

    def score(table: pa.Table, counts: pa.Table) -> pa.Table:
        table = unpacked_rows(table["rows"][0].as_py())
        at, (pair, _), (word, _), (context, _) = token_counts(table["text"], counts)
        w = weights[context_class(context)].T
        p = w[0] * pair / np.maximum(context, 1) + w[1] * word / max(1, n) + w[2] * uniform
        total = lambda x: np.bincount(at, weights=x, minlength=len(table))
        out = {"n_tokens": np.bincount(at), "n_known": total(word > 0).astype(np.int64), "train_tokens": np.full(len(table), n),
               "base_score": total(np.log10((word + 1) / (n + v + 1))), "score": total(np.log10(p))}
        return pa.table({c: table[c] for c in kept} | out)

    result = rows.select(*kept, *[F.lit(0).cast("long").alias(c) for c in ("n_tokens", "n_known", "train_tokens")],
                          *[F.lit(0.0).alias(c) for c in ("base_score", "score")]).schema
    return (texts.select("slice", "rows").groupBy("slice").cogroup(answers.groupBy("slice")).applyInArrow(score, result))


def language_model_report(spark: SparkSession, folder: str) -> DataFrame:
    """Scores of all documents; a seventh is held out of training."""
    docs = read_corpus_table(spark, folder, "documents")
    part = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 7, F.lit(0))
    docs = docs.select("doc_id", "text", (part == 2).alias("held_out"))
    return score_texts(docs, ~F.col("held_out"), part == 5, carry=("held_out",))
