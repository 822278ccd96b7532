"""Byte-level BPE token ids of whole documents, cut into pieces."""

from __future__ import annotations

import base64
import functools
import json
import os
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame

from wattlake.llm.corpus import text_or_empty

# The vocabulary's ranks, and the file that lists its special tokens.
RANKS, SETTINGS = "byte_bpe_50k.tiktoken", "byte_bpe_50k.json"
# How byte-level BPE splits a text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@functools.lru_cache(maxsize=1)
def encoder(folder: str) -> Callable[[str], bytes]:
    """A function from a text to its ids, as little-endian unsigned 32-bit
    numbers. Special tokens that the text spells out become their ids."""
    with open(os.path.join(folder, RANKS), "rb") as f:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, f)}
    with open(os.path.join(folder, SETTINGS), encoding="utf-8") as f:
        special = {t["content"]: t["id"] for t in json.load(f)["added_tokens"]}
    encoding = tiktoken.Encoding("byte_bpe", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special)
    return lambda text: encoding.encode_to_numpy(text, allowed_special="all").astype("<u4").tobytes()


def token_pieces(docs: DataFrame, tokenizer_dir: str, end_id: int, lengths: Callable[[int], list[int]]) -> DataFrame:
    """Every document's ids and one end id, cut into pieces of ``lengths(number
    of ids)``: doc_id, piece (from 0), start, length, ids and doc_tokens.

    A missing or empty text is its end id alone; repeated rows are cut each time
    they occur. A task holds one batch of documents at a time.
    """
    end = np.array([end_id], dtype="<u4").tobytes()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer_dir)
        for batch in batches:
            doc, piece, starts, sizes, ids, totals = [], [], [], [], [], []
            for at, text in enumerate(batch.column(1)):
                data, start = encode(text.as_py()) + end, 0
                for i, n in enumerate(lengths(len(data) // 4)):
                    doc.append(at)
                    piece.append(i)
                    starts.append(start)
                    sizes.append(n)
                    ids.append(data[4 * start:4 * (start + n)])
                    totals.append(len(data) // 4)
                    start += n
            long = lambda values: pa.array(values, pa.int64())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(long(doc)), pa.array(piece, pa.int32()), long(starts), long(sizes),
                 pa.array(ids, pa.binary()), long(totals)],
                names=["doc_id", "piece", "start", "length", "ids", "doc_tokens"])

    return docs.select("doc_id", text_or_empty().alias("text")).mapInArrow(
        cut, f"doc_id {dict(docs.dtypes)['doc_id']}, piece int, start long, length long, ids binary, doc_tokens long")
