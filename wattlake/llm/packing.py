"""Packing token ids by power-of-two decomposition.

Each document becomes token ids and one end id. It is cut into pieces whose
lengths are powers of two: as many full sequences as fit, then the binary
digits of the rest, longest first. Every piece is a sequence of its own, so no
sequence crosses documents and none needs padding; sequences of equal length
form a bucket that a trainer reads as uniform batches.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattlake.llm.corpus import read_corpus_table
from wattlake.llm.tokens import token_pieces

MAX_TOKENS = 2048
END_ID = 1
# Longest bucket exponent fits four bits; 59 bits remain for the row number.
BUCKET_SHIFT = 59


def piece_lengths(tokens: int, max_tokens: int = MAX_TOKENS) -> list[int]:
    """Powers of two that add up to ``tokens``, longest first."""
    full, rest = divmod(tokens, max_tokens)
    return [max_tokens] * full + [1 << b for b in reversed(range(rest.bit_length())) if rest >> b & 1]


def pack_documents(docs: DataFrame, tokenizer_dir: str, max_tokens: int = MAX_TOKENS,
                   end_id: int = END_ID) -> DataFrame:
    """One row per piece: doc_id, start, length, ids (little-endian unsigned
    32-bit), doc_tokens, sequence_id and offset.

    ``max_tokens`` is a power of two. A missing or empty text is one piece with
    the end id alone; repeated rows are packed each time they occur. The bits
    of ``sequence_id`` above ``BUCKET_SHIFT`` are the logarithm of the length,
    so sorting by it gathers a bucket. Nothing is shuffled, and a document is
    never held together with more than the others of its batch.
    """
    if max_tokens & (max_tokens - 1):
        raise ValueError("max_tokens must be a power of two")
    pieces = token_pieces(docs, tokenizer_dir, end_id, lambda tokens: piece_lengths(tokens, max_tokens)).drop("piece")
    bucket = F.length(F.bin("length")) - 1
    return pieces.withColumns({
        "sequence_id": F.shiftleft(bucket.cast("long"), BUCKET_SHIFT) + F.monotonically_increasing_id(),
        "offset": F.lit(0).cast("long"),
    })


def packed_sequences(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Every document cut into sequences, with a checksum of each piece's ids."""
    docs = read_corpus_table(spark, folder, "documents")
    return with_checksum(pack_documents(docs, tokenizer_dir or os.environ["TOKENIZER_DIR"]))


def with_checksum(pieces: DataFrame) -> DataFrame:
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"),
                         "doc_tokens", "sequence_id", "offset")
