"""Exact duplicates by progressive refinement.

Texts are equal when they agree after white space is removed. Documents are
told apart by the cheapest sign first: the length of the reduced text, then a
hash of its beginning, and only groups that still have several members are
hashed in full. Every step is an aggregation with a map-side combine, and
copies are never paired with each other.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wattlake.llm.corpus import WHITE_SPACE, read_corpus_table, stored, text_or_empty

PREFIX_CHARS = 64


def reduced_text(name: str = "text") -> Column:
    """The text without ASCII white space; a missing text counts as empty."""
    return F.translate(text_or_empty(name), WHITE_SPACE, "")


def _signed(docs: DataFrame, prefix_chars: int) -> DataFrame:
    reduced = reduced_text()
    return docs.withColumns({
        "_reduced_length": F.length(reduced),
        "_prefix_hash": F.xxhash64(F.substring(reduced, 1, prefix_chars)),
    })


def exact_duplicates(docs: DataFrame, carry: tuple[str, ...] = (),
                     prefix_chars: int = PREFIX_CHARS) -> DataFrame:
    """One row per input row: doc_id, keep_id, group_size, kept and ``carry``.

    Of equal texts the longest original stays, then the smallest doc_id.
    Missing texts equal empty ones. Rows without doc_id come last in that
    order. Rows that repeat both text and doc_id count towards ``group_size``
    and are all marked as kept; ``without_exact_duplicates`` leaves one.
    """
    signed = _signed(docs, prefix_chars)
    lengths = signed.groupBy("_reduced_length").count().where("count > 1").select("_reduced_length")
    prefixes = (signed.join(lengths, "_reduced_length", "left_semi")
                .groupBy("_reduced_length", "_prefix_hash").count().where("count > 1")
                .select("_reduced_length", "_prefix_hash", F.lit(True).alias("shared")))
    # stored tables on both sides let adaptive execution split a hot group's rows
    prefixes = stored(prefixes, "exact_dedup")
    rows = stored(
        signed.join(prefixes, ["_reduced_length", "_prefix_hash"], "left")
        .select("doc_id", F.length(text_or_empty()).alias("chars"),
                F.when(F.col("shared"), F.sha2(reduced_text(), 256)).alias("full_hash"), *carry),
        "exact_dedup")
    order = F.struct("chars", F.col("doc_id").isNotNull().alias("known"), (-F.col("doc_id")).alias("id"))
    groups = stored(
        rows.where("full_hash IS NOT NULL").groupBy("full_hash")
        .agg(F.count("*").alias("size"), F.max(order).alias("best"))
        .where("size > 1").select("full_hash", "size", (-F.col("best.id")).alias("best_id")),
        "exact_dedup")
    size = F.coalesce("size", F.lit(1).cast("long"))
    keep_id = F.when(F.col("size").isNull(), F.col("doc_id")).otherwise(F.col("best_id"))
    return rows.join(groups, "full_hash", "left").select(
        "doc_id", keep_id.alias("keep_id"), size.alias("group_size"),
        keep_id.eqNullSafe(F.col("doc_id")).alias("kept"), *carry)


def without_exact_duplicates(docs: DataFrame, prefix_chars: int = PREFIX_CHARS) -> DataFrame:
    """The rows of ``docs`` that stay, with all their columns.

    Rows that repeat the doc_id and text of the row that stays are reduced to
    the longest original. Rows are told apart by doc_id and the full hash of the
    reduced text, so different texts may share a doc_id or have none.
    """
    hashed = docs.withColumn("_text_hash", F.sha2(reduced_text(), 256))
    dropped = exact_duplicates(hashed, ("_text_hash",), prefix_chars).where("NOT kept").select("doc_id", "_text_hash").distinct()
    keys = [F.col("d.doc_id").eqNullSafe(F.col("x.doc_id")), F.col("d._text_hash") == F.col("x._text_hash")]
    left = hashed.alias("d").join(dropped.alias("x"), keys, "left_anti")
    same = Window.partitionBy("doc_id", "_text_hash").orderBy(F.desc(F.length(text_or_empty())))
    return left.withColumn("_repeat", F.row_number().over(same)).where("_repeat = 1").select(*docs.columns)


def exact_duplicate_report(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the copy that stays for it and its text's hash."""
    docs = read_corpus_table(spark, folder, "documents")
    hashed = docs.select("doc_id", "text", F.sha2(reduced_text(), 256).alias("text_sha256"))
    return exact_duplicates(hashed, carry=("text_sha256",))
