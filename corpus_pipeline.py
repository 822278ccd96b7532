"""From raw documents to training sequences.

Toxic documents go, then copies and near copies; what is left is mixed to the
target shares of languages and packed into sequences. Each stage is written
before the next one reads it, so a lost executor costs one stage at most.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from wattlake.llm.corpus import DOCUMENT_COLUMNS, read_corpus_table, stored
from wattlake.llm.exact_dedup import without_exact_duplicates
from wattlake.llm.mixing import LANGUAGE_SHARES, fit_languages, mixed
from wattlake.llm.packing import pack_documents
from wattlake.llm.simhash import without_near_duplicates
from wattlake.llm.toxicity import without_toxic


def reject_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the labelled ones don't mark as toxic."""
    return without_toxic(docs.select(*DOCUMENT_COLUMNS), read_corpus_table(spark, sf_dir, "labels"))


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group with the same text but for white space."""
    return without_exact_duplicates(docs.select(*DOCUMENT_COLUMNS))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return without_near_duplicates(docs.select(*DOCUMENT_COLUMNS))


def mix_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents repeated so that languages meet their shares of tokens."""
    docs = docs.select(*DOCUMENT_COLUMNS)
    return mixed(docs, fit_languages(docs), LANGUAGE_SHARES)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token sequences of power-of-two lengths, none across documents."""
    return pack_documents(docs, os.environ["TOKENIZER_DIR"])


STAGES = [
    ("toxicity", reject_toxic),
    ("exact dedup", drop_copies),
    ("near dedup", drop_near_copies),
    ("mixing", mix_languages),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents table in ``sf_dir``. An empty table gives
    an empty result; missing values are handled as each operator says."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), f"pipeline/{name.replace(' ', '_')}")
    return docs
