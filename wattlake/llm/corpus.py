"""What the corpus operators share: reading tables, row identity, materialising.

``documents`` has the columns doc_id, text, lang, source and n_chars. Operators
select the columns they need, so further columns never clash with theirs.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wattlake.sources.tables import workspace

# ASCII white space: blank, tab, line feed, vertical tab, form feed, carriage return.
WHITE_SPACE = " \t\n\x0b\x0c\r"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def read_corpus_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def text_or_empty(name: str = "text") -> Column:
    return F.coalesce(F.col(name), F.lit(""))


def ascii_lower(text: Column) -> Column:
    """Lower-case A to Z only; other letters stay as they are."""
    return F.translate(text, UPPER, LOWER)


def keyed_rows(docs: DataFrame, *columns: Column | str) -> DataFrame:
    """``row`` (unique per input row), doc_id and the given columns.

    ``row`` follows from the partition and the position in it, so a task that
    runs again after an executor is lost gives its rows the same keys. It keeps
    repeated rows and repeated or missing ids apart within one job.
    """
    return docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", *columns)


SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@contextmanager
def shuffles_removed(spark: SparkSession) -> Iterator[None]:
    """Queries that are built and run in here remove their shuffle files at their end.

    Otherwise these stay until the driver happens to collect garbage, which may be
    after the whole job, so that the disks must hold the shuffles of all its steps.
    """
    before = spark.conf.get(SHUFFLE_CLEANUP, None)
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(SHUFFLE_CLEANUP)
        else:
            spark.conf.set(SHUFFLE_CLEANUP, before)


def stored(df: DataFrame, job: str) -> DataFrame:
    """Write an intermediate table into the shared folder and continue from it.

    Unlike ``checkpoint()`` this computes the plan once and keeps the table
    compressed and columnar. Nothing else of the steps before it stays on disk.
    """
    path = workspace(df.sparkSession, job)
    with shuffles_removed(df.sparkSession):
        df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
