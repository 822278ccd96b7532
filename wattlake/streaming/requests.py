"""Landing extract requests whose chunks arrive one by one.

Where two chunks of a request overlap, the later one counts, and landed rows are
never changed. So a request may land only when all its successful chunks are
there. Until then the cells that have arrived wait in a folder of their own:

* ``cells/part=...`` holds the cells of one batch that could not land yet,
* ``arrivals`` names each chunk that waits with its part, and the requests that
  landed after waiting. It is written last, so a part that was not finished is
  never read.

Chunks may arrive in any order and more than once. Requests whose chunks arrive
together land at once and leave no trace here.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattlake.config import DEFAULT_CONFIG, MarketConfig
from wattlake.sources.extracts import land_rows
from wattlake.sources.lake import append_landed, read_lake

LANDED = "landed"


def _arrivals(spark: SparkSession, waiting: str, requests: DataFrame) -> DataFrame:
    """request_id, extract_id and part of the chunks that ``requests`` have waiting."""
    known = read_lake(spark, f"{waiting}/arrivals")
    if known is None:
        return requests.select("request_id", F.lit(None).cast("long").alias("extract_id"), F.lit("").alias("part")).limit(0)
    return (known.join(requests.select("request_id").distinct(), "request_id", "left_semi")
            .groupBy("request_id", "extract_id").agg(F.max("part").alias("part")))


def _cells(spark: SparkSession, waiting: str, chunks: DataFrame) -> DataFrame | None:
    """The waiting cells of ``chunks`` (extract_id, part); only their parts are read."""
    parts = [r.part for r in chunks.select("part").distinct().collect()]
    if not parts:
        return None
    root = f"{waiting}/cells"
    cells = spark.read.option("basePath", root).parquet(*[f"{root}/part={p}" for p in parts])
    return cells.withColumn("part", F.col("part").cast("string")).join(chunks, ["extract_id", "part"], "left_semi").drop("part")


def _note(arrivals: DataFrame, waiting: str) -> None:
    arrivals.coalesce(1).write.mode("append").parquet(f"{waiting}/arrivals")


def land_requests(batch: DataFrame, log: DataFrame, zones: DataFrame, lake: str, waiting: str,
                  cfg: MarketConfig = DEFAULT_CONFIG) -> None:
    """Land the requests that ``batch`` completes and keep its other cells waiting.

    A repeated batch changes nothing: rows that have landed are recognised, and
    of a chunk that waits twice one copy counts.
    """
    spark = batch.sparkSession
    batch = batch.persist()
    ok = log.where("status = 'ok'").select("request_id", "extract_id")
    here = batch.select("extract_id").distinct().withColumn("here", F.lit(True))
    touched = ok.join(here, "extract_id").select("request_id").distinct()
    known = _arrivals(spark, waiting, touched)
    done = known.where(F.col("part") == LANDED).select("request_id").distinct()
    chunks = (ok.join(touched, "request_id", "left_semi").join(done, "request_id", "left_anti")
              .join(here, "extract_id", "left").join(known, ["request_id", "extract_id"], "left"))
    missing = F.col("here").isNull() & F.col("part").isNull()
    requests = chunks.groupBy("request_id").agg((F.count_if(missing) == 0).alias("complete"), F.count("part").alias("waited"))
    chunks = chunks.join(requests, "request_id").persist()
    try:
        of_batch = lambda condition: batch.join(chunks.where("here").where(condition).select("extract_id"), "extract_id", "left_semi")
        earlier = _cells(spark, waiting, chunks.where("complete AND here IS NULL").select("extract_id", "part"))
        cells = of_batch("complete").select(*batch.columns)
        cells = cells if earlier is None else cells.unionByName(earlier.select(*batch.columns))
        append_landed(land_rows(cells, log, zones, cfg).drop("request_id"), lake)
        waited = chunks.where("complete AND waited > 0").select("request_id", F.lit(None).cast("long").alias("extract_id"), F.lit(LANDED).alias("part"))
        part = uuid.uuid4().hex
        open_chunks = chunks.where("here AND NOT complete").select("request_id", "extract_id", F.lit(part).alias("part"))
        if not open_chunks.isEmpty():
            of_batch("NOT complete").withColumn("part", F.lit(part)).write.mode("append").partitionBy("part").parquet(f"{waiting}/cells")
        new = open_chunks.unionByName(waited.distinct())
        if not new.isEmpty():
            _note(new, waiting)
    finally:
        chunks.unpersist()
        batch.unpersist()


def land_incomplete(spark: SparkSession, log: DataFrame, zones: DataFrame, lake: str, waiting: str,
                    cfg: MarketConfig = DEFAULT_CONFIG) -> None:
    """Land what has arrived of the requests that still wait, for chunks that will
    never come. Their requests count as landed from then on."""
    known = _arrivals(spark, waiting, log.select("request_id"))
    done = known.where(F.col("part") == LANDED).select("request_id").distinct()
    left = known.join(done, "request_id", "left_anti").persist()
    try:
        cells = _cells(spark, waiting, left.select("extract_id", "part"))
        if cells is not None:
            append_landed(land_rows(cells, log, zones, cfg).drop("request_id"), lake)
            _note(left.select("request_id", F.lit(None).cast("long").alias("extract_id"), F.lit(LANDED).alias("part")).distinct(), waiting)
    finally:
        left.unpersist()
