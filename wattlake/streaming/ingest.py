"""Incremental ingestion with Structured Streaming.

New extract files, landed rows or weather responses arrive in a folder; each
stream processes only files it has not committed, and its checkpoint (in a
shared folder) survives a stop and restart. Sinks are ``foreachBatch``
functions that reuse the batch operators:

* market extracts land append-only, once all chunks of a request are there
  (``wattlake.streaming.requests``), with retrieval stamps taken from the extract
  log, so a replayed batch is recognised and adds nothing;
* the latest-revision table is maintained by merging each batch with the
  delivery days it touches and writing only those partitions anew, as new
  versions that readers prefer (no watermark: a restatement may arrive
  arbitrarily late; nothing is deleted);
* weather responses land one legal, freshest value per payload.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from wattlake.config import DEFAULT_CONFIG, MarketConfig
from wattlake.operators.revisions import latest_revision
from wattlake.sources.lake import PARTITIONS, WEATHER_KEY, append_landed, next_version, read_lake
from wattlake.sources.payloads import decode_weather, failed_payloads, land_weather_rows
from wattlake.streaming.requests import land_requests


def _file_stream(spark: SparkSession, source_dir: str, schema, max_files_per_trigger: int) -> DataFrame:
    return (spark.readStream.schema(schema)
            .option("maxFilesPerTrigger", max_files_per_trigger)
            .parquet(source_dir))


def _start(stream: DataFrame, sink, checkpoint: str, name: str, available_now: bool,
           processing_time: str | None) -> StreamingQuery:
    w = stream.writeStream.foreachBatch(sink).option("checkpointLocation", checkpoint).queryName(name)
    if available_now:
        w = w.trigger(availableNow=True)
    elif processing_time:
        w = w.trigger(processingTime=processing_time)
    return w.start()


def market_extract_stream(spark: SparkSession, source_dir: str, extract_log: DataFrame | Callable[[], DataFrame],
                          zones: DataFrame, lake: str, checkpoint: str, schema, max_files_per_trigger: int = 1,
                          available_now: bool = True, processing_time: str | None = None, waiting: str | None = None,
                          cfg: MarketConfig = DEFAULT_CONFIG) -> StreamingQuery:
    """Land extract files as they arrive into the append-only lake.

    A chunk arrives in one file and is in the log by then; pass a function that
    reads the log if it grows while the stream runs. Chunks whose request is not
    complete wait in the folder ``waiting``, by default beside the lake.
    """
    waiting = waiting or f"{lake.rstrip('/')}_waiting"

    def sink(batch: DataFrame, batch_id: int) -> None:
        log = extract_log() if callable(extract_log) else extract_log
        land_requests(batch, log, zones, lake, waiting, cfg)

    stream = _file_stream(spark, source_dir, schema, max_files_per_trigger)
    return _start(stream, sink, checkpoint, f"market_extracts_{uuid.uuid4().hex[:8]}",
                  available_now, processing_time)


LATEST_COLUMNS = ["zone", "dataset", "variable", "valid_time_utc", "value", "retrieved_at_utc", "delivery_date"]


def read_latest_table(spark: SparkSession, target: str, days: DataFrame | None = None) -> DataFrame | None:
    """The maintained latest-revision table, or its part for ``days`` (zone,
    delivery_date). Only versions that are current for one of these days are
    listed; those whose write did not finish are never read."""
    commits = read_lake(spark, f"{target}/commits")
    if commits is None:
        return None
    if days is not None:
        commits = commits.join(days, list(PARTITIONS), "left_semi")
    current = commits.groupBy(*PARTITIONS).agg(F.max("version").alias("version"))
    # one name per batch that is still current somewhere
    versions = [r.version for r in current.select("version").distinct().collect()]
    if not versions:
        return None
    rows = spark.read.option("basePath", f"{target}/rows").parquet(*[f"{target}/rows/version={v}" for v in versions])
    rows = rows.withColumns({c: F.col(c).cast("string") for c in (*PARTITIONS, "version")})
    return rows.join(current, [*PARTITIONS, "version"], "left_semi").select(*LATEST_COLUMNS)


def merge_latest(batch: DataFrame, target: str) -> None:
    """Merge one batch of landed rows into the latest-revision table.

    The (zone, delivery day) partitions that the batch touches are written anew
    as the next version, beside the old ones. They count once their names are in
    the table of commits, which is written last; nothing is deleted.
    """
    if batch.isEmpty():
        return
    spark = batch.sparkSession
    version = next_version(spark, target)
    # a carried date fits a hash aggregation, a carried string would sort the rows
    day = F.to_date("delivery_date").alias("delivery_date")
    rows = batch.select(*LATEST_COLUMNS[:-1], day)
    touched = rows.select("zone", F.col("delivery_date").cast("string").alias("delivery_date")).distinct()
    current = read_latest_table(spark, target, touched)
    if current is not None:
        rows = rows.unionByName(current.select(*LATEST_COLUMNS[:-1], day))
    merged = latest_revision(rows, carry=("delivery_date",)).select(*LATEST_COLUMNS)
    (merged.withColumn("version", F.lit(version))
        .hint("rebalance", *PARTITIONS)
        .write.mode("append").partitionBy("version", *PARTITIONS).parquet(f"{target}/rows"))
    touched.withColumn("version", F.lit(version)).coalesce(1).write.mode("append").parquet(f"{target}/commits")


def latest_revision_stream(spark: SparkSession, source_dir: str, target: str, checkpoint: str, schema,
                           max_files_per_trigger: int = 1, available_now: bool = True,
                           processing_time: str | None = None) -> StreamingQuery:
    """Maintain the latest revision of every interval as landed rows arrive.
    Read the result with ``read_latest_table``."""

    def sink(batch: DataFrame, batch_id: int) -> None:
        merge_latest(batch, target)

    stream = _file_stream(spark, source_dir, schema, max_files_per_trigger)
    return _start(stream, sink, checkpoint, f"latest_revision_{uuid.uuid4().hex[:8]}",
                  available_now, processing_time)


def weather_payload_stream(spark: SparkSession, source_dir: str, sites: DataFrame, zones: DataFrame,
                           lake: str, failed: str, checkpoint: str, schema, max_files_per_trigger: int = 1,
                           available_now: bool = True, processing_time: str | None = None,
                           cfg: MarketConfig = DEFAULT_CONFIG) -> StreamingQuery:
    """Land weather responses as they arrive: one legal, freshest value per
    payload, site, model, variable and hour; failed payloads are listed."""

    def sink(batch: DataFrame, batch_id: int) -> None:
        # a response is few bytes but thousands of values: its text is moved rather than
        # its values, to a fixed number of tasks, which adaptive execution does not merge
        dealt = batch.repartition(int(spark.conf.get("spark.sql.shuffle.partitions")), "payload_id")
        rows = land_weather_rows(decode_weather(dealt, cfg), sites, zones, cfg, per_payload=True)
        append_landed(rows, lake, row_key=(*WEATHER_KEY, "payload_id"))
        bad = failed_payloads(batch, cfg).withColumn("batch_id", F.lit(batch_id))
        existing = read_lake(spark, failed, ["payload_id"])
        if existing is not None:
            bad = bad.join(existing.distinct(), "payload_id", "left_anti")
        bad.write.mode("append").parquet(failed)

    stream = _file_stream(spark, source_dir, schema, max_files_per_trigger)
    return _start(stream, sink, checkpoint, f"weather_payloads_{uuid.uuid4().hex[:8]}",
                  available_now, processing_time)


def run_until_done(query: StreamingQuery) -> None:
    """Block until an ``availableNow`` stream has processed everything."""
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))
