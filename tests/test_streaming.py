"""Streams equal their batch counterparts after a stop and restart."""

import tempfile
import time

import pytest
from pyspark.sql import functions as F

from datasets import data_root
from wattlake.operators.revisions import latest_revision
from wattlake.sources.lake import MARKET_KEY, append_landed, read_lake, read_partitions, touched_days
from wattlake.sources.tables import  read_table
from wattlake.streaming import ingest as st


def _rows(df, cols):
    return sorted(tuple(r) for r in df.select(*cols).collect())


def _stop_after_first_batch(q):
    deadline = time.time() + 120
    while time.time() < deadline:
        p = q.lastProgress
        if p is not None and p.get("batchId", -1) >= 0:
            break
        time.sleep(0.5)
    q.stop()


def test_latest_revision_stream_equals_batch(spark):
    root = data_root("sf0.001")
    base = tempfile.mkdtemp(prefix="wattlake-stream-")
    src, target, ck = f"{base}/src", f"{base}/latest", f"{base}/ck"
    landed = read_table(spark, root, "market_landed")
    landed.repartition(5).write.parquet(src)
    q = st.latest_revision_stream(spark, src, target, ck, landed.schema, 1,
                                  available_now=False, processing_time="1 second")
    _stop_after_first_batch(q)
    st.run_until_done(st.latest_revision_stream(spark, src, target, ck, landed.schema, 2))
    got = st.read_latest_table(spark, target).withColumn("delivery_date", F.to_date("delivery_date"))
    want = latest_revision(landed, carry=("delivery_date",)).withColumn("delivery_date", F.to_date("delivery_date"))
    assert _rows(got, st.LATEST_COLUMNS) == _rows(want, st.LATEST_COLUMNS)


MARKET_COLUMNS = ["zone", "dataset", "variable", "valid_time_utc", "value", "delivery_date", "retrieved_at_utc"]


def test_unfinished_versions_are_never_read(spark):
    target = tempfile.mkdtemp(prefix="wattlake-latest-") + "/latest"
    landed = read_table(spark, data_root("sf0.001"), "market_landed").where("zone = 'NB'").cache()
    st.merge_latest(landed.where("dataset = 'actual'"), target)
    # a made-up crash: part of the next version is there, its commit is not
    partial = landed.limit(3).withColumns({"version": F.lit("000000000001-z"), "delivery_date": F.col("delivery_date").cast("string")})
    partial.write.mode("append").partitionBy("version", "zone", "delivery_date").parquet(f"{target}/rows")
    st.merge_latest(landed.where("dataset <> 'actual'"), target)
    cols = ["dataset", "variable", "valid_time_utc", "value", "retrieved_at_utc"]
    assert _rows(st.read_latest_table(spark, target), cols) == _rows(latest_revision(landed, carry=("delivery_date",)), cols)


def test_a_new_checkpoint_goes_on_with_the_latest_table(spark):
    base = tempfile.mkdtemp(prefix="wattlake-latest-")
    landed = read_table(spark, data_root("sf0.001"), "market_landed").where("zone = 'NB' AND dataset = 'actual'").cache()
    restated = landed.withColumns({"value": F.col("value") + 5, "retrieved_at_utc": F.col("retrieved_at_utc") + F.expr("INTERVAL 900 DAYS")})
    for rows, source in ((landed.repartition(3), "old"), (restated.coalesce(1), "new")):
        rows.write.parquet(f"{base}/{source}")
        st.run_until_done(st.latest_revision_stream(spark, f"{base}/{source}", f"{base}/latest", f"{base}/checkpoint_{source}", landed.schema))
    cols = ["dataset", "variable", "valid_time_utc", "value", "retrieved_at_utc"]
    assert _rows(st.read_latest_table(spark, f"{base}/latest"), cols) == _rows(latest_revision(restated, carry=("delivery_date",)), cols)


def test_only_days_of_the_batch_are_read(spark):
    base = tempfile.mkdtemp(prefix="wattlake-lake-")
    landed = read_table(spark, data_root("sf0.001"), "market_landed").dropDuplicates(["zone", "delivery_date", *MARKET_KEY]).cache()
    append_landed(landed, f"{base}/lake")
    day = landed.select("zone", "delivery_date").where("zone = 'NB'").limit(1).collect()[0]
    batch = landed.where((F.col("zone") == day[0]) & (F.col("delivery_date") == day[1]))
    files = read_partitions(spark, f"{base}/lake", touched_days(batch)).inputFiles()
    assert files and all(f"zone={day[0]}/delivery_date={day[1]}/" in f for f in files)
    append_landed(batch, f"{base}/lake")
    assert read_lake(spark, f"{base}/lake").count() == landed.count()
    assert read_partitions(spark, f"{base}/lake", {("none: such*", None)}) is None
