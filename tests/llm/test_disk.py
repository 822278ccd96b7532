"""Steps of the corpus operators leave no shuffle files behind."""

import time

from pyspark.sql import functions as F

from wattlake.llm.corpus import SHUFFLE_CLEANUP, stored


def shuffle_files(spark):
    """Shuffle files on this machine, by the path of each."""
    java = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    files = java.getAllFiles()
    return {f.getPath() for f in (files.apply(i) for i in range(files.size())) if f.getName().startswith("shuffle_")}


def test_shuffles_of_a_stored_step_are_removed(spark):
    before, setting = shuffle_files(spark), spark.conf.get(SHUFFLE_CLEANUP, None)
    rows = spark.range(1000).repartition(7, "id").groupBy((F.col("id") % 10).alias("k")).count()
    table = stored(rows, "test_disk")
    until = time.time() + 10  # files are removed in the background
    while shuffle_files(spark) - before and time.time() < until:
        time.sleep(0.1)
    assert shuffle_files(spark) <= before
    assert {r["count"] for r in table.collect()} == {100} and table.count() == 10
    assert spark.conf.get(SHUFFLE_CLEANUP, None) == setting
