"""The landed lake: append-only Parquet partitioned by zone and delivery day.

Every retrieval is kept; nothing is ever overwritten. A batch whose retrieval
stamps are already in the lake is skipped, so rerunning a job lands nothing
new. Derived tables (marts, check results) are replaced whole instead, as
new versions that readers pick up; nothing is deleted.
"""

from __future__ import annotations

import datetime
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

PARTITIONS = ("zone", "delivery_date")


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath)


def _list_in_few_tasks(spark: SparkSession) -> None:
    """Spark lists folders in a task each, up to 10,000; the lake has one per zone
    and day, so some tasks per core list many folders each instead."""
    spark.conf.set("spark.sql.sources.parallelPartitionDiscovery.parallelism", str(4 * spark.sparkContext.defaultParallelism))


def read_lake(spark: SparkSession, path: str, columns=None) -> DataFrame | None:
    if not _exists(spark, path):
        return None
    _list_in_few_tasks(spark)
    df = spark.read.option("basePath", path).parquet(path)
    return df.select(*columns) if columns else df


def touched_days(df: DataFrame) -> set[tuple[str | None, str | None]]:
    """The zones and delivery days of ``df``: one short pair each, as text."""
    return {tuple(r) for r in df.select(*[F.col(c).cast("string") for c in PARTITIONS]).distinct().collect()}


def read_partitions(spark: SparkSession, path: str, days: set[tuple[str | None, str | None]], columns=None) -> DataFrame | None:
    """The lake's rows of some zones and delivery days, or None if it has none.
    Only the folders of these days are listed and read, however many there are."""
    if not _exists(spark, path):
        return None
    jvm = spark.sparkContext._jvm
    name = jvm.org.apache.spark.sql.catalyst.catalog.ExternalCatalogUtils.getPartitionPathString
    wanted: dict[str, set[str]] = {}
    for zone, day in days:
        wanted.setdefault(name("zone", zone), set()).add(name("delivery_date", day))
    fs = jvm.org.apache.hadoop.fs.Path(path).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    found = []
    for zone, names in wanted.items():
        folder = jvm.org.apache.hadoop.fs.Path(path, zone)
        if fs.exists(folder):
            found += [f"{path}/{zone}/{day}" for day in sorted(names & {x.getPath().getName() for x in fs.listStatus(folder)})]
    if not found:
        return None
    _list_in_few_tasks(spark)
    df = spark.read.option("basePath", path).parquet(*found)
    df = df.withColumns({c: F.col(c).cast("string") for c in PARTITIONS})
    return df.select(*columns) if columns else df


MARKET_KEY = ("dataset", "variable", "valid_time_utc", "retrieved_at_utc")
WEATHER_KEY = ("site", "model", "variable", "valid_time_utc", "retrieved_at_utc")


def append_landed(df: DataFrame, path: str, row_key=MARKET_KEY) -> set[tuple[str | None, str | None]]:
    """Append rows not yet landed, partitioned by zone and delivery day, and
    return the zones and days that ``df`` has rows for.

    A row is known by its partition and ``row_key``. So a rerun adds nothing,
    while chunks of one retrieval that arrive apart all land, and a replay
    after an interrupted write adds just what was missing. Only the days that
    the batch touches are read. The rebalance hint lets adaptive execution split
    a hot zone-day across tasks and merge small ones before writing.
    """
    spark = df.sparkSession
    keys = [*PARTITIONS, *row_key]
    rows = df.withColumn("delivery_date", F.col("delivery_date").cast("string")).persist()
    try:
        days = touched_days(rows)
        if days:
            existing = read_partitions(spark, path, days, keys)
            new = rows if existing is None else rows.join(existing, on=keys, how="left_anti")
            new.hint("rebalance", *PARTITIONS).write.mode("append").partitionBy(*PARTITIONS).parquet(path)
        return days
    finally:
        rows.unpersist()


def replace_table(df: DataFrame, path: str) -> str:
    """Replace a derived table whole, so reruns are idempotent.

    Each run writes a complete new version ``{path}/version=<stamp>`` and
    readers take the newest (``read_current``); earlier versions are never
    deleted, so a failed run leaves the previous table intact. Returns the
    folder of the new version.
    """
    stamp = datetime.datetime.now(datetime.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    version = f"{path.rstrip('/')}/version={stamp}-{uuid.uuid4().hex[:8]}"
    df.write.parquet(version)
    return version


def replaced(df: DataFrame, path: str) -> DataFrame:
    """``df`` as the new content of the table at ``path``, see ``replace_table``."""
    return df.sparkSession.read.schema(df.schema).parquet(replace_table(df, path))


def read_current(spark: SparkSession, path: str) -> DataFrame:
    """The newest complete version of a table written by ``replace_table``."""
    jvm = spark.sparkContext._jvm
    root = jvm.org.apache.hadoop.fs.Path(path)
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    versions = sorted(
        st.getPath().getName() for st in fs.listStatus(root)
        if st.isDirectory() and st.getPath().getName().startswith("version=")
        and fs.exists(jvm.org.apache.hadoop.fs.Path(st.getPath(), "_SUCCESS"))
    )
    if not versions:
        raise FileNotFoundError(f"no complete version under {path}")
    return spark.read.parquet(f"{path.rstrip('/')}/{versions[-1]}")


def next_version(spark: SparkSession, target: str) -> str:
    """The next version of a table that lists its versions in ``commits``.

    The table itself numbers them, so a stream that starts anew with another
    checkpoint goes on where the last one ended. The suffix keeps the rows of an
    interrupted write apart from those of its repetition.
    """
    commits = read_lake(spark, f"{target}/commits")
    last = None if commits is None else commits.agg(F.max("version")).first()[0]
    return f"{int(last.split('-')[0]) + 1 if last else 0:012d}-{uuid.uuid4().hex[:8]}"
