"""Reading the lake's tables and the shared workspace for written tables.

Every table is one Parquet dataset under a root folder, named after the table.
Readers select only the columns a job needs so that Parquet column pruning and
predicate pushdown reach the scan.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Upper bound on rows for a dimension table that may be broadcast to every task.
DIMENSION_BROADCAST_ROWS = 100_000


def ensure_utc(spark: SparkSession) -> None:
    """All instants in the lake are UTC; pin the session so that hour, date and
    month extraction are UTC as well."""
    if spark.conf.get("spark.sql.session.timeZone", None) != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


# The series tables take 1 to 8 bytes a row in Parquet and some 12 in a shuffle, but
# 500 in the hash tables of an aggregation. A task may scan or fetch this much at most.
# The lake has a small file for every zone, day and batch, so opening one counts less.
TASK_BYTES = {"spark.sql.files.maxPartitionBytes": 8 * 2**20, "spark.sql.adaptive.advisoryPartitionSizeInBytes": 4 * 2**20,
              "spark.sql.files.openCostInBytes": 2**19}
# A shuffle starts with one partition for this much of the table.
SHUFFLE_BYTES = 2 * 2**20
# Weather rows take some 3 bytes in Parquet but 27 in a shuffle.
WEATHER_SHUFFLE_BYTES = 2**18
INITIAL_PARTITIONS = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"


def bound_tasks(spark: SparkSession, path: str, shuffle_bytes: int | None = None) -> None:
    """Let the number of tasks grow with the table at ``path``, not their memory.

    Scans are split finely, and shuffles start with so many partitions that adaptive
    execution can put them together to tasks of bounded size. A finer setting of the
    session stays, and so does one for a larger table. A shuffle starts with one
    partition for ``shuffle_bytes`` of the table, by default ``SHUFFLE_BYTES``.
    """
    conf, jvm = spark.conf, spark.sparkContext._jvm
    for setting, most in TASK_BYTES.items():
        if jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes(conf.get(setting)) > most:
            conf.set(setting, str(most))
    folder = jvm.org.apache.hadoop.fs.Path(path)
    fs = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    wanted = fs.getContentSummary(folder).getLength() // (shuffle_bytes or SHUFFLE_BYTES)
    if wanted > int(conf.get(INITIAL_PARTITIONS, None) or conf.get("spark.sql.shuffle.partitions")):
        conf.set(INITIAL_PARTITIONS, str(wanted))


def read_table(spark: SparkSession, root: str, name: str, shuffle_bytes: int | None = None) -> DataFrame:
    """Read one table; filters and column selections reach its Parquet scan."""
    ensure_utc(spark)
    path = f"{root.rstrip('/')}/{name}.parquet"
    bound_tasks(spark, path, shuffle_bytes)
    return spark.read.parquet(path)


def market_landed(spark: SparkSession, root: str, table: str = "market_landed") -> DataFrame:
    return read_table(spark, root, table).select(
        "zone", "dataset", "variable", "valid_time_utc", "value",
        "retrieved_at_utc", "delivery_date",
    )


def bidding_zones(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "bidding_zones").select(
        "zone", "market_tz", "centroid_lat", "centroid_lon"
    )


def grid_sites(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "grid_sites").select(
        "site", "zone", "latitude", "longitude", "weight_mw"
    )


def weather_runs(spark: SparkSession, root: str, table: str = "weather_runs") -> DataFrame:
    return read_table(spark, root, table, WEATHER_SHUFFLE_BYTES).select(
        "zone", "site", "model", "variable", "lead_days", "valid_time_utc",
        "value", "retrieved_at_utc",
    )


_SIZE_CHECKS: dict = {}


def bounded_broadcast(df: DataFrame, max_rows: int = DIMENSION_BROADCAST_ROWS) -> DataFrame:
    """Broadcast a dimension only after checking that it is small.

    Counting at most ``max_rows + 1`` rows is a tiny job on a dimension; the
    answer is remembered per plan (semantic hash) for the session. Beyond the
    bound the DataFrame is returned unchanged, so the join falls back to a
    shuffle join chosen by the optimizer.
    """
    key = (id(df.sparkSession), df.semanticHash(), max_rows)
    small = _SIZE_CHECKS.get(key)
    if small is None:
        small = df.limit(max_rows + 1).count() <= max_rows
        _SIZE_CHECKS[key] = small
    return F.broadcast(df) if small else df


def cut_lineage(df: DataFrame, name: str) -> DataFrame:
    """Materialise an intermediate result reliably and continue from it.

    Uses ``checkpoint()`` into the session's checkpoint folder when one is
    set, else writes a table into the shared workspace and reads it back.
    Either way the data lives in shared storage, so a lost executor does not
    force recomputation of the whole upstream plan.
    """
    spark = df.sparkSession
    if spark.sparkContext.getCheckpointDir():
        return df.checkpoint(eager=True)
    path = workspace(spark, name)
    df.write.parquet(path)
    return spark.read.parquet(path)


def workspace(spark: SparkSession, job: str) -> str:
    """A fresh folder for tables a job writes, inside the shared folder the
    cluster names in ``spark.checkpoint.dir``.

    The folder is unique per call, so reruns never clobber each other and a
    job never deletes anything it did not create. Without that setting there is
    no folder that all executors are known to share, and the job stops.
    """
    base = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not base:
        raise RuntimeError("no shared folder configured: set spark.checkpoint.dir")
    return f"{base.rstrip('/')}/wattlake/{job}/{uuid.uuid4().hex}"
