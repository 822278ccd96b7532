"""The history of known values as a table that grows with new retrievals.

Rows lie in folders by the UTC day of their interval. A batch writes the days it
touches anew, as the next version beside the old ones, and then names them in
the table of commits. Readers take the newest committed version of each day, so
an interrupted write is never seen; nothing is deleted.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattlake.operators.history import HISTORY_COLUMNS, history_retrievals, value_history
from wattlake.sources.lake import next_version, read_lake


def read_history(spark: SparkSession, table: str, days: set[dt.date] | None = None) -> DataFrame | None:
    """The history at ``table`` or its part for some UTC days; None if it has no
    rows there. Only the folders of current versions are listed: one name per day
    reaches the driver."""
    commits = read_lake(spark, f"{table}/commits")
    if commits is None:
        return None
    current = commits.groupBy("day").agg(F.max("version").alias("version")).collect()
    folders = [f"{table}/rows/version={r.version}/day={r.day}" for r in current if days is None or r.day in days]
    if not folders:
        return None
    return spark.read.option("basePath", f"{table}/rows").parquet(*folders).select(*HISTORY_COLUMNS)


def record_retrievals(landed: DataFrame, table: str) -> None:
    """Take retrievals into the history at ``table``, in any order and however
    often; the table then equals one built anew from all of them."""
    spark = landed.sparkSession
    day = F.to_date("valid_time_utc")
    days = {r.day for r in landed.select(day.alias("day")).distinct().collect()}
    if not days:
        return
    known = read_history(spark, table, days)
    if known is not None:
        landed = landed.select(*history_retrievals(known).columns).unionByName(history_retrievals(known))
    version = next_version(spark, table)
    (value_history(landed).withColumns({"version": F.lit(version), "day": day})
        .hint("rebalance", "day").write.mode("append").partitionBy("version", "day").parquet(f"{table}/rows"))
    commits = spark.createDataFrame([(d, version) for d in sorted(days)], "day date, version string")
    commits.coalesce(1).write.mode("append").parquet(f"{table}/commits")
