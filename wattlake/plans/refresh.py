"""The daily job from raw extracts to euros."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattlake.operators.mart import settlement_frame
from wattlake.operators.settlement import SETTLEMENT_COLUMNS, imbalance_settlement
from wattlake.plans.ingest import LANDED_COLUMNS, LANDING_ROWS_CTES, landing_rows
from wattlake.plans.oracle_sql import SETTLEMENT_CTES
from wattlake.plans.settlement import DAILY_TSO_COST_SQL, daily_cost
from wattlake.sources.lake import MARKET_KEY, append_landed, read_lake, replaced, touched_days
from wattlake.sources.tables import bidding_zones, cut_lineage, market_landed, workspace


def rows_to_land(spark: SparkSession, root: str, additions: str) -> DataFrame:
    """Landing rows that neither the lake nor its ``additions`` have, each once.
    Of the lake only the batch's delivery days are read."""
    batch = landing_rows(spark, root).select(*LANDED_COLUMNS).withColumn("delivery_date", F.col("delivery_date").cast("string"))
    batch = cut_lineage(batch.distinct(), "refresh_batch")
    # at most one text per day of the calendar
    days = sorted({day for _, day in touched_days(batch) if day})
    known = market_landed(spark, root).where(F.col("delivery_date").isin(days)).select(*LANDED_COLUMNS)
    landed = read_lake(spark, additions, LANDED_COLUMNS)
    if landed is not None:
        known = known.unionByName(landed.withColumn("delivery_date", F.col("delivery_date").cast("string")))
    return cut_lineage(batch.join(known, LANDED_COLUMNS, "left_anti"), "refresh_rows")


def daily_refresh(spark: SparkSession, root: str, additions: str | None = None, table: str | None = None) -> DataFrame:
    """Land newly saved market extracts, settle again and show per zone and
    delivery day what landed and how the cost of the TSO's forecast changed.

    The lake's own table is never written: new rows are appended to the lake at
    ``additions``, which counts as part of it. The settlement is the new content
    of ``table``. Both are fresh folders in the shared workspace by default. A
    run on the same extracts lands nothing. A day can change without new
    rows, since its last interval ends where the next day's first one starts.
    """
    additions, zones = additions or workspace(spark, "lake_additions"), bidding_zones(spark, root)
    lake = market_landed(spark, root)
    earlier = read_lake(spark, additions, LANDED_COLUMNS)
    text_days = lambda df: df.withColumn("delivery_date", F.col("delivery_date").cast("string"))
    known = lake if earlier is None else lake.unionByName(text_days(earlier))
    new = rows_to_land(spark, root, additions)
    append_landed(new, additions, row_key=(*MARKET_KEY, "value"))

    settle = lambda landed: imbalance_settlement(settlement_frame(landed, zones))
    before = daily_cost(settle(known)).select(
        "zone", "delivery_date", F.col("priced").alias("priced_before"), F.col("cost_eur").alias("cost_before_eur"))
    settled = replaced(settle(known.unionByName(new)).select(*SETTLEMENT_COLUMNS), table or workspace(spark, "refreshed_settlement"))
    after = daily_cost(settled).select(
        "zone", "delivery_date", F.col("priced").alias("priced_after"), F.col("cost_eur").alias("cost_after_eur"))
    landed = new.groupBy("zone", F.to_date("delivery_date").alias("delivery_date")).agg(F.count("*").alias("new_rows"))
    key = ["zone", "delivery_date"]
    return after.join(before, key, "left").join(landed, key, "left").select(
        *key, F.coalesce("new_rows", F.lit(0)).alias("new_rows"), "priced_before", "priced_after", "cost_before_eur", "cost_after_eur")


DAILY_REFRESH_SQL = "WITH " + LANDING_ROWS_CTES + """,
new AS (
  SELECT zone, dataset, variable, timezone('UTC', valid_time_utc) AS valid_time_utc, value,
         strftime(delivery_date, '%Y-%m-%d') AS delivery_date, timezone('UTC', retrieved_at_utc) AS retrieved_at_utc
  FROM landed
  EXCEPT
  SELECT zone, dataset, variable, valid_time_utc, value, delivery_date, retrieved_at_utc FROM market_landed
),
before AS (""" + DAILY_TSO_COST_SQL + """),
after AS (
  WITH market_landed AS (
    SELECT zone, dataset, variable, valid_time_utc, value, delivery_date, retrieved_at_utc FROM main.market_landed
    UNION ALL SELECT * FROM new
  ), """ + SETTLEMENT_CTES + """
  SELECT zone, delivery_date, count(tso_cost_eur) AS priced, coalesce(sum(tso_cost_eur), 0.0) AS cost_eur
  FROM settled GROUP BY ALL
),
n AS (SELECT zone, CAST(delivery_date AS DATE) AS delivery_date, count(*) AS new_rows FROM new GROUP BY ALL)
SELECT a.zone, a.delivery_date, coalesce(n.new_rows, 0) AS new_rows, b.priced AS priced_before, a.priced AS priced_after,
       b.cost_eur AS cost_before_eur, a.cost_eur AS cost_after_eur
FROM after a LEFT JOIN before b USING (zone, delivery_date) LEFT JOIN n USING (zone, delivery_date)
"""
