"""Settlement jobs: from the landed lake to money per zone, day and interval.

Each function takes a SparkSession and the folder holding the tables and
returns a lazy DataFrame; nothing is collected.
"""

from __future__ import annotations

import functools
import operator

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wattlake.config import DEFAULT_CONFIG, MarketConfig
from wattlake.operators.mart import settlement_frame, wind_spine
from wattlake.operators.revisions import Series
from wattlake.operators.settlement import (
    SETTLEMENT_COLUMNS,
    applied_price,
    imbalance_settlement as settle_both,
    interval_hours as add_interval_hours,
    settlement_summary as summarise,
)
from wattlake.plans.oracle_sql import SETTLEMENT_CTES
from wattlake.sources.lake import replaced
from wattlake.sources.tables import bidding_zones, cut_lineage, market_landed, workspace


def settled_frame(spark: SparkSession, root: str, cfg: MarketConfig = DEFAULT_CONFIG) -> DataFrame:
    frame = settlement_frame(market_landed(spark, root), bidding_zones(spark, root), cfg)
    return settle_both(frame)


def imbalance_settlement(spark: SparkSession, root: str, table: str | None = None) -> DataFrame:
    """TSO schedule and the stand-in candidate settled per zone and interval, as
    the new content of ``table``, by default a fresh one in the shared workspace."""
    settled = settled_frame(spark, root).select(*SETTLEMENT_COLUMNS)
    return replaced(settled, table or workspace(spark, "imbalance_settlement"))


IMBALANCE_SETTLEMENT_SQL = "WITH " + SETTLEMENT_CTES + """
SELECT zone, valid_time_utc, delivery_date, actual_mw, tso_forecast_mw, candidate_mw,
       price_day_ahead, price_long, price_short, interval_hours,
       tso_imbalance_mwh, tso_settlement_eur, tso_cost_eur,
       candidate_imbalance_mwh, candidate_settlement_eur, candidate_cost_eur, savings_eur
FROM settled
"""


def daily_tso_cost(spark: SparkSession, root: str) -> DataFrame:
    """What the TSO's forecast error cost per zone and delivery day."""
    return daily_cost(settled_frame(spark, root))


def daily_cost(settled: DataFrame) -> DataFrame:
    return settled.groupBy("zone", "delivery_date").agg(
        F.count(F.lit(1)).alias("intervals"),
        F.count("tso_cost_eur").alias("priced"),
        F.coalesce(F.sum("tso_imbalance_mwh"), F.lit(0.0)).alias("imbalance_mwh"),
        F.coalesce(F.sum("tso_cost_eur"), F.lit(0.0)).alias("cost_eur"),
    )


DAILY_TSO_COST_SQL = "WITH " + SETTLEMENT_CTES + """
SELECT zone, delivery_date, count(*) AS intervals, count(tso_cost_eur) AS priced,
       coalesce(sum(tso_imbalance_mwh), 0.0) AS imbalance_mwh,
       coalesce(sum(tso_cost_eur), 0.0) AS cost_eur
FROM settled GROUP BY zone, delivery_date
"""


def settlement_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per zone settlement totals, annualised savings and whether the candidate wins."""
    return summarise(settled_frame(spark, root)).select(
        "zone", "intervals", "priced", "scored", "days", "baseline_cost_eur",
        "candidate_cost_eur", "savings_eur", "savings_per_year_eur", "candidate_beats_tso",
    )


SETTLEMENT_SUMMARY_SQL = "WITH " + SETTLEMENT_CTES + """,
agg AS (
  SELECT zone, count(*) AS intervals, count(tso_cost_eur) AS priced,
         count(savings_eur) AS scored, count(DISTINCT delivery_date) AS days,
         coalesce(sum(tso_cost_eur), 0.0) AS baseline_cost_eur,
         coalesce(sum(candidate_cost_eur), 0.0) AS candidate_cost_eur,
         coalesce(sum(savings_eur), 0.0) AS savings_eur
  FROM settled GROUP BY zone
)
SELECT *, savings_eur / greatest(scored / 96.0, 1.0) * 365.0 AS savings_per_year_eur,
       savings_eur > 0 AS candidate_beats_tso
FROM agg
"""


def interval_hours(spark: SparkSession, root: str) -> DataFrame:
    """Settlement length of each spine interval: hours to the next row, 0.25 for the last."""
    spine = wind_spine(market_landed(spark, root), bidding_zones(spark, root), prices=False)
    return add_interval_hours(spine.select("zone", "valid_time_utc")).select(
        "zone", "valid_time_utc", "interval_hours"
    )


INTERVAL_HOURS_SQL = "WITH " + SETTLEMENT_CTES + """
SELECT zone, valid_time_utc, interval_hours FROM spine
"""


def persistence_baseline(spark: SparkSession, root: str) -> DataFrame:
    """The actual two hours earlier as a schedule, and its error."""
    f = settlement_frame(market_landed(spark, root), bidding_zones(spark, root))
    return f.select(
        "zone", "valid_time_utc", "actual_mw", "persistence_mw",
        (F.col("actual_mw") - F.col("persistence_mw")).alias("error_mw"),
    )


PERSISTENCE_BASELINE_SQL = "WITH " + SETTLEMENT_CTES + """
SELECT zone, valid_time_utc, actual_mw, persistence_mw, actual_mw - persistence_mw AS error_mw
FROM spine
"""


FIRST_PUBLISHED = (
    Series("first_actual_mw", "actual", DEFAULT_CONFIG.technology, first_published=True),
    Series("first_price_long", "imbalance", "Long", first_published=True),
    Series("first_price_short", "imbalance", "Short", first_published=True),
)


def restatement_cost(spark: SparkSession, root: str) -> DataFrame:
    """How much later restatements of output and imbalance prices changed what
    the TSO schedule cost, per zone and month of delivery."""
    spine = wind_spine(market_landed(spark, root), bidding_zones(spark, root), more=FIRST_PUBLISHED)
    rows = add_interval_hours(cut_lineage(spine, "restatement_spine"))

    def cost(prefix: str) -> Column:
        error = F.col(f"{prefix}actual_mw") - F.col("tso_forecast_mw")
        price = applied_price(error, f"{prefix}price_long", f"{prefix}price_short")
        return error * F.col("interval_hours") * (F.col("price_day_ahead") - price)

    changed = functools.reduce(operator.or_, [
        ~F.col(c).eqNullSafe(F.col(f"first_{c}")) for c in ("actual_mw", "price_long", "price_short")])
    rows = rows.select("zone", F.date_format("delivery_date", "yyyy-MM").alias("month"), changed.alias("changed"),
                       cost("first_").alias("first"), cost("").alias("latest")).dropna(subset=["first", "latest"])
    change = F.col("latest") - F.col("first")
    return rows.groupBy("zone", "month").agg(
        F.count("*").alias("n"), F.count_if("changed").alias("restated"),
        F.sum("first").alias("first_cost_eur"), F.sum("latest").alias("latest_cost_eur"),
        F.sum(change).alias("change_eur"), F.max(F.abs(change)).alias("max_abs_change_eur"))


RESTATEMENT_COST_SQL = "WITH " + SETTLEMENT_CTES + """,
fr AS (
  SELECT * FROM ml
  QUALIFY row_number() OVER (PARTITION BY zone, dataset, variable, valid_time_utc
                             ORDER BY retrieved_at_utc, value DESC) = 1
),
both_ways AS (
  SELECT s.*, a.value AS fa, l.value AS fl, h.value AS fs,
         (a.value - tso_forecast_mw) * interval_hours
           * (price_day_ahead - CASE WHEN a.value >= tso_forecast_mw THEN l.value ELSE h.value END) AS first_cost
  FROM settled s
  LEFT JOIN fr a ON a.zone = s.zone AND a.valid_time_utc = s.valid_time_utc AND a.dataset = 'actual' AND a.variable = 'Wind Offshore'
  LEFT JOIN fr l ON l.zone = s.zone AND l.valid_time_utc = s.valid_time_utc AND l.dataset = 'imbalance' AND l.variable = 'Long'
  LEFT JOIN fr h ON h.zone = s.zone AND h.valid_time_utc = s.valid_time_utc AND h.dataset = 'imbalance' AND h.variable = 'Short'
)
SELECT zone, strftime(delivery_date, '%Y-%m') AS month, count(*) AS n,
       count(*) FILTER (WHERE fa IS DISTINCT FROM actual_mw OR fl IS DISTINCT FROM price_long
                              OR fs IS DISTINCT FROM price_short) AS restated,
       sum(first_cost) AS first_cost_eur, sum(tso_cost_eur) AS latest_cost_eur,
       sum(tso_cost_eur - first_cost) AS change_eur, max(abs(tso_cost_eur - first_cost)) AS max_abs_change_eur
FROM both_ways WHERE first_cost IS NOT NULL AND tso_cost_eur IS NOT NULL
GROUP BY ALL
"""
