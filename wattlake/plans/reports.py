"""Dashboard report jobs over the settlement ledger."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattlake.operators import reports as rp
from wattlake.plans.oracle_sql import SETTLEMENT_CTES
from wattlake.plans.settlement import settled_frame

# Report period, inclusive.
REPORT_START = dt.date(2025, 1, 1)
REPORT_END = dt.date(2025, 12, 31)


def ledger(spark: SparkSession, root: str) -> DataFrame:
    return rp.report_ledger(settled_frame(spark, root), REPORT_START, REPORT_END)


def report_ledger(spark: SparkSession, root: str) -> DataFrame:
    """Per-interval ledger: schedules costed with the long-price spread."""
    return ledger(spark, root)


_LEDGER_ROWS = """,
l0 AS (
  SELECT * FROM settled
  WHERE price_day_ahead IS NOT NULL AND actual_mw IS NOT NULL AND candidate_mw IS NOT NULL
),
l1 AS (
  SELECT *, lag(actual_mw, 2) OVER (PARTITION BY zone ORDER BY valid_time_utc) AS pers_mw,
         strftime(delivery_date, '%Y-%m') AS month,
         CAST(hour(valid_time_utc) AS INTEGER) AS hour_utc,
         price_day_ahead - price_long AS spread_eur_mwh
  FROM l0
),
rows AS (SELECT * FROM l1 WHERE pers_mw IS NOT NULL),
ledger AS (
  SELECT zone, valid_time_utc, delivery_date, month, hour_utc, interval_hours, actual_mw,
         tso_forecast_mw, candidate_mw, pers_mw AS persistence_mw, price_day_ahead,
         price_long AS price_imbalance, spread_eur_mwh,
         (actual_mw - tso_forecast_mw) * interval_hours * spread_eur_mwh AS tso_cost,
         (actual_mw - pers_mw) * interval_hours * spread_eur_mwh AS pers_cost,
         (actual_mw - candidate_mw) * interval_hours * spread_eur_mwh AS model_cost
  FROM rows WHERE delivery_date BETWEEN DATE '2025-01-01' AND DATE '2025-12-31'
)
"""

LEDGER_CTES = SETTLEMENT_CTES + _LEDGER_ROWS

REPORT_LEDGER_SQL = "WITH " + LEDGER_CTES + "SELECT * FROM ledger"


def report_coverage(spark: SparkSession, root: str) -> DataFrame:
    """First and last day, scored intervals, days and mean spread per zone."""
    return coverage(settled_frame(spark, root))


def coverage(settled: DataFrame) -> DataFrame:
    return rp.ledger_rows(settled).groupBy("zone").agg(
        F.to_date(F.min("valid_time_utc")).alias("first_day"),
        F.to_date(F.max("valid_time_utc")).alias("last_day"),
        F.count(F.lit(1)).alias("intervals"),
        F.countDistinct("delivery_date").alias("days"),
        F.avg("spread_eur_mwh").alias("mean_spread_eur_mwh"),
    )


REPORT_COVERAGE_SQL = "WITH " + LEDGER_CTES + """
SELECT zone, CAST(min(valid_time_utc) AS DATE) AS first_day, CAST(max(valid_time_utc) AS DATE) AS last_day,
       count(*) AS intervals, count(DISTINCT delivery_date) AS days,
       avg(spread_eur_mwh) AS mean_spread_eur_mwh
FROM rows GROUP BY zone
"""


def report_kpi(spark: SparkSession, root: str) -> DataFrame:
    """Headline saving, cost, error and bias per zone and baseline."""
    return rp.report_kpi(ledger(spark, root))


REPORT_KPI_SQL = "WITH " + LEDGER_CTES + """,
b AS (
  SELECT zone, 'tso' AS baseline, tso_cost AS base_cost, tso_forecast_mw AS base, * EXCLUDE (zone) FROM ledger
  UNION ALL
  SELECT zone, 'pers', pers_cost, persistence_mw, * EXCLUDE (zone) FROM ledger
)
SELECT zone, baseline, sum(base_cost) - sum(model_cost) AS saved_eur, sum(model_cost) AS model_cost_eur,
       avg(abs(actual_mw - candidate_mw)) AS model_mae, avg(abs(actual_mw - base)) AS base_mae,
       avg(actual_mw - candidate_mw) AS model_bias, count(*) AS intervals
FROM b GROUP BY zone, baseline
"""


def report_daily(spark: SparkSession, root: str) -> DataFrame:
    """Daily baseline and model cost and the cumulative saving per zone."""
    return rp.report_daily(ledger(spark, root))


REPORT_DAILY_SQL = "WITH " + LEDGER_CTES + """,
d AS (SELECT zone, delivery_date, sum(tso_cost) AS b, sum(model_cost) AS m FROM ledger GROUP BY ALL)
SELECT zone, delivery_date, b / 1000.0 AS baseline_k, m / 1000.0 AS model_k,
       sum(b - m) OVER (PARTITION BY zone ORDER BY delivery_date
                        ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) / 1000000.0 AS cumulative_saved_m
FROM d
"""


def report_by_hour(spark: SparkSession, root: str) -> DataFrame:
    """Model cost, mean spread and error per zone and UTC hour."""
    return rp.report_by_hour(ledger(spark, root))


REPORT_BY_HOUR_SQL = "WITH " + LEDGER_CTES + """
SELECT zone, hour_utc, sum(model_cost) / 1000.0 AS model_k, avg(spread_eur_mwh) AS mean_spread,
       avg(abs(actual_mw - candidate_mw)) AS mae
FROM ledger GROUP BY zone, hour_utc
"""


def report_by_month(spark: SparkSession, root: str) -> DataFrame:
    """Baseline and model cost per zone and month."""
    return rp.report_by_month(ledger(spark, root))


REPORT_BY_MONTH_SQL = "WITH " + LEDGER_CTES + """
SELECT zone, month, sum(tso_cost) / 1000.0 AS baseline_k, sum(model_cost) / 1000.0 AS model_k
FROM ledger GROUP BY zone, month
"""


def worst_intervals(spark: SparkSession, root: str) -> DataFrame:
    """The twenty intervals that cost the model most, per zone."""
    return rp.worst_intervals(ledger(spark, root), 20)


WORST_INTERVALS_SQL = "WITH " + LEDGER_CTES + """
SELECT zone, CAST(rank AS INTEGER) AS rank, valid_time_utc, actual_mw, model_mw, error_mw, spread, cost_eur
FROM (
  SELECT zone, row_number() OVER (PARTITION BY zone ORDER BY model_cost DESC, valid_time_utc) AS rank,
         valid_time_utc, actual_mw, candidate_mw AS model_mw, actual_mw - candidate_mw AS error_mw,
         spread_eur_mwh AS spread, model_cost AS cost_eur
  FROM ledger WHERE model_cost IS NOT NULL
) WHERE rank <= 20
"""
