"""The report ledger and the dashboard's aggregates.

The ledger prices each schedule with the long-price spread
``price_day_ahead - price_long`` (the dashboard's cost measure), next to the
direction-dependent settlement of ``operators.settlement``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wattlake.operators.series import shift_rows

LEDGER_COLUMNS = [
    "zone", "valid_time_utc", "delivery_date", "month", "hour_utc", "interval_hours",
    "actual_mw", "tso_forecast_mw", "candidate_mw", "persistence_mw", "price_day_ahead",
    "price_imbalance", "spread_eur_mwh", "tso_cost", "pers_cost", "model_cost",
]


def ledger_rows(settled: DataFrame, persistence_rows: int = 2) -> DataFrame:
    """Scored rows with row-based persistence, spread and calendar labels,
    before the date filter."""
    kept = settled.where(
        F.col("price_day_ahead").isNotNull() & F.col("actual_mw").isNotNull()
        & F.col("candidate_mw").isNotNull()
    ).select(
        "zone", "valid_time_utc", "delivery_date", "interval_hours", "actual_mw",
        "tso_forecast_mw", "candidate_mw", "price_day_ahead", "price_long",
    )
    kept = shift_rows(kept, ["zone"], "valid_time_utc", ["actual_mw"], {persistence_rows: ["persistence_mw"]})
    spread = F.col("price_day_ahead") - F.col("price_long")
    return kept.withColumns({
        "month": F.date_format("delivery_date", "yyyy-MM"),
        "hour_utc": F.hour("valid_time_utc").cast("int"),
        "spread_eur_mwh": spread,
        "price_imbalance": F.col("price_long"),
    }).where(F.col("persistence_mw").isNotNull())


def report_ledger(settled: DataFrame, start: dt.date, end: dt.date, persistence_rows: int = 2) -> DataFrame:
    rows = ledger_rows(settled, persistence_rows).where(
        F.col("delivery_date").between(F.lit(start), F.lit(end))
    )

    def cost(schedule):
        return (F.col("actual_mw") - F.col(schedule)) * F.col("interval_hours") * F.col("spread_eur_mwh")

    return rows.withColumns({
        "tso_cost": cost("tso_forecast_mw"),
        "pers_cost": cost("persistence_mw"),
        "model_cost": cost("candidate_mw"),
    }).select(*LEDGER_COLUMNS)


def report_kpi(ledger: DataFrame) -> DataFrame:
    """Per zone and baseline (``tso`` or ``pers``): saving, model cost, errors, bias."""
    err = F.col("actual_mw") - F.col("candidate_mw")
    agg = ledger.groupBy("zone").agg(
        F.sum("tso_cost").alias("_tso"), F.sum("pers_cost").alias("_pers"),
        F.sum("model_cost").alias("model_cost_eur"),
        F.avg(F.abs(err)).alias("model_mae"),
        F.avg(F.abs(F.col("actual_mw") - F.col("tso_forecast_mw"))).alias("_tso_mae"),
        F.avg(F.abs(F.col("actual_mw") - F.col("persistence_mw"))).alias("_pers_mae"),
        F.avg(err).alias("model_bias"),
        F.count(F.lit(1)).alias("intervals"),
    )
    per = F.array(
        F.struct(F.lit("tso").alias("baseline"), F.col("_tso").alias("base_cost"), F.col("_tso_mae").alias("base_mae")),
        F.struct(F.lit("pers").alias("baseline"), F.col("_pers").alias("base_cost"), F.col("_pers_mae").alias("base_mae")),
    )
    out = agg.select("*", F.explode(per).alias("_b"))
    return out.select(
        "zone", F.col("_b.baseline").alias("baseline"),
        (F.col("_b.base_cost") - F.col("model_cost_eur")).alias("saved_eur"),
        "model_cost_eur", "model_mae", F.col("_b.base_mae").alias("base_mae"),
        "model_bias", "intervals",
    )


def report_daily(ledger: DataFrame) -> DataFrame:
    """Daily costs in thousands and the running saving in millions per zone.
    The running sum is over one row per day, a small per-zone series."""
    daily = ledger.groupBy("zone", "delivery_date").agg(
        F.sum("tso_cost").alias("_b"), F.sum("model_cost").alias("_m")
    )
    w = Window.partitionBy("zone").orderBy("delivery_date").rowsBetween(Window.unboundedPreceding, 0)
    return daily.select(
        "zone", "delivery_date",
        (F.col("_b") / 1000.0).alias("baseline_k"),
        (F.col("_m") / 1000.0).alias("model_k"),
        (F.sum(F.col("_b") - F.col("_m")).over(w) / 1_000_000.0).alias("cumulative_saved_m"),
    )


def report_by_hour(ledger: DataFrame) -> DataFrame:
    return ledger.groupBy("zone", "hour_utc").agg(
        (F.sum("model_cost") / 1000.0).alias("model_k"),
        F.avg("spread_eur_mwh").alias("mean_spread"),
        F.avg(F.abs(F.col("actual_mw") - F.col("candidate_mw"))).alias("mae"),
    )


def report_by_month(ledger: DataFrame) -> DataFrame:
    return ledger.groupBy("zone", "month").agg(
        (F.sum("tso_cost") / 1000.0).alias("baseline_k"),
        (F.sum("model_cost") / 1000.0).alias("model_k"),
    )


def worst_intervals(ledger: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` costliest model intervals per zone. The row-number filter is
    planned as a per-partition group limit before the shuffle."""
    w = Window.partitionBy("zone").orderBy(F.col("model_cost").desc(), F.col("valid_time_utc").asc())
    ranked = ledger.where(F.col("model_cost").isNotNull()).withColumn("rank", F.row_number().over(w))
    return ranked.where(F.col("rank") <= k).select(
        "zone", F.col("rank").cast("int").alias("rank"), "valid_time_utc", "actual_mw",
        F.col("candidate_mw").alias("model_mw"),
        (F.col("actual_mw") - F.col("candidate_mw")).alias("error_mw"),
        F.col("spread_eur_mwh").alias("spread"),
        F.col("model_cost").alias("cost_eur"),
    )
