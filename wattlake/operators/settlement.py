"""Imbalance settlement: what a schedule's deviation from the outturn costs.

A party delivering more than scheduled (long) is paid the long imbalance
price for the surplus; delivering less (short) pays the short price. The cost
of a deviation is measured against selling the same energy day-ahead:
``cost = imbalance_mwh x (price_day_ahead - applied price)``. Any NULL
operand leaves the result NULL.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattlake.config import DEFAULT_CONFIG, MarketConfig
from wattlake.functions.market_time import hours_between
from wattlake.operators.series import shift_rows


def applied_price(dev: Column, long_col="price_long", short_col="price_short") -> Column:
    """Long price when the deviation is zero or positive, short price when negative."""
    return (
        F.when(dev.isNull(), F.lit(None).cast("double"))
        .when(dev >= 0, F.col(long_col))
        .otherwise(F.col(short_col))
    )


def settle(df: DataFrame, schedule, prefix: str, actual="actual_mw", hours="interval_hours") -> DataFrame:
    """Add ``{prefix}_imbalance_mwh``, ``{prefix}_settlement_eur`` and
    ``{prefix}_cost_eur`` for a schedule column or expression."""
    sched = F.col(schedule) if isinstance(schedule, str) else schedule
    dev = F.col(actual) - sched
    price = applied_price(dev)
    mwh = dev * F.col(hours)
    return df.withColumns({
        f"{prefix}_imbalance_mwh": mwh,
        f"{prefix}_settlement_eur": mwh * price,
        f"{prefix}_cost_eur": mwh * (F.col("price_day_ahead") - price),
    })


def schedule_cost(actual: Column, schedule: Column, hours: Column) -> Column:
    """Per-row settlement cost of a schedule (direction-dependent price)."""
    dev = actual - schedule
    price = F.when(dev.isNull(), F.lit(None).cast("double")).when(dev >= 0, F.col("price_long")).otherwise(F.col("price_short"))
    return dev * hours * (F.col("price_day_ahead") - price)


def interval_hours(spine: DataFrame, keys=("zone",), time="valid_time_utc",
                   cfg: MarketConfig = DEFAULT_CONFIG) -> DataFrame:
    """Hours from each row to the next row of the same key; the last row gets
    ``cfg.last_interval_hours``. A gap stretches the row before it."""
    nxt = shift_rows(spine, keys, time, [time], {-1: ["_next_time"]})
    return nxt.withColumn(
        "interval_hours",
        F.coalesce(hours_between("_next_time", time), F.lit(cfg.last_interval_hours)),
    ).drop("_next_time")


def imbalance_settlement(df: DataFrame) -> DataFrame:
    """Settle the TSO forecast and the candidate schedule side by side and add
    the signed saving of the candidate."""
    out = settle(df, "tso_forecast_mw", "tso")
    out = settle(out, "candidate_mw", "candidate")
    return out.withColumn("savings_eur", F.col("tso_cost_eur") - F.col("candidate_cost_eur"))


SETTLEMENT_COLUMNS = [
    "zone", "valid_time_utc", "delivery_date", "actual_mw", "tso_forecast_mw",
    "candidate_mw", "price_day_ahead", "price_long", "price_short", "interval_hours",
    "tso_imbalance_mwh", "tso_settlement_eur", "tso_cost_eur",
    "candidate_imbalance_mwh", "candidate_settlement_eur", "candidate_cost_eur",
    "savings_eur",
]


def settlement_summary(settled: DataFrame, keys=("zone",), cfg: MarketConfig = DEFAULT_CONFIG) -> DataFrame:
    """Totals per key. Baseline cost covers every priced row while savings
    cover only rows with a candidate, so the two need not subtract. Savings
    are annualised over the scored intervals."""
    agg = settled.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("intervals"),
        F.count("tso_cost_eur").alias("priced"),
        F.count("savings_eur").alias("scored"),
        F.countDistinct("delivery_date").alias("days"),
        F.coalesce(F.sum("tso_cost_eur"), F.lit(0.0)).alias("baseline_cost_eur"),
        F.coalesce(F.sum("candidate_cost_eur"), F.lit(0.0)).alias("candidate_cost_eur"),
        F.coalesce(F.sum("savings_eur"), F.lit(0.0)).alias("savings_eur"),
    )
    per_year = F.col("savings_eur") / F.greatest(F.col("scored") / F.lit(float(cfg.intervals_per_day)), F.lit(1.0)) * 365.0
    return agg.withColumns({
        "savings_per_year_eur": per_year,
        "candidate_beats_tso": F.col("savings_eur") > 0,
    })
