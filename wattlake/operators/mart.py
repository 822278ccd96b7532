"""The point-in-time market frame of one technology per zone and interval.

The TSO forecast defines the rows (the spine). Actuals and prices meet it at
exactly the same instant, so an hourly spine sees only the :00 value of a
quarter-hourly series. Delivery days are local dates in the zone's market
time zone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattlake.config import DEFAULT_CONFIG, MarketConfig
from wattlake.functions.market_time import delivery_date, zone_tz
from wattlake.operators.revisions import Series, market_panel
from wattlake.operators.settlement import interval_hours
from wattlake.sources.tables import bounded_broadcast, cut_lineage


def price_series():
    return [
        Series("price_day_ahead", "day_ahead", "day_ahead_price"),
        Series("price_long", "imbalance", "Long"),
        Series("price_short", "imbalance", "Short"),
    ]


def spine_series(cfg: MarketConfig = DEFAULT_CONFIG, lags_hours=(), prices=True):
    tech = cfg.technology
    s = [
        Series("tso_forecast_mw", "forecast", tech),
        Series("actual_mw", "actual", tech),
    ]
    if prices:
        s += price_series()
    for h in lags_hours:
        tag = f"{h:g}".replace(".", "_")
        s.append(Series(f"actual_lag{tag}h", "actual", tech, float(h)))
        s.append(Series(f"tso_forecast_lag{tag}h", "forecast", tech, float(h)))
    return s


def with_zone_tz(df: DataFrame, zones: DataFrame, cfg: MarketConfig = DEFAULT_CONFIG) -> DataFrame:
    """Attach ``market_tz`` (the default zone when unknown) from the zone dimension."""
    dim = bounded_broadcast(zones.select("zone", "market_tz"))
    return df.join(dim, on="zone", how="left").withColumn("market_tz", zone_tz("market_tz", cfg))


def wind_spine(landed: DataFrame, zones: DataFrame, cfg: MarketConfig = DEFAULT_CONFIG,
               lags_hours=(), prices=True, more=()) -> DataFrame:
    """Latest forecast of ``cfg.technology`` per zone and instant, with the
    latest actual, prices and any requested exact-time lags, plus the local
    delivery date. ``more`` names further series to set beside them."""
    panel = market_panel(landed, [*spine_series(cfg, lags_hours, prices), *more])
    spine = panel.where(F.col("tso_forecast_mw").isNotNull())
    spine = with_zone_tz(spine, zones, cfg)
    return spine.withColumn("delivery_date", delivery_date("valid_time_utc", "market_tz"))


def settlement_frame(landed: DataFrame, zones: DataFrame, cfg: MarketConfig = DEFAULT_CONFIG) -> DataFrame:
    """The spine with interval lengths and the stand-in candidate: the mean of
    the TSO forecast and the persistence value (actual ``persistence_hours``
    earlier), NULL when either is missing."""
    lag = cfg.persistence_hours
    # the spine (one row per zone and interval, far smaller than the lake) is
    # read twice by the interval-length shift; materialise it once
    spine = cut_lineage(wind_spine(landed, zones, cfg, lags_hours=(lag,)), "settlement_spine")
    spine = spine.withColumnRenamed(f"actual_lag{lag}h", "persistence_mw").drop(f"tso_forecast_lag{lag}h")
    spine = spine.withColumn("candidate_mw", (F.col("tso_forecast_mw") + F.col("persistence_mw")) / 2)
    return interval_hours(spine, cfg=cfg)
