"""The point-in-time forecast-error mart.

One row per zone and interval of the TSO forecast spine, with the actual,
prices and the weather that was legally available at the row's decision
deadline. Hourly weather is held constant across sub-hourly intervals
(matched on the hour that contains the interval), never interpolated or
filled from earlier hours.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattlake.config import DEFAULT_CONFIG, MarketConfig
from wattlake.functions.market_time import interval_deadline
from wattlake.operators.mart import wind_spine
from wattlake.operators.weather import freshest_legal_weather, site_wind_structure, zone_weather_summary


def mart_columns(cfg: MarketConfig = DEFAULT_CONFIG):
    cols = [
        "zone", "valid_time_utc", "delivery_date", "gate_closure_utc", "tso_forecast_mw",
        "actual_mw", "tso_error_mw", "price_day_ahead", "price_long", "price_short",
    ]
    for v in cfg.weather_variables:
        cols += [f"{v}_v", f"{v}_model_sd", f"{v}_issued"]
    cols += [f"ws_site_{i}" for i in range(cfg.n_site_columns)]
    cols += ["ws_site_sd", "weather_lead_days"]
    return cols


def forecast_error_mart(landed: DataFrame, runs: DataFrame, sites: DataFrame, zones: DataFrame,
                        horizon: str | None = None, cfg: MarketConfig = DEFAULT_CONFIG,
                        lags_hours=(), spine: DataFrame | None = None) -> DataFrame:
    """The mart for one horizon. ``lags_hours`` adds ``actual_lag{h}h`` and
    ``tso_forecast_lag{h}h`` (the spine's values exactly h hours earlier),
    resolved in the same aggregation as the spine itself. A spine already
    computed by the caller (``wind_spine`` columns) may be passed in."""
    horizon = horizon or cfg.horizon
    if spine is None:
        spine = wind_spine(landed, zones, cfg, lags_hours=lags_hours)
    spine = spine.withColumns({
        "tso_error_mw": F.col("actual_mw") - F.col("tso_forecast_mw"),
        "gate_closure_utc": interval_deadline("valid_time_utc", "market_tz", horizon, cfg),
        "hour_utc": F.date_trunc("hour", "valid_time_utc"),
    })
    fresh = freshest_legal_weather(runs, zones, (horizon,), cfg)
    summary = zone_weather_summary(fresh, sites, cfg).drop("horizon")
    structure = site_wind_structure(fresh, sites, cfg).drop("horizon")
    mart = (
        spine.join(summary, on=["zone", "hour_utc"], how="left")
        .join(structure, on=["zone", "hour_utc"], how="left")
        .withColumn("weather_lead_days", F.lit(max(cfg.weather_leads)).cast("int"))
    )
    lag_cols = [c for h in lags_hours for c in (f"actual_lag{h}h", f"tso_forecast_lag{h}h")]
    return mart.select(*mart_columns(cfg), *lag_cols)
