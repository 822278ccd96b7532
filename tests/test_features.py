"""Feature semantics on small hand-made frames."""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from wattlake.config import MarketConfig


def test_lag_below_lead_plus_publication_is_rejected():
    with pytest.raises(ValueError):
        MarketConfig(outturn_lag_hours=(1, 2))


def test_window_shorter_than_minimum_history_is_rejected():
    with pytest.raises(ValueError):
        MarketConfig(window_days=60, min_history_days=90)


def _universe():
    names = []
    for v in ("wind_speed_100m", "wind_direction_100m", "wind_gusts_10m", "temperature_2m", "surface_pressure"):
        names += [f"{v}_v", f"{v}_model_sd"]
    names += [f"ws_site_{i}" for i in range(5)] + ["ws_site_sd", "power_fraction"]
    names += [f"pf_site_{i}" for i in range(5)]
    for c in ("wind_speed_100m_v", "power_fraction", "tso_forecast_mw"):
        names += [f"{c}_t-3", f"{c}_t-1", f"{c}_t+1", f"{c}_t+3", f"{c}_roll3", f"{c}_delta"]
    for h in (2, 3, 4, 6, 12, 24):
        names += [f"actual_lag{h}h", f"tso_error_lag{h}h"]
    names += ["persistence_gap", "hour_sin", "hour_cos", "month", "tso_forecast_mw"]
    return names


def test_feature_table_rows_are_complete(spark, root):
    from wattlake.plans.features import feature_table
    df = feature_table(spark, root)
    feats = [c for c in df.columns if c not in ("zone", "valid_time_utc", "delivery_date", "actual_mw")]
    assert len(feats) == 57
    bad = df.where(" OR ".join(f"`{c}` IS NULL" for c in feats)).count()
    assert bad == 0
