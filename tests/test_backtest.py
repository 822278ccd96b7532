"""Walk-forward backtest on a dense synthetic wind series."""

import datetime as dt
import random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from wattlake.config import MarketConfig
from wattlake.operators import backtest as bt
from wattlake.operators import learner

FEATURES = ("wind_speed_100m_v", "tso_forecast_mw")


def synthetic_frame(spark, days=140, long_price=90.0, seed=0):
    """Quarter-hours of two overlapping weather cycles with gusts; the TSO
    forecast follows a logistic power curve and is a little too high."""
    rng = np.random.default_rng(seed + 41)
    start = pd.Timestamp("2026-01-01")
    times = start + pd.to_timedelta(15 * np.arange(96 * days), unit="min")
    day = np.arange(96 * days) / 96
    wind = 9 + 4 * np.sin(2 * np.pi * day / 3.1) + 2 * np.cos(2 * np.pi * day / 11) + rng.gamma(2.0, 0.5, len(day))
    forecast = 420 / (1 + np.exp((9.5 - wind) / 1.7))
    return spark.createDataFrame(pd.DataFrame({
        "zone": "Z", "market_tz": "Europe/Brussels", "valid_time_utc": times,
        "delivery_date": times.tz_localize("UTC").tz_convert("Europe/Brussels").date,
        "wind_speed_100m_v": wind, "tso_forecast_mw": forecast,
        "actual_mw": 0.94 * forecast + rng.laplace(0, 12, len(day)),
        "price_day_ahead": 100.0, "price_long": long_price, "price_short": 120.0,
    }))


@pytest.fixture(scope="module")
def frame(spark):
    return synthetic_frame(spark).cache()


CFG = MarketConfig(retrain_days=23, min_history_days=28, window_days=90, boosting_rounds=30,
                   learning_rate=0.2)


def test_refit_schedule_is_a_recurrence(spark):
    rnd = random.Random(3)
    d0 = dt.date(2025, 1, 1)
    days = sorted({d0 + dt.timedelta(days=rnd.randint(0, 300)) for _ in range(80)})
    plan = spark.createDataFrame([("Z", d, True) for d in days] + [("Z", d0 - dt.timedelta(days=5), False)],
                                 "zone string, delivery_date date, eligible boolean")
    got = {(r.delivery_date, r.refit, r.fit_date) for r in bt.refit_schedule(plan, 30).collect()}
    want, last = set(), None
    for d in days:
        refit = last is None or (d - last).days >= 30
        last = d if refit else last
        want.add((d, refit, last))
    assert got == want


def test_plan_is_causal_and_abstains_early(spark, frame):
    plan = bt.walk_forward_plan(frame, FEATURES, CFG).collect()
    assert all(r.max_train_valid_time_utc is None or r.max_train_valid_time_utc <= r.cutoff_utc for r in plan)
    by_day = sorted(plan, key=lambda r: r.delivery_date)
    assert not by_day[0].eligible and by_day[-1].eligible
    # a 90-day window never holds more than 91 days of quarter-hours
    assert max(r.n_train for r in plan) <= 91 * 96


def test_window_shorter_than_minimum_raises(frame):
    with pytest.raises(ValueError):
        bt.walk_forward_plan(frame, FEATURES, MarketConfig(window_days=60, min_history_days=90))


@pytest.fixture(scope="module")
def predictions(spark, frame):
    cfg = CFG.with_(objective="mw")
    p = bt.walk_forward_predict(frame, FEATURES, (), cfg)
    return frame.join(p, ["zone", "valid_time_utc"], "left").toPandas()


def test_predictions_beat_the_biased_forecast(predictions):
    """After the first four weeks every day is predicted, with smaller errors than the TSO's."""
    got = predictions.dropna(subset=["candidate_mw"])
    assert got["valid_time_utc"].min() >= pd.Timestamp("2026-01-28")
    assert len(got) > 100 * 96
    error = lambda column: (got["actual_mw"] - got[column]).abs().mean()
    assert error("candidate_mw") < 0.95 * error("tso_forecast_mw")


def test_future_data_does_not_change_earlier_predictions(spark, frame, predictions):
    cut = dt.datetime(2026, 3, 15)
    changed = frame.withColumn(
        "actual_mw", F.when(F.col("valid_time_utc") >= F.lit(cut), F.col("actual_mw") * 3 + 500).otherwise(F.col("actual_mw")))
    p = bt.walk_forward_predict(changed, FEATURES, (), CFG.with_(objective="mw")).toPandas()
    before = predictions[predictions["valid_time_utc"] < pd.Timestamp("2026-03-14")].dropna(subset=["candidate_mw"])
    m = before.merge(p, on=["zone", "valid_time_utc"], suffixes=("", "_new"))
    assert len(m) == len(before) > 0
    assert np.allclose(m["candidate_mw"], m["candidate_mw_new"])


def test_quantile_objective_covers_tau(spark, frame):
    # long 90, short 120, day-ahead 100: c_long 10, c_short 20, tau 1/3
    p = bt.walk_forward_predict(frame, FEATURES, (), CFG.with_(objective="euros"))
    got = frame.join(p, ["zone", "valid_time_utc"]).toPandas()
    below = (got["actual_mw"] < got["candidate_mw"]).mean()
    assert abs(below - 1 / 3) < 0.1


def test_few_rows_are_counted_for_all_features_at_once(monkeypatch):
    """Short histories take a count per node, not per feature, and get the same fit."""
    rng = np.random.default_rng(5)
    x, w = rng.normal(size=(600, 12)), rng.random(600)
    x[rng.random(x.shape) < 0.1] = np.nan
    y, calls, count = np.nansum(x[:, :3], axis=1), [], np.bincount
    monkeypatch.setattr(np, "bincount", lambda *a, **k: calls.append(a) or count(*a, **k))
    fit = lambda: learner.boost(x, y, w, x, tau=0.4, rounds=10, max_depth=3)
    at_once = fit()
    assert 10 <= len(calls) <= 10 * 3 * 4  # three sums of the root and of one side of three splits
    monkeypatch.setattr(learner, "FEW_ROWS", 0)
    assert np.array_equal(fit(), at_once)
