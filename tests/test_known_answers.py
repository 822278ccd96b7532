"""Hand-computed answers for settlement, the cost-optimal quantile, cost
weights, the market calendar and extract coverage."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from wattlake.functions.market_time import day_ahead_deadline, hours_between, local_midnight_utc
from wattlake.operators import objective as ob
from wattlake.operators.settlement import imbalance_settlement

# Half-hours with a TSO forecast of 60 MW.
@pytest.mark.parametrize("actual,da,long,short,mwh,cash,cost", [
    (70, 30, 22, 45, 5, 110, 40),       # surplus sold below the day-ahead price
    (48, 30, 22, 45, -6, -270, 90),     # shortage bought above it
    (60, 30, 22, 45, 0, 0, 0),
    (70, 12, -15, 45, 5, -75, 135),     # paying to be rid of a surplus
    (48, 45, 22, 45, -6, -270, 0),      # a shortage at the day-ahead price costs nothing
])
def test_settlement_of_the_tso_forecast(spark, actual, da, long, short, mwh, cash, cost):
    r = _settled(spark, actual, None, da, long, short)
    assert (r.tso_imbalance_mwh, r.tso_settlement_eur, r.tso_cost_eur) == pytest.approx((mwh, cash, cost))
    assert r.candidate_cost_eur is None and r.savings_eur is None


def test_savings_compare_both_schedules(spark):
    closer = _settled(spark, 70, 66, 30, 22, 45)  # 2 MWh left: 2 * (30 - 22)
    assert (closer.candidate_cost_eur, closer.savings_eur) == pytest.approx((16, 24))
    worse = _settled(spark, 70, 76, 30, 22, 45)  # 3 MWh short: 3 * (45 - 30)
    assert (worse.candidate_cost_eur, worse.savings_eur) == pytest.approx((45, -5))


def _settled(spark, actual, candidate, day_ahead, long, short):
    row = [actual, 60, candidate, day_ahead, long, short, 0.5]
    df = spark.createDataFrame([[None if x is None else float(x) for x in row]],
                               "actual_mw double, tso_forecast_mw double, candidate_mw double, price_day_ahead double, "
                               "price_long double, price_short double, interval_hours double")
    return imbalance_settlement(df).collect()[0]


def _tau(spark, rows):
    df = spark.createDataFrame(rows, "zone string, price_day_ahead double, price_long double, price_short double")
    return ob.cost_optimal_tau(df).collect()[0].tau


@pytest.mark.parametrize("lo,sh,want", [
    (35.0, 70.0, 15 / 35), (20.0, 60.0, 0.75), (49.0, 74.0, 0.05), (10.0, 52.0, 0.95),
])
def test_cost_optimal_tau(spark, lo, sh, want):
    assert _tau(spark, [("Z", 50.0, lo, sh)] * 60) == pytest.approx(want)


def test_tau_needs_two_prices(spark):
    assert _tau(spark, [("Z", 50.0, 31.0, None)] * 12) is None
    assert _tau(spark, [("Z", 50.0, 77.0, 77.0)] * 12) is None


def test_cost_weights_follow_the_long_spread(spark):
    # day-ahead 20, long price 5 to 65 away from it; one spike must not dominate
    rows = [("Z", i, 20.0, 20.0 - 5.0 * (1 + i % 13)) for i in range(260)] + [("Z", 999, 20.0, -9000.0)]
    df = spark.createDataFrame(rows, "zone string, i int, price_day_ahead double, price_long double")
    w = {r.i: r.weight for r in ob.cost_weights(df).collect()}
    assert w[0] < w[6] < w[12]
    assert w[999] < 20 and min(w.values()) >= 0.05


@pytest.mark.parametrize("day,hours,deadline", [
    (dt.date(2026, 2, 3), 24, dt.datetime(2026, 2, 2, 17, 0)),
    (dt.date(2026, 3, 29), 23, dt.datetime(2026, 3, 28, 17, 0)),
    (dt.date(2026, 6, 10), 24, dt.datetime(2026, 6, 9, 16, 0)),
    (dt.date(2026, 10, 25), 25, dt.datetime(2026, 10, 24, 16, 0)),
])
def test_delivery_days_and_deadlines_follow_dst(spark, day, hours, deadline):
    df = spark.createDataFrame([(day, "Europe/Brussels")], "d date, tz string")
    r = df.select(
        hours_between(local_midnight_utc(F.date_add("d", 1), "tz"), local_midnight_utc("d", "tz")).alias("h"),
        day_ahead_deadline("d", "tz").alias("dl"),
    ).collect()[0]
    assert r.h == hours
    assert r.dl == deadline


def test_fallback_and_coverage_rules(spark, tmp_path):
    from wattlake.plans import explore

    # a made-up extract log: NB has forecast only; two zones have load, one failed
    log = spark.createDataFrame([
        (1, 1, 0, "NB", "forecast", dt.date(2025, 1, 1), dt.date(2025, 1, 2), dt.datetime(2025, 1, 2), "ok", None),
        (2, 2, 0, "b_zone", "load", dt.date(2025, 1, 1), dt.date(2025, 1, 2), dt.datetime(2025, 1, 2), "ok", None),
        (3, 3, 0, "A_zone", "load", dt.date(2025, 1, 1), dt.date(2025, 1, 2), dt.datetime(2025, 1, 2), "ok", None),
        (4, 4, 0, "A_zone", "actual", dt.date(2025, 1, 1), dt.date(2025, 1, 2), dt.datetime(2025, 1, 2), "error", "x"),
        (5, 5, 0, "NB", "actual", dt.date(2025, 1, 1), dt.date(2025, 1, 2), dt.datetime(2025, 1, 2), "empty", "no data"),
    ], "extract_id long, request_id long, chunk_no int, zone string, dataset string, requested_start date, "
       "requested_end date, retrieved_at_utc timestamp, status string, message string")
    zones = spark.createDataFrame([("NB", "Europe/Brussels", 0.0, 0.0)],
                                  "zone string, market_tz string, centroid_lat double, centroid_lon double")
    root = str(tmp_path)
    log.write.parquet(f"{root}/extract_log.parquet")
    zones.write.parquet(f"{root}/bidding_zones.parquet")
    chosen = {r.dataset: (r.chosen_zone, r.is_fallback) for r in explore.fallback_zone(spark, root).collect()}
    # byte order puts upper-case names first
    assert chosen == {"forecast": ("NB", False), "load": ("A_zone", True), "actual": (None, False)}
    cov = {(r.zone, r.dataset): (r.status, r.pct_ok_zone) for r in explore.coverage_matrix(spark, root).collect()}
    assert cov[("NB", "actual")] == ("empty", 20.0)
    assert cov[("A_zone", "actual")] == ("error", 20.0)
    assert cov[("NB", "imbalance")] == ("missing", 20.0)
    assert len(cov) == 3 * 5
