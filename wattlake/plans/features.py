"""Feature jobs over the point-in-time mart."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattlake.config import DEFAULT_CONFIG, MarketConfig
from wattlake.operators import features as ft
from wattlake.operators.mart import wind_spine
from wattlake.operators.point_in_time import forecast_error_mart
from wattlake.plans.oracle_sql import SETTLEMENT_CTES, mart_sql
from wattlake.sources.tables import bidding_zones, bounded_broadcast, cut_lineage, grid_sites, market_landed, weather_runs


def power_curve_features(spark: SparkSession, root: str) -> DataFrame:
    """Power-curve fraction of the fleet-mean and each site's wind speed."""
    mart = forecast_error_mart(market_landed(spark, root), weather_runs(spark, root),
                               grid_sites(spark, root), bidding_zones(spark, root), "intraday")
    out = ft.physics_features(mart)
    return out.select("zone", "valid_time_utc", "power_fraction",
                      *[f"pf_site_{i}" for i in range(DEFAULT_CONFIG.n_site_columns)])


def _pf_sql(v):
    return (f"CASE WHEN {v} IS NULL OR NOT isfinite({v}) THEN NULL WHEN {v} < 3 THEN 0.0 "
            f"WHEN {v} < 12.5 THEN (pow({v}, 3) - 27) / (pow(12.5, 3) - 27) WHEN {v} < 25 THEN 1.0 ELSE 0.0 END")


POWER_CURVE_FEATURES_SQL = mart_sql("intraday") + "SELECT zone, valid_time_utc, " + _pf_sql("wind_speed_100m_v") + \
    " AS power_fraction, " + ", ".join(f"{_pf_sql(f'ws_site_{i}')} AS pf_site_{i}" for i in range(5)) + " FROM mart"


def calendar_features(spark: SparkSession, root: str) -> DataFrame:
    """Cyclic UTC time of day and month of each spine interval."""
    spine = wind_spine(market_landed(spark, root), bidding_zones(spark, root), prices=False)
    return ft.calendar_features(spine.select("zone", "valid_time_utc")).select(
        "zone", "valid_time_utc", "hour_sin", "hour_cos", "month")


CALENDAR_FEATURES_SQL = "WITH " + SETTLEMENT_CTES + """
SELECT zone, valid_time_utc,
       sin(2 * pi() * (hour(valid_time_utc) + minute(valid_time_utc) / 60.0) / 24) AS hour_sin,
       cos(2 * pi() * (hour(valid_time_utc) + minute(valid_time_utc) / 60.0) / 24) AS hour_cos,
       CAST(month(valid_time_utc) AS INTEGER) AS month
FROM spine
"""


def outturn_lag_features(spark: SparkSession, root: str, cfg: MarketConfig = DEFAULT_CONFIG) -> DataFrame:
    """Actual and TSO error of the spine row h hours earlier, for every
    admissible lag, and the persistence gap."""
    spine = wind_spine(market_landed(spark, root), bidding_zones(spark, root), cfg,
                       lags_hours=cfg.outturn_lag_hours, prices=False)
    out = ft.outturn_features(spine, cfg, "intraday")
    return out.select("zone", "valid_time_utc", *ft.outturn_lag_columns(cfg))


def _outturn_sql():
    hours = DEFAULT_CONFIG.outturn_lag_hours
    cols, joins = [], []
    for h in hours:
        cols += [f"l{h}.actual_mw AS actual_lag{h}h",
                 f"l{h}.actual_mw - l{h}.tso_forecast_mw AS tso_error_lag{h}h"]
        joins.append(f"LEFT JOIN spine l{h} ON l{h}.zone = s.zone "
                     f"AND l{h}.valid_time_utc = s.valid_time_utc - INTERVAL {h} HOUR")
    first = min(hours)
    return ("WITH " + SETTLEMENT_CTES + "SELECT s.zone, s.valid_time_utc, " + ", ".join(cols)
            + f", l{first}.actual_mw - s.tso_forecast_mw AS persistence_gap FROM spine s " + " ".join(joins))


OUTTURN_LAG_FEATURES_SQL = _outturn_sql()


def feature_frame(spark: SparkSession, root: str, cfg: MarketConfig = DEFAULT_CONFIG,
                  horizon: str | None = None) -> DataFrame:
    """The mart with every feature family attached (incomplete rows kept)."""
    horizon = horizon or cfg.horizon
    lags = cfg.outturn_lag_hours if horizon == "intraday" else ()
    mart = forecast_error_mart(market_landed(spark, root), weather_runs(spark, root),
                               grid_sites(spark, root), bidding_zones(spark, root), horizon, cfg,
                               lags_hours=lags)
    # neighbours read their input twice: once for the rows, once for the edges of days
    df = ft.physics_features(cut_lineage(mart, "feature_mart"), cfg)
    df = ft.calendar_features(df)
    df = ft.outturn_features(df, cfg, horizon)
    return ft.neighbour_features(df, cfg)


def feature_table(spark: SparkSession, root: str, cfg: MarketConfig = DEFAULT_CONFIG) -> DataFrame:
    """Allow-listed features per mart row, after keys and target. Rows with a
    missing feature are removed; features of sites that a zone doesn't have
    are not asked of it."""
    df = feature_frame(spark, root, cfg)
    feats = ft.feature_columns(df.columns, cfg)
    sites = bounded_broadcast(grid_sites(spark, root).groupBy("zone").agg(F.count_distinct("site").alias("_sites")))
    needs = ft.site_columns(cfg)
    complete = F.lit(True)
    for c in feats:
        complete = complete & (F.col(c).isNotNull() | (F.coalesce("_sites", F.lit(0)) < needs.get(c, 0)))
    return df.join(sites, "zone", "left").where(complete).select(
        "zone", "valid_time_utc", "delivery_date", "actual_mw", *feats)
