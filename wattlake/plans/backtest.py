"""Walk-forward backtest jobs: plan, refit schedule, audit, candidate
forecasts, their score and settlement, and the training-window sweep."""

from __future__ import annotations

import functools
import operator

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wattlake.config import DEFAULT_CONFIG, MarketConfig
from wattlake.operators import backtest as bt
from wattlake.operators import checks as ck
from wattlake.operators import features as ft
from wattlake.operators.point_in_time import forecast_error_mart
from wattlake.operators.revisions import Series, market_panel
from wattlake.operators.settlement import applied_price, imbalance_settlement, interval_hours, settlement_summary
from wattlake.plans.oracle_sql import mart_sql
from wattlake.sources.tables import bidding_zones, cut_lineage, grid_sites, market_landed, weather_runs

# Features that decide whether a row is complete, in every backtest.
PLAN_FEATURES = ("wind_speed_100m_v", "tso_forecast_mw")
CANDIDATE_COLUMNS = ["zone", "valid_time_utc", "delivery_date", "actual_mw", "tso_forecast_mw",
                     "price_day_ahead", "price_long", "price_short", "candidate_mw"]


def backtest_frame(spark: SparkSession, root: str, cfg: MarketConfig = DEFAULT_CONFIG,
                   market: str = "market_landed", weather: str = "weather_runs") -> DataFrame:
    """The mart with physics, calendar and outturn features, from the tables
    named ``market`` and ``weather``."""
    lags = cfg.outturn_lag_hours if cfg.horizon == "intraday" else ()
    mart = forecast_error_mart(market_landed(spark, root, market), weather_runs(spark, root, weather),
                               grid_sites(spark, root), bidding_zones(spark, root), cfg.horizon, cfg,
                               lags_hours=lags)
    mart = mart.join(bidding_zones(spark, root).select("zone", "market_tz"), "zone", "left").withColumn(
        "market_tz", F.coalesce("market_tz", F.lit(cfg.default_tz)))
    df = ft.physics_features(mart, cfg)
    df = ft.calendar_features(df)
    return ft.outturn_features(df, cfg)


def model_frame(frame: DataFrame, cfg: MarketConfig = DEFAULT_CONFIG) -> DataFrame:
    """A backtest frame with the neighbour features that only models need."""
    return cut_lineage(ft.neighbour_features(cut_lineage(frame, "backtest_frame"), cfg), "model_frame")


def predict_candidate(frame: DataFrame, cfg: MarketConfig, audit: DataFrame | None = None) -> DataFrame:
    """Walk-forward predictions from every allowed feature of ``frame``; the
    learner gives missing values their own bin."""
    return bt.walk_forward_predict(frame, PLAN_FEATURES, _extra_features(frame, cfg), cfg, audit=audit)


def _extra_features(frame: DataFrame, cfg: MarketConfig) -> list[str]:
    return [c for c in ft.feature_columns(frame.columns, cfg) if c not in PLAN_FEATURES]


def _plan(spark, root, cfg):
    frame = cut_lineage(backtest_frame(spark, root, cfg), "backtest_frame")
    return bt.walk_forward_plan(frame, PLAN_FEATURES, cfg)


def walk_forward_plan(spark: SparkSession, root: str) -> DataFrame:
    """Per zone and day: the causal training history and eligibility."""
    return _plan(spark, root, DEFAULT_CONFIG).select(*bt.PLAN_COLUMNS)


_PLAN_CTES = mart_sql("intraday") + """,
t AS (
  SELECT zone, delivery_date, min(valid_time_utc) - INTERVAL 2 HOUR AS cutoff_utc
  FROM mart GROUP BY ALL
),
c AS (
  SELECT * FROM mart
  WHERE actual_mw IS NOT NULL AND wind_speed_100m_v IS NOT NULL AND tso_forecast_mw IS NOT NULL
),
h AS (
  SELECT t.zone, t.delivery_date, t.cutoff_utc, count(c.valid_time_utc) AS n_train,
         count(DISTINCT c.delivery_date) AS train_days, max(c.valid_time_utc) AS max_train_valid_time_utc,
         count(*) FILTER (WHERE c.price_day_ahead IS NOT NULL AND c.price_long IS NOT NULL AND c.price_short IS NOT NULL) AS n_priced,
         avg(greatest(c.price_day_ahead - c.price_long, 0.0)) FILTER (WHERE c.price_day_ahead IS NOT NULL AND c.price_long IS NOT NULL AND c.price_short IS NOT NULL) AS c_long,
         avg(greatest(c.price_short - c.price_day_ahead, 0.0)) FILTER (WHERE c.price_day_ahead IS NOT NULL AND c.price_long IS NOT NULL AND c.price_short IS NOT NULL) AS c_short,
         bool_or(c.price_long <> c.price_short) FILTER (WHERE c.price_day_ahead IS NOT NULL AND c.price_long IS NOT NULL AND c.price_short IS NOT NULL) AS dual
  FROM t LEFT JOIN c ON c.zone = t.zone AND c.valid_time_utc > t.cutoff_utc - INTERVAL 90 DAY
                    AND c.valid_time_utc <= t.cutoff_utc
  GROUP BY ALL
),
plan AS (SELECT *, train_days >= 90 AS eligible FROM h),
e AS (
  SELECT zone, delivery_date, row_number() OVER (PARTITION BY zone ORDER BY delivery_date) AS rn
  FROM plan WHERE eligible
),
refits AS (
  WITH RECURSIVE r(zone, rn, delivery_date, refit, fit_date) AS (
    SELECT zone, rn, delivery_date, true, delivery_date FROM e WHERE rn = 1
    UNION ALL
    SELECT e.zone, e.rn, e.delivery_date, (e.delivery_date - r.fit_date) >= 30,
           CASE WHEN (e.delivery_date - r.fit_date) >= 30 THEN e.delivery_date ELSE r.fit_date END
    FROM r JOIN e ON e.zone = r.zone AND e.rn = r.rn + 1
  )
  SELECT zone, delivery_date, refit, fit_date FROM r
),
audit AS (
  SELECT p.zone, p.delivery_date, p.cutoff_utc, p.n_train, p.train_days, p.max_train_valid_time_utc,
         coalesce(r.refit, false) AS refit, p.eligible AS predicted,
         CASE WHEN p.eligible AND f.n_priced > 0 AND coalesce(f.dual, false) AND f.c_long + f.c_short <> 0
              THEN least(greatest(f.c_long / (f.c_long + f.c_short), 0.05), 0.95) END AS tau
  FROM plan p LEFT JOIN refits r USING (zone, delivery_date)
  LEFT JOIN plan f ON f.zone = p.zone AND f.delivery_date = r.fit_date
)
"""

WALK_FORWARD_PLAN_SQL = _PLAN_CTES + """
SELECT zone, delivery_date, cutoff_utc, n_train, train_days, max_train_valid_time_utc, eligible FROM plan
"""


def refit_schedule(spark: SparkSession, root: str) -> DataFrame:
    """Refit days under a 30-day cadence and the refit each eligible day uses."""
    return bt.refit_schedule(_plan(spark, root, DEFAULT_CONFIG), DEFAULT_CONFIG.retrain_days)


REFIT_SCHEDULE_SQL = _PLAN_CTES + "SELECT * FROM refits"


def _audit(spark, root, cfg):
    plan = _plan(spark, root, cfg)
    return bt.walk_forward_audit(plan, bt.refit_schedule(plan, cfg.retrain_days), cfg)


def walk_forward_audit(spark: SparkSession, root: str) -> DataFrame:
    """One audit row per zone and day of the backtest."""
    return _audit(spark, root, DEFAULT_CONFIG).drop("fit_date")


WALK_FORWARD_AUDIT_SQL = _PLAN_CTES + "SELECT * FROM audit"


def training_is_causal(spark: SparkSession, root: str) -> DataFrame:
    """Check: no training row of any day lies after that day's cutoff."""
    return ck.training_is_causal(walk_forward_audit(spark, root))


TRAINING_IS_CAUSAL_SQL = _PLAN_CTES + """
SELECT zone, 'training_is_causal' AS "check", count(*) AS days,
       count(*) FILTER (WHERE max_train_valid_time_utc > cutoff_utc) AS violations,
       count(*) FILTER (WHERE max_train_valid_time_utc > cutoff_utc) = 0 AS passed,
       'error' AS severity, true AS blocking
FROM audit GROUP BY zone
"""


def candidate_frame(spark: SparkSession, root: str, cfg: MarketConfig = DEFAULT_CONFIG) -> DataFrame:
    """Every mart row with ``candidate_mw``: the walk-forward prediction of
    its day's most recent refit, NULL where the day abstains or the row
    lacks a feature."""
    return _with_candidate(model_frame(backtest_frame(spark, root, cfg), cfg), cfg)


def _with_candidate(frame: DataFrame, cfg: MarketConfig, audit: DataFrame | None = None) -> DataFrame:
    preds = predict_candidate(frame, cfg, audit)
    return frame.join(preds, ["zone", "valid_time_utc"], "left").select(*CANDIDATE_COLUMNS)


def candidate_forecast_quantile(spark: SparkSession, root: str) -> DataFrame:
    """Cost-weighted quantile boosting at each fold's cost-optimal tau."""
    return candidate_frame(spark, root, DEFAULT_CONFIG.with_(objective="euros"))


def candidate_forecast_mean(spark: SparkSession, root: str) -> DataFrame:
    """Cost-weighted squared-loss boosting: the megawatt objective."""
    return candidate_frame(spark, root, DEFAULT_CONFIG.with_(objective="mw"))


def forecast_score(spark: SparkSession, root: str, cfg: MarketConfig = DEFAULT_CONFIG) -> DataFrame:
    """Candidate against TSO per zone: both MAEs, improvement in percent, days
    predicted and abstained, and refits."""
    frame = model_frame(backtest_frame(spark, root, cfg), cfg)
    plan = bt.walk_forward_plan(frame, PLAN_FEATURES, cfg)
    audit = cut_lineage(bt.walk_forward_audit(plan, bt.refit_schedule(plan, cfg.retrain_days), cfg), "audit")
    cand = _with_candidate(frame, cfg, audit=audit)
    scored = F.col("actual_mw").isNotNull() & F.col("candidate_mw").isNotNull() & F.col("tso_forecast_mw").isNotNull()
    err = cand.groupBy("zone").agg(
        F.count_if(scored).alias("n_scored"),
        F.avg(F.when(scored, F.abs(F.col("actual_mw") - F.col("candidate_mw")))).alias("candidate_mae"),
        F.avg(F.when(scored, F.abs(F.col("actual_mw") - F.col("tso_forecast_mw")))).alias("tso_mae"),
    )
    audit = audit.groupBy("zone").agg(
        F.count_if("predicted").alias("days_predicted"),
        F.count_if(~F.col("predicted")).alias("days_abstained"),
        F.count_if("refit").alias("refits"))
    out = err.join(audit, "zone", "left")
    return out.select(
        "zone", "n_scored", "candidate_mae", "tso_mae",
        (F.try_divide(F.col("tso_mae") - F.col("candidate_mae"), F.col("tso_mae")) * 100.0).alias("improvement_pct"),
        "days_predicted", "days_abstained", "refits")


def candidate_settled(spark: SparkSession, root: str, cfg: MarketConfig = DEFAULT_CONFIG) -> DataFrame:
    cand = candidate_frame(spark, root, cfg)
    return imbalance_settlement(interval_hours(cand, cfg=cfg))


def candidate_imbalance_settlement(spark: SparkSession, root: str) -> DataFrame:
    """The learned candidate settled beside the TSO schedule, summarised per zone."""
    s = settlement_summary(candidate_settled(spark, root))
    return s.select("zone", "intervals", "priced", "scored", "days", "baseline_cost_eur",
                    "candidate_cost_eur", "savings_eur", "savings_per_year_eur", "candidate_beats_tso")


def year_frame(spark: SparkSession, root: str) -> DataFrame:
    """The model frame of the tables that hold a whole year for a few zones."""
    frame = backtest_frame(spark, root, market="backtest_market", weather="backtest_weather")
    return model_frame(frame)


def training_window_sweep(spark: SparkSession, root: str, windows=(60, 90, 180, 270, None),
                          min_history_days: int = 60, cfg: MarketConfig = DEFAULT_CONFIG) -> DataFrame:
    """How the length of the training window changes the candidate's error
    relative to the TSO's, on intervals that every setting predicted. All
    settings share one minimum history; a window shorter than that is an error."""
    settings = {"expanding" if days is None else str(days):
                cfg.with_(window_days=days, min_history_days=min_history_days) for days in windows}
    frame = year_frame(spark, root)
    predicted = bt.predict_windows(frame, PLAN_FEATURES, _extra_features(frame, cfg), settings)
    common = predicted.groupBy("zone", "valid_time_utc").pivot("setting", list(settings)).agg(F.first("candidate_mw"))
    complete = functools.reduce(operator.and_, [F.col(f"`{name}`").isNotNull() for name in settings])
    rows = frame.where("actual_mw IS NOT NULL").join(common.where(complete), ["zone", "valid_time_utc"])
    each = F.explode(F.array(*[F.struct(F.lit(name).alias("setting"), F.col(f"`{name}`").alias("mw")) for name in settings]))
    return rows.select("zone", "actual_mw", "tso_forecast_mw", each.alias("s")).groupBy("zone", "s.setting").agg(
        F.count("*").alias("n"),
        F.avg(F.abs(F.col("actual_mw") - F.col("s.mw"))).alias("candidate_mae"),
        F.avg(F.abs(F.col("actual_mw") - F.col("tso_forecast_mw"))).alias("tso_mae"),
    ).withColumn("ratio", F.try_divide("candidate_mae", "tso_mae"))


# Training objectives: pinball loss at the cost-optimal quantile, or squared
# loss with and without cost weights.
OBJECTIVES = {
    "quantile": {"objective": "euros"},
    "mean_weighted": {"objective": "mw"},
    "mean_unweighted": {"objective": "mw", "cost_weighting": False},
}


def objective_comparison(spark: SparkSession, root: str, cfg: MarketConfig = DEFAULT_CONFIG) -> DataFrame:
    """What each training objective's schedule costs against the TSO,
    persistence, zero and perfect schedules, on the rows that all of them have.
    The cost is split into a bias and a covariance term that add up to it."""
    frame = year_frame(spark, root)
    plan = bt.walk_forward_plan(frame, PLAN_FEATURES, cfg)
    audit = cut_lineage(bt.walk_forward_audit(plan, bt.refit_schedule(plan, cfg.retrain_days), cfg), "audit")
    learned = functools.reduce(DataFrame.unionByName, [
        predict_candidate(frame, cfg.with_(**changes), audit).withColumn("objective", F.lit(name))
        for name, changes in OBJECTIVES.items()])
    learned = learned.groupBy("zone", "valid_time_utc").pivot("objective", list(OBJECTIVES)).agg(F.first("candidate_mw"))
    actual = market_panel(market_landed(spark, root, "backtest_market"),
                          [Series("persistence", "actual", cfg.technology, float(cfg.persistence_hours))])
    hours = interval_hours(frame.select("zone", "valid_time_utc", "actual_mw", "tso_forecast_mw", "price_day_ahead",
                                        "price_long", "price_short"), cfg=cfg)
    rows = hours.join(learned, ["zone", "valid_time_utc"]).join(actual, ["zone", "valid_time_utc"]).dropna()
    schedules = {name: F.col(name) for name in (*OBJECTIVES, "persistence")} | {
        "tso": F.col("tso_forecast_mw"), "zero": F.lit(0.0), "perfect": F.col("actual_mw")}
    each = F.explode(F.array(*[F.struct(F.lit(name).alias("schedule"), mw.alias("mw")) for name, mw in schedules.items()]))
    error = F.col("actual_mw") - F.col("s.mw")
    costs = rows.withColumn("s", each).select(
        "zone", "s.schedule", error.alias("error"), (error * F.col("interval_hours")).alias("mwh"),
        (F.col("price_day_ahead") - applied_price(error)).alias("spread")).groupBy("zone", "schedule").agg(
        F.count("*").alias("n"), F.avg(F.abs("error")).alias("mae"), F.avg("error").alias("bias"),
        F.sum(F.col("mwh") * F.col("spread")).alias("cost_eur"),
        (F.count("*") * F.avg("mwh") * F.avg("spread")).alias("bias_term_eur"),
        (F.count("*") * F.covar_pop("mwh", "spread")).alias("covariance_term_eur"))
    tso = F.max(F.when(F.col("schedule") == "tso", F.col("cost_eur"))).over(Window.partitionBy("zone"))
    return costs.withColumn("saving_vs_tso_eur", tso - F.col("cost_eur"))


def candidate_forecast(spark: SparkSession, root: str, table_root: str | None = None,
                       cfg: MarketConfig = DEFAULT_CONFIG) -> DataFrame:
    """The candidate job: features, walk-forward fits and predictions, written
    whole as the candidate table (settlement columns plus ``candidate_mw``)
    and returned as read back from it."""
    from wattlake.sources.lake import replace_table
    from wattlake.sources.tables import workspace

    path = f"{(table_root or workspace(spark, 'marts')).rstrip('/')}/candidate_forecast"
    return spark.read.parquet(replace_table(candidate_frame(spark, root, cfg), path)).select(*CANDIDATE_COLUMNS)
