"""The mart job: the point-in-time mart, blocking checks, candidate forecast,
imbalance settlement and its summary, each table replaced whole."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattlake.config import DEFAULT_CONFIG, MarketConfig
from wattlake.operators.point_in_time import mart_columns
from wattlake.operators.settlement import SETTLEMENT_COLUMNS, imbalance_settlement, interval_hours, settlement_summary
from wattlake.plans.backtest import CANDIDATE_COLUMNS, backtest_frame, model_frame, predict_candidate
from wattlake.plans.checks import check_results
from wattlake.plans.weather import require_inputs
from wattlake.sources.lake import replace_table, replaced
from wattlake.sources.tables import cut_lineage, market_landed, weather_runs, workspace


def build_mart(spark: SparkSession, root: str, table_root: str | None = None,
               cfg: MarketConfig = DEFAULT_CONFIG) -> DataFrame:
    """Run the mart job and return one status row per zone of the mart:
    whether it was blocked, its mart and prediction counts and, for
    unblocked zones, the settlement summary.

    Tables written (each replaced whole as a new version, so reruns are
    idempotent and nothing is deleted):
    ``forecast_error``, ``quality_checks``, ``candidate_forecast``,
    ``imbalance_settlement``. Zones failing a blocking check get no candidate
    or settlement rows; check results are reported, never fatal.
    """
    base = (table_root or workspace(spark, "marts")).rstrip("/")
    require_inputs(market_landed(spark, root), weather_runs(spark, root), cfg)
    # the mart, its check and the candidate share these rows, so weather is resolved once
    frame = cut_lineage(backtest_frame(spark, root, cfg), "mart_frame")
    mart = replaced(frame.select(*mart_columns(cfg)), f"{base}/forecast_error")

    checked = mart if cfg.horizon == "intraday" else None
    checks_path = replace_table(check_results(spark, root, checked), f"{base}/quality_checks")
    blocked = spark.read.parquet(checks_path).where(F.col("blocked")).select("zone").distinct()

    frame = model_frame(frame.join(blocked, "zone", "left_anti"), cfg)
    preds = predict_candidate(frame, cfg)
    cand = frame.join(preds, ["zone", "valid_time_utc"], "left").select(*CANDIDATE_COLUMNS)
    cand = spark.read.parquet(replace_table(cand, f"{base}/candidate_forecast"))
    settled = imbalance_settlement(interval_hours(cand, cfg=cfg)).select(*SETTLEMENT_COLUMNS)
    settled_path = replace_table(settled, f"{base}/imbalance_settlement")
    summary = settlement_summary(spark.read.parquet(settled_path), cfg=cfg)
    counts = mart.groupBy("zone").agg(
        F.count(F.lit(1)).alias("mart_rows"))
    predicted = cand.groupBy("zone").agg(F.count("candidate_mw").alias("predicted_rows"))
    status = spark.read.parquet(checks_path).groupBy("zone").agg(
        F.bool_or("blocked").alias("blocked"))
    out = counts.join(status, "zone", "left").join(predicted, "zone", "left").join(summary, "zone", "left")
    return out.select(
        "zone", F.coalesce("blocked", F.lit(False)).alias("blocked"), "mart_rows",
        F.coalesce("predicted_rows", F.lit(0)).cast("bigint").alias("predicted_rows"),
        *[c for c in summary.columns if c != "zone"])
