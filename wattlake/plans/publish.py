"""The dashboard job: the learned forecast settled, its ledger and all reports."""

from __future__ import annotations

import functools

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattlake.config import DEFAULT_CONFIG, MarketConfig
from wattlake.operators import checks as ck
from wattlake.operators import reports as rp
from wattlake.operators.settlement import imbalance_settlement, interval_hours
from wattlake.plans.backtest import CANDIDATE_COLUMNS, backtest_frame, model_frame, predict_candidate
from wattlake.plans.reports import REPORT_END, REPORT_START, coverage
from wattlake.sources.lake import replaced
from wattlake.sources.tables import bidding_zones, cut_lineage, grid_sites, workspace


def publish_reports(spark: SparkSession, root: str, table_root: str | None = None,
                    cfg: MarketConfig = DEFAULT_CONFIG.with_(objective="euros")) -> DataFrame:
    """Backtest the cost-weighted quantile forecast on the tables that hold whole
    years, settle it, and return the headline numbers per zone and baseline.

    Each of these tables under ``table_root`` is replaced whole: ``ledger``,
    ``coverage``, ``kpi``, ``daily``, ``by_hour``, ``by_month`` and
    ``worst_intervals``. Zones whose weather leaks, whose forecast and actual
    describe different fleets or whose sites lie elsewhere are left out.
    ``well_posed`` is false where the cost measure rewards a trivial schedule:
    such figures are shown but can't be trusted.
    """
    base = (table_root or workspace(spark, "reports")).rstrip("/")
    frame = cut_lineage(backtest_frame(spark, root, cfg, market="backtest_market", weather="backtest_weather"), "report_frame")
    blocking = [ck.leakage_free_features(frame), ck.forecast_actual_comparable(frame),
                ck.grid_points_match_zone(grid_sites(spark, root), bidding_zones(spark, root), cfg)]
    blocked = functools.reduce(DataFrame.unionByName, [c.where(~F.col("passed")).select("zone") for c in blocking]).distinct()

    frame = model_frame(frame.join(blocked, "zone", "left_anti"), cfg)
    candidate = frame.join(predict_candidate(frame, cfg), ["zone", "valid_time_utc"], "left").select(*CANDIDATE_COLUMNS)
    settled = cut_lineage(imbalance_settlement(interval_hours(candidate, cfg=cfg)), "report_settlement")

    ledger = replaced(rp.report_ledger(settled, REPORT_START, REPORT_END), f"{base}/ledger")
    for name, report in {"coverage": coverage(settled), "daily": rp.report_daily(ledger), "by_hour": rp.report_by_hour(ledger),
                         "by_month": rp.report_by_month(ledger), "worst_intervals": rp.worst_intervals(ledger)}.items():
        replaced(report, f"{base}/{name}")
    posed = ck.cost_measure_is_well_posed(settled).select("zone", F.col("passed").alias("well_posed"))
    return replaced(rp.report_kpi(ledger).join(posed, "zone", "left"), f"{base}/kpi")
