"""Jobs that fit models, on one zone's whole year."""

import functools
import os

import pytest
from pyspark.sql import functions as F

from datasets import data_root
from wattlake.config import DEFAULT_CONFIG
from wattlake.operators import backtest as bt
from wattlake.plans import backtest, jobs, publish
from wattlake.sources.lake import read_current

CFG = DEFAULT_CONFIG.with_(retrain_days=120, boosting_rounds=40)


@pytest.fixture(scope="module")
def year(tmp_path_factory):
    """The tables that hold a whole year, under the names that the jobs read."""
    source, folder = data_root("sf0.001"), tmp_path_factory.mktemp("year")
    names = {"market_landed": "backtest_market", "weather_runs": "backtest_weather"}
    for name in ("market_landed", "weather_runs", "grid_sites", "bidding_zones", "backtest_market", "backtest_weather"):
        os.symlink(os.path.join(source, f"{names.get(name, name)}.parquet"), folder / f"{name}.parquet")
    return str(folder)


def test_candidate_beats_the_forecast_it_learns_from(spark, year):
    for r in backtest.forecast_score(spark, year, CFG).collect():
        assert r.n_scored > 1000 and r.refits >= 2 and r.days_predicted > r.days_abstained > 0
        assert r.candidate_mae < r.tso_mae and r.improvement_pct == pytest.approx(100 * (1 - r.candidate_mae / r.tso_mae))


def test_costs_of_objectives_add_up(spark, year):
    rows = backtest.objective_comparison(spark, year, CFG).collect()
    assert {r.schedule for r in rows} == {*backtest.OBJECTIVES, "persistence", "tso", "zero", "perfect"}
    assert len({(r.zone, r.n) for r in rows}) == len({r.zone for r in rows})
    for r in rows:
        assert r.cost_eur == pytest.approx(r.bias_term_eur + r.covariance_term_eur, rel=1e-6, abs=1e-3)
        assert r.schedule != "perfect" or (r.mae, r.cost_eur) == (0, 0)
        assert r.schedule != "tso" or r.saving_vs_tso_eur == 0


def test_windows_with_the_same_history_share_a_fit(spark, year):
    settings = {name: CFG.with_(window_days=days, min_history_days=60, boosting_rounds=5)
                for name, days in (("60", 60), ("300", 300), ("expanding", None))}
    frame = backtest.year_frame(spark, year)
    together = bt.predict_windows(frame, backtest.PLAN_FEATURES, ["power_fraction"], settings).persist()
    audits = []
    for name, cfg in settings.items():
        plan = bt.walk_forward_plan(frame, backtest.PLAN_FEATURES, cfg)
        audits.append(bt.walk_forward_audit(plan, bt.refit_schedule(plan, cfg.retrain_days), cfg).withColumn("setting", F.lit(name)))
        alone = bt.walk_forward_predict(frame, backtest.PLAN_FEATURES, ["power_fraction"], cfg)
        rows = together.where(F.col("setting") == name).select(*alone.columns)
        assert alone.count() == rows.count() > 1000 and alone.join(rows, ["zone", "valid_time_utc", "candidate_mw"]).count() == rows.count()
    refits = bt.shared_histories(functools.reduce(lambda a, b: a.unionByName(b), audits)).where("refit")
    assert 0 < refits.select("zone", "fit_date", "history").distinct().count() < refits.count()


def test_published_reports_agree(spark, year, tmp_path):
    kpi = publish.publish_reports(spark, year, str(tmp_path), CFG.with_(objective="euros")).collect()
    tables = {name: read_current(spark, str(tmp_path / name)).toPandas() for name in (
        "ledger", "coverage", "kpi", "daily", "by_hour", "by_month", "worst_intervals")}
    assert len(kpi) == len(tables["kpi"]) == 2 * tables["ledger"]["zone"].nunique() > 0
    for r in kpi:
        of_zone = {name: t[t["zone"] == r.zone] for name, t in tables.items()}
        assert r.intervals == len(of_zone["ledger"]) > 1000 and r.well_posed is not None
        assert r.baseline != "tso" or r.model_mae < r.base_mae
        for name in ("daily", "by_hour", "by_month"):
            assert 1000 * of_zone[name]["model_k"].sum() == pytest.approx(r.model_cost_eur)
        assert len(of_zone["worst_intervals"]) == 20 and len(of_zone["coverage"]) == 1
