"""Properties of the physical plans that matter at scale."""

import re

from wattlake.plans import backtest, reports, settlement


def _formatted(spark, df):
    mode = spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
    return df._jdf.queryExecution().explainString(mode)


def _physical(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_top_k_is_limited_before_the_shuffle(spark, root):
    plan = _physical(reports.worst_intervals(spark, root))
    assert "WindowGroupLimit" in plan


def test_revision_resolution_uses_hash_aggregation(spark, root):
    from wattlake.plans import lake
    plan = _physical(lake.latest_revision(spark, root))
    assert "HashAggregate" in plan and "SortAggregate" not in plan


def test_series_windows_are_bucketed_by_day(spark, root):
    plan = _physical(settlement.interval_hours(spark, root))
    windows = [line for line in plan.split("\n") if "Window [" in line]
    # every window is keyed by (zone, day), or ordered by day over the
    # per-day tails (a few rows per day); none sorts a zone's rows whole
    assert windows and all("_wl_bucket" in w for w in windows)


def test_candidate_fit_is_grouped_by_fold(spark, root):
    plan = _physical(backtest.candidate_forecast_mean(spark, root))
    assert "FlatMapGroupsInPandas" in plan
    assert "BatchEvalPython" not in plan
