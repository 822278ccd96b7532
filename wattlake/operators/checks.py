"""Data-quality checks. Each returns one row per zone with ``check``,
``passed``, ``severity``, ``blocking`` and the check's own metrics.

A failed blocking check means downstream tables (candidate forecast,
settlement) must not be built for that zone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wattlake.config import DEFAULT_CONFIG, MarketConfig
from wattlake.functions.market_time import hours_between
from wattlake.sources.tables import bounded_broadcast


def safe_correlation(a: str, b: str) -> Column:
    """Sample Pearson correlation, NULL when undefined (constant side or fewer
    than two pairs) instead of an error or NaN."""
    return F.try_divide(F.covar_samp(a, b), F.stddev_samp(a) * F.stddev_samp(b))


def leakage_free_features(mart: DataFrame, cfg: MarketConfig = DEFAULT_CONFIG) -> DataFrame:
    """No weather value may be issued after the row's decision deadline. All
    five issue columns are checked in one aggregation."""
    issued = [f"{v}_issued" for v in cfg.weather_variables if f"{v}_issued" in mart.columns]
    if not issued:
        zones = mart.select("zone").distinct()
        return zones.select(
            "zone", F.lit("leakage_free_features").alias("check"), F.lit(None).cast("bigint").alias("late_cells"),
            F.lit(None).cast("bigint").alias("min_headroom_min"), F.lit(False).alias("passed"),
            F.lit("error").alias("severity"), F.lit(True).alias("blocking"),
        )
    gate = F.col("gate_closure_utc")
    aggs = []
    for i, c in enumerate(issued):
        aggs.append(F.count_if(F.col(c) > gate).alias(f"_late{i}"))
        aggs.append(F.min(F.floor(hours_between(gate, c) * 60.0)).alias(f"_head{i}"))
    agg = mart.groupBy("zone").agg(*aggs)
    late = sum((F.col(f"_late{i}") for i in range(len(issued))), F.lit(0))
    head = F.least(*[F.col(f"_head{i}") for i in range(len(issued))]) if len(issued) > 1 else F.col("_head0")
    return agg.select(
        "zone", F.lit("leakage_free_features").alias("check"),
        late.cast("bigint").alias("late_cells"),
        F.coalesce(head, F.lit(-1)).cast("bigint").alias("min_headroom_min"),
        (late == 0).alias("passed"),
        F.lit("error").alias("severity"), F.lit(True).alias("blocking"),
    )


def market_day_length(spine: DataFrame, max_offenders: int = 10) -> DataFrame:
    """Hour boundaries between each day's first and last row, plus one, must be
    23, 24 or 25. Interior gaps are not detected."""
    days = spine.groupBy("zone", "delivery_date").agg(
        F.min("valid_time_utc").alias("_first"), F.max("valid_time_utc").alias("_last")
    )
    span = F.round(hours_between(F.date_trunc("hour", "_last"), F.date_trunc("hour", "_first"))) + 1
    days = days.withColumn("_bad", ~span.isin(23, 24, 25))
    out = days.groupBy("zone").agg(
        F.count(F.lit(1)).alias("days"),
        F.count_if("_bad").alias("bad_days"),
        F.slice(F.array_sort(F.collect_list(F.when(F.col("_bad"), F.col("delivery_date")))), 1, max_offenders)
        .alias("offenders"),
    )
    return out.select(
        "zone", F.lit("market_day_length").alias("check"), "days", "bad_days", "offenders",
        (F.col("bad_days") == 0).alias("passed"), F.lit("warn").alias("severity"),
        F.lit(False).alias("blocking"),
    )


def unique_intervals(forecast_rows: DataFrame) -> DataFrame:
    """After keeping only the newest retrieval of each interval (all rows of
    it, repeats included), rows must equal distinct intervals."""
    per_r = forecast_rows.groupBy("zone", "valid_time_utc", "retrieved_at_utc").agg(
        F.count(F.lit(1)).alias("_c")
    )
    per_t = per_r.groupBy("zone", "valid_time_utc").agg(F.max_by("_c", "retrieved_at_utc").alias("_c"))
    out = per_t.groupBy("zone").agg(
        F.sum("_c").cast("bigint").alias("rows"), F.count(F.lit(1)).alias("distinct_intervals")
    )
    return out.select(
        "zone", F.lit("unique_intervals").alias("check"), "rows", "distinct_intervals",
        (F.col("rows") == F.col("distinct_intervals")).alias("passed"),
        F.lit("error").alias("severity"), F.lit(False).alias("blocking"),
    )


def comparability(paired_rows: DataFrame, keys, forecast="tso_forecast_mw", actual="actual_mw"):
    """n_paired, ratio of means and correlation over rows with both values."""
    both = F.col(forecast).isNotNull() & F.col(actual).isNotNull()
    f = F.when(both, F.col(forecast))
    a = F.when(both, F.col(actual))
    df = paired_rows.select(*keys, f.alias("_f"), a.alias("_a"))
    out = df.groupBy(*keys).agg(
        F.count("_f").alias("n_paired"),
        F.avg("_a").alias("_ma"), F.avg("_f").alias("_mf"),
        safe_correlation("_a", "_f").alias("correlation"),
    )
    ratio = F.when(F.col("_mf") != 0, F.col("_ma") / F.col("_mf"))
    out = out.withColumn("ratio", ratio)
    ok = F.coalesce(
        F.col("ratio").between(0.7, 1.4) & (F.col("correlation") >= 0.85), F.lit(False)
    )
    return out.withColumn("_ok", ok)


def forecast_actual_comparable(spine: DataFrame) -> DataFrame:
    """The TSO forecast and the actual must describe the same fleet."""
    out = comparability(spine, ["zone"])
    return out.select(
        "zone", F.lit("forecast_actual_comparable").alias("check"), "n_paired", "ratio",
        "correlation", F.col("_ok").alias("passed"), F.lit("error").alias("severity"),
        F.lit(True).alias("blocking"),
    )


def imbalance_pricing_is_dual(spine: DataFrame) -> DataFrame:
    """Classify pricing as dual when more than 1% of priced rows differ."""
    priced = F.col("price_long").isNotNull() & F.col("price_short").isNotNull()
    out = spine.groupBy("zone").agg(
        F.count_if(priced).alias("priced"),
        F.count_if(priced & (F.col("price_long") != F.col("price_short"))).alias("differing"),
    )
    regime = F.when(F.col("priced") == 0, F.lit(None).cast("string")).when(
        F.col("differing") / F.col("priced") > 0.01, F.lit("dual")).otherwise(F.lit("single"))
    return out.select(
        "zone", F.lit("imbalance_pricing_is_dual").alias("check"), "priced", "differing",
        regime.alias("regime"), F.lit(True).alias("passed"), F.lit("warn").alias("severity"),
        F.lit(False).alias("blocking"),
    )


def cost_measure_is_well_posed(settled: DataFrame) -> DataFrame:
    """Under the long-price cost measure neither the TSO schedule nor a zero
    schedule may earn money."""
    ok = (
        F.col("price_day_ahead").isNotNull() & F.col("price_long").isNotNull()
        & F.col("actual_mw").isNotNull() & F.col("tso_forecast_mw").isNotNull()
    )
    spread = F.col("price_day_ahead") - F.col("price_long")
    h = F.col("interval_hours")
    out = settled.groupBy("zone").agg(
        F.count_if(ok).alias("n"),
        F.sum(F.when(ok, (F.col("actual_mw") - F.col("tso_forecast_mw")) * h * spread)).alias("tso_cost"),
        F.sum(F.when(ok, F.col("actual_mw") * h * spread)).alias("zero_cost"),
    )
    passed = (F.col("n") == 0) | ((F.col("tso_cost") >= 0) & (F.col("zero_cost") >= 0))
    return out.select(
        "zone", F.lit("cost_measure_is_well_posed").alias("check"), "n", "tso_cost", "zero_cost",
        F.coalesce(passed, F.lit(False)).alias("passed"), F.lit("error").alias("severity"),
        F.lit(True).alias("blocking"),
    )


def grid_points_match_zone(sites: DataFrame, zones: DataFrame, cfg: MarketConfig = DEFAULT_CONFIG) -> DataFrame:
    """Every weather site must lie within ``max_site_distance_deg`` of its
    zone's centroid; sites of unknown zones pass with a warning."""
    cent = bounded_broadcast(zones.select("zone", "centroid_lat", "centroid_lon"))
    d = sites.join(cent, on="zone", how="left").select(
        "zone", F.col("centroid_lat").isNotNull().alias("_known"),
        F.round(F.hypot(F.col("latitude") - F.col("centroid_lat"),
                        F.col("longitude") - F.col("centroid_lon")), 2).alias("_d"),
    )
    out = d.groupBy("zone").agg(
        F.count(F.lit(1)).alias("n_sites"), F.max("_d").alias("max_distance_deg"),
        F.bool_or("_known").alias("known_zone"),
    )
    passed = ~F.col("known_zone") | (F.col("max_distance_deg") <= cfg.max_site_distance_deg)
    return out.select(
        "zone", F.lit("grid_points_match_zone").alias("check"), "n_sites", "max_distance_deg",
        "known_zone", F.coalesce(passed, F.lit(False)).alias("passed"),
        F.when(F.col("known_zone"), F.lit("error")).otherwise(F.lit("warn")).alias("severity"),
        F.lit(True).alias("blocking"),
    )


def no_trivial_schedule_wins(leaderboard: DataFrame) -> DataFrame:
    """A zero schedule must cost more than both real schedules."""
    cost = lambda s: F.max(F.when(F.col("schedule") == s, F.col("cost_eur")))
    out = leaderboard.groupBy("zone").agg(
        cost("zero").alias("zero_cost"), cost("tso").alias("tso_cost"),
        cost("persistence").alias("persistence_cost"),
    )
    passed = (F.col("zero_cost") > F.col("tso_cost")) & (F.col("zero_cost") > F.col("persistence_cost"))
    return out.select(
        "zone", F.lit("no_trivial_schedule_wins").alias("check"), "zero_cost", "tso_cost",
        "persistence_cost", F.coalesce(passed, F.lit(False)).alias("passed"),
        F.lit("error").alias("severity"), F.lit(False).alias("blocking"),
    )


def training_is_causal(audit: DataFrame) -> DataFrame:
    """No training row of any backtest day may lie after that day's cutoff."""
    out = audit.groupBy("zone").agg(
        F.count(F.lit(1)).alias("days"),
        F.count_if(F.col("max_train_valid_time_utc") > F.col("cutoff_utc")).alias("violations"),
    )
    return out.select(
        "zone", F.lit("training_is_causal").alias("check"), "days", "violations",
        (F.col("violations") == 0).alias("passed"), F.lit("error").alias("severity"),
        F.lit(True).alias("blocking"),
    )


CHECK_RESULT_COLUMNS = ["zone", "check", "passed", "severity", "blocking"]


def combine_checks(*results: DataFrame) -> DataFrame:
    """Union of check results with ``blocked`` set on every row of a zone
    where any blocking check failed."""
    allr = None
    for r in results:
        part = r.select(*CHECK_RESULT_COLUMNS)
        allr = part if allr is None else allr.unionByName(part)
    # a window over the handful of check rows of each zone, so the checks'
    # plans are evaluated once
    per_zone = Window.partitionBy("zone")
    blocked = F.coalesce(F.bool_or(F.col("blocking") & ~F.col("passed")).over(per_zone), F.lit(False))
    return allr.select(*CHECK_RESULT_COLUMNS, blocked.alias("blocked"))
