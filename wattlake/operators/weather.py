"""Archived weather forecasts: choosing legal vintages and summarising them
per zone and hour.

A run issued ``lead_days`` before an hour may inform a schedule only if it
was issued by the decision deadline. Among legal runs the freshest (smallest
lead) wins; a NULL or late fresh run falls back to the older one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wattlake.config import DEFAULT_CONFIG, MarketConfig
from wattlake.functions.market_time import hours_between, interval_deadline, issue_time
from wattlake.operators.mart import with_zone_tz
from wattlake.sources.tables import bounded_broadcast

RUN_KEYS = ("zone", "site", "model", "variable", "valid_time_utc")


def latest_run_values(runs: DataFrame) -> DataFrame:
    """Newest retrieval per run (site, model, variable, lead and hour), ties to
    the greater value; NULL values are dropped afterwards.

    Hardly any rows share a retrieval, so rows are dealt out by run first: a scan
    needs no hash table, and one exchange serves both aggregations."""
    per_r = runs.repartition(*RUN_KEYS, "lead_days").groupBy(*RUN_KEYS, "lead_days", "retrieved_at_utc").agg(F.max("value").alias("value"))
    best = per_r.groupBy(*RUN_KEYS, "lead_days").agg(
        F.max_by("value", "retrieved_at_utc").alias("value"),
        F.max("retrieved_at_utc").alias("retrieved_at_utc"),
    )
    # dealt out again here, so that summaries which differ in later columns share this much
    return best.where(F.col("value").isNotNull()).repartition(*RUN_KEYS)


def with_deadlines(runs: DataFrame, zones: DataFrame, horizons, cfg: MarketConfig = DEFAULT_CONFIG) -> DataFrame:
    """One row per run and horizon with its issue time and deadline."""
    df = with_zone_tz(runs, zones, cfg)
    per_h = F.array(*[
        F.struct(F.lit(h).alias("horizon"),
                 interval_deadline("valid_time_utc", "market_tz", h, cfg).alias("deadline"))
        for h in horizons
    ])
    df = df.select("*", F.explode(per_h).alias("_h")).select(
        F.col("_h.horizon").alias("horizon"), *[c for c in df.columns if c != "market_tz"],
        F.col("_h.deadline").alias("gate_closure_utc"),
    )
    return df.withColumn("issue_time_utc", issue_time("valid_time_utc", "lead_days"))


def freshest_legal_weather(runs: DataFrame, zones: DataFrame, horizons=("intraday", "day_ahead"),
                           cfg: MarketConfig = DEFAULT_CONFIG) -> DataFrame:
    """Per horizon, site, model, variable and hour: the smallest legal lead.

    Hash aggregations only: newest retrieval per lead (map-side combined),
    then the smallest legal lead with ``min_by``.
    """
    cand = with_deadlines(latest_run_values(runs), zones, horizons, cfg)
    legal = cand.where(F.col("issue_time_utc") <= F.col("gate_closure_utc"))
    # leads are unique per run key after latest_run_values, so min_by is exact
    pick = lambda c: F.min_by(c, "lead_days").alias(c)
    return legal.groupBy("horizon", *RUN_KEYS).agg(
        F.min("lead_days").alias("lead_days"), pick("value"), pick("issue_time_utc"),
        pick("gate_closure_utc"), pick("retrieved_at_utc"),
    )


def vintage_summary(runs: DataFrame, zones: DataFrame, horizons=("intraday", "day_ahead"),
                    cfg: MarketConfig = DEFAULT_CONFIG) -> DataFrame:
    """Per zone, horizon and lead: rows dropped as too late, rows used, and the
    minimum headroom in hours between issue and deadline of used rows."""
    cand = with_deadlines(latest_run_values(runs), zones, horizons, cfg)
    late = cand.groupBy("zone", "horizon", "lead_days").agg(
        F.count_if(F.col("issue_time_utc") > F.col("gate_closure_utc")).alias("dropped_late")
    )
    legal = cand.where(F.col("issue_time_utc") <= F.col("gate_closure_utc"))
    chosen = legal.groupBy("horizon", *RUN_KEYS).agg(
        F.min("lead_days").alias("lead_days"),
        F.min_by(hours_between("gate_closure_utc", "issue_time_utc"), "lead_days").alias("headroom_h"),
    ).select("zone", "horizon", "lead_days", "headroom_h")
    used = chosen.groupBy("zone", "horizon", "lead_days").agg(
        F.count(F.lit(1)).alias("used"), F.min("headroom_h").alias("min_headroom_h")
    )
    combos = F.array(*[
        F.struct(F.lit(h).alias("horizon"), F.lit(int(lead)).alias("lead_days"))
        for h in horizons for lead in cfg.weather_leads
    ])
    grid = runs.select("zone").distinct().select("zone", F.explode(combos).alias("_c")).select(
        "zone", "_c.horizon", "_c.lead_days")
    out = grid.join(late, ["zone", "horizon", "lead_days"], "left").join(
        used, ["zone", "horizon", "lead_days"], "left")
    return out.select(
        "zone", "horizon", "lead_days",
        F.coalesce("dropped_late", F.lit(0)).cast("bigint").alias("dropped_late"),
        F.coalesce("used", F.lit(0)).cast("bigint").alias("used"),
        "min_headroom_h",
    )


def zone_weather_summary(fresh: DataFrame, sites: DataFrame, cfg: MarketConfig = DEFAULT_CONFIG) -> DataFrame:
    """Capacity-weighted mean per model, then mean, sample spread and latest
    issue time across models, per horizon, zone and hour.

    Wind direction is averaged linearly like every other variable.
    """
    tagged = fresh.join(site_dimension(sites), on="site", how="inner")
    per_model = tagged.groupBy("horizon", "zone", "valid_time_utc", "model", "variable").agg(
        F.try_divide(F.sum(F.col("value") * F.col("_w")), F.sum("_w")).alias("pm"),
        F.max("issue_time_utc").alias("issued"),
    )
    aggs = []
    for v in cfg.weather_variables:
        is_v = F.col("variable") == v
        aggs += [
            F.avg(F.when(is_v, F.col("pm"))).alias(f"{v}_v"),
            F.stddev_samp(F.when(is_v, F.col("pm"))).alias(f"{v}_model_sd"),
            F.max(F.when(is_v, F.col("issued"))).alias(f"{v}_issued"),
        ]
    out = per_model.groupBy("horizon", "zone", "valid_time_utc").agg(*aggs)
    return out.withColumnRenamed("valid_time_utc", "hour_utc")


def site_dimension(sites: DataFrame) -> DataFrame:
    """Sites with their capacity weight ``_w`` and their number ``site_no``
    (0, 1, ... by name within the zone); a small broadcast dimension shared
    by the zone summary and the site structure, so both read one plan."""
    w = Window.partitionBy("zone").orderBy("site")
    dim = sites.select("site", F.col("weight_mw").alias("_w"), (F.row_number().over(w) - 1).alias("site_no"))
    return bounded_broadcast(dim)


def site_wind_structure(fresh: DataFrame, sites: DataFrame, cfg: MarketConfig = DEFAULT_CONFIG,
                        variable: str = "wind_speed_100m") -> DataFrame:
    """Per horizon, zone and hour: each site's wind speed averaged over models
    as ``ws_site_i``, and the sample spread across all sites with a value."""
    # the variable is selected inside the aggregate rather than by a filter,
    # so the vintage sub-plan stays identical to the summary's and is reused
    ws = fresh.join(site_dimension(sites), on="site", how="inner")
    per_site = ws.groupBy("horizon", "zone", "valid_time_utc", "site", "site_no").agg(
        F.avg(F.when(F.col("variable") == variable, F.col("value"))).alias("sm")
    ).where("sm IS NOT NULL")  # hours that only have other variables
    out = per_site.groupBy("horizon", "zone", "valid_time_utc").agg(
        *[F.max(F.when(F.col("site_no") == i, F.col("sm"))).alias(f"ws_site_{i}")
          for i in range(cfg.n_site_columns)],
        F.stddev_samp("sm").alias("ws_site_sd"),
    )
    return out.withColumnRenamed("valid_time_utc", "hour_utc")
