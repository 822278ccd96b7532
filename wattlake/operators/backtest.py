"""Walk-forward backtest bookkeeping: causal training histories, the refit
schedule and the audit trail.

For each delivery day the cutoff is the deadline of the day's first interval
minus the publication lag; only complete rows (actual and every feature
present) strictly inside ``(cutoff - window, cutoff]`` may train the model.

Histories are computed from per-day summaries: a day wholly inside a window
contributes its summary, and only the (at most two) days cut by a window
edge are visited row by row. Every join is an equi-join on (zone, day), so no
task ever holds a zone's whole history.
"""

from __future__ import annotations

import functools

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattlake.config import DEFAULT_CONFIG, MarketConfig
from wattlake.functions.market_time import interval_deadline
from wattlake.operators import objective as ob
from wattlake.sources.tables import cut_lineage

PLAN_COLUMNS = ["zone", "delivery_date", "cutoff_utc", "n_train", "train_days",
                "max_train_valid_time_utc", "eligible"]


def complete_rows(mart: DataFrame, features) -> Column:
    cond = F.col("actual_mw").isNotNull()
    for f in features:
        cond = cond & F.col(f).isNotNull()
    return cond


def day_targets(mart: DataFrame, cfg: MarketConfig = DEFAULT_CONFIG, horizon: str | None = None) -> DataFrame:
    """One row per zone and delivery day with its cutoff and window start."""
    horizon = horizon or cfg.horizon
    first = mart.groupBy("zone", "delivery_date").agg(
        F.min(F.struct("valid_time_utc", "market_tz")).alias("_f"))
    deadline = interval_deadline(F.col("_f.valid_time_utc"), F.col("_f.market_tz"), horizon, cfg)
    cutoff = deadline - F.make_dt_interval(F.lit(0), F.lit(0), F.lit(cfg.publication_lag_minutes))
    out = first.select("zone", "delivery_date", cutoff.alias("cutoff_utc"))
    if cfg.window_days is None:
        return out.withColumn("window_start_utc", F.lit(None).cast("timestamp"))
    return out.withColumn("window_start_utc",
                          F.col("cutoff_utc") - F.make_dt_interval(F.lit(cfg.window_days)))


def _history_sums(rows: DataFrame):
    """Aggregates kept per history, over complete rows."""
    priced = ob.all_prices()
    return [
        F.count(F.lit(1)).alias("n"),
        F.max("valid_time_utc").alias("max_t"),
        F.count_if(priced).alias("n_priced"),
        F.sum(F.when(priced, ob.long_cost())).alias("s_long"),
        F.sum(F.when(priced, ob.short_cost())).alias("s_short"),
        F.bool_or(F.when(priced, F.col("price_long") != F.col("price_short"))).alias("dual"),
    ]


def history_summary(mart: DataFrame, targets: DataFrame, features,
                    cfg: MarketConfig = DEFAULT_CONFIG) -> DataFrame:
    """Per target (zone, delivery_date): size, distinct days, latest time and
    price sums of its causal training history."""
    rows = mart.where(complete_rows(mart, features)).select(
        "zone", "delivery_date", "valid_time_utc", "price_day_ahead", "price_long", "price_short")
    days = rows.groupBy("zone", "delivery_date").agg(
        F.min("valid_time_utc").alias("min_t"), *_history_sums(rows))

    if cfg.window_days is None:
        first_day = days.groupBy("zone").agg(F.min("delivery_date").alias("_d0"))
        cand = targets.join(first_day, "zone").select(
            "zone", "delivery_date", "cutoff_utc", "window_start_utc",
            F.explode(F.sequence(F.least("_d0", "delivery_date"), "delivery_date")).alias("hist_date"))
    else:
        span = cfg.window_days + 2
        cand = targets.select(
            "zone", "delivery_date", "cutoff_utc", "window_start_utc",
            F.explode(F.sequence(F.date_sub("delivery_date", span), "delivery_date")).alias("hist_date"))

    d = days.withColumnRenamed("delivery_date", "hist_date")
    pairs = cand.join(d, on=["zone", "hist_date"], how="inner")
    lo, hi = F.col("window_start_utc"), F.col("cutoff_utc")
    after_lo = lo.isNull() | (F.col("min_t") > lo)
    full = after_lo & (F.col("max_t") <= hi)
    none = (lo.isNotNull() & (F.col("max_t") <= lo)) | (F.col("min_t") > hi)
    keys = ["zone", "delivery_date"]

    full_agg = pairs.where(full).groupBy(*keys).agg(
        F.sum("n").alias("n"), F.count(F.lit(1)).alias("days"), F.max("max_t").alias("max_t"),
        F.sum("n_priced").alias("n_priced"), F.sum("s_long").alias("s_long"),
        F.sum("s_short").alias("s_short"), F.bool_or("dual").alias("dual"))

    edges = pairs.where(~full & ~none).select(*keys, "hist_date", "cutoff_utc", "window_start_utc")
    r = rows.withColumnRenamed("delivery_date", "hist_date")
    edge_rows = edges.join(r, on=["zone", "hist_date"], how="inner").where(
        (lo.isNull() | (F.col("valid_time_utc") > lo)) & (F.col("valid_time_utc") <= hi))
    edge_agg = edge_rows.groupBy(*keys).agg(
        F.countDistinct("hist_date").alias("days"), *_history_sums(edge_rows))

    f, e = full_agg.alias("f"), edge_agg.alias("e")
    out = targets.join(f, keys, "left").join(e, keys, "left")
    z = lambda c: F.coalesce(F.col(f"f.{c}"), F.lit(0)) + F.coalesce(F.col(f"e.{c}"), F.lit(0))
    return out.select(
        *keys, "cutoff_utc", "window_start_utc",
        z("n").cast("bigint").alias("n_train"),
        z("days").cast("bigint").alias("train_days"),
        F.greatest(F.col("f.max_t"), F.col("e.max_t")).alias("max_train_valid_time_utc"),
        z("n_priced").cast("bigint").alias("n_priced"),
        (F.coalesce(F.col("f.s_long"), F.lit(0.0)) + F.coalesce(F.col("e.s_long"), F.lit(0.0))).alias("s_long"),
        (F.coalesce(F.col("f.s_short"), F.lit(0.0)) + F.coalesce(F.col("e.s_short"), F.lit(0.0))).alias("s_short"),
        (F.coalesce(F.col("f.dual"), F.lit(False)) | F.coalesce(F.col("e.dual"), F.lit(False))).alias("dual"),
    )


def walk_forward_plan(mart: DataFrame, features, cfg: MarketConfig = DEFAULT_CONFIG,
                      horizon: str | None = None) -> DataFrame:
    """Per zone and day: cutoff, history size, distinct days, latest training
    time and eligibility (distinct history days at least the minimum)."""
    if cfg.window_days is not None and cfg.window_days < cfg.min_history_days:
        raise ValueError("training window shorter than the minimum history")
    targets = day_targets(mart, cfg, horizon)
    hist = history_summary(mart, targets, features, cfg)
    return hist.withColumn("eligible", F.col("train_days") >= cfg.min_history_days)


def refit_schedule(plan: DataFrame, retrain_days: int = 30) -> DataFrame:
    """Refit on the first eligible day, then on the first eligible day at
    least ``retrain_days`` after the last refit. A recurrence folded over each
    zone's sorted eligible days (one small array per zone: its days)."""
    days = plan.where(F.col("eligible")).groupBy("zone").agg(
        F.array_sort(F.collect_list("delivery_date")).alias("_days"))
    init = F.struct(
        F.lit(None).cast("date").alias("last"),
        F.array().cast("array<struct<delivery_date:date,refit:boolean,fit_date:date>>").alias("out"))

    def step(acc, d):
        refit = acc["last"].isNull() | (F.datediff(d, acc["last"]) >= retrain_days)
        last = F.when(refit, d).otherwise(acc["last"])
        rec = F.struct(d.alias("delivery_date"), refit.alias("refit"), last.alias("fit_date"))
        return F.struct(last.alias("last"), F.concat(acc["out"], F.array(rec)).alias("out"))

    folded = days.select("zone", F.aggregate("_days", init, step)["out"].alias("_o"))
    return folded.select("zone", F.explode("_o").alias("_r")).select(
        "zone", "_r.delivery_date", "_r.refit", "_r.fit_date")


def walk_forward_audit(plan: DataFrame, refits: DataFrame, cfg: MarketConfig = DEFAULT_CONFIG) -> DataFrame:
    """One row per planned day: its own history, whether it refits, whether it
    is predicted, and the cost-optimal tau of its fold (the fit day's history)."""
    fold = plan.select(
        "zone", F.col("delivery_date").alias("fit_date"),
        F.col("n_priced"), F.try_divide(F.col("s_long"), F.col("n_priced")).alias("c_long"),
        F.try_divide(F.col("s_short"), F.col("n_priced")).alias("c_short"), F.col("dual").alias("_dual"),
    ).select("zone", "fit_date", ob.clamped_tau(cfg).alias("tau"))
    a = plan.join(refits, ["zone", "delivery_date"], "left").join(fold, ["zone", "fit_date"], "left")
    return a.select(
        "zone", "delivery_date", "cutoff_utc", "n_train", "train_days", "max_train_valid_time_utc",
        F.coalesce(F.col("refit"), F.lit(False)).alias("refit"),
        F.col("eligible").alias("predicted"),
        F.when(F.col("eligible"), F.col("tau")).alias("tau"),
        "fit_date",
    )


def fold_training_rows(mart: DataFrame, audit: DataFrame, features, cfg: MarketConfig = DEFAULT_CONFIG) -> DataFrame:
    """Complete rows of every refit's history, tagged with the fold (zone,
    fit_date). Each row joins the few folds whose window covers it through
    an equi-join on (zone, day)."""
    folds = audit.where(F.col("refit")).select(
        "zone", F.col("delivery_date").alias("fit_date"), "cutoff_utc", "tau")
    targets = folds.withColumnRenamed("fit_date", "delivery_date")
    if cfg.window_days is None:
        lo = F.lit(None).cast("timestamp")
        first = mart.groupBy("zone").agg(F.min("delivery_date").alias("_d0"))
        days = targets.join(first, "zone").select(
            "*", F.explode(F.sequence(F.least("_d0", "delivery_date"), "delivery_date")).alias("hist_date"))
    else:
        lo = F.col("cutoff_utc") - F.make_dt_interval(F.lit(cfg.window_days))
        days = targets.select("*", F.explode(F.sequence(
            F.date_sub("delivery_date", cfg.window_days + 2), "delivery_date")).alias("hist_date"))
    days = days.select("zone", F.col("delivery_date").alias("fit_date"), "hist_date", "cutoff_utc",
                       lo.alias("_lo"), "tau")
    rows = mart.where(complete_rows(mart, features)).withColumnRenamed("delivery_date", "hist_date")
    j = days.join(rows, ["zone", "hist_date"], "inner").where(
        (F.col("_lo").isNull() | (F.col("valid_time_utc") > F.col("_lo")))
        & (F.col("valid_time_utc") <= F.col("cutoff_utc")))
    return j.drop("_lo", "cutoff_utc").withColumnRenamed("hist_date", "delivery_date")


def fold_prediction_rows(mart: DataFrame, audit: DataFrame, features, carry=()) -> DataFrame:
    """Rows of every predicted day with all features present, tagged with the
    fold of the day's most recent refit and the audit's ``carry`` columns."""
    pred = audit.where(F.col("predicted")).select("zone", "delivery_date", "fit_date", "tau", *carry)
    cond = None
    for f in features:
        c = F.col(f).isNotNull()
        cond = c if cond is None else cond & c
    return mart.where(cond).join(pred, ["zone", "delivery_date"], "inner")


def walk_forward_predict(frame: DataFrame, features, model_features, cfg: MarketConfig = DEFAULT_CONFIG,
                         horizon: str | None = None, audit: DataFrame | None = None) -> DataFrame:
    """``(zone, valid_time_utc, candidate_mw)`` for every predicted row.

    ``features`` decide completeness and eligibility; ``model_features`` are
    what the learner sees (missing values allowed). The frame needs
    ``zone, valid_time_utc, delivery_date, market_tz, actual_mw`` and the
    three prices. Each fold (zone, refit day) is one group of
    ``applyInPandas``: its training window plus the rows it predicts.
    """
    if audit is None:
        plan = walk_forward_plan(frame, features, cfg, horizon)
        audit = walk_forward_audit(plan, refit_schedule(plan, cfg.retrain_days), cfg)
    return _fit_folds(frame, fold_training_rows(frame, audit, features, cfg), fold_prediction_rows(frame, audit, features),
                      features, model_features, cfg)


def _fit_folds(frame: DataFrame, train: DataFrame, pred: DataFrame, features, model_features, cfg: MarketConfig,
               history: str | None = None, carry: str | None = None) -> DataFrame:
    """One fit per zone, refit day and, if named, ``history``. The string column
    ``carry`` of the rows to predict stays beside their predictions."""
    from wattlake.operators.learner import make_fit_predict

    feats = list(dict.fromkeys(list(features) + [f for f in model_features if f in frame.columns]))
    fold = ["zone", "fit_date", *([history] if history else [])]
    out = ["zone", "valid_time_utc", *([carry] if carry else [])]
    keep = list(dict.fromkeys([*out, "actual_mw", "price_day_ahead", "price_long", *feats, *fold, "tau"]))
    train = train.withColumns({carry: F.lit(None).cast("string")} if carry else {})
    rows = train.select(*keep, F.lit("train").alias("_role")).unionByName(pred.select(*keep, F.lit("predict").alias("_role")))
    fn = make_fit_predict(feats, cfg.objective, cfg.cost_weighting, cfg.weight_clip_quantile, cfg.weight_floor,
                          cfg.boosting_rounds, cfg.learning_rate, cfg.max_depth, cfg.n_bins, out)
    # fits are few bytes but much work, so adaptive execution must not merge them
    spark = frame.sparkSession
    tasks = max(int(spark.conf.get("spark.sql.shuffle.partitions")), 4 * spark.sparkContext.defaultParallelism)
    schema = ", ".join(["zone string", "valid_time_utc timestamp", *([f"{carry} string"] if carry else []), "candidate_mw double"])
    return rows.repartition(tasks, *fold).groupBy(*fold).applyInPandas(fn, schema=schema)


def shared_histories(audit: DataFrame) -> DataFrame:
    """The audit of several settings, with the setting whose ``history`` trains
    each fold. Windows of one refit day end at the same instant, so those
    with equally many rows hold the same rows, and one fit serves them all."""
    fits = audit.where("refit").select("zone", "setting", "fit_date", "n_train")
    first = fits.groupBy("zone", "fit_date", "n_train").agg(F.min("setting").alias("history"))
    fits = fits.join(first, ["zone", "fit_date", "n_train"]).drop("n_train")
    return audit.join(fits, ["zone", "setting", "fit_date"], "left")


def predict_windows(frame: DataFrame, features, model_features, settings: dict[str, MarketConfig]) -> DataFrame:
    """``(zone, valid_time_utc, setting, candidate_mw)``: the walk-forward
    predictions of settings that differ in their training window only."""
    audits = []
    for name, cfg in settings.items():
        plan = walk_forward_plan(frame, features, cfg)
        audits.append(walk_forward_audit(plan, refit_schedule(plan, cfg.retrain_days), cfg).withColumn("setting", F.lit(name)))
    # small (a row per zone, day and setting), but read for every setting
    audit = cut_lineage(shared_histories(functools.reduce(DataFrame.unionByName, audits)), "window_audit")
    train = functools.reduce(DataFrame.unionByName, [
        fold_training_rows(frame, audit.where((F.col("setting") == name) & (F.col("history") == name)), features, cfg)
        .withColumn("history", F.lit(name)) for name, cfg in settings.items()])
    days = audit.where("predicted").groupBy("zone", "delivery_date", "fit_date", "history").agg(
        F.first("tau").alias("tau"), F.array_join(F.collect_set("setting"), ",").alias("settings"), F.lit(True).alias("predicted"))
    pred = fold_prediction_rows(frame, days, features, ("history", "settings"))
    found = _fit_folds(frame, train, pred, features, model_features, next(iter(settings.values())), "history", "settings")
    return found.select("zone", "valid_time_utc", F.explode(F.split("settings", ",")).alias("setting"), "candidate_mw")
