"""Cost analyses: optimal quantile, cost weights, price asymmetry, cost
decomposition, schedule comparison and a causal bias correction."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattlake.config import DEFAULT_CONFIG
from wattlake.operators import objective as ob
from wattlake.operators.mart import price_series, wind_spine
from wattlake.operators.revisions import market_panel
from wattlake.operators.series import trailing_frame_agg
from wattlake.operators.settlement import applied_price, schedule_cost
from wattlake.plans.oracle_sql import LANDED_CTES, SETTLEMENT_CTES
from wattlake.plans.settlement import settled_frame
from wattlake.sources.tables import bidding_zones, market_landed


def cost_optimal_tau(spark: SparkSession, root: str) -> DataFrame:
    """Per zone, the outturn quantile that minimises expected settlement cost."""
    return ob.cost_optimal_tau(settled_frame(spark, root))


COST_OPTIMAL_TAU_SQL = "WITH " + SETTLEMENT_CTES + """,
p AS (
  SELECT zone,
         count(*) FILTER (WHERE price_day_ahead IS NOT NULL AND price_long IS NOT NULL AND price_short IS NOT NULL) AS n_priced,
         avg(greatest(price_day_ahead - price_long, 0.0)) FILTER (WHERE price_day_ahead IS NOT NULL AND price_long IS NOT NULL AND price_short IS NOT NULL) AS c_long,
         avg(greatest(price_short - price_day_ahead, 0.0)) FILTER (WHERE price_day_ahead IS NOT NULL AND price_long IS NOT NULL AND price_short IS NOT NULL) AS c_short,
         bool_or(price_long <> price_short) FILTER (WHERE price_day_ahead IS NOT NULL AND price_long IS NOT NULL AND price_short IS NOT NULL) AS dual
  FROM settled GROUP BY zone
)
SELECT zone, n_priced, c_long, c_short,
       CASE WHEN n_priced > 0 AND coalesce(dual, false) AND c_long + c_short <> 0
                 AND isfinite(c_long + c_short)
            THEN least(greatest(c_long / (c_long + c_short), 0.05), 0.95) END AS tau
FROM p
"""


def cost_weights(spark: SparkSession, root: str) -> DataFrame:
    """Per interval training weight from the winsorised long-price spread."""
    return ob.cost_weights(settled_frame(spark, root)).select("zone", "valid_time_utc", "weight")


COST_WEIGHTS_SQL = "WITH " + SETTLEMENT_CTES + """,
s AS (SELECT zone, valid_time_utc, abs(price_day_ahead - price_long) AS s FROM settled),
st AS (SELECT zone, quantile_cont(s, 0.99) AS cap, median(s) AS med FROM s GROUP BY zone),
w AS (SELECT s.zone, s.valid_time_utc, st.cap,
             CASE WHEN s.s IS NULL THEN st.med ELSE least(s.s, st.cap) END AS w
      FROM s JOIN st USING (zone)),
m AS (SELECT zone, avg(w) AS mw FROM w GROUP BY zone)
SELECT w.zone, w.valid_time_utc,
       CASE WHEN w.cap IS NULL OR m.mw IS NULL OR m.mw = 0 THEN 1.0
            ELSE greatest(w.w / m.mw, 0.05) END AS weight
FROM w JOIN m USING (zone)
"""


def _price_panel(spark, root):
    return market_panel(market_landed(spark, root), price_series())


def market_asymmetry_scan(spark: SparkSession, root: str) -> DataFrame:
    """Per zone: expected cost of being long versus short and which side is punished.
    Zones of the lake without aligned prices get n = 0."""
    landed = market_landed(spark, root)
    scan = ob.asymmetry(market_panel(landed, price_series()), ["zone"])
    zones = landed.select("zone").distinct()
    out = zones.join(scan, on="zone", how="left")
    return out.select(
        "zone", F.coalesce("n", F.lit(0)).cast("bigint").alias("n"),
        "c_long", "c_short", "tau", "asym", "reading",
    )


_ASYM_SELECT = """
  c_long, c_short,
  CASE WHEN c_long + c_short <> 0 THEN c_long / (c_long + c_short) END AS tau,
  greatest(c_long, c_short) / greatest(least(c_long, c_short), 1e-9) AS asym
"""

_ALIGNED_PRICES = """,
al AS (
  SELECT zone, valid_time_utc,
         max(value) FILTER (WHERE dataset = 'day_ahead' AND variable = 'day_ahead_price') AS da,
         max(value) FILTER (WHERE dataset = 'imbalance' AND variable = 'Long') AS lo,
         max(value) FILTER (WHERE dataset = 'imbalance' AND variable = 'Short') AS sh
  FROM lr GROUP BY zone, valid_time_utc
),
ok AS (SELECT * FROM al WHERE da IS NOT NULL AND lo IS NOT NULL AND sh IS NOT NULL)
"""

_READING = """
  CASE WHEN tau IS NULL THEN NULL WHEN tau >= 0.42 AND tau <= 0.58 THEN 'symmetric'
       WHEN tau < 0.42 THEN 'SHORT punished' ELSE 'LONG punished' END AS reading
"""

MARKET_ASYMMETRY_SCAN_SQL = "WITH " + LANDED_CTES + _ALIGNED_PRICES + """,
agg AS (
  SELECT zone, count(*) AS n, avg(greatest(da - lo, 0.0)) AS c_long, avg(greatest(sh - da, 0.0)) AS c_short
  FROM ok GROUP BY zone
),
t AS (SELECT zone, n, """ + _ASYM_SELECT + """ FROM agg)
SELECT z.zone, coalesce(t.n, 0) AS n, t.c_long, t.c_short, t.tau, t.asym, """ + _READING.replace("tau", "t.tau") + """
FROM (SELECT DISTINCT zone FROM market_landed) z LEFT JOIN t USING (zone)
"""


def monthly_asymmetry(spark: SparkSession, root: str) -> DataFrame:
    """The asymmetry scan per zone and UTC month."""
    panel = _price_panel(spark, root).withColumn("month", F.date_format("valid_time_utc", "yyyy-MM"))
    return ob.asymmetry(panel, ["zone", "month"]).select(
        "zone", "month", "n", "c_long", "c_short", "tau", "asym", "reading")


MONTHLY_ASYMMETRY_SQL = "WITH " + LANDED_CTES + _ALIGNED_PRICES + """,
agg AS (
  SELECT zone, strftime(valid_time_utc, '%Y-%m') AS month, count(*) AS n,
         avg(greatest(da - lo, 0.0)) AS c_long, avg(greatest(sh - da, 0.0)) AS c_short
  FROM ok GROUP BY ALL
),
t AS (SELECT zone, month, n, """ + _ASYM_SELECT + """ FROM agg)
SELECT zone, month, n, c_long, c_short, tau, asym, """ + _READING + """ FROM t
"""


def cost_decomposition(spark: SparkSession, root: str) -> DataFrame:
    """TSO settlement cost per zone split into a bias and a covariance term
    (population covariance, so the two terms sum to the total)."""
    s = settled_frame(spark, root).where(F.col("tso_cost_eur").isNotNull())
    dev = F.col("actual_mw") - F.col("tso_forecast_mw")
    s = s.select("zone", "tso_cost_eur", F.col("tso_imbalance_mwh").alias("m"),
                 (F.col("price_day_ahead") - applied_price(dev)).alias("spread"))
    agg = s.groupBy("zone").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("tso_cost_eur").alias("total_cost_eur"),
        F.avg("m").alias("_mm"), F.avg("spread").alias("_ms"),
        F.covar_pop("m", "spread").alias("_cov"),
    )
    return agg.select(
        "zone", "n", "total_cost_eur",
        (F.col("n") * F.col("_mm") * F.col("_ms")).alias("bias_term_eur"),
        (F.col("n") * F.col("_cov")).alias("covariance_term_eur"),
    )


COST_DECOMPOSITION_SQL = "WITH " + SETTLEMENT_CTES + """,
r AS (
  SELECT zone, tso_cost_eur, tso_imbalance_mwh AS m,
         price_day_ahead - CASE WHEN actual_mw >= tso_forecast_mw THEN price_long ELSE price_short END AS spread
  FROM settled WHERE tso_cost_eur IS NOT NULL
)
SELECT zone, count(*) AS n, sum(tso_cost_eur) AS total_cost_eur,
       count(*) * avg(m) * avg(spread) AS bias_term_eur,
       count(*) * covar_pop(m, spread) AS covariance_term_eur
FROM r GROUP BY zone
"""


SCHEDULES = ("tso", "persistence", "zero", "perfect")


def schedule_leaderboard(spark: SparkSession, root: str) -> DataFrame:
    """TSO, persistence, zero and perfect-foresight schedules compared on one
    row set per zone, in a single aggregation."""
    s = settled_frame(spark, root).where(
        F.col("actual_mw").isNotNull() & ob.all_prices() & F.col("persistence_mw").isNotNull()
    )
    sched = {
        "tso": F.col("tso_forecast_mw"),
        "persistence": F.col("persistence_mw"),
        "zero": F.lit(0.0),
        "perfect": F.col("actual_mw"),
    }
    a, h = F.col("actual_mw"), F.col("interval_hours")
    aggs = [F.count(F.lit(1)).alias("n")]
    for name, c in sched.items():
        aggs += [
            F.avg(F.abs(a - c)).alias(f"{name}__mae"),
            F.avg(a - c).alias(f"{name}__bias"),
            F.avg(F.when(a > c, 1.0).otherwise(0.0)).alias(f"{name}__share_long"),
            F.sum(schedule_cost(a, c, h)).alias(f"{name}__cost"),
        ]
    agg = s.groupBy("zone").agg(*aggs)
    rows = F.array(*[
        F.struct(F.lit(n).alias("schedule"), F.col(f"{n}__mae").alias("mae"),
                 F.col(f"{n}__bias").alias("bias"), F.col(f"{n}__share_long").alias("share_long"),
                 F.col(f"{n}__cost").alias("cost_eur"))
        for n in sched
    ])
    out = agg.select("zone", "n", F.col("tso__cost").alias("_tso"), F.explode(rows).alias("r"))
    return out.select(
        "zone", "r.schedule", "n", "r.mae", "r.bias", "r.share_long", "r.cost_eur",
        (F.col("_tso") - F.col("r.cost_eur")).alias("saving_vs_tso_eur"),
    )


SCHEDULE_LEADERBOARD_SQL = "WITH " + SETTLEMENT_CTES + """,
base AS (
  SELECT * FROM settled
  WHERE actual_mw IS NOT NULL AND price_day_ahead IS NOT NULL AND price_long IS NOT NULL
    AND price_short IS NOT NULL AND persistence_mw IS NOT NULL
),
x AS (
  SELECT zone, 'tso' AS schedule, actual_mw, tso_forecast_mw AS sch, interval_hours, price_day_ahead, price_long, price_short FROM base
  UNION ALL SELECT zone, 'persistence', actual_mw, persistence_mw, interval_hours, price_day_ahead, price_long, price_short FROM base
  UNION ALL SELECT zone, 'zero', actual_mw, 0.0, interval_hours, price_day_ahead, price_long, price_short FROM base
  UNION ALL SELECT zone, 'perfect', actual_mw, actual_mw, interval_hours, price_day_ahead, price_long, price_short FROM base
),
c AS (
  SELECT *, (actual_mw - sch) * interval_hours *
            (price_day_ahead - CASE WHEN actual_mw - sch >= 0 THEN price_long ELSE price_short END) AS cost
  FROM x
),
agg AS (
  SELECT zone, schedule, count(*) AS n, avg(abs(actual_mw - sch)) AS mae, avg(actual_mw - sch) AS bias,
         avg(CASE WHEN actual_mw > sch THEN 1.0 ELSE 0.0 END) AS share_long, sum(cost) AS cost_eur
  FROM c GROUP BY ALL
)
SELECT a.zone, a.schedule, a.n, a.mae, a.bias, a.share_long, a.cost_eur,
       t.cost_eur - a.cost_eur AS saving_vs_tso_eur
FROM agg a JOIN agg t ON t.zone = a.zone AND t.schedule = 'tso'
"""


def causal_bias_shift(spark: SparkSession, root: str, window_hours: int = 168) -> DataFrame:
    """TSO forecast plus its mean error over ``[t - window, t - 2 h]``: only
    errors published by the intraday deadline inform the correction."""
    spine = wind_spine(market_landed(spark, root), bidding_zones(spark, root), prices=False)
    rows = spine.select("zone", "valid_time_utc", "tso_forecast_mw",
                        (F.col("actual_mw") - F.col("tso_forecast_mw")).alias("tso_error"))
    lag_s = (DEFAULT_CONFIG.intraday_lead_minutes + DEFAULT_CONFIG.publication_lag_minutes) * 60
    out = trailing_frame_agg(rows, ["zone"], "valid_time_utc", "tso_error",
                             window_hours * 3600, lag_s, prefix="past")
    return out.select(
        "zone", "valid_time_utc", "tso_forecast_mw",
        F.col("past_mean").alias("past_bias_mw"),
        F.col("past_n").alias("n_past"),
        (F.col("tso_forecast_mw") + F.coalesce(F.col("past_mean"), F.lit(0.0))).alias("shifted_mw"),
    )


CAUSAL_BIAS_SHIFT_SQL = "WITH " + SETTLEMENT_CTES + """,
e AS (SELECT zone, valid_time_utc, tso_forecast_mw, actual_mw - tso_forecast_mw AS err FROM spine),
p AS (
  SELECT zone, valid_time_utc, tso_forecast_mw,
         avg(err) OVER w AS past_bias_mw, count(err) OVER w AS n_past
  FROM e
  WINDOW w AS (PARTITION BY zone ORDER BY valid_time_utc
               RANGE BETWEEN INTERVAL 168 HOUR PRECEDING AND INTERVAL 2 HOUR PRECEDING)
)
SELECT zone, valid_time_utc, tso_forecast_mw, past_bias_mw, n_past,
       tso_forecast_mw + coalesce(past_bias_mw, 0.0) AS shifted_mw
FROM p
"""
