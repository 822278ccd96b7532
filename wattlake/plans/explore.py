"""Market exploration jobs: prices, load, generation, flows, outages and
extract coverage, per zone."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wattlake.config import MARKET_DATASETS, RENEWABLES
from wattlake.functions.market_time import local_time
from wattlake.operators import explore as ex
from wattlake.operators.mart import with_zone_tz
from wattlake.operators.revisions import Series, latest_revision, market_panel
from wattlake.plans.oracle_sql import LANDED_CTES
from wattlake.sources.tables import bidding_zones, market_landed, read_table

DA_PRICE = Series("price", "day_ahead", "day_ahead_price")


def _da_prices(spark, root):
    return market_panel(market_landed(spark, root), [DA_PRICE])


def price_summary(spark: SparkSession, root: str) -> DataFrame:
    """Day-ahead price extremes with when they first occurred, mean, share negative, count."""
    return ex.price_summary(_da_prices(spark, root))


_DA = "WITH " + LANDED_CTES + """,
p AS (SELECT zone, valid_time_utc, value AS price FROM lr WHERE dataset = 'day_ahead' AND variable = 'day_ahead_price')
"""

PRICE_SUMMARY_SQL = _DA + """
SELECT zone, min(price) AS min_price, arg_min(valid_time_utc, (price, valid_time_utc)) AS min_at,
       max(price) AS max_price, arg_min(valid_time_utc, (-price, valid_time_utc)) AS max_at,
       avg(price) AS mean_price, avg(CASE WHEN price < 0 THEN 1.0 ELSE 0.0 END) AS share_negative,
       count(*) AS n
FROM p GROUP BY zone
"""


def hourly_price_profile(spark: SparkSession, root: str) -> DataFrame:
    """Exact interpolated quartiles of the day-ahead price by local hour; each
    group is one zone's resolved prices for one hour of the day."""
    p = with_zone_tz(_da_prices(spark, root), bidding_zones(spark, root))
    p = p.withColumn("local_hour", F.hour(local_time("valid_time_utc", "market_tz")).cast("int"))
    q = p.groupBy("zone", "local_hour").agg(
        F.percentile("price", [0.25, 0.5, 0.75]).alias("_q"), F.count(F.lit(1)).alias("n"))
    return q.select("zone", "local_hour", F.col("_q")[0].alias("p25"), F.col("_q")[1].alias("p50"),
                    F.col("_q")[2].alias("p75"), "n")


HOURLY_PRICE_PROFILE_SQL = _DA + """
SELECT p.zone, CAST(hour(timezone(coalesce(b.market_tz, 'Europe/Brussels'), timezone('UTC', p.valid_time_utc))) AS INTEGER) AS local_hour,
       quantile_cont(price, 0.25) AS p25, quantile_cont(price, 0.5) AS p50, quantile_cont(price, 0.75) AS p75,
       count(*) AS n
FROM p LEFT JOIN bz b ON b.zone = p.zone
GROUP BY ALL
"""


def approx_price_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate 1st, 50th and 99th percentiles of day-ahead and imbalance
    prices per zone with a mergeable quantile sketch; exact counts."""
    landed = market_landed(spark, root).where(
        ((F.col("dataset") == "day_ahead") & (F.col("variable") == "day_ahead_price"))
        | ((F.col("dataset") == "imbalance") & F.col("variable").isin("Long", "Short")))
    lr = latest_revision(landed)
    q = lr.groupBy("zone", "variable").agg(
        F.percentile_approx("value", [0.01, 0.5, 0.99], 10000).alias("_q"),
        F.count(F.lit(1)).alias("n"))
    return q.select("zone", "variable", F.col("_q")[0].alias("p01"), F.col("_q")[1].alias("p50"),
                    F.col("_q")[2].alias("p99"), "n")


def imbalance_price_range(spark: SparkSession, root: str) -> DataFrame:
    """Overall range of long and short imbalance prices beside the day-ahead range."""
    landed = market_landed(spark, root)
    wanted = (((F.col("dataset") == "imbalance") & F.col("variable").isin("Long", "Short"))
              | ((F.col("dataset") == "day_ahead") & (F.col("variable") == "day_ahead_price")))
    lr = latest_revision(landed.where(wanted))
    imb = F.col("dataset") == "imbalance"
    out = lr.groupBy("zone").agg(
        F.count_if(imb).alias("_ni"),
        F.min(F.when(imb, F.col("value"))).alias("imbalance_min"),
        F.max(F.when(imb, F.col("value"))).alias("imbalance_max"),
        F.min(F.when(~imb, F.col("value"))).alias("day_ahead_min"),
        F.max(F.when(~imb, F.col("value"))).alias("day_ahead_max"),
    )
    return out.where(F.col("_ni") > 0).drop("_ni")


IMBALANCE_PRICE_RANGE_SQL = "WITH " + LANDED_CTES + """
SELECT zone,
       min(value) FILTER (WHERE dataset = 'imbalance') AS imbalance_min,
       max(value) FILTER (WHERE dataset = 'imbalance') AS imbalance_max,
       min(value) FILTER (WHERE dataset = 'day_ahead') AS day_ahead_min,
       max(value) FILTER (WHERE dataset = 'day_ahead') AS day_ahead_max
FROM lr
WHERE (dataset = 'imbalance' AND variable IN ('Long', 'Short'))
   OR (dataset = 'day_ahead' AND variable = 'day_ahead_price')
GROUP BY zone
HAVING count(*) FILTER (WHERE dataset = 'imbalance') > 0
"""


def load_forecast_error(spark: SparkSession, root: str) -> DataFrame:
    """MAE, MAPE and bias of the published load forecast per zone."""
    p = market_panel(market_landed(spark, root), [
        Series("f", "load", "Forecasted Load"), Series("a", "load", "Actual Load")])
    p = p.where(F.col("f").isNotNull() & F.col("a").isNotNull()).withColumn("e", F.col("a") - F.col("f"))
    return p.groupBy("zone").agg(
        F.count(F.lit(1)).alias("n"), F.avg(F.abs("e")).alias("mae"),
        F.avg(F.when(F.col("a") != 0, F.abs("e") / F.col("a"))).alias("mape"),
        F.avg("e").alias("bias"))


LOAD_FORECAST_ERROR_SQL = "WITH " + LANDED_CTES + """,
p AS (
  SELECT zone, valid_time_utc,
         max(value) FILTER (WHERE variable = 'Forecasted Load') AS f,
         max(value) FILTER (WHERE variable = 'Actual Load') AS a
  FROM lr WHERE dataset = 'load' GROUP BY ALL
),
e AS (SELECT zone, a, a - f AS e FROM p WHERE f IS NOT NULL AND a IS NOT NULL)
SELECT zone, count(*) AS n, avg(abs(e)) AS mae, avg(abs(e) / a) FILTER (WHERE a <> 0) AS mape, avg(e) AS bias
FROM e GROUP BY zone
"""


def residual_rows(spark: SparkSession, root: str) -> DataFrame:
    series = [Series("load_mw", "load", "Actual Load"), Series("price", "day_ahead", "day_ahead_price")]
    series += [Series(f"_vre{i}", "actual", t) for i, t in enumerate(RENEWABLES)]
    p = market_panel(market_landed(spark, root), series)
    vre_cols = [F.col(f"_vre{i}") for i in range(len(RENEWABLES))]
    any_vre = None
    for c in vre_cols:
        any_vre = c.isNotNull() if any_vre is None else (any_vre | c.isNotNull())
    vre = sum((F.coalesce(c, F.lit(0.0)) for c in vre_cols), F.lit(0.0))
    p = p.where(F.col("load_mw").isNotNull() & F.col("price").isNotNull() & any_vre)
    return p.select(
        "zone", "valid_time_utc", "load_mw", vre.alias("vre_mw"),
        ((F.col("load_mw") - vre) / 1000.0).alias("residual_gw"), "price")


def residual_load(spark: SparkSession, root: str) -> DataFrame:
    """Residual load per zone and interval and its correlation with price."""
    rows = residual_rows(spark, root)
    corr = rows.groupBy("zone").agg(
        F.try_divide(F.covar_samp("residual_gw", "price"),
                     F.stddev_samp("residual_gw") * F.stddev_samp("price")).alias("corr"))
    return rows.join(corr, "zone").select(
        "zone", "valid_time_utc", "load_mw", "vre_mw", "residual_gw", "price", "corr")


RESIDUAL_ROWS_CTES = "WITH " + LANDED_CTES + """,
p AS (
  SELECT zone, valid_time_utc,
         max(value) FILTER (WHERE dataset = 'load' AND variable = 'Actual Load') AS load_mw,
         max(value) FILTER (WHERE dataset = 'day_ahead' AND variable = 'day_ahead_price') AS price,
         count(*) FILTER (WHERE dataset = 'actual' AND variable IN ('Solar', 'Wind Onshore', 'Wind Offshore')) AS n_vre,
         coalesce(sum(value) FILTER (WHERE dataset = 'actual' AND variable IN ('Solar', 'Wind Onshore', 'Wind Offshore')), 0.0) AS vre_mw
  FROM lr GROUP BY ALL
),
rl AS (
  SELECT zone, valid_time_utc, load_mw, vre_mw, (load_mw - vre_mw) / 1000.0 AS residual_gw, price
  FROM p WHERE load_mw IS NOT NULL AND price IS NOT NULL AND n_vre > 0
)
"""

RESIDUAL_LOAD_SQL = RESIDUAL_ROWS_CTES + """,
c AS (SELECT zone, covar_samp(residual_gw, price) / nullif(stddev_samp(residual_gw) * stddev_samp(price), 0) AS corr
      FROM rl GROUP BY zone)
SELECT rl.*, c.corr FROM rl JOIN c USING (zone)
"""


def merit_order_curve(spark: SparkSession, root: str, bins: int = 12) -> DataFrame:
    """Median price per equal-width residual-load bin per zone."""
    rows = residual_rows(spark, root)
    rng = rows.groupBy("zone").agg(F.min("residual_gw").alias("_lo"), F.max("residual_gw").alias("_hi"))
    b = rows.join(rng, "zone").withColumn("bin", ex.equal_width_bin("residual_gw", "_lo", "_hi", bins))
    return b.groupBy("zone", "bin").agg(
        F.count(F.lit(1)).alias("n"), F.median("residual_gw").alias("median_residual_gw"),
        F.median("price").alias("median_price"))


MERIT_ORDER_CURVE_SQL = RESIDUAL_ROWS_CTES + """,
r AS (SELECT zone, min(residual_gw) AS lo, max(residual_gw) AS hi FROM rl GROUP BY zone),
b AS (
  SELECT rl.*, CAST(CASE WHEN r.hi = r.lo THEN 1
              ELSE least(greatest(ceil((rl.residual_gw - r.lo) / ((r.hi - r.lo) / 12)), 1), 12) END AS INTEGER) AS bin
  FROM rl JOIN r USING (zone)
)
SELECT zone, bin, count(*) AS n, median(residual_gw) AS median_residual_gw, median(price) AS median_price
FROM b GROUP BY zone, bin
"""


def _generation_means(spark, root):
    actual = latest_revision(market_landed(spark, root).where(F.col("dataset") == "actual"))
    return ex.generation_means(actual)


def generation_mix(spark: SparkSession, root: str) -> DataFrame:
    """Mean output of the seven largest production types per zone, the rest as Other."""
    return ex.generation_mix(_generation_means(spark, root), 7)


GENERATION_MEANS_CTES = "WITH " + LANDED_CTES + """,
a AS (SELECT * FROM lr WHERE dataset = 'actual'),
t AS (SELECT zone, count(DISTINCT valid_time_utc) AS t FROM a GROUP BY zone),
m AS (SELECT a.zone, a.variable AS technology, sum(value) / any_value(t.t) AS mean_mw
      FROM a JOIN t USING (zone) GROUP BY ALL)
"""

GENERATION_MIX_SQL = GENERATION_MEANS_CTES + """,
r AS (SELECT *, row_number() OVER (PARTITION BY zone ORDER BY mean_mw DESC, technology) AS rk FROM m)
SELECT zone, CASE WHEN rk <= 7 THEN technology ELSE 'Other' END AS technology,
       CAST(CASE WHEN rk <= 7 THEN rk ELSE 8 END AS INTEGER) AS rank, sum(mean_mw) AS mean_mw
FROM r GROUP BY ALL
"""


def capacity_factor(spark: SparkSession, root: str) -> DataFrame:
    """Zero-filled mean output over the first installed-capacity snapshot."""
    cap = read_table(spark, root, "installed_capacity").select("zone", "technology", "year", "capacity_mw")
    return ex.capacity_factor(_generation_means(spark, root), cap)


CAPACITY_FACTOR_SQL = GENERATION_MEANS_CTES + """,
c AS (SELECT zone, technology, arg_min(capacity_mw, year) AS installed_mw
      FROM installed_capacity WHERE capacity_mw IS NOT NULL GROUP BY ALL)
SELECT m.zone, m.technology, c.installed_mw / 1000.0 AS installed_gw, m.mean_mw / 1000.0 AS mean_output_gw,
       (m.mean_mw / 1000.0) / (c.installed_mw / 1000.0) AS capacity_factor
FROM m JOIN c USING (zone, technology) WHERE c.installed_mw > 200
"""


def renewable_forecast_error(spark: SparkSession, root: str) -> DataFrame:
    """MAE and bias of solar and wind forecasts against zero-filled actuals."""
    landed = market_landed(spark, root).where(
        F.col("dataset").isin("forecast", "actual") & F.col("variable").isin(*RENEWABLES))
    lr = latest_revision(landed)
    p = lr.groupBy("zone", "variable", "valid_time_utc").agg(
        F.max(F.when(F.col("dataset") == "forecast", F.col("value"))).alias("f"),
        F.max(F.when(F.col("dataset") == "actual", F.col("value"))).alias("a"))
    p = p.where(F.col("f").isNotNull()).withColumn("e", F.coalesce("a", F.lit(0.0)) - F.col("f"))
    return p.groupBy("zone", F.col("variable").alias("technology")).agg(
        F.count(F.lit(1)).alias("n"), F.avg(F.abs("e")).alias("mae"), F.avg("e").alias("bias"))


RENEWABLE_FORECAST_ERROR_SQL = "WITH " + LANDED_CTES + """,
p AS (
  SELECT zone, variable, valid_time_utc,
         max(value) FILTER (WHERE dataset = 'forecast') AS f, max(value) FILTER (WHERE dataset = 'actual') AS a
  FROM lr WHERE dataset IN ('forecast', 'actual') AND variable IN ('Solar', 'Wind Onshore', 'Wind Offshore')
  GROUP BY ALL
),
e AS (SELECT zone, variable, coalesce(a, 0.0) - f AS e FROM p WHERE f IS NOT NULL)
SELECT zone, variable AS technology, count(*) AS n, avg(abs(e)) AS mae, avg(e) AS bias FROM e GROUP BY ALL
"""


def _border_net(spark, root):
    flows = read_table(spark, root, "border_flows").select(
        "zone", "counterpart", "direction", "valid_time_utc", "value_mw", "retrieved_at_utc")
    return ex.border_net(flows)


def net_border_flow(spark: SparkSession, root: str) -> DataFrame:
    """Mean net physical flow per zone and border."""
    return ex.net_border_flow(_border_net(spark, root))


BORDER_NET_CTES = """
WITH f AS (
  SELECT zone, counterpart, direction, valid_time_utc, value_mw FROM border_flows
  WHERE counterpart <> 'sum'
  QUALIFY row_number() OVER (PARTITION BY zone, counterpart, direction, valid_time_utc
                             ORDER BY retrieved_at_utc DESC, value_mw DESC NULLS LAST) = 1
),
n AS (
  SELECT zone, counterpart, valid_time_utc,
         coalesce(max(value_mw) FILTER (WHERE direction = 'export'), 0.0)
           - coalesce(max(value_mw) FILTER (WHERE direction = 'import'), 0.0) AS net_mw
  FROM f GROUP BY ALL
)
"""

NET_BORDER_FLOW_SQL = BORDER_NET_CTES + """
SELECT zone, counterpart, count(*) AS intervals, avg(net_mw) AS mean_net_mw FROM n GROUP BY ALL
"""


def net_position(spark: SparkSession, root: str) -> DataFrame:
    """Net position per zone summed over borders, its mean and its sign changes."""
    return ex.net_position(_border_net(spark, root))


NET_POSITION_SQL = BORDER_NET_CTES + """,
p AS (SELECT zone, valid_time_utc, sign(sum(net_mw)) AS s, sum(net_mw) AS position FROM n GROUP BY ALL),
l AS (SELECT *, lag(s) OVER (PARTITION BY zone ORDER BY valid_time_utc) AS ps FROM p)
SELECT zone, count(*) AS intervals, avg(position) AS mean_position_mw,
       count(*) FILTER (WHERE ps IS NOT NULL AND s <> ps) AS sign_changes
FROM l GROUP BY zone
"""


def _notices(spark, root):
    o = read_table(spark, root, "outage_notices")
    return ex.latest_notices(o)


def largest_outages(spark: SparkSession, root: str) -> DataFrame:
    """The twelve notices with the most capacity lost per zone."""
    return ex.largest_outages(_notices(spark, root), 12)


NOTICES_CTES = """
WITH o AS (
  SELECT DISTINCT * FROM outage_notices
  QUALIFY revision = max(revision) OVER (PARTITION BY notice_id)
),
n AS (
  SELECT *, CASE WHEN isfinite(TRY_CAST(trim(nominal_power) AS DOUBLE)) THEN TRY_CAST(trim(nominal_power) AS DOUBLE) END
          - CASE WHEN isfinite(TRY_CAST(trim(avail_qty) AS DOUBLE)) THEN TRY_CAST(trim(avail_qty) AS DOUBLE) END AS lost_mw
  FROM o
)
"""

LARGEST_OUTAGES_SQL = NOTICES_CTES + """
SELECT zone, CAST(rank AS INTEGER) AS rank, notice_id, unit_name, plant_type,
       timezone('UTC', start_utc) AS start_utc, timezone('UTC', end_utc) AS end_utc, lost_mw
FROM (SELECT *, row_number() OVER (PARTITION BY zone ORDER BY lost_mw DESC NULLS LAST, notice_id) AS rank FROM n)
WHERE rank <= 12
"""


def outages_by_type(spark: SparkSession, root: str) -> DataFrame:
    """Capacity lost per zone, plant type and kind of outage, in GW."""
    return ex.outages_by_type(_notices(spark, root))


OUTAGES_BY_TYPE_SQL = NOTICES_CTES + """
SELECT zone, plant_type,
       CASE WHEN businesstype IS NULL THEN 'Unspecified' WHEN businesstype = 'A53' THEN 'Planned maintenance'
            WHEN businesstype = 'A54' THEN 'Unplanned outage' ELSE businesstype END AS kind,
       sum(lost_mw) / 1000.0 AS lost_gw, count(*) AS notices
FROM n WHERE lost_mw IS NOT NULL GROUP BY ALL
"""


# Period of the hourly outage report; the end is not included.
OUTAGES_FROM = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)
OUTAGES_UNTIL = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)


def unavailable_capacity(spark: SparkSession, root: str, first: dt.datetime = OUTAGES_FROM,
                         end: dt.datetime = OUTAGES_UNTIL) -> DataFrame:
    """Generation capacity out of service per zone and hour, how much of it is
    unplanned, and the day-ahead price of that hour where there is one."""
    hours = ex.unavailable_capacity(_notices(spark, root), first, end)
    prices = _da_prices(spark, root).select("zone", F.col("valid_time_utc").alias("hour_utc"), F.col("price").alias("price_day_ahead"))
    return hours.join(prices, ["zone", "hour_utc"], "left").select(
        "zone", "hour_utc", "units", "unavailable_mw", "unplanned_mw", "price_day_ahead")


UNAVAILABLE_CAPACITY_SQL = NOTICES_CTES + """, """ + LANDED_CTES + """,
hours AS (SELECT unnest(generate_series(TIMESTAMP '2025-01-01', TIMESTAMP '2025-12-31 23:00', INTERVAL 1 HOUR)) AS hour_utc),
u AS (
  SELECT n.zone, h.hour_utc, n.unit_name, max(lost_mw) AS mw,
         max(lost_mw) FILTER (WHERE businesstype IN ('A54', 'Unplanned outage')) AS unplanned_mw
  FROM n JOIN hours h ON timezone('UTC', n.start_utc) <= h.hour_utc AND (n.end_utc IS NULL OR h.hour_utc < timezone('UTC', n.end_utc))
  WHERE lost_mw > 0 GROUP BY ALL
),
z AS (
  SELECT zone, hour_utc, count(*) AS units, sum(mw) AS unavailable_mw, coalesce(sum(unplanned_mw), 0.0) AS unplanned_mw
  FROM u GROUP BY ALL
)
SELECT z.*, lr.value AS price_day_ahead
FROM z LEFT JOIN lr ON lr.zone = z.zone AND lr.valid_time_utc = z.hour_utc AND lr.dataset = 'day_ahead' AND lr.variable = 'day_ahead_price'
"""


def coverage_matrix(spark: SparkSession, root: str) -> DataFrame:
    """Dataset by zone extract availability and the share of datasets with data per zone."""
    log = read_table(spark, root, "extract_log").select("zone", "dataset", "status")
    zones = bidding_zones(spark, root).select("zone").unionByName(log.select("zone")).distinct()
    grid = zones.select("zone", F.explode(F.array(*[F.lit(d) for d in MARKET_DATASETS])).alias("dataset"))
    st = log.groupBy("zone", "dataset").agg(
        F.bool_or(F.col("status") == "ok").alias("_ok"),
        F.bool_or(F.col("status") == "empty").alias("_empty"),
        F.bool_or(F.col("status") == "error").alias("_error"))
    status = (F.when(F.col("_ok"), F.lit("ok")).when(F.col("_empty"), F.lit("empty"))
              .when(F.col("_error"), F.lit("error")).otherwise(F.lit("missing")))
    m = grid.join(st, ["zone", "dataset"], "left").withColumn("status", status)
    w = Window.partitionBy("zone")
    return m.select("zone", "dataset", "status",
                    (F.sum(F.when(F.col("status") == "ok", 1.0).otherwise(0.0)).over(w) * 100.0
                     / len(MARKET_DATASETS)).alias("pct_ok_zone"))


COVERAGE_MATRIX_SQL = """
WITH z AS (SELECT zone FROM bidding_zones UNION SELECT zone FROM extract_log),
g AS (SELECT zone, dataset FROM z, (VALUES ('forecast'), ('actual'), ('imbalance'), ('day_ahead'), ('load')) d(dataset)),
s AS (
  SELECT zone, dataset, bool_or(status = 'ok') AS ok, bool_or(status = 'empty') AS empty,
         bool_or(status = 'error') AS err
  FROM extract_log GROUP BY ALL
),
m AS (
  SELECT g.zone, g.dataset,
         CASE WHEN s.ok THEN 'ok' WHEN s.empty THEN 'empty' WHEN s.err THEN 'error' ELSE 'missing' END AS status
  FROM g LEFT JOIN s USING (zone, dataset)
)
SELECT zone, dataset, status,
       100.0 * sum(CASE WHEN status = 'ok' THEN 1.0 ELSE 0.0 END) OVER (PARTITION BY zone) / 5 AS pct_ok_zone
FROM m
"""


def fallback_zone(spark: SparkSession, root: str, preferred: str = "NB") -> DataFrame:
    """Per dataset: the preferred zone if it has data, else the first zone by
    name that does."""
    log = read_table(spark, root, "extract_log").select("zone", "dataset", "status")
    ok = F.col("status") == "ok"
    out = log.groupBy("dataset").agg(
        F.bool_or(ok & (F.col("zone") == preferred)).alias("_pref"),
        F.min(F.when(ok, F.col("zone"))).alias("_first"))
    chosen = F.when(F.col("_pref"), F.lit(preferred)).otherwise(F.col("_first"))
    return out.select("dataset", chosen.alias("chosen_zone"),
                      (chosen.isNotNull() & (chosen != F.lit(preferred))).alias("is_fallback"))


FALLBACK_ZONE_SQL = """
WITH d AS (
  SELECT dataset, bool_or(status = 'ok' AND zone = 'NB') AS pref,
         min(zone) FILTER (WHERE status = 'ok') AS first_zone
  FROM extract_log GROUP BY dataset
),
c AS (SELECT dataset, CASE WHEN pref THEN 'NB' ELSE first_zone END AS chosen_zone FROM d)
SELECT dataset, chosen_zone, coalesce(chosen_zone IS NOT NULL AND chosen_zone <> 'NB', false) AS is_fallback FROM c
"""
