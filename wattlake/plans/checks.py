"""Data-quality check jobs and the combined check run."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattlake.config import DEFAULT_CONFIG
from wattlake.operators import checks as ck
from wattlake.operators.mart import wind_spine
from wattlake.operators.revisions import latest_revision
from wattlake.plans.costs import SCHEDULE_LEADERBOARD_SQL, schedule_leaderboard
from wattlake.plans.oracle_sql import LANDED_CTES, SETTLEMENT_CTES, mart_sql
from wattlake.plans.settlement import settled_frame
from wattlake.plans.weather import mart_frame
from wattlake.operators.point_in_time import forecast_error_mart
from wattlake.sources.lake import replaced
from wattlake.sources.tables import bidding_zones, grid_sites, market_landed, weather_runs, workspace


def _spine(spark, root, prices=True):
    return wind_spine(market_landed(spark, root), bidding_zones(spark, root), prices=prices)


def leakage_free_features(spark: SparkSession, root: str) -> DataFrame:
    """Blocking: no weather in the intraday mart issued after its deadline."""
    return ck.leakage_free_features(mart_frame(spark, root, "intraday"))


def _leak_sql():
    from wattlake.plans.oracle_sql import WEATHER_VARIABLE_NAMES as V
    late = " + ".join(f"count(*) FILTER (WHERE {v}_issued > gate_closure_utc)" for v in V)
    heads = ", ".join(
        f"min(floor(date_diff('microsecond', {v}_issued, gate_closure_utc) / 60000000.0))" for v in V)
    return mart_sql("intraday") + f""",
a AS (SELECT zone, {late} AS late_cells, least({heads}) AS head FROM mart GROUP BY zone)
SELECT zone, 'leakage_free_features' AS "check", CAST(late_cells AS BIGINT) AS late_cells,
       CAST(coalesce(head, -1) AS BIGINT) AS min_headroom_min, late_cells = 0 AS passed,
       'error' AS severity, true AS blocking
FROM a
"""


LEAKAGE_FREE_FEATURES_SQL = _leak_sql()


def market_day_length(spark: SparkSession, root: str) -> DataFrame:
    """Warning: each delivery day spans 23, 24 or 25 hour boundaries."""
    return ck.market_day_length(_spine(spark, root, prices=False))


MARKET_DAY_LENGTH_SQL = "WITH " + SETTLEMENT_CTES + """,
d AS (
  SELECT zone, delivery_date,
         date_diff('hour', date_trunc('hour', min(valid_time_utc)), date_trunc('hour', max(valid_time_utc))) + 1 AS span
  FROM spine GROUP BY ALL
),
z AS (
  SELECT zone, count(*) AS days, count(*) FILTER (WHERE span NOT IN (23, 24, 25)) AS bad_days,
         coalesce(list_sort(list(delivery_date) FILTER (WHERE span NOT IN (23, 24, 25)))[1:10], []) AS offenders
  FROM d GROUP BY zone
)
SELECT zone, 'market_day_length' AS "check", days, bad_days, offenders, bad_days = 0 AS passed,
       'warn' AS severity, false AS blocking
FROM z
"""


def unique_intervals(spark: SparkSession, root: str) -> DataFrame:
    """Error, not blocking: one row per interval after revisions are resolved."""
    fc = market_landed(spark, root).where(
        (F.col("dataset") == "forecast") & (F.col("variable") == DEFAULT_CONFIG.technology))
    return ck.unique_intervals(fc)


UNIQUE_INTERVALS_SQL = """
WITH f AS (
  SELECT zone, valid_time_utc, retrieved_at_utc FROM market_landed
  WHERE dataset = 'forecast' AND variable = 'Wind Offshore'
),
m AS (SELECT * FROM f QUALIFY retrieved_at_utc = max(retrieved_at_utc) OVER (PARTITION BY zone, valid_time_utc)),
z AS (SELECT zone, count(*) AS rows, count(DISTINCT valid_time_utc) AS distinct_intervals FROM m GROUP BY zone)
SELECT zone, 'unique_intervals' AS "check", rows, distinct_intervals, rows = distinct_intervals AS passed,
       'error' AS severity, false AS blocking
FROM z
"""


def forecast_actual_comparable(spark: SparkSession, root: str) -> DataFrame:
    """Blocking: forecast and actual similar in level and strongly correlated."""
    return ck.forecast_actual_comparable(_spine(spark, root, prices=False))


_COMPARE = """
  count(*) FILTER (WHERE a IS NOT NULL AND f IS NOT NULL) AS n_paired,
  avg(a) FILTER (WHERE a IS NOT NULL AND f IS NOT NULL) AS ma,
  avg(f) FILTER (WHERE a IS NOT NULL AND f IS NOT NULL) AS mf,
  covar_samp(a, f) / nullif(stddev_samp(a) FILTER (WHERE a IS NOT NULL AND f IS NOT NULL)
                            * stddev_samp(f) FILTER (WHERE a IS NOT NULL AND f IS NOT NULL), 0) AS correlation
"""

FORECAST_ACTUAL_COMPARABLE_SQL = "WITH " + SETTLEMENT_CTES + """,
c AS (SELECT zone, """ + _COMPARE + """ FROM (SELECT zone, actual_mw AS a, tso_forecast_mw AS f FROM spine) GROUP BY zone),
r AS (SELECT *, CASE WHEN mf <> 0 THEN ma / mf END AS ratio FROM c)
SELECT zone, 'forecast_actual_comparable' AS "check", n_paired, ratio, correlation,
       coalesce(ratio BETWEEN 0.7 AND 1.4 AND correlation >= 0.85, false) AS passed,
       'error' AS severity, true AS blocking
FROM r
"""


def imbalance_pricing_is_dual(spark: SparkSession, root: str) -> DataFrame:
    """Always passes: classifies each zone's imbalance pricing as dual or single."""
    return ck.imbalance_pricing_is_dual(_spine(spark, root))


IMBALANCE_PRICING_IS_DUAL_SQL = "WITH " + SETTLEMENT_CTES + """,
c AS (
  SELECT zone, count(*) FILTER (WHERE price_long IS NOT NULL AND price_short IS NOT NULL) AS priced,
         count(*) FILTER (WHERE price_long IS NOT NULL AND price_short IS NOT NULL
                          AND price_long <> price_short) AS differing
  FROM spine GROUP BY zone
)
SELECT zone, 'imbalance_pricing_is_dual' AS "check", priced, differing,
       CASE WHEN priced = 0 THEN NULL WHEN differing / priced > 0.01 THEN 'dual' ELSE 'single' END AS regime,
       true AS passed, 'warn' AS severity, false AS blocking
FROM c
"""


def cost_measure_is_well_posed(spark: SparkSession, root: str) -> DataFrame:
    """Blocking: neither the TSO nor a zero schedule earns money under the long price."""
    return ck.cost_measure_is_well_posed(settled_frame(spark, root))


COST_MEASURE_IS_WELL_POSED_SQL = "WITH " + SETTLEMENT_CTES + """,
c AS (
  SELECT zone,
         count(*) FILTER (WHERE ok) AS n,
         sum((actual_mw - tso_forecast_mw) * interval_hours * (price_day_ahead - price_long)) FILTER (WHERE ok) AS tso_cost,
         sum(actual_mw * interval_hours * (price_day_ahead - price_long)) FILTER (WHERE ok) AS zero_cost
  FROM (SELECT *, price_day_ahead IS NOT NULL AND price_long IS NOT NULL AND actual_mw IS NOT NULL
                  AND tso_forecast_mw IS NOT NULL AS ok FROM settled)
  GROUP BY zone
)
SELECT zone, 'cost_measure_is_well_posed' AS "check", n, tso_cost, zero_cost,
       coalesce(n = 0 OR (tso_cost >= 0 AND zero_cost >= 0), false) AS passed,
       'error' AS severity, true AS blocking
FROM c
"""


def grid_points_match_zone(spark: SparkSession, root: str) -> DataFrame:
    """Blocking: every weather site within 6 degrees of its zone's centroid."""
    return ck.grid_points_match_zone(grid_sites(spark, root), bidding_zones(spark, root))


GRID_POINTS_MATCH_ZONE_SQL = """
WITH d AS (
  SELECT g.zone, b.zone IS NOT NULL AS known,
         round(sqrt((g.latitude - b.centroid_lat) ** 2 + (g.longitude - b.centroid_lon) ** 2), 2) AS dist
  FROM grid_sites g LEFT JOIN bidding_zones b ON b.zone = g.zone
),
z AS (SELECT zone, count(*) AS n_sites, max(dist) AS max_distance_deg, bool_or(known) AS known_zone FROM d GROUP BY zone)
SELECT zone, 'grid_points_match_zone' AS "check", n_sites, max_distance_deg, known_zone,
       coalesce(NOT known_zone OR max_distance_deg <= 6.0, false) AS passed,
       CASE WHEN known_zone THEN 'error' ELSE 'warn' END AS severity, true AS blocking
FROM z
"""


def no_trivial_schedule_wins(spark: SparkSession, root: str) -> DataFrame:
    """A zero schedule must cost more than both the TSO and persistence."""
    return ck.no_trivial_schedule_wins(schedule_leaderboard(spark, root))


NO_TRIVIAL_SCHEDULE_WINS_SQL = """
WITH lb AS (""" + SCHEDULE_LEADERBOARD_SQL + """),
z AS (
  SELECT zone, max(cost_eur) FILTER (WHERE schedule = 'zero') AS zero_cost,
         max(cost_eur) FILTER (WHERE schedule = 'tso') AS tso_cost,
         max(cost_eur) FILTER (WHERE schedule = 'persistence') AS persistence_cost
  FROM lb GROUP BY zone
)
SELECT zone, 'no_trivial_schedule_wins' AS "check", zero_cost, tso_cost, persistence_cost,
       coalesce(zero_cost > tso_cost AND zero_cost > persistence_cost, false) AS passed,
       'error' AS severity, false AS blocking
FROM z
"""


def scope_scan(spark: SparkSession, root: str) -> DataFrame:
    """For every zone and technology with both a forecast and an actual:
    comparability of level and correlation."""
    landed = market_landed(spark, root).where(F.col("dataset").isin("forecast", "actual"))
    lr = latest_revision(landed, keys=("zone", "dataset", "variable", "valid_time_utc"))
    panel = lr.groupBy("zone", "variable", "valid_time_utc").agg(
        F.max(F.when(F.col("dataset") == "forecast", F.col("value"))).alias("tso_forecast_mw"),
        F.max(F.when(F.col("dataset") == "actual", F.col("value"))).alias("actual_mw"),
    )
    presence = panel.groupBy("zone", "variable").agg(
        (F.count("tso_forecast_mw") > 0).alias("_hf"), (F.count("actual_mw") > 0).alias("_ha"))
    out = ck.comparability(panel, ["zone", "variable"]).join(presence, ["zone", "variable"])
    return out.where(F.col("_hf") & F.col("_ha")).select(
        "zone", F.col("variable").alias("technology"), "n_paired", "ratio", "correlation",
        F.col("_ok").alias("comparable"),
    )


SCOPE_SCAN_SQL = "WITH " + LANDED_CTES + """,
p AS (
  SELECT zone, variable, valid_time_utc,
         max(value) FILTER (WHERE dataset = 'forecast') AS f,
         max(value) FILTER (WHERE dataset = 'actual') AS a
  FROM lr WHERE dataset IN ('forecast', 'actual') GROUP BY ALL
),
c AS (SELECT zone, variable, count(f) AS nf, count(a) AS na, """ + _COMPARE + """ FROM p GROUP BY ALL),
r AS (SELECT *, CASE WHEN mf <> 0 THEN ma / mf END AS ratio FROM c WHERE nf > 0 AND na > 0)
SELECT zone, variable AS technology, n_paired, ratio, correlation,
       coalesce(ratio BETWEEN 0.7 AND 1.4 AND correlation >= 0.85, false) AS comparable
FROM r
"""


def check_results(spark: SparkSession, root: str, mart: DataFrame | None = None) -> DataFrame:
    """Every mart and settlement check in one result with a ``blocked`` flag
    per zone. The checks, the leakage check's mart included, share one
    settled spine, which is materialised once. An intraday ``mart`` already built
    from the same tables may be passed in."""
    settled = settled_frame(spark, root)
    if mart is None:
        mart = forecast_error_mart(market_landed(spark, root), weather_runs(spark, root), grid_sites(spark, root),
                                   bidding_zones(spark, root), "intraday", spine=settled)
    return ck.combine_checks(
        ck.leakage_free_features(mart),
        ck.market_day_length(settled),
        unique_intervals(spark, root),
        ck.forecast_actual_comparable(settled),
        ck.imbalance_pricing_is_dual(settled),
        ck.cost_measure_is_well_posed(settled),
        grid_points_match_zone(spark, root),
    )


def run_quality_checks(spark: SparkSession, root: str, table: str | None = None) -> DataFrame:
    """The check job's result (zone, check, passed, severity, blocking, blocked), as
    the new content of ``table``, by default a fresh one in the shared workspace."""
    return replaced(check_results(spark, root), table or workspace(spark, "quality_checks"))


def _run_checks_sql():
    parts = [
        LEAKAGE_FREE_FEATURES_SQL, MARKET_DAY_LENGTH_SQL, UNIQUE_INTERVALS_SQL,
        FORECAST_ACTUAL_COMPARABLE_SQL, IMBALANCE_PRICING_IS_DUAL_SQL,
        COST_MEASURE_IS_WELL_POSED_SQL, GRID_POINTS_MATCH_ZONE_SQL,
    ]
    ctes = ",\n".join(f"c{i} AS ({p})" for i, p in enumerate(parts))
    union = "\nUNION ALL\n".join(
        f'SELECT zone, "check", passed, severity, blocking FROM c{i}' for i in range(len(parts)))
    return f"""
WITH {ctes},
u AS ({union}),
b AS (SELECT zone, bool_or(blocking AND NOT passed) AS blocked FROM u GROUP BY zone)
SELECT u.zone, u."check", u.passed, u.severity, u.blocking, b.blocked FROM u JOIN b USING (zone)
"""


RUN_QUALITY_CHECKS_SQL = _run_checks_sql()
