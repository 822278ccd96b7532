"""Shared DuckDB SQL fragments for the reference queries of the plans.

The reference queries state what each plan returns in plain SQL over the raw
tables (registered as views under their table names). They use windows and
joins where the Spark plans use aggregations, so the two are independent
derivations of the same result. Instants come out as naive UTC timestamps.
"""

# Raw tables with instants as naive UTC, and the latest revision of every
# market interval (newest retrieval, ties to the greater value).
LANDED_CTES = """
ml AS (
  SELECT zone, dataset, variable,
         timezone('UTC', valid_time_utc) AS valid_time_utc, value,
         timezone('UTC', retrieved_at_utc) AS retrieved_at_utc, delivery_date
  FROM market_landed
),
lr AS (
  SELECT * FROM ml
  QUALIFY row_number() OVER (PARTITION BY zone, dataset, variable, valid_time_utc
                             ORDER BY retrieved_at_utc DESC, value DESC) = 1
),
bz AS (SELECT zone, market_tz FROM bidding_zones)
"""

# The settlement frame: Wind Offshore forecast spine with actual, prices,
# interval length, the stand-in candidate (mean of forecast and the actual
# two hours earlier) and both schedules settled.
SETTLEMENT_CTES = LANDED_CTES + """,
fc AS (SELECT zone, valid_time_utc, value AS tso_forecast_mw FROM lr
       WHERE dataset = 'forecast' AND variable = 'Wind Offshore'),
act AS (SELECT zone, valid_time_utc, value AS actual_mw FROM lr
        WHERE dataset = 'actual' AND variable = 'Wind Offshore'),
da AS (SELECT zone, valid_time_utc, value AS price_day_ahead FROM lr
       WHERE dataset = 'day_ahead' AND variable = 'day_ahead_price'),
pl AS (SELECT zone, valid_time_utc, value AS price_long FROM lr
       WHERE dataset = 'imbalance' AND variable = 'Long'),
ps AS (SELECT zone, valid_time_utc, value AS price_short FROM lr
       WHERE dataset = 'imbalance' AND variable = 'Short'),
spine AS (
  SELECT fc.zone, fc.valid_time_utc,
         CAST(timezone(coalesce(bz.market_tz, 'Europe/Brussels'),
                       timezone('UTC', fc.valid_time_utc)) AS DATE) AS delivery_date,
         act.actual_mw, fc.tso_forecast_mw,
         (fc.tso_forecast_mw + a2.actual_mw) / 2 AS candidate_mw,
         a2.actual_mw AS persistence_mw,
         da.price_day_ahead, pl.price_long, ps.price_short,
         coalesce(CAST(epoch_us(lead(fc.valid_time_utc) OVER (PARTITION BY fc.zone ORDER BY fc.valid_time_utc))
                       - epoch_us(fc.valid_time_utc) AS DOUBLE) / 3600000000.0, 0.25) AS interval_hours
  FROM fc
  LEFT JOIN bz ON bz.zone = fc.zone
  LEFT JOIN act ON act.zone = fc.zone AND act.valid_time_utc = fc.valid_time_utc
  LEFT JOIN act a2 ON a2.zone = fc.zone AND a2.valid_time_utc = fc.valid_time_utc - INTERVAL 2 HOUR
  LEFT JOIN da ON da.zone = fc.zone AND da.valid_time_utc = fc.valid_time_utc
  LEFT JOIN pl ON pl.zone = fc.zone AND pl.valid_time_utc = fc.valid_time_utc
  LEFT JOIN ps ON ps.zone = fc.zone AND ps.valid_time_utc = fc.valid_time_utc
),
dev AS (
  SELECT *, actual_mw - tso_forecast_mw AS tdev, actual_mw - candidate_mw AS cdev FROM spine
),
px AS (
  SELECT *,
    CASE WHEN tdev IS NULL THEN NULL WHEN tdev >= 0 THEN price_long ELSE price_short END AS tp,
    CASE WHEN cdev IS NULL THEN NULL WHEN cdev >= 0 THEN price_long ELSE price_short END AS cp
  FROM dev
),
settled AS (
  SELECT zone, valid_time_utc, delivery_date, actual_mw, tso_forecast_mw, candidate_mw,
         price_day_ahead, price_long, price_short, interval_hours,
         tdev * interval_hours AS tso_imbalance_mwh,
         tdev * interval_hours * tp AS tso_settlement_eur,
         tdev * interval_hours * (price_day_ahead - tp) AS tso_cost_eur,
         cdev * interval_hours AS candidate_imbalance_mwh,
         cdev * interval_hours * cp AS candidate_settlement_eur,
         cdev * interval_hours * (price_day_ahead - cp) AS candidate_cost_eur,
         tdev * interval_hours * (price_day_ahead - tp)
           - cdev * interval_hours * (price_day_ahead - cp) AS savings_eur,
         persistence_mw
  FROM px
)
"""

# Freshest legal weather for both horizons: newest retrieval per run (ties to
# the greater value), NULLs dropped, late runs dropped, smallest lead kept.
FRESH_WEATHER_CTES = """
wr AS (
  SELECT w.zone, site, model, variable, lead_days,
         timezone('UTC', valid_time_utc) AS valid_time_utc, value,
         timezone('UTC', retrieved_at_utc) AS retrieved_at_utc,
         valid_time_utc AS vt_tz
  FROM weather_runs w
),
lw AS (
  SELECT * FROM wr
  QUALIFY row_number() OVER (PARTITION BY zone, site, model, variable, lead_days, valid_time_utc
                             ORDER BY retrieved_at_utc DESC, value DESC NULLS LAST) = 1
),
nn AS (
  SELECT lw.*, coalesce(b.market_tz, 'Europe/Brussels') AS tz
  FROM lw LEFT JOIN bidding_zones b ON b.zone = lw.zone
  WHERE value IS NOT NULL
),
hz AS (
  SELECT 'intraday' AS horizon, zone, site, model, variable, valid_time_utc, lead_days, value,
         retrieved_at_utc, valid_time_utc - INTERVAL 1 HOUR AS gate_closure_utc
  FROM nn
  UNION ALL
  SELECT 'day_ahead' AS horizon, zone, site, model, variable, valid_time_utc, lead_days, value,
         retrieved_at_utc,
         timezone('UTC', timezone(tz, CAST(CAST(timezone(tz, vt_tz) AS DATE) - 1 AS TIMESTAMP)
                                      + INTERVAL 18 HOUR)) AS gate_closure_utc
  FROM nn
),
cand AS (
  SELECT *, valid_time_utc - lead_days * INTERVAL 24 HOUR AS issue_time_utc FROM hz
),
fresh AS (
  SELECT * FROM cand WHERE issue_time_utc <= gate_closure_utc
  QUALIFY row_number() OVER (PARTITION BY horizon, zone, site, model, variable, valid_time_utc
                             ORDER BY lead_days) = 1
)
"""

WEATHER_VARIABLE_NAMES = (
    "wind_speed_100m", "wind_direction_100m", "wind_gusts_10m", "temperature_2m", "surface_pressure",
)


def _summary_select():
    parts = []
    for v in WEATHER_VARIABLE_NAMES:
        parts.append(f"avg(pm) FILTER (WHERE variable = '{v}') AS {v}_v")
        parts.append(f"stddev_samp(pm) FILTER (WHERE variable = '{v}') AS {v}_model_sd")
        parts.append(f"max(issued) FILTER (WHERE variable = '{v}') AS {v}_issued")
    return ",\n         ".join(parts)


# Zone weather summary and site wind structure per horizon, zone and hour.
WEATHER_SUMMARY_CTES = FRESH_WEATHER_CTES + """,
per_model AS (
  SELECT horizon, zone, valid_time_utc, model, variable,
         sum(value * weight_mw) / nullif(sum(weight_mw), 0) AS pm,
         max(issue_time_utc) AS issued
  FROM fresh JOIN (SELECT site, weight_mw FROM grid_sites) g USING (site)
  GROUP BY ALL
),
summary AS (
  SELECT horizon, zone, valid_time_utc AS hour_utc,
         """ + _summary_select() + """
  FROM per_model GROUP BY ALL
),
site_no AS (
  SELECT site, row_number() OVER (PARTITION BY zone ORDER BY site) - 1 AS site_no FROM grid_sites
),
per_site AS (
  SELECT horizon, zone, valid_time_utc, site, site_no, avg(value) AS sm
  FROM fresh JOIN site_no USING (site)
  WHERE variable = 'wind_speed_100m'
  GROUP BY ALL
),
structure AS (
  SELECT horizon, zone, valid_time_utc AS hour_utc,
         max(sm) FILTER (WHERE site_no = 0) AS ws_site_0,
         max(sm) FILTER (WHERE site_no = 1) AS ws_site_1,
         max(sm) FILTER (WHERE site_no = 2) AS ws_site_2,
         max(sm) FILTER (WHERE site_no = 3) AS ws_site_3,
         max(sm) FILTER (WHERE site_no = 4) AS ws_site_4,
         stddev_samp(sm) AS ws_site_sd
  FROM per_site GROUP BY ALL
)
"""


def mart_sql(horizon: str) -> str:
    """The point-in-time mart for one horizon."""
    if horizon == "intraday":
        gate = "s.valid_time_utc - INTERVAL 1 HOUR"
    else:
        gate = ("timezone('UTC', timezone(coalesce(b.market_tz, 'Europe/Brussels'), "
                "CAST(s.delivery_date - 1 AS TIMESTAMP) + INTERVAL 18 HOUR))")
    weather_cols = []
    for v in WEATHER_VARIABLE_NAMES:
        weather_cols += [f"w.{v}_v", f"w.{v}_model_sd", f"w.{v}_issued"]
    return "WITH " + SETTLEMENT_CTES + "," + WEATHER_SUMMARY_CTES + f""",
mart AS (
  SELECT s.zone, s.valid_time_utc, s.delivery_date, {gate} AS gate_closure_utc,
         s.tso_forecast_mw, s.actual_mw, s.actual_mw - s.tso_forecast_mw AS tso_error_mw,
         s.price_day_ahead, s.price_long, s.price_short,
         {", ".join(weather_cols)},
         t.ws_site_0, t.ws_site_1, t.ws_site_2, t.ws_site_3, t.ws_site_4, t.ws_site_sd,
         CAST(2 AS INTEGER) AS weather_lead_days
  FROM spine s
  LEFT JOIN bidding_zones b ON b.zone = s.zone
  LEFT JOIN summary w ON w.horizon = '{horizon}' AND w.zone = s.zone
       AND w.hour_utc = date_trunc('hour', s.valid_time_utc)
  LEFT JOIN structure t ON t.horizon = '{horizon}' AND t.zone = s.zone
       AND t.hour_utc = date_trunc('hour', s.valid_time_utc)
)
"""
