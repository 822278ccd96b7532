"""Jobs over the append-only market lake: resolving revisions, point-in-time
views, revision statistics, series resolution and the delivery calendar."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattlake.config import DEFAULT_CONFIG
from wattlake.functions.market_time import day_ahead_deadline, hours_between, local_midnight_utc, zone_tz
from wattlake.operators import revisions as rv
from wattlake.operators.history import value_history
from wattlake.operators.mart import price_series
from wattlake.operators.revisions import Series, market_panel
from wattlake.operators.series import shift_rows
from wattlake.plans.oracle_sql import LANDED_CTES
from wattlake.sources.history import read_history, record_retrievals
from wattlake.sources.tables import bidding_zones, market_landed, workspace

# Point in time of the as-of view.
AS_OF_UTC = dt.datetime(2025, 7, 1, tzinfo=dt.timezone.utc)


def latest_revision(spark: SparkSession, root: str) -> DataFrame:
    """Newest retrieval of every market interval and variable; the delivery
    date is the greatest one among the newest retrieval's rows."""
    landed = market_landed(spark, root).withColumn("delivery_date", F.to_date("delivery_date"))
    lr = rv.latest_revision(landed, carry=("delivery_date",))
    return lr.select(
        "zone", "dataset", "variable", "valid_time_utc", "value", "retrieved_at_utc", "delivery_date",
    )


# Value and retrieval come from the newest retrieval (greatest value on a tie);
# delivery_date is the greatest date among that retrieval's rows.
LATEST_REVISION_SQL = "WITH " + LANDED_CTES + """,
newest AS (SELECT zone, dataset, variable, valid_time_utc, max(retrieved_at_utc) AS r FROM ml GROUP BY ALL)
SELECT ml.zone, ml.dataset, ml.variable, ml.valid_time_utc, max(ml.value) AS value,
       max(ml.retrieved_at_utc) AS retrieved_at_utc, max(CAST(ml.delivery_date AS DATE)) AS delivery_date
FROM ml JOIN newest n ON n.zone = ml.zone AND n.dataset = ml.dataset AND n.variable = ml.variable
     AND n.valid_time_utc = ml.valid_time_utc AND n.r = ml.retrieved_at_utc
GROUP BY ml.zone, ml.dataset, ml.variable, ml.valid_time_utc
"""


def revision_as_of(spark: SparkSession, root: str, as_of: dt.datetime = AS_OF_UTC) -> DataFrame:
    """What the lake knew at ``as_of`` (UTC)."""
    lr = rv.revision_as_of(market_landed(spark, root), as_of)
    return lr.select("zone", "dataset", "variable", "valid_time_utc", "value", "retrieved_at_utc")


REVISION_AS_OF_SQL = """
WITH ml AS (
  SELECT zone, dataset, variable, timezone('UTC', valid_time_utc) AS valid_time_utc, value,
         timezone('UTC', retrieved_at_utc) AS retrieved_at_utc
  FROM market_landed
)
SELECT zone, dataset, variable, valid_time_utc, value, retrieved_at_utc FROM ml
WHERE retrieved_at_utc <= TIMESTAMP '2025-07-01 00:00:00'
QUALIFY row_number() OVER (PARTITION BY zone, dataset, variable, valid_time_utc
                           ORDER BY retrieved_at_utc DESC, value DESC) = 1
"""


def market_value_history(spark: SparkSession, root: str, table: str | None = None) -> DataFrame:
    """The lake's values with the span of time in which each was the known one,
    so that any past state is a filter (``operators.history.known_at``).

    The lake's retrievals are taken into the history at ``table``, by default a
    fresh one in the shared workspace. Those that it has already change nothing.
    """
    table = table or workspace(spark, "market_value_history")
    landed = market_landed(spark, root)
    record_retrievals(landed, table)
    history = read_history(spark, table)
    history = value_history(landed) if history is None else history  # a lake without rows
    return history.withColumn("retrievals", F.size("retrieved").cast("long")).drop("retrieved")


# Runs of equal values by the difference of two row numbers.
MARKET_VALUE_HISTORY_SQL = "WITH " + LANDED_CTES + """,
r AS (
  SELECT zone, dataset, variable, valid_time_utc, retrieved_at_utc, max(value) AS value FROM ml GROUP BY ALL
),
runs AS (
  SELECT *, row_number() OVER (PARTITION BY zone, dataset, variable, valid_time_utc ORDER BY retrieved_at_utc)
          - row_number() OVER (PARTITION BY zone, dataset, variable, valid_time_utc, value ORDER BY retrieved_at_utc) AS run
  FROM r
),
spans AS (
  SELECT zone, dataset, variable, valid_time_utc, value, run, min(retrieved_at_utc) AS known_from, count(*) AS retrievals
  FROM runs GROUP BY ALL
)
SELECT zone, dataset, variable, valid_time_utc, value, known_from,
       lead(known_from) OVER (PARTITION BY zone, dataset, variable, valid_time_utc ORDER BY known_from) AS known_until,
       retrievals
FROM spans
"""


def price_pivot(spark: SparkSession, root: str) -> DataFrame:
    """Latest long and short imbalance prices side by side."""
    p = market_panel(market_landed(spark, root), [
        Series("price_long", "imbalance", "Long"),
        Series("price_short", "imbalance", "Short"),
    ])
    return p.select("zone", "valid_time_utc", "price_long", "price_short")


PRICE_PIVOT_SQL = "WITH " + LANDED_CTES + """
SELECT zone, valid_time_utc,
       max(CASE WHEN variable = 'Long' THEN value END) AS price_long,
       max(CASE WHEN variable = 'Short' THEN value END) AS price_short
FROM lr WHERE dataset = 'imbalance' AND variable IN ('Long', 'Short')
GROUP BY zone, valid_time_utc
"""


def common_intervals(spark: SparkSession, root: str) -> DataFrame:
    """Instants where forecast, actual, day-ahead and both imbalance prices all exist."""
    tech = DEFAULT_CONFIG.technology
    series = [Series("fc", "forecast", tech), Series("act", "actual", tech), *price_series()]
    p = market_panel(market_landed(spark, root), series)
    cond = None
    for s in series:
        c = F.col(s.name).isNotNull()
        cond = c if cond is None else cond & c
    return p.where(cond).select("zone", "valid_time_utc")


COMMON_INTERVALS_SQL = "WITH " + LANDED_CTES + """
SELECT zone, valid_time_utc FROM lr
WHERE (dataset, variable) IN (('forecast', 'Wind Offshore'), ('actual', 'Wind Offshore'),
                              ('day_ahead', 'day_ahead_price'), ('imbalance', 'Long'), ('imbalance', 'Short'))
GROUP BY zone, valid_time_utc HAVING count(*) = 5
"""


def approx_distinct_intervals(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct instants per series with a HyperLogLog sketch (1%
    standard error), and the exact row count; one pass, no distinct shuffle."""
    return market_landed(spark, root).groupBy("zone", "dataset", "variable").agg(
        F.approx_count_distinct("valid_time_utc", rsd=0.01).alias("approx_intervals"),
        F.count(F.lit(1)).alias("rows"),
    )


def revision_impact(spark: SparkSession, root: str) -> DataFrame:
    """How much restatements changed landed values per series."""
    return rv.revision_impact(market_landed(spark, root)).select(
        "zone", "dataset", "variable", "intervals", "retrievals", "revised",
        "mean_abs_revision", "max_abs_revision",
    )


REVISION_IMPACT_SQL = """
WITH ml AS (SELECT * FROM market_landed),
per AS (
  SELECT zone, dataset, variable, valid_time_utc,
         arg_min(value, (retrieved_at_utc, -value)) AS first_value,
         arg_max(value, (retrieved_at_utc, value)) AS last_value,
         count(DISTINCT value) AS n_values,
         count(DISTINCT retrieved_at_utc) AS n_retrievals
  FROM ml GROUP BY ALL
)
SELECT zone, dataset, variable, count(*) AS intervals,
       CAST(sum(n_retrievals) AS BIGINT) AS retrievals,
       count(*) FILTER (WHERE n_values >= 2) AS revised,
       avg(abs(last_value - first_value)) FILTER (WHERE n_values >= 2) AS mean_abs_revision,
       max(abs(last_value - first_value)) FILTER (WHERE n_values >= 2) AS max_abs_revision
FROM per GROUP BY zone, dataset, variable
"""


def infer_resolution(spark: SparkSession, root: str) -> DataFrame:
    """Median gap in minutes between consecutive instants of each series.

    Gaps come from a day-bucketed row shift. The median is read from the
    frequency table of gap lengths (few distinct values per series), so no
    group ever holds a whole series.
    """
    keys = ["zone", "dataset", "variable"]
    lr = rv.latest_revision(market_landed(spark, root)).select(*keys, "valid_time_utc")
    prev = shift_rows(lr, keys, "valid_time_utc", ["valid_time_utc"], {1: ["_prev"]})
    gaps = prev.select(*keys, (hours_between("valid_time_utc", "_prev") * 60.0).alias("gap"))
    counts = lr.groupBy(*keys).agg(F.count(F.lit(1)).alias("n_intervals"))
    med = median_from_frequencies(gaps.where(F.col("gap").isNotNull()), keys, "gap", "resolution_min")
    return counts.join(med, on=keys, how="left").select(*keys, "resolution_min", "n_intervals")


def median_from_frequencies(df: DataFrame, keys, value: str, out: str) -> DataFrame:
    """Exact median (mean of the two middle values for an even count) from a
    per-key frequency table of ``value``."""
    from pyspark.sql import Window

    freq = df.groupBy(*keys, value).agg(F.count(F.lit(1)).alias("_c"))
    w = Window.partitionBy(*keys).orderBy(value)
    freq = freq.withColumn("_cum", F.sum("_c").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    freq = freq.withColumn("_n", F.sum("_c").over(Window.partitionBy(*keys)))
    lo_pos = F.floor((F.col("_n") + 1) / 2)
    hi_pos = F.floor(F.col("_n") / 2) + 1
    covers = lambda pos: (F.col("_cum") - F.col("_c") < pos) & (F.col("_cum") >= pos)
    return freq.groupBy(*keys).agg(
        ((F.max(F.when(covers(lo_pos), F.col(value))) + F.max(F.when(covers(hi_pos), F.col(value)))) / 2.0)
        .alias(out)
    )


INFER_RESOLUTION_SQL = "WITH " + LANDED_CTES + """,
g AS (
  SELECT zone, dataset, variable, valid_time_utc,
         (epoch_us(valid_time_utc) - epoch_us(lag(valid_time_utc) OVER (
            PARTITION BY zone, dataset, variable ORDER BY valid_time_utc))) / 60000000.0 AS gap
  FROM lr
)
SELECT zone, dataset, variable, CAST(median(gap) AS DOUBLE) AS resolution_min, count(*) AS n_intervals
FROM g GROUP BY zone, dataset, variable
"""


def delivery_calendar(spark: SparkSession, root: str, first: str = "2025-01-01",
                      last: str = "2025-12-31") -> DataFrame:
    """One row per zone and local delivery day with its UTC window and length."""
    days = bidding_zones(spark, root).select(
        "zone", zone_tz("market_tz").alias("tz"),
        F.explode(F.sequence(F.to_date(F.lit(first)), F.to_date(F.lit(last)))).alias("delivery_date"),
    )
    start = local_midnight_utc("delivery_date", "tz")
    end = local_midnight_utc(F.date_add("delivery_date", 1), "tz")
    return days.select(
        "zone", "delivery_date",
        start.alias("start_utc"), end.alias("end_utc"),
        F.round(hours_between(end, start)).cast("int").alias("hours"),
        day_ahead_deadline("delivery_date", "tz").alias("day_ahead_deadline_utc"),
    )


DELIVERY_CALENDAR_SQL = """
WITH d AS (
  SELECT zone, market_tz AS tz, CAST(day AS DATE) AS delivery_date
  FROM bidding_zones, range(DATE '2025-01-01', DATE '2026-01-01', INTERVAL 1 DAY) t(day)
),
w AS (
  SELECT zone, delivery_date,
         timezone('UTC', timezone(tz, CAST(delivery_date AS TIMESTAMP))) AS start_utc,
         timezone('UTC', timezone(tz, CAST(delivery_date + 1 AS TIMESTAMP))) AS end_utc,
         timezone('UTC', timezone(tz, CAST(delivery_date - 1 AS TIMESTAMP) + INTERVAL 18 HOUR)) AS day_ahead_deadline_utc
  FROM d
)
SELECT zone, delivery_date, start_utc, end_utc,
       CAST(date_diff('minute', start_utc, end_utc) / 60 AS INTEGER) AS hours,
       day_ahead_deadline_utc
FROM w
"""
