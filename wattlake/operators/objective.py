"""Cost-aware objectives derived from realised prices.

Under dual imbalance pricing a long error costs ``max(da - long, 0)`` per MWh
and a short error ``max(short - da, 0)``. The schedule that minimises the
expected cost is the ``tau = c_long / (c_long + c_short)`` quantile of the
outturn distribution. Cost weights make expensive intervals count more when
fitting a model.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattlake.config import DEFAULT_CONFIG, MarketConfig

DA, LONG, SHORT = "price_day_ahead", "price_long", "price_short"


def all_prices() -> Column:
    return F.col(DA).isNotNull() & F.col(LONG).isNotNull() & F.col(SHORT).isNotNull()


def long_cost() -> Column:
    return F.greatest(F.col(DA) - F.col(LONG), F.lit(0.0))


def short_cost() -> Column:
    return F.greatest(F.col(SHORT) - F.col(DA), F.lit(0.0))


def _finite(c: Column) -> Column:
    return c.isNotNull() & ~F.isnan(c) & (F.abs(c) != F.lit(float("inf")))


def tau_aggregates(priced: Column | None = None):
    """Aggregate expressions for the cost-optimal quantile over priced rows."""
    p = all_prices() if priced is None else priced
    return [
        F.count_if(p).alias("n_priced"),
        F.avg(F.when(p, long_cost())).alias("c_long"),
        F.avg(F.when(p, short_cost())).alias("c_short"),
        F.bool_or(F.when(p, F.col(LONG) != F.col(SHORT))).alias("_dual"),
    ]


def clamped_tau(cfg: MarketConfig = DEFAULT_CONFIG) -> Column:
    """tau from ``c_long``, ``c_short`` and ``_dual``, clamped to the bounds;
    NULL without priced rows, under single pricing, or when the total cost is
    zero or not finite."""
    lo, hi = cfg.tau_bounds
    total = F.col("c_long") + F.col("c_short")
    raw = F.try_divide(F.col("c_long"), total)
    ok = (F.col("n_priced") > 0) & F.coalesce(F.col("_dual"), F.lit(False)) & _finite(total) & (total != 0)
    return F.when(ok, F.least(F.greatest(raw, F.lit(lo)), F.lit(hi)))


def cost_optimal_tau(df: DataFrame, keys=("zone",), cfg: MarketConfig = DEFAULT_CONFIG) -> DataFrame:
    out = df.groupBy(*keys).agg(*tau_aggregates())
    return out.select(*keys, "n_priced", "c_long", "c_short", clamped_tau(cfg).alias("tau"))


def cost_weights(df: DataFrame, keys=("zone",), cfg: MarketConfig = DEFAULT_CONFIG) -> DataFrame:
    """Per-row weight ``max(w / mean(w), floor)`` with ``w`` the long-price
    spread winsorised at its exact (interpolated) ``weight_clip_quantile``
    and missing spreads filled with the median; 1.0 for a key without any
    spread or with a zero mean. The quantile groups are one zone's resolved
    intervals, bounded by the calendar rather than by the lake's size."""
    keys = list(keys)
    s = F.abs(F.col(DA) - F.col(LONG))
    rows = df.withColumn("_s", s)
    stats = rows.groupBy(*keys).agg(
        F.percentile("_s", F.lit(cfg.weight_clip_quantile)).alias("_cap"),
        F.median("_s").alias("_med"),
    )
    rows = rows.join(stats, on=keys, how="left").withColumn(
        "_w", F.when(F.col("_s").isNull(), F.col("_med")).otherwise(F.least(F.col("_s"), F.col("_cap")))
    )
    means = rows.groupBy(*keys).agg(F.avg("_w").alias("_mean"))
    rows = rows.join(means, on=keys, how="left")
    weight = F.when(
        F.col("_cap").isNull() | F.col("_mean").isNull() | (F.col("_mean") == 0), F.lit(1.0)
    ).otherwise(F.greatest(F.col("_w") / F.col("_mean"), F.lit(cfg.weight_floor)))
    if not cfg.cost_weighting:
        weight = F.lit(1.0)
    return rows.withColumn("weight", weight).drop("_s", "_cap", "_med", "_w", "_mean")


def asymmetry(df: DataFrame, keys) -> DataFrame:
    """Expected cost of being long versus short on rows with all three prices,
    the unclamped tau and a reading of which side is punished."""
    p = all_prices()
    out = df.where(p).groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(long_cost()).alias("c_long"),
        F.avg(short_cost()).alias("c_short"),
    )
    return with_asymmetry_reading(out)


def with_asymmetry_reading(df: DataFrame) -> DataFrame:
    cl, cs = F.col("c_long"), F.col("c_short")
    total = cl + cs
    tau = F.when(total != 0, cl / total)
    asym = F.greatest(cl, cs) / F.greatest(F.least(cl, cs), F.lit(1e-9))
    reading = (
        F.when(F.col("tau").isNull(), F.lit(None).cast("string"))
        .when((F.col("tau") >= 0.42) & (F.col("tau") <= 0.58), F.lit("symmetric"))
        .when(F.col("tau") < 0.42, F.lit("SHORT punished"))
        .otherwise(F.lit("LONG punished"))
    )
    return df.withColumn("tau", tau).withColumn("asym", asym).withColumn("reading", reading)
