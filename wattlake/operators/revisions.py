"""Resolving the append-only lake: latest revision, point-in-time views and
side-by-side series.

The lake keeps every retrieval of every interval. The newest retrieval wins
(ties go to the greater value). Resolution is a hash aggregation, not a sort:
repeated retrievals collapse in map-side partial aggregates before the
shuffle, and no window has to sort a whole series.
"""

from __future__ import annotations

import functools
import operator
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattlake.functions.market_time import shift_hours

SERIES_KEYS = ("zone", "dataset", "variable", "valid_time_utc")


def latest_revision(
    df: DataFrame,
    keys=SERIES_KEYS,
    retrieved: str = "retrieved_at_utc",
    value: str = "value",
    carry=(),
) -> DataFrame:
    """One row per key with the value of the newest retrieval.

    Two hash aggregations with map-side combining: first per key and
    retrieval (equal retrievals keep the greatest value), then ``max_by``
    over the now unique retrievals. ``carry`` names extra columns taken from
    the winning retrieval. Identical repeated rows count once and row order
    does not matter.
    """
    keys = list(keys)
    per_r = df.groupBy(*keys, retrieved).agg(
        F.max(value).alias(value), *[F.max(c).alias(c) for c in carry])
    return per_r.groupBy(*keys).agg(
        F.max_by(value, retrieved).alias(value),
        F.max(retrieved).alias(retrieved),
        *[F.max_by(c, retrieved).alias(c) for c in carry],
    )


def revision_as_of(df: DataFrame, as_of, keys=SERIES_KEYS, carry=()) -> DataFrame:
    """What the lake knew at ``as_of``: latest revision among retrievals made at
    or before it. ``as_of`` may be a literal or a Column."""
    cut = as_of if isinstance(as_of, Column) else F.lit(as_of).cast("timestamp")
    return latest_revision(df.where(F.col("retrieved_at_utc") <= cut), keys, carry=carry)


@dataclass(frozen=True)
class Series:
    """One market series of the panel: a dataset and variable, optionally
    moved forward in time so that its value lands on a later row, or as it was
    first published instead of its latest revision."""

    name: str
    dataset: str
    variable: str
    shift_hours: float = 0.0
    first_published: bool = False


def market_panel(landed: DataFrame, series, keys=("zone",), time="valid_time_utc") -> DataFrame:
    """Several series side by side, one row per key and instant where any
    series has a row, one column per series.

    Two hash aggregations resolve revisions and pivot at once: per retrieval
    (equal retrievals keep the greatest value), then ``max_by`` over the now
    unique retrievals. Hardly any rows share a retrieval, so rows are dealt out by
    instant first: a scan needs no hash table, and one exchange serves both. A shifted series contributes the value it had
    ``shift_hours`` earlier (an exact timestamp match, never the nearest row);
    for these the resolved rows are copied once per shift, not the retrievals.
    Shifts may add instants at which every series is missing.
    """
    series = list(series)
    is_source = lambda s: (F.col("dataset") == s.dataset) & (F.col("variable") == s.variable)
    wanted = functools.reduce(operator.or_, map(is_source, series))
    per_r = landed.where(wanted).repartition(*keys, time).groupBy(*keys, time, "dataset", "variable", "retrieved_at_utc").agg(
        F.max("value").alias("value"))

    def resolved(s: Series) -> Column:
        pick = F.min_by if s.first_published else F.max_by
        return pick(F.when(is_source(s), F.col("value")), F.when(is_source(s), F.col("retrieved_at_utc"))).alias(s.name)

    # series that differ only in their shift share one resolved column
    source = {s: (s.dataset, s.variable, s.first_published) for s in series}
    lead = {key: s for s, key in reversed(source.items())}
    panel = per_r.groupBy(*keys, time).agg(*map(resolved, lead.values()))
    shifts = sorted({s.shift_hours for s in series})
    if shifts == [0.0]:
        return panel.select(*keys, time, *[F.col(lead[source[s]].name).alias(s.name) for s in series])
    copies = F.array(*[F.struct(F.lit(h).alias("h"), shift_hours(time, h).alias("t")) for h in shifts])
    moved = panel.withColumn("_to", F.explode(copies)).withColumn(time, F.col("_to.t"))
    return moved.groupBy(*keys, time).agg(*[
        F.max(F.when(F.col("_to.h") == s.shift_hours, F.col(lead[source[s]].name))).alias(s.name) for s in series])


def revision_impact(landed: DataFrame, keys=("zone", "dataset", "variable")) -> DataFrame:
    """How much restatements moved values, per series.

    Per interval: first and last value by retrieval (ties to the greater
    value) and whether two or more distinct values were seen. Then per
    series: intervals, distinct retrievals, revised intervals and the mean and
    maximum absolute revision over revised intervals.
    """
    t = "valid_time_utc"
    keys = list(keys)
    per_r = landed.groupBy(*keys, t, "retrieved_at_utc").agg(
        F.max("value").alias("_hi"), F.min("value").alias("_lo"))
    per_interval = per_r.groupBy(*keys, t).agg(
        F.count(F.lit(1)).alias("_retrievals"),
        F.min_by("_hi", "retrieved_at_utc").alias("_first"),
        F.max_by("_hi", "retrieved_at_utc").alias("_last"),
        (F.min("_lo") != F.max("_hi")).alias("_revised"),
    )
    per_interval = per_interval.withColumn("_abs_rev", F.abs(F.col("_last") - F.col("_first")))
    return per_interval.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("intervals"),
        F.sum("_retrievals").cast("bigint").alias("retrievals"),
        F.count_if("_revised").alias("revised"),
        F.avg(F.when(F.col("_revised"), F.col("_abs_rev"))).alias("mean_abs_revision"),
        F.max(F.when(F.col("_revised"), F.col("_abs_rev"))).alias("max_abs_revision"),
    )
