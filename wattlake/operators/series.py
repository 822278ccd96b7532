"""Row offsets and trailing time frames over long time series, without putting
a whole series into one task.

A window partitioned only by zone sorts the zone's entire history in one
task, and one zone may hold a third of all rows. These helpers partition by
(key, UTC day) instead and carry the few rows that cross a day boundary
through a small per-day summary, so the result equals the plain window while
the work spreads over days.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def _bucket(order_col: str):
    return F.date_trunc("day", F.col(order_col))


def shift_rows(df: DataFrame, keys, order_col: str, cols, offsets: dict[int, list[str]]) -> DataFrame:
    """Add the values of ``cols`` from rows at other positions in ``order_col``
    order within each key: an offset of 2 is two rows earlier (like ``lag``), -1
    one row later (like ``lead``). ``offsets`` names the new columns of each.
    Missing neighbours give NULL.

    ``order_col`` must be unique within a key. All offsets share one window and
    one exchange of the rows at the edges of days.
    """
    if not offsets or 0 in offsets:
        raise ValueError("offsets must not be 0")
    keys, reach, day = list(keys), max(map(abs, offsets)), "_wl_bucket"
    within = Window.partitionBy(*keys, day).orderBy(order_col)
    values = F.struct(*[F.col(c).alias(f"c{i}") for i, c in enumerate(cols)])
    place, count = F.col("_wl_rn"), F.col("_wl_cnt")
    data = df.withColumn(day, _bucket(order_col)).withColumns({
        "_wl_rn": F.row_number().over(within),
        "_wl_cnt": F.count(F.lit(1)).over(within.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)),
        **{f"_wl_in{k}": F.lag(values, k).over(within) for k in offsets},
    })

    # Each day that occurs has at least one row, so as many days before and after
    # as the largest offset supply every row that a day's edges can reach.
    row = F.struct(F.col(order_col).alias("o"), values.alias("v"))
    edges = data.where((place <= reach) | (place > count - reach)).groupBy(*keys, day).agg(
        F.sort_array(F.collect_list(F.when(place <= reach, row))).alias("first"),
        F.sort_array(F.collect_list(F.when(place > count - reach, row))).alias("last"))
    days = Window.partitionBy(*keys).orderBy(day)
    carried = edges.select(*keys, day, F.flatten(F.collect_list("last").over(days.rowsBetween(-reach, -1))).alias("_wl_before"),
                           F.flatten(F.collect_list("first").over(days.rowsBetween(1, reach))).alias("_wl_after"))

    def picked(k: int):
        if k > 0:
            inside, rows, at = place > k, F.col("_wl_before"), F.size("_wl_before") - k + place
        else:
            inside, rows, at = place - k <= count, F.col("_wl_after"), (place - k - count).cast("int")
        return F.when(inside, F.col(f"_wl_in{k}")).otherwise(F.when(at >= 1, F.try_element_at(rows, at)["v"]))

    out = data.join(carried, on=[*keys, day], how="left").withColumns({f"_wl_at{k}": picked(k) for k in offsets})
    return out.select(*df.columns, *[F.col(f"_wl_at{k}.c{i}").alias(n) for k, names in offsets.items() for i, n in enumerate(names)])


def trailing_frame_agg(
    df: DataFrame,
    keys,
    time_col: str,
    value_col: str,
    start_seconds: int,
    end_seconds: int,
    prefix: str = "past",
) -> DataFrame:
    """Mean and count of ``value_col`` over rows of the same key whose time lies
    in ``[t - start_seconds, t - end_seconds]`` (both ends included).

    Rows are bucketed by time in buckets of ``start_seconds``; each row also
    joins the next bucket as a source only, so every frame lies inside one
    bucket and each row is copied once.
    """
    if not (start_seconds >= end_seconds >= 0) or start_seconds == 0:
        raise ValueError("need start_seconds >= end_seconds >= 0 and start_seconds > 0")
    keys = list(keys)
    width = start_seconds
    ts = F.unix_seconds(F.col(time_col))
    base = df.withColumn("_tf_s", ts).withColumn("_tf_b", F.floor(F.col("_tf_s") / width))
    native = base.withColumn("_tf_native", F.lit(True))
    copy = base.withColumn("_tf_b", F.col("_tf_b") + 1).withColumn("_tf_native", F.lit(False))
    both = native.unionByName(copy)
    w = (
        Window.partitionBy(*keys, "_tf_b")
        .orderBy("_tf_s")
        .rangeBetween(-start_seconds, -end_seconds)
    )
    out = (
        both.withColumn(f"{prefix}_n", F.count(F.col(value_col)).over(w))
        .withColumn(f"{prefix}_mean", F.avg(F.col(value_col)).over(w))
        .where(F.col("_tf_native"))
        .drop("_tf_s", "_tf_b", "_tf_native")
    )
    return out
