"""The lake's values with the time span in which each was the known one.

The append-only lake answers "what was known then?" by aggregating every
retrieval again. The history answers it with a filter: an interval's retrievals
are cut into spans in which its known value stays the same.

A span keeps the stamps of its retrievals. They and the span's value hold all
that later retrievals can change, so a history takes in new ones, however late
they come, without going back to the lake.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wattlake.operators.revisions import SERIES_KEYS

HISTORY_COLUMNS = [*SERIES_KEYS, "value", "known_from", "known_until", "retrieved"]


def value_history(landed: DataFrame) -> DataFrame:
    """One row per interval and unbroken span of one known value, with the stamps
    of its retrievals in ``retrieved``. ``known_until`` is NULL for current values.

    Of one retrieval's rows the greatest value counts, as in ``latest_revision``;
    repeated rows and row order don't matter. All steps share one shuffle by
    interval, whose groups are as small as an interval has retrievals.
    """
    keys = list(SERIES_KEYS)
    in_order = Window.partitionBy(*keys).orderBy("retrieved_at_utc")
    known = (landed.select(*keys, "value", "retrieved_at_utc").repartition(*keys)
             .groupBy(*keys, "retrieved_at_utc").agg(F.max("value").alias("value")))
    same = F.lag("value").over(in_order).eqNullSafe(F.col("value")) & (F.row_number().over(in_order) > 1)
    spans = (known.withColumn("_new", ~same).withColumn("_span", F.count_if("_new").over(in_order))
             .groupBy(*keys, "_span").agg(F.max("value").alias("value"), F.min("retrieved_at_utc").alias("known_from"),
                                          F.sort_array(F.collect_list("retrieved_at_utc")).alias("retrieved")))
    until = F.lead("known_from").over(Window.partitionBy(*keys).orderBy("known_from"))
    return spans.withColumn("known_until", until).select(*HISTORY_COLUMNS)


def history_retrievals(history: DataFrame) -> DataFrame:
    """The retrievals that a history was built from, one row each."""
    return history.select(*SERIES_KEYS, "value", F.explode("retrieved").alias("retrieved_at_utc"))


def known_at(history: DataFrame, instant) -> DataFrame:
    """The intervals and values known at ``instant``: a filter, no aggregation."""
    at = F.lit(instant).cast("timestamp")
    return history.where((F.col("known_from") <= at) & (F.col("known_until").isNull() | (F.col("known_until") > at))).select(
        *SERIES_KEYS, "value")
