"""Invariants the jobs must satisfy whatever the data."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from wattlake.operators.revisions import latest_revision, revision_as_of
from wattlake.plans import costs, lake
from wattlake.sources.tables import market_landed


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_latest_revision_ignores_order_and_repeats(spark):
    rnd = random.Random(5)
    t0 = dt.datetime(2025, 1, 1)
    rows = []
    for i in range(300):
        # made-up retrievals with ties in time, equal values and NULL-free values
        rows.append(("Z", "forecast", "Wind Offshore", t0 + dt.timedelta(minutes=15 * rnd.randint(0, 20)),
                     float(rnd.randint(0, 5)), t0 + dt.timedelta(hours=rnd.randint(0, 3)), "2025-01-01"))
    schema = "zone string, dataset string, variable string, valid_time_utc timestamp, value double, " \
             "retrieved_at_utc timestamp, delivery_date string"
    base = spark.createDataFrame(rows, schema)
    shuffled = spark.createDataFrame(rnd.sample(rows, len(rows)) + rows[:50], schema).repartition(7)
    assert _rows(latest_revision(base)) == _rows(latest_revision(shuffled))


def test_as_of_after_every_retrieval_equals_latest(spark, root):
    landed = market_landed(spark, root)
    late = dt.datetime(2100, 1, 1)
    assert _rows(revision_as_of(landed, late)) == _rows(latest_revision(landed))


def test_cost_terms_sum_to_total(spark, root):
    for r in costs.cost_decomposition(spark, root).collect():
        assert r.bias_term_eur + r.covariance_term_eur == pytest.approx(r.total_cost_eur, rel=1e-6, abs=1e-3)


def test_common_intervals_are_in_every_series(spark, root):
    common = lake.common_intervals(spark, root)
    pivot = lake.price_pivot(spark, root)
    missing = common.join(pivot.where(F.col("price_long").isNotNull() & F.col("price_short").isNotNull()),
                          ["zone", "valid_time_utc"], "left_anti").count()
    assert common.count() > 0 and missing == 0
