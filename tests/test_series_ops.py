"""Day-bucketed row shifts and trailing frames equal their plain-window forms."""

import datetime as dt
import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from wattlake.operators.series import shift_rows, trailing_frame_agg


def _rows(seed=7):
    rnd = random.Random(seed)
    out = []
    t0 = dt.datetime(2025, 3, 29, 20, 0)
    for zone in ("A", "B", "C"):
        t = t0
        for _ in range(rnd.randint(1, 160)):
            # irregular steps: quarter-hours, gaps of hours and of several days
            t += dt.timedelta(minutes=rnd.choice([15, 15, 15, 60, 180, 60 * 30, 60 * 24 * 3]))
            v = None if rnd.random() < 0.1 else float(rnd.randint(-50, 50))
            out.append((zone, t, v))
    out.append(("D", t0, 1.0))  # a zone with a single row
    return out


@pytest.fixture(scope="module")
def series(spark):
    return spark.createDataFrame(_rows(), "zone string, t timestamp, v double")


@pytest.mark.parametrize("offset", [1, 2, 3, -1, -3])
def test_shift_rows_equals_lag_and_lead(spark, series, offset):
    got = shift_rows(series, ["zone"], "t", ["v", "t"], {offset: ["sv", "st"]})
    w = Window.partitionBy("zone").orderBy("t")
    fn = F.lag if offset > 0 else F.lead
    want = series.withColumn("sv", fn("v", abs(offset)).over(w)).withColumn("st", fn("t", abs(offset)).over(w))
    g = sorted(got.collect(), key=lambda r: (r.zone, r.t))
    e = sorted(want.collect(), key=lambda r: (r.zone, r.t))
    assert [tuple(r) for r in g] == [tuple(r) for r in e]


def test_several_offsets_at_once(spark, series):
    offsets = {3: ["before3"], 1: ["before1"], -1: ["after1"], -3: ["after3"]}
    got = shift_rows(series, ["zone"], "t", ["v"], offsets)
    w = Window.partitionBy("zone").orderBy("t")
    want = series.withColumns({names[0]: F.lag("v", k).over(w) for k, names in offsets.items()})
    assert sorted(map(str, got.collect())) == sorted(map(str, want.collect()))


def test_trailing_frame_equals_range_window(spark, series):
    got = trailing_frame_agg(series, ["zone"], "t", "v", 168 * 3600, 2 * 3600, prefix="p")
    w = (Window.partitionBy("zone").orderBy(F.unix_seconds("t"))
         .rangeBetween(-168 * 3600, -2 * 3600))
    want = series.withColumn("p_n", F.count("v").over(w)).withColumn("p_mean", F.avg("v").over(w))
    g = {(r.zone, r.t): (r.p_n, r.p_mean) for r in got.collect()}
    e = {(r.zone, r.t): (r.p_n, r.p_mean) for r in want.collect()}
    assert g.keys() == e.keys()
    for k in g:
        assert g[k][0] == e[k][0]
        if e[k][1] is None:
            assert g[k][1] is None
        else:
            assert g[k][1] == pytest.approx(e[k][1])
