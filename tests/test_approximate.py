"""Approximate monitoring queries checked against their stated error bounds."""

import numpy as np

from compare import duckdb_result
from wattlake.plans import explore, lake


def test_approx_distinct_intervals_within_five_percent(spark, root):
    got = lake.approx_distinct_intervals(spark, root).toPandas()
    exact = duckdb_result(root, """
        SELECT zone, dataset, variable, count(DISTINCT valid_time_utc) AS exact, count(*) AS rows
        FROM market_landed GROUP BY ALL""")
    m = got.merge(exact, on=["zone", "dataset", "variable"], suffixes=("", "_x"))
    assert len(m) == len(exact) == len(got)
    assert (m["rows"] == m["rows_x"]).all()
    rel = (m["approx_intervals"] - m["exact"]).abs() / m["exact"]
    assert rel.max() <= 0.05


def test_approx_price_quantiles_rank_error(spark, root):
    got = explore.approx_price_quantiles(spark, root).toPandas()
    vals = duckdb_result(root, """
        SELECT zone, variable, value FROM market_landed
        WHERE (dataset = 'day_ahead' AND variable = 'day_ahead_price')
           OR (dataset = 'imbalance' AND variable IN ('Long', 'Short'))
        QUALIFY row_number() OVER (PARTITION BY zone, dataset, variable, valid_time_utc
                                   ORDER BY retrieved_at_utc DESC, value DESC) = 1""")
    groups = {k: np.sort(g["value"].to_numpy()) for k, g in vals.groupby(["zone", "variable"])}
    assert len(groups) == len(got)
    for rec in got.itertuples():
        v = groups[(rec.zone, rec.variable)]
        n = len(v)
        assert rec.n == n
        for q, est in ((0.01, rec.p01), (0.5, rec.p50), (0.99, rec.p99)):
            # ranks (1-based) at which the estimate occurs in the sorted input
            lo = np.searchsorted(v, est, side="left") + 1
            hi = np.searchsorted(v, est, side="right")
            assert hi >= lo, "estimate is not an input value"
            target = q * n
            dist = 0 if lo <= target <= hi else min(abs(lo - target), abs(hi - target))
            assert dist <= 0.01 * n + 1
