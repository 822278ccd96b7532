"""How batches are merged into the latest-revision table."""

import tempfile

from pyspark.sql import functions as F

from wattlake.streaming import ingest as st


def test_latest_table_is_merged_without_sorting_rows(spark, monkeypatch):
    rows = [("NB", "actual", "Solar", 1.0 + i, f"2025-01-0{1 + i % 2}", i) for i in range(4)]
    landed = spark.createDataFrame(rows, "zone string, dataset string, variable string, value double, delivery_date string, i int").select(
        "*", F.timestamp_seconds(F.col("i") % 2).alias("valid_time_utc"), F.timestamp_seconds("i").alias("retrieved_at_utc")).drop("i")
    plans = []

    def noted(*args, **kwargs):
        plans.append(merged := latest_revision(*args, **kwargs))
        return merged

    latest_revision = st.latest_revision
    monkeypatch.setattr(st, "latest_revision", noted)
    target = tempfile.mkdtemp(prefix="wattlake-latest-") + "/latest"
    for _ in range(2):
        st.merge_latest(landed, target)
    assert {(r.delivery_date, r.value) for r in st.read_latest_table(spark, target).collect()} == {("2025-01-01", 3.0), ("2025-01-02", 4.0)}
    assert len(plans) == 2
    for plan in plans:
        steps = [line for line in plan._jdf.queryExecution().executedPlan().toString().splitlines() if "retrieved_at_utc" in line]
        assert any("HashAggregate" in line for line in steps) and not any("SortAggregate" in line for line in steps)
