"""Tasks are bounded: a larger table gets more of them, not larger ones."""

import tempfile

import pytest
from pyspark.sql import functions as F

from wattlake.operators.revisions import Series, market_panel
from wattlake.operators.weather import latest_run_values
from wattlake.sources import lake, tables


SIZES = ("spark.sql.files.maxPartitionBytes", "spark.sql.adaptive.advisoryPartitionSizeInBytes")


@pytest.fixture
def settings(spark):
    """Restores what ``bound_tasks`` may set in the session that all tests share."""
    names = [*tables.TASK_BYTES, tables.INITIAL_PARTITIONS]
    before = {n: spark.conf.get(n, None) for n in names}
    yield lambda: [spark.conf.get(n, None) for n in (*SIZES, tables.INITIAL_PARTITIONS)]
    for name, value in before.items():
        spark.conf.unset(name) if value is None else spark.conf.set(name, value)


def test_shuffles_get_more_partitions_for_a_larger_table(spark, settings, monkeypatch):
    root = tempfile.mkdtemp(prefix="wattlake-sizes-")
    for name, n in (("small", 10), ("large", 100_000)):
        spark.range(n).select(F.xxhash64("id").alias("h")).write.parquet(f"{root}/{name}.parquet")
    monkeypatch.setattr(tables, "SHUFFLE_BYTES", 10_000)
    spark.conf.set("spark.sql.files.maxPartitionBytes", "128m")
    spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "1m")
    spark.conf.unset(tables.INITIAL_PARTITIONS)
    tables.read_table(spark, root, "small")
    assert settings() == [str(8 * 2**20), "1m", None]
    assert tables.read_table(spark, root, "large").groupBy("h").count().count() == 100_000
    assert int(settings()[2]) >= 80
    found = settings()
    tables.read_table(spark, root, "small")
    assert settings() == found


def test_weather_is_dealt_out_by_its_size_in_a_shuffle(spark, settings, tmp_path):
    rows = spark.range(200_000).selectExpr(
        "'A' AS zone", "'a' AS site", "'m' AS model", "'wind_speed_100m' AS variable", "1 AS lead_days",
        "timestamp_seconds(id * 3600) AS valid_time_utc", "rand(1) AS value", "timestamp_seconds(id) AS retrieved_at_utc")
    rows.coalesce(1).write.parquet(f"{tmp_path}/weather_runs.parquet")
    size = sum(f.stat().st_size for f in (tmp_path / "weather_runs.parquet").glob("*.parquet"))
    spark.conf.unset(tables.INITIAL_PARTITIONS)
    tables.weather_runs(spark, str(tmp_path))
    # a partition holds at most as much as a task may fetch, at 27 bytes a row
    assert int(settings()[2] or 8) >= size // 2**18 > 8


def test_small_files_of_the_lake_share_tasks(spark, settings, tmp_path):
    rows = spark.range(64).selectExpr("'A' AS zone", "cast(date_add(DATE'2025-01-01', cast(id AS int)) AS string) AS delivery_date", "id")
    rows.write.parquet(f"{tmp_path}/days.parquet")
    rows.write.partitionBy(*lake.PARTITIONS).parquet(f"{tmp_path}/lake")
    tables.read_table(spark, str(tmp_path), "days")
    found = lake.read_partitions(spark, f"{tmp_path}/lake", lake.touched_days(rows))
    assert found.count() == 64 and found.rdd.getNumPartitions() <= 8


def test_scans_of_series_hold_no_hash_table(spark, root):
    """Retrievals are dealt out before they are aggregated, not after."""
    panel = market_panel(tables.market_landed(spark, root), [Series("actual", "actual", "Solar")])
    for df in (panel, latest_run_values(tables.weather_runs(spark, root))):
        plan = df._jdf.queryExecution().sparkPlan().toString().splitlines()
        dealt = next(i for i, line in enumerate(plan) if "REPARTITION_BY_COL" in line and not any("Aggregate" in x for x in plan[i:]))
        assert sum("Aggregate" in line for line in plan[:dealt]) >= 2
