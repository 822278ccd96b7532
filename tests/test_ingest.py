"""Ingestion behaviour: payload decoding edge cases and idempotent landing."""

import datetime as dt
import json
import os
import tempfile

import pytest
from wattlake.sources.lake import read_current
from wattlake.sources.tables import read_table

SCHEMA = ("payload_id bigint, zone string, site string, requested_models array<string>, "
          "retrieved_at_utc timestamp, body string")


def _payloads(spark):
    # Bodies are made up for the test: one-model bare arrays, model-suffixed
    # arrays with a null and a non-number, an error response, a body with only
    # times, and an array of an unknown variable.
    t = ["2025-01-01T00:00", "2025-01-01T01:00"]
    r = dt.datetime(2025, 1, 3)
    bodies = [
        (1, ["m1"], {"hourly": {"time": t, "wind_speed_100m_previous_day1": [5.5, None]}}),
        (2, ["m1", "m2"], {"hourly": {"time": t,
                                      "wind_speed_100m_previous_day2_m2": [7, "x"],
                                      "wind_speed_100m_previous_day1": [1, 2],
                                      "snow_depth_previous_day1_m1": [1, 1]}}),
        (3, ["m1"], {"error": True, "reason": "quota"}),
        (4, ["m1"], {"hourly": {"time": t}}),
    ]
    rows = [(pid, "Z", "s1", models, r, json.dumps(b)) for pid, models, b in bodies]
    return spark.createDataFrame(rows, SCHEMA)


def test_replace_table_keeps_versions_and_reads_newest(spark):
    from wattlake.sources.lake import read_current, replace_table

    base = tempfile.mkdtemp(prefix="wattlake-table-")
    first = replace_table(spark.createDataFrame([(1,)], "x int"), f"{base}/t")
    second = replace_table(spark.createDataFrame([(2,), (3,)], "x int"), f"{base}/t")
    assert first != second and os.path.isdir(first) and os.path.isdir(second)
    assert sorted(r.x for r in read_current(spark, f"{base}/t").collect()) == [2, 3]


def _tables_with(spark, root, tmp_path, **changed):
    """The tables of ``root``, some of them replaced."""
    for name in os.listdir(root):
        if name.removesuffix(".parquet") not in changed:
            os.symlink(os.path.join(root, name), tmp_path / name)
    for name, df in changed.items():
        df.write.parquet(str(tmp_path / f"{name}.parquet"))
    return str(tmp_path)
