"""The history of known values and the outage hours, on small made-up tables."""

import datetime as dt
import random
from wattlake.operators.history import known_at, value_history
from wattlake.operators.revisions import latest_revision, revision_as_of
from wattlake.sources.history import read_history, record_retrievals

START = dt.datetime(2025, 3, 1, 22)


def retrievals(spark):
    """Three days of intervals whose few values change and return; some rows repeat and some stamps tie."""
    rnd = random.Random(4)
    rows = [("NB", "actual", rnd.choice("ab"), START + dt.timedelta(hours=rnd.randrange(40)), float(rnd.randrange(3)),
             START + dt.timedelta(days=9, hours=rnd.randrange(12))) for _ in range(900)]
    return spark.createDataFrame(rows + rows[:50], "zone string, dataset string, variable string, valid_time_utc timestamp, "
                                                   "value double, retrieved_at_utc timestamp")


def as_set(df):
    return {tuple(map(str, r)) for r in df.collect()}


def test_any_past_state_is_a_filter(spark):
    landed = retrievals(spark)
    history = value_history(landed).cache()
    for hours in (-1, 0, 3, 7, 11, 99):
        at = START + dt.timedelta(days=9, hours=hours)
        assert as_set(known_at(history, at)) == as_set(revision_as_of(landed, at).drop("retrieved_at_utc"))
    current = history.where("known_until IS NULL").select("zone", "dataset", "variable", "valid_time_utc", "value")
    assert as_set(current) == as_set(latest_revision(landed).drop("retrieved_at_utc"))


def test_history_grows_in_any_order(spark, tmp_path):
    landed, table = retrievals(spark).cache(), str(tmp_path / "history")
    late = landed.where("hour(retrieved_at_utc) % 2 = 0")
    for batch in (late, landed.where("value = 0"), landed.limit(0), landed, late):
        record_retrievals(batch, table)
    assert as_set(read_history(spark, table)) == as_set(value_history(landed))
