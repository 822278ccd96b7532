"""The daily job lands each row once."""

from wattlake.plans.refresh import daily_refresh


def test_second_run_lands_nothing(spark, root, tmp_path):
    additions = str(tmp_path / "additions")
    first, second = (daily_refresh(spark, root, additions).toPandas().sort_values(["zone", "delivery_date"]) for _ in range(2))
    assert first["new_rows"].sum() > 0 == second["new_rows"].sum()
    assert (first["priced_after"] >= first["priced_before"].fillna(0)).all()
    assert second["priced_before"].tolist() == second["priced_after"].tolist() == first["priced_after"].tolist()
