"""Tests that snapshots are replaced without a shuffle join on the stored rows."""

import pytest

from tests.support.compare import assert_rows
from tests.support.inputs import make_forecast
from tests.support.writes import capture_write_plans
from yardbook.operators import key_sets
from yardbook.plans.forecasts.revisions import WeeklySnapshots


@pytest.mark.parametrize("broadcast_keys", [100, 1])
def test_rerun_removes_only_exact_duplicates(
    spark, frame, tmp_path, monkeypatch, set_conf, broadcast_keys
):
    monkeypatch.setattr(key_sets, "MAX_BROADCAST_KEYS", broadcast_keys)
    plans = capture_write_plans(monkeypatch, set_conf)
    snapshots = WeeklySnapshots(spark, str(tmp_path))
    first = [make_forecast("grid", "Al", 1, league_id=league) for league in (1, 2, 3)]
    later = [make_forecast("grid", "Bo", 2, 5, league_id=league) for league in (1, 2)]
    snapshots.store(frame("forecast_rows", *first), 1)
    snapshots.store(
        frame("forecast_rows", *later, later[0], later[1] | {"fpt": 3.0}), 2
    )
    actual = snapshots.rows.read().select("league_id", "fpt", "run_no")
    assert_rows(actual, [(1, 2.0, 2), (2, 2.0, 2), (2, 3.0, 2), (3, 1.0, 1)])
    assert plans and not any(
        "SortMergeJoin" in plan or "ExistingRDD" in plan for plan in plans
    )
