"""Test that incremental alert updates avoid a shuffle join on the stored scrapes."""

from tests.support.compare import assert_rows
from tests.support.inputs import make_forecast
from tests.support.writes import capture_write_plans
from yardbook.streaming.forecasts import ForecastMoves


def test_micro_batch_preserves_unaffected_alerts(
    spark, frame, clubs, tmp_path, monkeypatch, set_conf
):
    plans = capture_write_plans(monkeypatch, set_conf)
    job = ForecastMoves(spark, str(tmp_path), clubs)
    first_batch = [
        *(make_forecast("grid", "Al", fpt, n) for n, fpt in enumerate([1.0, 3.996])),
        *(make_forecast("grid", "Bo", fpt, n) for n, fpt in enumerate([1, 3, 5])),
        *(
            make_forecast("grid", "Cy", fpt, n, league_id=2)
            for n, fpt in enumerate([9, 1])
        ),
    ]
    for batch in (first_batch, [make_forecast("grid", "Bo", 1, 1), first_batch[2]]):
        job.apply(job.prepare(frame("forecast_rows", *batch)))
    alerts_df = job.result.read().select("name_key", "fpt_change")
    assert_rows(alerts_df, [("al", 3.0), ("bo", 4.0), ("cy", -8.0)])
    assert plans and not any(
        "SortMergeJoin" in plan or "ExistingRDD" in plan for plan in plans
    )
