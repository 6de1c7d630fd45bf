"""Check that selecting the latest forecasts never sorts an entire input split."""

from pathlib import Path

from tests.support.compare import assert_rows
from tests.support.inputs import make_forecast
from tests.test_plans import get_physical_plan
from yardbook.plans.forecasts import agreement, consensus, usable


def test_partition_count_scales_with_input_size(spark, make_tables, monkeypatch):
    data_dir = make_tables(
        forecast_rows=[make_forecast("grid", "Al", n, n) for n in range(3)]
    )
    input_files = usable.read_valid_forecasts(spark, data_dir).inputFiles()
    input_bytes = sum(Path.from_uri(file).stat().st_size for file in input_files)
    monkeypatch.setattr(usable, "_STORED_BYTES_PER_TASK", input_bytes // 11)
    result_df = consensus.consensus_projections(spark, data_dir)
    plan = get_physical_plan(result_df)
    assert plan.count("Exchange") == 1 and ", 11), REPARTITION_BY_NUM" in plan
    assert "Sort" not in plan.rpartition("Exchange")[2]
    assert_rows(result_df.select("name_key", "fpt_mean"), [("al", 2.0)])


def test_scoring_rules_do_not_sort_forecasts_before_shuffle(spark, make_tables):
    data_dir = make_tables(
        forecast_rows=[make_forecast("grid", "Al", n, n) for n in range(3)]
    )
    result_df = agreement.site_scoring_rules(spark, data_dir)
    assert "Sort" not in get_physical_plan(result_df).rpartition("Exchange")[2]
    assert_rows(result_df.select("site", "forecast_count"), [("grid", 1)])
