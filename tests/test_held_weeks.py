"""Test that the HOLD_WEEK policy does not create a second copy of the parsed pages."""

from tests.support.markup import make_kicker_page
from tests.test_plans import get_physical_plan
from tests.test_publishing import make_error_page, names
from yardbook.plans.pages.publishing import OnFault, bypos_job, publish


def test_valid_weeks_are_selected_without_shuffling_parsed_pages(
    frame, layouts, tmp_path, set_conf
):
    set_conf({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    pages = [
        make_kicker_page("Cy"),
        make_error_page("bypos", url="other"),
        make_kicker_page("Di", league_id=2),
    ]
    fetches_df = frame("stored_pages", *pages)
    published = publish(
        fetches_df, [bypos_job(layouts)], str(tmp_path), OnFault.HOLD_WEEK
    )
    plan = get_physical_plan(published.rows["bypos"])
    assert names(tmp_path / "bypos") == [(1, 2, "Di")]
    assert "LeftAnti, BuildRight" in plan and "Exchange hashpartitioning" not in plan
