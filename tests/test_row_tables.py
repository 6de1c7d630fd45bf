"""Tests for building row tables from pages and running downstream analyses on them."""

from collections import Counter
from operator import itemgetter

from tests.support import dom
from tests.support.compare import assert_matches_sql, assert_rows, collect_rows
from tests.support.inputs import at, make_forecast
from tests.support.markup import (
    make_game_page,
    make_index_page,
    make_kicker_page,
    make_single_page,
)
from tests.support.page_by_page import TEXT, crawl_of, group_rows, saved_week, week_of
from yardbook.plans.forecasts.accuracy import approx_outcome_ranges, pregame_forecasts
from yardbook.plans.forecasts.consensus import consensus_projections
from yardbook.plans.pages.row_tables import scraped_box_rows, scraped_forecast_rows

SCRAPE_KEY = itemgetter("league_id", "season", "week_no", "scraped_at")
SINGLE_COLUMNS = (
    """player_name pos team opp fpt pass_yd pass_td rush_yd rush_td rec rec_yd
    rec_td""".split()
)
SINGLE_HEADINGS = (
    "PLAYER,POS,TEAM,GAME INFO,FP,PASSYD,TD,RUSHYD,TD.1,REC,RECYD,TD.2".split(",")
)


def assert_same_values(actual: list[dict], expected: list[dict]) -> None:
    columns = [name for name in actual[0] if name not in ("row_id", "scraped_at")]
    normalized = [row | {"week_no": row["saved_week"]} for row in expected]
    actual_counts, expected_counts = (
        Counter(tuple(map(row.get, columns)) for row in rows)
        for rows in (actual, normalized)
    )
    assert actual_counts == expected_counts and len(
        {row["row_id"] for row in actual}
    ) == len(expected)


def get_latest_scrapes(crawl, site: str) -> set[tuple]:
    weeks = group_rows(
        (page for page in crawl.pages if page["site"] == site), week_of
    ).values()
    latest_pages = (max(pages, key=itemgetter("fetched_at")) for pages in weeks)
    return {
        (p["league_id"], p["season"], saved_week(p), p["fetched_at"])
        for p in latest_pages
    }


def test_converts_projection_pages_to_forecast_rows(spark, data_dir):
    crawl = crawl_of(data_dir)
    rows = [
        row for site in ("bypos", "paged", "grid") for row in crawl.weekly_rows(site)
    ]
    for page in crawl.of("single"):
        _, labels, body = page["tables"][page["pos_code"]]
        headings = [label.split("_")[-1] for label in labels or []]
        if headings[:3] == SINGLE_HEADINGS[:3]:
            headings[3:4] = ["GAME INFO"]
        for cells in body:
            text_by_heading = dict(reversed(list(zip(headings, cells))))
            row = dict(zip(SINGLE_COLUMNS, map(text_by_heading.get, SINGLE_HEADINGS)))
            rows.append(
                page | row | {name: dom.number(row[name]) for name in row.keys() - TEXT}
            )
    actual = collect_rows(scraped_forecast_rows(spark, data_dir))
    assert_same_values(actual, rows)
    for site, site_rows in group_rows(actual, itemgetter("site")).items():
        assert set(map(SCRAPE_KEY, site_rows)) <= get_latest_scrapes(crawl, site)


def test_latest_scrape_contains_all_game_page_rows(spark, data_dir):
    crawl = crawl_of(data_dir)
    expected = [
        row for row in crawl.weekly_rows("box") if row.keys() & {"pass_att", "def_yd"}
    ]
    actual = collect_rows(scraped_box_rows(spark, data_dir))
    latest = get_latest_scrapes(crawl, "box")
    assert_same_values([row for row in actual if SCRAPE_KEY(row) in latest], expected)


def test_single_site_maps_columns_by_label_and_unlabeled_opponent_by_index(
    spark, make_tables
):
    labels = "PLAYER,POS,TEAM,{},SALARY,FP,PASSYD,TD,RUSHYD,TD,REC,RECYD,TD"
    values = ["Al", "QB", "KN", "@TH", "$9", *range(1, 9)]
    pages = [
        make_single_page(labels.format(heading).split(","), values, league_id=league_id)
        for league_id, heading in enumerate(["GAME INFO", ""])
    ]
    actual = scraped_forecast_rows(spark, make_tables(stored_pages=pages)).select(
        SINGLE_COLUMNS
    )
    assert_rows(actual, [("Al", "QB", "KN", "@TH", 1, 2, 3, 4, 5, 6, 7, 8)] * 2)


def test_late_page_does_not_cause_row_id_collisions_across_loads(spark, make_tables):
    early = [
        make_kicker_page("Al", page_id=2**63 - 1),
        make_kicker_page("Cy", league_id=2),
    ]
    late = make_kicker_page("Bo", url="late", fetched_at=at(9))
    loads = [make_tables(stored_pages=pages) for pages in (early, [*early, late])]
    rows = {
        tuple(row)
        for load in loads
        for row in scraped_forecast_rows(spark, load).collect()
    }
    assert len({row[0] for row in rows}) == len(rows) == 4


def test_forecast_fetched_after_first_result_is_not_pregame(
    spark, make_tables, layouts
):
    pages = [make_index_page("early", "late")]
    for game, minutes in [("early", 100), ("early", 200), ("late", 300)]:
        pages.append(make_game_page(layouts, game, fetched_at=at(minutes)))
    results = collect_rows(scraped_box_rows(spark, make_tables(stored_pages=pages)))
    scrapes = Counter((row["game_id"], row["scraped_at"]) for row in results)
    assert scrapes == {
        ("early", at(100)): 2,
        ("early", at(300)): 2,
        ("late", at(300)): 2,
    }

    forecasts = [
        make_forecast("grid", "Al", fpt, minutes)
        for fpt, minutes in [(1.0, 50), (2.0, 150)]
    ]
    pregame = pregame_forecasts(
        spark, make_tables(box_rows=results, forecast_rows=forecasts)
    )
    assert_rows(pregame.select("fpt"), [(1.0,)])


def test_analyses_run_on_scraped_rows(spark, small_dir, make_tables):
    tables = make_tables(
        forecast_rows=collect_rows(scraped_forecast_rows(spark, small_dir)),
        box_rows=collect_rows(scraped_box_rows(spark, small_dir)),
    )
    assert_matches_sql(consensus_projections, spark, tables)
    scored_sites = {
        row["site"] for row in collect_rows(approx_outcome_ranges(spark, tables))
    }
    assert scored_sites == {"single", "bypos", "paged", "grid"}
