"""Tests that streaming results are independent of batching and survive mid-batch failures."""

from itertools import count

import pytest
from pyspark.errors import StreamingQueryException

from tests.support.compare import assert_rows
from tests.support.inputs import at, make_fetch, make_forecast, make_request, write_rows
from tests.support.markup import make_game_page, make_index_page, make_kicker_page
from yardbook.sites.catalog import GRID
from yardbook.sources.keyed_table import KeyedTable
from yardbook.streaming.crawl import FetchHealth, WeekCompleteness
from yardbook.streaming.forecasts import Consensus, ForecastMoves
from yardbook.streaming.job import read_stream
from yardbook.streaming.pages import PageIngest, TeamDefense


@pytest.fixture
def out_dir(tmp_path) -> str:
    return str(tmp_path / "out")


@pytest.fixture
def deliver(spark, tmp_path):
    """Return a helper that writes one file per input table and runs the job until caught up."""
    file_ids = count()

    def run_batch(job, **rows):
        for table, batch in rows.items():
            write_rows(tmp_path / table / f"{next(file_ids)}.parquet", table, batch)
        return job.catch_up(
            *(read_stream(spark, str(tmp_path / table), table) for table in rows)
        )

    return run_batch


@pytest.fixture
def interrupt(deliver, monkeypatch):
    """Like ``deliver``, but the job fails just before committing its result."""

    def run_failing_batch(job, **rows):
        original_replace = KeyedTable.replace

        def failing_replace(table, *args):
            if table is job.result:
                raise OSError("stopped")
            original_replace(table, *args)

        with monkeypatch.context() as patch:
            patch.setattr(KeyedTable, "replace", failing_replace)
            with pytest.raises(StreamingQueryException, match="stopped"):
                deliver(job, **rows)

    return run_failing_batch


def test_ingest_appends_each_fetch_once(spark, layouts, out_dir, deliver, interrupt):
    job = PageIngest(spark, out_dir, layouts)
    valid = make_kicker_page("Al", "Bo")
    faulty = make_fetch("single", "<p>Nothing here")
    interrupt(
        job,
        stored_pages=[
            valid,
            valid,
            faulty,
            make_fetch("grid", None),
            make_index_page(),
        ],
    )
    statuses = deliver(job, stored_pages=[valid, faulty])
    assert_rows(
        statuses.select("status", "row_count"),
        [("sound", 2), ("table", 0), ("failed", 0)],
    )
    assert_rows(
        job.rows.read().selectExpr("page_id", "cells[0]"),
        [(valid["page_id"], name) for name in ("Al", "Bo")],
    )
    assert_rows(
        job.quarantine.read().select("page_id", "html"), [faulty], ["page_id", "html"]
    )


def test_team_defense_requires_index_link_and_applies_corrections(
    spark, layouts, clubs, out_dir, deliver, interrupt
):
    job = TeamDefense(spark, out_dir, layouts, clubs)
    assert_rows(
        deliver(
            job,
            stored_pages=[
                make_game_page(layouts, teams=("KN", "BRG"), fetched_at=at(5))
            ],
        ),
        [],
    )
    interrupt(job, stored_pages=[make_index_page("g", "g"), make_game_page(layouts)])
    assert_rows(
        deliver(job, stored_pages=[]).select("team", "def_rush_yd"),
        [("KN", -3), ("BRG", 81)],
    )
    assert_rows(deliver(job, stored_pages=[make_index_page(fetched_at=at(9))]), [])


def test_fetch_health_counts_late_and_duplicate_rows_once(
    spark, out_dir, deliver, interrupt
):
    job = FetchHealth(spark, out_dir)
    first = make_fetch("box", "é", fetched_at=at(59.9))
    deliver(
        job,
        stored_pages=[
            first,
            first,
            make_fetch("box", None, fetched_at=at(60 * 24 * 400)),
        ],
    )
    interrupt(job, stored_pages=[first, make_fetch("box", "abc")])
    expected = [("box", at(0), 2, 0, 5, 3), ("box", at(60 * 24 * 400), 1, 1, 0, None)]
    assert_rows(deliver(job, stored_pages=[first]), expected)


def test_week_is_complete_until_more_teams_are_requested(spark, out_dir, deliver):
    job = WeekCompleteness(spark, out_dir)
    url_params = {"season": 2021, "season_type": 1, "week_no": 1, "team_no": 0}
    urls = [
        GRID.root + GRID.path.format(pos_code=code, **url_params)
        for code in GRID.pos_codes
    ]
    pages = [
        make_fetch("grid", "", url=url, fetched_at=at(minute))
        for minute, url in enumerate(urls * 2)
    ]

    def run_batch(requests, fetches):
        return deliver(job, scrape_runs=requests, stored_pages=fetches).drop(
            *job.result.key
        )

    assert_rows(run_batch([], pages), [])
    assert_rows(run_batch([make_request("grid", team_count=0)], []), [(0, 0, None)])
    assert_rows(run_batch([make_request("grid", team_count=1)], []), [(9, 9, at(8))])
    assert_rows(
        run_batch([make_request("grid"), make_request("grid", team_count=2)], []),
        [(288, 9, None)],
    )


def test_only_newer_forecasts_update_consensus(
    spark, clubs, out_dir, deliver, interrupt
):
    job = Consensus(spark, out_dir, clubs)
    deliver(
        job,
        forecast_rows=[
            make_forecast("grid", "Al Able", 30, 5),
            make_forecast("paged", "AL ABLE", 10, 5),
        ],
    )
    interrupt(job, forecast_rows=[make_forecast("grid", "al-able", 20, 6, team="KN")])
    actual = deliver(
        job,
        forecast_rows=[
            make_forecast("paged", "Al Able", 99, 1),
            make_forecast("grid", "Al Able", None, 9),
        ],
    )
    assert_rows(
        actual.drop("forecasts"),
        [(1, 2021, 1, "alable", "Kilns", 2, 15.0, 10.0, 20.0, at(6))],
    )


def test_late_scrape_retracts_alert_spanning_its_timestamp(
    spark, clubs, out_dir, deliver, interrupt
):
    job = ForecastMoves(spark, out_dir, clubs)

    def run_batch(*rows):
        return deliver(job, forecast_rows=list(rows)).select(
            "previous_at", "scraped_at", "fpt_change"
        )

    assert_rows(
        run_batch(
            make_forecast("grid", "Al", 1.1, 0), make_forecast("grid", "Al", 4.1, 9)
        ),
        [(at(0), at(9), 3.0)],
    )
    interrupt(job, forecast_rows=[make_forecast("grid", "Al", 2.5, 4)])
    assert_rows(run_batch(), [])
    assert_rows(
        run_batch(make_forecast("grid", "Al", 8.1, 4)),
        [(at(0), at(4), 7.0), (at(4), at(9), -4.0)],
    )
