"""Tests for incrementally updated tables with late, replayed and interrupted batches."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tests.support.compare import assert_rows
from tests.support.inputs import (
    at,
    make_box_row,
    make_fetch,
    make_forecast,
    make_request,
)
from tests.support.markup import make_grid_page, make_kicker_page
from yardbook.jvm import Storage
from yardbook.plans.crawl.store import PageStore, ingest_files
from yardbook.plans.forecasts.revisions import WeeklySnapshots
from yardbook.plans.pages.incremental import Backfill, PageRefresher
from yardbook.plans.pages.publishing import bypos_job, grid_job
from yardbook.plans.results.records import BoxScoreStore
from yardbook.sources.keyed_table import KeyedTable


@pytest.fixture
def table(spark, tmp_path):
    path = str(tmp_path / "table [1]")
    return KeyedTable(
        spark, path, "id bigint, value int", ["id"], {"block": "id DIV 10"}
    )


def values(spark, start: int, stop: int, value):
    return spark.range(start, stop, numPartitions=2).withColumn("value", F.lit(value))


def read_without_library(table: KeyedTable) -> list[tuple]:
    """Read rows directly from the manifest's Parquet files, as an external reader would."""
    folders = Path(table.path, "manifest.txt").read_text().splitlines()
    files = [
        file
        for folder in folders
        for file in Path(table.path, folder).glob("*.parquet")
    ]
    rows = [row for file in files for row in pq.ParquetFile(file).read().to_pylist()]
    return sorted((row["id"], row["value"]) for row in rows)


def test_replace_overwrites_and_deletes_rows_by_key(spark, table):
    assert_rows(table.read(), [])
    table.replace(values(spark, 0, 3, 1).union(values(spark, 0, 3, 2)))
    old_snapshot = table.read()
    table.replace(values(spark, 0, 1, 3), keys=spark.range(2))
    assert read_without_library(table) == [(0, 3), (2, 1), (2, 2)]
    assert_rows(table.read(), read_without_library(table))
    table.replace(values(spark, 0, 0, 4), keys=spark.range(3))
    assert read_without_library(table) == [] and old_snapshot.count() == 6
    table.replace(values(spark, 0, 1, 5))
    assert read_without_library(table) == [(0, 5)]


def test_failed_or_interrupted_write_leaves_table_unchanged(spark, table, monkeypatch):
    def failing_move(*_):
        raise OSError("stopped")

    table.replace(values(spark, 0, 2, 1))
    failing_expr = F.when(F.col("id") == 1, F.raise_error("lost")).otherwise(2)
    with pytest.raises(PySparkException, match="lost"):
        table.replace(values(spark, 0, 2, failing_expr), spark.range(2))
    with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
        patch.setattr(Storage, "move", failing_move)
        table.replace(values(spark, 0, 2, 3))
    assert read_without_library(table) == [(0, 1), (1, 1)]
    table.replace(values(spark, 1, 2, 4))
    assert read_without_library(table) == [(0, 1), (1, 4)]


def test_only_partitions_with_matching_keys_are_rewritten_or_read(spark, table):
    table.replace(values(spark, 5, 25, 1))
    table.replace(values(spark, 0, 1, 2).union(values(spark, 12, 13, 2)))
    active_partitions = [(1, 0), (1, 2), (2, 0), (2, 1)]
    assert table.folders() == [
        f"batch={batch}/block={block}" for batch, block in active_partitions
    ]
    assert table.unused_folders() == [f"file:{table.path}/data/batch=1/block=1"]
    actual = table.lookup(spark.range(12, 14))
    assert {Path(file).parent.name for file in actual.inputFiles()} == {"block=1"}
    assert_rows(actual, [(12, 2), (13, 1)])


def test_older_or_failed_fetch_does_not_overwrite_page(spark, frame, tmp_path):
    latest, older, failed = (
        make_fetch("single", h, fetched_at=at(t))
        for h, t in [("b", 2), ("a", 1), (None, 3)]
    )
    store = PageStore(spark, str(tmp_path))
    for batch in ([latest, latest], [older, failed, make_fetch("box", None)], [older]):
        store.merge(frame("stored_pages", *batch))
    actual = store.pages.read().select("site", "page_id", "html", "fetch_count")
    assert_rows(actual, [("single", latest["page_id"], "b", 3), ("box", None, None, 1)])


def test_late_original_does_not_overwrite_corrected_values(spark, frame, tmp_path):
    original = make_box_row("al", 1, rec=3, rec_yd=30)
    correction = make_box_row("al", 2, rec=4)
    store = BoxScoreStore(spark, str(tmp_path))
    for batch in ([correction, make_box_row(None)], [original], [correction]):
        store.merge(frame("box_rows", *batch))
    actual = store.rows.read().select("first_scraped_at", "scraped_at", "rec", "rec_yd")
    assert_rows(actual, [(at(1), at(2), 4, None)])


def test_new_snapshot_drops_missing_players_and_preserves_other_leagues(
    spark, frame, tmp_path
):
    snapshots = WeeklySnapshots(spark, str(tmp_path))
    initial_rows = [
        make_forecast("grid", "Al", 1),
        make_forecast("grid", "Bo", 2),
        make_forecast("grid", "Cy", 3, league_id=2),
    ]
    snapshots.store(frame("forecast_rows", *initial_rows), run_no=1)
    for _ in range(2):
        snapshots.store(
            frame("forecast_rows", *[make_forecast("grid", "Al", 4, minutes=5)] * 2),
            run_no=2,
        )
    actual = snapshots.rows.read().select("site", "player_name", "fpt", "run_no")
    assert_rows(actual, [("grid", "Al", 4.0, 2), ("grid", "Cy", 3.0, 1)])


def test_resumed_backfill_skips_completed_weeks(spark, frame, layouts, tmp_path):
    requests = frame(
        "scrape_runs", *(make_request("grid", league_id=league) for league in (1, 2, 3))
    )
    backfill = Backfill(spark, grid_job(layouts), str(tmp_path))
    backfill.run(
        requests,
        frame(
            "stored_pages",
            make_grid_page(layouts, "Al"),
            make_grid_page(layouts, league_id=2),
        ),
        1,
    )
    new_pages = [
        make_grid_page(layouts, "Bo", league_id=league) for league in (1, 2, 3, 4)
    ]
    backfill.run(requests, frame("stored_pages", *new_pages), 2)
    actual = backfill.rows.read().select("league_id", "player_name", "run_no")
    assert_rows(actual, [(1, "Al", 1), (3, "Bo", 2)])


def test_refresh_applies_only_newer_successful_fetches(spark, frame, layouts, tmp_path):
    refresher = PageRefresher(spark, bypos_job(layouts), str(tmp_path))
    refresher.refresh(
        frame(
            "stored_pages", *(make_kicker_page("Al", league_id=n) for n in (1, 2, 3, 4))
        )
    )
    late = [
        make_kicker_page("Newer", league_id=1, fetched_at=at(1)),
        make_kicker_page("Older", league_id=2, fetched_at=at(-1)),
        make_fetch("bypos", None, league_id=3, fetched_at=at(1)),
        make_fetch("bypos", "<h1>Try again later</h1>", league_id=4, fetched_at=at(1)),
    ]
    assert_rows(
        refresher.refresh(frame("stored_pages", *late)).select("league_id"),
        [(1,), (4,)],
    )
    actual = refresher.rows.read().select("league_id", "player_name")
    assert_rows(actual, [(1, "Newer"), (2, "Al"), (3, "Al")])


def test_ingest_files_preserves_content_and_parses_path_metadata(spark, tmp_path):
    html = (
        "\N{BYTE ORDER MARK}<table>é\r\n<td><table></table></table><!-- <table> -->\n"
    )
    (tmp_path / "saved/2021/3").mkdir(parents=True)
    (tmp_path / "saved/2021/3/7_42.html").write_bytes(html.encode())
    (tmp_path / "saved/2021/3/notes.txt").write_text("not a page")
    (tmp_path / "saved/stray.html").write_bytes(b"\xff")
    loaded = ingest_files(spark, str(tmp_path / "saved"), str(tmp_path / "pages"))
    expected = [(42, 7, 2021, 3, len(html.encode()), 2), (None, None, None, None, 1, 0)]
    assert_rows(loaded.drop("html_sha256"), expected)
    stored = spark.read.parquet(str(tmp_path / "pages"))
    assert_rows(stored.filter("page_id = 42").select("html"), [(html,)])
