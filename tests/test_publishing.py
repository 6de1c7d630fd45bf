"""Tests for the weekly run's output files and how reruns update them."""

import csv
import json
import re
from collections import Counter
from operator import itemgetter
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tests.support.compare import assert_matches_sql, assert_rows
from tests.support.inputs import at, make_box_row, make_fetch, read_rows
from tests.support.markup import (
    make_game_page,
    make_grid_page,
    make_index_page,
    make_kicker_page,
    make_single_page,
)
from tests.support.page_by_page import crawl_of
from yardbook.plans.pages import publishing
from yardbook.plans.pages.publishing import OnFault, publish
from yardbook.plans.pages.quarantine import quarantine_table
from yardbook.plans.pages.reruns import WeeklyOutput
from yardbook.plans.results.records import box_csv_export
from yardbook.sources.weekly_csv import WeeklyCsv

BYPOS_HEADER = (
    "Name,Team,Opp,Pos,Pass Comp,Pass Att,Pass Yd,Pass Td,Pass Int,Rush Att,Rush Yd,Rush Td,FPT,"
    "Rec,Rec Yd,Rec Td,FG Made Total,FG Att,XP Made,XP Att,Def Sack,Def FR,Def Int,Def TD,Def Yd,"
    "Def Pt,Def Tkl,Def Ast,Def FF,Def PD"
)
# Synthetic names that a CSV writer or reader could easily corrupt.
EDGE_CASE_NAMES = [
    ' Al "Ace", Jr. ',
    "two\nlines",
    "cr\r\nlf\r",
    "#hash",
    "back\\slash\\",
    "",
    "-",
    "é",
]


def list_published_files(folder: Path) -> list[tuple[dict, Path]]:
    """Return sorted (league-week partition values, path) pairs for a site's output files."""
    files = [
        (
            {
                name: json.loads(value)
                for name, value in re.findall(r"(\w+)=(\w+)/", str(path))
            },
            path,
        )
        for path in folder.rglob("*")
        if path.is_file() and path.suffix != ".crc"
    ]
    return sorted(files, key=lambda file: (*file[0].values(), file[1]))


def records(folder: Path) -> list[dict]:
    rows = []
    for week, path in list_published_files(folder):
        with path.open(newline="", encoding="utf-8") as file:
            rows += [week | record for record in csv.DictReader(file)]
    return rows


def names(folder: Path) -> list[tuple]:
    return [(r["saved_week"], r["league_id"], r["Name"]) for r in records(folder)]


def make_error_page(site: str, **overrides) -> dict:
    return make_fetch(
        site, "<h1>Try again later</h1>", **{"pos_code": "pk"} | overrides
    )


def test_published_files_match_each_sites_rows(spark, small_dir, tmp_path):
    publishing.all_sites_weekly_run(spark, small_dir, str(tmp_path))
    crawl = crawl_of(small_dir)
    for site, width in {
        "single": None,
        "bypos": 30,
        "paged": 30,
        "grid": 50,
        "box": 70,
    }.items():
        written, expected = records(tmp_path / site), crawl.weekly_rows(site)
        week_key = itemgetter("league_id", "season", "playoffs", "saved_week")
        assert Counter(map(week_key, written)) == Counter(map(week_key, expected))
        assert width is None or {len(record) for record in written} == {4 + width}
    faulty = [page for page in crawl.pages if page["fault"]]
    columns = [*read_rows(small_dir, "stored_pages")[0], "fault"]
    assert_rows(
        quarantine_table(spark, str(tmp_path)).read().drop("detail"), faulty, columns
    )


def test_fixed_layout_is_written_with_exact_header(frame, layouts, tmp_path):
    fetches = frame("stored_pages", make_kicker_page("Al"))
    publish(fetches, [publishing.bypos_job(layouts)], str(tmp_path))
    [(_, path)] = list_published_files(tmp_path / "bypos")
    header, record = path.read_text().splitlines()
    assert header == BYPOS_HEADER
    assert record == "Al,KN,@TH,K" + ",-" * 8 + ",7.5,-,-,-,1.0,2.0,3.0" + ",-" * 11


@pytest.mark.parametrize("site", ["bypos", "single"])
def test_rerun_overwrites_only_affected_league_weeks(
    spark, frame, layouts, tmp_path, site
):
    job = publishing.bypos_job(layouts) if site == "bypos" else publishing.single_job()

    def make_page(*players, **overrides):
        if site == "bypos":
            return make_kicker_page(*players, **overrides)
        return make_single_page(
            ["Name"], *([player] for player in players), **overrides
        )

    def run(*pages):
        publish(frame("stored_pages", *pages), [job], str(tmp_path))
        return (
            quarantine_table(spark, str(tmp_path)).read().select("league_id", "week_no")
        )

    first_quarantine = run(
        make_page("Al", "Bo"),
        make_page("Zed", "Cy", league_id=2),
        make_page("Di", week_no=2),
        make_page("Ed", week_no=3),
        make_error_page(site, league_id=3),
    )
    assert_rows(first_quarantine, [(3, 1)])
    (unchanged_file,) = tmp_path.glob(f"{site}/**/league_id=2/*")
    written_at = unchanged_file.stat().st_mtime_ns
    second_quarantine = run(
        make_page("Flo"),
        make_page("Gus", league_id=3),
        make_error_page(site, week_no=3),
    )
    assert_rows(second_quarantine, [(1, 3)])
    expected = [(1, 1, "Flo"), (1, 2, "Zed"), (1, 2, "Cy"), (1, 3, "Gus"), (2, 1, "Di")]
    assert names(tmp_path / site) == expected
    run(make_page("Hal", week_no=3))
    assert names(tmp_path / site) == [*expected, (3, 1, "Hal")]
    assert unchanged_file.stat().st_mtime_ns == written_at


def create_numbered_df(spark, count: int, value=None):
    week = {"league_id": 1, "season": 2021, "week_no": 1, "playoffs": False}
    df = spark.range(count).withColumns(
        {name: F.lit(literal) for name, literal in week.items()}
    )
    return df.withColumn("value", F.col("id") if value is None else value)


def test_smaller_overwrite_leaves_no_stale_records_in_part_files(
    spark, tmp_path, remote, split_groups
):
    writer = WeeklyCsv(spark, remote)
    for count in (40, 2, 0, 25):
        df = create_numbered_df(spark, count)
        writer.write(df, create_numbered_df(spark, 1), {"value": "Väl"}, ["id"], count)
        assert [int(record["Väl"]) for record in records(tmp_path)] == list(
            range(count)
        )
        assert spark.read.csv(f"{remote}/csv", header=True).count() == count
        assert {
            path.read_text().split()[0] for _, path in list_published_files(tmp_path)
        } == {"Väl"}


def test_failed_rerun_preserves_output_and_removes_staging_files(spark, tmp_path):
    writer = WeeklyCsv(spark, str(tmp_path))
    week = create_numbered_df(spark, 1)
    writer.write(
        create_numbered_df(spark, 1, F.lit(1e-7)), week, {"value": "V"}, ["id"], 1
    )
    failing_expr = F.when(F.col("id") == 8, F.raise_error("lost")).otherwise(1)
    with pytest.raises(PySparkException, match="lost"):
        writer.write(
            create_numbered_df(spark, 9, failing_expr), week, {"value": "V"}, ["id"], 9
        )
    assert [path.read_text() for _, path in list_published_files(tmp_path)] == [
        "V\n0.0000001\n"
    ]
    assert [path.name for path in tmp_path.iterdir()] == ["csv"]


def test_write_reads_input_once(spark, tmp_path):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    df = create_numbered_df(spark, 50)
    writer = WeeklyCsv(spark, str(tmp_path))
    writer.write(df.mapInArrow(count_rows, df.schema), df, {"value": "V"}, ["id"], 50)
    assert rows_read.value == len(records(tmp_path)) == 50


def test_update_reprocesses_only_changed_weeks(spark, frame, layouts, tmp_path, remote):
    output = WeeklyOutput(spark, [publishing.bypos_job(layouts)], remote)
    short_season = {"league_id": 3, "season": 2020}
    first = [
        make_kicker_page("Al"),
        make_kicker_page("Bo", league_id=2),
        make_kicker_page("Cy", playoffs=True, **short_season),
        make_kicker_page("Di", week_no=18, **short_season),
    ]
    later = [
        make_error_page("bypos", league_id=2, fetched_at=at(1)),
        make_kicker_page("Ed", "Flo", week_no=18, fetched_at=at(1), **short_season),
    ]
    output.update(frame("stored_pages", *first))
    weeks = output.update(frame("stored_pages", *first, *later)).drop("site", "season")
    assert_rows(weeks, [(1, 1, False), (2, 1, True), (3, 1, False), (3, 18, True)])
    assert_rows(
        output.update(frame("stored_pages", *first, *later)).filter("rerun"), []
    )

    assert names(tmp_path / "bypos") == [
        (18, 3, "Ed"),
        (18, 3, "Flo"),
        (18, 3, "Cy"),
        (1, 1, "Al"),
    ]
    totals = output.totals().drop("site", "season")
    assert_rows(totals, [(1, 1, 1, 13.5), (3, 1, 1, 13.5), (3, 18, 2, 27.0)])
    files = [
        path.read_text().splitlines()
        for path in sorted(tmp_path.glob("files/**/*.csv"))
    ]
    assert [[line[:2] for line in lines] for lines in files] == [
        ["Na", "Al"],
        ["Na"],
        ["Na", "Cy"],
    ]
    assert_rows(
        quarantine_table(spark, remote).read().select("league_id", "fault"),
        [(2, "table")],
    )


def test_rerun_preserves_records_of_other_leagues(frame, layouts, tmp_path):
    jobs = [publishing.grid_job(layouts)]
    publish(
        frame("stored_pages", make_grid_page(layouts, *EDGE_CASE_NAMES)),
        jobs,
        str(tmp_path),
    )
    before = records(tmp_path / "grid")
    assert [record["Name"] for record in before] == EDGE_CASE_NAMES
    assert (before[0]["Week"], before[0]["FPT"], before[0]["Pass Yd"]) == (
        "1",
        "1.0",
        "-",
    )
    publish(
        frame("stored_pages", make_grid_page(layouts, "Al", league_id=2)),
        jobs,
        str(tmp_path),
    )
    assert records(tmp_path / "grid")[:-1] == before


def test_playoff_and_regular_weeks_do_not_overwrite_each_other(
    frame, layouts, tmp_path
):
    for page in (
        make_kicker_page("Al", week_no=18),
        make_kicker_page("Bo", week_no=1, playoffs=True),
    ):
        fetches = frame("stored_pages", page | {"season": 2020})
        publish(fetches, [publishing.bypos_job(layouts)], str(tmp_path))
    assert names(tmp_path / "bypos") == [(18, 1, "Al"), (18, 1, "Bo")]


def test_single_site_preserves_per_table_columns(frame, tmp_path):
    pages = [
        make_single_page(["Name", "TD", "TD"], ['Al "Ace", Jr.', "N/A", "1,200"]),
        make_single_page(["Name", "Salary, $"], ["#1 Bo", "5\\"], league_id=2),
    ]
    publish(frame("stored_pages", *pages), [publishing.single_job()], str(tmp_path))
    assert [
        path.read_text() for _, path in list_published_files(tmp_path / "single")
    ] == [
        'Name,TD,TD.1\n"Al ""Ace"", Jr.",-,"1,200"\n',
        'Name,"Salary, $"\n"#1 Bo",5\\\n',
    ]


def test_row_order_is_preserved_across_part_files(
    frame, layouts, tmp_path, split_groups
):
    players = [f"Kicker {n}" for n in range(30)]
    fetches = frame("stored_pages", make_kicker_page(*players))
    publish(fetches, [publishing.bypos_job(layouts)], str(tmp_path))
    assert len(list_published_files(tmp_path / "bypos")) > 1
    assert [record["Name"] for record in records(tmp_path / "bypos")] == players


def test_box_scores_are_sorted_by_position_and_name_nulls_last(
    frame, layouts, clubs, tmp_path
):
    tables = {
        "kicking": [("al", 1), ("cy", 1), ("bo", 1)],
        "home_snap_counts": [("cy", "K"), ("bo", "K")],
    }
    fetches = frame(
        "stored_pages", make_index_page("g"), make_game_page(layouts, tables=tables)
    )
    publish(fetches, [publishing.box_job(layouts, clubs)], str(tmp_path))
    actual = [
        (record["Pos"], record["Name"], record["ID"])
        for record in records(tmp_path / "box")
    ]
    defenses = [("DST", "Kilns", "-"), ("DST", "Thimbles", "-")]
    assert actual == [
        *defenses,
        ("K", "Bo", "bo"),
        ("K", "Cy", "cy"),
        ("-", "Al", "al"),
    ]


def test_hold_week_policy_preserves_previous_output(frame, layouts, tmp_path):
    jobs = [publishing.bypos_job(layouts)]
    publish(
        frame(
            "stored_pages", make_kicker_page("Al"), make_kicker_page("Bo", league_id=2)
        ),
        jobs,
        str(tmp_path),
    )
    pages = [
        make_kicker_page("Cy"),
        make_error_page("bypos", url="other"),
        make_kicker_page("Di", league_id=2),
    ]
    publish(frame("stored_pages", *pages), jobs, str(tmp_path), OnFault.HOLD_WEEK)
    assert names(tmp_path / "bypos") == [(1, 1, "Al"), (1, 2, "Di")]


def test_fail_policy_raises_without_writing_csv(frame, layouts, tmp_path):
    fetches = frame(
        "stored_pages", make_kicker_page("Al"), make_error_page("bypos", league_id=2)
    )
    with pytest.raises(
        publishing.FaultyPageError, match="expected one 'table.table.data' but found 0"
    ):
        publish(fetches, [publishing.bypos_job(layouts)], str(tmp_path), OnFault.FAIL)
    assert [path.name for path in tmp_path.iterdir()] == ["quarantine"]


def test_export_round_trips_special_characters(spark, make_tables):
    rows = [
        make_box_row(f"p{n}", player_name=name, rush_yd=n - 1)
        for n, name in enumerate(EDGE_CASE_NAMES)
    ]
    rows += [
        make_box_row("x", player_name="\xa0", pos=None),
        make_box_row("y", player_name=None, pos=" "),
    ]
    assert_matches_sql(box_csv_export, spark, make_tables(box_rows=rows + rows[:1]))


def test_export_writes_standard_header_and_sorted_rows(spark, make_tables, tmp_path):
    rows = [
        make_box_row("al", pos=None),
        make_box_row("cy"),
        make_box_row("bo", pos="WR"),
        make_box_row("ab"),
    ]
    box_csv_export(spark, make_tables(box_rows=rows), str(tmp_path))
    files = [
        path.read_text().splitlines() for _, path in list_published_files(tmp_path)
    ]
    assert {lines[0] for lines in files} == {
        "game_id,Name,ID,Team,Pos,pass_att,pass_yd,pass_td,pass_int,rush_att,rush_yd,rush_td,"
        "rec_tgt,rec,rec_yd,rec_td,def_yd,def_to"
    }
    assert [line[:4] for lines in files for line in lines[1:]] == [
        "g,ab",
        "g,cy",
        "g,bo",
        "g,al",
    ]
