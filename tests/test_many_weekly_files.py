"""Tests for weekly files on mounted storage: executor-only I/O and byte parity across backends."""

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tests.support.compare import assert_rows
from tests.support.inputs import at
from tests.support.markup import make_kicker_page
from tests.test_publishing import (
    EDGE_CASE_NAMES,
    make_error_page,
    list_published_files,
    create_numbered_df,
)
from yardbook.jvm import Storage
from yardbook.plans.pages import publishing
from yardbook.plans.pages.reruns import WeeklyOutput
from yardbook.sources import mounted_files
from yardbook.sources.weekly_csv import WeeklyCsv


def test_update_does_not_move_csv_files_on_driver(
    spark, frame, layouts, tmp_path, monkeypatch
):
    moved_paths, original_move = [], Storage.move
    monkeypatch.setattr(
        Storage,
        "move",
        lambda *args: moved_paths.append(args[-1]) or original_move(*args),
    )
    output = WeeklyOutput(spark, [publishing.bypos_job(layouts)], str(tmp_path))
    initial_pages = [make_kicker_page("Al", league_id=league) for league in (1, 2, 3)]
    new_pages = [make_error_page("bypos", league_id=2, fetched_at=at(1))]
    output.update(frame("stored_pages", *initial_pages))
    output.update(frame("stored_pages", *initial_pages, *new_pages))
    assert_rows(output.totals().select("league_id", "records"), [(1, 1), (3, 1)])
    csv_paths = sorted(tmp_path.glob("files/**/*.csv"))
    assert [len(path.read_text().splitlines()) for path in csv_paths] == [2, 1, 2]
    assert not [path for path in moved_paths if path.endswith(".csv")]


def test_storage_backends_write_identical_bytes_and_round_trip(spark, tmp_path, remote):
    # Extend the edge-case names with synthetic values that also stress CSV encoding.
    values = [*EDGE_CASE_NAMES, '"', "blank\n\nline", "lone\rreturn", "tab\t", None]
    df = create_numbered_df(spark, len(values), F.get(F.lit(values), "id"))
    labels = ['V, "é"', "N"]
    outputs = []
    for name, root in {"mounted": tmp_path, "remote": remote}.items():
        weekly_csv = WeeklyCsv(spark, f"{root}/{name}")
        weekly_csv.write(
            df, df, dict(zip(["value", "id"], labels)), ["id"], len(values)
        )
        outputs.append(
            [
                (week, path.read_bytes())
                for week, path in list_published_files(tmp_path / name)
            ]
        )
        actual = weekly_csv.read_in_order(labels).orderBy("place").collect()
        assert [row[0] for row in actual] == [*values[:-1], "-"]
    assert outputs[0] == outputs[1]


def test_rejects_mismatched_header_and_preserves_unrelated_files(spark, tmp_path):
    weekly_csv = WeeklyCsv(spark, str(tmp_path))
    week_df = create_numbered_df(spark, 1)
    weekly_csv.write(week_df, week_df, {"value": "V"}, ["id"], 1)
    with pytest.raises(PySparkException, match="header differs"):
        weekly_csv.read(["W"]).collect()
    [(_, part_file)] = list_published_files(tmp_path)
    part_file.with_name("notes.txt").write_text("one\ntwo\n")
    weekly_csv.write(create_numbered_df(spark, 0), week_df, {"value": "V"}, ["id"], 0)
    assert [path.read_text() for _, path in list_published_files(tmp_path)] == [
        "one\ntwo\n",
        "V\n",
    ]


def test_move_staged_files_is_idempotent_and_raises_on_missing_file(spark, tmp_path):
    def move_staged_file(target_path: str) -> None:
        moves_df = spark.createDataFrame(
            [(target_path, f"{tmp_path}/draft")], "path string, draft string"
        )
        mounted_files.move_staged_files(moves_df, str(tmp_path))

    (tmp_path / "draft").write_text("new")
    move_staged_file("7/a.csv")
    move_staged_file("7/a.csv")
    assert (tmp_path / "7/a.csv").read_text() == "new"
    with pytest.raises(PySparkException, match="FileNotFoundError"):
        move_staged_file("7/b.csv")
