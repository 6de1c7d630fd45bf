"""Compare named weekly exports with the page-by-page reference and literal file contents."""

from operator import itemgetter
from urllib.parse import parse_qs, urlsplit

import pyarrow as pa
import pytest

from tests.support import dom
from tests.support.compare import assert_rows
from tests.support.markup import make_kicker_page, make_single_page
from tests.support.page_by_page import SITES, crawl_of, group_rows
from tests.support.shapes import get_expected_columns
from yardbook.functions.csv_text import join_fields
from yardbook.jvm import Storage
from yardbook.plans.pages import named_files, publishing
from yardbook.plans.pages.named_files import named_weekly_export
from yardbook.sources.plain_files import write_files

CRAWL_ORDER = "qb flex pk td flexidp 0 2 3 4 5 6 7 8 9 10 11".split()
WIDE_JOBS = {
    "bypos": publishing.position_projections,
    "paged": publishing.paged_projections,
    "grid": publishing.grid_projections,
    "box": publishing.weekly_box_scores,
}


def sort_key(row: dict) -> list[tuple]:
    if row["site"] == "box":
        values = [row["pos"], row["player_name"]]
    else:
        query_param = {"paged": "offset", "grid": "team"}.get(row["site"])
        param_value = dom.number(
            parse_qs(urlsplit(row["url"]).query).get(query_param, [None])[0]
        )
        values = [
            CRAWL_ORDER.index(row["pos_code"]),
            param_value,
            row["page_id"],
            row["row_no"],
        ]
    return [(value is None, value) for value in values]


def to_sorted_records(site: str, rows: list[dict]) -> list[list]:
    rows = [row for row in rows if row["playoffs"]] or rows
    if site == "single":
        page = max(rows, key=lambda row: row["page_id"])
        return page["tables"][page["pos_code"]].rows
    columns = get_expected_columns(WIDE_JOBS[site])[5:]
    return [list(map(row.get, columns)) for row in sorted(rows, key=sort_key)]


def test_exported_files_contain_weekly_rows_in_order(spark, data_dir):
    crawl, expected = crawl_of(data_dir), []
    for site in SITES:
        rows = crawl.weekly_rows(site)
        for week_key, week_rows in group_rows(
            rows, itemgetter("league_id", "season", "saved_week")
        ).items():
            records = [
                [None if f in ("", "-") else f for f in r]
                for r in to_sorted_records(site, week_rows)
            ]
            values = [
                field for record in records for field in record if field is not None
            ]
            total = sum(dom.number(v) or 0 if isinstance(v, str) else v for v in values)
            first_fields = [record[0] for record in records]
            expected.append(
                (site, *week_key, len(records), len(values), total, first_fields)
            )
    assert_rows(
        named_weekly_export(spark, data_dir).drop("file_name", "labels"), expected
    )


def test_rerun_overwrites_only_affected_files(spark, make_tables, tmp_path):
    def export(*pages: dict):
        name_templates = {"single": "week{week}-of-{season}.csv"}
        return named_weekly_export(
            spark, make_tables(stored_pages=list(pages)), tmp_path, name_templates
        )

    kicker_page = make_kicker_page("Al", league_id=2)
    kicker_page["html"] = (
        kicker_page["html"]
        .replace(">7.5<", ">0.00000075<")
        .replace(">3<", f">{10**21}<")
    )
    export(kicker_page, make_single_page(["Name"], ["Old"]))
    result_df = export(make_single_page(["Name", "TD"], ['Bo, "B"', ""]))

    files = {
        str(path.relative_to(tmp_path / "files")): path.read_text()
        for path in (tmp_path / "files").rglob("*")
        if path.is_file()
    }
    assert files.pop("1/week1-of-2021.csv") == 'Name,TD\n"Bo, ""B""",-\n'
    header, record = files.pop(
        "2/projections/projections_2021_01_bypos.csv"
    ).splitlines()
    assert not files and header.startswith("Name,Team,Opp,Pos,Pass Comp,")
    assert record.replace(",-", "") == f"Al,KN,@TH,K,0.00000075,1.0,2.0,{10**21}.0"
    metadata_df = result_df.select(
        "site", "league_id", "season", "saved_week", "labels"
    )
    assert_rows(metadata_df, [("single", 1, 2021, 1, ["Name", "TD"])])


def test_only_string_columns_are_checked_for_quoting(
    frame, layouts, tmp_path, monkeypatch
):
    def join_fields_spy(values):
        checked_exprs.append(str(values))
        return join_fields(values)

    checked_exprs = []
    jobs = [publishing.bypos_job(layouts)]
    monkeypatch.setattr(named_files, "join_fields", join_fields_spy)
    fetches_df = frame("stored_pages", make_kicker_page('Al, "A"'))
    (file,) = named_files.export_weeks(fetches_df, jobs, str(tmp_path), {}).collect()
    (record,) = file.records
    assert record.replace(",-", "") == '"Al, ""A""",KN,@TH,K,7.5,1.0,2.0,3.0'
    assert record.count(",") == len(file.header)
    assert "player_name" in "".join(checked_exprs) and "fg_att" not in "".join(
        checked_exprs
    )


def create_lines_df(spark, *rows: tuple[str, str]):
    return spark.createDataFrame(pa.table(list(zip(*rows)), ["path", "text"]))


def test_path_without_scheme_uses_default_filesystem(spark, set_conf, tmp_path, remote):
    set_conf({"fs.defaultFS": remote.removesuffix("/mounted")})
    name = "7/wéek [1] = 100%.csv"
    for last_line in ("old", "new"):
        write_files(
            create_lines_df(spark, (name, last_line), (name, "head")),
            "/mounted/files",
            ["text"],
        )
    assert (tmp_path / "files" / name).read_text() == "head\nnew\n"
    assert [path.name for path in tmp_path.iterdir()] == ["files"]


def test_failed_write_leaves_no_staged_files(spark, set_conf, tmp_path):
    set_conf({"spark.sql.shuffle.partitions": "1"})
    write_files(create_lines_df(spark, ("a.csv", "old")), f"{tmp_path}/files", [])
    with pytest.raises(Exception, match="TASK_WRITE_FAILED|Mkdirs failed"):
        write_files(
            create_lines_df(spark, ("a.csv", "new"), ("z" * 300, "")),
            f"{tmp_path}/files",
            [],
        )
    with pytest.raises(ValueError, match="leads out of its folder"):
        write_files(
            create_lines_df(spark, ("a.csv", "new"), ("../b.csv", "")),
            f"{tmp_path}/files",
            [],
        )
    assert [path.name for path in tmp_path.rglob("*")] == ["files", "a.csv"]
    assert (tmp_path / "files/a.csv").read_text() == "old\n"


def test_rename_overwrites_existing_destination(spark, tmp_path):
    storage = Storage(spark, str(tmp_path))
    for name in ("draft", "name"):
        (tmp_path / name).write_text(name)
    storage._rename_over(
        *(storage._path(f"{tmp_path}/{name}") for name in ("draft", "name"))
    )
    assert {path.name: path.read_text() for path in tmp_path.iterdir()} == {
        "name": "draft"
    }
