"""Test the legacy CSV import against the standard library's CSV reader."""

import csv
import io
import re
from operator import itemgetter

import pytest

from tests.support import dom
from tests.support.compare import assert_rows
from tests.support.inputs import at, read_rows
from tests.support.page_by_page import TEXT, group_rows
from tests.support.shapes import get_expected_columns
from yardbook.plans.archive.legacy_files import (
    archived_forecast_rows,
    legacy_csv_import,
    legacy_schema_union,
)

PREFIXES = {"single": "projections", "box": "historical"}
# Synthetic, deliberately malformed files: quoting edge cases, stray line endings and truncation.
EDGE_CASE_FILES = {
    "projections_2013_1_single.csv": (
        '\N{BYTE ORDER MARK}"A,1",B,B\r\n\r\n"x ""y""\r\nz", 1 ,-\r\n5\'10",,"1,234"\n'
    ),
    "projections_2013_2_single.csv": 'C,B\n1,2,3\n\n1\n"",1.5\n"a"b,"cut, off',
    "projections_2013_10_single.csv": "D\n",
    "projections/projections_2013_03_bypos.csv": 'Name\n"'
    + 'long ""text"",\n' * 5000
    + '"\n \n',
    "historical_2014_1_box.csv": "",
    "historical_2014_2_box.csv": None,
    "historical_2014_3_box.csv.bak": "A\n1\n",
    "projections_2014_3_grid.csv": "A\n1\n",
}


def get_latest_files(data_dir):
    files = [
        file
        for file in read_rows(data_dir, "export_files")
        if file["csv_text"] is not None
    ]
    for versions in group_rows(files, itemgetter("league_id", "file_name")).values():
        file = max(versions, key=itemgetter("written_at", "file_id"))
        match = re.fullmatch(
            r"(.+)_(\d{4})_(\d\d?)_(single|box|bypos|paged|grid)\.csv",
            file["file_name"],
        )
        if match and match[1] == PREFIXES.get(match[4], "projections/projections"):
            buffer = io.StringIO(
                file["csv_text"].removeprefix("\N{BYTE ORDER MARK}"), newline=""
            )
            header, *records = [record for record in csv.reader(buffer) if record] or [
                []
            ]
            metadata = {
                "season": int(match[2]),
                "week_no": int(match[3]),
                "site": match[4],
            }
            yield file | metadata | {"header": header, "records": records}


def expected_imported_rows(files):
    for file in files:
        for record_no, record in enumerate(file["records"], 1):
            fields = (
                zip(file["header"], record)
                if len(record) == len(file["header"])
                else []
            )
            for col_no, (label, text) in enumerate(fields, 1):
                if text not in ("", "-"):
                    location = {
                        "record_no": record_no,
                        "col_no": col_no,
                        "label": label,
                    }
                    yield file | location | {
                        "cell_text": text,
                        "cell_number": dom.number(text),
                    }


def expected_schemas(files):
    files = sorted(files, key=itemgetter("season", "week_no", "league_id", "file_id"))
    cells_by_column = group_rows(
        expected_imported_rows(files), itemgetter("site", "label")
    )
    for site, site_files in group_rows(files, itemgetter("site")).items():
        for column_no, label in enumerate(
            dict.fromkeys(h for file in site_files for h in file["header"]), 1
        ):
            texts = [cell["cell_text"] for cell in cells_by_column[site, label]]
            file_count = sum(label in file["header"] for file in site_files)
            yield site, label, column_no, file_count, len(texts), dom.column_type(texts)


@pytest.fixture
def odd_files(make_tables):
    files = [
        {
            "file_id": n,
            "league_id": 1,
            "file_name": name,
            "written_at": at(0),
            "csv_text": text,
        }
        for n, (name, text) in enumerate(EDGE_CASE_FILES.items())
    ]
    return make_tables(export_files=files)


def test_archive_import_and_schemas_match_csv_reader(spark, data_dir):
    expected = expected_imported_rows(get_latest_files(data_dir))
    assert_rows(
        legacy_csv_import(spark, data_dir),
        expected,
        get_expected_columns(legacy_csv_import),
    )
    assert_rows(
        legacy_schema_union(spark, data_dir),
        expected_schemas(get_latest_files(data_dir)),
    )


def test_converts_archived_projections_to_forecast_rows(spark, data_dir):
    layouts = [row for row in read_rows(data_dir, "layouts") if row["site"] != "box"]
    column_map = {(row["site"], row["out_label"]): row["out_column"] for row in layouts}
    column_map |= {
        ("paged", "Team"): "team",
        ("paged", "Pos"): "pos",
        ("grid", "Name"): "player_name",
    }
    files = [
        file for file in get_latest_files(data_dir) if file["site"] not in PREFIXES
    ]
    expected = {
        (file["file_id"], record_no): file | {"scraped_at": file["written_at"]}
        for file in files
        for record_no, record in enumerate(file["records"], 1)
        if len(record) == len(file["header"])
    }
    for cell in expected_imported_rows(files):
        if column := column_map.get((cell["site"], cell["label"])):
            value = cell["cell_text" if column in TEXT else "cell_number"]
            expected[cell["file_id"], cell["record_no"]][column] = value
    forecasts_df = archived_forecast_rows(spark, data_dir)
    assert_rows(
        forecasts_df.drop("row_id"),
        expected.values(),
        get_expected_columns(archived_forecast_rows)[1:],
    )
    assert forecasts_df.filter("row_id < 0").select("row_id").distinct().count() == len(
        expected
    )


def test_import_schemas_and_quarantine_for_malformed_files(spark, odd_files, tmp_path):
    cells_df = legacy_csv_import(spark, odd_files, str(tmp_path))
    assert_rows(
        cells_df,
        expected_imported_rows(get_latest_files(odd_files)),
        get_expected_columns(legacy_csv_import),
    )
    assert_rows(
        legacy_schema_union(spark, odd_files),
        expected_schemas(get_latest_files(odd_files)),
    )
    assert_rows(
        spark.read.parquet(f"{tmp_path}/quarantine").select(
            "file_id", "fault", "record_no", "text"
        ),
        [
            (1, "field_count", 1, "1,2,3"),
            (1, "field_count", 2, "1"),
            (6, "file_name", None, "A\n1\n"),
            (7, "file_name", None, "A\n1\n"),
        ],
    )
