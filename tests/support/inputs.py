"""Helpers for building small test input tables. All players, teams and pages are synthetic."""

import shutil
from datetime import UTC, datetime, timedelta
from itertools import count
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from yardbook.sources.tables import SCHEMAS

_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "timestamp": pa.timestamp("us", "UTC"),
}
_DEFAULT_WEEK = {"league_id": 1, "season": 2021, "week_no": 1}
_ids = count(1)


def at(minutes: float) -> datetime:
    return datetime(2021, 9, 1, tzinfo=UTC) + timedelta(minutes=minutes)


def read_rows(data_dir: str, table: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


def write_rows(path: Path, table: str, rows: list[dict]) -> None:
    columns = [column.split() for column in SCHEMAS[table].split(",")]
    schema = pa.schema([(name, _TYPES[data_type]) for name, data_type in columns])
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(rows, schema), path)


def write_tables(output_dir: Path, lookup_dir: str, **rows: list[dict]) -> str:
    for table in SCHEMAS:
        if table in ("layouts", "team_codes") and table not in rows:
            shutil.copyfile(
                f"{lookup_dir}/{table}.parquet", output_dir / f"{table}.parquet"
            )
        else:
            write_rows(output_dir / f"{table}.parquet", table, rows.get(table, []))
    return str(output_dir)


def make_fetch(site: str, html: str | None, **values) -> dict:
    page = {
        "page_id": next(_ids),
        "site": site,
        "url": f"https://{site}.example/",
        "html": html,
    }
    return _DEFAULT_WEEK | page | {"playoffs": False, "fetched_at": at(0)} | values


def make_request(site: str, **values) -> dict:
    run = {"run_id": next(_ids), "site": site, "playoffs": False, "requested_at": at(0)}
    return _DEFAULT_WEEK | run | values


def make_forecast(
    site: str, name: str | None, fpt: float | None, minutes: float = 0, **values
) -> dict:
    row = {"row_id": next(_ids), "site": site, "player_name": name, "fpt": fpt}
    return (
        _DEFAULT_WEEK
        | row
        | {"scraped_at": at(minutes), "team": "KLN", "pos": "QB"}
        | values
    )


def make_box_row(player_id: str | None, minutes: float = 1000, **values) -> dict:
    row = {
        "row_id": next(_ids),
        "player_id": player_id,
        "player_name": player_id,
        "game_id": "g",
    }
    return (
        _DEFAULT_WEEK
        | row
        | {"scraped_at": at(minutes), "team": "KLN", "pos": "QB"}
        | values
    )


def other_pages(*html: str | None) -> list[dict]:
    return [
        {
            "page_id": page_id,
            "url": f"https://other.example/{page_id}",
            "html": page_html,
        }
        for page_id, page_html in enumerate(html, 1)
    ]
