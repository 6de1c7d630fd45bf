"""Build a dirty copy of the sample tables by injecting nulls, duplicates, ties and edge cases."""

from datetime import timedelta
from pathlib import Path
from random import Random

from tests.support.inputs import read_rows, write_tables

NON_NULL_COLUMNS = """page_id run_id file_id row_id site league_id season week_no playoffs url file_name
    fetched_at requested_at written_at scraped_at""".split()
TABLES_WITH_DUPLICATES = ["stored_pages", "forecast_rows", "box_rows"]
EDGE_CASE_NAMES = ["", "  ", ".", "-", "A", "ab", "Abc", "ÉÉ", "李 明", "x" * 300]


def _shift_by_minutes(*minutes: int):
    return lambda timestamp, other: [
        timestamp + timedelta(minutes=shift) for shift in minutes
    ]


def _from_another_row(value, other) -> list:
    return [other]


def _corrupt_html(html: str | None, other: str | None) -> list:
    html = html or ""
    without_end_tags = html.replace("</td>", "").replace("</tr>", "")
    reformatted = html.replace("<td", "\n <TD").replace("</td", "</TD")
    return [
        "",
        other,
        without_end_tags,
        reformatted,
        html[: html.rfind("</tr>") + 5],
        html + html,
    ]


# Replacement values by table and column. Each entry is a list, or a function that builds one
# from the current value and the same column's value in a randomly chosen row.
DIRTY_VALUES = {
    "stored_pages": {
        "site": ["almanac", "Grid", "box", "single"],
        "league_id": [-3, 1],
        "playoffs": [True, False],
        "url": lambda url, _: [f"{url}&x=1", f"{url}?week=99&week=1", f"{url}&season="],
        "pos_code": _from_another_row,
        "game_id": ["g", None],
        "fetched_at": _shift_by_minutes(-9000, -20, 1, 20, 9000),
        "html": _corrupt_html,
    },
    "other_pages": {"html": _corrupt_html},
    "scrape_runs": {
        "site": ["almanac", "grid"],
        "week_no": [0, 18, 100],
        "playoffs": [True],
        "team_count": [-1, 0, 40],
    },
    "export_files": {
        "file_name": _from_another_row,
        "csv_text": lambda text, _: [(text or "")[:length] for length in (3, 400, 900)],
    },
    "forecast_rows": {
        "site": ["almanac", "Grid"],
        "season": [2017],
        "scraped_at": _shift_by_minutes(-9000, -20, 1, 9000),
        "player_name": EDGE_CASE_NAMES,
        "team": ["KN", "kn", " KN"],
        "opp": ["@@KN", "@", "KN"],
        "pos": ["", "QB", "RB", "ALL"],
        "fpt": [0.0, -0.0, -7.25, 1e4],
    },
    "box_rows": {
        "season": [2017],
        "game_id": ["", "z"],
        "scraped_at": _shift_by_minutes(1, 900),
        "player_name": EDGE_CASE_NAMES,
        "player_id": _from_another_row,
        "team": ["KN", "kn", "TH"],
        "pos": ["", "DST"],
        "rec_yd": [-50, 0],
    },
}


def _inject_dirty_data(table: str, rows: list[dict], rng: Random) -> list[dict]:
    id_column = next(iter(rows[0]))
    required = (
        [*NON_NULL_COLUMNS, "game_id"] if table == "box_rows" else NON_NULL_COLUMNS
    )
    rows = list({row[id_column]: row for row in rows}.values())
    duplicates = rng.sample(rows, len(rows) // 8)
    rows += [
        row | {id_column: (row[id_column] + 10**7) * rng.choice([1, -1])}
        for row in duplicates
    ]
    for row in rows:
        row.update(
            {
                name: None
                for name in row
                if name not in required and rng.random() < 0.015
            }
        )
        for name, spec in DIRTY_VALUES[table].items():
            if rng.random() < 0.03:
                candidates = (
                    spec(row[name], rng.choice(rows)[name]) if callable(spec) else spec
                )
                row[name] = rng.choice(candidates)
    if table in TABLES_WITH_DUPLICATES:
        rows += rng.choices(rows, k=len(rows) // 15)
    rng.shuffle(rows)
    return rows


def write_dirty_tables(output_dir: Path, source_dir: str) -> str:
    rng = Random(1)
    tables = {
        table: _inject_dirty_data(table, read_rows(source_dir, table), rng)
        for table in DIRTY_VALUES
    }
    return write_tables(output_dir, source_dir, **tables)
