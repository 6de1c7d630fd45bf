"""Plain Python reference implementation of the site parsing rules, used to verify the Spark jobs."""

import re
from collections import defaultdict
from functools import cache
from itertools import product
from typing import NamedTuple

from tests.support import dom
from tests.support.inputs import read_rows

SITES = ["single", "bypos", "paged", "grid", "box"]
SECTIONS = ["player_offense", "player_defense", "kicking", "returns"]
SNAPS = ["home_snap_counts", "vis_snap_counts"]
FAULTS = ["layout", "table", "header", "row"]
TEXT = ["player_name", "player_id", "team", "opp", "pos"]
FRACTIONAL_COLUMNS = ["pass_rate", "def_sack", "kr_avg", "pr_avg", "punt_avg"]
LABEL_MATCHERS = {
    "box": lambda label, expected: label == expected,
    "bypos": lambda label, expected: label.upper() == expected,
    "paged": lambda label, expected: expected.lower() in label.lower(),
    "grid": lambda label, expected: expected.lower() in label.lower(),
}


class Table(NamedTuple):
    fault: str | None
    labels: list | None = None
    rows: list = []


def week_of(row):
    return row["site"], row["league_id"], row["season"], row["week_no"], row["playoffs"]


def saved_week(row):
    return row["week_no"] + row["playoffs"] * (17 if row["season"] <= 2020 else 18)


def group_rows(rows, key):
    groups = defaultdict(list)
    for row in rows:
        groups[key(row)].append(row)
    return groups


def get_latest_fetches(fetches):
    pages = group_rows(
        (f for f in fetches if f["html"] is not None), lambda f: (week_of(f), f["url"])
    )
    return [
        max(group, key=lambda f: (f["fetched_at"], f["page_id"]))
        for group in pages.values()
    ]


def split_compound_stat(value):
    return re.split(r"(?<=\d)-", value)


def blank_to_none(text):
    return text if dom.normalize_whitespace(text) else None


def offset(page):
    match = re.search(r"[?&]offset=(\d+)(&|$)", page["url"])
    return match and int(match[1])


def grid_tables(root):
    container = (
        "section.fantasy-stats-section div.stats-grid-container div.k-display-block"
    )
    return (
        root.first("div.k-grid-header table[role=grid]"),
        root.first(f"{container} div.k-grid-content table[role=grid]"),
        root.first(f"{container} div.k-grid-content-locked table"),
    )


def grid_rows(table):
    return [row for row in table.own("tr") if row.fits("tr.ng-scope")]


def grid_names(table):
    links = [
        row.first('td.align-left a[style="font-weight:bold;"]')
        for row in grid_rows(table)
    ]
    return [link and link.text() for link in links]


class Crawl:
    """All fetches in a data directory, each parsed to add ``root``, ``tables`` and ``fault``."""

    def __init__(self, data_dir):
        columns = sorted(read_rows(data_dir, "layouts"), key=lambda row: row["col_no"])
        self.layouts = dict(
            group_rows(columns, lambda row: (row["site"], row["layout_code"]))
        )
        self.clubs = {
            row["team"]: row["club"] for row in read_rows(data_dir, "team_codes")
        }
        self.requests = read_rows(data_dir, "scrape_runs")
        self.fetches = list(
            {f["page_id"]: f for f in read_rows(data_dir, "stored_pages")}.values()
        )
        for page in self.fetches:
            page.update(root=dom.parse(page["html"]), saved_week=saved_week(page))
            page["tables"] = self._read(
                page["site"], page["pos_code"], page["game_id"], page["root"]
            )
            faults = [table.fault for table in page["tables"].values() if table.fault]
            page["fault"] = min(faults, key=FAULTS.index, default=None)
        self.pages = get_latest_fetches(self.fetches)
        self.games = [page for page in self.of("box") if page["game_id"] is not None]
        self.indexes = [page for page in self.of("box") if page["game_id"] is None]

    def of(self, site):
        return [page for page in self.pages if page["site"] == site]

    def passes(self, site, code, labels, matcher_site=None):
        expected = [column["page_label"] for column in self.layouts[site, code]]
        lengths_match = labels is not None and len(labels) == len(expected)
        return lengths_match and all(
            map(LABEL_MATCHERS[matcher_site or site], labels, expected)
        )

    def _read(self, site, code, game_id, root):
        if site == "box":
            return (
                self._game(root) if game_id is not None else {None: self._index(root)}
            )
        if site != "single" and (site, code) not in self.layouts:
            return {code: Table("layout")}
        if site == "grid":
            return {code: self._grid(code, root)}
        tables = root.select("table.table.data" if site == "bypos" else "table")
        if len(tables) != 1:
            return {code: Table("table")}
        if site == "paged":
            return {code: self._paged(code, tables[0])}
        labels, rows = dom.read_filled_table(tables[0])
        if site == "single":
            return {code: Table(None, labels, rows)}
        extras = {"qb": {"pos": "QB"}, "pk": {"pos": "K"}, "td": {"pos": "DST"}}.get(
            code, {}
        )
        return {
            code: self._judge(
                site, code, labels[1:-1], [(r[1:-1], extras) for r in rows]
            )
        }

    def _judge(self, site, code, labels, rows):
        if code in SNAPS:
            header_ok = {"_Player", "_Pos"} <= set(labels or [])
        else:
            header_ok = self.passes(site, code, labels)
        if not header_ok:
            return Table("header", labels, rows)
        has_invalid_row = any(
            len(cells) != len(labels) or None in extras.values()
            for cells, extras in rows
        )
        return Table("row" if has_invalid_row else None, labels, rows)

    def _paged(self, code, table):
        rows = []
        for row in dom.body_rows(table):
            first_cell = (dom.cells(row) or [row])[0]
            name = first_cell.first("a.playerName")
            em = first_cell.first("em")
            parts = [*em.text().split(" - "), "FA"] if em else []
            player = (
                dict(zip(["pos", "team"], parts))
                if len(parts) in (2, 3)
                else {"pos": None}
            )
            player = {"pos": "DST"} if code == "8" else player
            rows.append(
                (dom.texts(row), player | {"player_name": name and name.text()})
            )
        return self._judge("paged", code, dom.raw_labels(table), rows)

    def _grid(self, code, root):
        header_table, stats_table, names_table = grid_tables(root)
        if not (header_table and stats_table and names_table):
            return Table("table")
        names_by_row = dict(enumerate(grid_names(names_table), 1))
        rows = [
            (
                [
                    cell.text()
                    for cell in dom.cells(row)
                    if cell.fits("td[role=gridcell]")
                ],
                {"row_no": row_no, "player_name": names_by_row.get(row_no)},
            )
            for row_no, row in enumerate(grid_rows(stats_table), 1)
            if "scrambled" not in row.attrs["class"]
        ]
        return self._judge("grid", code, dom.read_filled_table(header_table)[0], rows)

    def _index(self, root):
        block = root.first("div.game_summaries")
        if not block:
            return Table("table")
        links = [
            summary.first("td.gamelink a[href]")
            for summary in block.select("div.game_summary")
        ]
        return Table(
            None, None, [a and "https://box.example" + a.attrs["href"] for a in links]
        )

    def _game(self, root):
        tables = {"team_stats": self._team_stats(root.first("table#team_stats"))}
        for code in SECTIONS + SNAPS:
            if table := root.first(f"table#{code}"):
                rows = [
                    (
                        dom.texts(row),
                        {"player_id": dom.cells(row)[0].attrs.get("data-append-csv")},
                    )
                    for row in dom.player_rows(table)
                ]
                tables[code] = self._judge("box", code, dom.raw_labels(table), rows)
            elif code != "returns":
                tables[code] = Table("table")
        return tables

    def _team_stats(self, table):
        if not table:
            return Table("table")
        labels, rows = dom.read_filled_table(table)
        if len(labels) != 3:
            return Table("header")
        rows_by_label = {row[0]: row for row in reversed(rows)}

        def extract_stat(column, side):
            text = rows_by_label[column["page_label"]][side] + ""
            return (
                split_compound_stat(text)[column["piece_no"] - 1]
                if column["piece_no"]
                else text
            )

        try:
            teams = [
                (
                    [
                        extract_stat(column, side)
                        for column in self.layouts["box", "team_stats"]
                    ],
                    {
                        "team": labels[side],
                        "club": self.clubs[labels[side]],
                        "pos": "DST",
                    },
                )
                for side in (1, 2)
            ]
        except (LookupError, TypeError):
            return Table("row")
        return Table(None, labels, teams)

    def typed(self, page, code, rows=None):
        """Return typed, wide-format rows for one valid table on a page."""
        site, result = page["site"], []
        column_names = [column["out_column"] for column in self.layouts[site, code]]
        for row_no, (cells, extras) in enumerate(rows or page["tables"][code].rows, 1):
            row = dict(zip(column_names, cells)) | extras
            if site == "paged":
                row = {name: "0" if text == "-" else text for name, text in row.items()}
            for name in set(column_names) - set(TEXT):
                is_integer = (
                    name == "page_week"
                    or site == "box"
                    and name not in FRACTIONAL_COLUMNS
                )
                row[name] = dom.number(row[name], is_integer)
            result.append(page | {"row_no": row_no} | row)
        return result

    def totals(self):
        """Return the total row count reported on the first page of each paginated list."""
        totals = {}
        for page in self.of("paged"):
            title = page["root"].first("span.paginationTitle")
            match = title and re.match(r"\d+", title.text().partition(" of ")[2])
            if offset(page) == 1 and match and page["pos_code"] is not None:
                key = week_of(page), page["pos_code"]
                totals[key] = max(totals.get(key, 0), int(match[0]))
        return totals

    def linked_games(self):
        links = {
            (week_of(page), url)
            for page in self.indexes
            for url in page["tables"][None].rows
        }
        return [page for page in self.games if (week_of(page), page["url"]) in links]

    def defenses(self, page):
        if page["tables"]["team_stats"].fault:
            return []
        (stats_a, team_a), (stats_b, team_b) = page["tables"]["team_stats"].rows
        return self.typed(page, "team_stats", [(stats_b, team_a), (stats_a, team_b)])

    def positions(self, page):
        by_player = {}
        if not any(page["tables"][code].fault for code in SNAPS):
            for code, side in zip(SNAPS, ["home", "visitor"]):
                table = page["tables"][code]
                for cells, extras in table.rows:
                    listing_count = (
                        by_player.get(extras["player_id"], {}).get("listings", 0) + 1
                    )
                    pos = blank_to_none(cells[table.labels.index("_Pos")])
                    listing = {"pos": pos, "side": side, "listings": listing_count}
                    by_player[extras["player_id"]] = extras | listing
        return by_player

    def players(self, page, code):
        if code not in page["tables"] or page["tables"][code].fault:
            return []
        return [
            row | {name: blank_to_none(row[name]) for name in TEXT[:3]}
            for row in self.typed(page, code)
        ]

    def _box_score(self, page):
        sections = [
            group_rows(
                self.players(page, code),
                lambda row: tuple(row[name] for name in TEXT[:3]),
            )
            for code in SECTIONS
        ]
        positions = self.positions(page)
        for player_key in set().union(*sections):
            for a, b, c, d in product(
                *(section.get(player_key, [{}]) for section in sections)
            ):
                yield a | b | c | d | {
                    "pos": positions.get(player_key[1], {}).get("pos")
                }
        yield from (row | {"player_name": row["club"]} for row in self.defenses(page))

    def weekly_rows(self, site):
        if site == "box":
            return [
                row
                for page in self.linked_games()
                if not page["fault"]
                for row in self._box_score(page)
            ]
        pages = [page for page in self.of(site) if not page["fault"]]
        if site == "single":
            return [
                page for page in pages for _ in page["tables"][page["pos_code"]].rows
            ]
        if site == "paged":
            expected_offsets = {
                key: range(1, total + 1, 25) for key, total in self.totals().items()
            }
            pages = [
                p
                for p in pages
                if offset(p) in expected_offsets.get((week_of(p), p["pos_code"]), [])
            ]
        return [row for page in pages for row in self.typed(page, page["pos_code"])]


@cache
def crawl_of(data_dir: str) -> Crawl:
    return Crawl(data_dir)


def typed_cells(context, labels, rows):
    column_types = [dom.column_type(row[i] for row in rows) for i in range(len(labels))]
    for row_no, row in enumerate(rows, 1):
        for col_no, (label, dtype, text) in enumerate(
            zip(labels, column_types, row), 1
        ):
            number = None if dtype == "string" else dom.number(text)
            location = {"row_no": row_no, "col_no": col_no, "label": label}
            yield context | location | {
                "column_type": dtype,
                "cell_text": text,
                "cell_number": number,
            }
