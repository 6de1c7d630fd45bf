"""Tests for schema drift repair, using valid pages with deliberately perturbed columns."""

import random
import re
from operator import itemgetter

import pytest

from tests.support import markup
from tests.support.compare import assert_rows, collect_rows
from tests.support.page_by_page import SECTIONS, crawl_of
from yardbook.plans.pages import repair


def rebuild_page(page: dict, labels, rows) -> dict:
    body = [markup.row(["", *(value or "" for value in row), ""]) for row in rows]
    return page | {
        "html": markup.table(["#", *labels, ""], body, ' class="table data"')
    }


def perturb_columns(page: dict, rng: random.Random) -> dict:
    """Swap two columns, give one an unrecognizable label and insert a new one."""
    table = page["tables"][page["pos_code"]]
    columns = [
        list(column)
        for column in zip(table.labels, *(cells for cells, _ in table.rows))
    ]
    i, j = rng.sample(range(1, len(columns)), 2)
    columns[i], columns[j] = columns[j], columns[i]
    rng.choice(columns[1:])[0] = f"Guess {page['page_id']}"
    columns.insert(
        rng.randrange(1, len(columns) + 1), ["Owned", *["12%"] * len(table.rows)]
    )
    labels, *rows = zip(*columns)
    return rebuild_page(page, labels, rows)


def test_repairs_perturbed_columns(spark, data_root, make_tables, layouts):
    crawl = crawl_of(str(data_root / "sf0.01"))
    rng = random.Random(5)
    valid = sorted(
        (p for p in crawl.of("bypos") if not p["fault"]), key=itemgetter("page_id")
    )
    rng.shuffle(valid)
    holdout_pages = valid[:30]
    pages = valid[30:]
    expected = set()
    for page in holdout_pages:
        pages.append(perturb_columns(page, rng))
        layout = layouts.of("bypos")[page["pos_code"]]
        for row_no, (cells, _) in enumerate(page["tables"][page["pos_code"]].rows, 1):
            for column, text in zip(layout[1:], cells[1:]):
                expected.add((page["page_id"], row_no, column.out_column, text))

    cells = collect_rows(
        repair.drifted_layout_repair(spark, make_tables(stored_pages=pages))
    )
    cell_key = itemgetter("page_id", "row_no", "out_column", "cell_text")
    actual = set(map(cell_key, cells))
    renamed = {cell_key(cell) for cell in cells if cell["change"] == "renamed"}
    assert len(actual & expected) >= 0.97 * len(actual)
    assert len(actual & expected) >= 0.95 * len(expected)
    assert len({page_id for page_id, *_ in renamed & expected}) >= 0.8 * len(
        holdout_pages
    )


def test_classifies_labels_as_unchanged_moved_renamed_or_added(spark, make_tables):
    labels = ["NAME", "OPP", "TEAM", "FGM", "FGA", "XPM", "XPA", "Score", "Note"]
    values = ["Cy", "@TH", "KN", 1, 2, 3, "-", 7.1, "back from injury"]
    pages = [
        markup.make_kicker_page("Al"),
        rebuild_page(markup.make_kicker_page(league_id=2), labels, [values]),
    ]
    mapping = repair.drifted_label_mapping(spark, make_tables(stored_pages=pages))
    assert_rows(
        mapping.filter("change != 'none'").select("page_label", "out_column", "change"),
        [
            ("OPP", "opp", "moved"),
            ("TEAM", "team", "moved"),
            ("Score", "fpt", "renamed"),
            ("Note", None, "added"),
        ],
    )


@pytest.mark.parametrize("site", ["paged", "grid", "box"])
def test_repairs_renamed_columns_for_other_sites(spark, data_root, make_tables, site):
    crawl = crawl_of(str(data_root / "sf0.01"))
    rng = random.Random(6)

    def rename_label(header: re.Match) -> str:
        last_row_start = header[0].rindex("<tr")
        labels = list(re.finditer(r">[^<>]*\w[^<>]*<", header[0][last_row_start:]))
        start, end = (
            last_row_start + offset
            for offset in rng.choice(labels[1:] or labels).span()
        )
        return f"{header[0][:start]}>Guess<{header[0][end:]}"

    valid = [
        p for p in crawl.of(site) if not p["fault"] and (site != "box" or p["game_id"])
    ]
    pages = sorted(valid, key=itemgetter("page_id"))
    expected = {}
    for index in rng.sample(range(len(pages)), 12):
        page = pages[index]
        pages[index] = page | {
            "html": re.sub("(?s)<thead.*?</thead>", rename_label, page["html"])
        }
        for code in page["tables"].keys() & {page["pos_code"], *SECTIONS}:
            for row in crawl.typed(page, code):
                expected[page["page_id"], code, row["row_no"]] = row

    cells = collect_rows(
        repair.drifted_layout_repair(spark, make_tables(stored_pages=pages))
    )
    cells = [cell for cell in cells if cell["out_column"]]
    row_key = itemgetter("page_id", "layout_code", "row_no")
    assert set(map(row_key, cells)) == expected.keys()
    matches = [
        expected[row_key(cell)][cell["out_column"]]
        in (cell["cell_text"], cell["cell_number"])
        and all(
            expected[row_key(cell)].get(name) == cell[name] for name in ("team", "pos")
        )
        for cell in cells
    ]
    assert sum(matches) >= 0.97 * len(matches)
    assert len({cell["page_id"] for cell in cells if cell["change"] == "renamed"}) >= 8


def test_every_rejected_header_is_recovered_or_reported(spark, make_tables, layouts):
    list_page = markup.make_list_page(
        layouts, 1, 2, ("Bo", "K - TH"), ("Cy", "K - KN"), page_id=2
    )
    list_page["html"] = (
        list_page["html"].replace("Opp", "Foe").replace("<td>-5</td></tr></tbody>", "")
    )
    game = markup.make_game_page(
        layouts, tables={"home_snap_counts": [("di", "QB")]}, page_id=3
    )
    pages = [
        markup.make_kicker_page(
            "Al", labels=[*markup.KICKER_LABELS[:-1], "FPTS"], page_id=1
        ),
        list_page,
        game | {"html": game["html"].replace("_Pos", "_Role")},
    ]
    actual = repair.drifted_layout_repair(spark, make_tables(stored_pages=pages))
    assert_rows(
        actual.select(
            "page_id", "row_no", "player_name", "team", "pos", "not_recovered"
        ).distinct(),
        [
            (1, 1, "Al", "KN", "K", None),
            (2, 1, "Bo", "TH", "K", None),
            (2, 2, "Cy", "KN", "K", "the row has another width"),
            (3, 1, None, None, None, "the table has no layout of columns"),
            (3, None, None, None, None, "the table has no layout of columns"),
        ],
    )
