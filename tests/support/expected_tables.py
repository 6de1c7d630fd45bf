"""Expected output of each job over pages without a layout, computed one table at a time."""

from tests.support import dom
from tests.support.inputs import read_rows
from tests.support.page_by_page import group_rows, typed_cells


def _iter_tables(data_dir):
    for page in read_rows(data_dir, "other_pages"):
        for table_no, table in enumerate(dom.parse(page["html"]).select("table"), 1):
            yield (page["page_id"], table_no), table


def _at(items, position):
    return items[position - 1] if items and position <= len(items) else None


def _enumerate_cells(rows, get_cells):
    for row_no, row in enumerate(rows, 1):
        for col_no, cell in enumerate(get_cells(row), 1):
            yield row_no, col_no, cell


def select_elements(data_dir):
    for page in read_rows(data_dir, "other_pages"):
        root = dom.parse(page["html"])
        for selector in [
            "table#standings",
            "table.stats",
            "div.content a[href]",
            "a[name=n]",
        ]:
            matches = root.select(selector)
            for match_no, node in enumerate(matches, 1):
                details = dom.normalize_whitespace(node.text()), node.attrs.get("href")
                yield page["page_id"], selector, match_no, len(matches), *details
            if not matches:
                yield page["page_id"], selector, 0, 0, None, None


def extract_tables(data_dir):
    for key, table in _iter_tables(data_dir):
        labels = dom.raw_labels(table)
        for row_no, col_no, cell in _enumerate_cells(dom.body_rows(table), dom.spanned):
            yield *key, row_no, col_no, cell.tag, _at(labels, col_no), cell.text()


def flatten_headers(data_dir):
    for key, table in _iter_tables(data_dir):
        labels = dom.raw_labels(table)
        dotted_labels = dom.raw_labels(table, dotted=True)
        yield *key, len(dom.header_levels(table)), labels is None, labels, dotted_labels


def typed_table(data_dir):
    for (page_id, table_no), table in _iter_tables(data_dir):
        yield from typed_cells(
            {"page_id": page_id, "table_no": table_no}, *dom.read_filled_table(table)
        )


def table_schema_discovery(data_dir):
    columns = [
        (("|".join(labels), col_no), label, [row[col_no - 1] for row in rows])
        for labels, rows in (
            dom.read_filled_table(table) for _, table in _iter_tables(data_dir)
        )
        for col_no, label in enumerate(labels, 1)
    ]
    for key, group in group_rows(columns, lambda column: column[0]).items():
        values = [value for *_, column in group for value in column]
        counts = len(group), len(values) - values.count(None), values.count(None)
        yield *key, min(label for _, label, _ in group), dom.column_type(
            values
        ), *counts


def first_row_header(data_dir):
    for key, table in _iter_tables(data_dir):
        rows = [] if any(table.own("thead")) else list(table.own("tr"))
        for row_no, col_no, cell in _enumerate_cells(
            rows[1:], lambda row: row.own("td")
        ):
            header_cell = _at(dom.cells(rows[0]), col_no)
            yield *key, row_no, col_no, header_cell and header_cell.text(), cell.text()


def cell_links(data_dir):
    for key, table in _iter_tables(data_dir):
        for row_no, cell_no, cell in _enumerate_cells(dom.body_rows(table), dom.cells):
            player_id = cell.attrs.get("data-append-csv")
            link, name, em = (
                cell.first(selector) for selector in ("a", "a.playerName", "em")
            )
            if link or player_id is not None:
                link_fields = (
                    len(cell.select("a")),
                    link and link.text(),
                    link and link.attrs.get("href"),
                )
                player_fields = name and name.text(), em and em.text()
                yield *key, row_no, cell_no, player_id, *link_fields, *player_fields


def union_tables_by_label(data_dir):
    layout = [
        row
        for row in read_rows(data_dir, "layouts")
        if row["layout_code"] == "player_offense"
    ]
    column_map = {column["page_label"]: column["out_column"] for column in layout}
    for (page_id, table_no), table in _iter_tables(data_dir):
        labels = dom.raw_labels(table) or []
        for row_no, row in enumerate(
            dom.player_rows(table) if "_Player" in labels else [], 1
        ):
            record = {"page_id": page_id, "table_no": table_no, "row_no": row_no}
            record |= {"other_labels": [], "other_values": []}
            for col_no, label in enumerate(labels, 1):
                name = column_map.get(label)
                text = _at(dom.texts(row), col_no)
                if name is None:
                    record["other_labels"].append(label)
                    record["other_values"].append(text)
                elif name in ("player_name", "team"):
                    record.setdefault(name, text)
                else:
                    record.setdefault(
                        name, dom.number(text, integer=name != "pass_rate")
                    )
            yield record
