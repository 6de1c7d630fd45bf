"""Builders for minimal synthetic HTML pages for each of the five sites."""

from tests.support.inputs import make_fetch

KICKER_LABELS = ["NAME", "TEAM", "OPP", "FGM", "FGA", "XPM", "XPA", "FPT"]
SNAP_LABELS = dict.fromkeys(
    ["home_snap_counts", "vis_snap_counts"], ["_Player", "_Tm", "_Pos"]
)
TEAM_TOTALS = {
    "First Downs": ("20", "14"),
    "Rush-Yds-TDs": ("30-81-1", "12--3-0"),
    "Cmp-Att-Yd-TD-INT": ("12-28-92-1-0", "11-19-143-2-1"),
    "Sacked-Yards": ("3-15", "1-6"),
    "Net Pass Yards": ("77", "137"),
    "Total Yards": ("158", "1,134"),
    "Fumbles-Lost": ("1-1", "0-0"),
    "Turnovers": ("1", "?"),
}


def row(values, tag="td", attrs="", row_attrs="") -> str:
    cells = "".join(f"<{tag}{attrs}>{value}</{tag}>" for value in values)
    return f"<tr{row_attrs}>{cells}</tr>"


def table(labels, rows: list[str], attrs="") -> str:
    return f"<table{attrs}><thead>{row(labels, 'th')}</thead><tbody>{''.join(rows)}</tbody></table>"


def page_labels(layouts, site: str, layout_code: str) -> list[str]:
    return [column.page_label for column in layouts.of(site)[layout_code]]


def make_single_page(labels, *rows, **overrides) -> dict:
    return make_fetch(
        "single", table(labels, [row(values) for values in rows]), **overrides
    )


def make_kicker_page(*names: str, labels=KICKER_LABELS, **overrides) -> dict:
    """Build a ``bypos`` site page with a 7.5-point projection for every kicker."""
    rows = [
        row([n, name, "KN", "@TH", 1, 2, 3, "-", 7.5, ""])
        for n, name in enumerate(names)
    ]
    html = table(["#", *labels, ""], rows, ' class="data table"')
    return make_fetch("bypos", html, **{"pos_code": "pk"} | overrides)


def make_list_page(
    layouts, offset: int, total, *players: tuple[str, str], **overrides
) -> dict:
    """Build a ``paged`` site kicker page from (player name, ``em`` text) pairs."""
    cells = [f"<a class=playerName>{name}</a> <em>{em}</em>" for name, em in players]
    html = table(
        page_labels(layouts, "paged", "7"),
        [row([c, "-", "-", 1, 2, 3, 4, "", -5]) for c in cells],
    )
    title = f"<span class=paginationTitle>{offset} - {offset + 24} of {total}</span>"
    url = f"https://paged.example/projections?offset={offset}&position=7"
    return make_fetch("paged", title + html, pos_code="7", url=url, **overrides)


def make_grid_page(layouts, *names: str, masked=(), **overrides) -> dict:
    """Build a ``grid`` site kicker page where the n-th player has an n-point projection."""
    stat_rows = [
        row(
            ["KN", "K", 1, "TH", *[0] * 7, points],
            attrs=" role=gridcell",
            row_attrs=f' class="ng-scope {"is-scrambled" * (name in masked)}"',
        )
        for points, name in enumerate(names, 1)
    ]
    links = [
        f'<a href=#>+</a><a style="font-weight:bold;">{name}</a>' for name in names
    ]
    name_rows = [
        row([link], attrs=" class=align-left", row_attrs=" class=ng-scope")
        for link in links
    ]
    html = f"""<section class=fantasy-stats-section><div class=stats-grid-container>
        <div class=k-display-block>
        <div class=k-grid-header>{table(page_labels(layouts, "grid", "6"), [], " role=grid")}</div>
        <div class=k-grid-content-locked><table role=grid>{"".join(name_rows)}</table></div>
        <div class=k-grid-content><table role=grid>{"".join(stat_rows)}</table></div>"""
    return make_fetch("grid", html, pos_code="6", **overrides)


def make_index_page(*games: str | None, **overrides) -> dict:
    links = [
        f"<a href='/boxscores/{game}.htm'>Final</a>" if game else "Later"
        for game in games
    ]
    summaries = [
        f"<div class=game_summary><table><td class=gamelink>{link}</table></div>"
        for link in links
    ]
    return make_fetch(
        "box", f"<div class=game_summaries>{''.join(summaries)}</div>", **overrides
    )


def make_game_page(
    layouts, game="g", teams=("KLN", "TH"), totals=TEAM_TOTALS, tables=None, **overrides
) -> dict:
    """Build a box score page.

    ``tables`` maps a table id to (player id, value) pairs. The value is repeated in every
    cell of the player's row after the name and team.
    """
    html = table(
        ["", *teams],
        [row([label, *values]) for label, values in totals.items()],
        " id=team_stats",
    )
    required_tables = ["player_offense", "player_defense", "kicking", *SNAP_LABELS]
    for table_id, players in (
        dict.fromkeys(required_tables, []) | (tables or {})
    ).items():
        labels = SNAP_LABELS.get(table_id) or page_labels(layouts, "box", table_id)
        rows = [
            f"<tr><th data-append-csv={player_id}><a>{player_id.title()}</a><td>{teams[0]}"
            + f"<td>{value}" * (len(labels) - 2)
            for player_id, value in players
        ]
        html += table(labels, rows, f" id={table_id}")
    return make_fetch(
        "box",
        html,
        game_id=game,
        url=f"https://box.example/boxscores/{game}.htm",
        **overrides,
    )
