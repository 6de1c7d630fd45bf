"""Expected output of each stored-page job, computed one page at a time in plain Python."""

from collections import Counter
from itertools import zip_longest
from statistics import mean

from tests.support import dom
from tests.support import page_by_page as rules
from tests.support.page_by_page import SECTIONS, TEXT, group_rows, week_of


def name_key(name):
    return (
        "".join(c for c in (name or "").lower() if c.isalpha() or c.isdecimal()) or None
    )


def single_table_projections(crawl):
    for page in crawl.of("single"):
        fault, labels, rows = page["tables"][page["pos_code"]]
        yield from [] if fault else rules.typed_cells(page, labels, rows)


def position_projections(crawl):
    return crawl.weekly_rows("bypos")


def paged_projections(crawl):
    return crawl.weekly_rows("paged")


def grid_projections(crawl):
    return crawl.weekly_rows("grid")


def weekly_box_scores(crawl):
    return crawl.weekly_rows("box")


def all_sites_weekly_run(crawl):
    row_counts = Counter(
        week_of(row) for site in rules.SITES for row in crawl.weekly_rows(site)
    )
    pages = group_rows(
        (page for page in crawl.pages if page["site"] in rules.SITES), week_of
    )
    for week, (request, *_) in group_rows(crawl.requests, week_of).items():
        status = (
            "done"
            if pages[week]
            else "no_pages" if week[0] in rules.SITES else "unknown_site"
        )
        num_faulty = sum(page["fault"] is not None for page in pages[week])
        yield request | {
            "status": status,
            "row_count": row_counts[week],
            "faulty_pages": num_faulty,
        }


def strict_week_publish(crawl):
    for pages in group_rows(crawl.pages, week_of).values():
        faults = sorted(
            (p["fetched_at"], p["page_id"], p["fault"]) for p in pages if p["fault"]
        )
        first_fault = (
            dict(zip(["at", "first_page_id", "first_fault"], faults[0]))
            if faults
            else {}
        )
        counts = {
            "page_count": len(pages),
            "faulty_pages": len(faults),
            "published": not faults,
        }
        yield pages[0] | counts | first_fault


def page_quarantine(crawl):
    return [page for page in crawl.pages if page["fault"]]


def _iter_headers(pages):
    for page in pages:
        for code, table in page["tables"].items():
            has_layout = page["site"] in ("bypos", "paged", "grid") or code in SECTIONS
            if has_layout and table.fault not in ("layout", "table"):
                yield page | {
                    "layout_code": code,
                    "labels": table.labels,
                    "fault": table.fault,
                }


def header_checks(crawl):
    for header in _iter_headers(crawl.pages):
        site, code, labels = header["site"], header["layout_code"], header["labels"]
        for name, matcher_site in {
            "exact_ok": "box",
            "upper_ok": "bypos",
            "contains_ok": "grid",
        }.items():
            header[name] = crawl.passes(site, code, labels, matcher_site)
        if labels is not None:
            pairs = zip_longest(
                labels, [column["page_label"] for column in crawl.layouts[site, code]]
            )
            matches = [
                None not in pair and rules.LABEL_MATCHERS["grid"](*pair)
                for pair in pairs
            ]
            first_mismatch = None if all(matches) else matches.index(False) + 1
            header.update(label_count=len(labels), first_difference=first_mismatch)
        yield header


def header_drift_history(crawl):
    headers = [
        header
        for header in _iter_headers(crawl.fetches)
        if header["labels"] is not None
    ]
    variants = group_rows(
        headers, lambda h: (h["site"], h["layout_code"], "|".join(h["labels"]))
    )
    for key, group in variants.items():
        fetch_times = [h["fetched_at"] for h in group]
        leagues = {h["league_id"] for h in group}
        accepted = all(header["fault"] != "header" for header in group)
        yield (
            *key,
            len(group),
            len(leagues),
            min(fetch_times),
            max(fetch_times),
            accepted,
        )


def grid_masked_row_counts(crawl):
    for page in crawl.of("grid"):
        _, stats_table, names_table = rules.grid_tables(page["root"])
        if stats_table and names_table:
            mask_flags = [
                "scrambled" in row.attrs["class"]
                for row in rules.grid_rows(stats_table)
            ]
            yield page | {
                "visible_rows": mask_flags.count(False),
                "masked_rows": mask_flags.count(True),
                "leading_names": rules.grid_names(names_table)[
                    : mask_flags.count(False)
                ],
                "misaligned": mask_flags != sorted(mask_flags),
            }


def page_offsets(crawl):
    pages = group_rows(
        crawl.of("paged"), lambda p: (week_of(p), p["pos_code"], rules.offset(p))
    )
    for (week, code), total in crawl.totals().items():
        for offset in range(1, total + 1, 25):
            page_id = max(
                (page["page_id"] for page in pages[week, code, offset]), default=None
            )
            yield (*week[1:], code, offset, total, min(25, total - offset + 1), page_id)


def paged_list_audit(crawl):
    lists = group_rows(
        crawl.weekly_rows("paged"), lambda row: (week_of(row), row["pos_code"])
    )
    for (week, code), total in crawl.totals().items():
        rows = [
            (row["player_name"], row["pos"], row.get("team"))
            for row in lists[week, code]
        ]
        num_players = len(set(rows))
        yield (
            *week[1:],
            code,
            total,
            len(rows),
            num_players,
            len(rows) - num_players,
            max(total - num_players, 0),
        )


def game_link_discovery(crawl):
    game_page_ids = {
        (week_of(page), page["url"]): page["page_id"] for page in crawl.games
    }
    for page in crawl.indexes:
        urls = page["tables"][None].rows
        for game_no, url in enumerate(urls, 1):
            if url:
                game_page_id = game_page_ids.get((week_of(page), url))
                yield (
                    *week_of(page)[1:4],
                    page["page_id"],
                    game_no,
                    len(urls),
                    url,
                    game_page_id,
                )


def player_sections(crawl):
    for page in crawl.games:
        for code in SECTIONS:
            for row in crawl.players(page, code):
                cells = page["tables"][code].rows[row["row_no"] - 1][0]
                for column, text in list(zip(crawl.layouts["box", code], cells))[2:]:
                    stat = {
                        "stat": column["out_column"],
                        "stat_value": dom.number(text),
                    }
                    yield row | {"section": code} | stat


def team_defense(crawl):
    return [row for page in crawl.games for row in crawl.defenses(page)]


def player_positions(crawl):
    return [
        page | row for page in crawl.games for row in crawl.positions(page).values()
    ]


def team_game_totals(crawl):
    for page in crawl.games:
        table = page["root"].first("table#team_stats")
        labels, rows = dom.read_filled_table(table) if table else ([], [])
        first_rows = {
            row[0]: row[1:] for row in reversed(rows) if len(labels) == 3 and row[0]
        }
        for label, values in first_rows.items():
            for team, value in zip(labels[1:], values):
                for piece_no, text in enumerate(
                    rules.split_compound_stat(value) if value else [], 1
                ):
                    piece = {
                        "piece_text": text,
                        "piece_value": dom.number(text, integer=True),
                    }
                    yield page | {
                        "team": team,
                        "stat_label": label,
                        "piece_no": piece_no,
                    } | piece


def box_score_reconciliation(crawl):
    stats_by_label = {
        "Cmp-Att-Yd-TD-INT": [
            "pass_comp",
            "pass_att",
            "pass_yd",
            "pass_td",
            "pass_int",
        ],
        "Rush-Yds-TDs": ["rush_att", "rush_yd", "rush_td"],
    }
    for row in team_game_totals(crawl):
        stat = dict(enumerate(stats_by_label.get(row["stat_label"], []), 1)).get(
            row["piece_no"]
        )
        is_valid = not any(
            row["tables"][code].fault for code in ("player_offense", "team_stats")
        )
        if stat and is_valid and (total := row["piece_value"]) is not None:
            players = crawl.typed(row, "player_offense")
            player_sum = sum(
                p[stat] or 0
                for p in players
                if dom.normalize_whitespace(p["team"]) == row["team"]
            )
            if player_sum != total:
                sums = {
                    "team_total": total,
                    "player_sum": player_sum,
                    "difference": player_sum - total,
                }
                yield row | {"stat": stat} | sums


def unified_projections(crawl):
    stat_aliases = dict(
        def_fr="def_fum_rec",
        fg_made_total="fg_made",
        def_qbhit="tkl_qbhit",
        def_tkl="tkl_solo",
        def_ast="tkl_ast",
        fum_lost="off_fum_lost",
    )
    for row in (
        row for site in ("bypos", "paged", "grid") for row in crawl.weekly_rows(site)
    ):
        name = row["player_name"] and dom.normalize_whitespace(row["player_name"])
        player = {"player_name": name, "club": crawl.clubs.get(row.get("team"))}
        for column in crawl.layouts[row["site"], row["pos_code"]]:
            stat = column["out_column"]
            if stat not in [*TEXT, "page_week"] and row[stat] is not None:
                yield row | player | {
                    "stat": stat_aliases.get(stat, stat),
                    "stat_value": row[stat],
                }


def projected_vs_actual_yards(crawl):
    def get_yards_by_player_week(site):
        groups = group_rows(
            crawl.weekly_rows(site),
            lambda r: (
                *week_of(r)[1:4],
                name_key(r["player_name"]),
                crawl.clubs.get(r["team"]),
            ),
        )
        non_null_yards = {
            key: [
                [r[n] for n in ("pass_yd", "rush_yd", "rec_yd") if r.get(n) is not None]
                for r in group
            ]
            for key, group in groups.items()
            if None not in key
        }
        return {
            key: [sum(yards) for yards in group if yards]
            for key, group in non_null_yards.items()
            if any(group)
        }

    sources = [get_yards_by_player_week("bypos"), get_yards_by_player_week("box")]
    for key in set().union(*sources):
        matches = [source.get(key, []) for source in sources]
        yield (
            *key,
            *map(len, matches),
            *(mean(values) if values else None for values in matches),
        )


def fetch_statuses(crawl):
    for page in crawl.fetches:
        if page["site"] in rules.SITES[:4]:
            status = "failed" if page["html"] is None else page["fault"] or "sound"
            rows = page["tables"][page["pos_code"]].rows if status == "sound" else []
            yield page | {"status": status, "row_count": len(rows)}


def linked_defenses(crawl):
    return [row for page in crawl.linked_games() for row in crawl.defenses(page)]
