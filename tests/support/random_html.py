"""Generate random HTML tables with spans, hidden elements, nesting and omitted end tags."""

from random import Random

CELL_TEXTS = [
    "",
    " ",
    "a",
    "Player",
    "Tm",
    " A&nbsp;b\n",
    "1",
    "-2.5",
    "1,234",
    "N/A",
    "-",
    "1d",
    "&lt;é",
]
INNER_HTML_TEMPLATES = [
    "<a href='/p?x=1&amp;y'>{}</a>",
    "<a class='x playerName' name=n>{}</a> <em>QB</em>",
    '<span style="color:red; display : none">{}<br></span>',
    "{}<br>",
    "<!-- <td> -->{}",
]


def _random_element(rng: Random, tag: str, content: str, attrs: str = "") -> str:
    tag = tag.upper() if rng.random() < 0.1 else tag
    hidden_attr = ' style="display:none"' if rng.random() < 0.06 else ""
    return f"<{tag}{attrs}{hidden_attr}>{content}" + (
        f"</{tag}>" if rng.random() < 0.8 else ""
    )


def _random_cell(rng: Random, tag: str, depth: int) -> str:
    content = rng.choice(CELL_TEXTS)
    if rng.random() < 0.3:
        content = rng.choice(INNER_HTML_TEMPLATES).format(content) + rng.choice(
            CELL_TEXTS
        )
    if depth < 2 and rng.random() < 0.03:
        content += _table(rng, depth + 1)
    options = [
        " colspan=2",
        ' rowspan=" 2"',
        " rowspan=3 colspan=2",
        " colspan=0",
        " data-append-csv=p1",
    ]
    return _random_element(
        rng, tag, content, rng.choice(options) if rng.random() < 0.25 else ""
    )


def _rows(rng: Random, depth: int) -> str:
    def generate_cells() -> str:
        tags = rng.choice([["th"], ["td"], ["th", "td", "td"]])
        return "".join(
            _random_cell(rng, rng.choice(tags), depth) for _ in range(rng.randrange(5))
        )

    return "".join(
        _random_element(rng, "tr", generate_cells()) for _ in range(rng.randrange(4))
    )


def _table(rng: Random, depth: int) -> str:
    section_tags = rng.choices(["thead", "tbody", "tbody", "tfoot"], k=rng.randrange(4))
    prefix = rng.choice(
        ["", _rows(rng, depth), "<thead><tr><th>_Player<th>_Tm<th>x</thead>"]
    )
    content = prefix + "".join(
        _random_element(rng, tag, _rows(rng, depth)) for tag in section_tags
    )
    return (
        f"<table{rng.choice(['', ' class=stats', ' id=standings'])}>{content}</table>"
    )


def random_page(rng: Random) -> str:
    return "".join(
        f"<div class=content>{_table(rng, 0)}</div>" for _ in range(rng.randrange(1, 3))
    )
