"""Build URLs and file names from templates, and extract URL query parameters."""

import re
from string import Formatter

from pyspark.sql import Column
from pyspark.sql import functions as F


def fill_template(template: str, **values: Column) -> Column:
    """Fill ``{name}`` and ``{name:02d}`` from ``values``, defaulting to the column of that name."""
    parts = []
    for literal, name, spec, _ in Formatter().parse(template):
        parts.append(F.lit(literal))
        if name:
            value = values[name] if name in values else F.col(name)
            parts.append(
                F.format_string(f"%{spec}", value) if spec else value.cast("string")
            )
    return F.concat(*parts)


def template_to_regex(template: str, **patterns: str) -> str:
    """Convert a template to an anchored regex with a capture group for each field."""
    parts = [
        re.escape(literal) + (f"({patterns[name]})" if name else "")
        for literal, name, _, _ in Formatter().parse(template)
    ]
    return rf"\A{''.join(parts)}\z"


def url_parameter(url: Column, *names: str) -> Column:
    """Return the raw value of the first query parameter matching any of ``names``, or null.

    Unlike ``parse_url``, this accepts malformed URLs.
    """
    query = F.regexp_extract(url, r"(?s)\?(.*)", 1)
    name_pattern = "|".join(map(re.escape, names))
    return F.get(
        F.regexp_extract_all(query, F.lit(rf"(?:\A|&)(?:{name_pattern})=([^&]*)"), 1), 0
    )
