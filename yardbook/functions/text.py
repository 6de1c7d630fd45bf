"""Clean, cast and infer types for cell text.

Whitespace handling is Unicode-aware and includes the no-break space.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

DASH = "-"
# Missing-value markers. A dash is excluded because its meaning varies by site.
MISSING_VALUES = ["", "NA", "N/A", "NaN", "null", "None"]

_INTEGER = r"(?U)\A\s*+[+-]?[0-9][0-9,]*+\s*+\z"
_NUMBER = r"(?U)\A\s*+[+-]?[0-9][0-9,]*+(?:\.[0-9]++)?\s*+\z"
# _TYPES is indexed by type width, narrowest first. An all-null column is inferred as double.
_LONGEST_DOUBLE = 342
_TYPES = ["double", "long", "double", "string"]


def clean_text(text: Column) -> Column:
    """Trim text and collapse consecutive whitespace into a single space."""
    return F.trim(F.regexp_replace(text, r"(?U)\s+", " "))


def blank_to_null(text: Column) -> Column:
    """Replace empty or whitespace-only text with null, leaving other text untrimmed."""
    return F.when(text.rlike(r"(?U)\S"), text)


def missing_to_null(text: Column) -> Column:
    """Replace missing-value markers with null. The text must already be cleaned."""
    return F.when(~text.isin(MISSING_VALUES), text)


def blank_to_dash(value: Column) -> Column:
    """Cast a value to a string for export, replacing null or blank values with a dash."""
    return F.coalesce(blank_to_null(value.cast("string")), F.lit(DASH))


def dash_to_zero(text: Column) -> Column:
    """Replace text that is exactly a dash with ``0``, for sites that use a dash for zero."""
    return F.when(text == DASH, "0").otherwise(text)


def to_double(text: Column) -> Column:
    """Parse text like ``-1,234.5`` as a double; null if invalid, including ``1e3`` and ``NaN``."""
    return _parse_number(text, _NUMBER, "double")


def to_integer(text: Column, data_type: str = "bigint") -> Column:
    """Parse an integer like :func:`to_double`, also returning null on a fraction or overflow."""
    return _parse_number(text, _INTEGER, data_type)


def to_type(text: Column, data_type: str) -> Column:
    """Convert cell text to ``string``, ``double`` or an integer type."""
    if data_type == "string":
        return text
    return to_double(text) if data_type == "double" else to_integer(text, data_type)


def plain_number(number: Column) -> Column:
    """Format a double without scientific notation so it round-trips through :func:`to_double`."""
    text = number.cast("string")
    expanded = F.call_function(
        "format_number", number, F.lit("0.0".ljust(_LONGEST_DOUBLE, "#"))
    )
    return F.when(text.contains("E"), expanded).otherwise(text)


def _parse_number(text: Column, pattern: str, data_type: str) -> Column:
    return F.when(
        text.rlike(pattern), F.regexp_replace(text, r"[^0-9.-]", "").try_cast(data_type)
    )


def type_width(value: Column) -> Column:
    """Return a value's type-widening rank. A column's type is :func:`type_name` of the maximum."""
    return (
        F.when(value.isNull(), 0)
        .when(~value.rlike(_NUMBER), 3)
        .when(value.contains("."), 2)
        .otherwise(1)
    )


def type_name(width: Column) -> Column:
    """Map a :func:`type_width` to ``long``, ``double`` or ``string``."""
    return F.get(F.lit(_TYPES), width)


def split_packed(value: Column) -> Column:
    """Split hyphen-delimited numbers, preserving signs: ``12--3-0`` becomes 12, -3 and 0."""
    return F.split(value, "(?<=[0-9])-")


def name_key(name: Column) -> Column:
    """Normalize a name to lowercase letters and digits, returning null if none remain."""
    return F.nullif(F.regexp_replace(F.lower(name), r"[^\p{L}\p{Nd}]+", ""), F.lit(""))
