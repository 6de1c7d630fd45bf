"""Parse and format CSV in a string column, for files whose schema is unknown at planning time.

Spark's built-in CSV functions require a schema, and ``from_csv`` parses only one record. Records
end with LF or CRLF; a quoted field may contain commas, line breaks and doubled quotes.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from yardbook.functions.text import DASH

# Possessive quantifiers keep matching linear and avoid stack overflows. A truncated file may end
# inside a quoted field.
_QUOTED_TEXT = r'(?:[^"]++|"")*+'
_FIELD = rf'(?:"{_QUOTED_TEXT}"?+)?+(?:[^,\r\n]++|\r(?!\n|\z))*+'
_RECORD = rf"({_FIELD}(?:,{_FIELD})*+)\r?(?:\n|\z)"


def split_records(text: Column) -> Column:
    """Split CSV text into records, dropping the byte-order mark and empty lines."""
    content = F.regexp_replace(text, r"\A\x{FEFF}", "")
    return F.array_remove(F.regexp_extract_all(content, F.lit(_RECORD), 1), "")


def split_fields(record: Column) -> Column:
    """Split a record into unquoted fields, preserving whitespace."""

    def unquote(field: Column) -> Column:
        pattern = rf'(?s)\A"({_QUOTED_TEXT})"?(.*)'
        unescaped = F.replace(
            F.regexp_extract(field, pattern, 1), F.lit('""'), F.lit('"')
        )
        unquoted = F.concat(unescaped, F.regexp_extract(field, pattern, 2))
        return F.when(field.startswith('"'), unquoted).otherwise(field)

    raw_fields = F.regexp_extract_all(
        F.concat(F.lit(","), record), F.lit(f",({_FIELD})"), 1
    )
    has_quotes = record.contains('"')
    return F.when(has_quotes, F.transform(raw_fields, unquote)).otherwise(
        F.split(record, ",")
    )


def first_field(record: Column) -> Column:
    """Return a record's first field, using :func:`split_fields` only if the record has quotes."""
    unquoted = F.substring_index(record, ",", 1)
    return F.when(record.contains('"'), split_fields(record)[0]).otherwise(unquoted)


def join_fields(values: Column) -> Column:
    """Format an array of values as a CSV record, writing nulls as dashes."""

    def quote(value: Column) -> Column:
        quoted = F.concat(
            F.lit('"'), F.replace(value, F.lit('"'), F.lit('""')), F.lit('"')
        )
        # Also quote values with a leading hash or byte-order mark: some readers would treat the
        # line as a comment or strip the mark.
        needs_quotes = value.rlike(r'^[#\uFEFF]|[",\r\n]')
        return F.when(value.isNull(), DASH).when(needs_quotes, quoted).otherwise(value)

    return F.array_join(F.transform(values, quote), ",")
