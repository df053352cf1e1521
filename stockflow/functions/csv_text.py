"""Parse CSV text stored in a column, for files whose header is only known at read time.

``from_csv`` requires a fixed schema and tolerates unclosed quotes and extra fields, which must be detected here.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Missing-value markers written by spreadsheets and data tools.
NULL_TOKENS = ("", "NA", "N/A", "n/a", "#N/A", "NULL", "null", "NaN", "nan", "None")

_BYTE_ORDER_MARK = r"\A\x{FEFF}"
_LINE_END = r"\r?\n"
_QUOTED_TEXT = r'(?:[^"]++|"")*+'
_QUOTED_FIELD = rf'(?s)\A"({_QUOTED_TEXT})"(.*)\z'
# These two patterns expect a trailing comma after the last field.
_FIELD = rf'((?:"{_QUOTED_TEXT}")?+[^,]*+),'
_CLOSED_FIELDS = rf'\A(?:(?:"{_QUOTED_TEXT}"|(?!"))[^,]*+,)*+\z'


def lines(content: Column) -> Column:
    """Split file content into non-empty lines, removing the byte order mark and line endings."""
    return F.array_remove(
        F.split(F.regexp_replace(content, _BYTE_ORDER_MARK, ""), _LINE_END), ""
    )


def has_open_quote(line: Column) -> Column:
    """Check whether the line ends inside a quoted field."""
    return line.contains('"') & ~_append_delimiter(line).rlike(_CLOSED_FIELDS)


def fields(line: Column) -> Column:
    """Split a line into fields, preserving their quotes."""
    quote_aware_fields = F.regexp_extract_all(_append_delimiter(line), F.lit(_FIELD))
    return F.when(line.contains('"'), quote_aware_fields).otherwise(F.split(line, ","))


def unquoted(field: Column) -> Column:
    """Remove a field's enclosing quotes and unescape doubled quotes."""
    content = F.replace(
        F.regexp_extract(field, _QUOTED_FIELD, 1), F.lit('""'), F.lit('"')
    )
    return F.when(
        field.startswith('"'),
        F.concat(content, F.regexp_extract(field, _QUOTED_FIELD, 2)),
    ).otherwise(field)


def null_if_token(value: Column, tokens: Sequence[str] = NULL_TOKENS) -> Column:
    """Replace the value with null if it exactly matches one of the tokens."""
    return (
        F.when(~F.array_contains(F.lit(list(tokens)), value), value)
        if tokens
        else value
    )


def _append_delimiter(line: Column) -> Column:
    return F.concat(line, F.lit(","))
