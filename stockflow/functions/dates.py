"""Dates in formats that the user names, such as 'dd/mm/yyyy' or 'yyyy-mm-dd hh:mm:ss'."""

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from stockflow.errors import ConfigurationError
from stockflow.functions.columns import ColumnOrName, as_column
from stockflow.functions.parsing import as_date

ISO_DATE = "yyyy-mm-dd"
COMMON_DATE_FORMATS = (ISO_DATE, "yyyy-mm-dd hh:mm:ss", "dd/mm/yyyy")
NO_FORMAT = "none"

# Regex for each format token. All other characters are matched literally.
_FORMAT_TOKEN_PATTERNS = {
    "hh:mm:ss": r"(?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d",
    "hh:mm": r"(?:[01]\d|2[0-3]):[0-5]\d",
    "yyyy": r"(?<year>(?!0000)\d{4})",
    "mm": r"(?<month>\d\d)",
    "dd": r"(?<day>\d\d)",
}


def date_format_to_regex(date_format: str) -> str:
    """Build a regex that fully matches a value in the given format, allowing surrounding whitespace."""
    tokens = re.findall("|".join([*_FORMAT_TOKEN_PATTERNS, "."]), date_format)
    if any(tokens.count(token) != 1 for token in ("yyyy", "mm", "dd")):
        raise ConfigurationError(
            f"the date format {date_format!r} must have yyyy, mm and dd once each"
        )
    pattern = "".join(
        _FORMAT_TOKEN_PATTERNS.get(token) or f"\\x{{{ord(token):x}}}"
        for token in tokens
    )
    return rf"\A(?U:\s*+){pattern}(?U:\s*+)\z"


def parse_date_with_formats(value: ColumnOrName, formats: Sequence[str]) -> Column:
    """Parse with the first format that yields a valid date, discarding the time. Returns null if none does."""
    return F.coalesce(
        *(_parse_date_with_format(value, date_format) for date_format in formats)
    )


def detect_date_format(value: ColumnOrName, formats: Sequence[str]) -> Column:
    """Return the format that ``parse_date_with_formats`` uses for the value, or 'none'."""
    return F.coalesce(
        *(
            F.when(F.isnotnull(_parse_date_with_format(value, fmt)), fmt)
            for fmt in formats
        ),
        F.lit(NO_FORMAT),
    )


def _parse_date_with_format(value: ColumnOrName, date_format: str) -> Column:
    if date_format == ISO_DATE:
        return as_date(value)
    text = as_column(value).cast("string")
    pattern = date_format_to_regex(date_format)
    return F.when(
        text.rlike(pattern), F.regexp_replace(text, pattern, "${year}-${month}-${day}")
    ).try_cast("date")
