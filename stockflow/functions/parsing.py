"""Parse IDs, labels, dates and numbers from raw feed text.

The parsers are idempotent and never fail on malformed values. Typed columns are cast to string first.
Because they run on every raw row, the parsers try a fast path for clean values before falling back
to the general case.
"""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from stockflow.functions.columns import ColumnOrName, as_column, reused

MISSING_ID = "NAN"
MISSING_LABEL = "unknown"

_OUTER_SPACE = r"(?U)\A\s++|(?<!\s)\s++\z"
_SPACE_RUN = r"(?U)\s++"
_ISO_DATE = r"(?!0000)\d\d\d\d-\d\d-\d\d"
_PLAIN_DIGITS = r"\d{1,15}"
_NUMERAL = r"[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?"


def strip(value: ColumnOrName) -> Column:
    """Strip leading and trailing Unicode whitespace. The built-in ``trim`` only removes ASCII spaces."""
    return F.regexp_replace(value, _OUTER_SPACE, "")


@reused
def as_id(value: ColumnOrName, null_token: str = MISSING_ID) -> Column:
    """Strip and uppercase an ID. Null and blank values become ``null_token``, which joins like any other ID."""
    text = _as_string(value)
    # Indexing by byte length only finds a character in ASCII text, and ASCII whitespace sorts before '!'.
    is_unpadded = F.least(text, F.substr(text, F.octet_length(text))) >= "!"
    stripped = F.when(is_unpadded, text).otherwise(F.nullif(strip(text), F.lit("")))
    return F.ifnull(F.upper(stripped), F.lit(null_token))


@reused
def as_label(value: ColumnOrName) -> Column:
    """Strip and lowercase a label, replacing each run of internal whitespace with an underscore."""
    return F.ifnull(
        F.regexp_replace(F.lower(strip(_as_string(value))), _SPACE_RUN, "_"),
        F.lit(MISSING_LABEL),
    )


@reused
def as_date(value: ColumnOrName, pattern: str | None = None) -> Column:
    """Parse a date as strict yyyy-mm-dd or with the given Spark date pattern, returning null if invalid."""
    text = _as_string(value)
    if pattern is not None:
        return F.try_to_date(strip(text), pattern)
    return (
        F.when(_matches_fully(text, _ISO_DATE), text)
        .otherwise(_strip_and_match(text, _ISO_DATE))
        .try_cast("date")
    )


@reused
def as_number(value: ColumnOrName) -> Column:
    """Parse a finite decimal number as a double, or null if invalid. A plain cast would accept 'NaN' and '7f'."""
    text = _as_string(value)
    # Modulo infinity leaves finite values unchanged and turns overflowed values into NaN.
    finite = F.nanvl(
        _strip_and_match(text, _NUMERAL).try_cast("double") % math.inf + 0.0,
        F.lit(None),
    )
    return F.when(_matches_fully(text, _PLAIN_DIGITS), text.cast("bigint")).otherwise(
        finite
    )


@reused
def as_integer(value: ColumnOrName) -> Column:
    """Parse a number and truncate it toward zero to a 32-bit integer, returning null if invalid or out of range."""
    return as_number(value).try_cast("int")


def _as_string(value: ColumnOrName) -> Column:
    return as_column(value).cast("string")


def _matches_fully(text: Column, pattern: str) -> Column:
    return F.rlike(text, F.lit(rf"\A{pattern}\z"))


def _strip_and_match(text: Column, pattern: str) -> Column:
    """Return the stripped text if it matches the pattern, otherwise an empty string."""
    return F.regexp_extract(text, rf"\A(?U:\s*+)({pattern})(?U:\s*+)\z", 1)
