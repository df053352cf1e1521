"""Type coercion of string columns and deduplication by key. Columns missing from a table are skipped."""

from collections.abc import Callable, Iterable, Mapping, Sequence
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockflow.functions import parsing
from stockflow.functions.columns import ColumnOrName, alias_columns, quoted


def normalize_ids(
    df: DataFrame, columns: Iterable[str], null_token: str = parsing.MISSING_ID
) -> DataFrame:
    """Trim and upper-case ids, replacing null or blank values with ``null_token``."""
    return _transform_columns(df, columns, lambda name: parsing.as_id(name, null_token))


def normalize_labels(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Convert labels to lower case with underscores, replacing nulls with 'unknown'."""
    return _transform_columns(df, columns, parsing.as_label)


def coerce_dates(
    df: DataFrame, columns: Iterable[str], pattern: str | None = None
) -> DataFrame:
    """Parse dates in ISO format or a Spark ``pattern``. Invalid values become null."""
    return _transform_columns(df, columns, lambda name: parsing.as_date(name, pattern))


def coerce_numbers(
    df: DataFrame,
    columns: Iterable[str],
    fill: float | None = None,
    as_int: bool = False,
) -> DataFrame:
    """Parse doubles, or integers truncated toward zero. Invalid values become ``fill``."""
    parse = parsing.as_integer if as_int else parsing.as_number
    if fill is None:
        return _transform_columns(df, columns, parse)
    return _transform_columns(
        df,
        columns,
        lambda name: F.ifnull(parse(name), F.lit(int(fill) if as_int else float(fill))),
    )


def with_optional_columns(df: DataFrame, columns: Mapping[str, str]) -> DataFrame:
    """Add any missing columns as nulls of the given type."""
    missing = {
        name: F.lit(None).cast(data_type)
        for name, data_type in columns.items()
        if name not in df.columns
    }
    return df.withColumns(missing) if missing else df


def dedup_by_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: ColumnOrName,
    keep: Literal["first", "last"] = "first",
    **measures: Column,
) -> DataFrame:
    """Keep the first or last whole row per key. ``order_by`` must be non-null, with no ties between differing rows.

    Null keys compare equal. ``measures`` are aggregates over all rows of a key, which add or
    replace columns in the retained row. Uses an aggregate rather than a window, so a heavily
    duplicated key is partially aggregated before the shuffle.
    """
    agg_func = {"first": F.min_by, "last": F.max_by}[keep]
    aggregates = {
        name: agg_func(quoted(name), order_by)
        for name in df.columns
        if name not in keys
    } | measures
    if not aggregates:
        return df.distinct()
    return (
        df.groupBy(*keys)
        .agg(*alias_columns(aggregates))
        .select(*map(quoted, dict.fromkeys([*df.columns, *measures])))
    )


def _transform_columns(
    df: DataFrame, columns: Iterable[str], transform: Callable[[str], Column]
) -> DataFrame:
    transformed = {
        name: transform(quoted(name)) for name in columns if name in df.columns
    }
    return df.withColumns(transformed) if transformed else df
