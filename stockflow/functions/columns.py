"""Helpers for building column expressions."""

from collections.abc import Callable, Mapping
from datetime import date
from functools import lru_cache, wraps
from typing import ParamSpec

from pyspark import SparkContext
from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str
P = ParamSpec("P")


def reused(func: Callable[P, Column]) -> Callable[P, Column]:
    """Memoize an expression builder per SparkContext. Calls with ``Column`` arguments bypass the cache.

    Each column operation makes several JVM calls, which can add seconds to building a plan.
    """

    @lru_cache(maxsize=256)
    def build_cached(_: SparkContext, /, *args, **kwargs) -> Column:
        return func(*args, **kwargs)

    @wraps(func)
    def wrapper(*args: P.args, **kwargs: P.kwargs) -> Column:
        if any(isinstance(value, Column) for value in (*args, *kwargs.values())):
            return func(*args, **kwargs)
        return build_cached(SparkContext.getOrCreate(), *args, **kwargs)

    return wrapper


def as_column(value: ColumnOrName) -> Column:
    """Convert a column name to a ``Column``, returning an existing ``Column`` unchanged."""
    return F.col(value) if isinstance(value, str) else value


def quoted(name: str) -> str:
    """Quote a column name so Spark treats it literally, even if it contains dots or backticks."""
    return "`" + name.replace("`", "``") + "`"


def alias_columns(columns: Mapping[str, Column]) -> list[Column]:
    """Alias each column with its key, for use in ``select`` and ``agg``."""
    return [column.alias(name) for name, column in columns.items()]


@reused
def date_literal(day: date) -> Column:
    """Create a date literal via an ISO string, because ``lit`` fails on years before 1000."""
    return F.to_date(F.lit(day.isoformat()))


def double_literal(value: float | None) -> Column:
    """Create a double literal, or a typed null if the value is None."""
    return F.lit(None).cast("double") if value is None else F.lit(float(value))


def lookup_value(key: ColumnOrName, mapping: Mapping[str, float | str]) -> Column:
    """Look up ``key`` in a small, non-empty mapping, returning null if it is not found."""
    key = as_column(key)
    return F.coalesce(
        *(F.when(key == candidate, value) for candidate, value in mapping.items())
    )
