"""A date range held on the client, so that its bounds appear as literals in query plans."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stockflow.functions.columns import ColumnOrName, date_literal
from stockflow.functions.parsing import as_date


@dataclass(frozen=True)
class Period:
    """A possibly empty range of ``days`` consecutive days beginning at ``start``."""

    start: date
    days: int

    @classmethod
    def between(cls, start: date, end: date) -> Period:
        """Create a period from ``start`` to ``end``, inclusive."""
        return cls(start, max((end - start).days + 1, 0))

    @classmethod
    def observed(cls, df: DataFrame) -> Period | None:
        """Return the range of valid values in a raw or typed ``date`` column, or None if there are none.

        Only that column is read, and each distinct string is parsed once.
        """
        date_counts = df.groupBy("date").count()
        parsed_date = as_date("date")
        # The counts must be used, or the optimizer would drop the grouping and parse every row.
        start, end, _ = date_counts.agg(
            F.min(parsed_date), F.max(parsed_date), F.sum("count")
        ).first()
        return cls.between(start, end) if start else None

    @property
    def end(self) -> date:
        """The inclusive end date."""
        return self.start + timedelta(self.days - 1)

    def last(self, days: int) -> Period:
        """Return the last ``days`` days, or the whole period if it is shorter."""
        days = min(days, self.days)
        return Period(self.start + timedelta(self.days - days), days)

    def without_last(self, days: int) -> Period:
        """Return the period excluding its last ``days`` days."""
        return Period(self.start, max(self.days - days, 0))

    def following(self, days: int) -> Period:
        """Return the ``days`` days immediately after this period."""
        return Period(self.start + timedelta(self.days), days)

    def shifted(self, days: int) -> Period:
        """Return the period shifted forward by ``days`` days."""
        return Period(self.start + timedelta(days), self.days)

    def spanning(self, other: Period | None) -> Period:
        """Return the shortest period that covers both this period and ``other``."""
        return (
            Period.between(min(self.start, other.start), max(self.end, other.end))
            if other
            else self
        )

    def holds(self, column: str = "date") -> Column:
        """Return a predicate that is true for dates within the period."""
        return F.col(column).between(date_literal(self.start), date_literal(self.end))

    def date_at(self, offset: ColumnOrName) -> Column:
        """Return the date at a 0-based day offset from ``start``."""
        return F.date_add(date_literal(self.start), offset)

    def position_of(self, column: ColumnOrName = "date") -> Column:
        """Return a date's 0-based day offset from ``start``."""
        return F.datediff(column, date_literal(self.start))

    def dates(self, spark: SparkSession) -> DataFrame:
        """Build a date spine with one row per ``date`` in the period."""
        return spark.range(self.days, numPartitions=1).select(
            self.date_at(F.col("id").cast("int")).alias("date")
        )


# Placeholder period for a table with no valid dates, which yields an empty result.
EMPTY_PERIOD = Period(date(1970, 1, 1), 0)
