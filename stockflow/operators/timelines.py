"""Daily time series stored as one row per series, with an array slot for each day of a period.

Gap filling, forward fill, lags, quartiles and run detection then need no sort, dimensions are joined
once per series rather than once per day, and daily rows are only generated at the end of a plan.

Row size depends only on the period. However many raw rows a series has, they are aggregated
by day first, and only one entry per fortnight is collected.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockflow.functions import arrays
from stockflow.functions.columns import reused
from stockflow.operators import fortnights
from stockflow.operators.period import EMPTY_PERIOD, Period
from stockflow.operators.relational import join_summary
from stockflow.sources.scratch import checkpoint


@dataclass(frozen=True)
class Timelines:
    """Daily time series with one row per distinct combination of ``keys``.

    The ``measures`` are numeric arrays with a slot for each day of ``period``. Every other
    column is a series-level attribute.
    """

    frame: DataFrame
    keys: tuple[str, ...]
    period: Period
    measures: tuple[str, ...]

    @classmethod
    def from_rows(
        cls,
        rows: DataFrame,
        keys: Sequence[str],
        period: Period | None,
        keep_undated: bool = False,
        together: bool = False,
        **measures: str,
    ) -> Timelines:
        """Build timelines by aggregating rows by series and ``date``. Days without rows are null.

        Each measure is a single SQL aggregate call, such as ``sum(units)``. Rows outside the period
        create their series but contribute no values, as do rows without a date if ``keep_undated``.
        See ``fortnights.pack`` for ``together``.

        If ``period`` is None, it is inferred from the earliest and latest dates. The series are then
        checkpointed eagerly, so that finding those dates needs no second scan.
        """
        in_range = (
            F.isnotnull("fortnight")
            if period is None
            else F.col("fortnight").between(*_fortnight_bounds(period))
        )
        series = (
            fortnights.pack(rows, keys, together, **measures)
            .groupBy(*keys)
            .agg(
                F.min("first_date").alias("first_date"),
                F.max("last_date").alias("last_date"),
                F.count("fortnight").alias("fortnights"),
                *(
                    F.collect_list(F.when(in_range, F.struct("fortnight", name))).alias(
                        name
                    )
                    for name in measures
                ),
            )
        )
        if not keep_undated:
            series = series.filter("fortnights > 0")
        if period is None:
            series = checkpoint(series)
            start, end = series.agg(F.min("first_date"), F.max("last_date")).first()
            period = Period.between(start, end) if start else EMPTY_PERIOD
        frame = series.select(
            *keys, *(_align_fortnights(name, period).alias(name) for name in measures)
        )
        return cls(frame, tuple(keys), period, tuple(measures))

    @property
    def attributes(self) -> list[str]:
        """The names of all non-measure columns, including the keys."""
        return [name for name in self.frame.columns if name not in self.measures]

    def during(self, measure: str, period: Period) -> Column:
        """Return a measure aligned to ``period``, with nulls on days that the timelines don't cover."""
        if period == self.period:
            return F.col(measure)
        offset = (period.start - self.period.start).days
        left_padding = min(max(-offset, 0), period.days)
        overlap_days = max(
            min(self.period.days, offset + period.days) - max(offset, 0), 0
        )
        overlap = F.slice(measure, max(offset, 0) + 1, overlap_days)
        if overlap_days == period.days:
            return overlap
        return F.concat(
            arrays.null_array(left_padding),
            overlap,
            arrays.null_array(period.days - left_padding - overlap_days),
        )

    def lagged(self, measure: str, days: int) -> Column:
        """Return a measure's array lagged by ``days`` days."""
        return self.during(measure, self.period.shifted(-days))

    def over(self, period: Period) -> Timelines:
        """Reindex the timelines to another period, truncating or padding with nulls."""
        if period == self.period:
            return self
        frame = self.frame.withColumns(
            {name: self.during(name, period) for name in self.measures}
        )
        return replace(self, frame=frame, period=period)

    def trailing_sums(self, days: int) -> Timelines:
        """Compute each measure's rolling sum over the trailing ``days`` days, starting at the first full window."""
        frame = self.frame.withColumns(
            {name: arrays.sliding_sums(name, days) for name in self.measures}
        )
        return replace(
            self,
            frame=frame,
            period=self.period.last(max(self.period.days - days + 1, 0)),
        )

    def only(self, *measures: str) -> Timelines:
        """Select the given measures, keeping all attributes."""
        return replace(
            self,
            frame=self.frame.select(*self.attributes, *measures),
            measures=measures,
        )

    def with_measures(self, **measures: Column) -> Timelines:
        """Add or replace daily measure arrays."""
        names = tuple(dict.fromkeys([*self.measures, *measures]))
        return replace(self, frame=self.frame.withColumns(measures), measures=names)

    def with_attributes(self, **attributes: Column) -> Timelines:
        """Add or replace series-level attributes."""
        return replace(self, frame=self.frame.withColumns(attributes))

    def look_up(
        self, lookup_df: DataFrame, on: Sequence[str] | None = None
    ) -> Timelines:
        """Left-join attributes from a lookup table that is unique per series, or per the key subset ``on``.

        With ``on``, Spark chooses by size between a broadcast join and a join that splits skewed keys.
        """
        joined = (
            self.frame.join(lookup_df, list(on), "left")
            if on
            else join_summary(self.frame, lookup_df, self.keys)
        )
        return replace(self, frame=joined)

    def join(self, other: Timelines, how: str = "left") -> Timelines:
        """Join other timelines, aligned to this period. A series missing from one side is all null on that side."""
        measures = (*self.measures, *other.measures)
        # Spark estimates an array as one element and might broadcast these wide rows. A sort-merge join can spill.
        joined = self.frame.join(
            other.over(self.period).frame.hint("merge"), list(self.keys), how
        )
        padded = {
            name: F.coalesce(name, arrays.null_array(self.period.days))
            for name in measures
        }
        return replace(self, frame=joined.withColumns(padded), measures=measures)

    def checkpointed(self) -> Timelines:
        """Eagerly checkpoint the timelines, for jobs that run several actions on them."""
        return replace(self, frame=checkpoint(self.frame))

    def daily_rows(self, *measures: str) -> DataFrame:
        """Explode to one row per series and day: ``date``, the attributes and the given measures (default: all)."""
        first_measure, *other_measures = measures or self.measures
        series = self.frame if self.period.days else self.frame.limit(0)
        # Plain posexplode would add a filter on the array's size, which evaluates the array a second time.
        daily_df = series.select(
            *self.attributes,
            *other_measures,
            F.posexplode_outer(first_measure).alias("_day", first_measure),
        )
        return daily_df.select(
            self.period.date_at("_day").alias("date"),
            *self.attributes,
            first_measure,
            *(F.get(name, "_day").alias(name) for name in other_measures),
        )

    def runs(self, measure: str, predicate: Callable[[Column], Column]) -> DataFrame:
        """Return one row per run of consecutive days on which a measure satisfies ``predicate``.

        Each row contains the attributes, ``start_date``, ``end_date`` and ``run_days``.
        """
        run_bounds = arrays.find_true_runs(F.transform(measure, predicate))
        return self.frame.select(
            *self.attributes, F.inline(run_bounds).alias("_first", "_last")
        ).select(
            *self.attributes,
            self.period.date_at("_first").alias("start_date"),
            self.period.date_at("_last").alias("end_date"),
            (F.col("_last") - F.col("_first") + 1).alias("run_days"),
        )


def complete_daily_grid(
    df: DataFrame, keys: Sequence[str], value_cols: Sequence[str], period: Period
) -> DataFrame:
    """Fill date gaps so that every key has one row per day of the period, with null ``value_cols`` on added days.

    The input must have at most one row per key and date. Null keys form their own series.
    """
    measures = {name: f"max({name})" for name in value_cols}
    return Timelines.from_rows(
        df, keys, period, keep_undated=True, **measures
    ).daily_rows()


def forward_fill(
    timelines: Timelines, measure: str, into: str, default: float = 0.0
) -> Timelines:
    """Forward-fill a measure, using ``default`` for days before its first non-null value."""
    return timelines.with_measures(**{into: arrays.carried_forward(measure, default)})


def flag_outliers_iqr(
    timelines: Timelines, measure: str, factor: float = 1.5
) -> DataFrame:
    """Return the daily rows with their series' ``q1``, ``q3``, Tukey fences and an ``outlier_flag``.

    A value is an outlier when it lies strictly more than ``factor`` interquartile ranges outside
    the exact quartiles. Nulls are excluded from the quartiles and are never outliers.
    """
    q1 = F.get("_quartiles", 0)
    q3 = F.get("_quartiles", 1)
    margin = (q3 - q1) * factor
    daily_df = (
        timelines.with_attributes(
            _quartiles=arrays.array_quantiles(measure, 0.25, 0.75)
        )
        .with_attributes(q1=q1, q3=q3, lower_fence=q1 - margin, upper_fence=q3 + margin)
        .daily_rows()
    )
    is_outlier = ~F.col(measure).between(F.col("lower_fence"), F.col("upper_fence"))
    return daily_df.drop("_quartiles").withColumn(
        "outlier_flag", F.ifnull(is_outlier, F.lit(False))
    )


def _fortnight_bounds(period: Period) -> list[Column]:
    """Return a period's first and last fortnight numbers as literals."""
    return [F.lit(fortnights.locate(day)[0]) for day in (period.start, period.end)]


@reused
def _align_fortnights(entries_col: str, period: Period) -> Column:
    """Flatten (fortnight, values) entries into a daily array for ``period``, with nulls for missing fortnights."""
    fortnight_numbers = F.sequence(*_fortnight_bounds(period))
    null_fortnight = arrays.null_array(fortnights.DAYS_PER_FORTNIGHT)
    _, start_offset = fortnights.locate(period.start)

    def look_up_fortnights(fortnight_map: Column) -> Column:
        return F.transform(
            fortnight_numbers,
            lambda number: F.ifnull(
                F.try_element_at(fortnight_map, number), null_fortnight
            ),
        )

    return F.slice(
        F.flatten(
            arrays.evaluate_once(F.map_from_entries(entries_col), look_up_fortnights)
        ),
        start_offset + 1,
        period.days,
    )
