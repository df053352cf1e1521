"""Statistics and null filling for arrays of doubles with one element per day, where null marks a missing value."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from stockflow.functions.columns import ColumnOrName, reused


def evaluate_once(value: ColumnOrName, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once per row.

    Spark re-evaluates an expression inside a lambda for each element, and the optimizer may inline
    an expression into the lambda even when it is referenced as a plain column.
    """
    return F.get(F.transform(F.array(value), func), 0)


def null_array(length: int) -> Column:
    """Return an array of ``length`` nulls."""
    return F.array_repeat(F.lit(None), length)


def fill_nulls_with_zero(values: ColumnOrName) -> Column:
    """Replace null elements with 0."""
    return F.transform(values, F.zeroifnull)


def array_sum(values: ColumnOrName) -> Column:
    """Sum the elements, treating nulls as 0."""
    return F.aggregate(values, F.lit(0.0), lambda acc, x: acc + F.zeroifnull(x))


@reused
def array_mean(values: ColumnOrName) -> Column:
    """Compute the mean, treating nulls as 0. Returns 0 for an empty array."""
    return F.zeroifnull(F.try_divide(array_sum(values), F.size(values)))


@reused
def array_std_dev(values: ColumnOrName) -> Column:
    """Compute the sample standard deviation, treating nulls as 0. Returns 0 for fewer than two elements."""
    squared_diffs = evaluate_once(
        array_mean(values),
        lambda mean: F.transform(values, lambda x: F.pow(F.zeroifnull(x) - mean, 2)),
    )
    return F.sqrt(array_sum(squared_diffs) / F.greatest(F.size(values) - 1, F.lit(1)))


@reused
def array_quantiles(values: ColumnOrName, *probabilities: float) -> Column:
    """Return an array of exact, linearly interpolated quantiles of the non-null values."""

    def interpolate(sorted_values: Column, p: Column) -> Column:
        position = (F.size(sorted_values) - 1) * p
        low = F.get(sorted_values, position.cast("int"))
        high = F.get(sorted_values, F.ceil(position).cast("int"))
        return low + (high - low) * (position % 1)

    probability_array = F.lit([float(p) for p in probabilities])
    sorted_array = F.sort_array(F.array_compact(values))
    return evaluate_once(
        sorted_array,
        lambda arr: F.transform(probability_array, lambda p: interpolate(arr, p)),
    )


@reused
def carried_forward(values: ColumnOrName, default: float) -> Column:
    """Forward-fill nulls with the last non-null value, using ``default`` for leading nulls."""

    def fill_segments(arr: Column, starts: Column) -> Column:
        def fill_segment(start: Column, index: Column) -> Column:
            end = F.ifnull(F.get(starts, index + 1), F.size(arr))
            return F.array_repeat(
                F.ifnull(F.get(arr, start), F.lit(float(default))), end - start
            )

        return F.flatten(F.transform(starts, fill_segment))

    def forward_fill(arr: Column) -> Column:
        segment_starts = F.array_compact(
            F.transform(arr, lambda value, i: F.when((i == 0) | F.isnotnull(value), i))
        )
        return evaluate_once(segment_starts, lambda starts: fill_segments(arr, starts))

    return evaluate_once(values, forward_fill)


def find_true_runs(flags: ColumnOrName) -> Column:
    """Return runs of consecutive true values as structs of 0-based ``first`` and ``last`` indices."""

    def find_boundaries(arr: Column, offset: int) -> Column:
        """Return the indices of true elements whose neighbour at ``offset`` is not true."""
        return F.array_compact(
            F.transform(
                arr,
                lambda flag, i: F.when(
                    flag & ~F.get(arr, i + offset).eqNullSafe(True), i
                ),
            )
        )

    runs = evaluate_once(
        flags,
        lambda arr: F.arrays_zip(find_boundaries(arr, -1), find_boundaries(arr, 1)),
    )
    return runs.cast("array<struct<first: int, last: int>>")


def rolling_sums(values: ColumnOrName, window_size: Column) -> Column:
    """Sum each window of ``window_size`` elements, treating nulls as 0. Shorter input yields an empty array."""

    def sum_windows(arr: Column) -> Column:
        starts = F.slice(arr, 1, F.greatest(F.size(arr) - window_size + 1, F.lit(0)))
        return F.transform(
            starts, lambda _, i: array_sum(F.slice(arr, i + 1, window_size))
        )

    return evaluate_once(values, sum_windows)


@reused
def sliding_sums(values: ColumnOrName, window_size: int) -> Column:
    """Compute ``rolling_sums`` for a fixed window size in a few passes by adding shifted half-window sums.

    Differencing a cumulative sum would take one pass, but would leave floating-point error in all-zero windows.
    """

    def add_shifted(left: Column, right: Column, shift: int) -> Column:
        return F.array_compact(
            F.zip_with(
                left, F.slice(right, shift + 1, F.size(right)), lambda a, b: a + b
            )
        )

    def sum_windows(arr: Column, size: int) -> Column:
        if size == 1:
            return arr
        if size % 2:
            return add_shifted(sum_windows(arr, size - 1), arr, size - 1)
        return evaluate_once(
            sum_windows(arr, size // 2), lambda sums: add_shifted(sums, sums, size // 2)
        )

    return evaluate_once(
        fill_nulls_with_zero(values), lambda arr: sum_windows(arr, window_size)
    )
