"""Daily measures packed into one row per key and fortnight, with an array slot for each day.

A feed has about one row per key and day, so aggregating by day would barely reduce shuffle volume.
Packing shuffles up to fourteen days under one key, and same-day duplicates are still combined map-side.
This requires each task to see many days per key. A task reading part of a large feed sees few, and would
expand each row into a wide, sparse fortnight, so large feeds are repartitioned before packing.
Fortnights are numbered from the Unix epoch, so rows packed in different runs stay aligned.
"""

import math
from collections.abc import Callable, Sequence
from datetime import date
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockflow.sources import filesystem

# More days would mean fewer rows, but wider and sparser ones.
DAYS_PER_FORTNIGHT = 14
FORTNIGHT_OF_DATE = f"int(floor(unix_date(date) / {DAYS_PER_FORTNIGHT}))"
# Daily rows per partition in ``spread``: few enough for a small hash table, but enough to avoid small files.
MAX_TASK_ROWS = 1_000_000
MIN_TASK_ROWS = 50_000
# Inputs up to this size hold at most a few million rows, which can be packed in memory regardless of row order.
SMALL_FEED_BYTES = 16_000_000


def locate(day: date) -> tuple[int, int]:
    """Return a date's fortnight number and its 0-based slot within that fortnight."""
    return divmod((day - date(1970, 1, 1)).days, DAYS_PER_FORTNIGHT)


def date_at(slot: Column) -> Column:
    """Return the date of a 0-based slot in the row's ``fortnight``."""
    return F.date_from_unix_date(F.col("fortnight") * DAYS_PER_FORTNIGHT + slot)


def with_fortnight(rows: DataFrame) -> DataFrame:
    """Add a ``fortnight`` column derived from ``date``."""
    return rows.withColumn("fortnight", F.expr(FORTNIGHT_OF_DATE))


def spread(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add ``fortnight`` and repartition by key and fortnight. Runs an eager count to size the partitions.

    An aggregate that keeps nearly every row would otherwise hold a whole file split in memory, which
    is tens of millions of rows for these highly compressed feeds. Grouping by at least the keys
    and ``fortnight`` needs no further shuffle, and writes each key's fortnight to a single file.
    """
    row_count = rows.count()
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(
        math.ceil(row_count / MAX_TASK_ROWS),
        min(row_count // MIN_TASK_ROWS, parallelism),
        1,
    )
    return with_fortnight(rows).repartition(num_partitions, *keys, "fortnight")


def is_large(rows: DataFrame) -> bool:
    """Return whether the total input file size exceeds ``SMALL_FEED_BYTES``, without reading any rows."""
    file_sizes = (
        filesystem.get_file_size(rows.sparkSession, path) for path in rows.inputFiles()
    )
    return any(total_bytes > SMALL_FEED_BYTES for total_bytes in accumulate(file_sizes))


def pack(
    rows: DataFrame, keys: Sequence[str], together: bool = False, **measures: str
) -> DataFrame:
    """Aggregate by ``date`` into one row per key and ``fortnight``, which is null for rows without a date.

    Each measure is a single SQL aggregate call, such as ``sum(units)``. ``first_date`` and
    ``last_date`` are the earliest and latest dates with data. Set ``together`` if the rows are already
    co-located, as after ``spread``, to skip repartitioning regardless of input size.
    """
    daily_df = with_fortnight(rows)
    if not together and is_large(rows):
        daily_df = daily_df.repartition(*keys, "fortnight")
    return pack_by_fortnight(daily_df, keys, **measures)


def pack_by_fortnight(
    rows: DataFrame, keys: Sequence[str], **measures: str
) -> DataFrame:
    """Like ``pack``, for rows that already have a ``fortnight`` column. Needs no shuffle after ``spread``."""
    indexed_df = rows.withColumn(
        "_slot", F.pmod(F.unix_date("date"), DAYS_PER_FORTNIGHT)
    )
    return indexed_df.groupBy(*keys, "fortnight").agg(
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        *(
            _aggregate_per_day(aggregate).alias(name)
            for name, aggregate in measures.items()
        ),
    )


def unpack(packed_df: DataFrame, keys: Sequence[str], *measures: str) -> DataFrame:
    """Explode packed fortnights into one row per key and ``date``."""
    daily_df = packed_df.select(
        *keys,
        "fortnight",
        F.posexplode_outer(F.arrays_zip(*measures)).alias("_slot", "_day"),
    )
    return daily_df.select(date_at(F.col("_slot")).alias("date"), *keys, "_day.*")


def merge(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    **measures: Callable[[Column, Column], Column],
) -> DataFrame:
    """Full-outer-join two packed tables, combining matching fortnights element-wise with each measure's function."""
    joined = left.alias("left").join(right.alias("right"), [*keys, "fortnight"], "full")

    def merge_measure(name: str) -> Column:
        sides = F.col(f"left.{name}"), F.col(f"right.{name}")
        return F.coalesce(F.zip_with(*sides, measures[name]), *sides).alias(name)

    return joined.select(*keys, "fortnight", *map(merge_measure, measures))


def _aggregate_per_day(aggregate: str) -> Column:
    """Build an array of daily aggregates. Uses the SQL-only FILTER clause so each row updates just its own day."""
    slot_exprs = ", ".join(
        f"{aggregate} FILTER (WHERE _slot = {slot})"
        for slot in range(DAYS_PER_FORTNIGHT)
    )
    return F.expr(f"array({slot_exprs})")
