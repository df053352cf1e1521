"""Storage layout used by streaming jobs for the latest stock snapshot per series and day.

A recount can supersede a reading of any age, so the snapshot's ``row_no`` is retained for every day.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockflow.operators import fortnights
from stockflow.plans.facts.inventory import DAILY_READING_EXPR
from stockflow.schemas import SERIES_KEYS

LEDGER_COLUMNS = {
    "store_id": "string",
    "sku_id": "string",
    "fortnight": "int",
    "snapshots": "array<struct<row_no: bigint, on_hand_close: double>>",
}


def pack_snapshots(df: DataFrame, **measures: str) -> DataFrame:
    """Pack typed rows into one row per series and fortnight, with ``LEDGER_COLUMNS`` and any extra ``measures``."""
    spread = fortnights.spread(df, SERIES_KEYS)
    packed = fortnights.pack_by_fortnight(
        spread,
        SERIES_KEYS,
        row_no="max(row_no)",
        on_hand_close=DAILY_READING_EXPR,
        **measures
    )
    return packed.withColumn(
        "snapshots", F.arrays_zip("row_no", "on_hand_close")
    ).select(*LEDGER_COLUMNS, *measures)


def later_snapshot(first: Column, second: Column) -> Column:
    """Return whichever of two same-day snapshots has the higher ``row_no``."""
    return F.greatest(first, second)
