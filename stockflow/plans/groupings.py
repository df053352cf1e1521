"""Grouping dimensions for reports."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Group label for the grand total in reports that also list individual groups.
TOTAL = "TOTAL"


def week_start() -> Column:
    """Return the Monday on or before each row's ``date``."""
    return F.trunc("date", "week")


def sku_prefix_category(df: DataFrame, length: int = 3) -> DataFrame:
    """Derive ``category`` from the SKU prefix, unless the column already exists."""
    return (
        df
        if "category" in df.columns
        else df.withColumn("category", F.substring("sku_id", 1, length))
    )


def also_in_total(df: DataFrame, group: str) -> DataFrame:
    """Emit each row twice: once in its own group and once in the ``TOTAL`` group."""
    return df.withColumn(group, F.explode(F.array(group, F.lit(TOTAL))))
