"""Convert raw feeds to typed tables. Deduplication orders rows with the same key by ``row_no``."""

import logging
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockflow.functions.columns import date_literal
from stockflow.functions.dates import ISO_DATE, parse_date_with_formats
from stockflow.functions.parsing import as_date
from stockflow.operators.cleaning import (
    coerce_dates,
    coerce_numbers,
    dedup_by_key,
    normalize_ids,
    normalize_labels,
    with_optional_columns,
)
from stockflow.schemas import RAW_COLUMNS, SERIES_KEYS, ColumnKind
from stockflow.settings import Settings

log = logging.getLogger(__name__)

# Deduplication key for feeds without order ids.
ORDER_DEDUP_COLUMNS = (*SERIES_KEYS, "order_date", "expected_receipt_date", "order_qty")


def cast_columns(raw_df: DataFrame, table: str) -> DataFrame:
    """Cast each column according to its declared kind, preserving all rows and any undeclared columns."""

    def get_columns(*kinds: ColumnKind) -> list[str]:
        return [name for name, kind in RAW_COLUMNS[table].items() if kind in kinds]

    return (
        raw_df.transform(normalize_ids, get_columns(ColumnKind.ID, ColumnKind.CODE))
        .transform(normalize_labels, get_columns(ColumnKind.LABEL))
        .transform(coerce_dates, get_columns(ColumnKind.DATE))
        .transform(coerce_numbers, get_columns(ColumnKind.NUMBER))
        .transform(coerce_numbers, get_columns(ColumnKind.FLAG), fill=0, as_int=True)
    )


def get_date_columns(raw_df: DataFrame, table: str) -> list[str]:
    """Return the declared date columns present in the feed."""
    return [
        name
        for name, kind in RAW_COLUMNS[table].items()
        if kind is ColumnKind.DATE and name in raw_df.columns
    ]


def with_iso_dates(raw_df: DataFrame, table: str, formats: Sequence[str]) -> DataFrame:
    """Reformat date columns as yyyy-mm-dd strings, or null where no format matches."""
    return raw_df.withColumns(
        {
            name: parse_date_with_formats(name, formats).cast("string")
            for name in get_date_columns(raw_df, table)
        }
    )


def normalize_dates(raw_df: DataFrame, table: str, settings: Settings) -> DataFrame:
    """Convert dates from any accepted format to the ISO format that the strict parser expects."""
    formats = settings.date_formats_of(table)
    return raw_df if formats == (ISO_DATE,) else with_iso_dates(raw_df, table, formats)


def filter_date_range(df: DataFrame, table: str, settings: Settings) -> DataFrame:
    """Drop rows outside the configured date range and log their count. Rows without a valid date are kept."""
    bounds = settings.earliest_date, settings.latest_date
    if bounds == (date.min, date.max):
        return df
    in_range = F.ifnull(
        as_date("date").between(*map(date_literal, bounds)), F.lit(True)
    )
    if dropped_count := df.filter(~in_range).count():
        log.warning(
            "left out %d rows of %s that are dated outside %s to %s",
            dropped_count,
            table,
            *bounds,
        )
    return df.filter(in_range)


def _select_typed_columns(raw_df: DataFrame, table: str, *extra_cols: str) -> DataFrame:
    return cast_columns(
        raw_df.select(
            *extra_cols,
            *(name for name in RAW_COLUMNS[table] if name in raw_df.columns),
        ),
        table,
    )


def _cast_and_deduplicate(raw_df: DataFrame, table: str, *keys: str) -> DataFrame:
    return dedup_by_key(
        _select_typed_columns(raw_df, table, "row_no"), keys, "row_no"
    ).drop("row_no")


def clean_sales(raw_df: DataFrame) -> DataFrame:
    """Cast the sales feed, keeping duplicates and rows with unparseable values."""
    return _select_typed_columns(raw_df, "sales_daily")


def clean_inventory(raw_df: DataFrame) -> DataFrame:
    """Cast all stock snapshots, adding a null ``on_hand_close`` column if the feed lacks one."""
    return with_optional_columns(
        _select_typed_columns(raw_df, "inventory_daily", "row_no"),
        {"on_hand_close": "double"},
    )


def clean_calendar(raw_df: DataFrame) -> DataFrame:
    """Keep the first row per date, casting the weekday and flags to integers (0 if unparseable)."""
    return _cast_and_deduplicate(raw_df, "calendar", "date")


def clean_stores(raw_df: DataFrame) -> DataFrame:
    """Keep the first row per store, with region and size in upper case."""
    return _cast_and_deduplicate(raw_df, "stores", "store_id")


def clean_planning_settings(raw_df: DataFrame) -> DataFrame:
    """Cast the planning settings and keep the first row per series."""
    return _cast_and_deduplicate(raw_df, "planning_settings", *SERIES_KEYS)


def clean_receipts(raw_df: DataFrame) -> DataFrame:
    """Cast the goods receipts feed, keeping ``row_no`` and duplicate rows."""
    return _select_typed_columns(raw_df, "goods_receipts", "row_no")


def clean_products(raw_df: DataFrame) -> DataFrame:
    """Cast the products feed, keeping ``row_no`` and duplicate SKUs."""
    return _select_typed_columns(raw_df, "products", "row_no")


def product_catalog(products: DataFrame) -> DataFrame:
    """Deduplicate cleaned products, keeping the first row per SKU."""
    return dedup_by_key(products, ["sku_id"], "row_no").drop("row_no")


def clean_purchase_orders(raw_df: DataFrame) -> DataFrame:
    """Keep the first row per order, including ``row_no``, and infer missing lead times where possible.

    Orders are deduplicated by ``po_id``, or by content if the feed has no such column.
    """
    orders = _select_typed_columns(raw_df, "purchase_orders", "row_no")
    keys = (
        ["po_id"]
        if "po_id" in orders.columns
        else [name for name in ORDER_DEDUP_COLUMNS if name in orders.columns]
    )
    return infer_lead_time(dedup_by_key(orders, keys, "row_no") if keys else orders)


def infer_lead_time(orders: DataFrame) -> DataFrame:
    """Fill null lead times with the days from order to expected receipt, which may be negative."""
    if not {"lead_time_days", "order_date", "expected_receipt_date"} <= set(
        orders.columns
    ):
        return orders
    planned_days = F.datediff("expected_receipt_date", "order_date")
    return orders.withColumn(
        "lead_time_days", F.coalesce("lead_time_days", planned_days)
    )
