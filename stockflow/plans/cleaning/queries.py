"""Queries that clean and audit the raw feeds in a data directory."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from stockflow.errors import ConfigurationError, InputError
from stockflow.functions.dates import COMMON_DATE_FORMATS
from stockflow.plans.cleaning import audit, tables
from stockflow.plans.warehouse import Warehouse
from stockflow.session import run_concurrently
from stockflow.settings import DEFAULTS, Settings
from stockflow.sources import filesystem
from stockflow.sources.files import write_table
from stockflow.sources.raw import RawFolder, load_raw_inputs
from stockflow.sources.scratch import new_scratch_path

DATED_FEEDS = (
    "sales_daily",
    "inventory_daily",
    "purchase_orders",
    "calendar",
    "goods_receipts",
)
COMMON_DATE_SETTINGS = replace(DEFAULTS, date_formats=COMMON_DATE_FORMATS)


def clean_sales_rows(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return all sales rows with ids, dates and numbers parsed by the rules shared across jobs."""
    return Warehouse.open(spark, data_dir, settings).sales_rows


def clean_calendar(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the typed calendar, deduplicated and sorted by date."""
    return Warehouse.open(spark, data_dir, settings).calendar.orderBy("date")


def clean_stores(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the normalised stores table with one row per store."""
    return Warehouse.open(spark, data_dir, settings).stores


def clean_products(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return all product rows with normalised id, category and numeric columns."""
    return tables.clean_products(
        Warehouse.open(spark, data_dir, settings).feed("products")
    )


def clean_purchase_orders(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return one typed row per purchase order, with missing lead times inferred from the dates."""
    return Warehouse.open(spark, data_dir, settings).orders.drop("row_no")


def clean_orders_without_ids(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Deduplicate purchase orders by content, as if the feed had no order id."""
    orders = Warehouse.open(spark, data_dir, settings).feed("purchase_orders")
    return tables.clean_purchase_orders(orders.drop("po_id"))


def validate_raw_inputs(
    spark: SparkSession,
    data_dir: str,
    quarantine_path: str | None = None,
    *,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Quarantine rows with unparseable values and return per-column defect counts for the six input tables."""
    raw_tables = load_raw_inputs(spark, data_dir, settings)
    formats = settings.date_formats
    write_table(
        audit.find_unparseable_rows(raw_tables, formats),
        quarantine_path or new_scratch_path(spark, "quarantine"),
    )
    return audit.profile_column_defects(raw_tables, formats)


def normalize_feed_dates(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    settings: Settings = COMMON_DATE_SETTINGS,
) -> DataFrame:
    """Write copies of the feeds with ISO dates and return a profile of the detected date formats."""
    raw_tables = RawFolder(spark, data_dir, settings)
    target_dir = output_dir or new_scratch_path(spark, "iso-dated-feeds")
    feeds = {name: raw_tables[name] for name in DATED_FEEDS if name in raw_tables}
    if not feeds:
        raise InputError(
            f"missing in {data_dir}: any of the tables {', '.join(DATED_FEEDS)}"
        )
    if filesystem.is_same_path(spark, target_dir, data_dir):
        raise ConfigurationError(
            f"the rewritten feeds cannot replace their originals in {data_dir}"
        )

    def write_normalized_feed(name: str) -> None:
        path = filesystem.join_path(target_dir, f"{name}.parquet")
        write_table(
            tables.with_iso_dates(feeds[name], name, settings.date_formats), path
        )

    run_concurrently(spark, write_normalized_feed, feeds)
    return audit.profile_date_formats(feeds, settings.date_formats)
