"""Lazily built warehouse tables derived from a set of raw feeds."""

from __future__ import annotations

import threading
from collections.abc import Mapping
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from stockflow.errors import ValidationError
from stockflow.operators.period import EMPTY_PERIOD, Period
from stockflow.operators.relational import empty_table
from stockflow.operators.timelines import Timelines
from stockflow.operators.validation import require_columns
from stockflow.plans.cleaning import tables
from stockflow.plans.facts import inventory, sales
from stockflow.plans.replenishment import inputs
from stockflow.schemas import OPTIONAL_FEEDS, RAW_COLUMNS, SERIES_KEYS
from stockflow.session import run_concurrently
from stockflow.settings import DEFAULTS, Settings
from stockflow.sources.raw import RawFolder
from stockflow.sources.scratch import checkpoint


class _locked_cached_property(cached_property):
    """A thread-safe cached property that is computed only once under concurrent access."""

    def __get__(self, warehouse: Warehouse | None, owner: type | None = None):
        if warehouse is None:
            return self
        with warehouse._locks.setdefault(self.attrname, threading.Lock()):
            return super().__get__(warehouse, owner)


class Warehouse:
    """Cleaned feeds, daily facts and planning inputs built from raw tables keyed by name.

    A query reads only the feeds it needs, and tables used in the same query reuse shuffle exchanges.
    """

    def __init__(
        self,
        spark: SparkSession,
        raw_tables: Mapping[str, DataFrame],
        settings: Settings = DEFAULTS,
    ):
        self.spark = spark
        self.raw = raw_tables
        self.settings = settings
        self._whole_history = False
        self._locks: dict[str, threading.Lock] = {}

    @classmethod
    def open(
        cls, spark: SparkSession, raw_dir: str, settings: Settings = DEFAULTS
    ) -> Warehouse:
        """Create a warehouse from the raw feeds in a directory."""
        return cls(spark, RawFolder(spark, raw_dir, settings), settings)

    def with_history(self) -> Warehouse:
        """Derive planning demand from the full sales history, avoiding a second scan if the query already reads it."""
        self._whole_history = True
        return self

    def feed(self, name: str) -> DataFrame:
        """Return a raw feed with dates normalized to yyyy-mm-dd, or an empty table for a missing optional feed."""
        if name in OPTIONAL_FEEDS and name not in self.raw:
            return empty_table(
                self.spark,
                {"row_no": "bigint", **dict.fromkeys(RAW_COLUMNS[name], "string")},
            )
        return tables.normalize_dates(self.raw[name], name, self.settings)

    def prepare(self, *table_names: str) -> Warehouse:
        """Build the named tables' plans concurrently, so the short scans for their periods and medians overlap."""
        run_concurrently(self.spark, lambda name: getattr(self, name), table_names)
        return self

    @_locked_cached_property
    def calendar(self) -> DataFrame:
        """The calendar dimension, with one row per date."""
        return self._shared(tables.clean_calendar(self.feed("calendar")))

    @_locked_cached_property
    def stores(self) -> DataFrame:
        """The store dimension, with one row per store."""
        return self._shared(tables.clean_stores(self.feed("stores")))

    @_locked_cached_property
    def catalog(self) -> DataFrame:
        """The product catalog, with one row per SKU."""
        products_df = tables.clean_products(self.feed("products"))
        return self._keyed(self._shared(tables.product_catalog(products_df)), "sku_id")

    @_locked_cached_property
    def orders(self) -> DataFrame:
        """Cleaned purchase orders, with one row per order."""
        return self._shared(tables.clean_purchase_orders(self.feed("purchase_orders")))

    @_locked_cached_property
    def lead_times(self) -> inputs.LeadTimes | None:
        """Median purchase order lead times."""
        return inputs.compute_median_lead_times(self.orders)

    @_locked_cached_property
    def receipts(self) -> DataFrame:
        """All goods receipt records, with typed columns."""
        return tables.clean_receipts(self.feed("goods_receipts"))

    @_locked_cached_property
    def planning_settings(self) -> DataFrame:
        """Planner settings, with one row per configured series."""
        return tables.clean_planning_settings(self.feed("planning_settings"))

    @_locked_cached_property
    def sales_rows(self) -> DataFrame:
        """Sales records with typed columns, deduplicated if ``count_repeats_once`` is enabled."""
        sales_df = tables.clean_sales(self._sales_feed)
        return (
            sales.deduplicate_sales(sales_df)
            if self.settings.count_repeats_once
            else sales_df
        )

    @_locked_cached_property
    def stock_rows(self) -> DataFrame:
        """Stock snapshots with typed columns."""
        return tables.clean_inventory(self._stock_feed)

    @_locked_cached_property
    def sales_period(self) -> Period | None:
        """The period from the first to the last valid sales date."""
        return Period.observed(self._sales_feed)

    @_locked_cached_property
    def stock_period(self) -> Period | None:
        """The period from the first to the last valid snapshot date."""
        return Period.observed(self._stock_feed)

    def require_sales_period(self) -> Period:
        """Return the sales period, or raise ``ValidationError`` if there is none."""
        return _require_period(self.sales_period, "sales_daily")

    def require_stock_period(self) -> Period:
        """Return the snapshot period, or raise ``ValidationError``. Its end is the as-of date for all planning."""
        return _require_period(self.stock_period, "inventory_daily")

    @_locked_cached_property
    def sales(self) -> Timelines:
        """Daily units sold per series."""
        return self._sales_timelines(self.require_sales_period())

    @_locked_cached_property
    def planning_sales(self) -> Timelines:
        """Daily units sold per series over the demand planning lookback window."""
        if self._whole_history:
            return self.sales.over(self.sales.period.last(self.settings.demand_days))
        window = self.require_sales_period().last(self.settings.demand_days)
        return sales.build_recent_sales_timelines(
            self.sales_rows, window, together=self.settings.count_repeats_once
        )

    @_locked_cached_property
    def sales_and_true_demand(self) -> Timelines:
        """Daily units sold per series, with true demand where it is recorded."""
        measures = {
            "units_sold": sales.DAILY_UNITS_EXPR,
            "true_demand_units": "sum(true_demand_units)",
        }
        return Timelines.from_rows(
            self.sales_rows, SERIES_KEYS, self.require_sales_period(), **measures
        )

    @_locked_cached_property
    def stock(self) -> Timelines:
        """Daily snapshot values and forward-filled stock per series."""
        return inventory.build_stock_timelines(
            self.stock_rows, self.require_stock_period()
        )

    @_locked_cached_property
    def daily_units(self) -> DataFrame:
        """The sales fact's units and calendar columns, which do not require the products feed."""
        self.prepare("sales", "calendar")
        return sales.enrich_calendar(
            self.sales.daily_rows(), self.calendar, self.sales.period
        )

    @_locked_cached_property
    def daily_stock(self) -> DataFrame:
        """The inventory fact without days of cover, so it does not require the sales feed."""
        return inventory.daily_stock(self.stock)

    @_locked_cached_property
    def stock_today(self) -> DataFrame:
        """The last day of ``daily_stock``, with the date on which each series was first stocked."""
        return inventory.get_closing_stock(
            self.stock_rows, self.require_stock_period().end
        )

    @_locked_cached_property
    def trailing_demand(self) -> DataFrame:
        """Trailing average demand per series, used to calculate days of cover."""
        window = (self.sales_period or EMPTY_PERIOD).last(self.settings.cover_days)
        return inventory.trailing_avg_demand(self.sales_rows, window)

    @_locked_cached_property
    def fact_sales(self) -> DataFrame:
        """The curated daily sales fact table."""
        self.prepare("sales", "calendar", "catalog")
        return sales.fact_sales(self.sales, self.calendar, self.catalog, self.settings)

    @_locked_cached_property
    def fact_inventory(self) -> DataFrame:
        """The curated daily inventory fact table."""
        self.prepare("stock", "trailing_demand")
        return inventory.fact_inventory(self.stock, self.trailing_demand)

    @_locked_cached_property
    def planning_demand(self) -> DataFrame:
        """The demand columns of the replenishment inputs, which do not require orders or products."""
        return inputs.round_demand(
            inputs.compute_demand_stats(self.planning_sales, self.settings.demand_days)
        )

    @_locked_cached_property
    def replenishment_inputs(self) -> DataFrame:
        """The curated replenishment inputs for each series."""
        self.prepare("planning_sales", "lead_times", "catalog")
        inputs_df = inputs.replenishment_inputs(
            self.planning_sales, self.lead_times, self.catalog, self.settings
        )
        return self._shared(inputs_df)

    def _sales_timelines(self, period: Period | None, **measures: str) -> Timelines:
        # Deduplication has already colocated the rows of each two-week bucket.
        colocated = self.settings.count_repeats_once
        return sales.build_sales_timelines(
            self.sales_rows, period, self.settings.gaps_as_zero, colocated, **measures
        )

    def _shared(self, df: DataFrame) -> DataFrame:
        """Hook for tables with multiple consumers. A no-op here, since Spark reuses the work within a query."""
        return df

    def _keyed(self, df: DataFrame, *keys: str) -> DataFrame:
        """Hook for declaring a unique key, which lets Spark eliminate a left join whose columns are unused."""
        return df

    @_locked_cached_property
    def _sales_feed(self) -> DataFrame:
        return tables.filter_date_range(
            self.feed("sales_daily"), "sales_daily", self.settings
        )

    @_locked_cached_property
    def _stock_feed(self) -> DataFrame:
        return tables.filter_date_range(
            self.feed("inventory_daily"), "inventory_daily", self.settings
        )


class MaterializedWarehouse(Warehouse):
    """A warehouse for jobs that run many actions. It scans each feed once, which matters most for text formats.

    On first use it materializes one row per series, order, SKU or day, and derives all other tables from those.
    """

    @_locked_cached_property
    def sales(self) -> Timelines:
        return self._counted_sales.only("units_sold")

    @_locked_cached_property
    def planning_sales(self) -> Timelines:
        return self.sales

    @_locked_cached_property
    def stock(self) -> Timelines:
        stock = inventory.build_stock_timelines(self.stock_rows, period=None)
        _require_period(stock.period, "inventory_daily")
        return stock

    @_locked_cached_property
    def trailing_demand(self) -> DataFrame:
        demand_df = inventory.trailing_avg_demand_from_totals(
            self._counted_sales, self.settings.cover_days
        )
        return self._keyed(demand_df, *SERIES_KEYS)

    @_locked_cached_property
    def _counted_sales(self) -> Timelines:
        require_columns(self.sales_rows, ["units_sold"], "sales_daily")
        sales_with_counts = self._sales_timelines(None, row_count="count(*)")
        _require_period(sales_with_counts.period, "sales_daily")
        return sales_with_counts

    def _shared(self, df: DataFrame) -> DataFrame:
        return checkpoint(df)

    def _keyed(self, df: DataFrame, *keys: str) -> DataFrame:
        # Checkpoints lose uniqueness metadata, so Spark would shuffle every series just to check a fact is non-empty.
        return df.dropDuplicates(list(keys))


def _require_period(period: Period | None, table_name: str) -> Period:
    if period is None or not period.days:
        raise ValidationError(f"no row of {table_name} has a valid date")
    return period
