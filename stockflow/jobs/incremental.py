"""Daily fact tables loaded incrementally, one delivery of raw rows at a time.

Each delivery is parsed, reduced and appended, so cost scales with its size and existing files are not rewritten.
One new day can change the outlier flags and days of cover across a series' entire history. Those columns
and the gap-filled days are therefore derived on read rather than stored, which gives the same result as
a full rebuild from all deliveries.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockflow.errors import InputError
from stockflow.functions.numeric import total
from stockflow.operators import fortnights
from stockflow.operators.cleaning import with_optional_columns
from stockflow.operators.period import EMPTY_PERIOD, Period
from stockflow.plans.cleaning.tables import (
    clean_inventory,
    clean_sales,
    normalize_dates,
    filter_date_range,
)
from stockflow.plans.facts.inventory import (
    fact_inventory,
    last_daily_snapshot,
    build_stock_timelines,
)
from stockflow.plans.facts.quality import quality_summary
from stockflow.plans.facts.sales import fact_sales, build_sales_timelines
from stockflow.plans.warehouse import Warehouse
from stockflow.schemas import (
    FACT_INVENTORY,
    FACT_SALES,
    SERIES_KEYS,
    SERIES_DAY_COLUMNS,
    SNAPSHOT_COLUMNS,
)
from stockflow.settings import DEFAULTS, Settings
from stockflow.sources.appended_table import MergeOnReadTable
from stockflow.sources.files import write_table
from stockflow.sources.filesystem import join_path
from stockflow.sources.raw import RawFolder
from stockflow.sources.stored_table import ChangeId


def apply_delivery(
    spark: SparkSession,
    delivery_id: str,
    delivery_folder: str,
    master_folder: str,
    table_folder: str,
    settings: Settings = DEFAULTS,
    export_folder: str | None = None,
) -> DataFrame:
    """Merge a delivery's sales and inventory snapshots into both fact tables and return its row counts.

    ``master_folder`` contains the raw calendar and products. If ``export_folder`` is set, both fact tables
    are also exported there in full, and their row and outlier counts are returned instead.
    """
    delivery = RawFolder(spark, delivery_folder, settings)
    master = Warehouse.open(spark, master_folder, settings)
    raw_sales = delivery["sales_daily"]
    raw_inventory = delivery["inventory_daily"]
    if dict(raw_inventory.dtypes).get("row_no") != "bigint":
        raise InputError(
            f"inventory_daily in {delivery_folder} needs a row_no that counts on between deliveries"
        )
    # Both facts share one sales table, so applying the delivery to the inventory fact updates both.
    inventory = IncrementalInventoryFact(spark, table_folder, settings)
    inventory.apply(delivery_id, raw_inventory, raw_sales)
    if export_folder is None:
        return quality_summary(delivery)
    sales = IncrementalSalesFact(
        spark, table_folder, master.calendar, master.catalog, settings
    )
    facts = {FACT_SALES: sales.read(), FACT_INVENTORY: inventory.read()}
    return quality_summary(
        {
            name: write_table(fact, join_path(export_folder, name))
            for name, fact in facts.items()
        }
    )


class _DeliveredSales:
    """Storage for distinct parsed sales rows and their occurrence counts."""

    _ROW = SERIES_DAY_COLUMNS | {"units_sold": "double", "true_demand_units": "double"}

    def __init__(self, spark: SparkSession, folder: str, settings: Settings):
        self._table = MergeOnReadTable(
            spark,
            join_path(folder, "sales"),
            self._ROW | {"copies": "bigint"},
            self._counted,
        )
        self._settings = settings

    def add(self, delivery_id: str, raw_sales: DataFrame) -> None:
        sales = with_optional_columns(
            clean_sales(normalize_dates(raw_sales, "sales_daily", self._settings)),
            self._ROW,
        )
        self._table.add(sales.withColumn("copies", F.lit(1)), ChangeId(delivery_id))

    def read(self) -> DataFrame:
        """Return sales with ``units_sold`` multiplied by ``copies``, which is 1 when deduplication is enabled."""
        deduplicate = self._settings.count_repeats_once
        sales = (
            self._table.read().withColumn("copies", F.lit(1))
            if deduplicate
            else self._table.unresolved()
        )
        filtered_sales = filter_date_range(sales, "sales_daily", self._settings)
        return filtered_sales.withColumn(
            "units_sold", F.col("units_sold") * F.col("copies")
        )

    def _counted(self, df: DataFrame) -> DataFrame:
        grouped = fortnights.spread(df, SERIES_KEYS).groupBy(*self._ROW, "fortnight")
        return grouped.agg(F.sum("copies").alias("copies")).drop("fortnight")


class IncrementalSalesFact:
    """Incremental sales fact table stored in ``folder`` and enriched with a cleaned calendar and catalog."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        calendar: DataFrame,
        catalog: DataFrame,
        settings: Settings = DEFAULTS,
    ):
        self._sales = _DeliveredSales(spark, folder, settings)
        self._calendar = calendar
        self._catalog = catalog
        self._settings = settings

    def apply(self, delivery_id: str, raw_sales: DataFrame) -> None:
        """Merge a delivery into the fact table, skipping it if its ID was already applied."""
        self._sales.add(delivery_id, raw_sales)

    def read(self) -> DataFrame:
        """Return the current sales fact table."""
        sales = self._sales.read()
        timelines = build_sales_timelines(
            sales,
            Period.observed(sales) or EMPTY_PERIOD,
            self._settings.gaps_as_zero,
            together=True,
        )
        return fact_sales(timelines, self._calendar, self._catalog, self._settings)


class IncrementalInventoryFact:
    """Incremental inventory fact table stored in ``folder``.

    Sales and each day's latest snapshot are stored in separate tables. Writes to both are idempotent,
    so a run that fails between them can be recovered by reapplying the delivery.
    """

    def __init__(self, spark: SparkSession, folder: str, settings: Settings = DEFAULTS):
        self._sales = _DeliveredSales(spark, folder, settings)
        self._snapshots = MergeOnReadTable(
            spark, join_path(folder, "snapshots"), SNAPSHOT_COLUMNS, last_daily_snapshot
        )
        self._settings = settings

    def apply(
        self, delivery_id: str, raw_inventory: DataFrame, raw_sales: DataFrame
    ) -> None:
        """Merge a delivery of inventory and sales into the fact table, skipping it if its ID was already applied."""
        snapshots = clean_inventory(
            normalize_dates(raw_inventory, "inventory_daily", self._settings)
        )
        self._sales.add(delivery_id, raw_sales)
        self._snapshots.add(snapshots, ChangeId(delivery_id))

    def read(self) -> DataFrame:
        """Return the current inventory fact table."""
        sales = self._sales.read()
        snapshots = filter_date_range(
            self._snapshots.unresolved(), "inventory_daily", self._settings
        )
        lookback_period = (Period.observed(sales) or EMPTY_PERIOD).last(
            self._settings.cover_days
        )
        mean_units = (total("units_sold") / F.sum("copies")).alias(
            "avg_daily_demand_4w"
        )
        demand = (
            sales.filter(lookback_period.holds()).groupBy(*SERIES_KEYS).agg(mean_units)
        )
        return fact_inventory(
            build_stock_timelines(
                snapshots, Period.observed(snapshots) or EMPTY_PERIOD, together=True
            ),
            demand,
        )
