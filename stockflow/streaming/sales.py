"""Streaming jobs for daily sales totals per store and sales on sold-out days."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stockflow.functions.numeric import total, zero_below
from stockflow.functions.parsing import as_date
from stockflow.operators import fortnights
from stockflow.operators.relational import union_all
from stockflow.plans.cleaning.tables import clean_inventory, clean_sales, cast_columns
from stockflow.schemas import SERIES_KEYS, SERIES_DAY_KEYS, SERIES_DAY_COLUMNS
from stockflow.sources.files import write_table
from stockflow.sources.filesystem import join_path
from stockflow.sources.scratch import staged
from stockflow.sources.stored_table import MONTH_PARTITION_EXPR, ChangeId
from stockflow.streaming.base import StreamJob
from stockflow.streaming.snapshots import LEDGER_COLUMNS, later_snapshot, pack_snapshots

_SECONDS_PER_DAY = 86_400


class StoreDailySales(StreamJob):
    """Aggregates units, revenue, and total and late row counts per store and day. Quarantines rows with no valid date."""

    _TOTALS = {
        "units_sold": "double",
        "revenue": "double",
        "row_count": "bigint",
        "late_rows": "bigint",
    }

    def __init__(self, spark: SparkSession, folder: str, catalog: DataFrame):
        super().__init__(spark, folder)
        self.table = self._stored(
            "totals",
            {"date": "date", "store_id": "string", **self._TOTALS},
            MONTH_PARTITION_EXPR,
        )
        self.quarantine = join_path(folder, "quarantine")
        self._prices = catalog.select("sku_id", "price")

    def apply(self, batch: DataFrame, change: ChangeId) -> None:
        write_table(
            batch.filter(F.isnull(as_date("date"))),
            join_path(self.quarantine, f"batch={change.sequence}"),
        )
        utc_day_received = F.floor(F.unix_seconds("received_at") / _SECONDS_PER_DAY)
        totals = (
            cast_columns(batch, "sales_daily")
            .join(self._prices, "sku_id", "left")
            .groupBy("date", "store_id")
            .agg(
                total("units_sold").alias("units_sold"),
                total(F.col("units_sold") * F.col("price")).alias("revenue"),
                F.count("*").alias("row_count"),
                F.count_if(utc_day_received - F.unix_date("date") > 1).alias(
                    "late_rows"
                ),
            )
        )
        with staged(totals) as batch_totals:
            self.table.merge(
                batch_totals.filter("date IS NOT NULL"), self._added_up, change
            )

    def _added_up(self, df: DataFrame) -> DataFrame:
        return df.groupBy("date", "store_id").agg(
            *(F.sum(name).alias(name) for name in self._TOTALS)
        )


def union_sales_and_snapshots(
    raw_sales: DataFrame, raw_inventory: DataFrame
) -> DataFrame:
    """Union both feeds into the input stream for ``SoldOutSales``, filling missing columns with nulls."""
    sales = clean_sales(raw_sales).select(
        *SERIES_DAY_KEYS,
        zero_below(F.col("true_demand_units") - F.col("units_sold")).alias(
            "unmet_units"
        ),
        F.zeroifnull("units_sold").alias("units_sold"),
    )
    return union_all([sales, clean_inventory(raw_inventory)])


class SoldOutSales(StreamJob):
    """Tracks sales and unmet demand per series on days whose latest snapshot is exactly 0.

    A day's sales and snapshot share a ledger row, so they can arrive in any order and a recount can retract a match.
    """

    _SALES = ("units_sold", "unmet_units")

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        match_columns = SERIES_DAY_COLUMNS | dict.fromkeys(self._SALES, "double")
        self.table = self._stored(
            "matches", match_columns, fortnights.FORTNIGHT_OF_DATE
        )
        self._ledger = self._stored(
            "ledger",
            LEDGER_COLUMNS | dict.fromkeys(self._SALES, "array<double>"),
            "fortnight",
        )

    def apply(self, batch: DataFrame, change: ChangeId) -> None:
        combiners = {
            "snapshots": later_snapshot,
            **dict.fromkeys(self._SALES, _null_safe_add),
        }
        with staged(batch.filter("date IS NOT NULL")) as valid_rows:
            affected_partitions = self._ledger.partitions_of(
                fortnights.with_fortnight(valid_rows)
            )
            incoming = pack_snapshots(
                valid_rows, units_sold="sum(units_sold)", unmet_units="sum(unmet_units)"
            )
            merged = fortnights.merge(
                self._ledger.read(affected_partitions),
                incoming,
                SERIES_KEYS,
                **combiners,
            )
            self._ledger.replace(merged, affected_partitions, change)

        readings = self._ledger.read(affected_partitions).withColumn(
            "on_hand_close", F.col("snapshots.on_hand_close")
        )
        sold_out_fortnights = readings.filter(F.array_contains("on_hand_close", 0.0))
        daily_rows = fortnights.unpack(
            sold_out_fortnights, SERIES_KEYS, "on_hand_close", *self._SALES
        )
        self.table.replace(
            daily_rows.filter("on_hand_close = 0 AND units_sold IS NOT NULL"),
            affected_partitions,
            change,
        )


def _null_safe_add(first: Column, second: Column) -> Column:
    return F.coalesce(first + second, first, second)
