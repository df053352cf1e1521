"""Streaming deduplication of purchase orders."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockflow.operators.cleaning import dedup_by_key
from stockflow.plans.cleaning.tables import infer_lead_time, cast_columns
from stockflow.sources.stored_table import ChangeId
from stockflow.streaming.base import StreamJob

_ORDER_COLUMNS = {
    "row_no": "bigint",
    "po_id": "string",
    "order_date": "date",
    "store_id": "string",
    "sku_id": "string",
    "order_qty": "double",
    "lead_time_days": "double",
    "expected_receipt_date": "date",
    "times_received": "bigint",
}


class PurchaseOrders(StreamJob):
    """Keeps the row with the lowest ``row_no`` per order, regardless of arrival time, and counts occurrences."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.table = self._appended("orders", _ORDER_COLUMNS, _deduplicate_orders)

    def apply(self, batch: DataFrame, change: ChangeId) -> None:
        orders = infer_lead_time(
            cast_columns(batch.drop("received_at"), "purchase_orders")
        )
        self.table.add(orders.withColumn("times_received", F.lit(1)), change)


def _deduplicate_orders(rows: DataFrame) -> DataFrame:
    return dedup_by_key(
        rows, ["po_id"], "row_no", times_received=F.sum("times_received")
    )
