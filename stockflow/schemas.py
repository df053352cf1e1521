"""Schemas for the raw feeds and curated tables."""

from collections.abc import Mapping
from enum import Enum, auto

from stockflow.functions.columns import quoted

SERIES_KEYS = ("store_id", "sku_id")
SERIES_DAY_KEYS = ("date", *SERIES_KEYS)
SERIES_DAY_COLUMNS = {"date": "date", "store_id": "string", "sku_id": "string"}
SNAPSHOT_COLUMNS = {**SERIES_DAY_COLUMNS, "row_no": "bigint", "on_hand_close": "double"}


class ColumnKind(Enum):
    """The logical type of a raw column, which determines how its text is parsed."""

    ID = auto()
    CODE = auto()
    LABEL = auto()
    DATE = auto()
    NUMBER = auto()
    FLAG = auto()


RAW_COLUMNS = {
    "sales_daily": {
        "date": ColumnKind.DATE,
        "store_id": ColumnKind.ID,
        "sku_id": ColumnKind.ID,
        "units_sold": ColumnKind.NUMBER,
        "true_demand_units": ColumnKind.NUMBER,
    },
    "inventory_daily": {
        "date": ColumnKind.DATE,
        "store_id": ColumnKind.ID,
        "sku_id": ColumnKind.ID,
        "on_hand_close": ColumnKind.NUMBER,
    },
    "purchase_orders": {
        "po_id": ColumnKind.ID,
        "order_date": ColumnKind.DATE,
        "store_id": ColumnKind.ID,
        "sku_id": ColumnKind.ID,
        "order_qty": ColumnKind.NUMBER,
        "lead_time_days": ColumnKind.NUMBER,
        "expected_receipt_date": ColumnKind.DATE,
    },
    "products": {
        "sku_id": ColumnKind.ID,
        "category": ColumnKind.LABEL,
        "price": ColumnKind.NUMBER,
        "cost": ColumnKind.NUMBER,
        "shelf_life_days": ColumnKind.NUMBER,
        "moq_units": ColumnKind.NUMBER,
    },
    "stores": {
        "store_id": ColumnKind.ID,
        "region": ColumnKind.CODE,
        "city_tier": ColumnKind.NUMBER,
        "store_size": ColumnKind.CODE,
    },
    "calendar": {
        "date": ColumnKind.DATE,
        "day_of_week": ColumnKind.FLAG,
        "is_weekend": ColumnKind.FLAG,
        "promo_flag": ColumnKind.FLAG,
        "holiday_flag": ColumnKind.FLAG,
    },
    "planning_settings": {
        "store_id": ColumnKind.ID,
        "sku_id": ColumnKind.ID,
        "max_store_capacity": ColumnKind.NUMBER,
        "planner_service_level": ColumnKind.NUMBER,
    },
    "goods_receipts": {
        "receipt_id": ColumnKind.ID,
        "po_id": ColumnKind.ID,
        "received_date": ColumnKind.DATE,
        "received_qty": ColumnKind.NUMBER,
    },
}

# Feeds that retain all rows, so they need no row_no as a deduplication tiebreaker.
FEEDS_WITHOUT_ROW_NO = ("sales_daily",)

# Feeds treated as empty when missing from the input directory, except during a load.
OPTIONAL_FEEDS = ("purchase_orders", "products", "planning_settings")

# The six input feeds of a load and their required columns.
REQUIRED_INPUT_COLUMNS = {
    "sales_daily": SERIES_DAY_KEYS,
    "inventory_daily": SERIES_DAY_KEYS,
    "purchase_orders": SERIES_KEYS,
    "products": ("sku_id",),
    "stores": ("store_id",),
    "calendar": ("date",),
}

FACT_SALES = "fact_sales_store_sku_daily"
FACT_INVENTORY = "fact_inventory_store_sku_daily"
REPLENISHMENT_INPUTS = "replenishment_inputs_store_sku"

CURATED_COLUMNS = {
    FACT_SALES: {
        **SERIES_DAY_COLUMNS,
        "units_sold": "double",
        "revenue": "double",
        "margin_proxy": "double",
        "promo_flag": "int",
        "holiday_flag": "int",
        "day_of_week": "int",
        "outlier_flag": "boolean",
    },
    FACT_INVENTORY: {
        **SERIES_DAY_COLUMNS,
        "on_hand_units": "double",
        "stockout_flag": "int",
        "days_of_cover": "double",
    },
    REPLENISHMENT_INPUTS: {
        "store_id": "string",
        "sku_id": "string",
        "avg_daily_demand": "double",
        "demand_std_dev": "double",
        "lead_time_days": "double",
        "service_level_target": "double",
        "reorder_point": "double",
        "safety_stock": "double",
        "recommended_order_qty": "double",
    },
}


def to_ddl(column_types: Mapping[str, str]) -> str:
    """Convert a mapping of column names to types into a DDL schema string for Spark readers."""
    return ", ".join(
        f"{quoted(name)} {data_type}" for name, data_type in column_types.items()
    )
