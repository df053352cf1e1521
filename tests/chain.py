"""Synthetic raw test feeds for a small retail chain. Malformed values are intentional."""

import json
import random
from collections.abc import Callable, Collection
from datetime import datetime, time, timedelta, timezone
from pathlib import Path

import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq

from stockflow.schemas import REQUIRED_INPUT_COLUMNS, RAW_COLUMNS
from tests.support import day

DAYS = 118
STORES = ["ST1", "ST2", "ST3", "ST,4", 'ST"5', "SÉ6", None]
SKUS = ["GRO1", "GRO2", "SNA1", "HOM1", "DAI 9", "X", None]
BAD_NUMBERS = [
    None,
    "",
    "NaN",
    "inf",
    "7f",
    "1,250",
    "0x1A",
    "1e999",
    "１２",
    "1_0",
    'till said "no",\nthen stopped',
]
BAD_DATES = [
    None,
    "",
    "unknown",
    "2024-02-30",
    "14/03/2024",
    "2024-1-5",
    "2024-01-05 10:00",
    "0000-01-01",
    "20240105",
]
STREAMED_FEEDS = ("sales_daily", "inventory_daily", "purchase_orders")


def write_feeds(folder: Path, **feeds: list[tuple]) -> str:
    """Write row tuples as Parquet feeds; omitted feeds are empty. Arrival times are independent of row order."""
    rng = random.Random(1)
    start = datetime.combine(day(1), time(), timezone.utc)
    folder.mkdir(exist_ok=True)
    for table, names in RAW_COLUMNS.items():
        rows = feeds.get(table, [])
        columns = (
            {}
            if table == "sales_daily"
            else {"row_no": pa.array(range(5, 5 + 3 * len(rows), 3), pa.int64())}
        )
        for i, name in enumerate(names):
            columns[name] = pa.array(
                [None if row[i] is None else str(row[i]) for row in rows], pa.string()
            )
        if table in STREAMED_FEEDS:
            arrival_times = [
                start + timedelta(hours=rng.randrange(24 * DAYS)) for _ in rows
            ]
            columns["received_at"] = pa.array(arrival_times, pa.timestamp("us", "UTC"))
        pq.write_table(pa.table(columns), folder / f"{table}.parquet")
    return str(folder)


def copy_feeds(
    source: str, folder: Path, **transforms: Callable[[pd.DataFrame], pd.DataFrame]
) -> str:
    """Copy Parquet feeds, applying any ``transforms`` keyed by feed name."""
    folder.mkdir(exist_ok=True)
    for table in RAW_COLUMNS:
        rows = pq.read_table(Path(source, f"{table}.parquet"))
        if table in transforms:
            rows = pa.Table.from_pandas(
                transforms[table](rows.to_pandas()), rows.schema, preserve_index=False
            )
        pq.write_table(rows, folder / f"{table}.parquet")
    return str(folder)


def write_text_feeds(
    source: str, folder: Path, exclude_columns: Collection[str] = ()
) -> str:
    """Convert Parquet feeds to single CSV and JSON files, with reordered, unnamed and extra columns."""
    folder.mkdir(exist_ok=True)
    for table in REQUIRED_INPUT_COLUMNS:
        rows = pq.read_table(Path(source, f"{table}.parquet"))
        rows = rows.select(
            [
                name
                for name in reversed(rows.column_names)
                if name not in exclude_columns
            ]
        )
        if table == "products":
            products = [{**row, "tags": [1]} for row in rows.to_pylist()]
            (folder / "products.json").write_text(json.dumps(products, indent=1))
        else:
            rows.to_pandas().assign(**{"Unnamed: 9": "", "note": "a, b"}).to_csv(
                folder / f"{table}.csv"
            )
    return str(folder)


def write_edge_case_feeds(folder: Path, seed: int = 7) -> str:
    rng = random.Random(seed)

    def fuzz_text(value):
        if value is None:
            return rng.choice([None, "", " \t", "nan"])
        padding = rng.choices(
            ["", " ", "\t", "\N{NO-BREAK SPACE}", "\N{IDEOGRAPHIC SPACE}", "\n"], k=2
        )
        return str(value).lower().join(padding) if rng.random() < 0.1 else value

    def fuzz_number(value):
        variants = [value] * 6 + [f"{value:+}", f"{value}e0", f"{value:07.2f}"]
        return (
            rng.choice(BAD_NUMBERS)
            if rng.random() < 0.04
            else fuzz_text(rng.choice(variants))
        )

    def fuzz_date(n):
        return rng.choice(BAD_DATES) if rng.random() < 0.02 else fuzz_text(day(n))

    sales, stock, orders, settings = [], [], [], []
    for store in STORES:
        for sku in SKUS:
            base_demand = rng.choice([0, 1, 4, 20])
            max_stock = rng.choice([3, 30, 300, 3000])
            has_sales = rng.random() < 0.9
            has_snapshots = rng.random() < 0.9
            first_day, last_day = rng.choice(
                [(1, DAYS)] * 5
                + [(30, DAYS), (1, 50), (DAYS - 9, DAYS), (DAYS - 30, DAYS)]
            )
            for n in range(first_day, last_day + 1):
                for _ in range(
                    rng.choice([0, 1, 1, 1, 1, 2]) if has_sales and n != 40 else 0
                ):
                    sold = (
                        rng.choice(
                            [rng.randint(0, 2 * base_demand)] * 30
                            + [-2, 2.5, 9 * base_demand]
                        )
                        if base_demand
                        else 0
                    )
                    sale = (
                        fuzz_date(n),
                        fuzz_text(store),
                        fuzz_text(sku),
                        fuzz_number(sold),
                        fuzz_number(sold + rng.randint(-1, 3)),
                    )
                    sales += [sale] * rng.choice([1] * 15 + [2])
                for _ in range(rng.choice([0, 1, 1, 1, 2]) if has_snapshots else 0):
                    on_hand = rng.choice([0, 0, -1] + [rng.randint(1, max_stock)] * 9)
                    stock.append(
                        (
                            fuzz_date(n + 2),
                            fuzz_text(store),
                            fuzz_text(sku),
                            fuzz_number(on_hand),
                        )
                    )
            for _ in range(rng.choice([0, 1, 2, 9])):
                order_day = rng.randint(-5, DAYS + 5)
                lead_time = rng.choice([-3, 0, 1, 2, 5, 9, 20, 40])
                po_id = fuzz_text(rng.choice([None] + [f"PO{rng.randrange(900)}"] * 20))
                quoted_lead_time = rng.choice(
                    [fuzz_number(lead_time), fuzz_number(lead_time + 0.5), None]
                )
                quantity = fuzz_number(rng.choice([0, 12, 60]))
                order = (
                    fuzz_date(order_day),
                    fuzz_text(store),
                    fuzz_text(sku),
                    quantity,
                    quoted_lead_time,
                    fuzz_date(order_day + lead_time),
                )
                order_rows = [
                    (po_id, *order),
                    (rng.choice([po_id, f"PO{rng.randrange(900)}"]), *order),
                ]
                orders += order_rows[: rng.choice([1, 1, 2])]
            for _ in range(rng.choice([0, 1, 2])):
                service_level = rng.choice(
                    [None, "0", "0.5", "0.7", "0.93", "0.9875", "95", "97%"]
                )
                settings.append(
                    (
                        fuzz_text(store),
                        fuzz_text(sku),
                        rng.choice([None, "0", "-4", "20.5", "300"]),
                        service_level,
                    )
                )
    sales.append(("unknown", "ST7", "GRO1", 5, 5))
    stock.append(("unknown", "ST8", "GRO1", 5))
    rng.shuffle(stock)
    weekdays = {n: day(n).weekday() for n in range(-3, DAYS + 20)}
    calendar = [
        (
            fuzz_date(n),
            fuzz_number(weekday),
            int(weekday > 4),
            fuzz_number(int(n % 20 < 4)),
            fuzz_number(int(n % 33 == 0)),
        )
        for n, weekday in weekdays.items()
    ]
    receipts = []
    for po_id, *_ in [*orders, ("PO-UNKNOWN",)]:
        for _ in range(rng.choice([0, 1, 1, 3])):
            receipt_date = day(rng.randint(1, DAYS + 9))
            valid_dates = [
                receipt_date,
                f"{receipt_date} 09:30:00",
                f"{receipt_date:%d/%m/%Y}",
            ]
            raw_date = rng.choice(
                valid_dates * 4 + [f"{receipt_date} 24:00:00", "31/02/2024"]
            )
            receipt_id = rng.choice([None] + [f"GR{rng.randrange(900)}"] * 9)
            receipts.append(
                (
                    fuzz_text(receipt_id),
                    po_id,
                    fuzz_text(raw_date),
                    fuzz_number(rng.choice([-1, 0, 5, 12, 12, 60])),
                )
            )
    return write_feeds(
        folder,
        goods_receipts=receipts,
        sales_daily=sales,
        inventory_daily=stock,
        purchase_orders=orders,
        planning_settings=settings,
        calendar=[(day(9), "1.9", "yes", "2", "3e10"), *calendar, (None, 1, 1, 1, 1)],
        products=[
            (" gro1", " Grocery\t", "12.3455", "7.5", "400", "24"),
            ("GRO1", "Dairy", "99", "1", "1", "1"),
            ("GRO2", "HomeCare", None, "3", "n/a", "0"),
            ("SNA1", "SNACKS", "2.5", "4", "8", None),
            ("HOM1", "Home \N{NO-BREAK SPACE}Care", "1e1", None, "0", "500"),
            ("X", "", "0.125", ".1", "-1", "6"),
            (None, None, "5.", "1", "30", "12"),
        ],
        stores=[
            ("st1", " north ", "1", "s"),
            ("ST1", "South", "2", "L"),
            ("ST2", "Höhe  West", "tier 2", None),
            ("ST,4", None, "3.0", "m\t"),
            ("", "North", None, "L"),
        ],
    )
