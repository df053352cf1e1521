"""Tests that streaming jobs match the batch results despite out-of-order files and mid-run failures."""

from pathlib import Path
from unittest.mock import patch

import pyarrow.parquet as pq
import pytest

from stockflow.operators import fortnights
from stockflow.plans.facts.inventory import last_daily_snapshot
from stockflow.schemas import RAW_COLUMNS
from stockflow.sources.stored_table import ChangeId
from stockflow.streaming.orders import PurchaseOrders
from stockflow.streaming.sales import (
    SoldOutSales,
    StoreDailySales,
    union_sales_and_snapshots,
)
from stockflow.streaming.stock import CurrentStock, ReorderAlerts
from tests.chain import STREAMED_FEEDS
from tests.support import day, frame, make_raw_df, collect_tuples, writes_only

NUM_FILES = 3

# Result name -> (job factory, input feeds, commit at which to inject a failure).
JOBS = {
    "stream_daily_sales": (
        lambda *args, data: StoreDailySales(*args, data.catalog),
        ["sales_daily"],
        1,
    ),
    "stream_purchase_orders": (
        lambda *args, data: PurchaseOrders(*args),
        ["purchase_orders"],
        1,
    ),
    "stream_current_stock": (
        lambda *args, data: CurrentStock(*args),
        ["inventory_daily"],
        2,
    ),
    "stream_reorder_alerts": (
        lambda *args, data: ReorderAlerts(*args, data.replenishment_inputs),
        ["inventory_daily"],
        3,
    ),
    "stream_sold_out_sales": (
        lambda *args, data: SoldOutSales(*args),
        ["sales_daily", "inventory_daily"],
        2,
    ),
}


def deliver_files(source_dir: str, landing_dir: Path, file_index: int) -> None:
    for feed in STREAMED_FEEDS:
        table = pq.read_table(Path(source_dir, f"{feed}.parquet")).sort_by(
            "received_at"
        )
        rows_per_file = -(-len(table) // NUM_FILES)
        (landing_dir / feed).mkdir(parents=True, exist_ok=True)
        pq.write_table(
            table.slice(file_index * rows_per_file, rows_per_file),
            landing_dir / feed / f"{file_index}.parquet",
        )


def make_snapshot_batches(spark, snapshots):
    df = make_raw_df(
        spark, "inventory_daily", [(day(n), "S", "A", units) for n, units in snapshots]
    )
    return [
        (df.filter(f"row_no = {batch_id}"), ChangeId("test", batch_id))
        for batch_id in range(1, len(snapshots) + 1)
    ]


def test_null_correction_falls_back_to_snapshot_from_earlier_month(spark, tmp_path):
    job = CurrentStock(spark, str(tmp_path))
    results = []
    for batch in make_snapshot_batches(spark, [(40, 0), (2, 7), (40, None), (2, None)]):
        job.apply(*batch)
        results.append(
            collect_tuples(job.read(), "as_of_date", "on_hand_units", "stockout_flag")
        )
    assert results == [[(day(40), 0, 1)], [(day(40), 0, 1)], [(day(2), 7, 0)], []]


def test_late_data_and_new_reorder_points_open_update_and_close_alerts(spark, tmp_path):
    def make_job(reorder_point):
        inputs_df = frame(
            spark,
            "store_id string, sku_id string, reorder_point double",
            [("S", "A", reorder_point)],
        )
        return ReorderAlerts(spark, str(tmp_path), inputs_df)

    job, results = make_job(10), []
    for batch in make_snapshot_batches(spark, [(70, 3), (2, 9), (40, 10), (70, 11)]):
        job.apply(*batch)
        results.append(collect_tuples(job.read(), "below_since"))
    assert results == [[(day(70),)], [(day(2),)], [(day(70),)], []]
    with writes_only(tmp_path, rows=0):
        make_job(10).reassess()
    make_job(12).reassess()
    assert collect_tuples(make_job(12).read(), "on_hand_units", "below_since") == [
        (11, day(2))
    ]


def test_in_order_snapshots_extend_alert_without_reading_history(spark, tmp_path):
    inputs_df = frame(
        spark, "store_id string, sku_id string, reorder_point double", [("S", "A", 10)]
    )
    job = ReorderAlerts(spark, str(tmp_path), inputs_df)
    results = []
    with patch.object(
        job, "_history_of", side_effect=AssertionError("the history was read")
    ):
        for batch in make_snapshot_batches(
            spark, [(2, 10), (3, 9), (4, None), (1, 0), (5, 8)]
        ):
            job.apply(*batch)
            results += collect_tuples(job.read(), "as_of_date", "below_since")
    assert results == [(day(3), day(3))] * 3 + [(day(5), day(3))]


@pytest.mark.parametrize(
    "make_job, feed, rows",
    [(PurchaseOrders, "purchase_orders", 40), (CurrentStock, "inventory_daily", 80)],
)
def test_small_upsert_into_large_table_writes_only_batch_rows(
    spark, tmp_path, make_job, feed, rows
):
    def make_batch(size, date):
        values = {"date": date, "on_hand_close": 5}
        return make_raw_df(
            spark,
            feed,
            [[values.get(name, n) for name in RAW_COLUMNS[feed]] for n in range(size)],
        )

    job = make_job(spark, str(tmp_path))
    job.apply(make_batch(20_000, day(1)), ChangeId("test", 1))
    with writes_only(tmp_path, rows):
        job.apply(make_batch(40, day(2)), ChangeId("test", 2))
    assert job.read().count() == 20_000


def test_matching_task_count_scales_with_batch_size(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(fortnights, "MAX_TASK_ROWS", 50)
    sales_df = make_raw_df(
        spark, "sales_daily", [(day(1), "S", sku, 2, 5) for sku in range(300)]
    )
    stock_df = make_raw_df(
        spark, "inventory_daily", [(day(1), "S", sku, sku % 2) for sku in range(300)]
    )
    job = SoldOutSales(spark, str(tmp_path))
    job.apply(union_sales_and_snapshots(sales_df, stock_df), ChangeId("test"))
    assert collect_tuples(job.read()) == sorted(
        (day(1), "S", str(sku), 2, 3) for sku in range(0, 300, 2)
    )
    assert len(list(tmp_path.glob("ledger/**/*.parquet"))) == 600 / 50


def test_snapshots_are_deduplicated_once_per_batch_even_with_lagging_series(
    spark, tmp_path
):
    inputs_df = frame(
        spark,
        "store_id string, sku_id string, reorder_point double",
        [("S", "A", 10), ("S", "B", 10)],
    )
    snapshots = [
        (9, "A", 3),
        (1, "B", 20),
        (10, "A", 50),
        (10, "A", 2),
        (4, "B", 30),
        (4, "B", 5),
        (12, "B", 4),
    ]
    stock_df = make_raw_df(
        spark,
        "inventory_daily",
        [(day(n), "S", sku, units) for n, sku, units in snapshots],
    )
    with patch(
        "stockflow.streaming.stock.last_daily_snapshot", wraps=last_daily_snapshot
    ) as dedup_spy:
        job = ReorderAlerts(spark, str(tmp_path), inputs_df)
        job.apply(stock_df.filter("row_no <= 2"), ChangeId("test", 1))
        job.apply(stock_df.filter("row_no > 2"), ChangeId("test", 2))
    assert dedup_spy.call_count == 2
    assert collect_tuples(job.read(), "sku_id", "on_hand_units", "below_since") == [
        ("A", 2, day(9)),
        ("B", 4, day(4)),
    ]
