"""Tests for order fulfilment, stock projection, policy backtesting, order planning and date normalization."""

import math
from dataclasses import replace

import pytest

from stockflow.errors import ConfigurationError
from stockflow.plans.cleaning.queries import normalize_feed_dates
from stockflow.plans.replenishment.queries import policy_backtest
from stockflow.plans.supply.queries import (
    order_fulfilment,
    stock_projection,
    supplier_delivery_performance,
)
from tests.chain import write_feeds
from tests.support import assert_rows_equal, day, records, collect_tuples

SERIES_KEYS = ["store_id", "sku_id"]


@pytest.fixture(scope="module")
def supplied(tmp_path_factory):
    """Write feeds for one series that sells 2 units a day and has 5 on hand on day 10, the as-of date."""
    orders = {
        "LATE": (1, 4, 10),
        "PROMPT": (2, 5, 10),
        "SHORT": (3, 9, 10),
        "TODAY": (6, 10, 10),
    }
    orders |= {
        "SOON": (8, 14, 6),
        "FAR": (9, 90, 1),
        "VOID": (1, 2, 0),
        None: (1, None, 3),
    }
    receipts = [
        ("R1", "late", "04/01/2024", 6),
        ("R2", "LATE", "2024-01-06 23:59:59", 7),
        (None, "PROMPT", day(4), 5),
        (None, "PROMPT", day(5), 5),
        ("R3", "SHORT", day(10), 4),
        ("R4", "SOON", day(7), 1),
        ("R5", "SHORT", "soon", 6),
        ("r5", "SHORT", day(9), 6),
        ("R6", "SHORT", day(9), -2),
        ("R7", "TODAY", day(11), 10),
        ("R8", None, day(2), 3),
        ("R9", "OTHER", day(2), 3),
    ]
    return write_feeds(
        tmp_path_factory.mktemp("supplied"),
        sales_daily=[(day(n), "S", "A", 2, 2) for n in range(1, 11)],
        inventory_daily=[(day(10), "S", "A", 5)],
        purchase_orders=[
            (po, day(order_day), "S", "A", qty, 5, due_day and day(due_day))
            for po, (order_day, due_day, qty) in orders.items()
        ],
        goods_receipts=receipts,
    )


def test_receipts_are_matched_to_orders_or_quarantined(spark, supplied, tmp_path):
    assert [
        (row[0], *row[6:])
        for row in collect_tuples(order_fulfilment(spark, supplied, str(tmp_path)))
    ] == [
        ("FAR", 0, 0, None, None, 1, "open"),
        ("LATE", 2, 13, day(4), day(6), 0, "complete"),
        ("NAN", 0, 0, None, None, 3, "open"),
        ("PROMPT", 2, 10, day(4), day(5), 0, "complete"),
        ("SHORT", 1, 4, day(10), None, 6, "overdue"),
        ("SOON", 1, 1, day(7), None, 5, "open"),
        ("TODAY", 0, 0, None, None, 10, "open"),
        ("VOID", 0, 0, None, None, None, "unknown"),
    ]
    assert collect_tuples(
        spark.read.parquet(str(tmp_path)), "receipt_id", "reason"
    ) == [
        ("R5", "has no readable date"),
        ("R5", "repeats an earlier receipt id"),
        ("R6", "has no positive quantity"),
        ("R7", "is dated after the last stock day"),
        ("R8", "names no order"),
        ("R9", "names an unknown order"),
    ]


def test_lead_time_is_corrected_from_actual_deliveries(spark, supplied):
    # Four orders are due, with 16 of 40 units outstanding. Three took 3, 2 and 7 days and were 0, -1 and 1 days late.
    expected = ("S", "A", 4, 0.25, 0.6, 0.0, 3, 3.0, math.sqrt(7), 5.0, 3.0, 6.0)
    assert_rows_equal(supplier_delivery_performance(spark, supplied), [expected])


def test_projection_includes_only_pending_orders_and_does_not_backorder(
    spark, supplied
):
    rows = collect_tuples(stock_projection(spark, supplied))
    assert [row[0] for row in rows] == [day(n) for n in range(11, 41)]
    first_days = [
        (0, 3, 0, False),
        (0, 1, 0, False),
        (0, 0, 1, True),
        (5, 3, 0, False),
        (0, 1, 0, False),
    ]
    assert [row[3:] for row in rows] == [
        *first_days,
        (0, 0, 1, True),
        *[(0, 0, 2, True)] * 24,
    ]


def test_backtest_matches_hand_computed_result(spark, tmp_path):
    # Demand of 1 a day gives a reorder point of 3 and an order-up-to level of 30, so 28 units are ordered
    # and arrive on the third day.
    sales = [
        (day(1), "S", "A", 1, 1),
        (day(2), "S", "A", 2, 5),
        (day(11), "S", "A", 26, None),
    ]
    sales += [(day(12), "S", "A", 9, -4), (day(31), "S", "A", None, None)]
    stock = [(day(1), "S", "A", 2), (day(2), "S", "A", 0), (day(22), "S", "A", 6)]
    on_hand_unit_days = 7 * 28 + 3 * 2 + 18 * 30
    result_df = policy_backtest(
        spark, write_feeds(tmp_path, sales_daily=sales, inventory_daily=stock)
    )
    assert_rows_equal(
        result_df, [("S", "A", 31, 3, 56, 2, on_hand_unit_days / 30, 20, 2)]
    )


def test_backtest_is_empty_with_insufficient_history(spark, tiny_dir):
    assert policy_backtest(spark, tiny_dir).isEmpty()


def test_dates_are_parsed_with_first_fully_matching_format(spark, tmp_path):
    valid_dates = [
        "2024-01-05",
        "\N{NO-BREAK SPACE}2024-01-05 23:59:59\n",
        "05/01/2024",
        "05/01/2024",
    ]
    invalid_dates = [None, "5/1/2024", "30/02/2024", "01/01/0000", "０5/01/2024"]
    invalid_dates += ["2024-01-05 24:00:00", "2024-01-05T10:00:00"]
    raw_dir = write_feeds(
        tmp_path / "raw",
        goods_receipts=[("r ", "P", text, "x") for text in valid_dates + invalid_dates],
    )
    assert [
        row[1:]
        for row in collect_tuples(
            normalize_feed_dates(spark, raw_dir, str(tmp_path / "iso"))
        )
    ] == [
        ("received_date", "dd/mm/yyyy", day(5), 2),
        ("received_date", "none", None, 7),
        ("received_date", "yyyy-mm-dd", day(5), 1),
        ("received_date", "yyyy-mm-dd hh:mm:ss", day(5), 1),
    ]
    output_df = spark.read.parquet(str(tmp_path / "iso" / "goods_receipts.parquet"))
    assert [row[1:] for row in collect_tuples(output_df)] == [
        ("r ", "P", text, "x") for text in ["2024-01-05"] * 4 + [None] * 7
    ]
    with pytest.raises(ConfigurationError, match="cannot replace"):
        normalize_feed_dates(spark, raw_dir, f"file:{raw_dir}/")
