"""Hand-computed cases that catch errors shared by the plans and their reference SQL, plus open-ended query tests."""

import random
import shutil
from collections import Counter
from dataclasses import replace

import pandas as pd
import pytest

from stockflow.catalog import queries
from stockflow.operators.period import Period
from stockflow.plans.cleaning.tables import clean_purchase_orders
from stockflow.plans.dashboard.queries import inventory_turnover
from stockflow.plans.demand import profile
from stockflow.plans.demand.queries import abc_xyz_classes, approx_selling_assortment
from stockflow.plans.facts.sales import build_sales_timelines
from stockflow.plans.replenishment import inputs
from stockflow.plans.risk import segments, transfers
from stockflow.plans.risk.queries import (
    approx_cover_quantiles,
    dead_stock,
    expiry_risk,
    stockout_investigation,
)
from stockflow.plans.warehouse import Warehouse
from tests import brute_force
from tests.chain import write_feeds
from tests.support import (
    assert_rows_equal,
    day,
    frame,
    make_raw_df,
    sql_to_pandas,
    collect_tuples,
)

KEY_SCHEMA = "store_id string, sku_id string"


def test_duplicate_sales_are_summed_and_missing_days_stay_null(spark, tmp_path):
    sales = [
        (day(1), "S", "A", 3, 3),
        (day(1), "s ", "a", 3, 3),
        (day(4), "S", "A", "x", None),
    ]
    stock = [
        (day(n), "S", "A", units)
        for n, units in [(1, None), (2, 5), (3, 9), (3, None), (4, 0), (5, -2)]
    ]
    warehouse = Warehouse.open(
        spark, write_feeds(tmp_path, sales_daily=sales, inventory_daily=stock)
    )
    assert [
        units for _, units in collect_tuples(warehouse.fact_sales, "date", "units_sold")
    ] == [6, None, None, 0]
    daily_stock = [row[3:] for row in collect_tuples(warehouse.fact_inventory)]
    assert daily_stock == [(0, 1, 0), (5, 0, 2.5), (5, 0, 2.5), (0, 1, 0), (-2, 0, -1)]
    assert collect_tuples(warehouse.replenishment_inputs) == [
        ("S", "A", 1.5, 3, 3, 0.95, 13.05, 8.55, 42)
    ]


def test_lead_time_falls_back_to_overall_median(spark):
    rows = [("A", 2, None), ("A", None, day(6)), ("B", 10, day(2))]
    orders = [
        (n, day(1), "S", sku, 1, lead_time, due_date)
        for n, (sku, lead_time, due_date) in enumerate(rows)
    ]
    lead_times = inputs.compute_median_lead_times(
        clean_purchase_orders(make_raw_df(spark, "purchase_orders", orders))
    )
    result_df = inputs.median_lead_time(
        frame(spark, KEY_SCHEMA, [("S", sku) for sku in "ABC"]), lead_times
    )
    assert collect_tuples(result_df) == [
        ("S", "A", 3.5, "series"),
        ("S", "B", 10, "series"),
        ("S", "C", 5, "overall"),
    ]


def test_order_quantity_rounds_up_in_double_precision_without_orders_or_products(spark):
    sales_df = frame(
        spark, f"date date, {KEY_SCHEMA}, units_sold double", [(day(1), "S", "A", 58)]
    )
    inputs_df = inputs.replenishment_inputs(
        build_sales_timelines(sales_df, Period(day(1), 56)), None, None
    )
    assert collect_tuples(
        inputs_df, "lead_time_days", "service_level_target", "recommended_order_qty"
    ) == [(3, 0.95, 30)]


def test_risk_segment_boundaries(spark):
    levels = [("A", 39), ("A", 40), ("A", 450), ("A", 451), ("IDLE", 100)]
    stock = [(day(n), "S", *row) for n, row in enumerate(levels)]
    demand = [("S", "A", 10, 4), ("S", "IDLE", 0, 4)]
    stock_df = frame(spark, f"date date, {KEY_SCHEMA}, on_hand_units double", stock)
    inputs_df = frame(
        spark, f"{KEY_SCHEMA}, avg_daily_demand double, lead_time_days double", demand
    )
    actual = [
        segment
        for _, segment in collect_tuples(
            segments.inventory_risk(stock_df, inputs_df), "date", "risk_segment"
        )
    ]
    assert actual == [
        "Stockout Risk",
        "Healthy",
        "Healthy",
        "Overstock Risk",
        "Healthy",
    ]


def test_dead_stock_and_expiry_risk(spark, tmp_path):
    sales = [
        (day(4), "S", "OLD", 9, 9),
        (day(60), "S", "OLD", -1, 0),
        (day(5), "S", "SLOW", 112, 112),
    ]
    stock = [(day(60), "S", sku, 30) for sku in ("OLD", "SLOW")]
    stock += [(day(1), "S", "NEW", 0), (day(59), "S", "NEW", 30)]
    stock += [(day(4), "S", "UNSOLD", 7), (day(5), "S", "ALMOST", 7)]
    products = [("OLD", "a", 5, 2, 10, 1), ("SLOW", "a", 5, 3, 10, 1)]
    data_dir = write_feeds(
        tmp_path, sales_daily=sales, inventory_daily=stock, products=products
    )
    assert collect_tuples(dead_stock(spark, data_dir)) == [
        ("S", "OLD", 30, day(4), 56, 60),
        ("S", "UNSOLD", 7, None, 56, None),
    ]
    expiring = collect_tuples(
        expiry_risk(spark, data_dir), "sku_id", "expiring_units", "expiring_value"
    )
    assert expiring == [("OLD", 30, 60), ("SLOW", 10, 30)]


def test_abc_xyz_classes_and_inventory_turnover(spark, tmp_path):
    weekly_units = {"TOP": (40, 40), "MID": (10, 5), "LOW": (5, 0)}
    sales = [
        (day(n), "S", sku, units, None)
        for sku, weeks in weekly_units.items()
        for n, units in zip((1, 14), weeks)
    ]
    products = [(sku, "Dairy", 3, 2, 9, 1) for sku in weekly_units]
    stock = [(day(1), "S", "TOP", 100), (day(2), "S", "TOP", -7)]
    data_dir = write_feeds(
        tmp_path, sales_daily=sales, inventory_daily=stock, products=products
    )
    assert collect_tuples(abc_xyz_classes(spark, data_dir)) == [
        ("LOW", 15, 3, 1, "C", 1, "Z"),
        ("MID", 45, 2, 0.95, "B", 0.333, "Y"),
        ("TOP", 240, 1, 0.8, "A", 0, "X"),
    ]
    assert_rows_equal(
        inventory_turnover(spark, data_dir),
        [("dairy", 3, 200, 100, 100, 2 * 365 / 14, 365 / 14, 0, 0)],
    )


def test_turnover_accounts_for_skus_missing_cost_or_price(spark, tmp_path):
    skus = ["BOTH", "COST", "PRICE", "UNLISTED"]
    data_dir = write_feeds(
        tmp_path,
        sales_daily=[(day(1), "S", sku, 1, 1) for sku in skus],
        inventory_daily=[(day(1), "S", sku, 10) for sku in skus],
        products=[
            ("BOTH", "a", 5, 2, 9, 1),
            ("COST", "a", None, 3, 9, 1),
            ("PRICE", "a", 5, None, 9, 1),
        ],
    )
    expected = [
        ("a", 3, 5, 3, 50, 36.5, 54.75, 1, 2),
        ("unknown", 1, None, None, None, None, None, 1, 1),
    ]
    assert_rows_equal(inventory_turnover(spark, data_dir), expected)


def test_shipment_totals_match_allocated_units_per_series(spark):
    rng = random.Random(9)
    rows = []
    for n in range(600):
        surplus = (segments.OVERSTOCK_RISK, 45.5 + rng.randrange(6), 1, 0)
        shortage = (segments.STOCKOUT_RISK, 0, 1, rng.randint(1, 6))
        rows.append(
            (
                f"S{n}",
                rng.choice(["HOT", "HOT", f"K{rng.randrange(30)}", "NAN"]),
                *rng.choice([surplus, shortage]),
            )
        )
    metrics_schema = "on_hand_units double, avg_daily_demand double, lt_demand double"
    risk_df = frame(spark, f"{KEY_SCHEMA}, risk_segment string, {metrics_schema}", rows)
    allocation_df = transfers.allocate_transfers(risk_df)
    allocated = {
        (row.store_id, row.sku_id, row.role): row.moved_units
        for row in allocation_df.collect()
        if row.moved_units
    }
    shipments = collect_tuples(transfers.store_to_store_transfers(allocation_df))
    shipped = Counter()
    for sku, from_store, to_store, units in shipments:
        shipped.update(
            {(from_store, sku, "give"): units, (to_store, sku, "receive"): units}
        )
    assert shipped == allocated and 100 < len(shipments) < len(allocated)


def test_assortment_is_exact_at_low_cardinality(spark, awkward_dir):
    sales_pdf = (
        sql_to_pandas("clean_sales_rows", awkward_dir)
        .dropna(subset="date")
        .query("units_sold > 0")
    )
    weeks = sales_pdf.groupby(
        pd.to_datetime(sales_pdf.date).dt.to_period("W").dt.start_time.astype(str)
    )
    periods = [*weeks, ("TOTAL", sales_pdf)]
    expected = [
        (name, len(g), g.sku_id.nunique(), g.groupby(brute_force.SERIES_KEYS).ngroups)
        for name, g in periods
    ]
    assert_rows_equal(approx_selling_assortment(spark, awkward_dir), expected)


def test_large_assortment_estimates_are_within_tolerance_and_ignore_duplicates(spark):
    sales_df = spark.range(200_000).selectExpr(
        "DATE'2024-01-03' AS date",
        "string(id % 4) AS store_id",
        "string(id div 4) AS sku_id",
        "1D AS units_sold",
    )
    duplicated_df = sales_df.union(sales_df).repartition(3)
    baseline, with_duplicates = (
        collect_tuples(profile.approx_selling_assortment(df).drop("selling_rows"))
        for df in (sales_df, duplicated_df)
    )
    assert baseline == with_duplicates and baseline[1][1:] == pytest.approx(
        (50_000, 200_000), rel=0.05
    )
    assert collect_tuples(profile.approx_selling_assortment(sales_df.limit(0))) == [
        ("TOTAL", 0, 0, 0)
    ]
