"""Tests for scans, shuffles and broadcasts in executed plans, with automatic broadcast joins disabled."""

import math
from collections import Counter
from collections.abc import Iterator
from pathlib import Path

import pandas as pd
import pytest

from stockflow.catalog import queries
from stockflow.operators import fortnights
from stockflow.plans.warehouse import MaterializedWarehouse, Warehouse
from tests.chain import DAYS, copy_feeds, write_feeds
from tests.support import assert_matches_sql, day, collect_tuples

HOT_KEY_COPIES = 60_000


@pytest.fixture(autouse=True)
def large_tables(spark):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


@pytest.fixture
def large_feeds(monkeypatch):
    monkeypatch.setattr(fortnights, "SMALL_FEED_BYTES", 0)


@pytest.fixture(scope="module")
def hot_dir(awkward_dir, tmp_path_factory) -> str:
    """Create a skewed copy of the edge-case feeds, duplicating one series until it makes up most of the rows."""

    def add_skew(pdf):
        store_pdf = pdf[pdf.store_id == "ST1"]
        duplicates = store_pdf[store_pdf.sku_id == store_pdf.sku_id.mode()[0]].sample(
            HOT_KEY_COPIES, replace=True, random_state=0
        )
        pdf = pd.concat([pdf, duplicates])
        return pdf.assign(row_no=range(len(pdf))) if "row_no" in pdf else pdf

    transforms = dict.fromkeys(
        ["sales_daily", "inventory_daily", "purchase_orders"], add_skew
    )
    return copy_feeds(awkward_dir, tmp_path_factory.mktemp("hot"), **transforms)


def find_executed_nodes(df, node_type: str) -> list:
    """Return the executed plan's nodes whose class name contains `node_type`, including those in subqueries."""

    def walk(node) -> Iterator:
        yield node
        name = node.getClass().getSimpleName()
        if name == "AdaptiveSparkPlanExec":
            yield from walk(node.executedPlan())
        elif name.endswith("QueryStageExec"):
            yield from walk(node.plan())
        for nodes in (node.children(), node.subqueries()):
            for i in range(nodes.size()):
                yield from walk(nodes.apply(i))

    return [
        node
        for node in walk(df._jdf.queryExecution().executedPlan())
        if node_type in node.getClass().getSimpleName()
    ]


def metric(node, name: str) -> int:
    return node.metrics().apply(name).value()


def feed_of(scan) -> str:
    return Path(scan.relation().location().rootPaths().head().toString()).stem


def assert_scan_counts(df, sales_scans: int, inventory_scans: int) -> None:
    scans = Counter(map(feed_of, find_executed_nodes(df, "FileSourceScan")))
    assert (scans["sales_daily"], scans["inventory_daily"]) == (
        sales_scans,
        inventory_scans,
    )


def test_planning_shuffles_only_recent_days_and_avoids_long_timelines(spark, tmp_path):
    rows = [(day(n), "S", sku, 2) for n in range(1, 701) for sku in "AB"] + [
        ("1024-03-05", "S", "STRAY", 7)
    ]
    warehouse = Warehouse.open(
        spark,
        write_feeds(
            tmp_path, sales_daily=[(*row, 2) for row in rows], inventory_daily=rows
        ),
    )
    demand_df = warehouse.planning_demand
    stock_df = warehouse.stock_today
    assert collect_tuples(demand_df) == [
        ("S", "A", 2, 0),
        ("S", "B", 2, 0),
        ("S", "STRAY", 0, 0),
    ]
    assert [row[2:4] for row in collect_tuples(stock_df)] == [
        ("A", 2),
        ("B", 2),
        ("STRAY", 7),
    ]

    def get_shuffle_record_counts(df):
        return sorted(
            metric(node, "shuffleRecordsWritten")
            for node in find_executed_nodes(df, "ShuffleExchange")
        )

    assert warehouse.planning_sales.period.days == 56 and get_shuffle_record_counts(
        demand_df
    ) == [3, 2 * 5 + 1]
    assert get_shuffle_record_counts(stock_df) == [
        3,
        2 * 51 + 1,
    ] and not find_executed_nodes(stock_df, "ObjectHashAggregate")


def test_scans_prune_unused_columns(spark, awkward_dir):
    result_df = queries()["top_skus"](spark, awkward_dir)
    result_df.collect()
    scanned_columns = {
        feed_of(scan): set(scan.requiredSchema().fieldNames())
        for scan in find_executed_nodes(result_df, "FileSourceScan")
    }
    assert scanned_columns == {
        "sales_daily": {"date", "store_id", "sku_id", "units_sold"},
        "products": {"row_no", "sku_id", "price"},
    }


def test_emptiness_check_on_materialized_fact_does_not_shuffle_series(spark, tiny_dir):
    warehouse = MaterializedWarehouse.open(spark, tiny_dir).prepare(
        "fact_sales", "fact_inventory"
    )
    for fact_df in (warehouse.fact_sales, warehouse.fact_inventory):
        probe_df = fact_df.select().limit(1)
        assert len(probe_df.collect()) == 1
        assert not any(
            "sku_id" in node.schema().fieldNames()
            for node in find_executed_nodes(probe_df, "ShuffleExchange")
        )


def assert_aggregated_in_bounded_tasks(
    spark, data_dir, monkeypatch, query_name: str, feed: str
) -> None:
    monkeypatch.setattr(fortnights, "MAX_TASK_ROWS", 100)
    row_count = len(pd.read_parquet(Path(data_dir, f"{feed}.parquet")))
    result_df = queries()[query_name](spark, data_dir)
    assert_matches_sql(result_df, query_name, data_dir)
    large_shuffles = [
        node
        for node in find_executed_nodes(result_df, "ShuffleExchange")
        if metric(node, "shuffleRecordsWritten") > row_count / 2
    ]
    assert [node.numPartitions() for node in large_shuffles] == [
        math.ceil(row_count / 100)
    ]
    assert "Aggregate" not in large_shuffles[0].toString()


def test_snapshots_are_deduplicated_in_bounded_tasks(spark, awkward_dir, monkeypatch):
    assert_aggregated_in_bounded_tasks(
        spark, awkward_dir, monkeypatch, "daily_stock_snapshots", "inventory_daily"
    )


def test_large_feed_in_daily_files_aggregates_each_fortnight_once(
    spark, tmp_path, monkeypatch
):
    feed_dir = tmp_path / "daily files 100%"
    feed_dir.mkdir()
    for n in range(1, 29):
        pd.DataFrame({"key": range(20), "date": day(n), "x": 1.0}).to_parquet(
            feed_dir / f"{n}.parquet"
        )
    monkeypatch.setattr(
        fortnights,
        "SMALL_FEED_BYTES",
        sum(file.stat().st_size for file in feed_dir.iterdir()) - 1,
    )
    assert not fortnights.is_large(spark.read.parquet(str(feed_dir / "1.parquet")))
    packed_df = fortnights.pack(spark.read.parquet(str(feed_dir)), ["key"], x="sum(x)")
    assert sum(x or 0 for row in packed_df.collect() for x in row.x) == 20 * 28
    assert {
        metric(node, "numOutputRows")
        for node in find_executed_nodes(packed_df, "HashAggregate")
    } == {20 * 3}


def test_large_feed_reduces_old_sales_to_marker_rows_before_shuffle(
    spark, tmp_path, large_feeds
):
    sales = [(day(n), "S", sku, 2, 2) for n in range(1, 701) for sku in "AB"]
    sales += [
        ("1024-03-05", "S", "STRAY", 7, 7),
        (day(644), "S", "EVE", 7, 7),
        (None, "S", "UNDATED", 7, 7),
    ]
    demand_df = Warehouse.open(
        spark, write_feeds(tmp_path, sales_daily=sales)
    ).planning_demand
    assert collect_tuples(demand_df) == [
        ("S", "A", 2, 0),
        ("S", "B", 2, 0),
        ("S", "EVE", 0, 0),
        ("S", "STRAY", 0, 0),
    ]
    assert (
        max(
            metric(node, "shuffleRecordsWritten")
            for node in find_executed_nodes(demand_df, "ShuffleExchange")
        )
        == 2 * 56 + 4
    )
