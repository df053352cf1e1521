"""Tests for versioned tables under incremental loads, replays and crashes."""

from dataclasses import replace
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from stockflow.errors import ConfigurationError
from stockflow.jobs import queries
from stockflow.jobs.incremental import IncrementalInventoryFact, IncrementalSalesFact
from stockflow.jobs.upserts import DailySalesTotals, ProductList
from stockflow.operators import fortnights
from stockflow.plans.warehouse import Warehouse
from stockflow.settings import DEFAULTS
from stockflow.sources import appended_table
from stockflow.sources.queries import read_product_files, read_sales_files
from stockflow.sources.stored_table import ChangeId, VersionedTable, find_orphan_folders
from tests.chain import copy_feeds
from tests.support import (
    assert_rows_equal,
    day,
    frame,
    make_raw_df,
    records,
    sql_to_pandas,
    collect_tuples,
    writes_only,
)


def assign_delivery_batch(pdf):
    """Assign each row a batch: 0 for undated rows, 1 for February, 2 for other months, 3 for one store's late rows."""
    batch_number = pdf.date.fillna("").str.contains("2024-02").map({True: 1, False: 2})
    return batch_number.mask(pdf.date == "unknown", 0).mask(
        (pdf.store_id == "ST1") & (pdf.index % 2 == 0), 3
    )


def make_delivery_batches(spark, source_dir, output_dir):
    """Return each batch's ID, its raw feeds, and a directory with all data up to and including that batch."""

    def write_batches(name, batch_numbers):
        def filter_batches(pdf):
            return pdf[assign_delivery_batch(pdf).isin(batch_numbers)]

        return copy_feeds(
            source_dir,
            output_dir / name,
            sales_daily=filter_batches,
            inventory_daily=filter_batches,
        )

    return [
        (
            f"d{n}",
            Warehouse.open(spark, write_batches(f"only{n}", [n])).raw,
            write_batches(f"upto{n}", range(n + 1)),
        )
        for n in range(4)
    ]


def test_batch_with_new_date_writes_only_new_rows_and_respects_settings(
    spark, awkward_dir, tmp_path
):
    settings = replace(
        DEFAULTS,
        count_repeats_once=True,
        gaps_as_zero=True,
        earliest_date=day(9),
        cover_days=5,
    )
    warehouse = Warehouse.open(spark, awkward_dir, settings)
    inventory_fact = IncrementalInventoryFact(spark, str(tmp_path), settings)
    inventory_fact.apply(
        "history", warehouse.raw["inventory_daily"], warehouse.raw["sales_daily"]
    )
    new_batch = {
        "inventory_daily": make_raw_df(
            spark, "inventory_daily", [(day(121), "ST1", "GRO1", 4)]
        ),
        "sales_daily": make_raw_df(
            spark, "sales_daily", [(day(119), "ST1", "GRO1", 4, 4)] * 2
        ),
    }
    with writes_only(tmp_path, rows=2):
        inventory_fact.apply("next day", *new_batch.values())
    warehouse.raw.update(
        {
            name: warehouse.raw[name].unionByName(df, allowMissingColumns=True)
            for name, df in new_batch.items()
        }
    )
    sales_fact = IncrementalSalesFact(
        spark, str(tmp_path), warehouse.calendar, warehouse.catalog, settings
    )
    assert_rows_equal(sales_fact.read(), warehouse.fact_sales)
    assert_rows_equal(inventory_fact.read(), warehouse.fact_inventory)


def test_appended_runs_are_compacted_and_replayed_changes_are_skipped(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(appended_table, "RUNS_PER_LEVEL", 2)

    def open_table():
        columns = {"id": "bigint", "n": "bigint"}
        sum_expr = F.sum("n").alias("n")
        return appended_table.MergeOnReadTable(
            spark, str(tmp_path), columns, lambda df: df.groupBy("id").agg(sum_expr)
        )

    run_counts = []
    for batch_number in (*range(10), 0, 5, 9):
        open_table().add(
            spark.range(2).withColumn("n", F.lit(1)),
            ChangeId(f"delivery/{batch_number}"),
        )
        run_counts.append(len(open_table().runs.partitions))
    assert run_counts == [1, 2, 1, 2, 3, 2, 3, 4, 1, 2, 2, 2, 2] and collect_tuples(
        open_table().read()
    ) == [(0, 10), (1, 10)]


@pytest.mark.parametrize("order", [(1, 2, 2), (2, 1)])
def test_restatements_are_idempotent_and_order_independent(spark, tmp_path, order):
    ddl = "date date, store_id string, sku_id string, units_sold double"
    totals = DailySalesTotals(spark, str(tmp_path))
    original = [(day(1), 3), (day(1), 3), (day(40), None), (None, 1)]
    totals.load(
        frame(spark, ddl, [(date, "S", "A", units) for date, units in original])
    )
    restated = [
        (day(1), 9, 1),
        (day(1), 1, 2),
        (day(1), 1, 2),
        (day(70), 5, 1),
        (day(70), None, 2),
        (None, 4, 2),
    ]
    restatements_df = frame(
        spark,
        f"{ddl}, file_id bigint",
        [(date, "S", "A", *rest) for date, *rest in restated],
    )
    for file_id in order:
        totals.restate(restatements_df.where(f"file_id = {file_id}"))
    merged = collect_tuples(totals.table.read().drop("store_id", "sku_id"))
    assert merged == [(day(1), 2, 6, 2), (day(40), 0, 0, None), (day(70), 5, None, 1)]


@pytest.mark.parametrize("order", [(1, 2, 2), (2, 1)])
def test_product_upserts_are_idempotent_and_order_independent(spark, tmp_path, order):
    ddl = "sku_id string, category string, price double, cost double, shelf_life_days double, moq_units double"
    products = ProductList(spark, str(tmp_path))
    products.load(
        frame(spark, ddl, [("A", "old", 1, 1, 1, 1), ("B", "old", 1, 1, 1, 1)])
    )
    updates = [
        ("A", 5, 1, 1),
        ("A", None, 2, 1),
        ("A", 7, 2, 2),
        ("NAN", 3, 1, 2),
        ("NAN", 4, 2, 3),
    ]
    rows = [
        (sku, "new", price, 2, 2, 2, *source_position)
        for sku, price, *source_position in updates
    ]
    updates_df = frame(spark, f"{ddl}, file_id bigint, record_no int", rows)
    for file_id in order:
        with writes_only(tmp_path, rows=2):
            products.upsert(updates_df.where(f"file_id = {file_id}"))
    assert collect_tuples(
        products.table.read(), "sku_id", "category", "price", "file_id", "status"
    ) == [
        ("A", "new", None, 2, "updated"),
        ("B", "old", 1, None, "kept"),
        ("NAN", "new", 4, 2, "inserted"),
    ]


def test_merges_sales_restatements_on_sample_data(spark, sample_dir):
    key_columns = ["date", "store_id", "sku_id"]
    original = (
        sql_to_pandas("clean_sales_rows", sample_dir)
        .groupby(key_columns)
        .units_sold.sum()
        .rename("original")
    )
    per_file = (
        read_sales_files(spark, sample_dir)
        .toPandas()
        .dropna(subset="units_sold")
        .groupby([*key_columns, "file_id"])
    )
    merged = (
        per_file.units_sold.sum()
        .reset_index()
        .groupby(key_columns)
        .last()
        .join(original, how="outer")
        .reset_index()
    )
    expected = merged.fillna({"units_sold": merged.original})[
        [*key_columns, "units_sold", "original", "file_id"]
    ]
    assert_rows_equal(
        queries.merge_sales_restatements(spark, sample_dir), records(expected)
    )


def test_upserts_product_catalog_on_sample_data(spark, sample_dir):
    expected = {
        row[0]: (*row, None, "kept")
        for row in records(sql_to_pandas("product_catalog", sample_dir))
    }
    existing_skus = set(expected)
    updates = read_product_files(spark, sample_dir).collect()
    for file_id, _, *row in sorted(
        updates, key=lambda update: (update.file_id, -update.record_no)
    ):
        expected[row[0]] = (
            *row,
            file_id,
            "updated" if row[0] in existing_skus else "inserted",
        )
    assert_rows_equal(
        queries.upsert_product_catalog(spark, sample_dir), expected.values()
    )


def test_versioned_table_deletes_only_files_from_same_writer(spark, tmp_path):
    def open_table():
        return VersionedTable(spark, str(tmp_path), {"id": "bigint"}, "id % 2")

    open_table().replace(spark.range(4))
    table = open_table()
    for batch_number in (10, 12, 14):
        table.replace(
            spark.range(batch_number, batch_number + 1),
            {0},
            ChangeId("feed", batch_number),
        )
    table.replace(spark.range(12, 13), {0}, ChangeId("feed", 12))
    assert collect_tuples(open_table().read()) == [(1,), (3,), (14,)]
    assert [
        int(Path(folder).parent.name[:10])
        for folder in find_orphan_folders(spark, str(tmp_path))
    ] == [1, 3]
    table.replace(spark.range(0), {1})
    assert collect_tuples(open_table().read()) == [(14,)]


def test_versioned_table_rejects_concurrent_writer_and_partition_mismatch(
    spark, tmp_path
):
    first_writer, second_writer = (
        VersionedTable(spark, str(tmp_path), {"id": "bigint"}, "id % 2")
        for _ in range(2)
    )
    first_writer.replace(spark.range(2))
    with pytest.raises(ConfigurationError, match="another writer"):
        second_writer.replace(spark.range(5))
    with pytest.raises(ConfigurationError, match="is partitioned by"):
        VersionedTable(spark, str(tmp_path), {"id": "bigint"}, "id % 3")
    with pytest.raises(ValueError, match="not being replaced"):
        first_writer.replace(spark.range(2), {0})


def test_large_batch_uses_more_write_tasks_without_splitting_sku_fortnights(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(fortnights, "MAX_TASK_ROWS", 50)
    rows = [(day(n), "S", str(sku), 6) for n in (1, 2) for sku in range(300)]
    inventory_df = make_raw_df(spark, "inventory_daily", rows)
    sales_df = make_raw_df(spark, "sales_daily", [(*row, 6) for row in rows])
    inventory_fact = IncrementalInventoryFact(spark, str(tmp_path))
    inventory_fact.apply("first", inventory_df, sales_df)
    assert_rows_equal(inventory_fact.read(), [(*row, 0, 1) for row in rows])
    for table in ("sales", "snapshots"):
        skus_per_file = [
            set(pq.read_table(file)["sku_id"].to_pylist())
            for file in (tmp_path / table).rglob("*.parquet")
        ]
        assert len(skus_per_file) == 600 / 50 and sum(map(len, skus_per_file)) == 300
