"""Tests for the CSV and JSON readers, feed validation and the shared scratch directory."""

import gzip
import json
from pathlib import Path
from types import SimpleNamespace

import pandas as pd
import pytest

from stockflow.errors import ConfigurationError, InputError
from stockflow.plans.cleaning.queries import validate_raw_inputs
from stockflow.schemas import REQUIRED_INPUT_COLUMNS, RAW_COLUMNS
from stockflow.sources import scratch
from stockflow.sources.files import (
    naming_unreadable_files,
    read_csv_table,
    read_json_table,
    write_table,
)
from stockflow.sources.raw import RawFolder
from tests.chain import write_feeds
from tests.support import assert_rows_equal, day, frame, collect_tuples


@pytest.fixture
def small_splits(spark):
    spark.conf.set("spark.sql.files.maxPartitionBytes", "2000")
    yield
    spark.conf.unset("spark.sql.files.maxPartitionBytes")


def test_csv_drops_unnamed_columns_and_can_map_null_tokens(spark, tmp_path):
    (tmp_path / "t.csv").write_text(
        "\N{BYTE ORDER MARK}id,,UNNAMED: 2,unit price\r\nNA,0,x,007\r\n",
        encoding="utf-8",
    )
    df = read_csv_table(spark, str(tmp_path / "t.csv"))
    assert (df.columns, collect_tuples(df)) == (["id", "unit price"], [("NA", "007")])
    assert collect_tuples(
        read_csv_table(spark, str(tmp_path / "t.csv"), null_tokens=["NA"])
    ) == [(None, "007")]


@pytest.mark.parametrize("note, is_split", [('"a, ""b"""', True), ('"a\nb"', False)])
def test_large_csv_files_are_split_when_safe_and_preserve_row_order(
    spark, small_splits, tmp_path, note, is_split
):
    for name, row_ids in (("a.csv", range(300)), ("b.csv", range(300, 2000))):
        (tmp_path / name).write_text(
            "n,note\n" + "".join(f"{n},{note}\n" for n in row_ids)
        )
    df = read_csv_table(spark, str(tmp_path), order_column="position")
    assert (df.rdd.getNumPartitions() > 2) == is_split
    assert [int(row.n) for row in df.orderBy("position").collect()] == list(range(2000))


def test_part_files_may_have_different_headers(spark, tmp_path):
    (tmp_path / "week [1] 100%.csv").write_text("a,b\n1,2\n")
    (tmp_path / "week 2.csv").write_text("\nc,a,a\n3,4,5\n")
    (tmp_path / "week 3.csv").write_text("")
    assert collect_tuples(read_csv_table(spark, str(tmp_path)), "a", "b", "c") == [
        ("1", "2", None),
        ("4", None, "3"),
    ]


def test_reading_many_part_files_in_one_task_preserves_all_rows(spark, tmp_path):
    for i in range(800):
        (tmp_path / f"{i}.csv").write_text(f"n,side\n{i},a\n{i},b\n")
    spark.conf.set("spark.sql.files.minPartitionNum", "1")
    try:
        df = read_csv_table(spark, str(tmp_path))
        assert 800 / df.rdd.getNumPartitions() > 128
        assert collect_tuples(df) == sorted(
            (str(i), side) for i in range(800) for side in "ab"
        )
    finally:
        spark.conf.unset("spark.sql.files.minPartitionNum")


# The malformed inputs are synthetic.
@pytest.mark.parametrize(
    "content, complaint",
    [
        ('id,units\n1,"3\n2,4\n', "is not closed"),
        ('id,units\n1,"3\n2,"a,b"\n', "is not closed"),
        ('id,units\n1,"3\n2,4\n3,"5\n4,6\n', ""),
        ("id,units\n1,1,250\n", "more fields than the header"),
        ("id,units\n1,,250\n", "more fields than the header"),
        ('id,units\n1,"a\nb"\n2,1,250\n', "more fields than the header"),
        ("1,3\n2,4\n", "header lacks id"),
    ],
)
def test_malformed_csv_raises_error_with_file_name(spark, tmp_path, content, complaint):
    (tmp_path / "good.csv").write_text("id,units\n0,1\n")
    (tmp_path / "damaged.csv").write_text(content)
    with pytest.raises(
        InputError, match=f"damaged.csv.*{complaint}"
    ), naming_unreadable_files():
        read_csv_table(spark, str(tmp_path), keys=["id"]).select("id").collect()


def test_reads_short_records_and_compressed_files(spark, tmp_path):
    (tmp_path / "t.csv.gz").write_bytes(gzip.compress(b'id,size\n1\n2,5" nail\n'))
    assert collect_tuples(read_csv_table(spark, str(tmp_path))) == [
        ("1", None),
        ("2", '5" nail'),
    ]


def test_unclosed_quote_ends_at_newline_when_multiline_is_disabled(spark, tmp_path):
    (tmp_path / "t.csv").write_text('id,units\n1,"3\n2,4\n')
    assert collect_tuples(read_csv_table(spark, str(tmp_path), line_breaks=False)) == [
        ("1", "3"),
        ("2", "4"),
    ]


def test_extra_columns_that_differ_only_in_case_are_ignored(spark, tmp_path):
    (tmp_path / "calendar.csv").write_text("Date,date,ROW_NO\nno,2024-01-01,x\n")
    (tmp_path / "products.json").write_text(
        '[{"SKU_ID": "no", "sku_id": "A", "note": 1, "Note": 2, "Price": 3}]'
    )
    raw = RawFolder(spark, str(tmp_path))
    assert collect_tuples(raw["calendar"].drop("row_no")) == [("2024-01-01",)]
    assert collect_tuples(raw["products"].drop("row_no")) == [("A",)]


def test_json_reads_only_declared_columns_present_in_file(spark, tmp_path):
    (tmp_path / "t.json").write_text(
        '[{"b": 1.5, "a": null, "extra": {}},\n {"b": "x"}]'
    )
    df = read_json_table(spark, str(tmp_path / "t.json"), ["a", "b", "c"])
    assert (df.columns, collect_tuples(df)) == (
        ["a", "b"],
        [(None, "1.5"), (None, "x")],
    )


def test_csv_round_trip_preserves_values(spark, tmp_path):
    ids = ["NAN", "NULL", "#1", "id", 'A,"B"\\', "A\nB", "A\r\nB", "A\rB", " É ", "007"]
    rows = [(value, day(1), 0.1 + 0.2, True) for value in ids] + [
        ("X", None, None, None),
        ("Y", day(2), -1e300, False),
    ]
    df = frame(spark, "id string, date date, x double, flag boolean", rows)
    assert collect_tuples(
        write_table(df, str(tmp_path / "t"), "csv")
    ) == collect_tuples(df)


def test_write_overwrites_existing_table_but_not_unrelated_files(spark, tmp_path):
    for row_count in (3, 2):
        assert write_table(spark.range(row_count), str(tmp_path)).count() == row_count
    (tmp_path / "products.json").write_text("[]")
    for path in (tmp_path, tmp_path / "products.json"):
        with pytest.raises(ConfigurationError, match="holds products.json"):
            write_table(spark.range(1), str(path))
    assert (tmp_path / "products.json").read_text() == "[]"


def test_validation_counts_defects_and_quarantines_unparseable_rows(spark, tmp_path):
    # The corrupt values are synthetic.
    sales = [("2024-01-01", "S", "A", " 1", None)] * 2 + [
        ("soon", "s", None, "7f", "2"),
        (None, "", "A", "", "2"),
    ]
    data_dir = write_feeds(
        tmp_path / "raw", sales_daily=sales, stores=[("S", None, "tier 2", "l")]
    )
    report_df = validate_raw_inputs(spark, data_dir, str(tmp_path / "quarantine"))
    counts = {
        (row.table_name, row.column_name): tuple(row[2:]) for row in report_df.collect()
    }
    nulls_and_defects = [
        counts["sales_daily", name][1:3] for name in RAW_COLUMNS["sales_daily"]
    ]
    assert nulls_and_defects == [(1, 1), (0, 2), (1, 0), (0, 2), (2, 0)]
    assert counts["stores", "region"] == (1, 1, None, 0) and counts[
        "calendar", "promo_flag"
    ] == (0, 0, 0, 0)
    quarantined = collect_tuples(spark.read.parquet(str(tmp_path / "quarantine")))
    assert [
        (table, reason, json.loads(record)["store_id"])
        for table, reason, record in quarantined
    ] == [
        ("sales_daily", "unreadable date, units_sold", "s"),
        ("sales_daily", "unreadable units_sold", ""),
        ("stores", "unreadable city_tier", "S"),
    ]


def test_validation_counts_rows_nulls_and_duplicates(spark, awkward_dir):
    expected = []
    for table in REQUIRED_INPUT_COLUMNS:
        pdf = pd.read_parquet(
            Path(awkward_dir, f"{table}.parquet"), columns=list(RAW_COLUMNS[table])
        )
        expected += [
            (table, name, len(pdf), pdf[name].isna().sum(), pdf.duplicated().sum())
            for name in pdf
        ]
    assert_rows_equal(
        validate_raw_inputs(spark, awkward_dir).drop("defect_count"), expected
    )


def test_working_folder_is_created_in_shared_folder_and_cleaned_up(spark):
    with scratch.working_folder(spark, "trial") as folder:
        write_table(spark.range(1), folder)
        assert Path(folder).parent == Path(spark.conf.get("spark.checkpoint.dir"))
    assert not Path(folder).exists()


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(ConfigurationError, match="spark.checkpoint.dir"):
        scratch.get_shared_folder(cluster_session)
