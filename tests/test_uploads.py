"""Tests for parsing uploaded CSV and JSON files. All contents are synthetic; malformed files are intentional."""

import csv
import io
import json
import random

import pytest

from stockflow.plans.cleaning.tables import cast_columns
from stockflow.schemas import RAW_COLUMNS
from stockflow.sources import queries
from stockflow.sources.raw import RawFolder
from stockflow.sources.uploads import (
    parse_product_files,
    parse_sales_files,
    read_upload_folder,
)
from tests.support import assert_rows_equal, day, frame, collect_tuples

HEADER = "date,store_id,sku_id,units_sold"


def make_files_df(spark, *contents):
    return frame(spark, "file_id bigint, content string", enumerate(contents, 1))


def test_sales_columns_are_resolved_from_each_file_header(spark):
    records_df, rejected_df = parse_sales_files(
        make_files_df(
            spark,
            f"\N{BYTE ORDER MARK}{HEADER}\r\n2024-01-01, s1 ,a,+3\r\n\r\n2024-01-01, s1 ,a,+3",
            '\n,"sku_id",note,date,store_id,sku_id,true_demand_units\n0,"a,""b""","x, y",2024-01-02,None,z,"4"\n',
            f'{HEADER}\n2024-01-03,5" tv\n \nN/A,"null",none,n/a\n',
            f"{HEADER}\n",
        )
    )
    assert rejected_df.isEmpty()
    assert_rows_equal(
        records_df,
        [
            *[(1, day(1), "S1", "A", 3.0, None)] * 2,
            (2, day(2), "NAN", 'A,"B"', None, 4.0),
            (3, day(3), '5" TV', "NAN", None, None),
            (3, None, "NAN", "NAN", None, None),
            (3, None, "NAN", "NONE", None, None),
        ],
    )


def test_single_validation_error_rejects_entire_sales_file(spark):
    valid_csv = f"{HEADER}\n2024-01-01,s,a,1\n"
    reasons_by_content = {
        None: "the file is empty",
        "\N{BYTE ORDER MARK}\r\n": "the file is empty",
        "Date,store_id, sku_id\n1,2,3": "the header lacks date, sku_id",
        valid_csv + '2024-01-01,s,"a\nb",1': "a quoted field is not closed",
        valid_csv + '2024-01-01,s,"a""': "a quoted field is not closed",
        valid_csv + "2024-01-01,s,a,1,": "a record has more fields than the header",
    }
    records_df, rejected_df = parse_sales_files(
        make_files_df(spark, *reasons_by_content)
    )
    assert records_df.isEmpty()
    assert collect_tuples(rejected_df) == list(
        enumerate(reasons_by_content.values(), 1)
    )


def test_sales_fields_round_trip_through_csv_writer(spark):
    rng = random.Random(6)
    ids = [
        "".join(rng.choices('AB,"\\#É', k=rng.choice([1, 2, 5, 30_000])))
        for _ in range(60)
    ]
    csv_buffer = io.StringIO()
    csv.writer(csv_buffer).writerows(
        [
            ("store_id", "date", "sku_id"),
            *((value, day(1), value[::-1]) for value in ids),
        ]
    )
    records_df, _ = parse_sales_files(make_files_df(spark, csv_buffer.getvalue()))
    assert_rows_equal(
        records_df.select("store_id", "sku_id"), [(value, value[::-1]) for value in ids]
    )


PRODUCT_FILES = [
    '[{"sku_id": " a1", "category": "Home  Care", "price": 12.5, "cost": "12.5", "other": {"price": 1}}, {}]',
    '\n[\n{"sku_id":12.50,"category":1E3,"price":-1e2,"price":7,"cost":3,"cost":null,"SKU_ID":"x"}\n]\n',
    '[{"sku_id": true, "category": ["a"], "price": {"x": 1, "x": 2}}, {"sku_id": "true", "category": "=[1, \\"2\\"]"}]',
    '[{"sku\\u005fid": "caf\\u00e9\\\\", "category": "\\tx\\ny", "moq_units": 1e999,'
    ' "price": 123456789012345678901234}]',
    "[]",
    None,
    "",
    '[{"sku_id": "a"}',
    '[{"sku_id": "a 12',
    '[{"sku_id": "a"}] x',
    '[{"sku_id": "a"}],[]',
    '[{"sku_id": "a"}]]',
    '[{"sku_id": "a"},]',
    "[{'sku_id': 'a'}]",
    '[{"price": NaN}]',
    '[{"price": 01}]',
    '[{"price": 1.}]',
    "[{1: 2}]",
    '[{"sku_id": "a\nb"}]',
    '{"sku_id": "a"}',
    '"[]"',
    "null",
    "7",
    '[{"sku_id": "a"}, null]',
    '[{"sku_id": "a"}, "{}"]',
    '[[{"sku_id": "a"}]]',
]


def parse_strict_json_records(content):
    def reject_constant(constant):
        raise ValueError(constant)

    try:
        items = json.loads(
            content or "",
            parse_int=str,
            parse_float=str,
            parse_constant=reject_constant,
        )
    except ValueError:
        return None
    return (
        items
        if isinstance(items, list) and all(isinstance(item, dict) for item in items)
        else None
    )


@pytest.mark.parametrize("source", ["made up", "sample"])
def test_product_file_parsing_matches_strict_json_parser(spark, sample_dir, source):
    files_df = (
        make_files_df(spark, *PRODUCT_FILES)
        if source == "made up"
        else RawFolder(spark, sample_dir)["product_files"]
    )
    parsed = {
        row.file_id: parse_strict_json_records(row.content)
        for row in files_df.collect()
    }
    columns = RAW_COLUMNS["products"]
    expected_raw_rows = [
        (
            file_id,
            record_no,
            *(
                item[name] if isinstance(item.get(name), str) else None
                for name in columns
            ),
        )
        for file_id, items in parsed.items()
        for record_no, item in enumerate(items or [], 1)
    ]
    ddl = ", ".join(
        ["file_id bigint", "record_no int", *(f"{name} string" for name in columns)]
    )
    records_df, rejected_df = parse_product_files(files_df)
    assert_rows_equal(
        records_df, cast_columns(frame(spark, ddl, expected_raw_rows), "products")
    )
    assert_rows_equal(
        rejected_df.select("file_id"),
        [(file_id,) for file_id, items in parsed.items() if items is None],
    )


def test_every_sample_sales_file_is_parsed_or_rejected(spark, sample_dir, tmp_path):
    expected_row_counts = {}
    expected_rejected_ids = []
    for file in RawFolder(spark, sample_dir)["sales_files"].collect():
        lines = (file.content or "").removeprefix("\N{BYTE ORDER MARK}").splitlines()
        header, *rows = list(filter(None, csv.reader(lines))) or [[]]
        if {"date", "store_id", "sku_id"} - set(header) or any(
            len(row) > len(header) for row in rows
        ):
            expected_rejected_ids.append((file.file_id,))
        elif rows:
            expected_row_counts[file.file_id] = len(rows)
    records_df = queries.read_sales_files(spark, sample_dir, str(tmp_path / "rejected"))
    assert_rows_equal(
        records_df.groupBy("file_id").count(), expected_row_counts.items()
    )
    assert_rows_equal(
        spark.read.parquet(str(tmp_path / "rejected")).select("file_id"),
        expected_rejected_ids,
    )


def test_uploads_are_read_from_a_folder(spark, tmp_path):
    (tmp_path / "a empty.csv").write_text("")
    (tmp_path / "b 100% [new].csv").write_text(
        f"\N{BYTE ORDER MARK}{HEADER}\n2024-01-01,s,é,2\n", encoding="utf-8"
    )
    (tmp_path / "c.json").write_text('[{"sku_id": "a"}]')
    records_df, rejected_df = parse_sales_files(
        read_upload_folder(spark, str(tmp_path), "*.csv", first_file_id=10)
    )
    assert collect_tuples(records_df) == [(11, day(1), "S", "É", 2.0, None)]
    assert collect_tuples(rejected_df) == [(10, "the file is empty")]
    products_df, _ = parse_product_files(
        read_upload_folder(spark, str(tmp_path), "*.json")
    )
    assert collect_tuples(products_df, "file_id", "sku_id") == [(1, "A")]
