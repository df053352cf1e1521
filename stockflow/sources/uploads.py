"""Parse files uploaded by stores and suppliers into typed tables.

Uploads are many small files with varying layouts, and a single error rejects the whole file. Each file is
therefore loaded as one row with ``file_id`` and ``content``, so it can be validated and parsed without a shuffle.
"""

from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stockflow.functions import csv_text
from stockflow.functions.arrays import evaluate_once
from stockflow.operators.relational import union_all
from stockflow.plans.cleaning.tables import cast_columns
from stockflow.schemas import RAW_COLUMNS, SERIES_DAY_KEYS, to_ddl
from stockflow.sources import filesystem
from stockflow.sources.raw import RawFolder

_JSON_STRING = r'"((?:[^"\\]++|\\.)*+)"'
_JSON_NUMBER = (
    r"(?<=[:,\[\s])(-?(?:0|[1-9]\d*+)(?:\.\d++)?+(?:[eE][+-]?\d++)?+)(?!\s*+:)"
)
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_STRING_MARKER = "="


class ParsedUploads(NamedTuple):
    """Parsed ``records`` from valid files, and the ID and reason for each ``rejected`` file."""

    records: DataFrame
    rejected: DataFrame


def read_uploads(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read uploads from the ``name`` subfolder of ``data_dir``, falling back to the raw table of that name."""
    folder = filesystem.join_path(data_dir, name)
    return (
        read_upload_folder(spark, folder)
        if filesystem.exists(spark, folder)
        else RawFolder(spark, data_dir)[name]
    )


def read_upload_folder(
    spark: SparkSession, folder: str, pattern: str = "*", first_file_id: int = 1
) -> DataFrame:
    """Read a folder's UTF-8 files as ``file_id``, ``file_name`` and ``content``, assigning IDs in name order."""
    text_files = spark.read.option("pathGlobFilter", pattern).text(
        folder, wholetext=True
    )
    # Spark lists empty files but yields no rows for them, so assign IDs from the file listing.
    names = sorted(text_files.inputFiles())
    ids = pa.array(range(first_file_id, first_file_id + len(names)), pa.int64())
    listing = spark.createDataFrame(
        pa.table({"file_id": ids, "file_name": pa.array(names, pa.string())})
    )

    def extract_path(uri_column: str) -> Column:
        return F.parse_url(uri_column, F.lit("PATH")).alias("location")

    listing = listing.select("*", extract_path("file_name"))
    contents = text_files.select(
        extract_path("_metadata.file_path"), F.col("value").alias("content")
    )
    # Unlike an outer join, inner + anti joins let Spark broadcast the names. Selecting only paths reads no content.
    non_empty_files = spark.read.load(
        folder, "binaryFile", pathGlobFilter=pattern
    ).filter("length > 0")
    empty_files = listing.join(
        non_empty_files.select(extract_path("_metadata.file_path")),
        "location",
        "left_anti",
    )
    return union_all([listing.join(contents, "location"), empty_files]).drop("location")


def parse_sales_files(files: DataFrame) -> ParsedUploads:
    """Parse sales CSV files, resolving columns by name from each file's header."""
    columns = list(RAW_COLUMNS["sales_daily"])
    validated = (
        files.select(
            "file_id", csv_text.lines(F.ifnull("content", F.lit(""))).alias("lines")
        )
        .withColumn(
            "header", F.transform(csv_text.fields(F.get("lines", 0)), csv_text.unquoted)
        )
        .withColumn("reason", _csv_rejection_reason())
    )

    def select_fields(positions: Column, fields: Column) -> Column:
        return F.transform(
            positions, lambda position: csv_text.unquoted(F.get(fields, position))
        )

    # Split lines before exploding them; otherwise a downstream column filter would repeat the split.
    split_lines = F.transform(F.slice("lines", 2, F.size("lines")), csv_text.fields)
    column_positions = F.transform(
        F.lit(columns), lambda name: F.array_position("header", name).cast("int") - 1
    )
    projected = evaluate_once(
        column_positions,
        lambda positions: F.transform(
            split_lines, lambda fields: select_fields(positions, fields)
        ),
    )
    records = validated.select(
        "file_id", F.explode(F.when(F.isnull("reason"), projected)).alias("record")
    ).select(
        "file_id",
        *(
            csv_text.null_if_token(F.get("record", i)).alias(name)
            for i, name in enumerate(columns)
        ),
    )
    return ParsedUploads(
        cast_columns(records, "sales_daily"), _select_rejected_files(validated)
    )


def parse_product_files(files: DataFrame) -> ParsedUploads:
    """Parse JSON files that each contain an array of flat product records."""
    # With a string schema, from_json reformats numbers and coerces true or {} to strings. Rewrite keys,
    # strings and numbers as marker-prefixed strings first, to distinguish them from coerced values.
    marked_json = F.regexp_replace(
        "content", f"{_JSON_STRING}|{_JSON_NUMBER}", f'"{_STRING_MARKER}$1$2"'
    )
    # from_json also ignores trailing content. To detect it, wrap the file in a two-element array
    # with its checksum as a sentinel, since a file cannot contain its own checksum.
    with_checksum = F.format_string(
        '[%s,"%s"]', F.ifnull(marked_json, F.lit("")), F.md5("content")
    )
    validated = (
        files.select(
            "file_id",
            "content",
            F.from_json(with_checksum, "array<string>", _STRICT_JSON_OPTIONS).alias(
                "pair"
            ),
        )
        .withColumn(
            "items",
            F.from_json(F.get("pair", 0), "array<string>", _STRICT_JSON_OPTIONS),
        )
        .withColumn("reason", _json_rejection_reason())
    )

    def extract_field(name: str) -> Column:
        value = F.col("record")[_STRING_MARKER + name]
        return F.when(
            value.startswith(_STRING_MARKER), F.substr(value, F.lit(2))
        ).alias(name)

    record_schema = to_ddl(
        {_STRING_MARKER + name: "string" for name in RAW_COLUMNS["products"]}
    )
    records = (
        validated.select(
            "file_id",
            F.posexplode(F.when(F.isnull("reason"), F.col("items"))).alias(
                "position", "item"
            ),
        )
        .withColumn("record", F.from_json("item", record_schema))
        .select(
            "file_id",
            (F.col("position") + 1).alias("record_no"),
            *map(extract_field, RAW_COLUMNS["products"]),
        )
    )
    return ParsedUploads(
        cast_columns(records, "products"), _select_rejected_files(validated)
    )


def _csv_rejection_reason() -> Column:
    """Derive the rejection reason from the ``lines`` and ``header`` columns; null for valid files."""
    missing_columns = F.array_except(F.lit(list(SERIES_DAY_KEYS)), "header")
    max_field_count = F.array_max(
        F.transform("lines", lambda line: F.size(csv_text.fields(line)))
    )
    return (
        F.when(F.size("lines") == 0, "the file is empty")
        .when(
            F.exists("lines", csv_text.has_open_quote), "a quoted field is not closed"
        )
        .when(
            F.size(missing_columns) > 0,
            F.concat(F.lit("the header lacks "), F.array_join(missing_columns, ", ")),
        )
        .when(
            max_field_count > F.size("header"),
            "a record has more fields than the header",
        )
    )


def _json_rejection_reason() -> Column:
    """Derive the rejection reason from the ``content``, ``pair`` and ``items`` columns; null for valid files."""
    return (
        F.when(
            F.isnull("content") | ~F.get("pair", 1).eqNullSafe(F.md5("content")),
            "the file is not valid JSON",
        )
        .when(F.isnull("items"), "the file is not an array")
        .when(
            F.exists("items", lambda item: F.isnull(item) | ~item.startswith("{")),
            "an item is not an object",
        )
    )


def _select_rejected_files(validated: DataFrame) -> DataFrame:
    # Avoid a filter: predicate pushdown would repeat the parse for every condition in the reason expression.
    return validated.select(
        "file_id", F.explode(F.array_compact(F.array("reason"))).alias("reason")
    )
