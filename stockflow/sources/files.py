"""Read and write CSV, JSON and Parquet tables. A path may be a single file or a directory of part files."""

import csv
import re
from collections import defaultdict
from collections.abc import Collection, Iterable, Iterator, Sequence
from contextlib import contextmanager
from itertools import starmap
from urllib.parse import unquote

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from stockflow.errors import ConfigurationError, InputError
from stockflow.functions import csv_text
from stockflow.functions.columns import alias_columns, quoted
from stockflow.operators.relational import union_all
from stockflow.schemas import to_ddl
from stockflow.session import run_concurrently
from stockflow.sources import filesystem

# Standard CSV: a header row, quotes escaped by doubling, and no whitespace trimming.
CSV_DIALECT = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
# Written values may contain line breaks, so each file is read back by a single task and must stay small.
CSV_RECORDS_PER_FILE = 2_000_000
# Gzip files are not splittable, so write more, smaller files.
GZIP_CSV_OPTIONS = {"compression": "gzip", "maxRecordsPerFile": 250_000}

# Name prefixes of the files Spark creates in a table directory, including those from incomplete writes.
_TABLE_FILE_PREFIXES = ("part-", "_", ".part-", "._", ".spark-staging")
_HEADER_READER_THREADS = 32
# Holds the raw text of a CSV record whose field count differs from the header's.
_CORRUPT_RECORD_COLUMN = "_misfit"
_FILE_ERROR_PATTERN = re.compile(
    r"(?P<ours>cannot read \S+: [a-z ]*[a-z])|error while reading file (?P<file>\S+)\.\s"
)


def read_csv_table(
    spark: SparkSession,
    path: str,
    order_column: str | None = None,
    null_tokens: Sequence[str] = (),
    columns: Collection[str] | None = None,
    keys: Collection[str] = (),
    line_breaks: bool = True,
) -> DataFrame:
    """Read ``columns`` (default: all named columns) as strings, matching each CSV file's header names exactly.

    If ``order_column`` is missing from the input, it is added as a sort key that follows file order. Values in
    ``null_tokens`` and missing trailing fields become null. Malformed rows are never dropped: the read fails,
    naming the file, on an unclosed quote, an extra field, or a header missing ``keys`` that other files have.

    A file is splittable only if no value contains a line break, so the input is first scanned for open
    quotes. Disabling ``line_breaks`` skips that scan and treats every line as one record.
    """
    headers = read_csv_headers(spark, path)
    expected_keys = {
        key for header in set(headers.values()) for key in keys if key in header
    }
    for file, header in headers.items():
        if missing_keys := expected_keys.difference(header):
            raise InputError(
                f"cannot read {file}: its header lacks {', '.join(sorted(missing_keys))}"
            )
    multiline_files = (
        _find_multiline_files(spark, path) if line_breaks and headers else set()
    )
    file_groups = defaultdict(list)
    for file, header in headers.items():
        file_groups[header, file in multiline_files].append(
            filesystem.escape_glob(file)
        )

    def read_file_group(header: tuple[str, ...], multiline: bool) -> DataFrame:
        schema = to_ddl(
            dict.fromkeys(
                [*(f"_c{i}" for i in range(len(header))), _CORRUPT_RECORD_COLUMN],
                "string",
            )
        )
        options = {
            **CSV_DIALECT,
            "columnPruning": False,
            "columnNameOfCorruptRecord": _CORRUPT_RECORD_COLUMN,
        }
        if multiline:
            options |= {"multiLine": True, "unescapedQuoteHandling": "RAISE_ERROR"}
        df = spark.read.load(
            file_groups[header, multiline] if len(file_groups) > 1 else path,
            "csv",
            schema,
            **options,
        )
        names = [
            name
            for name in dict.fromkeys(header)
            if name and not name.lower().startswith("unnamed")
        ]
        names = [
            name
            for name in names
            if columns is None or name in (*columns, order_column)
        ]
        exprs = {
            name: csv_text.null_if_token(F.col(f"_c{header.index(name)}"), null_tokens)
            for name in names
        }
        if order_column:
            exprs.setdefault(order_column, _file_order_key())
        return df.filter(_assert_field_count(len(header))).select(*alias_columns(exprs))

    return (
        union_all(starmap(read_file_group, sorted(file_groups)))
        if file_groups
        else spark.range(0).drop("id")
    )


def read_csv_headers(spark: SparkSession, path: str) -> dict[str, tuple[str, ...]]:
    """Map each file under a path to its column names, reading only the header line. Blank files are omitted."""
    files = sorted(map(_normalize_uri, spark.read.text(path).inputFiles()))
    lines = run_concurrently(
        spark,
        lambda file: filesystem.read_first_line(spark, file),
        files,
        _HEADER_READER_THREADS,
    )
    return {
        file: tuple(next(csv.reader([line]))) for file, line in lines.items() if line
    }


def _find_multiline_files(spark: SparkSession, path: str) -> set[str]:
    """Return the files that contain multiline quoted values. Raise ``InputError`` on an unclosed quote."""
    line = F.col("value")
    quote_count = F.octet_length(line) - F.octet_length(F.replace(line, F.lit('"')))
    file_stats = (
        spark.read.text(path)
        .filter(line.contains('"') & (quote_count % 2 == 1))
        .groupBy("_metadata.file_path")
        .agg(
            F.count("*").alias("odd_lines"),
            F.bool_or(csv_text.has_open_quote(line)).alias("opens"),
        )
        .filter("opens")
        .collect()
    )
    if malformed_files := [
        _normalize_uri(row.file_path) for row in file_stats if row.odd_lines % 2
    ]:
        raise InputError(
            f"cannot read {min(malformed_files)}: a quoted value is not closed"
        )
    return {_normalize_uri(row.file_path) for row in file_stats}


def _assert_field_count(num_cols: int) -> Column:
    """True for a record with no more fields than the header; any other fails the read."""
    has_extra = F.isnotnull(f"_c{num_cols - 1}") | (
        F.size(csv_text.fields(F.col(_CORRUPT_RECORD_COLUMN))) > num_cols
    )
    error_message = F.format_string(
        "cannot read %s: a record has more fields than the header",
        "_metadata.file_path",
    )
    return F.when(
        F.isnotnull(_CORRUPT_RECORD_COLUMN) & has_extra, F.raise_error(error_message)
    ).otherwise(True)


def _file_order_key() -> Column:
    """Build a sort key that follows input order: file path, then position within the file."""
    return F.struct(
        "_metadata.file_path",
        "_metadata.file_block_start",
        F.monotonically_increasing_id(),
    )


def _normalize_uri(uri: str) -> str:
    return unquote(uri).replace(":///", ":/", 1)


def read_json_table(
    spark: SparkSession,
    path: str,
    columns: Collection[str],
    order_column: str | None = None,
) -> DataFrame:
    """Read ``columns`` as strings from JSON files that each contain an array of flat records.

    Keys must match exactly; other keys are ignored. A column missing from every record is omitted,
    as it would be for CSV. ``order_column`` behaves as in ``read_csv_table``.
    """

    def read_columns(names: Iterable[str], data_type: str) -> DataFrame:
        return spark.read.json(
            path,
            to_ddl(dict.fromkeys(names, data_type)),
            multiLine=True,
            mode="FAILFAST",
        )

    fields = [*columns, order_column] if order_column else list(columns)
    # The variant type distinguishes a JSON null from a missing key. The first record usually has every key.
    presence_df = read_columns(fields, "variant").select(
        *(F.isnotnull(quoted(name)).alias(name) for name in fields)
    )
    missing = set(fields)
    with naming_unreadable_files():
        while missing and (
            record := presence_df.filter(" OR ".join(map(quoted, missing))).first()
        ):
            missing = {name for name in missing if not record[name]}
        if len(missing) == len(fields) and presence_df.isEmpty():
            missing -= set(columns)
    order_exprs = (
        [_file_order_key().alias(order_column)] if order_column in missing else []
    )
    return read_columns(fields, "string").select(
        *(quoted(name) for name in fields if name not in missing), *order_exprs
    )


@contextmanager
def naming_unreadable_files() -> Iterator[None]:
    """Re-raise a task failure caused by a corrupt file as an ``InputError`` that names the file."""
    try:
        yield
    except (PySparkException, Py4JJavaError) as error:
        if error_match := _FILE_ERROR_PATTERN.search(str(error)):
            raise InputError(
                error_match["ours"] or f"cannot read {error_match['file']}"
            ) from error
        raise


def write_table(
    df: DataFrame, path: str, file_format: str = "parquet", gzip_csv: bool = False
) -> DataFrame:
    """Overwrite the table at ``path`` and return a DataFrame that reads it back.

    To prevent data loss from a mistyped path, a path containing anything other than Spark output is rejected.
    ``gzip_csv`` compresses CSV part files; Parquet part files are always compressed.
    """
    if unexpected := [
        name
        for name in filesystem.list_names(df.sparkSession, path)
        if not name.startswith(_TABLE_FILE_PREFIXES)
    ]:
        raise ConfigurationError(
            f"{path} is not a table that may be replaced: it holds {unexpected[0]}"
        )
    csv_options = {
        **CSV_DIALECT,
        "maxRecordsPerFile": CSV_RECORDS_PER_FILE,
        **(GZIP_CSV_OPTIONS if gzip_csv else {}),
    }
    df.write.format(file_format).options(
        **(csv_options if file_format == "csv" else {})
    ).mode("overwrite").save(path)
    return read_table(df.sparkSession, path, df.schema, file_format)


def read_table(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    file_format: str = "parquet",
) -> DataFrame:
    """Read a table with an explicit schema. CSV reads fail on a schema mismatch."""
    csv_options = {
        **CSV_DIALECT,
        "multiLine": True,
        "enforceSchema": False,
        "mode": "FAILFAST",
    }
    return spark.read.load(
        path, file_format, schema, **(csv_options if file_format == "csv" else {})
    )
