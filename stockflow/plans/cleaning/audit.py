"""Data quality checks on the raw feeds, run before loading."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockflow.functions import parsing
from stockflow.functions.dates import (
    ISO_DATE,
    parse_date_with_formats,
    detect_date_format,
)
from stockflow.functions.numeric import total
from stockflow.operators.relational import union_all
from stockflow.plans.cleaning.tables import get_date_columns
from stockflow.schemas import REQUIRED_INPUT_COLUMNS, RAW_COLUMNS, ColumnKind

_PARSED_KINDS = (ColumnKind.DATE, ColumnKind.NUMBER, ColumnKind.FLAG)


def profile_column_defects(
    raw_tables: Mapping[str, DataFrame], date_formats: Sequence[str] = (ISO_DATE,)
) -> DataFrame:
    """Return row, null, defect and duplicate row counts for each column of the six input tables."""
    return union_all(
        _profile_table_defects(raw_tables[table], table, date_formats)
        for table in REQUIRED_INPUT_COLUMNS
    )


def find_unparseable_rows(
    raw_tables: Mapping[str, DataFrame], date_formats: Sequence[str] = (ISO_DATE,)
) -> DataFrame:
    """Return rows of the six input tables with an unparseable date or number, as JSON with table name and reason."""
    return union_all(
        _find_table_unparseable_rows(raw_tables[table], table, date_formats)
        for table in REQUIRED_INPUT_COLUMNS
    )


def profile_date_formats(
    feeds: Mapping[str, DataFrame], formats: Sequence[str]
) -> DataFrame:
    """Count rows by date column, detected format and parsed date. Each distinct string is parsed once."""

    def unpivot_dates(table: str, df: DataFrame) -> DataFrame:
        values = (
            F.struct(F.lit(name), F.col(name).cast("string").alias("text"))
            for name in get_date_columns(df, table)
        )
        return df.select(
            F.lit(table).alias("table_name"),
            F.inline(F.array(*values)).alias("column_name", "text"),
        )

    parsed_cols = detect_date_format("text", formats).alias(
        "date_format"
    ), parse_date_with_formats("text", formats).alias("date")
    return (
        union_all(
            unpivot_dates(table, df)
            for table, df in feeds.items()
            if get_date_columns(df, table)
        )
        .groupBy("table_name", "column_name", "text")
        .count()
        .groupBy("table_name", "column_name", *parsed_cols)
        .agg(F.sum("count").alias("row_count"))
    )


def _profile_table_defects(
    df: DataFrame, table: str, date_formats: Sequence[str]
) -> DataFrame:
    columns = _get_present_columns(df, table)
    row_count = F.col("count")

    def build_column_stats(name: str, kind: ColumnKind) -> Column:
        is_defective = _is_defective(name, kind, date_formats)
        defect_count = (
            F.lit(None).cast("bigint")
            if is_defective is None
            else total(F.when(is_defective, row_count))
        )
        return F.struct(
            F.lit(name),
            total(row_count),
            total(F.when(F.isnull(name), row_count)),
            defect_count,
        )

    distinct_rows = df.groupBy(*columns).count()
    summary = distinct_rows.agg(
        F.array(
            *(build_column_stats(name, kind) for name, kind in columns.items())
        ).alias("columns"),
        total(row_count - 1).alias("repeated_rows"),
    )
    return summary.select(
        F.lit(table).alias("table_name"),
        F.inline("columns").alias(
            "column_name", "row_count", "null_count", "defect_count"
        ),
        "repeated_rows",
    )


def _find_table_unparseable_rows(
    df: DataFrame, table: str, date_formats: Sequence[str]
) -> DataFrame:
    columns = {
        name: kind
        for name, kind in _get_present_columns(df, table).items()
        if kind in _PARSED_KINDS
    }
    invalid_names = F.concat_ws(
        ", ",
        *(
            F.when(_is_defective(name, kind, date_formats), name)
            for name, kind in columns.items()
        )
    )
    return df.filter(invalid_names != "").select(
        F.lit(table).alias("table_name"),
        F.concat(F.lit("unreadable "), invalid_names).alias("reason"),
        F.to_json(F.struct("*")).alias("record"),
    )


def _get_present_columns(df: DataFrame, table: str) -> dict[str, ColumnKind]:
    return {
        name: kind for name, kind in RAW_COLUMNS[table].items() if name in df.columns
    }


def _is_defective(
    name: str, kind: ColumnKind, date_formats: Sequence[str]
) -> Column | None:
    """Return a predicate for unnormalised ids or unparseable values, or None for unchecked kinds such as labels."""
    if kind is ColumnKind.ID:
        return parsing.as_id(name) != F.col(name).cast("string")
    parsed = (
        parse_date_with_formats(name, date_formats)
        if kind is ColumnKind.DATE
        else parsing.as_number(name)
    )
    return F.isnotnull(name) & F.isnull(parsed) if kind in _PARSED_KINDS else None
